"""The trip table after each delivery equals the trips of all reports so far."""

import random

from helpers import multiset, reports_df

from roadwatch.operators.detectors import vehicle_sessions
from roadwatch.plans.trips import read_trips, update_trips
from roadwatch.sources.releases import Releases


def at(vid, time, spd=50):
    return (time, vid, spd, 0, 1, 0, time // 100, time * 10)


def changed(spark, version):
    return {(r.vid, r.start_time, r.end_time, r.reports, r.earlier_trips) for r in read_trips(spark, version, changed=True).collect()}


def test_late_reports_extend_fall_inside_and_join_trips(spark, scratch):
    releases = Releases(spark, scratch)
    first = [at(1, 0), at(1, 30), at(1, 92), at(2, 0), at(2, 31), at(3, 500), at(4, 7)]
    version = update_trips(reports_df(spark, first), 0, releases)
    assert changed(spark, version) == {(1, 0, 30, 2, 0), (1, 92, 92, 1, 0), (2, 0, 31, 2, 0), (3, 500, 500, 1, 0), (4, 7, 7, 1, 0)}
    # Vehicle 1: joined at 31 seconds on both sides; 2: a report inside; 3: one second too far; 4: not touched.
    late = [at(1, 61), at(2, 15), at(3, 468), (1, 4, None, 0, 1, 0, 0, 0)]
    version = update_trips(reports_df(spark, late), 1, releases)
    assert changed(spark, version) == {(1, 0, 92, 4, 2), (2, 0, 31, 3, 1), (3, 468, 468, 1, 0)}
    assert multiset(read_trips(spark, version)) == multiset(vehicle_sessions(reports_df(spark, first + late)))
    # The same delivery again is not counted twice.
    assert update_trips(reports_df(spark, late), 1, releases) == version == releases.current()


def test_random_deliveries_and_hot_vehicles(spark, scratch):
    rng = random.Random(5)
    rows = [at(rng.randrange(3), rng.randrange(4000), rng.randrange(100)) for _ in range(400)]
    releases, balance = Releases(spark, scratch), 0
    for delivery, end in enumerate((150, 150, 300, 400)):  # the second delivery is empty
        start = (0, 150, 150, 300)[delivery]
        version = update_trips(reports_df(spark, rows[start:end]), delivery, releases, chunk_rows=20)
        assert multiset(read_trips(spark, version)) == multiset(vehicle_sessions(reports_df(spark, rows[:end])))
        balance += sum(1 - c[-1] for c in changed(spark, version))
    assert balance == vehicle_sessions(reports_df(spark, rows)).count()
