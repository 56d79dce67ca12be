"""Measured pass speeds, shared vehicle ids, ramp journeys and corrected result files on small cases."""

import random
from datetime import datetime

from helpers import multiset, reports_df

from roadwatch.operators.crosschecks import ramp_journeys, section_speed_check, shared_vehicle_ids
from roadwatch.plans.upkeep import correct_results
from roadwatch.schema import REPORT_FILE_SCHEMA, REPORT_LINE_SCHEMA


def test_section_speed_is_exact_at_the_limit(spark):
    def drive(vid, step, spd):
        return [(30 * k, vid, spd, 0, 1, 0, 52 + k, 274_560 + k * step) for k in range(5)]

    rows = drive(1, 2640, 59) + drive(2, 2639, 60) + [(5, 3, 70, 0, 1, 0, 52 + k, 0) for k in range(5)] + drive(4, 2640, 99)[:4]
    found = {r.vid: (r.fined, r.measured_over, r.measured_spd) for r in section_speed_check(reports_df(spark, rows)).collect()}
    assert found == {1: (False, True, 60.0), 2: (True, False, 10556 * 15 / (120 * 22)), 3: (True, None, None)}


def test_shared_ids_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(900), rng.randrange(6), None, rng.randrange(2), 1, rng.randrange(2), 0, 0) for _ in range(150)]
    rows += [(0, 8, 1, 0, 1, 0, 0, 0), (30, 8, 1, 1, 1, 0, 0, 0), (0, 9, 1, 0, 1, 0, 0, 0), (31, 9, 1, 1, 1, 0, 0, 0)]
    want = {}
    for r in rows:
        if any(o[1] == r[1] and (o[3], o[5]) != (r[3], r[5]) and abs(o[0] - r[0]) <= 30 for o in rows):
            want.setdefault(r[1], []).append(r)
    expected = {(v, len(c), len({(r[3], r[5]) for r in c}), min(r[0] for r in c), max(r[0] for r in c)) for v, c in want.items()}
    assert 8 in want and 9 not in want
    for block in (60, 3600):
        assert set(multiset(shared_vehicle_ids(reports_df(spark, rows), block=block))) == expected


def test_journeys_run_from_the_last_entry_to_the_next_exit(spark):
    def ramp(vid, time, lane, seg):
        return (time, vid, 20, 0, lane, 0, seg, seg * 5280)

    rows = [ramp(1, 0, 0, 3), ramp(1, 30, 0, 3), ramp(1, 30, 0, 3), ramp(1, 60, 2, 4), ramp(1, 90, 4, 5), ramp(1, 120, 4, 5)]
    rows += [ramp(2, 0, 0, 3), ramp(2, 100, 4, 5), ramp(2, 200, 0, 7), ramp(3, 0, 4, 5)]
    assert multiset(ramp_journeys(reports_df(spark, rows))) == {(0, 0, 3, 5, 2, 2, 80.0): 1}


def test_corrected_files_lose_the_fines_of_dirty_deliveries(spark, scratch):
    lines = [(1, 1, 1, "1,1,95,0,1,0,0,0"), (2, 1, 2, "2,2,9"), (3, 2, 1, "1,1,95,0,1,0,0,0"), (4, 2, 2, "2,2,99,0,1,0,0,0")]
    lines += [(5, 3, 1, "3,3,140,0,1,0,0,0"), (6, 3, 2, "4,4,92,0,1,0,0,0")]
    # The first upload was cut short and delivered again; a speed of 140 is impossible.
    files = [(1, "a", datetime(2020, 1, 1)), (2, "a", datetime(2020, 1, 2)), (3, "b", datetime(2020, 1, 3))]
    tables = spark.createDataFrame(lines, REPORT_LINE_SCHEMA), spark.createDataFrame(files, REPORT_FILE_SCHEMA)
    found = correct_results(*tables, f"{scratch}/out", f"{scratch}/work")
    assert multiset(found) == {("speedfines.csv", "1,1,0,0,0,95", 2, 1): 1, ("speedfines.csv", "3,3,0,0,0,140", 1, 0): 1}
    assert {r.value for r in spark.read.text(f"{scratch}/out/speedfines.csv").collect()} == {"1,1,0,0,0,95", "2,2,0,0,0,99", "4,4,0,0,0,92"}
