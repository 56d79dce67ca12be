"""Warnings before stopped vehicles, on hand-worked reports and in small chunks."""

import random

from helpers import multiset, reports_df, stop_row

from roadwatch.operators.stops_ahead import accident_warnings


def _car(vid, time, seg, dir_=0):
    return (time, vid, 50, 0, 1, dir_, seg, seg * 5280 + time % 5000 + 1)


def _stop(vid, seg, times, dir_=0):
    return [stop_row(vid, t, seg * 5280, dir_=dir_, seg=seg) for t in times]


def test_a_stop_warns_from_its_fourth_report_to_its_last(spark):
    rows = _stop(1, 10, (0, 30, 60, 90, 120))
    rows += [_car(2, 60, 6), _car(2, 89, 6), _car(2, 90, 6), _car(2, 120, 7), _car(2, 121, 8)]
    rows += [_car(3, 100, 5), _car(4, 100, 11), _car(5, 100, 10, dir_=1)]  # too far, past it, other side
    assert multiset(accident_warnings(reports_df(spark, rows))) == {
        (2, 0, 0, 60, 6, 90, 4, 1): 1,
        (2, 0, 0, 60, 7, 120, 3, 1): 1,
    }


def test_westbound_stops_lie_in_lower_segments(spark):
    rows = _stop(1, 10, (0, 0, 0, 0, 50), dir_=1) + [_car(2, 40, 12, dir_=1), _car(3, 40, 9, dir_=1)]
    assert multiset(accident_warnings(reports_df(spark, rows))) == {(2, 0, 1, 40, 12, 40, 2, 1): 1}
    assert multiset(accident_warnings(reports_df(spark, rows), reach=1)) == {}


def test_a_vehicle_with_two_stops_at_one_second_counts_once(spark):
    rows = _stop(1, 10, (60,) * 4) + _stop(1, 11, (60,) * 4) + _stop(2, 12, (0, 30, 60, 90)) + _stop(2, 12, (60,))
    rows += [_car(3, 60, 9)]
    found = multiset(accident_warnings(reports_df(spark, rows)))
    assert found[(3, 0, 0, 60, 9, 60, 1, 2)] == 1
    # Vehicle 1 is warned of vehicle 2 alone, and nobody of an own stop.
    assert found[(1, 0, 0, 60, 10, 60, 2, 1)] == 1
    assert not [row for row in found if row[0] == 2]


def test_busy_segments_in_small_chunks_give_the_same(spark):
    rnd = random.Random(8)
    rows = [r for v in range(1, 9) for r in _stop(v, 10 + v % 3, range(200 * v, 200 * v + 180, 30))]
    rows += [_car(rnd.randrange(10, 40), rnd.randrange(2_000), rnd.randrange(6, 14)) for _ in range(400)]
    reports = reports_df(spark, rows)
    expected = multiset(accident_warnings(reports))
    assert expected
    assert multiset(accident_warnings(reports, chunk_rows=50)) == expected


def test_reports_are_shuffled_to_their_vehicles_and_to_their_segments_only(spark):
    found = accident_warnings(reports_df(spark, _stop(1, 10, (0, 30, 60, 90)) + [_car(2, 90, 9)]))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert [r.segments_ahead for r in found.collect()] == [1]
