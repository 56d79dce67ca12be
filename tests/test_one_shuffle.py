"""Stopped runs deal the reports out once, however many steps follow."""

from helpers import multiset, reports_df, stop_row

from roadwatch.operators import accidents as acc


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_reports_are_shuffled_once(spark):
    reports = reports_df(spark, [stop_row(vid, t, 7) for vid in (1, 2) for t in range(0, 150, 30)])
    runs = acc.stopped_runs(reports)
    assert _shuffles(runs) == 1
    assert {r.reports for r in runs.collect()} == {5}


def test_a_flooding_vehicle_is_taken_apart(spark):
    rows = [stop_row(1, t, 7 if t < 900 else 8) for t in range(0, 1500, 30) for _ in range(3)] + [stop_row(2, t, 7) for t in (0, 30, 30, 60)]
    reports = reports_df(spark, rows)
    for query in (acc.stopped_runs, acc.accident_clearance, acc.known_stops):
        assert multiset(query(reports, chunk_rows=20)) == multiset(query(reports))
    clearance = {(r.vid, r.start_time): r.clearance for r in acc.accident_clearance(reports, chunk_rows=20).collect()}
    assert clearance == {(1, 0): 30, (1, 900): None, (2, 0): None}


def test_steps_that_follow_need_no_other_shuffle(spark):
    rows = [stop_row(1, t, 7 if t < 150 else 8) for t in range(0, 330, 30)] + [stop_row(2, t, 9) for t in (60, 90)]
    reports = reports_df(spark, rows)
    clearance = acc.accident_clearance(reports)
    assert _shuffles(clearance) == 1
    assert {(r.start_time, r.clearance) for r in clearance.collect()} == {(0, 30), (150, None)}
