"""Speed of the traffic around stopped vehicles, on hand-worked reports and in small chunks."""

import random

from helpers import multiset, reports_df, stop_row
from pyspark.sql import functions as F

from roadwatch.operators.speed_impact import accident_speed_impact, time_blocks


def _car(vid, time, spd, seg=0, dir_=0):
    return (time, vid, spd, 0, 1, dir_, seg, seg * 5280 + time % 5000 + 1)


def test_a_stop_is_compared_with_other_times(spark):
    rows = [stop_row(1, t, 100) for t in (90, 120, 150, 180)]
    rows += [_car(1, 60, 99), _car(1, 210, 99)]  # the stopped vehicle itself is no traffic
    rows += [_car(2, 90, 40), _car(2, 120, 20), _car(3, 180, 30), _car(3, 181, 70), _car(4, 89, 80)]
    rows += [_car(5, 120, 5, seg=1), _car(6, 120, 5, dir_=1)]
    found = accident_speed_impact(reports_df(spark, rows)).collect()
    assert [tuple(r) for r in found] == [(1, 0, 0, 100, 0, 90, 180, 2, 30.0, 75.0)]


def test_a_stop_without_traffic_has_no_means(spark):
    found = accident_speed_impact(reports_df(spark, [stop_row(1, 30, 7)] * 4)).collect()
    assert [tuple(r)[-3:] for r in found] == [(0, None, None)]


def test_blocks_cover_each_second_once(spark):
    rnd = random.Random(2)
    spans = [(a, a + rnd.choice([0, 3, 40, 700, 9_000])) for a in (rnd.randrange(20_000) for _ in range(60))]
    frame = spark.createDataFrame(spans, "a int, b int").withColumn("blocks", time_blocks(F.col("a"), F.col("b")))
    for row in frame.collect():
        seconds = [s for k in row.blocks for s in range(k.size * k.block, k.size * (k.block + 1))]
        assert sorted(seconds) == list(range(row.a, row.b + 1))
        assert len(row.blocks) < 100


def test_busy_segments_in_small_chunks_give_the_same(spark):
    rnd = random.Random(5)
    rows = [stop_row(v, 300 * v + 30 * k, 500) for v in range(1, 8) for k in range(6)]
    rows += [_car(rnd.randrange(10, 40), rnd.randrange(2_500), rnd.randrange(90)) for _ in range(400)]
    reports = reports_df(spark, rows)
    assert multiset(accident_speed_impact(reports, chunk_rows=50)) == multiset(accident_speed_impact(reports))


def test_reports_are_shuffled_once_to_their_segments(spark):
    rows = [stop_row(1, t, 100) for t in (90, 120, 150, 180)] + [_car(2, 90, 40)]
    found = accident_speed_impact(reports_df(spark, rows))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [r.vehicles for r in found.collect()] == [1]
