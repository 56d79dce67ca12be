"""Keyed sequences: chunked plans must equal a plain window, hot keys included."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadwatch.operators import sequence
from roadwatch.operators.sequence import KeyedSequence


def _rows(seed, n_hot=700, n_cold=60):
    rnd = random.Random(seed)
    rows = []
    arrival = 0
    # One hot key with clustered order values, and many small keys.
    for i in range(n_hot):
        arrival += 1 if rnd.random() < 0.9 else 10**9
        rows.append((1, 0, arrival, rnd.randint(0, 50), rnd.randint(0, 3)))
    for k in range(2, 2 + n_cold):
        for _ in range(rnd.randint(1, 6)):
            arrival += rnd.randint(1, 5)
            rows.append((k, k % 3, arrival, rnd.randint(0, 50), rnd.randint(0, 3)))
    rnd.shuffle(rows)
    return rows


@pytest.fixture(scope="module", params=[1, 2])
def table(spark, request):
    return spark.createDataFrame(_rows(request.param), "k int, g int, arrival long, t int, flag int")


def _brute(df):
    w = Window.partitionBy("k", "g").orderBy("arrival")
    return {
        r.arrival: (r.p1, r.p2, r.p3, r.run_sum, r.run_max)
        for r in df.select(
            "arrival",
            F.lag("t", 1).over(w).alias("p1"),
            F.lag("t", 2).over(w).alias("p2"),
            F.lag("t", 3).over(w).alias("p3"),
            F.sum("flag").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run_sum"),
            F.max("t").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("run_max"),
        ).collect()
    }


@pytest.mark.parametrize("chunk_rows", [20, 97, 10_000])
def test_chunked_equals_window(spark, table, chunk_rows):
    seq = KeyedSequence(table, ["k", "g"], ["arrival"], chunk_rows=chunk_rows, sample_per_chunk=5)
    assert seq.split == (chunk_rows < 700)
    out = (
        seq.with_previous(["t"], 3)
        .with_running("flag", "run_sum")
        .with_running("t", "run_max", how="max", exclusive=True)
        .result()
    )
    got = {
        r.arrival: (
            r.prev1.t if r.prev1 else None,
            r.prev2.t if r.prev2 else None,
            r.prev3.t if r.prev3 else None,
            r.run_sum,
            r.run_max,
        )
        for r in out.collect()
    }
    assert got == _brute(table)


def test_hot_key_really_splits(spark, table):
    seq = KeyedSequence(table, ["k", "g"], ["arrival"], chunk_rows=50, sample_per_chunk=5)
    chunks = seq.df.where("k = 1").select("_chunk").distinct().count()
    assert chunks > 5
    biggest = seq.df.groupBy("k", "g", "_chunk").count().agg(F.max("count")).first()[0]
    assert biggest < 300


def test_global_sequence_with_constant_key(spark, table):
    feed = table.withColumn("_all", F.lit(0))
    seq = KeyedSequence(feed, ["_all"], ["arrival"], chunk_rows=40, sample_per_chunk=4)
    got = {r.arrival: r.newest for r in seq.with_running("t", "newest", how="max", exclusive=True).result().collect()}
    w = Window.orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    want = {r.arrival: r.newest for r in table.select("arrival", F.max("t").over(w).alias("newest")).collect()}
    assert got == want


def test_rank_over_all_splits_a_large_table(spark):
    from roadwatch.operators.sequence import rank_over_all

    df = spark.range(0, 500).selectExpr("id", "(id * 7919) % 500 as v")
    ranked = rank_over_all(df, ["v", "id"], "pos", chunk_rows=40).collect()
    assert sorted((r.v, r.pos) for r in ranked) == [(v, v + 1) for v in range(500)]


def test_chunk_tables_are_broadcast_without_adaptive_execution(spark, table):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        seq = KeyedSequence(table, ["k", "g"], ["arrival"], chunk_rows=50, sample_per_chunk=5)
        out = seq.with_previous(["t"], 3).with_running("flag", "run_sum").result()
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BroadcastHashJoin") >= 3
        got = {r.arrival: (r.prev1.t if r.prev1 else None, r.run_sum) for r in out.collect()}
        want = {a: (v[0], v[3]) for a, v in _brute(table).items()}
        assert got == want
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_tasks_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 10)
    rows = spark.range(400).select((F.col("id") % 40).alias("k"), "id")
    for chunk_rows in (1_000, 5):
        seq = KeyedSequence(rows, ["k"], ["id"], chunk_rows=chunk_rows).with_running(F.lit(1), "n")
        assert seq.result().rdd.getNumPartitions() == 40
        assert seq.result().agg(F.max("n")).first()[0] == 10
