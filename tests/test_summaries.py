"""Sketches within their stated error, and laws between queries."""

import math

from pyspark.sql import functions as F

from roadwatch.operators import accidents as acc
from roadwatch.operators import detectors
from roadwatch.plans import named
from roadwatch.sources import tables


def test_approx_distinct_vehicles_within_error(spark, small_tables, odd_tables):
    for folder in (small_tables, odd_tables):
        reports = tables.position_reports(spark, folder)
        est = {(r.xway, r.dir, r.hour): r.vehicles for r in named.approx_distinct_vehicles(spark, folder).collect()}
        exact = {
            (r.xway, r.dir, r.hour): r.n
            for r in reports.where(F.col("seg").isNotNull() & F.col("spd").isNotNull()
                                   & F.col("lane").isNotNull() & F.col("pos").isNotNull())
            .groupBy("xway", "dir", (F.floor(F.col("time") / 3600)).cast("int").alias("hour"))
            .agg(F.count_distinct("vid").alias("n")).collect()
        }
        assert est.keys() == exact.keys()
        errors = sorted(abs(est[k] - exact[k]) / exact[k] for k in exact)
        assert all(est[k] >= 1 for k in est)
        assert errors[-1] <= 0.15
        assert errors[int(0.95 * (len(errors) - 1))] <= 0.05


def test_approx_quantiles_are_pass_values_near_the_rank(spark, small_tables):
    passes = detectors.complete_passes(named.zone_passes(spark, small_tables))
    values = {}
    for r in passes.collect():
        values.setdefault((r.xway, r.dir), []).append(r.avg_spd)
    for r in named.approx_zone_speed_quantiles(spark, small_tables).collect():
        group = sorted(values[(r.xway, r.dir)])
        assert r.passes == len(group)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(group))
            tolerance = max(1, 0.01 * len(group))
            ranks = [i + 1 for i, v in enumerate(group) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= tolerance


def test_stopped_runs_alerts_sum_to_accidents(spark, odd_tables):
    reports = tables.position_reports(spark, odd_tables)
    runs = acc.stopped_runs(reports).agg(F.sum("alerts")).first()[0] or 0
    assert runs == acc.accidents(reports).count()


def test_file_summary_law(spark, odd_tables):
    for r in named.ingest_file_summary(spark, odd_tables).collect():
        assert r.accepted + r.field_count_rejects + r.number_rejects == r.lines


def test_top_segments_are_the_top_of_per_segment(spark, small_tables):
    per_segment = named.accidents_per_segment(spark, small_tables).collect()
    ordered = sorted(per_segment, key=lambda r: (-r.alerts, r.xway, r.dir, r.seg))[:10]
    top = named.top_accident_segments(spark, small_tables).orderBy("rank").collect()
    assert [(r.xway, r.dir, r.seg, r.alerts) for r in top] == [(r.xway, r.dir, r.seg, r.alerts) for r in ordered]
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
