"""Reports built on the detectors' results: per segment, hour and vehicle.

All are grouped aggregations with map-side combine.  Accident alerts are
consumed in their counted form (one row per distinct alert with ``copies``),
so repeated alerts are summed rather than expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.detectors import (
    ZONE_SPEED_LIMIT,
    complete_passes,
)
from roadwatch.operators.reports import clean_reports
from roadwatch.schema import ACCIDENT_COLUMNS

SECONDS_PER_HOUR = 3600
TOP_SEGMENTS = 10
# Relative standard deviation of the distinct-vehicle sketch.
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def hour_of(col: str) -> F.Column:
    """Hour of the span: ``col`` div 3600, floor division."""
    return F.floor(F.col(col) / SECONDS_PER_HOUR).cast("int")


def segment_speed_profile(reports: DataFrame) -> DataFrame:
    """Mean speed and distinct vehicles per (xway, dir, seg, minute) of reports in range on travel lanes.

    Repeated reports count each time in the mean, as they do in the fines.
    """
    in_range = (
        F.col("lane").between(1, 3) & F.col("spd").between(0, 100) & F.col("dir").between(0, 1)
        & F.col("seg").between(0, 99) & F.col("pos").between(0, 527_999)
    )
    minute = F.floor(F.col("time") / 60).cast("int").alias("minute")
    return clean_reports(reports).where(in_range).groupBy("xway", "dir", "seg", minute).agg(
        F.avg("spd").alias("avg_spd"), F.count_distinct("vid").alias("vehicles")
    )


def accidents_per_segment(counted_alerts: DataFrame) -> DataFrame:
    """Per (xway, dir, seg): alerts (repeats counted) and distinct vehicles."""
    return counted_alerts.groupBy("xway", "dir", "seg").agg(
        F.sum("copies").alias("alerts"),
        F.count_distinct("vid").alias("vehicles"),
    )


def top_accident_segments(per_segment: DataFrame, n: int = TOP_SEGMENTS) -> DataFrame:
    """The ``n`` segments with most alerts, ties by xway, dir, seg; with rank.

    ``orderBy(...).limit(n)`` is a per-partition top-n merged once, so only
    ``n`` rows per partition move; the rank window then sees ``n`` rows.
    """
    order = [F.col("alerts").desc(), F.col("xway"), F.col("dir"), F.col("seg")]
    top = per_segment.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "xway", "dir", "seg", "alerts",
    )


def speed_fines_per_segment_hour(fines: DataFrame) -> DataFrame:
    """Per (xway, dir, seg, hour): fines, distinct vehicles and top speed."""
    return fines.groupBy("xway", "dir", "seg", hour_of("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("fines"),
        F.count_distinct("vid").alias("vehicles"),
        F.max("spd").alias("max_spd"),
    )


def fines_per_vehicle(speed: DataFrame, average: DataFrame, counted_alerts: DataFrame) -> DataFrame:
    """Per vehicle with any result: speed_fines, average_speed_fines,
    accident_alerts.  A union and one aggregation, no joins."""
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    parts = (
        speed.select("vid", one.alias("s"), zero.alias("a"), zero.alias("c"))
        .unionByName(average.select("vid", zero.alias("s"), one.alias("a"), zero.alias("c")))
        .unionByName(
            counted_alerts.select("vid", zero.alias("s"), zero.alias("a"), F.col("copies").alias("c"))
        )
    )
    return parts.groupBy("vid").agg(
        F.sum("s").alias("speed_fines"),
        F.sum("a").alias("average_speed_fines"),
        F.sum("c").alias("accident_alerts"),
    )


def zone_pass_counts(passes: DataFrame, limit: float = ZONE_SPEED_LIMIT) -> DataFrame:
    """Per (xway, dir, hour of time1): complete passes and how many were fined."""
    return (
        complete_passes(passes)
        .groupBy("xway", "dir", hour_of("time1").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("passes"),
            F.count(F.when(F.col("avg_spd") >= limit, 1)).alias("fined"),
        )
    )


def accident_order_disagreement(counted_event: DataFrame, arrival_alerts: DataFrame) -> DataFrame:
    """Alert rows whose number of copies differs between event-time order
    and arrival order: the seven columns, event_count, arrival_count."""
    event = counted_event.groupBy(*ACCIDENT_COLUMNS).agg(F.sum("copies").alias("event_count"))
    arrival = arrival_alerts.groupBy(*ACCIDENT_COLUMNS).agg(F.count(F.lit(1)).alias("arrival_count"))
    both = event.join(arrival, list(ACCIDENT_COLUMNS), "full_outer")
    e = F.coalesce(F.col("event_count"), F.lit(0)).cast("long")
    a = F.coalesce(F.col("arrival_count"), F.lit(0)).cast("long")
    return both.select(*ACCIDENT_COLUMNS, e.alias("event_count"), a.alias("arrival_count")).where(
        F.col("event_count") != F.col("arrival_count")
    )


def approx_distinct_vehicles(reports: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (xway, dir, hour): an estimate of the distinct vehicles (HyperLogLog++)."""
    return (
        clean_reports(reports)
        .groupBy("xway", "dir", hour_of("time").alias("hour"))
        .agg(F.approx_count_distinct("vid", rsd=rsd).alias("vehicles"))
    )


def approx_zone_speed_quantiles(passes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per (xway, dir): complete passes, and approximate median and 90th
    percentile of their mean speed (each an actual pass's value)."""
    q = F.percentile_approx("avg_spd", [0.5, 0.9], accuracy)
    return (
        complete_passes(passes)
        .groupBy("xway", "dir")
        .agg(F.count(F.lit(1)).alias("passes"), q.alias("_q"))
        .select("xway", "dir", "passes", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )
