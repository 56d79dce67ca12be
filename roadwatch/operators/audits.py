"""Data-quality audits of the delivered reports.

None of these change what the detectors compute; they show where the feed
breaks the documented ranges, repeats itself, or arrives out of order, so
that a team can size lateness allowances and chase faulty units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.sequence import DEFAULT_CHUNK_ROWS, KeyedSequence
from roadwatch.schema import REPORT_FIELDS, VEHICLE_KEY

# Documented ranges: rule name -> (column, lowest, highest), inclusive.
RANGE_RULES = {
    "spd_range": ("spd", 0, 100),
    "lane_range": ("lane", 0, 4),
    "dir_range": ("dir", 0, 1),
    "seg_range": ("seg", 0, 99),
    "pos_range": ("pos", 0, 527999),
}

# Lateness above this many seconds counts as late.
LATENESS_ALLOWANCE = 1


def report_range_audit(reports: DataFrame) -> DataFrame:
    """One row per report and broken range rule: arrival, vid, rule.

    A rule applies only to a non-null value.
    """
    broken = F.array(
        *[
            F.when(F.col(c).isNotNull() & ~F.col(c).between(lo, hi), F.lit(rule))
            for rule, (c, lo, hi) in RANGE_RULES.items()
        ]
    )
    return (
        reports.select("arrival", "vid", F.explode(broken).alias("rule"))
        .where(F.col("rule").isNotNull())
    )


def duplicate_reports(reports: DataFrame) -> DataFrame:
    """Reports delivered more than once with all eight fields equal (null
    equals null): the eight fields and ``copies``."""
    return (
        reports.groupBy(*REPORT_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def overreporting_vehicles(reports: DataFrame) -> DataFrame:
    """Units sending more than one report for the same second.

    Columns: vid, reports, distinct_times, max_same_time.  Pre-aggregates per
    (vid, time) so a flooding unit costs one row per second in the shuffle.
    """
    per_second = reports.groupBy("vid", "time").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_second.groupBy("vid")
        .agg(
            F.sum("n").alias("reports"),
            F.count(F.lit(1)).alias("distinct_times"),
            F.max("n").alias("max_same_time"),
        )
        .where(F.col("max_same_time") >= 2)
    )


def time_regressions(reports: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Reports that arrive with an earlier time than the previous report of
    the same vehicle, highway and direction, in delivery order.

    Columns: arrival, vid, xway, dir, time, prev_time.
    """
    rows = (
        KeyedSequence(
            reports.select(*VEHICLE_KEY, "time", "arrival"), VEHICLE_KEY, ["arrival"],
            chunk_rows=chunk_rows,
        )
        .with_previous(["time"], 1)
        .result()
    )
    return rows.where(F.col("time") < F.col("prev1.time")).select(
        "arrival", "vid", "xway", "dir", "time", F.col("prev1.time").alias("prev_time")
    )


def late_arrivals(reports: DataFrame, allowance: int = LATENESS_ALLOWANCE,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per delivery batch, how far reports trail the newest time already delivered.

    A report's lateness is the greatest time among all reports delivered
    before it minus its own time, floored at 0.  Columns: batch, reports,
    late_reports (lateness > allowance), max_lateness.

    The running maximum runs over the whole feed in delivery order; it is a
    keyed sequence with a single key, so it is cut into ordered chunks of
    ``chunk_rows`` and the chunk maxima carried forward.
    """
    feed = reports.select("arrival", "batch", "time").withColumn("_feed", F.lit(0))
    rows = (
        KeyedSequence(feed, ["_feed"], ["arrival"], chunk_rows=chunk_rows)
        .with_running("time", "_newest_before", how="max", exclusive=True)
        .result()
    )
    lateness = F.greatest(F.coalesce(F.col("_newest_before") - F.col("time"), F.lit(0)), F.lit(0))
    return (
        rows.withColumn("_lateness", lateness)
        .groupBy("batch")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.count(F.when(F.col("_lateness") > allowance, 1)).alias("late_reports"),
            F.max("_lateness").cast("int").alias("max_lateness"),
        )
    )
