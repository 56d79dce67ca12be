"""The trip table, kept up to date without reading earlier reports again.

A stored trip holds what is needed to join it with others: its ends, its number of
reports, the sum of their speeds and its segments.  A delivery is cut into trips of
its own, and these are joined with the stored trips of the same vehicles wherever no
more than the gap lies between them.  Late reports can so lengthen a trip, fall
inside it, or close the gap between several.

Each delivery writes a new version of the table and releases it when it is whole, so
a run that dies changes nothing, and a delivery that was counted is not counted again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.detectors import SESSION_GAP
from roadwatch.operators.reports import clean_reports
from roadwatch.operators.sequence import DEFAULT_CHUNK_ROWS, KeyedSequence
from roadwatch.operators.sessions import SESSION, number_sessions
from roadwatch.schema import REPORT_FIELDS, VEHICLE_KEY
from roadwatch.session import checkpoint_root
from roadwatch.sources.releases import Releases

TRIPS, CHANGED, LAST = "trips", "changed", "last-delivery"
PARTS = ("start_time", "end_time", "reports", "spd_sum", "segs")


def _own_trips(delivered: DataFrame, gap: int, chunk_rows: int) -> DataFrame:
    """The trips that the delivered reports form by themselves."""
    cells = number_sessions(clean_reports(delivered).select(*REPORT_FIELDS), gap, VEHICLE_KEY, chunk_rows)
    return cells.groupBy(*VEHICLE_KEY, SESSION).agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"),
        F.sum("n").alias("reports"), F.sum("spd_sum").alias("spd_sum"), F.collect_set("seg").alias("segs"),
    ).select(*VEHICLE_KEY, *PARTS)


def join_trips(pieces: DataFrame, gap: int = SESSION_GAP, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Join ``pieces`` of trips that overlap or lie at most ``gap`` seconds apart.

    ``earlier`` tells stored trips (1) from delivered ones (0); ``earlier_trips`` counts the stored ones in each trip.
    """
    seq = KeyedSequence(pieces, VEHICLE_KEY, ["start_time", "end_time", "earlier"], chunk_rows=chunk_rows)
    seq = seq.with_running("end_time", "_reached", "max", exclusive=True)
    starts = (F.col("_reached").isNull() | (F.col("start_time") - F.col("_reached") > gap)).cast("int")
    numbered = seq.with_running(starts, "_trip").result()
    # Pieces of one side lie more than the gap apart, so a trip's length bounds their number.
    return numbered.groupBy(*VEHICLE_KEY, "_trip").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.sum("reports").alias("reports"), F.sum("spd_sum").alias("spd_sum"),
        F.array_distinct(F.flatten(F.collect_list("segs"))).alias("segs"),
        F.sum("earlier").alias("earlier_trips"), F.min("earlier").alias("_untouched"),
    ).drop("_trip")


def update_trips(delivered: DataFrame, delivery: int, releases: Releases, gap: int = SESSION_GAP,
                 chunk_rows: int = DEFAULT_CHUNK_ROWS) -> str:
    """Bring the trip table up to date after ``delivery`` (ascending numbers); returns the folder of its version."""
    spark = delivered.sparkSession
    checkpoint_root(spark)
    before = releases.current()
    if before and spark.read.parquet(os.path.join(before, LAST)).first()[0] >= delivery:
        return before
    pieces = _own_trips(delivered, gap, chunk_rows).withColumn("earlier", F.lit(0).cast("long")).checkpoint()
    kept = None
    if before:
        stored = spark.read.parquet(os.path.join(before, TRIPS))
        vehicles = pieces.select(*VEHICLE_KEY).distinct()
        kept = stored.join(vehicles, list(VEHICLE_KEY), "left_anti")
        pieces = pieces.unionByName(stored.join(vehicles, list(VEHICLE_KEY), "left_semi").withColumn("earlier", F.lit(1).cast("long")))
    joined = join_trips(pieces, gap, chunk_rows).checkpoint()

    def write(folder: str) -> None:
        trips = joined.select(*VEHICLE_KEY, *PARTS)
        (trips.unionByName(kept) if before else trips).write.parquet(os.path.join(folder, TRIPS))
        joined.where("_untouched = 0").select(*VEHICLE_KEY, *PARTS, "earlier_trips").write.parquet(os.path.join(folder, CHANGED))
        spark.range(delivery, delivery + 1).write.parquet(os.path.join(folder, LAST))

    return releases.release(write)


def read_trips(spark: SparkSession, version: str, changed: bool = False) -> DataFrame:
    """The trips of a version with their figures; ``changed``: only those its delivery added, extended or joined,
    with the number of earlier trips each one replaces (``earlier_trips``)."""
    trips = spark.read.parquet(os.path.join(version, CHANGED if changed else TRIPS))
    figures = [F.size("segs").alias("segments"), (F.col("spd_sum") / F.col("reports")).alias("avg_spd")]
    return trips.select(*VEHICLE_KEY, "start_time", "end_time", "reports", *figures, *(["earlier_trips"] if changed else []))
