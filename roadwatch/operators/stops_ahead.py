"""Warnings for drivers who approach a stopped vehicle.

Joining every report with every stop near it grows with the square of the
traffic.  Here a stop is two steps in the running totals of the segments it is
ahead of: one up when it becomes known, one down after its last report.  Reports and
steps are put in one order of time per segment, so that a report finds the totals at
its own time where it stands, and its vehicle's own stops are taken off.
One total per distance tells how near the next stop is; another one counts each
stopped vehicle once, even if two of its stops meet at one second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.accidents import RUN_LENGTH, known_stops
from roadwatch.operators.reports import clean_reports
from roadwatch.operators.sequence import DEFAULT_CHUNK_ROWS, HotKeys, KeyedSequence
from roadwatch.operators.sessions import trip_starts
from roadwatch.operators.speed_impact import SEGMENT_KEY
from roadwatch.schema import REPORT_FIELDS, VEHICLE_KEY
from roadwatch.session import checkpoint_root

VEHICLES = "vehicles"


def stop_steps(stops: DataFrame, reach: int, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Steps of the totals per segment, vehicle and time: ``ahead_0`` to ``ahead_<reach>`` and ``vehicles``.

    ``dir`` 0 drives towards higher segments and 1 towards lower ones; stops with
    any other value are ahead of nobody.
    """
    onward = F.when(F.col("dir") == 0, F.col("seg") - F.col("ahead")).otherwise(F.col("seg") + F.col("ahead"))
    felt = stops.where(F.col("dir").isin(0, 1)).withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(reach)))).withColumn("seg", onward)
    # A vehicle's stops follow each other, so only the one before can last until this one is known.
    seq = KeyedSequence(felt, [*SEGMENT_KEY, "vid"], ["known_time", "end_time", "ahead"], chunk_rows=chunk_rows)
    felt = seq.with_previous(["end_time"], 1).result()
    counted_from = F.greatest("known_time", F.col("prev1.end_time") + 1)
    counts = (counted_from <= F.col("end_time")).cast("long")

    def step(time: Column, stop: int, vehicles: Column) -> Column:
        return F.struct(time.alias("time"), F.lit(stop).cast("long").alias("stop"), vehicles.alias(VEHICLES))

    steps = F.array(
        step(F.col("known_time"), 1, F.lit(0).cast("long")),
        step(counted_from, 0, counts),
        step(F.col("end_time") + 1, -1, -counts),
    )
    each = felt.select(*SEGMENT_KEY, "vid", "ahead", F.inline(steps))
    by_distance = [F.sum(F.when(F.col("ahead") == k, F.col("stop")).otherwise(0)).alias(f"ahead_{k}") for k in range(reach + 1)]
    return each.groupBy(*SEGMENT_KEY, "vid", "time").agg(*by_distance, F.sum(VEHICLES).alias(VEHICLES))


def accident_warnings(reports: DataFrame, reach: int = 4, gap: int = 31, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                      run_length: int = RUN_LENGTH) -> DataFrame:
    """Per trip and segment, the first report with another vehicle's known stop at most ``reach`` segments ahead.

    Columns: vid, xway, dir, start_time (the trip's), seg, time (the report's),
    segments_ahead (to the nearest such stop; 0 is the same segment) and
    stopped_vehicles (distinct vehicles with such a stop at that time).
    """
    checkpoint_root(reports.sparkSession)
    clean = clean_reports(reports).select(*REPORT_FIELDS)
    hot = HotKeys(clean, VEHICLE_KEY, chunk_rows)
    stops = known_stops(reports, chunk_rows, run_length, hot).checkpoint()
    steps = stop_steps(stops, reach, chunk_rows).checkpoint()
    values = [c for c in steps.columns if c.startswith("ahead_")] + [VEHICLES]

    segment, place = list(SEGMENT_KEY), [*SEGMENT_KEY, "time"]
    trips = trip_starts(clean, gap, hot, chunk_rows).withColumn("_seen", F.lit(True))
    known = steps.select(*place, "vid", F.struct(*values).alias("step"), F.lit(False).alias("_seen"))
    both = trips.unionByName(known, allowMissingColumns=True)
    # Steps come before the reports of their second.
    order = ["time", "_seen"]
    seq = KeyedSequence(both, segment, order, chunk_rows=chunk_rows, source=clean.select(*place).unionByName(steps.select(*place)))
    for value in values:
        seq = seq.with_running(F.coalesce(f"step.{value}", F.lit(0)), f"all_{value}")
    near = seq.result().where(~F.col("_seen") | (F.col(f"all_{VEHICLES}") > 0))
    own = Window.partitionBy(*segment, "vid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    others = near.select(*place, "vid", "start_time", "_seen", *[
        (F.col(f"all_{v}") - F.coalesce(F.sum(f"step.{v}").over(own), F.lit(0))).alias(v) for v in values
    ])
    nearest = F.coalesce(*[F.when(F.col(f"ahead_{k}") > 0, F.lit(k)) for k in range(reach + 1)])
    warning = F.struct("time", nearest.alias("segments_ahead"), F.col(VEHICLES).alias("stopped_vehicles"))
    first = others.where(F.col("_seen") & (F.col(VEHICLES) > 0)).groupBy(*VEHICLE_KEY, "start_time", "seg").agg(F.min(warning).alias("warning"))
    return first.select(*VEHICLE_KEY, "start_time", "seg", "warning.*")
