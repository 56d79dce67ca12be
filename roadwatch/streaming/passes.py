"""Zone sessions and average-speed fines on a stream, with the open sessions kept in a table.

Spark's keyed state opens and commits a store for every shuffle partition in every
micro-batch, which takes longer than the work itself where deliveries are small.
Here the open sessions are carried from one micro-batch to the next, one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.detectors import SESSION_GAP, ZONE, ZONE_SPEED_LIMIT, _pass_times, fined_passes
from roadwatch.operators.reports import complete
from roadwatch.operators.sessions import end_times
from roadwatch.schema import AVERAGE_SPEED_FINE_COLUMNS, VEHICLE_KEY
from roadwatch.sources.csv_sink import average_speed_fine_lines
from roadwatch.streaming.carried import CarriedStream, Keep
from roadwatch.streaming.detectors import DEFAULT_LATENESS, ZONE_PASS_COLUMNS
from roadwatch.streaming.replay import is_marker

END_TIMES = {"_first_low": F.min, "_last_low": F.max, "_first_high": F.min, "_last_high": F.max}
OPEN_PASSES = "vid int, xway int, dir int, start_time int, end_time int, reports bigint, spd_sum bigint, " + ", ".join(f"{c} int" for c in END_TIMES) + ", newest int"
SEGMENT_BITS = 64


def carried_passes(reports: DataFrame, output_dir: str, checkpoint_dir: str, lateness: str = DEFAULT_LATENESS,
                   zone: tuple[int, int] = ZONE, gap: int = SESSION_GAP, fines_over: float | None = None,
                   lines_as: str | None = None) -> CarriedStream:
    """Zone sessions, written once each as ``passes`` after they close; with ``fines_over``, the ``fines`` among them.

    A session closes when the newest zone report is ``lateness`` past its end, which is
    ``gap`` seconds after its last report.  A report whose own session would have ended
    by then is late and dropped.  With ``lines_as``, the fines are written as CSV lines under that name.
    """
    inside = complete() & F.col("seg").between(*zone)
    # One bit for each segment seen, in as many longs as the zone needs.
    seen = {f"seen{n}": first for n, first in enumerate(range(zone[0], zone[1] + 1, SEGMENT_BITS))}
    bits = {c: F.when(F.col("seg").between(first, first + SEGMENT_BITS - 1), F.expr(f"shiftleft(1L, seg - {first})")).otherwise(0) for c, first in seen.items()}
    reports = reports.where(inside | is_marker()).select(*VEHICLE_KEY, "time", "seg", "spd")

    def ended(last: str, newest: int | None) -> Column:
        if newest is None:
            return F.lit(False)
        clock = F.timestamp_seconds(F.lit(newest)) - F.lit(lateness).cast("interval")
        return F.timestamp_seconds(F.col(last).cast("long") + gap) <= clock

    def step(rows: DataFrame, carried: DataFrame, keep: Keep) -> tuple[dict[str, DataFrame], DataFrame]:
        rows = keep(rows)
        clocks = rows.select("time").unionByName(carried.select("newest"), allowMissingColumns=True)
        latest, before = clocks.agg(F.max("time"), F.max("newest")).first()
        newest = max((t for t in (latest, before) if t is not None), default=None)
        # A unit that floods the feed sends one row per second.
        new = rows.where(~is_marker() & ~ended("time", before)).groupBy(*VEHICLE_KEY, "time").agg(
            F.count("*").alias("reports"), F.sum("spd").alias("spd_sum"), *[F.bit_or(b).alias(c) for c, b in bits.items()], *end_times(zone)
        ).withColumns({"start_time": F.col("time"), "end_time": F.col("time")}).drop("time")
        both = new.unionByName(carried.where("vid is not null").drop("newest"))
        # An open session lasts from its first report to the gap after its last one.
        lasting = F.make_interval(secs=F.col("end_time").cast("long") - F.col("start_time") + gap)
        merged = keep(both.groupBy(*VEHICLE_KEY, F.session_window(F.timestamp_seconds("start_time"), lasting)).agg(
            F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("reports").alias("reports"), F.sum("spd_sum").alias("spd_sum"),
            *[F.bit_or(c).alias(c) for c in seen], *[f(c).alias(c) for c, f in END_TIMES.items()],
        ).drop("session_window"))
        figures = {"segments": sum((F.bit_count(c) for c in seen), F.lit(0)).cast("int"), "avg_spd": F.col("spd_sum") / F.col("reports")}
        passes = _pass_times(merged.where(ended("end_time", newest)).withColumns(figures)).select(*ZONE_PASS_COLUMNS)
        # One more row keeps the clock, even when no session is open.
        clock = rows.sparkSession.createDataFrame([(None,)], "vid int")
        held = merged.where(~ended("end_time", newest)).unionByName(clock, allowMissingColumns=True)
        held = held.withColumn("newest", F.lit(newest).cast("int"))
        if fines_over is None:
            return {"passes": passes}, held
        fines = fined_passes(passes, fines_over, zone).select(*AVERAGE_SPEED_FINE_COLUMNS)
        return {lines_as: average_speed_fine_lines(fines)} if lines_as else {"fines": fines}, held

    return CarriedStream(reports, step, ", ".join([OPEN_PASSES, *(f"{c} bigint" for c in seen)]), output_dir, checkpoint_dir, "text" if lines_as else "parquet")


def carried_fines(reports: DataFrame, output_dir: str, checkpoint_dir: str, lateness: str = DEFAULT_LATENESS,
                  limit: float = ZONE_SPEED_LIMIT, lines_as: str | None = None) -> CarriedStream:
    """Average-speed ``fines``, written once each after their session closes."""
    return carried_passes(reports, output_dir, checkpoint_dir, lateness, fines_over=limit, lines_as=lines_as)
