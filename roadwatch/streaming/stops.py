"""Stopped vehicles on a stream: stops written when they end, and accident alerts.

Both carry a table from one micro-batch to the next, so that one vehicle's reports
can be split over tasks, and both can forget vehicles that fell silent, so that a
job running for months keeps bounded state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.accidents import RUN_LENGTH, WINDOW_FIELDS, accidents_arrival_order, ends_window, window_alerts
from roadwatch.operators.reports import clean_reports
from roadwatch.operators.sequence import DEFAULT_CHUNK_ROWS, HotKeys, KeyedSequence
from roadwatch.schema import REPORT_FIELDS, VEHICLE_KEY
from roadwatch.sources.csv_sink import accident_lines
from roadwatch.streaming.carried import CarriedStream, Keep

STOP_COLUMNS = ("arrival", *VEHICLE_KEY, "pos", "seg", "start_time", "last_time", "reports", "outcome")
FIRST_OF_ALL = -(2**63) + RUN_LENGTH
OPEN_STOPS = "arrival bigint, vid int, xway int, dir int, pos int, seg int, start_time int, last_time int, reports bigint, newest int"


def stops(reports: DataFrame, output_dir: str, checkpoint_dir: str, silence: int | None,
          run_length: int = RUN_LENGTH, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> CarriedStream:
    """Each stretch of at least ``run_length`` reports at one position, in arrival order; written once, as ``stops``.

    A stop ends when the vehicle reports another position (``moved``), or when its
    latest time is more than ``silence`` seconds before the newest time of any
    vehicle (``silent``).  Silent vehicles are forgotten; a later report starts anew.
    """

    def step(rows: DataFrame, carried: DataFrame, keep: Keep) -> tuple[dict[str, DataFrame], DataFrame]:
        clean = clean_reports(keep(rows))
        times = clean.select("time").unionByName(carried.select(F.col("newest").alias("time")))
        newest = F.lit(times.agg(F.max("time")).first()[0]).cast("int")
        new = clean.select("arrival", *VEHICLE_KEY, "pos", "seg", F.col("time").alias("start_time"), F.col("time").alias("last_time"), F.lit(1).cast("long").alias("reports"))
        # An open stop stands for its reports: one row, ahead of the vehicle's new ones.
        both = new.unionByName(carried.where("vid is not null").drop("newest"))
        seq = KeyedSequence(both, VEHICLE_KEY, ["arrival"], chunk_rows=chunk_rows).with_previous(["pos"], 1)
        starts = (F.col("prev1").isNull() | (F.col("prev1.pos") != F.col("pos"))).cast("int")
        runs = seq.with_running(starts, "_run").result().groupBy(*VEHICLE_KEY, "_run").agg(
            F.min(F.struct("arrival", "pos", "seg", "start_time")).alias("_first"), F.max("last_time").alias("last_time"), F.sum("reports").alias("reports")
        )
        latest = runs.groupBy(*VEHICLE_KEY).agg(F.max("_run").alias("_run")).withColumn("_open", F.lit(True))
        silent = F.lit(False) if silence is None else F.col("last_time") < newest - silence
        outcome = F.when(F.col("_open").isNull(), "moved").when(silent, "silent")
        judged = keep(runs.join(latest, [*VEHICLE_KEY, "_run"], "left").select("_first.*", *VEHICLE_KEY, "last_time", "reports", outcome.alias("outcome")))
        ended = judged.where(F.col("outcome").isNotNull() & (F.col("reports") >= run_length)).select(*STOP_COLUMNS)
        # One more row keeps the clock, even when no vehicle is left.
        clock = rows.sparkSession.createDataFrame([(None,)], "vid int")
        held = judged.where("outcome is null").drop("outcome").unionByName(clock, allowMissingColumns=True)
        return {"stops": ended}, held.withColumn("newest", newest)

    return CarriedStream(reports, step, OPEN_STOPS, output_dir, checkpoint_dir)


def open_stops(carried: DataFrame, run_length: int = RUN_LENGTH) -> DataFrame:
    """The stops that had not ended when the stream did."""
    return carried.where(F.col("vid").isNotNull() & (F.col("reports") >= run_length)).withColumn("outcome", F.lit("open")).select(*STOP_COLUMNS)


def split_accidents(reports: DataFrame, output_dir: str, checkpoint_dir: str, silence: int | None = None,
                    chunk_rows: int = DEFAULT_CHUNK_ROWS, lines_as: str | None = None,
                    order: Sequence[str] = ("arrival",)) -> CarriedStream:
    """Accident ``alerts`` in arrival order, with a hot vehicle's reports split over tasks.

    ``order`` names the columns that give arrival order inside a micro-batch, the first
    of them a long.  Up to three last reports of each vehicle are carried on.  With ``silence``, those
    more than so many seconds before the newest of the micro-batch are forgotten.
    With ``lines_as``, the alerts are written as CSV lines under that name.
    """
    reports = clean_reports(reports).select(*REPORT_FIELDS, *order)

    def step(rows: DataFrame, carried: DataFrame, keep: Keep) -> tuple[dict[str, DataFrame], DataFrame]:
        # Three reports make no window of four, so every window ends in a new report.
        both = rows.unionByName(carried)
        size, newest = both.agg(F.count("*"), F.max("time")).first()
        hot = HotKeys(both, VEHICLE_KEY, chunk_rows, rows=size)
        if hot.n_keys:
            both = keep(both)
            place = F.row_number().over(Window.partitionBy(*VEHICLE_KEY).orderBy(*[F.desc(c) for c in order]))
            latest = both.withColumn("_place", place).where(F.col("_place") < RUN_LENGTH)
            alerts = accidents_arrival_order(both, chunk_rows, hot, order)
        else:
            # One order of the reports gives both the alerts and what each vehicle carries on.
            seq = KeyedSequence(both, VEHICLE_KEY, order, chunk_rows=chunk_rows, hot=hot).with_previous(WINDOW_FIELDS, RUN_LENGTH - 1)
            onwards = seq.window().rowsBetween(0, RUN_LENGTH - 1)
            # Once a vehicle has moved, no window of its later reports can use those before.
            stayed = F.min("pos").over(onwards) == F.max("pos").over(onwards)
            placed = seq.result().withColumns({"_place": F.count("*").over(onwards), "_stayed": stayed})
            carry = F.col("_stayed") & (F.col("_place") < RUN_LENGTH)
            needed = keep(placed.where(ends_window() | carry))
            alerts = window_alerts(needed)
            latest = needed.where(carry).select(*both.columns, "_place")
        # Carried reports come before whatever lands later.
        latest = latest.withColumn(order[0], F.lit(FIRST_OF_ALL) - F.col("_place")).drop("_place")
        if silence is not None:
            latest = latest.where(F.col("time") >= F.lit(newest).cast("int") - silence)
        return {lines_as: accident_lines(alerts)} if lines_as else {"alerts": alerts}, latest

    return CarriedStream(reports, step, reports.schema, output_dir, checkpoint_dir, "text" if lines_as else "parquet")
