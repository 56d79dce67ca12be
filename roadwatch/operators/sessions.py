"""Gap sessions: a key's reports cut wherever two consecutive times differ by
more than the gap.

Reports are first pre-aggregated per (key, time, seg), so that a flood of
reports at one second becomes one row before any shuffle, and the session
cut only needs the previous time.  The ordered scan is a
:class:`~roadwatch.operators.sequence.KeyedSequence`, which splits hot keys.
Session figures are then a plain grouped aggregation with map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.sequence import DEFAULT_CHUNK_ROWS, HotKeys, KeyedSequence
from roadwatch.schema import VEHICLE_KEY

SESSION = "session"


def number_sessions(
    reports: DataFrame,
    gap: int,
    keys: Sequence[str] = VEHICLE_KEY,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    hot: HotKeys | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Per (key, time, seg) cells with a ``session`` number per key.

    Returns ``keys, time, seg, n, spd_sum, session``: ``n`` reports at that
    second and segment with speeds summing to ``spd_sum``.  A session starts
    at a key's first report and wherever the time exceeds the previous
    report's time by more than ``gap`` seconds; reports at the same second
    always share a session.  ``extra`` holds further aggregates per cell.
    """
    keys = list(keys)
    cells = reports.groupBy(*keys, "time", "seg").agg(
        F.count(F.lit(1)).alias("n"), F.sum("spd").alias("spd_sum"), *extra
    )
    seq = KeyedSequence(cells, keys, ["time", "seg"], chunk_rows=chunk_rows, source=reports, hot=hot)
    seq = seq.with_previous(["time"], 1)
    starts = (
        F.col("prev1").isNull() | (F.col("time") - F.col("prev1.time") > F.lit(gap))
    ).cast("int")
    seq = seq.with_running(starts, SESSION)
    return seq.result().drop("prev1")


def trip_starts(reports: DataFrame, gap: int, hot: HotKeys, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """(vehicle key, time, seg, start_time) of the reports, with the start of the trip (gap session) each belongs to.

    Reports of hot vehicles are collapsed to one per second and segment; all others are shuffled once.
    """
    rows = reports.select(*VEHICLE_KEY, "time", "seg")

    def started(some: DataFrame, among: HotKeys) -> DataFrame:
        seq = KeyedSequence(some, VEHICLE_KEY, ["time", "seg"], chunk_rows=chunk_rows, hot=among).with_previous(["time"], 1)
        starts = F.col("prev1").isNull() | (F.col("time") - F.col("prev1.time") > F.lit(gap))
        return seq.with_running(F.when(starts, F.col("time")), "start_time", how="max").result().drop("prev1")

    if not hot.n_keys:
        return started(rows, hot)
    flooding, others = hot.apart(rows)
    return started(others, hot.without_any()).unionByName(started(flooding.distinct(), hot))


def end_times(ends: tuple[int, int]) -> list[Column]:
    """First and last report times in the two end segments of a zone."""
    times = [F.when(F.col("seg") == seg, F.col("time")) for seg in ends]
    return [f(t).alias(f"_{name}_{end}") for end, t in zip(("low", "high"), times) for name, f in (("first", F.min), ("last", F.max))]


def session_figures(cells: DataFrame, keys: Sequence[str] = VEHICLE_KEY, ends: tuple[int, int] = (52, 56),
                    extra: Sequence[Column] = ()) -> DataFrame:
    """One row per session: bounds, size, coverage and mean speed.

    ``avg_spd`` is the plain mean of the reported speeds over all the
    session's reports, unrounded.  ``extra`` holds further aggregates per session.
    """
    keys = list(keys)
    return cells.groupBy(*keys, SESSION).agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.sum("n").alias("reports"),
        F.count_distinct("seg").cast("int").alias("segments"),
        (F.sum("spd_sum") / F.sum("n")).alias("avg_spd"),
        *end_times(ends),
        *extra,
    )


def sessions(
    reports: DataFrame,
    gap: int = 31,
    keys: Sequence[str] = VEHICLE_KEY,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    hot: HotKeys | None = None,
    ends: tuple[int, int] = (52, 56),
) -> DataFrame:
    """Gap sessions of clean reports with their figures (internal columns
    ``_first_low`` etc., the times in the segments ``ends``, are kept for the
    zone control)."""
    return session_figures(number_sessions(reports, gap, keys, chunk_rows, hot), keys, ends)
