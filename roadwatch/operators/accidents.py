"""The accident reporter: vehicles that keep reporting the same position.

Per vehicle, highway and direction, every report with at least three
predecessors forms a window of four; when all four share ``pos`` the window
is an alert (time1, time2, vid, xway, seg, dir, pos).  A run of n equal
positions gives n - 3 overlapping alerts.

Event-time order (the default) sorts a key's reports by time, pos, seg,
lane, spd.  Reports equal in all eight fields are interchangeable there, so
they are first collapsed to one row with a ``copies`` count: a unit flooding
the feed with one report becomes a single row before the shuffle.  Windows
of four that lie inside one group of copies are counted arithmetically
(``copies - 3`` alerts); windows that cross groups only see each group's
last three copies, so each group is replayed at most three times through an
ordered look-back.

Arrival order follows delivery (the ``arrival`` column), the order a live
stream sees; there ``time2`` is the time of the last report in the window
that differs from the first in some field, or time1 when none does.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.reports import clean_reports
from roadwatch.operators.sequence import DEFAULT_CHUNK_ROWS, HotKeys, KeyedSequence
from roadwatch.schema import ACCIDENT_COLUMNS, REPORT_FIELDS, VEHICLE_KEY

RUN_LENGTH = 4
EVENT_ORDER = ("time", "pos", "seg", "lane", "spd")
# What an alert takes from the reports of its window.
WINDOW_FIELDS = ("time", "spd", "lane", "seg", "pos")
# Copies of one alert are written out in blocks of this many rows per task.
EXPAND_BLOCK = 100_000


def distinct_reports(reports: DataFrame) -> DataFrame:
    """Clean reports collapsed to one row per distinct report, with ``copies``."""
    return clean_reports(reports).groupBy(*REPORT_FIELDS).agg(
        F.count(F.lit(1)).alias("copies")
    )


def _ordered(distinct: DataFrame, chunk_rows: int, source: DataFrame,
             hot: HotKeys | None) -> KeyedSequence:
    return KeyedSequence(distinct, VEHICLE_KEY, list(EVENT_ORDER), chunk_rows=chunk_rows,
                         source=source, hot=hot)


def _starts_run() -> Column:
    return F.col("prev1").isNull() | (F.col("prev1.pos") != F.col("pos"))


def _from_runs(reports: DataFrame, chunk_rows: int, hot: HotKeys | None, figures: Callable[[KeyedSequence], DataFrame]) -> DataFrame:
    """``figures`` of the reports in event order, with the number (``_run``) of their stretch at one position.

    Hot vehicles are taken apart.  Only their repeated reports are collapsed first; all
    others are shuffled once, by vehicle, and stay there while their runs are summed up.
    """
    clean = clean_reports(reports).select(*REPORT_FIELDS)
    if hot is None or not hot.fits(VEHICLE_KEY, chunk_rows):
        hot = HotKeys(clean, VEHICLE_KEY, chunk_rows)

    def numbered(rows: DataFrame, among: HotKeys) -> DataFrame:
        seq = _ordered(rows, chunk_rows, clean, among)
        return figures(seq.with_previous(["pos"], 1).with_running(_starts_run().cast("int"), "_run"))

    once = F.lit(1).cast("long")
    if not hot.n_keys:
        return numbered(clean.withColumn("copies", once), hot)
    flooding, others = hot.apart(clean)
    return numbered(others.withColumn("copies", once), hot.without_any()).unionByName(numbered(distinct_reports(flooding), hot))


def _position_runs(reports: DataFrame, chunk_rows: int, hot: HotKeys | None,
                   figures: Callable[[DataFrame, bool], DataFrame]) -> DataFrame:
    """``figures`` of every maximal stretch of reports at one position, numbered (``_run``) per vehicle, highway and direction.

    It is told whether the stretches are those of hot vehicles.
    """
    first = F.min(F.struct(*[F.col(c) for c in EVENT_ORDER]))
    return _from_runs(reports, chunk_rows, hot, lambda seq: figures(seq.result().groupBy(*VEHICLE_KEY, "_run").agg(
        first.alias("_first"),
        F.max("time").alias("end_time"),
        F.sum("copies").alias("reports"),
    ), seq.split))


def known_stops(reports: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                run_length: int = RUN_LENGTH, hot: HotKeys | None = None) -> DataFrame:
    """When each stopped run is known: from its ``run_length``-th report to its last.

    Columns: vid, xway, dir, seg (first report's), known_time, end_time.
    """

    def known(seq: KeyedSequence) -> DataFrame:
        seq = seq.with_running("copies", "_seen")
        seq = seq.with_running(F.when(_starts_run(), F.col("_seen") - F.col("copies")), "_before", how="max")
        enough = F.col("_seen") - F.col("_before") >= run_length
        return seq.result().groupBy(*VEHICLE_KEY, "_run").agg(
            F.min(F.struct(*[F.col(c) for c in EVENT_ORDER])).alias("_first"),
            F.min(F.when(enough, F.col("time"))).alias("known_time"),
            F.max("time").alias("end_time"),
        )

    runs = _from_runs(reports, chunk_rows, hot, known)
    return runs.where("known_time is not null").select(*VEHICLE_KEY, F.col("_first.seg").alias("seg"), "known_time", "end_time")


def stopped_runs(reports: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                 run_length: int = RUN_LENGTH, hot: HotKeys | None = None) -> DataFrame:
    """Stretches of at least ``run_length`` consecutive reports at one position.

    Columns: vid, xway, dir, pos, seg (first report's), start_time, end_time,
    reports (repeats counted), alerts (= reports - run_length + 1).
    """
    return (
        _position_runs(reports, chunk_rows, hot, lambda runs, _: runs.where(F.col("reports") >= run_length))
        .select(
            "vid", "xway", "dir",
            F.col("_first.pos").alias("pos"),
            F.col("_first.seg").alias("seg"),
            F.col("_first.time").alias("start_time"),
            "end_time",
            "reports",
            (F.col("reports") - (run_length - 1)).alias("alerts"),
        )
    )


def accident_clearance(reports: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                       run_length: int = RUN_LENGTH, hot: HotKeys | None = None) -> DataFrame:
    """How long after each stopped run the vehicle next reports another position.

    Columns: vid, xway, dir, pos, start_time, end_time, clearance (seconds; null
    when no report follows on that highway and direction).
    """

    def with_next(runs: DataFrame, hot: bool) -> DataFrame:
        # Runs are maximal, so the next report is the first one of the next run.
        if not hot:
            in_order = Window.partitionBy(*VEHICLE_KEY).orderBy("_run")
            return runs.select("*", F.lead("_first.time").over(in_order).alias("_next")).where(F.col("reports") >= run_length)
        following = runs.select(*VEHICLE_KEY, (F.col("_run") - 1).alias("_run"), F.col("_first.time").alias("_next"))
        return runs.where(F.col("reports") >= run_length).join(following, [*VEHICLE_KEY, "_run"], "left")

    return _position_runs(reports, chunk_rows, hot, with_next).select(
        *VEHICLE_KEY,
        F.col("_first.pos").alias("pos"),
        F.col("_first.time").alias("start_time"),
        "end_time",
        (F.col("_next") - F.col("end_time")).alias("clearance"),
    )


def accident_counts(reports: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                    hot: HotKeys | None = None) -> DataFrame:
    """Event-order alerts in counted form: rows of the seven alert columns
    with ``copies``.  One alert may appear on more than one row (a window
    inside a group of identical reports and one across groups can give the
    same row); consumers sum ``copies``, which is why no extra shuffle
    merges them here."""
    distinct = distinct_reports(reports)
    lookback = RUN_LENGTH - 1
    # Windows inside one group of identical reports: copies - 3 of them.
    inside = distinct.where(F.col("copies") > lookback).select(
        F.col("time").alias("time1"), F.col("time").alias("time2"),
        "vid", "xway", "seg", "dir", "pos",
        (F.col("copies") - lookback).alias("copies"),
    )
    # Windows across groups: replay each group at most three times.
    capped = distinct.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.least(F.col("copies"), F.lit(lookback)).cast("int")))
    ).drop("copies")
    seq = KeyedSequence(
        capped, VEHICLE_KEY, [*EVENT_ORDER, "_copy"], chunk_rows=chunk_rows,
        source=clean_reports(reports), hot=hot,
    ).with_previous(["time", "pos", "seg"], lookback)
    rows = seq.result()
    same = F.lit(True)
    for j in range(1, lookback + 1):
        same = same & F.col(f"prev{j}").isNotNull() & (F.col(f"prev{j}.pos") == F.col("pos"))
    first = f"prev{lookback}"
    across = rows.where(same).select(
        F.col(f"{first}.time").alias("time1"), F.col("time").alias("time2"),
        "vid", "xway", F.col(f"{first}.seg").alias("seg"), "dir", "pos",
        F.lit(1).cast("long").alias("copies"),
    )
    return inside.unionByName(across)


def expand_copies(counted: DataFrame, copies: str = "copies", block: int = EXPAND_BLOCK) -> DataFrame:
    """One row per copy.  Large counts are first split into blocks that are
    spread over tasks, so no task writes one huge group alone."""
    cols = [c for c in counted.columns if c != copies]
    blocks = counted.withColumn(
        "_blk", F.explode(F.sequence(F.lit(0), ((F.col(copies) - 1) / block).cast("long")))
    ).withColumn("_in_blk", F.least(F.lit(block), F.col(copies) - F.col("_blk") * block))
    spread = blocks.repartition(*[F.col(c) for c in cols], F.col("_blk"))
    return spread.withColumn(
        "_i", F.explode(F.sequence(F.lit(1), F.col("_in_blk").cast("int")))
    ).select(*cols)


def accidents(reports: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
              hot: HotKeys | None = None) -> DataFrame:
    """Event-order alerts: time1, time2, vid, xway, seg, dir, pos, one row per alert."""
    return expand_copies(accident_counts(reports, chunk_rows, hot)).select(*ACCIDENT_COLUMNS)


def accidents_arrival_order(reports: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                            hot: HotKeys | None = None, order: Sequence[str] = ("arrival",)) -> DataFrame:
    """Alerts over windows of four in delivery order, which the ``order`` columns give."""
    clean = clean_reports(reports).select(*REPORT_FIELDS, *order)
    seq = KeyedSequence(clean, VEHICLE_KEY, order, chunk_rows=chunk_rows, hot=hot)
    return window_alerts(seq.with_previous(WINDOW_FIELDS, RUN_LENGTH - 1).result())


def ends_window() -> Column:
    """Whether a report and the previous three, ``prev1`` to ``prev3``, are at one position."""
    same = F.lit(True)
    for j in range(1, RUN_LENGTH):
        same = same & F.col(f"prev{j}").isNotNull() & (F.col(f"prev{j}.pos") == F.col("pos"))
    return same


def window_alerts(rows: DataFrame) -> DataFrame:
    """The alerts of reports in delivery order that have their previous three as ``prev1`` to ``prev3``."""
    lookback = RUN_LENGTH - 1
    first = F.col(f"prev{lookback}")
    current = F.struct(*[F.col(f) for f in WINDOW_FIELDS])
    # Later window members, last first; vid, xway and dir are equal by key.
    later = [current] + [F.col(f"prev{j}") for j in range(1, lookback)]
    time2 = F.coalesce(*[F.when(m != first, m["time"]) for m in later], first["time"])
    return rows.where(ends_window()).select(
        first["time"].alias("time1"), time2.alias("time2"),
        "vid", "xway", first["seg"].alias("seg"), "dir", first["pos"].alias("pos"),
    )
