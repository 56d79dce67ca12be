"""The speed radar and the average-speed control.

Both take typed position reports (a batch or a streaming DataFrame for the
radar; batch for the zone control, whose streaming form lives in
``roadwatch.streaming``) and ignore reports with a null field.  No range is
checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.reports import clean_reports
from roadwatch.operators.sequence import DEFAULT_CHUNK_ROWS, HotKeys
from roadwatch.operators.sessions import number_sessions, sessions
from roadwatch.schema import (
    AVERAGE_SPEED_FINE_COLUMNS,
    REPORT_FIELDS,
    SPEED_FINE_COLUMNS,
    VEHICLE_KEY,
)

SPEED_LIMIT = 90          # mph; a report is fined when strictly above it
ZONE = (52, 56)           # average-speed control zone, segments inclusive
ZONE_SPEED_LIMIT = 60     # mph; a pass is fined when its mean is at least this
SESSION_GAP = 31          # seconds; a larger gap between reports ends a session


def speed_fines(reports: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """One fine per report with ``spd > limit``: time, vid, xway, seg, dir, spd.

    Every repeat of a report is fined again; ramps count.  A filter and a
    projection, so it pushes down to the scan and works on streams as is.
    """
    return clean_reports(reports).where(F.col("spd") > limit).select(*SPEED_FINE_COLUMNS)


def zone_reports(reports: DataFrame, zone: tuple[int, int] = ZONE) -> DataFrame:
    """Reports inside the control zone, ``seg`` as reported; arrival kept."""
    lo, hi = zone
    cols = ["arrival", *REPORT_FIELDS] if "arrival" in reports.columns else list(REPORT_FIELDS)
    return clean_reports(reports).where(F.col("seg").between(lo, hi)).select(*cols)


def _pass_times(figures: DataFrame) -> DataFrame:
    """time1/time2 of a zone pass from its first and last times in the zone's end segments.

    Eastbound (dir 0) takes the earliest report in the low end and the latest in the high end;
    westbound (dir 1) the latest in the low end and the earliest in the high end; any other
    direction the earliest in each.  Both are null when either end is missing.
    """
    dir_ = F.col("dir")
    low = F.when(dir_ == 1, F.col("_last_low")).otherwise(F.col("_first_low"))
    high = F.when(dir_ == 0, F.col("_last_high")).otherwise(F.col("_first_high"))
    both = low.isNotNull() & high.isNotNull()
    return figures.withColumn("time1", F.when(both, F.least(low, high))).withColumn(
        "time2", F.when(both, F.greatest(low, high))
    )


def zone_passes(
    reports: DataFrame,
    zone: tuple[int, int] = ZONE,
    gap: int = SESSION_GAP,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """One row per session of a vehicle inside the zone.

    Columns: vid, xway, dir, start_time, end_time, reports, segments,
    avg_spd, time1, time2.  Sessions form after the zone filter.
    """
    inside = zone_reports(reports, zone).select(*REPORT_FIELDS)
    figures = _pass_times(sessions(inside, gap, VEHICLE_KEY, chunk_rows, hot, zone))
    return figures.select(
        "vid", "xway", "dir", "start_time", "end_time", "reports", "segments",
        "avg_spd", "time1", "time2",
    )


def average_speed_fines(
    reports: DataFrame,
    limit: float = ZONE_SPEED_LIMIT,
    zone: tuple[int, int] = ZONE,
    gap: int = SESSION_GAP,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """One fine per zone session that saw every zone segment with mean speed >= limit.

    Columns: time1, time2, vid, xway, dir, avg_spd.  Touching both ends is
    not enough: all segments of the zone must report.
    """
    return fined_passes(zone_passes(reports, zone, gap, chunk_rows, hot), limit, zone).select(
        *AVERAGE_SPEED_FINE_COLUMNS
    )


def complete_passes(passes: DataFrame, zone: tuple[int, int] = ZONE) -> DataFrame:
    """Zone sessions that reported from every segment of the zone."""
    lo, hi = zone
    return passes.where(F.col("segments") == hi - lo + 1)


def fined_passes(passes: DataFrame, limit: float = ZONE_SPEED_LIMIT,
                 zone: tuple[int, int] = ZONE) -> DataFrame:
    return complete_passes(passes, zone).where(F.col("avg_spd") >= limit)


def incomplete_zone_passes(
    reports: DataFrame,
    zone: tuple[int, int] = ZONE,
    gap: int = SESSION_GAP,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Zone sessions missing a segment, which the control leaves out.

    Columns: vid, xway, dir, start_time, end_time, reports, segments_seen
    (the distinct segments reported, ascending).
    """
    lo, hi = zone
    inside = zone_reports(reports, zone).select(*REPORT_FIELDS)
    # Few distinct segments per session (at most the zone's width), so the
    # set is a small per-group aggregate.
    cells = number_sessions(inside, gap, VEHICLE_KEY, chunk_rows)
    return (
        cells.groupBy(*VEHICLE_KEY, "session")
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.sum("n").alias("reports"),
            F.array_sort(F.collect_set("seg")).alias("segments_seen"),
        )
        .where(F.size("segments_seen") < hi - lo + 1)
        .select("vid", "xway", "dir", "start_time", "end_time", "reports", "segments_seen")
    )


def vehicle_sessions(
    reports: DataFrame,
    gap: int = SESSION_GAP,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Trips: each vehicle's reports per highway and direction, cut at gaps
    over ``gap`` seconds, over all segments.

    Columns: vid, xway, dir, start_time, end_time, reports, segments, avg_spd.
    """
    figures = sessions(clean_reports(reports).select(*REPORT_FIELDS), gap, VEHICLE_KEY, chunk_rows)
    return figures.select(
        "vid", "xway", "dir", "start_time", "end_time", "reports", "segments", "avg_spd"
    )
