"""The three detectors on streaming DataFrames.

* Speed radar: the batch filter and projection, unchanged.
* Zone sessions and average-speed fines: ``session_window`` on event time
  (``timestamp_seconds(time)``) behind a watermark; sessions are emitted
  once, in append mode, after the watermark passes their end.  The end of a
  bounded input is signalled by the end-of-input marker report (see
  :mod:`roadwatch.streaming.replay`).
* Accident reporter: windows of four in delivery order across micro-batches
  need the last three reports of each key, which is keyed state:
  ``applyInPandasWithState`` keeps them (three small arrays per key, never
  expiring, so a run that pauses for an hour still alerts).  Each call sorts
  the key's new rows by the delivery order columns and scans them with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadwatch.operators.detectors import (
    SESSION_GAP,
    SPEED_LIMIT,
    ZONE,
    ZONE_SPEED_LIMIT,
    _pass_times,
)
from roadwatch.operators.detectors import speed_fines as _speed_fines
from roadwatch.operators.reports import clean_reports, complete
from roadwatch.operators.sessions import end_times
from roadwatch.schema import ACCIDENT_COLUMNS, AVERAGE_SPEED_FINE_COLUMNS, REPORT_FIELDS, VEHICLE_KEY
from roadwatch.streaming.replay import is_marker

DEFAULT_LATENESS = "90 minutes"
ZONE_PASS_COLUMNS = (
    "vid", "xway", "dir", "start_time", "end_time", "reports", "segments",
    "avg_spd", "time1", "time2",
)

ALERT_SCHEMA = T.StructType([T.StructField(c, T.IntegerType()) for c in ACCIDENT_COLUMNS])
_WINDOW_FIELDS = ("time", "spd", "lane", "seg", "pos")
# State per key: the last three reports' fields, oldest first.
STATE_SCHEMA = T.StructType(
    [T.StructField(f"last_{f}", T.ArrayType(T.IntegerType())) for f in _WINDOW_FIELDS]
)


def stream_speed_fines(reports: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Speed fines, continuously: stateless, every repeat fined once."""
    return _speed_fines(reports, limit)


def stream_zone_passes(
    reports: DataFrame,
    lateness: str = DEFAULT_LATENESS,
    zone: tuple[int, int] = ZONE,
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Zone sessions, each emitted once after it closes (append mode).

    With ``spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition``
    set (see :data:`roadwatch.session.RECOMMENDED_CONF`), each task merges its
    reports into partial sessions before the shuffle.
    """
    lo, hi = zone
    inside = (
        reports.where((complete() & F.col("seg").between(lo, hi)) | is_marker())
        .withColumn("ts", F.timestamp_seconds("time"))
        .withWatermark("ts", lateness)
    )
    figures = inside.groupBy(*VEHICLE_KEY, F.session_window("ts", f"{gap} seconds")).agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.count(F.lit(1)).alias("reports"),
        F.size(F.collect_set("seg")).cast("int").alias("segments"),
        (F.sum("spd") / F.count(F.lit(1))).alias("avg_spd"),
        *end_times(zone),
        # Dropping the marker must not be a filter on the grouping key: that
        # would be pushed below the watermark and the marker never seen.
        F.max(is_marker()).alias("_marker"),
    )
    return _pass_times(figures).where(~F.col("_marker")).select(*ZONE_PASS_COLUMNS)


def stream_average_speed_fines(
    reports: DataFrame,
    limit: float = ZONE_SPEED_LIMIT,
    lateness: str = DEFAULT_LATENESS,
    zone: tuple[int, int] = ZONE,
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Average-speed fines, each emitted once after its session closes."""
    lo, hi = zone
    passes = stream_zone_passes(reports, lateness, zone, gap)
    return passes.where(
        (F.col("segments") == hi - lo + 1) & (F.col("avg_spd") >= limit)
    ).select(*AVERAGE_SPEED_FINE_COLUMNS)


def _window_alerts(order: Sequence[str]):
    """The stateful function: alerts for one key's new rows, given its last three."""
    order = list(order)

    def scan(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="stable")
        held = state.get if state.exists else tuple([] for _ in _WINDOW_FIELDS)
        cols = {
            f: np.concatenate([np.asarray(held[i], dtype=np.int64), new[f].to_numpy(dtype=np.int64)])
            for i, f in enumerate(_WINDOW_FIELDS)
        }
        n = len(cols["pos"])
        n_held = len(held[0])
        state.update(tuple([int(v) for v in cols[f][-3:]] for f in _WINDOW_FIELDS))
        if n < 4:
            return
        last = np.arange(max(3, n_held), n)
        first = last - 3
        pos = cols["pos"]
        hit = (pos[last] == pos[last - 1]) & (pos[last] == pos[last - 2]) & (pos[last] == pos[first])
        if not hit.any():
            return
        last, first = last[hit], first[hit]

        def differs(j):
            return np.logical_or.reduce(
                [cols[f][j] != cols[f][first] for f in ("time", "spd", "lane", "seg")]
            )

        t = cols["time"]
        time2 = np.where(
            differs(last), t[last],
            np.where(differs(last - 1), t[last - 1], np.where(differs(last - 2), t[last - 2], t[first])),
        )
        vid, xway, dir_ = key
        yield pd.DataFrame(
            {
                "time1": t[first].astype(np.int32),
                "time2": time2.astype(np.int32),
                "vid": np.full(len(first), vid, dtype=np.int32),
                "xway": np.full(len(first), xway, dtype=np.int32),
                "seg": cols["seg"][first].astype(np.int32),
                "dir": np.full(len(first), dir_, dtype=np.int32),
                "pos": pos[first].astype(np.int32),
            }
        )

    return scan


def stream_accidents(reports: DataFrame, order: Sequence[str] = ("arrival",)) -> DataFrame:
    """Accident alerts over windows of four in delivery order, continuously.

    ``order`` names the columns that give delivery order inside a
    micro-batch; micro-batches themselves arrive in delivery order.
    """
    rows = clean_reports(reports).select(*REPORT_FIELDS, *order)
    return rows.groupBy(*VEHICLE_KEY).applyInPandasWithState(
        _window_alerts(order), ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
