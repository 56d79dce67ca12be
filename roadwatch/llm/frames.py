"""Helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.session import checkpoint_root, work_folder


def snapshot(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that lost executors cost nothing."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def sized_broadcast(small: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """A snapshot of ``small`` for a join: broadcast if it has at most ``max_rows``, else left to the planner."""
    kept = snapshot(small)
    return F.broadcast(kept) if kept.count() <= max_rows else kept


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like ``snapshot``, as a Parquet table in a new work folder: smaller on disk, for large intermediate tables."""
    folder = work_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
