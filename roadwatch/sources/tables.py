"""Readers for the stored tables (one Parquet dataset each).

Each table is read with its declared schema, so no job runs to discover it
and a column of an unexpected type fails at read time rather than later.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadwatch.schema import DELIVERED_REPORT_SCHEMA, REPORT_FILE_SCHEMA, REPORT_LINE_SCHEMA

POSITION_REPORTS = "position_reports"
REPORT_LINES = "report_lines"
REPORT_FILES = "report_files"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """A stored table; with ``schema`` the reader skips schema discovery."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def position_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reports: time, vid, spd, xway, lane, dir, seg, pos, arrival, batch."""
    return read_table(spark, tables_dir, POSITION_REPORTS, DELIVERED_REPORT_SCHEMA)


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw delivered lines: line_id, file_id, line_no, line."""
    return read_table(spark, tables_dir, REPORT_LINES, REPORT_LINE_SCHEMA)


def report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files: file_id, path, modified_at."""
    return read_table(spark, tables_dir, REPORT_FILES, REPORT_FILE_SCHEMA)
