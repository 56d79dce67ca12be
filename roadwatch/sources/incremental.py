"""Incremental ingest: each run reads only files that landed since the last.

A run compares the delivered files with the log of ingested files
(anti-join on ``file_id``), validates the lines of the new files only, and
writes accepted reports and rejects into run-specific folders of the typed
table and the quarantine table (``run=<id>``).  Appending the run's file ids
to the log is the commit: readers only see runs recorded in the log, so a
run that dies half way leaves nothing visible, and its files are simply
picked up again by the next run.  A run with nothing new writes nothing.
"""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadwatch.sources.ingest import (
    accepted_reports,
    classify_lines,
    rejected_lines,
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("run", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

TYPED_SCHEMA = (
    "line_id bigint, time int, vid int, spd int, xway int, lane int, dir int, seg int, pos int"
)
QUARANTINE_SCHEMA = "line_id bigint, file_id bigint, line_no int, line string, reason string"


class IncrementalIngest:
    """Typed table, quarantine and file log under one ``root`` folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log_path = os.path.join(root, "ingested_files")
        self.typed_path = os.path.join(root, "reports")
        self.quarantine_path = os.path.join(root, "quarantine")

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def ingested_files(self) -> DataFrame:
        if self._exists(self.log_path):
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        return self.spark.createDataFrame([], LOG_SCHEMA)

    def run(self, lines: DataFrame, files: DataFrame) -> int:
        """Ingest the lines of files not ingested before; returns how many
        files this run took."""
        new_files = files.select("file_id").join(self.ingested_files(), "file_id", "left_anti")
        # The file list of one run is small (one row per landed file).
        new_ids = [r.file_id for r in new_files.collect()]
        if not new_ids:
            return 0
        run_id = uuid.uuid4().hex
        todo = self.spark.createDataFrame([(i,) for i in new_ids], "file_id long")
        classified = (
            classify_lines(lines.join(todo, "file_id", "left_semi"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            accepted_reports(classified).write.mode("errorifexists").parquet(
                os.path.join(self.typed_path, f"run={run_id}")
            )
            rejected_lines(classified).write.mode("errorifexists").parquet(
                os.path.join(self.quarantine_path, f"run={run_id}")
            )
        finally:
            classified.unpersist()
        now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
        log_rows = self.spark.createDataFrame([(i, run_id, now) for i in new_ids], LOG_SCHEMA)
        log_rows.coalesce(1).write.mode("append").parquet(self.log_path)
        return len(new_ids)

    def _committed(self, path: str, schema: str) -> DataFrame:
        if not self._exists(path):
            return self.spark.createDataFrame([], schema)
        runs = self.ingested_files().select("run").distinct()
        table = self.spark.read.parquet(path)
        columns = [c.split()[0] for c in schema.split(",")]
        return table.join(runs, "run", "left_semi").select(*columns)

    def reports(self) -> DataFrame:
        """The typed table: line_id and the eight report fields, committed runs only."""
        return self._committed(self.typed_path, TYPED_SCHEMA)

    def quarantine(self) -> DataFrame:
        """The quarantine: line_id, file_id, line_no, line, reason, committed runs only."""
        return self._committed(self.quarantine_path, QUARANTINE_SCHEMA)
