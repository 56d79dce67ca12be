"""The three-result job as continuous queries over a landing folder.

:class:`ReportStreamJob` reads typed reports (Parquet files with the report
schema plus ``arrival`` and ``batch``); :class:`LineStreamJob` reads raw
lines (``line_id, file_id, line_no, line`` stamped with their file's
``modified_at`` and ``path``), validates them, and writes rejects to a
quarantine table.  Both run one query per result, each with its own
checkpoint, appending to ``speedfines.csv``, ``avgspeedfines.csv`` and
``accidents.csv`` folders (Spark's file sink: every row written exactly once,
also across restarts).  Accident windows follow delivery order.

``start()`` starts the queries and returns a :class:`Running` handle;
``process_available()`` waits until everything landed so far is processed,
``stop()`` stops them.  Starting again with the same folders resumes from
the checkpoints, which carry sessions, accident state and source progress.
``run_available()`` processes what has landed and stops (a scheduled run).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.schema import (
    ACCIDENTS_FILE,
    AVERAGE_SPEED_FINES_FILE,
    DELIVERED_REPORT_SCHEMA,
    REPORT_LINE_SCHEMA,
    SPEED_FINES_FILE,
)
from roadwatch.sources.csv_sink import accident_lines, average_speed_fine_lines, speed_fine_lines
from roadwatch.sources.ingest import accepted_reports, classify_lines, rejected_lines
from roadwatch.streaming.detectors import (
    DEFAULT_LATENESS,
    stream_accidents,
    stream_average_speed_fines,
    stream_speed_fines,
)
from roadwatch.streaming.passes import carried_fines
from roadwatch.streaming.replay import END_TIME
from roadwatch.streaming.running import Running
from roadwatch.streaming.stops import split_accidents

LANDED_LINE_SCHEMA = T.StructType(
    list(REPORT_LINE_SCHEMA.fields)
    + [
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("file_seq", T.IntegerType()),
    ]
)
# Delivery order of lines: file landing time (microseconds), path, file, line.
LINE_ORDER = ("file_time", "path", "file_id", "line_no", "line_id")


# Spark skips files dated this much before the newest one it has seen (7 days by
# default).  Deliveries keep their own dates, so none may be skipped; Spark then
# remembers the name of every file it has read.
ANY_AGE = "36500d"


def read_report_stream(spark: SparkSession, folder: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed reports landing as Parquet files anywhere under ``folder``.

    ``max_files_per_trigger`` bounds each micro-batch (and with it the rows
    of one vehicle that the accident reporter handles in one task); use it
    when files land in delivery order, since a micro-batch takes the oldest
    files first."""
    reader = spark.readStream.schema(DELIVERED_REPORT_SCHEMA).option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def read_line_stream(spark: SparkSession, folder: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines landing as Parquet files anywhere under ``folder``."""
    reader = spark.readStream.schema(LANDED_LINE_SCHEMA).option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def start_query(df: DataFrame, fmt: str, path: str, checkpoint: str, once: bool = False):
    """Start an append-mode file sink query; ``once`` processes what is
    available and stops, otherwise it keeps running."""
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class _StreamJob:
    """With ``split_vehicles``, the accident reporter keeps the last reports of all vehicles in
    a table, and the average-speed control its open sessions: each micro-batch is an ordinary
    batch job, and a vehicle that sends much of it is split over tasks.  Without, they are
    Spark's keyed state, which calls Python once for every vehicle in a micro-batch and
    opens a store for every shuffle partition; that suits small feeds only.
    """

    def __init__(self, spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str,
                 lateness: str = DEFAULT_LATENESS, max_files_per_trigger: int | None = None,
                 split_vehicles: bool = True):
        self.spark = spark
        self.source = source
        self.output_dir = output_dir
        self.checkpoint_dir = checkpoint_dir
        self.lateness = lateness
        self.max_files_per_trigger = max_files_per_trigger
        self.split_vehicles = split_vehicles

    def _reports(self) -> tuple[DataFrame, tuple[str, ...]]:
        raise NotImplementedError

    def _extra_queries(self, once: bool) -> list:
        return []

    def start(self, once: bool = False) -> Running:
        """Start one query per result (and the quarantine, if any)."""
        reports, order = self._reports()
        return Running(self._extra_queries(once) + [
            start_query(speed_fine_lines(stream_speed_fines(reports)), "text",
                        os.path.join(self.output_dir, SPEED_FINES_FILE),
                        os.path.join(self.checkpoint_dir, "speedfines"), once),
            self._average_speed_query(reports, once),
            self._accident_query(reports, order, once),
        ])

    def _average_speed_query(self, reports: DataFrame, once: bool):
        if self.split_vehicles:
            stream = carried_fines(reports, self.output_dir, os.path.join(self.checkpoint_dir, "open-passes"), self.lateness, lines_as=AVERAGE_SPEED_FINES_FILE)
            return stream.start(once).queries[0]
        return start_query(average_speed_fine_lines(stream_average_speed_fines(reports, lateness=self.lateness)),
                           "text", os.path.join(self.output_dir, AVERAGE_SPEED_FINES_FILE),
                           os.path.join(self.checkpoint_dir, "avgspeedfines"), once)

    def _accident_query(self, reports: DataFrame, order: tuple[str, ...], once: bool):
        if self.split_vehicles:
            stream = split_accidents(reports, self.output_dir, os.path.join(self.checkpoint_dir, "split-accidents"), lines_as=ACCIDENTS_FILE, order=order)
            return stream.start(once).queries[0]
        return start_query(accident_lines(stream_accidents(reports, order)), "text",
                           os.path.join(self.output_dir, ACCIDENTS_FILE),
                           os.path.join(self.checkpoint_dir, "accidents"), once)

    def run_available(self) -> None:
        """Process everything landed so far and stop."""
        self.start(once=True).await_end()


class ReportStreamJob(_StreamJob):
    """The job on typed reports landing as Parquet files."""

    def _reports(self):
        return read_report_stream(self.spark, self.source, self.max_files_per_trigger), ("arrival",)


class LineStreamJob(_StreamJob):
    """The job on raw lines landing file by file, with a quarantine table."""

    def __init__(self, spark, source, output_dir, checkpoint_dir, quarantine_dir,
                 lateness: str = "3 hours", max_files_per_trigger: int | None = None,
                 split_vehicles: bool = True):
        super().__init__(spark, source, output_dir, checkpoint_dir, lateness, max_files_per_trigger, split_vehicles)
        self.quarantine_dir = quarantine_dir

    def _classified(self) -> DataFrame:
        return classify_lines(read_line_stream(self.spark, self.source, self.max_files_per_trigger))

    def _reports(self):
        # A record without a line is the end-of-input marker.
        ended = F.col("line").isNull()
        stamped = self._classified().withColumns({
            "file_time": F.unix_micros("modified_at"),
            "reason": F.when(~ended, F.col("reason")),
            "time": F.when(ended, F.lit(END_TIME)).otherwise(F.col("time")),
        })
        return accepted_reports(stamped, LINE_ORDER), LINE_ORDER

    def _extra_queries(self, once: bool):
        return [
            start_query(rejected_lines(self._classified().where("line is not null")), "parquet", self.quarantine_dir,
                        os.path.join(self.checkpoint_dir, "quarantine"), once)
        ]


class LineIngestStream:
    """Ingest landed line files continuously into a typed table and a
    quarantine table, each line exactly once across restarts."""

    def __init__(self, spark: SparkSession, source: str, typed_dir: str, quarantine_dir: str,
                 checkpoint_dir: str):
        self.spark, self.source = spark, source
        self.typed_dir, self.quarantine_dir = typed_dir, quarantine_dir
        self.checkpoint_dir = checkpoint_dir

    def start(self, once: bool = False) -> Running:
        classified = classify_lines(read_line_stream(self.spark, self.source))
        return Running([
            start_query(accepted_reports(classified), "parquet", self.typed_dir,
                        os.path.join(self.checkpoint_dir, "typed"), once),
            start_query(rejected_lines(classified), "parquet", self.quarantine_dir,
                        os.path.join(self.checkpoint_dir, "quarantine"), once),
        ])

    def run_available(self) -> None:
        """Process everything landed so far and stop."""
        self.start(once=True).await_end()


def read_outputs(spark: SparkSession, output_dir: str) -> DataFrame:
    """file, line of the three result folders (committed files only)."""
    parts = [
        spark.read.text(os.path.join(output_dir, name)).select(
            F.lit(name).alias("file"), F.col("value").alias("line")
        )
        for name in (SPEED_FINES_FILE, AVERAGE_SPEED_FINES_FILE, ACCIDENTS_FILE)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
