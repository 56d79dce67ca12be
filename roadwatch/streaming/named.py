"""Streaming queries replayed over the stored tables.

Each function stages the stored history once (one parallel write, split by
delivery step), starts the streaming queries on an empty landing folder,
then lands the history in delivery order, waiting after each landing until the
queries have processed it.  The replay ends with the end-of-input marker.
What the queries wrote is read back and returned.  Folders live under the
session's shared work area.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.session import work_folder
from roadwatch.sources import tables
from roadwatch.streaming import detectors as sd
from roadwatch.streaming.carried import CarriedStream
from roadwatch.streaming.job import (
    LANDED_LINE_SCHEMA,
    LineIngestStream,
    LineStreamJob,
    ReportStreamJob,
    Running,
    read_outputs,
    read_report_stream,
    start_query,
)
from roadwatch.streaming.lateness import late_drops
from roadwatch.streaming.passes import carried_fines, carried_passes
from roadwatch.streaming.replay import (
    CATCH_UP_LANDINGS,
    ReportReplay,
    TextReplay,
    delivered_file_order,
    drive,
    drive_chain,
)
from roadwatch.streaming.stops import open_stops, split_accidents, stops
from roadwatch.streaming.text_lines import TextLineStream


def _single(spark: SparkSession, tables_dir: str, name: str,
            build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    work = work_folder(spark, name)
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    source = ReportReplay(tables.position_reports(spark, tables_dir), work, CATCH_UP_LANDINGS)
    running = Running([start_query(build(read_report_stream(spark, source.landing)), "parquet", out, checkpoint)])
    try:
        source.run(running.process_available)
    finally:
        running.stop()
    return spark.read.parquet(out)


def stream_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed fines written continuously as the reports stream in."""
    return _single(spark, tables_dir, "stream-speed-fines", sd.stream_speed_fines)


def stream_zone_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone sessions written once each, after they close."""
    return _carried(spark, tables_dir, "stream-zone-passes", carried_passes, CATCH_UP_LANDINGS, finish=True).results(spark, "passes")


def stream_average_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines written once each, after their session closes."""
    return _carried(spark, tables_dir, "stream-average-speed-fines", carried_fines, CATCH_UP_LANDINGS, finish=True).results(spark, "fines")


def stream_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident alerts in delivery order; the last three reports of each vehicle are kept across batches."""
    return _carried(spark, tables_dir, "stream-accidents", partial(split_accidents, silence=None), CATCH_UP_LANDINGS).results(spark, "alerts")


def _carried(spark: SparkSession, tables_dir: str, name: str, build: Callable[..., CarriedStream],
             landings: int | None = None, finish: bool = False) -> CarriedStream:
    """Replay the stored reports into a stream that carries a table between its batches; with ``finish``, end the input."""
    work = work_folder(spark, name)
    source = ReportReplay(tables.position_reports(spark, tables_dir), work, landings)
    stream = build(read_report_stream(spark, source.landing), os.path.join(work, "out"), os.path.join(work, "checkpoint"))
    running = stream.start()
    try:
        source.run(running.process_available, finish=finish)
    finally:
        running.stop()
    return stream


def stream_late_drops(spark: SparkSession, tables_dir: str, allowance: int = 600) -> DataFrame:
    """Per delivery batch, the zone reports that would come too late for an average-speed control that waits ten minutes."""
    return _carried(spark, tables_dir, "late-drops", partial(late_drops, allowance=allowance)).results(spark, "counts")


def stream_stops(spark: SparkSession, tables_dir: str, silence: int = 900) -> DataFrame:
    """Each stop once, as it ends: the vehicle moved, fell silent for 15 minutes, or was still there at the end."""
    stream = _carried(spark, tables_dir, "stops", partial(stops, silence=silence))
    return stream.results(spark, "stops").unionByName(open_stops(stream.carried(spark)))


def telematics_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three-result job as continuous queries on the report stream."""
    work = work_folder(spark, "stream-job")
    source = ReportReplay(tables.position_reports(spark, tables_dir), work, CATCH_UP_LANDINGS)
    job = ReportStreamJob(spark, source.landing, os.path.join(work, "out"), os.path.join(work, "checkpoint"))
    drive(source, job)
    return read_outputs(spark, job.output_dir)


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV files ingested as they land: each file's lines are
    numbered, validated, and written to a typed table or the quarantine.
    Returns the typed table, keyed by the stored line ids."""
    work = work_folder(spark, "stream-ingest")
    source = TextReplay(tables.report_lines(spark, tables_dir), tables.report_files(spark, tables_dir), work, CATCH_UP_LANDINGS)
    text = TextLineStream(spark, source.landing, os.path.join(work, "delivered"),
                          os.path.join(work, "checkpoint", "text"))
    ingest = LineIngestStream(
        spark, text.lines_dir, os.path.join(work, "reports"), os.path.join(work, "quarantine"),
        os.path.join(work, "checkpoint"),
    )
    drive_chain(source, text, ingest)
    return with_stored_line_ids(spark, tables_dir, text, spark.read.parquet(ingest.typed_dir))


def with_stored_line_ids(spark: SparkSession, tables_dir: str, text: "TextLineStream",
                         typed: DataFrame) -> DataFrame:
    """Map landed (file, line number) back to the stored line ids: a landed file's
    name begins with its place in delivery order."""
    order = delivered_file_order(tables.report_files(spark, tables_dir)).select("file_id", "file_seq")
    stored = tables.report_lines(spark, tables_dir).join(order, "file_id").select(
        F.col("line_id").alias("stored_line_id"), "file_seq", "line_no"
    )
    step = F.regexp_extract("path", r"/step=(\d+)-", 1).cast("int")
    landed = spark.read.parquet(text.lines_dir).select("line_id", step.alias("file_seq"), "line_no")
    ids = landed.join(stored, ["file_seq", "line_no"]).select("line_id", "stored_line_id")
    return typed.join(ids, "line_id").withColumn("line_id", F.col("stored_line_id")).drop(
        "stored_line_id"
    ).select(*typed.columns)


def telematics_stream_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job as a stream on raw CSV files as they land: numbered,
    validated (rejects to the quarantine), detected, appended."""
    work = work_folder(spark, "stream-from-lines")
    # Each landing passes two streams, one after the other.
    source = TextReplay(tables.report_lines(spark, tables_dir), tables.report_files(spark, tables_dir), work, CATCH_UP_LANDINGS // 2)
    text = TextLineStream(spark, source.landing, os.path.join(work, "delivered"),
                          os.path.join(work, "checkpoint", "text"))
    job = LineStreamJob(
        spark, text.lines_dir, os.path.join(work, "out"), os.path.join(work, "checkpoint"),
        os.path.join(work, "quarantine"),
    )
    drive_chain(source, text, job, LANDED_LINE_SCHEMA)
    return read_outputs(spark, job.output_dir)
