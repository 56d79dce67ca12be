"""One function per named query over a folder of stored tables.

Each function takes a session and the folder holding ``position_reports``,
``report_lines`` and ``report_files`` (one Parquet dataset each) and returns
a DataFrame.  Queries that must write (typed tables, quarantine, result
files) write under a fresh folder in the session's shared work area (see
:func:`roadwatch.session.work_folder`) and return what they wrote, read back.

The functions are thin: the work is in :mod:`roadwatch.operators`,
:mod:`roadwatch.sources` and :mod:`roadwatch.plans.jobs`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.parsing import reject_reason
from roadwatch.operators import accidents as acc
from roadwatch.operators import audits, crosschecks, detectors, speed_impact, stops_ahead, summaries
from roadwatch.operators.reports import clean_reports
from roadwatch.operators.sequence import HotKeys
from roadwatch.plans import jobs, upkeep
from roadwatch.schema import (
    ACCIDENTS_FILE,
    AVERAGE_SPEED_FINES_FILE,
    SPEED_FINES_FILE,
    VEHICLE_KEY,
)
from roadwatch.session import work_folder
from roadwatch.sources import csv_sink, ingest, tables
from roadwatch.sources.arrival import arrival_sequence as _arrival_sequence
from roadwatch.sources.clean_table import build_clean_table


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.position_reports(spark, tables_dir)


def clean_report_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each well-formed report of the last upload of every path, once; the rest is quarantined."""
    lines, files = tables.report_lines(spark, tables_dir), tables.report_files(spark, tables_dir)
    return build_clean_table(lines, files, work_folder(spark, "clean-reports"))


# -- detectors ----------------------------------------------------------------

def speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed radar: one fine per report above 90 mph."""
    return detectors.speed_fines(_reports(spark, tables_dir))


def segment_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The traffic picture behind the fines: speeds and vehicles per segment and minute."""
    return summaries.segment_speed_profile(_reports(spark, tables_dir))


def accident_clearance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each stopped vehicle takes to report another position."""
    return acc.accident_clearance(_reports(spark, tables_dir))


def accident_speed_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the traffic slows down around each stopped vehicle."""
    return speed_impact.accident_speed_impact(_reports(spark, tables_dir))


def accident_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each trip first comes within four segments of a stopped vehicle."""
    return stops_ahead.accident_warnings(_reports(spark, tables_dir), reach=4)


def zone_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports inside the average-speed zone, segments 52-56."""
    return detectors.zone_reports(_reports(spark, tables_dir))


def zone_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone sessions with the figures the average-speed control judges."""
    return detectors.zone_passes(_reports(spark, tables_dir))


def average_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete zone passes with a mean speed of at least 60 mph."""
    return detectors.average_speed_fines(_reports(spark, tables_dir))


def incomplete_zone_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone sessions that missed a segment and so escape the control."""
    return detectors.incomplete_zone_passes(_reports(spark, tables_dir))


def vehicle_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per vehicle, highway and direction, cut at gaps over 31 s."""
    return detectors.vehicle_sessions(_reports(spark, tables_dir))


def accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident alerts in event-time order."""
    return acc.accidents(_reports(spark, tables_dir))


def accidents_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident alerts over windows in delivery order."""
    return acc.accidents_arrival_order(_reports(spark, tables_dir))


def stopped_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of at least four same-position reports, with alert counts."""
    return acc.stopped_runs(_reports(spark, tables_dir))


# -- reports on the results ---------------------------------------------------

def accidents_per_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident alerts and distinct alerted vehicles per highway, direction and segment."""
    return summaries.accidents_per_segment(acc.accident_counts(_reports(spark, tables_dir)))


def top_accident_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten segments (per highway and direction) with the most accident alerts."""
    per_segment = summaries.accidents_per_segment(acc.accident_counts(_reports(spark, tables_dir)))
    return summaries.top_accident_segments(per_segment)


def speed_fines_per_segment_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed fines, fined vehicles and top speed per highway, direction, segment and hour."""
    return summaries.speed_fines_per_segment_hour(detectors.speed_fines(_reports(spark, tables_dir)))


def fines_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle: speed fines, average-speed fines and accident alerts."""
    reports = _reports(spark, tables_dir)
    hot = HotKeys(clean_reports(reports), VEHICLE_KEY)
    return summaries.fines_per_vehicle(
        detectors.speed_fines(reports),
        detectors.average_speed_fines(reports, hot=hot),
        acc.accident_counts(reports, hot=hot),
    )


def zone_pass_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete zone passes and fined passes per highway, direction and hour."""
    return summaries.zone_pass_counts(detectors.zone_passes(_reports(spark, tables_dir)))


def accident_order_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert rows whose count differs between event-time and arrival order."""
    reports = _reports(spark, tables_dir)
    hot = HotKeys(clean_reports(reports), VEHICLE_KEY)
    return summaries.accident_order_disagreement(
        acc.accident_counts(reports, hot=hot), acc.accidents_arrival_order(reports, hot=hot)
    )


def approx_distinct_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vehicles per highway, direction and hour (HyperLogLog++)."""
    return summaries.approx_distinct_vehicles(_reports(spark, tables_dir))


def approx_zone_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of mean speed over complete zone passes."""
    return summaries.approx_zone_speed_quantiles(detectors.zone_passes(_reports(spark, tables_dir)))


def ramp_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journeys from each entry ramp to each exit ramp, with their mean duration."""
    return crosschecks.ramp_journeys(_reports(spark, tables_dir))


# -- audits -------------------------------------------------------------------

def report_range_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports breaking the documented value ranges, one row per broken rule."""
    return audits.report_range_audit(_reports(spark, tables_dir))


def duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports delivered more than once with all eight fields equal."""
    return audits.duplicate_reports(_reports(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery batch: how far reports trail the newest time already delivered."""
    return audits.late_arrivals(_reports(spark, tables_dir))


def time_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports arriving with an earlier time than their key's previous report."""
    return audits.time_regressions(_reports(spark, tables_dir))


def overreporting_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sending more than one report for the same second."""
    return audits.overreporting_vehicles(_reports(spark, tables_dir))


def section_speed_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete zone passes: the mean reported speed beside the speed over the distance."""
    return crosschecks.section_speed_check(_reports(spark, tables_dir))


def shared_vehicle_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle ids that report from two highways or directions at once."""
    return crosschecks.shared_vehicle_ids(_reports(spark, tables_dir))


# -- line ingest --------------------------------------------------------------

def ingest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines as typed reports, written to a typed table and read back."""
    path = os.path.join(work_folder(spark, "ingest-reports"), "reports")
    ingest.ingest_reports(tables.report_lines(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed lines with their reason, written to a quarantine table and read back."""
    path = os.path.join(work_folder(spark, "ingest-rejects"), "quarantine")
    ingest.ingest_rejects(tables.report_lines(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def ingest_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, accepted reports and rejects by reason."""
    lines = tables.report_lines(spark, tables_dir)
    by_reason = lines.groupBy("file_id", reject_reason(F.col("line")).alias("reason")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_file = by_reason.groupBy("file_id").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("reason").isNull(), F.col("n"))).alias("accepted"),
        F.sum(F.when(F.col("reason") == "field_count", F.col("n"))).alias("field_count_rejects"),
        F.sum(F.when(F.col("reason") == "number", F.col("n"))).alias("number_rejects"),
    )
    files = tables.report_files(spark, tables_dir)
    zero = F.lit(0).cast("long")
    return files.join(per_file, "file_id", "left").select(
        "file_id", "path", "modified_at",
        *[F.coalesce(F.col(c), zero).alias(c)
          for c in ("lines", "accepted", "field_count_rejects", "number_rejects")],
    )


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths delivered more than once, with their line counts."""
    files = tables.report_files(spark, tables_dir)
    counts = tables.report_lines(spark, tables_dir).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        files.join(counts, "file_id", "left")
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("modified_at").alias("first_modified"),
            F.max("modified_at").alias("last_modified"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lines"),
        )
        .where(F.col("deliveries") >= 2)
    )


def arrival_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line numbered in arrival order across files."""
    lines = tables.report_lines(spark, tables_dir).select("line_id", "file_id", "line_no")
    return _arrival_sequence(lines, tables.report_files(spark, tables_dir)).select(
        "line_id", "file_id", "line_no", "seq"
    )


# -- result files and whole jobs ----------------------------------------------

def _written(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return csv_sink.read_lines(spark, os.path.join(folder, name))


def speed_fines_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write speedfines.csv (headerless, replacing an earlier one); returns its lines."""
    out = work_folder(spark, "speed-fines-csv")
    fines = detectors.speed_fines(_reports(spark, tables_dir))
    csv_sink.write_lines(csv_sink.speed_fine_lines(fines), out, SPEED_FINES_FILE)
    return _written(spark, out, SPEED_FINES_FILE)


def average_speed_fines_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write avgspeedfines.csv (headerless, replacing an earlier one); returns its lines."""
    out = work_folder(spark, "average-speed-fines-csv")
    fines = detectors.average_speed_fines(_reports(spark, tables_dir))
    csv_sink.write_lines(csv_sink.average_speed_fine_lines(fines), out, AVERAGE_SPEED_FINES_FILE)
    return _written(spark, out, AVERAGE_SPEED_FINES_FILE)


def accidents_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write accidents.csv (headerless, replacing an earlier one); returns its lines."""
    out = work_folder(spark, "accidents-csv")
    alerts = acc.accidents(_reports(spark, tables_dir))
    csv_sink.write_lines(csv_sink.accident_lines(alerts), out, ACCIDENTS_FILE)
    return _written(spark, out, ACCIDENTS_FILE)


def telematics_job_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three-result job on the typed reports table."""
    return jobs.run_on_reports(_reports(spark, tables_dir), work_folder(spark, "job-typed"))


def _lines_job(spark: SparkSession, tables_dir: str, name: str, **kwargs) -> DataFrame:
    work = work_folder(spark, name)
    return jobs.run_on_lines(
        tables.report_lines(spark, tables_dir),
        os.path.join(work, "out"),
        os.path.join(work, "work"),
        files=tables.report_files(spark, tables_dir),
        **kwargs,
    )


def telematics_job_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job from raw lines: validate, quarantine bad lines, detect, write."""
    return _lines_job(spark, tables_dir, "job-quarantine")


def telematics_job_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job from raw lines, failing on the first malformed line."""
    return _lines_job(spark, tables_dir, "job-strict", strict=True)


def telematics_job_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job from raw lines with accident windows in line arrival order."""
    return _lines_job(spark, tables_dir, "job-arrival", accident_order="arrival")


def corrected_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the result files from clean reports; returns the lines that this changes."""
    work = work_folder(spark, "corrected-results")
    lines, files = tables.report_lines(spark, tables_dir), tables.report_files(spark, tables_dir)
    return upkeep.correct_results(lines, files, os.path.join(work, "out"), os.path.join(work, "work"))
