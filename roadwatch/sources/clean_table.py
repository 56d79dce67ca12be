"""One clean report table from all raw deliveries.

A path that was delivered again replaces its earlier uploads as a whole: the
last line of a cut upload may still look valid.  Of the lines that remain, the
well-formed ones in the documented ranges become reports, each distinct report
once; every other line goes to a quarantine table with the reason.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.schema import REPORT_FIELDS
from roadwatch.sources.ingest import REASON, classify_lines

RANGES = {"spd": (0, 100), "lane": (0, 4), "dir": (0, 1), "seg": (0, 99), "pos": (0, 527_999)}


def build_clean_table(lines: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Write ``folder/reports`` (line_id and the eight fields) and ``folder/quarantine`` (line_id, reason); returns the reports.

    Reasons: superseded, malformed, out of range, repeated.
    """
    spark = lines.sparkSession
    last = files.groupBy("path").agg(F.max(F.struct("modified_at", "file_id")).alias("last"))
    current = last.select("last.file_id", F.lit(True).alias("_current"))
    inside = F.lit(True)
    for field, (low, high) in RANGES.items():
        inside = inside & F.col(field).between(low, high)
    reason = (
        F.when(F.col("_current").isNull(), "superseded")
        .when(F.col(REASON).isNotNull(), "malformed")
        .when(~inside, "out of range")
    )
    judged = classify_lines(lines.join(current, "file_id", "left")).withColumn(REASON, reason)
    reports, quarantine = os.path.join(folder, "reports"), os.path.join(folder, "quarantine")
    accepted = judged.where(F.col(REASON).isNull())
    accepted.groupBy(*REPORT_FIELDS).agg(F.min("line_id").alias("line_id")).select("line_id", *REPORT_FIELDS).write.parquet(reports)
    kept = spark.read.parquet(reports)
    repeated = accepted.join(kept.select("line_id"), "line_id", "left_anti").select("line_id", F.lit("repeated").alias(REASON))
    judged.where(F.col(REASON).isNotNull()).select("line_id", REASON).unionByName(repeated).write.parquet(quarantine)
    return kept.select(*REPORT_FIELDS)
