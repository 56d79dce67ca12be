"""Result files kept up to date as further reports are delivered.

A result line depends on one vehicle's reports on one highway and direction.  So a
delivery, late reports included, can only change the lines of the vehicles in it:
these are computed anew from all their reports, and every other line is taken over
from the release before.  Fines and alerts that late reports undo are thereby
withdrawn.  The same delivery again gives the same files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.accidents import accidents
from roadwatch.operators.detectors import average_speed_fines, speed_fines
from roadwatch.operators.reports import clean_reports
from roadwatch.operators.sequence import DEFAULT_CHUNK_ROWS, HotKeys
from roadwatch.plans.jobs import read_results, run_on_lines, write_results
from roadwatch.schema import (
    ACCIDENT_COLUMNS,
    ACCIDENTS_FILE,
    AVERAGE_SPEED_FINE_COLUMNS,
    AVERAGE_SPEED_FINES_FILE,
    SPEED_FINE_COLUMNS,
    SPEED_FINES_FILE,
    VEHICLE_KEY,
)
from roadwatch.session import checkpoint_root
from roadwatch.sources.clean_table import build_clean_table
from roadwatch.sources.csv_sink import accident_lines, average_speed_fine_lines, read_lines, speed_fine_lines, write_lines
from roadwatch.sources.releases import Releases

COLUMNS = {SPEED_FINES_FILE: SPEED_FINE_COLUMNS, AVERAGE_SPEED_FINES_FILE: AVERAGE_SPEED_FINE_COLUMNS, ACCIDENTS_FILE: ACCIDENT_COLUMNS}


def _line_key(name: str) -> list:
    """The vehicle key as it stands in the lines of a result file."""
    fields = F.split("line", ",")
    return [fields[COLUMNS[name].index(k)].cast("int").alias(k) for k in VEHICLE_KEY]


def update_results(reports: DataFrame, delivered: DataFrame, releases: Releases, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> str:
    """Release the three result files for ``reports``, of which ``delivered`` are new; returns their folder.

    ``reports`` holds all reports so far, the new ones included.  The first release
    is computed in full.
    """
    earlier = releases.current()
    if earlier is None:
        return releases.release(lambda folder: write_results(reports, folder, chunk_rows=chunk_rows))
    checkpoint_root(reports.sparkSession)
    touched = clean_reports(delivered).select(*VEHICLE_KEY).distinct().checkpoint()
    affected = reports.join(touched, list(VEHICLE_KEY), "left_semi")
    hot = HotKeys(clean_reports(affected), VEHICLE_KEY, chunk_rows)
    renewed = {
        SPEED_FINES_FILE: speed_fine_lines(speed_fines(affected)),
        AVERAGE_SPEED_FINES_FILE: average_speed_fine_lines(average_speed_fines(affected, chunk_rows=chunk_rows, hot=hot)),
        ACCIDENTS_FILE: accident_lines(accidents(affected, chunk_rows, hot)),
    }

    def write(folder: str) -> None:
        for name, lines in renewed.items():
            before = read_lines(reports.sparkSession, os.path.join(earlier, name)).select("line", *_line_key(name))
            kept = before.join(touched, list(VEHICLE_KEY), "left_anti").select("line")
            write_lines(kept.unionByName(lines), folder, name)

    return releases.release(write)


def changed_lines(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Lines whose number differs between two releases: file, line, copies_before, copies_after."""
    return compare_lines(read_results(spark, before), read_results(spark, after))


def compare_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines (file, line) whose number differs between two results: file, line, copies_before, copies_after."""
    old, new = before.withColumns({"b": F.lit(1), "a": F.lit(0)}), after.withColumns({"b": F.lit(0), "a": F.lit(1)})
    counted = old.unionByName(new).groupBy("file", "line").agg(F.sum("b").alias("copies_before"), F.sum("a").alias("copies_after"))
    return counted.where("copies_before != copies_after")


def correct_results(lines: DataFrame, files: DataFrame, output_dir: str, work_dir: str) -> DataFrame:
    """Write the three result files from every accepted line, then overwrite them from clean reports only.

    Returns the lines that retried uploads, repeated reports and impossible values had
    changed: file, line, copies_before, copies_after.
    """
    checkpoint_root(lines.sparkSession)
    # Kept, because the files below it are overwritten.
    before = run_on_lines(lines, output_dir, os.path.join(work_dir, "accepted")).checkpoint()
    write_results(build_clean_table(lines, files, os.path.join(work_dir, "clean")), output_dir)
    return compare_lines(before, read_results(lines.sparkSession, output_dir))
