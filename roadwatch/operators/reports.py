"""Small helpers over typed position reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.schema import REPORT_FIELDS


def complete(cols=REPORT_FIELDS) -> Column:
    """True when none of ``cols`` is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def clean_reports(reports: DataFrame) -> DataFrame:
    """Reports with all eight fields present; every detector ignores the rest.

    No range is checked: speeds above 100, ramp lanes or odd directions are
    kept, as the detectors do not enforce the documented ranges.
    """
    return reports.where(complete())
