"""The hot-key plans on real tables: with a tiny chunk size every busy key
is cut into chunks, and results must still equal the SQL statements."""

import datetime
import os
from collections import Counter

import duckdb
import pytest
from roadwatch.operators.reports import clean_reports
from roadwatch.operators.sequence import HotKeys
from roadwatch.schema import VEHICLE_KEY
from roadwatch.sources import tables

CHUNK = 64

def _shared(reports):
    return HotKeys(clean_reports(reports), VEHICLE_KEY, CHUNK)


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return tuple(v) if isinstance(v, list) else v


def test_boundaries_stay_out_of_the_row_shuffles(spark, small_tables):
    from roadwatch.operators.accidents import accidents_arrival_order
    from roadwatch.sources import tables

    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        for k, v in zip(before, ("-1", "false")):  # as for tables too large for the planner to broadcast
            spark.conf.set(k, v)
        plan = accidents_arrival_order(tables.position_reports(spark, small_tables), chunk_rows=64)
        text = plan._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "_bounds" in text and "SortMergeJoin" not in text
    # What a shuffle of rows carries is what the operator below it puts out.
    lines = text.splitlines()
    carried = [lines[i + 1] for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and "_chunk" in line]
    assert carried and not any("AS _bounds" in line or ", _bounds" in line for line in carried)
