"""Every query that has a DuckDB statement returns the same rows as it, on the
small tables and on the odd tables (nulls, repeated rows, repeated keys)."""

import datetime
import os
from collections import Counter

import duckdb
import pytest

from roadwatch.plans import named
from roadwatch.sqltext import sql_files, sql_for

TABLES = ("position_reports", "report_lines", "report_files")
BATCH_QUERIES = sorted(n for n in sql_files() if hasattr(named, n))


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _duck(folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return Counter(tuple(_norm(x) for x in r) for r in con.sql(sql_for(name)).fetchall())


def test_every_statement_has_a_query():
    assert set(sql_files()) - set(BATCH_QUERIES) <= {"telematics_stream_job", "stream_late_drops"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_query_matches_statement(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    got = Counter(tuple(_norm(x) for x in r) for r in getattr(named, name)(spark, tables_dir).collect())
    assert got == _duck(tables_dir, name)
