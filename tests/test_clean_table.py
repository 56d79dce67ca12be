"""The clean report table on made-up deliveries."""

import datetime
import os

from roadwatch.sources.clean_table import build_clean_table


def test_each_line_is_a_report_or_has_a_reason(spark, scratch):
    day = lambda d: datetime.datetime(2026, 3, d)
    files = spark.createDataFrame([(1, "a.csv", day(1)), (2, "a.csv", day(2)), (3, "b.csv", day(1))], "file_id long, path string, modified_at timestamp")
    good = "5,1,50,0,1,0,3,16000"
    rows = [(1, 1, good), (2, 1, "5,1,50,0,1,0,3,16"), (3, 2, good), (4, 2, "+5,001,50,0,1,0,3,16000,"), (5, 3, good), (6, 3, "5,1,101,0,1,0,3,16000"), (7, 3, "x"), (8, 3, "-5,-1,0,-9,4,1,0,0")]
    lines = spark.createDataFrame([(i, f, i, t) for i, f, t in rows], "line_id long, file_id long, line_no int, line string")
    found = build_clean_table(lines, files, os.path.join(scratch, "clean"))
    assert sorted(tuple(r) for r in found.collect()) == [(-5, -1, 0, -9, 4, 1, 0, 0), (5, 1, 50, 0, 1, 0, 3, 16000)]
    quarantine = {r.line_id: r.reason for r in spark.read.parquet(os.path.join(scratch, "clean", "quarantine")).collect()}
    assert quarantine == {1: "superseded", 2: "superseded", 4: "repeated", 5: "repeated", 6: "out of range", 7: "malformed"}
