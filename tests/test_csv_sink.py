"""Result files: text, no header, overwrite, and the double format."""

import os

from pyspark.sql import functions as F

from roadwatch.functions.formatting import double_text
from roadwatch.sources import csv_sink


def test_double_text_is_shortest_round_trip(spark):
    values = [70.0, 64.14285714285714, 60.0, 73.0, 0.1 + 0.2, 1e7, 12345678.5, 1 / 3, 99.99999999999999]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(double_text(F.col("x"))).collect()]
    for value, text in zip(values, got):
        assert "E" not in text and "." in text
        assert float(text) == value
    assert got[0] == "70.0" and got[1] == "64.14285714285714"
    assert got[5] == "10000000.0"


def test_single_file_mode(spark, scratch):
    lines = spark.createDataFrame([("a",), ("b",)], "line string")
    path = csv_sink.write_lines(lines, scratch, "x.csv", single_file=True)
    assert os.path.isfile(path)
    with open(path) as fh:
        assert sorted(fh.read().splitlines()) == ["a", "b"]
    csv_sink.write_lines(lines.limit(1), scratch, "x.csv", single_file=True)
    with open(path) as fh:
        assert len(fh.read().splitlines()) == 1
