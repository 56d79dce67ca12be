"""Stored deliveries are replayed in a few landings, in order and whole."""

import datetime
import os

from roadwatch.streaming.replay import TextReplay


def test_many_files_land_together_and_whole(spark, scratch):
    lines = spark.createDataFrame([(10 * f + n, f, n, f"{f},{n}") for f in range(1, 31) for n in (1, 2)], "line_id long, file_id long, line_no int, line string")
    files = spark.createDataFrame([(f, "same.csv", datetime.datetime(2026, 3, f)) for f in range(1, 31)], "file_id long, path string, modified_at timestamp")
    source = TextReplay(lines, files, scratch, landings=4)
    seen = []
    source.run(lambda: seen.append(sorted(r.value for r in spark.read.option("recursiveFileLookup", "true").text(source.landing).collect())))
    assert 3 <= len(seen) <= 4
    for rows in seen:  # whole files, and none before an earlier one
        assert rows == sorted(f"{f},{n}" for f in range(1, len(rows) // 2 + 1) for n in (1, 2))
    assert len(seen[-1]) == 60


def test_a_landing_of_many_files_is_one_folder(spark, scratch):
    lines = spark.createDataFrame([(f, f, 1, str(f)) for f in range(1, 41)], "line_id long, file_id long, line_no int, line string")
    files = spark.createDataFrame([(f, "same.csv", datetime.datetime(2026, 3, 1)) for f in range(1, 41)], "file_id long, path string, modified_at timestamp")
    source = TextReplay(lines, files, scratch, landings=1)
    source.run(lambda: None)
    (landing,) = os.scandir(source.landing)
    landed = [f for f in os.scandir(landing) if not f.name.startswith(".")]
    assert len(landed) == 40 and all(f.is_file() for f in landed)
