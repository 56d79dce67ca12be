"""The accident reporter keeps its state in a table, whatever lands together."""

import datetime
import os
from functools import partial

from helpers import multiset, stop_row

from roadwatch.operators.accidents import accidents_arrival_order
from roadwatch.schema import DELIVERED_REPORT_SCHEMA
from roadwatch.streaming.job import LineStreamJob, read_report_stream
from roadwatch.streaming.replay import ReportReplay
from roadwatch.streaming.stops import split_accidents


def test_accident_windows_run_across_landings(spark, scratch):
    rows = [(*stop_row(vid, 30 * k, 7 if k % 9 else 9), 100 * k + vid, k) for k in range(20) for vid in (1, 2)]
    reports = spark.createDataFrame(rows, DELIVERED_REPORT_SCHEMA)
    source = ReportReplay(reports, scratch, landings=3)
    stream = partial(split_accidents, chunk_rows=15)(read_report_stream(spark, source.landing), os.path.join(scratch, "out"), os.path.join(scratch, "cp"))
    running, steps = stream.start(), []
    source.run(lambda: steps.append(running.process_available()), finish=False)
    running.stop()
    assert 2 <= len(steps) <= 3
    found = multiset(stream.results(spark, "alerts"))
    assert found == multiset(accidents_arrival_order(reports)) and found


def test_a_file_dated_before_an_earlier_one_follows_it(spark, scratch):
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    job = LineStreamJob(spark, folder, os.path.join(scratch, "out"), os.path.join(scratch, "cp"), os.path.join(scratch, "bad"))
    running = job.start()
    for file, day, times in ((1, 9, (0, 30, 60)), (2, 3, (90, 120))):
        text = [",".join(map(str, stop_row(5, t, 7))) for t in times]
        rows = [(10 * file + n, file, n, line, datetime.datetime(2026, 3, day), "a.csv", file) for n, line in enumerate(text)]
        landed = spark.createDataFrame(rows, "line_id long, file_id long, line_no int, line string, modified_at timestamp, path string, file_seq int")
        landed.coalesce(1).write.parquet(os.path.join(scratch, f"new-{file}"))
        os.rename(os.path.join(scratch, f"new-{file}"), os.path.join(folder, f"new-{file}"))
        running.process_available()
    running.stop()
    found = spark.read.text(os.path.join(scratch, "out", "accidents.csv")).collect()
    assert sorted(tuple(map(int, r.value.split(",")[:2])) for r in found) == [(0, 90), (30, 120)]
