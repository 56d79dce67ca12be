"""Zone sessions on a stream whose open sessions are carried in a table."""

import os
import random
from functools import partial

from helpers import multiset, zone_row

from roadwatch.operators.detectors import average_speed_fines, zone_passes
from roadwatch.schema import DELIVERED_REPORT_SCHEMA
from roadwatch.streaming.detectors import stream_zone_passes
from roadwatch.streaming.job import ReportStreamJob, read_report_stream, start_query
from roadwatch.streaming.passes import carried_fines, carried_passes
from roadwatch.streaming.replay import ReportReplay
from roadwatch.streaming.running import Running


def _reports(spark, seed, late=0):
    """Four batches of passes; some reports repeat, and some come up to ``late`` seconds after their time."""
    rnd = random.Random(seed)
    rows = []
    for batch in range(4):
        for _ in range(25):
            vid, time, speed = rnd.randrange(4), 10_000 + 300 * batch + rnd.randrange(300) - rnd.randrange(late + 1), rnd.choice([50, 70])
            rows += [(*zone_row(vid, vid % 3, time + 31 * i, 52 + i, speed), batch) for i in range(rnd.choice([1, 3, 5]))]
        rows += [rows[-1], (5, 1, None, 0, 1, 0, 53, 7, batch), (*zone_row(1, 0, 10**6, 57, 50), batch)]
    return spark.createDataFrame([(*r[:8], i, r[8]) for i, r in enumerate(rows)], DELIVERED_REPORT_SCHEMA)


def _run(spark, reports, folder, build, restart=False):
    source = ReportReplay(reports, folder)
    make = partial(build, read_report_stream(spark, source.landing), os.path.join(folder, "out"), os.path.join(folder, "checkpoint"))
    stream = make()
    running = stream.start()

    def step():
        nonlocal stream, running
        running.process_available()
        if restart:
            running.stop()
            stream = make()
            running = stream.start()

    try:
        source.run(step)
    finally:
        running.stop()
    return stream


def test_passes_across_batches_and_restarts_equal_one_batch(spark, scratch):
    reports = _reports(spark, 1)
    stream = _run(spark, reports, scratch, carried_passes, restart=True)
    assert multiset(stream.results(spark, "passes")) == multiset(zone_passes(reports))
    assert [r.vid for r in stream.carried(spark).collect()] == [None]  # only the clock is left


def test_fines_equal_one_batch(spark, scratch):
    reports = _reports(spark, 2)
    found = multiset(_run(spark, reports, scratch, carried_fines).results(spark, "fines"))
    assert found == multiset(average_speed_fines(reports)) and found


def test_late_reports_are_dropped_as_by_a_watermark(spark, scratch):
    reports = _reports(spark, 3, late=500)
    found = multiset(_run(spark, reports, os.path.join(scratch, "a"), partial(carried_passes, lateness="100 seconds")).results(spark, "passes"))
    source, out = ReportReplay(reports, os.path.join(scratch, "b")), os.path.join(scratch, "keyed")
    # Merged before the watermark is applied, a late report would be kept or not by the task it is in.
    merge = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")
    try:
        keyed = Running([start_query(stream_zone_passes(read_report_stream(spark, source.landing), "100 seconds"), "parquet", out, out + "-checkpoint")])
        try:
            source.run(keyed.process_available)
        finally:
            keyed.stop()
    finally:
        spark.conf.set(merge, before)
    assert found == multiset(spark.read.parquet(out))
    assert found != multiset(zone_passes(reports))


def test_the_job_opens_no_store_for_each_shuffle_partition(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        source = ReportReplay(_reports(spark, 4), scratch)
        job = ReportStreamJob(spark, source.landing, os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))
        running = job.start()
        try:
            source.run(running.process_available)
            assert [len(q.lastProgress["stateOperators"]) for q in running.queries] == [0, 0, 0]
        finally:
            running.stop()
        carried = os.path.join(scratch, "checkpoint", "open-passes", "carried")
        # A few rows make a few files.
        assert all(sum(f.endswith(".parquet") for f in os.listdir(os.path.join(carried, d))) <= 4 for d in os.listdir(carried))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_wide_zone_counts_all_its_segments(spark, scratch):
    rows = [(*zone_row(1, 0, 100 + i, seg, 70), i, i % 2) for i, seg in enumerate([*range(100), 0, 63, 64, 99])]
    reports = spark.createDataFrame(rows, DELIVERED_REPORT_SCHEMA)
    stream = _run(spark, reports, scratch, partial(carried_passes, zone=(0, 99)))
    assert multiset(stream.results(spark, "passes")) == multiset(zone_passes(reports, (0, 99)))
    assert [r.segments for r in stream.results(spark, "passes").collect()] == [100]
