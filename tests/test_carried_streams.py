"""Streams that carry a table between micro-batches: late reports, stops and split accident windows."""

import os
import random
from functools import partial

import duckdb
import pytest
from helpers import multiset, stop_row, zone_row
from pyspark.errors import StreamingQueryException

from roadwatch.operators.accidents import accidents_arrival_order
from roadwatch.schema import DELIVERED_REPORT_SCHEMA
from roadwatch.sqltext import sql_for
from roadwatch.streaming import named
from roadwatch.streaming.job import ReportStreamJob, read_outputs, read_report_stream
from roadwatch.streaming.lateness import late_drops
from roadwatch.streaming.replay import ReportReplay, drive
from roadwatch.streaming.running import Running
from roadwatch.streaming.stops import open_stops, split_accidents, stops


def _delivered(spark, batches):
    rows, arrival = [], 0
    for batch, reports in batches.items():
        for report in reports:
            rows.append((*report, arrival, batch))
            arrival += 1
    return spark.createDataFrame(rows, DELIVERED_REPORT_SCHEMA)


def _run(spark, reports, scratch, build, restart=False):
    """Replay ``reports`` batch by batch; with ``restart``, a new stream goes on after every batch."""
    source = ReportReplay(reports, scratch)
    make = partial(build, read_report_stream(spark, source.landing), os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint"))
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
        source.run(step, finish=False)
    finally:
        running.stop()
    return stream


def test_reports_behind_the_clock_are_dropped(spark, scratch):
    batches = {
        1: [zone_row(1, 0, 100, 52, 50)],
        3: [zone_row(1, 0, 1_000, 53, 50), zone_row(2, 0, 9_000, 10, 50)],  # outside the zone: moves no clock
        4: [zone_row(3, 0, 869, 54, 50), zone_row(3, 0, 870, 54, 50), (5, 3, None, 0, 1, 0, 54, 9), zone_row(1, 0, 2_000, 53, 50)],
        5: [(1, 4, 50, 0, 1, 0, 7, 9)],
    }
    stream = _run(spark, _delivered(spark, batches), scratch, partial(late_drops, allowance=100))
    assert multiset(stream.results(spark, "counts")) == {(1, 1, 0): 1, (3, 1, 0): 1, (4, 3, 1): 1, (5, 0, 0): 1}
    assert [(r.time, r.arrival) for r in stream.results(spark, "dropped").collect()] == [(869, 3)]


def test_late_drops_equal_their_statement(spark, small_tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW position_reports AS SELECT * FROM read_parquet('{small_tables}/position_reports.parquet')")
    found = {r.batch: (r.zone_reports, r.dropped) for r in named.stream_late_drops(spark, small_tables).collect()}
    assert found == {b: (n, d) for b, n, d in con.sql(sql_for("stream_late_drops")).fetchall()}


def _plain_stops(batches, silence):
    """The same rules, one report at a time."""
    held, out, newest, arrival = {}, [], None, 0
    for reports in batches.values():
        for time, vid, spd, xway, lane, dir_, seg, pos in reports:
            if None not in (time, vid, spd, xway, lane, dir_, seg, pos):
                key = (vid, xway, dir_)
                newest = time if newest is None else max(newest, time)
                if key in held and held[key][4] != pos:
                    out.append((*held.pop(key), "moved"))
                first = held.get(key, (arrival, *key, pos, seg, time, time, 0))
                held[key] = (*first[:7], max(first[7], time), first[8] + 1)
            arrival += 1
        for key in [k for k, run in held.items() if silence is not None and run[7] < newest - silence]:
            out.append((*held.pop(key), "silent"))
    out += [(*run, "open") for run in held.values()]
    return sorted(run for run in out if run[8] >= 4)


def _random_batches(seed):
    rnd = random.Random(seed)
    batches = {}
    for batch in range(6):
        rows = []
        for _ in range(60):
            time = 200 * batch + rnd.randrange(200)
            rows.append(stop_row(rnd.choice([1, 1, 1, 2, 3, 4 + batch]), time, rnd.choice([7, 7, 7, 7, 9]), dir_=rnd.choice([0, 0, 1])))
        batches[batch] = [*rows, (5, 1, None, 0, 1, 0, 0, 7)]
    return batches


@pytest.mark.parametrize(("silence", "chunk_rows", "restart"), [(250, 2_000_000, False), (None, 15, True)])
def test_stops_end_once(spark, scratch, silence, chunk_rows, restart):
    batches = _random_batches(3)
    stream = _run(spark, _delivered(spark, batches), scratch, partial(stops, silence=silence, chunk_rows=chunk_rows), restart)
    found = stream.results(spark, "stops").unionByName(open_stops(stream.carried(spark)))
    assert sorted(map(tuple, found.collect())) == _plain_stops(batches, silence)
    if silence is not None:
        vehicles = {r.vid for r in stream.carried(spark).collect()}
        assert 4 not in vehicles  # last seen in the first batch


def test_a_hot_vehicle_is_split_and_restarts_lose_nothing(spark, scratch):
    reports = _delivered(spark, _random_batches(8))
    stream = _run(spark, reports, scratch, partial(split_accidents, chunk_rows=15), restart=True)
    assert multiset(stream.results(spark, "alerts")) == multiset(accidents_arrival_order(reports))


def test_the_job_with_split_vehicles_writes_the_same_files(spark, scratch):
    batches = dict(list(_random_batches(4).items())[:3])
    out = {}
    for split in (False, True):
        folder = os.path.join(scratch, str(split))
        source = ReportReplay(_delivered(spark, batches), folder)
        job = ReportStreamJob(spark, source.landing, os.path.join(folder, "out"), os.path.join(folder, "checkpoint"), split_vehicles=split)
        drive(source, job)
        out[split] = multiset(read_outputs(spark, job.output_dir))
    assert out[True] == out[False] and out[True]


def test_a_failing_query_ends_the_job(spark, scratch):
    os.makedirs(os.path.join(scratch, "in"))
    reports = read_report_stream(spark, os.path.join(scratch, "in"))

    def fail(rows, number):
        raise ValueError("made-up failure")

    endless = reports.writeStream.format("noop").option("checkpointLocation", os.path.join(scratch, "a")).start()
    failing = reports.writeStream.foreachBatch(fail).option("checkpointLocation", os.path.join(scratch, "b")).start()
    _delivered(spark, {0: [stop_row(1, 1, 1)]}).write.parquet(os.path.join(scratch, "in", "new"))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        Running([endless, failing]).await_end()
    assert not endless.isActive


def test_a_vehicle_that_moved_carries_only_its_last_position(spark, scratch):
    def at(vid, time, pos):
        return (time, vid, 50, 0, 1, 0, 7, pos)

    reports = _delivered(spark, {1: [at(1, t, t) for t in (1, 2, 3)] + [at(2, t, p) for t, p in ((1, 4), (2, 9), (3, 9))], 2: [at(3, 9, 5)]})
    stream = _run(spark, reports, scratch, split_accidents)
    assert sorted((r.vid, r.time) for r in stream.carried(spark).collect()) == [(1, 3), (2, 2), (2, 3), (3, 9)]
