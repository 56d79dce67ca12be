"""Streaming detectors and jobs end with the batch results, also across a restart."""

import os
from collections import Counter

import pytest

from roadwatch.operators import accidents as acc
from roadwatch.operators import detectors
from roadwatch.schema import DELIVERED_REPORT_SCHEMA
from roadwatch.streaming.job import ReportStreamJob, Running, read_outputs, read_report_stream, start_query
from roadwatch.streaming import detectors as sd
from roadwatch.streaming.replay import ReportReplay


def _reports(spark):
    rows = []
    # A long stop, delivered over three batches.
    rows += [((t, 3, 0, 0, 1, 0, 26, 139158), t // 100) for t in range(870, 1081, 30)]
    # A complete eastbound zone pass at 70 mph, and one split by a 32 s gap.
    rows += [((t, 10, 70, 0, 1, 0, 52 + i, (52 + i) * 5280 + t), 9 + i // 3) for i, t in enumerate(range(900, 1021, 30))]
    rows += [((t, 17, 70, 0, 1, 0, s, s * 5280 + t), 10) for t, s in [(0, 52), (30, 53), (62, 54), (92, 55), (122, 56)]]
    # Speeders, one repeated.
    rows += [((500, 5, 95, 1, 1, 1, 30, 9000), 5), ((500, 5, 95, 1, 1, 1, 30, 9000), 6)]
    # A late report that breaks a run in delivery order only.
    rows += [((t, 38, 0, 0, 1, 0, 0, 100), 11) for t in (0, 30, 90, 120)] + [((60, 38, 0, 0, 1, 0, 0, 200), 12)]
    data = [r + (i, b) for i, (r, b) in enumerate(rows)]
    return spark.createDataFrame(data, DELIVERED_REPORT_SCHEMA)


def _lines(df):
    return Counter(tuple(r) for r in df.collect())


def _expected(spark, reports, folder):
    from roadwatch.sources.csv_sink import accident_lines, average_speed_fine_lines, speed_fine_lines

    out = Counter()
    for name, lines in [
        ("speedfines.csv", speed_fine_lines(detectors.speed_fines(reports))),
        ("avgspeedfines.csv", average_speed_fine_lines(detectors.average_speed_fines(reports))),
        ("accidents.csv", accident_lines(acc.accidents_arrival_order(reports))),
    ]:
        out.update((name, r.line) for r in lines.collect())
    return out


@pytest.mark.parametrize("stop_after", [None, 9])
def test_stream_job_equals_batch(spark, scratch, stop_after):
    reports = _reports(spark)
    source = ReportReplay(reports, os.path.join(scratch, "replay"))
    job = ReportStreamJob(spark, source.landing, os.path.join(scratch, "out"), os.path.join(scratch, "cp"))
    from roadwatch.streaming.replay import staged_steps

    steps = staged_steps(spark, source.staging)
    if stop_after is None:
        running = job.start()
        source.run(running.process_available)
        running.stop()
    else:
        running = job.start()
        source.run(running.process_available, steps=[s for s in steps if s <= stop_after], finish=False)
        running.stop()
        running = job.start()
        source.run(running.process_available, steps=[s for s in steps if s > stop_after])
        running.stop()
    got = Counter(tuple(r) for r in read_outputs(spark, job.output_dir).collect())
    assert got == _expected(spark, reports, scratch)
    assert ("avgspeedfines.csv", "900,1020,10,0,0,70.0") in got


def test_stream_zone_passes_close_at_end_of_input(spark, scratch):
    reports = _reports(spark)
    source = ReportReplay(reports, os.path.join(scratch, "replay"))
    out = os.path.join(scratch, "passes")
    running = Running([start_query(sd.stream_zone_passes(read_report_stream(spark, source.landing)),
                                   "parquet", out, os.path.join(scratch, "cp"))])
    source.run(running.process_available)
    running.stop()
    got = _lines(spark.read.parquet(out))
    assert got == _lines(detectors.zone_passes(reports))


@pytest.mark.parametrize("seed", [3, 11])
def test_stream_accidents_equal_batch_on_random_feeds(spark, scratch, seed):
    import random

    rnd = random.Random(seed)
    rows = []
    arrival = 0
    for vid in range(4):
        t = 0
        for _ in range(rnd.randint(8, 20)):
            pos = rnd.choice([100, 100, 100, 200])
            rows.append([t, vid, rnd.choice([0, 5]), 0, 1, vid % 2, 1, pos])
            t += rnd.choice([0, 30, 30, 60])
    rnd.shuffle(rows)
    data = []
    for r in rows:
        arrival += 1
        data.append(tuple(r) + (arrival, arrival * 4 // len(rows)))
    reports = spark.createDataFrame(data, DELIVERED_REPORT_SCHEMA)
    source = ReportReplay(reports, os.path.join(scratch, "replay"))
    out = os.path.join(scratch, "alerts")
    running = Running([start_query(sd.stream_accidents(read_report_stream(spark, source.landing)),
                                   "parquet", out, os.path.join(scratch, "cp"))])
    source.run(running.process_available)
    running.stop()
    assert _lines(spark.read.parquet(out)) == _lines(acc.accidents_arrival_order(reports))


def test_text_stream_numbers_files_like_the_batch_reader(spark, scratch):
    from roadwatch.sources.delivered import read_delivered_lines
    from roadwatch.streaming.text_lines import TextLineStream

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made-up delivered files for the test, dated in delivery order.
    for i, (name, text) in enumerate([("b.csv", "1,2\n3,4\n"), ("a.csv", "x\n\ny\n")]):
        path = os.path.join(landing, name)
        with open(path, "w", newline="") as fh:
            fh.write(text)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    stream = TextLineStream(spark, landing, os.path.join(scratch, "delivered"), os.path.join(scratch, "cp"),
                            max_files_per_trigger=1)
    running = stream.start()
    running.process_available()
    running.stop()
    got = sorted((r.file_id, r.line_no, r.line) for r in spark.read.parquet(stream.lines_dir).collect())
    want = sorted((r.file_id, r.line_no, r.line) for r in read_delivered_lines(spark, landing).collect())
    assert got == want
    assert got[0] == (1, 1, "1,2")
