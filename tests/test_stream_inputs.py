"""Streams read whatever is delivered: any vehicle id, old files and empty files."""

import os
import time
from collections import Counter

import pytest

from roadwatch.operators import accidents as acc
from roadwatch.operators import detectors
from roadwatch.schema import DELIVERED_REPORT_SCHEMA
from roadwatch.streaming import detectors as sd
from roadwatch.streaming.job import LineIngestStream, Running, read_report_stream, start_query
from roadwatch.streaming.replay import ReportReplay
from roadwatch.streaming.text_lines import TextLineStream

LOWEST_ID = -2147483648


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "stream, batch",
    [
        (sd.stream_speed_fines, detectors.speed_fines),
        (sd.stream_zone_passes, detectors.zone_passes),
        (sd.stream_accidents, acc.accidents_arrival_order),
    ],
)
def test_the_lowest_vehicle_id_is_a_vehicle(spark, scratch, stream, batch):
    rows = [(t, LOWEST_ID, 95, 0, 1, 0, 52 + i, (52 + i) * 5280) for i, t in enumerate(range(0, 121, 30))]
    rows += [(t, LOWEST_ID, 0, 0, 1, 0, 60, 316800) for t in range(150, 241, 30)]
    reports = spark.createDataFrame([(*r, i, i // 5) for i, r in enumerate(rows)], DELIVERED_REPORT_SCHEMA)
    source = ReportReplay(reports, os.path.join(scratch, "replay"))
    out = os.path.join(scratch, "out")
    query = start_query(stream(read_report_stream(spark, source.landing)), "parquet", out, os.path.join(scratch, "cp"))
    running = Running([query])
    source.run(running.process_available)
    running.stop()
    got = _rows(spark.read.parquet(out))
    assert got == _rows(batch(reports)) and got


def test_old_and_empty_files_are_ingested(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    text = TextLineStream(spark, landing, os.path.join(scratch, "delivered"), os.path.join(scratch, "cp-text"))
    ingest = LineIngestStream(spark, text.lines_dir, os.path.join(scratch, "typed"), os.path.join(scratch, "bad"), os.path.join(scratch, "cp"))
    first, second = text.start(), ingest.start()
    # Made-up deliveries: the last one to land is dated ten days before the others.
    now = time.time()
    for name, content, age in (("a.csv", f"30,{LOWEST_ID},95,0,1,0,10,52800\n", 0), ("b.csv", "", 0), ("c.csv", "60,7,50,0,1,0,10,52800\n", 864_000)):
        hidden = os.path.join(scratch, name)
        with open(hidden, "w") as f:
            f.write(content)
        os.utime(hidden, (now - age, now - age))
        os.rename(hidden, os.path.join(landing, name))
        first.process_available()
        second.process_available()
    first.stop()
    second.stop()
    got = spark.read.parquet(ingest.typed_dir)
    assert sorted((r.time, r.vid) for r in got.collect()) == [(30, LOWEST_ID), (60, 7)]


def test_zone_ends_follow_the_zone(spark):
    reports = spark.createDataFrame([(t, 1, 70, 0, 1, 0, 10 + i, 60000, i, 0) for i, t in enumerate(range(0, 121, 30))], DELIVERED_REPORT_SCHEMA)
    assert [(r.time1, r.time2) for r in detectors.average_speed_fines(reports, zone=(10, 14)).collect()] == [(0, 120)]
