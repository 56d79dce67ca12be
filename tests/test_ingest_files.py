"""Reading delivered text files, and incremental ingest runs."""

import os
from roadwatch.sources.delivered import read_delivered_lines
from roadwatch.sources.incremental import IncrementalIngest

# Made-up delivered files for the test: a header, a trailing carriage
# return, trailing commas, an empty line.
FILES = {
    "a.csv": ["Time,VID,Spd,XWay,Lane,Dir,Seg,Pos", "0,1,50,0,1,0,10,52800", "30,1,95,0,1,0,10,53000,,"],
    "b.csv": ["60,2,40,1,1,1,20,1000\r", "", "90,2,40,1,1,1,20,1000"],
}


def _write(folder):
    os.makedirs(folder, exist_ok=True)
    for name, lines in FILES.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")


def test_read_delivered_lines_keeps_order_and_carriage_returns(spark, scratch):
    folder = os.path.join(scratch, "landing")
    _write(folder)
    lines = read_delivered_lines(spark, folder, chunk_rows=2).collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(os.path.basename(r.path), []).append((r.line_no, r.line))
    for name, expected in FILES.items():
        assert sorted(by_file[name]) == list(enumerate(expected, start=1))
    assert len({r.line_id for r in lines}) == len(lines)


def test_incremental_runs_read_each_file_once(spark, scratch):
    rows = [
        (1, 1, 1, "0,1,50,0,1,0,10,52800"),
        (2, 1, 2, "bad line"),
        (3, 2, 1, "30,1,95,0,1,0,10,53000"),
        (4, 3, 1, "60,1,95,0,1,0,10,53000"),
    ]
    lines = spark.createDataFrame(rows, "line_id long, file_id long, line_no int, line string")
    files = spark.createDataFrame([(1,), (2,), (3,)], "file_id long")
    job = IncrementalIngest(spark, os.path.join(scratch, "tables"))
    assert job.run(lines, files.where("file_id = 1")) == 1
    assert job.run(lines, files) == 2
    assert job.run(lines, files) == 0
    assert sorted(r.line_id for r in job.reports().collect()) == [1, 3, 4]
    assert [(r.line_id, r.reason) for r in job.quarantine().collect()] == [(2, "field_count")]


def test_lines_of_a_file_read_in_blocks_are_numbered_through(spark, scratch):
    for name, count in (("a.csv", 900), ("b.csv", 3), ("c.csv", 500)):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.writelines(f"{name},{n}\n" for n in range(1, count + 1))
    block = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(block)
    spark.conf.set(block, "1000")
    try:
        lines = read_delivered_lines(spark, scratch)
        # The lines are numbered in the tasks that read them: only blocks are put in order.
        assert lines.rdd.getNumPartitions() > 10
        rows = lines.collect()
    finally:
        spark.conf.set(block, before)
    assert len(rows) == 1403 and all(r.line == f"{os.path.basename(r.path)},{r.line_no}" for r in rows)
    assert {r.line_id for r in rows} == {r.file_id * 2**32 + r.line_no for r in rows} and len({r.file_id for r in rows}) == 3
