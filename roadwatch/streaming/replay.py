"""Replay stored history as files landing in a folder, for stream backtests.

A streaming job reads a landing folder.  To run it on history, the stored
reports (or lines) are written into that folder one delivery step at a time
(one batch of reports, or one delivered file of lines), and after each step
the job processes what landed.  Every landing is one micro-batch per query, so
the job sees the feed in delivery order, exactly as it would have live.

A micro-batch costs some seconds however little it holds, so a long history of
small deliveries is replayed in a given number of landings: each one holds
successive deliveries, as when a job that was down catches up.  Jobs whose results
depend on the deliveries themselves get one at a time.

Bounded replays of reports end with an end-of-input marker: a report without
a vehicle, which no detector counts, far in the future, landed twice.  The
first moves the event-time watermark past every open session; the second gives
the query a batch in which that watermark closes them, so they are written.
Replays of text files end with the same marker where sessions must close: a
landed line record without a line.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.operators.sequence import rank_over_all
from roadwatch.schema import DELIVERED_REPORT_SCHEMA

# Landings in which a stored history is replayed to jobs that need no single deliveries.
CATCH_UP_LANDINGS = 12
# The end-of-input marker's time, beyond any real span.
END_TIME = 2_000_000_000
END_ARRIVAL = 9_223_372_036_854_775_807


def is_marker() -> Column:
    """True for the end-of-input marker, which is the only report at its time and has no vehicle."""
    return F.col("vid").isNull() & F.col("time").eqNullSafe(F.lit(END_TIME))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create an empty folder (a landing folder must exist before a query starts)."""
    fs, path, _ = _fs(spark, folder)
    fs.mkdirs(path)


def stage(df: DataFrame, staging: str, step_col: str, order_col: str) -> None:
    """Write the whole history once, split by delivery step (``_step=<n>``
    folders), rows sorted by ``order_col`` within each file.  One parallel
    job: every task writes its own files for the steps it holds."""
    (
        df.withColumn("_step", F.col(step_col))
        .sortWithinPartitions("_step", order_col)
        .write.mode("errorifexists")
        .partitionBy("_step")
        .parquet(staging)
    )


def staged_steps(spark: SparkSession, staging: str) -> list[int]:
    """The staged delivery steps, ascending (read from the folder names)."""
    fs, root, _ = _fs(spark, staging)
    steps = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("_step="):
            steps.append(int(name.split("=", 1)[1]))
    return sorted(steps)


def grouped_steps(spark: SparkSession, staging: str, steps: list[int], landings: int | None) -> list[list[int]]:
    """``steps`` cut into at most ``landings`` stretches of similar size in bytes, or (None) one by one."""
    if landings is None:
        return [[step] for step in steps]
    sizes = []
    for step in steps:
        fs, path, _ = _fs(spark, os.path.join(staging, f"_step={step}"))
        sizes.append(fs.getContentSummary(path).getLength())
    groups, held, enough = [], 0, sum(sizes) / landings
    for step, size in zip(steps, sizes):
        if not groups or held >= enough:
            groups.append([])
            held = 0
        groups[-1].append(step)
        held += size
    return groups


def release(spark: SparkSession, staging: str, folder: str, steps: list[int],
            modified_ms: dict[int, int] | None = None) -> None:
    """Move staged steps into the landing folder: a single directory
    rename, so a running query sees all of them or none.  With
    ``modified_ms``, each step's files get that modification time first (the
    time the files were originally delivered)."""
    fs, landing, jvm = _fs(spark, os.path.join(staging, f"_landing={steps[0]}"))
    fs.mkdirs(landing)
    for step in steps:
        source = jvm.org.apache.hadoop.fs.Path(staging, f"_step={step}")
        # No folder for each step: streams list many folders with a Spark job, again and again.
        for status in fs.listStatus(source):
            if modified_ms is not None and step in modified_ms:
                fs.setTimes(status.getPath(), int(modified_ms[step]), -1)
            fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(landing, f"step={step:09d}-{status.getPath().getName()}"))
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(folder))
    fs.rename(landing, jvm.org.apache.hadoop.fs.Path(folder, f"from-{steps[0]:09d}"))


def replay(
    spark: SparkSession,
    staging: str,
    folder: str,
    after_each: Callable[[int], None] | None = None,
    steps: Iterable[int] | None = None,
    modified_ms: dict[int, int] | None = None,
    landings: int | None = None,
) -> list[int]:
    """Land staged steps in ascending order, one by one or in so many
    ``landings``, calling ``after_each(last step)`` after each landing."""
    chosen = list(steps) if steps is not None else staged_steps(spark, staging)
    for group in grouped_steps(spark, staging, chosen, landings):
        release(spark, staging, folder, group, modified_ms)
        if after_each is not None:
            after_each(group[-1])
    return chosen


def _land_one(df: DataFrame, folder: str, name: str) -> None:
    spark = df.sparkSession
    tmp = os.path.join(folder + "-markers", name)
    df.coalesce(1).write.mode("errorifexists").parquet(tmp)
    fs, source, jvm = _fs(spark, tmp)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(folder))
    fs.rename(source, jvm.org.apache.hadoop.fs.Path(folder, name))


def land_end_of_input(spark: SparkSession, folder: str, name: str = "end-of-input",
                      schema: T.StructType = DELIVERED_REPORT_SCHEMA) -> None:
    """Land the end-of-input marker: a record with no fields but its time and arrival, if it has these."""
    known = {"time": END_TIME, "arrival": END_ARRIVAL}
    _land_one(spark.createDataFrame([tuple(known.get(f.name) for f in schema.fields)], schema), folder, name)


def delivered_file_order(files: DataFrame) -> DataFrame:
    """Delivered files with ``file_seq``, their position in delivery order
    (modified_at, path, file_id), ranked over the files table."""
    ranked = rank_over_all(files, ["modified_at", "path", "file_id"], "file_seq")
    return ranked.withColumn("file_seq", F.col("file_seq").cast("int"))


def stage_text_files(lines: DataFrame, files: DataFrame, staging: str) -> dict[int, int]:
    """Stage each delivered file as one text file (``_step=<file_seq>``),
    lines in ``line_no`` order.  A delivered file is one bounded unit, so it
    is written by one task.  Returns each step's original delivery time in
    epoch milliseconds (one entry per file)."""
    ordered = delivered_file_order(files)
    stamped = lines.join(ordered, "file_id").withColumn("_step", F.col("file_seq"))
    (
        stamped.repartition("_step")
        .sortWithinPartitions("_step", "line_no")
        .select("_step", "line")
        .write.mode("errorifexists")
        .partitionBy("_step")
        .text(staging)
    )
    times = ordered.select("file_seq", (F.unix_micros("modified_at") / 1000).cast("long").alias("ms"))
    return {r.file_seq: r.ms for r in times.collect()}


class ReportReplay:
    """Stored reports (with ``arrival`` and ``batch``) replayed batch by
    batch, or in so many ``landings``, into a landing folder under ``work``."""

    def __init__(self, reports: DataFrame, work: str, landings: int | None = None):
        self.spark = reports.sparkSession
        self.landings = landings
        self.staging = os.path.join(work, "staging")
        self.landing = os.path.join(work, "landing")
        stage(reports, self.staging, "batch", "arrival")
        make_folder(self.spark, self.landing)

    def run(self, after_each: Callable[[], None], steps=None, finish: bool = True) -> None:
        replay(self.spark, self.staging, self.landing, lambda _: after_each(), steps, landings=self.landings)
        if finish:
            for name in ("end-of-input", "end-of-input-close"):
                land_end_of_input(self.spark, self.landing, name)
                after_each()


class TextReplay:
    """Stored lines replayed as text files, one per delivered file, each
    dated with its original delivery time, into a landing folder: file by
    file, or in so many ``landings``."""

    def __init__(self, lines: DataFrame, files: DataFrame, work: str, landings: int | None = None):
        self.spark = lines.sparkSession
        self.landings = landings
        self.staging = os.path.join(work, "staging")
        self.landing = os.path.join(work, "landing")
        self.modified_ms = stage_text_files(lines, files, self.staging)
        make_folder(self.spark, self.landing)

    def run(self, after_each: Callable[[], None], steps: Iterable[int] | None = None) -> None:
        """Land the files with the given places in delivery order, or all; an empty file lands nothing."""
        staged = staged_steps(self.spark, self.staging)
        chosen = staged if steps is None else [s for s in steps if s in set(staged)]
        replay(self.spark, self.staging, self.landing, lambda _: after_each(), chosen, self.modified_ms, self.landings)


def drive_chain(source, first, second, close_with: T.StructType | None = None) -> None:
    """Drive two chained stream stages: after each landing, the first
    stage processes it, then the second processes what the first wrote.

    ``close_with`` is the schema of the second stage's source, if the second
    stage holds sessions that the end of the input must close."""
    a, b = first.start(), second.start()

    def step() -> None:
        a.process_available()
        b.process_available()

    try:
        source.run(step)
        for name in ("end-of-input", "end-of-input-close") if close_with else ():
            land_end_of_input(source.spark, second.source, name, close_with)
            b.process_available()
    finally:
        a.stop()
        b.stop()


def drive(source, job) -> None:
    """Start ``job``, replay ``source`` into it step by step, then stop it."""
    running = job.start()
    try:
        source.run(running.process_available)
    finally:
        running.stop()
