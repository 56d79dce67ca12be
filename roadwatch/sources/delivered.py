"""Read delivered CSV files as numbered lines.

``spark.read.text`` splits the files across tasks; each line keeps its
file's path and modification time from the file metadata.  Lines are split
on ``\\n`` only, so a carriage return stays part of its line (and fails
validation) instead of being taken as a terminator.

A task reads a block of a file in order, so a line's number within its file is
its place in its block after the lines of earlier blocks.  Only the blocks are
counted and ordered; the lines stay where they are read.  Files are numbered in delivery order
(modification time, then path) over the small table of files, and
``line_id`` is ``file_id * 2**32 + line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.sequence import DEFAULT_CHUNK_ROWS, MAX_BROADCAST_CHUNKS, HotKeys, KeyedSequence, rank_over_all
from roadwatch.session import checkpoint_root

LINES_PER_FILE_LIMIT = 2**32


def raw_text_lines(reader_df: DataFrame) -> DataFrame:
    """Lines of a text read (``spark.read.text``) with their file metadata
    and read position: line, path, modified_at, _block, _pos."""
    return reader_df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )


def number_lines(raw: DataFrame, first_file_id: int = 1,
                 chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Number raw lines (from :func:`raw_text_lines`): line_id, file_id,
    line_no, line, path, modified_at.  Files get ids from ``first_file_id``
    on, in delivery order."""
    checkpoint_root(raw.sparkSession)
    blocks = raw.groupBy("path", "_block").agg(
        F.min("_pos").alias("_first"), F.count("*").alias("_lines"), F.max("modified_at").alias("modified_at")
    ).checkpoint()
    n_blocks = blocks.count()
    hot = HotKeys(blocks, ["path"], chunk_rows, n_blocks)
    before = KeyedSequence(blocks, ["path"], ["_block"], chunk_rows=chunk_rows, hot=hot).with_running("_lines", "_before", exclusive=True).result()
    files = delivered_files(blocks, first_file_id, n_blocks)
    places = before.join(files.select("path", "file_id"), "path").select(
        "path", "_block", "file_id", (F.coalesce("_before", F.lit(0)) - F.col("_first") + 1).alias("_shift")
    )
    if n_blocks <= MAX_BROADCAST_CHUNKS:
        places = F.broadcast(places)
    line_no = F.col("_pos") + F.col("_shift")
    return raw.join(places, ["path", "_block"]).select(
        (F.col("file_id") * LINES_PER_FILE_LIMIT + line_no).alias("line_id"),
        "file_id",
        line_no.cast("int").alias("line_no"),
        "line",
        "path",
        "modified_at",
    )


def read_delivered_lines(spark: SparkSession, path: str,
                         chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Lines of the text files under ``path``: line_id, file_id, line_no,
    line, path, modified_at."""
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return number_lines(raw_text_lines(reader), chunk_rows=chunk_rows)


def delivered_files(lines: DataFrame, first_file_id: int = 1, rows: int | None = None) -> DataFrame:
    """One row per delivered file: file_id (from ``first_file_id``, in
    delivery order), path, modified_at.  The ranking runs over the files,
    not the lines.  ``rows``: at most so many files, if known."""
    files = lines.select("path", "modified_at").distinct()
    ranked = rank_over_all(files, ["modified_at", "path"], "_rank", rows=rows)
    return ranked.withColumn("file_id", (F.col("_rank") + (first_file_id - 1)).cast("long")).select(
        "file_id", "path", "modified_at"
    )
