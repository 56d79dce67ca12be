"""Raw CSV files landing in a folder, numbered into delivered-line records.

Structured Streaming reads the landing folder as text
(``readStream.text``).  Numbering lines within a file needs the read
position, which streaming plans do not offer, so each micro-batch is handled
as a batch DataFrame in ``foreachBatch``: lines are numbered per file
(:func:`roadwatch.sources.delivered.number_lines`), files get ids after the
files of earlier micro-batches, and the records (``line_id, file_id,
line_no, line, modified_at, path, file_seq``) are written to
``lines/batch=<id>`` under the output folder through a staging folder and a
single rename.  A micro-batch that is run again after a failure finds its
folder already there and writes nothing, so every line lands once.

:class:`~roadwatch.streaming.job.LineStreamJob` and
:class:`~roadwatch.streaming.job.LineIngestStream` read the ``lines``
folder as their source.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.sequence import DEFAULT_CHUNK_ROWS
from roadwatch.sources.delivered import number_lines
from roadwatch.streaming.job import ANY_AGE, Running


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


class TextLineStream:
    """Number the lines of landed text files as they arrive."""

    def __init__(self, spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str,
                 chunk_rows: int = DEFAULT_CHUNK_ROWS, max_files_per_trigger: int | None = None):
        self.max_files_per_trigger = max_files_per_trigger
        self.spark = spark
        self.source = source
        self.output_dir = output_dir
        self.lines_dir = os.path.join(output_dir, "lines")
        self.files_dir = os.path.join(output_dir, "files")
        self.checkpoint_dir = checkpoint_dir
        self.chunk_rows = chunk_rows

    def _files_before(self, spark: SparkSession, batch_id: int) -> int:
        fs, root = _fs(spark, self.files_dir)
        if not fs.exists(root):
            return 0
        # Folders are batch=<id>; the batch number comes from the folder name.
        logged = spark.read.parquet(self.files_dir)
        return logged.where(F.col("batch") < batch_id).count()

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        fs, target = _fs(spark, os.path.join(self.lines_dir, f"batch={batch_id}"))
        if fs.exists(target):
            return
        raw = batch_df.select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
        )
        first_file_id = self._files_before(spark, batch_id) + 1
        records = number_lines(raw, first_file_id, self.chunk_rows).withColumn(
            "file_seq", F.col("file_id").cast("int")
        ).select("line_id", "file_id", "line_no", "line", "modified_at", "path", "file_seq")
        staging = os.path.join(self.output_dir, "_staging", f"{batch_id}-{uuid.uuid4().hex[:8]}")
        records.write.mode("errorifexists").parquet(os.path.join(staging, "lines"))
        staged = spark.read.parquet(os.path.join(staging, "lines"))
        staged.select("file_id", "path", "modified_at").distinct().write.mode(
            "errorifexists"
        ).parquet(os.path.join(staging, "files"))
        jvm = spark.sparkContext._jvm
        logged = jvm.org.apache.hadoop.fs.Path(self.files_dir, f"batch={batch_id}")
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(self.files_dir))
        if not fs.exists(logged):
            fs.rename(jvm.org.apache.hadoop.fs.Path(staging, "files"), logged)
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(self.lines_dir))
        fs.rename(jvm.org.apache.hadoop.fs.Path(staging, "lines"), target)

    def start(self, once: bool = False) -> Running:
        fs, lines = _fs(self.spark, self.lines_dir)
        fs.mkdirs(lines)
        reader = self.spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
        if self.max_files_per_trigger:
            # Files are taken oldest first, so bounded micro-batches keep
            # delivery order.
            reader = reader.option("maxFilesPerTrigger", int(self.max_files_per_trigger))
        stream = reader.text(self.source).select("value", "_metadata")
        writer = stream.writeStream.foreachBatch(self._write_batch).option(
            "checkpointLocation", self.checkpoint_dir
        )
        if once:
            writer = writer.trigger(availableNow=True)
        return Running([writer.start()])
