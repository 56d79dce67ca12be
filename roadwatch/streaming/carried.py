"""Streaming queries whose micro-batches hand a table on to the next one.

Spark's keyed state gives all of a key's new rows to one task.  Where one vehicle
may send a large share of a micro-batch, or where all reports move one clock, the
state is better a table: each micro-batch is then an ordinary batch job over its
rows and the table carried to it, and hot vehicles are split like in any other.

Every micro-batch writes its results and the table it carries on under its own
number.  One that fails is run again by Spark and overwrites what it had written,
so each result is there once, also after a restart on the same folders.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadwatch.streaming.running import Running

Keep = Callable[[DataFrame], DataFrame]
Step = Callable[[DataFrame, DataFrame, Keep], tuple[dict[str, DataFrame], DataFrame]]
BATCH_FOLDER = "micro_batch"


class CarriedStream:
    """``step(rows, carried, keep)`` on every micro-batch of ``reports``.

    It returns the results to write, by name, and the table to carry on, whose
    columns are ``carried_schema``.  The first micro-batch gets an empty table.
    What ``keep`` returns is computed once and kept while the micro-batch runs.
    """

    def __init__(self, reports: DataFrame, step: Step, carried_schema: str | StructType, output_dir: str, checkpoint_dir: str, file_format: str = "parquet"):
        self.reports, self.step, self.carried_schema = reports, step, carried_schema
        self.output_dir, self.checkpoint_dir, self.file_format = output_dir, checkpoint_dir, file_format
        self.carried_dir = os.path.join(checkpoint_dir, "carried")
        self._written: list[str] = []

    def start(self, once: bool = False) -> Running:
        writer = self.reports.writeStream.foreachBatch(self._process).option("checkpointLocation", os.path.join(self.checkpoint_dir, "source"))
        return Running([(writer.trigger(availableNow=True) if once else writer).start()])

    def results(self, spark: SparkSession, name: str) -> DataFrame:
        """All rows written under ``name`` so far."""
        return spark.read.format(self.file_format).load(os.path.join(self.output_dir, name)).drop(BATCH_FOLDER)

    def carried(self, spark: SparkSession) -> DataFrame:
        """The table that the latest micro-batch carried on."""
        root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.carried_dir)
        folders = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
        latest = max(int(f.getPath().getName()) for f in folders)
        return spark.read.schema(self.carried_schema).parquet(self._carried_path(latest))

    def _carried_path(self, number: int) -> str:
        return os.path.join(self.carried_dir, str(number))

    def _process(self, rows: DataFrame, number: int) -> None:
        spark, kept = rows.sparkSession, []
        # Kept tables get as many partitions as their rows need, not one small file per shuffle partition.
        # This session is the stream's own.
        spark.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")

        def keep(table: DataFrame) -> DataFrame:
            kept.append(table.persist(StorageLevel.MEMORY_AND_DISK))
            return table

        try:
            before = spark.read.schema(self.carried_schema).parquet(self._carried_path(number - 1)) if number else spark.createDataFrame([], self.carried_schema)
            results, carry = self.step(rows, before, keep)
            for name, result in results.items():
                result.write.mode("overwrite").format(self.file_format).save(os.path.join(self.output_dir, name, f"{BATCH_FOLDER}={number}"))
            carry.write.mode("overwrite").parquet(self._carried_path(number))
        finally:
            for table in kept:
                table.unpersist()
        self._written.append(self._carried_path(number))
        # A micro-batch is only ever run again from the table before it; older ones are done with.
        while len(self._written) > 2:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._written.pop(0))
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
