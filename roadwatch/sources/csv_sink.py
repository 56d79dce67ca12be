"""CSV result files: headerless, comma-joined, one line per result row.

Results are rendered to text with built-in expressions
(:mod:`roadwatch.functions.formatting`) and written with Spark's text
writer, replacing any earlier output of the same name.

By default a result "file" is written the way Spark writes any dataset: a
folder of that name holding one part file per task, so the write stays
parallel at any size and every reader (Spark, Hive, shell ``cat name/*``)
sees the lines.  ``single_file=True`` writes exactly one file of that name
instead, through a single writer task; use it only for results known to be
small.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.formatting import csv_line, double_text, int_text
from roadwatch.schema import (
    ACCIDENT_COLUMNS,
    AVERAGE_SPEED_FINE_COLUMNS,
    SPEED_FINE_COLUMNS,
)

LINE = "line"


def speed_fine_lines(fines: DataFrame) -> DataFrame:
    return fines.select(csv_line(*[int_text(F.col(c)) for c in SPEED_FINE_COLUMNS]).alias(LINE))


def average_speed_fine_lines(fines: DataFrame) -> DataFrame:
    cols = [int_text(F.col(c)) for c in AVERAGE_SPEED_FINE_COLUMNS[:-1]]
    cols.append(double_text(F.col("avg_spd")))
    return fines.select(csv_line(*cols).alias(LINE))


def accident_lines(alerts: DataFrame) -> DataFrame:
    return alerts.select(csv_line(*[int_text(F.col(c)) for c in ACCIDENT_COLUMNS]).alias(LINE))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def _replace(spark: SparkSession, source, target) -> None:
    """Rename ``source`` onto ``target``, replacing an earlier file there in
    one step (Hadoop's overwriting rename)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    rename_option = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    context.rename(source, target, options)


def write_lines(lines: DataFrame, output_dir: str, name: str, single_file: bool = False) -> str:
    """Write a one-column ``line`` DataFrame as the headerless result ``name``
    in ``output_dir``, replacing an earlier one.  Returns the written path."""
    target = os.path.join(output_dir, name)
    if not single_file:
        lines.select(LINE).write.mode("overwrite").text(target)
        return target
    spark = lines.sparkSession
    staging = os.path.join(output_dir, f"_staging-{name}-{uuid.uuid4().hex[:8]}")
    lines.select(LINE).repartition(1).write.mode("errorifexists").text(staging)
    fs, staging_path, jvm = _hadoop_fs(spark, staging)
    parts = [
        s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")
    ]
    target_path = jvm.org.apache.hadoop.fs.Path(target)
    if parts:
        _replace(spark, parts[0], target_path)
    else:
        empty = jvm.org.apache.hadoop.fs.Path(staging, "empty")
        fs.create(empty, True).close()
        _replace(spark, empty, target_path)
    fs.delete(staging_path, True)
    return target


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written result, without terminators."""
    return spark.read.text(path).withColumnRenamed("value", LINE)
