"""Session defaults and the shared work folder.

Jobs that must write intermediate tables, checkpoints or result files take
their folders as arguments.  When a caller leaves a folder out, it is placed
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach.  Only a local-mode session without such a
folder gets a fresh temporary one, so that tests and notebooks run as is.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every roadwatch session wants: adaptive execution (runtime
# broadcast decisions, partition coalescing, skew-join splitting), UTC, and
# streaming session windows merged within each partition before the shuffle
# (a unit flooding the feed sends one partial session, not every report).
RECOMMENDED_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "roadwatch") -> SparkSession:
    """A local-mode session with roadwatch's recommended settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def scale_conf(input_bytes: int, target_partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on a cluster.

    Shuffle partitions are sized so that each holds about
    ``target_partition_bytes`` of the input (the detectors' shuffles carry
    at most the input's columns), so sorts and windows fit in executor
    memory and spill rarely; adaptive execution then coalesces small
    partitions and splits skewed ones at the same advisory size.  Scan
    splits use the same size.  For 100 TB this gives about 400,000 shuffle
    partitions, capped at 500,000.
    """
    partitions = max(200, min(500_000, -(-int(input_bytes) // target_partition_bytes)))
    size = f"{target_partition_bytes // (1024 * 1024)}m"
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": size,
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder set on the context).  A
    local-mode session without one gets a new temporary folder; a cluster
    session without one is an error, since a machine-local folder would not
    be visible to executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="roadwatch-checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir() or folder
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors; "
        "roadwatch keeps its work tables and stream checkpoints there"
    )


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "roadwatch", f"{name}-{uuid.uuid4().hex[:12]}")
