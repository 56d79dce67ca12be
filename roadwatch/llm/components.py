"""Connected components of a graph given as links between 64-bit ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.frames import snapshot

LINKS = "larger bigint, smaller bigint"


def spanning_links(larger: np.ndarray, smaller: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest node it reaches through the given links."""
    nodes, ends = np.unique(np.concatenate([larger, smaller]), return_inverse=True)
    a, b = ends[: len(larger)], ends[len(larger) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
        if np.array_equal(root, before):
            break
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by those of its own components."""
    for batch in batches:
        larger, smaller = spanning_links(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(larger), pa.array(smaller)], ["larger", "smaller"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``: the smallest node it reaches.

    Takes the first two columns, in any order and with repeats; rows with a
    null end are ignored.  Alternates two steps until nothing changes: every
    node's larger neighbours are linked to its smallest neighbour, then its
    smaller ones are.  Each step is a grouped minimum and a join, and no step
    gathers a component in one place.
    """
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    pairs = links.select(F.greatest(a, b).alias("larger"), F.least(a, b).alias("smaller")).where(a.isNotNull() & b.isNotNull() & (a != b))
    current = snapshot(pairs.mapInArrow(_shorten, LINKS).distinct())
    state = None
    while True:
        both = current.select(F.col("larger").alias("node"), F.col("smaller").alias("next")).unionAll(current.select("smaller", "larger"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("next")).alias("low"))
        upward = both.join(lowest, "node").where("next > node and next != low").select(F.col("next").alias("larger"), F.col("low").alias("smaller")).distinct()
        lowest = upward.groupBy("larger").agg(F.min("smaller").alias("low"))
        linked = upward.join(lowest, "larger")
        down = linked.where("smaller != low").select(F.col("smaller").alias("larger"), F.col("low").alias("smaller"))
        current = snapshot(down.unionAll(lowest.select("larger", F.col("low").alias("smaller"))).distinct())
        now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("larger", "smaller"))).first()
        if now == state:
            break
        state = now
    return current.select(F.col("larger").alias("node"), F.col("smaller").alias("component")).unionAll(
        current.select("smaller", "smaller").distinct()
    )
