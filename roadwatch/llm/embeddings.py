"""Near duplicates among embedding vectors, by cross-polytope hashing.

A vector is rotated by three rounds of random signs and a fast Hadamard
transform.  The hash is the axis it then lies closest to, with its sign (a vertex
of the cross-polytope); two rotations make one bucket number, and several tables
repeat this.  Vectors whose choice was narrow are also put into the buckets of
their next best choices (multiprobe).  Vectors that meet in a bucket are compared
by cosine in double precision, so no link is wrong.

Equal vectors are compared once, with their number.  Links are counted where two
vectors first meet, and never listed: a bucket returns counts, and only as many
links as connect its vectors.

Defined results: vectors that are null, zero, or hold null or non-finite
components link with nothing, nor do rows without a label; vectors of different
length never link; rows without an id link with nothing; ids are taken to be
unique, and repeated vectors are copies of each other; an empty table gives no rows.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.components import connected_components, spanning_links
from roadwatch.llm.frames import snapshot
from roadwatch.llm.groups import map_groups, split_groups

TABLES = 5
PROBES = 3  # buckets per table; at cosine 0.98 a pair misses one table in 15, and all in a million
SEED = 20240229
BLOCK = 2_000  # vectors compared with all of a group at once


@lru_cache(maxsize=8)
def _signs(size: int) -> np.ndarray:
    return np.random.default_rng(SEED).choice([-1.0, 1.0], (TABLES, 2, 3, size))


def _rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of sign flips and the fast Hadamard transform."""
    size = vectors.shape[1]
    for flips in signs:
        vectors = vectors * flips
        step = 1
        while step < size:
            pairs = vectors.reshape(len(vectors), -1, 2, step)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(vectors), size)
            step *= 2
        vectors = vectors / np.sqrt(size)
    return vectors


def buckets(vectors: np.ndarray) -> np.ndarray:
    """Bucket numbers of unit vectors: one row each, ``PROBES`` for every table."""
    count, width = vectors.shape
    size = max(2, 1 << (width - 1).bit_length())
    padded = np.zeros((count, size))
    padded[:, :width] = vectors
    out = np.empty((count, TABLES, PROBES), np.int64)
    rows = np.arange(count)
    for table, signs in enumerate(_signs(size)):
        best, second, lost = [], [], []
        for half in signs:
            turned = _rotate(padded, half)
            order = np.argsort(-np.abs(turned), axis=1)[:, :2]
            value = turned[rows[:, None], order]
            vertex = order * 2 + (value < 0)
            best.append(vertex[:, 0])
            second.append(vertex[:, 1])
            lost.append(np.abs(value[:, 0]) - np.abs(value[:, 1]))
        a, b = np.stack([best[0], second[0]]), np.stack([best[1], second[1]])
        choices = np.stack([a[i] * 2 * size + b[j] for i, j in ((0, 0), (1, 0), (0, 1), (1, 1))][:PROBES], axis=1)
        out[:, table] = choices + table * (2 * size) ** 2
    return out.reshape(count, -1)


def _compare(table: pa.Table, starts: np.ndarray, min_cosine: float) -> pa.RecordBatch:
    """Links of each vector that are first met in these buckets, and links that connect them."""
    ids, copies, chunks, own, bucket = (table.column(c).to_numpy() for c in ("id", "copies", "chunk", "own", "bucket"))
    sizes = np.diff(starts)
    out = []
    for a, b in zip(starts[:-1][sizes > 1].tolist(), starts[1:][sizes > 1].tolist()):
        vectors = _units(table.column("vector").slice(a, b - a).combine_chunks())
        codes = None
        for k in range(0, b - a, BLOCK):
            i, j = np.nonzero(vectors[k : k + BLOCK] @ vectors.T >= min_cosine)
            i += k
            # Each pair once, and only between the two chunks that this part of a split group compares.
            fresh = (i < j) & (own[a + i] | (chunks[a + i] != chunks[a + j]))
            i, j = i[fresh], j[fresh]
            if not len(i):
                continue
            if codes is None:
                codes = np.sort(buckets(vectors), axis=1)
            first = _first_meeting(codes, i, j) == bucket[a]
            x, y = a + i[first], a + j[first]
            larger, smaller = spanning_links(np.maximum(ids[a + i], ids[a + j]), np.minimum(ids[a + i], ids[a + j]))
            out.append((ids[x], copies[y], np.full(len(x), -1)))
            out.append((ids[y], copies[x], np.full(len(x), -1)))
            out.append((larger, np.zeros(len(larger), np.int64), smaller))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
    frame = pa.table([pa.array(c.astype(np.int64)) for c in columns], ["id", "links", "smaller"])
    summed = frame.group_by(["id", "smaller"]).aggregate([("links", "sum")])
    missing = pa.compute.if_else(pa.compute.less(summed["smaller"], 0), None, summed["smaller"])
    return pa.table([summed["id"], summed["links_sum"], missing], ["id", "links", "smaller"]).combine_chunks().to_batches()[0] if summed.num_rows else None


def _first_meeting(codes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The lowest bucket that both vectors of each pair are in."""
    out = np.empty(len(i), np.int64)
    for k in range(0, len(i), 50_000):
        a, b = codes[i[k : k + 50_000]], codes[j[k : k + 50_000]]
        same = (a[:, :, None] == b[:, None, :]).any(axis=2)
        out[k : k + 50_000] = np.where(same.any(axis=1), a[np.arange(len(a)), same.argmax(axis=1)], -1)
    return out


def link_vectors(rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding", label: str = "label", min_cosine: float = 0.98) -> DataFrame:
    """(id, n_links, component_id, kept) per row: how many other vectors of its label lie within ``min_cosine``, and the smallest id reachable over such links."""
    values = F.col(vector).cast("array<float>")
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.exists("vector", lambda x: x != 0)
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    named = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label).alias("label"), values.alias("vector"))
    named = snapshot(named.withColumn("vector", F.when(usable & finite, F.col("vector"))))
    distinct = named.where("vector is not null").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = snapshot(distinct)

    @F.arrow_udf("array<bigint>")
    def hashes(vectors: pa.Array) -> pa.Array:
        found: list = [None] * len(vectors)
        widths = pa.compute.list_value_length(vectors).to_numpy()
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            codes = buckets(_units(vectors.take(pa.array(rows))))
            for row, code in zip(rows.tolist(), codes):
                found[row] = code
        return pa.array(found, pa.list_(pa.int64()))

    # Only vectors of one label and length can link, so these are part of the key.
    placed = distinct.select("id", "label", "copies", "vector", F.explode(hashes("vector")).alias("bucket"))
    placed = placed.select(F.xxhash64("label", F.size("vector"), "bucket").alias("key"), "id", "copies", "bucket", "vector")
    schema = "id bigint, links bigint, smaller bigint"
    met = snapshot(map_groups(split_groups(placed, "key"), "key", lambda table, starts: _compare(table, starts, min_cosine), schema))
    counts = met.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(met.where("smaller is not null").select("id", "smaller")).withColumnRenamed("node", "id")
    joined = distinct.join(counts, "id", "left").join(components, "id", "left")
    groups = joined.select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return named.join(groups, ["label", "vector"], "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length, in double precision and scaled to length one."""
    flat = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)
