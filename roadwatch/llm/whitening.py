"""Whitening: project vectors on the main axes of their spread, each scaled to variance one.

1. *Scatter.*  Two passes add up the vectors, then the products of the centred
   vectors: one small matrix per task, summed by rows.
2. *Pivoted Cholesky.*  The scatter is factored into a triangle, the widest
   dimension first, until nothing is left.
3. *One-sided Jacobi.*  Pairs of the factor's columns are rotated until all are at
   right angles.  Their squared lengths are then the eigenvalues, their directions
   the components, to high relative precision, since the scatter itself is never
   multiplied again.

Only sums over dimensions reach the driver, never vectors.

Defined results: null and empty vectors, and vectors with a null component, take
no part, nor do vectors of another length than the most common one (of equally
common ones, the longest); repeated rows count each time; directions without any
spread are no components, so equal vectors, like an empty table, give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.frames import snapshot

NO_SPREAD = 1e-13  # of the widest dimension's scatter


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == scatter``, one column for each rank."""
    left = scatter.astype(np.float64)
    columns = []
    limit = NO_SPREAD * np.diag(left).max(initial=0)
    for _ in range(len(left)):
        pivot = int(np.argmax(np.diag(left)))
        if left[pivot, pivot] <= limit:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left = left - np.outer(column, column)
        left[pivot] = left[:, pivot] = 0
        columns.append(column)
    return np.stack(columns, axis=1) if columns else np.zeros((len(left), 0))


def jacobi_components(factor: np.ndarray, tolerance: float = 1e-15) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of ``factor @ factor.T``."""
    columns = factor.T.copy()
    order = np.arange(len(columns) + len(columns) % 2)  # an odd column rests against the one that does not exist
    turned = len(columns) > 1
    while turned:
        turned = False
        for _ in range(len(order) - 1):
            # Half of the columns meet the other half; over all rounds, every two meet once.
            pairs = np.stack([order[: len(order) // 2], order[: len(order) // 2 - 1 : -1]], axis=1)
            a, b = pairs[(pairs < len(columns)).all(axis=1)].T
            order = np.r_[order[0], order[-1], order[1:-1]]
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(axis=1), (y * y).sum(axis=1), (x * y).sum(axis=1)
            slanted = np.abs(xy) > tolerance * x.shape[1] * np.sqrt(xx * yy)
            if not slanted.any():
                continue
            turned = True
            a, b, x, y = a[slanted], b[slanted], x[slanted], y[slanted]
            slope = (yy - xx)[slanted] / (2 * xy[slanted])
            tangent = np.where(slope >= 0, 1.0, -1.0) / (np.abs(slope) + np.hypot(1, slope))
            cosine = (1 / np.hypot(1, tangent))[:, None]
            tangent = tangent[:, None]
            columns[a], columns[b] = cosine * (x - tangent * y), cosine * (y + tangent * x)
    values = (columns**2).sum(axis=1)
    order = np.argsort(-values, kind="stable")
    return values[order], (columns[order] / np.sqrt(values[order])[:, None]).T


def _centred(vectors: pa.Array, total: np.ndarray, count: int) -> np.ndarray:
    """``count`` times the centred integer vectors, without rounding."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    most = int(np.abs(flat).max(initial=0)) * count
    if most >= 2**62:
        flat = flat.astype(object)
    return flat * count - total.astype(flat.dtype)


def _covariance(vectors: DataFrame, width: int, centre: Callable[[pa.Array], np.ndarray], count: int) -> np.ndarray:
    """Covariance of the single column of ``vectors``: arrays of ``width`` numbers, as ``centre`` reads them from Arrow."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summed = np.zeros((width, width))
        for batch in batches:
            rows = centre(batch.column(0))
            summed += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), pa.array(list(summed), pa.list_(pa.float64()))], ["i", "products"])

    entries = vectors.mapInArrow(multiply, "i int, products array<double>").select("i", F.posexplode("products").alias("j", "product"))
    out = np.zeros((width, width))
    for i, j, product in entries.groupBy("i", "j").agg(F.sum("product")).toPandas().itertuples(index=False):
        out[i, j] = product
    return out / max(count, 1)


def whiten(rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error): one row per vector and component.

    ``vector`` holds integers, so sums are exact.  ``n`` vectors take part;
    ``deviation`` is the squared distance from their mean, times ``n`` squared;
    ``explained`` is the component's share of the variance; ``identity_error`` is
    how far the covariance of the whitened vectors is from the identity.
    """
    named = rows.select(F.col(id_column).alias("id"), F.col(vector).cast("array<bigint>").alias("vector"))
    usable = snapshot(named.where("size(vector) > 0 and forall(vector, x -> x is not null)"))
    widths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width, count = widths or (1, 0)
    usable = usable.where(F.size("vector") == width)
    sums = usable.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("total"))
    total = np.array([int(r.total) for r in sums.orderBy("i").collect()], object)

    covariance = _covariance(usable.select("vector"), width, lambda v: _centred(v, total, count).astype(np.float64) / count, count)
    values, axes = jacobi_components(pivoted_cholesky(covariance))
    explained = values / max(np.trace(covariance), np.finfo(float).tiny)
    values, axes = values[:components], axes[:, :components]

    @F.arrow_udf("struct<deviation:decimal(38,0),whitened:array<double>>")
    def project(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.struct([("deviation", pa.decimal128(38, 0)), ("whitened", pa.list_(pa.float64()))]))
        centred = _centred(vectors, total, count)
        largest = int(np.abs(centred).max(initial=0))
        exact = centred if largest**2 * width < 2**63 else centred.astype(object)
        deviation = pa.array([int(d) for d in (exact * exact).sum(axis=1)], pa.decimal128(38, 0))
        whitened = (centred.astype(np.float64) / count) @ axes / np.sqrt(values)
        return pa.StructArray.from_arrays([deviation, pa.array(list(whitened), pa.list_(pa.float64()))], ["deviation", "whitened"])

    projected = snapshot(usable.select("id", project("vector").alias("p")).select("id", "p.*"))
    error = 0.0
    if len(values):
        to_rows = lambda v: v.flatten().to_numpy().reshape(len(v), -1)
        error = float(np.abs(_covariance(projected.select("whitened"), len(values), to_rows, count) - np.eye(len(values))).max())
    shares = F.array(*[F.lit(float(e)) for e in explained[: len(values)]]) if len(values) else F.lit(None).cast("array<double>")
    return projected.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias(id_column),
        (F.col("place") + 1).alias("component"),
        F.lit(count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
