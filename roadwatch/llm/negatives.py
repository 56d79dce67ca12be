"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors are cut into segments, and each segment is stored as its mean and its
deviation (the length of what is left without the mean).  For two vectors, the
product of the means, plus or minus the product of the deviations, bounds what a
segment adds to their inner product.  A search first bounds all pairs by few long
segments, then the pairs that may still matter by short ones, and scores only
what is left exactly.  What still matters is known from the best rows found so far.

The search runs twice: for the best rows of an anchor's own label (its
positives), then for the best rows of other labels within the score window of
each positive.  Anchors and rows are dealt into a grid; a task holds one bounded
block of anchors and streams a share of the rows past it.

Defined results: rows with a null id or label, a null or empty vector, or a null
component take no part; of several rows with one id the least (label, vector)
counts; vectors of different length never meet; equal scores go by the smaller
id; an anchor without positives, or a positive without negatives in its window,
gives no rows, as does an empty table.  Inner products must fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.frames import snapshot

SEGMENTS = (16, 4)  # entries in a segment, from coarse to fine
BLOCK_ENTRIES = 4_000_000  # vector entries of the anchors that a task holds
PAIR_ROWS, PAIR_ANCHORS = 1_024, 4_096  # pairs bounded at once
SMALL_SHARE, SMALL_GRID = 2_000, 32  # rows in a share, and shares, of a small table
LEAST, MOST = -(2**62), 2**62


def summarise(vectors: np.ndarray) -> np.ndarray:
    """Per vector, the means and then the deviations of its segments, for every length in ``SEGMENTS``.

    They are scaled so that plain inner products of means and of deviations bound
    the vectors' own.  One more deviation covers rounding.
    """
    rows, width = vectors.shape
    spare = np.linalg.norm(vectors, axis=1)[:, None] * 1e-4
    out = []
    for size in SEGMENTS:
        parts = np.zeros((rows, -(-width // size) * size))
        parts[:, :width] = vectors
        parts = parts.reshape(rows, -1, size)
        mean = parts.mean(axis=2)
        deviation = np.linalg.norm(parts - mean[:, :, None], axis=2)
        out += [mean * np.sqrt(size), deviation, spare]
    return np.concatenate(out, axis=1)


def _levels(summary: np.ndarray, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(means, deviations) of each level of a summary."""
    out, at = [], 0
    for size in SEGMENTS:
        segments = -(-width // size)
        out.append((summary[:, at : at + segments], summary[:, at + segments : at + 2 * segments + 1]))
        at += 2 * segments + 1
    return out


def _matrix(lists: pa.Array, kind: type) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(lists), -1)


class AnchorBlock:
    """Anchors with score windows (slots), and the best rows found for each slot."""

    def __init__(self, table: pa.Table, own_label: bool, keep: int):
        table = table.combine_chunks()
        column = {c: table.column(c).combine_chunks() for c in table.column_names}
        self.own_label, self.keep = own_label, keep
        self.ids = column["id"].to_numpy()
        self.vectors = _matrix(column["vector"], np.int64)
        self.levels = _levels(_matrix(column["summary"], np.float64), self.vectors.shape[1])
        self.names = pc.unique(column["label"])
        self.labels = pc.index_in(column["label"], value_set=self.names).to_numpy(zero_copy_only=False)
        # Anchors may have fewer slots than others; the missing ones are empty windows.
        counts = pc.list_value_length(column["lows"]).to_numpy(zero_copy_only=False)
        self.slots = int(counts.max(initial=1))
        filled = np.arange(self.slots) < counts[:, None]
        self.lows = np.full(filled.shape, MOST)
        self.highs = np.full(filled.shape, LEAST)
        self.lows[filled] = column["lows"].flatten().to_numpy()
        self.highs[filled] = column["highs"].flatten().to_numpy()
        self.floors = self.lows.copy()
        self.best = [np.zeros(0, np.int64)] * 3  # slot number over all anchors, score, id
        self.length = np.abs(self.vectors).max(initial=1) * float(self.vectors.shape[1])

    def add(self, batch: pa.RecordBatch) -> None:
        """Take the rows of ``batch`` into account."""
        ids = batch.column("id").to_numpy()
        vectors = _matrix(batch.column("vector"), np.int64)
        levels = _levels(_matrix(batch.column("summary"), np.float64), vectors.shape[1])
        labels = pc.fill_null(pc.index_in(batch.column("label"), value_set=self.names), -1).to_numpy(zero_copy_only=False)
        for row in range(0, len(ids), PAIR_ROWS):
            rows = slice(row, row + PAIR_ROWS)
            for anchor in range(0, len(self.ids), PAIR_ANCHORS):
                anchors = slice(anchor, anchor + PAIR_ANCHORS)
                wanted = (self.labels[anchors, None] == labels[None, rows]) == self.own_label
                if self.own_label:
                    wanted &= self.ids[anchors, None] != ids[None, rows]
                i, j = self._candidates(anchors, [(m[rows], d[rows]) for m, d in levels], wanted)
                if len(i):
                    self._keep_best(i + anchor, self._scores(i + anchor, vectors[rows], j), ids[rows][j])

    def _candidates(self, anchors: slice, levels: list[tuple[np.ndarray, np.ndarray]], wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs whose bounds leave room for a score that counts, refined level by level."""
        lowest, highest = self.floors[anchors].min(axis=1), self.highs[anchors].max(axis=1)
        (means, deviations), *finer = [(m[anchors], d[anchors]) for m, d in self.levels]
        middle, spread = means @ levels[0][0].T, deviations @ levels[0][1].T
        i, j = np.nonzero(wanted & (middle + spread >= lowest[:, None]) & (middle - spread <= highest[:, None]))
        for (means, deviations), (row_means, row_deviations) in zip(finer, levels[1:]):
            if 8 * len(i) > wanted.size:  # most pairs are left: bound all of them at once
                middle, spread = (means @ row_means.T)[i, j], (deviations @ row_deviations.T)[i, j]
            else:
                middle = np.einsum("ij,ij->i", means[i], row_means[j])
                spread = np.einsum("ij,ij->i", deviations[i], row_deviations[j])
            near = (middle + spread >= lowest[i]) & (middle - spread <= highest[i])
            i, j = i[near], j[near]
        return i, j

    def _scores(self, anchors: np.ndarray, vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact inner products of pairs."""
        exact = self.length * np.abs(vectors).max(initial=1) < 2**53  # doubles hold every partial sum
        if exact and 8 * len(rows) > len(vectors):
            first, last = anchors.min(), anchors.max() + 1
            return (self.vectors[first:last].astype(np.float64) @ vectors.T.astype(np.float64))[anchors - first, rows].astype(np.int64)
        out = np.empty(len(rows), np.int64)
        for k in range(0, len(rows), 65_536):
            part = slice(k, k + 65_536)
            out[part] = np.einsum("ij,ij->i", self.vectors[anchors[part]], vectors[rows[part]])
        return out

    def _keep_best(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        found = []
        for slot in range(self.slots):
            fits = (scores >= self.floors[anchors, slot]) & (scores <= self.highs[anchors, slot])
            found.append((anchors[fits] * self.slots + slot, scores[fits], ids[fits]))
        new = [np.concatenate(c) for c in zip(*found)]
        if not len(new[0]):
            return
        slots, scores, ids = (np.concatenate(c) for c in zip(self.best, new))
        order = np.lexsort((ids, -scores, slots))
        slots, scores, ids = slots[order], scores[order], ids[order]
        starts = np.r_[0, np.flatnonzero(np.diff(slots)) + 1]
        place = np.arange(len(slots)) - np.repeat(starts, np.diff(np.r_[starts, len(slots)]))
        kept = place < self.keep
        self.best = [slots[kept], scores[kept], ids[kept]]
        full = place == self.keep - 1
        self.floors.reshape(-1)[slots[full]] = scores[full]

    def result(self) -> pa.RecordBatch:
        slots, scores, ids = self.best
        columns = [self.ids[slots // self.slots], (slots % self.slots).astype(np.int32), ids, scores]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "slot", "id", "score"])


def _search(rows: DataFrame, anchors: DataFrame, grid: tuple[int, int], own_label: bool, keep: int) -> DataFrame:
    """(anchor, slot, id, score, rank): the ``keep`` best rows within each anchor's score windows.

    ``anchors`` are rows with the arrays ``lows`` and ``highs``, one window per slot.
    """
    blocks, shares = grid
    tile = ["width", "block", "share"]
    none = F.lit(None).cast("array<bigint>")
    held = anchors.withColumns({"block": F.pmod(F.hash("id"), F.lit(blocks)), "share": F.explode(F.sequence(F.lit(0), F.lit(shares - 1))), "is_row": F.lit(False)})
    passing = rows.withColumns({"lows": none, "highs": none, "share": F.pmod(F.hash("id"), F.lit(shares)), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "is_row": F.lit(True)})
    dealt = held.unionByName(passing).repartition(*tile).sortWithinPartitions(*tile, "is_row")

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, block = None, [], None
        for batch in batches:
            marks = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (*tile, "is_row")], axis=1)
            cuts = np.r_[0, np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1, len(marks)]
            for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if start == end:
                    continue
                part, key = batch.slice(start, end - start), tuple(marks[start, :3])
                if key != current:
                    if block is not None:
                        yield block.result()
                    current, waiting, block = key, [], None
                if not marks[start, 3]:
                    waiting.append(part)
                elif waiting or block is not None:
                    if block is None:
                        block, waiting = AnchorBlock(pa.Table.from_batches(waiting), own_label, keep), []
                    block.add(part)
        if block is not None:
            yield block.result()

    found = dealt.mapInArrow(stream, "anchor bigint, slot int, id bigint, score bigint")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_negatives(
    rows: DataFrame,
    is_anchor: str,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vector`` holds integers and a score is an inner product.  Rows for which the
    SQL condition ``is_anchor`` on ``id`` is true are anchors.  A negative scores from
    ``low_percent`` to ``high_percent`` of its positive's score.
    """

    @F.arrow_udf("array<double>")
    def summaries(vectors: pa.Array) -> pa.Array:
        found: list = [None] * len(vectors)
        widths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
        for width in np.unique(widths):
            same = np.flatnonzero(widths == width)
            for row, summary in zip(same.tolist(), summarise(_matrix(vectors.take(pa.array(same)), np.float64))):
                found[row] = summary
        return pa.array(found, pa.list_(pa.float64()))

    named = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<bigint>").alias("vector"))
    usable = named.where("id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
    single = usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    kept = snapshot(single.select("*", F.size("vector").alias("width"), summaries("vector").alias("summary")))
    total, asking, width = kept.agg(F.count("*"), F.count_if(F.expr(is_anchor)), F.max("width")).first()
    blocks = -(-max(asking, 1) * (width or 1) // BLOCK_ENTRIES)
    # Each share of the rows needs all anchors, and returns up to 20 rows for each: few shares where there are many anchors.
    shares = max(1, min(-(-total // SMALL_SHARE), SMALL_GRID), total * blocks // (20 * max(asking, 1)))
    anchors = kept.where(is_anchor)

    everything = {"lows": F.array(F.lit(LEAST)), "highs": F.array(F.lit(MOST))}
    near = snapshot(_search(kept, anchors.withColumns(everything), (blocks, shares), True, positives))
    share = "{0}(cast(score as decimal(20, 0)) * {1} / 100)"
    windows = near.select(
        "anchor", "rank",
        F.expr(share.format("ceil", low_percent)).cast("long").alias("low"),
        F.expr(share.format("floor", high_percent)).cast("long").alias("high"),
    )
    windows = windows.groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "low", "high"))).alias("w"))
    windows = windows.select("id", F.col("w.low").alias("lows"), F.col("w.high").alias("highs"))
    hard = _search(kept, anchors.join(windows, "id"), (blocks, shares), False, negatives)
    positive = near.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(positive, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
