"""Best-fit packing of documents into fixed-length training sequences.

The pieces are counted by length, and a linear program over *configurations*
(multisets of lengths that fit one sequence) covers that histogram with as few
sequences as possible.  It is solved by multiplicative weights: every length
carries a price that falls as its demand is met, and a knapsack dynamic program
over the prices finds the most valuable configurations to use next.  The
fractional solution is rounded down to whole sequences, and best fit places the
few pieces that remain.  Only the histogram (one number per possible length)
reaches the Spark driver; pieces are placed where they are, by their rank among
the pieces of their length.

Defined results: a null or empty text is a document of the end token alone;
repeated rows are packed each; an empty table gives no rows.  A length below 1
or above the capacity is an error.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.bpe import share_tokenizer
from roadwatch.llm.frames import snapshot
from roadwatch.llm.token_ids import TokenIds

PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


def document_pieces(spark: SparkSession, text: Column | str, capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None) -> Column:
    """The pieces of each text: its ids and ``end_id``, cut from the end into ``capacity`` ids.

    Only texts of more than ``capacity`` ids are cut; all their pieces but the
    first are full.  Each piece has its number, start, length and the CRC-32
    of its ids as little-endian unsigned 32-bit integers.
    """
    shared = share_tokenizer(spark, tokenizer)

    @F.arrow_udf(PIECES)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TokenIds(shared.value[1])  # 30 MB, which the worker gives back with the task
        for texts in batches:
            yield cut_texts(encoder, texts)

    def cut_texts(encoder: TokenIds, texts: pa.Array) -> pa.Array:
        ends, rows = [0], []
        for text in texts:
            ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id)).astype("<u4")
            first = (len(ids) - 1) % capacity + 1
            starts = [0, *range(first, len(ids), capacity)]
            rows += [(k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
            ends.append(len(rows))
        columns = list(zip(*rows)) or [[], [], [], []]
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
        pieces = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["piece", "start", "length", "ids_crc32"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)

    return cut(text)


def _best_values(prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack over lengths: the best total price in each room, and the length to take first (0: none)."""
    lengths = np.flatnonzero(prices > 0)
    value, take = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        fit = lengths[: np.searchsorted(lengths, room, side="right")]
        if len(fit):
            worth = value[room - fit] + prices[fit]
            best = worth.argmax()
            if worth[best] > value[room - 1]:
                value[room], take[room] = worth[best], fit[best]
                continue
        value[room] = value[room - 1]
    return value, take


def _configuration(take: np.ndarray, capacity: int, first: int, limit: np.ndarray) -> list[int]:
    """Lengths of one sequence that holds ``first``, by the knapsack's choices within ``limit`` of each length."""
    chosen, room = [first], capacity - first
    while room > 0:
        length = int(take[room])
        if length and chosen.count(length) < limit[length]:
            chosen.append(length)
            room -= length
        else:
            room -= 1
    return chosen


def solve_configurations(histogram: np.ndarray, rounds: int = 20, rate: float = 8.0) -> list[tuple[int, list[int]]]:
    """(number of sequences, lengths in each) that hold every piece of ``histogram[length]`` exactly once.

    Each round prices the lengths, finds the knapsack's best companions for
    every length and adds an equal share of the demand in full sequences.
    """
    capacity = len(histogram) - 1
    demand = np.maximum(histogram, 1).astype(np.float64)
    covered = np.zeros(capacity + 1)
    weights: dict[tuple[int, ...], float] = {}
    present = np.flatnonzero(histogram)
    for step in range(1, rounds + 1):
        # A length that is covered ahead of the round's share loses value, one that lags gains.
        ahead = covered[present] / demand[present] - (step - 1) / rounds
        prices = np.zeros(capacity + 1)
        prices[present] = present / capacity * np.exp(-rate * ahead)
        _, take = _best_values(prices, capacity)
        open_share = np.maximum(step / rounds * demand - covered, 0)
        for first in present[::-1].tolist():
            need = open_share[first]
            if need <= 0:
                continue
            lengths = _configuration(take, capacity, first, np.where(open_share > 0, histogram, 0))
            kinds, counts = np.unique(lengths, return_counts=True)
            amount = min(need, (open_share[kinds] / counts).min())
            if sum(lengths) < capacity - 1:
                continue
            key = tuple(lengths)
            weights[key] = weights.get(key, 0.0) + amount
            covered[kinds] += counts * amount
            open_share[kinds] -= counts * amount
    left = histogram.astype(np.int64).copy()
    plans = []
    for lengths, amount in sorted(weights.items(), key=lambda x: -x[1]):
        kinds, counts = np.unique(lengths, return_counts=True)
        times = int(min(np.floor(amount + 1e-9), (left[kinds] // counts).min()))
        if times:
            plans.append((times, list(lengths)))
            left[kinds] -= counts * times
    return plans + _best_fit(left)


def _best_fit(left: np.ndarray) -> list[tuple[int, list[int]]]:
    """Best fit, longest first, by whole groups of equal sequences."""
    capacity = len(left) - 1
    rooms: dict[int, list[tuple[int, list[int]]]] = {}
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        for room in sorted(r for r in rooms if r >= length):
            while count and rooms.get(room):
                times, held = rooms[room].pop()
                fit = min(room // length, -(-count // times)) if count >= times else 1
                used = min(times, count // fit)
                if used < times:
                    rooms[room].append((times - used, held))
                rooms.setdefault(room - fit * length, []).append((used, held + [length] * fit))
                count -= used * fit
        if count:
            fit = capacity // length
            if count // fit:
                rooms.setdefault(capacity - fit * length, []).append((count // fit, [length] * fit))
            if count % fit:
                rooms.setdefault(capacity - count % fit * length, []).append((1, [length] * (count % fit)))
    return [plan for group in rooms.values() for plan in group]


def _slots(plans: list[tuple[int, list[int]]]) -> tuple[np.ndarray, ...]:
    """Where the pieces of each length go: sorted by length and first rank; with base sequence, pieces per sequence and offset."""
    rows, ranks, base = [], {}, 0
    for times, lengths in plans:
        offset = 0
        for length, count in zip(*np.unique(lengths, return_counts=True)):
            length, count = int(length), int(count)
            rows.append((length, ranks.get(length, 0), base, count, offset))
            ranks[length] = ranks.get(length, 0) + times * count
            offset += length * count
        base += times
    table = np.array(sorted(rows) or [(0, 0, 0, 1, 0)], np.int64)
    return tuple(table.T)


def pack(pieces: DataFrame, capacity: int = 1024, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in sequences of at most ``capacity``.

    Columns of those names are replaced.  The pieces are read three times, so
    pass a stored table or a snapshot.
    """
    spark = pieces.sparkSession
    size = F.col(length)
    counts = pieces.groupBy(size.cast("long").alias("length")).count()
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.where(F.col("length").between(1, capacity)).collect():  # one row per possible length
        histogram[row["length"]] = row["count"]
    checked = F.when(size.between(1, capacity), size.cast("long")).otherwise(F.raise_error(F.lit(f"piece lengths must be 1 to {capacity}")).cast("long"))
    slots = spark.sparkContext.broadcast(_slots(solve_configurations(histogram)))

    # Ranks within a length: counted per hash bucket, so that a length that a
    # third of all pieces share is numbered by many tasks.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    named = pieces.select(F.struct(*columns).alias("row"), checked.alias("size"))
    named = named.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))
    before = Window.partitionBy("size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = named.groupBy("size", "bucket").count().select("size", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("size", "bucket").orderBy("row")) - 1
    ranked = named.withColumn("inside", inside).join(starts, ["size", "bucket"])

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, first, base, each, offset = slots.value
        sizes, ranks = sizes.to_numpy(), ranks.to_numpy()
        # Length and rank in one sortable number: ranks stay below 2**50.
        at = np.searchsorted(lengths * 2**50 + first, sizes * 2**50 + ranks, side="right") - 1
        turn = ranks - first[at]
        return pa.StructArray.from_arrays([pa.array(base[at] + turn // each[at]), pa.array(offset[at] + turn % each[at] * sizes)], ["sequence_id", "offset"])

    placed = ranked.select("row", place(F.col("size"), F.col("first") + F.col("inside")).alias("place"))
    return placed.select("row.*", "place.*")


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """Tokenise ``docs``, cut long ones and pack all pieces: one row per piece, with its place."""
    cut = document_pieces(docs.sparkSession, F.col(text), capacity, end_id, tokenizer)
    pieces = docs.select(F.col(id_column), cut.alias("pieces")).select(id_column, F.inline("pieces"))
    return pack(snapshot(pieces), capacity)
