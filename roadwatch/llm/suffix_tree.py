"""Language-model scores from a probabilistic suffix tree.

The symbols are the bytes of a text's lower-cased words, joined by spaces and
closed by an end symbol.  The tree's states are contexts of up to five bytes.  A
context is kept when its next symbols diverge enough from what its longest kept
suffix predicts (a likelihood-ratio test), so frequent and informative contexts
grow long and the others stay short.  Each state mixes its own counts with its
suffix's distribution, and a symbol is scored by the longest suffix state of
what stands before it.

The tree and the word counts grow with the corpus, so no task holds all of them:
documents are dealt into blocks, every block asks for the contexts and words it
holds, and gets back their values.

Defined results: null and empty texts are the end symbol alone; rows without an
id are scored like others; repeated rows count and score each; an empty table
gives no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.frames import stored

DEPTH = 5  # bytes of context
COUNT_BYTES, SCORE_BYTES = 2_000_000, 300_000  # text handled at once
REMEMBERED = 100_000  # words whose values a task remembers
WORD_KEY = np.int64(-(2**63))  # keys of words have the highest bit, keys of contexts do not


def _symbols(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys (context and next symbol, six bytes) of all symbols of the texts; which are real; where each text starts."""
    start = b"\n" * DEPTH
    parts = [b"%b%b\n" % (start, b" ".join((t or b"").lower().split())) for t in texts]
    starts = np.cumsum([0, *map(len, parts)])
    data = np.frombuffer(start + b"".join(parts), np.uint8)
    keys = np.zeros(starts[-1], np.int64)
    for k in range(DEPTH + 1):
        keys = keys << 8 | data[k : k + len(keys)]
    real = np.ones(len(keys), bool)
    for k in range(DEPTH):
        real[starts[:-1] + k] = False
    return keys, real, starts[:-1]


def _word_keys(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64).view(np.int64) | WORD_KEY


class Values:
    """Values of sorted 64-bit keys.  Most keys are found by one look at their hash slot, the others by search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.shift = np.uint64(62 - max(8, len(keys).bit_length()))
        self.slots = np.zeros(1 << (64 - int(self.shift)), np.int32)
        self.slots[self._slot(self.keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift

    def of(self, keys: np.ndarray) -> np.ndarray:
        at = self.slots[self._slot(keys)]
        missed = np.flatnonzero(self.keys[at] != keys)
        at[missed] = np.searchsorted(self.keys, keys[missed])
        return self.values[at]


def _chunks(batch: pa.RecordBatch, most: int) -> Iterator[tuple[list, list, list[bytes | None]]]:
    """(ids, learned, texts) of a batch, in pieces of about ``most`` bytes."""
    ids, learned, texts, size = [], [], [], 0
    for i, learn, text in zip(batch.column("id").to_pylist(), batch.column("learn").to_pylist(), batch.column("text")):
        ids.append(i)
        learned.append(learn)
        texts.append(text.as_py())
        size += len(texts[-1] or b"")
        if size > most:
            yield ids, learned, texts
            ids, learned, texts, size = [], [], [], 0
    if ids:
        yield ids, learned, texts


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, key, n): every context and word of each block of documents, with its number in the learned ones."""

    def result() -> pa.RecordBatch:
        keys, n = _merge(grams)
        names = list(words)
        keys = np.concatenate([keys, _word_keys(names)])
        n = np.concatenate([n, np.fromiter(words.values(), np.int64, len(names))])
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), block, np.int32)), pa.array(keys), pa.array(n)], ["block", "key", "n"])

    block, grams, words = None, [], Counter()
    for batch in batches:
        numbers = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(numbers[1:] != numbers[:-1]) + 1).tolist(), len(numbers)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if block is not None and block != numbers[a]:
                yield result()
                grams, words = [], Counter()
            block = numbers[a]
            for _, learned, texts in _chunks(batch.slice(a, b - a), COUNT_BYTES):
                keys, real, starts = _symbols(texts)
                learn = np.repeat(np.array(learned, np.int64), np.diff([*starts, len(keys)]))
                found, at = np.unique(keys[real & (learn == 1)], return_counts=True)
                others = np.unique(keys[real & (learn == 0)])
                grams += [(found, at), (others, np.zeros(len(others), np.int64))]
                if len(grams) > 16:
                    grams = [_merge(grams)]
                for learn_it, text in zip(learned, texts):
                    split = (text or b"").lower().split()
                    if learn_it:
                        words.update(split)
                    else:
                        for word in split:
                            words.setdefault(word, 0)
    if block is not None:
        yield result()


def _merge(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in counts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in counts]), len(keys)).astype(np.int64)


def tree_probabilities(symbols: DataFrame, min_gain: float = 1.0) -> DataFrame:
    """(key, value): log10 probability of each symbol after its context, from rows (key, n) of counts.

    A context is a state if the log-likelihood its own distribution gains over
    its suffix's is above ``min_gain`` nats for each of its next symbols.
    """
    total = symbols.agg(F.sum("n")).first()[0] or 0
    level = symbols.groupBy((F.col("key").bitwiseAND(255)).alias("key")).agg(F.sum("n").alias("n"))
    known = level.select("key", ((F.col("n") + 1) / F.lit(total + 256.0)).alias("p"))
    for depth in range(1, DEPTH + 1):
        mask = 2 ** (8 * (depth + 1)) - 1
        level = symbols.groupBy(F.col("key").bitwiseAND(mask).alias("key")).agg(F.sum("n").alias("n")) if depth < DEPTH else symbols.select("key", "n")
        shorter = known.withColumnsRenamed({"key": "suffix", "p": "before"})
        level = level.withColumn("suffix", F.col("key").bitwiseAND(mask >> 8)).join(shorter, "suffix")
        context = Window.partitionBy(F.shiftright("key", 8))  # at most 256 rows
        seen = F.col("n") > 0
        level = level.withColumns({"all": F.sum("n").over(context), "kinds": F.sum(seen.cast("int")).over(context)})
        gain = F.sum(F.when(seen, F.col("n") * F.log(F.col("n") / F.col("all") / F.col("before"))).otherwise(0.0)).over(context)
        mixed = (F.col("n") + F.col("kinds") * F.col("before")) / (F.col("all") + F.col("kinds"))
        known = level.withColumn("gain", gain).select("key", F.when((F.col("kinds") > 0) & (F.col("gain") > min_gain * F.col("kinds")), mixed).otherwise(F.col("before")).alias("p"))
    return known.select("key", F.log10("p").alias("value"))


def _score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over each document's symbols and words; a block's values come before its documents."""
    block, keys, values, words = None, [], [], {}
    known: Values | None = None
    for batch in batches:
        numbers, is_text = batch.column("block").to_numpy(), batch.column("kind").to_numpy()
        change = (numbers[1:] != numbers[:-1]) | (is_text[1:] != is_text[:-1])
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(numbers)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            part = batch.slice(a, b - a)
            if numbers[a] != block:
                block, keys, values, words, known = numbers[a], [], [], {}, None
            if not is_text[a]:
                keys.append(part.column("key").to_numpy().copy())
                values.append(part.column("value").to_numpy().copy())
                continue
            if known is None:
                known = Values(np.concatenate(keys), np.concatenate(values))
                keys, values = [], []
            for ids, learned, texts in _chunks(part, SCORE_BYTES):
                symbols, real, starts = _symbols(texts)
                found = np.zeros(len(symbols))
                found[real] = known.of(symbols[real])
                scores = np.add.reduceat(found, starts)
                split = [(t or b"").lower().split() for t in texts]
                if len(words) > REMEMBERED:
                    words.clear()
                new = list({w for s in split for w in s} - words.keys())
                if new:
                    words.update(zip(new, known.of(_word_keys(new)).tolist()))
                base = [np.fromiter(map(words.__getitem__, s), np.float64, len(s)) for s in split]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array([not x for x in learned]), pa.array([len(s) + 1 for s in split], pa.int64()),
                     pa.array([int(np.count_nonzero(x)) for x in base], pa.int64()), pa.array([float(x.sum()) for x in base]), pa.array(scores)],
                    ["id", "held_out", "n_tokens", "known_words", "word_score", "score"],
                )


def score_documents(docs: DataFrame, learn: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all rows of ``docs`` by a model of those where ``learn`` is true.

    Returns the id, held_out, n_tokens (words and one end), n_known (tokens that
    were learned), train_tokens, base_score (log10 probability by single words,
    add-one smoothed) and score (log10 probability by the suffix tree).
    """
    spark = docs.sparkSession
    blocks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 3)
    body = F.col(text).cast("binary")
    rows = docs.select(
        F.pmod(F.xxhash64(id_column, text), F.lit(blocks)).cast("int").alias("block"),
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(learn, F.lit(True)).alias("learn"),
        body.alias("text"),
    )
    counted = rows.repartition("block").sortWithinPartitions("block").mapInArrow(_count_blocks, "block int, key bigint, n bigint")
    # One row per context or word, with the blocks that ask for it: never more than there are blocks.
    asked = stored(counted.groupBy("key").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks")), "language-model")
    words = asked.where("key < 0")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    ends = rows.where("learn").count()
    tokens, distinct = size[0] + ends, size[1] + (ends > 0)
    tree = tree_probabilities(asked.where("key >= 0").select("key", "n"))
    values = asked.where("key >= 0").join(tree, "key").select("key", "value", "blocks").unionAll(words.select("key", F.log10(F.col("n") + 1.0), "blocks"))
    nothing = {"id": F.lit(None).cast("long"), "learn": F.lit(None).cast("boolean"), "text": F.lit(None).cast("binary")}
    answers = values.select(F.explode("blocks").alias("block"), F.lit(0).alias("kind"), "key", "value").withColumns(nothing)
    texts = rows.select("block", F.lit(1).alias("kind"), F.lit(0).cast("long").alias("key"), F.lit(0.0).alias("value"), "id", "learn", "text")
    both = answers.unionByName(texts).repartition("block").sortWithinPartitions("block", "kind")
    scored = both.mapInArrow(_score_blocks, "id bigint, held_out boolean, n_tokens bigint, known_words bigint, word_score double, score double")
    smoothing = math.log10(tokens + distinct + 1)
    return scored.select(
        F.col("id").alias(id_column),
        "held_out",
        "n_tokens",
        (F.col("known_words") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("word_score") + math.log10(ends + 1) - F.col("n_tokens") * smoothing).alias("base_score"),
        "score",
    )
