"""SimHash near-duplicate detection with a covering code as anchor points.

A fingerprint has 64 bits: bit i is set if it is set in more than half of the
hashes of a text's word shingles.  Two fingerprints that differ in few bits
differ in at most half as many (rounded down) in one of their 32-bit halves.
Each half has a covering code: every value lies within the covering radius of
a codeword, its anchor.  A fingerprint is copied to the anchors of all values
within the threshold of its half, which lie within covering radius plus
threshold, so two close fingerprints always meet at an anchor.  Fingerprints
are compared there, on all 64 bits.

Per half, the code joins the binary Golay code (23 bits, covering radius 3),
a Hamming code (7 bits, radius 1) and the two bits that remain.

Defined results: a null or empty text, or one without words, has fingerprint
zero and links like any other; equal fingerprints always link; a row without an
id takes part but cannot name a component; an empty table gives no rows.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.components import LINKS, connected_components, spanning_links
from roadwatch.llm.frames import sized_broadcast, snapshot
from roadwatch.llm.groups import map_groups, split_groups

SEED = 42
GOLAY = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SMALL_GROUP = 64
BITS_AT_ONCE = 200_000  # hashes whose bits are counted together


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of a text in UTF-8, as a signed 64-bit number."""
    words = (text or b"").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1].tolist()
    hash64 = xxhash.xxh64_intdigest
    last = ends[shingle_words - 1 :].tolist() or [len(joined)]
    hashes = np.array([hash64(joined[a:b], SEED) for a, b in zip(starts, last)], ">u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), BITS_AT_ONCE):
        bits = np.unpackbits(hashes[k : k + BITS_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """SimHash (``bigint``) of a text column over XXH64 hashes of its word shingles, repeats included."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return simhash.asNondeterministic()((F.col(text) if isinstance(text, str) else text).cast("binary"))


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders by the generator, and the flips that turn a remainder's values into codewords.

    The remainders of the low 12 and the high 11 bits add up to that of all 23.
    """
    single, rest = [], 1
    for _ in range(23):
        single.append(rest)
        rest = rest << 1
        rest = rest ^ GOLAY if rest & 0x800 else rest
    low, high = np.zeros(1 << 12, np.uint16), np.zeros(1 << 11, np.uint16)
    for table, remainders in ((low, single[:12]), (high, single[12:])):
        for bit, remainder in enumerate(remainders):
            table[1 << bit : 2 << bit] = table[: 1 << bit] ^ remainder
    flips = np.zeros(2048, np.uint32)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            value = sum(1 << b for b in bits)
            flips[low[value & 0xFFF] ^ high[value >> 12]] = value
    return low, high, flips


def nearest_anchor(half: np.ndarray) -> np.ndarray:
    """The codeword that covers each 32-bit value."""
    low, high, flips = _golay_tables()
    golay = half & 0x7FFFFF
    golay = golay ^ flips[low[golay & 0xFFF] ^ high[golay >> 12]]
    hamming = (half >> 23) & 0x7F
    syndrome = np.zeros_like(hamming)
    for bit in range(7):
        syndrome ^= np.where(hamming >> bit & 1, bit + 1, 0).astype(hamming.dtype)
    hamming = hamming ^ np.where(syndrome, 1 << (syndrome.astype(np.int64) - 1).clip(0), 0).astype(hamming.dtype)
    return golay | hamming << 23 | (half >> 30) << 30


def anchors(fingerprints: np.ndarray, max_distance: int) -> list[np.ndarray]:
    """For each fingerprint, the anchors (with their half) it is copied to."""
    threshold = max_distance // 2
    flips = [0, *(sum(1 << b for b in bits) for w in range(1, threshold + 1) for bits in combinations(range(32), w))]
    value = fingerprints.view(np.uint64)
    out = []
    for k, half in enumerate(((value & 0xFFFFFFFF).astype(np.uint32), (value >> np.uint64(32)).astype(np.uint32))):
        reached = nearest_anchor(half[:, None] ^ np.array(flips, np.uint32)).astype(np.int64)
        out.append(np.sort(reached + (k << 32), axis=1))
    both = np.concatenate(out, axis=1)
    new = np.concatenate([np.ones((len(both), 1), bool), both[:, 1:] != both[:, :-1]], axis=1)
    return [row[keep] for row, keep in zip(both, new)]


def _near(fingerprints: np.ndarray, ids: np.ndarray, starts: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``max_distance`` in each group, without listing all pairs of a large one."""
    one, two = [], []
    sizes = np.diff(starts)
    group = np.repeat(np.arange(len(sizes)), sizes)
    small = np.flatnonzero((sizes > 1) & (sizes <= SMALL_GROUP))
    if len(small):
        rows = np.flatnonzero(np.isin(group, small))
        f, g, i = fingerprints[rows], group[rows], ids[rows]
        for step in range(1, int(sizes[small].max())):
            near = np.flatnonzero((g[step:] == g[:-step]) & (np.bitwise_count(f[step:] ^ f[:-step]) <= max_distance))
            one.append(i[near])
            two.append(i[near + step])
    for k in np.flatnonzero(sizes > SMALL_GROUP):
        # Walk from row to row; a row that was reached is never compared again.
        f, i = fingerprints[starts[k] : starts[k + 1]], ids[starts[k] : starts[k + 1]]
        unseen, waiting = np.arange(len(f)), []
        while len(unseen) or waiting:
            if not waiting:
                waiting, unseen = [unseen[0]], unseen[1:]
            at = waiting.pop()
            near = np.bitwise_count(f[unseen] ^ f[at]) <= max_distance
            if near.any():
                found, unseen = unseen[near], unseen[~near]
                one.append(np.full(len(found), i[at]))
                two.append(i[found])
                waiting.extend(found.tolist())
    if not one:
        return ids[:0], ids[:0]
    return np.concatenate(one), np.concatenate(two)


def link_fingerprints(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links between the ids of ``prints`` (fingerprint, id) that connect all within ``max_distance`` bits of each other."""

    @F.arrow_udf("array<bigint>")
    def copy_to(values: pa.Array) -> pa.Array:
        lists = anchors(values.to_numpy(), max_distance)
        ends = np.cumsum([0, *map(len, lists)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(lists) if lists else np.zeros(0, np.int64)))

    def compare(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        f = table.column("fingerprint").to_numpy().view(np.uint64)
        a, b = _near(f, table.column("id").to_numpy(), starts, max_distance)
        larger, smaller = spanning_links(np.maximum(a, b), np.minimum(a, b))
        return pa.RecordBatch.from_arrays([pa.array(larger), pa.array(smaller)], ["larger", "smaller"])

    copies = prints.select(F.explode(copy_to("fingerprint")).alias("anchor"), "fingerprint", "id")
    return map_groups(split_groups(copies, "anchor").drop("chunk", "own"), "anchor", compare, LINKS)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) per row: the component is the smallest id reachable over links of few differing bits."""
    prints = snapshot(docs.select(F.col(id_column).alias("id"), fingerprint(text, shingle_words).alias("fingerprint")))
    # Copies meet here, before anything is compared: one row per fingerprint goes on.
    distinct = snapshot(prints.groupBy("fingerprint").agg(F.min("id").alias("id")))
    components = connected_components(link_fingerprints(distinct.where("id is not null"), max_distance))
    named = distinct.join(components, distinct["id"] == components["node"], "left")
    named = named.select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def keep_one(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate component: that with the smallest id.  Rows without an id stay."""
    found = snapshot(near_duplicates(docs, id_column, text, shingle_words, max_distance).where(F.col(id_column).isNotNull()))
    others = found.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    kept = docs.join(sized_broadcast(others), id_column, "left_anti").select(*docs.columns)
    if found.groupBy(id_column).count().where("count > 1").isEmpty():
        return kept
    return kept.where(F.col(id_column).isNotNull()).dropDuplicates([id_column]).unionAll(kept.where(F.col(id_column).isNull()))
