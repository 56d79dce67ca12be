"""Byte-level BPE encoding and decoding of whole text columns.

A text is cut into pre-tokens (letters, digits, punctuation or white space
with an optional leading space), and each pre-token's bytes are merged by the
vocabulary's ranked merges.  Every pre-token has a segment tree over the ranks
of its adjacent symbol pairs: the root holds the leftmost lowest-rank merge,
and applying it updates three leaves and their paths, until no pair can merge.
The trees of all new pre-tokens of a batch are kept in one array and advance
together; pre-tokens seen before come from a bounded per-worker memory.  A very
long pre-token is merged in blocks: a sequence of tokens is the right one if every
two neighbours are, so only the seams between blocks are merged again.

Defined results: a null text has no ids (null); an empty text has an empty
list.  Strings of added tokens inside a text become their own id, as in the
``tokenizers`` library with ``add_special_tokens=False``.  Ids that are not in
the vocabulary decode to nothing.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

NO_MERGE = np.int64(2**62)
REMEMBERED = 100_000  # pre-tokens a worker remembers before it starts anew
CHUNK_CHARS = 500_000  # text handled at once; a single longer text is its own chunk
TREE_CELLS = 400_000  # leaves of the segment trees that advance together
LONG = 4_096  # bytes of a pre-token that are merged as one
SEAM = 16  # tokens merged again on either side of a seam, to begin with

# The pre-token pattern of byte-level BPE vocabularies, in exact Unicode classes ...
EXACT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# ... and in the classes of the standard ``re`` module, which is faster and
# agrees with it on all texts without the characters that _unusual() finds.
FAST_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"


def default_tokenizer(path: str | None = None) -> str:
    """``path``, or the 50k byte-level vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def _unusual() -> re.Pattern:
    """Characters that ``re`` and Unicode's own classes put in different classes."""
    odd = []
    for code in range(0x10000):
        c = chr(code)
        kind = unicodedata.category(c)
        digit = c.isdecimal()
        letter = c.isalnum() and not digit
        if letter != kind.startswith("L") or digit != kind.startswith("N") or c in "\x1c\x1d\x1e\x1f":
            odd.append(f"\\u{code:04x}")
    return re.compile(f"[{''.join(odd)}\U00010000-\U0010ffff]")


def _byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """One vocabulary, with the arrays that encoding and decoding need."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        byte_of = _byte_characters()
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.size = max([*vocab.values(), *added.values()]) + 1
        self.token_bytes = [b""] * self.size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token) if token not in added else token.encode()
        for token, i in added.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for c, b in byte_of.items():
            self.byte_ids[b] = vocab[c]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merged = np.array([vocab[a + b] for a, b in pairs] or [0], np.int64)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs] or [-1], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.added = added
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.fast = re.compile(FAST_PATTERN)
        self.exact = None
        self.known: dict[str, bytes] = {}

    def _pre_tokens(self, text: str) -> list[str]:
        if not _unusual().search(text):
            return self.fast.findall(text)
        if self.exact is None:
            import regex

            self.exact = regex.compile(EXACT_PATTERN)
        return self.exact.findall(text)

    def _parts(self, text: str) -> list[str]:
        """Pre-tokens in order; added tokens stand as themselves."""
        if self.split_added is None or not self.split_added.search(text):
            return self._pre_tokens(text)
        parts = []
        for k, part in enumerate(self.split_added.split(text)):
            parts.extend([part] if k % 2 else self._pre_tokens(part))
        return parts

    def _leaf(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, width: int) -> np.ndarray:
        """Tree keys of symbol pairs: rank first, then position; NO_MERGE where no merge exists."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, pair), len(self.pair_keys) - 1)
        found = (self.pair_keys[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_ranks[at] * width + position, NO_MERGE)

    def _merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids (little-endian unsigned 32-bit) of byte strings of at most ``width`` bytes, a power of two."""
        n, across = len(words), width + 1
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        lengths = np.fromiter(map(len, words), np.int64, n)[:, None]
        positions = np.arange(width)
        # The extra last column is "no neighbour".
        symbols = np.full((n, across), -1, np.int64)
        symbols[:, :width] = np.where(positions < lengths, self.byte_ids[raw], -1)
        after = np.where(positions + 1 < lengths, positions + 1, width)
        after = np.concatenate([after, np.full((n, 1), width)], axis=1).ravel()
        before = np.tile(np.r_[width, positions], n)
        tree = np.full((n, 2 * width), NO_MERGE)
        tree[:, width:] = self._leaf(symbols[:, :width], symbols[:, 1:], positions, width)
        level = width // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        symbols, tree = symbols.ravel(), tree.ravel()
        rows = np.arange(n)
        while True:
            root = tree[rows * 2 * width + 1]
            rows, root = rows[root < NO_MERGE], root[root < NO_MERGE]
            if not len(rows):
                break
            start, leaves = rows * across, rows * 2 * width
            at = root % width
            taken = after[start + at]
            follower = after[start + taken]
            symbols[start + at] = self.merged[root // width]
            symbols[start + taken] = -1
            after[start + at] = follower
            before[start + follower] = np.where(follower < width, at, width)
            leader = before[start + at]
            tree[leaves + width + taken] = NO_MERGE
            tree[leaves + width + at] = self._leaf(symbols[start + at], symbols[start + follower], at, width)
            has = leader < width
            led, first = leaves[has], leader[has]
            tree[led + width + first] = self._leaf(symbols[start[has] + first], symbols[start[has] + at[has]], first, width)
            base = np.concatenate([leaves, leaves, led])
            node = np.concatenate([taken, at, first]) + width
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                child = base + 2 * node
                tree[base + node] = np.minimum(tree[child], tree[child + 1])
        symbols = symbols.reshape(n, across)
        kept = symbols >= 0
        flat = symbols[kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(axis=1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _merge_long(self, word: bytes) -> bytes:
        """Ids of a byte string of any length."""
        step, ids = TREE_CELLS // LONG, []
        for k in range(0, len(word), LONG * step):
            blocks = [word[b : b + LONG] for b in range(k, min(len(word), k + LONG * step), LONG)]
            for block in self._merge(blocks, LONG):
                self._append(ids, np.frombuffer(block, "<u4").tolist())
        return np.array(ids, "<u4").tobytes()

    def _append(self, ids: list[int], block: list[int]) -> None:
        """Add the ids of the next block, merging the seam until its outer tokens stay as they were."""
        seam = SEAM
        while ids:
            left, right = ids[-seam:], block[:seam]
            text = b"".join(self.token_bytes[i] for i in left + right)
            width = 1 << (len(text) - 1).bit_length()
            merged = np.frombuffer(self._merge([text], max(2, width))[0], "<u4").tolist()
            if (len(left) == len(ids) or merged[0] == left[0]) and (len(right) == len(block) or merged[-1] == right[-1]):
                ids[-seam:], block = merged, block[seam:]
                break
            seam *= 2
        ids.extend(block)

    def _learn(self, parts: set[str]) -> None:
        """Encode pre-tokens that are not remembered yet."""
        by_width: dict[int, list[str]] = {}
        for part in parts:
            if part in self.known:
                continue
            if part in self.added:
                self.known[part] = np.array([self.added[part]], "<u4").tobytes()
                continue
            size = len(part) if part.isascii() else len(part.encode("utf-8", "replace"))
            if size > LONG:
                self.known[part] = self._merge_long(part.encode("utf-8", "replace"))
                continue
            by_width.setdefault(max(2, 1 << (size - 1).bit_length()), []).append(part)
        for width, group in by_width.items():
            step = max(1, TREE_CELLS // width)
            for k in range(0, len(group), step):
                some = group[k : k + step]
                self.known.update(zip(some, self._merge([p.encode("utf-8", "replace") for p in some], width)))

    def encode_bytes(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        out: list[bytes] = []
        waiting: list[list[str]] = []
        chars = 0
        for text in texts:
            waiting.append(self._parts(text) if text else [])
            chars += len(text or "")
            if chars > CHUNK_CHARS:
                self._flush(waiting, out)
                waiting, chars = [], 0
        self._flush(waiting, out)
        return out

    def _flush(self, waiting: list[list[str]], out: list[bytes]) -> None:
        new: set[str] = set()
        for parts in waiting:
            new.update(parts)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn(new)
        out.extend(b"".join(map(self.known.__getitem__, parts)) for parts in waiting)
        for part in new:
            if len(part) > LONG // 4:
                del self.known[part]

    def decode(self, ids: np.ndarray) -> str:
        token = self.token_bytes
        inside = ids[(ids >= 0) & (ids < self.size)]
        return b"".join([token[i] for i in inside.tolist()]).decode("utf-8", "replace")


_MODELS: dict[str, ByteBpe] = {}


def worker_model(shared) -> ByteBpe:
    """The vocabulary of a broadcast tokenizer file, built once per Python worker."""
    digest, text = shared.value
    if digest not in _MODELS:
        _MODELS[digest] = ByteBpe(text)
    return _MODELS[digest]


def share_tokenizer(spark: SparkSession, path: str | None = None):
    """Broadcast the tokenizer file; its size is that of the vocabulary, whatever the data."""
    import hashlib

    with open(default_tokenizer(path), encoding="utf-8") as f:
        text = f.read()
    return spark.sparkContext.broadcast((hashlib.sha256(text.encode()).hexdigest(), text))


def encode(spark: SparkSession, text: Column | str, tokenizer: str | None = None) -> Column:
    """Token ids (``array<int>``) of a text column."""
    shared = share_tokenizer(spark, tokenizer)

    @F.arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        ids = worker_model(shared).encode_bytes(text.as_py() for text in texts)
        ends = np.cumsum([0, *map(len, ids)]) // 4
        values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
        missing = texts.is_null() if texts.null_count else None
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=missing)

    # Non-deterministic to the planner, so that one evaluation serves every use of the column.
    return bpe_encode.asNondeterministic()(text)


def decode(spark: SparkSession, ids: Column | str, tokenizer: str | None = None) -> Column:
    """The text of a column of token ids; malformed UTF-8 becomes U+FFFD."""
    shared = share_tokenizer(spark, tokenizer)

    @F.arrow_udf("string")
    def bpe_decode(lists: pa.Array) -> pa.Array:
        model = worker_model(shared)
        ends = lists.offsets.to_numpy()
        values = lists.values.fill_null(-1).to_numpy()
        present = lists.is_valid().to_pylist()
        return pa.array([model.decode(values[a:b]) if ok else None for a, b, ok in zip(ends, ends[1:], present)], pa.string())

    return bpe_decode(ids)
