"""Chat formatting with a loss mask, proven by reading the result back.

A conversation is a row of turns, each rendered as one line-framed block::

    <|turn|>role
    text<|end|>

Texts and roles may hold anything, control strings included.  Every block is
therefore parsed again by a deterministic parser right after it is rendered.  Its
control strings must be those of its frame alone, and its role and text those that
went in.  Otherwise the conflicting content is escaped and the block parsed again,
until both agree.  So no text can open or close a turn, whoever reads the output.
Blocks are self-delimiting, so the joined blocks of a conversation parse to its
turns, and a conversation of any length is formatted one turn at a time.

Defined results: null roles and texts count as empty; turns are ordered by
``turn`` (null first), then role and text; repeated rows are turns of their own;
an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, END, LINE = "<|turn|>", "<|end|>", "<|line|>"
# Inside a role or text, a control string gets one backslash more than it has.
CONTROL = re.compile(r"<(\\*)\|(turn|end|line)\|>")
MARKER = re.compile(r"<\|(turn|end|line)\|>")
ESCAPED = re.compile(r"<(\\*)\\\|(turn|end|line)\|>")
BLOCK = re.compile(r"<\|turn\|>([^\n]*)\n(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return CONTROL.sub(r"<\1\\|\2|>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|\2|>", text)


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The (role, text) turns of formatted text; None if it is not made of whole blocks."""
    turns, at = [], 0
    while at < len(formatted):
        block = BLOCK.match(formatted, at)
        if block is None:
            return None
        turns.append((unescape(block[1].replace(LINE, "\n")), unescape(block[2])))
        at = block.end()
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """One block, and where the text starts and ends in it."""
    for written_role, written in ((role, text), (role, escape(text)), (escape(role).replace("\n", LINE), escape(text))):
        head = f"{TURN}{written_role}\n"
        block = f"{head}{written}{END}"
        frame = ["turn", *["line"] * role.count("\n"), "end"]
        if MARKER.findall(block) == frame and parse(block) == [(role, text)]:
            return block, len(head), len(head) + len(written)
    raise ValueError(f"the turn of {role!r} does not survive formatting")


def format_turns(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, turn, formatted, loss_start, loss_end): one block per turn.

    A conversation's blocks, joined in the order of ``turn`` and ``formatted``,
    are its training text.  The loss covers the characters from ``loss_start``
    to ``loss_end`` of a block; both are null for turns that are not trained on.
    """

    @F.arrow_udf("struct<formatted:string,loss_start:int,loss_end:int>")
    def blocks(roles: pa.Array, texts: pa.Array) -> pa.Array:
        rows = []
        for role, text in zip(roles.to_pylist(), texts.to_pylist()):
            block, start, end = render(role, text)
            rows.append((block, start, end) if role == trained_role else (block, None, None))
        columns = list(zip(*rows)) or [[], [], []]
        arrays = [pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int32(), pa.int32()))]
        return pa.StructArray.from_arrays(arrays, ["formatted", "loss_start", "loss_end"])

    block = blocks(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    return conversations.select("conv_id", "turn", block.alias("block")).select("conv_id", "turn", "block.*")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation says, read back from its blocks.

    Returns conv_id, n_turns, turns_sha256 (over role, newline, text, newline of
    each turn), loss_chars and loss_sha256 (over the unescaped text under the
    loss mask) and formatted_chars.  A digest needs its text in order, so a
    conversation passes through one task, a batch of turns at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, row, turns, loss = None, None, None, None

        def finished() -> pa.RecordBatch:
            done = row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}
            return pa.RecordBatch.from_pylist([done], DIGEST)

        for batch in batches:
            ids, blocks, starts, ends = (batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))
            for conv_id, block, start, end in zip(ids, blocks, starts, ends):
                if row is None or conv_id != current:
                    if row is not None:
                        yield finished()
                    current, turns, loss = conv_id, hashlib.sha256(), hashlib.sha256()
                    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                for role, text in parse(block):
                    row["n_turns"] += 1
                    turns.update(f"{role}\n{text}\n".encode())
                row["formatted_chars"] += len(block)
                if start is not None:
                    trained = unescape(block[start:end])
                    row["loss_chars"] += len(trained)
                    loss.update(trained.encode())
        if row is not None:
            yield finished()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return ordered.withColumn("conv_id", F.col("conv_id").cast("long")).mapInArrow(read, schema)


DIGEST = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)
