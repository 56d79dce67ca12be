"""Quality rules for web documents, with boilerplate found by line frequency across documents.

Two kinds of rule decide whether a document stays:

* Base rules look at one text: too few words, or too many words inside
  repeated three-word windows.
* Line frequency looks at the corpus: lines are normalised and hashed, and for
  each host the distinct documents that hold a line are counted.  Lines above
  the limits are boilerplate.  A document is rejected as depleted when too few
  words are left without them.

Copies of one document would make all its lines look like boilerplate, so
documents of a host count as one if all their normalised lines are equal.

Everything is built from DataFrame functions.  Defined results: a null text
counts as empty and fails the base rules; a null host is a host of its own;
repeated rows get equal verdicts; an empty table gives no rows; input columns
pass through, replaced where a result column has the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.frames import sized_broadcast, snapshot

SPACE = "[\\x20\\x09-\\x0D]"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE + "+"))


def _lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``MEASURES``: words, characters in words, symbols, repeated lines and words in repeated three-word windows."""
    kept = [c for c in docs.columns if c not in MEASURES]
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns({"_body": body, "_words": _words(body), "_lines": _lines(body)})
    # Hashes of all three-word windows, in order.
    windows = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)),
    )
    hashed = split.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("_hashes"),
    )
    # Sorting the hashes, each with its position in the low bits, brings equal windows together.
    places = F.expr("transform(_hashes, (h, i) -> shiftleft(shiftright(h, _bits), _bits) | i)")
    placed = hashed.withColumn("_bits", F.length(F.bin(F.size("_hashes"))))
    placed = placed.withColumn("_sorted", F.sort_array(places))
    again = """filter(_sorted, (x, k) ->
        (shiftright(x, _bits) = shiftright(get(_sorted, k - 1), _bits) and same(x, get(_sorted, k - 1)))
        or (shiftright(x, _bits) = shiftright(get(_sorted, k + 1), _bits) and same(x, get(_sorted, k + 1))))"""
    full = "get(_hashes, int({0} & (shiftleft(1L, _bits) - 1)))"
    for other in ("get(_sorted, k - 1)", "get(_sorted, k + 1)"):
        again = again.replace(f"same(x, {other})", f"{full.format('x')} = {full.format(other)}")
    repeated = placed.withColumn("_repeats", F.expr(again))
    starts = F.expr("sort_array(transform(_repeats, x -> x & (shiftleft(1L, _bits) - 1)))")
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("total")),
        lambda seen, at: F.struct(at.alias("last"), (seen["total"] + F.least(F.lit(3), at - seen["last"])).alias("total")),
        lambda seen: seen["total"],
    )
    # Always true, but the planner does not know: it would copy the steps above into
    # a later filter on the measures and run them once per word.
    as_planned = F.monotonically_increasing_id() >= 0
    return repeated.select(*kept, *MEASURES[:-1], F.when(as_planned, covered).alias("n_repeat_words"))


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Whether the measures of a text fail the rules on length and repetition."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def depleted(docs: DataFrame, host: str = "source", text: str = "text", max_documents: int = 100, max_share: float = 0.01, min_left: float = 0.2, keep_first: bool = False) -> DataFrame:
    """``body`` (see ``body_key``) of each document with less than ``min_left`` of its words left without boilerplate.

    A line is boilerplate in a host when more than ``max_documents`` distinct
    documents, and more than ``max_share`` of the host's, hold it.  With
    ``keep_first``, one of these documents keeps the line: where a text has many near
    copies, one of them is then not depleted.
    """

    def bare(line: Column) -> Column:
        return F.btrim(line, F.lit(SPACES))

    lines = docs.select(
        F.xxhash64(host).alias("host"),
        body_key(host, text).alias("body"),
        F.sort_array(F.array_distinct(F.transform(
            _lines(F.col(text)),
            lambda line: F.struct(F.xxhash64(F.lower(bare(line))).alias("line"), (F.regexp_count(bare(line), F.lit(SPACE + "+")) + 1).alias("words")),
        ))).alias("lines"),
    ).where(F.size("lines") > 0)
    held = lines.select("host", "body", F.xxhash64("lines").alias("document"), _sum(F.col("lines.words")).alias("all_words"), F.inline("lines"))
    # The text is split into lines once; what follows reads this small table.
    held = snapshot(held)
    # Counted in two steps, so that a line that many documents share is summed before it is shuffled.
    documents = held.groupBy("host", "line", "document").agg(F.lit(1).alias("one")).groupBy("host", "line").agg(F.sum("one").alias("documents"), F.min("document").alias("first"))
    hosts = held.groupBy("host", "document").agg(F.lit(1).alias("one")).groupBy("host").agg(F.sum("one").alias("all_documents"))
    frequent = documents.where(F.col("documents") > max_documents).join(hosts, "host")
    frequent = frequent.where(F.col("documents") > max_share * F.col("all_documents")).select("host", "line", "first")
    counts = F.col("document") != F.col("first") if keep_first else F.lit(True)
    found = held.join(sized_broadcast(frequent), ["host", "line"]).where(counts).groupBy("body", "line").agg(F.max("words").alias("words"), F.max("all_words").alias("all_words"))
    lost = found.groupBy("body").agg(F.sum("words").alias("lost"), F.max("all_words").alias("all_words"))
    return lost.where(F.col("all_words") - F.col("lost") < min_left * F.col("all_words")).select("body")


def body_key(host: str, text: str) -> Column:
    """Equal for rows with equal host and text, whose verdicts are equal too."""
    return F.xxhash64(F.col(host), F.col(text))


def judge(docs: DataFrame, host: str = "source", text: str = "text", keep_first: bool = False) -> DataFrame:
    """``docs`` with ``MEASURES``, ``base_failed`` and ``kept``; for ``keep_first`` see ``depleted``."""
    measured = measure(docs.withColumn("_body_key", body_key(host, text)), text)
    rejected = sized_broadcast(depleted(docs, host, text, keep_first=keep_first)).withColumn("_depleted", F.lit(True))
    joined = measured.join(rejected, measured["_body_key"] == rejected["body"], "left")
    kept = ~base_failed() & F.col("_depleted").isNull()
    columns = [measured[f"`{c}`"] for c in measured.columns if c not in ("base_failed", "kept", "_body_key")]
    return joined.select(*columns, base_failed().alias("base_failed"), kept.alias("kept"))


def keep_good(docs: DataFrame, host: str = "source", text: str = "text", keep_first: bool = False) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, unchanged."""
    rows = docs.select(F.struct("*").alias("row"), F.col(host).alias("host"), F.col(text).alias("text"))
    return judge(rows, "host", "text", keep_first).where("kept").select("row.*")
