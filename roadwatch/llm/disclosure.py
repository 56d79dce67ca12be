"""Personal data, and the words that give it away.

*Identifiers* (email and IP addresses, card and phone numbers) are found by their
form.  *Disclosing terms* are found by what the corpus says about them:

1. Around each identifier, the words within ``REACH`` characters are noted, with
   the document's family: near copies of one text share a family, so a text that
   was copied a thousand times is one piece of evidence, not a thousand.
2. A word seen with an identifier in enough families is a candidate.  All texts
   are searched for the candidates, to learn in how many documents each occurs.
3. A word's mutual information with an identifier, compared with all there is to
   know about that identifier, leaves ``-log2 P(identifier | word)`` bits open.
   Words that leave at most ``remove_bits`` open are removed wherever they occur;
   those that leave at most ``generalise_bits`` are generalised.

Defined results: null and empty texts hold nothing; a row without an id is judged
like any other; rows that share an id are judged one by one; an empty table gives
no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.frames import sized_broadcast, stored

KINDS = ("email", "ip", "card", "phone")
# Runs that cannot start a match are passed over whole, so that long ones take no longer.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++((?:\.[0-9]+){3})?")
CARD = re.compile(r"[0-9]++(?:[\x20-][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
TERM = re.compile(r"\w+")
REACH = 100
SLOTS = 1 << 20  # of the filter that finds candidates in the texts


def _digits(text: str) -> str:
    return "".join(DIGITS.findall(text))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every identifier, by kind and start; the spans of different kinds may overlap."""
    found = []
    if "@" in text:
        found += [("email", *m.span()) for m in EMAIL.finditer(text) if m[1]]
    if "." in text:
        found += [("ip", *m.span()) for m in IP.finditer(text) if m[1] and all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = _digits(match[0])
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *match.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _blank(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with its identifiers blanked out, at the same length."""
    parts, at = [], 0
    for start, end in sorted(s[1:] for s in spans):
        parts += [text[at:start], " " * (end - max(start, at))]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _family(text: str) -> int:
    """A number that near copies share: the lowest hash of three successive words."""
    words = text.split()
    return min(xxhash.xxh64_intdigest(" ".join(words[k : k + 3])) for k in range(max(1, len(words) - 2))) >> 1


def _evidence(text: str, spans: list[tuple[str, int, int]]) -> set[tuple[str, str]]:
    """(identifier, word) for the words near each identifier."""
    blank, out = _blank(text, spans), set()
    for kind, start, end in spans:
        value = text[start:end].lower() if kind == "email" else _digits(text[start:end])
        around = blank[max(0, start - REACH - 1) : end + REACH + 1]
        first, last = (start > REACH), len(around) - (end + REACH < len(text))
        # Words that the reach cuts in two are left out.
        out |= {(f"{kind}:{value}", m[0].lower()) for m in TERM.finditer(around) if m.start() >= first and m.end() <= last}
    return out


class TermFilter:
    """A fixed-size filter over terms: it never misses one of them, and rarely lets another word pass."""

    def __init__(self, terms: DataFrame):
        slot = F.pmod(F.xxhash64("term"), F.lit(SLOTS)).cast("int").alias("slot")
        marked = np.zeros(SLOTS, bool)
        marked[terms.select(slot).distinct().toPandas()["slot"].to_numpy()] = True
        self.marked = marked.tobytes()

    def among(self, text: str) -> set[str]:
        """The words of ``text``, in lower case, that may be terms."""
        marked, slot = self.marked, xxhash.xxh64_intdigest
        return {word for word in map(str.lower, set(TERM.findall(text))) if marked[slot(word, 42) % SLOTS]}


def find_identifiers(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans`` (kind, start, end), the ``family`` of the text and ``evidence`` (identifier, term)."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    pair = pa.list_(pa.struct([("identifier", pa.string()), ("term", pa.string())]))

    @F.arrow_udf("struct<spans:array<struct<kind:string,start:bigint,end:bigint>>,family:bigint,evidence:array<struct<identifier:string,term:string>>>")
    def search(texts: pa.Array) -> pa.Array:
        all_spans, families, pairs = [], [], []
        for value in texts:
            text = value.as_py() or ""
            spans = identifiers(text)
            all_spans.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
            families.append(_family(text) if spans else None)
            pairs.append([dict(zip(("identifier", "term"), p)) for p in _evidence(text, spans)] if spans else [])
        return pa.StructArray.from_arrays([pa.array(all_spans, span), pa.array(families, pa.int64()), pa.array(pairs, pair)], ["spans", "family", "evidence"])

    return docs.withColumn("found", search("text")).select(*docs.columns, "found.*")


def count_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, all_documents): in how many documents each term occurs."""
    wanted = TermFilter(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(wanted.among(text.as_py() or ""))
                if len(seen) > 200_000:
                    yield counted(seen)
                    seen.clear()
        yield counted(seen)

    def counted(seen: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["term", "documents"])

    return docs.select("text").mapInArrow(count, "term string, documents bigint").groupBy("term").agg(F.sum("documents").alias("all_documents"))


def find_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(row, term, start, end) for every occurrence of a term outside of identifiers."""
    wanted = TermFilter(terms)
    word = pa.list_(pa.struct([("term", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<term:string,start:bigint,end:bigint>>")
    def search(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            text, hits = value.as_py() or "", []
            if near := wanted.among(text):
                outside = _blank(text, identifiers(text))
                hits = [{"term": m[0].lower(), "start": m.start(), "end": m.end()} for m in TERM.finditer(outside) if m[0].lower() in near]
            out.append(hits)
        return pa.array(out, word)

    return docs.select("row", F.explode(search("text")).alias("hit")).select("row", "hit.*").join(terms, "term")


def disclosures(found: DataFrame, families: float) -> DataFrame:
    """(identifier, term, documents): words near an identifier in at least ``families`` families of documents.

    Families count by their share of the documents: where one of them holds
    nearly all, the number is close to one.
    """
    pairs = found.select("family", F.explode("evidence").alias("pair")).groupBy("pair.identifier", "pair.term", "family").count()
    squares = F.sum(F.col("count").cast("double") ** 2)
    together = pairs.groupBy("identifier", "term").agg(F.sum("count").alias("documents"), (F.sum("count") ** 2 / squares).alias("families"))
    return together.where(F.col("families") >= families).select("identifier", "term", "documents")


def find_disclosures(docs: DataFrame, id_column: str = "doc_id", families: float = 3, remove_bits: float = 1, generalise_bits: float = 3) -> DataFrame:
    """(row, id, spans) per document: identifiers by kind and start, then disclosing terms by start.

    A span is (kind, start, end, action) in characters, end exclusive.  Its kind is
    email, ip, card, phone or term; its action is ``remove`` or ``generalise``.
    """
    numbered = docs.select(F.col(id_column).alias("id"), "text", _row(id_column).alias("row"))
    found = stored(find_identifiers(numbered).drop("text"), "identifiers")
    close = stored(disclosures(found, families), "disclosures")
    bits = F.min(F.log2(F.col("all_documents") / F.col("documents")))
    risky = close.join(count_terms(numbered, close), "term").groupBy("term").agg(bits.alias("bits")).where(F.col("bits") <= generalise_bits)
    risky = sized_broadcast(risky.select("term", F.when(F.col("bits") <= remove_bits, "remove").otherwise("generalise").alias("action")))
    terms = find_terms(numbered, risky).select("row", F.struct(F.lit("term").alias("kind"), "start", "end", "action").alias("span")).distinct()
    terms = terms.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("terms"))
    spans = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit("remove").alias("action")))
    return found.join(terms, "row", "left").select("row", F.col("id").alias(id_column), F.concat(spans, F.coalesce("terms", F.array())).alias("spans"))


def sanitise(docs: DataFrame, id_column: str = "doc_id", **limits: float) -> DataFrame:
    """``docs`` with personal data and disclosing terms replaced in ``text``.

    What is removed leaves its kind, such as ``[EMAIL]``; a generalised term leaves
    what it is: ``[NUMBER]``, ``[NAME]`` (it starts with a capital) or ``[WORD]``.
    """

    @F.arrow_udf("string")
    def replace(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([_replace(t.as_py(), s.as_py()) for t, s in zip(texts, spans)], pa.string())

    found = find_disclosures(docs, id_column, **limits).where("size(spans) > 0").select("row", "spans").dropDuplicates(["row"])
    joined = docs.withColumn("_row", _row(id_column)).join(found.toDF("_row", "_spans"), "_row", "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(replace("text", "_spans"))
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])


def _row(id_column: str) -> Column:
    """Ids may repeat or be missing, so a row is known by its id and text."""
    return F.xxhash64(id_column, "text")


def _replace(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        start, end = span["start"], span["end"]
        if start >= at:
            first = text[start]
            general = "NUMBER" if first.isdigit() else "NAME" if first.isupper() else "WORD"
            parts += [text[at:start], f"[{span['kind'].upper() if span['action'] == 'remove' else general}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
