"""Quality rules, url rules, archives and language-model scores against plain versions."""

import collections
import gzip
import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from roadwatch.llm import quality, suffix_tree, url_filter, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_measures_equal_a_plain_count(spark):
    rnd = random.Random(2)
    texts = [None, "", " \n ", "a b", "a b c a b c", "x\n\nx\n x\ny|$\n", "é\u00a0ü <b> & #1"]
    texts += [" ".join(rnd.choices("abcde", k=n)) for n in (3, 10, 60, 500)] + ["w" + " w" * 5000, "\n".join(rnd.choices(["one", "two words", ""], k=40))]
    docs = spark.createDataFrame([(i, t, None, "mine") for i, t in enumerate(texts)], "doc_id long, text string, source string, kept string")
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][m] for m in quality.MEASURES) == want, text[:40]
        assert got[i].base_failed == (want[0] < 50 or 2 * want[4] > want[0])
    assert quality.judge(docs.where("false")).count() == 0


def test_boilerplate_documents_go_and_copies_stay(spark):
    rnd = random.Random(7)
    line = lambda n: " ".join("".join(rnd.choices("abcdefgh", k=6)) for _ in range(n))
    footer, copied = line(70), "\n".join(line(15) for _ in range(8))
    rows = [(i, f"{line(4)}\n{footer}", "a") for i in range(130)]  # little but the footer
    rows += [(200 + i, f"{line(60)}\n{line(60)}\n{footer.upper()} ", "a") for i in range(30)]  # enough beside it
    rows += [(300 + i, copied, "a") for i in range(150)]  # one document, many copies
    rows += [(500, f"{line(4)}\n{footer}", "b"), (501, f"{line(4)}\n{footer}", None)]  # rare in their hosts
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, _ in rows if i >= 200}


def test_pages_that_share_several_lines_count_each(spark):
    rnd = random.Random(11)
    line = lambda n: " ".join("".join(rnd.choices("abcdefgh", k=6)) for _ in range(n))
    menu = "\n".join(line(8) for _ in range(9))
    docs = spark.createDataFrame([(i, f"{menu}\n{line(4)}", "a") for i in range(500)], "doc_id long, text string, source string")
    assert quality.keep_good(docs).count() == 0


def test_the_share_of_a_large_host_is_exact(spark):
    above, at = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    # Of 20,000 documents, 201 hold one footer and 200 the other: one percent is the limit.
    footer = lambda i: f"\n{above}" if i < 201 else f"\n{at}" if i < 401 else ""
    docs = spark.createDataFrame([(i, f"page{i}{footer(i)}", "a") for i in range(20_000)], "doc_id long, text string, source string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == set(range(201, 401))


def test_the_longest_rule_decides(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"), ("block", "example.org/a/b"), ("allow", "example.org/a/")]
    cases = {
        "http://WWW.Example.NET/en/1?x#y": "example.net/en/", "http://example.net/en": "net/", "http://net/": "net/", "http://a.net": None, "http://notnet/": None,
        "https://m.example.com/de/": "example.com/de/", "https://example.com/den": None, "http://example.org/a/bc": "example.org/a/b", "http://example.org/a/c/b": "example.org/a/",
        "http://x.org/fr/?q": "org/fr/", "no scheme.net/": None, "": None, None: None, "http://": None, "http://a.net?/": None, "x://y://b.net/": None, "http://b.net//en/": "net/",
    }
    pages = spark.createDataFrame([(u, "mine") for u in [*cases, "http://net/"]], "url string, verdict string")
    found = url_filter.judge_urls(pages, rules).collect()
    assert len(found) == len(cases) + 1
    for row in found:
        assert row.rule == cases[row.url], row
        assert row.verdict == ("allow" if row.rule is None else dict((r, v) for v, r in rules)[row.rule])
    with pytest.raises(ValueError):
        url_filter.judge_urls(pages, [("maybe", "net/")])


def test_archives_return_every_page(spark, scratch):
    big, tie = "<p>é</p>" * 50_000, "x" * 100
    payloads = [tie, tie, "short", "short", None, "", big, "WARC/1.1\r\n\r\n" + tie, tie]
    rows = [(9 - i, None if i == 2 else f"http://a/{i} \n", p, i) for i, p in enumerate(payloads)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int").repartition(3)
    written = warc.write_archives(pages, scratch)
    normal = warc.normalise_archives(written)
    got = {r.page_id: r for r in warc.read_archives(normal).collect()}
    assert len(got) == len(rows)
    for page_id, _, payload, _ in rows:
        data = (payload or "").encode()
        revisit = payload == tie and page_id != 1
        want = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", 1 if revisit else None)
        assert tuple(got[page_id])[1:] == want
    assert warc.read_archives(normal).rdd.getNumPartitions() == written.count() > 1
    # The normalised file still inflates as a whole, and each member holds one record.
    for row in normal.collect():
        with open(row.path, "rb") as f, open(row.path + ".index") as index:
            data = f.read()
            members = [gzip.decompress(data[int(a) : int(a) + int(n)]) for a, n, _ in map(str.split, index)]
        assert b"".join(members) == gzip.decompress(data) and all(m.startswith(b"WARC/1.1\r\n") for m in members)
    assert warc.read_archives(warc.normalise_archives(warc.write_archives(pages.where("false"), scratch))).count() == 0


def test_scores_learn_from_the_training_side(spark):
    rnd = random.Random(6)
    syllables = ["ka", "to", "mi", "ren"]
    text = lambda n: " ".join("".join(rnd.choices(syllables, k=rnd.randint(1, 6))) for _ in range(n))
    texts = [text(120) for _ in range(150)] + [None, "", "Zyx ZYX", text(30_000)] + ["to tomi"] * 2
    texts[5] = texts[1][::-1]  # held out like its original, but not made of the learned syllables
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    rows = {r.doc_id: r for r in suffix_tree.score_documents(docs, F.col("doc_id") % 4 != 1).collect()}
    words = [WORD.findall((t or "").lower()) + ["\n"] for t in texts]
    counts = collections.Counter(w for i, ws in enumerate(words) if i % 4 != 1 for w in ws)
    total, size = sum(counts.values()), len(counts)
    for i, ws in enumerate(words):
        base = sum(math.log10((counts[w] + 1) / (total + size + 1)) for w in ws)
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 4 == 1, len(ws), sum(counts[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert rows[1].score > 0.7 * rows[5].score
    assert suffix_tree.score_documents(docs.where("false"), F.lit(True)).count() == 0


def test_next_symbols_sum_to_one(spark):
    counts = collections.Counter()
    for word in ("banana", "bandana", "ananas", "cab"):
        data = b"\n" * 5 + word.encode() + b"\n"
        for k in range(5, len(data)):
            counts[int.from_bytes(data[k - 5 : k + 1], "big")] += 1
    # Every symbol after one context, seen or not.
    context = int.from_bytes(b"banan"[:5], "big")
    rows = dict(counts) | {context << 8 | a: counts.get(context << 8 | a, 0) for a in range(256)}
    tree = suffix_tree.tree_probabilities(spark.createDataFrame(list(rows.items()), "key long, n long"))
    after = tree.where(F.shiftright("key", 8) == context).collect()
    assert sum(10**r.value for r in after) == pytest.approx(1.0)
