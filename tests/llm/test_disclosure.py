"""Personal data and the words that give it away.  All people, addresses and numbers here are made up."""

import random
import re

from roadwatch.llm import disclosure

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        values = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(v - 9 if v > 9 else v for v in values) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_identifiers_equal_the_plain_patterns():
    rnd = random.Random(7)
    pieces = ["a", "b.c", "@", "@x.y", ".", "-", " ", "+", "(", ")", "1", "25", "256", "4242424242424242", "0", "\n", "ü", "_", "12.3.4.5", "+49 30 1234567"]
    for _ in range(3_000):
        text = "".join(rnd.choices(pieces, k=rnd.randint(1, 25)))
        expected = [(kind, *m.span()) for kind, form in FORMS.items() for m in re.finditer(form, text) if _valid(kind, m[0])]
        assert disclosure.identifiers(text) == expected, text


def test_long_runs_take_no_longer():
    for run in ("a" * 2_000_000, "1" * 2_000_000, "1 " * 1_000_000, "+1" * 1_000_000, "1." * 1_000_000):
        disclosure.identifiers(run)


def _words(rnd, count):
    return " ".join("".join(rnd.choices("abcdefghij", k=6)) for _ in range(count))


def _documents():
    rnd = random.Random(3)
    rows = [f"{_words(rnd, 60)} write to Ottokar or to ok17@mail.example please {_words(rnd, 60)}" for _ in range(6)]
    rows += [f"{_words(rnd, 40)} said Ottokar again"]  # gives the address away without naming it
    rows += [f"{_words(rnd, 60)} please write to the office or to us" for _ in range(60)]
    copied = f"{_words(rnd, 80)} Brunhilde ip 10.20.30.40 {_words(rnd, 80)}"
    rows += [copied + f" {k}" for k in range(50)]  # near copies are one piece of evidence
    return [(i, text) for i, text in enumerate(rows)]


def test_a_word_that_stands_for_an_address_is_found_everywhere(spark):
    rows = _documents() + [(500, None), (501, ""), (6, "an id twice, ok17@mail.example"), (None, "call +1 (555) 010-9999"), (None, "call +1 (555) 010-9999")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    found = disclosure.find_disclosures(docs).collect()
    assert len(found) == len(rows)
    texts = dict(_documents())
    terms = {(r.doc_id, texts[r.doc_id][s.start : s.end], s.action) for r in found for s in r.spans if s.kind == "term"}
    assert terms == {(i, "Ottokar", "remove") for i in range(7)}
    assert sorted(len(r.spans) for r in found if r.doc_id is None) == [1, 1]
    assert all(not r.spans for r in found if r.doc_id in (500, 501, 10))


def test_sanitised_text(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in _documents()] + [(900, None, 5)], "doc_id long, text string, n int")
    clean = disclosure.sanitise(docs)
    assert clean.columns == docs.columns
    text = {r.doc_id: r.text for r in clean.collect()}
    assert len(text) == docs.count() and text[900] is None
    assert "write to [TERM] or to [EMAIL] please" in text[0] and text[6].endswith("said [TERM] again")
    assert text[20] == dict(_documents())[20]
    assert disclosure.find_disclosures(docs.where("false")).count() == 0


def test_replacement_by_action():
    spans = [{"kind": "term", "start": a, "end": b, "action": "generalise"} for a, b in ((0, 4), (5, 7), (8, 11))]
    assert disclosure._replace("Anna 12 abc.", spans) == "[NAME] [NUMBER] [WORD]."
