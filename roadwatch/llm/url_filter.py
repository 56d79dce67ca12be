"""Allow and block rules for urls, by host and path.

The rules form one trie: first the labels of the host from the right
(``net``, ``example``), then the segments of the path.  A url walks down the trie
once, and the deepest rule on its way decides; it covers the rule's host, all its
subdomains and every path that starts with the rule's.  A longer host beats a
longer path.  The trie is broadcast, so the number of rules is limited.

Defined results: a null url, or one without ``://``, has an empty host and path;
urls that no rule covers get the default verdict; repeated rows are judged each;
of two rules with equal host and path the blocking one counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULES = 1_000_000  # a trie of some hundred megabytes
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url column: what follows the first ``://``, up to a query or fragment."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


class RuleTrie:
    """Rules as (verdict, "host/path"); a path may end inside a segment."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root: dict = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")) if host else ():
                node = node.setdefault(("host", label), {})
            *whole, tail = (slash + path).split("/")
            for segment in whole:
                node = node.setdefault(("path", segment), {})
            tails = node.setdefault("tails", {})
            if tails.get(tail, ("", ""))[0] != "block":
                tails[tail] = (verdict, rule)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """(verdict, rule) of the longest rule that covers the url."""
        nodes = [self.root]
        for label in reversed(host.split(".")) if host else ():
            node = nodes[-1].get(("host", label))
            if node is None:
                break
            nodes.append(node)
        segments = path.split("/")
        for node in reversed(nodes):  # the longest host first
            best = None
            for k, segment in enumerate(segments):
                tails = node.get("tails", {})
                # A rule ends here if its last segment begins this one.
                best = next((tails[segment[:n]] for n in range(len(segment), -1, -1) if segment[:n] in tails), best) if tails else best
                node = node.get(("path", segment)) if k + 1 < len(segments) else None
                if node is None:
                    break
            if best:
                return best
        return None


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``, which replace columns of those names."""
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules are too many to broadcast; the limit is {MAX_RULES}")
    for verdict, rule in rules:
        if verdict not in ("allow", "block") or re.search(r"[?#\s]", rule):
            raise ValueError(f"not a rule: {verdict} {rule!r}")
    shared = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.arrow_udf("struct<verdict:string,rule:string>")
    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        trie = shared.value
        found = [trie.find(h, p) or (default, None) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([f[k] for f in found], pa.string()) for k in (0, 1)], ["verdict", "rule"])

    host, path = url_parts(F.col(url))
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(*kept, host.alias("host"), path.alias("path")).withColumn("_match", match("host", "path"))
    return split.select(*kept, "host", "path", "_match.rule", "_match.verdict")
