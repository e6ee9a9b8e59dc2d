"""URL allow and block rules, matched by a sorted sweep over reversed-host keys.

A rule names a host, which stands for all its subdomains too, and a path prefix. Written with the host's labels reversed (``org.example/es/``), a rule is a prefix, and a prefix is an interval of the sorted keys. A URL
has one such key for each parent of its host (``org/es/1``, ``org.example/es/1``, ...). The sweep goes
through keys and rules in one order and keeps the rules whose intervals are open on a stack; they nest, so the
top of the stack is the longest rule of that key.

The URLs are never shuffled: each batch is sorted where it is read. Rules go to the tasks in blocks of bounded
size, and the longest match over all blocks counts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES_PER_BLOCK = 100_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_MATCH = "length int, rule string, verdict string"


class UrlRule(NamedTuple):
    host: str
    path: str
    verdict: str


def _reversed_host(host: str) -> str:
    return ".".join(reversed(host.split(".")))


def sweep(keys: Iterable[tuple[str, int]], rules: list[tuple[str, UrlRule]]) -> Iterator[tuple[int, UrlRule]]:
    """For each (key, row) in order, the longest of the sorted ``rules`` that is a prefix of the key."""
    open_rules: list[tuple[str, UrlRule]] = []
    coming = 0
    for key, row in keys:
        while coming < len(rules) and rules[coming][0] <= key:
            while open_rules and not rules[coming][0].startswith(open_rules[-1][0]):
                open_rules.pop()
            open_rules.append(rules[coming])
            coming += 1
        while open_rules and not key.startswith(open_rules[-1][0]):
            open_rules.pop()
        if open_rules:
            yield row, open_rules[-1][1]


def _keys(host: str, path: str) -> list[str]:
    labels = host.split(".")[::-1]
    return [".".join(labels[:n]) + path for n in range(1, len(labels) + 1)]


def _matcher(rules: list[UrlRule]):
    # Of two rules for one host and path the blocking one comes last and so ends up on top.
    by_key = sorted(((_reversed_host(r.host) + r.path, r) for r in rules), key=lambda x: (x[0], x[1].verdict))

    @F.arrow_udf(_MATCH)
    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        best: list[tuple[int, str, str] | None] = [None] * len(hosts)
        keys = sorted(
            (key, row)
            for row, (host, path) in enumerate(zip(hosts.to_pylist(), paths.to_pylist(), strict=True))
            if host
            for key in _keys(host, path)
        )
        for row, rule in sweep(keys, by_key):
            text = rule.host + rule.path
            # The order in which the best of several blocks is chosen, too.
            found = (len(text), text, rule.verdict)
            best[row] = max(best[row] or found, found)
        kind = pa.struct([("length", pa.int32()), ("rule", pa.string()), ("verdict", pa.string())])
        return pa.array([b and dict(zip(("length", "rule", "verdict"), b)) for b in best], type=kind)

    return match


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
    rules_per_block: int = RULES_PER_BLOCK,
) -> DataFrame:
    """One row per row of ``pages``: its id, the URL's ``host`` and ``path``, the longest fitting ``rule`` and the ``verdict``.

    A URL that no rule fits has a null rule and the ``default`` verdict; so have null URLs and those without
    ``://``, whose host and path are empty. Repeated rows are judged alike. Of fitting rules of equal length, the last by text
    counts; if rules for the same host and path disagree, ``block`` wins over ``allow``. Other columns of ``pages`` are left out.
    """
    urls = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    rules = iter(rules)
    matches = []
    while block := list(itertools.islice(rules, rules_per_block)):
        matches.append(_matcher([UrlRule(r.host.translate(_TO_LOWER), r.path, r.verdict) for r in block])("host", "path"))
    best = F.greatest(*matches) if len(matches) > 1 else matches[0] if matches else F.lit(None).cast(f"struct<{_MATCH_TYPE}>")
    judged = urls.withColumn("match", best)
    return judged.select(
        id_col,
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.lit(default)).alias("verdict"),
    )


_TO_LOWER = str.maketrans(_UPPER, _LOWER)
_MATCH_TYPE = "length:int,rule:string,verdict:string"
