"""Results that must not depend on blocks, ties, lengths or repeats; texts and rules are made up for the tests."""

import random
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketmart.llm import decontamination, simhash, url_rules


@pytest.mark.parametrize("block", [1, 2, 100])
def test_rules_of_equal_length_give_one_verdict(spark, block):
    rules = [url_rules.UrlRule("org", "/ab", "block"), url_rules.UrlRule("a.org", "/", "allow"), url_rules.UrlRule("org", "/ab", "allow")]
    pages = spark.createDataFrame([(1, "http://a.org/abc"), (2, "http://b.org/abc"), (3, "http://a.org/")], "page_id int, url string")
    for order in (rules, rules[::-1]):
        got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, order, rules_per_block=block).collect()}
        assert got == {1: ("org/ab", "block"), 2: ("org/ab", "block"), 3: ("a.org/", "allow")}


def held(items, texts):
    index = decontamination.index_items(list(items), list(items.values()))
    return sorted(decontamination.find_items(index, pa.array(texts, pa.string())))


def test_short_items_are_found_whole():
    items = {"a": "the quick brown fox", "b": "yes", "c": "one two three four five six seven"}
    texts = ["See: The quick, brown FOX!", "the quick red fox", "", "oh yes one two three four five six seven", "one two three four five six", None]
    assert held(items, texts) == [(0, "a", 4), (3, "b", 1), (3, "c", 7)]


def agreeing(item, text):
    """The most agreeing words over all ways to lay the item on the text that reach the overlap; None without any."""
    best, span = None, min(len(item), decontamination.OVERLAP_WORDS)
    for start in range(-len(item) + 1, len(text)):
        same = [0 <= start + i < len(text) and text[start + i] == w for i, w in enumerate(item)]
        if max(sum(same[i : i + span]) for i in range(len(item) - span + 1)) >= decontamination.MIN_MATCH * span:
            best = max(best or 0, sum(same))
    return best


def test_repeated_phrases_equal_a_comparison_of_all_places():
    rnd = random.Random(9)
    phrases = [["no"], ["no", "yes"], "a b c d e f g h i j k l m n o p q r s t u v w x y z".split()]
    items = {i: [w for _ in range(rnd.randrange(12, 40)) for w in phrases[i % 3]][: rnd.randrange(12, 45)] for i in range(6)}
    texts = [[rnd.choice("xyz")] * rnd.randrange(3) + phrases[i % 3] * rnd.randrange(1, 30) + ["end"] for i in range(12)]
    got = {(t, i): n for t, i, n in held({i: " ".join(w) for i, w in items.items()}, [" ".join(t) for t in texts])}
    want = {(t, i): agreeing(item, text) for t, text in enumerate(texts) for i, item in items.items()}
    assert got == {k: n for k, n in want.items() if n is not None} and len(got) > 5


def test_long_repeats_take_seconds():
    started = time.monotonic()
    assert held({"x": "no " * 60, "y": "no no yes " * 20}, ["no " * 300_000, "no no yes " * 100_000]) == [(0, "x", 60), (1, "y", 60)]
    assert time.monotonic() - started < 30


def test_stages_keep_columns_of_any_name(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "a", "b", "c")], "doc_id int, value string, doc string, _items string")
    kept = corpus_pipeline._where(docs, F.lit(1), lambda v: v == 1)
    assert kept.columns == docs.columns and kept.collect() == docs.collect()


def test_near_copies_are_linked_without_a_broadcast(spark):
    links = simhash.near_links(spark.range(50).select(F.col("id").alias("fp")), 3)
    assert "BroadcastHashJoin" not in links._jdf.queryExecution().executedPlan().toString()
