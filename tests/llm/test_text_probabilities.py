"""Scores of texts against plain counting, one byte and one word at a time. The texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict
from math import log10

import pytest
from pyspark.sql import functions as F

from marketmart.llm import byte_model

ORDER = 5
START = bytes([255]) * ORDER


def padded(text):
    return START + (text or "").encode() + b"\xff"


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def plain_scores(rows, training):
    followers, seen = defaultdict(Counter), Counter()
    for text in training:
        seen.update(words(text))
        data = padded(text)
        for at in range(ORDER, len(data)):
            for k in range(ORDER + 1):
                followers[data[at - k : at]][data[at]] += 1

    def byte_cost(context, byte):
        found, excluded = 0.0, set()
        for k in range(ORDER, -1, -1):
            here = followers.get(context[ORDER - k :])
            if here is None:
                continue
            left = {b: n for b, n in here.items() if b not in excluded}
            if byte in left:
                return found + log10(left[byte] / (sum(left.values()) + len(left)))
            if left:
                found += log10(len(left) / (sum(left.values()) + len(left)))
            excluded = set(here)
        return found - log10(max(256 - len(excluded), 1))

    n, different = sum(seen.values()), len(seen)
    for text in rows:
        data = padded(text)
        yield (
            sum(byte_cost(data[at - ORDER : at], data[at]) for at in range(ORDER, len(data))),
            sum(log10((seen[w] + 1) / (n + different + 1)) for w in words(text)),
            sum(w in seen for w in words(text)),
            n,
        )


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(4)
    vocabulary = ["the", "The", "then", "other", "rather", "élan", "河流", "a", "an", "and", "9.5", "END"]
    made = [rnd.choice([" ", "\n", "\t "]).join(rnd.choices(vocabulary, k=rnd.randrange(1, 40))) for _ in range(40)]
    return [*made, made[0], None, "", " \n", "the " * 300, "unseen Ünseen zebra"]


@pytest.mark.parametrize("sent_costs", [1, 500, byte_model.SENT_COSTS])
def test_scores_equal_plain_counts(spark, texts, sent_costs):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    trained = [t for i, t in enumerate(texts) if i % 3 and i < 45]
    got = byte_model.score_texts(docs, (F.col("doc_id") % 3 != 0) & (F.col("doc_id") < 45), sent_costs=sent_costs).orderBy("doc_id").collect()
    for r, (score, base, known, n) in zip(got, plain_scores(texts, trained), strict=True):
        assert (r.score, r.base_score, r.n_known, r.train_tokens) == (pytest.approx(score), pytest.approx(base), known, n)


def test_without_training_all_bytes_are_equally_likely(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id int, text string")
    got = byte_model.score_texts(docs, F.lit(None).cast("boolean")).orderBy("doc_id").collect()
    assert [(r.score, r.n_known, r.train_tokens) for r in got] == [(pytest.approx(-3 * log10(256)), 0, 0), (pytest.approx(-log10(256)), 0, 0)]
    assert byte_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
