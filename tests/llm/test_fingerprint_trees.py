"""Fingerprints as trees: edits are found where they were made, and rows get the next one's value however ids are spread. The texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from marketmart.llm import merkle


def text_of(rnd, n_sections=4):
    def line():
        return " ".join(rnd.choice(["stone", "early", "river,", "glass", "window", "day", "end.", "silver"]) + str(rnd.randrange(99)) * rnd.randrange(2) for _ in range(60))

    return "\n\n".join("\n".join(line() for _ in range(3)) for _ in range(n_sections))


def compared(spark, pairs):
    rows = spark.createDataFrame(pairs, "a string, b string").select(merkle.fingerprint(F.col("a")).alias("a"), merkle.fingerprint(F.col("b")).alias("b"))
    return rows.select("a", "b", merkle.likeness(F.col("a"), F.col("b")).alias("near"), merkle.changed_branches(F.col("a"), F.col("b")).alias("changed")).collect()


def test_edits_are_located(spark):
    text = text_of(random.Random(1))
    lines = text.split("\n")
    # Line 5 is the second one of the second section, whose first paragraph is the blank line.
    words = lines[5].split(" ")
    inserted = "\n".join([*lines[:5], " ".join([*words[:30], "new", *words[30:]]), *lines[6:]])
    shorter = "\n".join([*lines[:5], *lines[6:]])
    same, one_word, lost, gained = compared(spark, [(text, text), (text, inserted), (text, shorter), (shorter, text)])
    assert same.near == 1 and same.changed == [] and same.a == same.b
    assert [(c.section, c.paragraph) for c in one_word.changed] == [(1, 2)] and len(one_word.changed[0].runs) <= 2 and one_word.near > 0.95
    assert lost.changed == [] and lost.a != lost.b and 0.8 < lost.near < 1
    assert [(c.section, c.paragraph) for c in gained.changed] == [(1, 2)] and len(gained.changed[0].runs) > 5


def test_likeness_of_odd_texts(spark):
    rnd = random.Random(2)
    one, other = text_of(rnd), text_of(rnd)
    half = one[: len(one) // 2] + other[: len(one) - len(one) // 2]
    pairs = [(None, ""), ("", "a"), ("\n", "\n\n"), ("no " * 5000, "yes " * 5000), ("no " * 5000, "no " * 5001), (one, half), (half, one), ("河流 一", "河流 二"), (" \n \n", " \n\n ")]
    got = compared(spark, pairs)
    assert got[0].a == got[0].b and got[0].near == 1
    assert all(r.a != r.b and 0 <= r.near <= 1 for r in got[1:])
    assert got[3].near == 0 and got[5].near == pytest.approx(0.5, abs=0.2) and got[6].near == pytest.approx(got[5].near, abs=0.05)


def test_next_rows_of_far_off_ids(spark):
    ids = [*range(0, 9000), None, -(2**62), 2**62, 2**62 + 1, 2**63 - 1]
    rows = spark.createDataFrame([(i,) for i in ids], "id bigint").repartition(5)
    got = {r["id"]: r["next"] for r in merkle.with_next(rows, "id", "id", "next").collect()}
    order = [None, *sorted(i for i in ids if i is not None)]
    assert len(got) == len(ids) and all(got[a] == b for a, b in zip(order, order[1:] + order[:1]))
