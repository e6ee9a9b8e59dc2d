"""Severity of toxic texts by cumulative-link ordinal regression over the words they contain, whole and by their first letters.

The grades 0, 1, ..., K are ordered. One weight per word is shared by all thresholds: the chance that a text is graded
above ``k`` is ``sigmoid(sum of its words' weights - threshold k)``, and the expected severity is the sum of these
chances. Words count once per text, so a long text is not worse for its length. Only words that go with higher or lower
grades far more often than by chance get a weight; words are kept as 64-bit hashes. The first 4, 5 and 6 bytes of a word
count as words of their own, which catches stems under any ending.

The model is fitted on a bounded sample of graded texts. Scoring runs over every text where it is read.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.llm.storage import stored
from marketmart.llm.texts import bounded_sample, slices, stem_hashes

SAMPLE_TEXTS = 8_000
STEMS = (4, 5, 6)
MIN_TEXTS = 4
MIN_DEVIATION = 5.0
RIDGE = 1e-4
STEPS = 500


class SeverityModel(NamedTuple):
    """Hashes of the words with a weight (ascending), their weights, and the ascending thresholds."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def distinct_words(texts: pa.Array, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) for each different word and word beginning of each text, or only for those in the ascending list
    ``among``, given as places in it."""
    hashes, owner = stem_hashes(texts, STEMS)
    if among is None:
        hashes, owner = np.concatenate(hashes), np.tile(owner, len(hashes))
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        return owner[new], hashes[new]
    listed = np.zeros(1 << 16, bool)
    listed[among >> np.uint64(48)] = True
    found = [np.zeros(0, np.int64)]
    for part in hashes:
        maybe = np.flatnonzero(listed[part >> np.uint64(48)])
        place = np.minimum(np.searchsorted(among, part[maybe]), len(among) - 1)
        known = among[place] == part[maybe] if len(among) else np.zeros(0, bool)
        found.append(owner[maybe[known]] * len(among) + place[known])
    pairs = np.unique(np.concatenate(found))
    return pairs // max(len(among), 1), pairs % max(len(among), 1)


def telling_words(
    words: DataFrame, grades: DataFrame, min_deviation: float = MIN_DEVIATION, min_texts: int = MIN_TEXTS
) -> tuple[np.ndarray, np.ndarray]:
    """The words to give weights to (ascending hashes), and the grades in excess of chance that each goes with.

    ``words`` has a row with ``word`` and ``grade`` for each different word of each text, ``grades`` one for each text. A
    word is kept if at least ``min_texts`` texts have it and the sum of their grades lies ``min_deviation`` standard
    deviations or more from what as many texts picked at random would have.
    """
    mean, variance = grades.agg(F.avg("grade"), F.var_pop("grade")).first()
    if not variance:
        return np.zeros(0, np.uint64), np.zeros(0)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("texts"), (F.sum("grade") - F.count(F.lit(1)) * mean).alias("excess"))
    telling = counts.where((F.col("texts") >= min_texts) & (F.abs("excess") >= min_deviation * F.sqrt(F.col("texts") * variance)))
    rows = telling.select("word", "excess").collect()  # bounded by the sample that the words come from
    found = np.array([r["word"] for r in rows], dtype=np.int64).view(np.uint64)
    order = np.argsort(found)
    return found[order], np.array([r["excess"] for r in rows], dtype=float)[order]


def split_top_grade(owner: np.ndarray, place: np.ndarray, excess: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """Grades with one more step at the top: for the texts of the highest grade that hold more telling words than half of them."""
    held = np.bincount(owner[excess[place] > 0], minlength=len(grades))
    highest = grades == grades.max()
    return grades + (highest & (held > np.median(held[highest])))


def fit(owner: np.ndarray, place: np.ndarray, known: np.ndarray, grades: np.ndarray) -> SeverityModel:
    """Fit the model to the grades of texts and the words ``known`` in them, given as (text number, place in the list).

    If the grades are all the same, no text scores above 0.
    """
    top = int(grades.max(initial=0))
    if len(np.unique(grades)) < 2:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(max(top, 1), 40.0))
    above = (grades[:, None] > np.arange(top)).astype(float)
    share = np.clip(above.mean(axis=0), 1e-6, 1 - 1e-6)
    weights, thresholds = np.zeros(len(known)), np.log(1 / share - 1)

    mean, spread = np.zeros(len(known) + top), np.zeros(len(known) + top)
    for step in range(1, STEPS + 1):  # Adam
        score = np.bincount(owner, weights[place], len(grades))
        error = _sigmoid(score[:, None] - thresholds) - above
        slope = np.bincount(place, error.sum(axis=1)[owner], len(known)) / len(grades) + RIDGE * weights
        slope = np.concatenate([slope, -error.mean(axis=0)])
        mean += 0.1 * (slope - mean)
        spread += 0.01 * (slope**2 - spread)
        change = 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
        weights -= change[: len(known)]
        thresholds = np.sort(thresholds - change[len(known) :])
    return SeverityModel(known, weights, thresholds)


def fit_severity(
    docs: DataFrame, grades: DataFrame, grade: Column, id_col: str = "doc_id", text_col: str = "text", sample_texts: int = SAMPLE_TEXTS
) -> SeverityModel:
    """Fit the model to at most ``sample_texts`` texts of ``docs`` whose ids have a ``grade`` (an integer from 0) in ``grades``.

    The sample is chosen by a hash of the id. Rows with a null id or grade are not used; of several grades for
    one id the highest counts, and a null text has no words. If the grades only tell clean (0) from toxic (1), toxic texts with
    more telling words than half of them get grade 2.
    """
    graded = grades.select(F.col(id_col).alias("id"), grade.cast("int").alias("grade")).dropna()
    sample = bounded_sample(graded.groupBy("id").agg(F.max("grade").alias("grade")), "id", sample_texts)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    texts = stored(texts.select("grade", "text"), "graded-texts")

    def words_among(among: np.ndarray | None) -> Column:
        @F.arrow_udf("array<bigint>")
        def words_of(column: pa.Array) -> pa.Array:
            out = []
            for part in slices(column):
                owner, words = distinct_words(part, among)
                borders = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
                out.append(pa.ListArray.from_arrays(pa.array(borders), pa.array(words.astype(np.uint64).view(np.int64))))
            return pa.concat_arrays(out)

        return words_of("text")

    known, excess = telling_words(texts.select("grade", F.explode(words_among(None)).alias("word")), texts)
    rows = texts.select("grade", words_among(known).alias("places")).collect() if len(known) else []
    owner = np.repeat(np.arange(len(rows)), [len(r["places"]) for r in rows]).astype(np.int64)
    place = np.array([p for r in rows for p in r["places"]], dtype=np.int64)
    found = np.array([r["grade"] for r in rows], dtype=np.int64)
    return fit(owner, place, known, split_top_grade(owner, place, excess, found) if found.max(initial=0) == 1 else found)


def severity(texts: Column, model: SeverityModel) -> Column:
    """``expected`` severity (0 to the highest grade) and ``grade``, the highest that is more likely reached than not.

    A null or empty text is scored like one without any known word.
    """

    @F.arrow_udf("expected double, grade int")
    def score(column: pa.Array) -> pa.Array:
        expected, grade = [np.zeros(0)], [np.zeros(0, np.int32)]
        for part in slices(column):
            owner, place = distinct_words(part, model.words)
            total = np.bincount(owner, model.weights[place], len(part))
            above = _sigmoid(total[:, None] - model.thresholds)
            expected.append(above.sum(axis=1))
            grade.append((above > 0.5).sum(axis=1).astype(np.int32))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(expected)), pa.array(np.concatenate(grade))], ["expected", "grade"])

    return score(texts)
