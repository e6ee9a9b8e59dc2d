"""Groups the spellings of words that differ by one letter, by an index of variable-length grams.

Short grams are cheap to share and long ones rare. The gram dictionary starts from pairs of characters and goes on to longer grams only
where a shorter one is frequent, so common beginnings get long grams and rare ones stay short. A word has one gram per position: the
shortest there that is not frequent. One edit can only touch the grams that span it. A word therefore keeps all others, and two
words that are one edit apart share one of their rarest grams if of each word as many are looked at as an edit can touch, and one more.
Only these lists are merged; the words that meet in one are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.llm.storage import stored
from marketmart.llm.texts import slices

LETTERS = "A-Za-z\\u00C0-\\u00FF"
SHORTEST_GRAM, LONGEST_GRAM = 2, 5
# A gram is frequent if more than one in this many positions shows it, so the dictionary has a bounded size.
_RARITY = 5000


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: the runs of Latin letters of all texts, with only A-Z read as a-z."""
    run = re.compile(f"[{LETTERS}]+")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                found: Counter[str] = Counter()
                for text in part.to_pylist():
                    # Of bytes, lower() changes A-Z only.
                    found.update(run.findall((text or "").encode().lower().decode()))
                yield pa.RecordBatch.from_pydict({"word": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})

    return docs.select(text_col).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame) -> frozenset[str]:
    """The grams that are too frequent to tell words apart, shorter than the longest: at most ``_RARITY`` of each length."""
    bounded = F.concat(F.lit("<"), "word", F.lit(">"))
    positions = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    lengths = F.array(*[F.lit(n) for n in range(SHORTEST_GRAM, LONGEST_GRAM)])
    grams = F.flatten(F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), F.length("b") - n + 1), lambda i: F.substring("b", i, n))))
    counts = words.select(bounded.alias("b")).select(F.explode(grams).alias("gram")).groupBy("gram").count()
    return frozenset(r["gram"] for r in counts.where(F.col("count") * _RARITY > positions).collect())


def word_grams(word: str, frequent: frozenset[str]) -> tuple[list[str], int]:
    """The word's grams, one per position, and how many of them one edit can touch at most.

    A gram that a word has again is numbered, so that each occurrence counts for itself.
    """
    bounded, seen, grams = f"<{word}>", Counter(), []
    touched = [0] * (len(bounded) + 1)
    for start in range(len(bounded) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < min(len(bounded), start + LONGEST_GRAM) and bounded[start:end] in frequent:
            end += 1
        gram = bounded[start:end]
        seen[gram] += 1
        grams.append(gram if seen[gram] == 1 else f"{gram}{seen[gram]}")
        touched[start] += 1
        touched[end] -= 1
    most = running = 0
    for change in touched:
        running += change
        most = max(most, running)
    return grams, most


def near_words(words: DataFrame) -> DataFrame:
    """``a`` and ``b`` for each two different words that are one inserted, deleted or replaced character apart, both ways round."""
    frequent = frequent_grams(words)

    @F.pandas_udf("grams array<string>, touched int")
    def decomposed(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([word_grams(w, frequent) for w in column], columns=["grams", "touched"])

    index = words.select("word", decomposed("word").alias("g")).select("word", "g.touched", F.explode("g.grams").alias("gram"))
    index = stored(index, "word-grams")
    lists = index.groupBy("gram").agg(F.count(F.lit(1)).alias("size"))
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("size", "gram"))), F.lit(1), F.max("touched") + 1)
    entries = index.join(lists, "gram").groupBy("word").agg(rarest.alias("rarest"))
    entries = stored(entries.select("word", F.length("word").alias("length"), F.explode("rarest.gram").alias("gram")), "rare-grams")

    # Words of the same length meet once, others where the second is one longer.
    lengths = F.explode(F.array(F.col("length"), F.col("length") + 1))
    shorter = entries.select(F.col("word").alias("a"), F.col("length").alias("_length"), "gram", lengths.alias("length"))
    met = shorter.join(entries.withColumnRenamed("word", "b"), ["gram", "length"]).where((F.col("_length") < F.col("length")) | (F.col("a") < F.col("b")))
    near = met.where(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct()
    return near.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.*")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends. Each turn doubles the steps taken."""
    steps = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        taken = stored(steps.join(onward, "root", "left").select("word", "root", "next"), "word-forms")
        if taken.where("next is not null").isEmpty():
            return taken.select("word", "root")
        steps = taken.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Every word of at least ``min_length`` letters and ``min_count`` occurrences, with the more usual spelling it may stand for.

    ``n`` is how often the word occurs and ``n_near`` how many words are one edit away. ``form`` is the most frequent of these (of equals
    the first by code points), if it is at least ``times`` as frequent (2 or more, so that forms lead to an end), and ``form_n`` its
    count. ``root`` is where following the forms ends; a word without a form is its own root. Null and empty texts have no words, an
    empty table gives an empty result, and other columns don't matter.
    """
    if min_length < LONGEST_GRAM or times < 2:
        raise ValueError(f"words need at least {LONGEST_GRAM} letters, and forms at least twice the count")
    words = stored(count_words(docs, text_col).where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    near = near_words(words).join(words.select(F.col("word").alias("b"), "n"), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), F.col("b").alias("word"))).alias("_best"))
    likely = F.coalesce(-F.col("_best.n") >= times * F.col("n"), F.lit(False))

    def if_likely(value: Column) -> Column:
        return F.when(likely, value)

    judged = words.join(best, "word", "left").select(
        "word", if_likely(F.col("_best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), if_likely(-F.col("_best.n")).alias("form_n")
    )
    judged = stored(judged, "word-variants")
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
