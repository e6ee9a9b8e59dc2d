"""From raw documents to training tokens: five stages, each stored before the next one reads it.

``run(spark, base_dir)`` applies ``STAGES`` to the documents of a folder. Every stage but the last takes away
documents and leaves the columns as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm import corpus, decontamination, language, simhash, toxicity, word_bpe
from marketmart.llm.storage import stored


def _where(docs: DataFrame, value: Column, keep: Callable[[Column], Column]) -> DataFrame:
    """The documents whose ``value`` passes, with their own columns, whatever these are called."""
    judged = docs.select(F.struct("*").alias("doc"), value.alias("value"))
    return judged.where(keep(F.col("value"))).select("doc.*")


def keep_civil(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out toxic documents: those more likely graded above 0 than not."""
    model = corpus.toxicity_model(spark, docs, base_dir)
    return _where(docs, toxicity.severity(F.col("text"), model), lambda severity: severity["grade"] == 0)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents without a language: those that have no letters.

    A text with letters always has a nearest language and stays, whichever it is. It stays too where no document is labelled
    with a language, so that none can be learnt.
    """
    languages = language.fit_languages(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _where(docs, language.language(F.col("text"), languages), lambda found: found["lang"] != language.UNDETERMINED)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id.

    Rows that repeat an id are one document, of which one row stays. Documents without an id all stay.
    """
    groups = simhash.near_duplicate_groups(docs.where("doc_id is not null"))
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(docs.columns)


def keep_benchmark_free(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return _where(docs, decontamination.benchmark_items(F.col("text"), benchmark), lambda items: F.size(items) == 0)


def encode_for_training(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids of each document, with the text that they decode to."""
    spec = corpus.tokenizer_spec("word_bpe_49k.json")
    ids = docs.select("doc_id", word_bpe.encode(F.col("text"), spec).alias("ids"))
    return ids.withColumn("decoded", word_bpe.decode(F.col("ids"), spec))


STAGES = [
    ("toxicity", keep_civil),
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", keep_benchmark_free),
    ("tokens", encode_for_training),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``, storing each stage's result."""
    docs = corpus.documents(spark, base_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
