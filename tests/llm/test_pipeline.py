"""The corpus pipeline as a whole, on small tables made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

KIND = "river stone market paper window garden silver engine yellow winter doctor planet".split()
# Stand-ins for insults.
RUDE = "grumblefink snarkwort blatherskite".split()
PASSAGE = "which of these nine small planets turns around its own star in less than two days"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rnd = random.Random(8)

    def text(words, n=40):
        return " ".join(rnd.choice(words) + rnd.choice(["", "s", "ed", "er"]) for _ in range(n))

    made = [(i, text(KIND + RUDE * 3 if i % 4 == 0 else KIND), "en") for i in range(120)]
    made += [(200, made[1][1], "en"), (201, f"{text(KIND)} {PASSAGE} {text(KIND)}", "en"), (202, "12 !", None), (203, None, None), (204, text(KIND), None), (204, text(KIND), None)]
    rows = [(i, t, lang, "kept", "kept", "kept") for i, t, lang in made]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, value string, doc string, component_id string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id bigint, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_leave_out_what_they_should(spark, folder):
    got = corpus_pipeline.run(spark, folder).collect()
    clean = {i for i in range(120) if i % 4} | {204}
    assert sorted(r["doc_id"] for r in got) == sorted(clean)
    assert all(len(r["ids"]) >= 40 for r in got)


def test_stages_keep_other_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert kept.where((F.col("value") != "kept") | (F.col("doc") != "kept") | (F.col("component_id") != "kept")).count() == 0


def test_an_empty_table_gives_an_empty_result(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
