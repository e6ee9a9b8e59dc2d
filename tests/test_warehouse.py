"""Versioned tables: publish after checks, partition replacement, appends and tags."""

import pytest
from pyspark.sql import functions as F

from marketmart.sources.warehouse import CheckFailed, Warehouse, require


def test_failed_check_keeps_previous_version(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    wh.write(spark.range(3), "t")

    def must_have_ten(df):
        require("ten_rows", 10, df.count())

    with pytest.raises(CheckFailed):
        wh.write(spark.range(5), "t", check=must_have_ten)
    assert wh.read("t").count() == 3
    wh.write(spark.range(10), "t", check=must_have_ten)
    assert wh.read("t").count() == 10


def test_replace_partitions_touches_only_given_values(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    base = spark.range(0, 30).select((F.col("id") % 3).alias("year"), F.col("id"))
    wh.write(base, "p", partition_by="year")
    wh.replace_partitions(spark.createDataFrame([(1, 100)], "year bigint, id bigint"), "p", "year", tag="b1")
    got = sorted((r.year, r.id) for r in wh.read("p").collect())
    assert [x for x in got if x[0] == 1] == [(1, 100)]
    assert len([x for x in got if x[0] != 1]) == 20
    assert "b1" in wh.tags("p")


def test_tables_published_together_appear_together(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    wh.write(spark.range(1), "a")
    first, second = wh.prepare(spark.range(2), "a", tag="x"), wh.prepare(spark.range(3), "b")
    other = Warehouse(spark, scratch + "/wh")
    assert other.read("a").count() == 1 and not other.exists("b")
    wh.publish(first, second)
    for reader in (wh, Warehouse(spark, scratch + "/wh")):
        assert (reader.read("a").count(), reader.read("b").count(), reader.tags("a")) == (2, 3, {"x"})
    wh.write(spark.range(4), "a")
    assert (wh.read("a").count(), wh.read("b").count()) == (4, 3)


def test_append_adds_rows(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    wh.append(spark.range(2), "a", tag="x")
    wh.append(spark.range(3), "a", tag="y")
    assert wh.read("a").count() == 5
    assert wh.tags("a") == {"x", "y"}


def test_tags_belong_to_the_current_contents(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    wh.write(spark.range(1), "t", tag="first")
    wh.append(spark.range(1), "t", tag="batch-1")
    assert wh.tags("t") == {"first", "batch-1"}
    wh.write(spark.range(2), "t")
    assert wh.tags("t") == set()


def test_tables_outlive_the_application(spark):
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert Warehouse.for_session(spark).root == f"{folder}/marketmart"
