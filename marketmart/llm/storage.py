"""Intermediate results: tables in the folder that all executors share, and values used more than once in an expression."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.sources.warehouse import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path, not yet in use, under the session's checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: later steps neither recompute it nor need the executors
    that made it."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    The optimizer copies a plain column's expression to every place that reads it, into filters and lambda functions too,
    where it may run once per array element. It doesn't do so across a generator.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]
