"""Readers for the delivered feed tables (one Parquet dataset per feed under a base folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_TABLES = ["fx_rate_feed", "price_feed", "instrument_feed", "instrument_dim", "instrument_patch"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def as_utc_timestamps(df: DataFrame) -> DataFrame:
    """Turn zone-less timestamp columns into UTC timestamps (the session time zone must be UTC)."""
    cols = [
        F.col(f.name).cast(T.TimestampType()).alias(f.name)
        if isinstance(f.dataType, T.TimestampNTZType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def fx_rate_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fx_rate_feed")


def price_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return as_utc_timestamps(read_table(spark, base_dir, "price_feed"))


def instrument_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "instrument_feed")


def instrument_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return as_utc_timestamps(read_table(spark, base_dir, "instrument_dim"))


def instrument_patch(spark: SparkSession, base_dir: str) -> DataFrame:
    return as_utc_timestamps(read_table(spark, base_dir, "instrument_patch"))


def table_files(base_dir: str, name: str) -> str:
    """A glob matching the table's Parquet data whether it is stored as one file or as a folder, for
    file-stream sources (which take folders or globs, not single files)."""
    return f"{table_path(base_dir, name)}*"
