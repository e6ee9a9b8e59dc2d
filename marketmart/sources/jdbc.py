"""Database tables as sources and sinks, through Spark's JDBC data source.

Reads are parallel when a numeric or date partition column with bounds is given; query reads fetch
``fetchsize`` rows per round trip. Writes either truncate (keeping the table definition and its
constraints), drop and recreate, or append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    fetchsize: int = 500,
) -> DataFrame:
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, fetchsize=str(fetchsize), **(properties or {}))
    if partition_column is not None:
        reader = reader.options(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions or 8),
        )
    return reader.load()


def read_query(spark: SparkSession, url: str, query: str, properties: dict | None = None, fetchsize: int = 500) -> DataFrame:
    """The result of a query run inside the database, fetched ``fetchsize`` rows per round trip."""
    return spark.read.format("jdbc").options(url=url, query=query, fetchsize=str(fetchsize), **(properties or {})).load()


def truncate_load(df: DataFrame, url: str, table: str, properties: dict | None = None, batchsize: int = 1000) -> None:
    """Replace the rows of an existing table, keeping its definition."""
    df.write.format("jdbc").options(url=url, dbtable=table, truncate="true", batchsize=str(batchsize), **(properties or {})).mode(
        "overwrite"
    ).save()


def recreate(df: DataFrame, url: str, table: str, properties: dict | None = None, batchsize: int = 1000) -> None:
    """Drop the table and create it again from the data's own columns."""
    df.write.format("jdbc").options(url=url, dbtable=table, truncate="false", batchsize=str(batchsize), **(properties or {})).mode(
        "overwrite"
    ).save()


def append(df: DataFrame, url: str, table: str, properties: dict | None = None, batchsize: int = 1000) -> None:
    df.write.format("jdbc").options(url=url, dbtable=table, batchsize=str(batchsize), **(properties or {})).mode("append").save()
