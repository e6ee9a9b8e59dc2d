"""Small table operators shared by the jobs: ranges and key totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def half_open_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows with ``low <= column < high`` (not BETWEEN, which includes the upper bound)."""
    c = F.col(column)
    return df.where((c >= F.lit(low)) & (c < F.lit(high)))


def sum_by_key(df: DataFrame, key: str, value: str, total: str = "total") -> DataFrame:
    """Total of ``value`` per ``key``, with map-side partial sums."""
    return df.groupBy(key).agg(F.sum(value).alias(total))
