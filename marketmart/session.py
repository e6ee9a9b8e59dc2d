"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Timestamps in the feeds are UTC wall-clock values; the session must read and print them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
