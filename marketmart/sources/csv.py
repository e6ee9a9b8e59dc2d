"""FX rate feed delivered as headerless three-field CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketmart.schemas import FX_FEED_SCHEMA

MALFORMED = "malformed_record"


def read_fx_csv(spark: SparkSession, path: str, line_separator: str = "\n") -> DataFrame:
    """Rate records as raw text (fx_date, ccy_pair, fx_rate), spaces kept for validation to judge.

    Quoted fields may hold commas, doubled quotes and line breaks, so a file is read by one task; rates grow with days and
    currencies, not with prices. There is no header: a stray one is a record like any other. A record with more or fewer than
    three fields keeps its raw text in ``malformed_record`` (a rate of ``1,234.5`` without quotes would otherwise pass as 1).
    """
    return (
        spark.read.schema(T.StructType([*FX_FEED_SCHEMA, T.StructField(MALFORMED, T.StringType())]))
        .options(header="false", multiLine="true", quote='"', escape='"', lineSep=line_separator, mode="PERMISSIVE")
        .options(ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", columnNameOfCorruptRecord=MALFORMED)
        .csv(path)
    )
