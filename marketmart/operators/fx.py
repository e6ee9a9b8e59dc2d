"""FX rate validation and the rate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmart.functions.parsing import parse_loose_date, parse_rate, reasons, split_pair
from marketmart.schemas import RATE_DECIMAL, STAGED_RATE_COLUMNS


def validate_rate_lines(feed: DataFrame) -> DataFrame:
    """Type every raw rate line and attach the sorted list of reasons it fails.

    Input columns: fx_date, ccy_pair, fx_rate (raw text), and malformed_record where a file reader gives it: a record that
    has one is rejected as ``bad_record``. Output adds the four staged columns and ``reasons`` (empty for a good line).
    Staged and rejected rows are two filters of this one frame.
    """
    malformed = F.col("malformed_record").isNotNull() if "malformed_record" in feed.columns else F.lit(False)
    from_ccy, to_ccy = split_pair("ccy_pair")
    typed = feed.select(
        "*",
        parse_loose_date("fx_date").alias("_date"),
        from_ccy.alias("_from"),
        to_ccy.alias("_to"),
        parse_rate("fx_rate").alias("_rate"),
        malformed.alias("_malformed"),
    )
    bad_pair = (
        F.col("_from").isNull()
        | ~F.length("_from").between(1, 3)
        | ~F.length("_to").between(1, 3)
    )
    return typed.select(
        "fx_date",
        "ccy_pair",
        "fx_rate",
        F.col("_date").alias("staged_fx_date"),
        F.col("_from").alias("staged_from_ccy"),
        F.col("_to").alias("staged_to_ccy"),
        F.col("_rate").alias("staged_fx_rate"),
        reasons(
            (F.col("_date").isNull(), "bad_date"),
            (F.coalesce(bad_pair, F.lit(True)), "bad_pair"),
            (F.col("_rate").isNull(), "bad_rate"),
            (F.col("_malformed"), "bad_record"),
        ).alias("reasons"),
    )


def staged_rates(validated: DataFrame) -> DataFrame:
    """Good lines as staged rates: fx_date date, from_ccy, to_ccy, fx_rate decimal(10,3)."""
    return validated.where(F.size("reasons") == 0).select(
        F.col("staged_fx_date").alias("fx_date"),
        F.col("staged_from_ccy").alias("from_ccy"),
        F.col("staged_to_ccy").alias("to_ccy"),
        F.col("staged_fx_rate").cast(RATE_DECIMAL).alias("fx_rate"),
    )


def rejected_rates(validated: DataFrame) -> DataFrame:
    """Bad lines with their raw fields and reasons."""
    return validated.where(F.size("reasons") > 0).select("fx_date", "ccy_pair", "fx_rate", "reasons")


def stage_rates(feed: DataFrame) -> DataFrame:
    return staged_rates(validate_rate_lines(feed)).select(*STAGED_RATE_COLUMNS)


# ---- reports over staged rates -----------------------------------------------------------------


def daily_count(rates: DataFrame) -> DataFrame:
    return rates.groupBy(F.date_format("fx_date", "yyyy-MM-dd").alias("day")).agg(
        F.count(F.lit(1)).alias("rate_count")
    )


def month_ccy_count(rates: DataFrame) -> DataFrame:
    return (
        rates.groupBy(F.date_format("fx_date", "yyyy-MM").alias("month"), "from_ccy")
        .agg(F.count(F.lit(1)).alias("rate_count"))
        .orderBy(F.col("from_ccy").desc(), F.col("rate_count").desc(), F.col("month").desc())
    )


def month_sum(rates: DataFrame) -> DataFrame:
    return rates.groupBy(F.month("fx_date").alias("month")).agg(
        F.sum("fx_rate").cast("decimal(20,3)").alias("sum_rate")
    )


def max_rate(rates: DataFrame) -> DataFrame:
    return (
        rates.groupBy("from_ccy")
        .agg(F.max("fx_rate").alias("max_rate"))
        .orderBy(F.col("max_rate").desc(), F.col("from_ccy"))
    )


def quote_conflicts(rates: DataFrame) -> DataFrame:
    return (
        rates.groupBy("fx_date", "from_ccy")
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.count_distinct("fx_rate").alias("distinct_rates"),
            F.min("fx_rate").alias("min_rate"),
            F.max("fx_rate").alias("max_rate"),
        )
        .where(F.col("quotes") >= 2)
    )
