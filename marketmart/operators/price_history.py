"""What later records did to prices and instruments: corrections, restatements, gaps, and records in force on a past day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmart.operators.prices import close_returns, exact_mean

ID = "fininstrmgnlattrbts_id"


def _usable(feed_clean: DataFrame) -> DataFrame:
    return feed_clean.where(F.col(ID).isNotNull() & F.col("trd_dt").isNotNull() & F.col("eod_price").isNotNull())


def corrections(feed_clean: DataFrame) -> DataFrame:
    """Instruments and trade dates whose close was sent with different values, with the first and the last one received.

    Records are first reduced to one row per value, so that a price sent again and again is counted in parts.
    """
    values = _usable(feed_clean).groupBy(ID, "trd_dt", "eod_price").agg(
        F.count(F.lit(1)).alias("_n"), F.min("received_at").alias("_first"), F.max("received_at").alias("_last")
    )
    earliest = F.min(F.struct("_first", (-F.col("eod_price")).alias("_less"), "eod_price"))["eod_price"]
    latest = F.max(F.struct("_last", "eod_price"))["eod_price"]
    return (
        values.groupBy(ID, "trd_dt")
        .agg(F.sum("_n").alias("records"), F.count(F.lit(1)).alias("distinct_closes"), earliest.alias("first_close"), latest.alias("last_close"))
        .where("distinct_closes > 1")
    )


def month_end_restatements(feed_clean: DataFrame) -> DataFrame:
    """Per instrument and month, the mean close as known when the month ended, and as known now.

    Of each trade date, the close received last counts; for the reported mean, the last one before the next month began.
    """
    month = F.trunc("trd_dt", "month")
    close = F.struct("received_at", "eod_price")
    in_time = F.col("received_at") < F.add_months(month, 1).cast("timestamp")
    days = _usable(feed_clean).groupBy(ID, "trd_dt").agg(
        F.max(close)["eod_price"].alias("_current"), F.max(F.when(in_time, close))["eod_price"].alias("_reported")
    )
    return days.groupBy(ID, month.alias("month")).agg(
        F.count("_reported").alias("reported_days"),
        F.count("_current").alias("current_days"),
        exact_mean("_reported").alias("reported_avg"),
        exact_mean("_current").alias("current_avg"),
        F.bool_or(~F.col("_current").eqNullSafe(F.col("_reported"))).alias("restated"),
    )


def price_gaps(latest: DataFrame) -> DataFrame:
    """Runs of trading days on which an instrument has no close, between two on which it has one.

    A day is a trading day if any instrument has a close on it. There is one row per trading day to number and to join.
    """
    by_day = Window.orderBy("day")
    days = latest.where(F.col("eod_price").isNotNull()).select(F.col("trd_dt").alias("day")).distinct().select(
        "day", F.row_number().over(by_day).alias("number"), F.lag("day").over(by_day).alias("before"), F.lead("day").over(by_day).alias("after")
    )
    steps = close_returns(latest).where(F.col("prev_trd_dt").isNotNull()).select(ID, "trd_dt", "prev_trd_dt")
    now = days.select(F.col("day").alias("trd_dt"), F.col("number").alias("_to"), F.col("before").alias("last_missing"))
    then = days.select(F.col("day").alias("prev_trd_dt"), F.col("number").alias("_from"), F.col("after").alias("first_missing"))
    missing = (F.col("_to") - F.col("_from") - 1).cast("bigint")
    return steps.join(now, "trd_dt").join(then, "prev_trd_dt").select(ID, "first_missing", "last_missing", missing.alias("missing_days")).where(
        "missing_days > 0"
    )


def with_record_in_force(latest: DataFrame, staged: DataFrame) -> DataFrame:
    """Each closing price with the instrument record that was in force on its trade date, NULLs where there was none yet.

    ``staged`` holds staged instruments with their ``feed_date``; the last line of a day counts from that day on. Prices and records
    are put in one order per instrument, which holds at most one of each per day, instead of being joined by ranges of dates.
    """
    fields = ["line_id", "instrm_fullnm", "issr", "undlyng_isins"]
    by_day = staged.groupBy(F.col("instrm_id").alias(ID), F.col("feed_date").alias("day")).agg(F.max(F.struct(*fields)).alias("_r"))
    following = F.lead("day").over(Window.partitionBy(ID).orderBy("day"))
    records = by_day.select(
        ID, "day", F.struct(F.col("day").alias("effective_from"), F.date_sub(following, 1).alias("effective_to"), "_r.*").alias("_record")
    )
    prices = latest.select(ID, F.col("trd_dt").alias("day"), F.struct("eod_price").alias("_price"))
    both = records.unionByName(prices, allowMissingColumns=True)
    # A record of the same day comes first.
    so_far = Window.partitionBy(ID).orderBy("day", F.col("_price").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    in_force = both.withColumn("_record", F.last("_record", ignorenulls=True).over(so_far)).where(F.col("_price").isNotNull())
    return in_force.select(ID, F.col("day").alias("trd_dt"), "_price.eod_price", "_record.*")


def outside_lifetime(latest: DataFrame, records: DataFrame) -> DataFrame:
    """Closing prices dated before their instrument's first trade or after its termination, by its latest record."""
    life = records.select(
        F.col("instrm_id").alias(ID), F.to_date("trad_frsttraddt").alias("first_trade"), F.to_date("trad_termntndt").alias("termination")
    )
    return latest.join(life, ID).select(
        ID, "trd_dt", "eod_price", "first_trade", "termination",
        (F.col("trd_dt") < F.col("first_trade")).alias("before_first_trade"),
        (F.col("trd_dt") > F.col("termination")).alias("after_termination"),
    ).where("before_first_trade or after_termination")
