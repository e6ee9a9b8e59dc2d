"""Closing-price cleaning, the FX join, conversion to the base currency and the price reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.functions.parsing import parse_price, parse_strict_date, strip_symbols
from marketmart.schemas import BASE_CCY, PRICE_DECIMAL, PRICE_MEASURES, STAGED_PRICE_COLUMNS


def clean_prices(feed: DataFrame, strip: dict[str, str] | None = None) -> DataFrame:
    """Type the raw price columns; every row is kept.

    ``strip`` maps a price column to the symbols removed before parsing; by default only '£' and only
    from the close. Prices become decimal(10,4) (rounded half up), anything else NULL; ``trd_dt``
    becomes a date when it is a real yyyy-MM-dd date. Other columns pass through.
    """
    strip = {"eod_price": "£"} if strip is None else strip
    out = []
    for name in feed.columns:
        c = F.col(name)
        if name in PRICE_MEASURES:
            c = parse_price(strip_symbols(c, strip.get(name, "")))
        elif name == "trd_dt":
            c = parse_strict_date(c)
        out.append(c.alias(name))
    return feed.select(*out)


def _converted(price: Column, rate: Column, is_base: Column) -> Column:
    quotient = F.try_divide(price, rate)
    return F.when(is_base, price).otherwise(quotient.try_cast(PRICE_DECIMAL))


def join_rates(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Left join every price to every staged rate of its currency and trade date.

    The match is exact on ``ccy = from_ccy`` and ``trd_dt = fx_date``; ``to_ccy`` is ignored, so two
    quotes for one currency and day give two rows. A price without a rate stays, with a NULL rate.
    Spark picks the join strategy from the size of the rates: broadcast while they are small (they grow
    with days times currencies, not with prices), a shuffle join beyond that, with AQE splitting the
    partitions of skewed (currency, day) keys.
    """
    r = rates.select(
        F.col("fx_date").alias("_fx_date"), F.col("from_ccy").alias("_from_ccy"), F.col("fx_rate").alias("_fx_rate")
    )
    cond = (F.col("ccy") == F.col("_from_ccy")) & (F.col("trd_dt") == F.col("_fx_date"))
    return prices.join(r, cond, "left")


def convert_prices(joined: DataFrame, base: str = BASE_CCY) -> DataFrame:
    """Add the converted measures and keep the nine staged columns.

    Rows quoted exactly in ``base`` copy each price; other rows divide by the rate, rounded half up to
    four decimals, NULL when the price or rate is NULL, the rate is zero or the result overflows.
    """
    is_base = F.coalesce(F.col("ccy") == F.lit(base), F.lit(False))
    conv = [_converted(F.col(m), F.col("_fx_rate"), is_base).alias(f"{m}_converted") for m in PRICE_MEASURES]
    return joined.select("fininstrmgnlattrbts_id", "trd_dt", "ccy", *PRICE_MEASURES, *conv)


def stage_prices(feed: DataFrame, rates: DataFrame, base: str = BASE_CCY) -> DataFrame:
    """Cleaning, rate join and conversion: the staged closing prices."""
    prices = clean_prices(feed.select("fininstrmgnlattrbts_id", "trd_dt", "ccy", *PRICE_MEASURES))
    return convert_prices(join_rates(prices, rates), base).select(*STAGED_PRICE_COLUMNS)


def prices_with_match(feed: DataFrame, rates: DataFrame) -> DataFrame:
    """Cleaned prices joined to rates, keeping whether a rate matched."""
    prices = clean_prices(feed.select("fininstrmgnlattrbts_id", "trd_dt", "ccy", *PRICE_MEASURES))
    return join_rates(prices, rates).withColumn("_matched", F.col("_fx_date").isNotNull())


# ---- prices without a rate on their date ---------------------------------------------------------


def earlier_rates(prices: DataFrame, rates: DataFrame, base: str = BASE_CCY) -> DataFrame:
    """For each currency and trade date that has foreign prices but no rate, the currency's latest earlier rates.

    One row per (ccy, trd_dt) and staged rate of that currency on ``rate_date``, the latest rate date before ``trd_dt``; one
    row with NULLs where there is none. The earlier date is found once per currency and day, over currencies times days
    instead of over prices.
    """
    wanted = (
        prices.where((F.col("ccy") != base) & F.col("trd_dt").isNotNull())
        .select("ccy", F.col("trd_dt").alias("day"))
        .distinct()
        .withColumn("rate_date", F.lit(None).cast("date"))
    )
    quoted = rates.select(F.col("from_ccy").alias("ccy"), F.col("fx_date").alias("day")).distinct()
    by_day = wanted.unionByName(quoted.withColumn("rate_date", F.col("day"))).groupBy("ccy", "day").agg(
        F.max("rate_date").alias("rate_date"), F.count_if(F.col("rate_date").isNull()).alias("wanted")
    )
    earlier = Window.partitionBy("ccy").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    gaps = by_day.select(
        "ccy", "day", "wanted", F.col("rate_date").alias("own"), F.max("rate_date").over(earlier).alias("rate_date")
    ).where((F.col("wanted") > 0) & F.col("own").isNull())
    r = rates.select(F.col("from_ccy").alias("_from_ccy"), F.col("fx_date").alias("_fx_date"), "fx_rate")
    same_quote = (F.col("ccy") == F.col("_from_ccy")) & (F.col("rate_date") == F.col("_fx_date"))
    return gaps.join(r, same_quote, "left").select("ccy", F.col("day").alias("trd_dt"), "rate_date", "fx_rate")


def convert_at_earlier_rates(prices: DataFrame, fill: DataFrame) -> DataFrame:
    """The prices of the currencies and dates in ``fill`` (see :func:`earlier_rates`), converted at its rates.

    A plain equality join: a price row appears once per rate found, and once without a rate where there is none.
    """
    converted = _converted(F.col("eod_price"), F.col("fx_rate"), F.lit(False))
    return prices.join(fill, ["ccy", "trd_dt"]).select(
        "fininstrmgnlattrbts_id", "trd_dt", "ccy", "eod_price", "rate_date", "fx_rate", converted.alias("eod_price_converted")
    )


# ---- reports over staged prices -----------------------------------------------------------------


def exact_mean(column: str, scale: int = 8) -> Column:
    """Mean of the non-NULL decimals, rounded half up to ``scale`` decimals (NULL when there are none).

    The quotient of the decimal sum and the count is exact to 22 decimals before the half-up rounding;
    ``avg`` on decimals was seen to round a tie (x.xxxxxxxx5) down.
    """
    quotient = F.try_divide(F.sum(column), F.count(column))
    return F.round(quotient, scale).cast(f"decimal({6 + scale},{scale})")


def yearly_stats(staged: DataFrame, min_avg: float = 10) -> DataFrame:
    """Per year and instrument: mean, min and max close, and the sum of GBP closes; newest year first."""
    return (
        staged.groupBy(F.year("trd_dt").alias("year"), "fininstrmgnlattrbts_id")
        .agg(
            exact_mean("eod_price").alias("avg_eod_price"),
            F.sum("eod_price_converted").cast("decimal(20,4)").alias("sum_eod_price_converted"),
            F.min("eod_price").alias("min_eod_price"),
            F.max("eod_price").alias("max_eod_price"),
        )
        .where(F.col("avg_eod_price") >= F.lit(min_avg))
        .orderBy(F.col("year").desc_nulls_last(), F.col("fininstrmgnlattrbts_id"))
    )


def count_by_ccy(staged: DataFrame) -> DataFrame:
    return staged.groupBy("ccy").agg(F.count(F.lit(1)).alias("price_count"))


def drop_null_rows(staged: DataFrame) -> DataFrame:
    return staged.na.drop(how="any")


def foreign_ccy(staged: DataFrame, base: str = BASE_CCY) -> DataFrame:
    return staged.where(F.col("ccy").isNotNull() & (F.col("ccy") != F.lit(base))).select(
        "fininstrmgnlattrbts_id", "trd_dt", "ccy", "eod_price", "eod_price_converted"
    )


def missing_rates(matched: DataFrame, base: str = BASE_CCY) -> DataFrame:
    """(ccy, trd_dt) pairs of non-base prices that found no rate, with their row counts."""
    foreign = ~F.coalesce(F.col("ccy") == F.lit(base), F.lit(False))
    return (
        matched.where(foreign & ~F.col("_matched"))
        .groupBy("ccy", "trd_dt")
        .agg(F.count(F.lit(1)).alias("price_rows"))
    )


def top_by_rows(staged: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` ids with most rows, ties by id; a top-k over per-id counts."""
    counts = staged.where(F.col("fininstrmgnlattrbts_id").isNotNull()).groupBy("fininstrmgnlattrbts_id").agg(
        F.count(F.lit(1)).alias("price_rows")
    )
    top = counts.orderBy(F.col("price_rows").desc(), F.col("fininstrmgnlattrbts_id")).limit(n)
    # The frame holds n rows at most, so one window over it is bounded.
    w = Window.orderBy(F.col("price_rows").desc(), F.col("fininstrmgnlattrbts_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "fininstrmgnlattrbts_id", "price_rows")


def cleaning_audit(feed: DataFrame, strip: dict[str, str] | None = None) -> DataFrame:
    """Per column: raw NULLs, non-NULL values lost by cleaning, and values holding '£'. One pass."""
    strip = {"eod_price": "£"} if strip is None else strip
    cols = ["trd_dt", *PRICE_MEASURES]
    exprs = []
    for c in cols:
        raw = F.col(c)
        cleaned = parse_strict_date(raw) if c == "trd_dt" else parse_price(strip_symbols(raw, strip.get(c, "")))
        exprs += [
            F.count_if(raw.isNull()).alias(f"{c}__raw_null"),
            F.count_if(raw.isNotNull() & cleaned.isNull()).alias(f"{c}__lost"),
            F.count_if(F.coalesce(F.contains(raw, F.lit("£")), F.lit(False))).alias(f"{c}__stripped"),
        ]
    totals = feed.agg(*exprs)
    stack = ", ".join(f"'{c}', `{c}__raw_null`, `{c}__lost`, `{c}__stripped`" for c in cols)
    return totals.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, raw_null, lost, stripped)").select(
        "column_name",
        F.col("raw_null").cast("bigint"),
        F.col("lost").cast("bigint"),
        F.col("stripped").cast("bigint"),
    )


def latest_close(feed_clean: DataFrame) -> DataFrame:
    """Per id: the greatest usable trade date; on it the latest received row, then the greatest close."""
    usable = feed_clean.where(
        F.col("fininstrmgnlattrbts_id").isNotNull() & F.col("trd_dt").isNotNull() & F.col("eod_price").isNotNull()
    )
    best = usable.groupBy("fininstrmgnlattrbts_id").agg(
        F.max(F.struct("trd_dt", "received_at", "eod_price", "ccy")).alias("_r")
    )
    return best.select("fininstrmgnlattrbts_id", "_r.trd_dt", "_r.ccy", "_r.eod_price")


def latest_per_key(feed_clean: DataFrame) -> DataFrame:
    """One row per (id, trd_dt), both non-NULL: the latest received, ties by the greatest close.

    A grouped max over a struct ordered (received_at, eod_price, ...) keeps partial aggregation on the
    map side, so a hot instrument with many records per day is reduced before the shuffle.
    """
    rows = feed_clean.where(F.col("fininstrmgnlattrbts_id").isNotNull() & F.col("trd_dt").isNotNull())
    best = rows.groupBy("fininstrmgnlattrbts_id", "trd_dt").agg(
        F.max(F.struct("received_at", "eod_price", "ccy", "day_high_price", "day_low_price")).alias("_r")
    )
    return best.select(
        "fininstrmgnlattrbts_id",
        "trd_dt",
        "_r.ccy",
        "_r.eod_price",
        "_r.day_high_price",
        "_r.day_low_price",
        "_r.received_at",
    )


def close_returns(latest: DataFrame) -> DataFrame:
    """Each close with the same instrument's close of the trade date before, and the relative change between them.

    ``latest`` holds one row per (instrument, trade date). An instrument's dates are cut into years, which are worked on by
    different tasks; the first close of a year takes its predecessor from a small table of each year's last close. No task
    therefore holds an instrument's whole history.
    """
    key = "fininstrmgnlattrbts_id"
    priced = latest.where(F.col("eod_price").isNotNull()).select(key, "trd_dt", "eod_price", F.year("trd_dt").alias("_year"))
    last = F.max(F.struct("trd_dt", "eod_price")).alias("_last")
    by_year = Window.partitionBy(key).orderBy("_year")
    before = priced.groupBy(key, "_year").agg(last).select(key, "_year", F.lag("_last").over(by_year).alias("_year_before"))
    in_year = Window.partitionBy(key, "_year").orderBy("trd_dt")
    stepped = priced.withColumn("_before", F.lag(F.struct("trd_dt", "eod_price")).over(in_year)).join(before, [key, "_year"])
    prev = F.coalesce("_before", "_year_before")
    close, prev_close = F.col("eod_price"), prev["eod_price"]
    change = (close - prev_close).cast("double") / F.nullif(prev_close.cast("double"), F.lit(0.0))
    return stepped.select(
        key, "trd_dt", "eod_price", prev["trd_dt"].alias("prev_trd_dt"), prev_close.alias("prev_close"), change.alias("close_return")
    )


def daily_coverage(feed_clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Price rows and distinct instruments on each day of ``calendar``; days without prices stay, with zeros."""
    key = "fininstrmgnlattrbts_id"
    days = calendar.agg(F.min("full_date").alias("_from"), F.max("full_date").alias("_to")).first()
    rows = feed_clean.where(F.col("trd_dt").between(F.lit(days["_from"]), F.lit(days["_to"])))
    # First per instrument and day, so that a busy day or instrument is counted in parts.
    per_id = rows.groupBy("trd_dt", key).agg(F.count(F.lit(1)).alias("_rows"))
    per_day = per_id.groupBy("trd_dt").agg(F.sum("_rows").alias("_rows"), F.count(key).alias("_ids"))
    joined = calendar.join(per_day, calendar["full_date"] == per_day["trd_dt"], "left")
    return joined.select(
        "full_date",
        "date_key",
        "date_desc",
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("price_rows"),
        F.coalesce("_ids", F.lit(0)).cast("bigint").alias("instruments"),
    )


def range_anomalies(feed_clean: DataFrame) -> DataFrame:
    """Per instrument and trade year: priced rows, rows whose day high is below the day low, and rows
    whose close lies outside the day's [low, high] range (both bounds present)."""
    high, low, close = F.col("day_high_price"), F.col("day_low_price"), F.col("eod_price")
    both = high.isNotNull() & low.isNotNull()
    swapped = both & (high < low)
    outside = both & close.isNotNull() & ((close < F.least(high, low)) | (close > F.greatest(high, low)))
    return (
        feed_clean.groupBy("fininstrmgnlattrbts_id", F.year("trd_dt").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("price_rows"),
            F.count_if(swapped).alias("swapped_high_low"),
            F.count_if(outside).alias("close_outside_range"),
        )
        .where((F.col("swapped_high_low") > 0) | (F.col("close_outside_range") > 0))
    )
