"""Report queries over the staged feeds. Each takes (spark, base_dir) and returns a DataFrame.

The staged rows are built lazily here, so Catalyst prunes every column a report does not read and
pushes filters into the feed scans; nothing is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.functions.baskets import trimmed_members
from marketmart.operators import fx as fx_ops
from marketmart.operators import instruments as instr_ops
from marketmart.operators import prices as price_ops
from marketmart.operators.dimensions import calendar_view
from marketmart.operators.generic import half_open_range
from marketmart.plans.staging import clean_price_feed, instruments_frame, prices_frame, rates_frame
from marketmart.session import ensure_utc
from marketmart.sources import tables
from marketmart.sources.warehouse import Warehouse

INSTRUMENT_LOOKUP_ID = "GBP2LJJBIEN4"
UNEXPIRED_AS_OF = "2021-06-30"

# ---- rates ---------------------------------------------------------------------------------------


def fx_reject_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rate line that fails validation, with its raw fields and the sorted reasons (bad_date, bad_pair, bad_rate)."""
    ensure_utc(spark)
    return fx_ops.rejected_rates(fx_ops.validate_rate_lines(tables.fx_rate_feed(spark, base_dir)))


def fx_daily_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rates per rate date (yyyy-MM-dd), repeated lines counted each time."""
    return fx_ops.daily_count(rates_frame(spark, base_dir))


def fx_month_ccy_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rates per month (yyyy-MM) and source currency, currency then count descending."""
    return fx_ops.month_ccy_count(rates_frame(spark, base_dir))


def fx_month_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact sum of staged rates per month number, pooling years and currency pairs."""
    return fx_ops.month_sum(rates_frame(spark, base_dir))


def fx_max_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest staged rate per source currency, highest first."""
    return fx_ops.max_rate(rates_frame(spark, base_dir))


def fx_quote_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate dates and source currencies with two or more staged quotes, which multiply joined prices."""
    return fx_ops.quote_conflicts(rates_frame(spark, base_dir))


# ---- prices --------------------------------------------------------------------------------------


def yearly_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trade year and instrument: mean, lowest and highest close, and the total of GBP closes; means of at least 10 only, newest year first."""
    return price_ops.yearly_stats(prices_frame(spark, base_dir))


def price_count_by_ccy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged price rows per currency text (case-sensitive; NULL is its own group)."""
    return price_ops.count_by_ccy(prices_frame(spark, base_dir))


def drop_null_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged price rows with no NULL in any of the nine columns."""
    return price_ops.drop_null_rows(prices_frame(spark, base_dir))


def foreign_ccy_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged price rows quoted in a currency other than exactly 'GBP'."""
    return price_ops.foreign_ccy(prices_frame(spark, base_dir))


def missing_rate_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """(currency, trade date) pairs of non-GBP prices that matched no staged rate, with their row counts."""
    ensure_utc(spark)
    matched = price_ops.prices_with_match(tables.price_feed(spark, base_dir), rates_frame(spark, base_dir))
    return price_ops.missing_rates(matched)


def fill_missing_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Foreign closes without a rate on their trade date, converted at the currency's latest earlier rates.

    Which earlier rates stand in for which currency and day is stored in the table ``fx_rate_fill``.
    """
    ensure_utc(spark)
    prices = price_ops.clean_prices(tables.price_feed(spark, base_dir).select("fininstrmgnlattrbts_id", "trd_dt", "ccy", "eod_price"))
    fill = Warehouse.for_session(spark).write(price_ops.earlier_rates(prices, rates_frame(spark, base_dir)), "fx_rate_fill")
    return price_ops.convert_at_earlier_rates(prices, fill)


def daily_close_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative change of each instrument's latest received close from one priced trade date to the next."""
    return price_ops.close_returns(price_ops.latest_per_key(clean_price_feed(spark, base_dir)))


def price_coverage_by_day(spark: SparkSession, base_dir: str, first: str = "2021-01-01", end: str = "2021-01-14") -> DataFrame:
    """Prices and instruments delivered for each calendar day from ``first`` up to, but without, ``end``; days without any stay."""
    ensure_utc(spark)
    first_day, end_day = (F.lit(d).cast("date") for d in (first, end))
    calendar = half_open_range(calendar_view(spark, "closingprice_date"), "full_date", first_day, end_day)
    return price_ops.daily_coverage(clean_price_feed(spark, base_dir), calendar)


def rate_join_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before and after the rate join, summed in one aggregate over both row sets."""
    ensure_utc(spark)
    before = tables.price_feed(spark, base_dir).select(F.lit(1).alias("_b"), F.lit(0).alias("_a"))
    after = prices_frame(spark, base_dir).select(F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    totals = before.unionByName(after).agg(
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("rows_after"),
    )
    return totals.select("rows_before", "rows_after", (F.col("rows_after") - F.col("rows_before")).alias("extra_rows"))


def top_instruments_by_price_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten instruments with the most staged price rows, ranked, ties by id."""
    return price_ops.top_by_rows(prices_frame(spark, base_dir), 10)


def price_cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per price column: raw NULLs, values lost by cleaning, and values carrying a pound sign."""
    ensure_utc(spark)
    return price_ops.cleaning_audit(tables.price_feed(spark, base_dir))


def latest_close_per_instrument(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each instrument's latest usable close: greatest trade date, then latest arrival, then greatest close."""
    return price_ops.latest_close(clean_price_feed(spark, base_dir))


def approx_instruments_per_year(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct count per trade year: fixed memory per group, mergeable partial sketches."""
    staged = prices_frame(spark, base_dir)
    return (
        staged.where(F.col("fininstrmgnlattrbts_id").isNotNull() & F.col("trd_dt").isNotNull())
        .groupBy(F.year("trd_dt").alias("year"))
        .agg(F.approx_count_distinct("fininstrmgnlattrbts_id", rsd).cast("double").alias("approx_instruments"))
    )


def approx_close_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketches per (ccy, year): relative rank error 1/accuracy."""
    staged = prices_frame(spark, base_dir)
    return (
        staged.where(F.col("eod_price").isNotNull() & F.col("ccy").isNotNull() & F.col("trd_dt").isNotNull())
        .groupBy("ccy", F.year("trd_dt").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx(F.col("eod_price").cast("double"), [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("ccy", "year", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def orphan_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price ids known neither to the staged instruments nor to the dimension.

    Prices are first reduced to one row per id (partial aggregation absorbs the hot instrument), then
    anti-joined to the distinct known ids, so the joins see one row per id on each side.
    """
    ensure_utc(spark)
    per_id = (
        clean_price_feed(spark, base_dir)
        .where(F.col("fininstrmgnlattrbts_id").isNotNull())
        .groupBy("fininstrmgnlattrbts_id")
        .agg(
            F.count(F.lit(1)).alias("price_rows"),
            F.min("trd_dt").alias("first_trd_dt"),
            F.max("trd_dt").alias("last_trd_dt"),
        )
    )
    known = (
        instruments_frame(spark, base_dir)
        .select("instrm_id")
        .unionByName(tables.instrument_dim(spark, base_dir).select("instrm_id"))
        .distinct()
    )
    return per_id.join(known, per_id["fininstrmgnlattrbts_id"] == known["instrm_id"], "left_anti")


# ---- instruments ---------------------------------------------------------------------------------


def instrument_reject_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-blank instrument line that fails validation, with all its reasons."""
    ensure_utc(spark)
    validated = instr_ops.validate_instrument_records(tables.instrument_feed(spark, base_dir))
    return instr_ops.rejected_instruments(validated)


def basket_instruments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged instrument records whose underlying is a basket ('Bskt')."""
    return instr_ops.basket_records(instruments_frame(spark, base_dir)).select(
        "line_id", "instrm_id", "instrm_type", "undlyng_isins"
    )


def multi_isin_instruments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged instruments whose underlying list is longer than one 12-character ISIN."""
    return instr_ops.multi_isin_records(instruments_frame(spark, base_dir)).select(
        "line_id", "instrm_id", "undlyng_type", "undlyng_isins"
    )


def instrument_lookup(spark: SparkSession, base_dir: str, instrm_id: str = INSTRUMENT_LOOKUP_ID) -> DataFrame:
    """Every staged record of one instrument id."""
    return instr_ops.lookup(instruments_frame(spark, base_dir), instrm_id).select(
        "line_id", "type", "instrm_fullnm", "instrm_shrtnm", "trad_termntndt", "undlyng_isins"
    )


def unexpired_instruments(spark: SparkSession, base_dir: str, as_of: str = UNEXPIRED_AS_OF) -> DataFrame:
    """Staged instruments terminating after the start (UTC) of the given day."""
    return instr_ops.unexpired(instruments_frame(spark, base_dir), as_of).select(
        "line_id", "instrm_id", "trad_termntndt"
    )


def duplicate_instrument_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instrument ids staged more than once, with their counts."""
    return instr_ops.duplicate_ids(instruments_frame(spark, base_dir))


def duplicate_instrument_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All staged rows of repeated ids, ordered by id then line."""
    return instr_ops.duplicate_rows(instruments_frame(spark, base_dir)).select(
        "line_id", "instrm_id", "type", "undlyng_isins", "trad_termntndt"
    )


def surplus_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each id's staged rows numbered by underlying list descending (ties by line); all but the first."""
    return instr_ops.surplus_duplicates(instruments_frame(spark, base_dir)).select(
        "line_id", "undlyng_isins", "instrm_id", "undlyng_type", "n"
    )


def latest_instrument_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """One staged record per id: the last delivered line."""
    staged = instruments_frame(spark, base_dir).select(
        "instrm_id", "line_id", "type", "instrm_fullnm", "instrm_shrtnm", "trad_termntndt", "undlyng_isins"
    )
    return instr_ops.latest_record(staged)


def underlying_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Underlyings that known instruments gained or lost between the dimension and their latest delivered record."""
    latest = instr_ops.latest_record(instruments_frame(spark, base_dir).select("instrm_id", "line_id", "undlyng_isins"))
    return instr_ops.underlying_changes(tables.instrument_dim(spark, base_dir), latest)


def upper_instrument_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct staged ids, upper-cased after the distinct (ids differing only in case stay two rows)."""
    return instr_ops.upper_ids(instruments_frame(spark, base_dir))


def lifespan_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged instruments per (first-trade year, termination year), termination descending."""
    return instr_ops.lifespan_counts(instruments_frame(spark, base_dir))


def expiry_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged instruments per termination year, ascending."""
    return instr_ops.expiry_counts(instruments_frame(spark, base_dir))


def canonical_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct canonical baskets with their distinct instruments and member counts."""
    return instr_ops.canonical_basket_summary(instruments_frame(spark, base_dir))


def basket_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per member of each staged underlying list, with its 1-based position."""
    return instr_ops.explode_members(instruments_frame(spark, base_dir).select("line_id", "instrm_id", "undlyng_isins")).select(
        "line_id", "instrm_id", "pos", "isin"
    )


def basket_member_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multi-ISIN instruments exploded to members: the first 2,000 rows by (id, line, position)."""
    return instr_ops.member_preview(instruments_frame(spark, base_dir), 2000)


def json_validity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each delivered instrument line is exactly one JSON value, and whether it is an object."""
    return instr_ops.json_validity(tables.instrument_feed(spark, base_dir))


def json_key_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines containing each top-level key, over the lines that are JSON objects."""
    return instr_ops.json_key_profile(tables.instrument_feed(spark, base_dir))


def underlying_basket_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per member ISIN of current baskets: distinct baskets listing it and all listings."""
    ensure_utc(spark)
    dim = tables.instrument_dim(spark, base_dir)
    current = dim.where((F.col("current_active") == 1) & (F.col("undlyng_type") == "Bskt"))
    listed = current.select("instrm_id", F.explode(trimmed_members("undlyng_isins")).alias("isin"))
    return listed.groupBy("isin").agg(
        F.count_distinct("instrm_id").alias("baskets"), F.count(F.lit(1)).alias("occurrences")
    )


# ---- feed control figures --------------------------------------------------------------------------


def feed_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of every market-data table: the control figures a load is checked against."""
    frames = [
        tables.read_table(spark, base_dir, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables.FEED_TABLES
    ]
    return reduce(DataFrame.unionByName, frames)


def distinct_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and whole distinct rows (NULLs equal) of each feed and each staged table."""
    ensure_utc(spark)
    sources = {
        "fx_rate_feed": tables.fx_rate_feed(spark, base_dir),
        "price_feed": tables.price_feed(spark, base_dir),
        "instrument_feed": tables.instrument_feed(spark, base_dir),
        "staged_fx_rate": rates_frame(spark, base_dir),
        "staged_instrument": instruments_frame(spark, base_dir).drop("line_id"),
        "staged_closing_price": prices_frame(spark, base_dir),
    }
    frames = []
    for name, df in sources.items():
        # Count per distinct row first: one shuffle, and repeated rows collapse map-side.
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            per_row.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.col("distinct_rows").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def price_range_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instruments and years whose cleaned prices have a day high below the low, or a close outside
    the day's range: a data-quality report on the price feed."""
    return price_ops.range_anomalies(clean_price_feed(spark, base_dir))
