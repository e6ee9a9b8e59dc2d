"""Reports on what later deliveries changed, and the jobs that follow from them. Each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmart.operators import dimensions as dim_ops
from marketmart.operators import price_history as history
from marketmart.operators.instruments import latest_record, staged_instruments, validate_instrument_records
from marketmart.operators.prices import latest_per_key
from marketmart.plans.dimensions import MERGE_NOW
from marketmart.plans.staging import clean_price_feed, instruments_frame, prices_frame
from marketmart.plans.sql_statements import CLEAN_PRICE_CTE, FACT_SECURITY_SQL, INSTRUMENTS_WITH, LATEST_PRICE_PER_KEY_SQL
from marketmart.sources import tables
from marketmart.sources.warehouse import Warehouse, require


def price_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instruments and trade dates whose close was sent with different values, with the first and the last one received."""
    return history.corrections(clean_price_feed(spark, base_dir))


def month_end_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean monthly closes as known when the month ended and as known now, and whether late or corrected prices changed any."""
    return history.month_end_restatements(clean_price_feed(spark, base_dir))


def instrument_price_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per instrument, the runs of trading days on which its closing price is missing."""
    latest = latest_per_key(clean_price_feed(spark, base_dir)).select(history.ID, "trd_dt", "eod_price")
    return history.price_gaps(Warehouse.for_session(spark).write(latest, "latest_close_by_day"))


def price_instrument_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each closing price with the instrument record in force on its trade date."""
    latest = latest_per_key(clean_price_feed(spark, base_dir))
    staged = staged_instruments(validate_instrument_records(tables.instrument_feed(spark, base_dir)), ["line_id", "feed_date"])
    return history.with_record_in_force(latest, staged)


def prices_outside_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closing prices dated before their instrument's first trade or after its termination."""
    return history.outside_lifetime(latest_per_key(clean_price_feed(spark, base_dir)), latest_record(instruments_frame(spark, base_dir)))


def retire_terminated_instruments(spark: SparkSession, base_dir: str, now: str = MERGE_NOW) -> DataFrame:
    """Close the active dimension rows of instruments whose last delivered record reports their termination.

    The whole dimension is written as a new snapshot, published only if it still has as many rows.
    """
    latest = latest_record(instruments_frame(spark, base_dir))
    dim = tables.instrument_dim(spark, base_dir)
    retired = dim_ops.retire_terminated(dim, latest, now)
    rows = dim.count()
    written = Warehouse.for_session(spark).write(retired, "dim_instrument_retired", check=lambda d: require("dimension_rows", rows, d.count()))
    return written.select("instrm_key", "instrm_id", "trad_termntndt", "last_modified_date", "current_active")


def venue_price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price rows, instruments and mean GBP close by year, venue and instrument type, with subtotals."""
    dim = tables.instrument_dim(spark, base_dir)
    fact = dim_ops.fact_security(prices_frame(spark, base_dir), dim, dim_ops.basket_keys(dim))
    return dim_ops.venue_summary(fact, dim)


# ---- what the reports return, stated in DuckDB SQL over the feed tables ------------------------------------


def _mean(value: str) -> str:
    total, n = f"sum(CAST({value} * 10000 AS HUGEINT))", f"count({value})"
    rounded = f"sign({total}) * ((2 * abs({total}) * 10000 + {n}) // (2 * {n}))"
    return f"CASE WHEN {n} > 0 THEN CAST(CAST({rounded} AS DECIMAL(38,0)) * 0.00000001 AS DECIMAL(14,8)) END"


_PRICES = f"WITH {CLEAN_PRICE_CTE.strip()}"
_USABLE = "fininstrmgnlattrbts_id IS NOT NULL AND trd_dt IS NOT NULL AND eod_price IS NOT NULL"

PRICE_CORRECTIONS_SQL = _PRICES + f"""
SELECT fininstrmgnlattrbts_id, trd_dt, count(*) AS records, count(DISTINCT eod_price) AS distinct_closes,
       first(eod_price ORDER BY received_at, eod_price DESC) AS first_close,
       first(eod_price ORDER BY received_at DESC, eod_price DESC) AS last_close
FROM clean_price WHERE {_USABLE} GROUP BY 1, 2 HAVING count(DISTINCT eod_price) > 1"""

MONTH_END_RESTATEMENTS_SQL = _PRICES + f""",
closes AS (
    SELECT fininstrmgnlattrbts_id, CAST(date_trunc('month', trd_dt) AS DATE) AS month,
           first(eod_price ORDER BY received_at DESC, eod_price DESC) AS cur,
           first(eod_price ORDER BY received_at DESC, eod_price DESC)
               FILTER (received_at < date_trunc('month', trd_dt) + INTERVAL 1 MONTH) AS rep
    FROM clean_price WHERE {_USABLE} GROUP BY 1, 2, trd_dt
)
SELECT fininstrmgnlattrbts_id, month, count(rep) AS reported_days, count(cur) AS current_days,
       {_mean("rep")} AS reported_avg, {_mean("cur")} AS current_avg, bool_or(cur IS DISTINCT FROM rep) AS restated
FROM closes GROUP BY 1, 2"""

INSTRUMENT_PRICE_GAPS_SQL = f"""
WITH priced AS (SELECT fininstrmgnlattrbts_id AS id, trd_dt FROM ({LATEST_PRICE_PER_KEY_SQL}) WHERE eod_price IS NOT NULL),
steps AS (SELECT id, trd_dt, lead(trd_dt) OVER (PARTITION BY id ORDER BY trd_dt) AS next_dt FROM priced),
days AS (SELECT DISTINCT trd_dt AS day FROM priced)
SELECT id AS fininstrmgnlattrbts_id, min(day) AS first_missing, max(day) AS last_missing, count(*) AS missing_days
FROM steps JOIN days ON day > trd_dt AND day < next_dt GROUP BY id, trd_dt"""

PRICE_INSTRUMENT_VERSIONS_SQL = INSTRUMENTS_WITH + f""",
record AS (
    SELECT * FROM (
        SELECT s.*, f.feed_date, row_number() OVER (PARTITION BY s.instrm_id, f.feed_date ORDER BY s.line_id DESC) AS k
        FROM staged_instrument s JOIN instrument_feed f USING (line_id)) WHERE k = 1
),
version AS (SELECT *, lead(feed_date) OVER (PARTITION BY instrm_id ORDER BY feed_date) AS next_date FROM record)
SELECT p.fininstrmgnlattrbts_id, p.trd_dt, p.eod_price, v.feed_date AS effective_from, v.next_date - 1 AS effective_to,
       v.line_id, v.instrm_fullnm, v.issr, v.undlyng_isins
FROM ({LATEST_PRICE_PER_KEY_SQL}) p LEFT JOIN version v
  ON v.instrm_id = p.fininstrmgnlattrbts_id AND v.feed_date <= p.trd_dt AND (v.next_date IS NULL OR p.trd_dt < v.next_date)"""

_LATEST_RECORD = "(SELECT * FROM staged_instrument QUALIFY row_number() OVER (PARTITION BY instrm_id ORDER BY line_id DESC) = 1)"

PRICES_OUTSIDE_LIFETIME_SQL = INSTRUMENTS_WITH + f"""
SELECT fininstrmgnlattrbts_id, trd_dt, eod_price, CAST(trad_frsttraddt AS DATE) AS first_trade,
       CAST(trad_termntndt AS DATE) AS termination, trd_dt < CAST(trad_frsttraddt AS DATE) AS before_first_trade,
       trd_dt > CAST(trad_termntndt AS DATE) AS after_termination
FROM ({LATEST_PRICE_PER_KEY_SQL}) p JOIN {_LATEST_RECORD} r ON r.instrm_id = p.fininstrmgnlattrbts_id
WHERE trd_dt < CAST(trad_frsttraddt AS DATE) OR trd_dt > CAST(trad_termntndt AS DATE)"""

RETIRED_INSTRUMENTS_SQL = INSTRUMENTS_WITH + f"""
SELECT d.instrm_key, d.instrm_id, CASE WHEN r.instrm_id IS NULL THEN d.trad_termntndt ELSE r.trad_termntndt END AS trad_termntndt,
       CASE WHEN r.instrm_id IS NULL THEN d.last_modified_date ELSE TIMESTAMP '2021-06-30 18:00:00' END AS last_modified_date,
       CASE WHEN r.instrm_id IS NULL THEN d.current_active ELSE 0 END AS current_active
FROM instrument_dim d LEFT JOIN {_LATEST_RECORD} r
  ON r.instrm_id = d.instrm_id AND r.type = 'TermntdRcrd' AND d.current_active = 1"""

VENUE_PRICE_SUMMARY_SQL = f"""
WITH fact AS (SELECT f.*, d.trad_id, d.instrm_type FROM ({FACT_SECURITY_SQL}) f LEFT JOIN instrument_dim d USING (instrm_key))
SELECT CASE grouping(year, trad_id, instrm_type) WHEN 0 THEN 'type' WHEN 1 THEN 'venue' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, trad_id, instrm_type, count(*) AS price_rows, count(DISTINCT instrm_id) AS instruments,
       {_mean("eod_price_converted")} AS avg_close_gbp
FROM fact GROUP BY GROUPING SETS ((year, trad_id, instrm_type), (year, trad_id), (year), ())"""
