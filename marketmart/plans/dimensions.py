"""Dimension and fact jobs. Each query entry point takes (spark, base_dir) and returns a DataFrame.

Jobs that maintain a table write it as a new warehouse version and publish it only after its checks
pass; readers keep seeing the previous version until then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.operators import dimensions as dim_ops
from marketmart.operators import prices as price_ops
from marketmart.operators.instruments import staged_instruments, validate_instrument_records
from marketmart.plans.staging import (
    clean_price_feed,
    instruments_frame,
    prices_frame,
    rates_frame,
    run_stage_all_feeds,
    run_stage_instruments,
)
from marketmart.session import ensure_utc
from marketmart.sources import tables
from marketmart.sources.warehouse import Prepared, Warehouse, require, scoped_name

MERGE_AS_OF = "2021-06-30"
MERGE_NOW = "2021-06-30 18:00:00"
FACT_CUTOFF = "2020-01-01 00:00:00"
LOAD_CUTOFF = "2021-04-01 00:00:00"
PRICE_KEY = ["fininstrmgnlattrbts_id", "trd_dt"]
PRICE_DIM_COLUMNS = ["fininstrmgnlattrbts_id", "trd_dt", "ccy", "eod_price", "day_high_price", "day_low_price", "received_at"]


def _unique_keys_check(key_col: str, expected_rows: int | None = None):
    def check(written: DataFrame) -> None:
        row = written.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key_col).alias("k")).first()
        require(f"{key_col}_unique", row["n"], row["k"])
        if expected_rows is not None:
            require(f"{key_col}_rows", expected_rows, row["n"])

    return check


def _consecutive_keys_check(key_col: str, expected_rows: int):
    """Keys run from 1 to the number of rows; unlike a count of distinct keys, this needs no shuffle."""

    def check(written: DataFrame) -> None:
        key = F.col(key_col).cast("decimal(38,0)")
        row = written.agg(F.count(F.lit(1)).alias("n"), F.min(key_col).alias("first"), F.max(key_col).alias("last"), F.sum(key).alias("sum")).first()
        require(f"{key_col}_rows", expected_rows, row["n"])
        if row["n"]:
            require(f"{key_col}_first", 1, row["first"])
            require(f"{key_col}_last", row["n"], row["last"])
            require(f"{key_col}_sum", row["n"] * (row["n"] + 1) // 2, int(row["sum"]))

    return check


def _dim_and_staged(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return tables.instrument_dim(spark, base_dir), instruments_frame(spark, base_dir)


# ---- instrument dimension ------------------------------------------------------------------------


def assign_instrument_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys for staged ids absent from the dimension: above its largest key, in id order."""
    dim, staged = _dim_and_staged(spark, base_dir)
    return dim_ops.new_instrument_keys(dim, staged)


def changed_instruments(spark: SparkSession, base_dir: str, as_of: str = MERGE_AS_OF) -> DataFrame:
    """Dimension rows the merge's update step would rename, with old and new names."""
    dim, staged = _dim_and_staged(spark, base_dir)
    return dim_ops.changed_names(dim, staged, as_of)


def run_merge_dim_instrument(
    spark: SparkSession,
    dim: DataFrame,
    staged: DataFrame,
    wh: Warehouse,
    as_of: str = MERGE_AS_OF,
    now: str = MERGE_NOW,
    table: str = "dim_instrument",
    tag: str | None = None,
) -> DataFrame:
    """Update, purge, insert as one unit: the new dimension and the purged staging rows are published by one
    commit, and only if the dimension's keys are unique and it holds every old row plus one row per new id."""
    dim_rows = dim.count()
    purged = wh.prepare(dim_ops.purge_known(staged, dim), "staged_instrument_purged")
    new_ids = purged.frame.select("instrm_id").distinct().count()
    merged = dim_ops.merge_instruments(dim, staged, as_of, now)
    written = wh.prepare(merged, table, tag=tag, check=_unique_keys_check("instrm_key", dim_rows + new_ids))
    wh.publish(written, purged)
    return written.frame


def _staged_batch(spark: SparkSession, base_dir: str, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The dimension and the staged batch, staged once and read back from the warehouse, so the
    several passes of a merge do not validate the feed again."""
    ensure_utc(spark)
    return tables.instrument_dim(spark, base_dir), run_stage_instruments(spark, base_dir, wh).staged


def merge_dim_instrument(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default merge: update changed names of unexpired instruments, skip known ids, insert new ids."""
    wh = Warehouse.for_session(spark)
    dim, staged = _staged_batch(spark, base_dir, wh)
    return run_merge_dim_instrument(spark, dim, staged, wh)


def merge_dim_instrument_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge with the literal purge: only known 'NewRcd' rows are removed; every other staged row is inserted."""
    wh = Warehouse.for_session(spark)
    dim, staged = _staged_batch(spark, base_dir, wh)
    merged = dim_ops.merge_instruments_literal(dim, staged, MERGE_AS_OF, MERGE_NOW)
    return wh.write(merged, "dim_instrument_literal", check=_unique_keys_check("instrm_key"))


def merge_dim_instrument_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """History-keeping merge: close the current version of a changed instrument and add a new one."""
    wh = Warehouse.for_session(spark)
    dim, staged = _staged_batch(spark, base_dir, wh)
    merged = dim_ops.merge_instruments_history(dim, staged, MERGE_NOW)
    return wh.write(merged, "dim_instrument_history", check=_unique_keys_check("instrm_key"))


def staged_purge_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows surviving the purge of known 'NewRcd' records, written as the next staging version."""
    dim, staged = _dim_and_staged(spark, base_dir)
    wh = Warehouse.for_session(spark)
    kept = wh.write(dim_ops.purge_known(staged, dim, ["NewRcd"]), "staged_instrument_purged")
    return kept.select("line_id", "instrm_id", "type")


def patch_instruments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply partial corrections in order: NULL names leave values, the flag controls current_active."""
    ensure_utc(spark)
    return dim_ops.apply_patches(tables.instrument_dim(spark, base_dir), tables.instrument_patch(spark, base_dir))


def run_log_instrument_changes(spark: SparkSession, base_dir: str, wh: Warehouse, table: str) -> DataFrame:
    """Bring the log of dimension changes up to the last delivered batch and return it.

    Each run works out all batches after the last logged one together and adds their changes in one commit tagged with the
    last day. A run that stops before it adds nothing, and the next one starts from the same day.
    """
    dim = tables.instrument_dim(spark, base_dir)
    validated = validate_instrument_records(tables.instrument_feed(spark, base_dir))
    pending = wh.write(staged_instruments(validated, ["line_id", "feed_date"]), "staged_instrument_batches")
    logged = [t.removeprefix("batch:") for t in wh.tags(table)]
    if logged:
        dim = dim_ops.dimension_as_of(dim, wh.read(table))
        pending = pending.where(F.col("feed_date") > F.lit(max(logged)).cast("date"))
    last_day = pending.agg(F.max("feed_date")).first()[0]
    if last_day is None:
        if not wh.exists(table):
            wh.append(dim_ops.batch_changes(dim, pending), table)
        return wh.read(table)

    def keys_are_new(changes: DataFrame) -> None:
        inserts = changes.where("change = 'insert'")
        require("inserted_keys_unique", inserts.count(), inserts.select("instrm_key").distinct().count())

    wh.append(dim_ops.batch_changes(dim, pending), table, tag=f"batch:{last_day.isoformat()}", check=keys_are_new)
    return wh.read(table)


def instrument_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each daily instrument batch inserted or renamed in the dimension, with the names before and after.

    The stored log holds whole dimension rows, so ``operators.dimensions.dimension_as_of`` gives the dimension of any past
    batch date from it.
    """
    ensure_utc(spark)
    changes = run_log_instrument_changes(
        spark, base_dir, Warehouse.for_session(spark), scoped_name("dim_instrument_changes", base_dir)
    )
    return changes.select(
        "feed_date", "instrm_key", "instrm_id", "change", "old_fullnm", "instrm_fullnm", "old_shrtnm", "instrm_shrtnm"
    )


def replay_instrument_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the instrument dimension by applying each delivery day's batch, in date order, through the default merge
    (as_of = the day, now = the day at 18:00).

    The days' changes are logged once; the dimension after the last day, as after every other one, is read from the log.
    Lines filed late belong to their own feed_date's batch.
    """
    ensure_utc(spark)
    changes = run_log_instrument_changes(
        spark, base_dir, Warehouse.for_session(spark), scoped_name("dim_instrument_changes", base_dir)
    )
    return dim_ops.dimension_as_of(tables.instrument_dim(spark, base_dir), changes)


# ---- calendar, rates, prices, baskets ------------------------------------------------------------


def build_dim_date(spark: SparkSession, wh: Warehouse | None = None) -> DataFrame:
    ensure_utc(spark)
    wh = wh or Warehouse.for_session(spark)
    return wh.write(dim_ops.dim_date(spark), "dim_date", check=_consecutive_keys_check("date_key", dim_ops.calendar_size()))


def build_dim_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate dimension: one row per (date, pair) with its quote count, keyed in date and pair order."""
    wh = Warehouse.for_session(spark)
    return wh.write(dim_ops.dim_rate(rates_frame(spark, base_dir)), "dim_rate", check=_unique_keys_check("rate_key"))


def build_dim_closing_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closing-price dimension: the latest received price per (instrument, trade date), keyed in that order."""
    wh = Warehouse.for_session(spark)
    # Stored once, because numbering reads its input several times.
    latest = wh.write(price_ops.latest_per_key(clean_price_feed(spark, base_dir)), "latest_closing_price")
    check = _consecutive_keys_check("price_key", latest.count())
    return wh.write(dim_ops.dim_closing_price(latest), "dim_closing_price", check=check)


def build_basket_bridge(spark: SparkSession, base_dir: str, wh: Warehouse | None = None, dim: DataFrame | None = None) -> DataFrame:
    """Basket bridge: each distinct current basket keyed in list order, linked to its instruments and members."""
    ensure_utc(spark)
    wh = wh or Warehouse.for_session(spark)
    dim = dim if dim is not None else tables.instrument_dim(spark, base_dir)
    return wh.write(dim_ops.basket_bridge(dim), "dim_instrument_attr")


def run_build_fact_security(
    spark: SparkSession, staged_prices: DataFrame, dim: DataFrame, wh: Warehouse, staged_rows: int | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Calendar and bridge first, then the fact, partitioned by trade year. If the number of staged prices is
    given, the fact is published only when it holds one row for each."""
    calendar = build_dim_date(spark, wh)
    keys = dim_ops.basket_keys(dim)
    bridge = wh.write(dim_ops.basket_bridge(dim, keys), "dim_instrument_attr")
    fact = dim_ops.fact_security(staged_prices, dim, keys)

    def check(rows: DataFrame) -> None:
        if staged_rows is not None:
            require("fact_rows", staged_rows, rows.count())

    written = wh.write(fact, "fact_security", partition_by="year", check=check)
    return calendar, bridge, written


def build_fact_security(spark: SparkSession, base_dir: str) -> DataFrame:
    """Security fact: each staged price with its measures and keys to calendar, instrument and basket."""
    ensure_utc(spark)
    wh = Warehouse.for_session(spark)
    _, _, fact = run_build_fact_security(spark, prices_frame(spark, base_dir), tables.instrument_dim(spark, base_dir), wh)
    return fact.select(
        "instrm_id", "trd_dt", "eod_price", "day_high_price", "day_low_price", "eod_price_converted",
        "day_high_price_converted", "day_low_price_converted", "trd_date_key", "instrm_key", "basket_key", "year",
    )


def underlying_yearly_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per underlying ISIN and year: instruments, price rows and mean GBP close of the baskets that contain it."""
    dim = tables.instrument_dim(spark, base_dir)
    keys = dim_ops.basket_keys(dim)
    fact = dim_ops.fact_security(prices_frame(spark, base_dir), dim, keys)
    return dim_ops.underlying_yearly_closes(fact, dim_ops.basket_bridge(dim, keys))


def monthly_close_by_instrument(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average GBP close per instrument and month, through the calendar (broadcast: its size is fixed
    by its bounds, 6,575 days)."""
    staged = prices_frame(spark, base_dir).where(F.col("trd_dt").isNotNull())
    calendar = F.broadcast(dim_ops.calendar_view(spark, "closingprice_date"))
    joined = staged.join(calendar, staged["trd_dt"] == calendar["full_date"])
    return joined.groupBy("year", "month_number", "fininstrmgnlattrbts_id").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.count("eod_price_converted").alias("priced_rows"),
        price_ops.exact_mean("eod_price_converted").alias("avg_close_gbp"),
    )


# ---- price fact upsert ---------------------------------------------------------------------------


def prepare_price_batch(wh: Warehouse, table: str, current: DataFrame, batch: DataFrame, tag: str) -> Prepared:
    """Put a batch (one row per key, year included) into a year-partitioned price table, unpublished.

    Rows of ``current`` with a key of the batch give way. Only the trade years of the batch are read and rewritten.
    """
    years = [r[0] for r in batch.select("year").distinct().collect()]
    kept = current.where(F.col("year").isin(years)).join(batch.select(*PRICE_KEY), PRICE_KEY, "left_anti")
    return wh.prepare_partitions(kept.unionByName(batch.select(*current.columns)), table, "year", tag)


def apply_price_batch(wh: Warehouse, table: str, batch_latest: DataFrame, tag: str) -> bool:
    """Upsert one batch (already one row per key) into a year-partitioned price table.

    A batch whose tag is already committed is skipped, so applying it twice changes nothing. Returns whether it was applied.
    """
    if tag in wh.tags(table):
        return False
    batch = wh.write(batch_latest.withColumn("year", F.year("trd_dt")), f"{table}_batch")
    wh.publish(prepare_price_batch(wh, table, wh.read(table), batch, tag))
    return True


def merge_fact_security(spark: SparkSession, base_dir: str, cutoff: str = FACT_CUTOFF, table: str = "fact_closing_price") -> DataFrame:
    """Load prices received before ``cutoff`` as the fact, then upsert the later ones as one batch.

    Both are published by one commit, so readers never see the fact without its later prices.
    """
    ensure_utc(spark)
    wh = Warehouse.for_session(spark)
    clean = clean_price_feed(spark, base_dir).withColumn("_late", F.col("received_at") >= F.to_timestamp(F.lit(cutoff)))
    year = F.year("trd_dt")
    initial = wh.prepare(price_ops.latest_per_key(clean.where("not _late")).withColumn("year", year), table, partition_by="year")
    batch = wh.write(price_ops.latest_per_key(clean.where("_late")).withColumn("year", year), f"{table}_batch")
    wh.publish(initial, prepare_price_batch(wh, table, initial.frame, batch, tag=f"received_from:{cutoff}"))
    return wh.read(table).select(*PRICE_DIM_COLUMNS)


# ---- incremental load of dimension and fact ------------------------------------------------------


def versioned_price_rows(latest: DataFrame, dim: DataFrame) -> DataFrame:
    """Latest prices as fact rows, each tied to the instrument version that ``dim`` holds as current."""
    keys = dim_ops.current_keys(dim).withColumnRenamed("instrm_id", PRICE_KEY[0])
    return latest.join(dim_ops.looked_up(keys), PRICE_KEY[0], "left").select(
        *PRICE_DIM_COLUMNS, dim_ops.date_key("trd_dt").alias("trd_date_key"), "instrm_key", F.year("trd_dt").alias("year")
    )


def load_increment(
    wh: Warehouse, dim_table: str, fact_table: str, staged: DataFrame, prices: DataFrame, now: str, tag: str
) -> bool:
    """Load one delivery of staged instruments and cleaned prices into a history-keeping warehouse.

    The dimension is merged first, so that the new prices point to the versions this delivery brings; older facts keep the
    version they were loaded with. One commit publishes both tables: a load that stops leaves the previous tables in force.
    A delivery whose tag is already committed is skipped. Returns whether it was loaded.
    """
    if tag in wh.tags(dim_table) | wh.tags(fact_table):
        return False
    merged = dim_ops.merge_instruments_history(wh.read(dim_table), staged, now)
    dim = wh.prepare(merged, dim_table, tag=tag, check=_unique_keys_check("instrm_key"))
    batch = wh.write(versioned_price_rows(price_ops.latest_per_key(prices), dim.frame), f"{fact_table}_batch")
    wh.publish(dim, prepare_price_batch(wh, fact_table, wh.read(fact_table), batch, tag))
    return True


def incremental_warehouse_load(spark: SparkSession, base_dir: str, cutoff: str = LOAD_CUTOFF) -> DataFrame:
    """Load what was delivered from ``cutoff`` on into the warehouse of everything delivered before it.

    Returns the price fact: one row per instrument and trade date with its date key and the key of the instrument version
    that was current when the price was loaded. The first run builds the warehouse up to the cutoff.
    """
    ensure_utc(spark)
    wh = Warehouse.for_session(spark)
    dim_table, fact_table = (scoped_name(t, f"{base_dir} {cutoff}") for t in ("dim_instrument_versions", "fact_price_versions"))
    cut = F.to_timestamp(F.lit(cutoff))
    prices = clean_price_feed(spark, base_dir)
    validated = validate_instrument_records(tables.instrument_feed(spark, base_dir))
    staged = wh.write(staged_instruments(validated, ["line_id", "feed_date"]), "staged_instrument_batches")
    if not wh.exists(fact_table):
        early = staged.where(F.col("feed_date") < F.to_date(cut)).drop("feed_date")
        merged = dim_ops.merge_instruments_history(tables.instrument_dim(spark, base_dir), early, MERGE_NOW)
        dim = wh.prepare(merged, dim_table, check=_unique_keys_check("instrm_key"))
        latest = price_ops.latest_per_key(prices.where(F.col("received_at") < cut))
        wh.publish(dim, wh.prepare(versioned_price_rows(latest, dim.frame), fact_table, partition_by="year"))
    late = staged.where(F.col("feed_date") >= F.to_date(cut)).drop("feed_date")
    load_increment(
        wh, dim_table, fact_table, late, prices.where(F.col("received_at") >= cut), MERGE_NOW, tag=f"delivered_from:{cutoff}"
    )
    return wh.read(fact_table).select(*[c for c in PRICE_DIM_COLUMNS if c != "received_at"], "trd_date_key", "instrm_key")


# ---- audit and the whole refresh -----------------------------------------------------------------


def audit_rows(spark: SparkSession, run_id: str, results) -> DataFrame:
    fx, instruments, prices = results
    checks = [
        ("fx_distinct_read_back", fx.rows_staged, fx.figures["distinct_staged"]),
        ("price_join_fanout", prices.figures["rows_before"], prices.rows_staged),
        ("price_read_back", prices.rows_staged, prices.staged.count()),
        ("fx_rejects", 0, fx.rows_rejected),
        ("instrument_rejects", 0, instruments.rows_rejected),
    ]
    return spark.createDataFrame(
        [(run_id, name, int(e), int(a), int(e) == int(a)) for name, e, a in checks],
        "run_id string, check_name string, expected bigint, actual bigint, passed boolean",
    )


def load_audit(spark: SparkSession, base_dir: str, run_id: str = "run-0001") -> DataFrame:
    """Stage the feeds and append this run's reconciliation figures to the audit table."""
    wh = Warehouse.for_session(spark)
    rows = audit_rows(spark, run_id, run_stage_all_feeds(spark, base_dir, wh))
    earlier = wh.read("load_audit") if wh.exists("load_audit") else None
    table = rows if earlier is None else earlier.unionByName(rows)
    wh.write(table, "load_audit")
    return rows


def warehouse_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging, then calendar, instrument merge, bridge and fact; one row count per written table.

    A failed staging check raises before any warehouse table is written.
    """
    ensure_utc(spark)
    wh = Warehouse.for_session(spark)
    fx, instruments, prices = run_stage_all_feeds(spark, base_dir, wh)
    dim = run_merge_dim_instrument(spark, tables.instrument_dim(spark, base_dir), instruments.staged, wh)
    calendar, bridge, fact = run_build_fact_security(spark, prices.staged, dim, wh, prices.rows_staged)
    counts = [
        ("staged_fx_rate", fx.rows_staged),
        ("staged_instrument", instruments.rows_staged),
        ("staged_closing_price", prices.rows_staged),
        ("dim_date", calendar.count()),
        ("dim_instrument", dim.count()),
        ("dim_instrument_attr", bridge.count()),
        ("fact_security", fact.count()),
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
