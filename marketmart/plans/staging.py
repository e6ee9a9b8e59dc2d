"""Staging jobs: feeds in, validated and typed staging tables out, with their load checks.

Each ``stage_*`` job writes its tables as new warehouse versions and publishes them only after the
checks pass, so a rerun after a stop replaces rows instead of appending them. The ``*_frame`` helpers
build the same rows lazily, for reports that do not need the tables written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketmart.operators import fx as fx_ops
from marketmart.operators import instruments as instr_ops
from marketmart.operators import prices as price_ops
from marketmart.session import ensure_utc
from marketmart.sources import tables, xml
from marketmart.sources.csv import read_fx_csv
from marketmart.sources.json_files import read_json_array_records, read_json_lines, with_position
from marketmart.sources.warehouse import CheckFailed, Warehouse, require


@dataclass
class StageResult:
    feed: str
    staged: DataFrame
    rows_read: int
    rows_staged: int
    rows_rejected: int
    figures: dict = field(default_factory=dict)


# ---- lazy frames ---------------------------------------------------------------------------------


def rates_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return fx_ops.stage_rates(tables.fx_rate_feed(spark, base_dir))


def instruments_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    validated = instr_ops.validate_instrument_records(tables.instrument_feed(spark, base_dir))
    return instr_ops.staged_instruments(validated)


def prices_frame(spark: SparkSession, base_dir: str, rates: DataFrame | None = None) -> DataFrame:
    ensure_utc(spark)
    rates = rates if rates is not None else rates_frame(spark, base_dir)
    return price_ops.stage_prices(tables.price_feed(spark, base_dir), rates)


def clean_price_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return price_ops.clean_prices(tables.price_feed(spark, base_dir))


# ---- jobs that write ------------------------------------------------------------------------------


def _observed_write(wh: Warehouse, df: DataFrame, table: str, name: str, extra_check=None, **kw):
    """Write ``df`` while counting its rows, and publish only if the rows read back match."""
    obs = Observation(name)
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))

    def check(written: DataFrame) -> None:
        rows = obs.get["rows"]
        require(f"{table}_read_back", rows, written.count())
        if extra_check is not None:
            extra_check(written, rows)

    written = wh.write(counted, table, check=check, **kw)
    return written, obs.get["rows"]


def stage_rate_records(wh: Warehouse, feed: DataFrame, control_total: int | None = None) -> StageResult:
    """Validate raw rate records, quarantine bad ones and stage the typed rates.

    Checks before publishing: the staged count equals ``control_total`` when one is given; staged and
    rejected lines add up to the lines read; the table read back holds as many rows, and as many
    distinct rows, as were written.
    """
    validated = fx_ops.validate_rate_lines(feed)
    staged = fx_ops.staged_rates(validated)
    rejected = fx_ops.rejected_rates(validated)
    figures = {}

    def checks(written: DataFrame, rows: int) -> None:
        if control_total is not None:
            require("fx_control_total", control_total, rows)
        figures["read"], figures["rejected"] = feed.count(), rejected.count()
        require("fx_lines_accounted", figures["read"], rows + figures["rejected"])
        distinct_written = staged.distinct().count()
        distinct_read = written.distinct().count()
        figures["distinct"] = distinct_read
        require("fx_distinct_read_back", distinct_written, distinct_read)

    written, rows_staged = _observed_write(wh, staged, "staged_fx_rate", "fx_staged", checks)
    wh.write(rejected, "fx_rate_rejects")
    return StageResult(
        "fx_rate", written, figures["read"], rows_staged, figures["rejected"], {"distinct_staged": figures["distinct"]}
    )


def run_stage_fx_rates(
    spark: SparkSession, base_dir: str, wh: Warehouse | None = None, control_total: int | None = None
) -> StageResult:
    """Stage the rate lines of the feed table (see :func:`stage_rate_records`)."""
    ensure_utc(spark)
    return stage_rate_records(wh or Warehouse.for_session(spark), tables.fx_rate_feed(spark, base_dir), control_total)


def stage_instrument_records(
    wh: Warehouse, records: DataFrame, text_col: str, staged_cols: list, place: Callable[[DataFrame, DataFrame], DataFrame]
) -> StageResult:
    """Validate raw instrument records, quarantine rejects with every reason and stage the rest.

    ``staged_cols`` are the input columns that staged rows carry along. ``place(rejected, validated)`` gives the rejects the
    columns that say where they were delivered. Checks before publishing: staged, rejected and blank records equal the records
    read. Ids staged more than once are reported in ``instrument_duplicate_ids``.
    """
    validated = instr_ops.validate_instrument_records(records, text_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = validated.agg(
            F.count_if(F.col("is_blank")).alias("blank"),
            F.count_if(~F.col("is_blank") & (F.size("reasons") == 0)).alias("staged"),
            F.count_if(~F.col("is_blank") & (F.size("reasons") > 0)).alias("rejected"),
        ).first()
        read = records.count()
        require("instrument_lines_accounted", read, counts["blank"] + counts["staged"] + counts["rejected"])
        staged = instr_ops.staged_instruments(validated, staged_cols)

        def check(_: DataFrame, rows: int) -> None:
            require("instrument_staged_rows", counts["staged"], rows)

        written, rows_staged = _observed_write(wh, staged, "staged_instrument", "instr_staged", check)
        rejected = instr_ops.rejected_instruments(validated, [c for c in records.columns if c != text_col])
        wh.write(place(rejected, validated), "instrument_rejects")
        wh.write(instr_ops.duplicate_ids(written), "instrument_duplicate_ids")
    finally:
        validated.unpersist()
    return StageResult("instrument", written, read, rows_staged, counts["rejected"], {"blank": counts["blank"]})


def run_stage_instruments(spark: SparkSession, base_dir: str, wh: Warehouse | None = None) -> StageResult:
    """Stage the instrument lines of the feed table (see :func:`stage_instrument_records`)."""
    ensure_utc(spark)
    feed = tables.instrument_feed(spark, base_dir)
    return stage_instrument_records(
        wh or Warehouse.for_session(spark), feed, "json_line", ["line_id"], lambda rejected, _: rejected
    )


def run_stage_closing_prices(
    spark: SparkSession,
    base_dir: str,
    wh: Warehouse | None = None,
    rates: StageResult | None = None,
) -> StageResult:
    """Clean prices, join them to the staged rates as read back, convert to GBP and stage them.

    Reports the row counts before and after the rate join (``price_join_report``) and publishes only
    when the rows read back equal the rows written and the join lost none.
    """
    ensure_utc(spark)
    wh = wh or Warehouse.for_session(spark)
    rates = rates or run_stage_fx_rates(spark, base_dir, wh)
    feed = tables.price_feed(spark, base_dir)
    staged = price_ops.stage_prices(feed, rates.staged)
    rows_before = feed.count()

    def none_lost(_: DataFrame, rows: int) -> None:
        if rows < rows_before:
            raise CheckFailed(f"price rows lost in the rate join: {rows_before} before, {rows} after")

    written, rows_after = _observed_write(wh, staged, "staged_closing_price", "price_staged", none_lost)
    report = spark.createDataFrame(
        [(rows_before, rows_after, rows_after - rows_before)], "rows_before bigint, rows_after bigint, extra_rows bigint"
    )
    wh.write(report, "price_join_report")
    return StageResult(
        "closing_price", written, rows_before, rows_after, 0, {"rows_before": rows_before, "rows_after": rows_after}
    )


def run_stage_all_feeds(
    spark: SparkSession, base_dir: str, wh: Warehouse | None = None, fx_control_total: int | None = None
) -> list[StageResult]:
    """Rates, then instruments, then prices (using the rates read back). A failed check raises and
    nothing after it is published."""
    wh = wh or Warehouse.for_session(spark)
    fx = run_stage_fx_rates(spark, base_dir, wh, fx_control_total)
    instruments = run_stage_instruments(spark, base_dir, wh)
    prices = run_stage_closing_prices(spark, base_dir, wh, fx)
    return [fx, instruments, prices]


def summary_frame(spark: SparkSession, results: list[StageResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.feed, r.rows_read, r.rows_staged, r.rows_rejected) for r in results],
        "feed string, rows_read bigint, rows_staged bigint, rows_rejected bigint",
    )


# ---- query entry points: (spark, base_dir) -> DataFrame ---------------------------------------------


def stage_fx_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the rate feed: validate, quarantine, write, read back and reconcile; the staged rates."""
    return run_stage_fx_rates(spark, base_dir).staged


def stage_instruments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the instrument feed: validate, quarantine with reasons, write and reconcile; the staged rows."""
    return run_stage_instruments(spark, base_dir).staged


def stage_closing_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage prices against the staged rates: clean, join, convert to GBP, write and reconcile."""
    return run_stage_closing_prices(spark, base_dir).staged


def stage_all_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage rates, instruments and prices as one run; one summary row per feed."""
    return summary_frame(spark, run_stage_all_feeds(spark, base_dir))


def stage_fx_csv(spark: SparkSession, path: str, wh: Warehouse | None = None) -> DataFrame:
    """Stage rates delivered as headerless CSV files; the staged rates."""
    ensure_utc(spark)
    return stage_rate_records(wh or Warehouse.for_session(spark), read_fx_csv(spark, path)).staged


def stage_instrument_lines(spark: SparkSession, path: str, wh: Warehouse | None = None) -> DataFrame:
    """Stage instruments delivered as JSON-lines files. Rejects name their file and line; blank lines are skipped."""
    return _stage_instrument_files(wh or Warehouse.for_session(spark), read_json_lines(spark, path))


def stage_instrument_arrays(spark: SparkSession, path: str, wh: Warehouse | None = None) -> DataFrame:
    """Stage instruments delivered as JSON array files. Rejects name their file and the element's position."""
    return _stage_instrument_files(wh or Warehouse.for_session(spark), read_json_array_records(spark, path))


def read_price_xml_quarantined(spark: SparkSession, path: str, wh: Warehouse | None = None) -> DataFrame:
    """Typed prices of an XML delivery, misfits marked ``is_corrupt``; their raw text is kept in ``price_xml_rejects``."""
    wh = wh or Warehouse.for_session(spark)
    rows = xml.read_price_xml_permissive(spark, path)
    wh.write(rows.where("is_corrupt"), "price_xml_rejects")
    return rows.drop("corrupt_record")


def _stage_instrument_files(wh: Warehouse, records: DataFrame) -> DataFrame:
    ensure_utc(records.sparkSession)
    return stage_instrument_records(wh, records, "json_text", [F.col("row").alias("line_id")], with_position).staged.drop("line_id")


# Declared column order of the typed staging table; loads match columns by name, not position.
STAGED_CLOSING_PRICE_DDL = (
    "ccy string, day_high_price decimal(10,4), day_low_price decimal(10,4), eod_price decimal(10,4), "
    "day_high_price_converted decimal(10,4), day_low_price_converted decimal(10,4), "
    "eod_price_converted decimal(10,4), fininstrmgnlattrbts_id string, trd_dt date"
)


def insert_prices_by_name(spark: SparkSession, staged: DataFrame, table: str, location: str) -> DataFrame:
    """Declare ``table`` (if missing) with its own column order and overwrite it with ``staged``,
    matching columns by name."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({STAGED_CLOSING_PRICE_DDL}) USING parquet LOCATION '{location}'")
    view = f"staged_prices_{uuid.uuid4().hex[:12]}"
    staged.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} BY NAME SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return spark.table(table)


def typed_table_insert_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overwrite a declared price table whose column order differs, matching columns by name."""
    wh = Warehouse.for_session(spark)
    return insert_prices_by_name(spark, prices_frame(spark, base_dir), "staged_closing_price", f"{wh.root}/catalog/staged_closing_price")
