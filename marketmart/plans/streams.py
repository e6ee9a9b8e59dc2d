"""Streaming query entry points over the feed tables: (spark, base_dir) -> DataFrame.

Each runs its stream until every available file is processed and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmart.plans.staging import run_stage_fx_rates
from marketmart.sources import tables
from marketmart.sources.warehouse import Warehouse
from marketmart.streaming import jobs


def stream_stage_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage price records as a stream against the staged rates; the staged rows once all have arrived."""
    wh = Warehouse.for_session(spark)
    rates = run_stage_fx_rates(spark, base_dir, wh)
    return jobs.stage_prices_stream(spark, tables.table_files(base_dir, "price_feed"), rates.staged, wh)


def stream_latest_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintain the latest received price per (instrument, trade date) from the price stream."""
    return jobs.latest_prices_stream(spark, tables.table_files(base_dir, "price_feed"))


def stream_stage_instruments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate and stage instrument lines as a stream, quarantining rejects."""
    return jobs.stage_instruments_stream(spark, tables.table_files(base_dir, "instrument_feed"))


def stream_daily_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price records per arrival day, with undated ones and ones over a day late."""
    return jobs.daily_arrivals_stream(spark, tables.table_files(base_dir, "price_feed"))
