"""Physical plans: pruned scans, broadcast only of bounded sides, partial aggregation before shuffles,
no Python in the price path."""

import os

import pytest
from pyspark.sql import functions as F

from marketmart.operators import dimensions as dim_ops
from marketmart.operators import prices as price_ops
from marketmart.plans import dimensions, price_history, reports, staging
from marketmart.sources import tables


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_read_only_needed_columns(spark, base):
    text = plan(reports.yearly_price_stats(spark, base))
    price_scan = [line for line in text.splitlines() if "price_feed" in line][0]
    assert "received_at" not in price_scan and "day_high_price" not in price_scan
    assert "Python" not in text


def test_rates_are_broadcast_to_the_prices(spark, base):
    assert "BroadcastHashJoin" in plan(staging.prices_frame(spark, base))


def test_latest_price_aggregates_partially_before_the_shuffle(spark, base):
    text = plan(price_ops.latest_per_key(staging.clean_price_feed(spark, base)))
    assert "partial_max" in text


def test_price_reports_use_no_global_window(spark, base):
    for job in (reports.yearly_price_stats, reports.price_count_by_ccy, reports.missing_rate_prices, reports.orphan_prices):
        text = plan(job(spark, base))
        assert "Window [" not in text or "partitionBy" in text


def test_instrument_record_is_parsed_once(spark, base):
    staged = staging.instruments_frame(spark, base).where(F.col("instrm_id").isNotNull())
    optimized = staged._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json") == 1


def broadcast_joins(df, *columns) -> list[str]:
    """The plan's broadcast joins on any of the columns."""
    return [line for line in plan(df).splitlines() if "BroadcastHashJoin" in line and any(c in line for c in columns)]


def test_baskets_are_keyed_without_a_broadcast(spark, base):
    assert not broadcast_joins(dim_ops.basket_bridge(tables.instrument_dim(spark, base)), "undlyng_isins")


def test_instruments_are_looked_up_in_parts(spark, base):
    dim = tables.instrument_dim(spark, base)
    fact = dim_ops.fact_security(staging.prices_frame(spark, base), dim, dim_ops.basket_keys(dim))
    assert not broadcast_joins(fact, "_iid", "_bskt")
    assert "SortMergeJoin" not in plan(fact)


def test_price_batches_find_their_instrument_versions_unsorted(spark, base):
    latest = price_ops.latest_per_key(staging.clean_price_feed(spark, base))
    text = plan(dimensions.versioned_price_rows(latest, tables.instrument_dim(spark, base)))
    assert "ShuffledHashJoin" in text and "BroadcastHashJoin" not in text and "SortMergeJoin" not in text


def test_underlyings_are_joined_without_a_broadcast(spark, base):
    assert not broadcast_joins(dimensions.underlying_yearly_prices(spark, base), "basket_key", "_iid", "_bskt", "undlyng_isins")


def test_prices_of_unknown_instruments_are_dealt_to_all_tasks(spark, base):
    summary = price_history.venue_price_summary(spark, base)
    assert not broadcast_joins(summary, "_key#")
    assert "hashpartitioning(coalesce(instrm_key" in plan(summary)
