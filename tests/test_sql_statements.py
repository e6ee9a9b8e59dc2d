"""Each report equals its DuckDB statement, as a multiset of rows, on the small and the odd tables."""

import os

import pytest

from marketmart.plans import dimensions, price_history, reports, staging, streams
from marketmart.plans import sql_statements as S
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

CASES = [
    ("staged_fx_rates", staging.rates_frame, S.STAGED_FX_RATES_SQL),
    ("fx_reject_report", reports.fx_reject_report, S.FX_REJECTS_SQL),
    ("fx_daily_count", reports.fx_daily_count, S.FX_DAILY_COUNT_SQL),
    ("fx_month_ccy_count", reports.fx_month_ccy_count, S.FX_MONTH_CCY_COUNT_SQL),
    ("fx_month_sum", reports.fx_month_sum, S.FX_MONTH_SUM_SQL),
    ("fx_max_rate", reports.fx_max_rate, S.FX_MAX_RATE_SQL),
    ("fx_quote_conflicts", reports.fx_quote_conflicts, S.FX_QUOTE_CONFLICTS_SQL),
    ("staged_closing_prices", staging.prices_frame, S.STAGED_CLOSING_PRICES_SQL),
    ("yearly_price_stats", reports.yearly_price_stats, S.YEARLY_PRICE_STATS_SQL),
    ("price_count_by_ccy", reports.price_count_by_ccy, S.PRICE_COUNT_BY_CCY_SQL),
    ("drop_null_prices", reports.drop_null_prices, S.DROP_NULL_PRICES_SQL),
    ("foreign_ccy_prices", reports.foreign_ccy_prices, S.FOREIGN_CCY_PRICES_SQL),
    ("missing_rate_prices", reports.missing_rate_prices, S.MISSING_RATE_PRICES_SQL),
    ("rate_join_fanout", reports.rate_join_fanout, S.RATE_JOIN_FANOUT_SQL),
    ("top_instruments_by_price_rows", reports.top_instruments_by_price_rows, S.TOP_INSTRUMENTS_BY_PRICE_ROWS_SQL),
    ("price_cleaning_audit", reports.price_cleaning_audit, S.PRICE_CLEANING_AUDIT_SQL),
    ("latest_close_per_instrument", reports.latest_close_per_instrument, S.LATEST_CLOSE_PER_INSTRUMENT_SQL),
    ("monthly_close_by_instrument", dimensions.monthly_close_by_instrument, S.MONTHLY_CLOSE_BY_INSTRUMENT_SQL),
    ("feed_row_counts", reports.feed_row_counts, S.FEED_ROW_COUNTS_SQL),
    ("underlying_basket_exposure", reports.underlying_basket_exposure, S.UNDERLYING_BASKET_EXPOSURE_SQL),
    ("patch_instruments", dimensions.patch_instruments, S.PATCH_INSTRUMENTS_SQL),
    ("staged_instruments", staging.instruments_frame, S.STAGED_INSTRUMENTS_SQL),
    ("instrument_reject_report", reports.instrument_reject_report, S.INSTRUMENT_REJECTS_SQL),
    ("basket_instruments", reports.basket_instruments, S.BASKET_INSTRUMENTS_SQL),
    ("multi_isin_instruments", reports.multi_isin_instruments, S.MULTI_ISIN_INSTRUMENTS_SQL),
    ("instrument_lookup", reports.instrument_lookup, S.INSTRUMENT_LOOKUP_SQL),
    ("unexpired_instruments", reports.unexpired_instruments, S.UNEXPIRED_INSTRUMENTS_SQL),
    ("duplicate_instrument_ids", reports.duplicate_instrument_ids, S.DUPLICATE_INSTRUMENT_IDS_SQL),
    ("duplicate_instrument_rows", reports.duplicate_instrument_rows, S.DUPLICATE_INSTRUMENT_ROWS_SQL),
    ("surplus_duplicates", reports.surplus_duplicates, S.SURPLUS_DUPLICATES_SQL),
    ("latest_instrument_record", reports.latest_instrument_record, S.LATEST_INSTRUMENT_RECORD_SQL),
    ("upper_instrument_ids", reports.upper_instrument_ids, S.UPPER_INSTRUMENT_IDS_SQL),
    ("lifespan_counts", reports.lifespan_counts, S.LIFESPAN_COUNTS_SQL),
    ("expiry_counts", reports.expiry_counts, S.EXPIRY_COUNTS_SQL),
    ("canonical_baskets", reports.canonical_baskets, S.CANONICAL_BASKETS_SQL),
    ("basket_explode", reports.basket_explode, S.BASKET_EXPLODE_SQL),
    ("basket_member_preview", reports.basket_member_preview, S.BASKET_MEMBER_PREVIEW_SQL),
    ("json_key_profile", reports.json_key_profile, S.JSON_KEY_PROFILE_SQL),
    ("orphan_prices", reports.orphan_prices, S.ORPHAN_PRICES_SQL),
    ("assign_instrument_keys", dimensions.assign_instrument_keys, S.NEW_INSTRUMENT_KEYS_SQL),
    ("changed_instruments", dimensions.changed_instruments, S.CHANGED_INSTRUMENTS_SQL),
    ("staged_purge_literal", dimensions.staged_purge_literal, S.STAGED_PURGE_LITERAL_SQL),
    ("build_dim_closing_price", dimensions.build_dim_closing_price, S.DIM_CLOSING_PRICE_SQL),
    ("typed_table_insert_by_name", staging.typed_table_insert_by_name, S.TYPED_STAGED_CLOSING_PRICES_SQL),
    ("merge_fact_security", dimensions.merge_fact_security, S.LATEST_PRICE_PER_KEY_SQL),
    ("price_range_anomalies", reports.price_range_anomalies, S.PRICE_RANGE_ANOMALIES_SQL),
    ("merge_dim_instrument", dimensions.merge_dim_instrument, S.MERGE_DIM_INSTRUMENT_SQL),
    ("merge_dim_instrument_literal", dimensions.merge_dim_instrument_literal, S.MERGE_DIM_INSTRUMENT_LITERAL_SQL),
    ("merge_dim_instrument_history", dimensions.merge_dim_instrument_history, S.MERGE_DIM_INSTRUMENT_HISTORY_SQL),
    ("distinct_row_counts", reports.distinct_row_counts, S.DISTINCT_ROW_COUNTS_SQL),
    ("stream_daily_arrivals", streams.stream_daily_arrivals, S.DAILY_ARRIVALS_SQL),
    ("build_basket_bridge", dimensions.build_basket_bridge, S.BASKET_BRIDGE_SQL),
    ("build_fact_security", dimensions.build_fact_security, S.FACT_SECURITY_SQL),
    ("stage_all_feeds", staging.stage_all_feeds, S.STAGE_ALL_FEEDS_SQL),
    ("load_audit", dimensions.load_audit, S.LOAD_AUDIT_SQL),
    ("warehouse_refresh", dimensions.warehouse_refresh, S.WAREHOUSE_REFRESH_SQL),
    ("json_validity_audit", reports.json_validity_audit, S.JSON_VALIDITY_SQL),
    ("build_dim_rate", dimensions.build_dim_rate, S.DIM_RATE_SQL),
    ("fill_missing_rates", reports.fill_missing_rates, S.FILL_MISSING_RATES_SQL),
    ("daily_close_returns", reports.daily_close_returns, S.DAILY_CLOSE_RETURNS_SQL),
    ("price_coverage_by_day", reports.price_coverage_by_day, S.PRICE_COVERAGE_BY_DAY_SQL),
    ("underlying_changes", reports.underlying_changes, S.UNDERLYING_CHANGES_SQL),
    ("underlying_yearly_prices", dimensions.underlying_yearly_prices, S.UNDERLYING_YEARLY_PRICES_SQL),
    ("price_corrections", price_history.price_corrections, price_history.PRICE_CORRECTIONS_SQL),
    ("month_end_restatements", price_history.month_end_restatements, price_history.MONTH_END_RESTATEMENTS_SQL),
    ("instrument_price_gaps", price_history.instrument_price_gaps, price_history.INSTRUMENT_PRICE_GAPS_SQL),
    ("price_instrument_versions", price_history.price_instrument_versions, price_history.PRICE_INSTRUMENT_VERSIONS_SQL),
    ("prices_outside_lifetime", price_history.prices_outside_lifetime, price_history.PRICES_OUTSIDE_LIFETIME_SQL),
    ("retire_terminated_instruments", price_history.retire_terminated_instruments, price_history.RETIRED_INSTRUMENTS_SQL),
    ("venue_price_summary", price_history.venue_price_summary, price_history.VENUE_PRICE_SUMMARY_SQL),
    ("replay_instrument_batches", dimensions.replay_instrument_batches, S.REPLAY_INSTRUMENT_BATCHES_SQL),
]

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statements(spark, dataset, name, job, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    got = rows_of_spark(job(spark, base))
    want = rows_of_duck(duck(base), sql)
    assert sorted(got, key=repr) == sorted(want, key=repr), diff(got, want)


ORDERED = [
    (reports.yearly_price_stats, lambda r: (r.year is None, -(r.year or 0), r.fininstrmgnlattrbts_id or "")),
    (reports.fx_max_rate, lambda r: (-r.max_rate, r.from_ccy)),
    (reports.lifespan_counts, lambda r: (-r.end_year.timestamp(), r.first_year)),
    (reports.expiry_counts, lambda r: r.end_year),
    (reports.duplicate_instrument_rows, lambda r: (r.instrm_id, r.line_id)),
]


@pytest.mark.parametrize("job,key", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
def test_reports_keep_their_order(spark, job, key):
    rows = job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()
    assert len(rows) > 3 and rows == sorted(rows, key=key)


def test_monthly_rate_counts_fall_within_each_currency(spark):
    rows = reports.fx_month_ccy_count(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()
    places = [(r.from_ccy, r.rate_count) for r in rows]
    assert len(rows) > 3 and places == sorted(places, reverse=True)
