"""Streaming jobs give the batch results whatever the micro-batch boundaries, and restarts neither
lose nor repeat rows."""

import datetime as dt

from marketmart.operators import fx as fx_ops
from marketmart.operators import prices as price_ops
from marketmart.schemas import FX_FEED_SCHEMA, PRICE_FEED_SCHEMA
from marketmart.sources.warehouse import Warehouse, scoped_name
from marketmart.streaming import jobs

# Made-up price arrivals in three files (three micro-batches), the last one holding a late correction
# that arrives before an older record of the same key.
ARRIVALS = [
    [
        ("A", "2021-01-04", "USD", "20.0000", "21.0000", "19.0000", dt.datetime(2021, 1, 4, 18)),
        ("B", "2021-01-04", "GBP", "£5.0000", "5.5000", "4.5000", dt.datetime(2021, 1, 4, 19)),
    ],
    [
        ("A", "2021-01-04", "USD", "22.0000", "23.0000", "21.0000", dt.datetime(2021, 1, 6, 9)),
        ("C", None, "EUR", "N/A", None, None, dt.datetime(2021, 1, 6, 10)),
    ],
    [
        ("A", "2021-01-04", "USD", "10.0000", "11.0000", "9.0000", dt.datetime(2021, 1, 5, 9)),
        ("B", "2021-01-04", "GBP", "6.0000", "6.5000", "5.5000", dt.datetime(2021, 1, 4, 19)),
    ],
]
RATES = [("2021-01-04", "USD/GBP", "1.250"), ("2021-01-04", "EUR/USD", "0.8")]


def land(spark, folder):
    for i, rows in enumerate(ARRIVALS):
        spark.createDataFrame(rows, PRICE_FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")
    return f"{folder}/part*"


def test_streamed_staging_equals_batch_staging(spark, scratch):
    source = land(spark, scratch + "/landing")
    rates = fx_ops.stage_rates(spark.createDataFrame(RATES, FX_FEED_SCHEMA))
    wh = Warehouse(spark, scratch + "/wh")
    streamed = jobs.stage_prices_stream(spark, source, rates, wh, max_files_per_trigger=1)
    batch = price_ops.stage_prices(spark.read.schema(PRICE_FEED_SCHEMA).parquet(source), rates)
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
    again = jobs.stage_prices_stream(spark, source, rates, wh, max_files_per_trigger=1)
    assert again.count() == batch.count()


def test_a_continuous_stream_returns_its_query(spark, scratch):
    source = land(spark, scratch + "/landing")
    wh = Warehouse(spark, scratch + "/wh")
    query = jobs.latest_prices_stream(spark, source, wh, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert jobs.latest_prices_stream(spark, source, wh).count() == 2


def test_latest_prices_do_not_depend_on_batch_order(spark, scratch):
    source = land(spark, scratch + "/landing")
    wh = Warehouse(spark, scratch + "/wh")
    latest = jobs.latest_prices_stream(spark, source, wh, max_files_per_trigger=1)
    got = {(r.fininstrmgnlattrbts_id, str(r.trd_dt)): (str(r.eod_price), r.received_at) for r in latest.collect()}
    assert got == {
        ("A", "2021-01-04"): ("22.0000", dt.datetime(2021, 1, 6, 9)),
        ("B", "2021-01-04"): ("6.0000", dt.datetime(2021, 1, 4, 19)),
    }
    assert jobs.latest_prices_stream(spark, source, wh, max_files_per_trigger=1).count() == 2


def test_daily_arrivals(spark, scratch):
    source = land(spark, scratch + "/landing")
    wh = Warehouse(spark, scratch + "/wh")
    got = {str(r.arrival_date): (r.rows, r.late, r.undated) for r in jobs.daily_arrivals_stream(spark, source, wh, max_files_per_trigger=1).collect()}
    assert got == {"2021-01-04": (3, 0, 0), "2021-01-05": (1, 0, 0), "2021-01-06": (2, 1, 1)}


def test_streamed_instruments_restart_without_repeats(spark, scratch):
    from tests.test_instruments import record

    folder = scratch + "/instruments"
    for i in range(3):
        rows = [(i * 10 + j, dt.date(2021, 1, 4 + i), record(f"I{i}{j}")) for j in range(2)] + [(i * 10 + 9, dt.date(2021, 1, 4 + i), "{bad")]
        spark.createDataFrame(rows, "line_id bigint, feed_date date, json_line string").coalesce(1).write.parquet(f"{folder}/part{i}")
    wh = Warehouse(spark, scratch + "/wh")
    staged = jobs.stage_instruments_stream(spark, f"{folder}/part*", wh, max_files_per_trigger=1)
    assert sorted(r.line_id for r in staged.collect()) == [0, 1, 10, 11, 20, 21]
    again = jobs.stage_instruments_stream(spark, f"{folder}/part*", wh, max_files_per_trigger=1)
    assert again.count() == 6
    assert wh.read(scoped_name("instrument_stream_rejects", f"{folder}/part*")).count() == 3
