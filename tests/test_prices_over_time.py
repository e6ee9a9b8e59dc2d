"""Jobs that look back in time or load later deliveries, against brute-force versions on small skewed rows."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from marketmart.operators import dimensions as dim_ops
from marketmart.operators import prices as price_ops
from marketmart.operators.instruments import underlying_changes
from marketmart.plans import dimensions
from marketmart.sources.warehouse import CheckFailed, Warehouse
from tests.test_dimensions import DIM_DDL, STAGED_DDL, dim_row, staged_row
from tests.test_skew import skewed_feed

PRICE_DDL = "fininstrmgnlattrbts_id string, trd_dt date, ccy string, eod_price decimal(10,4)"
RATE_DDL = "fx_date date, from_ccy string, to_ccy string, fx_rate decimal(10,3)"


def day(n):
    return dt.date(2021, 1, 1) + dt.timedelta(n) if n is not None else None


def test_missing_rates_are_filled_from_the_latest_earlier_day(spark):
    # Made-up quotes: two for one day, a zero rate, and a pair of which only the first currency counts.
    quotes = [(3, "USD", "1.250"), (3, "USD", "1.260"), (7, "USD", "1.300"), (5, "JPY", "0.000"), (1, "EUR", "2.000")]
    rates = [(day(d), c, "GBP", Decimal(r)) for d, c, r in quotes]
    # Every third price is in US dollars; some have no date, currency or close.
    ccys = ["USD", "EUR", "JPY", "GBP", "usd", None]
    rows = [
        (f"I{i % 7}", day(i % 12 if i % 11 else None), "USD" if i % 3 == 0 else ccys[i % 6], None if i % 13 == 0 else Decimal(i) / 7)
        for i in range(600)
    ]
    prices = spark.createDataFrame([(*r[:3], r[3].quantize(Decimal("0.0001")) if r[3] is not None else None) for r in rows], PRICE_DDL)
    rate_rows = spark.createDataFrame(rates, RATE_DDL)
    want = []
    for p in prices.collect():
        own = [r for r in rates if r[1] == p.ccy and r[0] == p.trd_dt]
        if p.ccy in (None, "GBP") or p.trd_dt is None or own:
            continue
        earlier = [r for r in rates if r[1] == p.ccy and r[0] < p.trd_dt]
        last = max((r[0] for r in earlier), default=None)
        for r in [r for r in earlier if r[0] == last] or [(None, None, None, None)]:
            value = (p.eod_price / r[3]).quantize(Decimal("0.0001"), ROUND_HALF_UP) if p.eod_price is not None and r[3] else None
            want.append((*p, r[0], r[3], value))
    got = price_ops.convert_at_earlier_rates(prices, price_ops.earlier_rates(prices, rate_rows)).select(*prices.columns, "rate_date", "fx_rate", "eod_price_converted")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert {r[-1] is None for r in want} == {True, False}


def test_returns_span_years_and_gaps(spark):
    feed = price_ops.clean_prices(skewed_feed(spark)).withColumn("received_at", F.col("received_at").cast("timestamp"))
    # The ten trade days are stretched over several years, with a zero close among them.
    stretched = feed.withColumn("trd_dt", F.date_add("trd_dt", F.day("trd_dt") * F.day("trd_dt") * 17))
    latest = price_ops.latest_per_key(stretched.withColumn("eod_price", F.when(F.day("trd_dt") == 9, F.lit(0)).otherwise(F.col("eod_price")).cast("decimal(10,4)")))
    series = {}
    for r in latest.collect():
        if r.eod_price is not None:
            series.setdefault(r.fininstrmgnlattrbts_id, {})[r.trd_dt] = r.eod_price
    want = {}
    for iid, closes in series.items():
        before = None
        for d in sorted(closes):
            change = float((closes[d] - before[1]) / before[1]) if before and before[1] else None
            want[iid, d] = (closes[d], *(before or (None, None)), change)
            before = (d, closes[d])
    got = {(r[0], r[1]): tuple(r)[2:] for r in price_ops.close_returns(latest).collect()}
    assert got.keys() == want.keys() and len({d.year for _, d in got}) > 3
    for k, v in want.items():
        assert got[k][:3] == v[:3] and got[k][3] == pytest.approx(v[3])


def test_days_without_prices_stay_in_the_coverage(spark):
    rows = [("A", day(0)), ("A", day(0)), (None, day(0)), ("B", day(2)), ("C", day(3)), ("D", None)]
    feed = spark.createDataFrame(rows, "fininstrmgnlattrbts_id string, trd_dt date")
    calendar = dim_ops.dim_date(spark).where(F.col("full_date").between(day(0), day(2)))
    got = [tuple(r) for r in price_ops.daily_coverage(feed, calendar).orderBy("full_date").collect()]
    assert [(r[0], r[3], r[4]) for r in got] == [(day(0), 3, 1), (day(1), 0, 0), (day(2), 1, 1)]
    assert got[0][1:3] == (1828, "January 01, 2021")


def test_underlyings_are_compared_as_sets(spark):
    old = [(1, "A", "x,y", 1), (2, "A", "x, z ,z", 1), (3, "A", "q", 0), (4, "B", "x,y", 1), (5, "C", "x", 0), (6, "D", "", 1), (7, "E", "x", 1)]
    new = [("A", "z,w,"), ("B", "y, x,x"), ("C", "y"), ("D", "a,b"), ("F", "x")]
    dim = spark.createDataFrame(old, "instrm_key bigint, instrm_id string, undlyng_isins string, current_active int")
    changes = underlying_changes(dim, spark.createDataFrame(new, "instrm_id string, undlyng_isins string"))
    assert sorted(map(tuple, changes.collect())) == [("A", "w", "added"), ("A", "x", "removed"), ("D", "a", "added"), ("D", "b", "added")]


def test_basket_closes_reach_every_underlying_once(spark):
    # Made-up facts: instrument 1 holds most rows; baskets list members twice and with spaces.
    facts = [(1, 10, 2020 + i % 2, Decimal(i % 50)) for i in range(300)] + [(1, 11, 2020, None), (2, 12, 2020, Decimal("0.0001"))]
    facts += [(None, 13, 2020, Decimal(5)), (2, 12, None, Decimal(5))]
    links = [(1, 10, "A"), (1, 10, " A"), (1, 10, "B"), (1, 10, ""), (1, 11, "A"), (2, 12, "B")]
    fact = spark.createDataFrame(facts, "basket_key bigint, instrm_key bigint, year int, eod_price_converted decimal(10,4)")
    bridge = spark.createDataFrame(links, "basket_key bigint, instrm_key bigint, isin string")
    got = {(r.isin, r.year): (r.instruments, r.price_rows, r.avg_close_gbp) for r in dim_ops.underlying_yearly_closes(fact, bridge).collect()}
    even = sum(range(0, 50, 2)) * 6
    assert got == {
        ("A", 2020): (2, 151, Decimal("24.00000000")),
        ("A", 2021): (1, 150, Decimal("25.00000000")),
        ("B", 2020): (2, 151, (Decimal(even) + Decimal("0.0001")).__truediv__(151).quantize(Decimal("0.00000001"), ROUND_HALF_UP)),
        ("B", 2021): (1, 150, Decimal("25.00000000")),
    }


def priced(spark, rows):
    columns = ", day_high_price decimal(10,4), day_low_price decimal(10,4), received_at timestamp"
    return spark.createDataFrame([(i, day(d), "GBP", Decimal(p), None, None, dt.datetime(2021, 2, r)) for i, d, p, r in rows], PRICE_DDL + columns)


def test_an_increment_ties_prices_to_the_new_versions_once(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch + "/wh")
    dim = spark.createDataFrame([dim_row(1, "A", ("a", "a")), dim_row(2, "B", ("b", "b"))], DIM_DDL)
    first = price_ops.latest_per_key(priced(spark, [("A", 1, "1", 1), ("A", 2, "2", 1), ("A", -400, "3", 1), ("B", 1, "4", 1), ("X", 1, "5", 1)]))
    wh.publish(wh.prepare(dim, "dim"), wh.prepare(dimensions.versioned_price_rows(first, dim), "fact", partition_by="year"))
    staged = spark.createDataFrame([staged_row(1, "A", ("a2", "a2"), dt.datetime(2030, 1, 1)), staged_row(2, "X", ("x", "x"), dt.datetime(2030, 1, 1))], STAGED_DDL)
    prices = priced(spark, [("A", 2, "20", 2), ("A", 2, "21", 3), ("A", 3, "30", 2), ("X", 2, "50", 2)])

    def load(tag="second"):
        return dimensions.load_increment(wh, "dim", "fact", staged, prices, "2021-02-03 18:00:00", tag)

    def state():
        fact = {(r[0], r.trd_dt): (r.eod_price, r.instrm_key) for r in wh.read("fact").collect()}
        return fact, sorted((r.instrm_key, r.current_active) for r in wh.read("dim").collect())

    before = state()
    with monkeypatch.context() as m:
        m.setattr(dimensions, "prepare_price_batch", lambda *_: (_ for _ in ()).throw(CheckFailed("stopped")))
        with pytest.raises(CheckFailed):
            load()
    assert state() == before
    assert load() and not load()
    fact, versions = after = state()
    new_a, new_x = [k for k, active in versions if k > 2]
    assert versions == [(1, 0), (2, 1), (new_a, 1), (new_x, 1)]
    assert fact == {
        ("A", day(1)): (1, 1), ("A", day(2)): (21, new_a), ("A", day(3)): (30, new_a), ("A", day(-400)): (3, 1),
        ("B", day(1)): (4, 2), ("X", day(1)): (5, None), ("X", day(2)): (50, new_x),
    }
    assert load("again") and state() == after
