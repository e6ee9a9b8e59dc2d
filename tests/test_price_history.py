"""What later records change, on a few prices and records made up for the tests."""

import datetime as dt
from decimal import Decimal

from marketmart.operators import dimensions as dim_ops
from marketmart.operators import price_history as history

D = dt.date


def received(day, hour=0):
    return dt.datetime(2021, 2, day, hour)


def test_corrections_and_restatements(spark):
    rows = [
        ("A", D(2021, 1, 4), "1", dt.datetime(2021, 1, 4, 18)), ("A", D(2021, 1, 4), "2", dt.datetime(2021, 1, 5)),
        ("A", D(2021, 1, 4), "3", dt.datetime(2021, 1, 5)), ("A", D(2021, 1, 4), "1", received(1)),
        ("A", D(2021, 1, 5), "4", dt.datetime(2021, 1, 31, 23)), ("A", D(2021, 1, 5), "4", received(9)),
        ("B", D(2021, 1, 6), "7", received(1)), ("B", D(2021, 1, 6), None, received(2)), (None, D(2021, 1, 6), "1", received(2)),
    ]
    clean = spark.createDataFrame(
        [(i, d, None if p is None else Decimal(p), r) for i, d, p, r in rows],
        "fininstrmgnlattrbts_id string, trd_dt date, eod_price decimal(10,4), received_at timestamp",
    )
    assert [tuple(r) for r in history.corrections(clean).collect()] == [("A", D(2021, 1, 4), 4, 3, 1, 1)]
    got = {r[0]: tuple(r)[2:] for r in history.month_end_restatements(clean).collect()}
    assert got == {"A": (2, 2, Decimal("3.5"), Decimal("2.5"), True), "B": (0, 1, None, 7, True)}


def test_gaps_count_trading_days_only(spark):
    days = [D(2020, 12, 30), D(2020, 12, 31), D(2021, 1, 4), D(2021, 1, 5), D(2021, 1, 6)]
    priced = {"ALL": days, "A": [days[0], days[3]], "B": days[1:3], "C": [days[0], days[2], days[4]]}
    rows = [(i, d, Decimal(1)) for i, ds in priced.items() for d in ds] + [("A", days[1], None)]
    latest = spark.createDataFrame(rows, "fininstrmgnlattrbts_id string, trd_dt date, eod_price decimal(10,4)")
    got = sorted(map(tuple, history.price_gaps(latest).collect()))
    assert got == [("A", days[1], days[2], 2), ("C", days[1], days[1], 1), ("C", days[3], days[3], 1)]


def test_prices_take_the_record_in_force(spark):
    prices = [("A", D(2021, 1, d), Decimal(d)) for d in (1, 4, 5, 9)] + [("B", D(2021, 1, 4), None)]
    latest = spark.createDataFrame(prices, "fininstrmgnlattrbts_id string, trd_dt date, eod_price decimal(10,4)")
    records = [(7, "A", D(2021, 1, 4), "late line"), (3, "A", D(2021, 1, 4), "early line"), (5, "A", D(2021, 1, 6), "next"), (9, "C", D(2021, 1, 1), "c")]
    staged = spark.createDataFrame(
        [(n, i, d, name, "issuer", "X") for n, i, d, name in records],
        "line_id bigint, instrm_id string, feed_date date, instrm_fullnm string, issr string, undlyng_isins string",
    )
    got = {(r[0], r.trd_dt.day): (r.instrm_fullnm, r.effective_from, r.effective_to) for r in history.with_record_in_force(latest, staged).collect()}
    first = ("late line", D(2021, 1, 4), D(2021, 1, 5))
    assert got == {("A", 1): (None,) * 3, ("A", 4): first, ("A", 5): first, ("A", 9): ("next", D(2021, 1, 6), None), ("B", 4): (None,) * 3}


def test_venue_levels_count_each_instrument_once(spark):
    facts = [("I1", 1, 2020, "1"), ("I1", 1, 2021, "2"), ("I1", 1, 2021, None), ("I2", 2, 2021, "6"), ("I3", None, None, "9"), (None, None, 2021, "1")]
    fact = spark.createDataFrame(
        [(i, k, y, None if p is None else Decimal(p)) for i, k, y, p in facts], "instrm_id string, instrm_key bigint, year int, eod_price_converted decimal(10,4)"
    )
    dim = spark.createDataFrame([(1, "V", "OPTN"), (2, "V", "TRS")], "instrm_key bigint, trad_id string, instrm_type string")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in dim_ops.venue_summary(fact, dim).collect()}
    assert got["all", None, None, None] == (6, 3, Decimal("3.8"))
    assert got["year", 2021, None, None] == (4, 2, 3) and got["venue", 2021, "V", None] == (3, 2, 4)
    assert got["type", 2021, "V", "OPTN"] == (2, 1, 2) and got["type", None, None, None] == (1, 1, 9)
    assert all(sum(v[0] for k, v in got.items() if k[0] == level) == 6 for level in ("all", "year", "venue", "type"))
