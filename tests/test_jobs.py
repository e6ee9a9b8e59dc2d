"""Warehouse jobs over the smallest test tables, checked against brute-force Python versions."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from marketmart.plans import dimensions, reports, staging
from marketmart.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def first_rows(staged_rows):
    best = {}
    for r in staged_rows:
        k = r.instrm_id
        if k not in best or (r.undlyng_isins, -r.line_id) > (best[k].undlyng_isins, -best[k].line_id):
            best[k] = r
    return best


def brute_merge(dim_rows, staged_rows, as_of, now):
    first = first_rows(staged_rows)
    out = {}
    for r in dim_rows:
        d = r.asDict()
        f = first.get(r.instrm_id)
        if f is not None and f.trad_termntndt > as_of and (f.instrm_fullnm, f.instrm_shrtnm) != (r.instrm_fullnm, r.instrm_shrtnm):
            d.update(instrm_fullnm=f.instrm_fullnm, instrm_shrtnm=f.instrm_shrtnm, last_modified_date=now)
        out[d["instrm_key"]] = d
    known = {r.instrm_id for r in dim_rows}
    key = max(r.instrm_key for r in dim_rows)
    for iid in sorted(i for i in first if i not in known):
        key += 1
        f = first[iid].asDict()
        f.pop("line_id")
        f.update(instrm_key=key, basket_array=[] if f["undlyng_isins"] == "" else f["undlyng_isins"].split(","),
                 created_date=now, last_modified_date=now, current_active=1)
        out[key] = f
    return out


def test_default_merge_matches_brute_force(spark, base):
    dim_rows = tables.instrument_dim(spark, base).collect()
    staged_rows = staging.instruments_frame(spark, base).collect()
    want = brute_merge(dim_rows, staged_rows, dt.datetime(2021, 6, 30), dt.datetime(2021, 6, 30, 18))
    merged = dimensions.merge_dim_instrument(spark, base)
    got = {r.instrm_key: r.asDict() for r in merged.collect()}
    assert got == want
    again = dimensions.run_merge_dim_instrument(
        spark, merged, staging.instruments_frame(spark, base),
        __import__("marketmart.sources.warehouse", fromlist=["Warehouse"]).Warehouse.for_session(spark),
        table="dim_instrument_again",
    )
    assert {r.instrm_key: r.asDict() for r in again.collect()} == want


def test_assign_keys_and_changed_names_agree_with_the_merge(spark, base):
    keys = {r.instrm_id: r.instrm_key for r in dimensions.assign_instrument_keys(spark, base).collect()}
    dim_ids = {r.instrm_id for r in tables.instrument_dim(spark, base).select("instrm_id").collect()}
    top = tables.instrument_dim(spark, base).agg({"instrm_key": "max"}).first()[0]
    assert sorted(keys.values()) == list(range(top + 1, top + 1 + len(keys)))
    assert not (set(keys) & dim_ids)
    assert [k for _, k in sorted(keys.items())] == sorted(keys.values())


def test_dim_rate_keys_and_quotes(spark, base):
    rates = staging.rates_frame(spark, base).collect()
    quotes = Counter((r.fx_date, r.from_ccy, r.to_ccy) for r in rates)
    values = defaultdict(set)
    for r in rates:
        values[(r.fx_date, r.from_ccy, r.to_ccy)].add(r.fx_rate)
    dim = dimensions.build_dim_rate(spark, base).collect()
    assert len(dim) == len(quotes)
    for r in dim:
        k = (r.fx_date, r.from_ccy, r.to_ccy)
        assert r.quotes == quotes[k] and r.fx_rate in values[k]
    assert [r.rate_key for r in sorted(dim, key=lambda r: (r.fx_date, r.from_ccy, r.to_ccy))] == list(range(1, len(dim) + 1))


def test_basket_bridge_matches_brute_force(spark, base):
    dim = tables.instrument_dim(spark, base).collect()
    baskets = sorted({r.undlyng_isins for r in dim if r.current_active == 1 and r.undlyng_type == "Bskt" and r.undlyng_isins})
    key = {b: i + 1 for i, b in enumerate(baskets)}
    want = {
        (key[r.undlyng_isins], r.instrm_key, m)
        for r in dim
        if r.current_active == 1 and r.undlyng_type == "Bskt" and r.undlyng_isins
        for m in r.undlyng_isins.split(",")
    }
    got = [tuple(r) for r in dimensions.build_basket_bridge(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_fact_security_keys(spark, base):
    fact = dimensions.build_fact_security(spark, base).collect()
    staged = staging.prices_frame(spark, base).count()
    assert len(fact) == staged
    dim = tables.instrument_dim(spark, base).collect()
    current = {}
    for r in dim:
        if r.current_active == 1 and (r.instrm_id not in current or r.instrm_key > current[r.instrm_id].instrm_key):
            current[r.instrm_id] = r
    start = dt.date(2016, 1, 1)
    for r in fact:
        want_key = current[r.instrm_id].instrm_key if r.instrm_id in current else None
        assert r.instrm_key == want_key
        if r.trd_dt is None:
            assert r.trd_date_key is None and r.year is None
        else:
            assert r.trd_date_key == (r.trd_dt - start).days + 1 and r.year == r.trd_dt.year
        if r.instrm_key is None or current[r.instrm_id].undlyng_type != "Bskt" or not current[r.instrm_id].undlyng_isins:
            assert r.basket_key is None
        else:
            assert r.basket_key is not None


def test_approximate_reports_within_bounds(spark, base):
    staged = [r for r in staging.prices_frame(spark, base).collect()]
    exact = defaultdict(set)
    for r in staged:
        if r.fininstrmgnlattrbts_id is not None and r.trd_dt is not None:
            exact[r.trd_dt.year].add(r.fininstrmgnlattrbts_id)
    approx = {r.year: r.approx_instruments for r in reports.approx_instruments_per_year(spark, base).collect()}
    assert set(approx) == set(exact)
    for y, ids in exact.items():
        assert abs(approx[y] - len(ids)) <= 0.05 * len(ids)
    groups = defaultdict(list)
    for r in staged:
        if r.eod_price is not None and r.ccy is not None and r.trd_dt is not None:
            groups[(r.ccy, r.trd_dt.year)].append(float(r.eod_price))
    for r in reports.approx_close_quantiles(spark, base).collect():
        values = sorted(groups[(r.ccy, r.year)])
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i + 1 - q * n) for i in ranks) <= max(1, 0.01 * n) + 1


def test_stage_all_and_audit_and_refresh(spark, base):
    summary = {r.feed: r for r in staging.stage_all_feeds(spark, base).collect()}
    audit = {r.check_name: r for r in dimensions.load_audit(spark, base).collect()}
    assert audit["price_join_fanout"].actual == summary["closing_price"].rows_staged
    assert audit["fx_rejects"].actual == summary["fx_rate"].rows_rejected
    assert audit["instrument_rejects"].actual == summary["instrument"].rows_rejected
    assert audit["price_read_back"].passed
    refreshed = {r.table_name: r.row_count for r in dimensions.warehouse_refresh(spark, base).collect()}
    assert refreshed["staged_closing_price"] == refreshed["fact_security"] == summary["closing_price"].rows_staged
    assert refreshed["dim_date"] == 6575
    assert refreshed["staged_fx_rate"] == summary["fx_rate"].rows_staged


def test_failed_check_publishes_nothing_after_it(spark, base, scratch):
    from marketmart.sources.warehouse import CheckFailed, Warehouse

    wh = Warehouse(spark, scratch + "/wh")
    with pytest.raises(CheckFailed):
        staging.run_stage_all_feeds(spark, base, wh, fx_control_total=1)
    assert not wh.exists("staged_fx_rate")
    assert not wh.exists("staged_instrument") and not wh.exists("staged_closing_price")
    results = staging.run_stage_all_feeds(spark, base, wh)
    assert wh.read("staged_fx_rate").count() == results[0].rows_staged
    again = staging.run_stage_all_feeds(spark, base, wh)
    assert wh.read("staged_closing_price").count() == again[2].rows_staged == results[2].rows_staged


def test_unaccounted_rate_lines_publish_nothing(spark, base, scratch, monkeypatch):
    from marketmart.sources.warehouse import CheckFailed, Warehouse

    wh = Warehouse(spark, scratch + "/wh")
    everything = staging.fx_ops.staged_rates
    monkeypatch.setattr(staging.fx_ops, "staged_rates", lambda validated: everything(validated).limit(5))
    with pytest.raises(CheckFailed, match="fx_lines_accounted"):
        staging.run_stage_fx_rates(spark, base, wh)
    assert not wh.exists("staged_fx_rate")


def test_a_fact_of_the_wrong_size_is_not_published(spark, base, scratch):
    from marketmart.plans import dimensions
    from marketmart.sources import tables
    from marketmart.sources.warehouse import CheckFailed, Warehouse

    wh = Warehouse(spark, scratch + "/wh")
    with pytest.raises(CheckFailed, match="fact_rows"):
        dimensions.run_build_fact_security(spark, staging.prices_frame(spark, base), tables.instrument_dim(spark, base), wh, 1)
    assert not wh.exists("fact_security")
