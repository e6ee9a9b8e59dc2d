"""Rate validation, price cleaning, conversion and the yearly report on small hand-built feeds."""

from decimal import Decimal

from pyspark.sql import functions as F

from marketmart.functions.parsing import parse_strict_date
from marketmart.operators import fx as fx_ops
from marketmart.operators import prices as price_ops
from marketmart.schemas import FX_FEED_SCHEMA, PRICE_FEED_SCHEMA

# Made-up rate lines for the tests: good lines, a stray header, a pair without a slash, an impossible date.
RATE_LINES = [
    ("2021-01-04", "USD/GBP", "1.250"),
    ("2021-01-05", "USD/GBP", "1.2345"),
    ("2021-01-04", "EUR/GBP", "1.600"),
    ("2021-01-04", "JPY/GBP", "0.0004"),
    ("2020-01-06", "USD/GBP", "1.300"),
    ("date", "pair", "rate"),
    ("2021-01-07", "USDGBP", "1.1"),
    ("2021-02-30", "USD/GBP", "1.1"),
    (" 2021-1-8 ", "usd/gbp", " 1.00049 "),
    (None, None, None),
]


def rates_df(spark, lines=RATE_LINES):
    return spark.createDataFrame(lines, FX_FEED_SCHEMA)


def test_staged_rates_round_half_up_to_three_decimals(spark):
    staged = fx_ops.stage_rates(rates_df(spark)).collect()
    got = sorted((str(r.fx_date), r.from_ccy, r.to_ccy, str(r.fx_rate)) for r in staged)
    assert got == sorted(
        [
            ("2021-01-04", "USD", "GBP", "1.250"),
            ("2021-01-05", "USD", "GBP", "1.235"),
            ("2021-01-04", "EUR", "GBP", "1.600"),
            ("2021-01-04", "JPY", "GBP", "0.000"),
            ("2020-01-06", "USD", "GBP", "1.300"),
            ("2021-01-08", "usd", "gbp", "1.000"),
        ]
    )


def test_rejected_rates_carry_every_reason(spark):
    rejected = {(r.fx_date, r.ccy_pair): r.reasons for r in fx_ops.rejected_rates(fx_ops.validate_rate_lines(rates_df(spark))).collect()}
    assert rejected[("date", "pair")] == ["bad_date", "bad_pair", "bad_rate"]
    assert rejected[("2021-01-07", "USDGBP")] == ["bad_pair"]
    assert rejected[("2021-02-30", "USD/GBP")] == ["bad_date"]
    assert rejected[(None, None)] == ["bad_date", "bad_pair", "bad_rate"]
    assert len(rejected) == 4


def test_kept_plus_rejected_equal_input(spark):
    validated = fx_ops.validate_rate_lines(rates_df(spark))
    assert fx_ops.staged_rates(validated).count() + fx_ops.rejected_rates(validated).count() == len(RATE_LINES)


def test_month_sum_pools_years(spark):
    staged = fx_ops.stage_rates(rates_df(spark, RATE_LINES[:5]))
    assert [(r.month, r.sum_rate) for r in fx_ops.month_sum(staged).collect()] == [(1, Decimal("5.385"))]


# Made-up closing prices: one row per conversion case.
PRICE_ROWS = [
    ("A", "2021-01-04", "GBP", "£12.5000", "12.7500", "12.2500"),
    ("B", "2021-01-04", "USD", "20.0000", "20.0000", "20.0000"),
    ("B", "2021-01-05", "USD", "12.3500", "12.3500", "12.3500"),
    ("B", "2021-01-06", "USD", "15.0000", "15.0000", "15.0000"),
    ("C", "2021-01-04", "EUR", "10.0004", "10.0004", "10.0004"),
    ("D", "2021-01-04", "JPY", "5.0000", "5.0000", "5.0000"),
    ("E", "2021-01-04", "USD", "$9.0000", "9.0000", "9.0000"),
    ("F", "04/01/2021", "gbp", "N/A", "", None),
    ("G", "2021-01-04", "USD", "99999999.0000", "1,000.0000", " 7.12345 "),
]


def prices_df(spark, rows=PRICE_ROWS):
    return spark.createDataFrame([r + (None,) for r in rows], PRICE_FEED_SCHEMA)


def staged(spark, rate_lines=RATE_LINES[:5]):
    return price_ops.stage_prices(prices_df(spark), fx_ops.stage_rates(rates_df(spark, rate_lines)))


def test_conversion_cases(spark):
    got = {(r.fininstrmgnlattrbts_id, str(r.trd_dt)): r for r in staged(spark).collect()}
    assert got[("A", "2021-01-04")].eod_price_converted == Decimal("12.5000")
    assert got[("B", "2021-01-04")].eod_price_converted == Decimal("16.0000")
    assert got[("B", "2021-01-05")].eod_price_converted == Decimal("10.0000")
    assert got[("B", "2021-01-06")].eod_price_converted is None
    assert got[("C", "2021-01-04")].eod_price_converted == Decimal("6.2503")
    assert got[("D", "2021-01-04")].eod_price_converted is None
    assert got[("E", "2021-01-04")].eod_price is None
    row_f = got[("F", "None")]
    assert (row_f.trd_dt, row_f.eod_price, row_f.day_high_price, row_f.day_low_price) == (None, None, None, None)
    row_g = got[("G", "2021-01-04")]
    assert (row_g.eod_price, row_g.day_high_price, row_g.day_low_price) == (None, None, Decimal("7.1235"))
    assert row_g.day_low_price_converted == Decimal("5.6988")


def test_yearly_stats_for_one_instrument(spark):
    stats = {r.fininstrmgnlattrbts_id: r for r in price_ops.yearly_stats(staged(spark)).collect()}
    assert set(stats) == {"A", "B", "C"}
    b = stats["B"]
    assert (b.avg_eod_price, b.sum_eod_price_converted, b.min_eod_price, b.max_eod_price) == (
        Decimal("15.78333333"),
        Decimal("26.0000"),
        Decimal("12.3500"),
        Decimal("20.0000"),
    )


def test_cross_rate_duplicates_joined_rows(spark):
    before = staged(spark).count()
    after = staged(spark, RATE_LINES[:5] + [("2021-01-04", "EUR/USD", "0.820")]).count()
    assert (before, after) == (len(PRICE_ROWS), len(PRICE_ROWS) + 1)


def test_cleaning_audit_counts(spark):
    audit = {r.column_name: (r.raw_null, r.lost, r.stripped) for r in price_ops.cleaning_audit(prices_df(spark)).collect()}
    assert audit["trd_dt"] == (0, 1, 0)
    assert audit["eod_price"] == (0, 3, 1)
    assert audit["day_high_price"] == (0, 2, 0)
    assert audit["day_low_price"] == (1, 0, 0)


def test_price_plan_stays_in_the_jvm(spark):
    plan = staged(spark).select(F.sum("eod_price_converted"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_mean_ties_round_half_up(spark):
    # 320 made-up closes summing to 11111.0742: the mean 34.722106875 is a tie at eight decimals.
    values = [Decimal("34.7221")] * 319 + [Decimal("11111.0742") - Decimal("34.7221") * 319]
    df = spark.createDataFrame([(v,) for v in values], "eod_price decimal(10,4)")
    assert df.agg(price_ops.exact_mean("eod_price")).first()[0] == Decimal("34.72210688")


def test_strict_dates_are_real_days_without_anything_around(spark):
    texts = ["2021-02-28", "2021-02-30", "2021-2-28", " 2021-02-28", "2021-02-28\n", "2021-02-28T00", "0000-01-01", "", None]
    days = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_strict_date("t").cast("string").alias("d"))
    assert [r.d for r in days.collect()] == ["2021-02-28", *[None] * 5, "0000-01-01", None, None]
