"""Small shared operators: key totals and half-open ranges."""

import datetime as dt

from marketmart.operators.generic import half_open_range, sum_by_key


def test_sum_by_key_totals_each_key(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), (None, 4), ("b", None)], "k string, v int")
    assert {r.k: r.total for r in sum_by_key(df, "k", "v").collect()} == {"a": 4, "b": 2, None: 4}


def test_half_open_range_excludes_the_upper_bound(spark):
    days = spark.createDataFrame([(dt.date(2021, 1, d),) for d in (1, 13, 14)], "d date")
    got = [r.d for r in half_open_range(days, "d", dt.date(2021, 1, 1), dt.date(2021, 1, 14)).collect()]
    assert sorted(got) == [dt.date(2021, 1, 1), dt.date(2021, 1, 13)]
