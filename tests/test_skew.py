"""Price jobs stay exact when one instrument holds a third of all rows, with many records per day."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from marketmart.operators import dimensions as dim_ops
from marketmart.operators import prices as price_ops
from marketmart.schemas import PRICE_FEED_SCHEMA


def skewed_feed(spark, n=6000):
    """Made-up price records: every third row belongs to the hot instrument 'HOT', on ten trade days."""
    hot = (F.col("id") % 3) == 0
    day = F.date_add(F.lit("2021-01-04").cast("date"), (F.col("id") % 10).cast("int"))
    close = F.format_string("%d.%04d", (F.col("id") % 97) + 1, (F.col("id") * 37) % 10000)
    return spark.range(0, n).select(
        F.when(hot, F.lit("HOT")).otherwise(F.concat(F.lit("ID"), (F.col("id") % 50).cast("string"))).alias(
            "fininstrmgnlattrbts_id"
        ),
        F.when(F.col("id") % 101 == 0, F.lit("bad")).otherwise(F.date_format(day, "yyyy-MM-dd")).alias("trd_dt"),
        F.lit("GBP").alias("ccy"),
        F.when(F.col("id") % 89 == 0, F.lit(None)).otherwise(close).alias("eod_price"),
        close.alias("day_high_price"),
        close.alias("day_low_price"),
        (F.lit(dt.datetime(2021, 1, 4)).cast("timestamp_ntz") + F.make_interval(secs=F.col("id") % 977)).alias("received_at"),
    ).select([F.col(f.name).cast(f.dataType) for f in PRICE_FEED_SCHEMA.fields])


def test_latest_per_key_under_skew(spark):
    feed = skewed_feed(spark)
    clean = price_ops.clean_prices(feed).withColumn("received_at", F.col("received_at").cast("timestamp"))
    got = {(r.fininstrmgnlattrbts_id, r.trd_dt): (r.received_at, r.eod_price) for r in price_ops.latest_per_key(clean).collect()}
    best = {}
    for r in clean.collect():
        if r.fininstrmgnlattrbts_id is None or r.trd_dt is None:
            continue
        k = (r.fininstrmgnlattrbts_id, r.trd_dt)
        cand = (r.received_at, r.eod_price is not None, r.eod_price or Decimal(0))
        if k not in best or cand > best[k][0]:
            best[k] = (cand, (r.received_at, r.eod_price))
    assert got == {k: v[1] for k, v in best.items()}


def test_yearly_stats_under_skew(spark):
    feed = skewed_feed(spark)
    rates = spark.createDataFrame([], "fx_date date, from_ccy string, to_ccy string, fx_rate decimal(10,3)")
    stats = {(r.year, r.fininstrmgnlattrbts_id): r for r in price_ops.yearly_stats(price_ops.stage_prices(feed, rates)).collect()}
    sums, counts = defaultdict(Decimal), defaultdict(int)
    for r in price_ops.clean_prices(feed).collect():
        if r.eod_price is not None:
            k = (r.trd_dt.year if r.trd_dt else None, r.fininstrmgnlattrbts_id)
            sums[k] += r.eod_price
            counts[k] += 1
    want = {k: (sums[k] / counts[k]).quantize(Decimal("0.00000001"), ROUND_HALF_UP) for k in sums}
    assert {k: r.avg_eod_price for k, r in stats.items()} == {k: v for k, v in want.items() if v >= 10}
    assert all(r.sum_eod_price_converted == sums[k] for k, r in stats.items())
    assert (2021, "HOT") in stats


def test_instruments_without_a_basket_are_spread_over_tasks(spark):
    """Made-up instruments, of which one in ten has a basket."""
    basket = F.when(F.col("id") % 10 == 0, F.concat(F.lit("A,B"), F.col("id") % 3))
    kind = F.when(basket.isNotNull(), F.lit("Bskt")).otherwise(F.lit("Sngl"))
    dim = spark.range(1000).select(
        F.concat(F.lit("ID"), "id").alias("instrm_id"), F.col("id").alias("instrm_key"), F.lit(1).alias("current_active"),
        kind.alias("undlyng_type"), basket.alias("undlyng_isins"),
    )
    keys = spark.createDataFrame([("A,B0", 1), ("A,B1", 2), ("A,B2", 3)], "undlyng_isins string, basket_key bigint")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = dim_ops.instrument_lookup(dim, keys).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r["_iid"]: r["basket_key"] for r in rows} == {f"ID{i}": i % 3 + 1 if i % 10 == 0 else None for i in range(1000)}
    alone = [r["task"] for r in rows if r["basket_key"] is None]
    assert max(alone.count(t) for t in set(alone)) < len(alone) / 2
