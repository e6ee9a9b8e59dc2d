"""Structured Streaming versions of the staging and price jobs.

Each job reads a feed as a stream of files, applies the same column logic as its batch job, and keeps
its progress in a checkpoint folder, so a restart after a stop neither loses nor repeats rows:

- prices are appended to their staging table per micro-batch, one tagged commit each;
- the latest price per (instrument, trade date) is upserted per micro-batch into a year-partitioned
  warehouse table, rewriting only the touched years; each batch commit is tagged with its batch id
  and skipped if it was already committed;
- instrument lines are validated per micro-batch, staged and quarantined, one tagged commit each;
- arrivals per day are a streaming aggregation whose updated rows are upserted per batch.

``trigger`` defaults to processing everything available and stopping, and the job returns the resulting table. With a
processing-time trigger the stream goes on, and the job returns its running query, to be watched and stopped by the caller.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketmart.operators import instruments as instr_ops
from marketmart.operators import prices as price_ops
from marketmart.operators.dimensions import upsert_latest
from marketmart.schemas import PRICE_FEED_SCHEMA, STAGED_PRICE_COLUMNS
from marketmart.session import ensure_utc
from marketmart.sources.warehouse import Warehouse, scoped_name

INSTRUMENT_FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("feed_date", T.DateType()),
        T.StructField("json_line", T.StringType()),
    ]
)
PRICE_KEY = ["fininstrmgnlattrbts_id", "trd_dt"]
LATEST_PRICE_COLUMNS = ["fininstrmgnlattrbts_id", "trd_dt", "ccy", "eod_price", "day_high_price", "day_low_price", "received_at"]


def read_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files at ``source`` (a folder, file or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stream_folder(wh: Warehouse, name: str, source: str) -> str:
    """Sink and checkpoint folder of one stream: fixed per (job, source), so a rerun resumes."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{wh.root}/streams/{name}-{digest}"


def _run(writer, trigger: dict | None) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    query = writer.trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


def stage_prices_stream(
    spark: SparkSession,
    source: str,
    rates: DataFrame,
    wh: Warehouse | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame | StreamingQuery:
    """Stage arriving price records against fixed staged rates; returns the staged rows so far."""
    ensure_utc(spark)
    wh = wh or Warehouse.for_session(spark)
    table = scoped_name("staged_closing_price", source)
    folder = stream_folder(wh, "staged_closing_price", source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = f"{folder}:batch:{batch_id}"
        if tag not in wh.tags(table):
            wh.append(price_ops.stage_prices(batch, rates), table, tag=tag)

    prices = read_stream(spark, source, PRICE_FEED_SCHEMA, max_files_per_trigger)
    writer = prices.writeStream.foreachBatch(apply).option("checkpointLocation", f"{folder}/checkpoint")
    query = _run(writer, trigger)
    return query if query.isActive else wh.read(table).select(*STAGED_PRICE_COLUMNS)


def upsert_latest_prices(wh: Warehouse, table: str, batch_latest: DataFrame, tag: str) -> bool:
    """Merge one batch (one row per key) into the latest-price table; only touched years are rewritten.
    The greater (received_at, eod_price) wins, so batches may arrive in any order. Skips a tag already
    committed."""
    if tag in wh.tags(table):
        return False
    latest = batch_latest.withColumn("year", F.year("trd_dt"))
    if not wh.exists(table):
        wh.write(latest, table, partition_by="year", tag=tag)
        return True
    # Stored once: the batch is read for its years and for the merge.
    batch = wh.write(latest, f"{table}_batch")
    years = [r[0] for r in batch.select("year").distinct().collect()]
    existing = wh.read(table).where(F.col("year").isin(years))
    merged = upsert_latest(existing, batch.select(*existing.columns), PRICE_KEY, ["received_at", "eod_price"])
    wh.replace_partitions(merged, table, "year", tag=tag)
    return True


def latest_prices_stream(
    spark: SparkSession,
    source: str,
    wh: Warehouse | None = None,
    table: str = "latest_closing_price",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame | StreamingQuery:
    """Maintain the latest received price per (instrument, trade date) from arriving records."""
    ensure_utc(spark)
    wh = wh or Warehouse.for_session(spark)
    folder = stream_folder(wh, table, source)
    table = scoped_name(table, source)
    prices = price_ops.clean_prices(read_stream(spark, source, PRICE_FEED_SCHEMA, max_files_per_trigger))
    prices = prices.withColumn("received_at", F.col("received_at").cast("timestamp"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_latest_prices(wh, table, price_ops.latest_per_key(batch), tag=f"{folder}:batch:{batch_id}")

    writer = prices.writeStream.foreachBatch(apply).option("checkpointLocation", f"{folder}/checkpoint")
    query = _run(writer, trigger)
    if query.isActive:
        return query
    if not wh.exists(table):
        return spark.createDataFrame([], price_ops.latest_per_key(prices_schema_frame(spark)).schema)
    return wh.read(table).select(*LATEST_PRICE_COLUMNS)


def prices_schema_frame(spark: SparkSession) -> DataFrame:
    empty = spark.createDataFrame([], PRICE_FEED_SCHEMA)
    return price_ops.clean_prices(empty).withColumn("received_at", F.col("received_at").cast("timestamp"))


def stage_instruments_stream(
    spark: SparkSession,
    source: str,
    wh: Warehouse | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame | StreamingQuery:
    """Validate arriving instrument lines per micro-batch; staged rows and rejects are appended to
    their tables with one tagged commit each."""
    ensure_utc(spark)
    wh = wh or Warehouse.for_session(spark)
    folder = stream_folder(wh, "staged_instrument_stream", source)
    lines = read_stream(spark, source, INSTRUMENT_FEED_SCHEMA, max_files_per_trigger)
    staged_table = scoped_name("staged_instrument_stream", source)
    reject_table = scoped_name("instrument_stream_rejects", source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = f"{folder}:batch:{batch_id}"
        validated = instr_ops.validate_instrument_records(batch).cache()
        try:
            if tag not in wh.tags(staged_table):
                wh.append(instr_ops.staged_instruments(validated), staged_table, tag=tag)
            if tag not in wh.tags(reject_table):
                wh.append(instr_ops.rejected_instruments(validated), reject_table, tag=tag)
        finally:
            validated.unpersist()

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", f"{folder}/checkpoint")
    query = _run(writer, trigger)
    return query if query.isActive else wh.read(staged_table)


def daily_arrivals_stream(
    spark: SparkSession,
    source: str,
    wh: Warehouse | None = None,
    table: str = "daily_arrivals",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame | StreamingQuery:
    """Records per arrival day, with undated ones and ones whose trade date is over a day old.

    The streaming state holds one row per arrival day; each batch's updated rows replace their days in
    the table (one tagged commit per batch).
    """
    ensure_utc(spark)
    wh = wh or Warehouse.for_session(spark)
    folder = stream_folder(wh, table, source)
    table = scoped_name(table, source)
    prices = price_ops.clean_prices(read_stream(spark, source, PRICE_FEED_SCHEMA, max_files_per_trigger))
    arrival = F.to_date("received_at")
    counts = prices.groupBy(arrival.alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("trd_dt") < F.date_sub(arrival, 1)).alias("late"),
        F.count_if(F.col("trd_dt").isNull()).alias("undated"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = f"{folder}:batch:{batch_id}"
        if tag in wh.tags(table):
            return
        if not wh.exists(table):
            wh.write(batch, table, tag=tag)
            return
        kept = wh.read(table).join(batch.select("arrival_date"), "arrival_date", "left_anti")
        wh.write(kept.unionByName(batch), table, tag=tag)

    writer = counts.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", f"{folder}/checkpoint")
    query = _run(writer, trigger)
    return query if query.isActive else wh.read(table).select("arrival_date", "rows", "late", "undated")
