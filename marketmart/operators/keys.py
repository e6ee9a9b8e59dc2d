"""Surrogate keys: consecutive integers in a total order, without a single-task global sort."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmart.sources.warehouse import ensure_checkpoint_dir


def max_key(df: DataFrame, key_col: str) -> int:
    """The largest existing key, 0 for an empty table (one aggregated value reaches the driver)."""
    v = df.agg(F.max(key_col)).first()[0]
    return int(v) if v is not None else 0


def assign_keys(
    df: DataFrame,
    order_by: list[str],
    key_col: str,
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Give each row ``start + 1, start + 2, ...`` following ``order_by`` ascending (a total order).

    The rows are range-partitioned and sorted on the order columns, then checkpointed so partition
    boundaries and row positions stay fixed even if an executor is lost. Per-partition row counts
    (one row per partition) give each partition its offset; no task ever holds all rows, and keys do not
    depend on how the input was partitioned. Needs a checkpoint directory on the SparkContext.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_kpid", F.spark_partition_id())
        .withColumn("_kmid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = placed.groupBy("_kpid").agg(F.count(F.lit(1)).alias("_kn"), F.min("_kmid").alias("_kfirst")).collect()
    offsets = []
    running = start
    for row in sorted(sizes, key=lambda r: r["_kpid"]):
        offsets.append((row["_kpid"], running, row["_kfirst"]))
        running += row["_kn"]
    schema = T.StructType(
        [
            T.StructField("_kpid", T.IntegerType()),
            T.StructField("_koffset", T.LongType()),
            T.StructField("_kfirst", T.LongType()),
        ]
    )
    # One row per partition: a small, bounded table.
    offsets_df = spark.createDataFrame(offsets, schema)
    keyed = placed.join(F.broadcast(offsets_df), "_kpid")
    key = (F.col("_koffset") + (F.col("_kmid") - F.col("_kfirst")) + F.lit(1)).cast("bigint")
    return keyed.withColumn(key_col, key).drop("_kpid", "_kmid", "_koffset", "_kfirst")


def row_number_within(
    df: DataFrame,
    group: list[str],
    order_by: list,
    out_col: str = "n",
    partitions: int | None = None,
) -> DataFrame:
    """``row_number()`` within each group following ``order_by`` (a total order inside the group).

    A window would send each group to one task, so a group holding a third of the rows would make one
    task do a third of the work. Here the rows are range-partitioned on (group, order) so a large
    group spreads over several partitions; each row's number is its position inside its partition
    plus the rows of its group in earlier partitions, from per-(partition, group) counts. Rows whose
    group is NULL are a group like any other.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(g) for g in group] + list(order_by)
    placed = (
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_rpid", F.spark_partition_id())
        .withColumn("_rmid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pieces = placed.groupBy("_rpid", *group).agg(F.count(F.lit(1)).alias("_rn"), F.min("_rmid").alias("_rfirst"))
    # One row per (partition, group): a group spans few rows here however many rows it holds.
    w = Window.partitionBy(*group).orderBy("_rpid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_rbefore", F.coalesce(F.sum("_rn").over(w), F.lit(0)))
    offsets = offsets.select(F.col("_rpid").alias("_opid"), *[F.col(g).alias(f"_o{g}") for g in group], "_rfirst", "_rbefore")
    same_group = reduce(and_, [F.col(g).eqNullSafe(F.col(f"_o{g}")) for g in group], F.col("_rpid") == F.col("_opid"))
    numbered = placed.join(offsets, same_group).drop("_opid", *[f"_o{g}" for g in group])
    return numbered.withColumn(
        out_col, (F.col("_rbefore") + (F.col("_rmid") - F.col("_rfirst")) + 1).cast("int")
    ).drop("_rpid", "_rmid", "_rfirst", "_rbefore")
