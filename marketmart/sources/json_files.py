"""Instrument records delivered as JSON files, read by as many tasks as the files have blocks.

Every record comes with its place: ``file``, ``block`` (where its part of the file begins) and ``row``, which grows in
reading order. :func:`with_position` turns the three into the record's number in its file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The end of one array element and the start of the next, up to the opening quote of its first key. Such text can't stand
# inside a string of a valid file: there, a quote would end the string, and a name and a colon can't follow.
_BORDER = r'^(\s*,\s*\{\s*")\w+"\s*:'


def _text(spark: SparkSession, path: str, separator: str) -> DataFrame:
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]
    return spark.read.option("lineSep", separator).text(path).select(*place, "value")


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """One line per row, as ``json_text``, blank lines included. Only a line feed ends a line."""
    return _text(spark, path, "\n").select(
        "file", "block", F.monotonically_increasing_id().alias("row"), F.col("value").alias("json_text")
    )


def read_json_array_records(spark: SparkSession, path: str) -> DataFrame:
    """One element per row, as ``json_text``, of files that each hold one JSON array of flat objects.

    The files are cut where one element ends and the next begins, by the text that the first such border shows (a writer
    repeats it, as in ``},{"``), so a large file is read by many tasks. Elements with another border between them stay in one
    piece, which is taken apart by parsing. Explicit nulls are kept; of a key that an element repeats, the last value counts.
    The read stops on a file that is not one JSON array, and on a string value that itself ends in the text of the border.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    border = _text(spark, path, "}").select(F.regexp_extract("value", _BORDER, 1).alias("b")).where("b != ''").first()
    # Without a border the file is one piece: valid JSON holds no such control character.
    between = border["b"] if border else ',\x1e{"'
    opening = re.sub(r"^\s*,\s*", "", between)
    pieces = _text(spark, path, "}" + between).withColumn("_piece", F.monotonically_increasing_id())
    order = F.struct("block", "_piece")
    # One row per file; the driver lists the files anyway.
    ends = pieces.groupBy("file").agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
    is_first, is_last = order == F.col("_first"), order == F.col("_last")
    array = F.concat(
        F.when(is_first, "").otherwise("[" + opening), F.btrim("value", F.lit("\ufeff")), F.when(is_last, "").otherwise("}]")
    )
    closed = ~is_last | F.col("value").rlike(r"\]\s*$")
    elements = F.when(closed, F.expr("try_cast(try_parse_json(_array) as array<variant>)"))
    no_array = F.raise_error(F.concat(F.lit("not a JSON array: "), "file")).cast("array<variant>")
    parsed = pieces.join(F.broadcast(ends), "file").withColumn("_array", array)
    found = parsed.select("file", "block", F.explode(F.coalesce(elements, no_array)).alias("_e"))
    return found.select("file", "block", F.monotonically_increasing_id().alias("row"), F.to_json("_e").alias("json_text"))


def with_position(rows: DataFrame, records: DataFrame) -> DataFrame:
    """Replace ``block`` and ``row`` by ``position``, the record's number in its file, starting from 1.

    ``rows`` are some of ``records``, the whole read. Records are counted per block; only these counts are put in order.
    """
    blocks = records.groupBy("file", "block").agg(F.count(F.lit(1)).alias("_n"), F.min("row").alias("_first"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file", "block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_start"))
    placed = rows.join(starts, ["file", "block"]).withColumn("position", F.col("row") + F.col("_start"))
    return placed.select("file", "position", *[c for c in rows.columns if c not in ("file", "block", "row")])
