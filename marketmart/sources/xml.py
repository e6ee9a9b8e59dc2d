"""Closing-price XML feed readers.

A large XML file read by the XML data source is one task. Here the file is read as text split at the
closing row tag, so Hadoop splits it across tasks like any text file, and each record is parsed with
``from_xml``. This assumes that row tags never appear inside a comment or CDATA section.
Every reader keeps the raw record text, so corrupt records can be quarantined as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmart.functions.parsing import STRICT_YMD_PATTERN, evaluate_once
from marketmart.schemas import PRICE_DECIMAL, PRICE_MEASURES, PRICE_RAW_COLUMNS

PRICE_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in PRICE_RAW_COLUMNS])
# Plain decimal text with at most four decimals; surrounding white space is trimmed first.
DECIMAL_4DP_PATTERN = r"^[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})$"


class MalformedXml(ValueError):
    """A file is cut off or holds something other than row elements inside one root element."""


def _check_files(chunks: DataFrame, elements: str) -> None:
    """Raise unless every file is one root element, closed at its end, with only row elements inside.

    What is left of a file without its row elements, comments and declarations must be the root's two tags.
    """
    rest = F.regexp_replace("value", rf"{elements}|(?s:<!--.*?-->|<\?.*?\?>|<!DOCTYPE[^>]*>)|^\uFEFF", "")
    tags = r"^\s*(?:<([^\s<>/!?]+)(?:\s[^<>]*)?>)?\s*(?:</([^\s<>]+)\s*>)?\s*$"
    parts = chunks.select(
        F.input_file_name().alias("file"),
        rest.rlike(tags).alias("clean"),
        F.nullif(F.regexp_extract(rest, tags, 1), F.lit("")).alias("opened"),
        F.nullif(F.regexp_extract(rest, tags, 2), F.lit("")).alias("closed"),
    )
    files = parts.groupBy("file").agg(
        F.every("clean").alias("clean"), F.count("opened").alias("opened"), F.count("closed").alias("closed"),
        (F.max("opened") == F.max("closed")).alias("same"),
    )
    bad = files.where(~F.coalesce(F.col("clean") & (F.col("opened") == 1) & (F.col("closed") == 1) & F.col("same"), F.lit(False)))
    first = bad.select("file").first()
    if first is not None:
        raise MalformedXml(f"cut off or malformed: {first['file']}")


def read_records(spark: SparkSession, path: str, row_tag: str = "price") -> DataFrame:
    """One row per ``row_tag`` element, empty ones included: ``record`` holds its raw XML text.

    The files are first read once to see that they are whole; :class:`MalformedXml` is raised if one is not.
    """
    chunks = spark.read.option("lineSep", f"</{row_tag}>").text(path)
    # An element without content, or one that runs to the end of the chunk or to a closing tag with white space in it.
    elements = rf"<{row_tag}(?:\s[^<>]*)?/>|<{row_tag}(?:\s[^<>]*)?>(?s:.*?)(?:</{row_tag}\s+>|\z)"
    _check_files(chunks, elements)
    found = chunks.select(F.explode(F.regexp_extract_all("value", F.lit(elements), F.lit(0))).alias("_r"))
    whole = F.col("_r").rlike(rf"^<[^<>]*/>$|</{row_tag}\s+>$")
    return found.select(F.when(whole, F.col("_r")).otherwise(F.concat("_r", F.lit(f"</{row_tag}>"))).alias("record"))


def parse_records(records: DataFrame, schema: T.StructType, mode: str = "FAILFAST") -> DataFrame:
    """Parse each record's child elements by name as text. Empty elements read as NULL.

    FAILFAST stops the read on the first malformed record; PERMISSIVE gives it NULL fields and
    sets ``is_malformed``.
    """
    options = {"mode": mode, "ignoreSurroundingSpaces": "false"}
    full = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
    parsed = records.select("record", evaluate_once(F.from_xml("record", full, options)).alias("_x"))
    cols = [F.when(F.col(f"_x.{f.name}") != "", F.col(f"_x.{f.name}")).alias(f.name) for f in schema.fields]
    return parsed.select(*cols, F.col("_x._corrupt_record").isNotNull().alias("is_malformed"), "record")


def read_price_xml(spark: SparkSession, path: str, row_tag: str = "price") -> DataFrame:
    """Each price element as six text fields matched by name; malformed XML fails the whole read."""
    return parse_records(read_records(spark, path, row_tag), PRICE_TEXT_SCHEMA, "FAILFAST").select(*PRICE_RAW_COLUMNS)


def type_price_fields(text: DataFrame) -> DataFrame:
    """Type the text fields: trd_dt as a real yyyy-MM-dd date, prices as plain decimals with at most
    four decimals fitting decimal(10,4). Adds ``fits``: the record parsed and every present value fits
    its type."""
    date_ok = F.col("trd_dt").rlike(STRICT_YMD_PATTERN)
    typed_date = F.when(date_ok, F.try_to_date("trd_dt", "yyyy-MM-dd"))
    cols = [F.col("fininstrmgnlattrbts_id"), typed_date.alias("trd_dt"), F.col("ccy")]
    fits = ~F.col("is_malformed") & (F.col("trd_dt").isNull() | typed_date.isNotNull())
    for m in PRICE_MEASURES:
        t = F.btrim(F.col(m), F.lit(" \t\r\n"))
        v = F.when(t.rlike(DECIMAL_4DP_PATTERN), t.try_cast(PRICE_DECIMAL))
        cols.append(v.alias(m))
        fits = fits & (F.col(m).isNull() | v.isNotNull())
    return text.select(*cols, fits.alias("fits"), "record")


def read_price_xml_dropmalformed(spark: SparkSession, path: str, row_tag: str = "price") -> DataFrame:
    """Typed read that drops every record holding a value that does not fit its type."""
    text = parse_records(read_records(spark, path, row_tag), PRICE_TEXT_SCHEMA, "PERMISSIVE")
    return type_price_fields(text).where("fits").select(*PRICE_RAW_COLUMNS)


def read_price_xml_permissive(spark: SparkSession, path: str, row_tag: str = "price") -> DataFrame:
    """Typed read that keeps every record: values that do not fit become NULL, ``is_corrupt`` marks the
    record, and ``corrupt_record`` keeps its raw XML text."""
    text = parse_records(read_records(spark, path, row_tag), PRICE_TEXT_SCHEMA, "PERMISSIVE")
    typed = type_price_fields(text)
    corrupt = ~F.col("fits")
    return typed.select(
        *PRICE_RAW_COLUMNS,
        corrupt.alias("is_corrupt"),
        F.when(corrupt, F.col("record")).alias("corrupt_record"),
    )


def read_price_xml_inferred(spark: SparkSession, path: str, row_tag: str = "price", sampling_ratio: float = 0.5) -> DataFrame:
    """The XML data source's own type inference over a sample of the records."""
    return (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("samplingRatio", sampling_ratio)
        .option("inferSchema", "true")
        .load(path)
    )


def write_price_xml(df: DataFrame, path: str, row_tag: str = "price", root_tag: str = "prices", max_rows: int = 250_000) -> None:
    """Write price rows as XML files, NULL columns omitted, text escaped.

    Each partition gives a file, or several of at most ``max_rows`` rows, because the XML data source reads a file in one task.
    """
    files = df.write.format("xml").option("rootTag", root_tag).option("rowTag", row_tag).option("maxRecordsPerFile", max_rows)
    files.mode("errorifexists").save(path)
