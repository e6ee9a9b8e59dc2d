"""Instrument record validation, conforming and the staged-instrument reports."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.functions.baskets import canonical_basket, members, trimmed_members
from marketmart.functions.json_text import JSON_BLANKS, JSON_OBJECT, json_keys, json_kind
from marketmart.functions.parsing import evaluate_once, parse_iso_instant
from marketmart.operators.keys import row_number_within
from marketmart.schemas import (
    INSTRUMENT_KEY_MAP,
    INSTRUMENT_RAW_SCHEMA,
    INSTRUMENT_STAGED_COLUMNS,
    INSTRUMENT_TIMESTAMP_KEYS,
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def validate_instrument_records(records: DataFrame, text_col: str = "json_line") -> DataFrame:
    """Check and conform one JSON record per row.

    Keeps the input columns and adds ``is_blank`` (text empty after trimming), ``reasons`` (sorted,
    distinct; empty for an accepted record) and the 18 staged columns. A record is accepted when it is
    one strict JSON object holding every source key with a non-null value, and both dates are ISO-8601
    instants with a fraction and an offset. Unknown keys are ignored. An object that Spark's parser cannot
    read (such as one nested over a thousand levels deep) is rejected as ``not_json``.
    """
    text = F.col(text_col)
    # The key list and the parsed record are referenced by some forty reason and column expressions;
    # they are computed once per row (see evaluate_once).
    body = F.btrim(text, F.lit(JSON_BLANKS))
    parsed = records.select(
        "*",
        F.coalesce(text.rlike(r"^\s*$"), F.lit(True)).alias("is_blank"),
        json_kind(text).alias("_kind"),
        evaluate_once(F.json_object_keys(body)).alias("_keys"),
        evaluate_once(F.from_json(body, INSTRUMENT_RAW_SCHEMA, _STRICT_JSON)).alias("_rec"),
    )
    is_object = F.col("_kind") == JSON_OBJECT

    def present(k: str) -> Column:
        return F.array_contains(F.col("_keys"), k)

    field_reasons: list[Column] = []
    for src, _ in INSTRUMENT_KEY_MAP:
        value = F.col("_rec")[src]
        field_reasons.append(F.when(~present(src), F.lit(f"missing_key:{src}")))
        field_reasons.append(F.when(present(src) & value.isNull(), F.lit(f"null_value:{src}")))
    for src in INSTRUMENT_TIMESTAMP_KEYS:
        value = F.col("_rec")[src]
        field_reasons.append(
            F.when(value.isNotNull() & parse_iso_instant(value).isNull(), F.lit(f"bad_timestamp:{src}"))
        )
    # Most records have nothing wrong, which is seen without looking up every key.
    complete = reduce(
        and_,
        [F.col("_rec")[src].isNotNull() for src, _ in INSTRUMENT_KEY_MAP]
        + [parse_iso_instant(F.col("_rec")[src]).isNotNull() for src in INSTRUMENT_TIMESTAMP_KEYS],
    )
    no_reasons = F.array().cast("array<string>")
    reasons = (
        F.when(F.col("is_blank"), no_reasons)
        .when(~is_object | F.col("_keys").isNull() | F.col("_rec").isNull(), F.array(F.lit("not_json")))
        .when(complete, no_reasons)
        .otherwise(F.array_sort(F.array_distinct(F.array_compact(F.array(*field_reasons)))))
    )

    staged_cols = []
    for src, dst in INSTRUMENT_KEY_MAP:
        value = F.col("_rec")[src]
        if src in INSTRUMENT_TIMESTAMP_KEYS:
            value = parse_iso_instant(value)
        elif dst == "undlyng_isins":
            value = canonical_basket(value)
        staged_cols.append(value.alias(dst))

    keep = [c for c in records.columns]
    # Filters on ``reasons`` then stay above this projection instead of copying its forty branches.
    return parsed.select(*keep, "is_blank", evaluate_once(reasons).alias("reasons"), *staged_cols)


def staged_instruments(validated: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Accepted records as staged rows: the carried input columns, then the 18 staged columns."""
    carry = carry if carry is not None else ["line_id"]
    return validated.where(~F.col("is_blank") & (F.size("reasons") == 0)).select(
        *carry, *INSTRUMENT_STAGED_COLUMNS
    )


def rejected_instruments(validated: DataFrame, carry: list[str] | None = None) -> DataFrame:
    carry = carry if carry is not None else ["line_id", "feed_date"]
    return validated.where(~F.col("is_blank") & (F.size("reasons") > 0)).select(*carry, "reasons")


# ---- filters and lookups ------------------------------------------------------------------------


def basket_records(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("undlyng_type") == "Bskt")


def multi_isin_records(staged: DataFrame, isin_length: int = 12) -> DataFrame:
    return staged.where(F.length("undlyng_isins") > isin_length)


def lookup(staged: DataFrame, instrm_id: str) -> DataFrame:
    return staged.where(F.col("instrm_id") == F.lit(instrm_id))


def unexpired(staged: DataFrame, as_of: str) -> DataFrame:
    """Rows terminating after the start (00:00:00 UTC) of day ``as_of`` (yyyy-MM-dd)."""
    start = F.to_timestamp(F.lit(as_of), "yyyy-MM-dd")
    return staged.where(F.col("trad_termntndt") > start)


# ---- baskets ------------------------------------------------------------------------------------


def explode_members(staged: DataFrame, member_col: str = "isin") -> DataFrame:
    """One row per member of each list, with its 1-based position; an empty list gives no row."""
    return staged.where(F.col("undlyng_isins") != "").select(
        "*", F.posexplode(members("undlyng_isins")).alias("_pos", member_col)
    ).withColumn("pos", (F.col("_pos") + 1).cast("int")).drop("_pos")


def canonical_basket_summary(staged: DataFrame) -> DataFrame:
    """Distinct canonical baskets with their distinct instruments and member counts."""
    return (
        staged.where((F.col("undlyng_type") == "Bskt") & (F.col("undlyng_isins") != ""))
        .groupBy("undlyng_isins")
        .agg(F.count_distinct("instrm_id").alias("instruments"))
        .select(
            "undlyng_isins",
            "instruments",
            F.size(members("undlyng_isins")).cast("int").alias("members"),
        )
    )


def member_preview(staged: DataFrame, limit: int = 2000, isin_length: int = 12) -> DataFrame:
    """Multi-ISIN records exploded to members, first ``limit`` rows by (instrm_id, line_id, pos)."""
    rows = multi_isin_records(staged, isin_length).select(
        "line_id",
        "instrm_id",
        "undlyng_type",
        "undlyng_isins",
        F.posexplode(members("undlyng_isins")).alias("_pos", "basket"),
    )
    return (
        rows.select(
            "line_id", "instrm_id", "undlyng_type", "undlyng_isins", (F.col("_pos") + 1).cast("int").alias("pos"), "basket"
        )
        .orderBy("instrm_id", "line_id", "pos")
        .limit(limit)
    )


def underlying_changes(dim: DataFrame, latest: DataFrame) -> DataFrame:
    """Underlyings that an instrument gained or lost between its dimension row and its latest delivered record.

    The dimension row is the active one with the largest key. Both lists are compared as sets of trimmed members, so order,
    repeats and spaces don't matter. Instruments that only one side knows are left out.
    """
    current = dim.where(F.col("current_active") == 1).groupBy("instrm_id").agg(
        F.max(F.struct("instrm_key", "undlyng_isins"))["undlyng_isins"].alias("_old")
    )
    both = current.join(latest.select("instrm_id", F.col("undlyng_isins").alias("_new")), "instrm_id")
    lists = both.select("instrm_id", *[F.coalesce(trimmed_members(c), F.array().cast("array<string>")).alias(c) for c in ("_old", "_new")])

    def marked(these: str, others: str, change: str) -> Column:
        return F.transform(F.array_except(these, others), lambda m: F.struct(m.alias("isin"), F.lit(change).alias("change")))

    changes = F.concat(marked("_new", "_old", "added"), marked("_old", "_new", "removed"))
    return lists.select("instrm_id", F.inline(changes))


# ---- duplicates ---------------------------------------------------------------------------------


def duplicate_ids(staged: DataFrame) -> DataFrame:
    return (
        staged.groupBy("instrm_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    )


def duplicate_rows(staged: DataFrame) -> DataFrame:
    """All rows whose id repeats: a semi join against the repeated ids, ordered by id then line."""
    repeated = duplicate_ids(staged).select("instrm_id")
    return staged.join(repeated, "instrm_id", "left_semi").orderBy("instrm_id", "line_id")


def numbered_by_basket(staged: DataFrame) -> DataFrame:
    """Number each id's rows n = 1, 2, ... by underlying list descending, ties by line_id; an id with
    very many rows is spread over several tasks (see row_number_within)."""
    order = [F.col("undlyng_isins").desc(), F.col("line_id").asc()]
    return row_number_within(staged, ["instrm_id"], order, "n")


def surplus_duplicates(staged: DataFrame) -> DataFrame:
    return numbered_by_basket(staged).where(F.col("n") > 1)


def first_per_id(staged: DataFrame, key: str | list[str] = "instrm_id") -> DataFrame:
    """The row each merge uses: greatest underlying list, then smallest line_id.

    A grouped maximum over (list, -line_id, other columns) keeps partial aggregation, so an id with
    very many records is reduced on the map side instead of landing in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in staged.columns if c not in keys and c not in ("undlyng_isins", "line_id")]
    best = staged.groupBy(*keys).agg(
        F.max(F.struct("undlyng_isins", (-F.col("line_id")).alias("_neg_line"), *rest)).alias("_r")
    )
    return best.select(
        *[F.col(c) for c in staged.columns if c in keys],
        *[
            (-F.col("_r._neg_line")).alias("line_id") if c == "line_id" else F.col(f"_r.{c}").alias(c)
            for c in staged.columns
            if c not in keys
        ],
    ).select(*staged.columns)


def latest_record(staged: DataFrame) -> DataFrame:
    """One row per id: the row with the greatest line_id (last in delivery order)."""
    cols = [c for c in staged.columns if c not in ("instrm_id", "line_id")]
    best = staged.groupBy("instrm_id").agg(F.max(F.struct("line_id", *cols)).alias("_r"))
    return best.select("instrm_id", "_r.*")


def upper_ids(staged: DataFrame) -> DataFrame:
    return staged.select("instrm_id").distinct().select(F.upper("instrm_id").alias("upper_id"))


# ---- lifespans ----------------------------------------------------------------------------------


def lifespan_counts(staged: DataFrame) -> DataFrame:
    return (
        staged.groupBy(
            F.date_trunc("year", "trad_frsttraddt").alias("first_year"),
            F.date_trunc("year", "trad_termntndt").alias("end_year"),
        )
        .agg(F.count(F.lit(1)).alias("instruments"))
        .orderBy(F.col("end_year").desc(), F.col("first_year").asc())
    )


def expiry_counts(staged: DataFrame) -> DataFrame:
    return (
        staged.groupBy(F.date_trunc("year", "trad_termntndt").alias("end_year"))
        .agg(F.count(F.lit(1)).alias("instruments"))
        .orderBy("end_year")
    )


# ---- JSON feed audit ----------------------------------------------------------------------------


def json_validity(feed: DataFrame, text_col: str = "json_line") -> DataFrame:
    kind = json_kind(text_col)
    return feed.select("line_id", (kind > 0).alias("is_json"), (kind == JSON_OBJECT).alias("is_object"))


def json_key_profile(feed: DataFrame, text_col: str = "json_line") -> DataFrame:
    """Lines containing each top-level key, over the lines that are JSON objects."""
    keys = feed.select(F.explode(json_keys(text_col)).alias("key_name"))
    return keys.groupBy("key_name").agg(F.count(F.lit(1)).alias("lines"))
