"""Dimension maintenance: instrument merges (update, purge, insert; history-keeping), patches,
the calendar, the rate, closing-price and basket dimensions, and the security fact."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmart.functions.baskets import basket_array, members
from marketmart.operators.instruments import first_per_id
from marketmart.operators.keys import assign_keys, max_key
from marketmart.schemas import DIM_INSTRUMENT_COLUMNS, INSTRUMENT_STAGED_COLUMNS

CALENDAR_START = "2016-01-01"
CALENDAR_END = "2033-12-31"


def _ts(value: str) -> Column:
    """A UTC timestamp literal from 'yyyy-MM-dd[ HH:mm:ss]' text."""
    return F.to_timestamp(F.lit(value))


def _day_start(as_of: str) -> Column:
    return F.to_timestamp(F.lit(as_of), "yyyy-MM-dd")


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


# ---- instrument dimension ------------------------------------------------------------------------


def insert_rows(keyed: DataFrame, now: str) -> DataFrame:
    """Keyed staged rows shaped as new current dimension rows stamped ``now``."""
    return keyed.select(
        "instrm_key",
        *INSTRUMENT_STAGED_COLUMNS,
        basket_array("undlyng_isins").alias("basket_array"),
        _ts(now).alias("created_date"),
        _ts(now).alias("last_modified_date"),
        F.lit(1).cast("int").alias("current_active"),
    )


def new_instrument_keys(dim: DataFrame, staged: DataFrame) -> DataFrame:
    """Distinct staged ids absent from the dimension, keyed M+1, M+2, ... in id order (M = max key)."""
    start = max_key(dim, "instrm_key")
    new_ids = staged.select("instrm_id").distinct().join(dim.select("instrm_id"), "instrm_id", "left_anti")
    return assign_keys(new_ids, ["instrm_id"], "instrm_key", start).select("instrm_id", "instrm_key")


def _apply_name_updates(dim: DataFrame, first: DataFrame, as_of: str, now: str) -> DataFrame:
    f = first.select(
        F.col("instrm_id").alias("_fid"),
        F.col("instrm_fullnm").alias("_ffull"),
        F.col("instrm_shrtnm").alias("_fshrt"),
        F.col("trad_termntndt").alias("_fterm"),
    )
    joined = dim.join(f, dim["instrm_id"] == f["_fid"], "left")
    changed = (
        F.col("_fid").isNotNull()
        & F.coalesce(F.col("_fterm") > _day_start(as_of), F.lit(False))
        & (_differs(F.col("instrm_shrtnm"), F.col("_fshrt")) | _differs(F.col("instrm_fullnm"), F.col("_ffull")))
    )
    return joined.withColumn("_changed", changed)


def changed_names(dim: DataFrame, staged: DataFrame, as_of: str) -> DataFrame:
    """Dimension rows the update step would change, with old and new names."""
    flagged = _apply_name_updates(dim, first_per_id(staged), as_of, as_of)
    return flagged.where("_changed").select(
        "instrm_key",
        "instrm_id",
        F.col("instrm_fullnm").alias("old_fullnm"),
        F.col("_ffull").alias("new_fullnm"),
        F.col("instrm_shrtnm").alias("old_shrtnm"),
        F.col("_fshrt").alias("new_shrtnm"),
    )


def update_names(dim: DataFrame, staged: DataFrame, as_of: str, now: str) -> DataFrame:
    """Type-1 update: for unexpired first rows whose names differ, overwrite both names and stamp."""
    flagged = _apply_name_updates(dim, first_per_id(staged), as_of, now)
    ch = F.col("_changed")
    out = []
    for c in DIM_INSTRUMENT_COLUMNS:
        if c == "instrm_fullnm":
            out.append(F.when(ch, F.col("_ffull")).otherwise(F.col(c)).alias(c))
        elif c == "instrm_shrtnm":
            out.append(F.when(ch, F.col("_fshrt")).otherwise(F.col(c)).alias(c))
        elif c == "last_modified_date":
            out.append(F.when(ch, _ts(now)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return flagged.select(*out)


def purge_known(staged: DataFrame, dim: DataFrame, purge_types: list[str] | None = None) -> DataFrame:
    """Staged rows left after removing known ids (all of them, or only rows of the given types)."""
    known = dim.select("instrm_id").distinct()
    if purge_types is None:
        return staged.join(known, "instrm_id", "left_anti")
    flagged = staged.join(known.select(F.col("instrm_id").alias("_known")), F.col("instrm_id") == F.col("_known"), "left")
    purge = F.col("_known").isNotNull() & F.col("type").isin(purge_types)
    return flagged.where(~F.coalesce(purge, F.lit(False))).drop("_known")


def merge_instruments(dim: DataFrame, staged: DataFrame, as_of: str, now: str) -> DataFrame:
    """Default merge: update changed names, skip every known id, insert each new id's first row.

    Idempotent: a second run with the same batch finds equal names and no new ids.
    """
    updated = update_names(dim, staged, as_of, now)
    remaining = purge_known(staged, dim)
    first = first_per_id(remaining)
    keyed = assign_keys(first, ["instrm_id"], "instrm_key", max_key(dim, "instrm_key"))
    return updated.unionByName(insert_rows(keyed, now))


def merge_instruments_literal(
    dim: DataFrame, staged: DataFrame, as_of: str, now: str, purge_types: list[str] | None = None
) -> DataFrame:
    """Merge with the literal purge: only known rows of type 'NewRcd' are removed, and every remaining
    staged row is inserted, keyed in (instrm_id, line_id) order."""
    purge_types = ["NewRcd"] if purge_types is None else purge_types
    updated = update_names(dim, staged, as_of, now)
    remaining = purge_known(staged, dim, purge_types)
    keyed = assign_keys(remaining, ["instrm_id", "line_id"], "instrm_key", max_key(dim, "instrm_key"))
    return updated.unionByName(insert_rows(keyed, now))


def merge_instruments_history(dim: DataFrame, staged: DataFrame, now: str) -> DataFrame:
    """History-keeping merge: when an id's first staged row differs from its current version in any
    staged column except ``type`` (or it has none), close the current rows and add a new version."""
    first = first_per_id(staged)
    current = (
        dim.where(F.col("current_active") == 1)
        .groupBy("instrm_id")
        .agg(F.max(F.struct("instrm_key", *[c for c in INSTRUMENT_STAGED_COLUMNS if c != "instrm_id"])).alias("_cur"))
    )
    compared = [c for c in INSTRUMENT_STAGED_COLUMNS if c not in ("instrm_id", "type")]
    cmp = first.join(current, "instrm_id", "left")
    differs = F.col("_cur").isNull()
    for c in compared:
        differs = differs | _differs(F.col(c), F.col(f"_cur.{c}"))
    versions = cmp.where(differs).select(*first.columns)
    keyed = assign_keys(versions, ["instrm_id"], "instrm_key", max_key(dim, "instrm_key"))
    inserts = insert_rows(keyed, now)
    closing = keyed.select(F.col("instrm_id").alias("_close_id"))
    flagged = dim.join(closing, dim["instrm_id"] == closing["_close_id"], "left")
    close = F.col("_close_id").isNotNull() & F.coalesce(F.col("current_active") == 1, F.lit(False))
    out = []
    for c in DIM_INSTRUMENT_COLUMNS:
        if c == "current_active":
            out.append(F.when(close, F.lit(0)).otherwise(F.col(c)).cast("int").alias(c))
        elif c == "last_modified_date":
            out.append(F.when(close, _ts(now)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return flagged.select(*out).unionByName(inserts)


def retire_terminated(dim: DataFrame, latest: DataFrame, now: str) -> DataFrame:
    """Close the active rows of ids whose latest record has the type 'TermntdRcrd', and take over its termination date.

    Running it again changes nothing, since retired rows are no longer active.
    """
    ended = latest.where(F.col("type") == "TermntdRcrd").select(F.col("instrm_id").alias("_id"), F.col("trad_termntndt").alias("_end"))
    joined = dim.join(ended, F.col("instrm_id") == F.col("_id"), "left")
    retired = F.col("_id").isNotNull() & F.coalesce(F.col("current_active") == 1, F.lit(False))
    new = {"trad_termntndt": F.col("_end"), "last_modified_date": _ts(now), "current_active": F.lit(0)}
    return joined.select(*[F.when(retired, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in DIM_INSTRUMENT_COLUMNS])


def apply_patches(dim: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply each id's patches in (applied_at, patch_id) order.

    The outcome of a sequence is the last non-NULL value per name and, for ``current_active``, the
    value of the last patch whose flag is set; patches are reduced to one row per id with grouped
    maxima over (applied_at, patch_id) structs, then left-joined to the dimension.
    """
    order = [F.col("applied_at"), F.col("patch_id")]
    latest = patches.groupBy("instrm_id").agg(
        F.max(F.when(F.col("instrm_fullnm").isNotNull(), F.struct(*order, F.col("instrm_fullnm").alias("v")))).alias("_full"),
        F.max(F.when(F.col("instrm_shrtnm").isNotNull(), F.struct(*order, F.col("instrm_shrtnm").alias("v")))).alias("_shrt"),
        F.max(F.when(F.col("current_active_set") == 1, F.struct(*order, F.col("current_active").alias("v")))).alias("_act"),
    )
    p = latest.withColumnRenamed("instrm_id", "_pid")
    joined = dim.join(p, dim["instrm_id"] == p["_pid"], "left")
    return joined.select(
        "instrm_key",
        "instrm_id",
        F.when(F.col("_full").isNotNull(), F.col("_full.v")).otherwise(F.col("instrm_fullnm")).alias("instrm_fullnm"),
        F.when(F.col("_shrt").isNotNull(), F.col("_shrt.v")).otherwise(F.col("instrm_shrtnm")).alias("instrm_shrtnm"),
        F.when(F.col("_act").isNotNull(), F.col("_act.v")).otherwise(F.col("current_active")).cast("int").alias("current_active"),
    )


# ---- calendar ------------------------------------------------------------------------------------


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day between the inclusive bounds; date_key 1 is ``start``."""
    days = calendar_size(start, end)
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return spark.range(0, days, 1, max(1, min(8, days // 1000 + 1))).select(
        (F.col("id") + 1).cast("bigint").alias("date_key"),
        F.date_format(d, "MMMM dd, yyyy").alias("date_desc"),
        d.alias("full_date"),
        F.date_format(d, "yyyy-MM-dd").alias("sql_date"),
        F.month(d).cast("int").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.year(d).cast("int").alias("year"),
    )


def calendar_view(spark: SparkSession, name: str = "closingprice_date", calendar: DataFrame | None = None) -> DataFrame:
    """Expose the calendar's seven columns under a role name (a temporary view), so a fact can join
    one calendar in several roles."""
    calendar = calendar if calendar is not None else dim_date(spark)
    calendar.createOrReplaceTempView(name)
    return spark.table(name)


def calendar_size(start: str = CALENDAR_START, end: str = CALENDAR_END) -> int:
    """Days between the inclusive bounds."""
    return (date.fromisoformat(end) - date.fromisoformat(start)).days + 1


# ---- rate, closing-price and basket dimensions ---------------------------------------------------


def looked_up(table: DataFrame) -> DataFrame:
    """A table with one row per key, marked to be joined in parts by key: each task holds its part, and the other side streams by.

    Without the mark Spark goes by the size of the compressed files, of which a few MB can hold more rows than the driver
    can broadcast, or it sorts the other side, in which one instrument can have a tenth of the rows.
    """
    return table.hint("shuffle_hash")


def dim_rate(rates: DataFrame) -> DataFrame:
    grouped = rates.groupBy("fx_date", "from_ccy", "to_ccy").agg(
        F.max("fx_rate").alias("fx_rate"), F.count(F.lit(1)).alias("quotes")
    )
    keyed = assign_keys(grouped, ["fx_date", "from_ccy", "to_ccy"], "rate_key")
    return keyed.select("rate_key", "fx_date", "from_ccy", "to_ccy", "fx_rate", "quotes")


def dim_closing_price(latest: DataFrame) -> DataFrame:
    keyed = assign_keys(latest, ["fininstrmgnlattrbts_id", "trd_dt"], "price_key")
    return keyed.select(
        "price_key",
        "fininstrmgnlattrbts_id",
        "trd_dt",
        "ccy",
        "eod_price",
        "day_high_price",
        "day_low_price",
        "received_at",
    )


def current_baskets(dim: DataFrame) -> DataFrame:
    return dim.where(
        (F.col("current_active") == 1) & (F.col("undlyng_type") == "Bskt") & (F.col("undlyng_isins") != "")
    )


def basket_keys(dim: DataFrame) -> DataFrame:
    """Each distinct current basket list keyed 1, 2, ... in code-point order."""
    distinct = current_baskets(dim).select("undlyng_isins").distinct()
    return assign_keys(distinct, ["undlyng_isins"], "basket_key").select("undlyng_isins", "basket_key")


def basket_bridge(dim: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One row per basket, instrument and member.

    Instruments get their basket's key before the lists are taken apart, so a list is not carried along once per member.
    """
    keys = keys if keys is not None else basket_keys(dim)
    keyed = current_baskets(dim).select("instrm_key", "undlyng_isins").join(looked_up(keys), "undlyng_isins")
    return keyed.select("basket_key", "instrm_key", F.explode(members("undlyng_isins")).alias("isin")).distinct()


# ---- security fact -------------------------------------------------------------------------------


def date_key(day: str, calendar_start: str = CALENDAR_START, calendar_end: str = CALENDAR_END) -> Column:
    """The calendar's key of a day, NULL outside the calendar: days since its first day, without a join."""
    first, last = F.lit(calendar_start).cast("date"), F.lit(calendar_end).cast("date")
    return F.when(F.col(day).between(first, last), F.datediff(day, first) + 1).cast("bigint")


def current_keys(dim: DataFrame) -> DataFrame:
    """The largest active instrument key of each id."""
    return dim.where(F.col("current_active") == 1).groupBy("instrm_id").agg(F.max("instrm_key").alias("instrm_key"))


def instrument_lookup(dim: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per current instrument id with its instrument and basket keys.

    Instruments without a basket stay out of the join, which would send them all to one task.
    """
    current = dim.where(F.col("current_active") == 1).groupBy("instrm_id").agg(
        F.max(F.struct("instrm_key", "undlyng_type", "undlyng_isins")).alias("_r")
    )
    lookup = current.select(
        F.col("instrm_id").alias("_iid"),
        F.col("_r.instrm_key").alias("instrm_key"),
        F.when((F.col("_r.undlyng_type") == "Bskt") & (F.col("_r.undlyng_isins") != ""), F.col("_r.undlyng_isins")).alias("_bskt"),
    )
    with_basket = lookup.where("_bskt is not null").join(looked_up(keys.withColumnRenamed("undlyng_isins", "_bskt")), "_bskt", "left")
    return with_basket.unionByName(lookup.where("_bskt is null"), allowMissingColumns=True)


def fact_security(
    staged_prices: DataFrame,
    dim: DataFrame,
    keys: DataFrame,
    calendar_start: str = CALENDAR_START,
    calendar_end: str = CALENDAR_END,
) -> DataFrame:
    """Each staged price with its measures and keys to the date, instrument and basket dimensions.

    The date key is computed from the calendar's rule (days since its first day) instead of a join.
    The instrument side is reduced to one row per id before the join, so the join never fans out; the
    hot instrument's many price rows stream through the join, and AQE splits a skewed partition.
    """
    lookup = instrument_lookup(dim, keys)
    joined = staged_prices.join(looked_up(lookup), staged_prices["fininstrmgnlattrbts_id"] == lookup["_iid"], "left")
    return joined.select(
        F.col("fininstrmgnlattrbts_id").alias("instrm_id"),
        "trd_dt",
        "eod_price",
        "day_high_price",
        "day_low_price",
        "eod_price_converted",
        "day_high_price_converted",
        "day_low_price_converted",
        date_key("trd_dt", calendar_start, calendar_end).alias("trd_date_key"),
        F.col("instrm_key").cast("bigint"),
        F.col("basket_key").cast("bigint"),
        F.year("trd_dt").cast("int").alias("year"),
    )


def _mean_of_sums(total: str, count: str) -> Column:
    """The mean of prices of which groups were summed before, rounded half up to eight decimals."""
    # These widths leave the quotient 17 decimals, enough to round it correctly.
    quotient = F.try_divide(F.sum(total).cast("decimal(22,4)"), F.sum(count).cast("decimal(12,0)"))
    return F.round(quotient, 8).cast("decimal(14,8)")


def venue_summary(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows, distinct instruments and mean GBP close at four levels: year, venue and type; year and venue; year; all.

    The fact is first reduced to one row per instrument and year, which the levels then share.
    """
    sums = fact.groupBy("year", "instrm_id", "instrm_key").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("eod_price_converted").alias("_sum"), F.count("eod_price_converted").alias("_n")
    )
    # Prices of unknown instruments have no key. They match nothing, but a made-up one deals them out to all tasks.
    dealt_by = F.coalesce(F.col("instrm_key"), F.xxhash64("instrm_id"))
    venues = dim.select(F.col("instrm_key").alias("_key"), "trad_id", "instrm_type")
    rows = sums.join(looked_up(venues), (dealt_by == F.col("_key")) & F.col("instrm_key").isNotNull(), "left")
    columns = ["year", "trad_id", "instrm_type"]
    levels = F.explode(F.array(*[F.lit(i) for i in range(4)])).alias("_level")
    levelled = rows.select("*", levels).select(
        F.element_at(F.array(*map(F.lit, ("all", "year", "venue", "type"))), F.col("_level") + 1).alias("level"),
        *[F.when(F.col("_level") > i, F.col(c)).alias(c) for i, c in enumerate(columns)],
        "instrm_id", "_rows", "_sum", "_n",
    )
    # One row per group and instrument, so that instruments are counted without holding them in one place.
    per_id = levelled.groupBy("level", *columns, "instrm_id").agg(F.sum("_rows").alias("_rows"), F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    return per_id.groupBy("level", *columns).agg(
        F.sum("_rows").alias("price_rows"), F.count("instrm_id").alias("instruments"), _mean_of_sums("_sum", "_n").alias("avg_close_gbp")
    )


def underlying_yearly_closes(fact: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per underlying and year, the GBP closes of the baskets that contain it.

    The fact is first reduced to one row per basket, instrument and year, so the many-to-many join with the bridge sees sums
    and not prices. An instrument has one basket, so the joined rows of an underlying and year are its distinct instruments.
    """
    sums = (
        fact.where(F.col("basket_key").isNotNull() & F.col("year").isNotNull())
        .groupBy("basket_key", "instrm_key", "year")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("eod_price_converted").alias("_sum"), F.count("eod_price_converted").alias("_n"))
    )
    members_of = bridge.select("basket_key", "instrm_key", F.trim("isin").alias("isin")).where("isin != ''").distinct().hint("merge")
    return (
        sums.join(members_of, ["basket_key", "instrm_key"])
        .groupBy("isin", "year")
        .agg(
            F.count(F.lit(1)).alias("instruments"),
            F.sum("_rows").alias("price_rows"),
            _mean_of_sums("_sum", "_n").alias("avg_close_gbp"),
        )
    )


def upsert_latest(existing: DataFrame, batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Rows of ``existing`` and ``batch`` reduced to the greatest ``order`` per key (batch wins ties)."""
    cols = existing.columns
    rest = [c for c in cols if c not in keys and c not in order]
    both = existing.select(*cols, F.lit(0).alias("_src")).unionByName(batch.select(*cols, F.lit(1).alias("_src")))
    best = both.groupBy(*keys).agg(F.max(F.struct(*order, "_src", *rest)).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in order + rest]).select(*cols)


# ---- log of what daily batches change -----------------------------------------------------------------


def _batch_now(day: Column, time_of_day: str) -> Column:
    return F.to_timestamp(F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" " + time_of_day)))


def batch_changes(dim: DataFrame, staged: DataFrame, time_of_day: str = "18:00:00") -> DataFrame:
    """Every dimension row that a ``feed_date`` batch of ``staged`` inserts or renames, as it stands after that batch.

    The batches go through the default merge in date order, with as_of = the batch day and now = that day at
    ``time_of_day``; all of them are worked out in one pass. Output: ``feed_date``, ``change`` ('insert' or 'update'), the
    names just before (``old_fullnm``, ``old_shrtnm``; NULL for inserts) and the dimension's columns.

    Per id and batch only the first row matters (greatest list, then smallest line_id). A new id is inserted from its first
    batch, keyed in (batch day, id) order above the dimension's largest key. A later batch renames the id's rows if its first
    row terminates after the start of the batch day and its names differ from those before it: the row's own for the first
    such batch, the previous such batch's after. Windows are by id and hold one row per batch day at most.
    """
    first = first_per_id(staged, ["instrm_id", "feed_date"])

    fresh = first.join(dim.select("instrm_id").distinct(), "instrm_id", "left_anti")
    rest = [c for c in fresh.columns if c not in ("instrm_id", "feed_date")]
    earliest = fresh.groupBy("instrm_id").agg(F.min(F.struct("feed_date", *rest)).alias("_r"))
    inserted = earliest.select("instrm_id", "_r.*").select(*fresh.columns)
    keyed = assign_keys(inserted, ["feed_date", "instrm_id"], "instrm_key", max_key(dim, "instrm_key"))
    now = _batch_now(F.col("feed_date"), time_of_day)
    new_rows = keyed.select(
        "feed_date",
        "instrm_key",
        *INSTRUMENT_STAGED_COLUMNS,
        basket_array("undlyng_isins").alias("basket_array"),
        now.alias("created_date"),
        now.alias("last_modified_date"),
        F.lit(1).cast("int").alias("current_active"),
    )

    unexpired = first.where(F.col("trad_termntndt") > F.to_timestamp(F.col("feed_date").cast("string"), "yyyy-MM-dd"))
    origins = keyed.select("instrm_id", F.col("feed_date").alias("_inserted"))
    names = F.struct("instrm_fullnm", "instrm_shrtnm")
    by_day = Window.partitionBy("instrm_id").orderBy("feed_date")
    renames = (
        unexpired.join(origins, "instrm_id", "left")
        .where(F.col("_inserted").isNull() | (F.col("feed_date") > F.col("_inserted")))
        .select(F.col("instrm_id").alias("_id"), "feed_date", names.alias("_new"), F.lag(names).over(by_day).alias("_before"))
        .where(F.col("_before").isNull() | _differs(F.col("_new"), F.col("_before")))
    )
    rows = dim.select(*DIM_INSTRUMENT_COLUMNS).unionByName(new_rows.drop("feed_date"))
    renamed = (
        rows.join(renames, F.col("instrm_id") == F.col("_id"))
        .withColumn("_old", F.coalesce("_before", names))
        .where(_differs(F.col("_new"), F.col("_old")))
    )
    changed = {"instrm_fullnm": F.col("_new.instrm_fullnm"), "instrm_shrtnm": F.col("_new.instrm_shrtnm"), "last_modified_date": now}
    updates = renamed.select(
        "feed_date",
        F.lit("update").alias("change"),
        F.col("_old.instrm_fullnm").alias("old_fullnm"),
        F.col("_old.instrm_shrtnm").alias("old_shrtnm"),
        *[changed.get(c, F.col(c)).alias(c) for c in DIM_INSTRUMENT_COLUMNS],
    )
    inserts = new_rows.select(
        "feed_date",
        F.lit("insert").alias("change"),
        F.lit(None).cast("string").alias("old_fullnm"),
        F.lit(None).cast("string").alias("old_shrtnm"),
        *DIM_INSTRUMENT_COLUMNS,
    )
    return inserts.unionByName(updates)


def dimension_as_of(dim: DataFrame, changes: DataFrame, day: str | None = None) -> DataFrame:
    """The dimension as it stood after the batch of ``day`` (yyyy-MM-dd; default: after the last one).

    ``dim`` is the dimension before the first logged batch. Of each key, the latest row up to that day counts.
    """
    logged = changes if day is None else changes.where(F.col("feed_date") <= F.lit(day).cast("date"))
    columns = F.struct("feed_date", *[c for c in DIM_INSTRUMENT_COLUMNS if c != "instrm_key"])
    versions = dim.withColumn("feed_date", F.lit(None).cast("date")).select("instrm_key", columns.alias("_r")).unionByName(
        logged.select("instrm_key", columns.alias("_r"))
    )
    return versions.groupBy("instrm_key").agg(F.max("_r").alias("_r")).select("instrm_key", "_r.*").select(*DIM_INSTRUMENT_COLUMNS)
