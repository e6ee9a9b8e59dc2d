"""Dimension merges, patches, the calendar and surrogate keys on small hand-built tables."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketmart.operators import dimensions as ops
from marketmart.operators.keys import assign_keys
from marketmart.schemas import DIM_INSTRUMENT_COLUMNS, INSTRUMENT_STAGED_COLUMNS

STAGED_DDL = "line_id bigint, " + ", ".join(
    f"{c} timestamp" if c in ("trad_frsttraddt", "trad_termntndt") else f"{c} string" for c in INSTRUMENT_STAGED_COLUMNS
)
DIM_DDL = (
    "instrm_key bigint, "
    + ", ".join(
        f"{c} timestamp" if c in ("trad_frsttraddt", "trad_termntndt") else f"{c} string" for c in INSTRUMENT_STAGED_COLUMNS
    )
    + ", basket_array array<string>, created_date timestamp, last_modified_date timestamp, current_active int"
)
T0 = dt.datetime(2020, 1, 1)


def staged_row(line_id, iid, names, term, rtype="NewRcrd", isins="XS0000000009"):
    """A made-up staged instrument row."""
    values = {c: f"{c}_{iid}" for c in INSTRUMENT_STAGED_COLUMNS}
    values.update(
        instrm_id=iid, type=rtype, instrm_fullnm=names[0], instrm_shrtnm=names[1],
        trad_frsttraddt=T0, trad_termntndt=term, undlyng_isins=isins,
    )
    return (line_id,) + tuple(values[c] for c in INSTRUMENT_STAGED_COLUMNS)


def dim_row(key, iid, names, active=1, term=dt.datetime(2030, 1, 1)):
    """A made-up dimension row."""
    values = {c: f"{c}_{iid}" for c in INSTRUMENT_STAGED_COLUMNS}
    values.update(instrm_id=iid, instrm_fullnm=names[0], instrm_shrtnm=names[1], trad_frsttraddt=T0,
                  trad_termntndt=term, undlyng_isins="XS0000000009")
    return (key,) + tuple(values[c] for c in INSTRUMENT_STAGED_COLUMNS) + (["XS0000000009"], T0, T0, active)


def merge_inputs(spark):
    dim = spark.createDataFrame(
        [dim_row(1, "A", ("a full", "a short")), dim_row(2, "B", ("b full", "b short")), dim_row(3, "C", ("c full", "c short"), term=dt.datetime(2025, 1, 1))],
        DIM_DDL,
    )
    staged = spark.createDataFrame(
        [
            staged_row(10, "A", ("a full 2", "a short 2"), dt.datetime(2021, 3, 15, 23, 59, 59)),
            staged_row(11, "B", ("b full 2", "b short"), dt.datetime(2021, 3, 15, 0, 0, 0)),
            staged_row(12, "C", ("c full", "c short"), dt.datetime(2025, 1, 1), rtype="NewRcd"),
            staged_row(13, "D", ("d full", "d short"), dt.datetime(2020, 1, 1), isins=""),
        ],
        STAGED_DDL,
    )
    return dim, staged


NOW = "2021-03-15 18:00:00"


def test_default_merge(spark):
    dim, staged = merge_inputs(spark)
    merged = {r.instrm_key: r for r in ops.merge_instruments(dim, staged, "2021-03-15", NOW).collect()}
    assert sorted(merged) == [1, 2, 3, 4]
    assert (merged[1].instrm_fullnm, merged[1].instrm_shrtnm) == ("a full 2", "a short 2")
    assert merged[1].last_modified_date == dt.datetime(2021, 3, 15, 18)
    assert (merged[2].instrm_fullnm, merged[2].last_modified_date) == ("b full", T0)
    assert merged[4].instrm_id == "D" and merged[4].basket_array == [] and merged[4].current_active == 1


def test_default_merge_is_idempotent(spark):
    dim, staged = merge_inputs(spark)
    first = ops.merge_instruments(dim, staged, "2021-03-15", NOW).cache()
    second = ops.merge_instruments(first, staged, "2021-03-15", NOW)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_literal_merge_inserts_known_ids_again(spark):
    dim, staged = merge_inputs(spark)
    merged = ops.merge_instruments_literal(dim, staged, "2021-03-15", NOW).collect()
    assert len(merged) == 6
    inserted = sorted((r.instrm_key, r.instrm_id) for r in merged if r.instrm_key > 3)
    assert inserted == [(4, "A"), (5, "B"), (6, "D")]


def test_changed_names_lists_old_and_new(spark):
    dim, staged = merge_inputs(spark)
    changed = ops.changed_names(dim, staged, "2021-03-15").collect()
    assert [(r.instrm_key, r.old_fullnm, r.new_fullnm) for r in changed] == [(1, "a full", "a full 2")]


def test_history_merge_closes_and_adds_versions(spark):
    dim, staged = merge_inputs(spark)
    merged = ops.merge_instruments_history(dim, staged, NOW).cache()
    rows = {r.instrm_key: r for r in merged.collect()}
    # A, B changed names; C equal except type; D is new.
    assert rows[1].current_active == 0 and rows[2].current_active == 0 and rows[3].current_active == 1
    new = sorted((k, r.instrm_id, r.current_active) for k, r in rows.items() if k > 3)
    assert new == [(4, "A", 1), (5, "B", 1), (6, "D", 1)]
    again = ops.merge_instruments_history(merged, staged, NOW)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_patches_apply_in_order(spark):
    dim = spark.createDataFrame([dim_row(1, "A", ("a", "b")), dim_row(2, "B", ("x", "y"))], DIM_DDL)
    patches = spark.createDataFrame(
        [
            (1, "A", None, None, None, 1, dt.datetime(2021, 1, 1)),
            (2, "A", "a2", None, 0, 0, dt.datetime(2021, 1, 2)),
            (3, "A", "a3", None, 5, 0, dt.datetime(2021, 1, 2)),
            (4, "Z", "zz", "zz", 1, 1, dt.datetime(2021, 1, 3)),
        ],
        "patch_id bigint, instrm_id string, instrm_fullnm string, instrm_shrtnm string, current_active int, "
        "current_active_set int, applied_at timestamp",
    )
    got = {r.instrm_id: (r.instrm_fullnm, r.instrm_shrtnm, r.current_active) for r in ops.apply_patches(dim, patches).collect()}
    assert got == {"A": ("a3", "b", None), "B": ("x", "y", 1)}


def test_calendar(spark):
    cal = ops.dim_date(spark)
    assert cal.count() == 6575
    first = cal.where("date_key = 1").first()
    assert (first.date_desc, first.sql_date, first.month_name, first.year) == ("January 01, 2016", "2016-01-01", "January", 2016)
    from marketmart.operators.generic import half_open_range

    view = ops.calendar_view(spark, "closingprice_date", cal)
    keys = [r.date_key for r in half_open_range(view, "full_date", dt.date(2021, 1, 1), dt.date(2021, 1, 14)).collect()]
    assert sorted(keys) == list(range(1828, 1841))


def test_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("string").alias("k"))
    expected = {str(i): None for i in range(5000)}
    ordered = sorted(expected)
    expected = {k: i + 101 for i, k in enumerate(ordered)}
    for parts in (1, 3, 7):
        keyed = assign_keys(df.repartition(parts), ["k"], "key", start=100, partitions=parts)
        assert {r.k: r.key for r in keyed.collect()} == expected
    small = assign_keys(df, ["k"], "key", start=100)
    assert {r.k: r.key for r in small.collect()} == expected


def test_logged_changes_match_day_by_day_merges(spark):
    dim, _ = merge_inputs(spark)
    day = [dt.date(2021, 3, d) for d in (1, 2, 3, 4)]
    rows = [
        (day[0],) + staged_row(1, "A", ("a1", "s1"), dt.datetime(2030, 1, 1)),
        (day[0],) + staged_row(2, "N", ("n1", "t1"), dt.datetime(2030, 1, 1)),
        (day[0],) + staged_row(3, "M", ("m1", "u1"), dt.datetime(2021, 3, 1)),
        (day[1],) + staged_row(4, "A", ("a1", "s1"), dt.datetime(2030, 1, 1)),
        (day[1],) + staged_row(5, "N", ("n2", "t1"), dt.datetime(2030, 1, 1)),
        (day[1],) + staged_row(6, "B", ("b full", "b short"), dt.datetime(2021, 3, 2)),
        (day[2],) + staged_row(7, "M", ("m2", "u1"), dt.datetime(2030, 1, 1), isins="XS0000000001"),
        (day[2],) + staged_row(8, "M", ("m3", "u3"), dt.datetime(2030, 1, 1), isins="XS0000000002"),
        (day[2],) + staged_row(9, "Q", ("q", "q"), dt.datetime(2030, 1, 1)),
        (day[3],) + staged_row(10, "N", ("n2", "t1"), dt.datetime(2030, 1, 1)),
        (day[3],) + staged_row(11, "C", ("c new", "c short"), dt.datetime(2030, 1, 1)),
        (day[3],) + staged_row(12, "A", ("a4", "s4"), dt.datetime(2021, 3, 4)),
    ]
    staged_all = spark.createDataFrame(rows, "feed_date date, " + STAGED_DDL)
    log = ops.batch_changes(dim, staged_all).cache()
    merged = dim
    for d in day:
        before = {r.instrm_key: r for r in merged.collect()}
        batch = staged_all.where(F.col("feed_date") == d).drop("feed_date")
        merged = ops.merge_instruments(merged, batch, d.isoformat(), f"{d} 18:00:00").checkpoint()
        after = merged.collect()
        assert sorted(map(tuple, ops.dimension_as_of(dim, log, d.isoformat()).collect())) == sorted(map(tuple, after))
        changed = {r.instrm_key: r for r in after if r != before.get(r.instrm_key)}
        logged = log.where(F.col("feed_date") == d).collect()
        assert {r.instrm_key: r.change for r in logged} == {k: "update" if k in before else "insert" for k in changed}
        old = {k: (before[k].instrm_fullnm, before[k].instrm_shrtnm) if k in before else (None, None) for k in changed}
        assert {r.instrm_key: (r.old_fullnm, r.old_shrtnm) for r in logged} == old
    assert merged.count() == 6


def test_row_numbers_within_groups_spread_over_tasks(spark):
    from marketmart.operators.keys import row_number_within

    # One hot group holding most rows, small groups, and rows without a group.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 50 == 0, F.lit(None)).when(F.col("id") % 3 == 0, F.concat(F.lit("small"), (F.col("id") % 7).cast("string"))).otherwise(F.lit("hot")).alias("g"),
        ((F.col("id") * 7919) % 3000).alias("v"),
    )
    order = [F.col("v").desc()]
    plain = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    for rows in (df, df.limit(20)):
        spread = row_number_within(rows, ["g"], order, "n", partitions=5)
        wanted = plain if rows is df else rows.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
        assert sorted(map(str, spread.collect())) == sorted(map(str, wanted.collect()))
