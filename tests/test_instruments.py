"""Instrument record validation, baskets and duplicates on small hand-built lines."""

import datetime as dt
import json

from marketmart.functions.baskets import canonical_basket
from marketmart.operators import instruments as ops
from marketmart.schemas import INSTRUMENT_SOURCE_KEYS


def record(instrument_id, isins="XS0000000002", **overrides):
    """A made-up instrument record with every source key."""
    rec = {k: f"v_{k}" for k in INSTRUMENT_SOURCE_KEYS}
    rec.update(
        {
            "fininstrmgnlattrbts_id": instrument_id,
            "type": "NewRcrd",
            "fininstrmgnlattrbts_cmmdtyderivind": True,
            "tradgvnrltdattrbts_issrreq": False,
            "tradgvnrltdattrbts_frsttraddt": "2020-01-02T03:04:05.1+0100",
            "tradgvnrltdattrbts_termntndt": "2025-01-01T00:00:00.000Z",
            "undlyng_type": "Sngl",
            "undlyng_isins": isins,
        }
    )
    rec.update(overrides)
    return json.dumps(rec)


def lines_df(spark, lines):
    rows = [(i, dt.date(2021, 1, 4), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, feed_date date, json_line string")


def validate(spark, lines):
    return ops.validate_instrument_records(lines_df(spark, lines))


def test_accepts_a_full_record_and_types_it(spark):
    row = ops.staged_instruments(validate(spark, [record("A", "C,A,B")])).first()
    assert row.instrm_cmmdtyderivind == "true" and row.trad_issrreq == "false"
    assert row.trad_frsttraddt == dt.datetime(2020, 1, 2, 2, 4, 5, 100000)
    assert row.undlyng_isins == "A,B,C"


def test_rejects_with_every_reason(spark):
    rec = json.loads(record("A"))
    del rec["issr"]
    rec["industry_nm"] = None
    rec["tradgvnrltdattrbts_termntndt"] = "2020-01-02T03:04:05Z"
    lines = [
        json.dumps(rec),
        "{'fininstrmgnlattrbts_id': 'X'}",  # single quotes: not JSON
        record("B")[:-5],  # truncated
        "   ",
        "[1, 2]",
        record("C") + " trailing",
        '{"a": NaN}',
    ]
    validated = validate(spark, lines)
    rejected = {r.line_id: r.reasons for r in ops.rejected_instruments(validated).collect()}
    assert rejected[0] == [
        "bad_timestamp:tradgvnrltdattrbts_termntndt",
        "missing_key:issr",
        "null_value:industry_nm",
    ]
    for i in (1, 2, 4, 5, 6):
        assert rejected[i] == ["not_json"]
    assert 3 not in rejected
    assert ops.staged_instruments(validated).count() == 0


def test_extra_keys_are_ignored(spark):
    rec = json.loads(record("A"))
    rec["unknown"] = 1
    assert ops.staged_instruments(validate(spark, [json.dumps(rec)])).count() == 1


def test_canonical_basket_cases(spark):
    df = spark.createDataFrame([("C,A,B",), ("B,A,A",), ("A, B",), ("",)], "s string")
    got = [r[0] for r in df.select(canonical_basket("s")).collect()]
    assert got == ["A,B,C", "A,A,B", " B,A", ""]
    again = [r[0] for r in df.select(canonical_basket(canonical_basket("s"))).collect()]
    assert again == got


def test_explode_and_multi_isin_filter(spark):
    staged = ops.staged_instruments(validate(spark, [record("A", "C,A,B"), record("B", ""), record("C", "XS0000000009")]))
    exploded = ops.explode_members(staged.select("line_id", "instrm_id", "undlyng_isins")).collect()
    assert sorted((r.instrm_id, r.pos, r.isin) for r in exploded) == [
        ("A", 1, "A"),
        ("A", 2, "B"),
        ("A", 3, "C"),
        ("C", 1, "XS0000000009"),
    ]
    longer = ops.staged_instruments(validate(spark, [record("D", "XS0000000003,XS0000000001"), record("E", "XS0000000003")]))
    assert [r.instrm_id for r in ops.multi_isin_records(longer).collect()] == ["D"]


def test_surplus_duplicates_report_all_but_first(spark):
    staged = ops.staged_instruments(validate(spark, [record("A", "XS000000000A"), record("A", "XS000000000B")]))
    surplus = ops.surplus_duplicates(staged).collect()
    assert [(r.line_id, r.undlyng_isins, r.n) for r in surplus] == [(0, "XS000000000A", 2)]
    assert [r.line_id for r in ops.first_per_id(staged).collect()] == [1]


def test_json_key_profile_counts_lines(spark):
    feed = lines_df(spark, ['{"a": 1, "b": null}', '{"a": 2}', "not json", "[1]"])
    assert sorted((r.key_name, r.lines) for r in ops.json_key_profile(feed).collect()) == [("a", 2), ("b", 1)]
    validity = sorted((r.line_id, r.is_json, r.is_object) for r in ops.json_validity(feed).collect())
    assert validity == [(0, True, True), (1, True, True), (2, False, False), (3, True, False)]


def test_no_accepted_record_has_an_empty_column(spark):
    # Objects to Python's parser; the first two are beyond the limits of Spark's. All made up.
    long_number = record("A")[:-1] + ', "extra": ' + "9" * 1500 + "}"
    deep = record("B")[:-1] + ', "extra": ' + "[" * 1100 + "]" * 1100 + "}"
    validated = validate(spark, [long_number, deep, "\f" + record("C")])
    staged = ops.staged_instruments(validated).collect()
    assert all(v is not None for row in staged for v in row)
    assert "C" in [row.instrm_id for row in staged]
    assert len(staged) + ops.rejected_instruments(validated).count() == 3


def test_key_profile_covers_every_object(spark):
    # Made-up lines: a deeply nested object, a number too long for Spark's parser, a repeated key, and no objects.
    lines = ['{"a": ' + "[" * 900 + "]" * 900 + "}", '{"a": ' + "1" * 1500 + ', "B": null}', '{"a": 1, "a": 2}', "[1]", "{'a': 1}", " ", None]
    feed = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, json_line string")
    assert {r.key_name: r.lines for r in ops.json_key_profile(feed).collect()} == {"a": 3, "B": 1}
    assert sum(r.is_object for r in ops.json_validity(feed).collect()) == 3
