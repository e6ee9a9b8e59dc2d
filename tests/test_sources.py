"""File feed readers: XML price records, JSON array instrument files and the rate CSV."""

import json

import pytest
from pyspark.sql import functions as F

from marketmart.sources import csv as csv_source
from marketmart.sources import xml
from marketmart.operators import instruments as ops
from marketmart.plans import staging
from marketmart.schemas import PRICE_RAW_COLUMNS
from marketmart.sources.json_files import read_json_array_records, read_json_lines, with_position
from marketmart.sources.warehouse import Warehouse

# Made-up price records: symbols, spaces, an escaped character, empty and NULL values.
PRICES = [
    ("XS0000000001", "2021-01-04", "GBP", "£12.5000", " 12.7500 ", "12.2500"),
    ("A&B<1>", "", "USD", "1,000.5", "12.12345", None),
    ("XS0000000003", "2021-02-30", "EUR", "7.5", "8", "7"),
]


def write_xml(spark, scratch):
    df = spark.createDataFrame(PRICES, ", ".join(f"{c} string" for c in PRICE_RAW_COLUMNS))
    path = scratch + "/prices_xml"
    xml.write_price_xml(df.select("ccy", "trd_dt", "eod_price", "day_low_price", "day_high_price", "fininstrmgnlattrbts_id").coalesce(1), path)
    return path


def test_xml_round_trip_keeps_text(spark, scratch):
    got = sorted(map(tuple, xml.read_price_xml(spark, write_xml(spark, scratch)).collect()), key=repr)
    want = sorted([tuple(None if v == "" else v for v in r) for r in PRICES], key=repr)
    assert got == want


def test_xml_typed_modes(spark, scratch):
    path = write_xml(spark, scratch)
    kept = xml.read_price_xml_dropmalformed(spark, path).collect()
    assert [r.fininstrmgnlattrbts_id for r in kept] == []
    permissive = {r.fininstrmgnlattrbts_id: r for r in xml.read_price_xml_permissive(spark, path).collect()}
    assert permissive["XS0000000001"].is_corrupt and permissive["XS0000000001"].eod_price is None
    assert str(permissive["XS0000000001"].day_high_price) == "12.7500"
    assert permissive["A&B<1>"].is_corrupt and "A&amp;B" in permissive["A&B<1>"].corrupt_record
    assert permissive["XS0000000003"].is_corrupt and permissive["XS0000000003"].trd_dt is None


def test_malformed_xml_fails_the_read(spark, scratch):
    path = scratch + "/bad_xml"
    spark.createDataFrame([("<prices><price><ccy>USD</ccy><eod_price>1.0</price></prices>",)], "v string").coalesce(1).write.text(path)
    with pytest.raises(Exception):
        xml.read_price_xml(spark, path).collect()


def test_json_array_elements_are_validated(spark, scratch):
    from tests.test_instruments import record

    good = json.loads(record("A", "C,A"))
    missing = dict(good)
    del missing["issr"]
    nulled = dict(good, industry_nm=None)
    path = scratch + "/instruments_json"
    spark.createDataFrame([(json.dumps([good, missing, nulled, "text", good]),)], "v string").coalesce(1).write.text(path)
    records = read_json_array_records(spark, path)
    validated = ops.validate_instrument_records(with_position(records, records), "json_text")
    staged = ops.staged_instruments(validated, ["position"]).collect()
    assert sorted(r.position for r in staged) == [1, 5]
    assert staged[0].undlyng_isins == "A,C"
    rejected = {r.position: r.reasons for r in ops.rejected_instruments(validated, ["position"]).collect()}
    assert rejected == {2: ["missing_key:issr"], 3: ["null_value:industry_nm"], 4: ["not_json"]}


def test_rate_csv_keeps_texts_and_flags_records_of_another_width(spark, scratch):
    # Made-up rate lines: a stray header, spaces, a quoted field with a quote, a comma and a line break, an empty field, an
    # unquoted thousands comma, and a record cut short.
    text = 'date,pair,rate\n2021-01-04,USD/GBP, 1.2345\n"2021-01-05","E""U,R\nX/GBP",\n2021-01-06,JPY/GBP,1,234.5\n2021-01-07,USD/GBP\n'
    path = write_text(spark, scratch + "/fx_csv", text.removesuffix("\n"))
    got = [tuple(r) for r in csv_source.read_fx_csv(spark, path).collect()]
    assert got == [
        ("date", "pair", "rate", None),
        ("2021-01-04", "USD/GBP", " 1.2345", None),
        ("2021-01-05", 'E"U,R\nX/GBP', None, None),
        ("2021-01-06", "JPY/GBP", "1", "2021-01-06,JPY/GBP,1,234.5"),
        ("2021-01-07", "USD/GBP", None, "2021-01-07,USD/GBP"),
    ]
    wh = Warehouse(spark, scratch + "/wh")
    assert [str(r.fx_rate) for r in staging.stage_fx_csv(spark, path, wh).collect()] == ["1.235"]
    rejects = {r.fx_date: r.reasons for r in wh.read("fx_rate_rejects").collect()}
    assert rejects["2021-01-06"] == ["bad_record"] and rejects["2021-01-05"] == ["bad_pair", "bad_rate"] and len(rejects) == 4


def test_instrument_lines_are_staged_and_rejects_traced(spark, scratch):
    from tests.test_instruments import record

    # Made-up lines: a blank first one, a cut-off record, and one that a line break inside it makes two lines.
    lines = ["", record("A"), record("B")[:40], "  ", record("C"), record("D").replace(",", ",\n", 1), record("A")]
    path = write_text(spark, scratch + "/lines", "\n".join(lines))
    wh = Warehouse(spark, scratch + "/wh")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
        assert read_json_lines(spark, path).select("block").distinct().count() > 3
        staged = staging.stage_instrument_lines(spark, path, wh)
        assert sorted(r.instrm_id for r in staged.collect()) == ["A", "A", "C"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rejects = sorted((r.position, r.reasons) for r in wh.read("instrument_rejects").collect())
    assert rejects == [(3, ["not_json"]), (6, ["not_json"]), (7, ["not_json"])]
    assert [r.instrm_id for r in wh.read("instrument_duplicate_ids").collect()] == ["A"]


@pytest.mark.parametrize("border", [",", " ,\n  ", "\n,"])
def test_a_large_json_array_is_read_by_many_tasks(spark, scratch, border):
    # Made-up elements whose strings hold braces, brackets, quotes and what looks like the start of an element.
    elements = [{"id": i, "text": ['},{"', "[{", '"}]', "}", 'a":1}'][i % 5] + "x" * (i % 90), "list": [1, None], "none": None} for i in range(2000)]
    path = write_text(spark, scratch + "/array", "[" + border.join(map(json.dumps, elements)) + "]")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
        records = read_json_array_records(spark, path)
        rows = with_position(records, records).withColumn("block", F.lit(0)).collect()
        assert records.select("block").distinct().count() > 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [json.loads(r.json_text) for r in sorted(rows, key=lambda r: r.position)] == elements


def test_json_arrays_without_or_with_one_element(spark, scratch):
    for name, text, want in [("none", " [ ]\n", []), ("one", '\ufeff[{"a": "},{"}]', ['{"a":"},{"}'])]:
        path = write_text(spark, f"{scratch}/{name}", text)
        assert [r.json_text for r in read_json_array_records(spark, path).collect()] == want


def write_text(spark, path, text):
    spark.createDataFrame([(text,)], "v string").coalesce(1).write.text(path)
    return path


def test_empty_elements_are_records_of_their_own(spark, scratch):
    columns = ", ".join(f"{c} string" for c in PRICE_RAW_COLUMNS)
    rows = [(None,) * 6, ("A", "2021-01-04", "GBP", "\t1.5\n", "2", "1"), (None,) * 6]
    xml.write_price_xml(spark.createDataFrame(rows, columns).coalesce(1), scratch + "/x")
    assert sorted(map(tuple, xml.read_price_xml(spark, scratch + "/x").collect()), key=repr) == sorted(rows, key=repr)
    kept = xml.read_price_xml_dropmalformed(spark, scratch + "/x").collect()
    assert len(kept) == 3 and [str(r.eod_price) for r in kept if r.ccy] == ["1.5000"]


@pytest.mark.parametrize(
    "text",
    [
        "<prices><price><ccy>USD</ccy></price><price><ccy>EUR</ccy>",
        "<prices><price><ccy>USD</ccy></price>",
        "<prices><price><ccy>USD</ccy></price></bad> & <<price><ccy>EUR</ccy></price></prices>",
        "<prices><price><ccy>USD</ccy></price></other>",
    ],
)
def test_cut_off_or_stray_markup_stops_the_read(spark, scratch, text):
    with pytest.raises(xml.MalformedXml):
        xml.read_price_xml(spark, write_text(spark, scratch + "/x", text))


def test_white_space_in_a_closing_tag_loses_no_record(spark, scratch):
    text = "<prices><price><ccy>USD</ccy></price ><price><ccy>EUR</ccy></price>\n<price><ccy>GBP</ccy></price\n>\n</prices>"
    rows = xml.read_price_xml(spark, write_text(spark, scratch + "/x", text)).collect()
    assert sorted(r.ccy for r in rows) == ["EUR", "GBP", "USD"]


def test_corrupt_xml_records_are_kept_as_delivered(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    text = "<prices><price><eod_price>1.5</eod_price></price><price><eod_price>n/a</eod_price></price></prices>"
    rows = staging.read_price_xml_quarantined(spark, write_text(spark, scratch + "/x", text), wh).collect()
    assert sorted(r.is_corrupt for r in rows) == [False, True]
    assert [r.corrupt_record for r in wh.read("price_xml_rejects").collect()] == ["<price><eod_price>n/a</eod_price></price>"]


def test_comments_and_declarations_are_no_records(spark, scratch):
    text = '<?xml version="1.0"?><!-- daily --><prices day="1"><price><ccy>USD</ccy></price><!-- end --></prices>'
    assert [r.ccy for r in xml.read_price_xml(spark, write_text(spark, scratch + "/x", text)).collect()] == ["USD"]


@pytest.mark.parametrize("text", ['[{"a": 1}, {"a": ', '{"a": 1}'])
def test_a_file_that_is_no_json_array_leaves_the_table_in_place(spark, scratch, text):
    from tests.test_instruments import record

    wh = Warehouse(spark, scratch + "/wh")
    staging.stage_instrument_arrays(spark, write_text(spark, scratch + "/good", f"[{record('A')}]"), wh)
    with pytest.raises(Exception):
        staging.stage_instrument_arrays(spark, write_text(spark, scratch + "/bad", text), wh)
    assert wh.read("staged_instrument").count() == 1


def test_a_repeated_key_touches_its_element_only(spark, scratch):
    path = write_text(spark, scratch + "/j", '[{"a": 1, "a": 2}, {"a": 3}]')
    assert [r.json_text for r in read_json_array_records(spark, path).orderBy("row").collect()] == ['{"a":2}', '{"a":3}']


def test_price_xml_files_have_a_bounded_number_of_rows(spark, scratch):
    rows = spark.createDataFrame([("A", str(i)) for i in range(10)], "fininstrmgnlattrbts_id string, eod_price string").coalesce(1)
    xml.write_price_xml(rows, f"{scratch}/xml", max_rows=4)
    assert len(spark.read.format("binaryFile").load(f"{scratch}/xml").select("path").collect()) == 3
    assert xml.read_price_xml_inferred(spark, f"{scratch}/xml").count() == 10
