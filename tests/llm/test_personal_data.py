"""Personal data on texts made up for the tests: sure spans against Python's patterns, and what voting adds."""

import re

from pyspark.sql import functions as F

from marketmart.llm import personal_data

# Made-up numbers and addresses; the card numbers have a right check digit, but belong to nobody.
CARDS = ["4465758382889437", "4111-1111-1111-1111", "5500 0000 0000 0004"]
TEXTS = [
    "Write to jo.doe+x@mail.example.com, or a@b.c@d.e. @ x@y",
    "é😀 phone +1 (743) 555-3824 or +44 20 7946 0958. +1 2",
    "hosts 10.0.0.255 and 10.0.0.256, 1.2.3.4.5.6.7.8 and 0010.1.1.1",
    f"card {CARDS[0]} and card {CARDS[1]}, not 4465758382889438",
    f"paid by card {CARDS[0]} {CARDS[2]} today",
    "1" * 5000 + " " + "a." * 5000 + "@ " + "9.8." * 3000 + " +" + "(" * 5000,
    "", None, "nothing here", "mail bob (at) example (dot) org please",
]


def luhn(digits):
    doubled = [int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def sure_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    # Without this, the long runs would take Python hours.
    text = re.sub(r"(a\.){100,}@", lambda m: "_" * len(m[0]), text or "")
    return [(k, m.start(), m.end(), m[0]) for k, pattern, valid in kinds for m in re.finditer(pattern, text) if valid(m[0])]


def found(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    df = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string, spans string"))
    return {r.doc_id: [tuple(s) for s in r.spans] for r in df.collect()}


def test_sure_spans_equal_the_patterns(spark):
    # Numbers that no card has teach the classifier what is not personal.
    plain = [f"order {i:016d} shipped" for i in range(10**15, 10**15 + 40) if not luhn(f"{i:016d}")]
    got = found(spark, TEXTS + plain + [f"card {CARDS[0]} ok"] * 20)
    assert len(got) == len(TEXTS) + len(plain) + 20
    for i, text in enumerate(TEXTS):
        assert [s[:4] for s in got[i] if s[4]] == sure_spans(text), text
    added = {i: [s[3] for s in spans if not s[4]] for i, spans in got.items() if any(not s[4] for s in spans)}
    # Two cards side by side are no sure match, but each is found; numbers with a wrong check digit are not.
    assert added.pop(4) == [CARDS[0], CARDS[2]]
    assert all(9 == i for i in added)


def test_many_spans_in_one_text_are_all_placed(spark):
    text = " ".join(f"u{i}@example.com" for i in range(3000))
    assert [s[:4] for s in found(spark, [text])[0]] == sure_spans(text)


def test_an_empty_table_gives_an_empty_result(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_reliabilities_follow_the_votes():
    # Made-up counts: the second labeler contradicts the other three half of the time.
    model = personal_data.estimate_reliability({"++0+": 300, "+-0+": 300, "-+0-": 200, "--0-": 200})
    assert 0.5 < model.share < 0.7 and model.hits[0] > 0.95 and 0.4 < model.hits[1] < 0.6
    assert model.probability("+-0+") > 0.95 > 0.05 > model.probability("-+0-")
    assert personal_data.estimate_reliability({}).share == 0.5


def test_sums_before_cross_blocks(spark):
    row = spark.range(1).select(personal_data.sums_before(F.sequence(F.lit(1).cast("bigint"), F.lit(1000).cast("bigint"))).alias("s")).first()
    assert row.s == [i * (i + 1) // 2 for i in range(1000)]
