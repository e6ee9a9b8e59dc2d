"""Personal data in texts: e-mail and IP addresses, card and phone numbers, found by labelers that vote.

Strict patterns give sure spans. Looser ones propose more candidates in what the strict ones leave: card numbers that stand side by
side, masked e-mail addresses, local phone numbers, long IP addresses. Four labelers vote on every candidate: its format (check
digits, number ranges), a gazetteer (card issuers, country codes, top-level domains), cue words beside it, and whether it stands alone.
No candidate has a known label, so expectation-maximisation estimates from the votes alone how reliable each labeler is, and with it
how likely each candidate is personal data. These likelihoods train the last step, a naive Bayes classifier over votes, shape and
neighbouring words, which decides on the candidates that are not sure.

All work on texts is done by SQL functions. The driver only gets the counts of vote patterns and of hashed features.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.llm.storage import stored, with_value

MIN_PROBABILITY = 0.9
_BUCKETS = 4096
_ROUNDS = 50
_BLOCK = 256
_CONTEXT = 32
_SPANS = "array<struct<kind:int,start:bigint,end:bigint,value:string,sure:boolean,left:string,right:string>>"

# Runs are matched whole (possessively) and only from their first character, or from where the last match ended. What is found stays
# the same as without, but a long run without a match costs no more than its length.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[ -]?+[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: the strict pattern and its check, a looser pattern, and what the labelers look for."""

    name: str
    strict: str
    valid: Callable[[Column], Column]
    loose: str
    known: str
    cue: str


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether a number of up to 19 digits has the right check digit."""
    padded = F.lpad(_digits(value), 19, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    return sum((F.substring(doubled if i % 2 == 0 else padded, i, 1).cast("int") for i in range(1, 20)), F.lit(0)) % 10 == 0


def _valid_card(value: Column) -> Column:
    return F.when(F.length(_digits(value)).between(16, 19), passes_luhn(value)).otherwise(False)


_BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

KINDS = (
    Kind(
        "email", _EMAIL, lambda v: F.lit(True),
        r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++ ?(?:\(at\)|\[at\]) ?[a-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[a-z0-9-]++)++",
        r"(?i)(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|pl|br|in|jp|cn|ca|au)$",
        r"(?i)mail|contact|write|kontakt|contacto|courriel|correo",
    ),
    Kind(
        "ip", _IP, lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
        r"^(?:[1-9]|[1-9][0-9]|1[0-9]{2}|2[01][0-9]|22[0-3])\.|^[23][0-9A-Fa-f]{3}:",
        r"(?i)\bip\b|host|server|address|adresse|client|login",
    ),
    Kind(
        "card", _CARD, _valid_card,
        r"(?<![0-9])(?:(?:[0-9]{4}[ -]?){3}[0-9]{4}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})(?![0-9])",
        r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
        r"(?i)card|visa|master|amex|credit|karte|carte|tarjeta|payment",
    ),
    Kind(
        "phone", _PHONE, lambda v: F.length(_digits(v)).between(8, 15),
        r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        r"^(?:\+(?:1|7|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9][0-9]{2})",
        r"(?i)phone|\btel|call|mobil|\bfax|anruf|llam|appel",
    ),
)
_NOT_PERSONAL = r"(?i)version|isbn|issn|order|invoice|serial|\bsku\b|\bdoi\b|figure|section|token"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, v: a + v)


def sums_before(values: Column) -> Column:
    """For each entry of a filled array, the sum of those before it, by way of sums of whole blocks."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int")), lambda b: F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK)))

    def from_blocks(parts: Column) -> Column:
        starts = _let(F.transform(parts, _total), lambda sums: F.transform(sums, lambda _, i: _total(F.slice(sums, F.lit(1), i))))
        return F.flatten(F.zip_with(parts, starts, lambda part, start: F.transform(part, lambda _, i: start + _total(F.slice(part, F.lit(1), i)))))

    return _let(blocks, from_blocks)


def _matches(text: Column, pattern: str, kind: int, sure: Callable[[Column], Column], at: Column, left: Column) -> Column:
    """The matches of a pattern as spans. ``at`` is the text's own place and ``left`` what stands before it; code points count."""

    def spans(found: Column, gaps: Column) -> Column:
        def placed(before: Column) -> Column:
            def span(m: Column, i: Column) -> Column:
                start = at + before[i] + F.length(gaps[i])
                near = F.right(F.concat(left, F.right(gaps[i], F.lit(_CONTEXT))), F.lit(_CONTEXT))
                return F.struct(
                    F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(m)).alias("end"), m.alias("value"), sure(m).alias("sure"),
                    near.alias("left"), F.left(gaps[i + 1], F.lit(_CONTEXT)).alias("right"),
                )

            return F.transform(found, span)

        lengths = F.transform(found, lambda m, i: (F.length(gaps[i]) + F.length(m)).cast("bigint"))
        return _let(_let(lengths, sums_before), placed)

    none = F.array().cast(_SPANS)
    in_gaps = lambda found: _let(F.split(text, pattern, -1), lambda gaps: spans(found, gaps))
    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, in_gaps(found)).otherwise(none))


def candidates(text: Column, kind: int) -> Column:
    """All spans of one kind: the sure ones, and looser matches between them and in matches that failed the check."""
    k, start, nothing = KINDS[kind], F.lit(0).cast("bigint"), F.lit("")

    def piece(part: Column, at: Column, left: Column) -> Column:
        return F.struct(part.alias("part"), at.alias("at"), left.alias("left"))

    def gaps_of(strict: Column) -> Column:
        def gap(part: Column, i: Column) -> Column:
            return piece(part, F.when(i > 0, strict[i - 1]["end"]).otherwise(start), F.when(i > 0, strict[i - 1]["value"]).otherwise(nothing))

        return F.when(F.size(strict) > 0, F.transform(F.split(text, k.strict, -1), gap)).otherwise(F.array(piece(text, start, nothing)))

    def with_loose(strict: Column) -> Column:
        rest = F.transform(F.filter(strict, lambda s: ~s["sure"]), lambda s: piece(s["value"], s["start"], s["left"]))
        if k.name != "card":  # Between matches for cards there are no two digits in a row.
            rest = F.concat(rest, gaps_of(strict))
        loose = F.transform(rest, lambda r: _matches(r["part"], k.loose, kind, lambda _: F.lit(False), r["at"], r["left"]))
        return F.concat(F.filter(strict, lambda s: s["sure"]), F.flatten(loose))

    return _let(_matches(text, k.strict, kind, k.valid, start, nothing), with_loose)


def _by_kind(kind: Column, value: Callable[[Kind], Column]) -> Column:
    """The value for the span's own kind."""
    chosen = F.when(kind == 0, value(KINDS[0]))
    for i, k in enumerate(KINDS[1:], 1):
        chosen = chosen.when(kind == i, value(k))
    return chosen


def votes(span: Column) -> Column:
    """The span's kind and the four labelers' votes as text: ``+`` for personal data, ``-`` against it, ``0`` for no opinion."""
    near = F.concat(span["left"], F.lit(" "), span["right"])

    def vote(holds: Column) -> Column:
        return F.when(holds, "+").otherwise("-")

    form = span["sure"] | F.when(_by_kind(span["kind"], lambda k: F.lit(k.name == "card")), passes_luhn(span["value"])).otherwise(True)
    known = _by_kind(span["kind"], lambda k: span["value"].rlike(k.known))
    cue = F.when(near.rlike(_NOT_PERSONAL), "-").when(_by_kind(span["kind"], lambda k: near.rlike(k.cue)), "+").otherwise("0")
    glued = span["left"].rlike(r"[\p{L}\p{N}_=/]$") | span["right"].rlike(r"^[\p{L}\p{N}_=/]")
    return F.concat(span["kind"].cast("string"), vote(form), vote(known), cue, vote(~glued))


def features(span: Column) -> Column:
    """What the classifier looks at, hashed: each vote, the shape of the value, and the words on both sides."""
    shape = F.regexp_replace(F.regexp_replace(F.left(span["value"], F.lit(_CONTEXT)), "[A-Za-z]+", "a"), "[0-9]", "9")
    before, after = F.regexp_extract(span["left"], r"(\p{L}+)\P{L}*$", 1), F.regexp_extract(span["right"], r"^\P{L}*(\p{L}+)", 1)
    named = [F.concat(F.lit(f"vote {i} "), F.substring(span["votes"], i + 1, 1)) for i in range(1, 5)]
    named += [F.concat(F.lit(name), value) for name, value in (("shape ", shape), ("before ", F.lower(before)), ("after ", F.lower(after)))]
    return F.array(*[F.pmod(F.xxhash64(span["kind"], f), F.lit(_BUCKETS)) for f in named])


@dataclass(frozen=True)
class Reliability:
    """What the votes of one kind say: how common personal data is among candidates, and how often each labeler is right
    about candidates that are and that aren't personal."""

    share: float
    hits: tuple[float, ...]
    rejections: tuple[float, ...]

    def probability(self, pattern: str) -> float:
        yes, no = self.share, 1 - self.share
        for vote, hit, reject in zip(pattern, self.hits, self.rejections):
            if vote != "0":
                yes *= hit if vote == "+" else 1 - hit
                no *= 1 - reject if vote == "+" else reject
        return yes / (yes + no)


def estimate_reliability(counts: dict[str, int]) -> Reliability:
    """Expectation-maximisation over vote patterns and their counts.

    It starts from labelers that are right four times in five, and this belief weighs as much as five candidates. So the outcome is
    defined for few or no candidates, and the two classes can't change places.
    """
    labelers = range(4)
    model = Reliability(0.5, (0.8,) * 4, (0.8,) * 4)
    for _ in range(_ROUNDS):
        weighted = [(pattern, n * model.probability(pattern), n) for pattern, n in sorted(counts.items())]
        yes = sum(w for _, w, _ in weighted)

        def right(i: int, sign: str, weight: Callable[[float, int], float]) -> float:
            voted = [(p[i], weight(w, n)) for p, w, n in weighted if p[i] != "0"]
            return (4 + sum(w for v, w in voted if v == sign)) / (5 + sum(w for _, w in voted))

        hits = tuple(right(i, "+", lambda w, _: w) for i in labelers)
        rejections = tuple(right(i, "-", lambda w, n: n - w) for i in labelers)
        model = Reliability((1 + yes) / (2 + sum(counts.values())), hits, rejections)
    return model


@dataclass(frozen=True)
class SpanClassifier:
    """Naive Bayes: the log-odds of each kind and the weight of each hashed feature."""

    prior: tuple[float, ...]
    weights: tuple[float, ...]

    def probability(self, span: Column) -> Column:
        # Written as JSON, the table is one constant of the plan.
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        prior = F.from_json(F.lit(json.dumps(self.prior)), "array<double>")
        odds = F.aggregate(features(span), prior[span["kind"]], lambda total, f: total + weights[f.cast("int")])
        return 1 / (1 + F.exp(-odds))


def train_classifier(found: DataFrame) -> SpanClassifier:
    """Learn from all candidates in ``spans``, without labels: reliabilities from votes, and from these the weights."""
    spans = found.select(F.explode("spans").alias("s"))
    patterns = {r["votes"]: r["count"] for r in spans.groupBy("s.votes").count().collect()}
    likely, prior = {}, []
    for i in range(len(KINDS)):
        counts = {p[1:]: n for p, n in patterns.items() if p[0] == str(i)}
        model = estimate_reliability(counts)
        likely |= {f"{i}{p}": model.probability(p) for p in counts}
        yes = sum(n * model.probability(p) for p, n in counts.items())
        prior.append((yes, sum(counts.values()) - yes))
    probability = F.from_json(F.lit(json.dumps(likely)), "map<string,double>")[F.col("s.votes")]
    told = spans.select(F.col("s.kind").alias("kind"), probability.alias("p"), F.explode(features(F.col("s"))).alias("f"))
    weights = [0.0] * _BUCKETS
    for r in told.groupBy("f").agg(F.max("kind").alias("kind"), F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect():
        yes, no = prior[r["kind"]]
        weights[r["f"]] = math.log((r["yes"] + 1) / (yes + 2)) - math.log((r["no"] + 1) / (no + 2))
    return SpanClassifier(tuple(math.log((yes + 1) / (no + 1)) for yes, no in prior), tuple(weights))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Per row, its id and ``spans``: an array of ``kind``, ``start``, ``end``, ``value`` and ``sure``, by kind and place.

    Places count code points from 0, the end excluded. ``sure`` spans match a strict pattern and its check; the others were added
    by the classifier. Null and empty texts have no spans; a repeated row gives its spans again; other columns are left out. An
    empty table gives an empty result.
    """
    text = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    voted = lambda s: s.withField("votes", votes(s))
    spans = F.transform(F.concat(*[candidates(F.col("text"), i) for i in range(len(KINDS))]), voted)
    found = stored(with_value(text, "spans", spans).drop("text"), "personal-data")
    classifier = train_classifier(found)
    kept = F.filter("spans", lambda s: s["sure"] | (classifier.probability(s) >= min_probability))
    shown = F.transform(kept, lambda s: F.struct(s["kind"], s["start"], s["end"], s["value"], s["sure"]))
    name = F.array(*[F.lit(k.name) for k in KINDS])
    named = F.transform(F.array_sort(shown), lambda s: s.withField("kind", name[s["kind"]]))
    return found.select(id_col, named.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind, start and end joined by colons, spans by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
