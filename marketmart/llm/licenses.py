"""Licence notices in texts, by the Dice coefficient over word bigrams.

A notice may stand anywhere: in a line of its own, inside a longer one, or wrapped over several. So stretches of words are compared
with the templates, wherever they stand. Two sets of ``a`` and ``b`` bigrams cannot reach a Dice coefficient of ``t`` unless ``a`` lies
between ``b * t / (2 - t)`` and ``b * (2 - t) / t``, and they share at least ``b * t / (2 - t)``. Texts that share fewer with a template
are passed over, and so are places with fewer within the longest stretch. A stretch that begins or ends with a bigram that the template
doesn't have is never better than without it, so only those between two shared bigrams are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm.license_templates import LICENSE_TEMPLATES
from marketmart.llm.storage import let, with_value

MIN_DICE = 0.8


def _pieces(text: Column) -> Column:
    """The words of a text, each with what separates it from the next one."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]++[^\p{L}\p{N}]*+"), F.lit(0))


def word_list(text: Column) -> Column:
    """The lower-case words of a text; everything but letters and digits separates."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]++"), F.lit(0)), F.lower)


def bigrams(words: Column) -> Column:
    """The pairs of neighbouring words in their order, as 64-bit hashes."""
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def template_table(spark: SparkSession, templates: dict[str, tuple[str, ...]], min_dice: float) -> tuple[Column, Column]:
    """The templates as an array to be used inside an expression, and all their bigrams.

    Of each template: ``license``; ``grams``, its different bigrams; ``least``, how many of them a notice has at least;
    ``longest``, the most bigrams of a notice.
    """
    rows = spark.createDataFrame([(name, text) for name, texts in templates.items() for text in texts], "license string, text string")
    found = rows.select("license", bigrams(word_list(F.col("text"))).alias("grams")).where(F.size("grams") > 0).collect()
    if not found:
        raise ValueError("no licence template of two words or more")
    share, table = min_dice / (2 - min_dice), []
    for r in found:
        grams = sorted(set(r["grams"]))
        least, longest = max(math.ceil(len(grams) * share - 1e-9), 1), math.floor(len(r["grams"]) / share + 1e-9)
        table.append(F.struct(F.lit(r["license"]).alias("license"), F.lit(grams).alias("grams"), F.lit(least).alias("least"), F.lit(longest).alias("longest")))
    return F.array(*table), F.lit(sorted({g for r in found for g in r["grams"]}))


def _stretches(grams: Column, template: Column, min_dice: float) -> Column:
    """All stretches of a text's bigrams that reach ``min_dice`` with a template, the best first in sorting order."""
    placed = F.transform(grams, lambda g, i: F.struct(i.alias("at"), g.alias("gram")))
    shared = F.transform(F.filter(placed, lambda p: F.array_contains(template["grams"], p["gram"])), lambda p: p["at"])
    least, longest = template["least"], template["longest"]

    def compared(first: Column, last: Column) -> Column:
        def scored(own: Column) -> Column:
            common = F.size(F.array_intersect(own, template["grams"]))
            dice = 2.0 * common / (F.size(own) + F.size(template["grams"]))
            return F.struct((-common).alias("common"), (-dice).alias("dice"), template["license"].alias("license"), first.alias("first"), last.alias("last"))

        return let(F.array_distinct(F.slice(grams, first + 1, last - first + 1)), scored)

    def from_first(at: Column, i: Column) -> Column:
        ends = F.filter(F.slice(at, i + least, longest), lambda last: last - at[i] < longest)
        return F.filter(F.transform(ends, lambda last: compared(at[i], last)), lambda s: s["dice"] <= -min_dice)

    def from_all(at: Column) -> Column:
        # Where the least number of shared bigrams doesn't fit into the longest stretch, nothing begins.
        begins = F.filter(F.transform(at, lambda _, i: i), lambda i: F.get(at, i + least - 1) - at[i] < longest)
        return F.flatten(F.transform(begins, lambda i: from_first(at, i)))

    return let(shared, from_all)


def _apart(stretches: Column) -> Column:
    """The best stretch, the best of those that have no word in common with it, and so on."""

    def add(kept: Column, s: Column) -> Column:
        meets = F.exists(kept, lambda k: (k["first"] <= s["last"] + 1) & (s["first"] <= k["last"] + 1))
        return F.when(meets, kept).otherwise(F.concat(kept, F.array(s)))

    return F.aggregate(F.array_sort(stretches), F.filter(stretches, lambda _: F.lit(False)), add)


def scan_licenses(
    docs: DataFrame,
    templates: dict[str, tuple[str, ...]] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """One row for each notice in a text: the id, ``license``, ``dice`` and the ``notice`` found, from its first word on.

    A notice is a stretch of words that reaches ``min_dice`` with a template. Of stretches that overlap, the one with most bigrams in
    common with its template counts, of equal ones that with the higher coefficient, then the first licence by name. Texts without a
    match, null and empty ones included, give no row; a repeated row gives its matches again. Other columns are left out.
    """
    templates = LICENSE_TEMPLATES if templates is None else templates
    if not templates:
        raise ValueError("no licence templates")
    table, all_grams = template_table(docs.sparkSession, templates, min_dice)
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    grams = with_value(texts, "grams", bigrams(word_list(F.col("text"))))
    known = with_value(grams, "known", F.array_intersect("grams", all_grams)).where(F.size("known") > 0)
    near = F.filter(table, lambda t: F.size(F.array_intersect(F.col("known"), t["grams"])) >= t["least"])
    near = with_value(known, "near", near).where(F.size("near") > 0)
    stretches = with_value(near, "stretches", F.flatten(F.transform("near", lambda t: _stretches(F.col("grams"), t, min_dice))))
    found = with_value(stretches.where(F.size("stretches") > 0), "pieces", _pieces(F.col("text")))
    found = found.select(id_col, "pieces", F.explode(_apart(F.col("stretches"))).alias("s"))
    notice = F.array_join(F.slice("pieces", F.col("s.first") + 1, F.col("s.last") - F.col("s.first") + 2), "")
    return found.select(id_col, "s.license", (-F.col("s.dice")).alias("dice"), F.regexp_replace(notice, r"\s+$", "").alias("notice"))
