"""Document fingerprints as Merkle trees, so that equal roots mean equal texts and differing branches show where texts differ.

A text is cut into sections at blank lines, sections into paragraphs at line ends, and paragraphs into runs of words. A run ends with
a word that ends in punctuation or in y, so a word put in or taken out changes the run it stands in and leaves the later ones alone.
The fingerprint writes the tree out::

    root/section/section...    section: hash;paragraph;paragraph...    paragraph: hash.run.run...

The root is an MD5 of everything below it; the other hashes are short. Fingerprints are compared from the top: what lies below equal
sections is not looked at, nor what lies below equal paragraphs of the other sections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.llm.storage import let

RUN_WORDS = 16
_MAX_BUCKETS = 4096
_ROWS_PER_BUCKET = 2_000


def fingerprint(text: Column, run_words: int = RUN_WORDS) -> Column:
    """The fingerprint of a text, with at most ``run_words`` words to a run; a null text is an empty one.

    Nothing is left out between the parts, so texts that differ anywhere, white space included, have different roots.
    """
    run = F.lit(rf"\s*+(?=\S)(?:\S++(?<![\p{{P}}y])\s++){{0,{run_words - 1}}}+(?:\S++\s*+)?|\s++")

    def paragraph(part: Column) -> Column:
        runs = F.transform(F.regexp_extract_all(part, run, F.lit(0)), lambda r: F.lpad(F.lower(F.hex(F.crc32(r.cast("binary")))), 8, "0"))
        return F.struct(F.md5(part).alias("hash"), F.array_join(runs, ".").alias("below"))

    def parent(nodes: Column, own: str, below: str) -> Column:
        parts = F.transform(nodes, lambda n: F.concat(F.left(n["hash"], F.lit(8)), F.lit(below), n["below"]))
        return F.struct(F.md5(F.array_join(nodes["hash"], "")).alias("hash"), F.array_join(parts, own).alias("below"))

    def section(part: Column) -> Column:
        return let(F.transform(F.split(part, r"(?<=\n)(?!\z)"), paragraph), lambda nodes: parent(nodes, ";", "."))

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), r"(?<=\n)(?=\n)"), section)
    return let(let(sections, lambda nodes: parent(nodes, "/", ";")), lambda root: F.concat_ws("/", root["hash"], root["below"]))


def _children(node: Column, separator: str) -> Column:
    parts = F.split(node, separator)
    return F.slice(parts, F.lit(2), F.size(parts))


def _below(nodes: Column, separator: str) -> Column:
    return F.flatten(F.transform(nodes, lambda node: _children(node, separator)))


def _differing(a: Column, b: Column) -> Column:
    """The nodes of each side that the other lacks."""
    return F.struct(F.array_except(a, b).alias("a"), F.array_except(b, a).alias("b"))


def _differing_runs(sections: Column) -> Column:
    """The different runs below differing sections that the other side lacks there."""
    paragraphs = let(sections, lambda s: _differing(_below(s["a"], ";"), _below(s["b"], ";")))
    return let(paragraphs, lambda p: _differing(_below(p["a"], r"\."), _below(p["b"], r"\.")))


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints have in common, from 0 to 1: the share of different runs that is left when those that differ are taken off.

    1 if the roots agree; texts that only differ in the order or number of equal parts can reach 1 too.
    """
    sections = F.struct(_children(a, "/").alias("a"), _children(b, "/").alias("b"))

    def compared(s: Column) -> Column:
        changed = let(_differing_runs(_differing(s["a"], s["b"])), lambda r: F.greatest(F.size(r["a"]), F.size(r["b"])))
        runs = [F.size(F.array_distinct(_below(_below(s[side], ";"), r"\."))) for side in "ab"]
        return 1 - changed / F.greatest(*runs)

    return F.when(F.left(a, F.lit(32)) == F.left(b, F.lit(32)), F.lit(1.0)).otherwise(let(sections, compared))


def changed_branches(before: Column, after: Column) -> Column:
    """Where the text of the fingerprint ``after`` differs from that of ``before``: its paragraphs that have no equal in the sections that changed.

    An array of ``section`` and ``paragraph`` (within the section), both from 0, and ``runs``, the places from 0 of the runs that are new in it;
    none if the paragraph only lost some. Paragraphs that were taken out as a whole are found with the arguments exchanged. The time grows with
    the number of branches times that of changed ones.
    """

    def located(sections: Column) -> Column:
        changed = _differing(_children(before, "/"), sections)

        def paragraphs_of(c: Column) -> Column:
            return let(_differing(_below(c["a"], ";"), _below(c["b"], ";")), lambda p: from_paragraphs(c["b"], p))

        def from_paragraphs(new_sections: Column, p: Column) -> Column:
            return let(_differing(_below(p["a"], r"\."), _below(p["b"], r"\.")), lambda r: places(new_sections, p["b"], r["b"]))

        def places(new_sections: Column, new_paragraphs: Column, new_runs: Column) -> Column:
            def in_section(node: Column, i: Column) -> Column:
                found = F.transform(_children(node, ";"), lambda n, j: F.struct(i.alias("section"), j.alias("paragraph"), n.alias("node")))
                return F.when(F.array_contains(new_sections, node), F.filter(found, lambda f: F.array_contains(new_paragraphs, f["node"])))

            def runs(node: Column) -> Column:
                placed = F.transform(_children(node, r"\."), lambda r, k: F.when(F.array_contains(new_runs, r), k))
                return F.array_compact(placed)

            found = F.flatten(F.array_compact(F.transform(sections, in_section)))
            return F.transform(found, lambda f: F.struct(f["section"].alias("section"), f["paragraph"].alias("paragraph"), runs(f["node"]).alias("runs")))

        return let(changed, paragraphs_of)

    return let(_children(after, "/"), located)


def with_next(rows: DataFrame, order_col: str, column: str, next_col: str, keys: DataFrame | None = None) -> DataFrame:
    """Add the value of ``column`` in the next row by ``order_col`` (a whole number; null first); the last row gets the first row's.

    Rows are dealt into buckets that follow each other in order and hold about as many rows each, so no task sorts the table.
    The first row of each bucket is also sent to the bucket before it. ``keys`` may give ``order_col`` of the same rows where that is
    cheaper to read. Rows with equal ``order_col`` follow each other in no given order.
    """
    value, keys = F.col(order_col), rows if keys is None else keys
    n_buckets = min(keys.count() // _ROWS_PER_BUCKET + 1, _MAX_BUCKETS)
    quantiles = keys.approxQuantile(order_col, [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets) if n_buckets > 1 else []
    borders = sorted({min(int(q), (1 << 63) - 1) for q in quantiles})
    bucket = F.lit(0)
    if borders:
        # The number of borders up to the value, by halving steps.
        listed = F.split(F.lit(",".join(map(str, borders))), ",").cast("array<bigint>")
        steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(borders).bit_length()))])
        bucket = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(listed, at + step - 1) <= value, at + step).otherwise(at))
    dealt = rows.withColumn("_bucket", bucket).withColumn("_last", F.lit(False))
    firsts = [tuple(r) for r in keys.groupBy(bucket.alias("_bucket")).agg(F.min(F.struct(value.isNotNull(), value)).alias("f")).select("_bucket", "f.*").orderBy("_bucket").collect()]
    if not firsts:
        return rows.withColumn(next_col, F.col(column))
    before = [(firsts[i][2], firsts[i - 1][0]) for i in range(len(firsts))]
    targets = rows.sparkSession.createDataFrame(before, "_first bigint, _target int")  # one row per bucket
    copies = (
        rows.join(F.broadcast(targets), value.eqNullSafe(F.col("_first")))
        .select(*rows.columns, F.col("_target").alias("_bucket"), F.lit(True).alias("_last"))
    )
    order = Window.partitionBy("_bucket").orderBy("_last", value)
    return dealt.unionByName(copies).withColumn(next_col, F.lead(column).over(order)).where(~F.col("_last")).drop("_bucket", "_last")
