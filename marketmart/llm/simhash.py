"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits are linked.

Candidates come from the pigeonring principle. The fingerprint is cut into ``m = max_bits + 1`` segments, seen as a
ring. If two fingerprints differ in at most ``max_bits`` bits, then from some segment on every chain of 1, 2, 3, ...
consecutive segments stays within its share of that budget: no difference in the first segment, at most one in the
first two, at most two in the first three. Such a chain has enough untouched bits to look pairs up by equality:

* the first two segments agree, or
* the first agrees, and one half each of the second and of the third.

Candidates that share such a key are held against the budgets of the chain and then against the full distance.

Copies are folded into one fingerprint first, so thousands of equal texts cost one row. A key that very many different
fingerprints share would still give a pair for every two of them. Those fingerprints are linked another way, with work in
proportion to their number: each lists the 64-bit words around it, and all that list a word are linked through one of them
that lies nearest to it.

All tables here grow with the documents, but a few MB of their files hold very many rows. The joins are therefore marked to
sort both sides, so that Spark doesn't take one for small enough to go through the driver.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.llm.components import connected_components
from marketmart.llm.storage import stored
from marketmart.llm.texts import slices

BITS = 64
SHARED_BY_MANY = 100

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles, A-Z read as a-z: a bit is set if it is set in over half the hashes.

    Words are runs without ASCII white space. A text of fewer words is one shingle; without words it is 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(_hash, map(b" ".join, shingles)), dtype=np.uint64)
    # Bit counts of up to 255 hashes at a time fit in bytes.
    counts = np.zeros(BITS, dtype=np.int64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    for start in range(0, len(bits), 255):
        counts += bits[start : start + 255].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(texts: Column, shingle_words: int = 3) -> Column:
    """:func:`fingerprint` of each text as a signed 64-bit integer; a null text has no words."""

    @F.arrow_udf("bigint")
    def of(column: pa.Array) -> pa.Array:
        found = [fingerprint(t or "", shingle_words) for part in slices(column) for t in part.to_pylist()]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return of(texts)


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _segments(n: int) -> list[int]:
    """Masks of ``n`` runs of bits, as equal in length as can be, that make up the whole word."""
    borders = [BITS * i // n for i in range(n + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(borders, borders[1:])]


def _halves(mask: int) -> list[int]:
    low = mask & -mask
    half = low * ((1 << (mask.bit_count() // 2)) - 1)
    return [half, mask ^ half]


def ring_keys(max_bits: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """For each way to look pairs up: the bits that must agree, and the chain's (mask, most differences) to check."""
    ring = _segments(max_bits + 1)
    n, keys = len(ring), []
    for start in range(n):
        chain, budgets = 0, []
        for length in range(1, n + 1):
            chain |= ring[(start + length - 1) % n]
            budgets.append((chain, length * max_bits // n))
        first, second = ring[start], ring[(start + 1) % n]
        if n == 2:
            exact = [first | half for half in _halves(second)]
        elif n > 2:
            exact = [first | second] + [first | b | c for b in _halves(second) for c in _halves(ring[(start + 2) % n])]
        else:
            exact = []  # no bit may differ: copies are already one fingerprint
        keys += [(mask, budgets) for mask in exact]
    return keys


def _differences(mask: int | None = None) -> Column:
    x = F.col("a").bitwiseXOR(F.col("b"))
    return F.bit_count(x if mask is None else x.bitwiseAND(F.lit(_signed(mask))))


def near_links(distinct: DataFrame, max_bits: int, shared_by_many: int = SHARED_BY_MANY) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints in column ``fp`` which differ in up to ``max_bits`` bits.

    ``fp`` holds no value twice. Every link is within the distance. Fingerprints within it are linked directly or,
    where many share a key, through others.
    """
    ways = ring_keys(max_bits)
    if not ways:
        return distinct.select(F.col("fp").alias("a"), F.col("fp").alias("b")).where(F.lit(False))
    keys = F.array(*[F.struct(F.lit(i).alias("way"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bits")) for i, (m, _) in enumerate(ways)])
    keyed = distinct.select("fp", F.explode(keys).alias("key")).select("fp", "key.way", "key.bits")
    sizes = keyed.groupBy("way", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(keyed.join(sizes.hint("merge"), ["way", "bits"]), "simhash-keys")

    few = shared.where(F.col("n") <= shared_by_many)
    within = F.lit(False)
    for i, (_, budgets) in enumerate(ways):
        chain = F.col("way") == i
        for mask, most in budgets[1:]:
            chain = chain & (_differences(mask) <= most)
        within = within | chain
    left, right = few.select("way", "bits", F.col("fp").alias("a")), few.select("way", "bits", F.col("fp").alias("b"))
    pairs = (
        left.join(right.hint("merge"), ["way", "bits"])
        .where((F.col("a") < F.col("b")) & within & (_differences() <= max_bits))
        .select("a", "b")
        .distinct()
    )
    many = shared.where(F.col("n") > shared_by_many).select("fp").distinct()
    return pairs.unionByName(crowd_links(many, max_bits)) if many.take(1) else pairs


def crowd_links(crowd: DataFrame, max_bits: int) -> DataFrame:
    """Links like those of :func:`near_links`, in number proportional to the fingerprints however close they lie.

    Two fingerprints within ``max_bits`` have a word between them, at most half of that from one and the rest from
    the other. All that list a word are linked to one that is at most half away from it.
    """
    near = max_bits // 2
    flips = [(sum(1 << i for i in bits), n) for n in range(max_bits - near + 1) for bits in combinations(range(BITS), n)]
    close = F.lit([_signed(f) for f, n in flips if n <= near])
    far = F.lit([_signed(f) for f, n in flips if n > near])
    words = crowd.select("fp", F.explode(close).alias("flip"), F.lit(True).alias("close")).unionByName(
        crowd.select("fp", F.explode(far).alias("flip"), F.lit(False).alias("close"))
    )
    words = words.select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("word"), "close")
    hubs = words.groupBy("word").agg(F.min(F.when(F.col("close"), F.col("fp"))).alias("hub"), F.count(F.lit(1)).alias("n"))
    linked = words.join(hubs.where("n > 1 and hub is not null").hint("merge"), "word").where("fp != hub")
    return linked.select(F.least("fp", "hub").alias("a"), F.greatest("fp", "hub").alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (64-bit integer) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits. ``component_id`` is the smallest
    id that links lead to, the document's own included. Null texts and texts without words have fingerprint 0 and
    are linked like any others. A null id counts as larger than all; a group in which all ids are null has a null
    ``component_id``. Other columns are left out.
    """
    marked = stored(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("fp")), "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.select("fp"), max_bits))
    rooted = distinct.join(groups.withColumnRenamed("node", "fp").hint("merge"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.select("fp", "root").join(smallest.hint("merge"), "root").select("fp", "component_id")
    return marked.join(named.hint("merge"), "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")
