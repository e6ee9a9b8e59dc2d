"""Benchmark passages in training texts, found by spaced seeds and checked word by word.

A spaced seed is a mask such as ``1101100111``: it hashes the words under its ones and skips those under its zeros, so
a passage with a changed word still gives the same hash at places where that word falls on a zero. Hashes of the
benchmark's items meet those of the documents; each hit fixes how an item would lie over the document, and there the
words are compared one with one.

An item counts as found where a stretch of its words, ``overlap_words`` long or all of a shorter item, agrees with the
document in at least ``min_match`` of the words. Items too short for a mask are found where all their words stand in a row.

The benchmark's hashes are joined inside the tasks that read the documents, so no text is shuffled. Items are sent in
blocks of bounded size; a larger benchmark takes more blocks, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from marketmart.llm.texts import slices, word_hashes

MASKS = ("11011011", "1110010111", "110100110011")
OVERLAP_WORDS = 20
MIN_MATCH = 0.8
WORDS_PER_BLOCK = 2_000_000
_FILTER_BITS = 22
# Masks without gaps for the items that are shorter than any other mask.
_SHORT_MASKS = tuple("1" * n for n in range(1, min(map(len, MASKS))))
_WORDS_COMPARED = 1 << 22


class Seeds(NamedTuple):
    """The seed hashes of one mask in a block of items.

    ``values`` are the distinct hashes. Each occurrence has a key, made of its hash's number and that of the hash one word before
    it, and the place it comes from; both are sorted by key.
    """

    mask: str
    values: np.ndarray
    keys: np.ndarray
    places: np.ndarray


class SeedIndex(NamedTuple):
    """A block of benchmark items: their words, where each begins, and the seeds of each mask."""

    item_ids: list
    words: np.ndarray
    starts: np.ndarray
    seeds: tuple[Seeds, ...]


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the words under the mask at every place where the whole mask fits."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    factors = np.random.default_rng(len(mask)).integers(1, 1 << 62, len(mask), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    total = np.zeros(n, np.uint64)
    for at in (i for i, bit in enumerate(mask) if bit == "1"):
        total += words[at : at + n] * factors[at]
    return total ^ (total >> np.uint64(32))


def _whole(owner: np.ndarray, mask: str) -> np.ndarray:
    """Places at which the mask lies within one text."""
    n = len(owner) - len(mask) + 1
    return owner[:n] == owner[len(mask) - 1 :] if n > 0 else np.zeros(0, bool)


def _numbers(values: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each hash in the sorted ``values``, from 1; 0 for those that are not there."""
    at = np.minimum(np.searchsorted(values, hashes), len(values) - 1)
    return np.where(values[at] == hashes, at + 1, 0)


def _keys(numbers: np.ndarray, before: np.ndarray, kinds: int) -> np.ndarray:
    return numbers * np.int64(kinds + 2) + before


def index_items(item_ids: list, texts: list[str | None], masks: tuple[str, ...] = MASKS) -> SeedIndex:
    words, owner = word_hashes(pa.array(texts, pa.string()))
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    lengths, seeds = np.diff(starts), []
    for mask in (*_SHORT_MASKS, *masks):
        fits = _whole(owner, mask)
        if mask in _SHORT_MASKS:
            fits = fits & (lengths[owner[: len(fits)]] == len(mask))
        at = np.flatnonzero(fits)
        if not len(at):
            continue
        hashes = seed_hashes(words, mask)
        values = np.unique(hashes[at])
        before = np.where(at > starts[owner[at]], _numbers(values, hashes[np.maximum(at - 1, 0)]), 0)
        keys = _keys(_numbers(values, hashes[at]), before, len(values))
        order = np.argsort(keys, kind="stable")
        seeds.append(Seeds(mask, values, keys[order], at[order]))
    return SeedIndex(item_ids, words, starts, tuple(seeds))


def _pairs(index: SeedIndex, owner: np.ndarray, at: np.ndarray, places: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The distinct alignments of the texts' places ``at`` with the items' places from ``low`` to ``high``, as one number each.

    The number is made of the item, the text, and the item's start, which may lie before the text's.
    """
    counts = high - low
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    place = places[np.repeat(low, counts) + within]
    item = np.searchsorted(index.starts, place, side="right") - 1
    repeated = np.repeat(at, counts)
    start = repeated - (place - index.starts[item]) + len(index.words)
    return np.unique((item * (owner[-1] + 1) + owner[repeated]) * np.int64(len(owner) + len(index.words)) + start)


def _alignments(index: SeedIndex, words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Distinct (text, item, place), by item, for every shared seed hash: the item's first word would lie on the place.

    Where the hashes one word before agree as well, they give the same alignment, and the pair is passed over. So texts and items
    that repeat a word or a phrase meet about once per word, not once per pair of words.
    """
    shift = np.uint64(64 - _FILTER_BITS)
    found = [np.zeros(0, np.int64)]
    for mask, values, keys, places in index.seeds:
        hashes = seed_hashes(words, mask)
        listed = np.zeros(1 << _FILTER_BITS, bool)
        listed[values >> shift] = True
        at = np.flatnonzero(listed[hashes >> shift] & _whole(owner, mask))
        numbers = _numbers(values, hashes[at])
        at, numbers = at[numbers > 0], numbers[numbers > 0]
        inside = (at > 0) & (owner[np.maximum(at - 1, 0)] == owner[at])
        before = np.where(inside, _numbers(values, hashes[np.maximum(at - 1, 0)]), 0)
        # A text's first hash, or one after an unknown one, continues nothing.
        before[before == 0] = len(values) + 1
        same = _keys(numbers, before, len(values))
        first, last = _keys(numbers, 0, len(values)), _keys(numbers, len(values) + 1, len(values))
        for low, high in ((np.searchsorted(keys, first), np.searchsorted(keys, same)), (np.searchsorted(keys, same, "right"), np.searchsorted(keys, last, "right"))):
            # In parts, so that many equal hashes on both sides take time, but not memory.
            part = np.cumsum(high - low) // _WORDS_COMPARED
            for cut in np.split(np.arange(len(at)), np.flatnonzero(np.diff(part)) + 1):
                found.append(_pairs(index, owner, at[cut], places, low[cut], high[cut]))
    pair, start = np.divmod(np.unique(np.concatenate(found)), np.int64(len(owner) + len(index.words)))
    item, text = np.divmod(pair, owner[-1] + 1)
    return np.stack([text, item, start - len(index.words)])


def _agreeing(words: np.ndarray, wanted: np.ndarray, starts: np.ndarray, low: np.ndarray, high: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start, the agreeing words of the item laid there, in its best stretch of ``span`` words and in all.

    Only words from ``low`` to ``high``, the text's own, count.
    """
    best, total = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    rows = max(_WORDS_COMPARED // len(wanted), 1)
    for part in range(0, len(starts), rows):
        cut = slice(part, part + rows)
        at = starts[cut, None] + np.arange(len(wanted))
        inside = (at >= low[cut, None]) & (at < high[cut, None])
        sums = np.zeros((len(at), len(wanted) + 1), np.int32)
        np.cumsum(inside & (words[np.clip(at, 0, len(words) - 1)] == wanted), axis=1, out=sums[:, 1:])
        best[cut], total[cut] = (sums[:, span:] - sums[:, :-span]).max(axis=1), sums[:, -1]
    return best, total


def find_items(
    index: SeedIndex, texts: pa.Array, overlap_words: int = OVERLAP_WORDS, min_match: float = MIN_MATCH
) -> Iterator[tuple[int, object, int]]:
    """(text number, item id, agreeing words) for every item that a text holds."""
    words, owner = word_hashes(texts)
    if not len(words):
        return
    borders = np.searchsorted(owner, np.arange(len(texts) + 1))
    text, item, start = _alignments(index, words, owner)
    order = np.argsort(item, kind="stable")
    for of_item in np.split(order, np.flatnonzero(np.diff(item[order])) + 1) if len(order) else []:
        number, own = item[of_item[0]], text[of_item]
        wanted = index.words[index.starts[number] : index.starts[number + 1]]
        span = min(len(wanted), overlap_words)
        best, total = _agreeing(words, wanted, start[of_item], borders[own], borders[own + 1], span)
        enough = best >= min_match * span
        most: dict[int, int] = {}
        for t, agreeing in zip(own[enough].tolist(), total[enough].tolist()):
            most[t] = max(most.get(t, 0), agreeing)
        for t, agreeing in most.items():
            yield t, index.item_ids[number], agreeing


def item_blocks(benchmark: DataFrame, item_col: str, text_col: str, words_per_block: int = WORDS_PER_BLOCK) -> Iterator[SeedIndex]:
    """Indexes of all items in blocks of about ``words_per_block`` words. Equal texts are one item, the smallest id."""
    items = benchmark.where(F.col(text_col).isNotNull()).groupBy(F.col(text_col).alias("text")).agg(F.min(item_col).alias("item"))
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row["item"])
        texts.append(row["text"])
        size += len(row["text"].split())
        if size >= words_per_block:
            yield index_items(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield index_items(ids, texts)


def benchmark_items(
    texts: Column, benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", words_per_block: int = WORDS_PER_BLOCK
) -> Column:
    """For each text, an array of ``item`` and ``words`` (agreeing words): the benchmark items that it holds.

    The array is empty for clean texts, among them null and empty ones. Items of fewer than 8 words are found where all their
    words stand in a row; an item of one common word is therefore found in many texts. Null items are not looked for.
    """
    item_type = benchmark.schema[item_col].dataType.simpleString()

    def search(index: SeedIndex) -> Column:
        @F.arrow_udf(f"array<struct<item:{item_type},words:int>>")
        def items_of(column: pa.Array) -> pa.Array:
            out: list[list[dict]] = []
            for part in slices(column):
                found: list[list[dict]] = [[] for _ in range(len(part))]
                for text, item, agreeing in find_items(index, part):
                    found[text].append({"item": item, "words": agreeing})
                out += found
            return pa.array(out, pa.list_(pa.struct([("item", item_arrow), ("words", pa.int32())])))

        return items_of(texts)

    item_arrow = to_arrow_type(benchmark.schema[item_col].dataType)
    found = [search(index) for index in item_blocks(benchmark, item_col, text_col, words_per_block)]
    empty = F.array().cast(f"array<struct<item:{item_type},words:int>>")
    return F.concat(*found) if found else empty
