"""Arrow-level text helpers that several operators share: bounded slices, word hashes, bounded samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1_000_000

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
# Letters, digits and every byte of a multi-byte character belong to words; other ASCII separates them.
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_NOT_BLANK = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
_ASCII_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after the other, and the ``len(texts) + 1`` offsets between them. Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    values = texts.buffers()[2]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of the texts with at most ``max_bytes`` each, or a single longer text."""
    _, offsets = utf8(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield texts.slice(start, end - start)
        start = end


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every lower-cased word and, beside it, the number of the text it stands in.

    A word is a run of letters and digits; punctuation and white space only separate. A word's hash is
    the same wherever it stands, so hashes of different tables can be compared.
    """
    hashes, owner = stem_hashes(texts, ())
    return hashes[0], owner


def run_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`word_hashes` for runs without ASCII white space, with only A-Z read as a-z."""
    data, offsets = utf8(texts)
    hashes, owner = _hash_runs(_ASCII_LOWER[data], offsets, _NOT_BLANK[data], ())
    return hashes[0], owner


def stem_hashes(texts: pa.Array, stems: tuple[int, ...]) -> tuple[list[np.ndarray], np.ndarray]:
    """:func:`word_hashes`, and for each number in ``stems`` a list of hashes of as many first bytes of the words."""
    data, offsets = utf8(pc.utf8_lower(texts))
    return _hash_runs(data, offsets, _WORD_BYTE[data], stems)


def _hash_runs(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, stems: tuple[int, ...]) -> tuple[list[np.ndarray], np.ndarray]:
    # Words also begin and end at the borders of texts.
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    first = in_word & border[:-1]
    first[1:] |= in_word[1:] & ~in_word[:-1]
    last = in_word & border[1:]
    last[:-1] |= in_word[:-1] & ~in_word[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_MULTIPLIER, len(data)), out=sums[1:])
    scale, out = _powers(_INVERSE, len(data))[starts], []
    for n in (0, *stems):
        until = np.minimum(starts + n, ends) if n else ends
        hashes = (sums[until] - sums[starts]) * scale + np.uint64(n)
        hashes ^= hashes >> np.uint64(31)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(29)
        out.append(hashes)
    return out, np.searchsorted(offsets, starts, side="right") - 1


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, chosen by a hash of ``key``: the same rows however the table is partitioned."""
    return df.orderBy(F.xxhash64(key), key).limit(rows)
