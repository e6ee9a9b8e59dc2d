"""Languages by hyperdimensional profiles of letter triples.

Every letter has a fixed random vector of +1 and -1. A triple's vector binds those of its letters, each rotated by its
place, by multiplication; a text's profile bundles the vectors of all its triples by addition. A language's prototype
is the sum of its example texts' profiles, each scaled to length 1. A text gets the language whose
prototype has the largest cosine with its profile.

Upper and lower case are one letter; everything that is not a letter is a gap, and gaps count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmart.llm.texts import bounded_sample, slices

DIMENSIONS = 1024
SAMPLE_TEXTS = 8_000
UNDETERMINED = "und"
# Letters are told apart by their code point modulo this number; neighbouring letters of a script never meet.
_LETTERS = 255


@lru_cache(maxsize=1)
def _letter_of() -> np.ndarray:
    """For each code point the number of its letter from 1, or 0 for a gap."""
    return np.array([i % _LETTERS + 1 if chr(i).isalpha() else 0 for i in range(0x110000)], dtype=np.uint8)


@lru_cache(maxsize=1)
def _placed_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = np.random.default_rng(7).integers(0, 2, (_LETTERS + 1, DIMENSIONS), dtype=np.int8) * 2 - 1
    return np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors


def profiles(texts: pa.Array) -> np.ndarray:
    """One row per text: its profile, scaled to length 1; all 0 if it has no letter."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    strings = pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()
    lengths = np.array([len(s) for s in strings], dtype=np.int64)
    # A gap before and after each text.
    letters = _letter_of()[np.frombuffer((" " + " ".join(strings) + " ").encode("utf-32-le", "replace"), np.uint32)]
    owner = np.repeat(np.arange(len(strings)), lengths + 1)
    owner = np.append(owner, len(strings) - 1)
    kept = letters > 0
    kept[1:] |= letters[:-1] > 0
    kept[0] = True
    letters, owner = letters[kept].astype(np.int64), owner[kept]
    if len(letters) < 3:
        return out
    triples = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    within = letters[1:-1] > 0
    keys, counts = np.unique(owner[1:-1][within] << 24 | triples[within], return_counts=True)
    triples, place = np.unique(keys & 0xFFFFFF, return_inverse=True)
    first, second, third = _placed_vectors()
    vectors = first[triples >> 16] * second[triples >> 8 & 0xFF] * third[triples & 0xFF]
    borders = np.searchsorted(keys >> 24, np.arange(len(strings) + 1))
    for i, (a, b) in enumerate(zip(borders, borders[1:])):
        if b > a:
            profile = counts[a:b].astype(np.float32) @ vectors[place[a:b]].astype(np.float32)
            out[i] = profile / max(np.linalg.norm(profile), 1e-9)
    return out


def fit_languages(
    examples: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_texts: int = SAMPLE_TEXTS
) -> dict[str, np.ndarray]:
    """The prototype of each language in ``lang_col``, from at most ``sample_texts`` examples chosen by a hash of the id.

    Rows with a null id, text or language are not used.
    """
    rows = examples.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    ids = bounded_sample(rows.select("id").distinct(), "id", sample_texts)
    sample = rows.join(F.broadcast(ids), "id").select("lang", "text")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, at = batch["lang"].to_pylist(), 0
            for part in slices(batch["text"]):
                for lang, profile in zip(langs[at:], profiles(part)):
                    sums[lang] = sums.get(lang, 0) + profile.astype(np.float64)
                at += len(part)
        if sums:
            vectors = pa.array([v.tobytes() for v in sums.values()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), vectors], names=["lang", "vector"])

    prototypes: dict[str, np.ndarray] = {}
    # At most one row per language and task, and no more than the sample has texts.
    for row in sample.mapInArrow(bundle, "lang string, vector binary").collect():
        prototypes[row["lang"]] = prototypes.get(row["lang"], 0) + np.frombuffer(row["vector"])
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in sorted(prototypes.items())}


def language(texts: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """``lang`` and ``score`` of each text: the nearest prototype and its cosine, from 0 to 1.

    Texts without any letter, null and empty ones included, are ``und`` with score 0; so are all texts if there is no
    prototype. Of equally near languages the first by name is taken.
    """
    names = np.array([*prototypes, UNDETERMINED], dtype=object)
    matrix = np.stack([*prototypes.values(), np.zeros(DIMENSIONS)]).astype(np.float32)

    @F.arrow_udf("lang string, score double")
    def nearest(column: pa.Array) -> pa.Array:
        langs, scores = [], [np.zeros(0)]
        for part in slices(column):
            found = profiles(part)
            cosines = found @ matrix[:-1].T if len(matrix) > 1 else np.zeros((len(part), 1), np.float32)
            best = cosines.argmax(axis=1)
            langs.append(names[np.where(found.any(axis=1), best, len(names) - 1)])
            scores.append(np.clip(cosines.max(axis=1), 0, 1).astype(np.float64))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, object), *langs]), pa.string()), pa.array(np.concatenate(scores))], ["lang", "score"]
        )

    return nearest(texts)
