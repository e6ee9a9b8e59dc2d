"""Byte-pair encoding with word ends, by speculation: propose tokens greedily, verify them, mend the rest.

A sequence of tokens is what byte-pair merging gives exactly if merging would keep each neighbouring pair
apart. So each new word is cut greedily into its longest vocabulary entries, all neighbouring pairs of all
new words are checked at once in numpy, and only words with a failing pair go through the merges one by one.

Words repeat, so each Python worker remembers the tokens of the words it has met, up to a fixed number. The
tokenizers library reads the file, normalises text and splits it into words.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketmart.llm.texts import slices

WORDS_KEPT = 1_000_000
_END = "</w>"
# Letters whose lower case and composed form need no library: ASCII, Latin-1 and the first Latin letters beyond.
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-į]+")
_MARKS = (".", ",")
_NEVER = np.iinfo(np.int64).max
_PREFIX = 4


def byte_letters() -> str:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    spare = iter(range(256, 512))
    return "".join(chr(b) if b in own else chr(next(spare)) for b in range(256))


class WordBpe:
    """Encoder and decoder for a tokenizer file of this kind, given as its JSON text."""

    def __init__(self, spec: str, words_kept: int = WORDS_KEPT):
        self.words_kept = words_kept
        self.library = Tokenizer.from_str(spec)
        self._tokenize = self.library.model.tokenize
        content = json.loads(spec)
        vocab: dict[str, int] = content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.inner = {t: i for t, i in vocab.items() if not t.endswith(_END)}
        self.final = {t.removesuffix(_END): i for t, i in vocab.items() if t.endswith(_END)}
        # The lengths of the tokens that begin with the same letters, longest first. Shorter tokens begin with fewer.
        lengths: dict[str, set[int]] = {}
        for token in self.inner:
            if len(token) >= _PREFIX:
                lengths.setdefault(token[:_PREFIX], set()).add(len(token))
        self._short = tuple(range(_PREFIX - 1, 0, -1))
        self._lengths = {prefix: (*sorted(found, reverse=True), *self._short) for prefix, found in lengths.items()}
        names = {i: t for t, i in chain(vocab.items(), self.special.items())}
        self.tokens = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.string())
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
        size = len(self.tokens)
        # How each token came about: the rank of its merge and its two parts; single letters have rank -1.
        self.born = np.full(size, -1)
        self.left, self.right = np.arange(size), np.arange(size)
        pairs = np.empty(len(merges), dtype=np.int64)
        for rank, (a, b) in enumerate(merges):
            made = vocab[a + b]
            if self.born[made] < 0:
                self.born[made], self.left[made], self.right[made] = rank, vocab[a], vocab[b]
            pairs[rank] = vocab[a] << 32 | vocab[b]
        self._pair_rank = np.argsort(pairs, kind="stable")
        self._pairs = pairs[self._pair_rank]
        self._letters = str.maketrans(dict(enumerate(byte_letters())))
        self._words: dict[str, bytes] = {}
        self._chunks: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    # ---- words ---------------------------------------------------------------------------------

    def propose(self, word: str) -> list[int] | None:
        """Greedy longest match; the last token must be one that ends a word. None: no such cut."""
        final, inner, lengths, short = self.final, self.inner, self._lengths, self._short
        out = []
        while word:
            if word in final:
                out.append(final[word])
                return out
            for size in lengths.get(word[:_PREFIX], short):
                token = word[:size]
                if token in inner and size < len(word):
                    break
            else:
                return None
            out.append(inner[token])
            word = word[size:]
        return None

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair, or a number above all ranks."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where(self._pairs[at] == keys, self._pair_rank[at], _NEVER)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging keeps each pair of neighbouring tokens apart.

        Both tokens are taken back to letters along their common border, latest merge first. At each step the two
        pieces at the border stood beside each other until one of them was merged away. If a merge of the two
        came before that, they would have joined. Of equal merges the leftmost comes first.
        """
        ok = np.ones(len(left), dtype=bool)
        a, b = left.copy(), right.copy()
        a_until, b_until = np.full(len(a), _NEVER), np.full(len(b), _NEVER)
        todo = np.arange(len(a))
        while len(todo):
            x, y = a[todo], b[todo]
            joined = self.rank_of(x, y)
            bad = (joined < a_until[todo]) & (joined <= b_until[todo]) & (joined < _NEVER)
            ok[todo[bad]] = False
            born_x, born_y = self.born[x], self.born[y]
            back_x = born_x > born_y
            go_x, go_y = todo[back_x], todo[~back_x & (born_y >= 0)]
            a_until[go_x], a[go_x] = self.born[a[go_x]], self.right[a[go_x]]
            b_until[go_y], b[go_y] = self.born[b[go_y]], self.left[b[go_y]]
            todo = todo[~bad & ((born_x >= 0) | (born_y >= 0))]
        return ok

    def merge(self, word: str) -> list[int]:
        """The tokens of one word, by applying its merges one after the other."""
        return [t.id for t in self._tokenize(word)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The tokens of each word, written in byte letters, as 32-bit integers."""
        proposed = [self.propose(w) for w in words]
        sizes = np.array([len(p) if p else 0 for p in proposed], dtype=np.int64)
        tokens = np.fromiter(chain.from_iterable(p or () for p in proposed), dtype=np.int64, count=int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique(tokens[inside] << 32 | tokens[inside + 1], return_inverse=True)
        apart = self.stay_apart(pairs >> 32, pairs & 0xFFFFFFFF)
        wrong = sizes == 0
        wrong[owner[inside[~apart[where]]]] = True
        raw, ends = tokens.astype(np.int32).tobytes(), (4 * np.cumsum(sizes)).tolist()
        out = [raw[a:b] for a, b in zip([0, *ends], ends)]
        for i in np.flatnonzero(wrong):
            out[i] = array("i", self.merge(words[i])).tobytes()
        return out

    # ---- texts ---------------------------------------------------------------------------------

    def _split(self, chunk: str) -> list[str]:
        """The words of a piece of text in byte letters, and the special tokens it spells out as they are."""
        out: list[str] = []
        for part in self._special_pattern.split(chunk) if self._special_pattern else [chunk]:
            if part in self.special:
                out.append(part)
            elif part:
                out += [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))]
        return out

    def _write(self, words: list[str]) -> list[str]:
        """Plain words in lower case and byte letters, all written at once."""
        text = " ".join(words).lower().encode().decode("latin-1").translate(self._letters)
        return text.split(self._letters[ord(" ")]) if words else []

    def _learn(self, chunks: set[str]) -> None:
        """Remember the tokens of new pieces of text."""
        # Most pieces are plain words, alone or before a full stop or comma, and need no splitting.
        plain, accented, marked, parts = {}, [], {}, {}
        for c in chunks:
            word = c
            if c[-1:] in _MARKS:
                word = marked[c] = c[:-1]
            if word.isascii() and word.isalpha():
                plain[word] = word.lower()
            elif _PLAIN.fullmatch(word):
                accented.append(word)
            else:
                marked.pop(c, None)
                parts[c] = self._split(c)
        plain.update(zip(accented, self._write(accented), strict=True))
        new = list(set(chain(plain.values(), _MARKS, chain.from_iterable(parts.values()))).difference(self._words))
        self._words.update(zip(new, self.encode_words(new), strict=True))
        self._words.update((t, array("i", [i]).tobytes()) for t, i in self.special.items())
        tokens = self._words.__getitem__
        self._chunks.update(zip(plain, map(tokens, plain.values())))
        marks = {mark: tokens(mark) for mark in _MARKS}
        self._chunks.update({c: self._chunks[word] + marks[c[-1]] for c, word in marked.items()})
        self._chunks.update({c: b"".join(map(tokens, words)) for c, words in parts.items()})

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers. White space only separates words, so texts are looked up piece by piece."""
        if len(self._chunks) > self.words_kept // 2:
            # Pieces that come up again move back from the older half; the others are forgotten at the next change.
            self._older, self._chunks = self._chunks, {}
            self._words.clear()
        cut = [t.replace("\n", " ").split(" ") for t in texts]
        missing = set(chain.from_iterable(cut)).difference(self._chunks)
        again = set(filter(self._older.__contains__, missing))
        self._chunks.update(zip(again, map(self._older.__getitem__, again)))
        self._learn(missing.difference(again))
        return [b"".join(map(self._chunks.__getitem__, chunks)) for chunks in cut]


@lru_cache(maxsize=2)
def encoder(spec: str) -> WordBpe:
    """One encoder per Python worker and tokenizer file."""
    return WordBpe(spec)


def encode(texts: Column, spec: str) -> Column:
    """The token ids of each text, null read as empty, for the tokenizer file with JSON text ``spec``."""

    @F.arrow_udf("array<int>")
    def ids_of(column: pa.Array) -> pa.Array:
        bpe, out = encoder(spec), []
        for part in slices(column):
            ids = bpe.encode_batch([t or "" for t in part.to_pylist()])
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32) // 4
            out.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32))))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    return ids_of(texts)


def decode(ids: Column, spec: str) -> Column:
    """The text of each list of token ids, special ones included; a null list is an empty one.

    Such a tokenizer file has no decoder of its own, and the library then joins the tokens by spaces.
    """

    @F.arrow_udf("string")
    def text_of(column: pa.Array) -> pa.Array:
        tokens = encoder(spec).tokens
        out = [pa.array([], pa.string())]
        for start in range(0, len(column), 100):  # bounds the tokens written out at a time
            part = column.slice(start, 100)
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy())])
            words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens.take(part.flatten()))
            out.append(pc.binary_join(words, " "))
        return pa.concat_arrays(out)

    return text_of(ids)
