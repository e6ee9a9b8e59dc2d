"""Token ids of documents in compact binary files.

Ids are replaced by their rank in the corpus, the most frequent first, so that common tokens fit in one byte and
the others in two or more. Each document is one row: ``lengths`` holds two bits for every id (its number of bytes
less one, four ids to a byte) and ``data`` the bytes of the ranks themselves, lowest first. With the lengths apart
from the data, a reader finds all borders by one table lookup per control byte and a running sum, and never
branches on a byte.

A folder holds three tables in Parquet: ``documents`` in files that follow each other in order of the document
ids; ``ranks`` with the token id of each rank; and ``parts`` with the position of each part's first token in the
whole stream.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketmart.llm.storage import stored
from marketmart.llm.texts import slices
from marketmart.llm.word_bpe import byte_letters

WORDS_KEPT = 900_000
_PACKED_TOGETHER = 200
_PLAIN = re.compile("(\n)?([A-Za-zÀ-ÖØ-öø-ÿ]+)")
_LETTER = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]")


class _Words(dict):
    """The ids of words; a word that is not there yet is encoded when it is looked up."""

    def __init__(self, encode: Callable[[str], bytes | None]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes | None:
        ids = self[word] = self.encode(word)
        return ids


class ByteEncoder:
    """The tokenizers library with a memory of words: it sees each word once, not at every place.

    A single blank or line end between other characters always starts a new piece of text in byte-level tokenizers. So texts
    are cut there, and the pieces' ids are joined. A blank belongs to the word after it; a line end stands alone.
    """

    def __init__(self, spec: str, words_kept: int = WORDS_KEPT):
        self.library = Tokenizer.from_str(spec)
        self.words_kept = words_kept
        self.type_code = "H" if self.library.get_vocab_size() <= 1 << 16 else "I"
        self._known = _Words(self._encode_word)
        self._tokenize = self.library.model.tokenize
        self._letters = str.maketrans(dict(enumerate(byte_letters())))
        self._marks = {mark: self.whole(mark) for mark in ".,"}

    def _bytes(self, ids: list[int]) -> bytes:
        return array(self.type_code, ids).tobytes()

    def whole(self, text: str) -> bytes:
        """The ids of a text as the library gives them."""
        return self._bytes(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def _write(self, piece: str) -> str:
        """A piece of text in the letters that stand for its bytes."""
        return piece.encode().decode("latin-1").translate(self._letters)

    def _encode_word(self, word: str) -> bytes | None:
        """The ids of a piece: a word with the line end before it, or else with a blank.

        None if white space stands at a border: then the text was not cut at a single blank and is left to the library as a whole.
        """
        if word.isascii() and word.isalpha():
            return self._bytes([t.id for t in self._tokenize("Ġ" + word)])
        mark = self._marks.get(word[-1:])
        if mark and _LETTER.match(word, len(word) - 2):
            # A mark stands apart from a letter, so a word is encoded once for all of its endings.
            ids = self._known[word[:-1]]
            return None if ids is None else ids + mark
        plain = _PLAIN.fullmatch(word)
        if not plain:
            inner = word.removeprefix("\n")
            return None if _blank_border(inner) else self.whole(word if word[:1] == "\n" else " " + word)
        line_end, letters = plain.groups()
        parts = [line_end, letters] if line_end else [" " + letters]
        return self._bytes([t.id for part in parts for t in self._tokenize(self._write(part))])

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 16-bit integers, or 32-bit ones if the vocabulary needs it."""
        if len(self._known) > self.words_kept:
            self._known.clear()
        known, out = self._known, []
        for text in texts:
            first, *words = text.replace("\n", " \n").split(" ")
            ids = [*map(known.__getitem__, words)]
            cut_well = not _blank_border(first) and None not in ids
            out.append(self.whole(first) + b"".join(ids) if cut_well else self.whole(text))
        return out


def _blank_border(piece: str) -> bool:
    return not piece or piece[0].isspace() or piece[-1].isspace()


@lru_cache(maxsize=2)
def _encoder(spec: str) -> ByteEncoder:
    return ByteEncoder(spec)


def encode(texts: Column, spec: str, end_id: int | None = None) -> Column:
    """Each text's token ids as 16-bit integers (32-bit if the vocabulary needs it), with ``end_id`` after them."""

    @F.arrow_udf("binary")
    def ids_of(column: pa.Array) -> pa.Array:
        encoder = _encoder(spec)
        end = b"" if end_id is None else array(encoder.type_code, [end_id]).tobytes()
        out: list[bytes] = []
        for part in slices(column):
            out += [ids + end for ids in encoder.encode_batch([t or "" for t in part.to_pylist()])]
        return pa.array(out, pa.binary())

    return ids_of(texts)


def _id_type(vocabulary: int) -> type:
    return np.uint16 if vocabulary <= 1 << 16 else np.uint32


# ---- the byte format -------------------------------------------------------------------------------

_LENGTHS = np.array([[(c >> s & 3) + 1 for s in (0, 2, 4, 6)] for c in range(256)], dtype=np.int64)


def pack(ranks: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """The control bytes and the data bytes of each document, given the ranks (below 2**32) of all and their numbers."""
    ranks = ranks.astype(np.uint32)
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    ends, padded_ends = np.cumsum(sizes), np.cumsum(-(-sizes // 4) * 4)
    # Each document's codes begin with a control byte of their own.
    codes = np.zeros(padded_ends[-1], dtype=np.uint8)
    codes[np.arange(len(ranks)) + np.repeat((padded_ends - ends) - (-sizes % 4), sizes)] = extra
    control = (codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6).tobytes()
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]].tobytes()
    data_ends = np.concatenate([[0], np.cumsum(extra + np.int64(1))])[ends].tolist()
    control_ends = (padded_ends // 4).tolist()
    return [control[a:b] for a, b in zip([0, *control_ends], control_ends)], [data[a:b] for a, b in zip([0, *data_ends], data_ends)]


def unpack(lengths: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks of :func:`pack`'s bytes."""
    return unpack_all([lengths], [data], np.array([n]))


def unpack_all(lengths: list[bytes], data: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """The ranks of documents one after the other, given the bytes of each and its number of ranks."""
    widths = _LENGTHS[np.frombuffer(b"".join(lengths), dtype=np.uint8)].ravel()
    # The last control byte of a document may have up to three codes too many.
    ends, used = np.cumsum(-(-sizes // 4) * 4), np.ones(len(widths), bool)
    for unused in (1, 2, 3):
        used[ends[-sizes % 4 >= unused] - unused] = False
    widths = widths[used]
    starts = np.cumsum(widths) - widths
    padded = np.frombuffer(b"".join(data) + b"\0\0\0", dtype=np.uint8)
    out = padded[starts].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(widths > byte)
        if not len(longer):
            break
        out[longer] |= padded[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return out


# ---- files -----------------------------------------------------------------------------------------


def _count_ids(ids: Column, vocabulary: int) -> Column:
    """The distinct ids with their counts, summed over a batch of documents and given in its first row."""

    @F.arrow_udf("array<struct<id:int,n:bigint>>")
    def counts(column: pa.Array) -> pa.Array:
        # All texts are encoded by now: sorting and packing can use the memory that the words take.
        _encoder.cache_clear()
        total = np.zeros(vocabulary, np.int64)
        for at in range(0, len(column), _PACKED_TOGETHER):
            total += np.bincount(np.frombuffer(b"".join(column.slice(at, _PACKED_TOGETHER).to_pylist()), _id_type(vocabulary)), minlength=vocabulary)
        rows = [{"id": int(i), "n": int(total[i])} for i in np.flatnonzero(total)]
        return pa.array([rows] + [[]] * (len(column) - 1), pa.list_(pa.struct([("id", pa.int32()), ("n", pa.int64())])))

    return counts(ids)


def write_token_files(docs: DataFrame, spec: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text with the tokenizer file of JSON text ``spec`` and write the files described above.

    A null text is empty and has only the end id. Documents are written in ascending order of ``id_col``, null
    first; rows that share an id follow each other. Other columns are left out. An empty table gives empty files.
    """
    vocabulary = Tokenizer.from_str(spec).get_vocab_size()
    kind = _id_type(vocabulary)
    encoded = stored(docs.select(F.col(id_col).alias("id"), encode(F.col(text_col), spec, end_id).alias("ids")), "token-ids")

    # At most one row per entry of the vocabulary.
    counts = encoded.select(F.explode(_count_ids(F.col("ids"), vocabulary)).alias("x")).groupBy("x.id").agg(F.sum("x.n").alias("n"))
    by_rank = [r["id"] for r in counts.orderBy(F.desc("n"), "id").collect()]
    rank_of = np.zeros(vocabulary, dtype=np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    spark = docs.sparkSession
    spark.createDataFrame(list(enumerate(by_rank)), "rank int, token_id int").coalesce(1).write.parquet(f"{folder}/ranks")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), _PACKED_TOGETHER):
                rows = batch.slice(at, _PACKED_TOGETHER)
                ids = rows["ids"].to_pylist()
                sizes = np.array([len(x) for x in ids], dtype=np.int64) // np.dtype(kind).itemsize
                before = seen + np.cumsum(sizes) - sizes
                seen += int(sizes.sum())
                lengths, data = pack(rank_of[np.frombuffer(b"".join(ids), kind)], sizes)
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], pa.array([part] * len(rows), pa.int32()), pa.array(before), pa.array(sizes), pa.array(lengths, pa.binary()), pa.array(data, pa.binary())],
                    names=["id", "part", "before", "n_tokens", "lengths", "data"],
                )

    columns = f"id {encoded.schema['id'].dataType.simpleString()}, part int, before bigint, n_tokens bigint, lengths binary, data binary"
    ordered = encoded.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(packed, columns).write.option("compression", "zstd").parquet(f"{folder}/documents")
    parts = spark.read.parquet(f"{folder}/documents").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder: ``id``, ``start`` (tokens of all documents before it), ``n_tokens``, and its bytes."""
    parts = F.broadcast(spark.read.parquet(f"{folder}/parts"))  # one row per file of the folder
    documents = spark.read.parquet(f"{folder}/documents").join(parts, "part")
    return documents.select("id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "lengths", "data")


def token_ids(spark: SparkSession, folder: str) -> np.ndarray:
    """The token id of each rank in a folder, to be used with :func:`unpack`: one entry per vocabulary entry."""
    return np.array([r["token_id"] for r in spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()], dtype=np.uint32)


def ids_checksum(ids_of_rank: np.ndarray) -> Column:
    """CRC-32 of a document's ids as 32-bit little-endian integers, read from its bytes in a token file."""

    @F.arrow_udf("bigint")
    def checksum(lengths: pa.Array, data: pa.Array, n: pa.Array) -> pa.Array:
        out: list[int] = []
        for at in range(0, len(n), _PACKED_TOGETHER):
            sizes = n.slice(at, _PACKED_TOGETHER).to_numpy()
            ranks = unpack_all(lengths.slice(at, _PACKED_TOGETHER).to_pylist(), data.slice(at, _PACKED_TOGETHER).to_pylist(), sizes)
            ids, ends = memoryview(ids_of_rank[ranks].astype("<u4").tobytes()), (4 * np.cumsum(sizes)).tolist()
            out += [zlib.crc32(ids[a:b]) for a, b in zip([0, *ends], ends)]
        return pa.array(out, pa.int64())

    return checksum("lengths", "data", "n_tokens")
