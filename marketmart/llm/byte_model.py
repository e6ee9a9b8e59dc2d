"""Texts scored by prediction by partial matching (PPM) over bytes, beside a word-frequency baseline.

The model is a trie of byte contexts with the counts of the bytes that followed them in the training texts. To predict a
byte it starts at the longest context that it knows. If the byte never followed there, it escapes to the context
without its oldest byte, and so on down to no context at all. An escape costs as if each different byte seen in a context had
occurred once more as "something new" (method C), and bytes seen in the context just left are excluded from the shorter
one, since they would have been found already.

Counts come from all training texts, and all of them are used. A text's score is the sum of what its bytes cost, and a byte's cost depends
only on the few bytes before it. Costs of the commonest combinations go to every task; which these are depends on their share of the
training texts, so the same part of a text is found there at every size of the corpus. All others are looked up in the trie, whose parts are
dealt out by the last bytes of the context, together with the shorter contexts that a prediction can escape to. Words for the
baseline are split likewise, into frequent ones that go to the tasks and all others, which are joined.

A byte 255, which UTF-8 never uses, stands for the end of a text, and for what comes before its start.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmart.llm.storage import stored
from marketmart.llm.texts import run_hashes, slices, utf8

ORDER = 5
SENT_COSTS = 8_000_000
MAX_FREQUENT_WORDS = 400_000
END = 255
_LOOKUP_ROWS = 1_000_000
_GRAM, _WORD = 0, 1
_COUNTS_KEPT = 3_000_000


def grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts and the end of each: the byte (lowest) with the ``order`` bytes before it; and where each
    text begins in that list."""
    data, offsets = utf8(texts)
    n, lengths = len(texts), np.diff(offsets)
    stream = np.full(len(data) + n * (order + 1), END, np.uint8)
    predicted = np.ones(len(stream), bool)
    begins = offsets[:-1] + np.arange(n) * (order + 1)
    for i in range(order):
        predicted[begins + i] = False
    stream[np.arange(len(data)) + np.repeat(np.arange(n) * (order + 1) + order, lengths)] = data
    codes = stream.astype(np.uint64)
    for back in range(1, order + 1):
        codes[back:] |= stream[:-back].astype(np.uint64) << np.uint64(8 * back)
    return codes[predicted], offsets[:-1] + np.arange(n)


def _low(values: np.ndarray, n_bytes: int) -> np.ndarray:
    return values & np.uint64((1 << 8 * n_bytes) - 1)


def _find(among: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys in an ascending list, and whether they are there."""
    if not len(among):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    return at, among[at] == keys


def _log10(x: np.ndarray) -> np.ndarray:
    """The logarithm; 0 where nothing is left to choose from."""
    return np.log10(np.where(x > 0, x, 1))


class Level(NamedTuple):
    """The trie's contexts of one length: what followed them, and the costs of finding or not finding a byte there."""

    grams: np.ndarray
    log_count: np.ndarray
    contexts: np.ndarray
    log_total: np.ndarray
    escape: np.ndarray
    # The same for the context one byte shorter, without what was seen in this one.
    log_rest: np.ndarray
    escape_rest: np.ndarray


class ByteModel(NamedTuple):
    levels: tuple[Level, ...]
    unseen: float

    def log10_probability(self, codes: np.ndarray) -> np.ndarray:
        """For each code from :func:`grams`, the model's log10 probability of its byte."""
        out = np.zeros(len(codes))
        todo, left = np.arange(len(codes)), np.full(len(codes), -1)
        for order in range(len(self.levels) - 1, -1, -1):
            level = self.levels[order]
            context, known = _find(level.contexts, _low(codes[todo] >> np.uint64(8), order))
            gram, found = _find(level.grams, _low(codes[todo], order + 1))
            longer = self.levels[order + 1] if order + 1 < len(self.levels) else None
            first = known & (left[todo] < 0)
            again = left[todo] >= 0
            if len(level.contexts):
                out[todo[first]] += np.where(found, level.log_count[gram] - level.log_total[context], level.escape[context])[first] if len(level.grams) else 0
            if longer is not None and again.any():
                came = left[todo[again]]
                out[todo[again]] += np.where(found[again], level.log_count[gram[again]] - longer.log_rest[came], longer.escape_rest[came])
            left[todo[known]] = context[known]
            todo = todo[~found]
        out[todo] += self.unseen
        return out


def build(counts: list[tuple[np.ndarray, np.ndarray]]) -> ByteModel:
    """The model of counted grams: for each order from 0, ascending codes and their counts. With a gram, its shorter forms
    must be there."""
    levels: list[Level] = []
    totals: list[tuple[np.ndarray, np.ndarray]] = []
    for order, (codes, n) in enumerate(counts):
        contexts, place = np.unique(codes >> np.uint64(8), return_inverse=True)
        total = np.bincount(place, n, len(contexts))
        kinds = np.bincount(place, minlength=len(contexts)).astype(float)
        rest, new = np.zeros(len(contexts)), np.zeros(len(contexts))
        if order:
            shorter = levels[-1]
            same, _ = _find(shorter.grams, _low(codes, order))
            seen = np.bincount(place, counts[order - 1][1][same], len(contexts))
            parent, _ = _find(shorter.contexts, _low(contexts, order - 1))
            new = totals[-1][1][parent] - kinds
            rest = totals[-1][0][parent] - seen + new
        totals.append((total, kinds))
        levels.append(
            Level(codes, np.log10(n), contexts, np.log10(total + kinds), np.log10(kinds / (total + kinds)), _log10(rest), _log10(new) - _log10(rest))
        )
    seen = len(counts[0][0]) if counts else 0
    return ByteModel(tuple(levels), -np.log10(max(256 - seen, 1)))


def _count(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """Counts of the grams and words of a partition's texts."""
    sums: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {_GRAM: [], _WORD: []}

    def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
        keys, place = np.unique(np.concatenate([k for k, _ in sums[kind]]), return_inverse=True)
        return keys, np.bincount(place, np.concatenate([n for _, n in sums[kind]])).astype(np.int64)

    def rows(kind: int) -> Iterator[pa.RecordBatch]:
        keys, n = merged(kind)
        for at in range(0, len(keys), 100_000):
            part = keys[at : at + 100_000]
            columns = [pa.array(np.full(len(part), kind, np.int32)), pa.array(part.view(np.int64)), pa.array(n[at : at + 100_000])]
            yield pa.RecordBatch.from_arrays(columns, names=["kind", "key", "n"])
        sums[kind] = []

    for batch in batches:
        for part in slices(batch["text"]):
            sums[_GRAM].append(np.unique(grams(part, order)[0], return_counts=True))
            sums[_WORD].append(np.unique(run_hashes(part)[0], return_counts=True))
            for kind, found in sums.items():
                if sum(len(k) for k, _ in found) > _COUNTS_KEPT:
                    sums[kind] = [merged(kind)]
                    if len(sums[kind][0][0]) > _COUNTS_KEPT // 2:
                        yield from rows(kind)
    for kind, found in sums.items():
        if found:
            yield from rows(kind)


def _least_count(counts: DataFrame, most_rows: int) -> int:
    """The smallest count from which on the rows of ``counts`` that have it in column ``n`` are at most ``most_rows``."""
    # One row for each power of two.
    sizes = counts.groupBy(F.ceil(F.log2("n")).alias("p")).count().collect()
    rows, least = 0, max((r["p"] for r in sizes), default=0) + 1
    for r in sorted(sizes, key=lambda r: -r["p"]):
        rows += r["count"]
        if rows > most_rows:
            break
        least = r["p"]
    return 2 ** (least - 1) + 1 if least > 0 else 1


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return table[name].to_numpy().astype(np.int64).view(kind)


def _by_order(table: pa.Table, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Nodes in the form that :func:`build` takes. Repeated nodes count once."""
    orders, codes, n = table["order"].to_numpy(), _column(table, "gram", np.uint64), _column(table, "n", np.int64)
    levels = []
    for k in range(order + 1):
        here = orders == k
        different, first = np.unique(codes[here], return_index=True)
        levels.append((different, n[here][first]))
    return levels


def _context(gram: str, n_bytes: int | None = None) -> Column:
    """The bytes before the predicted one, or the last ``n_bytes`` of them."""
    context = F.shiftrightunsigned(gram, 8)
    return context if n_bytes is None else context.bitwiseAND(F.lit((1 << 8 * n_bytes) - 1))


def _common_costs(nodes: DataFrame, order: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending codes that each make up at least one in ``most`` of all training bytes, hence ``most`` codes or fewer, and their costs."""
    longest = nodes.where(F.col("order") == order)
    total = longest.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    followers = Window.partitionBy(_context("gram"))  # 256 rows at most
    cost = F.log10("n") - F.log10(F.sum("n").over(followers) + F.count(F.lit(1)).over(followers))
    found = longest.select("gram", "n", cost.alias("cost")).where(F.col("n") * most >= total).select("gram", "cost").toArrow()
    codes = _column(found, "gram", np.uint64)
    place = np.argsort(codes)
    return codes[place], found["cost"].to_numpy()[place]


def _looked_up(codes: DataFrame, nodes: DataFrame, order: int) -> DataFrame:
    """For each different ``code``, its ``cost``: the log10 probability by the whole trie.

    A part of the trie has all contexts that end in the same bytes, all but two of the longest context's. However large the corpus, it
    holds what two more bytes and the predicted one can make of them.
    """
    ending, asked = max(order - 2, 1), order + 1
    # Contexts of no or one byte have 65,792 nodes at most.
    shortest = _by_order(nodes.where("order < 2").toArrow(), order)[:2]
    base = codes.sparkSession.sparkContext.broadcast(shortest)

    def resolved(table: pa.Table) -> pa.RecordBatch:
        wanted = _column(table, "gram", np.uint64)[table["order"].to_numpy() == asked]
        model = build(base.value + _by_order(table, order)[2:])
        return pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(model.log10_probability(wanted))], names=["code", "cost"])

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, enough = [], 0, _LOOKUP_ROWS
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= enough:
                table = pa.Table.from_batches(waiting)
                # The last part may go on in the next batch.
                whole = int(np.searchsorted(table["suffix"].to_numpy(), table["suffix"][-1].as_py()))
                if whole:
                    yield resolved(table.slice(0, whole))
                    waiting = table.slice(whole).to_batches()
                    size -= whole
                enough = max(_LOOKUP_ROWS, 2 * size)
        if size:
            yield resolved(pa.Table.from_batches(waiting))

    suffix = _context("gram", ending).alias("suffix")
    questions = stored(codes.select(F.lit(asked).alias("order"), F.col("code").alias("gram"), F.lit(0).cast("bigint").alias("n")).distinct(), "rare-codes")
    parts = questions.select(suffix).distinct()
    longer = nodes.where(F.col("order") >= max(ending, 2)).select("order", "gram", "n", suffix).join(parts, "suffix", "left_semi")
    rows = questions.select("*", suffix).unionByName(longer)
    for k in range(2, ending):
        shorter = nodes.where(F.col("order") == k).withColumn("context", _context("gram"))
        context = F.col("suffix").bitwiseAND(F.lit((1 << 8 * k) - 1))
        rows = rows.unionByName(parts.withColumn("context", context).join(shorter, "context").drop("context"))
    return rows.repartition("suffix").sortWithinPartitions("suffix").mapInArrow(resolve, "code bigint, cost double")


def score_texts(
    docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER, sent_costs: int = SENT_COSTS
) -> DataFrame:
    """One row per row of ``docs``: the log10 probability of the whole text by a model of the rows where ``training`` is true.

    Columns: the id; ``trained``; ``n_tokens``, words and one end; ``n_known``, how many of them occur in training;
    ``train_tokens``; ``base_score``, the text's log10 probability by word frequency, with one added to every count;
    ``score``, that by the byte model. Words are runs without ASCII white space, A-Z read as a-z. A null text is empty; a null
    ``training`` is false. Without training texts all bytes are equally likely. Other columns are left out.

    Words are told apart by 64-bit hashes. ``order``, the longest context in bytes, is at most 6. ``sent_costs`` bounds the costs, of 16
    bytes each, that are sent to the tasks; the scores don't depend on it.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("trained"), F.coalesce(text_col, F.lit("")).alias("text"))
    partial = rows.where("trained").select("text").mapInArrow(lambda batches: _count(batches, order), "kind int, key bigint, n bigint")
    counts = stored(partial.groupBy("kind", "key").agg(F.sum("n").alias("n")), "text-counts")

    # Every gram counts for its shorter forms too.
    forms = F.array(*[F.struct(F.lit(k).alias("order"), F.col("key").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1)).alias("gram")) for k in range(order + 1)])
    nodes = counts.where(F.col("kind") == _GRAM).select(F.explode(forms).alias("f"), "n").groupBy("f.order", "f.gram").agg(F.sum("n").alias("n"))
    nodes = stored(nodes, "trie-nodes")
    common, common_costs = _common_costs(nodes, order, sent_costs)

    words = counts.where(F.col("kind") == _WORD).select(F.col("key").alias("word"), "n")
    n_texts, totals = rows.where("trained").count(), words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    train_tokens = totals[0] + n_texts
    distinct = totals[1] + (n_texts > 0)
    log_total = float(np.log10(train_tokens + distinct + 1))
    frequent = words.where(F.col("n") >= _least_count(words, MAX_FREQUENT_WORDS)).toArrow()
    by_hash = np.argsort(_column(frequent, "word", np.uint64))
    frequent_words, frequent_n = _column(frequent, "word", np.uint64)[by_hash], _column(frequent, "n", np.int64)[by_hash]
    sent = spark.sparkContext.broadcast((common, common_costs, frequent_words, np.log10(frequent_n + 1)))

    @F.arrow_udf("score double, n_tokens bigint, n_known bigint, log_counts double, rare array<bigint>, far array<struct<code: bigint, times: bigint>>")
    def score(column: pa.Array) -> pa.Array:
        common, common_costs, frequent_words, log_n = sent.value
        out = []
        for part in slices(column):
            codes, begins = grams(part, order)
            different, place = np.unique(codes, return_inverse=True)
            cost_at, near = _find(common, different)
            costs = np.zeros(len(different))
            costs[near] = common_costs[cost_at[near]]
            scores = np.add.reduceat(costs[place], begins)
            away = np.flatnonzero(~near[place])
            text_of = np.searchsorted(begins, away, side="right") - 1
            # Once for each text and code.
            pairs, times = np.unique(text_of * len(different) + place[away], return_counts=True)
            far = pa.StructArray.from_arrays([pa.array(different[pairs % len(different)].view(np.int64)), pa.array(times)], ["code", "times"])
            far_ends = np.searchsorted(pairs, np.arange(len(part) + 1) * len(different)).astype(np.int32)
            hashes, owner = run_hashes(part)
            at, known = _find(frequent_words, hashes)
            size = len(part)
            rare = hashes[~known].view(np.int64)
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner[~known], minlength=size))]).astype(np.int32)
            out.append(
                pa.StructArray.from_arrays(
                    [
                        pa.array(scores),
                        pa.array(np.bincount(owner, minlength=size) + 1),
                        pa.array(np.bincount(owner[known], minlength=size)),
                        pa.array(np.bincount(owner[known], log_n[at[known]], size) if len(log_n) else np.zeros(size)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(rare)),
                        pa.ListArray.from_arrays(pa.array(far_ends), far),
                    ],
                    ["score", "n_tokens", "n_known", "log_counts", "rare", "far"],
                )
            )
        return pa.concat_arrays(out)

    scored = rows.select("id", "trained", score("text").alias("s")).select("id", "trained", "s.*", F.monotonically_increasing_id().alias("row"))
    scored = stored(scored, "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("word", "row").agg(F.count(F.lit(1)).alias("times"))
    rare = rare.join(words, "word").groupBy("row").agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"))
    both = scored.drop("rare", "far").join(rare, "row", "left")
    far = scored.select("row", F.inline("far"))
    far = far.join(_looked_up(far.select("code"), nodes, order), "code").groupBy("row").agg(F.sum(F.col("times") * F.col("cost")).alias("far_score"))
    both = both.join(far, "row", "left").withColumn("score", F.col("score") + F.coalesce("far_score", F.lit(0.0)))
    end_log = float(np.log10(n_texts + 1))
    return both.select(
        F.col("id").alias(id_col),
        "trained",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(int(train_tokens)).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0)) + end_log - F.col("n_tokens") * log_total).alias("base_score"),
        "score",
    )
