"""Repairs conversations so that roles follow ``(s?(ua)+)?``: perhaps a system message, then user and assistant in turns.

Messages are kept, given another role, deleted or inserted, at least cost. The state of a repair is one of four: nothing yet, a system
message, a user message, an assistant message. The cheapest edits are found by divide and conquer (Hirschberg): costs forward from the
start and backward from the end meet in the middle, the best crossing state splits the conversation, and both halves are solved alone. So
only four costs are kept at a time, not a table of all messages. Of equally cheap edits, those whose letters come first in ASCII order
are taken: beside its cost, each forward state keeps the rank of its letters among the four.

The same step works on single messages and on whole stretches of a conversation. Messages are sorted over all tasks; a conversation that
several tasks share is first reduced to one stretch per task, and the crossings between these are chosen before each is solved.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketmart.llm.storage import stored

KEEP_TRUNCATED, REROLE, DELETE, INSERT = 3, 3, 4, 3
_COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
_INF = float("inf")
_STATES = range(4)
_FOLLOWING = (2, 2, 3, 2)  # the state after one more user or assistant message, whichever is due
_DUE = ("user", "user", "assistant", "user")
_KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
# Insertions that end a conversation properly, by its last state.
_ENDING = ("", "II", "I", "")
_END_COSTS = tuple(float(INSERT * len(letters)) for letters in _ENDING)
FAULTS = {"b": "blank", "d": "duplicate"}

# A table tells, from each state to each, the least cost and the rank of the letters among those from the same state.
Table = tuple[tuple[tuple[float, int], ...], ...]


def _edits(code: str) -> list[list[tuple[float, str]]]:
    """The cheapest edits of one message from each state to each, insertions before it included."""
    best = [[(_INF, "")] * 4 for _ in _STATES]

    def offer(start: int, end: int, cost: float, letters: str) -> None:
        best[start][end] = min(best[start][end], (cost, letters))

    for start in _STATES:
        state = start
        for inserted in range(3):
            cost, letters = INSERT * inserted, "I" * inserted
            offer(start, state, cost + DELETE, letters + "D")
            if code not in FAULTS:
                cost += KEEP_TRUNCATED * code.isupper()
                offer(start, _FOLLOWING[state], cost + REROLE, letters + "R")
                if state in _KEPT.get(code.lower(), ()):
                    offer(start, _KEPT[code.lower()][state], cost, letters + "K")
            state = _FOLLOWING[state]
    return best


_EDITS = {code: _edits(code) for code in "bdsuaxSUAX"}


def _ranked(row: list[tuple[float, str]]) -> tuple[tuple[float, int], ...]:
    order = sorted(letters for _, letters in row)
    return tuple((cost, order.index(letters)) for cost, letters in row)


_TABLES: dict[str, Table] = {code: tuple(map(_ranked, edits)) for code, edits in _EDITS.items()}


@lru_cache(1 << 16)
def _step(front: tuple[tuple[float, int], ...], table: Table) -> tuple[tuple[float, int], ...]:
    """Costs and ranks one message or stretch further on."""
    reached = [min((front[q][0] + table[q][end][0], front[q][1], table[q][end][1]) for q in _STATES) for end in _STATES]
    order = sorted(r[1:] for r in reached)
    return tuple((r[0], order.index(r[1:])) for r in reached)


def _forward(tables: list[Table], start: int) -> tuple[tuple[float, int], ...]:
    front, total = tuple((0.0 if q == start else _INF, q) for q in _STATES), 0.0
    for table in tables:
        front = _step(front, table)
        # Costs relative to the least one take few different values, so that most steps are remembered.
        least = min(cost for cost, _ in front)
        front, total = tuple((cost - least, rank) for cost, rank in front), total + least
    return tuple((cost + total, rank) for cost, rank in front)


def crossings(tables: list[Table], start: int, tail: tuple[float, ...]) -> list[int]:
    """The state after each message or stretch on the best way from ``start``; ``tail`` is what each last state still costs."""
    if not tables:
        return []
    if len(tables) == 1:
        return [min(_STATES, key=lambda q: (tables[0][start][q][0] + tail[q], tables[0][start][q][1]))]
    middle = len(tables) // 2
    backward = tail
    for table in reversed(tables[middle:]):
        backward = tuple(min(table[q][end][0] + backward[end] for end in _STATES) for q in _STATES)
    forward = _forward(tables[:middle], start)
    cross = min(_STATES, key=lambda q: (forward[q][0] + backward[q], forward[q][1]))
    to_cross = tuple(0.0 if q == cross else _INF for q in _STATES)
    return crossings(tables[:middle], start, to_cross) + crossings(tables[middle:], cross, tail)


@lru_cache(1 << 14)
def edits(codes: str, start: int = 0, end: int | None = None) -> str:
    """The letters of the best edits of some messages, up to a given state or to the end of the conversation."""
    tail = _END_COSTS if end is None else tuple(0.0 if q == end else _INF for q in _STATES)
    states = [start, *crossings([_TABLES[c] for c in codes], start, tail)]
    letters = "".join(_EDITS[c][a][b][1] for c, a, b in zip(codes, states, states[1:]))
    return letters + (_ENDING[states[-1]] if end is None else "")


def stretch_table(codes: str) -> Table:
    """The table of a whole stretch of messages."""
    tables = [_TABLES[c] for c in codes]
    return tuple(_forward(tables, start) for start in _STATES)


_PLACE = ["turn", "role", "head", "hash"]
_ROWS = 2000


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, _ROWS)):
        yield pa.RecordBatch.from_pylist(part, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            yield from batch.slice(at, _ROWS).to_pylist()


def _with_place(messages: DataFrame) -> DataFrame:
    """The messages with their place: by turn, null first; messages of one turn by role, first characters and a hash."""
    filled = messages.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    return filled.select("*", F.left("text", F.lit(16)).alias("head"), F.xxhash64("role", "text").alias("hash"))


def _codes(placed: DataFrame) -> DataFrame:
    """Each message's place and code: ``b`` if it is blank, ``d`` if its role and text came before, else the first letter of its
    role (``x`` for any but s, u and a), in upper case if the text doesn't end in a full stop, question or exclamation mark."""
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    whole = F.col("text").rlike("[.!?][\\x20\\x09-\\x0D]*+\\z")
    code = F.when(~F.col("text").rlike("[^\\x20\\x09-\\x0D]"), "b").when(whole, initial).otherwise(F.upper(initial))
    # Turns start from a null, which comes before all others.
    turn = F.struct(F.col("turn").isNotNull(), "turn")
    coded = placed.select("conv_id", *_PLACE, code.alias("code"))
    same = [F.col("conv_id").eqNullSafe(F.col("_conv")), F.col("hash") == F.col("_hash")]
    repeated = coded.groupBy(F.col("conv_id").alias("_conv"), F.col("hash").alias("_hash")).agg(
        F.min(turn).alias("_first"), F.count(F.lit(1)).alias("_n")
    ).where("_n > 1")
    again = (F.col("code") != "b") & F.coalesce(turn > F.col("_first"), F.lit(False))
    return coded.join(repeated, same, "left").select("conv_id", *_PLACE, F.when(again, "d").otherwise(F.col("code")).alias("code"))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row per conversation among a task's sorted messages: the place of its first message and the codes of all.

    Other tasks can only hold more of the first and the last one, so these two also get the table of the whole stretch.
    """
    task = TaskContext.get().partitionId()

    def stretches() -> Iterator[dict]:
        for _, rows in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            first, codes, last = None, [], None
            for row in rows:
                first, place = first or row, [row[c] for c in _PLACE]
                codes.append("d" if place == last and row["code"] != "b" else row["code"])
                last = place
            yield {**first, "codes": "".join(codes), "task": task, "stretch": None}

    found = stretches()
    waiting, is_first = next(found, None), True
    while waiting is not None:
        following = next(found, None)
        if is_first or following is None:
            waiting["stretch"] = json.dumps(stretch_table(waiting["codes"]))
        yield waiting
        waiting, is_first = following, False


def _shared_stretches(stretches: DataFrame) -> dict[tuple, tuple[int, int | None]]:
    """The start and end state of each stretch of the conversations that several tasks share.

    At most two rows per task reach the driver.
    """
    ends = stretches.where("stretch is not null").select("conv_id", *_PLACE, "task", "stretch").collect()
    states = {}
    for _, rows in groupby(sorted(ends, key=lambda r: (str(r["conv_id"]), r["task"])), key=lambda r: r["conv_id"]):
        parts = list(rows)
        tables = [tuple(tuple(map(tuple, row)) for row in json.loads(r["stretch"])) for r in parts]
        reached = [0, *crossings(tables, 0, _END_COSTS)]
        for r, start, end in zip(parts, reached, reached[1:]):
            states[r["conv_id"], *[r[c] for c in _PLACE]] = (start, None if r is parts[-1] else end)
    return states


def _plans(rows: Iterator[dict], states: dict[tuple, tuple[int, int | None]]) -> Iterator[dict]:
    """The repaired messages, deleted ones included, from messages that follow the codes of their stretch."""
    state, letters, codes = 0, iter(()), iter(())

    def inserted(conv_id: object) -> dict:
        return {"conv_id": conv_id, "turn": None, "old_role": None, "fault": None, "edit": "I", "role": _DUE[state], "text": ""}

    for conv_id, messages in groupby(rows, key=lambda r: r["conv_id"]):
        state = 0
        for row in messages:
            if row["codes"] is not None:
                start, end = states.get((conv_id, *[row[c] for c in _PLACE]), (0, None))
                letters, codes = iter(edits(row["codes"], start, end)), iter(row["codes"])
                continue
            while (letter := next(letters)) == "I":
                yield inserted(conv_id)
                state = _FOLLOWING[state]
            code = next(codes)
            role = _DUE[state] if letter == "R" else row["role"]
            if letter != "D":
                state = _KEPT[code.lower()][state] if letter == "K" else _FOLLOWING[state]
            fault = FAULTS.get(code, "truncated" if code.isupper() else None)
            yield {"conv_id": conv_id, "turn": row["turn"], "old_role": row["role"], "fault": fault, "edit": letter, "role": role, "text": row["text"]}
        for _ in letters:
            yield inserted(conv_id)
            state = _FOLLOWING[state]


def _summaries(messages: Iterator[dict]) -> Iterator[dict]:
    for conv_id, rows in groupby(messages, key=lambda r: r["conv_id"]):
        faults, audit, digest, turns, last = Counter(), [], hashlib.sha256(), [], None
        distinct = illegal = cost = kept = 0
        for r in rows:
            audit.append(r["edit"])
            cost += _COSTS[r["edit"]] + (KEEP_TRUNCATED if r["fault"] == "truncated" and r["edit"] != "D" else 0)
            if r["edit"] != "D":
                digest.update(f"{chr(10) if kept else ''}{r['role']}:{r['text']}".encode())
                kept += 1
            if r["edit"] == "I":
                continue
            faults[r["fault"]] += 1
            initial = r["old_role"][:1]
            illegal += last is not None and last + initial not in ("su", "ua", "au")
            last = initial
            if r["turn"] is not None and r["turn"] not in turns[-1:]:
                turns, distinct = [*turns[:1], r["turn"]], distinct + 1
        gaps = turns[-1] - turns[0] + 1 - distinct if turns else 0
        counts = {name: faults[name] for name in ("blank", "duplicate", "truncated")}
        yield {"conv_id": conv_id, "gaps": gaps, **counts, "illegal": illegal, "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


_MESSAGES = "conv_id {id}, turn bigint, old_role string, fault string, edit string, role string, text string"
_SUMMARY = "conv_id {id}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
_STRETCH = "conv_id {id}, turn bigint, role string, head string, hash bigint, codes string, task int, stretch string"


def _repaired(messages: DataFrame, columns: str, use: Callable[[Iterator[dict]], Iterator[dict]]) -> DataFrame:
    conv_type = messages.schema["conv_id"].dataType.simpleString()

    def through(df: DataFrame, columns: str, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]) -> DataFrame:
        schema = StructType.fromDDL(columns.format(id=conv_type))
        arrow = to_arrow_schema(schema)
        return df.mapInArrow(lambda batches: _batches(iter(rows(batches)), arrow), schema)

    placed = _with_place(messages.withColumn("turn", F.col("turn").cast("bigint")))
    order = ["conv_id", *_PLACE]
    in_order = _codes(placed).repartitionByRange(*order).sortWithinPartitions(*order)
    stretches = stored(through(in_order, _STRETCH, _stretches), "conversation-stretches")
    states = _shared_stretches(stretches)
    both = placed.withColumn("codes", F.lit(None).cast("string")).unionByName(
        stretches.select("conv_id", *_PLACE, "codes", F.lit(None).cast("string").alias("text"))
    )
    # The codes of a stretch go before its first message.
    by_conversation = both.repartition("conv_id").sortWithinPartitions(*order, F.col("codes").isNull())
    return through(by_conversation, columns, lambda batches: use(_plans(_rows(batches), states)))


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The repaired messages of each conversation, in order within a task.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. Messages go by turn, those without one
    first; within a turn by role and text. A null role or text counts as one space; a null conversation is one like any other. Output:
    the ``edit`` (K kept, R given another role, D deleted, I inserted), the ``fault`` found (blank, duplicate, truncated or null), the
    ``old_role``, and the ``role`` and ``text`` after the repair. Blank messages and repeated ones are always deleted.

    A conversation is put out by one task, message by message. Everything before that is shared between tasks.
    """
    return _repaired(messages, _MESSAGES, lambda rows: rows)


def audit_conversations(messages: DataFrame) -> DataFrame:
    """Per conversation: missing turns, faults, illegal role changes, and cost, letters and digest of its repair.

    See :func:`repair_conversations` for the rules. ``gaps`` counts turns missing between the first and the last; ``illegal`` counts
    neighbours, before the repair, whose roles may not follow each other.
    """
    return _repaired(messages, _SUMMARY, _summaries)
