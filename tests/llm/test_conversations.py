"""Conversation repair on messages made up for the tests, against a search through all edits."""

import hashlib
import random
from itertools import product

import pytest

from marketmart.llm import conversations

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def all_edits(codes):
    """Cost and letters of every repair that ends properly, with at most two insertions in a row."""
    following, found = {0: 2, 1: 2, 2: 3, 3: 2}, []

    def go(at, state, cost, letters):
        if at == len(codes) and state in (0, 3):
            found.append((cost, letters))
        if not letters.endswith("II"):
            go(at, following[state], cost + 3, letters + "I")
        if at < len(codes):
            code = codes[at]
            go(at + 1, state, cost + 4, letters + "D")
            if code not in "bd":
                extra = 3 * code.isupper()
                go(at + 1, following[state], cost + 3 + extra, letters + "R")
                kept = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}.get((code.lower(), state))
                if kept is not None:
                    go(at + 1, kept, cost + extra, letters + "K")

    go(0, 0, 0, "")
    return found


def test_edits_are_the_cheapest_and_first_in_order():
    for n in range(4):
        for codes in map("".join, product("bsuaxUA", repeat=n)):
            assert conversations.edits(codes) == min(all_edits(codes))[1], codes


def test_stretches_give_the_same_edits_as_the_whole():
    rnd = random.Random(4)
    for _ in range(300):
        codes = "".join(rnd.choice("bdsuuaaxUA") for _ in range(rnd.randrange(3, 40)))
        cuts = sorted(rnd.sample(range(1, len(codes)), 2))
        parts = [codes[a:b] for a, b in zip([0, *cuts], [*cuts, len(codes)])]
        states = [0, *conversations.crossings([conversations.stretch_table(p) for p in parts], 0, conversations._END_COSTS)]
        ends = [*states[1:-1], None]
        assert "".join(map(conversations.edits, parts, states, ends)) == conversations.edits(codes)


@pytest.fixture(scope="module")
def messages():
    rnd = random.Random(8)
    # Conversation 1 holds a third of all messages; texts repeat, and some end without a full stop.
    made = [(1 if i % 3 == 0 else i % 40, i // 3, rnd.choice(["user", "assistant", "system", "tool"]), f"Text {rnd.randrange(400)}{rnd.choice('..?')}"[: rnd.choice([9, 99])]) for i in range(1500)]
    return made + [(1, None, None, None), (1, 5, "user", "Same."), (1, 5, "user", "Same."), (None, 1, "user", "No id."), (77, None, "", " \t")]


def summary(rows):
    seen, codes = set(), ""
    for role, text in rows:
        code = role[:1] if role[:1] and role[:1] in "sua" else "x"
        code = "b" if not text.strip(" \t\n\v\f\r") else "d" if (role, text) in seen else code if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else code.upper()
        seen.add((role, text))
        codes += code
    audit = conversations.edits(codes)
    out, state, at = [], 0, 0
    for letter in audit:
        due = "assistant" if state == 2 else "user"
        if letter != "I":
            at += 1
        if letter != "D":
            role, text = (due, "") if letter == "I" else rows[at - 1]
            out.append(f"{due if letter == 'R' else role}:{text}")
            state = {"s": 1, "u": 2, "a": 3}[out[-1][0]]
    cost = sum(COSTS[x] for x in audit) + 3 * sum(c.isupper() and x != "D" for c, x in zip(codes, audit.replace("I", "")))
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    return codes.count("b"), codes.count("d"), sum(map(str.isupper, codes)), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_a_conversation_shared_by_tasks_is_repaired_as_one(spark, messages):
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = spark.createDataFrame(messages, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "1 as codes", "'x' as hash")
        got = {r.conv_id: tuple(r)[1:] for r in conversations.audit_conversations(df).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    groups = {}
    for conv, turn, role, text in messages:
        groups.setdefault(conv, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    assert got.keys() == groups.keys()
    for conv, rows in groups.items():
        rows.sort()
        turns = {r[1] for r in rows if r[0]}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        assert got[conv] == (gaps, *summary([r[2:] for r in rows])), conv


def test_repaired_messages_and_empty_tables(spark):
    rows = [("c", 1, "user", "Hi."), ("c", 2, "user", "Yes."), ("c", 3, "assistant", "")]
    df = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    got = [(r.turn, r.edit, r.fault, r.role, r.text) for r in conversations.repair_conversations(df).collect()]
    assert got == [(1, "K", None, "user", "Hi."), (2, "R", None, "assistant", "Yes."), (3, "D", "blank", "assistant", "")]
    assert conversations.audit_conversations(df.limit(0)).count() == 0
