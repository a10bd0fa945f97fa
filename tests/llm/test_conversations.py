"""Conversation repair and prefix trie against plain versions (all turns are made up)."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from crawlframe.llm import prefix_trie, turn_repair

TURNS = "conv_id bigint, turn bigint, role string, text string"
WHOLE = re.compile(r"(s?(ua)+)?")


def all_repairs(turns):
    """Every repair with at most two insertions in a row, as (cost, audit)."""
    edits = []
    for turn in turns:
        initial, state = turn[:-1], turn[-1]
        options = [(2, "D", "")]
        if state != "-":
            extra = 5 if state == "~" else 0
            options += [(extra, "K", initial or "?"), (extra + 1, "R", "u"), (extra + 1, "R", "a")]
        edits.append(options)
    inserted = [(5 * n, "I" * n, "".join(roles)) for n in range(3) for roles in itertools.product("ua", repeat=n)]
    steps = [inserted]
    for options in edits:
        steps += [options, inserted]
    for way in itertools.product(*steps):
        if WHOLE.fullmatch("".join(roles for *_, roles in way)):
            yield sum(cost for cost, *_ in way), "".join(letters for _, letters, _ in way)


def test_cheapest_repair_is_the_least_of_all():
    alphabet = [r + s for r in ("s", "u", "a", "", "x") for s in "=~-"]
    dice = random.Random(4)
    cases = [()] + [(t,) for t in alphabet] + [tuple(dice.choices(alphabet, k=2)) for _ in range(60)]
    cases += [tuple(dice.choices(alphabet[:9], k=3)) for _ in range(12)]
    for turns in cases:
        assert turn_repair.cheapest_repair(turns) == min(all_repairs(turns)), turns


def test_long_conversations_take_the_same_edits_as_short_ones():
    assert turn_repair.cheapest_repair(("u=", "a=") * 3000) == (0, "K" * 6000)
    assert turn_repair.cheapest_repair(("u=", "a=", "a-") * 2000) == (4000, "KKD" * 2000)


def test_reports_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Good day."), (1, 4, "user", "cut off in the"),
        (1, 4, "user", "Hello there."), (1, None, None, None),
        (2, 3, "system", "Be kind!"), (2, 5, "user", "Why?\n"),
        (3, 0, "user", " \t"), (None, 0, "user", "No conversation."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS + ", audit string")
    report = turn_repair.repair_report(turns)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {1: (2, 1, 1, 1, 2, 6, "DKKDD"), 2: (1, 0, 0, 0, 0, 2, "RR"), 3: (0, 1, 0, 0, 0, 2, "D")}
    repaired = turn_repair.repaired_turns(turns, report)
    kept = sorted(map(tuple, repaired.collect()))
    assert [r for r in kept if r[0] == 1] == [(1, 0, "user", "Hello there."), (1, 1, "assistant", "Good day.")]
    assert [r for r in kept if r[0] == 2] == [(2, 0, "user", "Be kind!"), (2, 1, "assistant", "Why?\n")]
    digests = dict(map(tuple, turn_repair.conversation_digests(repaired).collect()))
    assert digests[1] == hashlib.sha256(b"user:Hello there.\nassistant:Good day.").hexdigest()
    assert 3 not in digests
    assert turn_repair.repair_report(turns.limit(0)).count() == 0


def plain_trie(conversations):
    members, nexts = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                nexts[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(nexts[node]),
            sum(not nexts[n] for n in below), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None,
        ))
    return sorted(rows, key=str)


@pytest.mark.parametrize("block", [12, 1 << 15])
def test_trie_equals_a_plain_one(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block)
    dice = random.Random(block)
    words = [("user", "Ja."), ("user", "né"), ("assistant", "Ja."), ("", "")]
    conversations = {i: [dice.choice(words[: 1 + d % 4]) for d in range(dice.randrange(6))] for i in range(60)}
    conversations |= {i: conversations[3] for i in range(60, 90)} | {90: words * 10, 91: words * 10 + words}
    rows = [(i, n, role or None, text or None, "x") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS + ", path string")
    paths = prefix_trie.conversation_paths(turns, spark.createDataFrame([(i,) for i in conversations], "conv_id bigint"))
    nodes = prefix_trie.conversation_trie(paths).drop("node")
    assert sorted(map(tuple, nodes.collect()), key=str) == plain_trie(conversations)


def test_trie_of_nothing(spark):
    paths = prefix_trie.conversation_paths(spark.createDataFrame([], TURNS))
    assert prefix_trie.conversation_trie(paths).count() == 0
    only = prefix_trie.conversation_paths(spark.createDataFrame([], TURNS), spark.createDataFrame([(7,)], "conv_id bigint"))
    assert [tuple(r)[1:] for r in prefix_trie.conversation_trie(only).collect()] == [(7, 0, None, 1, 0, 1, 0, hashlib.sha256(b"7").hexdigest())]


def test_range_minimum_equals_a_scan():
    values = np.random.default_rng(0).integers(0, 9, 37)
    table = prefix_trie.RangeMinimum(values)
    first, last = np.array([(i, j) for i in range(37) for j in range(i, 37)]).T
    assert table.least(first, last).tolist() == [values[i : j + 1].min() for i, j in zip(first, last, strict=True)]
