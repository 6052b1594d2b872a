"""The trie equals one built conversation by conversation."""

import hashlib
import random
from collections import defaultdict

import pytest

from winback.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, words string, depth string"


def slow_trie(turns, ids):
    """Every node with its members, by plain loops."""
    told = defaultdict(list)
    for i in ids:
        told[i] = []
    for conv_id, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        told[conv_id].append((role or "", text or ""))
    members = defaultdict(list)
    for conv_id, path in told.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv_id)
    found = set()
    for path, mine in members.items():
        below = [p for p in members if p[: len(path)] == path]
        has_child = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in sorted(mine) if len(told[c]) == len(path))
        found.add((
            min(mine), len(path), min(members[path[:-1]]) if path else None, len(mine),
            sum(len(p) == len(path) + 1 for p in below), sum(p not in has_child for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


def made_up_turns(seed, conversations=60):
    """Short made-up chats over few phrases, so that many openings are shared."""
    draw = random.Random(seed)
    phrases = ["hello there", "yes", "", None, "tell me more please", "no  thanks\n"]
    return [
        (c * 7 - 50, turn or None, draw.choice(["user", "user", None]), draw.choice(phrases[: 2 + c % 5]))
        for c in range(conversations) for turn in range(draw.choice([1, 2, 3, 6]))
    ]


@pytest.mark.parametrize("shard", [(4096, 1 << 16), (3, 1 << 16), (50, 7)])
def test_trie_equals_slow_one(spark, monkeypatch, shard):
    monkeypatch.setattr(trie, "SHARD_CONVERSATIONS", shard[0])
    monkeypatch.setattr(trie, "SHARD_TURNS", shard[1])
    turns = made_up_turns(sum(shard))
    turns += [(1000, i, "user", f"turn {i % 3}") for i in range(40)] + [(1001, i, "user", f"turn {i % 3}") for i in range(30)]
    table = spark.createDataFrame([(*t, *"xyz") for t in turns], SCHEMA).repartition(6)
    ids = [t[0] for t in turns] + [-3, 2000]
    silent = spark.createDataFrame([(-3,), (2000,), (1000,), (None,)], "conv_id long")
    got = trie.prefix_trie(table, silent).collect()
    assert {tuple(r) for r in got} == slow_trie(turns, ids)
    assert len({(r.conv_id, r.depth) for r in got}) == len(got)


def test_no_conversations(spark):
    none = spark.createDataFrame([(None, 1, "user", "a", *"xyz")], SCHEMA)
    assert trie.prefix_trie(none).collect() == trie.prefix_trie(none.where("false")).collect() == []


def test_repeated_rows_and_equal_turns_are_turns(spark):
    rows = [(1, 0, "user", "a", *"xyz")] * 2 + [(2, 0, "user", "b", *"xyz"), (2, 0, "user", "a", *"xyz")]
    found = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.depth for r in found if r.conv_id == 1) == [0, 1, 2]
    again = trie.prefix_trie(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert {tuple(r) for r in found} == {tuple(r) for r in again}
