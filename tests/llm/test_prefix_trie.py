"""Trie nodes equal those of a plain walk over all prefixes. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ratingflow.llm import prefix_trie
from ratingflow.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node int, n_convs string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    """The same from a dict of conversation id to its list of (role, text)."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    nodes = []
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        parents = {p[:-1] for p in members if p}
        nodes.append((
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), sum(len(p) == len(path) + 1 for p in below),
            sum(p not in parents for p in below), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path)).encode()).hexdigest(),
        ))
    return sorted(nodes, key=lambda n: n[:2])


def found_trie(*args):
    return sorted((tuple(r) for r in conversation_trie(*args).select(*COLUMNS).collect()), key=lambda n: n[:2])


@pytest.mark.parametrize("shard", [2048, 3])
def test_equals_plain_walk(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", shard)
    rng = random.Random(4)
    conversations = {i: [(rng.choice(["user", ""]), rng.choice(["", "a", "ü"])) for _ in range(rng.randrange(5))] for i in range(60)}
    conversations |= {i: [("user", "hello"), ("assistant", "hi")] for i in range(100, 140)}  # one conversation over and over
    conversations |= {200 + i: [("user", "hello")] * i for i in range(30)}
    rows = [(i, t, r or None, x or None, 1, "x") for i, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert found_trie(turns, ids) == plain_trie(conversations)
    del ids
    assert found_trie(turns) == plain_trie({i: t for i, t in conversations.items() if t})


def test_order_and_boundaries_of_turns(spark):
    rows = [(1, 5, "ab", "c"), (1, None, "a", "bc"), (2, 0, "ab", "c"), (3, 0, "a", "bc"), (3, 1, "ab", "c"), (None, 0, "ab", "c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert found_trie(turns) == plain_trie({1: [("a", "bc"), ("ab", "c")], 2: [("ab", "c")], 3: [("a", "bc"), ("ab", "c")]})


def test_long_conversation_and_no_rows(spark):
    turns = spark.range(3000).selectExpr("7L AS conv_id", "id AS turn", "'user' AS role", "'x' AS text")
    found = found_trie(turns)
    assert [n[1] for n in found] == list(range(3001)) and all(n[5] == 1 and n[6] == 0 for n in found)
    assert conversation_trie(turns.limit(0)).count() == 0
