"""The conversation trie against a plain walk over all starts, on turns made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from starlayer.llm import prefix_trie
from starlayer.llm.prefix_trie import conversation_trie, numbered_turns

COLUMNS = "conv_id long, turn int, role string, text string, position string"


def plain_trie(conversations):
    """Rows of the trie from a dict of conversation id to its list of (role, text)."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(m[:-1] == n for m in below if m) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _conversations(seed):
    rng = random.Random(seed)
    out = {i: [(rng.choice("ua"), rng.choice(["", "é!", "long text"])) for _ in range(rng.randrange(6))] for i in range(0, 4000, 90)}
    chain = [("u", f"turn {i % 7}") for i in range(30)]
    return out | {5000 + i: chain[: rng.randrange(20, 31)] for i in range(6)} | {7000: chain, 7001: chain}


@pytest.mark.parametrize("task_nodes", [3, 40, 100_000])
def test_trie_equals_a_plain_walk(spark, monkeypatch, task_nodes):
    monkeypatch.setattr(prefix_trie, "PIECE", 8)
    conversations = _conversations(1)
    rows = [(c, t, role, text, "clash") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = numbered_turns(spark.createDataFrame(rows, COLUMNS).repartition(3))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = conversation_trie(turns, ids, task_nodes).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(conversations)


def test_missing_values_and_ties(spark):
    rows = [(1, 2, "u", "b", ""), (1, None, None, "z", ""), (1, 2, "u", "a", ""), (2, 2, "u", None, ""), (1, 2, "u", "a", "")]
    got = numbered_turns(spark.createDataFrame(rows, COLUMNS)).orderBy("conv_id", "position").collect()
    assert list(map(tuple, got)) == [(1, 1, "", "z"), (1, 2, "u", "a"), (1, 3, "u", "a"), (1, 4, "u", "b"), (2, 1, "u", "")]
    empty = spark.createDataFrame([], COLUMNS)
    assert conversation_trie(numbered_turns(empty), empty).count() == 0
