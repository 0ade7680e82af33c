"""The tree of shared first turns against one built from whole conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from demandflow.llm.conversation_tree import prefix_tree


def plain_tree(conversations):
    """Nodes of a tree over {conversation id: list of (role, text)}."""
    members, children, out = {}, {}, {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    for path in sorted(members, key=len, reverse=True):
        below, own = children.get(path, []), members[path]
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        out[path] = (min(own), len(path), min(members[path[:-1]]) if path else None, len(own), len(below),
                     sum(out[p][5] for p in below) if below else 1,
                     sum(out[p][6] for p in below) + (len(own) - 1) * (len(path[-1][1].encode()) if path else 0),
                     hashlib.sha256(ends.encode()).hexdigest())
    return set(out.values())


@pytest.mark.parametrize("block", [1, 3])
def test_equals_plain_tree(spark, monkeypatch, block):
    monkeypatch.setattr("demandflow.llm.conversation_tree._IDS", 7)
    rng = random.Random(block)
    # Made-up chat turns.
    said = ["hi", "no", "ä", "", "tell me more " * 50]
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(said[:2 + c % 4])) for _ in range(rng.randrange(1, 8))]
                     for c in range(-5, 150)}
    conversations |= {c: [("user", "same")] * 3 for c in range(200, 260)}
    conversations[300] = [("user", "hi")] * 60
    rows = [(c, t, r or None, x or None, "x") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rows = [(c, None if t == 0 else t, *rest) for c, t, *rest in rows] + [(None, 1, "user", "lost", "x")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(3)
    assert {tuple(r) for r in prefix_tree(turns, block=block).collect()} == plain_tree(conversations)
    silent = spark.createDataFrame([(-9,), (400,), (300,), (None,)], "conv_id long")
    found = {tuple(r) for r in prefix_tree(turns, silent, block).collect()}
    assert found == plain_tree(conversations | {-9: [], 400: []})


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree(turns).count() == 0
    assert [r.n_convs for r in prefix_tree(turns, spark.range(3).withColumnRenamed("id", "conv_id")).collect()] == [3]


def test_repeated_rows_are_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi")] * 3, "conv_id long, turn long, role string, text string")
    assert {tuple(r) for r in prefix_tree(turns).collect()} == plain_tree({1: [("user", "hi")] * 3})
