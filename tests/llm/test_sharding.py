"""Sharding by weighted draws: shares, slots, and what moves when weights change."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from demandflow.llm.sharding import even_tree, shard_of, sharded, with_new_region


def placed(spark, tree, rows=40_000):
    keys = spark.range(rows)
    return {r.id: r.shard for r in keys.select("id", shard_of(F.col("id"), tree).alias("shard")).collect()}


def test_shares_follow_weights(spark):
    tree = [[{0: 1.0, 1: 3.0}, {2: 2.0}], [{3: 4.0, 4: 0.0}]]
    counts = Counter(placed(spark, tree).values())
    assert set(counts) == {0, 1, 2, 3}
    for shard, weight in ((0, 1), (1, 3), (2, 2), (3, 4)):
        assert abs(counts[shard] - 4000 * weight) < 400


def test_rows_move_only_where_weights_change(spark):
    tree = even_tree(3, 2, 2)
    before = placed(spark, tree)
    after = placed(spark, with_new_region(tree))
    assert {after[k] for k in before if after[k] != before[k]} == {12}
    heavier = [[dict(rack) for rack in region] for region in tree]
    heavier[1][0][5] = 3.0
    after = placed(spark, heavier)
    moved = {(before[k], after[k]) for k in before if after[k] != before[k]}
    assert moved and all(new in (4, 5, 6, 7) for _, new in moved)


def test_slots_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr("demandflow.llm.sharding._NUMBERED_TOGETHER", 50)
    texts = [None, "", "ä", "long " * 100_000] + ["same"] * 300
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(7, "same", "x")] * 5 + [(None, "lost", None)] * 80
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(4)
    tree = even_tree(2, 2, 2)
    found = sharded(docs, tree, with_new_region(tree)).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    expected = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == expected
    assert len({r.shard for r in found if r.doc_id is None}) == len({r.shard for r in found if r.doc_id == 7}) == 1
    assert sharded(docs.limit(0), tree).count() == 0
