"""The tree of turns that conversations share from their beginning.

Conversations that begin alike can share the work spent on their common turns,
when they are stored, and when a model reads them. Comparing them turn by turn
would shuffle every turn. Instead, each conversation is cut into blocks of a
fixed number of turns, and grouped by the digests of successive blocks. Where
only one block follows a common beginning, all its turns have the same members,
and nothing else needs to be compared. Turns are compared one by one only
inside blocks whose siblings differ.

A prefix is known by a digest of 128 bits over its turns and their positions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandflow.llm.staging import small_or_shuffled, staged

#: Turns compared at once.
BLOCK = 4
#: Conversation ids joined into one string at a time.
_IDS = 4096

_AT, _UP = ["depth", "a", "b"], ["depth", "up_a", "up_b"]


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row for each distinct sequence of first turns of any conversation, and one for the root.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns
    are not used. ``conversations`` may name, by ``conv_id``, conversations
    that have no turns.

    Columns: ``conv_id`` (the smallest one that begins so), ``depth`` (turns in
    the sequence), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_tokens`` (the bytes that need not be kept twice),
    both over the whole subtree, and ``ends_sha256`` (a digest of the ids of
    the conversations that end here).

    Turns are ordered by ``turn``, null first; repeated rows are turns of
    their own. A null role or text counts as empty. Rows without ``conv_id``
    are left out. No conversations give no rows, not even a root.
    """
    blocks = staged(_blocks(turns, block), "blocks")
    ends = blocks.where("end.depth = size").select("conv_id", "end.*")
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(
            blocks.select("conv_id").distinct(), "conv_id", "left_anti")
        ends = ends.unionByName(silent.selectExpr("conv_id", "0 as depth", "0L as a", "0L as b"))
    ends = staged(ends, "ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").selectExpr(
        "0 as depth", "0L as a", "0L as b", "null as up_a", "null as up_b", "0L as n_bytes", "conv_id", "n_convs")
    nodes = staged(_shared_turns(blocks).unionByName(root), "nodes")
    above = nodes.selectExpr("depth + 1 as depth", "a as up_a", "b as up_b", "conv_id as parent_conv_id")
    nodes = staged(nodes.join(small_or_shuffled(above), _UP, "left").join(_digests(ends), _AT, "left"), "linked_nodes")
    return _with_subtrees(nodes)


def _blocks(turns: DataFrame, block: int) -> DataFrame:
    """Each conversation's blocks: where they start and end, and the turns in between."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"),
        F.octet_length(text).cast("long").alias("n_bytes"))
    conversation = Window.partitionBy("conv_id")
    order = conversation.orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    upto = conversation.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = said.withColumn("depth", F.row_number().over(order)).select(
        "*", F.bit_xor(F.xxhash64("x", "depth")).over(upto).alias("a"),
        F.bit_xor(F.xxhash64("y", "depth")).over(upto).alias("b"), F.count("*").over(conversation).alias("size"))
    before = conversation.orderBy("depth")
    placed = placed.withColumns({f"up_{c}": F.lag(c, 1, 0).over(before) for c in "ab"})
    return placed.groupBy("conv_id", F.floor((F.col("depth") - 1) / block).alias("block"), "size").agg(
        F.min(F.struct(*_UP)).alias("start"), F.max(F.struct(*_AT)).alias("end"),
        F.sort_array(F.collect_list(F.struct(*_AT, "up_a", "up_b", "n_bytes"))).alias("turns"))


def _shared_turns(blocks: DataFrame) -> DataFrame:
    """Each distinct sequence of first turns, with its number of members and the smallest one."""
    groups = staged(blocks.groupBy("end").agg(
        F.any_value("start").alias("start"), F.any_value("turns").alias("turns"),
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")), "block_groups")
    alone = groups.groupBy("start").agg(F.count("*").alias("siblings"), F.any_value("end").alias("end")).where(
        "siblings = 1").select("end")
    columns = [F.inline("turns"), "conv_id", "n_convs"]
    whole = groups.join(alone, "end", "left_semi").select(*columns)
    split = groups.join(alone, "end", "left_anti").select(*columns).groupBy(*_AT, "up_a", "up_b", "n_bytes").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return whole.unionByName(split)


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, in order.

    Ids are sorted and joined in ranges of bounded size; only the digest itself
    has to be taken in one go, and it reads one range at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key != at:
                    if at:
                        done.append((*at, state.hexdigest()))
                    at, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            if done:
                yield _batch(done)
        if at:
            yield _batch([(*at, state.hexdigest())])

    ranges = ends.groupBy(*_AT, F.floor(F.col("conv_id") / _IDS).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = ranges.repartition(*_AT).sortWithinPartitions(*_AT, "range").select(*_AT, "ids")
    return ordered.mapInArrow(digest, "depth int, a long, b long, ends_sha256 string")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[*_AT, "ends_sha256"])


def _with_subtrees(nodes: DataFrame) -> DataFrame:
    """Add children, and sums over subtrees.

    The nodes whose smallest member is one conversation are the lower end of
    its path. So each conversation has at most one such chain, which hangs on
    a chain of a smaller id. Whole chains are summed up first, over twice as
    many levels of chains each time.
    """
    children = nodes.where("depth > 0").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    nodes = staged(nodes.join(children, ["conv_id", "depth"], "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "leaves": F.when(F.col("n_children").isNull(), 1).otherwise(0),
        "saved": (F.col("n_convs") - 1) * F.col("n_bytes")}), "counted_nodes")
    sums = [F.sum(c).alias(c) for c in ("leaves", "saved")]
    chains = staged(nodes.groupBy("conv_id").agg(
        F.min_by("parent_conv_id", "depth").alias("above"), (F.min("depth") - 1).alias("depth"), *sums), "chains")
    hangs = chains.select("conv_id", F.col("above").alias("on"), "depth")
    chains = chains.drop("depth")
    while not (rising := chains.where("above is not null")).isEmpty():
        more = rising.groupBy(F.col("above").alias("conv_id")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        higher = rising.select(F.col("conv_id").alias("above"), F.col("above").alias("higher"))
        chains = staged(
            chains.join(more, "conv_id", "left").join(small_or_shuffled(higher), "above", "left").select(
                "conv_id", F.col("higher").alias("above"),
                *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")]), "chains")
    hanging = hangs.join(chains, "conv_id").groupBy(F.col("on").alias("conv_id"), "depth").agg(
        F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    leaves, saved = (F.sum(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).over(below) for c in ("leaves", "saved"))
    return nodes.join(hanging, ["conv_id", "depth"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        leaves.alias("n_leaves"), saved.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
