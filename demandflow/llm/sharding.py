"""Shards chosen by a tree of weighted hash draws: region, then rack, then shard.

At each level every child draws a time from the row's id and its own name, the
faster the heavier it is, and the first one takes the row. A child's draw does
not depend on its siblings, so when weights change, rows move only into or out
of the subtrees whose weight changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandflow.llm.staging import small_or_shuffled, staged
from demandflow.llm.tables import documents

#: Regions of racks of shards: each shard's number and weight.
Tree = list[list[dict[int, float]]]

#: Bytes that each document takes besides its text.
OVERHEAD = 16
#: Rows of a shard that are numbered together in one task.
_NUMBERED_TOGETHER = 100_000


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    """A tree of equal shards, with ``racks`` racks in each region and ``shards`` shards in each rack."""
    numbers = iter(range(regions * racks * shards))
    return [[{next(numbers): 1.0 for _ in range(shards)} for _ in range(racks)] for _ in range(regions)]


def with_new_region(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own: rows move into this shard only.

    A shard added to a rack that exists makes its region and rack heavier, too.
    Their other shards then receive some rows as well.
    """
    number = 1 + max(shard for region in tree for rack in region for shard in rack)
    return [*tree, [{number: weight}]]


def _first(key: Column, names: Column, weights: Column) -> Column:
    """The place of the child that takes a row, from 0."""
    def time(name: Column, weight: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, name), 11) + 0.5) / float(1 << 53)
        return F.when(weight > 0, -F.log(draw) / weight).otherwise(float("inf"))

    times = F.zip_with(names, weights, time)
    return (F.array_position(times, F.array_min(times)) - 1).cast("int")


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of each row, by a column of any type that tells rows apart. Rows with equal keys share one."""
    racks = [[sum(rack.values()) for rack in region] for region in tree]
    region = _first(F.xxhash64(key), F.lit(list(range(len(tree)))), F.lit([float(sum(r)) for r in racks]))
    return F.transform(F.array(region), lambda r: _within(F.xxhash64(key, r), r, tree, racks))[0]


def _within(key: Column, region: Column, tree: Tree, racks: list[list[float]]) -> Column:
    def levels(values: list) -> Column:
        return F.array(*[levels(v) if isinstance(v, list) else F.lit(v) for v in values])

    shards = levels([[list(rack) for rack in r] for r in tree])
    weights = levels([[[float(w) for w in rack.values()] for rack in r] for r in tree])
    rack = _first(key, F.sequence(F.lit(0), F.size(shards[region]) - 1), levels(racks)[region])
    return F.transform(F.array(rack), lambda k: shards[region][k][
        _first(F.xxhash64(key, k), shards[region][k], weights[region][k])])[0]


def sharded(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Where each document goes: its shard and its slot there, and its shard in a ``grown`` tree.

    Columns: ``doc_id``, ``size`` (bytes of text, and ``OVERHEAD``),
    ``text_crc32``, ``shard``, ``slot`` (from 0 without gaps) and
    ``grown_shard`` (null without a grown tree). Further columns of ``docs``
    are not used. A null text counts as empty. A document without id is placed
    by its text. Repeated rows share a shard and take a slot each. No
    documents give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    crc = F.crc32(text)
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), crc))
    rows = docs.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
                       crc.alias("text_crc32"), key.alias("_key"))
    after = shard_of(F.col("_key"), grown) if grown else F.lit(None).cast("int")
    placed = staged(rows.select("*", shard_of(F.col("_key"), tree).alias("shard"), after.alias("grown_shard"),
                                F.monotonically_increasing_id().alias("_row")).drop("_key"), "placed")
    groups = 1 + placed.count() // _NUMBERED_TOGETHER
    placed = placed.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    sizes = staged(placed.groupBy("shard", "_group").count(), "sizes")
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("shard", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin"))
    order = Window.partitionBy("shard", "_group").orderBy("_row")
    return placed.withColumn("_number", F.row_number().over(order) - 1).join(
        small_or_shuffled(begins, sizes.count()), ["shard", "_group"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_number") + F.col("_begin")).alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 equal shards, and where they would be with one more; only ids and the tree decide (``key``)."""
    tree = even_tree(regions=4, racks=2, shards=5)
    places = sharded(documents(spark, data_dir), tree, with_new_region(tree))
    return places.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
