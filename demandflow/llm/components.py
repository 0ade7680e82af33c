"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (columns ``a`` and ``b``, whole numbers).

    Returns ``node`` and ``component`` for the nodes that can reach a smaller
    one; every other node is its own component. Alternates two steps until
    nothing changes: each node's larger neighbours are linked to its smallest
    neighbour, then its smaller ones are. The number of rounds grows with the
    logarithm of the node count, and no node's neighbours are ever gathered in
    one task, so a hub with millions of links is no obstacle.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")).select("x.*")
        links = staged(smaller.where("a <> b").distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def with_smallest_id(grouped: DataFrame, id_column: str) -> DataFrame:
    """Add ``component_id``, the smallest id of each ``group``, and ``kept``, true for one row of it.

    ``row`` numbers the rows; null ids come last.
    """
    order = F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column), F.col("row"))
    firsts = grouped.groupBy("group").agg(F.min(order).alias("first"))
    return grouped.join(firsts, "group").select(
        *[c for c in grouped.columns if c != "group"], F.col(f"first.{id_column}").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"))
