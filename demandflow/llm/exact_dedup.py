"""Exact duplicates: frequent texts are settled by broadcast, all others by one shuffle.

A text that makes up a large share of a corpus would send all its copies to
one task. A Misra-Gries summary of the text digests finds every such text in
bounded memory. The summary's candidates are counted exactly, and the copies of
these few are removed where they are read. What is left holds no large group,
so ordinary shuffling by digest is balanced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandflow.llm.staging import keep_decided, staged
from demandflow.llm.tables import documents
from demandflow.llm.text import SPACES

#: Digests a summary can hold. Texts above 2 / COUNTERS of all rows are always found.
COUNTERS = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which each run of white space is one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), f"{SPACES}+", " "), 256)


def frequent_values(df: DataFrame, column: str, counters: int) -> DataFrame:
    """At most ``counters`` values, among them all that fill more than 2 / counters of the rows."""

    def summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        for frame in frames:
            held = held.add(frame[column].value_counts(), fill_value=0).astype("int64")
            if len(held) > counters:
                held -= held.nlargest(counters + 1).iloc[-1]
                held = held[held > 0]
        yield pd.DataFrame({column: held.index.astype("object"), "held": held.to_numpy()})

    rows = df.count()
    summaries = df.select(column).mapInPandas(summarise, f"{column} string, held long")
    return (summaries.groupBy(column).agg(F.sum("held").alias("held"))
            .where(F.col("held") > rows / (counters + 1)).select(column))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     counters: int = COUNTERS, digest: Callable[[Column], Column] = text_digest) -> DataFrame:
    """One row per document: which document of equal text stays, and how many share the text.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    The smallest id stays; ids that are null come last. Of repeated rows with
    that id exactly one is marked kept. Null texts equal empty ones. ``digest``
    says what makes texts equal.
    """
    digests = staged(docs.select(
        F.col(id_column).alias("doc_id"), digest(F.col(text_column)).alias("text_sha256"))
        .withColumn("row", F.monotonically_increasing_id()), "digests")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.col("row"))
    candidates = F.broadcast(frequent_values(digests, "text_sha256", counters))
    winners = staged(digests.join(candidates, "text_sha256").groupBy("text_sha256")
                     .agg(F.min(order).alias("first"), F.count("*").alias("copies")), "winners")
    marked = digests.join(F.broadcast(winners), "text_sha256", "left")
    copy_of_frequent = F.coalesce(F.col("row") != F.col("first.row"), F.lit(False))
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    removed = marked.where(copy_of_frequent).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        F.lit(False).alias("kept"), "text_sha256")
    group = Window.partitionBy("text_sha256").orderBy(F.col("doc_id").asc_nulls_last(), "row")
    whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = marked.where(~copy_of_frequent).select(
        "doc_id", F.first("doc_id").over(whole).alias("keep_id"),
        F.coalesce("copies", F.count("*").over(whole)).alias("group_size"),
        (F.row_number().over(group) == 1).alias("kept"), "text_sha256")
    return removed.select(columns).unionByName(rest.select(columns))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay: one of each group of equal texts, with all their columns."""
    return keep_decided(docs, exact_duplicates(docs), {
        "doc_id": F.col("doc_id"), "text_sha256": text_digest(F.col("text"))})


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(documents(spark, data_dir))
