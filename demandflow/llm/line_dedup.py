"""Removal of lines that many documents share, such as licences, menus and notices."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.llm.staging import small_or_shuffled, staged
from demandflow.llm.tables import documents

_SPACES = " \t\n\x0b\x0c\r"


def _hashes(line: Column) -> list[Column]:
    """Two independent 64-bit hashes: together they tell all lines of any corpus apart."""
    return [F.xxhash64(line).alias("hash_a"), F.xxhash64(F.lit(1), line).alias("hash_b")]


def _normalised(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def common_lines(docs: DataFrame, min_documents: int, min_length: int) -> DataFrame:
    """Hashes of the normalised lines found in at least ``min_documents`` documents."""
    lines = F.transform(F.split(_normalised(F.col("text")), "\n"), lambda line: F.btrim(line, F.lit(_SPACES)))
    each = docs.select(F.explode(F.array_distinct(lines)).alias("line")).where(F.length("line") >= min_length)
    return (each.select(*_hashes(F.col("line"))).groupBy("hash_a", "hash_b").agg(F.count("*").alias("documents"))
            .where(F.col("documents") >= min_documents).select("hash_a", "hash_b"))


def without_common_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """Each document's text without the lines that many documents share.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z. A line of at least ``min_length`` characters in at least
    ``min_documents`` documents goes wherever it stands. Returns ``doc_id``,
    ``n_lines`` (before), ``n_dropped`` and ``text``. A null text counts as one
    empty line; a text that loses every line becomes empty. Repeated rows are
    documents of their own.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    common = small_or_shuffled(staged(common_lines(docs, min_documents, min_length), "common"))
    lines = docs.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line"))
    hashed = lines.select("*", *_hashes(F.btrim(_normalised(F.col("line")), F.lit(_SPACES))))
    marked = hashed.join(common.withColumn("common", F.lit(True)), ["hash_a", "hash_b"], "left")
    left = F.collect_list(F.when(F.col("common").isNull(), F.struct("position", "line")))
    return marked.groupBy("row", "doc_id").agg(
        F.count("*").alias("n_lines"), F.count("common").alias("n_dropped"), F.sort_array(left).alias("left")
    ).select("doc_id", "n_lines", "n_dropped", F.array_join("left.line", "\n").alias("text"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses, and a digest of the text that is left."""
    return without_common_lines(documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
