"""Token totals for every context limit, from one exact histogram of document lengths."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandflow.llm.staging import small_batches, staged
from demandflow.llm.tables import documents
from demandflow.llm.word_tokens import tokenizer, vocabulary

#: Lengths that are summed up together in one task.
_BLOCK = 4096


def token_count(text: Column, content: str) -> Column:
    """Number of tokens of each text under a vocabulary (a tokenizer file's content); 0 for null."""
    spark = SparkSession.getActiveSession()
    small_batches(spark)
    shared = spark.sparkContext.broadcast(content)

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(tokenizer(shared.value).count(texts).astype(np.int64))

    return count(text)


def length_table(lengths: DataFrame) -> DataFrame:
    """What each context limit means for a corpus, from a column ``length`` of token counts.

    One row per length that occurs, to be read as a limit. ``documents`` have
    exactly this length; ``documents_from`` and ``tokens_from`` count those of
    this length or more; ``tokens_kept`` is the corpus total if every document
    is cut to the limit; ``share_whole`` of all documents fit uncut, so the
    first row that reaches q holds the q-quantile. Empty for no documents.
    """
    histogram = staged(lengths.groupBy("length").agg(F.count("*").alias("documents")), "lengths")
    histogram = histogram.withColumn("block", F.floor(F.col("length") / _BLOCK))
    tokens = F.col("documents") * F.col("length")
    blocks = histogram.groupBy("block").agg(F.sum("documents").alias("n"), F.sum(tokens).alias("t"))
    later = Window.partitionBy(F.lit(0)).orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    blocks = blocks.select("block", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_later") for c in "nt"],
                           *[F.sum(c).over(whole).alias(f"{c}_all") for c in "nt"])
    up = Window.partitionBy("block").orderBy(F.desc("length"))
    summed = histogram.join(blocks, "block").select(
        "length", "documents", (F.sum("documents").over(up) + F.col("n_later")).alias("documents_from"),
        (F.sum(tokens).over(up) + F.col("t_later")).alias("tokens_from"), "n_all", "t_all")
    kept = F.col("t_all") - F.col("tokens_from") + F.col("length") * F.col("documents_from")
    fitting = (F.col("n_all") - F.col("documents_from") + F.col("documents")) / F.col("n_all")
    return summed.select("length", "documents", "documents_from", "tokens_from",
                         kept.alias("tokens_kept"), fitting.alias("share_whole"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all documents for every context limit."""
    return length_table(documents(spark, data_dir).select(token_count(F.col("text"), vocabulary()).alias("length")))
