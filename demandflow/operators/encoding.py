"""Category indexing and feature vectors.

Categories are indexed by falling frequency, ties by ascending value, and an
unseen or NULL category gets index k (the number of known values): the rule
of MLlib's ``StringIndexer(stringOrderType="frequencyDesc",
handleInvalid="keep")``.  The indexer's fit counts values in one distributed
aggregation and keeps only the k labels.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_index(df: DataFrame, cols: list[str]) -> DataFrame:
    """The index table: (column_name, index, value, rows) for each category column.

    One row per distinct non-NULL value, ranked by descending count then
    ascending value from 0, plus a NULL row with index k holding the NULL
    count (0 when there is none).
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    counts = (df.select(F.inline(pairs)).groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("rows")))
    known = counts.where(F.col("value").isNotNull())
    rank = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
    indexed = known.select("column_name", (F.row_number().over(rank) - 1).cast("int").alias("index"),
                           "value", "rows")
    k = known.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("k"))
    nulls = counts.where(F.col("value").isNull()).select("column_name", F.col("rows").alias("nulls"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    null_rows = (names.join(k, "column_name", "left").join(nulls, "column_name", "left")
                 .select("column_name", F.coalesce("k", F.lit(0)).cast("int").alias("index"),
                         F.lit(None).cast("string").alias("value"),
                         F.coalesce("nulls", F.lit(0)).cast("bigint").alias("rows")))
    return indexed.unionByName(null_rows)


def category_indexer(cols: list[str], suffix: str = "_idx") -> StringIndexer:
    """One StringIndexer for all ``cols``: a single pass over the data to fit."""
    return StringIndexer(inputCols=cols, outputCols=[f"{c}{suffix}" for c in cols],
                         stringOrderType="frequencyDesc", handleInvalid="keep")


def fit_one_hot_features(df: DataFrame, numeric: list[str], categories: list[str],
                         output: str = "features") -> PipelineModel:
    """Index ``categories``, one-hot them and assemble ``numeric`` + blocks.

    Each block has length k with a 1 at the value's index; the unknown
    bucket k is the dropped last slot, so an unseen or NULL category is all
    zeros.  A category without any known value has a block of length 0.
    """
    indexer = category_indexer(categories).fit(df)
    known = [c for c, labels in zip(categories, indexer.labelsArray) if labels]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in known], outputCols=[f"{c}_vec" for c in known], dropLast=True)
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in known], outputCol=output, handleInvalid="error")
    encoders = [encoder.fit(indexer.transform(df))] if known else []
    return PipelineModel([indexer, *encoders, assembler])


def fit_indexed_features(df: DataFrame, numeric: list[str], categories: list[str],
                         output: str = "features") -> PipelineModel:
    """Index ``categories`` and assemble ``numeric`` + the indexes into one vector."""
    indexer = category_indexer(categories)
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_idx" for c in categories],
                                outputCol=output, handleInvalid="error")
    return Pipeline(stages=[indexer, assembler]).fit(df)


def as_array(vector_col: str) -> F.Column:
    """A vector column as array<double>, dense or sparse alike."""
    return vector_to_array(F.col(vector_col), "float64")


def any_null(cols: list[str]) -> F.Column:
    """True when any of ``cols`` is NULL."""
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out
