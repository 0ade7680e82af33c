"""Input tables of the text and vector jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandflow.sources.tables import table_path

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
EMBEDDINGS = "vec_id bigint, embedding array<float>, label int"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(table_path(data_dir, "documents"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(EMBEDDINGS).parquet(table_path(data_dir, "embeddings"))
