"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. Stages run one after another,
each writing its result, so that a failed run can go on after the last one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from demandflow.config import shared_dir
from demandflow.llm import exact_dedup, language_id, near_dedup, packing, personal_data, staging
from demandflow.llm.tables import documents


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no known language."""
    return language_id.in_known_language(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.without_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.without_near_duplicates(docs)


def privacy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data."""
    return personal_data.without_personal_data(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("language", language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("personal data", privacy),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Each stage's result goes to ``folder``, by default a new one in the shared
    checkpoint folder. Given the folder of a run that was stopped, stages that
    ended there are not run again.
    """
    docs, folder = documents(spark, sf_dir), folder or f"{shared_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        done = _finished(spark, path)
        if not done:
            done = f"{path}-{uuid.uuid4().hex}"
            with staging.temporary_tables(spark):
                stage(spark, docs, sf_dir).write.parquet(done)
        docs = spark.read.parquet(done)
    return docs


def _finished(spark: SparkSession, path: str) -> str | None:
    """A written result of a stage, of which each attempt has a folder of its own."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}-*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.globStatus(pattern) or []
    return found[0].getPath().getParent().toString() if len(found) else None
