"""Readers for the input tables, batch and streaming.

A table ``name`` lives at ``<data_dir>/<name>.parquet``: one Parquet file or a
folder of part files.  Reads always use the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandflow.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schema or TABLES[name]).parquet(table_path(data_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """Read one input table as a stream of arriving Parquet files.

    A folder table streams its part files (``max_files_per_trigger`` per
    micro-batch); a single-file table arrives as one batch.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema or TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
