"""Writers and readers for the files the jobs hand to each other.

CSV is written with a header, and every text survives a round trip: white space
and line breaks within it are kept, a field with nothing in it is NULL, and a
pair of quotes is an empty text. As a text may span lines, each file is read by
one task; write many files rather than a large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
#: Stands for empty text while a file is read, as the reader would take that for NULL.
_EMPTY = "\ue000empty text\ue000"
_BAD_LINE = "_bad_line"


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV folder at ``path`` with ``df``, one header per part file."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def write_sorted_csv(df: DataFrame, path: str, by: list[str]) -> None:
    """Replace ``path`` with ``df`` in ascending ``by`` order.

    The sort range-partitions the rows, so part file i holds keys that all
    come before those of part file i + 1; reading the parts in name order
    gives the rows in key order.
    """
    write_csv(df.orderBy(*by), path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV file or folder with a header.

    With a schema nothing is inferred; without one, Spark infers the types in
    an extra pass over the data (convenient for exploration, not for jobs).
    """
    reader = spark.read.options(**_CSV_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_csv_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read every part file of a CSV folder with a declared schema; a line that does not fit it fails the job."""
    return _texts_restored(_reader(spark).schema(schema).option("mode", "FAILFAST").csv(path), schema)


def read_csv_checked(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """(rows that fit the declared schema, the other lines) of a CSV folder.

    A line does not fit if it has too few or too many fields, or one that is not of its column's
    type. The second table has such lines in ``line``, next to what could be read of them.
    """
    lines = _reader(spark).schema(StructType([*schema.fields]).add(_BAD_LINE, "string")).option(
        "columnNameOfCorruptRecord", _BAD_LINE).option("columnPruning", "false").csv(path)
    bad = F.col(_BAD_LINE).isNotNull()
    return (_texts_restored(lines.where(~bad).drop(_BAD_LINE), schema),
            _texts_restored(lines.where(bad).withColumnRenamed(_BAD_LINE, "line"), schema))


def _reader(spark: SparkSession):
    return spark.read.options(**_CSV_OPTIONS, multiLine="true", emptyValue=_EMPTY)


def _texts_restored(df: DataFrame, schema: StructType) -> DataFrame:
    texts = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts})


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet folder at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    Rewriting a partition from the same input gives the same files, so a
    retried micro-batch leaves the table as one successful run would.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
