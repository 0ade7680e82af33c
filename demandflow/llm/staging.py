"""Tables that operators write between steps, and joins that depend on a table's size.

Steps are cut by writing Parquet under the shared checkpoint folder: a lost
executor then re-reads a file instead of repeating the work before it, and
each expensive pass runs once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandflow.config import shared_dir

#: The largest table that a join may send to every executor.
BROADCAST_BYTES = 10 << 20

#: Rows whose hashes a join may send to every executor, so that other texts stay out of its shuffle.
FILTER_ROWS = 4_000_000

#: Text sent to a Python worker at a time. Work arrays take some ten times as much.
BATCH_BYTES = 2 << 20

_written: list[str] = []


def small_batches(spark: SparkSession, size: int = BATCH_BYTES) -> None:
    """Have the session send texts to Python in batches of bounded size, however long they are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/staged-{uuid.uuid4().hex}/{name}"
    _written.append(path.rsplit("/", 1)[0])
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables staged within the block at its end. Write results within it, too; others stay readable."""
    before = len(_written)
    try:
        yield
    finally:
        release(spark, before)


def release(spark: SparkSession, before: int = 0) -> None:
    """Remove the tables staged so far in this process, but for the first ``before``, once their results have been written."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    while len(_written) > before:
        path = jvm.org.apache.hadoop.fs.Path(_written.pop())
        path.getFileSystem(conf).delete(path, True)


def _row_bytes(kind: T.DataType, column: Column) -> Column:
    """About how much memory a value takes, with all entries of its lists."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return 16 + F.coalesce(F.octet_length(column), F.lit(0)).cast("long")
    if isinstance(kind, T.ArrayType):
        fields = len(kind.elementType.fields) + 2 if isinstance(kind.elementType, T.StructType) else 1
        return 16 + F.greatest(F.size(column), F.lit(0)).cast("long") * 8 * fields
    return F.lit(8).cast("long")


def small_or_shuffled(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a staged table for broadcast if its values take few enough bytes; else joins shuffle as usual.

    ``rows`` gives the number of rows of a table that is not staged and holds numbers only.
    """
    if rows is None:
        each = reduce(add, [_row_bytes(f.dataType, F.col(f.name)) for f in df.schema.fields])
        size = df.agg(F.sum(each)).first()[0] or 0
    else:
        size = rows * 8 * len(df.columns)
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def split_by_key(docs: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows of ``docs`` whose keys may be in ``wanted``, rows whose keys are not), for joins that shuffle texts.

    ``wanted`` is a staged table. Keys are told apart by a 64-bit hash, so a join on the keys themselves must follow.
    With too many rows in ``wanted``, all rows count as possible matches.
    """
    if wanted.count() > FILTER_ROWS:
        return docs, docs.limit(0)
    hashed = docs.withColumn("_hash", F.xxhash64(*keys))
    hashes = F.broadcast(wanted.select(F.xxhash64(*keys).alias("_hash")).distinct())
    return tuple(hashed.join(hashes, "_hash", how).drop("_hash") for how in ("left_semi", "left_anti"))


def keep_decided(docs: DataFrame, decisions: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Rows of ``docs`` that ``decisions`` keeps.

    ``keys`` gives, for each key column of ``decisions``, the expression that
    yields it from a row of ``docs``. ``decisions`` has one row per document
    with a ``kept`` flag. Of rows that repeat every key one stays.
    """
    names = [f"_key_{i}" for i in range(len(keys))]
    found = staged(
        decisions.groupBy(*[F.col(k).alias(n) for k, n in zip(keys, names)])
        .agg(F.max("kept").alias("_kept"), F.count("*").alias("_rows"))
        .where(~F.col("_kept") | (F.col("_rows") > 1)), "decided")
    keyed = docs.select("*", *[e.alias(n) for e, n in zip(keys.values(), names)])
    gone = found.where(~F.col("_kept"))
    left = _match(keyed, small_or_shuffled(gone), names, "left_anti")
    repeated = found.where("_kept").drop("_kept", "_rows")
    if not repeated.isEmpty():
        repeated = small_or_shuffled(repeated)
        left = _match(left, repeated, names, "left_anti").unionByName(
            _match(left, repeated, names, "left_semi").dropDuplicates(names))
    return left.drop(*names)


def _match(left: DataFrame, right: DataFrame, names: Sequence[str], how: str) -> DataFrame:
    left, right = left.alias("l"), right.alias("r")
    on = [F.col(f"l.{n}").eqNullSafe(F.col(f"r.{n}")) for n in names]
    return left.join(right, on, how)
