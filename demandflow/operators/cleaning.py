"""Typing and de-duplication of the raw exports.

Raw exports repeat rows and sometimes send one key twice with different
values.  ``resolve_versions`` handles both in a single aggregation: per key it
keeps the smallest and the largest version (as a struct of every value
column).  Equal extremes mean all rows of the key agree, so the key is clean;
different extremes mean a conflict, and the key is quarantined.  min and max
combine partially, so however often a key is repeated, a task holds one version
of each extreme.  Unless the rows are already dealt by series (see
``by_series``), they combine before the shuffle, too.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.functions.dates import parse_us_date

STORE_DAY_KEY = ["Store", "Date"]
STORE_DAY_VALUES = ["DayOfWeek", "Sales", "Customers", "Open", "Promo", "StateHoliday",
                    "SchoolHoliday"]
PRODUCT_DAY_KEY = ["product_id", "location_id", "date"]
PRODUCT_DAY_VALUES = ["units_sold", "inventory_level"]
PRODUCT_SERIES = ["product_id", "location_id"]

#: Conflicting keys that are sent to every task; more of them are joined by a shuffle.
FEW_CONFLICTS = 100_000


def with_parsed_date(raw: DataFrame, text_col: str = "Date", raw_col: str = "RawDate") -> DataFrame:
    """Replace the ``M/d/yyyy`` text column by a DATE; keep the text as ``raw_col``."""
    cols = [parse_us_date(F.col(c)).alias(c) if c == text_col else F.col(c) for c in raw.columns]
    return raw.select(*cols, F.col(text_col).alias(raw_col))


def typed_store_days(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a parsed DATE, quarantined rows with their raw Date text)."""
    parsed = with_parsed_date(raw)
    typed = parsed.filter(F.col("Date").isNotNull()).drop("RawDate")
    bad = (parsed.filter(F.col("Date").isNull())
           .select(*[F.col("RawDate").alias("Date") if c == "Date" else F.col(c)
                     for c in raw.columns]))
    return typed, bad


def resolve_versions(df: DataFrame, key: list[str], values: list[str]) -> tuple[DataFrame, DataFrame]:
    """(one row per clean key, the keys whose rows disagree).

    NULL counts as a value: a key sent once with NULL and once with 5 is a
    conflict; copies that agree, NULLs included, count once.
    """
    return _split(_per_key(df, key, values), key, values)


def _per_key(df: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    versions = F.struct(*values)
    return df.groupBy(*key).agg(F.min(versions).alias("_lo"), F.max(versions).alias("_hi"))


def _split(per_key: DataFrame, key: list[str], values: list[str]) -> tuple[DataFrame, DataFrame]:
    agree = F.col("_lo").eqNullSafe(F.col("_hi"))
    clean = per_key.filter(agree).select(*key, *[F.col(f"_lo.{v}").alias(v) for v in values])
    conflicts = per_key.filter(~agree).select(*key)
    return clean, conflicts


@contextmanager
def resolved(df: DataFrame, key: list[str], values: list[str]):
    """``resolve_versions`` for jobs that write both results: the rows are read and shuffled once.

    Conflicts are rare as a rule. Then they go to the rows, which need no shuffle to be quarantined.
    """
    per_key = _per_key(df, key, values).persist()
    try:
        clean, conflicts = _split(per_key, key, values)
        yield clean, F.broadcast(conflicts) if conflicts.count() <= FEW_CONFLICTS else conflicts
    finally:
        per_key.unpersist()


def conflicting_versions(df: DataFrame, conflicts: DataFrame, key: list[str]) -> DataFrame:
    """Every distinct version of the conflicting keys, for quarantine."""
    return df.join(conflicts, key, "left_semi").distinct()


def clean_store_days(raw: DataFrame) -> DataFrame:
    """One row per (Store, Date): parsed dates, copies once, conflicting keys left out."""
    typed, _ = typed_store_days(raw)
    clean, _ = resolve_versions(typed, STORE_DAY_KEY, STORE_DAY_VALUES)
    return clean


def by_series(raw: DataFrame, ordered: bool = False) -> DataFrame:
    """Product days with all rows of a series in one task, for cleaning and for windows over the series.

    Both then do without a shuffle of their own. With ``ordered``, the tasks hold ascending ranges of series.
    """
    return raw.repartitionByRange(*PRODUCT_SERIES) if ordered else raw.repartition(*PRODUCT_SERIES)


def clean_product_days(raw: DataFrame, ordered: bool = False) -> DataFrame:
    """One row per (product_id, location_id, date); ids compared exactly as stored. See ``by_series`` for ``ordered``."""
    clean, _ = resolve_versions(by_series(raw, ordered), PRODUCT_DAY_KEY, PRODUCT_DAY_VALUES)
    return clean.select("date", "product_id", "location_id", *PRODUCT_DAY_VALUES)


def trading_days(days: DataFrame) -> DataFrame:
    """Days on which the store was open and sold something; NULL in either fails."""
    return days.filter((F.col("Open") == 1) & (F.col("Sales") > 0))


def split_at(df: DataFrame, cutoff: str, date_col: str = "Date") -> tuple[DataFrame, DataFrame]:
    """(rows before ``cutoff``, rows on or after it); NULL dates reach neither."""
    c = F.to_date(F.lit(cutoff))
    return df.filter(F.col(date_col) < c), df.filter(F.col(date_col) >= c)
