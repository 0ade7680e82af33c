"""Store-day typing, quarantine and de-duplication laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from demandflow.config import output_path
from demandflow.functions.dates import parse_us_date
from demandflow.operators import cleaning
from demandflow.plans import store_days
from demandflow.sources.tables import read_table


def test_quarantine_keeps_raw_dates_and_accounts_for_every_row(spark, odd):
    raw = read_table(spark, odd, "store_days")
    typed = store_days.store_days_typed(spark, odd)
    n_typed = typed.count()
    bad = spark.read.parquet(output_path(spark, odd, "quarantine", "store_days_bad_date"))
    assert n_typed + bad.count() == raw.count()
    assert bad.where(parse_us_date(F.col("Date")).isNotNull()).count() == 0
    assert dict(bad.dtypes)["Date"] == "string"


def test_date_shapes(spark):
    texts = ["5/15/2015", "05/07/2015", "12/31/2014", "2/30/2014", "2015-05-15", " 5/15/2015",
             "5/15/2015 ", "", "N/A", "5/15/15", None]
    got = [r.d for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_us_date(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2015, 5, 15), dt.date(2015, 5, 7), dt.date(2014, 12, 31)] + [None] * 8


def test_dedup_is_idempotent_and_order_free(spark, sf001):
    raw = read_table(spark, sf001, "store_days")
    typed, _ = cleaning.typed_store_days(raw)
    clean, _ = cleaning.resolve_versions(typed, cleaning.STORE_DAY_KEY, cleaning.STORE_DAY_VALUES)
    once = sorted(tuple(r) for r in clean.collect())
    again, _ = cleaning.resolve_versions(clean, cleaning.STORE_DAY_KEY, cleaning.STORE_DAY_VALUES)
    assert sorted(tuple(r) for r in again.collect()) == once
    shuffled, _ = cleaning.resolve_versions(typed.repartition(7, "Sales").sortWithinPartitions(F.rand(3)),
                                            cleaning.STORE_DAY_KEY, cleaning.STORE_DAY_VALUES)
    assert sorted(tuple(r) for r in shuffled.collect()) == once
    keys = [(r[0], r[1]) for r in once]
    assert len(keys) == len(set(keys))


def test_product_conflicts_quarantine_every_version(spark, odd):
    from demandflow.plans import products

    clean = products.product_days_dedup(spark, odd)
    quarantined = spark.read.parquet(output_path(spark, odd, "quarantine", "product_days_conflict"))
    raw = read_table(spark, odd, "product_days")
    key = cleaning.PRODUCT_DAY_KEY
    per_key = raw.distinct().groupBy(*key).count()
    conflicting = per_key.where(F.col("count") > 1)
    assert quarantined.count() == conflicting.agg(F.sum("count")).first()[0]
    assert quarantined.join(clean, key, "left_semi").count() == 0
    assert clean.count() == per_key.where(F.col("count") == 1).count()
