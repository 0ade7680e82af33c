"""Jobs on empty tables, on stores without attributes, and in sessions of other time zones."""

from __future__ import annotations

import tempfile

import pytest

from demandflow.plans import  store_days
from demandflow.sources.schemas import TABLES
#: Jobs that describe columns rather than rows have rows for an empty table, too.
DESCRIBE = {"store_missing_counts", "store_category_index", "product_data_check", "product_column_profile",
            "product_numeric_summary", "store_sales_summary", "approx_product_quartiles", "product_correlations",
            "product_eda_report"}


@pytest.fixture(scope="module")
def empty(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_encoding_without_store_attributes(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("5/15/2015", 3, 1, "a"), ("5/16/2015", 3, 0, "0")], "Date string, Store long, Promo int, StateHoliday string") \
        .selectExpr("Store", "5 as DayOfWeek", "Date", "9 as Sales", "1 as Customers", "1 as Open", "Promo", "StateHoliday",
                    "0 as SchoolHoliday").write.parquet(f"{folder}/store_days.parquet")
    spark.createDataFrame([(3, 1, 0)], "Store long, Promo2 int, Promo2SinceWeek int").write.parquet(f"{folder}/store_master.parquet")
    found = {str(r.Date): r.features for r in store_days.store_sales_encoding(spark, folder).collect()}
    # 14 numbers, no slots for the two unknown categories, two for the holidays, one for the promotion months.
    assert found["2015-05-15"][14:] == [0.0, 1.0, 1.0]
    assert found["2015-05-16"][14:] == [1.0, 0.0, 1.0]
