"""Physical plan shape: no Python evaluation, pruned scans, one window exchange per series job."""

from __future__ import annotations

import re

import pytest

from demandflow.plans import  store_days


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = executed(store_days.unmatched_store_sales(spark, sf0001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<Store:bigint,Date:string>" in schemas
    assert "struct<Store:bigint>" in schemas


def test_one_window_exchange_for_store_features(spark, sf0001):
    plan = executed(store_days.store_forecast_features(spark, sf0001))
    assert plan.count("Window [") == 1
    assert len(re.findall(r"Exchange hashpartitioning\(Store#\d+L, \d+\)", plan)) == 1


def test_one_window_exchange_for_product_features(spark, sf0001):
    from demandflow.plans import inputs
    plan = executed(inputs.product_feature_rows(spark, sf0001))
    assert plan.count("Window [") == 1
    assert len(re.findall(r"Exchange hashpartitioning\(product_id#\d+, location_id#\d+, \d+\)", plan)) == 1
