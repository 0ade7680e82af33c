"""Demand model invariants at sf0.01: finite forecasts, exact reload, beats the naive forecast."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from demandflow.plans import modelling


def test_training_metrics_and_law(spark, sf001):
    row = modelling.demand_model_training(spark, sf001).first()
    assert row.holdout_rows > 0
    assert all(math.isfinite(v) for v in (row.rmse, row.mae, row.mape, row.log_likelihood))
    naive = modelling.holdout_forecasts(spark, sf001).where(F.col("Sales") > 0).agg(
        (F.avg(F.abs((F.col("Sales") - F.col("lag_1")) / F.col("Sales"))) * 100).alias("m")).first().m
    assert row.mape < naive


def test_forecasts_finite_and_repeatable(spark, sf001):
    a = modelling.holdout_forecasts(spark, sf001)
    rows = a.collect()
    assert rows and all(math.isfinite(r.forecast) for r in rows)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, modelling.holdout_forecasts(spark, sf001).collect()))


def test_reload_is_exact(spark, sf001):
    out = modelling.model_reload_check(spark, sf001)
    assert out.count() > 0
    assert out.where(F.col("forecast_before") != F.col("forecast_after")).count() == 0


def test_store_metrics_add_up_to_overall(spark, sf001):
    overall = modelling.demand_model_training(spark, sf001).first()
    per_store = modelling.store_model_metrics(spark, sf001).collect()
    rows = sum(r.rows for r in per_store)
    assert rows == overall.holdout_rows
    assert sum(r.rows * r.rmse ** 2 for r in per_store) / rows == \
        __import__("pytest").approx(overall.rmse ** 2, rel=1e-9)
    assert sum(r.log_likelihood for r in per_store) == \
        __import__("pytest").approx(overall.log_likelihood, rel=1e-9)


def test_baselines_add_up(spark, sf001):
    overall = {r.baseline: r for r in modelling.baseline_forecast_metrics(spark, sf001).collect()}
    per_store = modelling.store_baseline_metrics(spark, sf001).collect()
    for name, o in overall.items():
        rs = [r for r in per_store if r.baseline == name]
        n = sum(r.rows for r in rs)
        assert n == o.rows
        assert sum(r.rows * r.rmse ** 2 for r in rs) / n == __import__("pytest").approx(o.rmse ** 2)


def test_tuning_chooses_exactly_one(spark, sf001):
    grid = modelling.model_tuning(spark, sf001).collect()
    assert sum(r.chosen for r in grid) == 1
    assert all(math.isfinite(r.validation_rmse) for r in grid)


def test_scale_factors(spark, sf001):
    rows = modelling.feature_scale_factors(spark, sf001).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(17))
    for r in rows:
        assert r.std >= 0 and (r.scale == 0 if r.std == 0 else abs(r.scale * r.std - 1) < 1e-12)
