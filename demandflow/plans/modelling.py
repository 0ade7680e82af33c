"""Demand model jobs: training, holdout forecasts, accuracy, variants, reload and tuning.

The model is trained on store forecasting features before a date cutoff and
evaluated on the days from the cutoff on.  Training saves the model under
``models/<name>`` in the output folder, replacing any earlier one; the other
jobs load it from there.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.config import output_path
from demandflow.operators import forecasting, metrics
from demandflow.operators.cleaning import split_at
from demandflow.operators.forecasting import LAGGED, ModelConfig
from demandflow.plans import inputs
from demandflow.sources.files import path_exists

DEFAULT_CUTOFF = "2015-06-01"


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_path(spark, data_dir, "models", name)


def split_features(spark: SparkSession, data_dir: str, config: ModelConfig = LAGGED,
                   cutoff: str = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """(training rows, holdout rows) of the store features usable by ``config``."""
    rows = forecasting.model_rows(inputs.store_forecast_features(spark, data_dir), config)
    return split_at(rows, cutoff)


def trained_model(spark: SparkSession, data_dir: str, config: ModelConfig = LAGGED,
                  cutoff: str = DEFAULT_CUTOFF) -> PipelineModel:
    """The model of ``config`` fitted on the rows before ``cutoff``, saved under its name."""
    train, _ = split_features(spark, data_dir, config, cutoff)
    model = forecasting.fit(train, config)
    forecasting.save(model, model_path(spark, data_dir, config.name))
    return model


def saved_model(spark: SparkSession, data_dir: str, config: ModelConfig = LAGGED) -> PipelineModel:
    """Load the saved model of ``config``, training and saving it first if there is none."""
    path = model_path(spark, data_dir, config.name)
    if not path_exists(spark, path):
        trained_model(spark, data_dir, config)
    return forecasting.load(path)


def _holdout_accuracy(spark: SparkSession, data_dir: str, config: ModelConfig) -> DataFrame:
    model = trained_model(spark, data_dir, config)
    _, holdout = split_features(spark, data_dir, config)
    scored = forecasting.predict(model, holdout.where(F.col("Sales") > 0), config)
    return metrics.accuracy(scored, "Sales", "forecast", rows_name="holdout_rows")


def demand_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default demand model, save it and report its holdout accuracy.

    17 features, LogSales target, 100 trees of depth 5 with 0.8 row
    subsampling, seed 42.  One row: holdout_rows, rmse, mae, mape,
    log_likelihood, on the sales scale.
    """
    return _holdout_accuracy(spark, data_dir, LAGGED)


def model_variant_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lag-free variant: 15 features, 150 trees of depth 9; saved under its own name."""
    return _holdout_accuracy(spark, data_dir, forecasting.COMPETITION)


def model_variant_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar-only variant on raw sales: 11 features, depth 7, no subsampling."""
    return _holdout_accuracy(spark, data_dir, forecasting.CALENDAR)


def holdout_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holdout store day with its actual sales, lag_1 and the model's forecast."""
    model = saved_model(spark, data_dir, LAGGED)
    _, holdout = split_features(spark, data_dir, LAGGED)
    return forecasting.predict(model, holdout, LAGGED).select("Store", "Date", "Sales", "lag_1",
                                                              "forecast")


def store_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of the demand model per store."""
    scored = holdout_forecasts(spark, data_dir).where(F.col("Sales") > 0)
    return metrics.accuracy(scored, "Sales", "forecast", by=["Store"]).select(
        "Store", "rows", "rmse", "mae", "mape", "log_likelihood")


def model_reload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout forecasts of the model in memory next to those of its saved copy."""
    model = trained_model(spark, data_dir, LAGGED)
    reloaded = forecasting.load(model_path(spark, data_dir, LAGGED.name))
    _, holdout = split_features(spark, data_dir, LAGGED)
    before = forecasting.predict(model, holdout, LAGGED, output="forecast_before")
    after = forecasting.predict(reloaded, before, LAGGED, output="forecast_after")
    return after.select("Store", "Date", "forecast_before", "forecast_after")


DEFAULT_GRID = [(5, 100)]


def model_tuning(spark: SparkSession, data_dir: str, grid: list[tuple[int, int]] | None = None,
                 train_ratio: float = 0.8, seed: int = 42) -> DataFrame:
    """Pick tree depth and count on a random validation split, then refit the best.

    Each (max_depth, num_trees) is fitted on ``train_ratio`` of the training
    rows and scored by the RMSE of LogSales on the rest; the lowest wins,
    ties to the first listed.  The winner is refitted on all training rows
    and saved as ``demand_model_tuned``; the model that scoring uses stays.
    """
    grid = grid or DEFAULT_GRID
    train, _ = split_features(spark, data_dir, LAGGED)
    fit_part, valid_part = train.randomSplit([train_ratio, 1.0 - train_ratio], seed=seed)
    valid_part = valid_part.persist()
    results = []
    try:
        for depth, trees in grid:
            config = LAGGED.with_trees(depth, trees)
            model = forecasting.fit(fit_part, config)
            scored = model.transform(valid_part)
            err = F.col("LogSales") - F.col("prediction")
            rmse = scored.agg(F.sqrt(F.avg(err * err)).alias("rmse")).first()["rmse"]
            results.append((depth, trees, rmse))
    finally:
        valid_part.unpersist()
    best = min(range(len(results)), key=lambda i: (results[i][2], i))
    depth, trees, _ = results[best]
    chosen = LAGGED.with_trees(depth, trees)
    forecasting.save(forecasting.fit(train, chosen), model_path(spark, data_dir, "demand_model_tuned"))
    return spark.createDataFrame(
        [(d, t, r, i == best) for i, (d, t, r) in enumerate(results)],
        "max_depth int, num_trees int, validation_rmse double, chosen boolean")


BASELINES = {"previous_day": "lag_1", "rolling_mean_3": "rolling_mean_3"}


def _baseline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    features = inputs.store_forecast_features(spark, data_dir)
    _, holdout = split_at(features, DEFAULT_CUTOFF)
    pairs = F.array(*[F.struct(F.lit(name).alias("baseline"), F.col(col).alias("forecast"))
                      for name, col in BASELINES.items()])
    return holdout.where(F.col("Sales") > 0).select("Store", "Sales", F.inline(pairs))


def baseline_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of the previous-day and three-day-mean forecasts."""
    return metrics.accuracy(_baseline_rows(spark, data_dir), "Sales", "forecast", by=["baseline"])


def store_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of the two naive forecasts per store."""
    return metrics.accuracy(_baseline_rows(spark, data_dir), "Sales", "forecast",
                            by=["Store", "baseline"]).select(
        "Store", "baseline", "rows", "rmse", "mae", "mape", "log_likelihood")


def feature_scale_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation and scale (1/std, 0 when std = 0) of the 17 model features.

    These are the model's scaler statistics: the scaler divides by them and
    does not centre.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from demandflow.operators.encoding import category_indexer

    train, _ = split_features(spark, data_dir, LAGGED)
    stages = [category_indexer(list(LAGGED.categories)),
              VectorAssembler(inputCols=LAGGED.features, outputCol="raw_features"),
              StandardScaler(inputCol="raw_features", outputCol="features", withMean=False,
                             withStd=True)]
    scaler = Pipeline(stages=stages).fit(train).stages[-1]
    std = [float(v) for v in scaler.std.toArray()]
    return spark.createDataFrame(
        [(i, name, s, (1.0 / s) if s != 0 else 0.0) for i, (name, s) in enumerate(zip(LAGGED.features, std))],
        "slot int, feature string, std double, scale double")
