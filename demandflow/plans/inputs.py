"""Cleaned inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandflow.operators import cleaning, features
from demandflow.sources.tables import read_table


def store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_days")


def store_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_master")


def product_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_days")


def clean_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_store_days(store_days(spark, data_dir))


def clean_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.trading_days(clean_store_days(spark, data_dir))


def store_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.store_forecast_features(clean_store_days(spark, data_dir),
                                            store_master(spark, data_dir))


def clean_product_days(spark: SparkSession, data_dir: str, ordered: bool = False) -> DataFrame:
    return cleaning.clean_product_days(product_days(spark, data_dir), ordered)


def product_feature_rows(spark: SparkSession, data_dir: str, ordered: bool = False) -> DataFrame:
    return features.product_features(clean_product_days(spark, data_dir, ordered))


def product_training_rows(spark: SparkSession, data_dir: str, ordered: bool = False) -> DataFrame:
    """Complete product feature rows: no NULL in any of the eleven columns.

    With ``ordered``, each task holds a range of series, ascending from task to task.
    """
    return features.complete_rows(product_feature_rows(spark, data_dir, ordered))
