"""Replay of the restocking rule over past sales, to judge a service level before relying on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandflow.functions.numeric import with_normal_quantile
from demandflow.plans import inputs
from demandflow.plans.store_days import DEFAULT_CUTOFF

SERVICE_LEVELS = (0.90, 0.95, 0.99)


def _step(target_of):
    """One trading day: the oldest order arrives, sales are served, and stock is ordered up to the target."""
    def step(state: Column, day: Column) -> Column:
        stock = state["stock"] + state["due"][0]
        left, lack = F.greatest(F.lit(0.0), stock - day["sales"]), F.greatest(F.lit(0.0), day["sales"] - stock)
        under_way = F.slice(state["due"], 2, F.size(state["due"]))
        missing = target_of(day["forecast"]) - left - F.aggregate(under_way, F.lit(0.0), lambda a, x: a + x)
        order = F.greatest(F.lit(0.0), missing)
        return F.struct(
            left.alias("stock"), F.concat(under_way, F.array(order)).alias("due"),
            (state["short_days"] + (lack > 0).cast("long")).alias("short_days"),
            (state["units_short"] + lack).alias("units_short"),
            (state["units_ordered"] + order).alias("units_ordered"), (state["stock_sum"] + left).alias("stock_sum"))

    return step


def replayed_policy(days: DataFrame, start: str, levels: Sequence[float] = SERVICE_LEVELS,
                    lead_time: int = 3) -> DataFrame:
    """Shortages and stock of each store and service level, had it restocked by the rule from ``start`` on.

    ``days`` has the trading days. An order arrives ``lead_time`` trading days later; sales that stock cannot
    serve are lost. The forecast is the mean of the last three trading days, and the safety stock follows the
    deviation of sales before ``start``. Stores with fewer than two days before it, or none after, are left out.
    A store's days are replayed in one row, which holds at most one entry per calendar day.
    """
    past = F.col("Date") < F.to_date(F.lit(start))
    sales = F.col("Sales").cast("double")
    recent = Window.partitionBy("Store").orderBy("Date").rowsBetween(-2, 0)
    stores = days.withColumn("forecast", F.avg(sales).over(recent)).groupBy("Store").agg(
        F.stddev_samp(F.when(past, sales)).alias("deviation"),
        F.max_by("forecast", F.when(past, F.col("Date"))).alias("first_forecast"),
        F.sort_array(F.collect_list(F.when(~past, F.struct("Date", sales.alias("sales"), "forecast")))).alias("replayed"))
    each = stores.where(F.col("deviation").isNotNull() & (F.size("replayed") > 0)).withColumn(
        "service_level", F.explode(F.array(*[F.lit(float(p)) for p in levels])))
    each = with_normal_quantile(each, F.col("service_level"), "z").withColumn(
        "safety", F.col("z") * F.col("deviation") * F.sqrt(F.lit(float(lead_time))))

    def target(forecast: Column) -> Column:
        return forecast * lead_time + F.col("safety")

    nothing = F.lit(0.0)
    begin = F.struct(target(F.col("first_forecast")).alias("stock"), F.array_repeat(nothing, lead_time).alias("due"),
                     F.lit(0).cast("long").alias("short_days"), nothing.alias("units_short"),
                     nothing.alias("units_ordered"), nothing.alias("stock_sum"))
    count = F.size("replayed").cast("long")
    return each.withColumn("end", F.aggregate("replayed", begin, _step(target))).select(
        "Store", "service_level", count.alias("days"), "end.short_days", "end.units_short", "end.units_ordered",
        (F.col("end.stock_sum") / count).alias("mean_stock"))


def restock_policy_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortages and stock held at three service levels, replayed over each store's sales since June 2015."""
    return replayed_policy(inputs.clean_trading_days(spark, data_dir), DEFAULT_CUTOFF)
