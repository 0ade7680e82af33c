"""Jobs over product stock: what to order, what other locations can give, and what stock-outs cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandflow.config import output_path
from demandflow.functions.numeric import round2
from demandflow.operators import decisions
from demandflow.plans.products import product_days_dedup
from demandflow.sources.files import write_parquet

SERIES = ["product_id", "location_id"]
LEAD_TIME_DAYS = 2


def _mean_of_known(values: list[Column]) -> Column:
    """Mean of the values that are not NULL; NULL if there is none."""
    known = F.filter(F.array(*[v.cast("double") for v in values]), lambda x: x.isNotNull())
    return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda a, x: a + x) / F.size(known))


def _written(spark: SparkSession, data_dir: str, name: str, rows: DataFrame) -> DataFrame:
    table = output_path(spark, data_dir, "tables", name)
    write_parquet(rows, table)
    return spark.read.schema(rows.schema).parquet(table)


def reorder_plan(days: DataFrame, lead_time: int = LEAD_TIME_DAYS,
                 buffer: float = decisions.DEFAULT_SAFETY_FRACTION) -> DataFrame:
    """The order of each product and location, from one row per series and day.

    Demand is the mean of the units sold on the last two rows of a series. ``days_old`` says how many days
    the series ended before the latest one.
    """
    back = F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.desc("date")))
    last = days.withColumn("back", back).where("back <= 2").groupBy(*SERIES).agg(
        F.max("date").alias("as_of"), F.max_by("inventory_level", "date").alias("inventory_level"),
        F.avg("units_sold").alias("daily_demand"))
    demand = F.col("daily_demand")
    order = decisions.reorder_quantity(demand, F.col("inventory_level"), F.lit(lead_time), demand, F.lit(buffer), F.lit(True))
    latest = days.agg(F.max("date").alias("latest"))
    return last.crossJoin(F.broadcast(latest)).select(  # one row
        *SERIES, "as_of", F.datediff("latest", "as_of").alias("days_old"), "inventory_level", "daily_demand",
        F.when(demand.isNotNull(), order).alias("reorder_qty"))


def product_reorder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each product each location should order now, from its recent sales and latest stock.

    Keys sent with conflicting values are quarantined first. The order is NULL where demand or stock is unknown.
    """
    return _written(spark, data_dir, "product_reorder_plan", reorder_plan(product_days_dedup(spark, data_dir)))


def stock_shares(plan: DataFrame, max_days_old: int = 7, lead_time: int = LEAD_TIME_DAYS,
                 buffer: float = decisions.DEFAULT_SAFETY_FRACTION) -> DataFrame:
    """What each location needs or can give of a product, in whole units laid end to end.

    Per product, the needs fill one line from 0 on and the surpluses another, each from the largest on. A unit
    of surplus goes to the need at the same place, so ``first`` and ``last`` (exclusive) settle every transfer.
    ``supply`` and ``demand`` are the lengths of the two lines.
    """
    needs = F.col("reorder_qty") > 0
    wanted = F.col("daily_demand") * lead_time
    spare = F.floor(round2(F.col("inventory_level") - (wanted + buffer * wanted)))
    sides = plan.where((F.col("days_old") <= max_days_old) & F.col("reorder_qty").isNotNull()).select(
        *SERIES, (~needs).alias("gives"), F.when(needs, F.ceil("reorder_qty")).otherwise(spare).cast("long").alias("units"))
    line = Window.partitionBy("product_id", "gives").orderBy(F.desc("units"), "location_id")
    both = Window.partitionBy("product_id")
    last = F.sum("units").over(line.rowsBetween(Window.unboundedPreceding, 0))
    return sides.where("units > 0").withColumn("last", last).select(
        "*", (F.col("last") - F.col("units")).alias("first"),
        F.coalesce(F.sum(F.when(F.col("gives"), F.col("units"))).over(both), F.lit(0)).alias("supply"),
        F.coalesce(F.sum(F.when(~F.col("gives"), F.col("units"))).over(both), F.lit(0)).alias("demand"))


def stock_transfers(shares: DataFrame) -> DataFrame:
    """Units that go from one location to another, from ``stock_shares``.

    A transfer begins wherever a giver or a taker begins, so there are fewer transfers than locations and no
    pairs to try.
    """
    starts = shares.groupBy("product_id", "first").agg(
        F.max(F.when(F.col("gives"), F.col("location_id"))).alias("giver"),
        F.max(F.when(~F.col("gives"), F.col("location_id"))).alias("taker"),
        F.max(F.least("supply", "demand")).alias("moved"))
    along = Window.partitionBy("product_id").orderBy("first")
    end = F.least(F.coalesce(F.lead("first").over(along), F.col("moved")), F.col("moved"))
    return starts.select(
        "product_id", F.last("giver", ignorenulls=True).over(along).alias("from_location"),
        F.last("taker", ignorenulls=True).over(along).alias("to_location"),
        (end - F.col("first")).alias("units")).where("units > 0")


def product_stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each location's product orders from other locations' surplus first.

    What each location must still buy afterwards is written to the table ``product_purchases``.
    """
    shares = _written(spark, data_dir, "product_stock_shares", stock_shares(product_reorder_plan(spark, data_dir)))
    bought = F.col("last") - F.greatest("first", F.least("supply", "last"))
    _written(spark, data_dir, "product_purchases",
             shares.where(~F.col("gives")).select(*SERIES, bought.alias("units")).where("units > 0"))
    return _written(spark, data_dir, "product_stock_transfers", stock_transfers(shares))


def stock_outs(days: DataFrame) -> DataFrame:
    """Runs of days without stock, and the sales they cost, from one row per series and day.

    Demand is the mean of the units sold on the last two days with stock before the run. A day of unknown stock
    ends a run; a missing day does not.
    """
    series = Window.partitionBy(*SERIES).orderBy("date")
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    stocked, out = F.col("inventory_level") > 0, F.coalesce(F.col("inventory_level") <= 0, F.lit(False))
    sold = F.struct(F.col("units_sold").alias("units"))
    rows = (days.withColumn("earlier", F.last(F.when(stocked, sold), ignorenulls=True).over(before))
            .withColumn("two", F.last(F.when(stocked, F.struct(F.col("units_sold").alias("a"), F.col("earlier.units").alias("b"))),
                                      ignorenulls=True).over(before))
            .withColumn("run", F.count_if(~out).over(series))
            .where(out).withColumn("daily_demand", _mean_of_known([F.col("two.a"), F.col("two.b")])))
    lost = F.greatest(F.lit(0.0), F.col("daily_demand") - F.col("units_sold"))
    return rows.groupBy(*SERIES, "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("days"),
        F.max("daily_demand").alias("daily_demand"),
        F.sum(F.when(F.col("daily_demand").isNotNull(), lost)).alias("lost_units")).drop("run")


def product_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stock-out of a product at a location, with an estimate of the sales it cost."""
    return _written(spark, data_dir, "product_lost_sales", stock_outs(product_days_dedup(spark, data_dir)))
