"""Stock position jobs: the current table and input checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.config import output_path
from demandflow.operators.positions import POSITION_COLUMNS, current_positions, position_issue
from demandflow.sources.files import write_parquet
from demandflow.sources.schemas import STOCK_POSITIONS
from demandflow.sources.tables import read_table
from demandflow.streaming.merge import merge_into, read_merged, time_bucket


def stock_position_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshots into the positions table: one current row per (Store, as_of).

    An incoming row replaces the stored one only when it wins (latest
    updated_at, then larger position_id), so applying any batches in any
    order gives the same table.
    """
    table = output_path(spark, data_dir, "tables", "stock_positions_current")
    incoming = read_table(spark, data_dir, "stock_positions")
    merge_into(spark, incoming, table, ["Store"], current_positions, partition=time_bucket("as_of"))
    return read_merged(spark, table, STOCK_POSITIONS).select(*POSITION_COLUMNS)


def stock_position_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots whose inputs leave order decisions undefined, with the first failed check."""
    checked = position_issue(read_table(spark, data_dir, "stock_positions"))
    failing = checked.where(F.col("issue").isNotNull())
    write_parquet(failing, output_path(spark, data_dir, "quarantine", "stock_positions_invalid"))
    write_parquet(checked.where(F.col("issue").isNull()).drop("issue"),
                  output_path(spark, data_dir, "tables", "stock_positions_valid"))
    return failing.select("position_id", "Store", "issue")


def store_restock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each store should order now, from its own sales history and latest stock.

    Per store with trading days: the forecast is the mean sales of its last
    three trading days, the deviation is the sample deviation of its trading-day
    sales, and the position is its latest snapshot (latest as_of, then latest
    updated_at, then larger position_id).  From these: the service-level safety
    stock and restock order, and the lead-time reorder quantity.  Stores without
    a position get NULL decisions.
    """
    from pyspark.sql import Window

    from demandflow.operators import decisions
    from demandflow.plans import inputs

    days = inputs.clean_trading_days(spark, data_dir)
    recent = Window.partitionBy("Store").orderBy("Date").rowsBetween(-2, 0)
    trailing = days.select("Store", "Date", "Sales",
                           F.avg(F.col("Sales").cast("double")).over(recent).alias("trailing"))
    per_store = trailing.groupBy("Store").agg(
        F.max("Date").alias("last_trading_date"),
        F.max_by("trailing", "Date").alias("forecast"),
        F.stddev_samp(F.col("Sales").cast("double")).alias("sales_std_dev"),
    )
    latest = current_positions(read_table(spark, data_dir, "stock_positions"))
    newest = latest.groupBy("Store").agg(
        F.max(F.struct("as_of", "updated_at", "position_id", "current_inventory",
                       "lead_time_days", "daily_demand_rate", "safety_stock",
                       "service_level")).alias("_p"))
    rows = per_store.join(newest, "Store", "left").select(
        "Store", "last_trading_date", "forecast", "sales_std_dev", "_p.*")
    rows = decisions.with_restock(rows, "forecast", "current_inventory", "lead_time_days",
                                  "sales_std_dev", "service_level")
    reorder = decisions.reorder_quantity(F.col("forecast"), F.col("current_inventory"),
                                         F.col("lead_time_days"), F.col("daily_demand_rate"),
                                         F.col("safety_stock"), F.col("position_id").isNotNull())
    return rows.select("Store", "last_trading_date", "forecast", "sales_std_dev", "position_id",
                       "as_of", "safety_units", "restock_qty", reorder.alias("reorder_qty"))
