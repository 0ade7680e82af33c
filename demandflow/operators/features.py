"""Time-series features over series keys.

Every window is partitioned by a series key and ordered by day.  After
de-duplication a series holds at most one row per calendar day, so a window
partition is bounded by the length of the calendar, not by the data volume:
a popular product spreads over many (product, location) series, and a busy
store still has one row per day.  Lags count rows, not days: a missing day
is skipped over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandflow.functions.dates import calendar_parts
from demandflow.operators.cleaning import PRODUCT_SERIES

LOW_STOCK_THRESHOLD = 50


def series_window(keys: list[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def product_features(days: DataFrame, low_stock_threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Calendar, previous-row, trailing-mean and low-stock features per product day.

    ``rolling_avg_sales`` is the mean of the non-NULL units on the two
    previous rows of the series, excluding the current row.
    """
    w = series_window(PRODUCT_SERIES, "date")
    cal = calendar_parts(F.col("date"), {"day_of_week": "weekday", "month": "month"})
    return days.select(
        "date", "product_id", "location_id", "units_sold", "inventory_level",
        cal["day_of_week"].alias("day_of_week"),
        cal["month"].alias("month"),
        F.lag("units_sold").over(w).alias("prev_units_sold"),
        F.lag("inventory_level").over(w).alias("prev_inventory_level"),
        F.avg("units_sold").over(w.rowsBetween(-2, -1)).alias("rolling_avg_sales"),
        F.when(F.col("inventory_level") < low_stock_threshold, 1).otherwise(0)
        .alias("low_inventory_flag"),
    )


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL (and no NaN) in any column."""
    return df.dropna(how="any")


STORE_DEFAULTS = {
    "CompetitionDistance": 0.0,
    "CompetitionOpenSinceMonth": 0,
    "CompetitionOpenSinceYear": 0,
    "Promo2SinceWeek": 0,
    "Promo2SinceYear": 0,
    "PromoInterval": "None",
}
STORE_ATTRIBUTES = ["StoreType", "Assortment", "CompetitionDistance", "CompetitionOpenSinceMonth",
                    "CompetitionOpenSinceYear", "Promo2", "Promo2SinceWeek", "Promo2SinceYear",
                    "PromoInterval"]


def fill_store_defaults(df: DataFrame, only: list[str] | None = None) -> DataFrame:
    """Unknown competitor and promotion dates -> 0; unknown promotion months -> 'None'."""
    values = {k: v for k, v in STORE_DEFAULTS.items() if only is None or k in only}
    return df.fillna(values)


def with_store_attributes(days: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join on Store: days of stores without attributes keep NULL attributes.

    Spark picks a broadcast join when the attribute table's measured size is
    under the broadcast threshold, a sort-merge join otherwise.
    """
    return days.join(stores.select("Store", *STORE_ATTRIBUTES), "Store", "left")


def store_forecast_features(days: DataFrame, stores: DataFrame) -> DataFrame:
    """Per-store forecasting features over trading days.

    ``days`` are clean store days.  lag_1 is the Sales of the store's previous
    trading day and rolling_mean_3 the mean of up to three previous trading
    days (0 when there are none).  The competition age is in whole months,
    the promotion age in months from the calendar year and the ISO week, both
    floored at 0.  LogSales = ln(1 + Sales).
    """
    joined = fill_store_defaults(with_store_attributes(days, stores))
    trading = joined.filter((F.col("Open") == 1) & (F.col("Sales") > 0))
    w = series_window(["Store"], "Date")
    cal = calendar_parts(F.col("Date"), {"year": "year", "month": "month", "day": "day",
                                         "dayOfWeek": "weekday", "week": "iso_week"})
    comp_age = (12 * (cal["year"] - F.col("CompetitionOpenSinceYear"))
                + (cal["month"] - F.col("CompetitionOpenSinceMonth")))
    promo_age = (12 * (cal["year"] - F.col("Promo2SinceYear"))
                 + (cal["week"] - F.col("Promo2SinceWeek")) / 4.0)
    return trading.select(
        "Store", "Date", "Sales", "Promo", "SchoolHoliday", "StateHoliday", "StoreType",
        "Assortment", "PromoInterval", "CompetitionDistance", "Promo2",
        cal["year"].alias("year"), cal["month"].alias("month"), cal["day"].alias("day"),
        cal["dayOfWeek"].alias("dayOfWeek"),
        F.coalesce(F.lag("Sales").over(w).cast("double"), F.lit(0.0)).alias("lag_1"),
        F.coalesce(F.avg("Sales").over(w.rowsBetween(-3, -1)), F.lit(0.0)).alias("rolling_mean_3"),
        F.when(comp_age < 0, 0).otherwise(comp_age).cast("int").alias("CompetitionOpenSince"),
        F.when(promo_age < 0, 0.0).otherwise(promo_age).cast("double").alias("Promo2OpenSince"),
        F.log1p(F.col("Sales")).alias("LogSales"),
    )
