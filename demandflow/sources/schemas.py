"""Declared schemas of the input tables and of the files the jobs write.

Nothing is inferred: every read names its schema, so a dirty file can never
change a column's type.  Times have no time zone, so they read the same in every
session.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STORE_DAYS = _schema(
    ("Store", LongType()),
    ("DayOfWeek", IntegerType()),
    ("Date", StringType()),
    ("Sales", IntegerType()),
    ("Customers", IntegerType()),
    ("Open", IntegerType()),
    ("Promo", IntegerType()),
    ("StateHoliday", StringType()),
    ("SchoolHoliday", IntegerType()),
)

STORE_MASTER = _schema(
    ("Store", LongType()),
    ("StoreType", StringType()),
    ("Assortment", StringType()),
    ("CompetitionDistance", DoubleType()),
    ("CompetitionOpenSinceMonth", IntegerType()),
    ("CompetitionOpenSinceYear", IntegerType()),
    ("Promo2", IntegerType()),
    ("Promo2SinceWeek", IntegerType()),
    ("Promo2SinceYear", IntegerType()),
    ("PromoInterval", StringType()),
)

PRODUCT_DAYS = _schema(
    ("date", DateType()),
    ("product_id", StringType()),
    ("location_id", StringType()),
    ("units_sold", IntegerType()),
    ("inventory_level", IntegerType()),
)

FORECAST_REQUESTS = _schema(
    ("request_id", LongType()),
    ("received_at", TimestampNTZType()),
    ("body", StringType()),
)

STOCK_POSITIONS = _schema(
    ("position_id", LongType()),
    ("Store", LongType()),
    ("as_of", DateType()),
    ("updated_at", TimestampNTZType()),
    ("current_inventory", DoubleType()),
    ("lead_time_days", IntegerType()),
    ("daily_demand_rate", DoubleType()),
    ("safety_stock", DoubleType()),
    ("demand_std_dev", DoubleType()),
    ("service_level", DoubleType()),
)

# The product feature table, as written to CSV and read back.
PRODUCT_FEATURES = _schema(
    ("date", DateType()),
    ("product_id", StringType()),
    ("location_id", StringType()),
    ("units_sold", IntegerType()),
    ("inventory_level", IntegerType()),
    ("day_of_week", IntegerType()),
    ("month", IntegerType()),
    ("prev_units_sold", IntegerType()),
    ("prev_inventory_level", IntegerType()),
    ("rolling_avg_sales", DoubleType()),
    ("low_inventory_flag", IntegerType()),
)

# Every field of a forecast request body.  Values are read as text so that a
# number sent as a string, or text that is no number, can be told apart from
# an absent field; functions.requests types them.
REQUEST_NUMERIC_FIELDS = [
    "Store", "Promo", "Promo2", "SchoolHoliday", "CompetitionDistance",
    "CompetitionOpenSince", "Promo2OpenSince", "year", "month", "day",
    "dayOfWeek", "lag_1", "rolling_mean_3",
]
REQUEST_CATEGORY_FIELDS = ["StateHoliday", "StoreType", "Assortment", "PromoInterval"]
REQUEST_INDEX_FIELDS = [f"{name}_idx" for name in REQUEST_CATEGORY_FIELDS]
REQUEST_BODY = _schema(
    *[(name, StringType()) for name in
      REQUEST_NUMERIC_FIELDS + REQUEST_CATEGORY_FIELDS + REQUEST_INDEX_FIELDS]
)

TABLES = {
    "store_days": STORE_DAYS,
    "store_master": STORE_MASTER,
    "product_days": PRODUCT_DAYS,
    "forecast_requests": FORECAST_REQUESTS,
    "stock_positions": STOCK_POSITIONS,
}
