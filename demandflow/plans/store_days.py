"""Jobs over the daily store export: typing, cleaning, joins, gaps and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandflow.config import output_path
from demandflow.functions.dates import parse_us_date
from demandflow.operators import cleaning, features, profiling
from demandflow.operators.encoding import as_array, any_null, category_index, fit_indexed_features, \
    fit_one_hot_features
from demandflow.plans import inputs
from demandflow.sources.files import read_csv_checked, write_parquet
from demandflow.sources.schemas import STORE_DAYS, STORE_MASTER

STORE_DAY_COLUMNS = ["Store", "Date", "DayOfWeek", "Sales", "Customers", "Open", "Promo",
                     "StateHoliday", "SchoolHoliday"]
DEFAULT_CUTOFF = "2015-06-01"


def imported_store_sales(spark: SparkSession, sales_folder: str, stores_folder: str, quarantine: str) -> DataFrame:
    """Read the CSV exports of daily sales and of store attributes, and attach the attributes to each sales row.

    Nothing is inferred, cleaned or filled: dates stay the text that was sent,
    repeated rows stay, and stores without attributes get NULLs. Lines that do
    not fit the declared schema go to ``quarantine``, a folder for each export.
    """
    days, bad_days = read_csv_checked(spark, sales_folder, STORE_DAYS)
    stores, bad_stores = read_csv_checked(spark, stores_folder, STORE_MASTER)
    write_parquet(bad_days, f"{quarantine}/store_days")
    write_parquet(bad_stores, f"{quarantine}/store_master")
    return features.with_store_attributes(days, stores).select(*STORE_DAYS.names, *STORE_MASTER.names[1:])


def store_days_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw store days with Date parsed from M/d/yyyy; unparseable rows quarantined.

    Every other row is returned as stored, repeats and NULLs included.
    """
    raw = inputs.store_days(spark, data_dir)
    typed, bad = cleaning.typed_store_days(raw)
    write_parquet(bad, output_path(spark, data_dir, "quarantine", "store_days_bad_date"))
    return typed


def store_days_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per (Store, Date), written as a table.

    Unparseable dates and every version of a conflicting key go to
    quarantine.  Running the job on its own output changes nothing.
    """
    raw = inputs.store_days(spark, data_dir)
    typed, bad = cleaning.typed_store_days(raw)
    write_parquet(bad, output_path(spark, data_dir, "quarantine", "store_days_bad_date"))
    table = output_path(spark, data_dir, "tables", "store_days_clean")
    with cleaning.resolved(typed, cleaning.STORE_DAY_KEY, cleaning.STORE_DAY_VALUES) as (clean, conflicts):
        write_parquet(cleaning.conflicting_versions(typed, conflicts, cleaning.STORE_DAY_KEY),
                      output_path(spark, data_dir, "quarantine", "store_days_conflict"))
        write_parquet(clean.select(*STORE_DAY_COLUMNS), table)
    return spark.read.parquet(table)


def unmatched_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores with sales rows but no attribute row: row count and parsed date range.

    The rows are reduced to one per store before the anti join, so the join
    sees stores, not days.
    """
    raw = inputs.store_days(spark, data_dir)
    day = parse_us_date(F.col("Date"))
    per_store = raw.groupBy("Store").agg(F.count(F.lit(1)).alias("rows"),
                                         F.min(day).alias("first_date"),
                                         F.max(day).alias("last_date"))
    known = inputs.store_master(spark, data_dir).select("Store")
    return per_store.join(known, "Store", "left_anti").select("Store", "rows", "first_date",
                                                              "last_date")


def store_sales_with_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean store days with their store's attributes; unknown stores keep NULLs."""
    days = inputs.clean_store_days(spark, data_dir)
    joined = features.with_store_attributes(days, inputs.store_master(spark, data_dir))
    return joined.select(*STORE_DAY_COLUMNS, *features.STORE_ATTRIBUTES)


def store_attribute_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store attributes with unknown competitor and promotion values filled in."""
    master = inputs.store_master(spark, data_dir)
    return features.fill_store_defaults(master).select("Store", *features.STORE_ATTRIBUTES)


def trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean store days on which the store was open and sold something."""
    return inputs.clean_trading_days(spark, data_dir).select(
        "Store", "Date", "Sales", "Customers", "Promo", "StateHoliday", "SchoolHoliday")


def holdout_split(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Trading days labelled 'train' before ``cutoff`` and 'holdout' from it on."""
    days = inputs.clean_trading_days(spark, data_dir)
    split = F.when(F.col("Date") < F.to_date(F.lit(cutoff)), "train").otherwise("holdout")
    return days.select("Store", "Date", "Sales", split.alias("split"))


def store_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of calendar days missing inside each store's history.

    Any row with a parseable date marks its day present.  The present days
    are made distinct first, so each store's window holds at most one row
    per calendar day.
    """
    raw = inputs.store_days(spark, data_dir)
    present = (raw.select("Store", parse_us_date(F.col("Date")).alias("Date"))
               .where(F.col("Date").isNotNull()).distinct())
    nxt = F.lead("Date").over(Window.partitionBy("Store").orderBy("Date"))
    runs = present.select("Store", "Date", nxt.alias("next_date"))
    gaps = runs.where(F.datediff("next_date", "Date") > 1)
    return gaps.select(
        "Store",
        F.date_add("Date", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "Date") - 1).cast("int").alias("missing_days"),
    )


def store_demand_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store trading-day count, mean and sample deviation of sales, last trading day."""
    days = inputs.clean_trading_days(spark, data_dir)
    return days.groupBy("Store").agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.avg(F.col("Sales").cast("double")).alias("mean_sales"),
        F.stddev_samp(F.col("Sales").cast("double")).alias("demand_std_dev"),
        F.max("Date").alias("last_trading_date"),
    )


def store_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of Sales and Customers on trading days."""
    return profiling.numeric_summary(inputs.clean_trading_days(spark, data_dir),
                                     ["Sales", "Customers"])


def store_days_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` clean store days by Store, then Date.

    ``limit`` after ``orderBy`` runs as a top-n: each task keeps n rows.
    """
    days = inputs.clean_store_days(spark, data_dir)
    return days.orderBy("Store", "Date").limit(n).select(
        "Store", "Date", "Sales", "Customers", "Open", "Promo", "StateHoliday", "SchoolHoliday")


def store_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per column of the raw export, Date left as text."""
    return profiling.missing_counts(inputs.store_days(spark, data_dir))


def approx_store_sales_quantiles(spark: SparkSession, data_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Per-store p10, p50 and p90 of trading-day sales from a mergeable sketch.

    The rank error is at most n / ``accuracy``; each value occurs in the data.
    """
    days = inputs.clean_trading_days(spark, data_dir)
    q = F.percentile_approx(F.col("Sales").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return (days.groupBy("Store").agg(F.count(F.lit(1)).alias("trading_days"), q.alias("q"))
            .select("Store", "trading_days", F.col("q")[0].alias("p10"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")))


STORE_CATEGORIES = ["StoreType", "Assortment", "StateHoliday", "PromoInterval"]


def store_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category-to-index table of the four store categories, by frequency."""
    days = inputs.clean_store_days(spark, data_dir)
    joined = features.fill_store_defaults(
        features.with_store_attributes(days, inputs.store_master(spark, data_dir)),
        only=["PromoInterval"])
    return category_index(joined, STORE_CATEGORIES)


ENCODING_NUMERIC = ["Store", "weekday", "Promo", "SchoolHoliday", "CompetitionDistance",
                    "CompetitionOpenSinceMonth", "CompetitionOpenSinceYear", "Promo2",
                    "Promo2SinceWeek", "Promo2SinceYear", "year", "month", "day", "iso_week"]


def store_sales_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature vector per clean store day, written as the prepared table.

    Numeric attributes and calendar parts, then one-hot blocks of StoreType,
    Assortment, StateHoliday and PromoInterval.  Rows with a NULL numeric
    feature, and rows whose Date does not parse, are quarantined.
    """
    write_parquet(inputs.store_days(spark, data_dir).where(parse_us_date(F.col("Date")).isNull()),
                  output_path(spark, data_dir, "quarantine", "store_sales_encoding_bad_date"))
    days = inputs.clean_store_days(spark, data_dir)
    joined = features.fill_store_defaults(
        features.with_store_attributes(days, inputs.store_master(spark, data_dir)))
    rows = joined.select(
        "*", F.dayofweek("Date").alias("weekday"), F.year("Date").alias("year"),
        F.month("Date").alias("month"), F.dayofmonth("Date").alias("day"),
        F.weekofyear("Date").alias("iso_week"))
    cats = ["StoreType", "Assortment", "StateHoliday", "PromoInterval"]
    model = fit_one_hot_features(rows, ENCODING_NUMERIC, cats)
    incomplete = any_null(ENCODING_NUMERIC)
    write_parquet(rows.where(incomplete).select(*STORE_DAY_COLUMNS),
                  output_path(spark, data_dir, "quarantine", "store_sales_encoding_null_feature"))
    encoded = model.transform(rows.where(~incomplete)).select(
        "Store", "Date", "Sales", "Open", as_array("features").alias("features"))
    table = output_path(spark, data_dir, "tables", "store_sales_encoded")
    write_parquet(encoded, table)
    return spark.read.parquet(table)


LABELLED_NUMERIC = ["Store", "weekday", "Promo", "SchoolHoliday", "year", "month", "day"]
LABELLED_CATEGORIES = ["StateHoliday", "StoreType", "Assortment", "PromoInterval"]


def store_labelled_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """(features, label): seven calendar numbers and four category indexes, label Sales.

    Closed days stay in; rows with a NULL feature or label are left out.
    """
    days = inputs.clean_store_days(spark, data_dir)
    joined = features.fill_store_defaults(
        features.with_store_attributes(days, inputs.store_master(spark, data_dir)),
        only=["PromoInterval"])
    rows = joined.select(
        "*", F.dayofweek("Date").alias("weekday"), F.year("Date").alias("year"),
        F.month("Date").alias("month"), F.dayofmonth("Date").alias("day"))
    model = fit_indexed_features(rows, LABELLED_NUMERIC, LABELLED_CATEGORIES)
    usable = rows.where(~any_null(LABELLED_NUMERIC + ["Sales"]))
    return model.transform(usable).select(as_array("features").alias("features"),
                                          F.col("Sales").alias("label"))


def store_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading-day lags, competition and promotion ages and LogSales per store day."""
    return inputs.store_forecast_features(spark, data_dir)
