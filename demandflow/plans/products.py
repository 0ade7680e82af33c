"""Jobs over daily product sales: cleaning, features, exports and the exploratory profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.config import output_path
from demandflow.operators import cleaning, features, profiling
from demandflow.plans import inputs
from demandflow.sources.files import read_csv_parts, write_csv, write_parquet
from demandflow.sources.schemas import PRODUCT_FEATURES

FEATURE_COLUMNS = [f.name for f in PRODUCT_FEATURES.fields]
SUMMARY_COLUMNS = ["units_sold", "inventory_level", "day_of_week", "month", "prev_units_sold",
                   "prev_inventory_level", "rolling_avg_sales", "low_inventory_flag"]
PROFILE_COLUMNS = ["units_sold", "inventory_level", "prev_units_sold", "prev_inventory_level",
                   "rolling_avg_sales"]
CORRELATION_COLUMNS = PROFILE_COLUMNS + ["low_inventory_flag"]
MATRIX_FEATURES = ["inventory_level", "day_of_week", "month", "prev_units_sold",
                   "prev_inventory_level", "rolling_avg_sales"]
SORT_KEY = ["product_id", "location_id", "date"]


def feature_folder(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, data_dir, "tables", "product_features_csv")


def product_days_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (product_id, location_id, date), written as the clean table.

    Copies count once; every version of a key sent with differing values is
    quarantined.  Ids are compared exactly as stored.
    """
    raw = inputs.product_days(spark, data_dir)
    table = output_path(spark, data_dir, "tables", "product_days_clean")
    with cleaning.resolved(cleaning.by_series(raw), cleaning.PRODUCT_DAY_KEY, cleaning.PRODUCT_DAY_VALUES) as (clean, conflicts):
        write_parquet(cleaning.conflicting_versions(raw, conflicts, cleaning.PRODUCT_DAY_KEY),
                      output_path(spark, data_dir, "quarantine", "product_days_conflict"))
        write_parquet(clean.select("date", "product_id", "location_id",
                                   *cleaning.PRODUCT_DAY_VALUES), table)
    return spark.read.parquet(table)


def write_product_features(spark: SparkSession, data_dir: str) -> str:
    """Build the product feature table and write it as CSV with a header.

    Conflicting keys are quarantined first.  Returns the folder.
    """
    raw = inputs.product_days(spark, data_dir)
    folder = feature_folder(spark, data_dir)
    with cleaning.resolved(cleaning.by_series(raw), cleaning.PRODUCT_DAY_KEY, cleaning.PRODUCT_DAY_VALUES) as (clean, conflicts):
        write_parquet(cleaning.conflicting_versions(raw, conflicts, cleaning.PRODUCT_DAY_KEY),
                      output_path(spark, data_dir, "quarantine", "product_days_conflict"))
        write_csv(features.product_features(clean), folder)
    return folder


def read_product_features(spark: SparkSession, folder: str) -> DataFrame:
    """Read a product feature CSV folder back with the declared eleven-column schema."""
    return read_csv_parts(spark, folder, PRODUCT_FEATURES)


def product_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, previous-day, trailing-mean and low-stock features per product day.

    The table is written as CSV (replacing any earlier output) and returned
    as read back, which is what the next stage sees.
    """
    return read_product_features(spark, write_product_features(spark, data_dir))


def feature_folder_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written product feature folder, read back with the declared schema."""
    folder = feature_folder(spark, data_dir)
    write_product_features(spark, data_dir)
    return read_product_features(spark, folder)


def product_training_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete feature rows exported as CSV in (product_id, location_id, date) order.

    Part files hold ascending ranges of series, so reading them in name order
    gives the key order. The raw rows are dealt by these ranges, and stay where
    they are from then on.
    """
    folder = output_path(spark, data_dir, "exports", "product_training_csv")
    write_csv(inputs.product_training_rows(spark, data_dir, ordered=True).sortWithinPartitions(*SORT_KEY), folder)
    return read_csv_parts(spark, folder, PRODUCT_FEATURES)


def product_data_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts and missing values per column of the raw product sales.

    The schema that the input is read with goes to the report ``product_data_schema``.
    """
    days = inputs.product_days(spark, data_dir)
    fields = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(days.schema.fields)]
    write_parquet(spark.createDataFrame(fields, "position int, column_name string, type string, nullable boolean").coalesce(1),
                  output_path(spark, data_dir, "reports", "product_data_schema"))
    return profiling.data_check(days)


def product_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, SQL type and non-NULL count of each raw product column."""
    return profiling.column_profile(inputs.product_days(spark, data_dir))


def product_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, interpolated quartiles and max of the numeric export columns."""
    return profiling.numeric_summary(inputs.product_training_rows(spark, data_dir), SUMMARY_COLUMNS)


def product_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histograms of five product features."""
    return profiling.two_pass(inputs.product_training_rows(spark, data_dir),
                              lambda rows: profiling.histograms(rows, PROFILE_COLUMNS, bins))


def product_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Gaussian kernel density curves of five product features."""
    return profiling.two_pass(inputs.product_training_rows(spark, data_dir),
                              lambda rows: profiling.density_curves(rows, PROFILE_COLUMNS))


def approx_density_curves(spark: SparkSession, data_dir: str,
                          max_relative_error: float = 0.01) -> DataFrame:
    """Kernel density curves within ``max_relative_error`` of each column's peak."""
    return profiling.two_pass(
        inputs.product_training_rows(spark, data_dir),
        lambda rows: profiling.approx_density_curves(rows, PROFILE_COLUMNS,
                                                     max_relative_error=max_relative_error))


def product_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of five product features and the low-stock flag."""
    return profiling.correlations(inputs.product_training_rows(spark, data_dir),
                                  CORRELATION_COLUMNS)


def training_matrix_rows(rows: DataFrame) -> DataFrame:
    """Keys, six standardised features and the unscaled units target."""
    scaled = profiling.standardize(rows, MATRIX_FEATURES)
    return rows.select("product_id", "location_id", "date",
                       F.array(*[scaled[c] for c in MATRIX_FEATURES]).alias("features"),
                       F.col("units_sold").alias("target"))


def training_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardised six-feature matrix and units target, written as Parquet."""
    table = output_path(spark, data_dir, "exports", "training_matrix")
    rows = inputs.product_training_rows(spark, data_dir).persist()
    try:
        write_parquet(training_matrix_rows(rows), table)
    finally:
        rows.unpersist()
    return spark.read.parquet(table)


def approx_product_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Sketch quartiles, exact min and max of units sold and stock over the raw rows."""
    return profiling.approx_quantiles(inputs.product_days(spark, data_dir),
                                      ["units_sold", "inventory_level"], [0.25, 0.5, 0.75],
                                      ["q25", "q50", "q75"], accuracy)


def product_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, span, gaps, units and low-stock days of every product-location series."""
    days = inputs.clean_product_days(spark, data_dir)
    summary = days.groupBy("product_id", "location_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("units_sold").cast("bigint").alias("units_total"),
        F.count_if(F.col("inventory_level") < features.LOW_STOCK_THRESHOLD).alias("low_stock_days"),
    )
    return summary.select(
        "product_id", "location_id", "rows", "first_date", "last_date",
        (F.datediff("last_date", "first_date") + 1 - F.col("rows")).cast("int").alias("missing_days"),
        "units_total", "low_stock_days")


def product_eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory report on the training export, as one long table.

    Sections: ``summary`` (statistic per column), ``missing`` (per column),
    ``histogram`` (count per bin, lower edge in ``x``), ``density`` (scaled
    curve per point), ``correlation`` (per column pair) and
    ``training_matrix`` (rows written to the standardised matrix export).
    """
    rows = inputs.product_training_rows(spark, data_dir).persist()
    try:
        parts = []
        summary = profiling.numeric_summary(rows, SUMMARY_COLUMNS)
        for stat in ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]:
            parts.append(summary.select(F.lit("summary").alias("section"), "column_name",
                                        F.lit(stat).alias("item"), F.lit(None).cast("double").alias("x"),
                                        F.col(stat).cast("double").alias("value")))
        missing = profiling.missing_counts(rows)
        parts.append(missing.select(F.lit("missing").alias("section"), "column_name",
                                    F.lit("missing").alias("item"), F.lit(None).cast("double").alias("x"),
                                    F.col("missing").cast("double").alias("value")))
        hist = profiling.histograms(rows, PROFILE_COLUMNS)
        parts.append(hist.select(F.lit("histogram").alias("section"), "column_name",
                                 F.col("bin").cast("string").alias("item"), F.col("lower").alias("x"),
                                 F.col("count").cast("double").alias("value")))
        dens = profiling.density_curves(rows, PROFILE_COLUMNS)
        parts.append(dens.select(F.lit("density").alias("section"), "column_name",
                                 F.col("point").cast("string").alias("item"), "x",
                                 F.col("scaled").alias("value")))
        corr = profiling.correlations(rows, CORRELATION_COLUMNS)
        parts.append(corr.select(F.lit("correlation").alias("section"),
                                 F.col("column_a").alias("column_name"),
                                 F.col("column_b").alias("item"), F.lit(None).cast("double").alias("x"),
                                 F.col("correlation").alias("value")))
        matrix_path = output_path(spark, data_dir, "exports", "training_matrix")
        write_parquet(training_matrix_rows(rows), matrix_path)
        written = spark.read.parquet(matrix_path).agg(F.count(F.lit(1)).cast("double").alias("value"))
        parts.append(written.select(F.lit("training_matrix").alias("section"),
                                    F.lit("features").alias("column_name"),
                                    F.lit("rows").alias("item"), F.lit(None).cast("double").alias("x"),
                                    "value"))
        report = parts[0]
        for p in parts[1:]:
            report = report.unionByName(p)
        return _materialize(spark, data_dir, report)
    finally:
        rows.unpersist()


def _materialize(spark: SparkSession, data_dir: str, report: DataFrame) -> DataFrame:
    """Write the report so that its inputs can be released."""
    path = output_path(spark, data_dir, "reports", "product_eda")
    write_parquet(report.coalesce(1), path)
    return spark.read.parquet(path)
