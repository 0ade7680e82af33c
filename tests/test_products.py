"""Product features, exports and profiles on hand-built rows and on the sample tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from demandflow.operators import cleaning, features, profiling
from demandflow.plans import products
from demandflow.sources.files import read_csv_parts, write_csv, write_sorted_csv
from demandflow.sources.schemas import PRODUCT_DAYS, PRODUCT_FEATURES

D = dt.date
GOLDEN_IN = [
    (D(2024, 1, 1), "P001", "L001", 50, 200),
    (D(2024, 1, 2), "P001", "L001", 70, 130),
    (D(2024, 1, 1), "P002", "L002", 20, 300),
    (D(2024, 1, 2), "P002", "L002", 40, 260),
]
GOLDEN_OUT = {
    (D(2024, 1, 1), "P001"): (2, 1, None, None, None, 0),
    (D(2024, 1, 2), "P001"): (3, 1, 50, 200, 50.0, 0),
    (D(2024, 1, 1), "P002"): (2, 1, None, None, None, 0),
    (D(2024, 1, 2), "P002"): (3, 1, 20, 300, 20.0, 0),
}


def test_golden_feature_rows(spark):
    df = spark.createDataFrame(GOLDEN_IN, PRODUCT_DAYS)
    out = features.product_features(cleaning.clean_product_days(df)).collect()
    got = {(r.date, r.product_id): (r.day_of_week, r.month, r.prev_units_sold,
                                    r.prev_inventory_level, r.rolling_avg_sales,
                                    r.low_inventory_flag) for r in out}
    assert got == GOLDEN_OUT
    complete = features.complete_rows(features.product_features(df)).orderBy(
        "product_id", "location_id", "date").collect()
    assert [(r.product_id, r.date) for r in complete] == [("P001", D(2024, 1, 2)),
                                                         ("P002", D(2024, 1, 2))]


def test_golden_profiles(spark):
    rows = spark.createDataFrame([(40.0, 1.0, 5.0), (70.0, 0.0, 5.0)], "u double, i double, c double")
    s = profiling.numeric_summary(rows, ["u"]).first()
    assert (s["count"], s.mean, s.min, s.q25, s.q50, s.q75, s.max) == (2, 55.0, 40.0, 47.5, 55.0, 62.5, 70.0)
    assert s.std == pytest.approx(21.2132, abs=1e-4)
    corr = {(r.column_a, r.column_b): r.correlation
            for r in profiling.correlations(rows, ["u", "i", "c"]).collect()}
    assert corr[("u", "i")] == pytest.approx(-1.0)
    assert corr[("u", "u")] == 1.0
    assert corr[("c", "c")] is None and corr[("u", "c")] is None
    scaled = profiling.standardize(rows, ["u", "i", "c"])
    got = rows.select(*[scaled[c].alias(c) for c in ["u", "i", "c"]]).collect()
    assert sorted(tuple(r) for r in got) == [(-1.0, 1.0, 0.0), (1.0, -1.0, 0.0)]


def test_window_features_follow_rows_not_days_and_ignore_later_rows(spark):
    rows = [(D(2024, 1, d), "P1", "L1", u, inv) for d, u, inv in
            [(1, 10, 60), (2, None, 49), (5, 30, None), (6, 40, -3)]]
    df = spark.createDataFrame(rows, PRODUCT_DAYS)
    out = {r.date.day: r for r in features.product_features(df).collect()}
    assert out[5].prev_units_sold is None and out[5].prev_inventory_level == 49
    assert out[5].rolling_avg_sales == 10.0
    assert out[6].rolling_avg_sales == 30.0
    assert [out[d].low_inventory_flag for d in (1, 2, 5, 6)] == [0, 1, 0, 1]
    later = spark.createDataFrame(rows[:3] + [(D(2024, 1, 6), "P1", "L1", 999, 999)], PRODUCT_DAYS)
    again = {r.date.day: r for r in features.product_features(later).collect()}
    for d in (1, 2, 5):
        assert again[d] == out[d]


def test_conflicting_keys_are_left_out_and_ids_kept_as_stored(spark):
    rows = [(D(2024, 1, 1), "P1", "L1", 1, 5), (D(2024, 1, 1), "P1", "L1", 1, 5),
            (D(2024, 1, 1), "P1 ", "L1", 2, 5), (D(2024, 1, 1), "p1", "L1", 3, None),
            (D(2024, 1, 2), "P1", "L1", 4, 5), (D(2024, 1, 2), "P1", "L1", None, 5)]
    df = spark.createDataFrame(rows, PRODUCT_DAYS)
    clean = sorted(tuple(r) for r in cleaning.clean_product_days(df).collect())
    assert clean == [(D(2024, 1, 1), "P1", "L1", 1, 5), (D(2024, 1, 1), "P1 ", "L1", 2, 5),
                     (D(2024, 1, 1), "p1", "L1", 3, None)]
    again = sorted(tuple(r) for r in cleaning.clean_product_days(
        spark.createDataFrame(clean, PRODUCT_DAYS)).collect())
    assert again == clean


def test_csv_round_trip_keeps_spaces_and_nulls(spark):
    # Spark's CSV reader reads an empty text field as NULL, so only NULLs and
    # non-empty texts survive a round trip; ids are never empty.
    rows = [(D(2024, 1, 1), " P1 ", "L1", None, 3, 2, 1, None, None, None, 1),
            (D(2024, 1, 2), "p1", "L 2  ", 4, None, 3, 1, 1, 3, 1.5, 0)]
    df = spark.createDataFrame(rows, PRODUCT_FEATURES)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "features")
    write_csv(df, path)
    back = sorted(tuple(r) for r in read_csv_parts(spark, path, PRODUCT_FEATURES).collect())
    assert back == sorted(rows)


def test_product_rows_are_shuffled_once(spark, sf0001):
    for ordered in (False, True):
        rows = products.inputs.product_training_rows(spark, sf0001, ordered)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 1
    raw = products.inputs.product_days(spark, sf0001)
    key = cleaning.PRODUCT_DAY_KEY
    with cleaning.resolved(cleaning.by_series(raw), key, cleaning.PRODUCT_DAY_VALUES) as (_, conflicts):
        plan = raw.join(conflicts, key, "left_semi")._jdf.queryExecution().optimizedPlan().toString()
        assert "rightHint=(strategy=broadcast)" in plan


def test_training_export_is_written_in_key_order(spark, sf001):
    rows = products.product_training_export(spark, sf001).count()
    folder = products.output_path(spark, sf001, "exports", "product_training_csv")
    keys = []
    for part in sorted(glob.glob(os.path.join(folder.removeprefix("file:"), "part-*.csv"))):
        keys += [(r.product_id, r.location_id, r.date) for r in read_csv_parts(spark, part, PRODUCT_FEATURES).collect()]
    assert len(keys) == rows > 0
    assert keys == sorted(keys)


def test_sorted_export_parts_are_in_key_order(spark, sf001):
    rows = features.complete_rows(products.inputs.product_feature_rows(spark, sf001))
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "export")
    write_sorted_csv(rows.repartition(5), path, products.SORT_KEY)
    keys = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        df = read_csv_parts(spark, part, PRODUCT_FEATURES)
        keys += [(r.product_id, r.location_id, r.date) for r in df.collect()]
    assert len(keys) == rows.count()
    assert keys == sorted(keys)


def test_histograms_cover_every_row_and_constant_columns(spark, sf001):
    rows = products.inputs.product_training_rows(spark, sf001)
    n = rows.count()
    hist = products.product_histograms(spark, sf001).collect()
    by_col = {}
    for r in hist:
        by_col.setdefault(r.column_name, []).append(r)
    assert set(by_col) == set(products.PROFILE_COLUMNS)
    for rs in by_col.values():
        assert sorted(r.bin for r in rs) == list(range(20))
        assert sum(r["count"] for r in rs) == n
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    bins = profiling.histograms(const, ["x"]).orderBy("bin").collect()
    assert bins[0].lower == 2.5 and bins[-1].upper == pytest.approx(3.5)
    assert sum(b["count"] for b in bins) == 2


def test_approx_density_within_one_percent_of_exact(spark, sf001):
    exact = {(r.column_name, r.point): r for r in products.product_density_curves(spark, sf001).collect()}
    approx = {(r.column_name, r.point): r for r in products.approx_density_curves(spark, sf001).collect()}
    assert set(exact) == set(approx)
    peak = {}
    for (c, _), r in exact.items():
        peak[c] = max(peak.get(c, 0.0), r.density)
    for key, r in exact.items():
        a = approx[key]
        assert a.x == r.x
        assert abs(a.density - r.density) <= 0.01 * peak[key[0]]


def test_density_matches_brute_force_on_small_input(spark):
    import math
    values = [1.0, 2.0, 2.0, 3.5, 10.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r.point: r for r in profiling.density_curves(df, ["x"], points=5).collect()}
    n = len(values)
    mean = sum(values) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
    h = s * n ** -0.2
    for j in range(5):
        x = 1.0 + j * 9.0 / 4
        dens = sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in values) / (n * h * math.sqrt(2 * math.pi))
        assert got[j].x == pytest.approx(x)
        assert got[j].density == pytest.approx(dens, rel=1e-9)
        assert got[j].scaled == pytest.approx(dens * n * 9.0 / 20, rel=1e-9)
    assert profiling.density_curves(spark.createDataFrame([(1.0,), (1.0,)], "x double"), ["x"]).count() == 0


def test_approx_quartiles_within_rank_error(spark, sf001):
    raw = products.inputs.product_days(spark, sf001)
    got = {r.column_name: r for r in products.approx_product_quartiles(spark, sf001).collect()}
    for col in ["units_sold", "inventory_level"]:
        values = sorted(r[0] for r in raw.select(col).where(F.col(col).isNotNull()).collect())
        n = len(values)
        row = got[col]
        assert row.n == n and row.min == values[0] and row.max == values[-1]
        for p, q in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
            target = math_ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def math_ceil(x: float) -> int:
    import math
    return math.ceil(x)


def test_eda_report_sections_agree_with_the_export(spark, sf001):
    report = products.product_eda_report(spark, sf001).collect()
    n = products.inputs.product_training_rows(spark, sf001).count()
    sections = {r.section for r in report}
    assert sections == {"summary", "missing", "histogram", "density", "correlation", "training_matrix"}
    hist = [r for r in report if r.section == "histogram" and r.column_name == "units_sold"]
    assert len(hist) == 20 and sum(r.value for r in hist) == n
    counts = {r.column_name: r.value for r in report if r.section == "summary" and r.item == "count"}
    assert set(counts.values()) == {float(n)}
    assert all(r.value == 0 for r in report if r.section == "missing")
    matrix = [r.value for r in report if r.section == "training_matrix"]
    assert matrix == [float(n)]
    assert len([r for r in report if r.section == "correlation"]) == 36


def test_quartiles_of_distinct_doubles_are_exact(spark):
    rows = spark.range(20_011).select(
        (F.xxhash64("id") / 1e9).alias("apart"), F.when(F.col("id") % 3 > 0, 7.0).otherwise(F.rand(1)).alias("hot"),
        F.when(F.col("id") == 5, 2).alias("single"), F.lit(None).cast("double").alias("missing")).checkpoint()
    found = {r.column_name: r for r in profiling.numeric_summary(rows, rows.columns).collect()}
    for c in rows.columns:
        count, mean, std, low, quartiles, high = rows.agg(
            F.count(c), F.avg(c), F.stddev_samp(c), F.min(c), F.percentile(c, [0.25, 0.5, 0.75]), F.max(c)).first()
        r = found[c]
        assert r["count"] == count and (r["min"], r["max"]) == (low, high)
        assert [r.mean, r.std, r.q25, r.q50, r.q75] == [
            v if v is None else pytest.approx(v, rel=1e-9) for v in (mean, std, *(quartiles or [None] * 3))]
