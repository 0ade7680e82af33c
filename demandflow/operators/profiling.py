"""Data profiles: shapes, missing values, summaries, histograms, densities, correlations.

Every profile is one partial aggregation (map-side combine, then a small
final merge) or a grouped count over a bounded key such as (column, bin).
Where a profile needs a fitted statistic first (the range of a column), the
statistic is one aggregated row brought to the driver, like a model fit,
and applied as literals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

SQRT_2PI = math.sqrt(2.0 * math.pi)


def _missing(df: DataFrame, name: str) -> Column:
    col = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.count_if(col.isNull() | F.isnan(col))
    return F.count_if(col.isNull())


def data_check(df: DataFrame) -> DataFrame:
    """One row: row_count, column_count and missing_<column> per column."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        *[_missing(df, c).cast("bigint").alias(f"missing_{c}") for c in df.columns],
    )


def _long(df_row: DataFrame, names: list[str], value_cols: dict[str, list[str]],
          extra: dict[str, Column] | None = None) -> DataFrame:
    """Turn one wide row of per-column aggregates into one row per column."""
    structs = []
    for i, name in enumerate(names):
        fields = [F.lit(name).alias("column_name")]
        fields += [F.col(f"{alias}__{i}").alias(alias) for alias in value_cols]
        if extra:
            fields += [e(i, name).alias(k) for k, e in extra.items()]
        structs.append(F.struct(*fields))
    return df_row.select(F.inline(F.array(*structs)))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, SQL type name, non_null count."""
    names = df.columns
    row = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"non_null__{i}") for i, c in enumerate(names)])
    types = [df.schema[c].dataType.simpleString() for c in names]
    structs = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.lit(types[i]).alias("data_type"), F.col(f"non_null__{i}").alias("non_null"))
        for i, c in enumerate(names)
    ]
    return row.select(F.inline(F.array(*structs)))


def missing_counts(df: DataFrame) -> DataFrame:
    """One row per column: NULLs, plus NaNs in floating columns."""
    names = df.columns
    row = df.agg(*[_missing(df, c).cast("bigint").alias(f"missing__{i}") for i, c in enumerate(names)])
    return _long(row, names, {"missing": []})


def numeric_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    All are exact, and no task holds a whole column, even if all its values
    differ: values are counted, and the distinct ones spread over tasks by
    range. The sizes of the ranges tell which few hold the quartiles, and only
    those are ranked.
    """
    spark = df.sparkSession
    counted = unpivot_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    values = counted.repartitionByRange("column_name", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    parts = values.groupBy("column_name", "part").agg(
        F.sum("n").alias("size"), F.sum(F.col("n") * F.col("value")).alias("total"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    parts = parts.withColumn("end", F.sum("size").over(Window.partitionBy("column_name").orderBy("part"))).checkpoint()
    whole = parts.groupBy("column_name").agg(
        F.sum("size").alias("count"), (F.sum("total") / F.sum("size")).alias("mean"),
        F.min("min").alias("min"), F.max("max").alias("max"))
    spread = values.join(F.broadcast(whole), "column_name").groupBy("column_name").agg(
        F.sum(F.col("n") * (F.col("value") - F.col("mean")) ** 2).alias("squares"))

    wanted = whole.select("column_name", F.explode(F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75)])).alias("q"),
                          (F.col("q") * (F.col("count") - 1)).alias("at"))
    wanted = wanted.select("column_name", "q", "at", F.explode(F.array_distinct(F.array(F.floor("at"), F.ceil("at")))).alias("rank"))
    held = parts.join(F.broadcast(wanted), "column_name").where(
        (F.col("rank") < F.col("end")) & (F.col("rank") >= F.col("end") - F.col("size")))
    ranges = held.select("column_name", "part", (F.col("end") - F.col("size")).alias("before")).distinct()
    ranked = values.join(F.broadcast(ranges), ["column_name", "part"]).withColumn(
        "end", F.col("before") + F.sum("n").over(Window.partitionBy("column_name", "part").orderBy("value")))
    near = F.when(F.col("rank") == F.col("at"), 1.0).otherwise(1.0 - F.abs(F.col("at") - F.col("rank")))
    quartiles = ranked.join(F.broadcast(wanted), "column_name").where(
        (F.col("rank") < F.col("end")) & (F.col("rank") >= F.col("end") - F.col("n"))).groupBy("column_name").agg(
        *[F.sum(F.when(F.col("q") == q, near * F.col("value"))).alias(f"q{int(100 * q)}") for q in (0.25, 0.5, 0.75)])

    named = spark.createDataFrame([(c,) for c in cols], "column_name string")
    return named.join(whole, "column_name", "left").join(spread, "column_name", "left").join(
        quartiles, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0).cast("long")).alias("count"), "mean",
        F.when(F.col("count") > 1, F.sqrt(F.col("squares") / (F.col("count") - 1))).alias("std"),
        "min", "q25", "q50", "q75", "max").checkpoint()


def approx_quantiles(df: DataFrame, cols: list[str], probs: list[float],
                     names: list[str], accuracy: int = 10000) -> DataFrame:
    """n, exact min and max and approximate quantiles per column.

    ``percentile_approx`` keeps a Greenwald-Khanna sketch whose rank error is
    at most n / accuracy and which returns values that occur in the column.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n__{i}"), F.min(x).alias(f"min__{i}"),
                 F.max(x).alias(f"max__{i}"),
                 F.percentile_approx(x, probs, accuracy).alias(f"q__{i}")]
    row = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        fields = [F.lit(c).alias("column_name"), F.col(f"n__{i}").alias("n"),
                  F.col(f"min__{i}").alias("min")]
        fields += [F.col(f"q__{i}")[j].alias(name) for j, name in enumerate(names)]
        fields += [F.col(f"max__{i}").alias("max")]
        structs.append(F.struct(*fields))
    return row.select(F.inline(F.array(*structs)))


def unpivot_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value) rows, one per input row and column, NULLs dropped."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(F.inline(pairs)).filter(F.col("value").isNotNull())


def two_pass(df: DataFrame, build) -> DataFrame:
    """Run ``build`` over ``df`` persisted, then materialize its (small) result.

    Profiles that first fit a statistic and then use it read their input
    twice; persisting it spares recomputing its lineage.  The result is
    checkpointed to the shared checkpoint folder so the input can be
    released before returning.
    """
    cached = df.persist()
    try:
        return build(cached).checkpoint(eager=True)
    finally:
        cached.unpersist()


def _column_ranges(df: DataFrame, cols: list[str]) -> dict[str, dict]:
    """n, sample std, min and max per column: one aggregated row."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {c: {"n": row[f"n{i}"], "s": row[f"s{i}"], "lo": row[f"lo{i}"], "hi": row[f"hi{i}"]}
            for i, c in enumerate(cols)}


def _by_column(values: dict[str, float]) -> Column:
    """A per-column constant, looked up by ``column_name``."""
    out = F.lit(None).cast("double")
    for name, value in values.items():
        out = F.when(F.col("column_name") == name, F.lit(float(value))).otherwise(out)
    return out


def histograms(df: DataFrame, cols: list[str], bins: int = 20) -> DataFrame:
    """Equal-width bin counts per column, empty bins included.

    Bin b holds [lo + b w, lo + (b + 1) w); the last bin also holds the
    maximum.  A constant column is widened to [v - 0.5, v + 0.5].
    """
    spark = df.sparkSession
    ranges = {c: r for c, r in _column_ranges(df, cols).items() if r["n"]}
    edges = {}
    for c, r in ranges.items():
        lo, hi = r["lo"], r["hi"]
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        edges[c] = (lo, (hi - lo) / bins)
    if not edges:
        return _empty_histogram(spark)
    long = unpivot_values(df, list(edges))
    lo = _by_column({c: e[0] for c, e in edges.items()})
    width = _by_column({c: e[1] for c, e in edges.items()})
    # Division can round a value on an edge into the bin below it, so the edges decide.
    near = F.floor((F.col("value") - lo) / width)
    at = near + F.when(F.col("value") >= lo + (near + 1) * width, 1).when(
        F.col("value") < lo + near * width, -1).otherwise(0)
    binned = long.select("column_name", F.least(at, F.lit(bins - 1)).cast("int").alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.createDataFrame(
        [(c, b, lo_ + b * w, lo_ + (b + 1) * w) for c, (lo_, w) in edges.items() for b in range(bins)],
        "column_name string, bin int, lower double, upper double",
    )
    return (F.broadcast(grid).join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", "lower", "upper",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def _empty_histogram(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "column_name string, bin int, lower double, upper double, count bigint")


def _density_grid(spark: SparkSession, ranges: dict[str, dict], points: int) -> tuple[DataFrame, dict]:
    params = {}
    rows = []
    for c, r in ranges.items():
        n, s, lo, hi = r["n"], r["s"], r["lo"], r["hi"]
        if not n or s is None or lo == hi:  # rounding can leave a constant column a tiny deviation
            continue
        h = s * n ** (-0.2)
        params[c] = {"n": n, "h": h, "lo": lo, "hi": hi}
        step = (hi - lo) / (points - 1)
        rows += [(c, j, lo + j * step) for j in range(points)]
    grid = spark.createDataFrame(rows, "column_name string, point int, x double")
    return grid, params


def _evaluate_density(weights: DataFrame, grid: DataFrame, params: dict, bins: int) -> DataFrame:
    """Gaussian kernel sums of weighted values at every grid point."""
    h = _by_column({c: p["h"] for c, p in params.items()})
    n = _by_column({c: p["n"] for c, p in params.items()})
    span = _by_column({c: p["hi"] - p["lo"] for c, p in params.items()})
    z = (F.col("x") - F.col("value")) / h
    contributions = F.broadcast(grid).join(weights, "column_name").select(
        "column_name", "point", "x", (F.col("weight") * F.exp(-0.5 * z * z)).alias("k"))
    sums = contributions.groupBy("column_name", "point", "x").agg(F.sum("k").alias("k"))
    density = F.col("k") / (n * h * F.lit(SQRT_2PI))
    return sums.select("column_name", "point", "x", density.alias("density"),
                       (density * n * span / bins).alias("scaled"))


def density_curves(df: DataFrame, cols: list[str], points: int = 200, bins: int = 20) -> DataFrame:
    """Exact Gaussian kernel density on ``points`` even points from min to max.

    Bandwidth h = s n^(-1/5) (Scott's rule, s the sample deviation).  Each
    distinct value is weighted by its count, so the work is distinct values
    times grid points.  ``scaled`` = density n (max - min) / bins matches the
    histogram's counts.  A column with zero or unknown deviation has no curve.
    """
    spark = df.sparkSession
    grid, params = _density_grid(spark, _column_ranges(df, cols), points)
    if not params:
        return spark.createDataFrame([], "column_name string, point int, x double, density double, scaled double")
    weights = (unpivot_values(df, list(params)).groupBy("column_name", "value")
               .agg(F.count(F.lit(1)).cast("double").alias("weight")))
    return _evaluate_density(weights, grid, params, bins)


def approx_density_curves(df: DataFrame, cols: list[str], points: int = 200, bins: int = 20,
                          max_relative_error: float = 0.01) -> DataFrame:
    """Kernel density within ``max_relative_error`` of the column's peak density.

    Values are spread onto a fine regular mesh of spacing d: each splits its
    weight between the two nodes beside it, so a cell's count and mean position
    are all that is needed of its values.  The density integrates to 1 and more
    than 99% of its mass lies within [min - 4h, max + 4h], so its peak is at
    least 0.99 / (max - min + 8h).  Half the error allowed below that peak goes
    to the mesh: interpolating the kernel errs by at most
    d^2 / (8 sqrt(2 pi) h^3).  A quarter goes to leaving out nodes so far from
    a point that their kernels are smaller than that.  The mesh has
    (max - min) / d nodes whatever the number of rows, and each node adds to
    the points near it only.
    """
    spark = df.sparkSession
    _, params = _density_grid(spark, _column_ranges(df, cols), points)
    if not params:
        return spark.createDataFrame([], "column_name string, point int, x double, density double, scaled double")
    for p in params.values():
        h, span = p["h"], p["hi"] - p["lo"]
        allowed = max_relative_error * 0.99 / (span + 8 * h)
        p["d"] = math.sqrt(allowed / 2 * 8 * SQRT_2PI * h ** 3)
        p["reach"] = h * math.sqrt(2 * max(0.0, -math.log(allowed / 4 * h * SQRT_2PI)))
        p["step"] = span / (points - 1)
    lo, d, h, reach, step = (_by_column({c: p[k] for c, p in params.items()}) for k in ("lo", "d", "h", "reach", "step"))
    at = (F.col("value") - lo) / d
    cells = unpivot_values(df, list(params)).groupBy("column_name", F.floor(at).alias("node")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(at - F.floor(at)).alias("right"))
    nodes = cells.select("column_name", F.inline(F.array(
        F.struct("node", (F.col("rows") - F.col("right")).alias("weight")),
        F.struct((F.col("node") + 1).alias("node"), F.col("right").alias("weight")))))
    away = nodes.where("weight > 0").withColumn("away", F.col("node") * d)
    first = F.greatest(F.lit(0), F.ceil((F.col("away") - reach) / step))
    last = F.least(F.lit(points - 1), F.floor((F.col("away") + reach) / step))
    z = (F.col("point") * step - F.col("away")) / h
    sums = away.where(first <= last).withColumn("point", F.explode(F.sequence(first, last))).groupBy("column_name", "point").agg(
        F.sum(F.col("weight") * F.exp(-0.5 * z * z)).alias("k"))
    grid = spark.createDataFrame([(c, j, p["lo"] + j * p["step"], 1 / (p["n"] * p["h"] * SQRT_2PI),
                                   p["n"] * (p["hi"] - p["lo"]) / bins) for c, p in params.items() for j in range(points)],
                                 "column_name string, point int, x double, unit double, scale double")
    density = F.coalesce("k", F.lit(0.0)) * F.col("unit")
    return grid.join(sums, ["column_name", "point"], "left").select(
        "column_name", "point", "x", density.alias("density"), (density * F.col("scale")).alias("scaled"))


def correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, in one aggregation.

    NULL when either column is constant; the diagonal is exactly 1 otherwise.
    """
    aggs = [F.stddev_samp(F.col(c).cast("double")).alias(f"sd{i}") for i, c in enumerate(cols)]
    aggs += [(F.min(c) < F.max(c)).alias(f"varies{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_samp(F.col(cols[i]).cast("double"),
                                     F.col(cols[j]).cast("double")).alias(f"cv{i}_{j}"))
    row = df.agg(*aggs)
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            sd_a, sd_b = F.col(f"sd{i}"), F.col(f"sd{j}")
            defined = F.col(f"varies{i}") & F.col(f"varies{j}") & (sd_a > 0) & (sd_b > 0)
            if i == j:
                value = F.when(defined, F.lit(1.0))
            else:
                cov = F.col(f"cv{min(i, j)}_{max(i, j)}")
                value = F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0),
                                                                         cov / (sd_a * sd_b))))
            structs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                    value.cast("double").alias("correlation")))
    return row.select(F.inline(F.array(*structs)))


def standardize(df: DataFrame, cols: list[str]) -> dict[str, Column]:
    """(x - mean) / population deviation per column; a constant column gives 0.

    Returns the scaled column expressions; the means and deviations are one
    aggregated row.
    """
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(cols):
        mean, sd = row[f"m{i}"], row[f"s{i}"]
        x = F.col(c).cast("double")
        if mean is None or sd is None or sd == 0:
            out[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            out[c] = (x - F.lit(mean)) / F.lit(sd)
    return out
