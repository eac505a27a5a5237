"""Profiling and the aggregates behind common charts (histograms, densities, box plots, Q-Q plots)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import dist
from tidemark.operators.frames import dealt, distinct_rows, spread
from tidemark.operators.ranks import exact_quantiles, row_index

#: A column with more distinct values has them dealt out over tasks before they are counted.
MANY_VALUES = 100_000


def _distinct_count(df: DataFrame, column: str, rows: int, many: bool) -> DataFrame:
    """The number of distinct non-NULL values of one column, as ``n``.

    Many values are dealt out in parts of a bounded size.  A frequent one is
    reduced to a row per part of the input first, so that no task gets all of
    its rows.
    """
    values = df.select(F.col(column).alias("value"))
    if many:
        values = dealt(distinct_rows(values.withColumn("part", F.spark_partition_id() % 64), rows).select("value"), rows, "value")
    return values.agg(F.count_distinct("value").alias("n"))


def profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type, row count, NULL count and distinct non-NULL values.

    Distinct values are counted column by column, each from a scan of that
    column alone; a first pass estimates which columns have many.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs += [F.count(F.col(f.name)).alias(f"_nn{i}"), F.approx_count_distinct(F.col(f.name)).alias(f"_about{i}")]
    row = df.agg(*aggs).first()
    counts = [_distinct_count(df, f.name, row["_rows"], row[f"_about{i}"] > MANY_VALUES).withColumn("position", F.lit(i))
              for i, f in enumerate(fields)]
    distinct = {r["position"]: r["n"] for r in reduce(DataFrame.union, counts).collect()}
    data = [(i + 1, f.name, f.dataType.simpleString(), row["_rows"], row["_rows"] - row[f"_nn{i}"], distinct[i])
            for i, f in enumerate(fields)]
    return df.sparkSession.createDataFrame(
        data, "position INT, column_name STRING, data_type STRING, rows BIGINT, nulls BIGINT, distinct_values BIGINT")


def describe(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles (linear interpolation), max and IQR per column."""
    by = list(by)
    long = df.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])).alias("x")
    ).select(*by, "x.*")
    keys = [*by, "column_name"]
    g = long.groupBy(*keys).agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
        F.max("v").alias("max"))
    q = exact_quantiles(long, "v", {"q25": 0.25, "median": 0.5, "q75": 0.75}, keys)
    g = g.join(q, keys, "left")
    return g.select(*keys, "n", "mean", "std", "min", "q25", "median", "q75", "max",
                    (F.col("q75") - F.col("q25")).alias("iqr"))


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-NULL count, distinct values, most frequent value (ties: smallest) and its frequency per column."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns])).alias("x")
    ).select("x.*").where(F.col("v").isNotNull())
    counts = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    g = counts.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("v").alias("v"))).alias("_top"))
    return g.select("column_name", "count", "unique", F.col("_top.v").alias("top"), (-F.col("_top.neg")).alias("freq"))


def histogram(df: DataFrame, value: str, by: str, bins: int = 20) -> DataFrame:
    """Equal-width bins common to all groups over [min, max]; the last bin holds the maximum; empty bins count 0."""
    v = df.where(F.col(value).isNotNull())
    bounds = v.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return df.sparkSession.createDataFrame([], f"{by} STRING, bin INT, lower DOUBLE, upper DOUBLE, n BIGINT")
    width = (hi - lo) / bins
    b = F.lit(0) if width == 0 else F.least(F.floor((F.col(value) - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    counts = v.groupBy(by, b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = v.select(by).distinct().select(by, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [by, "bin"], "left").fillna(0, ["n"])
    return out.select(by, "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                      (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"), "n")


def kernel_density(df: DataFrame, value: str, by: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on a common grid, Scott-style bandwidth s * n^(-1/5).

    Each value row is expanded to the grid points (a fixed count), so the
    work is linear in the data and the per-(group, point) sums combine
    map-side.
    """
    v = df.where(F.col(value).isNotNull()).select(F.col(by), F.col(value).cast("double").alias("x"))
    b = v.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = b["lo"], b["hi"]
    step = 0.0 if points < 2 else (hi - lo) / (points - 1)
    bw = v.groupBy(by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("x").alias("_s")).withColumn(
        "_h", F.when((F.col("_n") >= 2) & (F.col("_s") > 0), F.col("_s") * F.pow(F.col("_n"), -0.2)))
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    expanded = spread(v.join(bw, by, "inner")).select(by, "x", "_n", "_h", grid)
    g = F.lit(lo) + F.col("point") * F.lit(step)
    kernel = F.exp(-0.5 * ((g - F.col("x")) / F.col("_h")) ** 2) / (F.col("_h") * math.sqrt(2 * math.pi))
    dens = expanded.groupBy(by, "point").agg(F.avg(kernel).alias("density"), F.first("_h").alias("_h"))
    return dens.select(by, "point", (F.lit(lo) + F.col("point") * F.lit(step)).alias("x_grid"),
                       F.when(F.col("_h").isNull(), F.lit(None).cast("double")).otherwise(F.col("density")).alias("density"))


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles, IQR, 1.5-IQR whiskers (most extreme values inside the fences) and outlier counts per group."""
    v = df.where(F.col(value).isNotNull()).select(by, F.col(value).cast("double").alias("x"))
    q = v.groupBy(by).agg(F.count(F.lit(1)).alias("n")).join(
        exact_quantiles(v, "x", {"q1": 0.25, "median": 0.5, "q3": 0.75}, [by]), by, "inner")
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = v.join(q.select(by, "q1", "q3", "iqr"), by, "inner")
    lo_f, hi_f = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    w = j.groupBy(by).agg(F.min(F.when(F.col("x") >= lo_f, F.col("x"))).alias("whisker_low"),
                          F.max(F.when(F.col("x") <= hi_f, F.col("x"))).alias("whisker_high"))
    j = j.join(w, by, "inner")
    out = j.groupBy(by).agg(F.count_if((F.col("x") < F.col("whisker_low")) | (F.col("x") > F.col("whisker_high")))
                            .alias("outliers"))
    return q.join(w, by).join(out, by).select(by, "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high",
                                              "outliers")


def mean_intervals(df: DataFrame, value: str, by: Sequence[str], conf: float = 0.95) -> DataFrame:
    """Cell mean with a Student t interval; deviation and interval NULL below two values."""
    by = list(by)
    g = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(value).cast("double")).alias("mean"),
        F.stddev_samp(F.col(value).cast("double")).alias("sd"))
    g = g.withColumn("sd", F.when(F.col("n") >= 2, F.col("sd")))
    g = dist.with_t_quantile(g, "_t", F.lit(1 - (1 - conf) / 2), F.col("n") - 1)
    half = F.col("_t") * F.col("sd") / F.sqrt(F.col("n"))
    return g.select(*by, "n", "mean", "sd", F.when(F.col("n") >= 2, F.col("mean") - half).alias("ci_low"),
                    F.when(F.col("n") >= 2, F.col("mean") + half).alias("ci_high"))


def qq_points(df: DataFrame, value: str, by: str, tie: str) -> DataFrame:
    """Normal Q-Q points per group with the least-squares line through them.

    Positions follow Filliben's plotting positions: (i - 0.3175)/(n + 0.365),
    with the extremes 1 - 0.5^(1/n) and 0.5^(1/n).  Ranks come from a
    distributed index, not a whole-group window.
    """
    v = df.where(F.col(value).isNotNull()).select(by, tie, F.col(value).cast("double").alias("value"))
    ranked = row_index(v, ["value", tie], [by]).withColumn("rank", F.col("idx") + 1).drop("idx")
    ranked = ranked.join(v.groupBy(by).agg(F.count(F.lit(1)).alias("_n")), by)
    n = F.col("_n").cast("double")
    last = F.pow(F.lit(0.5), 1.0 / n)
    m = (F.when(F.col("rank") == F.col("_n"), last).when(F.col("rank") == 1, 1.0 - last)
          .otherwise((F.col("rank") - 0.3175) / (n + 0.365)))
    pts = ranked.withColumn("theoretical", dist.norm_ppf(m))
    fit = pts.groupBy(by).agg(F.regr_slope("value", "theoretical").alias("slope"),
                              F.regr_intercept("value", "theoretical").alias("intercept"),
                              F.corr("value", "theoretical").alias("r"))
    return pts.join(fit, by).select(by, F.col("rank").cast("long"), tie, "theoretical", "value", "slope",
                                    "intercept", "r")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns (diagonal included), NULL for constant columns."""
    cols = list(columns)
    aggs = []
    for i, a in enumerate(cols):
        aggs.append(F.var_samp(a).alias(f"_v{i}"))
        for j in range(i + 1, len(cols)):
            aggs.append(F.corr(a, cols[j]).alias(f"_c{i}_{j}"))
    row = df.agg(*aggs).first()
    data = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                value = 1.0 if row[f"_v{i}"] else None
            else:
                value = row[f"_c{min(i, j)}_{max(i, j)}"]
                if value is not None and math.isnan(value):
                    value = None
            data.append((a, b, value))
    return df.sparkSession.createDataFrame(data, "col1 STRING, col2 STRING, corr DOUBLE")
