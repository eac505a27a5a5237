"""Profiling jobs and the tables behind charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_money
from tidemark.operators import profile as PR
from tidemark.operators.frames import sample_n
from tidemark.plans.common import load
from tidemark.plans.models import SIZE_FEATURES

CAR_NUMERIC = [*SIZE_FEATURES, "price"]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the feed table: per column its type, NULL count and distinct values."""
    return PR.profile(load(spark, data_dir, "feed_actions"))


NUMERIC_DESCRIBE_SQL = """
WITH l AS (UNPIVOT (SELECT xyz_campaign_id, impressions::DOUBLE AS impressions, clicks::DOUBLE AS clicks,
                           spent::DOUBLE AS spent, approved_conversion::DOUBLE AS approved_conversion FROM ads)
           ON impressions, clicks, spent, approved_conversion INTO NAME column_name VALUE v)
SELECT xyz_campaign_id, column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max,
       quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
FROM l GROUP BY 1, 2
"""


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles, max and IQR of ad delivery columns per campaign."""
    return PR.describe(load(spark, data_dir, "ads"), ["impressions", "clicks", "spent", "approved_conversion"],
                       ["xyz_campaign_id"])


CATEGORICAL_DESCRIBE_SQL = """
WITH l AS (SELECT 'room_type' AS column_name, room_type AS v FROM listings
           UNION ALL SELECT 'experiences_offered', experiences_offered FROM listings
           UNION ALL SELECT 'neighbourhood_cleansed', neighbourhood_cleansed FROM listings
           UNION ALL SELECT 'first_review', first_review FROM listings),
c AS (SELECT column_name, v, count(*) AS n FROM l WHERE v IS NOT NULL GROUP BY 1, 2)
SELECT column_name, sum(n)::BIGINT AS count, count(*) AS unique, arg_min(v, (-n, v)) AS top, max(n) AS freq
FROM c GROUP BY 1
"""


def categorical_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL count, distinct values, top value and its frequency for listing text columns."""
    return PR.describe_categorical(load(spark, data_dir, "listings"),
                                   ["room_type", "experiences_offered", "neighbourhood_cleansed", "first_review"])


def _payers(spark, data_dir):
    return load(spark, data_dir, "revenue_test").where(F.col("revenue") > 0)


HISTOGRAM_BINS_SQL = """
WITH p AS (SELECT testgroup, revenue FROM revenue_test WHERE revenue > 0),
b AS (SELECT min(revenue) AS lo, max(revenue) AS hi, (max(revenue) - min(revenue)) / 20 AS w FROM p),
c AS (SELECT testgroup, CASE WHEN w = 0 THEN 0 ELSE least(floor((revenue - lo) / w), 19) END AS bin, count(*) AS n
      FROM p, b GROUP BY 1, 2),
g AS (SELECT testgroup, unnest(range(0, 20)) AS bin FROM (SELECT DISTINCT testgroup FROM p))
SELECT g.testgroup, g.bin::INTEGER AS bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper, coalesce(c.n, 0) AS n
FROM g CROSS JOIN b LEFT JOIN c ON c.testgroup = g.testgroup AND c.bin = g.bin
"""


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram of payer revenue per arm over 20 common bins."""
    return PR.histogram(_payers(spark, data_dir), "revenue", "testgroup", 20)


KERNEL_DENSITY_SQL = """
WITH x AS (SELECT testgroup, ln(revenue) AS x FROM revenue_test WHERE revenue > 0),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM x),
h AS (SELECT testgroup, CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 THEN stddev_samp(x) * pow(count(*), -0.2) END AS h
      FROM x GROUP BY 1),
g AS (SELECT h.testgroup, h.h, p.point, b.lo + p.point * (b.hi - b.lo) / 99 AS x_grid
      FROM h, b, (SELECT unnest(range(0, 100))::INTEGER AS point) p)
SELECT g.testgroup, g.point, g.x_grid,
       CASE WHEN g.h IS NULL THEN NULL
            ELSE avg(exp(-0.5 * ((g.x_grid - x.x) / g.h) ^ 2) / (g.h * sqrt(2 * pi()))) END AS density
FROM g JOIN x USING (testgroup) GROUP BY g.testgroup, g.point, g.x_grid, g.h
"""


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of log payer revenue per arm on a 100-point grid."""
    p = _payers(spark, data_dir).withColumn("log_revenue", F.ln("revenue"))
    return PR.kernel_density(p, "log_revenue", "testgroup", 100)


BOX_PLOT_STATS_SQL = """
WITH l AS (SELECT room_type, TRY_CAST(nullif(trim(replace(replace(price, '$', ''), ',', '')), '') AS DOUBLE) AS p FROM listings),
v AS (SELECT * FROM l WHERE p IS NOT NULL),
q AS (SELECT room_type, count(*) AS n, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.5) AS median,
             quantile_cont(p, 0.75) AS q3 FROM v GROUP BY 1),
w AS (SELECT q.room_type, min(p) FILTER (WHERE p >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(p) FILTER (WHERE p <= q3 + 1.5 * (q3 - q1)) AS whisker_high FROM v JOIN q USING (room_type) GROUP BY 1)
SELECT q.room_type, n, q1, median, q3, q3 - q1 AS iqr, whisker_low, whisker_high,
       (SELECT count(*) FROM v WHERE v.room_type = q.room_type AND (p < whisker_low OR p > whisker_high)) AS outliers
FROM q JOIN w USING (room_type)
"""


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of listing price per room type."""
    l = load(spark, data_dir, "listings").withColumn("p", parse_money("price"))
    return PR.box_stats(l, "p", "room_type")


def cell_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean car price with a 95% t interval per body style and drive-wheel cell."""
    return PR.mean_intervals(load(spark, data_dir, "cars"), "price", ["carbody", "drivewheel"])


def qq_plot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal Q-Q points of car price per fuel type with the least-squares line."""
    return PR.qq_points(load(spark, data_dir, "cars"), "price", "fueltype", "car_id")


CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col1, '{b}' AS col2, corr({a}, {b}) AS corr FROM cars" for a in CAR_NUMERIC for b in CAR_NUMERIC)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the eight numeric car columns."""
    return PR.correlation_matrix(load(spark, data_dir, "cars"), CAR_NUMERIC)


def sample_per_group(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Seeded sample of exactly min(n, group size) rows per app version, without replacement."""
    aa = load(spark, data_dir, "aa_split")
    return sample_n(aa, n, ["version"], ["uid"], seed).select(
        "uid", "experiment_variant", "version", "operating_system", "purchase")
