"""Hypothesis-test and categorical-analysis jobs over the side data sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import dist
from tidemark.functions.parse import parse_money
from tidemark.operators import categorical as C
from tidemark.operators import stats as S
from tidemark.operators.experiments import feed_units
from tidemark.operators.frames import sample_n
from tidemark.plans.common import load

# ---------------------------------------------------------------------------
# Two-sample tests


def student_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled-variance Student t test of revenue per user, arm a against arm b."""
    t = S.student_t_test(load(spark, data_dir, "revenue_test"), "revenue", "testgroup", "a", "b")
    return t.select(F.col("n1").alias("n_a"), F.col("n2").alias("n_b"), F.col("mean1").alias("mean_a"),
                    F.col("mean2").alias("mean_b"), "t", F.col("df").cast("double").alias("df"), "p_value")


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t test of per-ad CTR, female against male audiences, per campaign."""
    ads = load(spark, data_dir, "ads").withColumn(
        "ctr", F.try_divide(F.col("clicks").cast("double"), F.col("impressions").cast("double")))
    t = S.welch_test(ads, "ctr", "gender", "F", "M", ["xyz_campaign_id"])
    t = t.where((F.col("n1") >= 2) & (F.col("n2") >= 2))
    return t.select("xyz_campaign_id", F.col("n1").alias("n_f"), F.col("n2").alias("n_m"),
                    F.col("mean1").alias("mean_f"), F.col("mean2").alias("mean_m"), "t", "df", "p_value")


def one_sided_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sided Welch test that payers in arm b spend more on average than payers in arm a."""
    payers = load(spark, data_dir, "revenue_test").where(F.col("revenue") > 0)
    t = S.welch_test(payers, "revenue", "testgroup", "b", "a", alternative="greater")
    return t.select(F.col("n1").alias("n_b"), F.col("n2").alias("n_a"), F.col("mean1").alias("mean_b"),
                    F.col("mean2").alias("mean_a"), (F.col("mean1") - F.col("mean2")).alias("diff"),
                    F.sqrt(F.col("var1") / F.col("n1") + F.col("var2") / F.col("n2")).alias("se"), "t", "df",
                    "p_value")


def proportion_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample z test of purchase rates, variant 1 against 0, overall and per app version."""
    aa = C.with_overall_stratum(load(spark, data_dir, "aa_split"), "version")
    z = S.proportion_z_test(aa, "purchase", "experiment_variant", 0, 1, ["stratum"])
    z = z.where((F.col("n_0") > 0) & (F.col("n_1") > 0))
    return z.select(F.col("stratum").alias("segment"), "n_0", "n_1", "rate_0", "rate_1", "z", "p_value")


def mann_whitney_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney U test of payer revenue, arm a against arm b (tie and continuity corrected)."""
    payers = load(spark, data_dir, "revenue_test").where(F.col("revenue") > 0)
    m = S.mann_whitney(payers, "revenue", "testgroup", "a", "b")
    return m.select(F.col("n1").alias("n_a"), F.col("n2").alias("n_b"), F.col("u1").alias("u_a"),
                    F.col("u2").alias("u_b"), "z", "p_value")


def mann_whitney_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncorrected Mann-Whitney test of listing prices, private rooms against entire homes."""
    l = load(spark, data_dir, "listings").withColumn("p", parse_money("price"))
    m = S.mann_whitney(l, "p", "room_type", "Private room", "Entire home/apt", corrections=False)
    return m.select("n1", "n2", "r1", "r2", "u1", "u2", F.least("u1", "u2").alias("u"), "z", "p_value")


def shapiro_wilk_by_group(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Shapiro-Wilk normality test of per-user CTR on a seeded sample of users per experiment group."""
    u = feed_units(load(spark, data_dir, "feed_actions", distinct=True)).where(F.col("views") > 0)
    u = u.withColumn("ctr", F.col("likes") / F.col("views"))
    sample = sample_n(u, n, ["exp_group"], ["user_id"], seed)
    sw = S.shapiro_wilk(sample, "ctr", "exp_group")
    return sw.select("exp_group", "n", "w", "p_value", (F.col("p_value") > 0.05).alias("normal"))


# ---------------------------------------------------------------------------
# Variance analysis

def _prices(spark, data_dir):
    return load(spark, data_dir, "listings").withColumn("p", parse_money("price")).where(F.col("p").isNotNull())


def levene_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-centred Levene test of equal listing-price variance across room types."""
    return S.levene(_prices(spark, data_dir), "p", "room_type")


ANOVA_ONEWAY_SQL = """
WITH l AS (SELECT room_type, TRY_CAST(nullif(trim(replace(replace(price, '$', ''), ',', '')), '') AS DOUBLE) AS p
           FROM listings),
v AS (SELECT * FROM l WHERE p IS NOT NULL),
g AS (SELECT room_type, count(*) AS n, avg(p) AS m, var_pop(p) * count(*) AS ss FROM v GROUP BY 1),
t AS (SELECT count(*) AS k, sum(n) AS n, sum(n * m) / sum(n) AS gm, sum(ss) AS ssw FROM g)
SELECT t.k, t.n, sum(g.n * (g.m - t.gm) ^ 2) AS ss_between, any_value(t.ssw) AS ss_within
FROM g, t GROUP BY t.k, t.n
"""


def anova_oneway(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of listing price across room types."""
    return S.anova_oneway(_prices(spark, data_dir), "p", "room_type")


def anova_twoway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type II two-way ANOVA of car price on body style, drive wheels and their interaction."""
    rows = S.anova_twoway_type2(load(spark, data_dir, "cars"), "price", "carbody", "drivewheel")
    out = spark.createDataFrame(rows, "source STRING, sum_sq DOUBLE, df DOUBLE")
    res = [r for r in rows if r[0] == "residual"][0]
    mse = res[1] / res[2] if res[2] > 0 else None
    f = F.when(F.col("source") == "residual", F.lit(None).cast("double")).otherwise(
        F.try_divide(F.col("sum_sq") / F.col("df"), F.lit(mse).cast("double")))
    out = out.withColumn("f", f)
    return out.withColumn("p_value", F.when(F.col("f").isNull(), F.lit(None).cast("double")).otherwise(
        dist.f_sf(F.col("f"), F.col("df"), F.lit(res[2]))))


def tukey_hsd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey HSD comparison of mean listing price between every pair of room types."""
    return S.tukey_hsd(_prices(spark, data_dir), "p", "room_type")


# ---------------------------------------------------------------------------
# Categorical analysis

CROSSTAB_MARGINS_SQL = """
WITH t AS (SELECT 'all' AS stratum, experiment_variant, purchase FROM aa_split
           UNION ALL SELECT version, experiment_variant, purchase FROM aa_split),
c AS (SELECT stratum, CAST(experiment_variant AS VARCHAR) AS r, CAST(purchase AS VARCHAR) AS c, count(*) AS n FROM t GROUP BY 1, 2, 3),
g AS (SELECT s.stratum, r.r, k.c FROM (SELECT DISTINCT stratum FROM c) s, (SELECT DISTINCT r FROM c) r, (SELECT DISTINCT c FROM c) k),
cells AS (SELECT g.stratum, g.r, g.c, coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (stratum, r, c))
SELECT stratum, r AS row_level, c AS col_level, n FROM cells
UNION ALL SELECT stratum, r, 'total', sum(n)::BIGINT FROM cells GROUP BY stratum, r
UNION ALL SELECT stratum, 'total', c, sum(n)::BIGINT FROM cells GROUP BY stratum, c
UNION ALL SELECT stratum, 'total', 'total', sum(n)::BIGINT FROM cells GROUP BY stratum
"""


def crosstab_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant by purchase counts per app version and overall, with zero cells and margins."""
    return C.crosstab_with_margins(load(spark, data_dir, "aa_split"), "experiment_variant", "purchase", "version")


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square goodness of fit of variant sizes to an even split, overall and per version."""
    aa = C.with_overall_stratum(load(spark, data_dir, "aa_split"), "version")
    sizes = aa.groupBy("stratum").agg(F.count_if(F.col("experiment_variant") == 0).alias("n_0"),
                                      F.count_if(F.col("experiment_variant") == 1).alias("n_1"))
    long = sizes.select("stratum", F.explode(F.array(
        F.struct(F.col("n_0").alias("observed"), F.lit(1.0).alias("weight")),
        F.struct(F.col("n_1").alias("observed"), F.lit(1.0).alias("weight")))).alias("c")).select("stratum", "c.*")
    gof = C.chi2_goodness_of_fit(long, ["stratum"])
    return sizes.join(gof, "stratum").select("stratum", "n_0", "n_1", "chi2", F.col("df").cast("long"), "p_value")


def chi2_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of variant by purchase per version and overall (Yates for 2x2)."""
    aa = C.with_overall_stratum(load(spark, data_dir, "aa_split"), "version")
    return C.chi2_independence(aa, "experiment_variant", "purchase", ["stratum"])


_RESIDUALS_SQL = """
WITH c AS (SELECT room_type, experiences_offered, count(*) AS o FROM listings GROUP BY 1, 2),
g AS (SELECT r.room_type, e.experiences_offered, coalesce(c.o, 0) AS observed
      FROM (SELECT DISTINCT room_type FROM listings) r CROSS JOIN (SELECT DISTINCT experiences_offered FROM listings) e
      LEFT JOIN c USING (room_type, experiences_offered)),
t AS (SELECT *, sum(observed) OVER (PARTITION BY room_type) * sum(observed) OVER (PARTITION BY experiences_offered)
                / sum(observed) OVER () AS expected FROM g),
r AS (SELECT *, (observed - expected) / sqrt(expected) AS residual FROM t)
"""

CHI2_RESIDUALS_SQL = "WITH " + _RESIDUALS_SQL.strip()[len("WITH "):] + """
SELECT room_type, experiences_offered, observed, expected, residual,
       CASE WHEN residual < -4 THEN '<-4' WHEN residual < -2 THEN '-4..-2' WHEN residual < 0 THEN '-2..0'
            WHEN residual < 2 THEN '0..2' WHEN residual < 4 THEN '2..4' ELSE '>=4' END AS band
FROM r
"""

MAX_RESIDUAL_CELL_SQL = "WITH " + _RESIDUALS_SQL.strip()[len("WITH "):] + """
SELECT room_type, experiences_offered, observed, expected, residual FROM r
ORDER BY residual DESC, room_type, experiences_offered LIMIT 1
"""


def chi2_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson residuals of room type by offered experience, with bands."""
    return C.pearson_residuals(load(spark, data_dir, "listings"), "room_type", "experiences_offered")


def max_residual_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """The room type and experience cell with the largest signed Pearson residual."""
    r = C.pearson_residuals(load(spark, data_dir, "listings"), "room_type", "experiences_offered")
    return r.orderBy(F.desc("residual"), "room_type", "experiences_offered").limit(1).select(
        "room_type", "experiences_offered", "observed", "expected", "residual")


def fisher_exact_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fisher exact test of variant by purchase per app version."""
    aa = load(spark, data_dir, "aa_split")
    v, p = F.col("experiment_variant"), F.col("purchase")
    t = aa.groupBy("version").agg(F.count_if((v == 0) & (p == 1)).alias("a"), F.count_if((v == 0) & (p == 0)).alias("b"),
                                  F.count_if((v == 1) & (p == 1)).alias("c"), F.count_if((v == 1) & (p == 0)).alias("d"))
    return C.fisher_exact(t, ["version"]).select("version", "a", "b", "c", "d", "odds_ratio", "p_value")


ODDS_BY_LEVEL_SQL = """
WITH g AS (SELECT operating_system, count(*) FILTER (WHERE purchase = 1) AS purchases,
                  count(*) FILTER (WHERE purchase <> 1) AS non_purchases FROM aa_split GROUP BY 1),
o AS (SELECT *, CASE WHEN purchases = 0 OR non_purchases = 0 THEN NULL ELSE purchases / non_purchases END AS odds FROM g)
SELECT operating_system, purchases, non_purchases, odds, ln(odds) AS log_odds,
       odds / nullif((SELECT odds FROM o WHERE operating_system IS NOT NULL ORDER BY operating_system LIMIT 1), 0) AS odds_ratio
FROM o
"""


def odds_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase odds, log-odds and odds ratio against the first operating system by code point."""
    return C.odds_by_level(load(spark, data_dir, "aa_split"), "purchase", "operating_system")


MOSAIC_SHARES_SQL = """
WITH c AS (SELECT operating_system, version, purchase, count(*) AS n FROM aa_split GROUP BY 1, 2, 3)
SELECT operating_system, version, purchase, n,
       sum(n) OVER (PARTITION BY operating_system) / sum(n) OVER () AS share_os,
       sum(n) OVER (PARTITION BY operating_system, version) / sum(n) OVER (PARTITION BY operating_system) AS share_version,
       n / sum(n) OVER (PARTITION BY operating_system, version) AS share_purchase
FROM c
"""


def mosaic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested shares: os of all rows, version within os, purchase within (os, version)."""
    c = load(spark, data_dir, "aa_split").groupBy("operating_system", "version", "purchase").agg(
        F.count(F.lit(1)).alias("n"))
    # The count table has one row per factor combination, so these windows are small.
    all_rows = Window.partitionBy(F.lit(1))
    os_w = Window.partitionBy("operating_system")
    ov_w = Window.partitionBy("operating_system", "version")
    return c.select("operating_system", "version", "purchase", "n",
                    (F.sum("n").over(os_w) / F.sum("n").over(all_rows)).alias("share_os"),
                    (F.sum("n").over(ov_w) / F.sum("n").over(os_w)).alias("share_version"),
                    (F.col("n") / F.sum("n").over(ov_w)).alias("share_purchase"))
