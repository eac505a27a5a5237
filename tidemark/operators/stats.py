"""Two-sample and k-sample hypothesis tests as aggregations.

Each test takes ``(df, value, group, ..., by=[])`` and returns one row per
``by`` key, so one job tests every metric and segment at once.  Spark reduces
the data to moments or rank sums; only the tail probability is computed per
result row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import dist
from tidemark.operators.ranks import exact_quantiles, rank_sum_stats


def _null():
    return F.lit(None).cast("double")


def two_sample_moments(df: DataFrame, value: str, group: str, first, second, by: Sequence[str] = ()) -> DataFrame:
    """n, mean and sample variance of each of two samples per ``by`` key, in one pass."""
    v = F.col(value).cast("double")
    g = F.col(group)
    agg = []
    for tag, label in (("1", first), ("2", second)):
        x = F.when(g == F.lit(label), v)
        agg += [F.count(x).alias(f"n{tag}"), F.avg(x).alias(f"mean{tag}"), F.var_samp(x).alias(f"var{tag}")]
    frame = df.where(F.col(value).isNotNull())
    return frame.groupBy(*by).agg(*agg) if by else frame.agg(*agg)


def welch_columns(alternative: str = "two-sided") -> list:
    """t, df, p of Welch's test over columns n1, mean1, var1, n2, mean2, var2 (first minus second)."""
    se2_1 = F.col("var1") / F.col("n1")
    se2_2 = F.col("var2") / F.col("n2")
    se2 = se2_1 + se2_2
    degenerate = se2.isNull() | (se2 <= 0)
    t = F.when(degenerate, _null()).otherwise((F.col("mean1") - F.col("mean2")) / F.sqrt(se2))
    df_ = F.when(degenerate, _null()).otherwise(
        se2 * se2 / (se2_1 * se2_1 / (F.col("n1") - 1) + se2_2 * se2_2 / (F.col("n2") - 1)))
    return [t.alias("t"), df_.alias("df")]


def student_columns() -> list:
    """t and df of the pooled-variance Student test over the same moment columns."""
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    pooled = ((n1 - 1) * F.col("var1") + (n2 - 1) * F.col("var2")) / (n1 + n2 - 2)
    se = F.sqrt(pooled * (1.0 / n1 + 1.0 / n2))
    t = F.when(se.isNull() | (se <= 0), _null()).otherwise((F.col("mean1") - F.col("mean2")) / se)
    return [t.alias("t"), (n1 + n2 - 2).alias("df")]


def p_value(alternative: str = "two-sided"):
    t, df_ = F.col("t"), F.col("df")
    if alternative == "two-sided":
        return dist.t_two_sided(t, df_)
    if alternative == "greater":
        return dist.t_sf(t, df_)
    if alternative == "less":
        return dist.t_cdf(t, df_)
    raise ValueError(f"unknown alternative {alternative!r}")


def welch_test(df: DataFrame, value: str, group: str, first, second, by: Sequence[str] = (),
               alternative: str = "two-sided") -> DataFrame:
    """Welch's unequal-variance t test of first minus second; NULL t when both variances are 0."""
    m = two_sample_moments(df, value, group, first, second, by)
    m = m.select("*", *welch_columns())
    return m.withColumn("p_value", p_value(alternative))


def student_t_test(df: DataFrame, value: str, group: str, first, second, by: Sequence[str] = (),
                   alternative: str = "two-sided") -> DataFrame:
    """Pooled-variance Student t test with n1 + n2 - 2 degrees of freedom."""
    m = two_sample_moments(df, value, group, first, second, by)
    m = m.select("*", *student_columns())
    return m.withColumn("p_value", p_value(alternative))


def mann_whitney(df: DataFrame, value: str, group: str, first, second, by: Sequence[str] = (),
                 corrections: bool = True) -> DataFrame:
    """Mann-Whitney U test by the normal approximation.

    Returns n1, n2, r1, r2 (rank sums), u1 (of the first sample), u2, z and a
    two-sided p.  With ``corrections`` the variance has the tie correction and
    z the 0.5 continuity correction; without, z = (min(u1, u2) - n1 n2 / 2) / sigma.
    """
    s = rank_sum_stats(df, value, group, first, second, by)
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    big_n = n1 + n2
    u1 = F.col("r1") - n1 * (n1 + 1) / 2.0
    s = s.withColumn("r2", big_n * (big_n + 1) / 2.0 - F.col("r1")).withColumn("u1", u1).withColumn(
        "u2", n1 * n2 - F.col("u1"))
    mu = n1 * n2 / 2.0
    if corrections:
        sigma = F.sqrt(n1 * n2 / 12.0 * ((big_n + 1) - F.try_divide(F.col("tie_sum"), big_n * (big_n - 1))))
        z = (F.abs(F.col("u1") - mu) - 0.5) / sigma
        p = F.least(F.lit(1.0), 2.0 * dist.norm_sf(F.col("z")))
    else:
        sigma = F.sqrt(n1 * n2 * (big_n + 1) / 12.0)
        z = (F.least(F.col("u1"), F.col("u2")) - mu) / sigma
        p = dist.norm_two_sided(F.col("z"))
    s = s.withColumn("z", F.when(sigma.isNull() | (sigma <= 0), _null()).otherwise(z))
    return s.withColumn("p_value", p)


def proportion_z_test(df: DataFrame, outcome: str, group: str, first, second, by: Sequence[str] = ()) -> DataFrame:
    """Two-sample z test of proportions with the pooled rate: z of second minus first."""
    y = F.col(outcome).cast("double")
    g = F.col(group)
    agg = [F.count(F.when(g == F.lit(first), 1)).alias("n_0"), F.sum(F.when(g == F.lit(first), y)).alias("x_0"),
           F.count(F.when(g == F.lit(second), 1)).alias("n_1"), F.sum(F.when(g == F.lit(second), y)).alias("x_1")]
    frame = df.where(F.col(outcome).isNotNull())
    m = frame.groupBy(*by).agg(*agg) if by else frame.agg(*agg)
    n0, n1 = F.col("n_0").cast("double"), F.col("n_1").cast("double")
    m = m.withColumn("rate_0", F.col("x_0") / n0).withColumn("rate_1", F.col("x_1") / n1)
    pooled = (F.col("x_0") + F.col("x_1")) / (n0 + n1)
    se = F.sqrt(pooled * (1 - pooled) * (1.0 / n0 + 1.0 / n1))
    z = F.when((pooled <= 0) | (pooled >= 1), _null()).otherwise((F.col("rate_1") - F.col("rate_0")) / se)
    return m.withColumn("z", z).withColumn("p_value", dist.norm_two_sided(F.col("z")))


def anova_oneway(df: DataFrame, value: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """One-way ANOVA from group moments: k, n, sums of squares, F and its upper-tail p.

    F and p are NULL for a single group, or if no group has two values.
    """
    by = list(by)
    frame = df.where(F.col(value).isNotNull())
    keyed = not by
    if keyed:
        frame, by = frame.withColumn("_all", F.lit(0)), ["_all"]
    groups = frame.groupBy(*by, group).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(F.col(value).cast("double")).alias("_mean"),
        F.var_pop(F.col(value).cast("double")).alias("_var"))
    tot = groups.groupBy(*by).agg(
        F.count(F.lit(1)).alias("k"), F.sum("_n").alias("n"),
        (F.sum(F.col("_n") * F.col("_mean")) / F.sum("_n")).alias("_grand"),
        F.sum(F.col("_n") * F.col("_var")).alias("ss_within"))
    ssb = groups.join(tot.select(*by, "_grand"), by, "inner")
    ssb = ssb.groupBy(*by).agg(F.sum(F.col("_n") * (F.col("_mean") - F.col("_grand")) ** 2).alias("ss_between"))
    out = tot.join(ssb, by, "inner")
    out = (out.withColumn("df_between", F.col("k") - 1).withColumn("df_within", F.col("n") - F.col("k"))
              .withColumn("f", F.try_divide(F.try_divide(F.col("ss_between"), F.col("df_between")),
                                            F.try_divide(F.col("ss_within"), F.col("df_within")))))
    out = out.withColumn("p_value", F.when(F.col("f").isNotNull(), dist.f_sf(
        F.col("f"), F.greatest("df_between", F.lit(1)), F.greatest("df_within", F.lit(1)))))
    keys = [] if keyed else by
    return out.select(*keys, "k", "n", "ss_between", "ss_within", "df_between", "df_within", "f", "p_value")


def levene(df: DataFrame, value: str, group: str) -> DataFrame:
    """Levene's test, median-centred (Brown-Forsythe): one-way ANOVA of |x - group median|."""
    frame = df.where(F.col(value).isNotNull())
    medians = exact_quantiles(frame, value, {"_med": 0.5}, [group])
    dev = frame.join(medians, group, "inner").withColumn(
        "_d", F.abs(F.col(value).cast("double") - F.col("_med")))
    a = anova_oneway(dev, "_d", group)
    return a.select(F.col("k").alias("groups"), "n", F.col("f").alias("w"), F.col("df_between").alias("df1"),
                    F.col("df_within").alias("df2"), "p_value")


def tukey_hsd(df: DataFrame, value: str, group: str, alpha: float = 0.05) -> DataFrame:
    """Tukey's honestly significant difference for every pair of groups (group1 < group2).

    Group moments are one aggregation; the pairs are formed from that
    k-row table (one output row per pair of groups), and the studentized
    range tail and quantile run as a pandas UDF on those rows.
    """
    from tidemark.functions.studentized import tukey_quantile, tukey_sf

    g = df.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("g")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(value).cast("double")).alias("mean"),
        (F.var_pop(F.col(value).cast("double")) * F.count(F.lit(1))).alias("ss"))
    tot = g.agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("big_n"), F.sum("ss").alias("ss")).first()
    k, big_n = int(tot["k"]), int(tot["big_n"])
    dfree = big_n - k
    mse = tot["ss"] / dfree if dfree > 0 else None
    a = g.select(F.col("g").alias("group1"), F.col("n").alias("n1"), F.col("mean").alias("m1"))
    b = g.select(F.col("g").alias("group2"), F.col("n").alias("n2"), F.col("mean").alias("m2"))
    pairs = a.join(b, F.col("group1") < F.col("group2"), "inner")
    se = F.sqrt(F.lit(mse).cast("double") / 2.0 * (1.0 / F.col("n1") + 1.0 / F.col("n2")))
    pairs = pairs.withColumn("meandiff", F.col("m2") - F.col("m1")).withColumn("se", se)
    pairs = (pairs.withColumn("p_adj", tukey_sf(F.abs(F.col("meandiff")) / F.col("se"), F.lit(k), F.lit(float(dfree))))
                  .withColumn("_q", tukey_quantile(F.lit(1.0 - alpha), F.lit(k), F.lit(float(dfree)))))
    return pairs.select("group1", "group2", "meandiff", F.least(F.lit(1.0), F.col("p_adj")).alias("p_adj"),
                        (F.col("meandiff") - F.col("_q") * F.col("se")).alias("lower"),
                        (F.col("meandiff") + F.col("_q") * F.col("se")).alias("upper"),
                        (F.col("p_adj") < alpha).alias("reject"))


def shapiro_wilk(df: DataFrame, value: str, group: str) -> DataFrame:
    """Shapiro-Wilk W and p per group (Royston's approximation; meant for 3 to 5,000 values per group).

    Values are ranked within their group, normal scores m_i come from
    Blom-type plotting positions, the two extreme coefficients get Royston's
    polynomial corrections, and p comes from his normalising transform of
    ln(1 - W).  Callers sample large groups down first (see ``sample_n``).
    """
    x = F.col(value).cast("double")
    w_all = Window.partitionBy(group)
    ordered = Window.partitionBy(group).orderBy("x")
    r = df.where(F.col(value).isNotNull()).select(F.col(group), x.alias("x"))
    r = r.withColumn("i", F.row_number().over(ordered)).withColumn("n", F.count(F.lit(1)).over(w_all))
    r = r.withColumn("m", dist.norm_ppf((F.col("i") - 0.375) / (F.col("n") + 0.25)))
    r = r.withColumn("mm", F.sum(F.col("m") * F.col("m")).over(w_all))
    r = r.withColumn("m_n", F.max("m").over(w_all)).withColumn(
        "m_n1", F.max(F.when(F.col("i") == F.col("n") - 1, F.col("m"))).over(w_all))
    u = 1.0 / F.sqrt(F.col("n").cast("double"))
    c_n = F.col("m_n") / F.sqrt(F.col("mm"))
    c_n1 = F.col("m_n1") / F.sqrt(F.col("mm"))
    a_n = c_n + 0.221157 * u - 0.147981 * u ** 2 - 2.071190 * u ** 3 + 4.434685 * u ** 4 - 2.706056 * u ** 5
    a_n1 = c_n1 + 0.042981 * u - 0.293762 * u ** 2 - 1.752461 * u ** 3 + 5.682633 * u ** 4 - 3.582633 * u ** 5
    r = r.withColumn("a_n", a_n).withColumn("a_n1", a_n1)
    big = F.col("n") > 5
    phi = F.when(big, (F.col("mm") - 2 * F.col("m_n") ** 2 - 2 * F.col("m_n1") ** 2)
                 / (1 - 2 * F.col("a_n") ** 2 - 2 * F.col("a_n1") ** 2)).otherwise(
        (F.col("mm") - 2 * F.col("m_n") ** 2) / (1 - 2 * F.col("a_n") ** 2))
    r = r.withColumn("phi", phi)
    coef = (F.when(F.col("i") == F.col("n"), F.col("a_n"))
             .when(F.col("i") == 1, -F.col("a_n"))
             .when(big & (F.col("i") == F.col("n") - 1), F.col("a_n1"))
             .when(big & (F.col("i") == 2), -F.col("a_n1"))
             .otherwise(F.col("m") / F.sqrt(F.col("phi"))))
    exact3 = F.sqrt(F.lit(0.5))
    coef = F.when(F.col("n") == 3, F.when(F.col("i") == 1, -exact3).when(F.col("i") == 3, exact3).otherwise(0.0)).otherwise(coef)
    r = r.withColumn("a", coef)
    g = r.groupBy(group).agg(F.first("n").alias("n"), F.sum(F.col("a") * F.col("x")).alias("_ax"),
                             (F.var_pop("x") * F.count(F.lit(1))).alias("_ss"))
    g = g.withColumn("w", F.least(F.lit(1.0), F.when(F.col("_ss") > 0, F.col("_ax") ** 2 / F.col("_ss"))))
    n = F.col("n").cast("double")
    ln_n = F.log(n)
    mu_big = 0.0038915 * ln_n ** 3 - 0.083751 * ln_n ** 2 - 0.31082 * ln_n - 1.5861
    sd_big = F.exp(0.0030302 * ln_n ** 2 - 0.082676 * ln_n - 0.4803)
    z_big = (F.log(1.0 - F.col("w")) - mu_big) / sd_big
    gamma = 0.459 * n - 2.273
    mu_small = 0.5440 - 0.39978 * n + 0.025054 * n ** 2 - 0.0006714 * n ** 3
    sd_small = F.exp(1.3822 - 0.77857 * n + 0.062767 * n ** 2 - 0.0020322 * n ** 3)
    z_small = (-F.log(gamma - F.log(1.0 - F.col("w"))) - mu_small) / sd_small
    p3 = F.greatest(F.lit(0.0), 6.0 / math.pi * (F.asin(F.sqrt(F.col("w"))) - math.asin(math.sqrt(0.75))))
    p = (F.when(F.col("n") < 3, _null())
          .when(F.col("n") == 3, p3)
          .when(F.col("n") <= 11, dist.norm_sf(z_small))
          .otherwise(dist.norm_sf(z_big)))
    return g.select(group, "n", "w", F.when(F.col("w") >= 1.0, F.lit(1.0)).otherwise(p).alias("p_value"))


def anova_twoway_type2(df: DataFrame, y: str, a: str, b: str) -> list[tuple]:
    """Type II two-way ANOVA with interaction, from cell moments.

    Rows per (a, b) cell reduce to (n, mean, within-cell SS) in Spark; the
    nested least-squares fits run on the weighted cell means, a table with
    one row per observed cell (model-sized).  Returns rows
    (source, sum_sq, df) for a, b, a:b and residual.
    """
    import numpy as np

    cells = df.where(F.col(y).isNotNull()).groupBy(F.col(a).cast("string").alias("a"),
                                                   F.col(b).cast("string").alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(y).cast("double")).alias("mean"),
        (F.var_pop(F.col(y).cast("double")) * F.count(F.lit(1))).alias("ss")).collect()
    a_levels = sorted({c["a"] for c in cells})
    b_levels = sorted({c["b"] for c in cells})
    n = np.array([c["n"] for c in cells], dtype=float)
    means = np.array([c["mean"] for c in cells])
    within = float(sum(c["ss"] for c in cells))
    total_n = float(n.sum())

    def design(terms):
        cols = [np.ones(len(cells))]
        if "a" in terms:
            cols += [np.array([1.0 if c["a"] == lv else 0.0 for c in cells]) for lv in a_levels[1:]]
        if "b" in terms:
            cols += [np.array([1.0 if c["b"] == lv else 0.0 for c in cells]) for lv in b_levels[1:]]
        if "ab" in terms:
            cols += [np.array([1.0 if (c["a"] == la and c["b"] == lb) else 0.0 for c in cells])
                     for la in a_levels[1:] for lb in b_levels[1:]]
        return np.column_stack(cols)

    def rss(terms):
        x = design(terms)
        sw = np.sqrt(n)
        coef, *_ = np.linalg.lstsq(x * sw[:, None], means * sw, rcond=None)
        resid = means - x @ coef
        return within + float((n * resid ** 2).sum()), int(np.linalg.matrix_rank(x * sw[:, None]))

    rss_a, rank_a = rss({"a"})
    rss_b, rank_b = rss({"b"})
    rss_ab, rank_ab = rss({"a", "b"})
    rss_full, rank_full = rss({"a", "b", "ab"})
    return [
        (a, rss_b - rss_ab, float(rank_ab - rank_b)),
        (b, rss_a - rss_ab, float(rank_ab - rank_a)),
        (f"{a}:{b}", rss_ab - rss_full, float(rank_full - rank_ab)),
        ("residual", rss_full, total_n - rank_full),
    ]
