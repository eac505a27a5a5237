"""Experiment jobs: feed A/B and A/A analyses and the pricing-test readout."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import dist
from tidemark.functions.timecols import utc_date
from tidemark.operators import experiments as X
from tidemark.operators import stats as S
from tidemark.operators.frames import distinct_rows
from tidemark.operators.ranks import exact_quantiles, rank_sum_stats
from tidemark.plans.common import load, publish, time_range

SEED = 42

# ---------------------------------------------------------------------------
# Unit tables

UNIT_METRICS_SQL = """
WITH f AS (SELECT DISTINCT * FROM feed_actions)
SELECT exp_group, user_id, count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM f WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-10-07'
GROUP BY 1, 2
"""


def unit_metrics(spark: SparkSession, data_dir: str, start: date = date(2026, 10, 1),
                 end: date = date(2026, 10, 7)) -> DataFrame:
    """Likes, views and CTR per (exp_group, user) over UTC dates start..end."""
    feed = distinct_rows(load(spark, data_dir, "feed_actions").where(time_range("time", start, end)))
    return X.unit_metrics(feed)


GROUP_CTR_SQL = """
WITH f AS (SELECT DISTINCT * FROM feed_actions)
SELECT exp_group, count(DISTINCT user_id) AS users, count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM f GROUP BY 1
"""


def group_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global CTR of each experiment group as recorded on the rows."""
    feed = load(spark, data_dir, "feed_actions", distinct=True)
    g = feed.groupBy("exp_group").agg(F.count_distinct("user_id").alias("users"),
                                      F.count_if(F.col("action") == "like").alias("likes"),
                                      F.count_if(F.col("action") == "view").alias("views"))
    return g.withColumn("ctr", F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")))


_UNITS_SQL = """
f AS (SELECT DISTINCT * FROM feed_actions),
c AS (SELECT user_id, count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
      FROM f GROUP BY 1),
gm AS (SELECT user_id, exp_group, count(*) AS n FROM f GROUP BY 1, 2),
g AS (SELECT user_id, arg_min(exp_group, (-n, exp_group)) AS exp_group FROM gm GROUP BY 1),
u AS (SELECT c.user_id, g.exp_group, c.likes, c.views FROM c JOIN g USING (user_id))
"""


def units(spark: SparkSession, data_dir: str, attributes=("exp_group",)) -> DataFrame:
    """Per-user likes and views over the whole log, with each user's most frequent group (and other attributes)."""
    return X.feed_units(load(spark, data_dir, "feed_actions", distinct=True), attributes)


SMOOTHED_CTR_SQL = "WITH " + _UNITS_SQL + """,
gg AS (SELECT exp_group, sum(likes) / nullif(sum(views), 0) AS g FROM u GROUP BY 1)
SELECT user_id, exp_group, likes, views, likes / nullif(views, 0) AS ctr, (likes + 5 * g) / (views + 5) AS smoothed_ctr
FROM u JOIN gg USING (exp_group)
"""


def smoothed_ctr(spark: SparkSession, data_dir: str, alpha: float = 5.0) -> DataFrame:
    """Per-user CTR smoothed toward the user's own group CTR."""
    return X.smoothed_ratio(units(spark, data_dir), alpha).select(
        "user_id", "exp_group", "likes", "views", "ctr", "smoothed_ctr")


LINEARIZE_UNITS_SQL = "WITH " + _UNITS_SQL + """,
gg AS (SELECT sum(likes) / sum(views) AS g FROM u WHERE exp_group = 0)
SELECT user_id, exp_group, likes, views, likes - g * views AS linearized FROM u, gg
"""


def linearize_units(spark: SparkSession, data_dir: str, control: int = 0) -> DataFrame:
    """Per-user likes minus the control group's CTR times views, for every user."""
    u = units(spark, data_dir)
    return X.linearize(u, X.control_ratio(u, control)).select("user_id", "exp_group", "likes", "views", "linearized")


def bucket_ctr(spark: SparkSession, data_dir: str, buckets: int = 50) -> DataFrame:
    """Users hashed into buckets; CTR as a ratio of sums per (group, bucket)."""
    return X.bucket_ratios(units(spark, data_dir), buckets)


def _welch_row(df, value, group, test, control, by=()):
    """Welch t of test minus control: n_control, n_test, statistic, p_value."""
    w = S.welch_test(df, value, group, test, control, by)
    return w.select(*by, F.col("n2").alias("n_control"), F.col("n1").alias("n_test"),
                    F.col("t").alias("statistic"), "p_value")


def _mw_row(df, value, group, test, control, by=()):
    """Mann-Whitney U of the test sample (tie- and continuity-corrected): n_control, n_test, statistic, p_value."""
    m = S.mann_whitney(df, value, group, test, control, by)
    return m.select(*by, F.col("n2").alias("n_control"), F.col("n1").alias("n_test"),
                    F.col("u1").alias("statistic"), "p_value")


def ab_bucket_test(spark: SparkSession, data_dir: str, control: int = 1, test: int = 2) -> DataFrame:
    """Welch and Mann-Whitney tests of test minus control over the 50 bucket CTRs of each group."""
    b = X.bucket_ratios(units(spark, data_dir)).where(F.col("ctr").isNotNull())
    welch = _welch_row(b, "ctr", "exp_group", test, control).withColumn("test", F.lit("welch"))
    mw = _mw_row(b, "ctr", "exp_group", test, control).withColumn("test", F.lit("mannwhitney"))
    out = welch.unionByName(mw)
    return out.select("test", "n_control", "n_test", "statistic", "p_value",
                      (F.col("p_value") <= 0.05).alias("significant"))


def poisson_bootstrap_ctr(spark: SparkSession, data_dir: str, control: int = 1, test: int = 2,
                          replicates: int = 2000, seed: int = SEED) -> DataFrame:
    """Poisson bootstrap of the global CTR difference, test minus control."""
    u = units(spark, data_dir)
    reps = X.poisson_bootstrap(u, control, test, replicates, seed)
    summary = reps.agg(F.percentile("diff", 0.025).alias("ci_low"), F.percentile("diff", 0.975).alias("ci_high"),
                       F.avg((F.col("diff") > 0).cast("double")).alias("share_positive"))
    obs = u.agg(*[
        F.try_divide(F.sum(F.when(F.col("exp_group") == g, F.col("likes"))).cast("double"),
                     F.sum(F.when(F.col("exp_group") == g, F.col("views"))).cast("double")).alias(name)
        for g, name in ((control, "ctr_control"), (test, "ctr_test"))]).first()
    s = summary.first()
    diff = None if obs["ctr_test"] is None or obs["ctr_control"] is None else obs["ctr_test"] - obs["ctr_control"]
    return spark.createDataFrame(
        [(replicates, obs["ctr_control"], obs["ctr_test"], diff, s["ci_low"], s["ci_high"], s["share_positive"])],
        "replicates INT, ctr_control DOUBLE, ctr_test DOUBLE, observed_diff DOUBLE, ci_low DOUBLE, ci_high DOUBLE, "
        "share_positive DOUBLE")


def bootstrap_ctr_by_segment(spark: SparkSession, data_dir: str, control: int = 1, test: int = 2) -> DataFrame:
    """Poisson bootstrap of the CTR difference within each os and each gender."""
    return X.poisson_bootstrap_by_segment(units(spark, data_dir, ("exp_group", "os", "gender")), ["os", "gender"], control, test, seed=SEED)


def prob_superiority(spark: SparkSession, data_dir: str, x_group: int = 2, y_group: int = 1) -> DataFrame:
    """Exact P(X > Y) and P(X = Y) for per-user CTRs of two groups, from the rank sum of X.

    U_x = R_x - n_x(n_x+1)/2 counts pairs with x > y plus half the ties, so
    no pair of users is ever formed.
    """
    u = units(spark, data_dir).where(F.col("views") > 0).withColumn("ctr", F.col("likes") / F.col("views"))
    s = rank_sum_stats(u, "ctr", "exp_group", x_group, y_group)
    nx, ny = F.col("n1").cast("double"), F.col("n2").cast("double")
    ux = F.col("r1") - nx * (nx + 1) / 2.0
    pairs = nx * ny
    return s.select(F.col("n1").cast("long").alias("n_x"), F.col("n2").cast("long").alias("n_y"),
                    F.try_divide(ux - 0.5 * F.col("tied_pairs"), pairs).alias("p_greater"),
                    F.try_divide(F.col("tied_pairs"), pairs).alias("p_equal"),
                    F.try_divide(ux, pairs).alias("auc"))


PROB_SUPERIORITY_SQL = "WITH " + _UNITS_SQL + """,
r AS (SELECT exp_group, likes / views AS ctr FROM u WHERE views > 0),
x AS (SELECT ctr, count(*) AS n FROM r WHERE exp_group = 2 GROUP BY 1),
y AS (SELECT ctr, count(*) AS n FROM r WHERE exp_group = 1 GROUP BY 1),
nx AS (SELECT sum(n) AS n FROM x), ny AS (SELECT sum(n) AS n FROM y),
gt AS (SELECT sum(x.n * y.n) AS c FROM x JOIN y ON x.ctr > y.ctr),
eq AS (SELECT sum(x.n * y.n) AS c FROM x JOIN y ON x.ctr = y.ctr)
SELECT nx.n::BIGINT AS n_x, ny.n::BIGINT AS n_y, coalesce(gt.c, 0) / (nx.n * ny.n) AS p_greater,
       coalesce(eq.c, 0) / (nx.n * ny.n) AS p_equal,
       (coalesce(gt.c, 0) + coalesce(eq.c, 0) / 2) / (nx.n * ny.n) AS auc
FROM nx, ny, gt, eq
"""


VARIANT_SUMMARY_SQL = "WITH " + _UNITS_SQL.replace(
    "u AS (SELECT c.user_id, g.exp_group, c.likes, c.views FROM c JOIN g USING (user_id))",
    """om AS (SELECT user_id, os, count(*) AS n FROM f WHERE os IS NOT NULL GROUP BY 1, 2),
o AS (SELECT user_id, arg_min(os, (-n, os)) AS os FROM om GROUP BY 1),
u AS (SELECT c.user_id, g.exp_group, o.os, c.likes, c.views FROM c JOIN g USING (user_id) LEFT JOIN o USING (user_id))""") + """,
s AS (SELECT exp_group, os, count(*) AS users, avg(likes / views) AS mean_ctr, stddev_samp(likes / views) AS sd_ctr
      FROM u WHERE views > 0 GROUP BY 1, 2)
SELECT s.exp_group, s.os, s.users, s.users - c.users AS size_gap, s.mean_ctr, s.sd_ctr,
       CASE WHEN c.mean_ctr IS NULL OR c.mean_ctr = 0 THEN NULL ELSE 100 * (s.mean_ctr - c.mean_ctr) / c.mean_ctr END AS lift_pct
FROM s LEFT JOIN s c ON c.exp_group = 0 AND c.os IS NOT DISTINCT FROM s.os
"""


def variant_summary(spark: SparkSession, data_dir: str, control: int = 0) -> DataFrame:
    """Per group and os: users, size gap to control, mean and deviation of CTR, lift over control."""
    u = units(spark, data_dir, ("exp_group", "os")).where(F.col("views") > 0)
    s = u.groupBy("exp_group", "os").agg(F.count(F.lit(1)).alias("users"),
                                         F.avg(F.col("likes") / F.col("views")).alias("mean_ctr"),
                                         F.stddev_samp(F.col("likes") / F.col("views")).alias("sd_ctr"))
    c = s.where(F.col("exp_group") == control).select(F.col("os").alias("_os"), F.col("users").alias("_cu"),
                                                        F.col("mean_ctr").alias("_cm"))
    out = s.join(c, s["os"].eqNullSafe(c["_os"]), "left")
    lift = F.when(F.col("_cm").isNull() | (F.col("_cm") == 0), F.lit(None).cast("double")).otherwise(
        100.0 * (F.col("mean_ctr") - F.col("_cm")) / F.col("_cm"))
    return out.select("exp_group", "os", "users", (F.col("users") - F.col("_cu")).alias("size_gap"),
                      "mean_ctr", "sd_ctr", lift.alias("lift_pct"))


def _segment_long(u: DataFrame) -> DataFrame:
    """(user, exp_group, metric, value, dimension, dim_value) rows: 3 metrics x the user's segments."""
    metrics = F.explode(F.array(
        F.struct(F.lit("likes").alias("metric"), F.col("likes").cast("double").alias("value")),
        F.struct(F.lit("views").alias("metric"), F.col("views").cast("double").alias("value")),
        F.struct(F.lit("ctr").alias("metric"), F.try_divide(F.col("likes").cast("double"), F.col("views")).alias("value"))))
    segments = F.explode(F.array_compact(F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("dim_value")),
        F.when(F.col("os").isNotNull(), F.struct(F.lit("os").alias("dimension"), F.col("os").alias("dim_value"))),
        F.when(F.col("gender").isNotNull(),
               F.struct(F.lit("gender").alias("dimension"), F.col("gender").cast("string").alias("dim_value"))))))
    long = u.select("user_id", "exp_group", metrics.alias("m"), "os", "gender").select(
        "user_id", "exp_group", "m.*", "os", "gender").where(F.col("value").isNotNull())
    return long.select("user_id", "exp_group", "metric", "value", segments.alias("s")).select(
        "user_id", "exp_group", "metric", "value", "s.*")


def experiment_readout_frame(u: DataFrame, control: int = 0, tests=(1, 2, 3, 4)) -> DataFrame:
    """Every test group against control, per metric and segment: means, lift, Welch and Mann-Whitney p."""
    long = _segment_long(u)
    # Control rows serve every comparison; test rows only their own.
    tagged = long.where(F.col("exp_group").isin(control, *tests)).withColumn(
        "test_group", F.explode(F.when(F.col("exp_group") == control, F.array(*[F.lit(t) for t in tests]))
                                .otherwise(F.array(F.col("exp_group")))))
    tagged = tagged.withColumn("arm", F.when(F.col("exp_group") == control, F.lit("control")).otherwise(F.lit("test")))
    by = ["test_group", "metric", "dimension", "dim_value"]
    welch = S.welch_test(tagged, "value", "arm", "test", "control", by)
    mw = S.mann_whitney(tagged, "value", "arm", "test", "control", by).select(*by, F.col("p_value").alias("mw_p"))
    out = welch.join(mw, by, "left").where((F.col("n1") >= 2) & (F.col("n2") >= 2))
    lift = F.when(F.col("mean2").isNull() | (F.col("mean2") == 0), F.lit(None).cast("double")).otherwise(
        100.0 * (F.col("mean1") / F.col("mean2") - 1))
    return out.select(F.col("test_group").cast("int"), "metric", "dimension", F.col("dim_value").alias("value"),
                      F.col("n2").alias("n_control"), F.col("n1").alias("n_test"),
                      F.col("mean2").alias("mean_control"), F.col("mean1").alias("mean_test"),
                      lift.alias("lift_pct"), F.col("p_value").alias("welch_p"), "mw_p")


def experiment_readout_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed test group against control 0, per metric and segment; written to a table."""
    u = units(spark, data_dir, ("exp_group", "os", "gender"))
    return publish(spark, experiment_readout_frame(u), "experiment_readout")


def ab_ctr_methods(spark: SparkSession, data_dir: str, control: int = 1, test: int = 2, alpha: float = 5.0) -> DataFrame:
    """Welch and Mann-Whitney on raw, smoothed and linearized per-user CTR, test minus control."""
    u = publish(spark, units(spark, data_dir).where(F.col("exp_group").isin(control, test)), "ab_units")
    g = X.control_ratio(u, control)
    smoothed = X.smoothed_ratio(u, alpha)
    long = (smoothed.where(F.col("views") > 0).select("exp_group", F.lit("raw").alias("method"),
                                                       (F.col("likes") / F.col("views")).alias("value"))
            .unionByName(smoothed.select("exp_group", F.lit("smoothed").alias("method"),
                                         F.col("smoothed_ctr").alias("value")))
            .unionByName(X.linearize(u, g).select("exp_group", F.lit("linearized").alias("method"),
                                                  F.col("linearized").alias("value"))))
    welch = _welch_row(long, "value", "exp_group", test, control, ["method"]).withColumn("test", F.lit("welch"))
    mw = _mw_row(long, "value", "exp_group", test, control, ["method"]).withColumn("test", F.lit("mannwhitney"))
    out = welch.unionByName(mw).select("method", "test", "n_control", "n_test", "statistic", "p_value",
                                       (F.col("p_value") <= 0.05).alias("significant"))
    return publish(spark, out, "ab_ctr_methods")


def ab_linearized_likes(spark: SparkSession, data_dir: str, pairs=((0, 3), (1, 2))) -> DataFrame:
    """Linearized-likes Welch test per (control, test) pair, with the raw-CTR test for comparison.

    One aggregation per group yields the control CTRs; a second yields, per
    group, the moments of every pair's linearized metric and of raw CTR, so
    the unit table is scanned twice however many pairs are tested.
    """
    u = units(spark, data_dir)
    groups = sorted({g for pair in pairs for g in pair})
    ratios = {r["exp_group"]: (None if not r["v"] else float(r["l"]) / float(r["v"]))
              for r in u.where(F.col("exp_group").isin(*groups)).groupBy("exp_group").agg(
                  F.sum("likes").alias("l"), F.sum("views").alias("v")).collect()}
    controls = sorted({c for c, _ in pairs})
    lin = {c: F.col("likes") - F.lit(ratios.get(c)).cast("double") * F.col("views") for c in controls}
    ctr = F.when(F.col("views") > 0, F.col("likes") / F.col("views"))
    metrics = {**{f"lin{c}": e for c, e in lin.items()}, "ctr": ctr}
    moments = {r["exp_group"]: r for r in u.where(F.col("exp_group").isin(*groups)).groupBy("exp_group").agg(*[
        agg for name, e in metrics.items() for agg in
        (F.count(e).alias(f"n_{name}"), F.avg(e).alias(f"m_{name}"), F.var_samp(e).alias(f"v_{name}"))]).collect()}
    rows = []
    for control, test in pairs:
        for name, kind in ((f"lin{control}", "linearized"), ("ctr", "raw")):
            t, c = moments.get(test), moments.get(control)
            rows.append((control, test, kind) + tuple(
                None if r is None else r[f"{p}_{name}"] for r in (t, c) for p in ("n", "m", "v")))
    m = spark.createDataFrame(rows, "control INT, test INT, kind STRING, n1 BIGINT, mean1 DOUBLE, var1 DOUBLE, "
                                    "n2 BIGINT, mean2 DOUBLE, var2 DOUBLE")
    w = m.select("*", *S.welch_columns()).withColumn("p_value", S.p_value())
    lin_rows = w.where(F.col("kind") == "linearized")
    raw_rows = w.where(F.col("kind") == "raw").select("control", "test", F.col("t").alias("raw_t"),
                                                      F.col("p_value").alias("raw_p"))
    return lin_rows.join(raw_rows, ["control", "test"]).select(
        "control", "test", F.col("n2").alias("n_control"), F.col("n1").alias("n_test"),
        F.col("mean2").alias("mean_control"), F.col("mean1").alias("mean_test"), "t", "p_value", "raw_t", "raw_p")


def _arm_moments(m: DataFrame, arm: str, first, second, by) -> DataFrame:
    """Pivot per-arm (n, s1, s2) sums into n, mean and sample variance columns of two samples."""
    agg = []
    for tag, label in (("1", first), ("2", second)):
        pick = F.col(arm) == F.lit(label)
        n = F.sum(F.when(pick, F.col("n")))
        s1 = F.sum(F.when(pick, F.col("s1")))
        s2 = F.sum(F.when(pick, F.col("s2")))
        agg += [n.alias(f"n{tag}"), (s1 / n).alias(f"mean{tag}"),
                F.when(n > 1, (s2 - s1 * s1 / n) / (n - 1)).alias(f"var{tag}")]
    return m.groupBy(*by).agg(*agg)


def aa_feed_validation(spark: SparkSession, data_dir: str, groups=(0, 1), tests: int = 10000, size: int = 500,
                       alpha: float = 0.05, seed: int = SEED) -> DataFrame:
    """A/A check: repeated Welch tests on per-user CTR of users drawn without replacement from each group."""
    u = units(spark, data_dir).where((F.col("views") > 0) & F.col("exp_group").isin(*groups)).select(
        F.col("exp_group").alias("arm"), "user_id", (F.col("likes") / F.col("views")).alias("value")).persist()
    sizes = u.groupBy("arm").agg(F.count(F.lit(1)).alias("n")).withColumn("k", F.least(F.col("n"), F.lit(size)))
    counts = {r["arm"]: r["n"] for r in sizes.collect()}
    m = X.sampled_moments(u, sizes, tests, seed, ["arm"], "user_id")
    w = _arm_moments(m, "arm", groups[0], groups[1], ["replicate"]).select("*", *S.welch_columns())
    w = w.withColumn("p_value", S.p_value())
    rate = w.agg(F.avg(F.coalesce((F.col("p_value") <= alpha).cast("double"), F.lit(0.0))).alias("fpr")).first()["fpr"]
    u.unpersist()
    return spark.createDataFrame(
        [(groups[0], groups[1], counts.get(groups[0], 0), counts.get(groups[1], 0), tests, rate,
          rate is not None and rate <= alpha)],
        "group_a INT, group_b INT, users_a BIGINT, users_b BIGINT, tests BIGINT, fpr DOUBLE, passed BOOLEAN")


def aa_fpr_by_version(spark: SparkSession, data_dir: str, tests: int = 500, frac: float = 0.9, cap: int = 1000,
                      alpha: float = 0.05, seed: int = SEED) -> DataFrame:
    """A/A validation per app version: repeated two-proportion z tests on resampled variants."""
    aa = load(spark, data_dir, "aa_split").select(
        "version", F.col("experiment_variant").alias("variant"), "uid", F.col("purchase").cast("double").alias("value"))
    stats = aa.groupBy("version", "variant").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("rate"))
    both = stats.groupBy("version").agg(F.count_if(F.col("variant").isin(0, 1)).alias("_arms")).where(F.col("_arms") == 2)
    stats = stats.where(F.col("variant").isin(0, 1)).join(both.select("version"), "version", "left_semi")
    sizes = stats.withColumn("k", F.least(F.lit(cap), F.floor(frac * F.col("n"))).cast("long"))
    m = X.sampled_moments(aa, sizes, tests, seed, ["version", "variant"], "uid")
    pick0, pick1 = F.col("variant") == 0, F.col("variant") == 1
    z = m.groupBy("version", "replicate").agg(
        F.sum(F.when(pick0, F.col("n"))).alias("n_0"), F.sum(F.when(pick0, F.col("s1"))).alias("x_0"),
        F.sum(F.when(pick1, F.col("n"))).alias("n_1"), F.sum(F.when(pick1, F.col("s1"))).alias("x_1"))
    pooled = (F.col("x_0") + F.col("x_1")) / (F.col("n_0") + F.col("n_1"))
    se = F.sqrt(pooled * (1 - pooled) * (1.0 / F.col("n_0") + 1.0 / F.col("n_1")))
    zstat = F.when((pooled <= 0) | (pooled >= 1), F.lit(None).cast("double")).otherwise(
        (F.col("x_1") / F.col("n_1") - F.col("x_0") / F.col("n_0")) / se)
    z = z.withColumn("p_value", dist.norm_two_sided(zstat))
    fpr = z.groupBy("version").agg(
        F.avg(F.coalesce((F.col("p_value") <= alpha).cast("double"), F.lit(0.0))).alias("fpr"))
    wide = sizes.groupBy("version").agg(*[
        F.max(F.when(F.col("variant") == v, F.col(c))).alias(f"{name}_{v}")
        for v in (0, 1) for c, name in (("n", "n"), ("rate", "rate"), ("k", "sample"))])
    out = wide.join(fpr, "version", "left").select(
        "version", "n_0", "n_1", "rate_0", "rate_1", "sample_0", "sample_1", "fpr",
        (F.col("fpr") <= alpha).alias("passed"))
    return out


def revenue_test_readout(spark: SparkSession, data_dir: str, replicates: int = 1000, seed: int = SEED) -> DataFrame:
    """ARPU, ARPPU (bootstrap) and paying share (z test) of arm b against control a; written to a table."""
    rt = load(spark, data_dir, "revenue_test").withColumn("_id", F.col("user_id"))
    arms = rt.groupBy("testgroup").agg(
        F.count(F.lit(1)).alias("n"), F.avg("revenue").alias("arpu"),
        F.avg(F.when(F.col("revenue") > 0, F.col("revenue"))).alias("arppu"),
        F.avg((F.col("revenue") > 0).cast("double")).alias("paying_share"))
    a = {r["testgroup"]: r for r in arms.collect()}
    rows = []
    for metric, frame in (("arpu", rt), ("arppu", rt.where(F.col("revenue") > 0))):
        reps = X.bootstrap_mean_diff(frame, "revenue", "testgroup", "a", "b", replicates, seed)
        s = reps.agg(F.percentile("diff", 0.025).alias("lo"), F.percentile("diff", 0.975).alias("hi"),
                     F.avg("diff").alias("m"), F.stddev_pop("diff").alias("sd"))
        s = s.withColumn("p", F.when(F.col("sd") > 0, 2.0 * dist.norm_cdf(-F.abs(F.col("m")) / F.col("sd")))).first()
        va, vb = a["a"][metric], a["b"][metric]
        rows.append((metric, va, vb, None if va is None or vb is None else vb - va, s["lo"], s["hi"], s["p"]))
    pa, pb, na, nb = a["a"]["paying_share"], a["b"]["paying_share"], a["a"]["n"], a["b"]["n"]
    z = S.proportion_z_test(rt.withColumn("paying", (F.col("revenue") > 0).cast("int")), "paying", "testgroup",
                            "a", "b")
    se = F.sqrt(F.col("rate_0") * (1 - F.col("rate_0")) / F.col("n_0") + F.col("rate_1") * (1 - F.col("rate_1")) / F.col("n_1"))
    zr = z.select("p_value", (1.959963984540054 * se).alias("half")).first()
    diff = pb - pa
    rows.append(("paying_share", pa, pb, diff, diff - zr["half"], diff + zr["half"], zr["p_value"]))
    out = spark.createDataFrame(rows, "metric STRING, value_a DOUBLE, value_b DOUBLE, diff DOUBLE, ci_low DOUBLE, "
                                      "ci_high DOUBLE, p_value DOUBLE")
    out = out.withColumn("significant", F.col("p_value") <= 0.05)
    return publish(spark, out, "revenue_test_readout")


def bootstrap_median_diff(spark: SparkSession, data_dir: str, replicates: int = 1000, seed: int = SEED) -> DataFrame:
    """Bootstrap of the median paired difference of payer revenue, arm b minus arm a."""
    payers = load(spark, data_dir, "revenue_test").where(F.col("revenue") > 0)
    sizes = {r["testgroup"]: r["n"] for r in payers.groupBy("testgroup").agg(F.count(F.lit(1)).alias("n")).collect()}
    medians = {r["testgroup"]: r["m"] for r in exact_quantiles(payers, "revenue", {"m": 0.5}, ["testgroup"]).collect()}
    observed = None if medians.get("b") is None or medians.get("a") is None else medians["b"] - medians["a"]
    drawn = X.bootstrap_median_of_differences(payers, "revenue", "testgroup", "b", "a", replicates, seed)
    mean, low, high, deviation = (drawn.mean(), *np.quantile(drawn, [0.025, 0.975]), drawn.std()) if len(drawn) else [None] * 4
    numbers = [None if v is None else float(v) for v in (mean, low, high, math.erfc(abs(mean) / deviation / math.sqrt(2)) if deviation else None)]
    return spark.createDataFrame(
        [(sizes.get("b", 0), sizes.get("a", 0), observed, *numbers)],
        "n_b BIGINT, n_a BIGINT, observed DOUBLE, boot_mean DOUBLE, ci_low DOUBLE, ci_high DOUBLE, p_value DOUBLE")


def ctr_quantile_effects(spark: SparkSession, data_dir: str, control: int = 1, test: int = 2,
                         percentiles=(10, 25, 50, 75, 90)) -> DataFrame:
    """Where in the per-user CTR distribution the test group gains or loses: quantile differences with bootstrap intervals."""
    viewers = units(spark, data_dir).where("views > 0").withColumn("ctr", F.col("likes") / F.col("views"))
    effects = X.quantile_effects(viewers, "ctr", "exp_group", control, test, [p / 100 for p in percentiles], seed=SEED)
    return effects.select(F.round(100 * F.col("q")).cast("int").alias("percentile"), *effects.columns[1:])


def experiment_power(spark: SparkSession, data_dir: str, group: int = 0, lifts=(0, 5, 10, 20)) -> DataFrame:
    """How often each test detects a lift planted in half of one group's users, per feed metric; lift 0 is the A/A check."""
    users = units(spark, data_dir).where(F.col("exp_group") == group).select(
        F.col("user_id").alias("id"), F.col("likes").cast("double").alias("likes"), F.col("views").cast("double").alias("views"),
        F.expr("try_divide(likes, views)").alias("ctr"))
    return X.detection_rates(users.unpivot(["id"], ["likes", "views", "ctr"], "metric", "value"), lifts, seed=SEED)


def ab_prior_week_adjustment(spark: SparkSession, data_dir: str, control: int = 1, test: int = 2) -> DataFrame:
    """Test minus control over the last 7 dates of the feed, adjusted for what each user did in the 7 before, to detect smaller effects."""
    feed = load(spark, data_dir, "feed_actions")
    last = feed.agg(utc_date(F.max("time"))).first()[0] or date(1970, 1, 1)
    during, before = (distinct_rows(feed.where(time_range("time", last - timedelta(days=a), last - timedelta(days=b)))) for a, b in ((6, 0), (13, 7)))
    earlier = X.feed_units(before).select("user_id", F.col("likes").alias("likes_before"), F.col("views").alias("views_before"))
    u = X.feed_units(during).where(F.col("exp_group").isin(control, test)).join(earlier, "user_id", "left").fillna(0, ["likes_before", "views_before"]).persist()
    g = F.lit(X.control_ratio(u, control)).cast("double")
    u = u.withColumns({f"linearized_likes{when}": F.col(f"likes{when}") - g * F.col(f"views{when}") for when in ("", "_before")})
    return X.earlier_adjusted(u, ["likes", "views", "linearized_likes"], control, test)
