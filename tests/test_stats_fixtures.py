"""Statistics operators on small hand-built tables with known answers, and their invariants."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import categorical as C
from tidemark.operators import stats as S
from tidemark.operators.ranks import row_index, value_ranks


def _table(spark, rows, row_levels, col_levels, by=None):
    """Expand a matrix of counts into one row per observation."""
    out = []
    for i, r in enumerate(rows):
        for j, n in enumerate(r):
            out += [(by, row_levels[i], col_levels[j])] * n
    return spark.createDataFrame(out, "s STRING, r STRING, c STRING")


@pytest.mark.parametrize("matrix,chi2,p", [
    ([[10, 6], [5, 15]], 3.715714, 0.053903),
    ([[15, 9], [11, 6]], 0.0, 1.0),
    ([[20, 15], [11, 12], [7, 9]], 0.954407, 0.620516),
    ([[18, 7], [6, 13]], 5.577193, 0.018196),
    ([[189, 189], [186, 190]], 0.005362, 0.941628),
])
def test_chi2_independence_known_tables(spark, matrix, chi2, p):
    df = _table(spark, matrix, ["a", "b", "c"], ["x", "y"], "s1")
    row = C.chi2_independence(df, "r", "c", ["s"]).first()
    assert row["chi2"] == pytest.approx(chi2, abs=1e-6)
    assert row["p_value"] == pytest.approx(p, abs=1e-6)


def test_chi2_goodness_of_fit_known_counts(spark):
    cases = [([18, 55, 27], [1, 2, 1], 2.62, 0.26982), ([10, 10, 10, 5, 10, 15], None, 5.0, 0.41588),
             ([10, 30, 50], None, 26.666667, 1.6196e-06), ([15, 9], None, 1.5, 0.220671),
             ([795, 705], None, 5.4, 0.0201368)]
    rows = []
    for case, (obs, w, _, _) in enumerate(cases):
        w = w or [1] * len(obs)
        rows += [(case, o, float(x)) for o, x in zip(obs, w)]
    df = spark.createDataFrame(rows, "case INT, observed BIGINT, weight DOUBLE")
    got = {r["case"]: r for r in C.chi2_goodness_of_fit(df, ["case"]).collect()}
    for case, (_, _, chi2, p) in enumerate(cases):
        assert got[case]["chi2"] == pytest.approx(chi2, rel=1e-5)
        assert got[case]["p_value"] == pytest.approx(p, rel=1e-4)


def test_fisher_exact_does_not_depend_on_how_the_support_is_cut(spark):
    tables = [("even", 900, 1100, 850, 1150), ("sparse", 3, 4000, 11, 3900), ("empty", 0, 0, 0, 5)]
    df = spark.createDataFrame(tables, "k string, a long, b long, c long, d long")
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    for chunk in (1, 7, 65_536):
        got = {r["k"]: r["p_value"] for r in C.fisher_exact(df, ["k"], chunk).collect()}
        for k, a, b, c, d in tables:
            log_p = {x: choose(a + b, x) + choose(c + d, a + c - x) for x in range(max(0, a - d), min(a + b, a + c) + 1)}
            total = sum(math.exp(v - log_p[a]) for v in log_p.values())
            assert got[k] == pytest.approx(sum(math.exp(v - log_p[a]) for v in log_p.values() if v <= log_p[a] + 1e-7) / total, rel=1e-6)


def test_fisher_exact_known_tables(spark):
    df = spark.createDataFrame([("t1", 1, 3, 3, 1), ("t2", 5, 1, 4, 7), ("zero", 0, 5, 0, 5)],
                               "k STRING, a BIGINT, b BIGINT, c BIGINT, d BIGINT")
    got = {r["k"]: r for r in C.fisher_exact(df, ["k"]).collect()}
    assert got["t1"]["odds_ratio"] == pytest.approx(0.111111, abs=1e-6)
    assert got["t1"]["p_value"] == pytest.approx(0.485714, abs=1e-6)
    assert got["t2"]["odds_ratio"] == pytest.approx(8.75)
    assert got["t2"]["p_value"] == pytest.approx(0.131222, abs=1e-6)
    assert got["zero"]["odds_ratio"] is None
    assert got["zero"]["p_value"] == pytest.approx(1.0)


def test_proportion_z_known_example(spark):
    df = spark.createDataFrame([(0, 202103, 1928), (1, 202667, 1805)], "g INT, n BIGINT, x BIGINT")
    rows = df.select("g", F.explode(F.array_repeat(F.lit(1), F.col("x").cast("int"))).alias("y")).unionByName(
        df.select("g", F.explode(F.array_repeat(F.lit(0), (F.col("n") - F.col("x")).cast("int"))).alias("y")))
    z = S.proportion_z_test(rows, "y", "g", 0, 1).first()
    assert z["z"] == pytest.approx(-2.108028, abs=1e-6)
    assert z["p_value"] == pytest.approx(0.035029, abs=1e-6)


def test_t_tests_against_numpy(spark):
    rng = np.random.default_rng(7)
    a, b = rng.normal(10, 2, 40), rng.normal(11, 5, 25)
    df = spark.createDataFrame([("a", float(x)) for x in a] + [("b", float(x)) for x in b] + [("b", None)],
                               "g STRING, v DOUBLE")  # the NULL row must be ignored
    w = S.welch_test(df, "v", "g", "a", "b").first()
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
    assert w["t"] == pytest.approx(t, rel=1e-9)
    assert w["df"] == pytest.approx(dof, rel=1e-9)
    s = S.student_t_test(df, "v", "g", "a", "b").first()
    sp = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2)
    assert s["t"] == pytest.approx((a.mean() - b.mean()) / math.sqrt(sp * (1 / len(a) + 1 / len(b))), rel=1e-9)
    # Two groups: one-way ANOVA F equals the squared Student t.
    f = S.anova_oneway(df, "v", "g").first()
    assert f["f"] == pytest.approx(s["t"] ** 2, rel=1e-9)
    assert f["p_value"] == pytest.approx(s["p_value"], rel=1e-6)


def _t_two_sided_by_integration(t, dof, steps=200000):
    """2 * P(T > t) by Simpson integration of the t density over [t, t + 400]."""
    c = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
    xs = np.linspace(t, t + 400.0, steps + 1)
    f = c * (1 + xs * xs / dof) ** (-(dof + 1) / 2)
    h = xs[1] - xs[0]
    return 2 * h / 3 * (f[0] + f[-1] + 4 * f[1:-1:2].sum() + 2 * f[2:-1:2].sum())


def test_t_p_values_pinned(spark):
    df = spark.createDataFrame([("a", x) for x in (1.0, 2.0, 3.0, 4.0)] + [("b", x) for x in (3.0, 5.0, 7.0, 9.0)],
                               "g STRING, v DOUBLE")
    s = S.student_t_test(df, "v", "g", "a", "b").first()
    # Means 2.5 and 6, pooled variance 25/6: t = -3.5 / sqrt(25/12), df = 6.
    assert s["t"] == pytest.approx(-3.5 / math.sqrt(25 / 12), rel=1e-12)
    assert s["p_value"] == pytest.approx(_t_two_sided_by_integration(abs(s["t"]), 6), abs=1e-7)
    greater = S.welch_test(df, "v", "g", "b", "a", alternative="greater").first()
    two = S.welch_test(df, "v", "g", "b", "a").first()
    assert greater["p_value"] == pytest.approx(two["p_value"] / 2, rel=1e-9)


def _brute_mann_whitney(x, y):
    gt = sum(1.0 for a in x for b in y if a > b) + 0.5 * sum(1.0 for a in x for b in y if a == b)
    return gt


def test_mann_whitney_against_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 12, 60).astype(float)
    y = rng.integers(2, 15, 45).astype(float)
    df = spark.createDataFrame([("x", float(v)) for v in x] + [("y", float(v)) for v in y], "g STRING, v DOUBLE")
    m = S.mann_whitney(df.repartition(7), "v", "g", "x", "y").first()
    assert m["u1"] == pytest.approx(_brute_mann_whitney(x, y))
    assert m["u1"] + m["u2"] == pytest.approx(len(x) * len(y))
    values, counts = np.unique(np.concatenate([x, y]), return_counts=True)
    big_n = len(x) + len(y)
    sigma = math.sqrt(len(x) * len(y) / 12 * ((big_n + 1) - (counts ** 3 - counts).sum() / (big_n * (big_n - 1))))
    z = (abs(m["u1"] - len(x) * len(y) / 2) - 0.5) / sigma
    assert m["z"] == pytest.approx(z, rel=1e-9)
    assert m["p_value"] == pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-9)


def test_ranks_survive_repartition(spark):
    df = spark.createDataFrame([(i % 5, float(i % 7)) for i in range(200)], "k INT, v DOUBLE")
    counts = df.groupBy("k", "v").count().withColumnRenamed("count", "n")
    a = sorted(value_ranks(counts, "v", ["k"]).collect())
    b = sorted(value_ranks(counts.repartition(13), "v", ["k"], partitions=3).collect())
    assert a == b
    idx = row_index(spark.range(1000).withColumnRenamed("id", "u").withColumn("g", F.col("u") % 3), ["u"], ["g"])
    for g in range(3):
        got = sorted(r["idx"] for r in idx.where(F.col("g") == g).collect())
        assert got == list(range(len(got)))


def test_levene_matches_numpy(spark):
    rng = np.random.default_rng(11)
    groups = {"a": rng.normal(0, 1, 30), "b": rng.normal(0, 3, 20), "c": rng.normal(1, 2, 25)}
    df = spark.createDataFrame([(g, float(v)) for g, vals in groups.items() for v in vals], "g STRING, v DOUBLE")
    lev = S.levene(df, "v", "g").first()
    devs = {g: np.abs(v - np.median(v)) for g, v in groups.items()}
    allv = np.concatenate(list(devs.values()))
    ssb = sum(len(d) * (d.mean() - allv.mean()) ** 2 for d in devs.values())
    ssw = sum(((d - d.mean()) ** 2).sum() for d in devs.values())
    w = (ssb / 2) / (ssw / (len(allv) - 3))
    assert lev["w"] == pytest.approx(w, rel=1e-9)


def test_shapiro_wilk_normal_and_skewed(spark):
    rng = np.random.default_rng(5)
    rows = [("normal", float(v)) for v in rng.normal(0, 1, 300)] + [("skewed", float(v)) for v in rng.exponential(1, 300)]
    got = {r["g"]: r for r in S.shapiro_wilk(spark.createDataFrame(rows, "g STRING, v DOUBLE"), "v", "g").collect()}
    assert got["normal"]["w"] > 0.98 and got["normal"]["p_value"] > 0.01
    assert got["skewed"]["w"] < 0.9 and got["skewed"]["p_value"] < 1e-6


def test_tukey_pairs_and_interval(spark):
    rng = np.random.default_rng(2)
    rows = [(g, float(v)) for g, m in (("a", 0.0), ("b", 0.2), ("c", 3.0)) for v in rng.normal(m, 1.0, 40)]
    t = {(r["group1"], r["group2"]): r for r in S.tukey_hsd(spark.createDataFrame(rows, "g STRING, v DOUBLE"), "v", "g").collect()}
    assert set(t) == {("a", "b"), ("a", "c"), ("b", "c")}
    assert t[("a", "c")]["reject"] and not t[("a", "b")]["reject"]
    for r in t.values():
        assert r["lower"] < r["meandiff"] < r["upper"]


def test_exact_quantiles_match_numpy(spark):
    from tidemark.operators.ranks import exact_quantiles

    rng = np.random.default_rng(9)
    rows = [(g, float(v)) for g in ("a", "b") for v in rng.integers(0, 40, 257 if g == "a" else 4)]
    rows += [("a", None)]  # NULLs are ignored
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE").repartition(5)
    got = {r["g"]: r for r in exact_quantiles(df, "v", {"q25": 0.25, "med": 0.5, "q95": 0.95}, ["g"]).collect()}
    for g in ("a", "b"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for name, q in (("q25", 0.25), ("med", 0.5), ("q95", 0.95)):
            assert got[g][name] == pytest.approx(np.quantile(vals, q), abs=1e-9)
    whole = exact_quantiles(df, "v", {"med": 0.5}).first()["med"]
    assert whole == pytest.approx(np.quantile([v for _, v in rows if v is not None], 0.5))
