"""Experiment jobs without a SQL statement, checked against pandas brute force on the same tables."""

import math

import numpy as np
import pandas as pd
import pytest

from tidemark.plans import experiments as E
from tidemark.plans import statistics as T


@pytest.fixture(scope="module")
def feed_units(sf001):
    f = pd.read_parquet(f"{sf001}/feed_actions.parquet").drop_duplicates()
    counts = f.groupby("user_id")["action"].value_counts().unstack(fill_value=0)
    groups = (f.groupby(["user_id", "exp_group"]).size().rename("n").reset_index()
              .sort_values(["user_id", "n", "exp_group"], ascending=[True, False, True])
              .drop_duplicates("user_id").set_index("user_id")["exp_group"])
    u = pd.DataFrame({"likes": counts.get("like", 0), "views": counts.get("view", 0)}).join(groups)
    return u


def _welch(a, b):
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    return (a.mean() - b.mean()) / math.sqrt(va + vb)


def test_linearized_likes_against_pandas(spark, sf001, feed_units):
    got = {(r.control, r.test): r for r in E.ab_linearized_likes(spark, sf001).collect()}
    u = feed_units
    for control, test in ((0, 3), (1, 2)):
        c, t = u[u.exp_group == control], u[u.exp_group == test]
        g = c.likes.sum() / c.views.sum()
        lc, lt = c.likes - g * c.views, t.likes - g * t.views
        row = got[(control, test)]
        assert row.mean_control == pytest.approx(0.0, abs=1e-9)
        assert (row.n_control, row.n_test) == (len(c), len(t))
        assert row.t == pytest.approx(_welch(lt, lc), rel=1e-9)
        rc, rt = c[c.views > 0], t[t.views > 0]
        assert row.raw_t == pytest.approx(_welch(rt.likes / rt.views, rc.likes / rc.views), rel=1e-9)


def test_ctr_methods_statistics_against_pandas(spark, sf001, feed_units):
    got = {(r.method, r.test): r for r in E.ab_ctr_methods(spark, sf001).collect()}
    u = feed_units
    c, t = u[u.exp_group == 1], u[u.exp_group == 2]
    gc, gt = c.likes.sum() / c.views.sum(), t.likes.sum() / t.views.sum()
    sc, st = (c.likes + 5 * gc) / (c.views + 5), (t.likes + 5 * gt) / (t.views + 5)
    assert got[("smoothed", "welch")].statistic == pytest.approx(_welch(st, sc), rel=1e-9)
    pooled = pd.concat([st, sc]).rank()  # average ranks for ties
    u_test = pooled.iloc[:len(st)].sum() - len(st) * (len(st) + 1) / 2
    assert got[("smoothed", "mannwhitney")].statistic == pytest.approx(u_test, rel=1e-12)
    assert got[("raw", "welch")].n_control == int((c.views > 0).sum())


def test_poisson_bootstrap_observed_values(spark, sf001, feed_units):
    r = E.poisson_bootstrap_ctr(spark, sf001).first()
    u = feed_units
    c, t = u[u.exp_group == 1], u[u.exp_group == 2]
    assert r.ctr_control == pytest.approx(c.likes.sum() / c.views.sum(), rel=1e-12)
    assert r.ctr_test == pytest.approx(t.likes.sum() / t.views.sum(), rel=1e-12)
    assert r.replicates == 2000 and 0.0 <= r.share_positive <= 1.0
    assert r.ci_low <= r.observed_diff + 1e-3 and r.observed_diff - 1e-3 <= r.ci_high


def test_revenue_readout_against_pandas(spark, sf001):
    rt = pd.read_parquet(f"{sf001}/revenue_test.parquet")
    got = {r.metric: r for r in E.revenue_test_readout(spark, sf001).collect()}
    a, b = rt[rt.testgroup == "a"].revenue, rt[rt.testgroup == "b"].revenue
    assert got["arpu"].value_a == pytest.approx(a.mean()) and got["arpu"].value_b == pytest.approx(b.mean())
    assert got["arppu"].value_a == pytest.approx(a[a > 0].mean())
    pa, pb = (a > 0).mean(), (b > 0).mean()
    pooled = ((a > 0).sum() + (b > 0).sum()) / (len(a) + len(b))
    z = (pb - pa) / math.sqrt(pooled * (1 - pooled) * (1 / len(a) + 1 / len(b)))
    assert got["paying_share"].p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-9)
    half = 1.959963984540054 * math.sqrt(pa * (1 - pa) / len(a) + pb * (1 - pb) / len(b))
    assert got["paying_share"].ci_low == pytest.approx(pb - pa - half, rel=1e-9)
    for metric in ("arpu", "arppu"):
        row = got[metric]
        assert row.ci_low <= row.ci_high and 0.0 <= row.p_value <= 1.0


def test_bootstrap_median_observed(spark, sf001):
    rt = pd.read_parquet(f"{sf001}/revenue_test.parquet")
    payers = rt[rt.revenue > 0]
    r = E.bootstrap_median_diff(spark, sf001).first()
    b, a = payers[payers.testgroup == "b"].revenue, payers[payers.testgroup == "a"].revenue
    assert (r.n_b, r.n_a) == (len(b), len(a))
    assert r.observed == pytest.approx(b.median() - a.median())
    assert r.ci_low <= r.boot_mean <= r.ci_high


def test_mann_whitney_plain_law(spark, sf001):
    r = T.mann_whitney_plain(spark, sf001).first()
    assert r.u1 + r.u2 == pytest.approx(r.n1 * r.n2)
    assert r.r1 + r.r2 == pytest.approx((r.n1 + r.n2) * (r.n1 + r.n2 + 1) / 2)


def _mw_p(x, y):
    pooled = pd.concat([pd.Series(x), pd.Series(y)], ignore_index=True)
    ranks = pooled.rank()
    n1, n2 = len(x), len(y)
    u1 = ranks.iloc[:n1].sum() - n1 * (n1 + 1) / 2
    ties = pooled.value_counts().to_numpy().astype(float)
    big_n = n1 + n2
    sigma = math.sqrt(n1 * n2 / 12 * ((big_n + 1) - (ties ** 3 - ties).sum() / (big_n * (big_n - 1))))
    z = (abs(u1 - n1 * n2 / 2) - 0.5) / sigma
    return min(1.0, math.erfc(z / math.sqrt(2)))


def test_segment_readout_against_pandas(spark, sf001):
    f = pd.read_parquet(f"{sf001}/feed_actions.parquet").drop_duplicates()
    counts = f.groupby("user_id")["action"].value_counts().unstack(fill_value=0)

    def mode(col):
        m = (f.dropna(subset=[col]).groupby(["user_id", col]).size().rename("n").reset_index()
             .sort_values(["user_id", "n", col], ascending=[True, False, True]).drop_duplicates("user_id"))
        return m.set_index("user_id")[col]

    u = pd.DataFrame({"likes": counts["like"], "views": counts["view"]}).join(mode("exp_group")).join(mode("os"))
    got = {(r.test_group, r.metric, r.dimension, r.value): r
           for r in E.experiment_readout_by_segment(spark, sf001).collect()}
    for test, metric, dim, value in ((2, "likes", "all", "all"), (3, "views", "os", "iOS"), (1, "ctr", "os", "Android")):
        seg = u if dim == "all" else u[u[dim] == value]
        c, t = seg[seg.exp_group == 0], seg[seg.exp_group == test]
        if metric == "ctr":
            c, t = c[c.views > 0], t[t.views > 0]
            xc, xt = c.likes / c.views, t.likes / t.views
        else:
            xc, xt = c[metric].astype(float), t[metric].astype(float)
        row = got[(test, metric, dim, value)]
        assert (row.n_control, row.n_test) == (len(xc), len(xt))
        assert row.mean_test == pytest.approx(xt.mean(), rel=1e-9)
        assert row.mw_p == pytest.approx(_mw_p(xt.to_numpy(), xc.to_numpy()), rel=1e-9)
