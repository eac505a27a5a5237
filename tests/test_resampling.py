"""Draws without replacement: exact subset sizes in one and in many blocks, and an unbiased A/A false-positive rate."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import experiments as X
from tidemark.operators import stats as S
from tidemark.plans.experiments import _arm_moments


def _units(spark, sizes, seed=3):
    """Made-up skewed per-user values for two identical arms."""
    rng = np.random.default_rng(seed)
    rows, uid = [], 0
    for arm, n in sizes.items():
        for v in rng.exponential(1.0, n) ** 2:
            rows.append((arm, uid, float(v)))
            uid += 1
    return spark.createDataFrame(rows, "arm INT, user_id BIGINT, value DOUBLE"), rows


def _fpr_numpy(rows, k, reps=20000):
    rng = np.random.default_rng(11)
    a = np.array([v for arm, _, v in rows if arm == 0])
    b = np.array([v for arm, _, v in rows if arm == 1])
    hits = 0
    for _ in range(reps):
        x, y = rng.choice(a, k, replace=False), rng.choice(b, k, replace=False)
        t = (x.mean() - y.mean()) / math.sqrt(x.var(ddof=1) / k + y.var(ddof=1) / k)
        hits += abs(t) > 1.9659  # two-sided 5% point of t with about 2k - 2 df, k = 200
    return hits / reps


@pytest.mark.parametrize("population, block", [(1500, 10_000), (1500, 128), (300, 10_000), (300, 70)])
def test_draws_are_exact_and_unbiased(spark, population, block):
    k = 200
    units, rows = _units(spark, {0: population, 1: population})
    sizes = units.groupBy("arm").agg(F.count(F.lit(1)).alias("n")).withColumn("k", F.lit(k))
    m = X.sampled_moments(units, sizes, 2000, 5, ["arm"], "user_id", block_rows=block)
    assert m.where(F.col("n") != k).count() == 0 and m.count() == 4000
    w = _arm_moments(m, "arm", 0, 1, ["replicate"]).select("*", *S.welch_columns()).withColumn("p_value", S.p_value())
    fpr = w.agg(F.avg((F.col("p_value") <= 0.05).cast("double"))).first()[0]
    expected = _fpr_numpy(rows, k)
    assert abs(fpr - expected) < 4 * math.sqrt(expected * (1 - expected) / 2000) + 0.003


def test_shares_of_blocks_add_up():
    for replace in (False, True):
        shares = np.array([X._share_of_block(b, 95, 60, 3000, [1, 2], replace, 10) for b in range(10)])
        assert (shares.sum(axis=0) == 60).all() and shares.min() >= 0
        assert replace or (shares.max(axis=1) <= [10] * 9 + [5]).all()
        assert np.allclose(shares.mean(axis=1), [60 * 10 / 95] * 9 + [60 * 5 / 95], atol=0.25)


def test_bootstrap_of_means_has_the_spread_of_the_mean(spark):
    units, rows = _units(spark, {0: 400, 1: 250})
    got = X.bootstrap_mean_diff(units.withColumnRenamed("user_id", "_id"), "value", "arm", 0, 1, 2000).toPandas()["diff"]
    a, b = (np.array([v for arm, _, v in rows if arm == i]) for i in (0, 1))
    spread = math.sqrt((a.var() + b.var()) / 400)
    assert len(got) == 2000 and abs(got.mean() - (b.mean() - a.mean())) < 5 * spread / math.sqrt(2000)
    assert got.std() == pytest.approx(spread, rel=0.08)
