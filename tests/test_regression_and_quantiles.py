"""Least squares with dropped terms, quantile bootstraps and test power against NumPy, on values made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidemark.operators import experiments as X
from tidemark.operators.ranks import order_statistics


def made_up_offers(n: int = 400) -> list[tuple]:
    rng = np.random.default_rng(2)
    size, power = rng.normal(50, 10, n), rng.normal(200, 30, n)
    kind = rng.choice(["a", "b", "c"], n)
    price = 5 + 3 * size - 0.2 * power + 7 * (kind == "b") + rng.normal(0, 4, n)
    # ``total`` is a sum of two others, ``group`` tells no more than ``kind``, ``same`` is constant.
    return [(float(p), float(s), float(w), float(s + w), 4.5, str(k), f"of {k}") for p, s, w, k in zip(price, size, power, kind)]


OFFERS = "price DOUBLE, size DOUBLE, power DOUBLE, total DOUBLE, same DOUBLE, kind STRING, group STRING"


def numpy_fit(columns: list[np.ndarray], y: np.ndarray):
    x = np.column_stack([np.ones(len(y)), *columns])
    coef, rss = np.linalg.lstsq(x, y, rcond=None)[0], None
    rss = ((y - x @ coef)**2).sum()
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (len(y) - x.shape[1]))
    return coef, se, 1 - rss / ((y - y.mean())**2).sum()


def test_order_statistics_are_those_of_a_sort(spark):
    rng = np.random.default_rng(1)
    values = {"a": rng.integers(0, 20, 300), "b": rng.normal(0, 1, 77)}
    frame = spark.createDataFrame([(k, float(v)) for k, vs in values.items() for v in vs] + [("a", None), ("c", 1.0)], "arm STRING, v DOUBLE")
    at = {"a": np.array([299, 0, 5, 5, 120]), "b": np.arange(77)}
    found = order_statistics(frame, "v", at, "arm")
    assert all((found[k] == np.sort(values[k])[at[k]]).all() for k in values)


def test_quantile_effects_have_the_intervals_of_a_plain_bootstrap(spark):
    rng = np.random.default_rng(4)
    a, b = rng.beta(2, 9, 301).round(2), rng.beta(2, 8, 250).round(2)
    frame = spark.createDataFrame([(1, float(v)) for v in a] + [(2, float(v)) for v in b], "arm INT, v DOUBLE")
    draws = lambda x: x[rng.integers(0, len(x), (20_000, len(x)))]
    probs = [0.1, 0.5, 0.9]
    plain = np.quantile(draws(b), probs, axis=1) - np.quantile(draws(a), probs, axis=1)
    for row, q, reps in zip(X.quantile_effects(frame, "v", "arm", 1, 2, probs).collect(), probs, plain):
        assert row["value_control"] == pytest.approx(np.quantile(a, q)) and row["diff"] == pytest.approx(np.quantile(b, q) - np.quantile(a, q))
        (low, high), (low2, high2) = np.quantile(reps, [0.01, 0.04]), np.quantile(reps, [0.96, 0.99])
        assert low - 1e-12 <= row["ci_low"] <= high + 1e-12 and low2 - 1e-12 <= row["ci_high"] <= high2 + 1e-12
    assert X.quantile_effects(frame, "v", "arm", 1, 7, [0.5]).first()["diff"] is None


@pytest.mark.parametrize("discrete", [True, False])
def test_differences_are_found_without_forming_pairs(discrete):
    rng = np.random.default_rng(6)
    x, y = (np.sort(rng.integers(0, 9, n).astype(float) if discrete else rng.lognormal(3, 2, n)) for n in (90, 70))
    every = np.sort((x[:, None] - y).ravel())
    for ranks in (np.arange(90 * 70), np.array([3000]), np.array([0, 6299])):
        assert np.allclose(X.differences_at(x, y, ranks), every[ranks])


@pytest.mark.parametrize("whole", [10_000, 50])
def test_median_of_paired_differences_has_the_law_of_a_plain_bootstrap(spark, monkeypatch, whole):
    monkeypatch.setattr(X, "WHOLE_ARM", whole)
    rng = np.random.default_rng(9)
    b, a = rng.lognormal(6, 1, 900), rng.lognormal(5.9, 1, 400)
    frame = spark.createDataFrame([("b", float(v)) for v in b] + [("a", float(v)) for v in a], "arm STRING, v DOUBLE")
    got = X.bootstrap_median_of_differences(frame, "v", "arm", "b", "a", 4000)
    plain = np.median(b[rng.integers(0, 900, (4000, 900))] - a[rng.integers(0, 400, (4000, 900))], axis=1)
    assert abs(got.mean() - plain.mean()) < 0.1 * plain.std() and got.std() == pytest.approx(plain.std(), rel=0.08)
    assert np.abs(np.quantile(got, [0.025, 0.975]) - np.quantile(plain, [0.025, 0.975])).max() < 0.25 * plain.std()
    assert len(X.bootstrap_median_of_differences(frame, "v", "arm", "b", "none", 10)) == 0


def simulated_power(values: np.ndarray, lift: int, splits: int = 4000) -> tuple[float, float]:
    """Shares of random splits that a Welch and a Mann-Whitney test detect, each test computed from its two halves."""
    rng, n, found = np.random.default_rng(3), len(values), np.zeros(2)
    for _ in range(splits):
        order = rng.permutation(values)
        a, b = order[:n // 2] * (1 + lift / 100), order[n // 2:]
        se = math.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
        found[0] += abs(a.mean() - b.mean()) / se > 1.97  # two-sided 5% point of t with about 200 degrees of freedom
        both, ties = np.unique(np.r_[a, b], return_inverse=True)[1], np.unique(np.r_[a, b], return_counts=True)[1]
        rank = (np.cumsum(ties) - (ties - 1) / 2)[both]
        u = rank[:len(a)].sum() - len(a) * (len(a) + 1) / 2
        sigma = math.sqrt(len(a) * len(b) / 12 * (n + 1 - (ties**3 - ties).sum() / (n * (n - 1))))
        found[1] += math.erfc((abs(u - len(a) * len(b) / 2) - 0.5) / sigma / math.sqrt(2)) <= 0.05
    return tuple(found / splits)


def test_detection_rates_equal_direct_simulation(spark):
    rng = np.random.default_rng(12)
    metrics = {"counts": rng.poisson(6, 201) * (rng.random(201) < 0.8), "shares": rng.beta(20, 60, 180)}
    rows = [(name, i, float(v)) for name, vs in metrics.items() for i, v in enumerate(vs)] + [("shares", 999, None)]
    got = {(r["metric"], r["test"], r["lift_pct"]): (r["users"], r["detected"]) for r in X.detection_rates(
        spark.createDataFrame(rows, "metric STRING, id INT, value DOUBLE"), (0, 10, 20), 2000).collect()}
    assert len(got) == 12
    for name, values in metrics.items():
        for lift in (0, 10, 20):
            for test, share in zip(("welch", "mann_whitney"), simulated_power(values, lift)):
                assert got[name, test, lift][0] == len(values) and abs(got[name, test, lift][1] - share) < 0.035, (name, test, lift, got[name, test, lift], share)


def test_large_draws_follow_the_hypergeometric_law():
    rng = np.random.default_rng(0)
    for first, second, draws in ((10**9, 10**9, 500), (10**9, 10**10, 10**8), (10**9, 10**9, 2 * 10**9 - 300)):
        drawn, total = X._drawn_from_first(rng, first, second, np.full(4000, draws)), first + second
        mean, deviation = draws * first / total, math.sqrt(draws * first / total * second / total * (total - draws) / (total - 1))
        assert abs(drawn.mean() - mean) < 5 * deviation / math.sqrt(4000) and drawn.std() == pytest.approx(deviation, rel=0.06)
        assert drawn.max() <= min(first, draws) and drawn.min() >= max(0, draws - second)
