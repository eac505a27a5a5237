"""Sessions, rolling audiences, activation, adjusted A/B read-outs and forecasts by source: against SQL and brute force."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from statistics import NormalDist

import numpy as np
import pytest
from conftest import check_against_sql
from pyspark.sql import functions as F

from tidemark.operators import activity as A
from tidemark.operators.experiments import earlier_adjusted
from tidemark.plans import audience, experiments, forecast

START = datetime(2026, 1, 1, 23, 50, tzinfo=timezone.utc)


@pytest.mark.parametrize("name", ["session_report", "rolling_active_users", "activation_funnel"])
def test_jobs_equal_their_sql(spark, sf001, odd_dir, name):
    for data in (sf001, odd_dir):
        assert check_against_sql(spark, getattr(audience, name), getattr(audience, f"{name.upper()}_SQL"), data)


def test_a_pause_of_exactly_the_gap_keeps_a_session(spark):
    minutes = [0, 30, 59, 89, 119.01, 119.01, 400]
    rows = [(1, START + timedelta(minutes=m)) for m in minutes] + [(2, START), (None, START), (3, None)]
    got = A.sessions(spark.createDataFrame(rows, "user_id BIGINT, time TIMESTAMP").dropna()).orderBy("user_id", "started_at").collect()
    assert [(r["user_id"], (r["ended_at"] - r["started_at"]).total_seconds() / 60, r["actions"]) for r in got] == [
        (1, 89.0, 4), (1, 0.0, 2), (1, 0.0, 1), (2, 0.0, 1)]


def test_returning_is_told_to_the_second(spark):
    day = timedelta(days=1)
    second = timedelta(seconds=1)
    later = {1: 7 * day, 2: 7 * day - second, 3: 14 * day - second, 4: 14 * day}
    rows = [(u, START, "a", x) for u in later for x in ("view", "like", "write")] + [(u, START + t, "b", "view") for u, t in later.items()]
    got = A.activation_steps(spark.createDataFrame(rows, "user_id BIGINT, time TIMESTAMP, source STRING, action STRING")).orderBy("step").collect()
    assert [(r["source"], r["name"], r["users"]) for r in got] == [("a", s, 4) for s in A.STEPS[:4]] + [("a", "returned", 2)]


def test_empty_logs(spark):
    none = spark.createDataFrame([], "user_id BIGINT, time TIMESTAMP, source STRING, action STRING")
    assert [f.count() for f in (A.sessions(none), A.rolling_users(none, {"dau": 1, "mau": 30}), A.activation_steps(none))] == [0, 0, 0]


def test_adjustment_equals_numpy_and_finds_a_small_effect(spark):
    rng = np.random.default_rng(3)
    x, group = rng.poisson(20, 3000).astype(float), rng.integers(1, 3, 3000)
    y = x + rng.normal(0, 1, 3000) + 0.15 * (group == 2)
    units = spark.createDataFrame([(int(g), float(a), float(b), 0.0) for g, a, b in zip(group, y, x)], "exp_group INT, m DOUBLE, m_before DOUBLE, k_before DOUBLE")
    got = {r["metric"]: r for r in earlier_adjusted(units.withColumn("k", F.col("m")), ["m", "k"], 1, 2).collect()}
    theta = np.cov(x, y)[0, 1] / x.var(ddof=1)
    z = y - theta * (x - x.mean())
    r = got["m"]
    assert (r["n_control"], r["n_test"]) == ((group == 1).sum(), (group == 2).sum())
    assert np.allclose([r["theta"], r["diff"], r["adjusted_diff"], r["variance_ratio"]],
                       [theta, y[group == 2].mean() - y[group == 1].mean(), z[group == 2].mean() - z[group == 1].mean(), z.var() / y.var()])
    t = (z[group == 2].mean() - z[group == 1].mean()) / np.sqrt(sum(z[group == g].var(ddof=1) / (group == g).sum() for g in (1, 2)))
    assert abs(r["adjusted_p"] - 2 * NormalDist().cdf(-abs(t))) < 1e-3 and r["adjusted_p"] < 0.01 < r["p_value"]
    assert got["k"]["theta"] == 0 and got["k"]["adjusted_p"] == got["k"]["p_value"] and got["k"]["variance_ratio"] == 1
    alone = earlier_adjusted(units.where("exp_group = 1").limit(1).withColumn("k", F.col("m")), ["m"], 1, 2).first()
    assert (alone["n_control"], alone["n_test"], alone["diff"], alone["p_value"], alone["adjusted_p"], alone["variance_ratio"]) == (1, 0, None, None, None, None)


def test_prior_week_adjustment_counts_by_hand(spark, sf001, odd_dir):
    for data in (sf001, odd_dir):
        feed = spark.read.parquet(f"{data}/feed_actions.parquet").dropDuplicates().select("user_id", "time", "action", "exp_group").toPandas()
        ago = (feed["time"].dt.floor("D").max() - feed["time"].dt.floor("D")).dt.days
        now, before = feed[ago < 7], feed[(ago >= 7) & (ago < 14)]
        counts = now.groupby(["user_id", "exp_group"]).size().reset_index(name="n").sort_values(["n", "exp_group"], ascending=[False, True])
        group = counts.groupby("user_id")["exp_group"].first()
        group = group[group.isin([1, 2])]
        of = lambda rows, action: rows[rows["action"] == action].groupby("user_id").size().reindex(group.index, fill_value=0).astype(float)
        g = of(now, "like")[group == 1].sum() / of(now, "view")[group == 1].sum()
        rows = {r["metric"]: r for r in experiments.ab_prior_week_adjustment(spark, data).collect()}
        assert len(rows) == 3
        for metric, value in {"likes": lambda d: of(d, "like"), "views": lambda d: of(d, "view"), "linearized_likes": lambda d: of(d, "like") - g * of(d, "view")}.items():
            y, x, r = value(now), value(before), rows[metric]
            theta = np.cov(x, y)[0, 1] / x.var() if x.var() else 0.0
            z = y - theta * (x - x.mean())
            assert (r["n_control"], r["n_test"]) == ((group == 1).sum(), (group == 2).sum())
            assert np.allclose([r["theta"], r["diff"], r["adjusted_diff"], r["variance_ratio"]],
                               [theta, y[group == 2].mean() - y[group == 1].mean(), z[group == 2].mean() - z[group == 1].mean(), z.var() / y.var()])


def test_forecast_of_each_source(spark, sf001, odd_dir):
    for data in (sf001, odd_dir):
        rows = forecast.install_forecast_by_source(spark, data).toPandas()
        assert rows[["yhat", "yhat_lower", "yhat_upper"]].notna().all().all()
        assert ((rows["yhat_lower"] <= rows["yhat"]) & (rows["yhat"] <= rows["yhat_upper"])).all()
        days = (rows["ds"].max() - rows["ds"].min()).days + 1
        for _, one in rows.groupby("source", dropna=False):
            past = one[one["y"].notna()]
            assert len(one) == days == one["ds"].nunique() and len(one) - len(past) == 90
            assert (past["y"] - past["yhat"]).abs().mean() <= past["y"].mean()**0.5 + past["y"].mean() / 10
