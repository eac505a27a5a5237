"""Incidents, churn scores and usage percentiles: against SQL, brute force and logs made up for the tests."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from conftest import check_against_sql
from pyspark.sql import functions as F

from tidemark.operators import incidents as I
from tidemark.operators.churn import churn_scores
from tidemark.plans import audience, incidents
from tidemark.plans.common import load
from tidemark.sources.tables import read_table

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def test_incident_report_equals_its_sql(spark, sf001, odd_dir):
    for data in (sf001, odd_dir):
        assert check_against_sql(spark, incidents.incident_report, incidents.INCIDENT_REPORT_SQL, data)


def test_planted_outage_and_burst_are_found_whole(spark):
    buckets = [(START + timedelta(minutes=15 * i), 100 + i % 3) for i in range(96 * 15)]
    outage, burst = range(96 * 7 + 40, 96 * 7 + 45), range(96 * 9 + 10, 96 * 9 + 12)
    rows = [(t, "views", 3 if i in outage else 900 if i in burst else v) for i, (t, v) in enumerate(buckets)]
    found = {r["direction"]: r for r in I.incidents(spark.createDataFrame(rows, "bucket_start TIMESTAMP, metric STRING, value BIGINT")).collect()}
    at = lambda i: buckets[i][0].replace(tzinfo=None)
    assert len(found) == 2 and found["low"]["actual"] == 15 and found["high"]["actual"] == 1800
    assert [(found[d]["started_at"], found[d]["ended_at"], found[d]["buckets"]) for d in ("low", "high")] == [
        (at(outage[0]), at(outage[-1] + 1), 5), (at(burst[0]), at(burst[-1] + 1), 2)]


def test_backtest_counts_alerts_within_incidents(spark, sf001):
    rows = {(r["metric"], r["band"], r["a"], r["n"]): r for r in incidents.alert_backtest(spark, sf001).collect()}
    assert len(rows) == 36 and all(r["caught"] <= r["incidents"] and r["false_alerts"] <= r["alerts"] for r in rows.values())
    from tidemark.plans.product import alert_scan
    live = Counter(r["metric"] for r in alert_scan(spark, sf001).collect())
    assert {m: rows[m, "live", 4, 5]["alerts"] for m in ("users", "views", "likes")} == {m: live[m] for m in ("users", "views", "likes")}


def test_new_users_in_incidents_equal_a_count_by_hand(spark, sf001):
    feed, messages = (load(spark, sf001, t, distinct=True) for t in ("feed_actions", "message_actions"))
    rows = [tuple(r) for t in (feed, messages) for r in t.select("user_id", "time", "source").collect()]
    first: dict[int, tuple] = {}
    for user, time, source in rows:
        first[user] = min(first.get(user, (time, source)), (time, source))
    floor = lambda t: t - timedelta(minutes=t.minute % 15, seconds=t.second, microseconds=t.microsecond)
    low, high = floor(min(r[1] for r in rows)), floor(max(r[1] for r in rows)) + timedelta(minutes=15)
    got = incidents.incident_impact_by_source(spark, sf001).collect()
    assert got and len({r["source"] for r in got}) == len({r[2] for r in rows})
    for r in sorted(got, key=lambda r: (r["started_at"], r["source"]))[::len(got) // 30 + 1]:
        new = lambda k: sum(s == r["source"] and r["started_at"] + timedelta(days=k) <= t < r["ended_at"] + timedelta(days=k) for t, s in first.values())
        near = [new(k) for k in range(-7, 8) if k and low <= r["started_at"] + timedelta(days=k) and r["ended_at"] + timedelta(days=k) <= high]
        assert r["new_users"] == new(0) and r["expected"] == (np.median(near) if near else None)


def auc(low: np.ndarray, gone: np.ndarray) -> float:
    """Chance that a lost user has the smaller value, ties counting half."""
    a, b = np.sort(low[~gone]), low[gone]
    return float((2 * len(a) - a.searchsorted(b, "left") - a.searchsorted(b, "right")).mean() / 2 / len(a))


def test_churn_probabilities_rank_users_and_learn_nothing_from_the_last_days(spark, sf001):
    feed, messages = read_table(spark, sf001, "feed_actions"), read_table(spark, sf001, "message_actions")
    rows = {r["user_id"]: r for r in churn_scores(feed, messages).collect()}
    gone, p, days = (np.array([r[c] for r in rows.values()]) for c in ("churned", "probability", "active_days"))
    assert auc(-p, gone) >= auc(days, gone) - 0.02 and abs(p.mean() - gone.mean()) < 0.1 and 0 <= p.min() and p.max() <= 1
    last = max(t.agg(F.max("time")).first()[0] for t in (feed, messages))
    cut = F.lit(datetime(last.year, last.month, last.day) - timedelta(days=13))
    end = F.col("time") > F.lit(last - timedelta(minutes=1))
    changed = churn_scores(*[t.where((F.col("time") < cut) | end | (F.col("user_id") % 3 == 0)) for t in (feed, messages)]).collect()
    assert {r["user_id"]: r["probability"] for r in changed} == {u: r["probability"] for u, r in rows.items()}
    assert sum(r["churned"] for r in changed) > gone.sum()


def test_churn_of_short_and_empty_logs(spark, sf001):
    feed, messages = read_table(spark, sf001, "feed_actions"), read_table(spark, sf001, "message_actions").limit(0)
    assert churn_scores(feed.limit(0), messages).count() == 0
    first = feed.agg(F.min("time")).first()[0]
    short = churn_scores(feed.where(F.col("time") < F.lit(first + timedelta(days=15))), messages).collect()
    assert short and {r["probability"] for r in short} == {0.5}


def test_usage_percentiles_lie_within_the_stated_ranks(spark, sf001):
    actions = Counter()
    for table in ("feed_actions", "message_actions"):
        for user, time in load(spark, sf001, table, distinct=True).select("user_id", "time").collect():
            actions[time.date(), user] += 1
    by_date = defaultdict(list)
    for (day, _), n in actions.items():
        by_date[day].append(n)
    first, last, rows = min(by_date), max(by_date), audience.usage_percentiles(spark, sf001).collect()
    span = (last - first).days + 1
    assert sorted((r["days"], r["event_date"]) for r in rows) == [(d, first + timedelta(days=i)) for d in (7, 28) for i in range(d - 1, span)]
    for r in rows:
        values = np.sort(np.concatenate([by_date.get(r["event_date"] - timedelta(days=i), []) for i in range(r["days"])]))
        n = len(values)
        assert r["user_days"] == n
        for p in (0.5, 0.9, 0.99):
            low, high = values[max(math.floor(n * (p - 0.005)), 1) - 1], values[min(math.ceil(n * (p + 0.005)), n) - 1]
            assert low <= r[f"p{round(100 * p)}"] <= high


@pytest.mark.parametrize("values, q, want", [([1.0, 2.0, 4.0], 0.75, 3.0), ([5.0], 0.25, 5.0), ([], 0.5, None)])
def test_interpolated_quantile(spark, values, q, want):
    assert spark.range(1).select(I.interpolated(F.lit(values).cast("array<double>") if values else F.array().cast("array<double>"), q)).first()[0] == want
