"""Jobs about the app's users as an audience: who comes, stays and leaves, and how intensely people use the app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import utc_date
from tidemark.operators import activity as A
from tidemark.operators.churn import churn_scores
from tidemark.operators.frames import safe_div
from tidemark.operators.ranks import exact_quantiles
from tidemark.plans.common import load, publish

#: Size of the per-date summaries: their rank error is about 0.2 % then.
SKETCH_SIZE = 1600


def churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of each recently active user to go silent for two weeks, learnt from earlier weeks; written to a table."""
    return publish(spark, churn_scores(load(spark, data_dir, "feed_actions"), load(spark, data_dir, "message_actions")), "churn_scores")


def daily_usage(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per date with activity: ``user_days`` and a mergeable sketch of the actions per user."""
    actions = feed.select("user_id", utc_date("time").alias("event_date")).union(messages.select("user_id", utc_date("time")))
    return (actions.groupBy("event_date", "user_id").agg(F.count(F.lit(1)).alias("actions"))
            .groupBy("event_date").agg(F.count(F.lit(1)).alias("user_days"), F.kll_sketch_agg_bigint("actions", F.lit(SKETCH_SIZE)).alias("sketch")))


def usage_over(daily: DataFrame, days: int) -> DataFrame:
    """Percentiles of actions per user and day over the ``days`` dates ending with each date, from the dates' sketches alone."""
    span = daily.agg(F.min("event_date").alias("a"), F.max("event_date").alias("b"))
    dates = span.select(F.explode(F.expr(f"CASE WHEN date_add(a, {days - 1}) <= b THEN sequence(date_add(a, {days - 1}), b) END")).alias("event_date"))
    parts = daily.withColumn("event_date", F.explode(F.sequence("event_date", F.date_add("event_date", days - 1))))
    merged = parts.groupBy("event_date").agg(F.sum("user_days").alias("user_days"), F.kll_merge_agg_bigint("sketch").alias("s"))
    out = dates.join(merged, "event_date", "left").select("event_date", F.lit(days).alias("days"), F.coalesce("user_days", F.lit(0)).alias("user_days"), "s")
    return out.select("event_date", "days", "user_days", *[F.kll_sketch_get_quantile_bigint("s", F.lit(p / 100)).cast("double").alias(f"p{p}") for p in (50, 90, 99)])


def usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How intensely people use the app, over the last 7 and 28 days of every date.

    A summary per date is stored; any range of dates is answered from these
    without reading the logs again.
    """
    daily = publish(spark, daily_usage(load(spark, data_dir, "feed_actions", distinct=True), load(spark, data_dir, "message_actions", distinct=True)), "daily_usage")
    return usage_over(daily, 7).union(usage_over(daily, 28))


_ACTIONS_SQL = """
a AS (SELECT user_id, timezone('UTC', time) AS t, source, action FROM (SELECT DISTINCT * FROM feed_actions)
      UNION ALL SELECT user_id, timezone('UTC', time), source, 'write' FROM (SELECT DISTINCT * FROM message_actions))
"""

SESSION_REPORT_SQL = "WITH " + _ACTIONS_SQL + """,
o AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTE, true)::INT AS opens FROM a),
n AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM o),
s AS (SELECT user_id, min(t) AS started_at, epoch_us(max(t)) / 6e7 - epoch_us(min(t)) / 6e7 AS minutes, count(*) AS actions FROM n GROUP BY user_id, session)
SELECT CAST(started_at AS DATE) AS event_date, count(*) AS sessions, count(DISTINCT user_id) AS users, sum(actions)::BIGINT AS actions,
       avg(minutes) AS mean_minutes, quantile_cont(minutes, 0.5) AS median_minutes, avg((actions = 1)::INT) AS single_share
FROM s GROUP BY 1
"""


def _actions(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    return A.all_actions(load(spark, data_dir, "feed_actions", distinct), load(spark, data_dir, "message_actions", distinct))


def session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per UTC date of their first action: how many, how long and how busy; a pause of over 30 minutes ends one."""
    minutes = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 6e7
    sessions = A.sessions(_actions(spark, data_dir, distinct=True)).select(
        utc_date("started_at").alias("event_date"), "user_id", "actions", minutes.alias("minutes")).persist()
    totals = sessions.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users"), F.sum("actions").alias("actions"),
        F.avg("minutes").alias("mean_minutes"), F.avg((F.col("actions") == 1).cast("int")).alias("single_share"))
    return totals.join(exact_quantiles(sessions, "minutes", {"median_minutes": 0.5}, ["event_date"]), "event_date").select(
        "event_date", "sessions", "users", "actions", "mean_minutes", "median_minutes", "single_share")


ROLLING_ACTIVE_USERS_SQL = "WITH " + _ACTIONS_SQL + """,
d AS (SELECT DISTINCT user_id, CAST(t AS DATE) AS day FROM a),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
c AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS event_date, lo FROM span),
n AS (SELECT event_date, lo, count(DISTINCT user_id) FILTER (WHERE day = event_date) AS dau,
             count(DISTINCT user_id) FILTER (WHERE day > event_date - 7) AS wau, count(DISTINCT user_id) AS mau
      FROM c LEFT JOIN d ON day BETWEEN event_date - 29 AND event_date GROUP BY 1, 2)
SELECT event_date, dau, CASE WHEN event_date - 6 >= lo THEN wau END AS wau, CASE WHEN event_date - 29 >= lo THEN mau END AS mau,
       CASE WHEN event_date - 29 >= lo THEN dau / nullif(mau, 0) END AS stickiness FROM n
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of the whole app on each date and in the 7 and 30 dates ending with it, and the daily share of the monthly audience."""
    users = A.rolling_users(_actions(spark, data_dir), {"dau": 1, "wau": 7, "mau": 30})
    return users.withColumn("stickiness", safe_div(F.col("dau"), F.col("mau")))


ACTIVATION_FUNNEL_SQL = "WITH " + _ACTIONS_SQL + """,
u AS (SELECT user_id, min(t) AS start, arg_min(source, (t, source)) AS source FROM a GROUP BY 1),
f AS (SELECT u.user_id, u.start, u.source, true AS p1, bool_or(action = 'view' AND t < start + INTERVAL 7 DAY) AS p2,
             bool_or(action = 'like' AND t < start + INTERVAL 7 DAY) AS p3, bool_or(action = 'write' AND t < start + INTERVAL 7 DAY) AS p4,
             bool_or(t >= start + INTERVAL 7 DAY AND t < start + INTERVAL 14 DAY) AS p5
      FROM u JOIN a USING (user_id) WHERE start + INTERVAL 14 DAY <= (SELECT max(t) FROM a) GROUP BY 1, 2, 3),
g AS (SELECT CAST(date_trunc('week', start) AS DATE) AS cohort, source, count(*) AS n1, count(*) FILTER (WHERE p2) AS n2, count(*) FILTER (WHERE p2 AND p3) AS n3,
             count(*) FILTER (WHERE p2 AND p3 AND p4) AS n4, count(*) FILTER (WHERE p2 AND p3 AND p4 AND p5) AS n5 FROM f GROUP BY 1, 2)
SELECT cohort, source, step, ['joined', 'viewed', 'liked', 'wrote', 'returned'][step] AS name, [n1, n2, n3, n4, n5][step] AS users,
       [n1, n2, n3, n4, n5][step] / n1 AS share_of_joined, [n1, n2, n3, n4, n5][step] / nullif([NULL, n1, n2, n3, n4][step], 0) AS share_of_previous
FROM g, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
"""


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """What new users do in their first two weeks, step by step, per joining week and acquisition source."""
    return A.activation_steps(_actions(spark, data_dir))
