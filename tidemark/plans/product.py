"""Feed and messenger jobs: activity tables, KPIs, daily reports and alerts."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import utc_date
from tidemark.operators import metrics as M
from tidemark.operators.frames import fill_calendar, date_bounds, safe_div
from tidemark.plans.common import load, publish, time_range
from tidemark.session import output_root
from tidemark.sources.sinks import overwrite_partitions

REPORT_AS_OF = date(2026, 11, 1)

# ---------------------------------------------------------------------------
# Activity tables

USER_ACTIVITY_SQL = """
WITH f AS (SELECT DISTINCT * FROM feed_actions)
SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, user_id, gender, age, os,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes
FROM f GROUP BY ALL
"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and likes per day and user, with the gender, age and os recorded on the rows."""
    return M.user_activity(load(spark, data_dir, "feed_actions", distinct=True))


MESSAGE_ACTIVITY_SQL = """
WITH m AS (SELECT DISTINCT * FROM message_actions),
d AS (SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, user_id, receiver_id FROM m),
s AS (SELECT event_date, user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
      FROM d GROUP BY 1, 2),
r AS (SELECT event_date, receiver_id AS user_id, count(*) AS messages_received,
             count(DISTINCT user_id) AS users_received
      FROM d WHERE receiver_id IS NOT NULL GROUP BY 1, 2)
SELECT event_date, user_id, coalesce(messages_sent, 0) AS messages_sent,
       coalesce(messages_received, 0) AS messages_received,
       coalesce(users_sent, 0) AS users_sent, coalesce(users_received, 0) AS users_received
FROM s FULL JOIN r USING (event_date, user_id)
"""


def message_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and user: messages sent and received and distinct peers each way."""
    return M.message_activity(load(spark, data_dir, "message_actions", distinct=True))


# ---------------------------------------------------------------------------
# KPIs

FEED_KPIS_SQL = """
WITH f AS (SELECT DISTINCT * FROM feed_actions),
d AS (SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, count(DISTINCT user_id) AS dau,
             count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
             count(DISTINCT post_id) AS posts
      FROM f GROUP BY 1)
SELECT event_date, dau, views, likes, views + likes AS events, posts,
       100.0 * likes / nullif(views, 0) AS ctr, likes / nullif(dau, 0) AS likes_per_user
FROM d
"""


def feed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feed KPIs over the whole log."""
    return M.feed_kpis(load(spark, data_dir, "feed_actions", distinct=True))


MESSENGER_KPIS_SQL = """
WITH m AS (SELECT DISTINCT * FROM message_actions)
SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, count(DISTINCT user_id) AS senders,
       count(DISTINCT receiver_id) AS receivers, count(*) AS messages,
       count(*) / count(DISTINCT user_id) AS messages_per_sender
FROM m GROUP BY 1
"""


def messenger_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily senders, receivers, messages and messages per sender."""
    return M.messenger_kpis(load(spark, data_dir, "message_actions", distinct=True))


KPI_PERIOD_CHANGE_SQL = """
WITH f AS (SELECT DISTINCT * FROM feed_actions),
d AS (SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, count(DISTINCT user_id) AS dau,
             count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
             count(DISTINCT post_id) AS posts
      FROM f GROUP BY 1),
k AS (SELECT event_date, dau::DOUBLE AS dau, views::DOUBLE AS views, likes::DOUBLE AS likes,
             (views + likes)::DOUBLE AS events, posts::DOUBLE AS posts,
             100.0 * likes / nullif(views, 0) AS ctr, likes / nullif(dau, 0) AS likes_per_user FROM d),
l AS (UNPIVOT k ON dau, views, likes, events, posts, ctr, likes_per_user INTO NAME metric VALUE value)
SELECT c.event_date, c.metric, c.value,
       CASE WHEN p1.value IS NULL OR p1.value = 0 THEN NULL ELSE (c.value - p1.value) / p1.value END AS day_change,
       CASE WHEN p7.value IS NULL OR p7.value = 0 THEN NULL ELSE (c.value - p7.value) / p7.value END AS week_change
FROM l c
LEFT JOIN l p1 ON p1.metric = c.metric AND p1.event_date = c.event_date - 1
LEFT JOIN l p7 ON p7.metric = c.metric AND p7.event_date = c.event_date - 7
"""


def kpi_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day and week-over-week change of each daily feed KPI, for every date."""
    kpis = M.feed_kpis(load(spark, data_dir, "feed_actions", distinct=True))
    return M.period_change(M.long_metrics(kpis, "event_date", M.FEED_KPIS))


ACTIVE_USERS_BY_PLATFORM_SQL = """
WITH f AS (SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS d, user_id, os FROM feed_actions),
m AS (SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS d, user_id, os FROM message_actions),
rows AS (SELECT d, user_id, os, 1 AS in_feed, 0 AS in_msg FROM f
         UNION ALL SELECT d, user_id, os, 0, 1 FROM m),
plat AS (SELECT d, user_id, 'all' AS platform, in_feed, in_msg FROM rows
         UNION ALL SELECT d, user_id, os, in_feed, in_msg FROM rows WHERE os IN ('Android', 'iOS')),
u AS (SELECT d, platform, user_id, max(in_feed) AS f, max(in_msg) AS m FROM plat GROUP BY 1, 2, 3)
SELECT d AS event_date, platform, sum(f)::BIGINT AS feed, sum(m)::BIGINT AS messenger,
       sum(f * m)::BIGINT AS both, count(*) AS any
FROM u GROUP BY 1, 2
"""


def active_users_frame(feed: DataFrame, messages: DataFrame, platforms=("Android", "iOS")) -> DataFrame:
    """Per (event_date, platform): users active in the feed, the messenger, both and either."""
    rows = (feed.select(utc_date("time").alias("event_date"), "user_id", "os",
                        F.lit(1).alias("in_feed"), F.lit(0).alias("in_msg"))
            .unionByName(messages.select(utc_date("time").alias("event_date"), "user_id", "os",
                                         F.lit(0).alias("in_feed"), F.lit(1).alias("in_msg"))))
    platform = F.explode(F.array_compact(F.array(
        F.lit("all"), F.when(F.col("os").isin(*platforms), F.col("os"))))).alias("platform")
    per_user = (rows.select("event_date", "user_id", "in_feed", "in_msg", platform)
                    .groupBy("event_date", "platform", "user_id")
                    .agg(F.max("in_feed").alias("f"), F.max("in_msg").alias("m")))
    return per_user.groupBy("event_date", "platform").agg(
        F.sum("f").cast("long").alias("feed"), F.sum("m").cast("long").alias("messenger"),
        F.sum(F.col("f") * F.col("m")).cast("long").alias("both"), F.count(F.lit(1)).alias("any"))


def active_users_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active users of the feed, the messenger, both and either, overall and per platform."""
    return active_users_frame(load(spark, data_dir, "feed_actions"), load(spark, data_dir, "message_actions"))


NEW_USERS_BY_SOURCE_SQL = """
WITH rows AS (SELECT user_id, time, source FROM feed_actions UNION ALL SELECT user_id, time, source FROM message_actions),
first AS (SELECT user_id, min(time) AS t FROM rows GROUP BY 1),
src AS (SELECT r.user_id, min(r.source) AS source, min(r.time) AS t FROM rows r JOIN first f
        ON r.user_id = f.user_id AND r.time = f.t GROUP BY 1),
daily AS (SELECT CAST(timezone('UTC', t) AS DATE) AS first_date, count(*) AS new_users,
                 count(*) FILTER (WHERE source = 'ads') AS new_ads,
                 count(*) FILTER (WHERE source = 'organic') AS new_organic
          FROM src GROUP BY 1)
SELECT *, sum(new_users) OVER (ORDER BY first_date)::BIGINT AS cumulative_users FROM daily
"""


def first_seen(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Each user's earliest feed or sent-message time, and the source of that row (ties: smallest)."""
    rows = feed.select("user_id", "time", "source").unionByName(messages.select("user_id", "time", "source"))
    # A hash aggregate reduces the log to one row per (user, source) first; only that small table
    # goes through the (sort-based) minimum over (time, source).
    per_source = rows.groupBy("user_id", "source").agg(F.min("time").alias("time"))
    first = per_source.groupBy("user_id").agg(F.min(F.struct("time", "source")).alias("_f"))
    return first.select("user_id", F.col("_f.time").alias("first_time"), F.col("_f.source").alias("source"),
                        utc_date(F.col("_f.time")).alias("first_date"))


def new_users_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users per first-seen date, in total and by acquisition source, with a running total."""
    users = first_seen(load(spark, data_dir, "feed_actions"), load(spark, data_dir, "message_actions"))
    daily = users.groupBy("first_date").agg(
        F.count(F.lit(1)).alias("new_users"),
        F.count_if(F.col("source") == "ads").alias("new_ads"),
        F.count_if(F.col("source") == "organic").alias("new_organic"))
    # One row per calendar date: a small table, so an unpartitioned running sum is cheap.
    running = Window.orderBy("first_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_users", F.sum("new_users").over(running))


TOP_POSTS_DAILY_SQL = """
WITH f AS (SELECT DISTINCT * FROM feed_actions),
p AS (SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, post_id,
             count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
      FROM f GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY likes DESC, post_id) AS rank FROM p WHERE likes > 0)
SELECT event_date, rank::INTEGER AS rank, post_id, likes, views, likes / nullif(views, 0) AS ctr FROM r WHERE rank <= 10
"""


def top_posts_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most liked posts of each day (ties: smaller post_id), with likes, views and CTR."""
    feed = load(spark, data_dir, "feed_actions", distinct=True)
    posts = feed.withColumn("event_date", utc_date("time")).groupBy("event_date", "post_id").agg(
        F.count_if(M.is_like()).alias("likes"), F.count_if(M.is_view()).alias("views"))
    w = Window.partitionBy("event_date").orderBy(F.desc("likes"), F.asc("post_id"))
    ranked = posts.where(F.col("likes") > 0).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("event_date", "rank", "post_id", "likes", "views",
                         safe_div(F.col("likes"), F.col("views")).alias("ctr"))


# ---------------------------------------------------------------------------
# Buckets and alerts

INTERVAL_METRICS_SQL = """
WITH f AS (SELECT DISTINCT * FROM feed_actions),
b AS (SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS bucket_start,
             count(DISTINCT user_id) AS users, count(*) FILTER (WHERE action = 'view') AS views,
             count(*) FILTER (WHERE action = 'like') AS likes FROM f GROUP BY 1),
s AS (SELECT unnest(generate_series((SELECT min(bucket_start) FROM b), (SELECT max(bucket_start) FROM b),
                                    INTERVAL 15 MINUTE)) AS bucket_start)
SELECT s.bucket_start, strftime(s.bucket_start, '%H:%M') AS hm, coalesce(users, 0) AS users,
       coalesce(views, 0) AS views, coalesce(likes, 0) AS likes
FROM s LEFT JOIN b USING (bucket_start)
"""


def interval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, views and likes per 15-minute UTC bucket, empty buckets as zeros."""
    return M.interval_metrics(load(spark, data_dir, "feed_actions", distinct=True), 15, fill=True)


def scan_alerts(buckets: DataFrame, metrics=("users", "views", "likes"), a: float = 4.0, n: int = 5) -> DataFrame:
    """Score every metric of a bucket table with the interquartile rule; keep alerting rows."""
    long = buckets.select("bucket_start", *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ["bucket_start"], list(metrics), "metric", "value")
    scored = M.iqr_anomalies(long, "bucket_start", "value", ["metric"], a=a, n=n)
    return scored.where("is_alert").select("bucket_start", "metric", "value", "lower", "upper", "deviation")


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Human-readable alert text per alert row."""
    text = F.format_string(
        "Metric %s at %s: %.2f (bounds %.2f .. %.2f), deviation from the previous bucket %s",
        F.col("metric"), F.date_format("bucket_start", "yyyy-MM-dd HH:mm"), F.col("value"), F.col("lower"),
        F.col("upper"), F.coalesce(F.format_string("%.2f%%", 100 * F.col("deviation")), F.lit("n/a")))
    return alerts.withColumn("message", text)


ALERT_SCAN_SQL = """
WITH f AS (SELECT DISTINCT * FROM feed_actions),
b AS (SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS bucket_start,
             count(DISTINCT user_id)::DOUBLE AS users, (count(*) FILTER (WHERE action = 'view'))::DOUBLE AS views,
             (count(*) FILTER (WHERE action = 'like'))::DOUBLE AS likes FROM f GROUP BY 1),
l AS (UNPIVOT b ON users, views, likes INTO NAME metric VALUE value),
q AS (SELECT *, count(value) OVER w5 AS c, quantile_cont(value, 0.25) OVER w5 AS q25,
             quantile_cont(value, 0.75) OVER w5 AS q75, lag(value) OVER (PARTITION BY metric ORDER BY bucket_start) AS prev
      FROM l WINDOW w5 AS (PARTITION BY metric ORDER BY bucket_start ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
e AS (SELECT *, CASE WHEN c = 5 THEN q75 + 4 * (q75 - q25) END AS up, CASE WHEN c = 5 THEN q25 - 4 * (q75 - q25) END AS lo FROM q),
m AS (SELECT *, avg(up) OVER w3 AS upper, avg(lo) OVER w3 AS lower
      FROM e WINDOW w3 AS (PARTITION BY metric ORDER BY bucket_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT bucket_start, metric, value, lower, upper,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE abs(1 - value / prev) END AS deviation
FROM m WHERE value > upper OR value < lower
"""


def alert_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute feed users, views and likes scored against the preceding buckets; alert rows."""
    buckets = M.interval_metrics(load(spark, data_dir, "feed_actions", distinct=True), 15, fill=False)
    alerts = scan_alerts(buckets)
    published = publish(spark, alert_messages(alerts), "alerts")
    return published.drop("message")


SIGMA_ANOMALIES_SQL = """
WITH f AS (SELECT DISTINCT * FROM feed_actions),
d AS (SELECT action, CAST(timezone('UTC', time) AS DATE) AS event_date, count(*) AS value FROM f GROUP BY 1, 2),
cal AS (SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS event_date FROM d),
s AS (SELECT a.action, cal.event_date, coalesce(d.value, 0) AS value
      FROM cal CROSS JOIN (VALUES ('view'), ('like')) a(action) LEFT JOIN d USING (action, event_date)),
m AS (SELECT *, CASE WHEN count(value) OVER w = 3 THEN avg(value) OVER w END AS mean
      FROM s WINDOW w AS (PARTITION BY action ORDER BY event_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
g AS (SELECT *, stddev_pop(value - mean) OVER (PARTITION BY action) AS sigma FROM m)
SELECT action, event_date, value, mean, mean - 2.576 * sigma AS lower, mean + 2.576 * sigma AS upper
FROM g WHERE value > mean + 2.576 * sigma OR value < mean - 2.576 * sigma
"""


def sigma_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose views or likes leave the trailing 3-day mean +/- 2.576 residual deviations."""
    feed = load(spark, data_dir, "feed_actions", distinct=True)
    daily = feed.withColumn("event_date", utc_date("time")).groupBy("action", "event_date").agg(
        F.count(F.lit(1)).alias("value")).persist()
    lo, hi = date_bounds(daily, "event_date")
    actions = spark.createDataFrame([("view",), ("like",)], "action STRING")
    grid = actions.select("action", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("event_date"))
    series = grid.join(daily, ["action", "event_date"], "left").fillna(0, subset=["value"])
    scored = M.sigma_anomalies(series, "event_date", "value", ["action"], window=3, z=2.576)
    return scored.where("is_alert").select("action", "event_date", "value", "mean", "lower", "upper")


# ---------------------------------------------------------------------------
# Daily slices ETL

DAILY_SLICES_SQL = """
WITH f AS (SELECT DISTINCT * FROM feed_actions), m AS (SELECT DISTINCT * FROM message_actions),
fu AS (SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, user_id,
              count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
       FROM f GROUP BY 1, 2),
s AS (SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, user_id, count(*) AS messages_sent,
             count(DISTINCT receiver_id) AS users_sent FROM m GROUP BY 1, 2),
r AS (SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, receiver_id AS user_id, count(*) AS messages_received,
             count(DISTINCT user_id) AS users_received FROM m WHERE receiver_id IS NOT NULL GROUP BY 1, 2),
u AS (SELECT event_date, user_id, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
             coalesce(messages_received, 0) AS messages_received, coalesce(messages_sent, 0) AS messages_sent,
             coalesce(users_received, 0) AS users_received, coalesce(users_sent, 0) AS users_sent
      FROM fu FULL JOIN s USING (event_date, user_id) FULL JOIN r USING (event_date, user_id)),
rows AS (SELECT user_id, gender, age, os FROM f UNION ALL SELECT user_id, gender, age, os FROM m),
og AS (SELECT user_id, gender AS v, count(*) AS n FROM rows WHERE gender IS NOT NULL GROUP BY 1, 2),
oa AS (SELECT user_id, age AS v, count(*) AS n FROM rows WHERE age IS NOT NULL GROUP BY 1, 2),
oo AS (SELECT user_id, os AS v, count(*) AS n FROM rows WHERE os IS NOT NULL GROUP BY 1, 2),
g AS (SELECT user_id, arg_min(v, (-n, v)) AS gender FROM og GROUP BY 1),
a AS (SELECT user_id, arg_min(v, (-n, v)) AS age FROM oa GROUP BY 1),
o AS (SELECT user_id, arg_min(v, (-n, v)) AS os FROM oo GROUP BY 1),
e AS (SELECT u.*, CAST(g.gender AS VARCHAR) AS gender, CAST(a.age AS VARCHAR) AS age, o.os
      FROM u LEFT JOIN g USING (user_id) LEFT JOIN a USING (user_id) LEFT JOIN o USING (user_id))
SELECT event_date, 'os' AS dimension, os AS dimension_value, sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
       sum(messages_received)::BIGINT AS messages_received, sum(messages_sent)::BIGINT AS messages_sent,
       sum(users_received)::BIGINT AS users_received, sum(users_sent)::BIGINT AS users_sent FROM e GROUP BY 1, 2, 3
UNION ALL
SELECT event_date, 'gender', gender, sum(views)::BIGINT, sum(likes)::BIGINT, sum(messages_received)::BIGINT,
       sum(messages_sent)::BIGINT, sum(users_received)::BIGINT, sum(users_sent)::BIGINT FROM e GROUP BY 1, 2, 3
UNION ALL
SELECT event_date, 'age', age, sum(views)::BIGINT, sum(likes)::BIGINT, sum(messages_received)::BIGINT,
       sum(messages_sent)::BIGINT, sum(users_received)::BIGINT, sum(users_sent)::BIGINT FROM e GROUP BY 1, 2, 3
"""

SLICE_COLUMNS = ["event_date", "dimension", "dimension_value", *M.SLICE_COUNTERS]


def run_daily_slices(spark: SparkSession, data_dir: str, target: str, dates: list[date] | None = None) -> DataFrame:
    """Compute the daily slices of ``dates`` (default: every date in the logs) and write them, one partition per date.

    Rerunning replaces each recomputed date's partition (dynamic partition
    overwrite); dates not in the input keep their partitions.  Returns the
    target's rows for the dates this run wrote.
    """
    feed = load(spark, data_dir, "feed_actions", distinct=True)
    messages = load(spark, data_dir, "message_actions", distinct=True)
    attributes = M.user_attributes(feed, messages)
    if dates is not None:
        chosen = reduce(or_, [time_range("time", d, d) for d in dates])
        feed, messages = feed.where(chosen), messages.where(chosen)
    overwrite_partitions(M.daily_slices(feed, messages, attributes), target, "event_date")
    loaded = (load(spark, data_dir, t).select(utc_date("time").alias("event_date")) for t in ("feed_actions", "message_actions"))
    days = reduce(DataFrame.union, loaded).distinct()
    if dates is not None:
        days = days.where(F.col("event_date").isin(dates))
    return spark.read.parquet(target).join(days, "event_date", "left_semi").select(*SLICE_COLUMNS)


def daily_slices_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ETL into the date-partitioned ``daily_slices`` table of the output folder."""
    return run_daily_slices(spark, data_dir, f"{output_root(spark)}/daily_slices")


RELOADED_DATES = [date(2026, 10, 1), date(2026, 10, 15)]


def daily_slices_reload(spark: SparkSession, data_dir: str, dates: list[date] = RELOADED_DATES) -> DataFrame:
    """Rebuild only ``dates`` of the ``daily_slices`` table, as after an outage; all others stay as they are."""
    return run_daily_slices(spark, data_dir, f"{output_root(spark)}/daily_slices", dates)


GROWTH_ACCOUNTING_SQL = """
WITH a AS (SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions),
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', time)) AS DATE) AS week FROM a),
f AS (SELECT user_id, min(week) AS first FROM w GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM w),
p AS (SELECT w.week, count(*) AS active, count(*) FILTER (WHERE w.week = f.first) AS new,
             count(*) FILTER (WHERE b.week IS NOT NULL) AS retained
      FROM w JOIN f USING (user_id) LEFT JOIN w b ON b.user_id = w.user_id AND b.week = w.week - 7 GROUP BY 1)
SELECT s.week, coalesce(p.active, 0) AS active, coalesce(p.new, 0) AS new, coalesce(p.retained, 0) AS retained,
       coalesce(p.active - p.new - p.retained, 0) AS returned,
       coalesce(q.active, 0) - coalesce(p.retained, 0) AS lost
FROM s LEFT JOIN p ON p.week = s.week LEFT JOIN p q ON q.week = s.week - 7
"""


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly audience balance over feed and messenger: active, new, retained, returned and lost users."""
    tables = (load(spark, data_dir, t).select("user_id", "time") for t in ("feed_actions", "message_actions"))
    return M.growth_accounting(reduce(DataFrame.union, tables))


# ---------------------------------------------------------------------------
# Daily reports

def _report_window(as_of: date, days: int = 8):
    first = as_of - timedelta(days=days)
    return first, as_of - timedelta(days=1)


def every_date(daily: DataFrame, first: date, last: date) -> DataFrame:
    """``daily`` with one row for each date from ``first`` to ``last``; dates it lacks have NULLs."""
    days = daily.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("event_date"))
    return days.join(daily, "event_date", "left")


FEED_REPORT_COLUMNS = ["dau", "views", "likes", "ctr"]


def feed_report_frame(feed: DataFrame, as_of: date, days: int = 8) -> DataFrame:
    """One row per date of the window with the KPIs and their day and week changes.

    The KPIs are computed once, for the window and the week before it (the
    earlier dates feed the week-over-week changes), and the changes are
    range windows over that one-row-per-date table.
    """
    first, last = _report_window(as_of, days)
    kpis = every_date(M.feed_kpis(feed.where(time_range("time", first - timedelta(days=7), last))), first - timedelta(days=7), last)
    kpis = kpis.fillna(0, ["dau", "views", "likes", "events", "posts"])
    changes = []
    for m in FEED_REPORT_COLUMNS:
        for lag, suffix in ((1, "day_change"), (7, "week_change")):
            prev = M.value_days_before(m, "event_date", lag)
            changes.append(M.relative_change(F.col(m), prev).alias(f"{m}_{suffix}"))
    out = kpis.select("event_date", "dau", "views", "likes", "events", "posts", "ctr", "likes_per_user", *changes)
    return out.where(F.col("event_date").between(F.lit(first), F.lit(last)))


def feed_report_text(report: DataFrame) -> DataFrame:
    """The report message for the last day of the window."""
    last = report.orderBy(F.desc("event_date")).limit(1)

    def pct(c):
        return F.coalesce(F.format_string("%+.1f%%", 100 * F.col(c)), F.lit("n/a"))

    text = F.format_string(
        "Feed report for %s\nDAU: %d (%s d/d, %s w/w)\nViews: %d (%s d/d, %s w/w)\n"
        "Likes: %d (%s d/d, %s w/w)\nCTR: %.2f%% (%s d/d, %s w/w)\nPosts: %d, likes per user: %.2f",
        F.col("event_date").cast("string"), F.col("dau"), pct("dau_day_change"), pct("dau_week_change"),
        F.col("views"), pct("views_day_change"), pct("views_week_change"),
        F.col("likes"), pct("likes_day_change"), pct("likes_week_change"),
        F.coalesce(F.col("ctr"), F.lit(0.0)), pct("ctr_day_change"), pct("ctr_week_change"),
        F.col("posts"), F.coalesce(F.col("likes_per_user"), F.lit(0.0)))
    return last.select("event_date", text.alias("text"))


FEED_DAILY_REPORT_SQL = """
WITH f AS (SELECT DISTINCT * FROM feed_actions),
d AS (SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, count(DISTINCT user_id) AS dau,
             count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
             count(DISTINCT post_id) AS posts
      FROM f GROUP BY 1),
k AS (SELECT *, views + likes AS events, 100.0 * likes / nullif(views, 0) AS ctr,
             likes / nullif(dau, 0) AS likes_per_user FROM d)
SELECT c.event_date, c.dau, c.views, c.likes, c.events, c.posts, c.ctr, c.likes_per_user,
  CASE WHEN p1.dau IS NULL OR p1.dau = 0 THEN NULL ELSE (c.dau - p1.dau) / p1.dau END AS dau_day_change,
  CASE WHEN p7.dau IS NULL OR p7.dau = 0 THEN NULL ELSE (c.dau - p7.dau) / p7.dau END AS dau_week_change,
  CASE WHEN p1.views IS NULL OR p1.views = 0 THEN NULL ELSE (c.views - p1.views) / p1.views END AS views_day_change,
  CASE WHEN p7.views IS NULL OR p7.views = 0 THEN NULL ELSE (c.views - p7.views) / p7.views END AS views_week_change,
  CASE WHEN p1.likes IS NULL OR p1.likes = 0 THEN NULL ELSE (c.likes - p1.likes) / p1.likes END AS likes_day_change,
  CASE WHEN p7.likes IS NULL OR p7.likes = 0 THEN NULL ELSE (c.likes - p7.likes) / p7.likes END AS likes_week_change,
  CASE WHEN p1.ctr IS NULL OR p1.ctr = 0 THEN NULL ELSE (c.ctr - p1.ctr) / p1.ctr END AS ctr_day_change,
  CASE WHEN p7.ctr IS NULL OR p7.ctr = 0 THEN NULL ELSE (c.ctr - p7.ctr) / p7.ctr END AS ctr_week_change
FROM k c LEFT JOIN k p1 ON p1.event_date = c.event_date - 1 LEFT JOIN k p7 ON p7.event_date = c.event_date - 7
WHERE c.event_date BETWEEN DATE '2026-10-24' AND DATE '2026-10-31'
"""


def feed_daily_report(spark: SparkSession, data_dir: str, as_of: date = REPORT_AS_OF) -> DataFrame:
    """Feed report for the eight days before ``as_of``; writes the rows and the last day's text."""
    feed = load(spark, data_dir, "feed_actions", distinct=True)
    report = publish(spark, feed_report_frame(feed, as_of), "feed_daily_report")
    publish(spark, feed_report_text(report), "feed_daily_report_text")
    return report


APP_METRICS = ["feed_dau", "views", "likes", "ctr", "posts", "feed_events", "senders", "messages",
               "messages_per_sender", "total_events", "app_dau", "app_dau_ios", "app_dau_android",
               "new_users", "new_users_ads", "new_users_organic"]


def app_report_frame(feed: DataFrame, messages: DataFrame, as_of: date, days: int = 8,
                     lookback: int = 90) -> DataFrame:
    """Long (event_date, metric, value, day_change, week_change) rows of the whole-app report."""
    first, last = _report_window(as_of, days)
    calc_first = first - timedelta(days=7)
    f = feed.where(time_range("time", calc_first, last))
    m = messages.where(time_range("time", calc_first, last))
    fk = M.feed_kpis(f).select("event_date", F.col("dau").alias("feed_dau"), "views", "likes", "ctr", "posts",
                               F.col("events").alias("feed_events"))
    mk = M.messenger_kpis(m).select("event_date", "senders", "messages", "messages_per_sender")
    au = active_users_frame(f, m).groupBy("event_date").agg(
        F.max(F.when(F.col("platform") == "all", F.col("any"))).alias("app_dau"),
        F.max(F.when(F.col("platform") == "iOS", F.col("any"))).alias("app_dau_ios"),
        F.max(F.when(F.col("platform") == "Android", F.col("any"))).alias("app_dau_android"))
    look_first = as_of - timedelta(days=lookback)
    seen = first_seen(feed.where(time_range("time", look_first, last)),
                      messages.where(time_range("time", look_first, last)))
    nu = seen.groupBy(F.col("first_date").alias("event_date")).agg(
        F.count(F.lit(1)).alias("new_users"),
        F.count_if(F.col("source") == "ads").alias("new_users_ads"),
        F.count_if(F.col("source") == "organic").alias("new_users_organic"))
    wide = fk.join(mk, "event_date", "full").join(au, "event_date", "full").join(nu, "event_date", "left")
    wide = every_date(wide, calc_first, last)
    wide = wide.fillna(0, subset=["feed_dau", "views", "likes", "posts", "feed_events", "senders", "messages",
                                  "app_dau", "app_dau_ios", "app_dau_android", "new_users", "new_users_ads",
                                  "new_users_organic"])
    wide = wide.withColumn("total_events", F.col("feed_events") + F.col("messages"))
    long = M.long_metrics(wide, "event_date", APP_METRICS)
    changes = M.period_change(long)
    return changes.where(F.col("event_date").between(F.lit(first), F.lit(last))).select(
        "event_date", "metric", "value", "day_change", "week_change")


def app_report_text(report: DataFrame) -> DataFrame:
    """One message for the last day listing every metric with its changes."""
    last_day = report.agg(F.max("event_date").alias("event_date"))
    rows = report.join(last_day, "event_date", "inner")
    line = F.format_string("%s: %.2f (%s d/d, %s w/w)", F.col("metric"), F.col("value"),
                           F.coalesce(F.format_string("%+.1f%%", 100 * F.col("day_change")), F.lit("n/a")),
                           F.coalesce(F.format_string("%+.1f%%", 100 * F.col("week_change")), F.lit("n/a")))
    return rows.groupBy("event_date").agg(
        F.concat(F.lit("App report for "), F.first(F.col("event_date").cast("string")), F.lit("\n"),
                 F.array_join(F.array_sort(F.collect_list(line)), "\n")).alias("text"))


def app_daily_report(spark: SparkSession, data_dir: str, as_of: date = REPORT_AS_OF) -> DataFrame:
    """Whole-app report for the eight days before ``as_of``; writes the rows and the last day's text."""
    feed = load(spark, data_dir, "feed_actions", distinct=True)
    messages = load(spark, data_dir, "message_actions", distinct=True)
    report = publish(spark, app_report_frame(feed, messages, as_of), "app_daily_report")
    publish(spark, app_report_text(report), "app_daily_report_text")
    return report
