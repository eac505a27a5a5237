"""Jobs about outages and bursts: the post-mortem, their effect on new users, and how well the live alerts catch them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import bucket_start
from tidemark.operators import incidents as I
from tidemark.operators import metrics as M
from tidemark.plans.common import load, publish

_BUCKETS_SQL = """
f AS (SELECT DISTINCT * FROM feed_actions), g AS (SELECT DISTINCT * FROM message_actions),
fb AS (SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS b, count(DISTINCT user_id) AS feed_users,
              count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes FROM f GROUP BY 1),
gb AS (SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS b, count(DISTINCT user_id) AS messenger_users,
              count(*) AS messages FROM g GROUP BY 1),
span AS (SELECT min(b) AS lo, max(b) AS hi FROM (SELECT b FROM fb UNION ALL SELECT b FROM gb)),
every AS (SELECT unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS b FROM span),
wide AS (SELECT b, coalesce(feed_users, 0) AS feed_users, coalesce(messenger_users, 0) AS messenger_users, coalesce(views, 0) AS views,
                coalesce(likes, 0) AS likes, coalesce(messages, 0) AS messages FROM every LEFT JOIN fb USING (b) LEFT JOIN gb USING (b)),
l AS (UNPIVOT wide ON feed_users, messenger_users, views, likes, messages INTO NAME metric VALUE value),
q AS (SELECT x.metric, x.b, x.value, quantile_cont(y.value, 0.25) AS q25, quantile_cont(y.value, 0.5) AS q50, quantile_cont(y.value, 0.75) AS q75
      FROM l x JOIN generate_series(-7, 7) d(k) ON k <> 0 JOIN l y ON y.metric = x.metric AND y.b = x.b + k * INTERVAL 1 DAY GROUP BY 1, 2, 3),
j AS (SELECT *, CASE WHEN value > q75 + 4 * (q75 - q25) THEN 'high' WHEN value < q25 - 4 * (q75 - q25) THEN 'low' END AS direction FROM q)
"""

INCIDENT_REPORT_SQL = "WITH " + _BUCKETS_SQL + """,
r AS (SELECT *, b - INTERVAL 15 MINUTE * row_number() OVER (PARTITION BY metric, direction ORDER BY b) AS run FROM j WHERE direction IS NOT NULL)
SELECT metric, min(b) AS started_at, max(b) + INTERVAL 15 MINUTE AS ended_at, direction, count(*) AS buckets, sum(value)::BIGINT AS actual,
       sum(q50) AS expected, sum(value) / nullif(sum(q50), 0) - 1 AS deviation
FROM r GROUP BY metric, direction, run
"""


def _logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "feed_actions", distinct=True), load(spark, data_dir, "message_actions", distinct=True)


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages and bursts of each app metric, with their length and size against the same time on nearby dates; written to a table."""
    return publish(spark, I.incidents(I.app_buckets(*_logs(spark, data_dir))), "incidents")


def incident_impact_by_source(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """New users during each outage and burst, per source, against the same stretch on nearby dates.

    A user is new at the earliest action in either log and belongs to the
    source recorded there.
    """
    feed, messages = _logs(spark, data_dir)
    buckets = I.app_buckets(feed, messages).persist()
    actions = feed.select("user_id", "time", "source").union(messages.select("user_id", "time", "source"))
    first = actions.groupBy("user_id").agg(F.min(F.struct("time", "source")).alias("f")).select("f.*")
    new = first.groupBy(bucket_start("time", I.MINUTES).alias("bucket_start"), "source").agg(F.count(F.lit(1)).alias("n"))
    step = F.expr(f"INTERVAL {I.MINUTES} MINUTES")
    span = buckets.agg(F.min("bucket_start").alias("lo"), (F.max("bucket_start") + step).alias("hi"))
    shifted = I.joint_incidents(buckets).withColumn("shift", F.explode(F.sequence(F.lit(-days), F.lit(days)))).withColumn(
        "move", F.make_dt_interval(F.col("shift"))).join(F.broadcast(span)).where((F.col("started_at") + F.col("move") >= F.col("lo")) & (F.col("ended_at") + F.col("move") <= F.col("hi")))
    stretches = shifted.join(F.broadcast(actions.select("source").distinct())).withColumn(
        "bucket_start", F.explode(F.sequence(F.col("started_at") + F.col("move"), F.col("ended_at") + F.col("move") - step, step)))
    keys = ["kind", "started_at", "ended_at", "source"]
    counts = stretches.join(new, ["bucket_start", "source"], "left").groupBy(*keys, "shift").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    out = counts.groupBy(*keys).agg(F.max(F.when(F.col("shift") == 0, F.col("n"))).alias("new_users"),
                                    F.median(F.when(F.col("shift") != 0, F.col("n"))).alias("expected"))
    return out.withColumn("impact", F.col("new_users") - F.col("expected"))


def alert_backtest(spark: SparkSession, data_dir: str, widths=(2, 4, 6), lengths=(5, 9)) -> DataFrame:
    """The live alert rule replayed over the whole log under several settings: incidents caught, and false alerts."""
    feed, messages = _logs(spark, data_dir)
    metrics = ["users", "views", "likes"]
    found = I.incidents(I.app_buckets(feed, messages)).withColumn("metric", F.regexp_replace("metric", "^feed_", "")).where(F.col("metric").isin(metrics))
    step = F.expr(f"INTERVAL {I.MINUTES} MINUTES")
    covered = found.select("metric", "started_at", F.explode(F.sequence(F.col("started_at"), F.col("ended_at") - step, step)).alias("bucket_start")).persist()
    series = M.long_metrics(M.interval_metrics(feed, I.MINUTES, fill=False), "bucket_start", metrics).withColumn(
        "a", F.explode(F.array(*[F.lit(a) for a in widths]))).persist()
    settings = [(n, band) for n in lengths for band in ("live", "centred")]
    alerts = None
    for n, band in settings:
        some = M.iqr_anomalies(series, "bucket_start", "value", ["metric", "a"], F.col("a"), n, band == "centred").where("is_alert").select(
            "metric", F.lit(band).alias("band"), "a", F.lit(n).alias("n"), "bucket_start")
        alerts = some if alerts is None else alerts.union(some)
    keys = ["metric", "band", "a", "n"]
    counted = alerts.join(covered, ["metric", "bucket_start"], "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("started_at").isNull()).alias("false_alerts"), F.count_distinct("started_at").alias("caught"))
    every = spark.createDataFrame([(m, band, a, n) for m in metrics for a in widths for n, band in settings], "metric STRING, band STRING, a INT, n INT")
    totals = covered.groupBy("metric").agg(F.count_distinct("started_at").alias("incidents"))
    return every.join(counted, keys, "left").join(totals, "metric", "left").fillna(0).select(*keys, "alerts", "false_alerts", "incidents", "caught")
