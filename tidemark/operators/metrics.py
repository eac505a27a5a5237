"""Product metrics over the feed and messenger event logs.

Inputs are the raw logs (``feed_actions``: one row per view or like;
``message_actions``: one row per message).  Callers pass logs that are
already free of re-delivered duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import bucket_start, hour_minute, utc_date, week_start
from tidemark.operators.frames import relative_change, safe_div

FEED_KPIS = ["dau", "views", "likes", "events", "posts", "ctr", "likes_per_user"]


def is_view():
    return F.col("action") == "view"


def is_like():
    return F.col("action") == "like"


def feed_kpis(feed: DataFrame) -> DataFrame:
    """Daily active users, views, likes, events, distinct posts, CTR (%) and likes per user."""
    daily = feed.withColumn("event_date", utc_date("time")).groupBy("event_date").agg(
        F.count_distinct("user_id").alias("dau"),
        F.count_if(is_view()).alias("views"),
        F.count_if(is_like()).alias("likes"),
        F.count_distinct("post_id").alias("posts"))
    return daily.select(
        "event_date", "dau", "views", "likes", (F.col("views") + F.col("likes")).alias("events"), "posts",
        (100.0 * safe_div(F.col("likes"), F.col("views"))).alias("ctr"),
        safe_div(F.col("likes"), F.col("dau")).alias("likes_per_user"))


def messenger_kpis(messages: DataFrame) -> DataFrame:
    """Daily senders, receivers, messages and messages per sender."""
    daily = messages.withColumn("event_date", utc_date("time")).groupBy("event_date").agg(
        F.count_distinct("user_id").alias("senders"),
        F.count_distinct("receiver_id").alias("receivers"),
        F.count(F.lit(1)).alias("messages"))
    return daily.withColumn("messages_per_sender", safe_div(F.col("messages"), F.col("senders")))


def user_activity(feed: DataFrame) -> DataFrame:
    """Views and likes per day and user, keyed also by the gender, age and os recorded on the rows."""
    return (feed.withColumn("event_date", utc_date("time"))
                .groupBy("event_date", "user_id", "gender", "age", "os")
                .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")))


def message_activity(messages: DataFrame) -> DataFrame:
    """Per day and user: messages sent and received, distinct peers written to and heard from.

    Sender and receiver sides are aggregated separately (each combines
    map-side) and then full-joined, so users who only receive are kept.
    """
    dated = messages.withColumn("event_date", utc_date("time"))
    sent = dated.groupBy("event_date", "user_id").agg(
        F.count(F.lit(1)).alias("messages_sent"), F.count_distinct("receiver_id").alias("users_sent"))
    received = (dated.where(F.col("receiver_id").isNotNull())
                     .groupBy("event_date", F.col("receiver_id").alias("user_id"))
                     .agg(F.count(F.lit(1)).alias("messages_received"),
                          F.count_distinct("user_id").alias("users_received")))
    joined = sent.join(received, ["event_date", "user_id"], "full")
    counters = ["messages_sent", "messages_received", "users_sent", "users_received"]
    return joined.fillna(0, subset=counters).select("event_date", "user_id", *counters)


SLICE_COUNTERS = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]
SLICE_DIMENSIONS = ["os", "gender", "age"]


def user_attributes(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Each user's most frequent non-NULL gender, age and os over their own feed and sent rows.

    Ties go to the smallest value.  All three attributes are counted in one
    aggregation over (user, attribute, value) and resolved in a second one
    per user, so the logs are scanned once however many attributes there are.
    """
    cols = ["user_id", "gender", "age", "os"]
    rows = feed.select(*cols).unionByName(messages.select(*cols))
    stacked = rows.select("user_id", F.explode(F.array(
        F.struct(F.lit("gender").alias("dim"), F.col("gender").cast("long").alias("num"), F.lit(None).cast("string").alias("txt")),
        F.struct(F.lit("age").alias("dim"), F.col("age").cast("long").alias("num"), F.lit(None).cast("string").alias("txt")),
        F.struct(F.lit("os").alias("dim"), F.lit(None).cast("long").alias("num"), F.col("os").alias("txt")),
    )).alias("a")).select("user_id", "a.*").where(F.col("num").isNotNull() | F.col("txt").isNotNull())
    counts = stacked.groupBy("user_id", "dim", "num", "txt").agg(F.count(F.lit(1)).alias("n"))
    best = {d: F.min(F.when(F.col("dim") == d, F.struct((-F.col("n")).alias("neg"), "num", "txt"))).alias(d)
            for d in ("gender", "age", "os")}
    per_user = counts.groupBy("user_id").agg(*best.values())
    return per_user.select("user_id", F.col("gender.num").cast("int").alias("gender"),
                           F.col("age.num").cast("int").alias("age"), F.col("os.txt").alias("os"))


def user_day_counters(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per (event_date, user_id): views, likes and the four messenger counters, zero-filled."""
    feed_part = (feed.withColumn("event_date", utc_date("time")).groupBy("event_date", "user_id")
                     .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")))
    msg_part = message_activity(messages)
    joined = feed_part.join(msg_part, ["event_date", "user_id"], "full")
    return joined.fillna(0, subset=SLICE_COUNTERS)


def daily_slices(feed: DataFrame, messages: DataFrame, attrs: DataFrame | None = None) -> DataFrame:
    """The six counters summed per (event_date, dimension, dimension_value) for os, gender and age.

    One pass with grouping sets instead of three group-bys over the per-user
    table; a NULL attribute stays its own group.  ``attrs`` (user_id, gender,
    age, os) defaults to the attributes found in ``feed`` and ``messages``.
    """
    per_user = user_day_counters(feed, messages)
    attrs = user_attributes(feed, messages) if attrs is None else attrs
    enriched = per_user.join(attrs, "user_id", "left").select(
        "event_date", *SLICE_COUNTERS, *[F.col(d).cast("string").alias(d) for d in SLICE_DIMENSIONS])
    sums = [F.sum(c).cast("long").alias(c) for c in SLICE_COUNTERS]
    grouped = enriched.groupingSets([["event_date", d] for d in SLICE_DIMENSIONS],
                                    "event_date", *SLICE_DIMENSIONS).agg(
        *sums, *[F.grouping(d).alias(f"_g_{d}") for d in SLICE_DIMENSIONS])
    dimension = F.coalesce(*[F.when(F.col(f"_g_{d}") == 0, F.lit(d)) for d in SLICE_DIMENSIONS])
    value = F.coalesce(*[F.when(F.col(f"_g_{d}") == 0, F.col(d)) for d in SLICE_DIMENSIONS])
    return grouped.select("event_date", dimension.alias("dimension"), value.alias("dimension_value"),
                          *SLICE_COUNTERS)


def growth_accounting(activity: DataFrame) -> DataFrame:
    """Users per week of ``activity (user_id, time)``: active, and of these new, retained and returned; and lost ones.

    Every week from the first to the last has a row.
    """
    weekly = activity.select("user_id", week_start(utc_date("time")).alias("week")).distinct()
    by_user = Window.partitionBy("user_id").orderBy("week")
    seen = weekly.select("week", F.lag("week").over(by_user).alias("before"))
    before = F.date_sub("week", 7)
    counts = seen.groupBy("week").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("before").isNull()).alias("new"),
        F.count_if(F.col("before") == before).alias("retained"), F.count_if(F.col("before") < before).alias("returned"))
    weeks = counts.agg(F.min("week").alias("a"), F.max("week").alias("b")).select(
        F.explode(F.expr("sequence(a, b, interval 7 days)")).alias("week"))
    previous = counts.select(F.date_add("week", 7).alias("week"), F.col("active").alias("_previous"))
    out = weeks.join(counts, "week", "left").join(previous, "week", "left").fillna(0)
    return out.select("week", "active", "new", "retained", "returned", (F.col("_previous") - F.col("retained")).alias("lost"))


def long_metrics(wide: DataFrame, date_col: str, metrics: Sequence[str]) -> DataFrame:
    """Wide daily table to (date, metric, value DOUBLE)."""
    cast = wide.select(date_col, *[F.col(m).cast("double").alias(m) for m in metrics])
    return cast.unpivot([date_col], list(metrics), "metric", "value")


def day_number(date_col: str):
    return F.datediff(F.col(date_col), F.lit("1970-01-01").cast("date"))


def value_days_before(value_col: str, date_col: str, days: int, keys: Sequence[str] = ()):
    """The value on the calendar day ``days`` before this row's date (NULL if that day has no row).

    A range frame on the day number selects exactly that day, so gaps in the
    dates are respected and the daily table is read once.  The window spans
    one row per date and key.
    """
    w = Window.partitionBy(*keys).orderBy(day_number(date_col)).rangeBetween(-days, -days)
    return F.max(F.col(value_col)).over(w)


def period_change(long: DataFrame, date_col: str = "event_date", keys: Sequence[str] = ("metric",),
                  lags: Sequence[int] = (1, 7), names: Sequence[str] = ("day_change", "week_change")) -> DataFrame:
    """Relative change against the calendar day ``lag`` days before (not the previous row).

    A missing, zero or NULL earlier value gives NULL.
    """
    keys = list(keys)
    out = long
    for lag, name in zip(lags, names):
        out = out.withColumn(name, relative_change(F.col("value"), value_days_before("value", date_col, lag, keys)))
    return out.select(date_col, *keys, "value", *names)


def interval_metrics(feed: DataFrame, minutes: int = 15, fill: bool = True) -> DataFrame:
    """Distinct users, views and likes per UTC bucket; empty buckets inside the span filled with zeros."""
    bucketed = feed.withColumn("bucket_start", bucket_start("time", minutes)).groupBy("bucket_start").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_if(is_view()).alias("views"),
        F.count_if(is_like()).alias("likes"))
    if fill:
        bucketed = bucketed.persist()
        bounds = bucketed.agg(F.min("bucket_start").alias("lo"), F.max("bucket_start").alias("hi")).first()
        if bounds["lo"] is not None:
            spine = feed.sparkSession.range(1).select(F.explode(F.sequence(
                F.lit(bounds["lo"]), F.lit(bounds["hi"]), F.expr(f"INTERVAL {minutes} MINUTES"))).alias("bucket_start"))
            bucketed = spine.join(bucketed, "bucket_start", "left").fillna(0, subset=["users", "views", "likes"])
    return bucketed.select("bucket_start", hour_minute("bucket_start").alias("hm"), "users", "views", "likes")


def iqr_anomalies(series: DataFrame, order_col: str, value_col: str, by: Sequence[str] = (),
                  a: float | Column = 4.0, n: int = 5, centred: bool = False) -> DataFrame:
    """Interquartile-range alert rule over an ordered series.

    Bounds come from q25/q75 (linear interpolation) of the ``n`` preceding
    points: ``q75 + a*IQR`` and ``q25 - a*IQR``, undefined until ``n`` points
    precede.  Each bound is then averaged over the current and ``n // 2``
    preceding points (ignoring undefined ones), with ``centred`` over the
    ``n // 2`` following ones as well, which suits a look back but no live
    alert; a value strictly outside alerts.  Adds lower, upper, deviation (``|1 - x/x_prev|``) and is_alert.
    """
    by = list(by)
    order = Window.partitionBy(*by).orderBy(order_col)
    prior = order.rowsBetween(-n, -1)
    v = F.col(value_col).cast("double")
    scored = (series.withColumn("_cnt", F.count(v).over(prior))
                    .withColumn("_q25", F.percentile(v, 0.25).over(prior))
                    .withColumn("_q75", F.percentile(v, 0.75).over(prior)))
    full = F.col("_cnt") == n
    iqr = F.col("_q75") - F.col("_q25")
    scored = (scored.withColumn("_up", F.when(full, F.col("_q75") + a * iqr))
                    .withColumn("_lo", F.when(full, F.col("_q25") - a * iqr)))
    smooth = order.rowsBetween(-(n // 2), n // 2 if centred else 0)
    prev = F.lag(v, 1).over(order)
    scored = (scored.withColumn("upper", F.avg("_up").over(smooth))
                    .withColumn("lower", F.avg("_lo").over(smooth))
                    .withColumn("deviation", F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double"))
                                .otherwise(F.abs(1.0 - v / prev))))
    scored = scored.withColumn("is_alert", F.coalesce((v > F.col("upper")) | (v < F.col("lower")), F.lit(False)))
    return scored.drop("_cnt", "_q25", "_q75", "_up", "_lo")


def sigma_anomalies(series: DataFrame, order_col: str, value_col: str, by: Sequence[str] = (),
                    window: int = 3, z: float = 2.576) -> DataFrame:
    """Points outside a trailing ``window``-point mean +/- z residual standard deviations.

    sigma is the population deviation of all defined residuals of the key.
    Adds mean, lower, upper and is_alert.
    """
    by = list(by)
    order = Window.partitionBy(*by).orderBy(order_col)
    trailing = order.rowsBetween(-(window - 1), 0)
    v = F.col(value_col).cast("double")
    out = series.withColumn("mean", F.when(F.count(v).over(trailing) == window, F.avg(v).over(trailing)))
    out = out.withColumn("_sigma", F.stddev_pop(v - F.col("mean")).over(Window.partitionBy(*by)))
    out = (out.withColumn("lower", F.col("mean") - z * F.col("_sigma"))
              .withColumn("upper", F.col("mean") + z * F.col("_sigma")))
    out = out.withColumn("is_alert", F.coalesce((v > F.col("upper")) | (v < F.col("lower")), F.lit(False)))
    return out.drop("_sigma")
