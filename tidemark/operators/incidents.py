"""Outages and bursts in the app's logs: buckets judged by the same time on nearby dates, joined to unbroken runs.

Tables here have a row per 15-minute bucket and metric, so their size depends
on the time span alone; windows over them run per time of day or per metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import MICROS_PER_DAY, MICROS_PER_SECOND, bucket_start
from tidemark.operators.metrics import is_like, is_view

MINUTES = 15
METRICS = ["feed_users", "messenger_users", "views", "likes", "messages"]


def app_buckets(feed: DataFrame, messages: DataFrame, minutes: int = MINUTES) -> DataFrame:
    """(bucket_start, metric, value) of both logs from the first to the last bucket with a row, empty ones as zeros."""
    start = bucket_start("time", minutes).alias("bucket_start")
    counts = feed.groupBy(start).agg(F.count_distinct("user_id").alias("feed_users"), F.count_if(is_view()).alias("views"),
                                     F.count_if(is_like()).alias("likes")).join(
        messages.groupBy(start).agg(F.count_distinct("user_id").alias("messenger_users"), F.count(F.lit(1)).alias("messages")), "bucket_start", "full")
    span = counts.agg(F.min("bucket_start").alias("a"), F.max("bucket_start").alias("b")).where("a is not null")
    every = span.select(F.explode(F.sequence("a", "b", F.expr(f"INTERVAL {minutes} MINUTES"))).alias("bucket_start"))
    return every.join(counts, "bucket_start", "left").fillna(0, METRICS).unpivot(["bucket_start"], METRICS, "metric", "value")


def interpolated(values: Column, q: float) -> Column:
    """Quantile of a sorted array by linear interpolation (NULL if it is empty)."""
    at = (F.size(values) - 1) * F.lit(q)
    low = F.get(values, F.floor(at).cast("int"))
    return low + (at - F.floor(at)) * (F.get(values, F.ceil(at).cast("int")) - low)


def judged(buckets: DataFrame, days: int = 7, width: float = 4.0) -> DataFrame:
    """``buckets`` with the median of the same time on up to ``days`` dates before and after, and ``direction``.

    A value is ``high`` or ``low`` if it lies more than ``width``
    interquartile ranges outside the quartiles of these neighbours; NULL if
    not, or without neighbours.
    """
    micros = F.unix_micros("bucket_start")
    near = Window.partitionBy("metric", F.pmod(micros, F.lit(MICROS_PER_DAY))).orderBy(F.floor(micros / MICROS_PER_DAY))
    values = F.collect_list(F.col("value").cast("double"))
    around = F.array_sort(F.concat(values.over(near.rangeBetween(-days, -1)), values.over(near.rangeBetween(1, days))))
    out = buckets.withColumn("_around", around).select("*", *[interpolated(F.col("_around"), q).alias(name)
                                                              for q, name in ((0.25, "_low"), (0.5, "expected"), (0.75, "_high"))])
    reach = width * (F.col("_high") - F.col("_low"))
    direction = F.when(F.col("value") > F.col("_high") + reach, "high").when(F.col("value") < F.col("_low") - reach, "low")
    return out.withColumn("direction", direction).drop("_around", "_low", "_high")


def runs(flagged: DataFrame, by: list[str], minutes: int = MINUTES) -> DataFrame:
    """``flagged`` buckets with ``run``, equal for those of one ``by`` key that follow each other without a gap."""
    number = F.floor(F.unix_micros("bucket_start") / (minutes * 60 * MICROS_PER_SECOND))
    return flagged.withColumn("run", number - F.row_number().over(Window.partitionBy(*by).orderBy("bucket_start")))


def incidents(buckets: DataFrame, minutes: int = MINUTES) -> DataFrame:
    """Longest unbroken runs of high, or of low, buckets of each metric, with their actual and expected totals."""
    found = runs(judged(buckets).where("direction is not null"), ["metric", "direction"], minutes).groupBy("metric", "direction", "run").agg(
        F.min("bucket_start").alias("started_at"), (F.max("bucket_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("ended_at"),
        F.count(F.lit(1)).alias("buckets"), F.sum("value").cast("long").alias("actual"), F.sum("expected").alias("expected"))
    return found.select("metric", "started_at", "ended_at", "direction", "buckets", "actual", "expected",
                        (F.try_divide("actual", "expected") - 1).alias("deviation"))


def joint_incidents(buckets: DataFrame, minutes: int = MINUTES) -> DataFrame:
    """(kind, started_at, ended_at): runs of buckets in which any metric is low (outage) or high (burst)."""
    kinds = judged(buckets).where("direction is not null").select(
        F.when(F.col("direction") == "low", "outage").otherwise("burst").alias("kind"), "bucket_start").distinct()
    return runs(kinds, ["kind"], minutes).groupBy("kind", "run").agg(
        F.min("bucket_start").alias("started_at"), (F.max("bucket_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("ended_at")).drop("run")
