"""Repeated rows and distinct values of large tables: right results from tasks of a bounded size."""

from pyspark.sql import functions as F

from tidemark.operators import frames, profile
from tidemark.plans.common import load


def test_distinct_rows_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(frames, "TASK_ROWS", 100)
    rows = spark.range(0, 2000, 1, 1).select((F.col("id") % 1500).alias("a"), F.when(F.col("id") % 1500 > 9, "x").alias("b"))
    got = frames.distinct_rows(rows).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.a for r in got) == list(range(1500))
    sizes = [sum(r.task == t for r in got) for t in {r.task for r in got}]
    assert max(sizes) < 200


def test_logs_without_repeats_are_dealt_out(spark, sf001, monkeypatch):
    monkeypatch.setattr(frames, "TASK_ROWS", 1000)
    log = load(spark, sf001, "feed_actions", distinct=True).withColumn("task", F.spark_partition_id())
    sizes = [r["count"] for r in log.groupBy("task").count().collect()]
    assert max(sizes) < 2000
    assert sum(sizes) == spark.read.parquet(f"{sf001}/feed_actions.parquet").distinct().count()


def test_profile_of_columns_with_many_values(spark, monkeypatch):
    monkeypatch.setattr(frames, "TASK_ROWS", 100)
    monkeypatch.setattr(profile, "MANY_VALUES", 50)
    n = F.col("id")
    rows = spark.range(0, 2000, 1, 3).select(
        F.when(n % 2 == 0, 7).otherwise(n).alias("often_7"), F.when(n > 4, n.cast("string")).alias("text"), F.timestamp_micros(n).alias("time"),
        (n % 3).cast("int").alias("few"), F.lit(None).cast("double").alias("none"), F.when(n == 0, -0.0).when(n == 1, 0.0).otherwise(n / 2).alias("zeros"))
    got = [tuple(r) for r in profile.profile(rows).orderBy("position").collect()]
    assert got == [(1, "often_7", "bigint", 2000, 0, 1000), (2, "text", "string", 2000, 5, 1995), (3, "time", "timestamp", 2000, 0, 2000),
                   (4, "few", "int", 2000, 0, 3), (5, "none", "double", 2000, 2000, 0), (6, "zeros", "double", 2000, 0, 1999)]
