"""Feed metrics per closed 15-minute bucket, and alerts scored as buckets close."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import bucket_start
from tidemark.operators.frames import distinct_rows
from tidemark.operators.metrics import interval_metrics, iqr_anomalies
from tidemark.sources.sinks import overwrite_partitions, recorded, write_table

BUCKETS = "bucket_start TIMESTAMP, users BIGINT, views BIGINT, likes BIGINT"


def each_closed(spark: SparkSession, feed_stream: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None],
                minutes: int = 15, lateness: str = "1 day") -> None:
    """Call ``process(buckets, batch_id)`` with the buckets each micro-batch closes, until the available input is consumed.

    A bucket (bucket_start, users, views, likes) closes once a row comes that
    is later than its end by ``lateness``; rows of closed buckets that come
    afterwards are dropped.  Repeated rows count once.  Only the rows of
    buckets still open are kept for the next batch, so what is kept depends on
    the lateness and not on the size of a batch, which may be a whole table.
    They lie beside the checkpoint in one of two places taken in turn, so that
    a batch replayed after a failure finds what came before it.
    """
    place = lambda batch_id: f"{checkpoint}-open-{batch_id % 2}"
    first_open = F.unix_micros(bucket_start(F.max("time") - F.expr(f"INTERVAL {lateness}"), minutes))
    since = lambda micros: F.timestamp_micros(F.lit(micros))

    def take(batch: DataFrame, batch_id: int) -> None:
        before = recorded(spark, place(batch_id - 1), feed_stream.schema) if batch_id else batch.limit(0)
        closed = before.agg(first_open).first()[0]
        rows = before.unionByName(batch if closed is None else batch.where(F.col("time") >= since(closed)))
        edge, n = rows.agg(first_open, F.count("time")).first()
        if edge is not None:
            done = distinct_rows(rows.where(F.col("time") < since(edge)), n)
            process(interval_metrics(done, minutes, fill=False).drop("hm"), batch_id)
            rows = distinct_rows(rows.where(F.col("time") >= since(edge)))
        write_table(rows, place(batch_id))

    query = (feed_stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_closed_buckets(spark: SparkSession, feed_stream: DataFrame, sink: str, checkpoint: str,
                       minutes: int = 15, lateness: str = "1 day") -> DataFrame:
    """Append closed buckets to a Parquet table until the available input is consumed.

    Each micro-batch replaces the partition of its batch id, so a restart
    never emits a bucket twice.
    """
    def append(buckets: DataFrame, batch_id: int) -> None:
        overwrite_partitions(buckets.withColumn("batch_id", F.lit(batch_id)), sink, "batch_id")

    each_closed(spark, feed_stream, checkpoint, append, minutes, lateness)
    return recorded(spark, sink, BUCKETS)


def score_new_buckets(history: DataFrame, fresh: DataFrame, metrics=("users", "views", "likes"),
                      a: float = 4.0, n: int = 5) -> DataFrame:
    """Alerts among ``fresh`` buckets, scored with the rule of the batch alert scan.

    ``history`` needs only the ``n + n // 2`` buckets before the first fresh
    one: the bounds of a bucket use the n before it and the smoothing the
    n // 2 before that.
    """
    first_new = fresh.agg(F.min("bucket_start")).first()[0]
    window = history.where(F.col("bucket_start") < F.lit(first_new)).orderBy(F.desc("bucket_start")).limit(n + n // 2)
    series = window.select("bucket_start", *metrics).unionByName(fresh.select("bucket_start", *metrics))
    long = series.select("bucket_start", *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ["bucket_start"], list(metrics), "metric", "value")
    scored = iqr_anomalies(long, "bucket_start", "value", ["metric"], a=a, n=n)
    return scored.where(F.col("is_alert") & (F.col("bucket_start") >= F.lit(first_new))).select(
        "bucket_start", "metric", "value", "lower", "upper", "deviation")


def run_stream_alerts(spark: SparkSession, feed_stream: DataFrame, store: str, alerts: str, checkpoint: str,
                      minutes: int = 15, lateness: str = "1 day", a: float = 4.0, n: int = 5) -> DataFrame:
    """Upsert each micro-batch of closed buckets into ``store`` and append its alerts to ``alerts``.

    Both writes replace the partition of their batch id, so a micro-batch
    replayed after a failure rewrites the same rows instead of adding them.
    Scoring needs the latest ``n + n // 2`` buckets only.  Each batch leaves
    them for the next one in one of two places taken in turn, so that a
    replay still finds what came before, and the cost of a batch does not
    grow with the stored buckets.
    """
    place = lambda batch_id: f"{store}-latest-{batch_id % 2}"

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.persist()
        before = recorded(spark, place(batch_id - 1), BUCKETS)
        latest = before.unionByName(fresh).orderBy(F.desc("bucket_start")).limit(n + n // 2)
        write_table(latest.coalesce(1), place(batch_id))
        if not fresh.isEmpty():
            overwrite_partitions(fresh.withColumn("batch_id", F.lit(batch_id)), store, "batch_id")
            found = score_new_buckets(before, fresh, a=a, n=n)
            text = F.format_string("Metric %s at %s: %.2f outside [%.2f, %.2f]", F.col("metric"),
                                   F.date_format("bucket_start", "yyyy-MM-dd HH:mm"), F.col("value"),
                                   F.col("lower"), F.col("upper"))
            overwrite_partitions(found.withColumn("message", text).withColumn("batch_id", F.lit(batch_id)),
                                 alerts, "batch_id")
        fresh.unpersist()

    each_closed(spark, feed_stream, checkpoint, process, minutes, lateness)
    return recorded(spark, alerts, "bucket_start TIMESTAMP, metric STRING, value DOUBLE, lower DOUBLE, "
                                   "upper DOUBLE, deviation DOUBLE")
