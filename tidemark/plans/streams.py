"""Streaming jobs over the feed and messenger tables read as streams.

State lives under the session's ``spark.checkpoint.dir`` and results under
the output folder, both keyed by a tag of the input folder so that streams
over different inputs never share state.  Rerunning a job resumes from its
checkpoint: input already consumed is not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.product import SLICE_COLUMNS
from tidemark.session import checkpoint_root, input_tag, output_root
from tidemark.sources.tables import read_stream
from tidemark.streaming.buckets import run_closed_buckets, run_stream_alerts
from tidemark.streaming.slices import run_incremental_slices


def _places(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    tag = input_tag(data_dir)
    return f"{output_root(spark)}/streams/{name}-{tag}", f"{checkpoint_root(spark)}/streams/{name}-{tag}"


def stream_interval_metrics(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct users, views and likes per closed 15-minute bucket, the feed read as a stream (1 day lateness)."""
    out, ckpt = _places(spark, data_dir, "closed_buckets")
    feed = read_stream(spark, data_dir, "feed_actions", max_files_per_trigger)
    return run_closed_buckets(spark, feed, f"{out}/buckets", ckpt).select("bucket_start", "users", "views", "likes")


def stream_anomaly_alerts(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts on each newly closed 15-minute bucket, scored against the stored preceding buckets."""
    out, ckpt = _places(spark, data_dir, "bucket_alerts")
    feed = read_stream(spark, data_dir, "feed_actions", max_files_per_trigger)
    return run_stream_alerts(spark, feed, f"{out}/buckets", f"{out}/alerts", ckpt)


def daily_slices_incremental(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The daily slices table kept current from both logs read as streams; returns the target table."""
    out, ckpt = _places(spark, data_dir, "daily_slices")
    feed = read_stream(spark, data_dir, "feed_actions", max_files_per_trigger)
    msgs = read_stream(spark, data_dir, "message_actions", max_files_per_trigger)
    run_incremental_slices(spark, feed, msgs, f"{out}/target", f"{out}/bronze", ckpt)
    return spark.read.parquet(f"{out}/target").select(*SLICE_COLUMNS)
