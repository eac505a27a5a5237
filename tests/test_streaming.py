"""Streams over a table split into ordered files: several micro-batches, late rows and a restart."""

import os
import tempfile
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.operators import metrics as M
from tidemark.plans import product as P
from tidemark.plans import streams as ST
from tidemark.plans.product import scan_alerts
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import slices as SL


def _split(src_dir: str, dst_dir: str, table: str, parts: int, first: int) -> None:
    """Write the first ``first`` of ``parts`` row-order slices of a table as files of a folder."""
    data = pq.read_table(f"{src_dir}/{table}.parquet")
    os.makedirs(f"{dst_dir}/{table}.parquet", exist_ok=True)
    step = -(-data.num_rows // parts)
    for i in range(first):
        pq.write_table(data.slice(i * step, step), f"{dst_dir}/{table}.parquet/part-{i:03d}.parquet")


@pytest.fixture(scope="module")
def staged(sf001):
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    return root


def test_streams_resume_and_match_batch(spark, sf001, staged):
    # First run sees 3 of 6 slices of each log, the second run (same checkpoints) the rest.
    for first in (3, 6):
        for table in ("feed_actions", "message_actions"):
            _split(sf001, staged, table, 6, first)
        buckets = ST.stream_interval_metrics(spark, staged, max_files_per_trigger=1)
        alerts = ST.stream_anomaly_alerts(spark, staged, max_files_per_trigger=1)
        slices = ST.daily_slices_incremental(spark, staged, max_files_per_trigger=2)

    got = {r.bucket_start: r for r in buckets.collect()}
    assert len(got) == buckets.count()  # no bucket emitted twice across the restart
    feed = spark.read.parquet(f"{sf001}/feed_actions.parquet").dropDuplicates()
    batch = {r.bucket_start: r for r in M.interval_metrics(feed, 15, fill=False).collect()}
    max_time = feed.agg(F.max("time")).first()[0]
    total = feed.count()
    shortfall = 0
    for start, b in batch.items():
        closed = (start.timestamp() + 900) <= (max_time.timestamp() - 86400)
        s = got.get(start)
        if closed:
            assert s is not None or (b.views + b.likes) <= total * 0.001
        if s is not None:
            assert s.users <= b.users and s.views <= b.views and s.likes <= b.likes
            shortfall += (b.views + b.likes) - (s.views + s.likes)
        elif closed:
            shortfall += b.views + b.likes
    assert shortfall <= 0.001 * total

    expected = {(r.bucket_start, r.metric) for r in scan_alerts(buckets).collect()}
    streamed = [(r.bucket_start, r.metric) for r in alerts.collect()]
    assert len(streamed) == len(set(streamed))
    assert set(streamed) == expected

    etl = {tuple(r) for r in P.daily_slices_etl(spark, sf001).collect()}
    assert {tuple(r) for r in slices.collect()} == etl


def test_slices_stay_right_while_state_is_merged(spark, sf001, monkeypatch):
    monkeypatch.setattr(SL, "SUMMED_EVERY", 1)
    root, merged = tempfile.mkdtemp(prefix="tidemark-stream-"), []
    summary = SL._summary
    monkeypatch.setattr(SL, "_summary", lambda spark, folder, schema, start: merged.append(start) or summary(spark, folder, schema, start))
    for first in (2, 3):
        for table in ("feed_actions", "message_actions"):
            _split(sf001, root, table, 3, first)
        slices = ST.daily_slices_incremental(spark, root, max_files_per_trigger=1)
    assert {0, 1, 2} <= set(merged)
    assert {tuple(r) for r in slices.collect()} == {tuple(r) for r in P.daily_slices_etl(spark, sf001).collect()}


def test_open_buckets_take_every_late_row(spark):
    # Rows made up for the test.  After the first run the feed is read up to the 2nd, 12:10: the bucket of the 1st, 12:00, is still open.
    root, at = tempfile.mkdtemp(prefix="tidemark-stream-"), lambda day, hour, minute: datetime(2026, 8, day, hour, minute, tzinfo=timezone.utc)
    row = lambda user, time: (user, 1, "view", time, 0, 30, "A", "B", "iOS", "ads", 0)
    for times in ([at(1, 11, 50), at(1, 12, 1), at(2, 12, 10)], [at(1, 11, 55), at(1, 12, 5), at(1, 12, 1)], [at(4, 0, 0)]):
        rows = [row(time.minute, time) for time in times]
        spark.createDataFrame(rows, SCHEMAS["feed_actions"]).coalesce(1).write.mode("append").parquet(f"{root}/feed_actions.parquet")
        buckets = ST.stream_interval_metrics(spark, root)
    got = {(r.s, r.users, r.views, r.likes) for r in buckets.select(F.unix_seconds("bucket_start").alias("s"), "users", "views", "likes").collect()}
    assert got == {(int(at(1, 11, 45).timestamp()), 1, 1, 0), (int(at(1, 12, 0).timestamp()), 2, 2, 0), (int(at(2, 12, 0).timestamp()), 1, 1, 0)}
