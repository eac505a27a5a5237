"""Structured Streaming forms of the batch jobs: closed-bucket metrics, alerts and the daily slices.

Every stream keeps its progress in a checkpoint under the session's
``spark.checkpoint.dir`` and writes idempotently, so a job stopped and
restarted at any point neither loses nor double-counts rows.
"""
