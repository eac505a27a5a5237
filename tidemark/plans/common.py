"""Shared plumbing of the jobs: reading inputs and publishing results."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.frames import distinct_rows
from tidemark.session import output_root
from tidemark.sources.sinks import write_table
from tidemark.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, name: str, distinct: bool = False) -> DataFrame:
    """A table of ``data_dir`` with its declared schema, optionally without re-delivered duplicates."""
    df = read_table(spark, data_dir, name)
    return distinct_rows(df) if distinct else df


def publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a job's result table (replacing an earlier run) and return it as read back."""
    path = f"{output_root(spark)}/{name}"
    write_table(df, path)
    return spark.read.parquet(path)


def utc_midnight(d: date) -> datetime:
    """Start of a UTC day as an aware timestamp literal, so time filters reach the Parquet scan."""
    return datetime.combine(d, time(0), tzinfo=timezone.utc)


def time_range(col: str, first_day: date, last_day: date):
    """Rows whose timestamp falls on UTC dates first_day..last_day (pushed down as a range)."""
    return (F.col(col) >= F.lit(utc_midnight(first_day))) & (F.col(col) < F.lit(utc_midnight(last_day + timedelta(days=1))))
