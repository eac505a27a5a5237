"""Sinks are idempotent, CSV reading parses decimal commas, and seeded draws ignore partitioning."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.operators.frames import sample_n
from tidemark.plans import product as P
from tidemark.sources.sinks import export_csv, overwrite_partitions
from tidemark.sources.tables import read_csv


def test_rerunning_the_etl_replaces_partitions(spark, sf001):
    key = lambda row: tuple((v is None, str(v)) for v in row)  # NULL dimension values sort last
    first = sorted((tuple(r) for r in P.daily_slices_etl(spark, sf001).collect()), key=key)
    second = sorted((tuple(r) for r in P.daily_slices_etl(spark, sf001).collect()), key=key)
    assert first == second and len(first) > 0


def test_partition_overwrite_touches_only_given_dates(spark):
    path = tempfile.mkdtemp(prefix="tidemark-sink-") + "/t"
    base = spark.createDataFrame([("2024-01-01", 1), ("2024-01-02", 2)], "d STRING, v INT")
    overwrite_partitions(base, path, "d")
    overwrite_partitions(spark.createDataFrame([("2024-01-02", 5)], "d STRING, v INT"), path, "d")
    got = sorted((str(r.d), r.v) for r in spark.read.parquet(path).collect())
    assert got == [("2024-01-01", 1), ("2024-01-02", 5)]


def test_csv_with_decimal_commas_and_export_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-csv-")
    src = os.path.join(folder, "values.csv")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("variant;value\n")
        fh.write("control;10,5\n")
        fh.write("treatment;3,25\n")
        fh.write("treatment;n/a\n")  # an unreadable number becomes NULL
    df = read_csv(spark, src, "variant STRING, value STRING", sep=";", decimal_comma_columns=("value",))
    rows = sorted(((r.variant, r.value) for r in df.collect()), key=lambda t: (t[0], t[1] is None, t[1] or 0))
    assert rows == [("control", 10.5), ("treatment", 3.25), ("treatment", None)]
    export_csv(df, os.path.join(folder, "out"))
    back = spark.read.option("header", True).csv(os.path.join(folder, "out"))
    assert back.count() == 3


def test_sample_per_group_ignores_partitioning(spark):
    df = spark.createDataFrame([(i, f"v{i % 3}") for i in range(1000)], "uid BIGINT, version STRING")
    a = sorted(r.uid for r in sample_n(df, 50, ["version"], ["uid"], 7).collect())
    b = sorted(r.uid for r in sample_n(df.repartition(11), 50, ["version"], ["uid"], 7).collect())
    c = sorted(r.uid for r in sample_n(df, 50, ["version"], ["uid"], 8).collect())
    assert a == b and a != c
    per_group = sample_n(df, 400, ["version"], ["uid"], 7).groupBy("version").count().collect()
    assert sorted(r["count"] for r in per_group) == [333, 333, 334]
