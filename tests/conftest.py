"""Shared fixtures: one local Spark session, the test-data folders, a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import SparkSession

from tidemark.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["feed_actions", "message_actions", "registrations", "logins", "account_sources", "revenue_test", "aa_split", "installs",
          "holidays", "coupons", "ads", "listings", "cars"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="tidemark-tests-")
    session = build_session("local[4]", "tidemark-tests", 4, {
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{DATA_ROOT}/../odd" if not os.path.isdir(f"{DATA_ROOT}/odd") else f"{DATA_ROOT}/odd"


def duck_query(data_dir: str, sql: str):
    """Run SQL on DuckDB with every table of ``data_dir`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, date):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def assert_rows_match(spark_rows, spark_cols, duck_rows, duck_cols, rel=1e-6):
    """Same column names and the same multiset of rows, doubles compared to ~6 significant places."""
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    left = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    right = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        for x, y in zip(a, b):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)


def check_against_sql(spark, query, sql, data_dir):
    df = query(spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    duck_rows, duck_cols = duck_query(data_dir, sql)
    assert_rows_match(rows, df.columns, duck_rows, duck_cols)
    return rows
