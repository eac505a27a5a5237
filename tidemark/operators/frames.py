"""General frame operators used by the analytics jobs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.random import uniform

#: Rows that one task compares; five times as many before there are more than DIRECT_PARTS parts, because Spark
#: writes a shuffle of up to 200 parts straight to disk and gathers a task's rows in memory for more.
TASK_ROWS = 250_000
DIRECT_PARTS = 200


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` of ``rows`` rows dealt out by ``keys`` in parts of a bounded size; as it is if each core has few rows anyway."""
    parts = math.ceil(rows / TASK_ROWS)
    if parts <= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(parts if parts <= DIRECT_PARTS else max(DIRECT_PARTS, math.ceil(parts / 5)), *keys)


def distinct_rows(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` without repeated rows; ``rows`` is their number, counted if not given.

    Spark compares the rows of each input split first, and a split of a large
    table holds millions.  Dealing the rows out by content beforehand keeps a
    task's memory the same however large the table is.
    """
    return dealt(df, df.count() if rows is None else rows, *df.columns).dropDuplicates()


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a small table over all cores before it is expanded (replicates, grids).

    Adaptive execution packs a small shuffle output into one partition; a
    10,000-fold explode of it would then run in a single task.  An explicit
    partition count is kept as asked.
    """
    spark = df.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(parts, *[F.col(k) for k in keys]) if keys else df.repartition(parts)


def sample_n(df: DataFrame, n: int, by: Sequence[str], id_cols: Sequence[str], seed: int) -> DataFrame:
    """Exactly ``min(n, group size)`` rows per group, drawn without replacement.

    Each row gets a uniform from a hash of (seed, id columns), independent of
    partitioning; the ``n`` smallest per group are kept.  The ``row_number() <= n``
    filter lets Spark apply a per-partition group limit before the shuffle, so
    a huge group ships at most ``n`` rows per input partition.
    """
    key = uniform(seed, *[F.col(c) for c in id_cols])
    w = Window.partitionBy(*by).orderBy(F.col("_u"), *[F.col(c) for c in id_cols])
    return (df.withColumn("_u", key)
              .withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") <= n)
              .drop("_u", "_rn"))


def safe_div(num: Column, den: Column) -> Column:
    """Ratio that is NULL (not an error or infinity) when the denominator is zero or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def relative_change(current: Column, previous: Column) -> Column:
    """(current - previous) / previous, NULL when previous is zero, NULL or absent."""
    return F.when(previous.isNull() | (previous == 0), F.lit(None).cast("double")).otherwise(
        (current.cast("double") - previous.cast("double")) / previous.cast("double"))


def fill_calendar(df: DataFrame, date_col: str, keys: Sequence[str], value_cols: Sequence[str],
                  start, end) -> DataFrame:
    """Every date from ``start`` to ``end`` for every key, zero where ``df`` has no row.

    The calendar is generated per key with ``sequence``/``explode`` (one row per
    key and date), then left-joined to the data; no cross join is involved.
    """
    keys = list(keys)
    dates = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias(date_col)
    if keys:
        grid = df.select(*keys).distinct().select(*keys, dates)
    else:
        grid = df.sparkSession.range(1).select(dates)
    filled = grid.join(df, keys + [date_col], "left")
    return filled.fillna(0, subset=list(value_cols))


def date_bounds(df: DataFrame, date_col: str):
    """(min, max) of a date column, brought to the driver as two scalars."""
    row = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    return row["lo"], row["hi"]
