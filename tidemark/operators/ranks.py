"""Average (mid) ranks over a pooled sample without a single-task window.

A window ordered over a whole column runs in one task.  Instead the distinct
values are counted, range-partitioned, ranked within each range, and shifted
by the total count of all earlier ranges (a tiny table of one row per range).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def value_ranks(counts: DataFrame, value, by: Sequence[str] = (), count_col: str = "n",
                partitions: int | None = None) -> DataFrame:
    """Add ``avg_rank`` to a table of (by..., value, n): the mean rank of the n tied values.

    ``value`` is one ordering column or a list of them.  Ranks start at 1
    within each ``by`` group; tied values share ``before + (n + 1) / 2``.
    """
    by = list(by)
    order = [value] if isinstance(value, str) else list(value)
    spark = counts.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(parts, *[F.col(c) for c in by + order]).withColumn(
        "_pid", F.spark_partition_id())
    # Both the running counts and the per-range totals must see the same ranges.  Range bounds come
    # from sampling, so a recomputation (or a lost executor) could draw others: cut the lineage here.
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    within = Window.partitionBy(*by, "_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("_cum", F.sum(count_col).over(within))
    totals = ranged.groupBy(*by, "_pid").agg(F.sum(count_col).alias("_tot"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(earlier), F.lit(0))).drop("_tot")
    ranked = ranged.join(offsets, by + ["_pid"], "inner")
    avg_rank = (F.col("_off") + F.col("_cum") - F.col(count_col)).cast("double") + (F.col(count_col) + 1) / 2.0
    return ranked.withColumn("avg_rank", avg_rank).drop("_pid", "_cum", "_off")


def rank_sum_stats(df: DataFrame, value: str, group: str, first, second, by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` group: n1, n2, rank sum of the first sample, and the tie term sum(t^3 - t).

    Rows whose group is neither label, or whose value is NULL, are ignored.
    """
    by = list(by)
    pooled = df.where(F.col(value).isNotNull() & F.col(group).isin(first, second))
    counts = pooled.groupBy(*by, value).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col(group) == F.lit(first), 1)).alias("n_first"))
    ranked = value_ranks(counts, value, by)
    n = F.col("n").cast("double")
    return ranked.groupBy(*by).agg(
        F.sum("n_first").alias("n1"),
        (F.sum("n") - F.sum("n_first")).alias("n2"),
        F.sum(F.col("n_first") * F.col("avg_rank")).alias("r1"),
        F.sum(n * n * n - n).alias("tie_sum"),
        F.sum(F.col("n_first").cast("double") * (F.col("n") - F.col("n_first"))).alias("tied_pairs"))


def row_index(df: DataFrame, order: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Add ``idx``: 0-based position of each row within ``by`` in the order of ``order``.

    ``order`` must identify rows uniquely within ``by``.  Distributed: no
    window spans a whole group.
    """
    counts = df.withColumn("n", F.lit(1))
    ranked = value_ranks(counts, list(order), by)
    return ranked.withColumn("idx", (F.col("avg_rank") - 1).cast("long")).drop("n", "avg_rank")


def order_statistics(df: DataFrame, value: str, wanted: dict[object, np.ndarray], by: str) -> dict[object, np.ndarray]:
    """For each group of ``by``, the values at the given 0-based positions of its ascending order.

    One ranking of the distinct values serves all positions; only the wanted
    values reach the Spark driver.  Repeated positions are fine.
    """
    counts = (df.where(F.col(value).isNotNull() & F.col(by).isin(*wanted)).groupBy(F.col(by).alias("_by"), F.col(value).cast("double").alias("_v"))
              .agg(F.count(F.lit(1)).alias("n")))
    ranked = value_ranks(counts, "_v", ["_by"]).withColumn("first", F.col("avg_rank") - (F.col("n") + 1) / 2.0)
    groups = list(wanted)
    positions = {key: np.unique(at) for key, at in wanted.items()}

    def pick(batches):
        for rows in batches:
            for key, part in rows.groupby("_by"):
                low = positions[key].searchsorted(part["first"].to_numpy())
                times = positions[key].searchsorted((part["first"] + part["n"]).to_numpy()) - low
                at = np.concatenate([np.arange(a, a + k) for a, k in zip(low, times)])
                yield pd.DataFrame({"key": groups.index(key), "at": at, "value": np.repeat(part["_v"].to_numpy(), times)})

    found = {key: np.full(len(at), np.nan) for key, at in positions.items()}
    for key, at, v in ranked.select("_by", "_v", "n", "first").mapInPandas(pick, "key int, at int, value double").collect():
        found[groups[key]][at] = v
    return {key: found[key][positions[key].searchsorted(at)] for key, at in wanted.items()}


def _covers(pos):
    """The value whose rank span [_start, _end] (0-based) holds position ``pos``."""
    return (F.col("_start") <= pos) & (pos <= F.col("_end"))


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float], by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics, per ``by`` group.

    Unlike a percentile aggregate, no group's values are ever gathered in one
    task: values are counted (combining map-side), ranked by range, and each
    quantile reads the one or two values whose rank span covers its
    position (N - 1) * q.  Returns (by..., one column per name in ``probs``).
    """
    by = list(by)
    keyed = not by
    frame = df.where(F.col(value).isNotNull())
    if keyed:
        frame, by = frame.withColumn("_all", F.lit(0)), ["_all"]
    counts = frame.groupBy(*by, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("n"))
    ranked = value_ranks(counts, "_v", by)
    start = F.col("avg_rank") - (F.col("n") + 1) / 2.0
    ranked = ranked.withColumn("_start", start).withColumn("_end", start + F.col("n") - 1)
    totals = counts.groupBy(*by).agg(F.sum("n").alias("_N"))
    joined = ranked.join(totals, by, "inner")
    aggs = []
    for name, q in probs.items():
        h = (F.col("_N") - 1) * q
        lo, hi = F.floor(h), F.ceil(h)
        aggs += [F.max(F.when(_covers(lo), F.col("_v"))).alias(f"_{name}_lo"),
                 F.max(F.when(_covers(hi), F.col("_v"))).alias(f"_{name}_hi"),
                 F.first(h - lo).alias(f"_{name}_w")]
    out = joined.groupBy(*by).agg(*aggs)
    cols = [(F.col(f"_{n}_lo") + F.col(f"_{n}_w") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n) for n in probs]
    return out.select(*([] if keyed else by), *cols)
