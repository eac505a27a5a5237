"""Helpers that several operators share: reading inputs, cutting lineage, checked broadcasts, numbering, components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BROADCAST_ROWS = 200_000
#: Links that one task reduces to a forest at once.
PART_LINKS = 2_000_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def settled(df: DataFrame, batch_rows: int | None = None) -> DataFrame:
    """The table written to the cluster's shared checkpoint folder and read back.

    So a lost executor costs no recomputation.  Nothing needs the shuffle
    files behind the table any more, and Spark is told to delete them at
    once; else the disks would hold the files of all steps.  ``batch_rows``
    limits the rows that Python functions get at a time, for very wide rows.
    """
    spark, path = df.sparkSession, f"{checkpoint_root(df.sparkSession)}/settled-{uuid.uuid4().hex}"
    before = {key: spark.conf.get(key) for key in (SHUFFLE_CLEANUP, BATCH_ROWS)}
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    spark.conf.set(BATCH_ROWS, str(batch_rows or before[BATCH_ROWS]))
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is, for a shuffled join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def numbered(df: DataFrame, group: str, spread_by: Column, name: str, cells: int = 256) -> DataFrame:
    """``df`` with ``name``: 0, 1, 2, ... within each ``group``, without gaps.

    Rows are numbered within ``cells`` cells of each group, dealt by the hash
    of ``spread_by``, and shifted by the rows of the cells before, so no task
    holds a whole group.
    """
    df = df.withColumn("_cell", F.pmod(F.xxhash64(spread_by), F.lit(cells)).cast("int"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    shift = (df.groupBy(group, "_cell").agg(F.count(F.lit(1)).alias("_n"))
             .select(group, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")))
    within = Window.partitionBy(group, "_cell").orderBy(spread_by)
    return (df.withColumn("_at", F.row_number().over(within) - 1).join(shift, [group, "_cell"])
            .withColumn(name, (F.col("_at") + F.col("_shift")).cast("long")).drop("_cell", "_at", "_shift"))


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One part's links replaced by links from each node to the smallest it reaches within the part."""
    up: dict[int, int] = {}

    def top(i: int) -> int:
        while (above := up.setdefault(i, i)) != i:
            up[i] = i = up[above]
        return i

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = top(a), top(b)
            up[max(a, b)] = min(a, b)
    nodes = [i for i in up if top(i) != i]
    yield pa.record_batch({"a": pa.array(nodes, pa.int64()), "b": pa.array(map(top, nodes), pa.int64())})


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected graph with the links ``(a, b)``: rows ``(node, root)``.

    ``root`` is the smallest node of the component; nodes without links do
    not appear.  Each part of the links is first reduced to a forest.  Unless
    that was all of them, large and small stars alternate until nothing
    changes, which takes a number of steps logarithmic in the size of a
    component.  A node's smallest neighbour is a combinable aggregate joined
    back, so a node with very many links is split like any skewed join key.
    """
    edges, state = settled(links.select("a", "b")), None
    while True:
        parts = edges.count() // PART_LINKS + 1
        edges = settled(edges.coalesce(parts).mapInArrow(_forest, "a long, b long"))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if parts == 1 or now == state:
            break
        state = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        small = large.join(large.groupBy("a").agg(F.min("b").alias("m")), "a")
        edges = settled(small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", "m"))
                        .where("a <> b").distinct())
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
