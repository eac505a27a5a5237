"""Session helpers: building a session and locating shared storage."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "tidemark", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder for streaming state and lineage-cutting tables.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or set
    with ``SparkContext.setCheckpointDir``).  When the session names none,
    a ``_checkpoints`` folder beside the job outputs in the warehouse is
    used, which is shared storage wherever the warehouse is.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = f"{output_root(spark)}/_checkpoints"
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: point the context at ``checkpoint_root`` if it names no folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Where jobs write their result tables: the session's warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tidemark"


def input_tag(*parts: str) -> str:
    """A short stable tag for a set of inputs, so that jobs over different inputs never share state."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]
