"""Exact copies by progressive refinement: texts of one length, then of one beginning, then of one full hash.

White space does not count.  Only narrow keys are shuffled: the texts
themselves are scanned, never moved, unless the caller asks for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import BROADCAST_ROWS, read, settled

#: Characters of a text, without white space, that the second step compares.
BEGINNING = 64


def without_space(text: str) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed and carriage return (null: empty)."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", "")


def _grouped(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``row`` (a struct of ``columns``), ``keep_id, group_size, kept`` for each row of ``docs``.

    One scan counts the rows of each length and beginning.  A second one
    hashes the texts that share both with another text.  If more such keys
    are left than every task can hold, moving the texts to the keys would
    cost more than hashing, and all texts are hashed.
    """
    keyed = docs.select(F.struct("doc_id", *columns).alias("row"), F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
                        without_space("text").alias("packed"))
    keyed = keyed.withColumn("length", F.length("packed")).withColumn("beginning", F.xxhash64(F.substring("packed", 1, BEGINNING)))
    shared = settled(keyed.groupBy("length", "beginning").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                     .select("length", "beginning", F.lit(True).alias("open")))
    if shared.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        keyed = keyed.join(F.broadcast(shared), ["length", "beginning"], "left")
    else:
        keyed = keyed.withColumn("open", F.lit(True))
    # Written with the hashes, the row numbers stay the same whatever is computed anew.
    hashed = settled(keyed.select("row", "n_chars", F.when(F.col("open"), F.unhex(F.sha2("packed", 256))).alias("digest"),
                                  F.monotonically_increasing_id().alias("at")))
    best = F.struct(-F.col("n_chars"), F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.col("at"))
    groups = (hashed.where("digest is not null").groupBy("digest")
              .agg(F.count(F.lit(1)).alias("group_size"), F.min_by(F.struct(F.col("row.doc_id").alias("id"), F.col("at").alias("first")), best).alias("keep")))
    alike = hashed.where("digest is not null").join(groups, "digest").select(
        "row", F.col("keep.id").alias("keep_id"), "group_size", (F.col("at") == F.col("keep.first")).alias("kept"))
    alone = hashed.where("digest is null").select("row", F.col("row.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    return alike.union(alone)


def copy_groups(docs: DataFrame) -> DataFrame:
    """``docs (doc_id, text, ...)`` without the text, and with ``keep_id, group_size, kept``.

    Texts are equal if they are the same without white space; a null text is
    an empty one.  Of equal texts one row is kept: the longest as written,
    then the smallest doc_id (a null comes last), then any one of rows that
    repeat.  ``keep_id`` is the kept row's doc_id.  Other columns pass
    through; a table's own ``keep_id``, ``group_size`` or ``kept`` is replaced.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "keep_id", "group_size", "kept")]
    return _grouped(docs, others).select("row.*", "keep_id", "group_size", "kept")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with only the row that ``copy_groups`` keeps of equal texts; all columns stay as they are."""
    return _grouped(docs, [c for c in docs.columns if c != "doc_id"]).where("kept").select("row.*").select(docs.columns)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each row of the whole ``documents`` table, which row stays of its equals, and the hash of its text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", F.sha2(without_space("text"), 256).alias("text_sha256"))
    return copy_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
