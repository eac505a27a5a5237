"""Shards of nearly equal bytes, cut from one order of the corpus by minimax contiguous partition."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import numbered, read

SHARDS = 16
#: Texts are ordered by hash and cut only between this many classes of it; a shard's size is off by about one class.
GROUPS = 1 << 16


def contiguous_shards(sizes: list[int], shards: int) -> list[int]:
    """For each size its shard, so that shards are runs of ``sizes`` and the largest shard is as small as can be.

    Binary search finds the smallest capacity with which greedy filling needs
    no more than ``shards``.  Among the cuts that keep to it, each shard ends
    as near as it can to an equal share of what is left.
    """
    upto = [0, *accumulate(sizes)]

    def starts(capacity: int) -> list[int]:
        """From the end: where the last shard can begin at the earliest, the last two, and so on."""
        at = [len(sizes)]
        while at[-1] and len(at) <= shards:
            at.append(bisect_left(upto, upto[at[-1]] - capacity))
        return at

    low, high = max([*sizes, -(-upto[-1] // shards)]), upto[-1]
    while low < high:
        capacity = (low + high) // 2
        low, high = (low, capacity) if starts(capacity)[-1] == 0 else (capacity + 1, high)
    latest, shard_of, at = starts(low), [], 0
    for left in range(shards - 1, -1, -1):
        share = upto[at] + (upto[-1] - upto[at]) / (left + 1)
        near = bisect_left(upto, share)
        near -= near > at and share - upto[near - 1] < upto[near] - share
        first = latest[left] if left < len(latest) else 0
        end = min(max(near, first, at), bisect_right(upto, upto[at] + low) - 1)
        shard_of += [shards - 1 - left] * (end - at)
        at = end
    return shard_of


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``size, shard, slot``: shards 0 to ``shards - 1`` of nearly equal bytes.

    ``size`` is the text's UTF-8 bytes plus one.  A null text is an empty one.  Equal texts
    share a shard; ``slot`` counts a shard's rows from 0 without gaps.  A
    text whose copies exceed an equal share makes its shard larger, and the
    others share the rest.
    """
    sized = (docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
             .withColumn("_group", F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(GROUPS)).cast("int")))
    sizes = dict(sized.groupBy("_group").agg(F.sum("size")).collect())
    shard_of = contiguous_shards([sizes.get(g, 0) for g in range(GROUPS)], shards)
    shard = F.when(F.col("_group") < 0, None)
    for g in range(GROUPS - 1, 0, -1):
        if shard_of[g] != shard_of[g - 1]:
            shard = shard.when(F.col("_group") >= g, shard_of[g])
    shard = shard.otherwise(shard_of[0])
    return numbered(sized.withColumn("shard", shard.cast("int")).drop("_group"), "shard", F.col("doc_id"), "slot")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each row of the whole ``documents`` table goes among 16 shards of nearly equal bytes."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return (sharded(docs, SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))
