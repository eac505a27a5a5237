"""Benchmark items inside long documents, found by size-partitioned MinHash and verified by exact shingle containment.

The shingle of an item with the smallest value under a random hash function
lies in a document with a probability equal to the share of the item that the
document holds.  Items are partitioned by size, and each partition keeps as
many such minima as it needs for its sizes, so a document is probed with a few
shingles of each item however long the document is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import broadcast_if_small, read, settled

SHINGLE_WORDS = 5
PERCENT = 75
#: Up to (shingles of the largest item in a partition): (minima kept, minima a document must hold to be looked at).
#: An item held to 75 % is passed over with a probability below 1e-6; the smallest items are probed with one shingle in four missing at most.
PARTITIONS = {8: (64, 1), 64: (20, 3), 2**31 - 1: (28, 6)}


def shingles(text: str) -> Column:
    """The distinct five-word shingles of a text, hashed; A-Z count as a-z.

    Of fewer words, the whole sequence is the one shingle; without words or text there is none.
    """
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.transform(F.filter(F.split(lower, "[ \\t-\\r]+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def of(words: Column) -> Column:
        every = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS),
                            lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))))
        return (F.when(F.size(words) >= SHINGLE_WORDS, F.array_distinct(every))
                .when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<long>")))

    # As the element of an array, the words are split once and not anew for each shingle.
    return F.transform(F.array(words), of)[0]


def _minima(items: DataFrame) -> DataFrame:
    """``shingle, item, needed``: the MinHash shingles of each item, by the partition of its size."""
    seeds, needed = F.lit(0), F.lit(0)
    for most, (kept, least) in reversed(PARTITIONS.items()):
        seeds = F.when(F.size("item_shingles") <= most, kept).otherwise(seeds)
        needed = F.when(F.size("item_shingles") <= most, least).otherwise(needed)
    least = F.transform(F.sequence(F.lit(1), seeds), lambda seed: F.array_min(F.transform(
        "item_shingles", lambda s: F.struct(F.xxhash64(s, seed).alias("order"), s.alias("shingle")))))
    minima = items.withColumn("minima", F.array_distinct(F.transform(least, lambda m: m["shingle"])))
    return minima.select("item", F.least(needed, F.size("minima")).alias("needed"), F.explode("minima").alias("shingle"))


def contained_items(docs: DataFrame, items: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds to at least ``percent`` per cent.

    Takes ``docs (doc_id, text)`` and ``items (item_id, text)``, and returns
    ``doc_id, item_id, n_shingles, n_shared``: the item's shingles and those
    of them that the document has.  Items or documents without words match
    nothing; an item of fewer than five words matches only a document that
    is the same words.  Items of equal shingles are all reported.  A doc_id
    that repeats counts once for each pair.
    """
    own = items.select("item_id", F.array_sort(shingles("text")).alias("item_shingles")).where(F.size("item_shingles") > 0)
    kinds = settled(own.groupBy("item_shingles").agg(F.collect_set("item_id").alias("item_ids"))
                    .withColumn("item", F.xxhash64("item_shingles")))
    keyed = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    probes = broadcast_if_small(_minima(kinds))
    hits = (keyed.select("doc_id", F.explode(shingles("text")).alias("shingle")).join(probes, "shingle")
            .groupBy("doc_id", "item").agg(F.countDistinct("shingle").alias("n"), F.first("needed").alias("needed")).where("n >= needed"))
    found = settled(hits.groupBy("doc_id").agg(F.collect_list("item").alias("items")))
    looked_at = (keyed.join(found, "doc_id").select("doc_id", shingles("text").alias("doc_shingles"), "items")
                 .select("doc_id", "doc_shingles", F.explode("items").alias("item")))
    pairs = looked_at.join(broadcast_if_small(kinds, 20_000), "item").select(
        "doc_id", "item_ids", F.size("item_shingles").alias("n_shingles"),
        F.size(F.array_intersect("doc_shingles", "item_shingles")).alias("n_shared"))
    return (pairs.where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
            .select("doc_id", F.explode("item_ids").alias("item_id"), "n_shingles", "n_shared").dropDuplicates(["doc_id", "item_id"]))


def without_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item, whatever their doc_id; all columns stay as they are."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = contained_items(texts, items).select(F.col("doc_id").alias("_text")).distinct()
    return docs.withColumn("_text", F.xxhash64("text")).join(found, "_text", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which items of ``benchmark`` lie in which rows of the whole ``documents`` table."""
    return contained_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
