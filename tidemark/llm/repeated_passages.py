"""Removal of passages that stand in the corpus more than once, found from difference-cover anchors.

Word positions modulo 21 that lie in a difference cover are anchors: whatever
two positions a passage starts at, some offset below 21 makes both of them
anchors.  So it suffices to hash 15 words at each anchor to notice every
repeat of 35 words.  Only around anchors that recur are the full 35-word
windows then hashed and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read, settled
from tidemark.llm.words import slices, windows, words_of

WINDOW_WORDS = 35
PERIOD = 21
#: Every difference modulo 21 is the difference of two of these.
COVER = np.array([3, 6, 7, 12, 14])
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1

_IN_COVER = np.isin(np.arange(PERIOD), COVER)
_SEEN = "home long, key long, at int, weight int"
_TASK_ROWS = 1 << 20


def _squeezed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed for the shuffle."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    for batch in slices(batches):
        yield pa.record_batch({"key": batch["key"], "body": pa.array([squeeze(x or b"") for x in batch["text"].cast(pa.binary()).to_pylist()])})


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    expand = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for lo in range(0, batch.num_rows, 256):
            part = batch.slice(lo, 256)
            yield part, [expand(x) for x in part["body"].to_pylist()]


def _sightings(found: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Rows that tell, summed by ``home``, which hashes occur twice or more anywhere.

    ``found`` yields hashes with the document keys and word positions they
    stand at.  A hash seen once here goes to its own home with weight 1.  If
    it is seen more often here, that settles the matter: its places carry
    weight 2 and homes of their own, and one row without a place tells the
    hash's home.  So a home gets two rows at most from each task's batch,
    however common its words are.
    """
    def told(parts: list) -> pa.RecordBatch:
        hashes, key, at = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(hashes, kind="stable")
        hashes, key, at = hashes[order], key[order], at[order]
        new = np.r_[True, hashes[1:] != hashes[:-1]]
        begin = np.flatnonzero(new)
        many = np.repeat(np.diff(np.r_[begin, len(hashes)]) > 1, np.diff(np.r_[begin, len(hashes)]))
        own = (key.view(np.uint64) + at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        single = hashes & ~np.uint64(1)
        notes = single[many & new]
        return pa.record_batch({
            "home": pa.array(np.r_[np.where(many, own, single), notes].view(np.int64)),
            "key": pa.array(np.r_[key, np.zeros(len(notes), np.int64)]),
            "at": pa.array(np.r_[at, np.full(len(notes), -1)].astype(np.int32)),
            "weight": pa.array(np.r_[np.where(many, 2, 1), np.full(len(notes), 2)].astype(np.int32)),
        })

    parts, rows = [], 0
    for part in found:
        parts.append(part)
        rows += len(part[0])
        if rows >= _TASK_ROWS:
            yield told(parts)
            parts, rows = [], 0
    if rows:
        yield told(parts)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found():
        for batch in slices(batches):
            words = words_of(batch["text"])
            hashes, whole = windows(words, ANCHOR_WORDS)
            count = np.diff(words.first)
            at = np.arange(len(hashes)) - np.repeat(words.first[:-1], count)
            used = whole & _IN_COVER[at % PERIOD]
            yield hashes[used], np.repeat(np.asarray(batch["key"]), count)[used], at[used]
    return _sightings(found())


def _candidate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 35-word windows that hold a recurring anchor."""
    def found():
        for batch, texts in _opened(batches):
            words = words_of(pa.array(texts, pa.large_binary()))
            hashes, whole = windows(words, WINDOW_WORDS)
            places = batch["places"]
            at = np.asarray(places.flatten()) + np.repeat(words.first[:-1], np.asarray(pc.list_value_length(places)))
            edge = np.zeros(len(hashes) + 1, np.int32)
            row = np.searchsorted(words.first, at, side="right") - 1
            np.add.at(edge, np.maximum(at - (WINDOW_WORDS - ANCHOR_WORDS), words.first[row]), 1)
            np.add.at(edge, at + 1, -1)
            used = whole & (np.cumsum(edge)[:-1] > 0)
            count = np.diff(words.first)
            yield (hashes[used], np.repeat(np.asarray(batch["key"]), count)[used],
                   (np.arange(len(hashes)) - np.repeat(words.first[:-1], count))[used])
    return _sightings(found())


def _recurring(seen: DataFrame) -> DataFrame:
    """``key, places``: for each document the positions whose hash occurs twice or more in the corpus."""
    return (seen.withColumn("n", F.sum("weight").over(Window.partitionBy("home"))).where("n > 1 and at >= 0")
            .groupBy("key").agg(F.collect_set("at").alias("places")))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in _opened(batches):
        rows = []
        for text, places in zip(texts, batch["places"]):
            words = text.split()
            n = len(words)
            if places.is_valid:
                gone = np.zeros(n + WINDOW_WORDS, np.int32)
                starts = np.unique(np.asarray(places.values))
                gone[starts] += 1
                gone[starts + WINDOW_WORDS] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(gone)[:n] == 0).tolist()]
            kept = b" ".join(words)
            rows.append((n, n - len(words), hashlib.sha256(kept).hexdigest(), kept.decode() if n > len(words) else None))
        n, removed, digest, kept = zip(*rows)
        yield pa.record_batch({"key": batch["key"], "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                               "kept_sha256": pa.array(digest), "kept_text": pa.array(kept, pa.string())})


def repeated_passages(docs: DataFrame) -> DataFrame:
    """For each distinct row of ``docs (doc_id, text)``: ``key, n_words, n_removed, kept_sha256, kept_text``.

    A word is removed if any 35 consecutive words it belongs to also start
    anywhere else in the corpus, the same document included.  ``kept_text``
    joins the words that stay by one space, or is null if all stay.  ``key``
    is ``xxhash64(doc_id, text)``; rows that repeat an id with its text are
    documents of their own, so their long passages count as repeated.  Null
    and blank texts have no words.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text")
    anchors = settled(_recurring(keyed.mapInArrow(_anchors, _SEEN)))
    bodies = keyed.mapInArrow(_squeezed, "key long, body binary")
    repeats = settled(_recurring(bodies.join(anchors, "key").mapInArrow(_candidate_windows, _SEEN)))
    return bodies.dropDuplicates(["key"]).join(repeats, "key", "left").mapInArrow(
        _kept, "key long, n_words long, n_removed long, kept_sha256 string, kept_text string")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; other texts stay as they are.

    If the table has ``n_chars``, it is counted anew where a text changes.
    """
    cut = repeated_passages(docs).where("n_removed > 0").select(F.col("key").alias("_key"), F.col("kept_text").alias("_kept_text"))
    changed = {"text": F.coalesce("_kept_text", "text"),
               "n_chars": F.coalesce(F.length("_kept_text").cast("long"), "n_chars")}
    return (docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(cut, "_key", "left")
            .select([changed[c].alias(c) if c in changed else c for c in docs.columns]))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What passage removal leaves of each document of the whole ``documents`` table."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    rest = repeated_passages(docs).drop("kept_text")
    return (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key")).join(rest, "key")
            .select("doc_id", "n_words", "n_removed", "kept_sha256"))
