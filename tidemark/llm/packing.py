"""Best-fit packing of token sequences by minimum bin slack.

Which lengths share a bin depends only on how many pieces of each length there
are, and that table has at most ``capacity`` rows whatever the corpus.  A
bitset subset-sum finds the fullest combination of lengths, which is then used
for as many bins as the lengths last.  Pieces get their place from their rank
among those of equal length, which Spark computes over all tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import numbered, read, settled
from tidemark.llm.tokens import default_vocabulary, encoder

CAPACITY = 1024
END_OF_TEXT = 2


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """The token sequence of each row of ``docs (doc_id, text)``, cut into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32``.  A sequence is the
    text's ids and a closing id 2 (a null text: that id alone).  Only the
    first piece can be shorter than ``capacity``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(vocabulary).ids, END_OF_TEXT.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = memoryview(ids_of(text.as_py() or "") + end)
                n = len(ids) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for i, (a, b) in enumerate(zip(starts, [*starts[1:], n]))]
            if rows:
                doc, piece, start, length, crc = zip(*rows)
                yield pa.record_batch({"doc_id": pa.array(doc, pa.int64()), "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                                       "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that they fill as much of ``room`` as possible, longest lengths first."""
    reached, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            steps.append((reached, length, take))
            reached |= (reached << (length * take)) & within
            left, take = left - take, 2 * take
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def combinations(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Bins for all pieces, as ``(number of bins, {length: pieces of it in each})``.

    Each combination holds the longest length left and what fills the rest of the bin best.
    """
    counts, bins = dict(counts), []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fullest({x: n for x, n in counts.items() if n}, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[x] // n for x, n in chosen.items())
        bins.append((times, chosen))
        counts = {x: left for x, n in counts.items() if (left := n - times * chosen.get(x, 0))}
    return bins


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces (doc_id, piece, length, ...)`` with ``sequence_id`` and ``offset``.

    Sequences hold at most ``capacity`` tokens and have no gaps.  Lengths are
    from 1 to ``capacity``; no rows give no rows.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ranks: dict[int, int] = dict.fromkeys(counts, 0)
    table, first_bin = [], 0
    for times, chosen in combinations(counts, capacity):
        offset = 0
        for length, n in chosen.items():
            table.append((length, ranks[length], n, first_bin, offset))
            ranks[length] += n * times
            offset += n * length
        first_bin += times
    length, rank, each, first, offset = np.array(sorted(table) or np.zeros((1, 5)), np.int64).reshape(-1, 5).T
    begin = np.array([length, rank]).T.copy().view([("length", np.int64), ("rank", np.int64)]).ravel()

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        wanted = np.empty(len(lengths), begin.dtype)
        wanted["length"], wanted["rank"] = lengths, ranks
        at = np.searchsorted(begin, wanted, side="right") - 1
        beyond = wanted["rank"] - rank[at]
        return pd.DataFrame({"sequence_id": first[at] + beyond // each[at], "offset": offset[at] + beyond % each[at] * wanted["length"]})

    ranked = numbered(pieces, "length", F.struct("doc_id", "piece"), "_rank")
    return ranked.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.*")


def packed_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The pieces of all ``docs`` with their places; ``vocabulary`` is a rank file, from ``TOKENIZER_DIR`` if not given."""
    return pack(settled(token_pieces(docs, vocabulary or default_vocabulary())))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into training sequences of 1,024 tokens."""
    return packed_documents(read(spark, data_dir, "documents"))
