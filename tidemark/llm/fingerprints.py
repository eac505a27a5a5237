"""I-Match fingerprints: hashes of the terms that a text shares with randomised subsets of a lexicon.

The lexicon holds the terms within a band of inverse document frequency:
neither so common that they tell nothing nor so rare that one typo changes
everything.  Each subset of it gives one hash of a text's distinct terms in
that subset, so texts that differ a little agree in many of the hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import settled
from tidemark.llm.words import U64, mixed, slices, words_of

#: Share of documents a lexicon term occurs in.  The lexicon has at most (mean distinct terms of a text) / LEAST_SHARE terms.
LEAST_SHARE, MOST_SHARE = 0.001, 0.25
#: Shares of the lexicon that subsets keep, and subsets of each share.  Small ones serve long texts, large ones short texts.
SHARES, SUBSETS_EACH = (1 / 256, 1 / 64, 1 / 16, 1 / 4), 16
SUBSETS = np.repeat(SHARES, SUBSETS_EACH)
#: Likeness is read from the smallest share of which the texts have terms in at least so many subsets.
LEAST_FILLED = 5


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct term hashes of each text, end to end, with the row of each."""
    words = words_of(texts, lower=True)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    order = np.lexsort((words.hash, row))
    terms, row = words.hash[order], row[order]
    new = np.r_[True, (terms[1:] != terms[:-1]) | (row[1:] != row[:-1])][:len(terms)]
    return terms[new], row[new]


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def told(parts: list[np.ndarray]) -> pa.RecordBatch:
        terms, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.record_batch({"term": pa.array(terms.view(np.int64)), "n": pa.array(n, pa.int64())})

    parts, held = [], 0
    for batch in slices(batches):
        parts.append(_distinct_terms(batch["text"])[0])
        held += len(parts[-1])
        if held > 1 << 22:
            yield told(parts)
            parts, held = [], 0
    if parts:
        yield told(parts)


def lexicon(docs: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> np.ndarray:
    """Sorted hashes of the terms that occur in a share of all ``docs`` between ``least`` and ``most``."""
    n = docs.count()
    terms = (docs.select("text").mapInArrow(_frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
             .where(F.col("n").between(max(2, least * n), max(2, most * n))).select("term"))
    return np.sort(np.asarray(terms.toArrow()["term"]).view(U64))


def subset_hashes(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """A row of 16-bit hashes for each text, one for each lexicon subset; 0 where the text has no term of the subset.

    A text without any term of the lexicon is taken by all its terms.
    """
    own, row = _distinct_terms(texts)
    if len(terms) and len(own):
        known = terms[np.minimum(np.searchsorted(terms, own), len(terms) - 1)] == own
        known |= (np.bincount(row[known], minlength=len(texts)) == 0)[row]
        own, row = own[known], row[known]
    hashes = np.zeros((len(SUBSETS), len(texts)), np.uint16)
    for i, share in enumerate(SUBSETS):
        drawn = mixed(own + U64(i + 1))
        kept = drawn < U64(int(share * 2**64))
        if kept.any():
            rows = row[kept]
            begin = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
            total = mixed(np.add.reduceat(mixed(drawn[kept]), begin))
            hashes[i, rows[begin]] = (total % U64(65535)).astype(np.uint16) + 1
    return hashes.T.copy()


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, the share of equal hashes among the subsets of one size that either text has terms of.

    The smaller the subsets, the closer this comes to the share of terms that
    the texts have in common.  Two texts without words are alike.
    """
    out, open_ = np.ones(len(a)), np.ones(len(a), bool)
    for level in range(len(SHARES)):
        one, other = (x[:, level * SUBSETS_EACH:(level + 1) * SUBSETS_EACH] for x in (a, b))
        some = (one > 0) | (other > 0)
        n = some.sum(axis=1)
        told = open_ & (n >= (LEAST_FILLED if level < len(SHARES) - 1 else 1))
        out[told] = ((one == other) & some).sum(axis=1)[told] / n[told]
        open_ &= ~told
    return np.where(open_ & (a != b).any(axis=1), 0.0, out)


def as_text(hashes: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal strings, four digits for each subset."""
    return [row.astype(">u2").tobytes().hex() for row in hashes]


def fingerprints(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id, fingerprint`` for each row of ``docs (doc_id, text)``; equal texts agree, a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(as_text(subset_hashes(batch["text"], shared.value)))})

    return docs.select("doc_id", "text").mapInArrow(marked, "doc_id long, fingerprint string")


def compared(pairs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Fingerprints of three texts in each row, and how much the first is like the two others.

    ``pairs`` has ``doc_id``, ``text``, ``edited`` and ``next``.  Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  Null texts count as empty.
    """
    shared = pairs.sparkSession.sparkContext.broadcast(terms)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own, edited, next_ = (subset_hashes(batch[c], shared.value) for c in ("text", "edited", "next"))
            digests = [hashlib.sha256((x or "").encode()).hexdigest() for x in batch["edited"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_chars": pc.fill_null(pc.utf8_length(batch["text"]), 0).cast(pa.int64()),
                                   "edited_sha256": pa.array(digests), "fingerprint": pa.array(as_text(own)), "edited_fingerprint": pa.array(as_text(edited)),
                                   "near_edited": pa.array(likeness(own, edited)), "near_next": pa.array(likeness(own, next_))})

    return settled(pairs.select("doc_id", "text", "edited", "next").mapInArrow(
        marked, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"),
        batch_rows=500)
