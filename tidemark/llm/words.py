"""Words of whole text columns as NumPy arrays: where each one lies, and a 64-bit hash of it.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  All work is on the column's UTF-8 bytes, so a
batch of any languages costs a few array passes and no Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SLICE_BYTES = 1 << 20

_BYTE_CODES = np.random.Generator(np.random.PCG64(11)).integers(0, 2**64, 256, dtype=U64)
_BYTE_CODES_LOWER = _BYTE_CODES.copy()
_BYTE_CODES_LOWER[65:91] = _BYTE_CODES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Words(NamedTuple):
    """``first[i]:first[i + 1]`` are the words of row i; ``start`` and ``end`` are byte positions in ``data``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, extended as longer inputs need them."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, U64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * SLICE_BYTES)
            self.up, self.down = (np.cumprod(np.r_[U64(1), np.full(size - 1, b, U64)], dtype=U64)
                                  for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


_BYTE_POWERS = _Powers(0x9E3779B97F4A7C15)
_WORD_POWERS = _Powers(0xD1B54A32D192ED03)


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, after which any of their bits can serve as a hash."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about a megabyte of text (a longer text is a slice of its own)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch[text]), 0))
        part = np.cumsum(lengths) // SLICE_BYTES
        cuts = np.flatnonzero(np.diff(part)) + 1
        for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
            yield batch.slice(lo, hi - lo)


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """The words of every text (null: none); ``lower`` hashes A-Z as a-z."""
    texts = pc.fill_null(texts, "" if pa.types.is_string(texts.type) else b"").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_IS_SPACE[data]
    before, after = np.r_[False, inside[:-1]][:len(data)], np.r_[inside[1:], False][:len(data)]
    filled = offsets[1:] > offsets[:-1]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    up, down = _BYTE_POWERS(len(data) + 1)
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum((_BYTE_CODES_LOWER if lower else _BYTE_CODES)[data] * up[:-1], out=sums[1:])
    return Words(np.searchsorted(start, offsets), start, end, mixed((sums[end] - sums[start]) * down[start]))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for ``size`` consecutive words from every word on, and whether these lie in one text."""
    n = len(words.hash)
    up, down = _WORD_POWERS(n + 1)
    sums = np.zeros(n + 1, U64)
    np.cumsum(words.hash * up[:-1], out=sums[1:])
    stop = np.minimum(np.arange(n) + size, n)
    last = np.repeat(words.first[1:], np.diff(words.first))
    return mixed((sums[stop] - sums[:-1]) * down[:-1] + U64(size)), np.arange(n) + size <= last


def shingle_sets(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, end to end, and where each text's set begins.

    A text of fewer than ``size`` words has its whole sequence as its one
    shingle; a text without words has an empty set.
    """
    hashes, whole = windows(words, size)
    count = np.diff(words.first)
    row = np.repeat(np.arange(len(count)), count)
    short = np.flatnonzero((count > 0) & (count < size))
    for i in short:
        lo, hi = words.first[i], words.first[i + 1]
        part = Words(np.array([0, hi - lo]), words.start[lo:hi], words.end[lo:hi], words.hash[lo:hi])
        hashes[lo], whole[lo] = windows(part, hi - lo)[0][0], True
    hashes, row = hashes[whole], row[whole]
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])][:len(hashes)]
    return hashes[new], np.searchsorted(row[new], np.arange(len(count) + 1))
