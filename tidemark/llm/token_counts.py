"""Token counts that follow edits without encoding a whole document again.

A document keeps a segment tree over its pre-tokenised units: each node has
the characters and tokens below it.  An edit re-encodes the leaves it touches
and the next ones until the split into units is as before, and updates the
sums on the way to the root.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.tokens import _OTHER_SPACE, _UNITS, ADDED, Encoder, default_vocabulary, encoder, units_of

LEAF_UNITS = 32


class TokenTree:
    """Token count of a text under edits; ``encoded`` counts the characters encoded so far."""

    def __init__(self, text: str, encode: Encoder):
        self.encode, self.text, self.encoded = encode, text, 0
        self._build()

    def _build(self) -> None:
        units = units_of(self.text)
        leaves = [units[i:i + LEAF_UNITS] for i in range(0, len(units), LEAF_UNITS)] or [[]]
        self.size = 1 << (len(leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for i, leaf in enumerate(leaves, self.size):
            self._fill(i, leaf)
        for i in range(self.size - 1, 0, -1):
            self._sum(i)

    def _fill(self, leaf: int, units: list[str]) -> None:
        self.chars[leaf] = sum(map(len, units))
        self.tokens[leaf] = sum(len(self.encode[u]) for u in units) // 4
        self.encoded += self.chars[leaf]

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    @property
    def count(self) -> int:
        return self.tokens[1]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where that leaf begins."""
        i, begin = 1, 0
        while i < self.size:
            i *= 2
            if position >= begin + self.chars[i] and self.chars[i + 1]:
                begin += self.chars[i]
                i += 1
        return i, begin

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start`` on; positions beyond the text mean its end."""
        start = max(0, min(start, len(self.text)))
        stop = min(start + max(0, removed), len(self.text))
        whole = _OTHER_SPACE.search(self.text) or _OTHER_SPACE.search(inserted)
        self.text = self.text[:start] + inserted + self.text[stop:]
        if whole:
            return self._build()
        # More to the left, as a unit's end depends on the character after it, or on an added token there.
        first, begin = self._leaf_at(max(0, start - 1 - len(ADDED)))
        last, last_begin = self._leaf_at(stop)
        moved, units, at = len(inserted) - (stop - start), [], begin
        end = last_begin + self.chars[last]
        for m in _UNITS.finditer(self.text, begin):
            while m.end() - moved > end and last + 1 < 2 * self.size:
                last += 1
                end += self.chars[last]
            units.append(m[0])
            at = m.end()
            if at - moved == end and at > start + len(inserted):
                break
        self._fill(first, units)
        for i in range(first + 1, last + 1):
            self.chars[i] = self.tokens[i] = 0
        low, high = first // 2, last // 2
        while low:
            for i in range(low, high + 1):
                self._sum(i)
            low, high = low // 2, high // 2


def edited_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token counts before and after the edits of each document.

    ``docs`` has ``doc_id, text`` and ``edits``, an array of ``(start,
    removed, inserted)`` applied in turn.  Returns ``doc_id, n_tokens,
    n_tokens_edited, n_chars_edited, n_chars_encoded``; the last counts what
    the edits made to be encoded anew.  Null texts count as empty, null edits
    as none.
    """
    path = vocabulary or default_vocabulary()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        for batch in batches:
            rows = []
            for text, edits in zip(batch["text"], batch["edits"]):
                tree = TokenTree(text.as_py() or "", encode)
                before, encoded = tree.count, tree.encoded
                for e in edits.as_py() or ():
                    tree.edit(e["start"] or 0, e["removed"] or 0, e["inserted"] or "")
                rows.append((before, tree.count, len(tree.text), tree.encoded - encoded))
            if rows:
                names = ("n_tokens", "n_tokens_edited", "n_chars_edited", "n_chars_encoded")
                yield pa.record_batch({"doc_id": batch["doc_id"]} | {n: pa.array(x, pa.int64()) for n, x in zip(names, zip(*rows))})

    return docs.select("doc_id", "text", "edits").mapInArrow(
        counted, "doc_id long, n_tokens long, n_tokens_edited long, n_chars_edited long, n_chars_encoded long")
