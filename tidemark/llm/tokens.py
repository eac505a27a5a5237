"""Token ids of whole texts by a byte-level BPE vocabulary, with one dictionary look-up for a word seen before."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary's texts are split before merging; no token crosses one of these parts.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's added token, whose id follows those of the rank file; text on either side is split on its own.
ADDED = "<|endoftext|>"
_ADDED = re.compile(f"({re.escape(ADDED)})")
#: Coarser units that end where such a part ends: the added token, or white space with the letters after it, or with any other word.
_UNITS = re.compile(r"<\|endoftext\|>|[ \t-\r]*(?:[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[\x00-\x7f]|\Z)|(?:[^ \t-\r<]++|<(?!\|endoftext\|>))+)|[ \t-\r]+")
#: White space beyond those; a text with any of it is encoded as a whole.
_OTHER_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
MEMO_UNITS = 800_000


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def units_of(text: str) -> list[str]:
    """The text in parts whose token ids, end to end, are those of the text."""
    return [x for x in _ADDED.split(text) if x] if not text.isascii() and _OTHER_SPACE.search(text) else _UNITS.findall(text)


class Encoder(dict):
    """From a unit of text to its ids, as little-endian unsigned 32-bit numbers; remembers up to ``MEMO_UNITS``."""

    def __init__(self, ranks_path: str):
        super().__init__()
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.added = max(ranks.values()) + 1

    def __missing__(self, unit: str) -> bytes:
        ids = np.array([self.added] if unit == ADDED else self.encode(unit), "<u4").tobytes()
        if len(self) >= MEMO_UNITS:
            self.clear()
        if len(unit) <= 64:
            self[unit] = ids
        return ids

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, units_of(text)))


@lru_cache(maxsize=1)
def encoder(ranks_path: str) -> Encoder:
    """One encoder for each Python worker, so that its memory outlives a task."""
    return Encoder(ranks_path)
