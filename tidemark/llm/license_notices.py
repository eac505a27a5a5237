"""License notices in documents, found by conditional compression.

A passage that repeats a license's wording gets much shorter when Zstandard
may refer to that wording as a dictionary.  Around each word that licenses
use, a passage about as long as each template is compressed with and without
it; templates that save bytes are confirmed by comparing their words with the
passage's, which also tells where the notice begins and ends.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from difflib import Match, SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.tables import read

#: Usual notices of each license.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.",
            'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files '
            '(the "Software"), to deal in the Software without restriction'),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.",
                 "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                 "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "LGPL-2.1": ("This work is licensed under the GNU Lesser General Public License, version 2.1.",
                 "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                 "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    "ISC": ("Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
            "copyright notice and this permission notice appear in all copies."),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0.",),
    "proprietary": ("All rights reserved.",),
}
#: Endings that the identifier of a license may have in an SPDX line.
_SPDX_ENDINGS = ("", "-only", "-or-later")
#: A text is looked at if it has one of these; a notice covers at least this share of a template's words, with few others between.
_CANDIDATE = re.compile(r"licen[cs]e|reserved|hereby\W+granted|redistribut|free\W+software|public\W+domain|creative\W+commons", re.I)
LEAST_COVERED, MOST_ADDED = 0.85, 3
#: At lower levels, short notices often save nothing among other words.
LEVEL = 19
_WORDS = re.compile(r"\w+(?:[.+-]+\w+)*")
_TEMPLATE_WORDS = {name: [_WORDS.findall(t.lower()) for t in sorted(texts, key=len, reverse=True)]
                   + [["spdx-license-identifier", name.lower() + x] for x in _SPDX_ENDINGS if name != "proprietary" and (not x or "GPL" in name)]
                   for name, texts in TEMPLATES.items()}
#: Every template has one of these words.
_KEYWORD = re.compile(r"licen[cs]e|spdx|reserved|granted|redistribut|domain")


def _compressor(wording: list[str]) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(" ".join(wording).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))


@lru_cache(maxsize=1)
def _compressors() -> dict[str, zstandard.ZstdCompressor]:
    """One for each license, with all its templates as dictionary, and a plain one."""
    return {"": zstandard.ZstdCompressor(level=LEVEL), **{name: _compressor([w for words in texts for w in words]) for name, texts in _TEMPLATE_WORDS.items()}}


@lru_cache(maxsize=1)
def _templates_by_length() -> dict[int, list[tuple[list[str], zstandard.ZstdCompressor]]]:
    """The words and compressor of each template, by how many words around a keyword are looked at for it."""
    out = {}
    for words in (w for texts in _TEMPLATE_WORDS.values() for w in texts):
        out.setdefault(next(n for n in (4, 8, 16, 32, 64) if n >= len(words)) + MOST_ADDED, []).append((words, _compressor(words)))
    return out


def _aligned(words: list[str], own: list[str]) -> list[Match]:
    """Runs of a template's words that ``own`` has in order and close together; none if they are too few."""
    same = [m for m in SequenceMatcher(None, words, own, autojunk=False).get_matching_blocks() if m.size]
    while same and same[-1].b + same[-1].size - same[0].b > len(words) + MOST_ADDED:
        same.pop(0 if same[0].size < same[-1].size else -1)
    return same if sum(m.size for m in same) >= LEAST_COVERED * len(words) else []


@lru_cache(maxsize=100_000)
def notice_in(passage: str) -> tuple[str, int, list[str], list[str]] | None:
    """License, bytes saved, and the words that the notice lacks or has beyond its template; None without a notice."""
    own = _WORDS.findall(passage.lower())
    data = " ".join(own).encode()
    sizes = {name: len(compressor.compress(data)) for name, compressor in _compressors().items()}
    for name in sorted(TEMPLATES, key=lambda n: (sizes[n], n)):
        saved = sizes[""] - sizes[name]
        if saved <= 0:
            return None
        for words in _TEMPLATE_WORDS[name]:
            if same := _aligned(words, own):
                kept = {i for m in same for i in range(m.a, m.a + m.size)}
                used = {i for m in same for i in range(m.b, m.b + m.size)}
                missing = [w for i, w in enumerate(words) if i not in kept]
                if any(c.isdigit() for w in missing for c in w):
                    continue  # another version of the license
                return name, saved, missing, [own[i] for i in range(same[0].b, same[-1].b + same[-1].size) if i not in used]
    return None


@lru_cache(maxsize=20_000)
def _shortened(passage: str, reach: int) -> list[tuple[int, int]]:
    """First word, and the one after the last, of each notice whose template, as a dictionary, shortens the passage."""
    data, own = passage.encode(), passage.split(" ")
    plain = len(_compressors()[""].compress(data))
    savings = sorted(((plain - len(compressor.compress(data)), words) for words, compressor in _templates_by_length()[reach]), reverse=True)
    aligned = [_aligned(words, own) for saved, words in savings if saved > 0]
    return [(same[0].b, same[-1].b + same[-1].size) for same in aligned if same]


def _passages(own: list[str]) -> set[tuple[int, int]]:
    """First word, and the one after the last, of each passage that the wording of some license shortens."""
    found = set()
    for i, word in enumerate(own):
        if _KEYWORD.search(word):
            for reach in _templates_by_length():
                begin = max(0, i - reach)
                found.update((begin + a, begin + b) for a, b in _shortened(" ".join(own[begin:i + reach + 1]), reach))
    return found


def notices_of(text: str) -> list[tuple[int, tuple[str, int, list[str], list[str]]]]:
    """Where each notice of a text begins, and what ``notice_in`` tells of it; of overlapping ones, that which saves most.

    Rights reserved right before a license belong to the copyright line of its header, and are no notice of their own.
    """
    places = list(_WORDS.finditer(text))
    own = [m[0].lower() for m in places]
    found = [(-notice[1], *span, notice) for span in _passages(own) if (notice := notice_in(" ".join(own[slice(*span)])))]
    taken, kept = bytearray(len(own)), []
    for _, begin, end, notice in sorted(found):
        if not any(taken[begin:end]):
            taken[begin:end] = b"\1" * (end - begin)
            kept.append((begin, end, notice))
    kept.sort()
    following = [begin for begin, _, _ in kept[1:]] + [math.inf]
    return [(places[begin].start(), notice) for (begin, end, notice), after in zip(kept, following)
            if notice[0] != "proprietary" or after - end > MOST_ADDED]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = text.as_py()
            if text and _CANDIDATE.search(text):
                line, before = 0, 0
                for at, notice in notices_of(text):
                    line, before = line + text.count("\n", before, at), at
                    rows.append((doc, line, *notice))
        if rows:
            doc, at, name, saved, missing, added = zip(*rows)
            yield pa.record_batch({"doc_id": pa.array(doc, pa.int64()), "line": pa.array(at, pa.int32()), "license": pa.array(name), "bytes_saved": pa.array(saved, pa.int32()),
                                   "words_missing": pa.array(missing, pa.list_(pa.string())), "words_added": pa.array(added, pa.list_(pa.string()))})


def license_notices(docs: DataFrame) -> DataFrame:
    """Each license notice in ``docs (doc_id, text)``, also one wrapped over several lines.

    Returns ``doc_id, line, license, bytes_saved, words_missing,
    words_added``: the line (from 0) is where the notice begins, and the last
    two tell how its wording differs from the usual one.  Null and empty texts
    have none; repeated rows are each reported.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, line int, license string, bytes_saved int, words_missing array<string>, words_added array<string>")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of the whole ``documents`` table."""
    return license_notices(read(spark, data_dir, "documents"))
