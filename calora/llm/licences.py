"""Licence notices in texts, found by how well a known wording helps to compress them.

A block around every clue word is compressed alone and with each template as a Zstandard dictionary. The templates
that save the most are compared word by word, best first, and the exact differences decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

# Customary notices by SPDX licence identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"),
    ("GPL-3.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("LGPL-2.1", "under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
CLUE = re.compile(r"(?i:licen[sc]e|permission|endorse|unencumbered|CC0)")
WORD = re.compile(r"\w+(?:\.\d+)*")


def words(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


def _size(text: str, template: str = "") -> int:
    return len(_compressor(template).compress(text.lower().encode()))


@cache
def _compressor(template: str) -> zstandard.ZstdCompressor:
    extra = {"dict_data": zstandard.ZstdCompressionDict(template.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)} if template else {}
    return zstandard.ZstdCompressor(level=3, write_content_size=False, **extra)


def differences(template: list[str], block: list[str]) -> tuple[int, int, list[str]]:
    """Where ``block`` comes closest to ``template`` (first word, end), and the words that differ there: -missing, +added."""
    a, b, size = SequenceMatcher(None, template, block, autojunk=False).find_longest_match()
    if not size:
        return 0, 0, ["-" + w for w in template]
    slack = len(template) // 10
    low, high = max(0, b - a - slack), min(len(block), b - a + len(template) + slack)
    same = [m for m in SequenceMatcher(None, template, block[low:high], autojunk=False).get_matching_blocks() if m.size]
    start, end = same[0].b, same[-1].b + same[-1].size
    changed = ["-" + w for w in template[: same[0].a]]
    for one, two in zip(same, same[1:]):
        changed += ["-" + w for w in template[one.a + one.size : two.a]] + ["+" + w for w in block[low + one.b + one.size : low + two.b]]
    return low + start, low + end, changed + ["-" + w for w in template[same[-1].a + same[-1].size :]]


def notices(text: str, templates: list[tuple[str, str]], tolerance: float) -> list[tuple[str, int, int, str]]:
    """All notices in ``text``, in order: licence, start and end in code points, differing words."""
    reach, found, done = 2 * max((len(t) for _, t in templates), default=0), [], 0
    for clue in [m.start() for m in CLUE.finditer(text)]:
        if clue < done:
            continue
        # The block ends where the next notice may begin, after the longest wording around this clue.
        block, shift = text[max(done, clue - reach) : clue + reach], max(done, clue - reach)
        places = [m.span() for m in WORD.finditer(block)]
        tokens, alone = [block[a:b].lower() for a, b in places], _size(block)
        saved = sorted(((_size(block, wording) - alone, k) for k, (_, wording) in enumerate(templates)))
        best = None
        for gain, k in saved:
            if gain >= 0:
                break
            known = words(templates[k][1])
            start, end, changed = differences(known, tokens)
            numbers = any(w[1:].replace(".", "").isdigit() for w in changed)
            if start < end and len(changed) <= tolerance * len(known) and not numbers:
                first, last = shift + places[start][0], shift + places[end - 1][1]
                if first <= clue < last and (best is None or last - first > best[2] - best[1]):
                    best = templates[k][0], first, last, " ".join(changed)
        if best:
            found.append(best)
            done = best[2]
    return found


def licence_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, tolerance: float = 0.1) -> DataFrame:
    """``docs`` with a last column notices, in place of one of that name: array of (licence, start, end, changed).

    ``templates`` are pairs of a licence's identifier and a wording. A notice may differ from its wording by
    ``tolerance`` of the words, listed in ``changed`` as -missing and +added, but never in a number. Case, punctuation and
    line breaks don't matter. Null and empty texts, and texts without a notice, get an empty array.
    """

    def scan(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("changed", pa.string())]))
        for texts in arrays:
            names = "licence", "start", "end", "changed"
            yield pa.array([[dict(zip(names, n)) for n in notices(t.as_py() or "", templates, tolerance)] for t in texts], kind)

    found = F.arrow_udf(scan, "array<struct<licence string, start bigint, end bigint, changed string>>")
    return docs.drop("notices").withColumn("notices", found("text"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence notices and the distinct licences they name."""
    found = licence_notices(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.selectExpr("doc_id", "cast(size(notices) as bigint) n_notices", "array_join(array_sort(array_distinct(notices.licence)), ',') licences", "notices")
