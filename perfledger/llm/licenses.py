"""Licence notices in documents, by the Dice coefficient with known wordings.

Texts are normalised to words of letters and digits.  Passages at any place are
compared with every template as multisets of neighbouring words: twice the
common pairs over all pairs of both.  A coefficient of at least t needs sizes
within a factor of (2 - t) / t, so a template only meets passages of a fitting
size, and only where its own pairs are dense enough.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from perfledger.llm import texts

THRESHOLD = 0.8

_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_CREATIVE_COMMONS_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
_GNU = (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_2 = f"{_BSD} 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
_BSD_3 = f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."

#: Usual wordings of licence notices, by SPDX-like name.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    *((name, f"This work is licensed under the GNU {kind}General Public License, version {version}.") for name, kind, version in _GNU),
    *((name, f"Licensed under the GNU {kind}General Public License v{version}.") for name, kind, version in _GNU),
    *((name, f"This {'library' if name == 'LGPL-2.1' else 'program'} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.") for name, kind, version in _GNU),
    *((name, f"{start} under the GNU {kind}General Public License.") for name, kind in (("GPL", ""), ("LGPL", "Lesser "), ("AGPL", "Affero ")) for start in ("Licensed", "This work is licensed")),
    ("BSD", _BSD),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", _BSD_3),
    *((f"BSD-{n}-Clause", f"Licensed under the BSD {n}-Clause License.") for n in (2, 3)),
    ("BSD", "Released under the BSD License."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((f"MPL-{version}", f"Licensed under the Mozilla Public License{words} {version}.") for version in ("1.1", "2.0") for words in ("", ", version")),
    *((f"CC-{short}-{version}", f"Licensed under CC {short} {version}.") for short in _CREATIVE_COMMONS for version in _CREATIVE_COMMONS_VERSIONS),
    *((f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {kind} {version} {area} License.") for short, kind in _CREATIVE_COMMONS.items() for version, area in _CREATIVE_COMMONS_VERSIONS.items()),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("proprietary", "All rights reserved."),
)

#: A line that names its licences, and the names in it; what follows WITH is an exception, not a licence.
IDENTIFIER = "SPDX-License-Identifier:"
_NAMED = re.compile(IDENTIFIER + r"[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)")
_EXCEPTION = re.compile(r"[ \t]WITH[ \t]+[\w.+-]+")
_NAME = re.compile(r"\b(?!(?:AND|OR)\b)\w[\w.+-]*(?<!\.)")

#: The word that turns a notice into its contrary.
DENIAL = "not"

FOUND = ArrayType(StructType([StructField("license", StringType()), StructField("similarity", DoubleType()), StructField("passages", LongType())]))


def dice(a: Counter, b: Counter) -> float:
    """Twice the common items over all items of both; two empty sides are unlike."""
    total = a.total() + b.total()
    return 2 * (a & b).total() / total if total else 0.0


@cache
def _templates() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of words in templates, sorted, how often each template (a row) has them, and its denials."""
    words = texts.plain_words(pa.array([text for _, text in TEMPLATES]))
    pairs = [texts.windows(words.hashes[a:b], 2) for a, b in zip(words.first[:-1], words.first[1:])]
    known = np.unique(np.concatenate(pairs))
    return known, np.stack([np.bincount(np.searchsorted(known, p), minlength=len(known)) for p in pairs]), np.diff(_denials(words)[words.first])


def _denials(words: texts.Words) -> np.ndarray:
    """How many words before each place, and before the end, deny."""
    return np.append(0, np.cumsum(words.hashes == texts.plain_words(pa.array([DENIAL])).hashes[0]))


def _alike(at: np.ndarray, pair: np.ndarray, text_of: np.ndarray, times: np.ndarray, threshold: float) -> list[np.ndarray]:
    """The passage from each place ``at`` that is most like a template, if it is enough so.

    ``at`` has the places of the template's pairs; the best passage begins and
    ends with one.  Returns the common pairs, the coefficient, the first and
    the last place.
    """
    size = int(times.sum())
    least = max(1, math.ceil(threshold * size / (2 - threshold) - 1e-9))
    widest = math.floor((2 - threshold) * size / threshold + 1e-9)
    start = np.arange(max(0, len(at) - least + 1))
    last = start + least - 1
    start = start[(at[last] - at[start] < widest) & (text_of[last] == text_of[start])]
    if not len(start):
        return [start] * 4
    # A pair counts as common unless the passage has it as often as the template before.
    order = np.argsort(pair, kind="stable")
    group = np.searchsorted(pair[order], pair[order])
    place, allowed = np.arange(len(order)), times[pair[order]]
    full = np.full(len(order), -1)
    full[order] = np.where(place - group >= allowed, order[np.maximum(place - allowed, 0)], -1)
    common, shared, best, end = np.zeros((4, len(start)))
    for k in range(widest):
        to = np.minimum(start + k, len(at) - 1)
        length = at[to] - at[start] + 1
        inside = (start + k < len(at)) & (text_of[to] == text_of[start]) & (length <= widest)
        if not inside.any():
            break
        common += inside & (full[to] < start)
        alike = np.where(inside, 2 * common / (length + size), 0)
        better = alike > best
        best, shared, end = np.where(better, alike, best), np.where(better, common, shared), np.where(better, at[to], end)
    enough = best >= threshold
    return [shared[enough].astype(int), best[enough], at[start[enough]], end[enough].astype(int)]


def _found(column: pa.Array, threshold: float) -> list[list[dict]]:
    words = texts.plain_words(column)
    known, templates, template_denials = _templates()
    denials = _denials(words)
    pairs = texts.windows(words.hashes, 2)
    pair = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
    at = np.flatnonzero(known[pair] == pairs)
    text_of = np.searchsorted(words.first, at, "right") - 1
    inside = at + 1 < words.first[text_of + 1]
    at, text_of = at[inside], text_of[inside]
    pair = pair[at]
    passages = []
    for (name, _), times, expected in zip(TEMPLATES, templates, template_denials.tolist()):
        own = times[pair] > 0
        passages += [(*x, name, expected) for x in zip(*(x.tolist() for x in _alike(at[own], pair[own], text_of[own], times, threshold)))]
    out: list[dict[str, dict]] = [{} for _ in range(len(column))]
    taken = np.zeros(len(pairs), bool)

    def add(text: int, name: str, similarity: float) -> None:
        old = out[text].get(name, {"similarity": 0.0, "passages": 0})
        out[text][name] = {"license": name, "similarity": max(similarity, old["similarity"]), "passages": old["passages"] + 1}

    for _, similarity, a, b, name, expected in sorted(passages, reverse=True):
        if not taken[a : b + 1].any():
            taken[a : b + 1] = True
            text = int(np.searchsorted(words.first, a, "right")) - 1
            if denials[b + 2] - denials[max(a - 1, words.first[text])] <= expected:
                add(text, name, similarity)
    for text in np.flatnonzero(pc.fill_null(pc.match_substring(column, IDENTIFIER), False).to_numpy(zero_copy_only=False)).tolist():
        for named in _NAMED.findall(column[text].as_py()):
            for name in _NAME.findall(_EXCEPTION.sub("", named)):
                add(text, name, 1.0)
    return [list(x.values()) for x in out]


def scan_licenses(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """A row for every document and licence that a passage of the text is worded like.

    Returns ``doc_id``, ``license``, the highest ``similarity`` and the number
    of ``passages``.  Passages do not overlap; where several
    templates fit, the one with most pairs in common counts, then the most similar one.
    A passage that says "not" where its template does not, in it or just before it, is no notice.
    Licences named by an SPDX line are reported as written there.  Null and empty texts give no rows, repeated
    rows give theirs each.
    """
    kind = pa.list_(pa.struct([("license", pa.string()), ("similarity", pa.float64()), ("passages", pa.int64())]))
    marked = texts.annotate(docs, "found", FOUND, lambda column: pa.array(_found(column, threshold), kind), ["doc_id"])
    return marked.select("doc_id", F.inline("found"))
