"""Licence notices in texts, found by patience alignment with templates.

A stretch of text is aligned with a template on the words that occur once in
each: the longest run of them in the same order are anchors, and what lies
between two anchors is aligned the same way.  The share of the template's words
that found a partner is its coverage.  A text is only aligned where enough of its
words belong to the template, which any stretch with that coverage has.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundwatch.llm.text import text_batches, utf8

WORDS = re.compile(rb"[a-z0-9\x80-\xff]+")


@dataclass(frozen=True)
class Template:
    """A notice of ``license``; ``name`` holds the words that tell it from notices of the same form.

    They have to stand as far apart as in the notice: "GNU Lesser General" is not "GNU General".
    """

    license: str
    text: str
    name: str = ""


TEMPLATES = (
    Template("MIT", "Released under the MIT License.", "mit"),
    Template("MIT", "Licensed under the MIT License.", "mit"),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "apache"),
    Template("GPL", "This work is licensed under the GNU General Public License, version 3.", "gnu general"),
    Template(
        "GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "gnu general",
    ),
    Template("LGPL", "This work is licensed under the GNU Lesser General Public License, version 3.", "lesser"),
    Template("BSD", "Released under the BSD License.", "bsd"),
    Template(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    Template("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mozilla"),
    Template("CC-BY", "Licensed under CC BY 4.0.", "cc by"),
    Template("CC-BY-SA", "Licensed under CC BY-SA 4.0.", "cc sa"),
    Template("CC-BY-NC", "Licensed under CC BY-NC 4.0.", "cc nc"),
    Template("AGPL", "This work is licensed under the GNU Affero General Public License, version 3.", "affero"),
    Template(
        "LGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "lesser general",
    ),
    Template(
        "LGPL",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "gnu library general",
    ),
    Template(
        "AGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "affero general",
    ),
    *(
        Template(
            license,
            f"{title} Public License Version 3 Copyright (C) Free Software Foundation, Inc. Everyone is permitted to copy and "
            "distribute verbatim copies of this license document, but changing it is not allowed.",
            title,
        )
        for license, title in (("GPL", "GNU General"), ("LGPL", "GNU Lesser General"), ("AGPL", "GNU Affero General"))
    ),
    Template("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ Terms and conditions for use, reproduction, and distribution", "apache"),
    Template(
        "MPL-2.0",
        "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates, "
        "contributes to the creation of, or owns Covered Software.",
        "mozilla",
    ),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template("EPL", "This program and the accompanying materials are made available under the terms of the Eclipse Public License", "eclipse"),
    Template(
        "EPL",
        "The accompanying program is provided under the terms of this Eclipse Public License (\"Agreement\"). Any use, reproduction "
        "or distribution of the program constitutes recipient's acceptance of this agreement.",
        "eclipse",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means.",
    ),
    Template("CC0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    Template(
        "CC0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
        "software to the public domain worldwide.",
    ),
    Template(
        "CC0",
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined "
        "below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original work of authorship and/or a database",
    ),
    Template(
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for "
        "any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, "
        "including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    ),
    Template("BSL-1.0", "Distributed under the Boost Software License, Version 1.0.", "boost"),
    Template(
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
        "documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the "
        "Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so",
    ),
)


def _anchors(text: Sequence[int], template: Sequence[int]) -> list[tuple[int, int]]:
    """Places of the words unique to both, the longest series of them that rises in both."""
    once = Counter(text)
    place = {word: i for i, word in enumerate(text) if once[word] == 1}
    once = Counter(template)
    shared = [(place[word], j) for j, word in enumerate(template) if once[word] == 1 and word in place]
    tails: list[int] = []  # smallest last place of a series of each length
    ends: list[int] = []  # which pair that is
    before: list[int] = []
    for n, (i, _) in enumerate(shared):
        at = bisect_left(tails, i)
        before.append(ends[at - 1] if at else -1)
        tails[at:at + 1] = [i]
        ends[at:at + 1] = [n]
    series, n = [], ends[-1] if ends else -1
    while n >= 0:
        series.append(shared[n])
        n = before[n]
    return series[::-1]


def patience_alignment(text: Sequence[int], template: Sequence[int]) -> list[tuple[int, int]]:
    """Places of equal words in both, in rising order."""
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        # Equal words at the edges of a gap belong together even if they recur.
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        found = [(a + i, c + j) for i, j in _anchors(text[a:b], template[c:d])]
        pairs += found
        if found:
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip([(a - 1, c - 1), *found], [*found, (b, d)])]
    return sorted(pairs)


class LicenseScanner:
    """Find the ``templates`` in texts, with at least ``coverage`` of their words."""

    def __init__(self, templates: Sequence[Template], coverage: float):
        words = [WORDS.findall(t.text.lower().encode()) for t in templates]
        self.codes = {word: n for n, word in enumerate(sorted({w for ws in words for w in ws}))}
        self.templates = []
        for template, ws in zip(templates, words):
            codes = [self.codes[w] for w in ws]
            belongs = np.zeros(len(self.codes) + 1, bool)
            belongs[codes] = True
            names = [ws.index(w) for w in WORDS.findall(template.name.lower().encode())]
            self.templates.append((template.license, codes, belongs, names, max(1, int(np.ceil(coverage * len(codes) - 1e-9)))))

    @staticmethod
    def _named(pairs: list[tuple[int, int]], names: list[int]) -> bool:
        """Whether the template's words at ``names`` all found a partner, as far apart as they are."""
        partner = {j: i for i, j in pairs}
        return all(j in partner for j in names) and len({partner[j] - j for j in names}) <= 1

    def __call__(self, text: bytes) -> list[tuple[str, float, int, int]]:
        """License, coverage, first word and end (excluded) of each notice; of overlapping ones the fullest, then the longest."""
        words = WORDS.findall(text.lower())
        codes = np.fromiter(map(self.codes.get, words, repeat(-1)), np.int64, len(words))
        found = []
        for name, template, belongs, names, enough in self.templates:
            reach = len(template) + len(template) // 2
            mine = np.flatnonzero(belongs[codes])
            # Starts from which the reach holds enough of the template's words.
            counts = np.searchsorted(mine, mine + reach) - np.arange(len(mine))
            done = 0
            for start in mine[counts >= enough].tolist():
                if start < done:
                    continue
                pairs = patience_alignment(codes[start:start + reach].tolist(), template)
                if len(pairs) >= enough and self._named(pairs, names):
                    first, done = start + pairs[0][0], start + pairs[-1][0] + 1
                    found.append((len(pairs) / len(template), len(template), first, done, name))
        kept: list[tuple[str, float, int, int]] = []
        for share, _, first, end, name in sorted(found, key=lambda f: (-f[0], -f[1], f[2])):
            if all(end <= k[2] or first >= k[3] for k in kept):
                kept.append((name, share, first, end))
        return sorted(kept, key=lambda k: k[2])


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = TEMPLATES, coverage: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The licence notices of every whole text, one row for each input row.

    Output: the key and ``notices``, an array of ``license``, ``coverage``, and
    ``first_word`` and ``end_word`` (excluded, counting runs of letters and digits
    from 0), in the order of the text.  Null and empty texts have none.
    """
    notice = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("end_word", pa.int64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = LicenseScanner(templates, coverage)
        for batch, texts in text_batches(batches, "_text"):
            found = [[dict(zip(("license", "coverage", "first_word", "end_word"), n)) for n in scan(t)] for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(notice))], names=[key, "notices"])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, notices array<struct<license:string,coverage:double,first_word:long,end_word:long>>"
    return docs.select(F.col(key), utf8(text).alias("_text")).mapInArrow(scanned, schema)
