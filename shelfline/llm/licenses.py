"""Licence notices in whole texts.

Winnowing picks a few word triples of every template for an inverted index.
A document's triples are looked up in it; each hit names a template and the
place where it would begin. Only there is the template aligned with the text,
within a band around that place, which tells how much of it is present and
where it stands.
"""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.sql import DataFrame

from shelfline.llm.tokens import rows_of

#: What the BSD licences share; the clause between the two parts tells them apart.
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. ")
_BSD_DISCLAIMER = "This software is provided by the copyright holders and contributors \"as is\""

#: The six Creative Commons licences, and how their versions are named.
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_VERSIONS = {"3.0": "Unported", "4.0": "International"}
#: Licences that are often given by name alone.
_NAMED = {"MIT": "MIT", "ISC": "ISC", "BSD-2-Clause": "BSD 2-Clause", "BSD-3-Clause": "BSD 3-Clause", "Apache-2.0": "Apache 2.0",
          "MPL-2.0": "MPL 2.0", "GPL-2.0": "GPL 2.0", "GPL-3.0": "GPL 3.0", "LGPL-2.1": "LGPL 2.1", "LGPL-3.0": "LGPL 3.0",
          "AGPL-3.0": "AGPL 3.0"}

#: Notices by SPDX identifier, as their publishers word them.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the "
                "License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of "
                 "the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", _BSD_CONDITIONS + "Neither the name of the copyright holder nor the names of its contributors may "
                     "be used to endorse or promote products derived from this software without specific prior written "
                     "permission. " + _BSD_DISCLAIMER),
    ("Unlicense", "Released under the Unlicense."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *((f"CC-{code}-{version}", text) for code, name in _CREATIVE_COMMONS.items() for version, kind in _VERSIONS.items() for text in (
        f"This work is licensed under a Creative Commons {name} {version} {kind} License.", f"Licensed under CC {code} {version}.",
        f"SPDX-License-Identifier: CC-{code}-{version}")),
    *((spdx, text) for spdx, name in _NAMED.items() for text in (
        f"Licensed under the {name} License.", f"SPDX-License-Identifier: {spdx}")),
    ("Unlicense", "SPDX-License-Identifier: Unlicense"),
)
#: Words that tell licences apart. A passage has to hold exactly those of the notice.
TELLING = {"nc", "nd", "sa", "noncommercial", "noderivatives", "noderivs", "sharealike", "lesser", "affero"}
DIGITS = set("0123456789")
#: Shorter notices have to be there in full.
SHORT_NOTICE = 10

WORD = re.compile(r"\w+")
GRAM = 3
WINNOW = 3
BAND = 4
MIN_COVERAGE = 0.8
MATCH_SCHEMA = ("doc_id long, license string, template int, matched_words int, template_words int, "
                "coverage double, start_char long, end_char long, matched_text string")


def scan_licenses(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per licence notice found in a whole text.

    ``template`` is the notice's place in ``notices``, ``coverage`` the share
    of its words that the aligned passage holds, and the span counts code
    points from 0, its end exclusive. Where two notices match overlapping
    passages, the one with more matched words stays. Null and empty texts give
    no row; other columns are ignored.
    """
    import pyarrow as pa

    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("template", pa.int32()),
                        ("matched_words", pa.int32()), ("template_words", pa.int32()), ("coverage", pa.float64()),
                        ("start_char", pa.int64()), ("end_char", pa.int64()), ("matched_text", pa.string())])

    def scan(batches):
        index = notice_index(notices)
        for batch in batches:
            found = [(doc_id, notices[t][0], t, matched, words, matched / words, start, end, text[start:end])
                     for text, doc_id in rows_of([batch], "text", "doc_id") if text
                     for t, matched, words, start, end in index.matches(text, min_coverage)]
            yield pa.RecordBatch.from_pydict(
                {name: [row[i] for row in found] for i, name in enumerate(schema.names)}, schema)

    return documents.select("text", "doc_id").mapInArrow(scan, MATCH_SCHEMA)


@lru_cache(maxsize=8)
def notice_index(notices: tuple[tuple[str, str], ...]) -> NoticeIndex:
    return NoticeIndex([text for _, text in notices])


class NoticeIndex:
    """Winnowed word triples of the templates, each with its places."""

    def __init__(self, templates: list[str]) -> None:
        import numpy as np

        split = [[word.lower() for word in WORD.findall(text)] for text in templates]
        self.numbers = {word: i + 1 for i, word in enumerate(sorted(TELLING.union(DIGITS, *split)))}
        self.telling, self.digits = ({self.numbers[word] for word in words} for words in (TELLING, DIGITS))
        self.base = len(self.numbers) + 1
        self.templates = [[self.numbers[word] for word in words] for words in split]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for template, numbers in enumerate(self.templates):
            grams = self.grams(np.array(numbers, dtype=np.int64))
            for at in winnowed(grams.tolist()):
                self.places.setdefault(int(grams[at]), []).append((template, at))
        self.keys = np.array(sorted(self.places), dtype=np.int64)

    def grams(self, numbers):
        """Each word triple as one number, without collisions."""
        return (numbers[:-2] * self.base + numbers[1:-1]) * self.base + numbers[2:]

    def same_licence(self, notice: list[int], passage: list[int]) -> bool:
        """Whether both hold the same telling words; digits count if the notice has a version."""
        telling = self.telling | self.digits if self.digits.intersection(notice) else self.telling
        return [word for word in notice if word in telling] == [word for word in passage if word in telling]

    def matches(self, text: str, min_coverage: float) -> list[tuple[int, int, int, int, int]]:
        """(template, matched words, template words, start, end) per notice found."""
        import numpy as np

        number = self.numbers.get
        numbers = np.array([number(word.lower(), 0) for word in WORD.findall(text)], dtype=np.int64)
        if len(numbers) < GRAM:
            return []
        grams = self.grams(numbers)
        slots = np.searchsorted(self.keys, grams)
        slots[slots == len(self.keys)] = 0
        hits = np.flatnonzero(self.keys[slots] == grams)
        if not len(hits):
            return []
        begins = sorted({(template, int(hit) - at) for hit in hits for template, at in self.places[int(grams[hit])]})
        found, last = [], None
        for template, begin in begins:
            words = self.templates[template]
            band = min(BAND, len(words) - 1)
            if last and last[0] == template and begin - last[1] <= band:
                continue
            last = (template, begin)
            aligned = align(words, numbers, begin, band)
            least = min_coverage * len(words) if len(words) >= SHORT_NOTICE else len(words)
            if aligned and aligned[0] >= least and self.same_licence(words, numbers[aligned[1]:aligned[2]].tolist()):
                found.append((template, *aligned))
        kept: list[tuple[int, int, int, int]] = []
        for template, matched, first, end in sorted(found, key=lambda x: (-x[1], len(self.templates[x[0]]), x[2], x[0])):
            if all(end <= other[2] or first >= other[3] for other in kept):
                kept.append((template, matched, first, end))
        if not kept:
            return []
        spans = [match.span() for match in WORD.finditer(text)]
        return [(template, matched, len(self.templates[template]), spans[first][0], spans[end - 1][1])
                for template, matched, first, end in sorted(kept, key=lambda x: x[2])]


def winnowed(grams: list[int]) -> list[int]:
    """Places of the smallest hash in every window of ``WINNOW`` neighbouring triples."""
    hashes = [(gram * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF for gram in grams]
    windows = range(max(1, len(grams) - WINNOW + 1)) if grams else range(0)
    return sorted({min(range(w, min(w + WINNOW, len(grams))), key=lambda i: (hashes[i], -i)) for w in windows})


def align(template: list[int], numbers, begin: int, band: int = BAND) -> tuple[int, int, int] | None:
    """Longest common word sequence of the template and the text around ``begin``.

    Template word i may only meet text words within ``band`` of ``begin + i``.
    Returns its length with the first and the end place in the text.
    """
    low, high = begin - band, begin + band
    best: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for at in range(max(0, low + i), min(len(numbers), high + i + 1)):
            choice = max(best.get(at, (0, 0, 0)), row.get(at - 1, (0, 0, 0)))
            if numbers[at] == word:
                length, first, _ = best.get(at - 1, (0, 0, 0))
                choice = max(choice, (length + 1, first if length else at, at + 1))
            row[at] = choice
        best = row
    found = max(best.values(), default=(0, 0, 0))
    return found if found[0] else None
