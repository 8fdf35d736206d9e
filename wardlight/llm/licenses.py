"""License notices in documents, found by conditional compression.

A stretch of text around a word that licenses use is compressed twice: alone, and with a license's wording as a
raw dictionary.  The more bytes the dictionary saves, the more of that wording the stretch holds.  The licenses
are ranked by this share, and the first one whose wording stands in the text almost word for word is reported,
with the exact differences.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from wardlight.llm.corpus import corpus_table
from wardlight.llm.decontamination import closest_passage

_GNU = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
        ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
_CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                     ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]

#: Wordings by SPDX identifier: usual notices, and the full text where it is short.
WORDINGS = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    *((license_id, f"This work is licensed under the GNU {name} Public License, version {version}") for license_id, name, version in _GNU),
    *((license_id, f"Licensed under the GNU {name} Public License v{version}{end}") for license_id, name, version in _GNU
      for end in (("",) if "." in version else ("", ".0"))),
    *((license_id, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
                   f"Public License as published by the Free Software Foundation, either version {version} of the License")
      for license_id, name, version in _GNU),
    *(("GPL-2.0", f"This program is free software; you can redistribute it and/or modify it under the terms of {terms} as "
                  "published by the Free Software Foundation")
      for terms in ("version 2 of the GNU General Public License", "the GNU General Public License version 2")),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    *((f"EPL-{version}", f"This program and the accompanying materials are made available under the terms of the Eclipse Public "
                         f"License v{version}") for version in ("1.0", "2.0")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *((f"CC-{short}-{version}", f"Licensed under CC {short} {version}") for short, _ in _CREATIVE_COMMONS for version in ("3.0", "4.0")),
    *((f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License")
      for short, name in _CREATIVE_COMMONS for version, scope in (("3.0", "Unported"), ("4.0", "International"))),
    ("proprietary", "All rights reserved"),
]
WORDINGS += [(license_id, f"SPDX-License-Identifier: {license_id}") for license_id in (
    *dict.fromkeys(known for known, _ in WORDINGS if known != "proprietary"), "BSD-3-Clause", "BSD-4-Clause")]

#: Clauses that make another license of one with the same opening words, looked for up to the disclaimer.
CLAUSES = {"BSD-2-Clause": [("BSD-4-Clause", re.compile(r"advertising\s+materials", re.IGNORECASE)),
                            ("BSD-3-Clause", re.compile(r"neither\s+the\s+names?\b|may\s+not\s+be\s+used\s+to\s+endorse", re.IGNORECASE))]}
_DISCLAIMER = re.compile(r"this\s+software\s+is\s+provided", re.IGNORECASE)
_CLAUSE_CHARS = 2_000
_DENIED = re.compile(r"\b(?:not|never|no\s+longer|nor)\s+(?:\w+\s+){0,3}$", re.IGNORECASE)
TOLERANCE = 0.1  # differing words as a share of the wording's
LEAST_SAVED = 0.1
_HINT = re.compile(r"licen[cs]|rights\s+reserved|permission\s+(?:is|to)|redistribution|free\s+software|public\s+domain|waived\s+all",
                   re.IGNORECASE)
# Words that tell one license from another of nearly the same wording, one group for each meaning.
_NAMING = re.compile(r"\b(?:(gnu library)|(lesser)|(affero)|(nc|non ?commercial)|(sa|share ?alike)|(nd|no ?deriv\w*)|(mozilla)|(apache)|(eclipse))\b")
_WORD = re.compile(r"\w+")


class LicenseScanner:
    """Finds known license wordings in texts."""

    def __init__(self, wordings: list[tuple[str, str]]):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.wordings = []
        for license_id, wording in wordings:
            known = zstandard.ZstdCompressionDict(wording.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            helped = zstandard.ZstdCompressor(level=3, dict_data=known)
            words = _WORD.findall(wording.lower())
            block = " ".join(words).encode()
            # What the dictionary saves on its own wording is the most it can save.
            self.wordings.append((license_id, words, helped, self._saved(block, helped)))

    def _saved(self, block: bytes, helped: zstandard.ZstdCompressor) -> int:
        return len(self.plain.compress(block)) - len(helped.compress(block))

    def scan(self, text: str | None) -> list[tuple[str, int, int, float, list[str]]]:
        """(license, start, end, saved share, differences) of each notice; places count code points."""
        if not text or not _HINT.search(text):
            return []
        places = [m.span() for m in _WORD.finditer(text)]
        starts = np.array([start for start, _ in places])
        found, end, seen = [], 0, {}
        for hint in _HINT.finditer(text):
            if hint.start() < end or not places:
                continue
            at = max(int(np.searchsorted(starts, hint.start(), side="right")) - 1, 0)
            if best := self._best(text, places, at, end, seen):
                license_id, start, end, *rest = best
                if not _DENIED.search(text[max(0, start - 60):start]):
                    found.append((_by_clauses(license_id, text, end), start, end, *rest))
        return found

    def _best(self, text: str, places: list, at: int, done: int, seen: dict) -> tuple | None:
        ranked = []
        for number, (_, words, helped, most) in enumerate(self.wordings):
            first = max(0, at - len(words))
            while places[first][0] < done:
                first += 1
            window = [text[a:b].lower() for a, b in places[first:at + len(words) + 1]]
            block = " ".join(window).encode("utf-8", "replace")
            if (number, block) not in seen:
                seen[number, block] = self._saved(block, helped) / most
            ranked.append((seen[number, block], len(words), number, first, window))
        for saved, _, number, first, window in sorted(ranked, key=lambda r: (-r[0], -r[1], r[2])):
            if saved < LEAST_SAVED:
                return None
            license_id, words, *_ = self.wordings[number]
            codes = {w: i for i, w in enumerate(dict.fromkeys(words))}
            edits, start, end = closest_passage(np.array([codes[w] for w in words]), np.array([codes.get(w, -1) for w in window]))
            if edits > TOLERANCE * len(words) or start == end:
                continue
            differences = wording_differences(words, window[start:end])
            # A changed number is another version, so another license; so is a word that names one.
            if not any(re.search(r"\d", d) for d in differences) and _named(words) == _named(window[start:end]):
                return license_id, places[first + start][0], places[first + end - 1][1], min(saved, 1.0), differences
        return None


def _by_clauses(license_id: str, text: str, end: int) -> str:
    """The license that the clauses after its opening words tell."""
    following = text[end:end + _CLAUSE_CHARS]
    disclaimer = _DISCLAIMER.search(following)
    clauses = following[:disclaimer.start()] if disclaimer else following
    return next((other for other, clause in CLAUSES.get(license_id, ()) if clause.search(clauses)), license_id)


def _named(words: list[str]) -> set[int | None]:
    return {m.lastindex for m in _NAMING.finditer(" ".join(words))}


def wording_differences(wording: list[str], found: list[str]) -> list[str]:
    """Words missing (``-word``) and added (``+word``) in ``found``, in order."""
    changes = SequenceMatcher(None, wording, found, autojunk=False).get_opcodes()
    return [sign + w for kind, a, b, c, d in changes if kind != "equal"
            for sign, part in (("-", wording[a:b]), ("+", found[c:d])) for w in part]


def license_notices(docs: DataFrame, wordings: list[tuple[str, str]] | None = None) -> DataFrame:
    """License notices in ``docs``, one row each: doc_id, license, start, end, saved, differences.

    ``saved`` is the share of the wording that the dictionary recognised, ``differences`` lists words missing and added.
    Notices do not overlap, and a text that says it is not under a license gives none for it.  Null and empty texts have none; repeated rows give repeated notices.
    """
    wordings = WORDINGS if wordings is None else wordings
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.string())]
    names = ["doc_id", "license", "start", "end", "saved", "differences"]

    def run(batches):
        scanner = LicenseScanner(wordings)
        for batch in batches:
            rows = [(doc_id, *notice) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    for notice in scanner.scan(text)]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, license string, start long, end long, saved double, differences array<string>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents of ``folder``."""
    return license_notices(corpus_table(spark, folder))
