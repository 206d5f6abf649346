"""Finding license notices in texts.

Overlapping windows of a text, as long as a template, get MinHash bands; a window that shares a
band with a template is a candidate. The number of bands follows from how alike a window over a
true notice must at least be, so that a notice is missed at most once in a thousand. Candidates
are verified by the share of the template's shingles that the text there really contains. So only
places near a shingle of some template need bands.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm.common import read_documents
from ratebook.llm.repeats import RollingHash, sliding_min



def gnu_notices(name: str, version: str) -> tuple[str, ...]:
    """The notices of a license of the GNU family: with later versions, and of one version only."""
    terms = ("This program is free software: you can redistribute it and/or modify it under the "
             f"terms of the GNU {name}")
    return (f"This work is licensed under the GNU {name}, version {version}.",
            f"Licensed under the GNU {name} v{version}.",
            f"{terms} as published by the Free Software Foundation, either version {version} of "
            "the License, or (at your option) any later version.",
            f"{terms} version {version} as published by the Free Software Foundation.")


def creative_commons() -> dict[str, tuple[str, ...]]:
    """The notices of all Creative Commons licenses that ask for attribution."""
    spellings = {"NC": ("NonCommercial", "Non-Commercial"), "SA": ("ShareAlike", "Share Alike"),
                 "ND": ("NoDerivatives", "NoDerivs", "No Derivative Works")}
    notices = {}
    for terms in ("", "SA", "ND", "NC", "NC-SA", "NC-ND"):
        short = f"BY-{terms}".strip("-")
        names = product(*(spellings[term] for term in terms.split("-") if term))
        full = ["-".join(("Creative Commons Attribution", *name)) for name in names]
        for version in ("2.0", "2.5", "3.0", "4.0"):
            notices[f"CC-{short}-{version}"] = (
                f"Licensed under CC {short} {version}.", *(f"{name} {version}" for name in full))
    return notices


# Common notices, by license.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        "the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF "
        "ANY KIND, either express or implied."),
    "GPL-1.0": gnu_notices("General Public License", "1"),
    "GPL-2.0": gnu_notices("General Public License", "2"),
    "GPL-3.0": gnu_notices("General Public License", "3"),
    "LGPL-2.0": (*gnu_notices("Library General Public License", "2"),
                 *gnu_notices("Lesser General Public License", "2")),
    "LGPL-2.1": gnu_notices("Lesser General Public License", "2.1"),
    "LGPL-3.0": gnu_notices("Lesser General Public License", "3"),
    "AGPL-3.0": gnu_notices("Affero General Public License", "3"),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1",),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    "EPL-1.0": ("under the terms of the Eclipse Public License v1.0",),
    "EPL-2.0": ("under the terms of the Eclipse Public License 2.0",
                "under the terms of the Eclipse Public License v2.0",
                "under the terms of the Eclipse Public License v. 2.0"),
    "CDDL-1.0": ("subject to the terms of the Common Development and Distribution License",),
    "EUPL-1.2": ("Licensed under the EUPL, Version 1.2",),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted.",),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely",),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "Artistic-2.0": ("under the terms of the Artistic License 2.0",
                     "under the terms of the Artistic License, version 2.0"),
    "OFL-1.1": ("licensed under the SIL Open Font License, Version 1.1.",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC0-1.0": ("Licensed under CC0 1.0.", "Creative Commons Zero v1.0 Universal",
                "CC0 1.0 Universal Public Domain Dedication"),
    **creative_commons(),
    "BSD": (
        "Licensed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",),
}
TEMPLATES = {name: (*notices, f"SPDX-License-Identifier: {name}")
             for name, notices in TEMPLATES.items()} | {"proprietary": ("All rights reserved.",)}
SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BAND_ROWS = 2
MISS_RATE = 1e-3
WORDS_AT_ONCE = 500_000
WORD = re.compile(r"[^\W_]+")
GAP = np.uint64(xxhash.xxh64_intdigest("\0"))  # stands for a word that no template has

FOUND = ("array<struct<license string, start int, stop int, containment double>>")


@dataclass
class Windows:
    """Templates of one length: ``size`` shingles of ``words`` words, windows every ``step``."""

    words: int
    size: int
    step: int
    bands: int
    keys: dict[int, set[int]] = field(default_factory=dict)  # band key -> templates


def hashed(words: list[str]) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.array([digest(word) for word in words], np.uint64)


def band_keys(shingles: np.ndarray, windows: Windows, band: int) -> np.ndarray:
    """One key for each window: the smallest hashes under the band's permutations, combined."""
    key = np.uint64(band)
    blocks = windows.size // windows.step
    for row in range(BAND_ROWS if windows.size > 1 else 1):
        salt = np.uint64(xxhash.xxh64_intdigest(f"{band} {row}") | 1)
        values = (shingles ^ salt) * salt
        values ^= values >> np.uint64(32)
        if windows.step > 1:
            whole = len(values) // windows.step * windows.step
            values = values[:whole].reshape(-1, windows.step).min(axis=1)
        least = sliding_min(values, blocks) if len(values) >= blocks else values[:0]
        key = (key + least) * np.uint64(0x9E3779B97F4A7C15)
    return np.asarray(key, np.uint64).reshape(-1)


class Scanner:
    """Retrieves and verifies templates in arrays of word hashes."""

    def __init__(self, templates: dict[str, tuple[str, ...]], containment: float) -> None:
        self.containment, self.rolling = containment, RollingHash()
        self.templates: list[tuple[str, np.ndarray]] = []
        self.windows: dict[tuple[int, int], Windows] = {}
        self.known: dict[int, np.ndarray] = {}  # words in a shingle -> shingles of all templates
        for license_name, notices in templates.items():
            for notice in notices:
                words = hashed(WORD.findall(notice.lower()))
                length = min(SHINGLE_WORDS, len(words))
                shingles = self.rolling.windows(words, length)
                step = max(1, len(shingles) // 8)
                size = len(shingles) // step * step
                windows = self.windows.get((length, size))
                if windows is None:
                    # The nearest window is off by half a step at most, and the notice itself may
                    # lack some shingles; this is how alike the two then are.
                    lost = step / 2 / size + (1 - containment) * (size > 4)
                    alike = (1 - lost) / (1 + lost) if step > 1 or size > 4 else 1.0
                    bands = 1 if alike == 1 else math.ceil(
                        math.log(MISS_RATE) / math.log(1 - alike ** BAND_ROWS))
                    windows = self.windows[length, size] = Windows(length, size, step, bands)
                for band in range(windows.bands):
                    for key in band_keys(shingles[:size], windows, band).tolist():
                        windows.keys.setdefault(key, set()).add(len(self.templates))
                self.templates.append((license_name, np.unique(shingles)))
                self.known[length] = np.union1d(self.known.get(length, shingles), shingles)
        self.reach = max(w.words + w.size + 2 * w.step for w in self.windows.values()) + 1

    def places(self, words: np.ndarray) -> np.ndarray:
        """The words within reach of any template's shingle; elsewhere no window can match."""
        change = np.zeros(len(words) + 1, np.int64)
        for length, known in self.known.items():
            if len(words) >= length:
                shingles = self.rolling.windows(words, length)
                at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                there = np.flatnonzero(known[at] == shingles)
                np.add.at(change, np.maximum(there - self.reach, 0), 1)
                np.add.at(change, np.minimum(there + self.reach, len(words)), -1)
        return np.flatnonzero(np.cumsum(change[:-1]))

    def scan(self, words: np.ndarray) -> list[tuple[str, int, int, float]]:
        """License, first word, word after the last, and containment of each notice."""
        places = self.places(words)
        words = words[places]
        words[np.flatnonzero(np.diff(places) > 1)] = GAP
        found: set[tuple] = set()
        for windows in self.windows.values():
            if len(words) < windows.words + windows.size - 1:
                continue
            shingles = self.rolling.windows(words, windows.words)
            known = np.array(sorted(windows.keys), np.uint64)
            for band in range(windows.bands):
                keys = band_keys(shingles, windows, band)
                near = np.searchsorted(known, keys)
                near[near == len(known)] = 0
                for at in np.flatnonzero(known[near] == keys).tolist():
                    first = at * windows.step
                    for template in windows.keys[int(keys[at])]:
                        match = self.verify(shingles, first, windows, template)
                        if match:
                            found.add((template, *match))
        # Neighbouring windows find the same notice, and so do templates with much in common. At
        # each place the match stays whose template has most shingles there and fewest missing.
        def fullness(match: tuple) -> tuple:
            template, _, start, stop, share = match
            return (1 - 2 * share) * len(self.templates[template][1]), stop - start, start, template

        kept, taken = [], bytearray(len(words))
        for match in sorted(found, key=fullness):
            _, _, start, stop, _ = match
            if 2 * taken.count(1, start, stop) <= stop - start:
                taken[start:stop] = b"\1" * (stop - start)
                kept.append(match)
        return sorted(((name, int(places[start]), int(places[stop - 1]) + 1, share)
                       for _, name, start, stop, share in kept), key=lambda match: match[1:])

    def verify(self, shingles: np.ndarray, first: int, windows: Windows,
               template: int) -> tuple | None:
        """The notice around a candidate window, if it contains enough of the template."""
        name, wanted = self.templates[template]
        low = max(0, first - windows.step)
        around = shingles[low:first + windows.size + windows.step]
        there = np.flatnonzero(np.isin(around, wanted))
        share = len(np.unique(around[there])) / len(wanted)
        if share < self.containment:
            return None
        return name, low + int(there[0]), low + int(there[-1]) + windows.words, share


def with_licenses(docs: DataFrame, text_col: str = "text", into: str = "licenses",
                  templates: dict[str, tuple[str, ...]] | None = None,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Add the array ``into`` of license notices found in each text, by position.

    A notice holds at least ``containment`` of a template's five-word shingles (of the whole
    template if it is shorter); case, signs and white space don't count. Where several templates
    match, the fullest match counts. ``start`` and ``stop`` count words of letters and digits. A
    null or empty text has none.
    """
    templates = templates or TEMPLATES

    def scanned(texts: pa.Array) -> pa.Array:
        scanner, rows, waiting, count = Scanner(templates, containment), [], [], 0

        def settle() -> None:
            # Texts are scanned together, with a gap between them.
            sizes = np.array([len(words) + 1 for words in waiting])
            starts = np.cumsum(sizes) - sizes
            found = [[] for _ in waiting]
            joined = np.concatenate([part for words in waiting for part in (words, [GAP])])
            for name, start, stop, share in scanner.scan(joined):
                doc = int(np.searchsorted(starts, start, "right")) - 1
                found[doc].append({"license": name, "start": start - int(starts[doc]),
                                   "stop": stop - int(starts[doc]), "containment": share})
            rows.extend(found)

        for text in texts:
            waiting.append(hashed(WORD.findall((text.as_py() or "").lower())))
            count += len(waiting[-1])
            if count > WORDS_AT_ONCE:
                settle()
                waiting, count = [], 0
        if waiting:
            settle()
        return pa.array(rows, pa.list_(pa.struct([
            ("license", pa.string()), ("start", pa.int32()), ("stop", pa.int32()),
            ("containment", pa.float64())])))

    return docs.withColumn(into, F.arrow_udf(scanned, FOUND).asNondeterministic()(F.col(text_col)))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices of every document."""
    return with_licenses(read_documents(spark, tables_dir).select("doc_id", "text")).drop("text")
