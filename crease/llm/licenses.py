"""Find licence notices in documents.

A multinomial logistic regression over word n-grams reads every paragraph that
holds an n-gram of a licence. It names the licence family, ``other`` for a licence
outside the list, or none. It learns from the notices below, cut and mixed with
ordinary paragraphs of the corpus. A family counts only if the paragraph also holds
most of one of its notices; if not, the paragraph is of an ``other`` licence at most.
A paragraph may be wrapped: lines are also read together with those after them, up to
a line without words.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from crease.llm.arrays import map_texts
from crease.llm.sampling import hash_sample

# Identifiers of each family, as source files state them.
IDENTIFIERS = {
    "Apache-2.0": ["Apache-2.0"],
    "MIT": ["MIT"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "GPL": ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"],
    "LGPL": ["LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "AGPL": ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"],
    "MPL-2.0": ["MPL-2.0"],
    "CC-BY": ["CC-BY-3.0", "CC-BY-4.0"],
    "CC-BY-SA": ["CC-BY-SA-3.0", "CC-BY-SA-4.0"],
    "CC-BY-ND": ["CC-BY-ND-4.0"],
    "CC-BY-NC": ["CC-BY-NC-4.0"],
    "CC-BY-NC-SA": ["CC-BY-NC-SA-4.0"],
    "CC-BY-NC-ND": ["CC-BY-NC-ND-4.0"],
    "CC0": ["CC0-1.0"],
    "Unlicense": ["Unlicense"],
}
# Names of the Creative Commons licences that differ in their terms.
CREATIVE_COMMONS = {
    "CC-BY": "Attribution",
    "CC-BY-SA": "Attribution-ShareAlike",
    "CC-BY-ND": "Attribution-NoDerivatives",
    "CC-BY-NC": "Attribution-NonCommercial",
    "CC-BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Sentences that licences ask for, or that name them, by family.
SENTENCES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
        "The software is provided \"as is\", without warranty of any kind, express or implied, including but not "
        "limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.",
    ],
    "BSD": [
        "Licensed under the BSD License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "This software is provided by the copyright holders and contributors \"as is\" and any express or implied "
        "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
        "particular purpose are disclaimed.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
NOTICES = {
    family: [
        *SENTENCES.get(family, []),
        *([f"Licensed under {family.replace('-', ' ', 1)} 4.0.",
           f"This work is licensed under a Creative Commons {CREATIVE_COMMONS[family]} 4.0 International License."]
          if family in CREATIVE_COMMONS else []),
        *[f"SPDX-License-Identifier: {i}" for i in identifiers],
    ]
    for family, identifiers in IDENTIFIERS.items()
}
# How licences outside the list are named; {} stands for the name, which may be any words.
OTHER_SENTENCES = [
    "Licensed under the {} License.",
    "Licensed under the {} Public License, version 2.0.",
    "Released under the {} License.",
    "This work is licensed under the {} License, version 1.0.",
    "This program is distributed under the terms of the {} License.",
    "This software is subject to the terms of the {} Public License.",
    "Use of this software is governed by the {} license that can be found in the LICENSE file.",
    "You should have received a copy of the {} License along with this software.",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice of {} appear in all copies.",
    "SPDX-License-Identifier: {}",
    "Licensed under the Apache License, Version 1.1.",
]
OTHER_NAMES = [
    "Eclipse", "Artistic", "Boost Software", "European Union", "Open Font", "Academic Free", "Common Development",
    "Microsoft", "zlib", "ISC", "Python Software Foundation", "Open Database",
]
OTHER = "other"
FAMILIES = [None, OTHER, *NOTICES]
# Documents whose paragraphs teach the model what isn't a licence, and about how many of those are taken.
SAMPLE_DOCS, SAMPLE_PARAGRAPHS = 300, 3000
LEAST_PROBABILITY = 0.5
# No notice confirms a licence outside the list, so it must be surer.
LEAST_OTHER = 0.9
LEAST_LIKENESS = 0.7
# An n-gram found in a larger share of ordinary paragraphs doesn't hint at a licence by itself.
COMMON_SHARE = 0.002
WORD = re.compile(r"\w+")
LICENCE_WORDS = {"license", "licence"}
# Comment marks that are words; others aren't read anyway.
COMMENT_WORD = re.compile(r"^\s*(?:dnl|rem)\b", re.I | re.M)


def word_grams(words: list[str]) -> set[tuple[str, ...]]:
    """Pairs and triples of words, and words that name a licence."""
    return {*zip(words, words[1:]), *zip(words, words[1:], words[2:]), *((w,) for w in LICENCE_WORDS.intersection(words))}


def grams(text: str) -> set[tuple[str, ...]]:
    """The n-grams of a text's words in lower case."""
    return word_grams(WORD.findall(text.lower()))


TEMPLATES = [(family, frozenset(grams(n))) for family, notices in NOTICES.items() for n in notices]
# Lines are joined up to so many words: the longest notice, and as many between its words.
MOST_JOINED_WORDS = 2 * max(len(WORD.findall(n)) for notices in NOTICES.values() for n in notices)


def template_likeness(found: set, family: str | None = None) -> float:
    """The largest share of one of the family's notices, or of any, that a set of n-grams holds."""
    return max(len(found & notice) / len(notice) for f, notice in TEMPLATES if family in (None, f))


@dataclass
class LicenceModel:
    """Weights by n-gram and family, the first of which is none; ``telling`` n-grams are rare in ordinary text."""

    places: dict[tuple[str, ...], int]
    telling: set[tuple[str, ...]]
    weights: np.ndarray
    bias: np.ndarray
    heat: float = 1.0

    def probabilities(self, rows: list[int]) -> np.ndarray:
        z = (self.weights[rows].sum(axis=0) / np.sqrt(max(1, len(rows))) + self.bias) / self.heat
        e = np.exp(z - z.max())
        return e / e.sum()

    def scan(self, paragraph: str) -> tuple[str, float, float] | None:
        """Family, probability and likeness to its notice, if the paragraph holds one."""
        return self._scan_grams(self.places.keys() & grams(paragraph))

    def _scan_grams(self, known: set) -> tuple[str, float, float] | None:
        if known.isdisjoint(self.telling):
            return None
        p = self.probabilities([self.places[g] for g in known])
        best = int(p.argmax())
        if not best or p[best] < LEAST_PROBABILITY:
            return None
        if best > 1 and (like := template_likeness(known, FAMILIES[best])) >= LEAST_LIKENESS:
            return FAMILIES[best], float(p[best]), like
        # It may read like a licence, but holds no notice of a known one.
        return (OTHER, float(1 - p[0]), template_likeness(known)) if 1 - p[0] >= LEAST_OTHER else None

    def scan_text(self, text: str) -> list[tuple[int, str, float, float]]:
        """Notices of a text: number of the line where each begins, family, probability and likeness."""
        lines = COMMENT_WORD.sub("", text).split("\n")
        found, first, sizes, known, last = [], 0, [], [], []
        for number, line in enumerate([*lines, ""]):
            words = WORD.findall(line.lower())
            if words:
                # With the n-grams that begin in the line before.
                joined = [*last, *words]
                known.append(self.places.keys() & word_grams(joined))
                sizes.append(len(words))
                last = joined[-2:]
                continue
            if not self.telling.isdisjoint(chain.from_iterable(known)):
                found += [(first + i, *s) for i, *s in self._scan_lines(sizes, known)]
            first, sizes, known, last = number + 1, [], [], []
        return found

    def _scan_lines(self, sizes: list[int], known: list[set]) -> list[tuple[int, str, float, float]]:
        """The likest notices in lines that follow each other; each line is part of one at most.

        Lines beside the notice of a known family belong to it, not to an ``other`` licence.
        """
        scanned = []
        for first in range(len(known)):
            held, size = set(), 0
            for end in range(first, len(known)):
                size += sizes[end]
                if end > first and size > MOST_JOINED_WORDS:
                    break
                # Lines without a known n-gram at either end add nothing.
                if not known[first]:
                    break
                if known[end]:
                    held |= known[end]
                    if seen := self._scan_grams(held):
                        scanned.append((seen[0] == OTHER, -seen[2], end - first, first, seen))
        taken, found = set(), []
        for other, _, more, first, seen in sorted(scanned):
            if other and found and found[0][1] != OTHER:
                break
            if taken.isdisjoint(range(first, first + more + 1)):
                taken.update(range(first, first + more + 1))
                found.append((first, *seen))
        return sorted(found)


def fit(ordinary: list[str], seed: int = 3) -> LicenceModel:
    """Fit to cut notices and ordinary paragraphs; a fifth of them sets how sure the probabilities are."""
    numbers = np.random.default_rng(seed)
    others = [s.format(n) for s in OTHER_SENTENCES for n in OTHER_NAMES]
    notices = {OTHER: others, **NOTICES}
    # Names of other licences are no features, so that new names read like those.
    unnamed = [part for s in OTHER_SENTENCES for part in s.split("{}")]
    learned = set().union(*map(grams, unnamed), *(n for _, n in TEMPLATES))
    places = {g: i for i, g in enumerate(sorted(learned))}
    usual = [places.keys() & grams(text) for text in ordinary]
    usual = [found for found in usual if not found or template_likeness(found) < LEAST_LIKENESS]
    uses = Counter(chain.from_iterable(usual))
    telling = {g for g in places if uses[g] <= COMMON_SHARE * len(ordinary)}
    examples, labels = [], []

    def add(found: set, label: int) -> None:
        examples.append([places[g] for g in found])
        labels.append(label)

    def known(text: str) -> set:
        return places.keys() & grams(text)

    vocabulary = WORD.findall(" ".join(n for ns in SENTENCES.values() for n in ns).lower())
    for label, family in enumerate(FAMILIES):
        for notice in notices.get(family, []):
            words = notice.split()
            for _ in range(8 if family == OTHER else 40):
                cut = [w for w in words if numbers.random() > 0.08]
                around = ordinary[int(numbers.integers(len(ordinary)))].split()[:20] if ordinary else []
                add(known(" ".join([*around, *cut] if numbers.random() < 0.5 else cut)), label)
    for found in usual:
        add(found, 0)
    # Words of notices in no order, and short pieces, aren't notices either; nor is what is licensed by no licence.
    for _ in range(600):
        add(known("licensed under the"), 0)
        add(known(" ".join(numbers.choice(vocabulary, 12))), 0)
        start = int(numbers.integers(len(vocabulary) - 4))
        add(known(" ".join(vocabulary[start:start + 3])), 0)

    x = np.zeros((len(examples), len(places)), np.float32)
    for i, rows in enumerate(examples):
        x[i, rows] = 1 / np.sqrt(max(1, len(rows)))
    y = np.eye(len(FAMILIES), dtype=np.float32)[labels]
    order = numbers.permutation(len(x))
    kept, fitted = order[: len(x) // 5], order[len(x) // 5:]
    weights, bias = np.zeros((len(places), len(FAMILIES)), np.float32), np.zeros(len(FAMILIES), np.float32)
    a, b = x[fitted], y[fitted]
    for _ in range(300):
        z = a @ weights + bias
        p = np.exp(z - z.max(axis=1, keepdims=True))
        error = (p / p.sum(axis=1, keepdims=True) - b) / len(a)
        weights -= 20 * (a.T @ error + 1e-6 * weights)
        bias -= 20 * error.sum(axis=0)

    z = x[kept] @ weights + bias

    def loss(heat: float) -> float:
        p = np.exp((z - z.max(axis=1, keepdims=True)) / heat)
        return -float(np.log((p / p.sum(axis=1, keepdims=True))[y[kept] > 0] + 1e-12).mean())

    return LicenceModel(places, telling, weights, bias, min(np.geomspace(0.2, 5, 30), key=loss))


def sample_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[str]:
    """Paragraphs of a bounded sample of documents, chosen by a hash of their ids."""
    lines = hash_sample(docs.select(id_col, text_col), SAMPLE_DOCS, id_col).select(
        F.explode(F.split(text_col, "\n")).alias("line")
    ).where("length(trim(line)) > 0")
    return sorted(r[0] for r in hash_sample(lines.distinct(), SAMPLE_PARAGRAPHS, "line").collect())


def scan_licenses(docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every document.

    Returns the id, ``licenses`` (distinct families, sorted; ``other`` only if no
    known family is found, since parts of licences often follow their notices; empty if none) and
    ``notices``: paragraph (number of its first line, from 0), family, probability
    and likeness of each notice. Null and empty texts have none.
    """
    notice = StructType([
        StructField("paragraph", IntegerType()), StructField("license", StringType()),
        StructField("probability", DoubleType()), StructField("likeness", DoubleType()),
    ])
    fields = [StructField("licenses", ArrayType(StringType())), StructField("notices", ArrayType(notice))]

    def families(notices: list[dict]) -> list[str]:
        named = {n["license"] for n in notices}
        return sorted(named - {OTHER} or named)

    def start():
        def scan(columns):
            found = []
            for text in columns[0]:
                found.append([dict(zip(notice.fieldNames(), n)) for n in model.scan_text(text or "")])
            return range(len(found)), [[families(ns) for ns in found], found]

        return scan

    return map_texts(docs, [id_col, text_col], fields, start)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs, fit(sample_paragraphs(docs)))
