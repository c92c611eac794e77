"""Find licence notices and their licence family in documents.

A logistic regression over word n-grams, trained on notices and on ordinary
paragraphs, proposes a family for each paragraph. Its cutoff is calibrated on
ordinary paragraphs that it has not seen, and a proposal stands only if the
paragraph also names the licence or agrees with one of the family's notices, more so
than with notices that name no licence. The latter are reported as ``unknown``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardrobe.llm.decontamination import alignment_scores, lowered_words
from wardrobe.llm.encoding import expand
from wardrobe.llm.hashing import BLOCK_SYMBOLS, mix, row_slices, text_bytes
from wardrobe.llm.storage import read_table
from wardrobe.session import ship_package

ORDINARY = "ordinary text"
OTHER = "unknown"  # a notice of a licence that is none of the families
NOTICE_SCHEMA = "doc_id long, paragraph long, licence string, probability double, agreement double"

#: Usual wordings of notices, by licence family.
NOTICES = {
    "MIT": (
        "Released under the MIT License",
        "This software is licensed under the terms of the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "Distributed under the Apache 2.0 license",
        "you may not use this file except in compliance with the License",
    ),
    "BSD": (
        "Use of this source code is governed by a BSD-style license",
        "Distributed under the 3-clause BSD license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3",
        "Released under the GNU GPL version 2 or later",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    "LGPL": (
        "licensed under the GNU Lesser General Public License, version 2.1",
        "Released under the GNU LGPL version 3",
    ),
    "AGPL": (
        "licensed under the GNU Affero General Public License, version 3",
        "Released under the GNU AGPL version 3 or later",
    ),
    "MPL": (
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "Released under the Mozilla Public License",
    ),
    "EPL": (
        "made available under the terms of the Eclipse Public License 2.0",
        "Released under the Eclipse Public License",
    ),
    "ISC": (
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software",
    ),
    "CC BY": ("Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    "CC BY-SA": (
        "Licensed under CC BY-SA 4.0",
        "available under the Creative Commons Attribution-ShareAlike License",
    ),
    "CC BY-NC": (
        "Licensed under CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC BY-ND": (
        "Licensed under CC BY-ND 4.0",
        "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC BY-NC-SA": (
        "Licensed under CC BY-NC-SA 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC BY-NC-ND": (
        "Licensed under CC BY-NC-ND 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "Boost": ("Distributed under the Boost Software License, Version 1.0", "Released under the Boost Software License"),
    "EUPL": ("Licensed under the EUPL, Version 1.2", "licensed under the European Union Public Licence"),
    "Artistic": ("Released under the Artistic License 2.0", "distributed under the terms of the Artistic License"),
    "zlib": (
        "Released under the zlib License",
        "This software is provided 'as-is', without any express or implied warranty",
    ),
    OTHER: (
        "Released under the license",
        "This software is licensed under the terms of the license",
        "This work is distributed under the public license version",
        "Use of this software is subject to the terms of the license agreement",
    ),
    "Public domain": (
        "This work has been dedicated to the public domain",
        "released into the public domain under CC0 1.0",
    ),
}

#: Short forms that name a licence by themselves. A paragraph must hold one in full.
NAMES = {
    "MIT": ("MIT License", "MIT Licence", "MIT licensed", "License MIT", "SPDX-License-Identifier: MIT"),
    "Apache": ("Apache License", "Apache Licence", "Apache licensed", "Apache 2.0", "Apache License 2.0", "Apache v2"),
    "BSD": (
        *("BSD License", "BSD Licence", "BSD licensed", "BSD-style license", "License BSD"),
        *("BSD 2-Clause", "BSD 3-Clause", "2-clause BSD", "3-clause BSD", "BSD 3-Clause License"),
    ),
    "GPL": ("GNU General Public License", "GNU General Public Licence", "GNU GPL", "GPL", "GPLv2", "GPLv3"),
    "LGPL": (
        *("GNU Lesser General Public License", "GNU Library General Public License"),
        *("GNU LGPL", "LGPL", "LGPLv2", "LGPLv3"),
    ),
    "AGPL": ("GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3"),
    "MPL": ("Mozilla Public License", "Mozilla Public Licence", "MPL 2.0", "MPL 1.1", "MPLv2"),
    "EPL": ("Eclipse Public License", "Eclipse Public Licence", "EPL 2.0", "EPL 1.0", "EPLv2"),
    "ISC": ("ISC License", "ISC Licence", "ISC licensed", "License ISC", "SPDX-License-Identifier: ISC"),
    "Unlicense": ("Unlicense", "The Unlicense", "unlicense.org"),
    "CC BY": ("CC BY", "CC BY 4.0", "Creative Commons Attribution"),
    "CC BY-SA": (
        *("CC BY-SA", "CC BY-SA 4.0"),
        *("Creative Commons Attribution-ShareAlike", "Creative Commons Attribution-Share Alike"),
    ),
    "CC BY-NC": (
        *("CC BY-NC", "CC BY-NC 4.0"),
        *("Creative Commons Attribution-NonCommercial", "Creative Commons Attribution-Non-Commercial"),
    ),
    "CC BY-ND": ("CC BY-ND", "CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "CC BY-NC-SA": (
        *("CC BY-NC-SA", "CC BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike"),
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ),
    "CC BY-NC-ND": (
        *("CC BY-NC-ND", "CC BY-NC-ND 4.0", "Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"),
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ),
    "Boost": ("Boost Software License", "Boost Software Licence", "Boost License", "BSL-1.0"),
    "EUPL": ("European Union Public Licence", "European Union Public License", "EUPL", "EUPL-1.2"),
    "Artistic": ("Artistic License", "Artistic Licence", "Artistic License 2.0"),
    "zlib": ("zlib License", "zlib Licence", "zlib/libpng License", "SPDX-License-Identifier: Zlib"),
    OTHER: (),
    "Public domain": ("CC0", "CC0 1.0", "Creative Commons Zero", "Public Domain Dedication", "is in the public domain"),
}


def grams(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all single words and pairs, with their paragraph."""
    size = last - first
    one, two = expand(first, size), expand(first, np.maximum(size - 1, 0))
    code = np.concatenate([words[one], mix(words[two] + mix(words[np.minimum(two + 1, len(words) - 1)]))])
    number = np.arange(len(size))
    return code, np.concatenate([np.repeat(number, size), np.repeat(number, np.maximum(size - 1, 0))])


@dataclass(frozen=True)
class NoticeClassifier:
    """Weights of known n-grams for each family, the first being ordinary text."""

    families: list[str]
    known: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    cutoff: float

    def features(self, words: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        code, row = grams(words, first, last)
        low = np.zeros(1 << 16, bool)
        low[self.known & np.uint64(0xFFFF)] = True
        maybe = np.flatnonzero(low[code & np.uint64(0xFFFF)])
        at = np.minimum(np.searchsorted(self.known, code[maybe]), len(self.known) - 1)
        hit = self.known[at] == code[maybe]
        return row[maybe[hit]], at[hit]

    def probabilities(self, words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        row, at = self.features(words, first, last)
        score = np.tile(self.bias, (len(first), 1))
        for family in range(len(self.families)):
            score[:, family] += np.bincount(row, self.weights[at, family], len(first))
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def train_classifier(ordinary: list[str], copies: int = 60, steps: int = 300, seed: int = 7) -> NoticeClassifier:
    """Fit on varied copies of the notices and on four fifths of the ``ordinary`` paragraphs.

    The rest sets the cutoff: at most one in a thousand of them may exceed it, unless
    that would rule out a notice in its usual wording.
    """
    rng = np.random.default_rng(seed)
    learned, unseen = ordinary[len(ordinary) // 5 :], ordinary[: len(ordinary) // 5]
    families = [ORDINARY, *NOTICES]
    texts, labels = list(learned), [0] * len(learned)
    for label, family in enumerate(NOTICES, 1):
        for notice in NOTICES[family] + NAMES[family]:
            for copy in range(copies):
                whole = copy == 0 or notice in NAMES[family]
                words = [w for w in notice.split() if whole or rng.random() > 0.1]
                around = (learned[rng.integers(len(learned))] if learned and copy % 2 else "").split()[:30]
                texts.append(" ".join([*around[:15], *words, *around[15:]]))
                labels.append(label)
    label = np.array(labels)
    words, first, last = lowered_words(pa.array(texts, pa.string()))
    code, row = grams(words, first, last)
    notices = lowered_words(pa.array([x for family in NOTICES for x in NOTICES[family] + NAMES[family]]))
    known = np.unique(grams(*notices)[0])
    model = NoticeClassifier(families, known, np.zeros((len(known), len(families))), np.zeros(len(families)), 0.5)
    row, at = model.features(words, first, last)
    table = np.zeros((len(texts), len(known) + 1), np.float32)
    np.add.at(table, (row, at), 1)
    table[:, -1] = 1
    share = (1 / np.bincount(label, minlength=len(families)).clip(1))[label]
    share = (share / share.sum()).astype(np.float32)[:, None]
    wanted = np.eye(len(families), dtype=np.float32)[label]
    weights, speed = np.zeros((table.shape[1], len(families)), np.float32), 0.0
    for _ in range(steps):
        score = table @ weights
        score = np.exp(score - score.max(axis=1, keepdims=True))
        score /= score.sum(axis=1, keepdims=True)
        speed = 0.9 * speed - (table.T @ ((score - wanted) * share) + 1e-5 * weights)
        weights = weights + speed
    model = NoticeClassifier(families, known, weights[:-1].astype(float), weights[-1].astype(float), 0.5)
    if not unseen:
        return model
    alarm = 1 - model.probabilities(*lowered_words(pa.array(unseen, pa.string())))[:, 0]
    usual = 1 - model.probabilities(*notices)[:, 0]
    cutoff = max(0.5, min(float(np.quantile(alarm, 0.999)), float(usual.min())))
    return NoticeClassifier(families, known, model.weights, model.bias, cutoff)


def ordinary_paragraphs(documents: DataFrame, most: int) -> list[str]:
    """Up to ``most`` paragraphs without a notice, from texts chosen by hash."""
    texts = documents.where("text is not null").select("text").orderBy(F.xxhash64("text")).limit(most // 10)
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).where("line rlike '[^ ]'")
    found = [x.line for x in lines.orderBy(F.xxhash64("line")).limit(most).collect()]
    telling = ("licen", "copyright", "public domain", "redistribut", "creative commons")
    names = (r"\W+".join(re.findall(r"\w+", name)) for some in NAMES.values() for name in some)
    named = re.compile(rf"\b(?:{'|'.join(names)})\b", re.IGNORECASE)
    return [x for x in found if not named.search(x) and not any(word in x.lower() for word in telling)]


def _paragraphs(column: pa.Array):
    """Words of all texts, and for each line with one: text, number of the line, range of words."""
    lines = pc.split_pattern(pc.fill_null(column, ""), "\n")
    words, first, last = lowered_words(lines.flatten())
    size = lines.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(size)), size)
    number = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    real = first < last
    return words, row[real], number[real], first[real], last[real]


def _scan(shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        notices = {name: lowered_words(pa.array(some + NAMES[name])) for name, some in NOTICES.items()}
        for batch in batches:
            _, starts, ends = text_bytes(batch.column("text"))
            for part in row_slices(ends - starts, BLOCK_SYMBOLS):
                words, row, number, first, last = _paragraphs(batch.column("text")[part])
                if not len(row):
                    continue
                chance = model.probabilities(words, first, last)
                family = chance[:, 1:].argmax(axis=1) + 1
                sure = 1 - chance[:, 0]
                found, named, agreement = [], [], []
                for i in np.flatnonzero((family > 0) & (sure >= model.cutoff)):
                    passage = words[None, first[i] : last[i]]

                    def agree(name: str) -> tuple[float, bool]:
                        """Best agreement with a notice of the family, and whether a short form occurs in full."""
                        wanted, low, high = notices[name]
                        scores = [
                            alignment_scores(passage, wanted[None, a:b])[0] / (2.0 * (b - a))
                            for a, b in zip(low, high, strict=True)
                        ]
                        whole = len(NOTICES[name])
                        return max(scores[:whole]), 1 in scores[whole:]

                    name = model.families[family[i]]
                    best, short = agree(name)
                    if not short and name != OTHER and (other := agree(OTHER)[0]) > best:
                        name, best = OTHER, other
                    if short or best >= 0.5:
                        found.append(i)
                        named.append(name)
                        agreement.append(1.0 if short else best)
                found = np.array(found, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[part].take(pa.array(row[found])),
                        pa.array(number[found]),
                        pa.array(named, pa.string()),
                        pa.array(sure[found]),
                        pa.array(agreement, pa.float64()),
                    ],
                    names=["doc_id", "paragraph", "licence", "probability", "agreement"],
                )

    return scan


def find_notices(documents: DataFrame, training_paragraphs: int = 5000) -> DataFrame:
    """Licence notices: ``doc_id, paragraph`` (line number from 0), ``licence, probability, agreement``.

    ``training_paragraphs`` bounds the sample of ordinary text for the
    classifier; every line of every text is then scanned. Null and empty texts
    have no notice, repeated rows repeat theirs, and other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(train_classifier(ordinary_paragraphs(documents, training_paragraphs)))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan(model), NOTICE_SCHEMA)


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_notices(read_table(spark, tables_dir, "documents"))
