"""Licences of files: notices found by TF-IDF cosine, and inheritance along directories.

Every line and sentence of a file is compared with short notice templates; its paragraphs, its
opening comment and the whole of it with standard headers, titles and full licence texts.  An SPDX
tag names its licence itself.  A file without a notice of its own takes the licence of the nearest
directory above it that has a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from math import log, sqrt
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Notices as authors write them, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("LicenseRef-Proprietary", "All rights reserved."),
]
# Says nothing about the terms beside a licence: BSD files have it too.
RESERVED = "LicenseRef-Proprietary"
_GNU = "This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2}General Public License as published by the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version."
# Headers and titles that span lines.
HEADERS = [
    ("GPL-2.0", _GNU.format("program", ";", "", ";", "2")),
    ("GPL-3.0", _GNU.format("program", ":", "", ",", "3")),
    ("LGPL-2.1", _GNU.format("library", ";", "Lesser ", ";", "2.1")),
    ("LGPL-3.0", _GNU.format("library", ":", "Lesser ", ",", "3")),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MIT", "The MIT License (MIT)"),
    ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
]
SPDX_TAG = r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.+-]*[A-Za-z0-9+](?:[ \t]+(?:OR|AND|WITH)[ \t]+[A-Za-z0-9.+-]*[A-Za-z0-9+])*)"
# Every header and licence text holds one of these.
MENTION = r"(?i)licen[sc]e|copyright|permission|redistribut|warrant|public domain"
# Lines of an opening comment, and blank ones.
OPENING = r"^(?:[ \t]*(?:(?:#|//|/?\*|--|;|%|<!--)[^\n]*)?(?:\n|$))+"
THRESHOLD = 0.8
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense|notice)\b.*"


class Notices:
    """TF-IDF vectors of the templates, and the words one of which any similar enough text must hold."""

    def __init__(self, templates: list[tuple[str, str]], threshold: float):
        self.names = [name for name, _ in templates]
        counts = [Counter(w for w in re.split("[^a-z0-9]+", text.lower()) if w) for _, text in templates]
        present = Counter(w for c in counts for w in c)
        self.idf = {w: 1 + log(len(templates) / n) for w, n in present.items()}
        self.unknown_idf = 1 + log(len(templates) + 1)
        self.vectors, required = [], set()
        for number, ((name, _), words) in enumerate(zip(templates, counts)):
            norm = sqrt(sum((n * self.idf[w]) ** 2 for w, n in words.items()))
            vector = {w: n * self.idf[w] / norm for w, n in words.items()}
            self.vectors += [(number, name, w, v) for w, v in vector.items()]
            rest = 1.0
            for word, weight in sorted(vector.items(), key=lambda e: (-e[1], e[0])):
                if rest < threshold**2:  # the words left cannot reach the threshold by themselves
                    break
                required.add(word)
                rest -= weight**2
        self.required = "|".join(sorted(required))


def license_texts() -> list[tuple[str, str]]:
    """Full licence texts by SPDX identifier."""
    folder = Path(__file__).with_name("license_texts")
    return [(p.stem, p.read_text()) for p in sorted(folder.glob("*.txt"))]


def find_notices(files: DataFrame, threshold: float, templates: list[tuple[str, str]] | None, path: str, text: str) -> DataFrame:
    """Best matching licence of every path whose text has a notice: (path, license, similarity).

    Without ``templates``, headers, full texts and SPDX tags count besides the short notices.
    """
    named = files.select(F.col(path).alias("path"), F.col(text).alias("text"))
    short = Notices(templates or TEMPLATES, threshold)
    has_word = rf"(?i)(?<![a-z0-9])(?:{short.required})(?![a-z0-9])"
    found = [similar_parts(named, F.split("text", r"\n|(?<=[.!?])\s+"), has_word, short, threshold)]
    if not templates:
        likely = named.filter(F.col("text").rlike(MENTION))
        wholes = F.array(F.col("text"), F.regexp_extract("text", OPENING, 0))
        parts = F.concat(wholes, F.split("text", r"\n[^A-Za-z0-9\n]*\n"))
        found.append(similar_parts(likely, parts, MENTION, Notices(HEADERS + license_texts(), threshold), threshold))
        tag = F.regexp_extract("text", SPDX_TAG, 1)
        found.append(likely.select("path", tag.alias("license"), F.lit(1.0).alias("similarity")).filter("license <> ''"))
    order = F.struct((F.col("license") == RESERVED).alias("reserved"), (-F.col("similarity")).alias("order"), "license")
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("path")
        .agg(F.min(order).alias("best"))
        .select("path", "best.license", (-F.col("best.order")).alias("similarity"))
    )


def word_counts(part: str) -> Column:
    """Distinct words of a lower-case text with their counts, from the runs in its sorted words."""

    def bound(value: Column, use) -> Column:
        return F.get(F.transform(F.array(value), use), F.lit(0))  # evaluates the value once

    def runs(words: Column) -> Column:
        first = lambda i: (i < F.size(words)) & ((i == 0) | (F.get(words, i) != F.get(words, i - 1)))
        heads = F.filter(F.sequence(F.lit(0), F.size(words)), first)
        length = lambda heads, i, k: F.coalesce(F.get(heads, k + 1), F.size(words)) - i
        return bound(heads, lambda h: F.transform(h, lambda i, k: F.struct(F.get(words, i).alias("word"), length(h, i, k).alias("n"))))

    return bound(F.sort_array(F.filter(F.split(part, "[^a-z0-9]+"), lambda w: w != "")), runs)


def similar_parts(files: DataFrame, parts: Column, has_word: str, notices: Notices, threshold: float) -> DataFrame:
    """Templates that parts of the texts resemble: (path, license, similarity)."""
    spark = files.sparkSession
    tokens = (
        files.select("path", F.explode(F.array_distinct(parts)).alias("part"))
        .filter(F.col("part").rlike(has_word))
        .select("path", F.lower("part").alias("part"))
        .select("path", F.unhex(F.md5(F.col("part").cast("binary"))).alias("digest"), F.posexplode(word_counts("part")).alias("at", "word"))
        .select("path", "digest", "at", "word.word", "word.n")
    )
    # as small as the templates; one sum per template keeps the tokens from multiplying by them
    weights: dict[str, list[float]] = {w: [0.0] * len(notices.names) for w in notices.idf}
    for number, _, word, weight in notices.vectors:
        weights[word][number] = weight
    known = spark.createDataFrame([(w, notices.idf[w], v) for w, v in sorted(weights.items())], "word string, idf double, weights array<double>")
    value = F.col("n") * F.coalesce("idf", F.lit(notices.unknown_idf))
    sums = (
        tokens.join(F.broadcast(known), "word", "left")
        .withColumn("value", value)
        .groupBy("path", "digest")
        .agg(
            # a part that occurs k times adds k times to both sums
            F.sqrt(F.sum(F.col("value") ** 2) * F.count_if(F.col("at") == 0)).alias("norm"),
            *[F.sum(F.col("value") * F.coalesce(F.get("weights", F.lit(k)), F.lit(0.0))).alias(f"dot_{k}") for k in range(len(notices.names))],
        )
    )
    alike = [
        F.struct(F.lit(name).alias("license"), F.round(F.col(f"dot_{k}") / F.col("norm"), 6).alias("similarity"))
        for k, name in enumerate(notices.names)
    ]
    return sums.select("path", F.inline(F.filter(F.array(*alike), lambda s: s["similarity"] >= threshold)))


def file_licenses(
    files: DataFrame, threshold: float = THRESHOLD, templates: list[tuple[str, str]] | None = None, path: str = "path", text: str = "text"
) -> DataFrame:
    """Licence of every file: ``files`` without its text, plus four columns.

    ``license`` is an SPDX identifier or null; ``similarity`` that of the notice it rests on;
    ``origin`` is ``own``, ``inherited`` or null; ``license_path`` the file that holds the notice.
    The nearest licence file above wins; of several in one directory the most similar, then the
    first by name.  Rows that repeat a path are one file.  Null paths and texts have no licence.
    """
    own = find_notices(files, threshold, templates, path, text)
    folder, name = F.regexp_replace("path", "/?[^/]*$", ""), F.regexp_extract("path", "[^/]*$", 0)
    folders = (
        own.filter(name.rlike(LICENSE_FILE))
        .groupBy(folder.alias("folder"))
        .agg(F.min(F.struct((F.col("license") == RESERVED).alias("reserved"), (-F.col("similarity")).alias("order"), "path", "license")).alias("found"))
    )
    paths = files.select(F.col(path).alias("path")).filter("path is not null").distinct()
    steps = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("folder")))
    inherited = (
        paths.select("path", F.inline(above))
        .join(folders, "folder")
        .groupBy("path")
        .agg(F.max(F.struct("depth", "found")).alias("nearest"))
        .select(F.col("path").alias("_path"), F.col("nearest.found").alias("_above"))
    )
    own = own.select(F.col("path").alias("_own_path"), F.struct("license", "similarity").alias("_own"))
    has_own, has_above = F.col("_own").isNotNull(), F.col("_above").isNotNull()
    kept = [c for c in files.columns if c not in (text, "license", "similarity", "origin", "license_path")]
    return (
        files.select(*kept)
        .join(own, F.col(path) == F.col("_own_path"), "left")
        .join(inherited, F.col(path) == F.col("_path"), "left")
        .select(
            *kept,
            F.coalesce("_own.license", "_above.license").alias("license"),
            F.coalesce("_own.similarity", -F.col("_above.order")).alias("similarity"),
            F.when(has_own, "own").when(has_above, "inherited").alias("origin"),
            F.coalesce("_own_path", "_above.path").alias("license_path"),
        )
    )
