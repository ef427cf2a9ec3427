"""Licences of files in a source tree: notices compared with templates, then inherited by directory."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.common import stored, text_batches, words_of

_GNU = [
    ("GPL-1.0", "General", "1", "February 1989"),
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
]
_FREE = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
_CC = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_2 = (
    f"{_BSD}: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
_ADVERTS = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization."
)
_MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
_APACHE = "Licensed under the Apache License, Version 2.0"
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

#: Usual notices, and the passages by which full licence texts are known, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License"),
    ("MIT", _MIT),
    ("MIT", f"{_MIT} (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Released under the ISC License."),
    ("Apache-2.0", f"{_APACHE}."),
    ("Apache-2.0", f"{_APACHE} (the License); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    *((name, f"This work is licensed under the GNU {kind} Public License, version {version}.") for name, kind, version, _ in _GNU),
    *((name, f"{_FREE} {kind} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.") for name, kind, version, _ in _GNU),
    *((name, f"{_FREE} {kind} Public License version {version} as published by the Free Software Foundation.") for name, kind, version, _ in _GNU),
    *((name, f"GNU {kind} Public License Version {version}, {date}") for name, kind, version, date in _GNU),
    ("BSD-2-Clause", _BSD),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", f"{_BSD_2} {_NAMES}"),
    ("BSD-3-Clause", _NAMES),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-4-Clause", f"{_BSD_2} {_ADVERTS} {_NAMES}"),
    ("BSD-4-Clause", _ADVERTS),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use this file except in compliance with the License."),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", _MPL),
    ("MPL-2.0", f"{_MPL} If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *((f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.") for kind in _CC for version in ("3.0", "4.0")),
    *((f"CC-{kind}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for kind, name in _CC.items()),
]
#: Clauses that turn the licence around them into another: they count before any other passage, the later ones first.
DECIDING = [_NAMES, _ADVERTS]
#: Names of files whose licence holds for their directory and all below.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([-._].*)?$"


def _term(word: str) -> str:
    return re.sub(r"^[^\w]+|[^\w]+$", "", word.lower())


class Templates:
    """Sparse TF-IDF vectors of the templates, and their cosine with passages of texts."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        words = [[t for w in text.split() if (t := _term(w))] for _, text in templates]
        self.terms = {t: i for i, t in enumerate(sorted({t for some in words for t in some}))}
        self.counts = np.zeros((len(words), len(self.terms)))
        for row, some in enumerate(words):
            np.add.at(self.counts[row], [self.terms[t] for t in some], 1)
        self.weights = np.ones(len(self.terms))
        self.decides = np.array([DECIDING.index(text) + 1 if text in DECIDING else 0 for _, text in templates])
        # A passage that lacks a template's version is of another version.
        number = np.array([bool(re.fullmatch(r"v?\d[\d.]*", t)) for t in sorted(self.terms)])
        self.versions = [np.flatnonzero((row > 0) & number) for row in self.counts]
        self.rare = 1.0

    def weigh(self, documents: int, with_term: dict[int, int]) -> None:
        """Set the terms' weights from the number of documents that hold each of them."""
        have = np.array([with_term.get(i, 0) for i in range(len(self.terms))])
        self.weights = np.log((documents + 1) / (have + 1)) + 1
        self.rare = float(np.log(documents + 1)) + 1

    def _ids(self, words: pa.Array) -> np.ndarray:
        """Term numbers; -1 for other words, -2 for punctuation."""
        coded = words.dictionary_encode()
        ids = [self.terms.get(t, -1) if (t := _term(w)) else -2 for w in coded.dictionary.to_pylist()]
        return np.array(ids, np.int64)[coded.indices.to_numpy(zero_copy_only=False)] if ids else np.zeros(0, np.int64)

    def present(self, texts: pa.Array) -> np.ndarray:
        """How many of ``texts`` hold each term."""
        words, counts = words_of(texts)
        ids, owner = self._ids(words), np.repeat(np.arange(len(texts)), counts)
        pairs = np.unique(owner[ids >= 0] * len(self.terms) + ids[ids >= 0])
        return np.bincount(pairs % len(self.terms), minlength=len(self.terms))

    def best(self, texts: pa.Array, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Each text's closest template (-1: none) and the cosine with the passage that matches it best.

        A passage is a line that has mostly words of the templates, or a run of such lines. One that
        reaches ``least`` with a deciding clause counts before the others.
        """
        lists = pc.split_pattern(texts, "\n")
        owner = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
        words, counts = words_of(lists.flatten())
        ids, line = self._ids(words), np.repeat(np.arange(len(owner)), counts)
        known = np.bincount(line[ids >= 0], minlength=len(owner))
        close = (known >= 2) & (2 * known >= np.bincount(line[ids >= -1], minlength=len(owner)))
        new = close & ~(np.r_[False, close[:-1]] & np.r_[False, owner[1:] == owner[:-1]])
        template, cosine, rank = np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts))
        # Each line alone, and together with its neighbours.
        for starts in (close, new):
            if not starts.any():
                continue
            passage = np.where(close, np.cumsum(starts) - 1, -1)
            closest, value = self._cosines(passage[line], ids, int(starts.sum()))
            text = owner[starts]
            place = value + 2 * self.decides[closest] * (value >= least)
            order = np.lexsort((-place, text))
            first = order[np.r_[True, np.diff(text[order]) != 0]]
            better = first[place[first] > rank[text[first]]]
            template[text[better]], cosine[text[better]], rank[text[better]] = closest[better], value[better], place[better]
        return template, cosine

    def _cosines(self, passage: np.ndarray, ids: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
        """Closest template and cosine of ``total`` passages, given each word's passage (or -1) and term."""
        other = np.bincount(passage[(passage >= 0) & (ids == -1)], minlength=total) * self.rare**2
        inside = (passage >= 0) & (ids >= 0)
        cells, times = np.unique(passage[inside] * len(self.terms) + ids[inside], return_counts=True)
        row, column = np.divmod(cells, len(self.terms))
        value = times * self.weights[column]
        norm = np.sqrt(np.bincount(row, weights=value**2, minlength=total) + other)
        vectors = self.counts * self.weights
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        cosines = np.stack([np.bincount(row, weights=value * v[column], minlength=total) for v in vectors]) / norm
        for term in np.unique(np.concatenate(self.versions)):
            lacking = np.ones(total, bool)
            lacking[row[column == term]] = False
            cosines[np.ix_([term in some for some in self.versions], lacking)] = 0
        return cosines.argmax(axis=0), cosines.max(axis=0)


def licences(files: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.7) -> DataFrame:
    """Each file's ``licence`` (SPDX identifier or null), its ``similarity`` and its ``origin``.

    ``files``: path, text; they come back as struct ``row`` (without the text). ``origin`` is the file's own path if a notice in it
    reaches the cosine ``least``, or else the nearest directory above with a licence file that does
    ('' is the root). Terms are weighed by how many of all files hold them. Of several
    licence files in a directory the most similar counts. A null path inherits nothing.
    """
    known = Templates(templates or TEMPLATES)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            found = np.r_[known.present(batch.column("text")), batch.num_rows]
            yield pa.record_batch([pa.array(np.arange(len(found))), pa.array(found)], names=["term", "n"])

    rest = F.struct(*(F.col(c) for c in files.columns if c != "text")).alias("row")
    frequency = files.select("text").mapInArrow(present, "term long, n long").groupBy("term").agg(F.sum("n"))
    have = dict(frequency.collect())
    known.weigh(have.pop(len(known.terms), 0), have)
    rows = files.select(rest, "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            template, cosine = known.best(batch.column("text"), least)
            names = [known.names[t] if c >= least else None for t, c in zip(template.tolist(), cosine.tolist())]
            yield pa.record_batch([batch.column("row"), pa.array(names, pa.string()), pa.array(cosine)], names=["row", "own", "cosine"])

    own = stored(rows.mapInArrow(compare, f"row {rows.schema['row'].dataType.simpleString()}, own string, cosine double"), "licences")
    own = own.withColumn("parts", F.split(F.regexp_replace("row.path", "/+", "/"), "/")).select(
        "*", F.array_join(F.expr("slice(parts, 1, size(parts) - 1)"), "/").alias("directory"), F.element_at("parts", -1).alias("name")
    )
    given = (
        own.where(F.col("own").isNotNull() & F.col("name").rlike(LICENCE_FILE))
        .groupBy("directory")
        .agg(F.max(F.struct("cosine", "own")).alias("best"))
        .select(F.col("directory").alias("above"), "best")
    )
    # Directories are resolved once each, not once for each of their files.
    above = F.transform(F.sequence(F.lit(0), F.size("steps")), lambda n: F.array_join(F.slice("steps", F.lit(1), n), "/"))
    nearest = (
        own.select("directory").where("directory IS NOT NULL").distinct()
        .withColumn("steps", F.split("directory", "/"))
        .select("directory", F.explode(above).alias("above"))
        .join(given, "above")
        .groupBy("directory")
        .agg(F.max_by(F.struct("above", "best"), F.length("above")).alias("inherited"))
    )
    joined = own.join(nearest, "directory", "left")
    mine = F.col("own").isNotNull()
    return joined.select(
        "row",
        F.coalesce("own", "inherited.best.own").alias("licence"),
        F.when(mine, F.col("cosine")).otherwise(F.col("inherited.best.cosine")).alias("similarity"),
        F.when(mine, F.col("row.path")).otherwise(F.col("inherited.above")).alias("origin"),
    )
