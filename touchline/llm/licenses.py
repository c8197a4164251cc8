"""Finding licence notices in documents by the similarity of word pairs.

Lines, paragraphs and whole texts are compared with notices by the Dice coefficient of their sets of word pairs. Sizes
alone rule out most of them: sets whose sizes differ too much cannot reach the threshold. Notices inside longer passages
are found by comparing as many words as the notice has, from every place where a text shares a word pair with it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import tables
from touchline.llm.words import ALPHANUMERIC, pieces, runs, texts_of, words_of

#: Least Dice coefficient of a match.
THRESHOLD = 0.8
GNU = [("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
       ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
       ("AGPL-3.0", "Affero General Public License", "3")]
#: Usual notices, by the SPDX identifier of their licence.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without '
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:"),
    *((license, f"Licensed under the {name}.") for license, name in [
        ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("ISC", "ISC License"),
        ("MPL-2.0", "Mozilla Public License 2.0"), ("MIT", "MIT License")]),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *((f"{license}-only", f"This work is licensed under the GNU {name}, version {version}.") for license, name, version in GNU),
    *((f"{license}-{kind}", f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by the "
                            f"Free Software Foundation, {terms.format(version)}")
      for license, name, version in GNU
      for kind, terms in [("or-later", "either version {} of the License, or (at your option) any later version."),
                          ("only", "version {} of the License.")]),
]
FOUND = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()), ("passage", pa.string())]))


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of neighbouring words of each text, and the text each belongs to."""
    words = words_of(texts, ALPHANUMERIC, lower=True)
    owners = np.repeat(np.arange(len(texts)), np.diff(words.first))
    inside = owners[:-1] == owners[1:]
    pairs, owners = runs(words.hashes, 2)[inside], owners[:-1][inside]
    order = np.lexsort((pairs, owners))
    pairs, owners = pairs[order], owners[order]
    new = np.ones(len(pairs), bool)
    new[1:] = (pairs[1:] != pairs[:-1]) | (owners[1:] != owners[:-1])
    return pairs[new], owners[new]


def full_texts() -> list[tuple[str, str]]:
    """The whole texts of usual licences, from files named by their SPDX identifiers."""
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in (files("touchline.llm") / "license_texts").iterdir())


@dataclass
class Notice:
    """A notice with its distinct word pairs and the number of all its pairs."""

    license: str
    pairs: np.ndarray
    length: int


def prepared(notices: list[tuple[str, str]]) -> list[Notice]:
    texts = pa.array([text for _, text in notices], pa.string())
    pairs, owners = word_pairs(texts)
    lengths = np.diff(words_of(texts, ALPHANUMERIC).first) - 1
    return [Notice(license, pairs[owners == k], int(lengths[k])) for k, (license, _) in enumerate(notices)]


def known_pairs(notices: list[Notice]) -> np.ndarray:
    return np.unique(np.concatenate([n.pairs for n in notices] or [np.zeros(0, np.uint64)]))


def matches(passages: pa.Array, notices: list[Notice], threshold: float) -> Iterator[tuple[int, str, float]]:
    """Each passage that resembles a notice, with the most similar one."""
    pairs, owners = word_pairs(passages)
    sizes = np.bincount(owners, minlength=len(passages))
    known = np.isin(pairs, known_pairs(notices))
    pairs, owners = pairs[known], owners[known]
    best, which = np.zeros(len(passages)), np.zeros(len(passages), int)
    for k, notice in enumerate(notices):
        n = len(notice.pairs)
        fits = (sizes >= n * threshold / (2 - threshold)) & (sizes <= n * (2 - threshold) / threshold)
        chosen = fits[owners]
        shared = np.bincount(owners[chosen][np.isin(pairs[chosen], notice.pairs)], minlength=len(passages))
        dice = 2 * shared / np.maximum(sizes + n, 1)
        which[dice > best] = k
        best = np.maximum(best, dice)
    for i in np.flatnonzero(best >= threshold).tolist():
        yield i, notices[which[i]].license, float(best[i])


def similar_windows(pairs: list[int], own: set[int], length: int, threshold: float) -> Iterator[tuple[float, int]]:
    """The Dice coefficient with `own` of each run of pairs that begins with one of its pairs, and where the run begins.

    Runs have `length` pairs, and fewer at the end.
    """
    counts: Counter[int] = Counter()
    shared = stop = 0
    for start, pair in enumerate(pairs):
        while stop < min(len(pairs), start + length):
            shared += pairs[stop] in own and not counts[pairs[stop]]
            counts[pairs[stop]] += 1
            stop += 1
        dice = 2 * shared / (len(counts) + len(own))
        if pair in own and dice >= threshold:
            yield dice, start
        counts[pair] -= 1
        if not counts[pair]:
            del counts[pair]
            shared -= pair in own


def inner_matches(texts: pa.Array, notices: list[Notice], threshold: float) -> list[tuple[float, int, int, int, str]]:
    """Runs of words that resemble a notice, the most similar first: dice, text, first and last byte in it, licence."""
    words = words_of(texts, ALPHANUMERIC, lower=True)
    offsets = texts_of(texts)[1]
    owners = np.repeat(np.arange(len(texts)), np.diff(words.first))
    pairs = runs(words.hashes, 2)
    places = np.flatnonzero(np.isin(pairs, known_pairs(notices)) & (owners[:-1] == owners[1:]))
    found = []
    for notice in notices:
        own, length = notice.pairs, notice.length
        hits = places[np.isin(pairs[places], own)]
        # A run with fewer shared pairs than this cannot reach the threshold.
        near = np.searchsorted(hits, hits + length) - np.arange(len(hits)) >= len(own) * threshold / (2 - threshold) - 1e-9
        starts = hits[near]
        cuts = np.flatnonzero((np.diff(starts) > length) | (np.diff(owners[starts]) > 0)) + 1
        for group in np.split(starts, cuts) if len(starts) else ():
            text, first = int(owners[group[0]]), int(group[0])
            end = min(int(group[-1]) + length, int(words.first[text + 1]) - 1)
            best: list[tuple[float, int]] = []
            for dice, start in similar_windows(pairs[first:end].tolist(), set(own.tolist()), length, threshold):
                if not best or start > best[-1][1] + length:
                    best.append((dice, start))
                elif dice > best[-1][0]:
                    best[-1] = dice, start
            for dice, start in best:
                last = min(first + start + length, end)
                found.append((dice, text, int(words.starts[first + start] - offsets[text]),
                              int(words.ends[last] - offsets[text]), notice.license))
    return sorted(found, key=lambda f: (-f[0], f[2] - f[3]))


def licensed(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id and `found`, an array of license, dice and passage.

    Words are compared in lower case without punctuation. A notice that fills a line, a paragraph and a whole text is
    found once. Inside longer passages, only the most similar of the notices that overlap counts. Null and empty texts have no notices, and of equally similar notices the first counts.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = prepared(notices)
        for piece in pieces(batches, "text"):
            texts = piece["text"].fill_null("")
            found: list[dict] = [{} for _ in range(len(piece))]
            places: list[list] = [[] for _ in range(len(piece))]
            for separator in ("\n", "\n\n", None):
                parts = pc.split_pattern(texts, separator) if separator else None
                passages = parts.flatten() if separator else texts
                owners = np.asarray(pc.list_parent_indices(parts)) if separator else np.arange(len(texts))
                ends = np.cumsum(np.asarray(pc.binary_length(passages)).astype(np.int64) + len(separator or ""))
                for i, license, dice in matches(passages, known, threshold):
                    passage, owner = passages[i].as_py(), int(owners[i])
                    first = int(np.searchsorted(owners, owner))
                    end = int(ends[i] - (ends[first - 1] if first else 0)) - len(separator or "")
                    places[owner].append((end - len(passage.encode()), end, license, dice))
                    passage = passage.strip()
                    found[owner][passage] = {"license": license, "dice": dice, "passage": passage}
            for dice, owner, begin, end, license in inner_matches(texts, known, threshold):
                if not any(begin < e and b < end and (license == other or dice <= d) for b, e, other, d in places[owner]):
                    places[owner].append((begin, end, license, dice))
                    passage = texts[owner].as_py().encode()[begin:end].decode()
                    found[owner].setdefault(passage, {"license": license, "dice": dice, "passage": passage})
            yield pa.record_batch([piece["doc_id"], pa.array([list(f.values()) for f in found], FOUND)], ["doc_id", "found"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, found array<struct<license: string, dice: double, passage: string>>")


def run_licensed(spark: SparkSession, root: str) -> DataFrame:
    """Lists the licences that the documents of `root` name."""
    return licensed(tables.read(spark, root, "documents"), NOTICES + full_texts()).select(
        "doc_id", F.size("found").alias("n_notices"), F.array_join(F.array_sort(F.array_distinct("found.license")), ",").alias("licenses"),
        F.array_max("found.dice").alias("best_dice"))
