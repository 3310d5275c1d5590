"""Finds licence notices in files through a positional index of their rarest words.

Each known notice has key phrases that must stand in the file. From these the
index takes the words that are rarest in the corpus (highest inverse document
frequency), with their places in the notice. A file's words are looked up there;
only where several of them stand as far apart as in a notice are its key phrases
compared word by word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerflow.llm.common import read_table
from wagerflow.llm.words import ALPHANUMERIC, LOWER, Texts, text_groups, word_hashes

#: Short phrases that name a licence by themselves, with its label.
PHRASES = {
    "under the MIT license": "mit",
    "Apache License, Version 2": "apache-2",
    "CC BY-NC": "cc-by-nc",
}

#: Usual notices as (label, text); square brackets mark the key phrases.
NOTICES = [
    ("mit", "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and associated documentation files, [to deal in the Software without restriction]"),
    ("mit", "[SPDX-License-Identifier: MIT]"),
    ("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    ("apache-2", "[Licensed under the Apache License 2.0]"),
    ("bsd", "[Redistribution and use in source and binary forms], with or without modification, [are permitted provided that the following conditions are met]"),
    ("bsd", "[under the BSD license]"),
    ("bsd", "[under a BSD-style license]"),
    ("isc", "[Permission to use, copy, modify], and/or distribute this software for any purpose with or without fee is hereby granted, [provided that the above copyright notice and this permission notice appear in all copies]"),
    ("isc", "[under the ISC license]"),
    ("gpl-3", "[GNU General Public License, version 3]"),
    ("gpl-3", "[GNU General Public License] as published by the Free Software Foundation, [either version 3]"),
    ("gpl-3", "[GNU GPL v3]"),
    ("gpl-3", "[under the GPLv3]"),
    ("gpl-3", "[SPDX-License-Identifier: GPL-3.0]"),
    ("gpl-2", "[GNU General Public License, version 2]"),
    ("gpl-2", "[GNU General Public License] as published by the Free Software Foundation, [either version 2]"),
    ("gpl-2", "[under the GPLv2]"),
    ("gpl-2", "[SPDX-License-Identifier: GPL-2.0]"),
    ("lgpl", "[GNU Lesser General Public License]"),
    ("lgpl", "[SPDX-License-Identifier: LGPL]"),
    ("agpl-3", "[GNU Affero General Public License]"),
    ("agpl-3", "[SPDX-License-Identifier: AGPL-3.0]"),
    ("mpl-2", "[subject to the terms of the Mozilla Public License]"),
    ("mpl-2", "[Mozilla Public License, version 2]"),
    ("epl-2", "[Eclipse Public License 2]"),
    ("epl-2", "[Eclipse Public License, version 2]"),
    ("unlicense", "[This is free and unencumbered software released into the public domain]"),
    ("cc0", "[CC0 1.0 Universal]"),
    ("cc0", "[Creative Commons Zero]"),
    ("cc-by", "[Creative Commons Attribution 4.0]"),
    ("cc-by", "[under CC BY 4.0]"),
    ("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    ("cc-by-sa", "[under CC BY-SA]"),
    ("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    ("cc-by-nd", "[under CC BY-ND]"),
    ("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    ("cc-by-nc-sa", "[CC BY-NC-SA]"),
    ("cc-by-nc-nd", "[CC BY-NC-ND]"),
]

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def words_of(text: str) -> list[str]:
    return WORD.findall(text.translate(CAPITALS))


@dataclass
class Notice:
    """Words of a notice; ``keys`` are the word ranges of its key phrases."""

    label: str
    words: list[str]
    keys: list[tuple[int, int]]
    is_phrase: bool

    @classmethod
    def read(cls, label: str, marked: str, is_phrase: bool = False) -> Notice:
        words, keys = [], []
        for k, part in enumerate(re.split(r"[\[\]]", marked)):
            found = words_of(part)
            if k % 2:
                keys.append((len(words), len(words) + len(found)))
            words += found
        return cls(label, words, keys, is_phrase)


def notices(phrases: dict[str, str], marked: list[tuple[str, str]]) -> list[Notice]:
    return [Notice.read(label, f"[{p}]", True) for p, label in phrases.items()] + [Notice.read(*n) for n in marked]


def _numbered(texts: Texts, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word starts and ends, each text's first word, and the number of each word in the sorted ``vocabulary`` or -1."""
    starts, ends, first = texts.words(ALPHANUMERIC)
    hashes = word_hashes(texts.data, starts, ends, LOWER)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return starts, ends, first, np.where(vocabulary[at] == hashes, at, -1)


def _hash(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(word_hashes(data, np.array([0]), np.array([len(data)]), LOWER)[0])


def rarity(documents: DataFrame, words: list[str]) -> dict[str, float]:
    """Inverse document frequency of each of ``words`` over the texts of all ``documents``."""
    by_hash = sorted((_hash(w), w) for w in set(words))
    vocabulary = np.array([h for h, _ in by_hash], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            held[-1] += len(batch)
            for texts in text_groups(batch.column("text")):
                *_, first, numbers = _numbered(texts, vocabulary)
                known = np.flatnonzero(numbers >= 0)
                owner = np.searchsorted(first, known, "right") - 1
                found, n = np.unique(np.unique(owner * len(vocabulary) + numbers[known]) % len(vocabulary), return_counts=True)
                held[found] += n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], names=["word", "n"])

    counts = documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect()
    n = dict(tuple(r) for r in counts)
    total = n.get(len(vocabulary), 0)
    return {w: math.log((total + 1) / (n.get(k, 0) + 1)) for k, (_, w) in enumerate(by_hash)}


class PositionalIndex:
    """Rarest words of each notice with their places in it."""

    def __init__(self, known: list[Notice], rare: dict[str, float], anchors: int = 3, slack: int = 8):
        by_hash = sorted((_hash(w), w) for w in {w for notice in known for w in notice.words})
        self.vocabulary = np.array([h for h, _ in by_hash], np.uint64)
        number = {w: k for k, (_, w) in enumerate(by_hash)}
        self.rare, self.slack = rare, slack
        self.postings = []
        for notice in known:
            # Only words of key phrases, which no match can lack.
            places = [k for first, last in notice.keys for k in range(first, last)]
            places = sorted(places, key=lambda k: (-rare[notice.words[k]], k))[:anchors]
            self.postings.append((notice, [(number[notice.words[k]], k) for k in places]))

    def search(self, texts: Texts) -> tuple[np.ndarray, list[list[tuple]]]:
        """Words of each text, and its notices as (label, first word, end, share found, is a phrase)."""
        starts, ends, first, numbers = _numbered(texts, self.vocabulary)
        known = np.flatnonzero(numbers >= 0)
        order = known[np.argsort(numbers[known], kind="stable")]
        edges = np.searchsorted(numbers[order], np.arange(len(self.vocabulary) + 1))
        found: list[list[tuple]] = [[] for _ in range(len(first) - 1)]
        for notice, anchors in self.postings:
            slack = self.slack if len(notice.keys) > 1 else 0
            begins = None
            for number, place in anchors:
                here = order[edges[number] : edges[number + 1]] - place
                if begins is None:
                    begins = here
                elif len(begins):
                    after = np.searchsorted(here, begins - slack)
                    near = after < len(here)
                    near[near] = here[after[near]] <= begins[near] + slack
                    begins = begins[near]
            matches = []
            for begin in begins.tolist():
                owner = int(np.searchsorted(first, begin + anchors[0][1], "right")) - 1
                low, high = max(begin - slack, first[owner]), min(begin + len(notice.words) + slack, first[owner + 1])
                words = [bytes(texts.data[a:b]).decode().translate(CAPITALS) for a, b in zip(starts[low:high], ends[low:high])]
                match = self._verified(notice, words)
                if match:
                    matches.append((owner, int(low - first[owner]) + match[0], int(low - first[owner]) + match[1], match[2]))
            for owner, begin, end, share in sorted(set(matches)):
                found[owner].append((notice.label, begin, end, share, notice.is_phrase))
        return np.diff(first), found

    def _verified(self, notice: Notice, words: list[str]) -> tuple[int, int, float] | None:
        """Range of ``words`` from the first to the last key phrase, and how much of the notice they hold."""
        begin, end = 0, 0
        for k, (first, last) in enumerate(notice.keys):
            phrase = notice.words[first:last]
            at = next((i for i in range(end, len(words) - len(phrase) + 1) if words[i : i + len(phrase)] == phrase), None)
            if at is None:
                return None
            begin, end = begin if k else at, at + len(phrase)
        weights = {w: self.rare[w] + 1e-9 for w in notice.words}
        held = set(words[begin:end])
        return begin, end, sum(v for w, v in weights.items() if w in held) / sum(weights.values())


PLACES = "array<struct<label: string, first_word: long, end_word: long, score: double, is_phrase: boolean>>"


def find_licenses(
    documents: DataFrame, *, phrases: dict[str, str] = PHRASES, marked: list[tuple[str, str]] = NOTICES, anchors: int = 3
) -> DataFrame:
    """Licence notices in ``documents`` (doc_id, text).

    One row per document row: ``doc_id``, ``n_words`` and ``licenses``, a list
    of places with ``label``, ``first_word`` and ``end_word`` (words from 0),
    ``score`` (share of the notice that stands there, rare words counting more)
    and ``is_phrase`` for the short ``phrases``. Every place of a phrase is
    found. A notice of several key phrases may differ from the known text
    between them. Words are compared without regard to the case of A-Z. Null
    and empty texts have no words and no licences; rows that repeat an id are
    judged one by one.
    """
    known = notices(phrases, marked)
    index = PositionalIndex(known, rarity(documents, [w for n in known for w in n.words]), anchors)
    kind = pa.list_(
        pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("score", pa.float64()), ("is_phrase", pa.bool_())])
    )
    names = [kind.value_type.field(i).name for i in range(kind.value_type.num_fields)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, places = np.zeros(len(batch), np.int64), []
            for texts in text_groups(batch.column("text")):
                n_words[texts.rows], found = index.search(texts)
                places += [[dict(zip(names, p)) for p in sorted(f, key=lambda p: (p[1], p[0]))] for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words), pa.array(places, kind)], names=["doc_id", "n_words", "licenses"]
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(search, f"doc_id long, n_words long, licenses {PLACES}")


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of every document, with the places of the short phrases summed up."""
    base = F.filter("licenses", lambda p: p.is_phrase)
    return find_licenses(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base.first_word).alias("first_word"),
        F.array_max(base.first_word).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base.label)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("licenses.label")), ",").alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )
