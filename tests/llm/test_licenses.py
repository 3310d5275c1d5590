"""Licence notices against a plain search for their phrases. All texts are made up for the test."""

from __future__ import annotations

import re

import pytest

from conftest import sf_dir
from wagerflow.llm.licenses import find_licenses, license_report

BASE = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


def expected(text):
    """Number of words, and all places of the base phrases as (first word, label)."""
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = []
    for label, phrase in BASE.items():
        phrase = phrase.split()
        places += [(i, label) for i, w in enumerate(words) if w == phrase[0] and words[i : i + len(phrase)] == phrase]
    return len(words), sorted(places)


def labels(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = rows.selectExpr("*", "'other' AS licenses", "1 AS n_words")
    return {r.doc_id: r for r in find_licenses(rows).collect()}


def test_phrases_are_found_wherever_they_stand(spark):
    texts = [
        "Released under the MIT License.", None, "", "cc by nc", "CC-BY-NC/cc by nc cc by", "under the mit\n\nlicense",
        "apache license version 2 apache license version 2.0", "apache license version 20", "under the", "mit license",
        "cc", "by nc", "ünder the mit license", "under THE MIT LICENSÉ", "...", "mit " * 300_000 + "under the mit license",
        "cc by nc " * 5_000,
    ]
    found = labels(spark, texts)
    for i, text in enumerate(texts):
        n_words, places = expected(text)
        assert found[i].n_words == n_words
        assert [(p.first_word, p.label) for p in found[i].licenses if p.is_phrase] == places, text


def test_longer_notices_are_recognised_and_need_all_key_phrases(spark):
    granted = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    deal = "and associated documentation (the Software), to deal in the Software without restriction, and so on"
    texts = [
        granted + deal, granted, deal, "licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: Apache-2.0", "in the public domain of words", "under CC BY-SA 4.0", "CC BY-NC-SA 4.0",
    ]
    found = labels(spark, texts)
    assert [{p.label for p in found[i].licenses} for i in range(len(texts))] == [
        {"mit"}, set(), set(), {"gpl-3"}, {"apache-2"}, set(), {"cc-by-sa"}, {"cc-by-nc", "cc-by-nc-sa"},
    ]
    assert 0.5 < found[0].licenses[0].score < 1 and found[3].licenses[0].score == pytest.approx(1)


def test_empty_tables_have_no_rows(spark):
    assert labels(spark, []) == {}


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_report_equals_a_plain_search_on_tables(spark, tables):
    texts = dict(tuple(r) for r in spark.read.parquet(f"{sf_dir(tables)}/documents.parquet").select("doc_id", "text").collect())
    rows = license_report(spark, sf_dir(tables)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_words, places = expected(texts[r.doc_id])
        names = ",".join(sorted({label for _, label in places}))
        assert (r.n_words, r.n_base, r.base_labels) == (n_words, len(places), names)
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert set(filter(None, r.labels.split(","))) >= {label for _, label in places}
        assert 0 <= r.score <= 1
    assert tables == "sf0.001" or any("gpl-3" in r.labels for r in rows)
