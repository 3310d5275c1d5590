"""The filter audit against a plain simulation of every order. All texts are made up for the test."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

import pytest

from conftest import sf_dir
from wagerflow.llm.filter_audit import COUNTS, audit_filters


def simulated(rows, labels):
    """Applies the filters one after the other to (doc_id, text, source) rows."""
    lowest, fails, parts = {}, {}, defaultdict(list)
    for doc_id, text, _ in rows:
        lowest[text or ""] = min(doc_id, lowest.get(text or "", doc_id))
    for k, (doc_id, text, source) in enumerate(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[k] = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": lowest[text] < doc_id,
        }
        parts[source or ""].append(k)
    good = {d for d, quality, _ in labels if quality == 1}
    toxic = {d for d, _, is_toxic in labels if is_toxic == 1}
    out, total = {}, defaultdict(int)
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = set(members)
            for step, name in enumerate(order, 1):
                gone = {k for k in left if fails[k][name]}
                failing = {k for k in members if fails[k][name]}
                left -= gone
                total[part, name] += len(gone)
                alone = sum(sum(fails[k].values()) == 1 for k in failing)
                lost = [sum(rows[k][0] in marked for k in gone) for marked in (good, toxic)]
                out[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), alone, *lost]
    return {key: (*counts, total[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def result(spark, rows, labels):
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, source string, part string, fails int")
    found = audit_filters(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    return {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in found.collect()}


def test_odd_rows_equal_a_simulation_of_every_order(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    rows = [
        (1, plain, "a"), (2, plain, "b"), (2, plain, "b"), (3, None, "a"), (4, "", None), (5, "", ""),
        (6, plain.upper(), "a"), (7, plain + " #", "b"), (8, "ab\x0b" * 70, "a"), (9, "\x00 é😀 " * 30, None),
        (10, "one | two\n" * 30, "b"), (1, plain, "a"), (11, "W" + "x" * 18 + " " + "y" * 20, "a"),
        (12, " ".join(str(i) for i in range(400_000)), "b"), (13, "x" * 700_000, "b"), (14, "x" * 700_000, "a"),
    ]
    labels = [(1, 1, 0), (2, 0, 1), (2, 1, None), (7, 1, 1), (99, 1, 1), (10, None, None)]
    assert result(spark, rows, labels) == simulated(rows, labels)


def test_no_documents_have_no_parts(spark):
    assert result(spark, [], []) == {}


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_tables_equal_a_simulation_of_every_order(spark, tables):
    documents = spark.read.parquet(f"{sf_dir(tables)}/documents.parquet").select("doc_id", "text", "source")
    labels = spark.read.parquet(f"{sf_dir(tables)}/labels.parquet").select("doc_id", "quality", "toxic")
    rows = [tuple(r) for r in documents.collect()]
    marks = [tuple(r) for r in labels.collect()]
    assert result(spark, rows, marks) == simulated(rows, marks)
