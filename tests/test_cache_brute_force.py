"""Cache and answer-text jobs against plain-Python versions of their rules, row by row."""

from __future__ import annotations

import hashlib
import json
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from conftest import sf_dir
from wagerflow.plans import answering

SENTENCE = re.compile(r"[^.!?]+[.!?]*")


def truncate(text, n=10):
    return None if text is None else "".join(SENTENCE.findall(text)[:n])


def sources(context_json):
    try:
        items = json.loads(context_json)
    except (TypeError, ValueError):
        return None
    if not isinstance(items, list):
        return None
    return [(i.get("source") if isinstance(i, dict) else None) for i in items]


def citations(context_json):
    found = sources(context_json)
    if found is None:
        return None
    return "\n".join(f"[{i}] {'' if s is None else s}" for i, s in enumerate(found, 1))


def _rows(scale):
    return pq.read_table(f"{sf_dir(scale)}/qa_cache.parquet").to_pylist()


def _key(row):
    ts = row["created_ts"]
    return (row["q_hash"], None if ts is None else ts.replace(tzinfo=None))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_truncate_and_citations(spark, scale):
    texts = sorted(((_key(r), truncate(r["answer"])) for r in _rows(scale)), key=repr)
    got = sorted((((r.q_hash, r.created_ts), r.text) for r in answering.truncate_sentences(spark, sf_dir(scale)).collect()), key=repr)
    assert got == texts
    cites = sorted(((_key(r), citations(r["context_json"])) for r in _rows(scale)), key=repr)
    got = sorted((((r.q_hash, r.created_ts), r.citations) for r in answering.format_citations(spark, sf_dir(scale)).collect()), key=repr)
    assert got == cites


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_finalize(spark, scale):
    expected = sorted(
        (
            (_key(r), truncate(r["answer"] or "").strip() + "\n\nSources:\n" + citations(r["context_json"]))
            for r in _rows(scale)
            if sources(r["context_json"]) is not None
        ),
        key=repr,
    )
    finals = answering.finalize_answer(spark, sf_dir(scale)).collect()
    got = sorted((((r.q_hash, r.created_ts), r.final) for r in finals), key=repr)
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cache_lookup_picks_newest_and_decodes(spark, scale):
    newest = {}
    for r in _rows(scale):
        ts = r["created_ts"]
        rank = (ts is not None, ts.timestamp() if ts else 0, r["answer"])
        if r["q_hash"] not in newest or rank > newest[r["q_hash"]][0]:
            newest[r["q_hash"]] = (rank, r)
    questions = pq.read_table(f"{sf_dir(scale)}/questions.parquet").to_pylist()
    got = {r.question_id: r for r in answering.cache_lookup(spark, sf_dir(scale)).collect()}
    for q in questions:
        text = q["question"]
        if not text:
            assert q["question_id"] not in got
            continue
        h = hashlib.sha256(text[:2000].encode()).hexdigest()
        row = got[q["question_id"]]
        assert row.q_hash == h
        assert row.hit == (h in newest)
        if h in newest:
            cached = newest[h][1]
            assert row.answer == cached["answer"]
            facts = json.loads(cached["facts_json"])
            if isinstance(facts, list) and row.facts is not None:
                assert [f.game_id for f in row.facts] == [f["game_id"] for f in facts]
                assert [f.stake for f in row.facts] == [
                    Decimal(str(f["stake"])).quantize(Decimal("1e-9")) for f in facts
                ]
            context = json.loads(cached["context_json"])
            if isinstance(context, list) and row.context is not None:
                assert [c.source for c in row.context] == [c.get("source") for c in context]
