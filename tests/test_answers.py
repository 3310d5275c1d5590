"""Retrieval and question-answering jobs."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duckdb_rows, sf_dir
from wagerflow.functions.models import ExtractiveGenerator
from wagerflow.functions.text import strip_whitespace, truncate_sentences
from wagerflow.operators import answers
from wagerflow.plans import answering
from wagerflow.schemas import CACHE_SCHEMA, INDEX_SCHEMA

AS_OF = dt.datetime(2024, 1, 30, 23, 30, tzinfo=dt.timezone.utc)

SQL_CASES = [
    (answering.prepare_questions, answering.PREPARE_QUESTIONS_SQL, False),
    (answering.question_hash, answering.QUESTION_HASH_SQL, False),
    (answering.cache_latest, answering.CACHE_LATEST_SQL, False),
    (answering.cache_misses, answering.CACHE_MISSES_SQL, False),
    (answering.valid_index_rows, answering.VALID_INDEX_ROWS_SQL, False),
    (answering.cosine_distance, answering.COSINE_DISTANCE_SQL, False),
    (answering.retrieve_top_k, answering.RETRIEVE_TOP_K_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_job_matches_sql(spark, scale, job, sql, ordered):
    tables = sf_dir(scale)
    assert_same_rows(job(spark, tables), duckdb_rows(tables, sql), ordered=ordered)


def _index(spark, vectors):
    rows = [(f"c{i}", f"s{i}", v) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, INDEX_SCHEMA)


def _brute_force(queries, docs, k):
    out = {}
    for qid, q in queries.items():
        q = np.asarray(q) / np.linalg.norm(q)
        scored = []
        for content, source, v in docs:
            v = np.asarray(v)
            scored.append((1 - float(v @ q) / np.linalg.norm(v), source, content))
        out[qid] = sorted(scored)[:k]
    return out


def test_ann_recall(spark):
    tables = sf_dir("sf0.01")
    exact = {r.question_id: r.context for r in answering.retrieve_batch(spark, tables).collect()}
    approx = {r.question_id: r.context for r in answering.ann_retrieve(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    hits = total = 0
    for qid, ctx in approx.items():
        if not exact[qid]:
            continue
        fifth = exact[qid][-1].distance
        hits += sum(1 for c in ctx if c.distance <= fifth + 1e-9)
        total += len(ctx)
    assert total and hits / total >= 0.9


def test_prompt_fills_every_placeholder(spark):
    df = spark.createDataFrame([("why?",)], "q string")
    ctx = F.array(F.struct(F.lit("text").alias("content"), F.lit("kb://a").alias("source"), F.lit(0.1).alias("distance")))
    prompt = df.select(answers.assemble_prompt(F.col("q"), ctx, F.array(), "Q={question}|C={context}|F={facts}")).first()[0]
    assert prompt == "Q=why?|C=[1] (source: kb://a) text|F=[]"


def test_sentences_and_strip(spark):
    df = spark.createDataFrame([("..Hi there! How are you?? Fine.\n Next",), (None,), ("",)], "t string")
    out = [r[0] for r in df.select(truncate_sentences(F.col("t"), 2)).collect()]
    assert out == ["Hi there! How are you??", None, ""]
    s = spark.createDataFrame([("　\n hi  \t",)], "t string").select(strip_whitespace(F.col("t"))).first()[0]
    assert s == "hi"


def test_citations_from_cache(spark):
    rows = {r.q_hash: r.citations for r in answering.format_citations(spark, sf_dir("odd")).collect()}
    cache = spark.read.parquet(f"{sf_dir('odd')}/qa_cache.parquet").collect()
    for row in cache:
        try:
            items = json.loads(row.context_json)
        except (TypeError, ValueError):
            continue
        if not isinstance(items, list) or not all(isinstance(i, dict) for i in items):
            continue
        expected = "\n".join(f"[{i}] {it.get('source') or ''}" for i, it in enumerate(items, 1))
        got = [r.citations for r in answering.format_citations(spark, sf_dir("odd")).where(F.col("q_hash") == row.q_hash).collect()]
        assert expected in got


def test_answer_flow_generates_once_and_caches(spark, scratch_dir):
    tables = sf_dir("sf0.01")
    cache_path = f"{scratch_dir}/qa_cache"
    spark.read.parquet(f"{tables}/qa_cache.parquet").write.parquet(cache_path)
    before = spark.read.parquet(cache_path).count()
    out, appended = answering.answer_questions_with_cache(spark, tables, cache_path, as_of=AS_OF)
    rows = out.collect()
    questions = spark.read.parquet(f"{tables}/questions.parquet").count()
    assert len(rows) == questions
    new = appended.count()
    misses = answering.cache_misses(spark, tables).count()
    assert new == misses
    assert spark.read.parquet(cache_path).count() == before + misses
    by_hash = {}
    for r in rows:
        if r.q_hash is None:
            assert r.error == "Missing question" and r.answer is None
            continue
        assert "\n\nSources:\n" in r.answer
        by_hash.setdefault(r.q_hash, set()).add(r.answer)
    assert all(len(a) == 1 for a in by_hash.values())
    # A second run answers everything from the cache and writes nothing.
    again, appended_again = answering.answer_questions_with_cache(spark, tables, cache_path, as_of=AS_OF)
    assert appended_again.count() == 0
    assert all(r.cached for r in again.collect() if r.q_hash is not None)
    assert spark.read.parquet(cache_path).count() == before + misses


def test_extractive_generator_reads_documents(spark):
    df = spark.createDataFrame([("Question: x\n\nDocuments:\n[1] (source: kb://a) alpha beta.\n\nRecent facts:\n[]",)], "p string")
    out = ExtractiveGenerator(max_output_tokens=1).transform(df, "p", "a").first().a
    assert out == "alpha"


def test_facts_are_the_top_games_for_every_question(spark):
    tables = sf_dir("sf0.01")
    top = [(r.game_id, r.bets, r.stake) for r in answering.attach_facts(spark, tables).first().facts]
    from wagerflow.plans import reporting

    expected = [(r.game_id, r.bets, r.stake) for r in reporting.top_games_report(spark, tables).collect()]
    assert top == expected
    facts = {tuple(map(tuple, r.facts)) for r in answering.attach_facts(spark, tables).collect()}
    assert len(facts) == 1


def test_index_documents_round_trip(spark, scratch_dir):
    tables = sf_dir("sf0.001")
    out = answering.index_documents(spark, tables, index_path=f"{scratch_dir}/index")
    docs = spark.read.parquet(f"{tables}/documents.parquet").where(F.col("text").isNotNull())
    assert out.count() == docs.count()
    expected = {f"docs://{r.source}/{r.doc_id}": r.text for r in docs.collect()}
    got = {r.source_uri: r.content for r in out.collect()}
    assert got == expected
    sizes = {len(r.embedding) for r in out.select("embedding").collect()}
    assert sizes == {64}


def test_cache_hit_rate_counts_hits_at_ask_time(spark):
    import hashlib

    day = dt.datetime(2024, 1, 10, 12, tzinfo=dt.timezone.utc)
    # Made-up questions and cache rows for the test.
    questions = spark.createDataFrame(
        [(1, day, "a"), (2, day, "b"), (3, day, "c"), (4, day, None)],
        "question_id bigint, asked_ts timestamp, question string",
    )
    h = lambda t: hashlib.sha256(t.encode()).hexdigest()
    cache = spark.createDataFrame(
        [
            (h("a"), "a", "x", "[]", "[]", day - dt.timedelta(hours=1)),  # cached before: hit
            (h("b"), "b", "x", "[]", "[]", day + dt.timedelta(hours=1)),  # cached after: miss
            (h("c"), "c", "x", "[]", "[]", None),  # legacy row without a time: hit
        ],
        "q_hash string, question string, answer string, context_json string, facts_json string, created_ts timestamp",
    )
    row = answers.cache_hit_rate(questions, cache).first()
    assert (row.questions, row.hits) == (3, 2)
    assert row.hit_rate == pytest.approx(2 / 3)


def test_outdated_answers_leave_the_cache(spark, scratch_dir):
    """The cached answers are made up for the test."""
    def context(*items):
        return json.dumps([{"content": c, "source": s, "distance": 0.1} for s, c in items])

    early, late = (dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2))
    rows = [
        ("same", context(("a", "A"), ("a", "A"), ("b", None)), late),
        ("mixed", context(("a", "A"), ("a", "old"), ("a", "old"), ("x", "A"), (None, "A")), late),
        ("mixed", context(("a", "A")), early),
        ("renewed", context(("x", "gone")), early),
        ("renewed", context(("a", "A2")), late),
        ("unread", "{broken", None),
        ("empty", "[]", late),
    ]
    cache, kept = scratch_dir + "/cache", scratch_dir + "/kept"
    spark.createDataFrame([(h, "q", "text", c, "[]", ts) for h, c, ts in rows], CACHE_SCHEMA).write.parquet(cache)
    index = spark.createDataFrame([("A", "a"), ("A", "a"), ("A2", "a"), (None, "b")], "content string, source_uri string")
    found = answering.withdraw_outdated_answers(spark, cache, index, kept)
    assert {tuple(r) for r in found.collect()} == {("mixed", 1, 2, 2), ("unread", None, None, None)}
    assert sorted(r.q_hash for r in spark.read.parquet(kept).collect()) == ["empty", "renewed", "renewed", "same"]
    assert answering.withdraw_outdated_answers(spark, kept, index, scratch_dir + "/again").isEmpty()
