"""The index follows its folder, and stale answers are renewed once. All texts are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

from wagerflow.functions.models import HashingEmbedder, PandasGenerator
from wagerflow.operators.answers import PromptSettings
from wagerflow.plans.answering import refresh_stale_answers
from wagerflow.plans.index import sync_document_index
from wagerflow.schemas import CACHE_SCHEMA, INDEX_SCHEMA, LANDING_SCHEMA


class CountingEmbedder(HashingEmbedder):
    def __init__(self):
        super().__init__(8)
        self.texts = []

    def transform(self, df, input_col, output_col):
        self.texts = sorted(r[0] for r in df.select(input_col).collect())
        return super().transform(df, input_col, output_col)


def test_only_new_and_changed_files_are_embedded(spark, scratch_dir):
    folder, index_path = scratch_dir + "/files", scratch_dir + "/index"
    os.makedirs(folder + "/sub")

    def run(changes: dict[str, str | None]) -> tuple[dict, list]:
        for name, text in changes.items():
            if text is None:
                os.remove(f"{folder}/{name}")
            else:
                with open(f"{folder}/{name}", "w", newline="") as out:
                    out.write(text)
        embedder = CountingEmbedder()
        rows = sync_document_index(spark, folder, index_path, embedder, buckets=4).collect()
        assert all(len(r.embedding) == 8 for r in rows) and len({r.source_uri for r in rows}) == len(rows)
        return {r.source_uri.removeprefix("docs://"): r.content for r in rows}, embedder.texts

    first = {"a.txt": "One text\r\n", "b.txt": "One text\r\n", "sub/c d.txt": " x ", "empty.txt": ""}
    expected = {k: v for k, v in first.items() if v}
    assert run(first) == (expected, [" x ", "One text\r\n", "One text\r\n"])
    assert run({}) == (expected, [])
    assert run({"a.txt": "new", "b.txt": None, "empty.txt": "full"}) == ({"a.txt": "new", "sub/c d.txt": " x ", "empty.txt": "full"}, ["full", "new"])
    assert run({"a.txt": None, "sub/c d.txt": None, "empty.txt": None}) == ({}, [])


def test_stale_answers_are_renewed_once_with_the_current_prompt(spark, scratch_dir):
    now = dt.datetime(2024, 1, 30, 12, tzinfo=dt.timezone.utc)
    hours = lambda n: now - dt.timedelta(hours=n)
    rows = [("old", "q1", "a", "[]", "[]", hours(7)), ("old", "q1 older", "a", "[]", "[]", None), ("fresh", "q2", "a", "[]", "[]", hours(6)),
            ("fresh", "q2", "a", "[]", "[]", hours(50)), ("undated", "q3", "a", "[]", "[]", None)]
    cache = scratch_dir + "/cache"
    spark.createDataFrame(rows, CACHE_SCHEMA).write.parquet(cache)
    spark.createDataFrame([("text", "uri", [1.0] * 64)], INDEX_SCHEMA).write.parquet(scratch_dir + "/docs_index.parquet")
    spark.createDataFrame([], LANDING_SCHEMA).write.parquet(scratch_dir + "/live_bets.parquet")
    model = PandasGenerator(lambda: lambda prompts, **options: [p + " Two. Three. Four." for p in prompts])
    settings = PromptSettings(system="Be brief.", user="Answer {question}", max_sentences=3)
    refresh = lambda: refresh_stale_answers(spark, scratch_dir, cache, now, generator=model, settings=settings)
    found = {r.q_hash: r for r in refresh().collect()}
    assert {h: (r.question, r.answer.split("\n\nSources:")[0], r.created_ts.replace(tzinfo=dt.timezone.utc)) for h, r in found.items()} == {
        h: (q, f"Be brief.\n\nAnswer {q} Two. Three.", now) for h, q in (("old", "q1"), ("undated", "q3"))
    }
    assert refresh().count() == 0
    stored = spark.read.parquet(cache)
    assert stored.count() == len(rows) + 2 and all(isinstance(json.loads(r.context_json), list) for r in stored.collect())
