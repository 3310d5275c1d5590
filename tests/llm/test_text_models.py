"""Toxicity, language and quality rules: held-out accuracy and odd rows. All texts are made up for the test."""

from __future__ import annotations

import functools
import random

import numpy as np
import pandas as pd
import pytest

from conftest import sf_dir
from wagerflow.llm import common, language, quality_rules, toxicity

INSULTS = ["stupid", "moron", "pathetic", "clown"]
PLAIN = "the match was good and we saw many goals from both teams before rain came over town again".split()


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = [rng.choice(PLAIN) + rng.choice(["", "s", "ing"]) for _ in range(40)]
        if i % 3 == 0:
            words[rng.randrange(40)] = rng.choice(INSULTS)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(1000, 1), (1001, None)], "doc_id long, toxic int")
    return toxicity.train_toxicity(docs, labels, landmarks=80)


SMALL_SAMPLE = pytest.mark.xfail(reason="a machine trained on four insults misses a doubled letter")


@pytest.mark.parametrize(
    "text",
    ["what a moron he is", "st-up-id words", "m o r o n", "STUPID", pytest.param("you cloown", marks=SMALL_SAMPLE)],
)
def test_insults_with_gaps_and_insertions_are_toxic(toxicity_model, text):
    assert toxicity.text_evidence([text], toxicity_model)[0, 1] > 0


def test_labelled_documents_teach_distorted_insults_and_held_out_labels(spark):
    tables = sf_dir("sf0.1")
    model = toxicity.train_on_labels(spark, tables)
    distorted = ["cloown", "clowwn", "stuupid", "i-d-i-o-t", "stu*pid"]
    assert (toxicity.text_evidence(distorted, model)[:, 1] > 0).all()
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(toxicity.fold("doc_id", 5) == 0)
    texts = spark.read.parquet(f"{tables}/documents.parquet").join(labels, "doc_id").select("text", "toxic").toPandas()
    toxic = toxicity.text_evidence(texts.text, model) @ model.curve[:-1] + model.curve[-1] >= 0
    assert toxic[texts.toxic == 1].mean() > 0.75 and toxic[texts.toxic == 0].mean() < 0.02


def test_clean_and_empty_texts_are_not_toxic(spark, toxicity_model):
    texts = [" ".join(PLAIN), "", None, "!!! 123", " ".join(PLAIN * 2000)]
    assert (toxicity.text_evidence(texts, toxicity_model)[:, 1] == 0).all()
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(toxicity.toxicity_score(toxicity_model)("text"))
    assert all(0 <= r[0] < 0.5 for r in rows.collect())


def test_long_texts_are_scored_whole(toxicity_model):
    text = " ".join(PLAIN * 80_000) + " moron"
    assert len(text) > 5_000_000
    assert toxicity.text_evidence([text], toxicity_model)[0, 1] > 0


def test_training_without_toxic_texts_calls_nothing_toxic(spark):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    model = toxicity.train_toxicity(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert (toxicity.text_evidence(["a moron"], model) @ model.curve[:-1] + model.curve[-1] < 0).all()


def test_held_out_documents_get_their_language(spark):
    tables = sf_dir("sf0.01")
    found = language.predict_languages(spark, tables).where("held_out").select("doc_id", "lang_pred").toPandas()
    known = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").toPandas()
    both = found.merge(known, on="doc_id")
    assert len(both) > 100 and (both.lang == both.lang_pred).mean() > 0.97


def test_mixed_text_is_labelled_in_spans(spark):
    english, german = "the cat and the dog are in the house with that", "der hund und die katze sind nicht mit dem haus"
    docs = spark.createDataFrame(
        [(1, english * 20, "en"), (2, german * 20, "de"), (3, None, "de"), (4, "x", None)], "doc_id long, text string, lang string"
    )
    model = language.train_language(docs)
    texts = [f"{english} {english} {german} {german} {english}", "", None, "12 %", "Привет"]
    asked = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    rows = [r.found for r in language.identify(asked, model, "found").sort("doc_id").collect()]
    assert [s.lang for s in rows[0].spans] == ["en", "de", "en"] and rows[0].lang == "en"
    assert [(r.lang, r.score) for r in rows[1:4]] == [("und", 0.0)] * 3
    assert rows[4].lang in ("de", "en")


def test_long_texts_get_the_same_result_whatever_the_size_of_their_parts(spark, toxicity_model, monkeypatch):
    english, german = "the cat and the dog are in the house with that", "der hund und die katze sind nicht mit dem haus"
    docs = spark.createDataFrame([(1, english * 20, "en"), (2, german * 20, "de")], "doc_id long, text string, lang string")
    model = language.train_language(docs)
    texts = [f"{english} {german} m o r o n {german} {english}", "", None, english, "x" * 300, f"was m o r o n {' '.join(PLAIN)}"]

    def results():
        spans = [(i, path.tolist(), letters.tolist()) for i, path, letters in language.label_spans(texts, model)]
        return spans, toxicity.text_evidence(texts, toxicity_model).tolist()

    whole = results()
    for size in (1, 7, 60):
        small = functools.partial(common.pieces, max_chars=size)
        monkeypatch.setattr(language, "pieces", small)
        monkeypatch.setattr(toxicity, "pieces", small)
        assert results() == whole


def test_best_path_matches_exhaustive_search():
    import itertools

    rng = np.random.default_rng(1)
    for _ in range(60):
        scores, penalty = rng.normal(size=(6, 3)) * 2, rng.uniform(0, 5)

        def value(path):
            return scores[np.arange(6), path].sum() - penalty * (np.diff(path) != 0).sum()

        best = max(value(np.array(p)) for p in itertools.product(range(3), repeat=6))
        assert value(language.best_path(scores, penalty)) == pytest.approx(best)


def test_text_counts_match_their_definition():
    text = "a b c a b c d\nx# y\n\nx# y\n \n"
    counts = dict(zip(quality_rules.COUNTS, quality_rules._counts(text)))
    assert (counts["n_words"], counts["word_chars"], counts["n_symbols"]) == (11, 13, 2)
    assert (counts["n_dup_lines"], counts["n_repeat_words"]) == (1, 6)
    assert set(quality_rules._counts(None)) == set(quality_rules._counts("")) == {0}
    assert quality_rules._counts("a b c")[0] == 1


def test_rules_recover_a_planted_decision_list(spark):
    rng = np.random.default_rng(2)
    x = pd.DataFrame({name: rng.uniform(0, 1, 3000) for name in quality_rules.FEATURES})
    bad = ((x.symbol_share > 0.8) | ((x.repeat_share > 0.6) & (x.digit_share <= 0.3))).to_numpy()
    rules = quality_rules.learn_rules(x, bad)
    found = np.logical_or.reduce([quality_rules._covered(x, r.conditions) for r in rules])
    assert (found == bad).mean() > 0.97
    assert quality_rules.learn_rules(x, np.zeros(3000, bool)) == []


def test_quality_verdicts_agree_with_labels(spark):
    tables = sf_dir("sf0.01")
    kept = quality_rules.judge_documents(spark, tables).select("doc_id", "kept", "base_failed").toPandas()
    both = kept.merge(spark.read.parquet(f"{tables}/labels.parquet").toPandas(), on="doc_id")
    assert not (both.kept & both.base_failed).any()
    assert (both.kept == (both.quality == 1))[~both.base_failed].mean() > 0.95
