"""Language identification that labels spans of mixed-language text.

Each word gets a score per language from its letter trigrams; the script of the
word rules out languages that are not written in it. The label sequence of a
text is the best path through its words where every change of language costs a
penalty, so a foreign word does not break a span but a foreign passage does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerflow.llm.common import bounded_sample, char_codes, fold, pieces, read_table, stored

#: First code points of Unicode script ranges; a range ends where the next begins.
SCRIPT_STARTS = [
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0900, "Indic"),
    (0x0E00, "Thai"),
    (0x0F00, "Other"),
    (0x1100, "Hangul"),
    (0x1200, "Other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "Other"),
    (0x3040, "Kana"),
    (0x3100, "Han"),
    (0xAC00, "Hangul"),
    (0xD7B0, "Other"),
    (0xF900, "Han"),
    (0xFB00, "Other"),
    (0x20000, "Han"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})
TRIGRAM_BITS = 18
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages, log-probability of each hashed trigram in each, and which scripts each is written in."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray
    switch_penalty: float


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of each letter, 0 for everything else."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        char = chr(c)
        if char.isalpha():
            lower = char.lower()
            table[c] = ord(lower) if len(lower) == 1 else c
    return table


def _words(text: str, part_starts: np.ndarray):
    """Trigram of each position, start and letters of each word, its first letter and its part."""
    codes = _letters()[char_codes(text)]
    codes[part_starts] = 0
    keep = codes != 0
    keep[:-1] |= codes[1:] != 0  # of a run of separators, the last one stays
    at = np.flatnonzero(keep)
    codes = np.concatenate([codes[at], np.zeros(2, np.uint32)])
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    mixed = (a * np.uint32(0x9E3779B1)) ^ (b * np.uint32(0x85EBCA77)) ^ (c * np.uint32(0xC2B2AE3D))
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F)
    trigram = mixed >> np.uint32(32 - TRIGRAM_BITS)
    starts = np.flatnonzero(a == 0)
    letters = np.diff(starts, append=len(a)) - 1
    inside = (a != 0) | (b != 0)
    part = np.searchsorted(part_starts, at[starts], side="right") - 1
    return trigram, inside & (b != 0), starts, letters, b[starts], part


def _script_of(letters: np.ndarray) -> np.ndarray:
    ranges = np.searchsorted([start for start, _ in SCRIPT_STARTS], letters, side="right") - 1
    return np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS])[ranges]


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Label of each word on the path with the highest score minus ``penalty`` per change."""
    total = scores.sum(0)
    best = int(total.argmax())
    lead = np.cumsum(scores - scores[:, [best]], axis=0)
    lowest = np.minimum(np.minimum.accumulate(np.vstack([np.zeros((1, scores.shape[1])), lead]), axis=0)[:-1], lead)
    if 2 * (lead - lowest).max(initial=0) <= penalty:
        return np.full(len(scores), best)  # no two stretches together gain enough to pay for a change
    value = [0.0] * scores.shape[1]
    labels = range(len(value))
    came_from = []
    for row in scores.tolist():
        top = max(labels, key=value.__getitem__)
        floor = value[top] - penalty
        back = [k if value[k] >= floor else top for k in labels]
        value = [max(value[k], floor) + row[k] for k in labels]
        came_from.append(back)
    label = max(labels, key=value.__getitem__)
    path = np.empty(len(scores), int)
    for i in range(len(scores) - 1, -1, -1):
        path[i] = label
        label = came_from[i][label]
    return path


def _word_scores(text: str, part_starts: np.ndarray, model: LanguageModel):
    trigram, valid, starts, letters, first, part = _words(text, part_starts)
    scores = np.add.reduceat(model.trigrams[trigram] * valid[:, None], starts, axis=0)
    allowed = model.scripts[_script_of(first)]
    allowed |= ~allowed.any(1, keepdims=True)
    scores = np.where(allowed, scores, scores.min(1, keepdims=True) - 10)
    real = letters > 0
    return scores[real], letters[real], part[real]


def label_spans(texts, model: LanguageModel) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text with words: its number, the label and the letters of each word.

    The parts of a long text are scored one by one, but its path is one.
    """
    number, parts = None, []

    def labelled():
        if parts:
            scores, letters = (np.concatenate(p) for p in zip(*parts))
            yield number, best_path(scores, model.switch_penalty), letters

    for owners, part_starts, joined in pieces(texts):
        scores, letters, part = _word_scores(joined, part_starts, model)
        bounds = np.searchsorted(part, np.arange(len(owners) + 1))
        for owner, i, j in zip(owners.tolist(), bounds[:-1], bounds[1:]):
            if owner != number:
                yield from labelled()
                number, parts = owner, []
            if j > i:
                parts.append((scores[i:j], letters[i:j]))
    yield from labelled()


def train_language(
    documents: DataFrame, *, per_language: int = 1_000, switch_penalty: float = 15.0, min_script: float = 0.02
) -> LanguageModel:
    """Learns from ``documents`` (doc_id, text, lang), at most ``per_language`` texts of each language.

    Rows with null text or lang are left out. A script belongs to a language if
    ``min_script`` of its words start in it.
    """
    usable = documents.where("text is not null and lang is not null").select("doc_id", "lang")
    chosen = bounded_sample(usable, "doc_id", "lang", per_language)
    sample = stored(documents.select("doc_id", "text").join(chosen, "doc_id"), "language-sample")

    def count(frames):
        for frame in frames:
            for lang, texts in frame.groupby("lang").text:
                for _, part_starts, joined in pieces(texts):
                    trigram, valid, _, letters, first, _ = _words(joined, part_starts)
                    n = np.bincount(trigram[valid])
                    scripts = np.bincount(_script_of(first[letters > 0]), minlength=len(SCRIPTS))
                    ids = np.flatnonzero(n)
                    yield pd.DataFrame({"lang": lang, "id": ids, "n": n[ids]})
                    yield pd.DataFrame({"lang": lang, "id": -1 - np.arange(len(scripts)), "n": scripts})

    counts = (
        sample.select("lang", "text").mapInPandas(count, "lang string, id int, n long").groupBy("lang", "id").agg(F.sum("n").alias("n"))
    ).toPandas()
    languages = sorted(counts.lang.unique())
    table = np.zeros((2**TRIGRAM_BITS, len(languages)))
    scripts = np.zeros((len(SCRIPTS), len(languages)))
    column = counts.lang.map({lang: k for k, lang in enumerate(languages)}).to_numpy(int)
    ids, n = counts.id.to_numpy(int), counts.n.to_numpy(float)
    table[ids[ids >= 0], column[ids >= 0]] = n[ids >= 0]
    scripts[-1 - ids[ids < 0], column[ids < 0]] = n[ids < 0]
    trigrams = np.log((table + 0.5) / (table.sum(0) + 0.5 * max(1, (table.sum(1) > 0).sum())))
    shares = scripts / np.maximum(scripts.sum(0), 1)
    return LanguageModel(languages, trigrams.astype(np.float32), shares >= min_script, switch_penalty)


def identify(documents: DataFrame, model: LanguageModel, output: str) -> DataFrame:
    """``documents`` with a struct column ``output``: main language, its share of the letters, and the spans.

    A span is (language, letters). Null texts and texts without letters get
    ``und``, score 0 and no spans, as does every text if nothing was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, spans array<struct<lang: string, letters: long>>")
    def label(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        names = model.languages
        weights = np.zeros((len(texts), max(len(names), 1)))
        spans: list[list[tuple[str, int]]] = [[] for _ in range(len(texts))]
        for i, path, letters in label_spans(texts, model) if names else ():
            weights[i] += np.bincount(path, letters, len(names))
            starts = np.flatnonzero(np.diff(path, prepend=-1))
            for k, n in zip(path[starts], np.add.reduceat(letters, starts)):
                spans[i].append((names[k], int(n)))
        total = weights.sum(1)
        best = weights.argmax(1)
        score = weights[np.arange(len(texts)), best] / np.maximum(total, 1)
        lang = [names[k] if t else UNDETERMINED for k, t in zip(best, total)]
        return pd.DataFrame({"lang": lang, "score": score, "spans": spans})

    return documents.withColumn(output, label("text"))


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; one in four is held out of training."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = train_language(documents.where(fold("doc_id", 4) != 2))
    return identify(documents.drop("lang"), model, "found").select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.size("found.spans").alias("n_spans"),
    )
