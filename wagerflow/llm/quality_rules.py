"""Quality rules: an ordered list of readable threshold conditions, learned from labelled documents.

Sequential covering learns one rule at a time. A rule is a conjunction of
thresholds on text statistics; it grows by the condition that gains most
information on two thirds of the examples and is pruned on the last third.
Examples that a rule covers are then set aside and the next rule is learned.
The list becomes one Spark expression: the first rule that holds decides.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerflow.llm.common import bounded_sample, read_table

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_digits",
    "n_upper",
    "n_sentence_ends",
]
#: Ratios that rules may test, as SQL over the counts.
FEATURES = {
    "n_words": "double(n_words)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "sentence_share": "n_sentence_ends / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Rule:
    """Conditions (feature, ``<=`` or ``>``, threshold) that all hold for the texts it rejects."""

    conditions: tuple[tuple[str, str, float], ...]

    def __str__(self) -> str:
        return " AND ".join(f"{name} {sign} {value!r}" for name, sign, value in self.conditions)


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total = last = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, last)
            last = i + 3
    return total


def _counts(text: str | None) -> tuple[int, ...]:
    """The statistics in ``COUNTS``; bytes split exactly at ASCII white space."""
    if not text:
        return (0,) * len(COUNTS)
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
        len(set(words)),
        sum(map(text.count, "0123456789")),
        sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        sum(map(text.count, ".!?")),
    )


def text_counts(text: str) -> Column:
    """Struct of the ``COUNTS`` of a text column; all are 0 for null and empty texts."""

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_counts(t) for t in texts], columns=COUNTS, dtype="int64")

    return count(text)


def _covered(x: pd.DataFrame, conditions) -> np.ndarray:
    held = np.ones(len(x), bool)
    for name, sign, value in conditions:
        held &= (x[name] <= value) if sign == "<=" else (x[name] > value)
    return held


def _best_condition(x: pd.DataFrame, bad: np.ndarray, cuts: int):
    """Condition with the largest gain in information about bad examples."""
    p, n = bad.sum(), (~bad).sum()
    base = math.log2(p / (p + n))
    best = (0.0, None)
    for name in x:
        values = x[name].to_numpy()
        order = np.argsort(values, kind="stable")
        ranked, hits = values[order], np.cumsum(bad[order])
        ends = np.unique(np.searchsorted(ranked, np.quantile(ranked, np.linspace(0, 1, cuts)), side="right"))
        for end in ends[(ends > 0) & (ends < len(ranked))]:
            low = hits[end - 1]
            for sign, hit, size in (("<=", low, end), (">", p - low, len(ranked) - end)):
                if hit:
                    gain = hit * (math.log2(hit / size) - base)
                    if gain > best[0] + 1e-9:
                        middle = float(ranked[end - 1] + ranked[end]) / 2
                        best = (gain, (name, sign, float(f"{middle:.6g}")))
    return best[1]


def learn_rules(
    x: pd.DataFrame, bad: np.ndarray, *, max_rules: int = 12, max_conditions: int = 4, min_precision: float = 0.7, cuts: int = 200
) -> list[Rule]:
    """Rules for the ``bad`` rows of ``x``. Stops at the first rule that is too often wrong on unseen rows."""
    prune = np.arange(len(x)) % 3 == 2
    left = np.ones(len(x), bool)
    rules: list[Rule] = []
    while len(rules) < max_rules and (left & bad & ~prune).sum() >= 3:
        conditions, inside = [], left & ~prune
        while len(conditions) < max_conditions and bad[inside].any() and not bad[inside].all():
            found = _best_condition(x[inside], bad[inside], cuts)
            if found is None:
                break
            conditions.append(found)
            inside &= _covered(x, [found])

        def worth(kept):
            held = left & prune & _covered(x, kept)
            hit, size = (held & bad).sum(), held.sum()
            return (2 * hit - size) / max(size, 1), hit

        if not conditions:
            break
        kept = max((conditions[:k] for k in range(len(conditions), 0, -1)), key=worth)
        held = left & _covered(x, kept)
        unseen = held & prune
        if (held & bad).sum() < min_precision * held.sum() or (unseen & bad).sum() < min_precision * unseen.sum():
            break
        rules.append(Rule(tuple(kept)))
        left &= ~held
    return rules


def train_quality_rules(documents: DataFrame, labels: DataFrame, *, per_label: int = 5_000) -> list[Rule]:
    """Learns from the documents that ``labels`` (doc_id, quality 0 or 1) covers, at most ``per_label`` of each label.

    Documents with a null text or label are left out. Without low-quality
    examples the list is empty and keeps everything.
    """
    chosen = bounded_sample(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id", "quality", per_label)
    rows = documents.where("text is not null").select("doc_id", "text").join(chosen, "doc_id")
    features = [F.expr(sql).alias(name) for name, sql in FEATURES.items()]
    counted = rows.select("doc_id", "quality", text_counts("text").alias("c")).select("doc_id", "quality", "c.*")
    sample = counted.select("doc_id", "quality", *features).toPandas().sort_values("doc_id", ignore_index=True)
    return learn_rules(sample[list(FEATURES)], (sample.quality == 0).to_numpy())


def first_match(rules: list[Rule]) -> Column:
    """1-based number of the first rule that rejects a row of ``COUNTS``; null if none does."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        held = " AND ".join(f"({FEATURES[name]}) {sign} {value!r}D" for name, sign, value in rule.conditions)
        out = F.when(F.expr(held), number).otherwise(out)
    return out


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document, the basic length and repetition test, and whether the rules keep it.

    ``rule`` is the number of the rule that rejects a document. Null and empty
    texts have no words and fail the basic test.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = train_quality_rules(documents, read_table(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        documents.select("doc_id", text_counts("text").alias("c"))
        .select("doc_id", "c.*")
        .select("doc_id", *COUNTS[:5], failed.alias("base_failed"), first_match(rules).alias("rule"))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )
