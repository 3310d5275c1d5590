"""Audit of how quality filters interact: what each one removes in every order of application.

Whether a document fails each of the five filters does not depend on their
order. So one pass over the texts counts the documents of each part for every
combination of failures. These counts are a tensor with one axis per filter;
selecting "pass", "fail" or "all" along each axis and summing gives the result
of any step of any order, without reading the documents again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerflow.llm.common import read_table, stored
from wagerflow.llm.words import BETWEEN_BLANKS, EXACT, bytes_of, text_groups, word_hashes

FILTERS = {
    "A": "fewer than 50 words",
    "B": "fewer than 65 distinct words per 100 words",
    "C": "over 5 capital letters A-Z per 100 characters",
    "D": "holds one of # $ % & * |",
    "E": "repeats the text of a document with a lower id",
}
N = len(FILTERS)
CAPITALS = bytes_of((0x41, 0x5A))
SYMBOLS = bytes_of(*((ord(c), ord(c)) for c in "#$%&*|"))
CHARACTERS = ~bytes_of((0x80, 0xBF))
#: What to sum along a filter's axis of length 2 (0: passed, 1: failed).
PASS, FAIL, ALL = [1, 0], [0, 1], [1, 1]


def text_failures(column: pa.Array) -> np.ndarray:
    """Which of the first four filters each text fails, as bits from 1 (A) to 8 (D)."""
    out = np.zeros(len(column), np.int32)
    for texts in text_groups(column):
        starts, ends, first = texts.words(BETWEEN_BLANKS)
        hashes = word_hashes(texts.data, starts, ends, EXACT)
        n_words = np.diff(first)
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])])
        out[texts.rows] = (
            (n_words < 50)
            + 2 * (100 * distinct < 65 * n_words)
            + 4 * (100 * texts.count(CAPITALS) > 5 * texts.count(CHARACTERS))
            + 8 * (texts.count(SYMBOLS) > 0)
        )
    return out


def _judged(documents: DataFrame, part: str) -> DataFrame:
    """Part, text digest and failures of the first four filters of every document."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failures = pa.array(text_failures(batch.column("text")), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], failures], names=["doc_id", "part", "digest", "fails"])

    text = F.coalesce("text", F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.md5(text.cast("binary"))).alias("digest"),
        text.alias("text"),
    ).mapInArrow(judge, "doc_id long, part string, digest binary, fails int")


def failure_counts(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Documents of each part by combination of failed filters: ``part``, ``fails`` (bits), ``n``, ``good``, ``toxic``.

    Copies of one text are summed before their lowest id is looked for, so a
    text that a third of all rows repeat is no burden for one task.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    judged = _judged(documents, part).join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"])
    kind = ["digest", "part", "fails", "good", "toxic"]
    by_id = judged.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    texts = stored(
        by_id.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("lowest")), "audited-texts"
    )
    first = texts.groupBy("digest").agg(F.min("lowest.doc_id").alias("first"))
    original = F.when(F.col("lowest.doc_id") == F.col("first"), F.col("lowest.n")).otherwise(0)
    repeats = F.struct((F.col("fails") + 16).alias("fails"), (F.col("n") - original).alias("n"))
    return (
        texts.join(first, "digest")
        .select("part", "good", "toxic", F.inline(F.array(F.struct("fails", original.alias("n")), repeats)))
        .groupBy("part", "fails")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    )


def _steps() -> list[tuple[str, int, int, list[int]]]:
    """(order, step from 1 on, its filter, filters applied before) for all orders."""
    return [
        ("".join(list(FILTERS)[f] for f in order), k + 1, order[k], list(order[:k]))
        for order in permutations(range(N))
        for k in range(N)
    ]


def contract(tensor: np.ndarray, selections: np.ndarray) -> np.ndarray:
    """Sums of ``tensor`` (parts, measures, 2, 2, 2, 2, 2) for each row of ``selections`` (steps, filters, 2)."""
    return np.einsum("pmabcde,sa,sb,sc,sd,se->spm", tensor, *selections.transpose(1, 0, 2), optimize=True)


def step_results(tensor: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of every step and part, from a tensor of all, good and toxic documents."""
    steps = _steps()

    def select(of_filter, of_earlier, of_later) -> np.ndarray:
        return np.array(
            [[of_filter if f == own else of_earlier if f in earlier else of_later for f in range(N)] for _, _, own, earlier in steps]
        )

    removed = contract(tensor, select(FAIL, PASS, ALL))
    by_filter = np.zeros((N, tensor.shape[0]), np.int64)
    own = np.array([s[2] for s in steps])
    np.add.at(by_filter, own, removed[:, :, 0])
    return {
        "kept": contract(tensor, select(PASS, PASS, ALL))[:, :, 0],
        "removed": removed[:, :, 0],
        "redundant": contract(tensor, select(FAIL, ALL, ALL))[:, :, 0] - removed[:, :, 0],
        "unique_fails": contract(tensor, select(FAIL, PASS, PASS))[:, :, 0],
        "good_lost": removed[:, :, 1],
        "toxic_lost": removed[:, :, 2],
        "shapley": by_filter[own],
    }


COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)


def audit_filters(documents: DataFrame, labels: DataFrame, *, part: str = "source", parts_at_once: int = 50) -> DataFrame:
    """What each of ``FILTERS`` removes from ``documents`` (doc_id, text, ``part``), in all 120 orders.

    One row per part, ``filter_order`` and ``step``. ``kept`` and ``removed``
    count documents after and at this step, ``redundant`` those that fail its
    filter but were gone before, ``unique_fails`` those that fail no other
    filter. ``good_lost`` and ``toxic_lost`` are the removed documents that
    ``labels`` (doc_id, quality, toxic) marks with 1. ``shapley`` sums what the
    filter removes over all orders; divided by 120 it is its fair share.

    Null texts count as empty, null parts as the empty string. Rows that repeat
    an id count as documents of their own, none a copy of the other; a label
    given twice counts if one of its rows has it. Without documents there are
    no parts and no rows.
    """
    steps = _steps()

    def results(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(0, len(frame), parts_at_once):
                some = frame.iloc[i : i + parts_at_once]
                tensor = np.zeros((len(some), 3, 2**N), np.int64)
                for row, cells in enumerate(some.cells):
                    for c in cells:
                        tensor[row, :, c["fails"]] = c["n"], c["good"], c["toxic"]
                # The last axis changes fastest and so holds the lowest bit, the first filter.
                tensor = tensor.reshape(-1, 3, *[2] * N).transpose(0, 1, *range(N + 1, 1, -1))
                found = step_results(tensor)
                yield pd.DataFrame(
                    {
                        "part": np.tile(some.part.to_numpy(), len(steps)),
                        "filter_order": np.repeat([s[0] for s in steps], len(some)),
                        "step": np.repeat(np.array([s[1] for s in steps], np.int32), len(some)),
                        **{name: found[name].ravel() for name in COUNTS},
                    }
                )

    cells = failure_counts(documents, labels, part).groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
    return cells.mapInPandas(results, AUDIT)


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interaction of the quality filters within each source of the documents."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
