"""Benchmark decontamination: finds passages of test items in documents by Wu-Manber search.

The patterns are windows of consecutive item words, and a block is a pair of
neighbouring words. A shift table of fixed size says, for the hash of each
block, how many words may still follow it in a pattern. A block with a shift
of 5 so rules out that any pattern ends within the next 5 words, and a block
that no pattern holds rules out almost a whole window. Few positions are left;
the bucket of the words before such a position selects the patterns that may
end there, and a comparison of the words confirms them.

Documents are only read and never moved. The shift table is all that a task
needs of the benchmark; patterns and possible positions meet in a join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerflow.llm.common import read_table, stored
from wagerflow.llm.words import ALPHANUMERIC, LOWER, Texts, text_groups, word_hashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Lower-cased words: runs of ASCII letters, digits and any characters beyond ASCII."""
    return WORD.findall(text.translate(CAPITALS)) if text else []


def _blocks(hashes: np.ndarray, length: int, slots: int) -> np.ndarray:
    """Slot of the block that ends with each word: the word and the one before it, or the word alone for patterns of one."""
    mixed = hashes.copy()
    if length > 1:
        mixed[1:] += (hashes[:-1] ^ (hashes[:-1] >> np.uint64(29))) * FACTOR
    return ((mixed * FACTOR) >> np.uint64(20)) & np.uint64(slots - 1)


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Every window of every item: ``words`` in lower case, joined by blanks, and ``item_id`` as text."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for item_id, text in zip(frame.item_id, frame.text):
                words = words_of(text)
                size = min(window, len(words))
                rows += [(item_id, " ".join(words[i : i + size])) for i in range(len(words) - size + 1 if words else 0)]
            yield pd.DataFrame(rows, columns=["item_id", "words"])

    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    return items.mapInPandas(cut, "item_id string, words string")


def shift_tables(benchmark: DataFrame, window: int, slots: int) -> dict[int, np.ndarray]:
    """Shift table for each pattern length: ``window``, and that of items with fewer words.

    Each has ``slots`` entries of a byte, however large the benchmark is.
    Blocks with the same slot share the smaller shift.
    """

    def shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_groups(batch.column("text")):
                starts, ends, first = texts.words(ALPHANUMERIC)
                hashes = word_hashes(texts.data, starts, ends, LOWER)
                for a, b in zip(first[:-1], first[1:]):
                    length = int(min(window, b - a))
                    if length:
                        place = np.arange(min(2, length) - 1, b - a)
                        slot = _blocks(hashes[a:b], length, slots)[place].astype(np.int64)
                        shift = np.maximum(length - 1 - place, 0)
                        columns = [pa.array(np.full(len(place), length)), pa.array(slot), pa.array(shift)]
                        yield pa.RecordBatch.from_arrays(columns, names=["length", "slot", "shift"])

    found = (
        benchmark.where("item_id is not null")
        .select("text")
        .mapInArrow(shifts, "length long, slot long, shift long")
        .groupBy("length", "slot")
        .agg(F.min("shift").alias("shift"))
        .toPandas()
    )
    tables = {}
    for length, rows in found.groupby("length"):
        table = np.full(slots, length - min(2, length) + 1, np.uint8)
        table[rows.slot] = rows["shift"]
        tables[int(length)] = table
    return tables


def possible_ends(hashes: np.ndarray, place: np.ndarray, length: int, shifts: np.ndarray) -> np.ndarray:
    """Words at which a pattern of ``length`` words may end; ``place`` is each word's number in its text.

    Each block rules out the words before the one that its shift leads to. A
    block over the border of two texts only rules out words too near to the
    start of a text for a whole pattern.
    """
    at = np.arange(len(hashes))
    leads_to = np.maximum.accumulate(at + shifts[_blocks(hashes, length, len(shifts))])
    return np.flatnonzero((leads_to <= at) & (place >= length - 1))


SCAN = pa.struct(
    [("n_words", pa.int64()), ("windows", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.string())])))]
)


def _windows(texts: Texts, tables: dict[int, np.ndarray]) -> tuple[np.ndarray, list[list[dict]]]:
    """Number of words of each text, and the windows where a pattern may stand."""
    starts, ends, first = texts.words(ALPHANUMERIC)
    hashes = word_hashes(texts.data, starts, ends, LOWER)
    counts = np.diff(first)
    place = np.arange(len(starts)) - np.repeat(first[:-1], counts)
    found: list[list[dict]] = [[] for _ in counts]
    for length, shifts in tables.items():
        if len(starts) < length:
            continue
        last = possible_ends(hashes, place, length, shifts)
        for k, owner in zip(last.tolist(), (np.searchsorted(first, last, "right") - 1).tolist()):
            words = [bytes(texts.data[starts[i] : ends[i]]).decode() for i in range(k - length + 1, k + 1)]
            end = int(place[k]) + 1
            found[owner].append({"start": end - length, "end": end, "words": " ".join(words).translate(CAPITALS)})
    return counts, found


def _scan(tables: dict[int, np.ndarray]):
    @F.arrow_udf("n_words long, windows array<struct<start: int, end: int, words: string>>")
    def scan(column: pa.Array) -> pa.Array:
        counts, windows = np.zeros(len(column), np.int64), []
        for texts in text_groups(column):
            counts[texts.rows], found = _windows(texts, tables)
            windows += found
        return pa.StructArray.from_arrays([pa.array(counts), pa.array(windows, SCAN.field("windows").type)], fields=list(SCAN))

    return scan


class ItemSearch:
    """Search for the items of a ``benchmark`` (item_id, text) in documents.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window. Items without words or an id and null texts never
    match; repeated items count once.
    """

    def __init__(self, benchmark: DataFrame, *, window: int = 10, slots: int = 1 << 22):
        self.scan = _scan(shift_tables(benchmark, window, slots))
        held = _item_windows(benchmark, window).groupBy("words").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
        # Windows that the same items hold share a number, so a phrase of thousands of items is one value in a document.
        held = stored(held.withColumn("held_by", F.xxhash64("items", F.lit(7))), "benchmark-windows")
        self.windows = held.select("words", "held_by")
        self.items = held.groupBy("held_by").agg(F.first("items").alias("items"))

    def passages(self, scanned: DataFrame) -> DataFrame:
        """Confirmed windows of the texts in ``scanned`` (digest, scan): ``digest``, ``spans`` and ``held_by`` lists."""
        possible = scanned.where(F.size("scan.windows") > 0).dropDuplicates(["digest"])
        return (
            possible.select("digest", F.inline("scan.windows"))
            .join(self.windows, "words")
            .groupBy("digest")
            .agg(F.collect_list(F.array("start", "end")).alias("spans"), F.sort_array(F.collect_set("held_by")).alias("held_by"))
        )

    def items_of(self, passages: DataFrame) -> DataFrame:
        """Sorted ``items`` of each distinct ``held_by`` list, made once for all documents that share it."""
        return (
            passages.select(F.col("held_by").alias("lists"))
            .distinct()
            .select("lists", F.explode("lists").alias("held_by"))
            .join(self.items, "held_by")
            .select("lists", F.explode("items").alias("item"))
            .groupBy("lists")
            .agg(F.sort_array(F.collect_set("item")).alias("items"))
            .withColumnRenamed("lists", "held_by")
        )


def _digest(text: str = "text"):
    return F.unhex(F.md5(F.col(text).cast("binary")))


def find_test_items(documents: DataFrame, benchmark: DataFrame, output: str, *, window: int = 10, slots: int = 1 << 22) -> DataFrame:
    """``documents`` with a column ``output`` of the benchmark items that their text holds.

    It is a struct of ``n_words``, ``spans`` (word ranges [first, after last]
    of the windows that occur, perhaps overlapping) and ``items`` (ids as text,
    sorted). Null texts have no words. Rows that repeat stay as they are.
    """
    search = ItemSearch(benchmark, window=window, slots=slots)
    passages = stored(search.passages(documents.select(_digest().alias("digest"), search.scan("text").alias("scan"))), "passages")
    known = passages.join(search.items_of(passages), "held_by").select(F.col("digest").alias("_digest"), "spans", "items")
    empty = F.array()
    return (
        documents.withColumn("_scan", search.scan("text"))
        .join(known, _digest() == F.col("_digest"), "left")
        .select(
            *(documents[c] for c in documents.columns),
            F.struct(
                F.col("_scan.n_words").alias("n_words"),
                F.coalesce(known["spans"], empty.cast("array<array<int>>")).alias("spans"),
                F.coalesce(known["items"], empty.cast("array<string>")).alias("items"),
            ).alias(output),
        )
    )


def covered_words(spans):
    """Words that spans cover, counting words of overlapping spans once."""
    merged = F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda acc, s: F.struct(
            (acc.n + F.greatest(s[1] - F.greatest(s[0], acc.end), F.lit(0))).alias("n"),
            F.greatest(acc.end, s[1]).alias("end"),
        ),
    )
    return merged.n


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and which items occur."""
    search = ItemSearch(read_table(spark, tables_dir, "benchmark"))
    documents = read_table(spark, tables_dir, "documents")
    scanned = stored(documents.select("doc_id", _digest().alias("digest"), search.scan("text").alias("scan")), "scanned")
    passages = stored(search.passages(scanned), "passages")
    items = search.items_of(passages).select(
        "held_by", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256")
    )
    known = passages.select("digest", "held_by", covered_words(F.col("spans")).alias("n_hit")).join(items, "held_by")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return scanned.join(known, "digest", "left").select(
        "doc_id",
        F.col("scan.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    search = ItemSearch(read_table(spark, tables_dir, "benchmark"))
    passages = search.passages(docs.select(_digest().alias("digest"), search.scan("text").alias("scan")))
    held = stored(passages.select(F.col("digest").alias("_digest")), "contaminated")
    return docs.join(held, _digest() == F.col("_digest"), "left_anti")
