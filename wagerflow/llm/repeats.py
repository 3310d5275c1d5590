"""Finds passages that repeat across documents by content-defined chunking.

A gear hash rolls over the last 16 bytes of a text and cuts it wherever the
hash is small. Cuts depend only on the bytes just before them, so a passage is
cut alike wherever it stands, and text inserted before it moves no cut. Chunks
are compared by digest; runs of neighbouring repeated chunks form the passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerflow.llm.common import read_table
from wagerflow.llm.words import EXACT, Texts, text_groups, word_hashes

WINDOW = 16
#: Of cuts that lie closer together only the first counts, so a run of one character gives no tiny chunks.
LEAST_GAP = 4
#: One fixed random 16-bit number per byte value.
GEAR = np.random.RandomState(7).randint(0, 1 << 16, 256).astype(np.uint16)


def chunk_edges(texts: Texts, spacing: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every chunk, and the number of the text that it is in.

    One byte in ``spacing`` is a cut. No cut falls inside a character, nor
    where the hash still covers bytes of the text before.
    """
    rolled = GEAR[texts.data]
    step = 1
    while step < WINDOW:  # hash of twice as many bytes from two neighbouring hashes
        rolled[step:] += rolled[:-step] << np.uint16(step)
        step *= 2
    cut = rolled < (1 << 16) // spacing
    cut[:-1] &= (texts.data[1:] & 0xC0) != 0x80
    ends = np.flatnonzero(cut) + 1
    owner = np.searchsorted(texts.edges, ends, "right") - 1
    ends = ends[ends - texts.edges[owner] >= WINDOW]
    ends = ends[np.diff(ends, prepend=-LEAST_GAP) >= LEAST_GAP]
    filled = np.flatnonzero(np.diff(texts.edges))
    ends = np.union1d(ends, texts.edges[filled + 1])
    starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
    return starts, ends, np.searchsorted(texts.edges, starts, "right") - 1


CHUNKS = "digest long, doc_id long, start int, end int"


def document_chunks(documents: DataFrame, spacing: int) -> DataFrame:
    """Chunks of every text: 64-bit digest, document, first byte and end.

    A chunk also holds the bytes that decided on the cut before it. They are
    part of what two documents share, and they keep very short chunks from
    matching all over the corpus.
    """

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for texts in text_groups(batch.column("text")):
                starts, ends, owner = chunk_edges(texts, spacing)
                begins = texts.edges[owner]
                starts = np.maximum(starts - WINDOW, begins)
                while (inside := (texts.data[starts] & 0xC0) == 0x80).any():
                    starts = starts + inside
                digests = word_hashes(texts.data, starts, ends, EXACT).view(np.int64)
                columns = [digests, ids[texts.rows][owner], (starts - begins).astype(np.int32), (ends - begins).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["digest", "doc_id", "start", "end"])

    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(chunk, CHUNKS)


PASSAGES = "doc_id long, start int, size int, first_doc_id long, is_first boolean"


def _joined(pieces: list[tuple[int, int, int]]) -> list[list[int]]:
    """Sorted pieces (start, end, first document) that touch or overlap as one each, with the lowest document."""
    out: list[list[int]] = []
    for start, end, first in pieces:
        if out and start <= out[-1][1]:
            out[-1][1:] = max(out[-1][1], end), min(out[-1][2], first)
        else:
            out.append([start, end, first])
    return out


def divided(doc_id: int, pieces: list[tuple[int, int, int]], min_bytes: int) -> Iterator[tuple]:
    """Passages that shared pieces form, divided where another document holds the text first."""
    known = _joined([p for p in pieces if p[2] < doc_id])
    k = 0
    for start, end, _ in _joined(pieces):
        long_enough = end - start >= min_bytes
        while k < len(known) and known[k][0] < end:
            a, b, first = known[k]
            if long_enough:
                if start < a:
                    yield doc_id, start, a - start, doc_id, True
                yield doc_id, a, b - a, first, False
            start, k = b, k + 1
        if long_enough and start < end:
            yield doc_id, start, end - start, doc_id, True


def _passages(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Passages of every document from its shared ``pieces`` (doc_id, start, end, first_doc_id)."""

    def divide(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, *columns in zip(frame.doc_id, frame.start, frame.end, frame.first_doc_id):
                found = sorted(zip(*(c.tolist() for c in columns)))
                rows += divided(doc_id, found, min_bytes)
            yield pd.DataFrame(rows, columns=["doc_id", "start", "size", "first_doc_id", "is_first"])

    lists = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "first_doc_id")).alias("p"))
    return lists.select("doc_id", "p.start", "p.end", "p.first_doc_id").mapInPandas(divide, PASSAGES)


def _shared(chunks: DataFrame) -> DataFrame:
    """Digests that several documents hold, with the lowest of these."""
    held = chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
    return held.where("first_doc_id < last_doc_id").drop("last_doc_id")


def repeated_passages(documents: DataFrame, *, spacing: int = 24, min_bytes: int = 100) -> DataFrame:
    """Passages of ``documents`` (doc_id, text) that other documents hold too.

    A passage is a run of shared chunks of at least ``min_bytes``, divided where
    documents with lower ids hold only a part of it. One row per part, which may
    be shorter: ``doc_id``, ``start`` and ``size`` in bytes of the UTF-8 text,
    ``first_doc_id`` (lowest id that shares some of it) and ``is_first``, true if
    this document is the one that keeps the part.

    Up to the first cut and after the last one, about 20 bytes at each end, a
    shared text fills no whole chunk and is not reported. So of passages of 50
    words over 99% are found, of those just above ``min_bytes`` about half. Text
    that repeats one short pattern may have no cut inside. Null and empty texts
    and rows without an id have no passages; rows that repeat an id count as
    one document.
    """
    chunks = document_chunks(documents, spacing)
    return _passages(chunks.join(_shared(chunks), "digest").select("doc_id", "start", "end", "first_doc_id"), min_bytes)


def find_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that several documents share."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
