"""Token ids of documents, packed into fixed-length rows for training.

Documents are tokenised and split into segments of at most one row. Best-fit
decreasing then puts each segment, longest first, into the fullest row that
still has room; a segment tree over free capacities finds that row. Each packed
row carries the cumulative segment lengths and positions that restart with
every segment, so attention can be kept inside documents.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from wagerflow.llm.common import read_table

#: How the byte-pair vocabularies expect text to be cut before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Blanks as ``SPLIT`` sees them, in runs that are too long for its search.
LONG_BLANK = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")
#: Vocabularies of up to 65,536 ids and rows of up to 65,536 tokens fit.
ID = np.dtype("<u2")


class CapacityTree:
    """Open rows by free room; finds the fullest row that still has room for a segment.

    A segment tree over the capacities 0..length counts the rows below each
    node, so a search climbs to the nearest larger capacity and descends again.
    """

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += change
            node //= 2

    def put(self, row: int, capacity: int) -> None:
        self.rows[capacity].append(row)
        self._add(capacity, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Removes and returns (row, capacity) with the smallest capacity of at least ``size``."""
        node = size + self.leaves
        while not self.count[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return self.rows[capacity].pop(), capacity


def best_fit_rows(sizes: list[int], length: int) -> list[list[int]]:
    """Segment numbers of each row, so that the sizes in a row sum to ``length`` at most."""
    tree = CapacityTree(length)
    rows: list[list[int]] = []
    for segment in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        row, capacity = tree.take(sizes[segment]) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(segment)
        if capacity > sizes[segment]:
            tree.put(row, capacity - sizes[segment])
    return rows


def byte_pair_encoder(ranks_path: str):
    """(function from text to ids, id that ends a document) of a byte-pair rank file.

    A run of blanks is one piece up to its last blank, which belongs to what
    follows. Very long runs are cut out by this rule before the search for
    pieces, whose stack they would overflow; the ids stay the same.
    """
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        ids, done = [], 0
        for run in LONG_BLANK.finditer(text) if len(text) >= 10_000 else ():
            last = run.end() if run.end() == len(text) else run.end() - 1
            ids += encoding.encode_ordinary(text[done : run.start()])
            ids += encoding._encode_single_piece(text[run.start() : last])
            done = last
        return ids + encoding.encode_ordinary(text[done:]) if done else encoding.encode_ordinary(text)

    return encode, len(ranks)


PACKED = "doc_ids array<long>, doc_offsets array<int>, cu_seqlens array<int>, input_ids binary, position_ids binary"


def _packed(segments: list[tuple[int, int, np.ndarray]], length: int, padding: int) -> pd.DataFrame:
    rows = []
    for row in best_fit_rows([len(ids) for _, _, ids in segments], length):
        own = [segments[k] for k in row]
        ends = np.cumsum([0, *(len(ids) for *_, ids in own)])
        ids, positions = np.full(length, padding, ID), np.zeros(length, ID)
        ids[: ends[-1]] = np.concatenate([ids for *_, ids in own])
        positions[: ends[-1]] = np.concatenate([np.arange(len(ids)) for *_, ids in own])
        rows.append(([d for d, *_ in own], [o for _, o, _ in own], ends.tolist(), ids.tobytes(), positions.tobytes()))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in PACKED.split(", ")])


def pack_documents(
    documents: DataFrame, ranks_path: str, *, length: int = 2048, batch_tokens: int = 4_000_000
) -> DataFrame:
    """Token rows of ``length`` ids from ``documents`` (doc_id, text).

    Each result row is one row of the id matrix: ``input_ids`` and
    ``position_ids`` are ``length`` little-endian unsigned 16-bit numbers
    (``unpack`` reads them), ``cu_seqlens`` the cumulative segment lengths from
    0 on, and ``doc_ids`` and ``doc_offsets`` say which document, and which of
    its tokens, each segment starts with. Every document ends with the end
    token, which also fills the rest of a row. Joining a document's segments by
    offset gives all its tokens. Null and empty texts have no tokens and appear
    in no row; a repeated document is packed again.

    Every task packs its own documents, ``batch_tokens`` at a time, so nothing
    is shuffled and memory is bounded.
    """

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = byte_pair_encoder(ranks_path)
        segments: list[tuple[int, int, np.ndarray]] = []
        waiting = 0
        for frame in frames:
            for doc_id, text in zip(frame.doc_id, frame.text):
                if not text:
                    continue
                ids = np.array([*encode(text), end], ID)
                segments += [(doc_id, i, ids[i : i + length]) for i in range(0, len(ids), length)]
                waiting += len(ids)
                if waiting >= batch_tokens:
                    yield _packed(segments, length, end)
                    segments, waiting = [], 0
        if segments:
            yield _packed(segments, length, end)

    return documents.select("doc_id", "text").mapInPandas(pack, PACKED)


def unpack(numbers: bytes) -> np.ndarray:
    """The ids or positions of a packed row."""
    return np.frombuffer(numbers, ID)


def default_ranks() -> str:
    """Rank file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of 2,048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_ranks())
