"""Aligns the tokens of two tokenizers on the bytes of the same text.

The tokens of both are intervals of bytes. Sorted by their start, they fall
into groups wherever a start reaches the furthest end so far. Inside a group
every pair of overlapping tokens is a link. How often a pair of token ids is
linked in the whole corpus tells which id of one vocabulary corresponds to an
id of the other.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagerflow.llm.common import read_table, stored
from wagerflow.llm.packing import byte_pair_encoder, default_ranks

LONG = np.int64


def _piece_bytes(pieces, number: int) -> bytes:
    text = pieces.id_to_piece(number)
    return bytes([int(text[3:5], 16)]) if pieces.is_byte(number) else text.replace("▁", " ").encode()


class Tokenizers:
    """A byte-pair (A) and a piece vocabulary (B) that read each text with a space before it."""

    def __init__(self, ranks_path: str, pieces_path: str):
        import sentencepiece

        encode, end = byte_pair_encoder(ranks_path)
        with open(ranks_path, "rb") as lines:
            by_id = {int(number): base64.b64decode(token) for token, number in map(bytes.split, lines)}
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.encode = (lambda text: encode(" " + text), self.pieces.encode)
        self.tokens = ([by_id[k] for k in range(end)], [_piece_bytes(self.pieces, k) for k in range(self.pieces.vocab_size())])
        self.sizes = tuple(np.array([len(t) for t in tokens], LONG) for tokens in self.tokens)
        n = max(map(len, self.tokens))
        #: Ids as text, after each mark that may stand before them.
        self.written = {mark: np.array([b"%c%d" % (mark, k) for k in range(n)], object) for mark in b";|,"}

    def ids(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers, or none if either does not give back the text."""
        found = tuple(encode(text) for encode in self.encode)
        wanted = b" " + text.encode("utf-8", "surrogatepass")
        whole = all(b"".join([tokens[k] for k in ids]) == wanted for tokens, ids in zip(self.tokens, found))
        return found if whole else ([], [])


@dataclass
class Intervals:
    """Tokens of one tokenizer over several texts, laid out one after the other."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edges: np.ndarray
    """Number of the first token of each text, and one more at the end."""

    @classmethod
    def of(cls, ids: list[list[int]], sizes: np.ndarray) -> Intervals:
        flat = np.fromiter((k for text in ids for k in text), LONG, sum(map(len, ids)))
        ends = np.cumsum(sizes[flat])
        return cls(flat, ends - sizes[flat], ends, np.cumsum([0, *map(len, ids)]))


def coalesce(a: Intervals, b: Intervals) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every token of ``a`` and of ``b``."""
    starts, ends = np.concatenate([a.starts, b.starts]), np.concatenate([a.ends, b.ends])
    side = np.repeat([0, 1], [len(a.ids), len(b.ids)])
    order = np.lexsort((side, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.concatenate([[False], starts[order][1:] >= reach[:-1]])[: len(order)]
    group = np.empty(len(order), LONG)
    group[order] = np.cumsum(opens)
    return group[: len(a.ids)], group[len(a.ids) :]


def overlaps(a: Intervals, b: Intervals) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the tokens of ``a`` and ``b`` in every overlapping pair, in order."""
    first = np.searchsorted(b.ends, a.starts, "right")
    n = np.searchsorted(b.starts, a.ends) - first
    left = np.repeat(np.arange(len(a.ids)), n)
    return left, np.arange(len(left)) - np.repeat(np.cumsum(n) - n - first, n)


def _digests(tokenizers: Tokenizers, a: Intervals, b: Intervals, groups: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """SHA-256 per text of its groups, written as ``a1,a2|b1;a3|b2``; an empty string without tokens."""
    out = np.empty(len(a.ids) + len(b.ids), object)
    place = (
        np.arange(len(a.ids)) + np.searchsorted(groups[1], groups[0]),
        np.arange(len(b.ids)) + np.searchsorted(groups[0], groups[1], "right"),
    )
    for side, group, at, mark in zip((a, b), groups, place, b";|"):
        first = np.ones(len(group), bool)
        first[1:] = group[1:] != group[:-1]
        out[at] = np.where(first, tokenizers.written[mark][side.ids], tokenizers.written[ord(",")][side.ids])
    edges = (a.edges + b.edges).tolist()
    texts = (b"".join(out[i:j].tolist())[1:] for i, j in zip(edges[:-1], edges[1:]))
    return [hashlib.sha256(t).hexdigest() if t else "" for t in texts]


#: A row holds a block of documents: one entry each in the first lists. ``pairs`` are the distinct id pairs of the
#: block with their links ``n``; ``held`` (places in ``pairs``) and ``times`` say how often each document has them.
BLOCK = """block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>,
groups_sha256 array<string>, n_pairs array<long>, held binary, times binary, pairs array<long>, n array<long>"""
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _aligned(tokenizers: Tokenizers, ids: list, texts: list[str | None]) -> dict[str, object]:
    """One block row without its number."""
    both = [tokenizers.ids(text) if text else ([], []) for text in texts]
    a, b = (Intervals.of(list(side), sizes) for side, sizes in zip(zip(*both), tokenizers.sizes))
    groups = coalesce(a, b)
    left, right = overlaps(a, b)
    owner = np.searchsorted(a.edges, left, "right") - 1
    pairs, place = np.unique(a.ids[left] * len(tokenizers.tokens[1]) + b.ids[right], return_inverse=True)
    own, times = np.unique(owner * max(len(pairs), 1) + place, return_counts=True)
    opens = np.concatenate([[0], np.flatnonzero(groups[0][1:] != groups[0][:-1]) + 1])[: len(a.ids)]
    return {
        "doc_id": ids,
        "n_a": np.diff(a.edges),
        "n_b": np.diff(b.edges),
        "n_groups": np.diff(np.searchsorted(opens, a.edges)),
        "n_links": np.bincount(owner, minlength=len(texts)),
        "groups_sha256": _digests(tokenizers, a, b, groups),
        "n_pairs": np.bincount(own // max(len(pairs), 1), minlength=len(texts)),
        "held": (own % max(len(pairs), 1)).astype("<u4").tobytes(),
        "times": times.astype("<u4").tobytes(),
        "pairs": pairs,
        "n": np.bincount(place, minlength=len(pairs)),
    }


def align_tokens(documents: DataFrame, ranks_path: str, pieces_path: str, *, block_chars: int = 2_000_000) -> tuple[DataFrame, DataFrame]:
    """Aligns two tokenizers over ``documents`` (doc_id, text).

    Returns two tables. The first has a row per document row: tokens ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose id pair is the
    most frequent one of its B id), ``count_sum`` (corpus-wide frequency of the
    pair, summed over links) and ``groups_sha256``. The second has a row per
    linked id pair: ``a``, ``b``, their number of links ``count`` and ``is_best``.

    A null or empty text, and one that either tokenizer does not reproduce, has
    no tokens: zeros and an empty digest. Repeated rows count each.

    Documents are tokenised once, in blocks of about ``block_chars``. Only the
    distinct pairs of a block are exchanged to learn their frequency, so a pair
    that every document holds is one row per block.
    """

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers = Tokenizers(ranks_path, pieces_path)
        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def block() -> pd.DataFrame:
            return pd.DataFrame([{"block": number, **_aligned(tokenizers, ids, texts)}])

        for frame in frames:
            for doc_id, text in zip(frame.doc_id, frame.text):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(text)
                size += len(text or "") + 100
                if size >= block_chars:
                    yield block()
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield block()

    blocks = stored(documents.select("doc_id", "text").mapInPandas(align, BLOCK), "aligned-blocks")
    in_block = blocks.select("block", F.inline(F.arrays_zip("pairs", "n"))).withColumnRenamed("pairs", "pair")
    b_ids = _vocabulary_size(pieces_path)
    pairs = in_block.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b", F.col("pair") % b_ids)
    best = F.max("count").over(Window.partitionBy("b"))  # at most one row per A id
    pairs = stored(pairs.withColumn("is_best", F.col("count") == best), "linked-pairs")
    known = (
        in_block.join(pairs, "pair")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("pair", "count", "is_best"))).alias("known"))
        .select("block", "known.count", "known.is_best")
    )

    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                held, times = np.frombuffer(row.held, "<u4"), np.frombuffer(row.times, "<u4").astype(LONG)
                edges = np.cumsum([0, *row.n_pairs])
                out = {name: getattr(row, name) for name in ["doc_id", *COUNTS]}
                for name, value in (("n_best", row.is_best), ("count_sum", row.count_)):
                    total = np.zeros(len(held) + 1, LONG)
                    if len(held):
                        np.cumsum(np.asarray(value, LONG)[held] * times, out=total[1:])
                    out[name] = np.diff(total[edges])
                yield pd.DataFrame({**out, "groups_sha256": row.groups_sha256})

    columns = ["doc_id", *COUNTS, "groups_sha256", "n_pairs", "held", "times"]
    rows = blocks.select("block", *columns).join(known, "block", "left").select(*columns, F.col("count").alias("count_"), "is_best")
    counts = ", ".join(f"{c} long" for c in [*COUNTS, "n_best", "count_sum"])
    return (
        rows.mapInPandas(summed, f"doc_id long, {counts}, groups_sha256 string"),
        pairs.select(F.floor(F.col("pair") / b_ids).alias("a"), "b", "count", "is_best"),
    )


def _vocabulary_size(pieces_path: str) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=pieces_path).vocab_size()


def default_pieces() -> str:
    """Piece vocabulary of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups and links between the tokens of two tokenizers, for every document."""
    return align_tokens(read_table(spark, tables_dir, "documents"), default_ranks(), default_pieces())[0]
