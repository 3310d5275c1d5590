"""Token alignment against a byte-by-byte comparison. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from conftest import sf_dir
from wagerflow.llm.alignment import align_tokens, aligned_documents, default_pieces
from wagerflow.llm.packing import default_ranks


def unmapped_bytes() -> dict[str, int]:
    """Bytes of the characters that byte-level vocabularies write for them."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def compared(texts):
    """Results of each text, found by walking over its bytes."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=default_pieces())
    byte_of = unmapped_bytes()
    rows, total = [], Counter()
    for text in texts:
        sides = []
        if text:
            a_ids = a.encode(" " + text, add_special_tokens=False).ids
            sides.append([(k, bytes(byte_of[c] for c in a.id_to_token(k))) for k in a_ids])
            pieces = [(k, b.id_to_piece(k)) for k in b.encode(text)]
            sides.append([(k, bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode()) for k, p in pieces])
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
            rows.append(None)
            continue
        owners = [[i for i, (_, token) in enumerate(side) for _ in token] for side in sides]
        links = {(x, y): (sides[0][x][0], sides[1][y][0]) for x, y in zip(*owners)}
        groups, ends = [([], [])], None
        for k, (x, y) in enumerate(zip(*owners)):
            if k and x != owners[0][k - 1] and y != owners[1][k - 1]:
                groups.append(([], []))
            for side, i, own in ((0, x, owners[0]), (1, y, owners[1])):
                if not k or own[k - 1] != i:
                    groups[-1][side].append(str(sides[side][i][0]))
        total.update(links.values())
        text = ";".join("|".join(",".join(side) for side in group) for group in groups)
        rows.append((len(sides[0]), len(sides[1]), len(groups), list(links.values()), hashlib.sha256(text.encode()).hexdigest()))
    highest = Counter()
    for (_, y), n in total.items():
        highest[y] = max(highest[y], n)
    return [
        (r[0], r[1], r[2], len(r[3]), sum(total[p] == highest[p[1]] for p in r[3]), sum(total[p] for p in r[3]), r[4]) if r else (0,) * 6 + ("",)
        for r in rows
    ], total


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def test_odd_texts_equal_a_comparison_byte_by_byte(spark):
    texts = [
        None, "", " ", "a", "  two  blanks ", "it's 12,345 <|endoftext|> <s> </s>", "zażółć gęślą jaźń 😀👩‍👩‍👧", "\n\n\t x\r\n",
        "▁ marks ▁▁", "\x00\x01 control", "the same words", "the same words", "é" * 3000, "word " * 4000, " " * 20_000 + "end", "<0x41> <unk>",
        "á ﬁ Ａ", "漢字かな交じり文",
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS block", "'x' AS pairs")
    found, pairs = align_tokens(documents, default_ranks(), default_pieces(), block_chars=5_000)
    rows, total = compared(texts)
    assert [tuple(r[c] for c in COLUMNS) for r in found.sort("doc_id").collect()] == rows
    assert {(r.a, r.b): r["count"] for r in pairs.collect()} == total


def test_no_documents_have_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert [t.count() for t in align_tokens(documents, default_ranks(), default_pieces())] == [0, 0]


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_tables_equal_a_comparison_byte_by_byte(spark, tables):
    texts = spark.read.parquet(f"{sf_dir(tables)}/documents.parquet").select("doc_id", "text").sort("doc_id").collect()
    found = aligned_documents(spark, sf_dir(tables)).sort("doc_id").collect()
    assert [r.doc_id for r in found] == [r.doc_id for r in texts]
    assert [tuple(r[c] for c in COLUMNS) for r in found] == compared([r.text for r in texts])[0]
