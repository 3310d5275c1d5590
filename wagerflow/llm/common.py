"""Helpers shared by the corpus operators: table access, label splits, text as character codes."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerflow.sources.storage import new_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps then read files that outlive any executor instead of
    computing the rows again.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(doc_id: str, folds: int) -> Column:
    """Stable fold of a document: crc32 of its id's text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def bounded_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of each label, chosen by a hash of the key.

    The choice depends only on the keys, so a retried task or a second run
    picks the same rows. Labels must be few (it runs one top-k per label). Of a
    frequent label only rows with small hashes, about twice as many as wanted,
    reach the task that picks them.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().sort(label).collect()
    place = F.xxhash64(F.col(key))
    picked = []
    for value, count in counts:
        last = (min(count, 2 * per_label + 1_000) << 64) // count - (1 << 63) - 1
        near = rows.where((F.col(label) == value) & (place <= last))
        picked.append(near.orderBy(place, F.col(key)).limit(per_label))
    if not picked:
        return rows.limit(0)
    out = picked[0]
    for more in picked[1:]:
        out = out.unionAll(more)
    return out


BETWEEN_WORDS = re.compile(r"(?<=\w\w)\s(?=\w\w)")


def char_codes(text: str) -> np.ndarray:
    """Code points of a text as an array."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def pieces(texts: Iterable[str | None], max_chars: int = 1_000_000) -> Iterator[tuple[np.ndarray, np.ndarray, str]]:
    """Texts joined into groups: (text number of each part, position of the newline before it, joined text).

    A group holds about ``max_chars`` characters; a longer text is cut into
    parts in groups that follow each other, so memory does not grow with one
    text. A cut lies between two words of several letters, never inside a word
    or a word that is spelled out with blanks. Nulls count as empty texts.
    """
    owners: list[int] = []
    parts: list[str] = []
    size = 0

    def group():
        starts = np.cumsum([0, *(len(part) + 1 for part in parts[:-1])])
        return np.array(owners), starts, "\n" + "\n".join(parts)

    for i, text in enumerate(texts):
        rest = text or ""
        while True:
            part = rest
            cut = BETWEEN_WORDS.search(rest, max_chars) if len(rest) > max_chars else None
            if cut:
                part = rest[: cut.start()]
            owners.append(i)
            parts.append(part)
            size += len(part) + 1
            rest = rest[len(part) + 1 :]  # the newline before the next part stands for the blank
            if size >= max_chars:
                yield group()
                owners, parts, size = [], [], 0
            if not rest:
                break
    if parts:
        yield group()
