"""Near-duplicate documents: Jaccard join of word shingles through a MinHash LSH forest.

Texts with equal shingle sets form a class; one of them stands for it. The
MinHash signature of each representative is a path in several prefix tries,
kept as one sorted list: texts that share a prefix stand next to each other, so
the common prefix of neighbours says at which lengths they meet. Matches start
at full length and are shortened until links at the threshold would meet with
the target recall, and until the known links of a few hundred probe texts do.
Candidates are then gathered in clusters, and every pair in a cluster is
compared exactly, in blocks of bounded size. Only totals per text and one link
to each connected text leave a block, never all pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerflow.llm.common import read_table, stored
from wagerflow.llm.components import components

WORD = re.compile(r"\w+")
SHINGLE = 5
TREES = 24
LONGEST_PREFIX = 8
MIX = np.random.RandomState(11)
#: Odd multipliers: one per word of a shingle and per hash function.
WORD_FACTORS = MIX.randint(0, 1 << 62, SHINGLE).astype(np.uint64) * np.uint64(2) + np.uint64(1)
HASH_FACTORS = MIX.randint(0, 1 << 31, (TREES, LONGEST_PREFIX)).astype(np.uint32) * np.uint32(2) + np.uint32(1)
HASH_SHIFTS = MIX.randint(0, 1 << 31, (TREES, LONGEST_PREFIX)).astype(np.uint32)


def prefix_length(threshold: float, target_recall: float, meeting: dict[int, int]) -> int:
    """Shortens the common prefix from its full length until the forest reaches the target recall.

    Recall is that expected of links at the threshold, or that of known links
    if it is lower; ``meeting`` counts these by the longest prefix that they share.
    """
    length = LONGEST_PREFIX
    known = sum(meeting.values())
    while length > 1:
        met = sum(n for shared, n in meeting.items() if shared >= length)
        if 1 - (1 - threshold**length) ** TREES >= target_recall and met >= target_recall * known:
            break
        length -= 1
    return length


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of five lower-cased words.

    A shorter text is one shingle; a text without words has none.
    """
    words = WORD.findall(text.lower()) if text else []
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    size = min(SHINGLE, len(hashes))
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        total += hashes[k : len(hashes) - size + 1 + k] * WORD_FACTORS[k]
    return np.unique(total ^ (total >> np.uint64(29)))


def trie_paths(sets: np.ndarray) -> np.ndarray:
    """Path of a shingle set in each trie: the trie's number, then 16 bits of one MinHash per level."""
    low = (sets >> np.uint64(32)).astype(np.uint32)
    smallest = np.full((TREES, LONGEST_PREFIX), np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(low), 2_000):
        mixed = (low[i : i + 2_000] ^ HASH_SHIFTS[..., None]) * HASH_FACTORS[..., None]
        mixed ^= mixed >> np.uint32(16)
        mixed *= np.uint32(0x45D9F3B)
        np.minimum(smallest, mixed.min(2), out=smallest)
    return np.column_stack([np.arange(TREES), smallest & np.uint32(0xFFFF)]).astype(">u2")


def shared_levels(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Levels that two paths have in common, for each row; 0 if they belong to different tries."""
    return np.maximum(np.logical_and.accumulate(left == right, axis=1).sum(1) - 1, 0)


class Probes:
    """Shingles of some texts, arranged to find the links of any other text to them."""

    def __init__(self, texts: list[str], threshold: float):
        sets = [shingles(t) for t in texts]
        self.sizes = np.array([len(s) for s in sets], int)
        self.paths = [trie_paths(s) for s in sets]
        values = np.concatenate([*sets, np.zeros(0, np.uint64)])
        order = np.argsort(values, kind="stable")
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.shingles, self.first, self.count = np.unique(values[order], return_index=True, return_counts=True)
        self.threshold = threshold

    def meeting(self, found: np.ndarray, paths: np.ndarray) -> list[int]:
        """Longest prefix that a text shares with each probe it is linked to."""
        at = np.searchsorted(self.shingles, found)
        at = at[self.shingles[np.minimum(at, len(self.shingles) - 1)] == found] if len(self.shingles) else at[:0]
        if not len(at):
            return []
        n = self.count[at]
        places = np.repeat(self.first[at] - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(self.holders[places], minlength=len(self.sizes))
        union = self.sizes + len(found) - common
        linked = np.flatnonzero((common >= self.threshold * union) & (common < union))
        return [int(shared_levels(self.paths[k], paths).max()) for k in linked]


def _probes(documents: DataFrame, threshold: float, number: int, max_chars: int = 20_000) -> Probes:
    """Up to ``number`` texts of at most ``max_chars`` characters, chosen by a hash of their ids."""
    ids = documents.where(F.length("text").between(1, max_chars)).select("doc_id")
    chosen = F.broadcast(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(number))
    texts = documents.where(F.length("text").between(1, max_chars)).join(chosen, "doc_id", "left_semi")
    return Probes([r.text for r in texts.select("text").distinct().limit(number).collect()], threshold)


def _signatures(documents: DataFrame, probes: Probes) -> DataFrame:
    """Shingle-set digest and trie paths of each text; a text without words gets a digest of its own and no paths.

    ``meeting`` has the longest shared prefix for each link to a probe.
    """

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame.doc_id, frame.text):
                found = shingles(text)
                if len(found):
                    paths = trie_paths(found)
                    digest = xxhash.xxh3_128_digest(found.tobytes())
                    rows.append((doc_id, digest, len(found), paths.tobytes(), probes.meeting(found, paths)))
                else:
                    rows.append((doc_id, str(doc_id).encode(), 0, b"", []))
            yield pd.DataFrame(rows, columns=["doc_id", "digest", "n_shingles", "paths", "meeting"])

    return documents.mapInPandas(sign, "doc_id long, digest binary, n_shingles long, paths binary, meeting array<int>")


def _neighbours(entries: DataFrame) -> DataFrame:
    """Levels that each entry (path, class_id) of the sorted tries shares with the one before it in its partition.

    Pairs without a common level are left out. The first and last entry of each
    partition are returned too, with their path and without ``other``.
    """

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for frame in frames:
            if frame.empty:
                continue
            if last is None:
                yield frame[:1].assign(other=None, levels=None)
            else:
                frame = pd.concat([last, frame])
            last = frame[-1:]
            paths = np.frombuffer(b"".join(frame.path), ">u2").reshape(len(frame), -1)
            levels = shared_levels(paths[1:], paths[:-1])
            pairs = pd.DataFrame({"path": None, "class_id": frame.class_id[1:], "other": frame.class_id.to_numpy()[:-1], "levels": levels})
            yield pairs[levels > 0]
        if last is not None:
            yield last.assign(other=None, levels=None)

    ordered = entries.select("path", "class_id").sortWithinPartitions("path", "class_id")
    return ordered.mapInPandas(compare, "path binary, class_id long, other long, levels int")


def _candidates(classes: DataFrame, length: int) -> DataFrame:
    """Clusters of representatives that share a prefix of ``length`` levels, directly or through others."""
    width = 2 * (LONGEST_PREFIX + 1)
    tries = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    entries = classes.where("n_shingles > 0").select("class_id", "paths", tries.alias("trie"))
    entries = entries.select(F.substring("paths", F.col("trie") * width + 1, F.lit(width)).alias("path"), "class_id")
    inside = stored(_neighbours(entries.repartitionByRange("path", "class_id")), "neighbours")
    # Two entries per partition are left, whose neighbours stand in other partitions.
    across = _neighbours(inside.where("other is null").repartition(1))
    edges = inside.unionAll(across).where(F.col("levels") >= length)
    return components(edges.select(F.col("class_id").alias("u"), F.col("other").alias("v")))


def _shared_counts(left: list[np.ndarray], right: list[np.ndarray] | None) -> np.ndarray:
    """Common shingles of every pair of sets from ``left`` and ``right`` (or both from ``left``)."""
    values = np.concatenate([*left, *(right or [])])
    row = np.repeat(np.arange(len(left) + len(right or [])), [len(s) for s in [*left, *(right or [])]])
    order = np.argsort(values, kind="stable")
    values, row = values[order], row[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    often = np.bincount(column)[column] > 1
    row, column = row[often], np.cumsum(new[often]) - 1
    n = len(left) + len(right or [])
    out = np.zeros((len(left), n - len(left) if right else n), np.float32)
    width = max(64, 4_000_000 // n)
    for i in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        first, last = np.searchsorted(column, [i, i + width])
        held = np.zeros((n, width), np.float32)
        held[row[first:last], column[first:last] - i] = 1
        out += held[: len(left)] @ (held[len(left) :] if right else held).T
    return out


def _links(
    ids: np.ndarray, sets: list[np.ndarray], is_left: np.ndarray, one_block: bool, threshold: float
) -> pd.DataFrame:
    """Compares the texts of one block with each other, or those of a left block with those of a right one.

    Returns per text with links: their number, and the smallest id connected to it here.
    """
    a = np.flatnonzero(is_left)
    b = a if one_block else np.flatnonzero(~is_left)
    if not len(a) or not len(b):
        return pd.DataFrame({"class_id": [], "n_links": [], "linked_to": []}, dtype="int64")
    common = _shared_counts([sets[k] for k in a], None if b is a else [sets[k] for k in b])
    size = np.array([len(s) for s in sets], np.float32)
    similar = common >= threshold * (size[a][:, None] + size[b] - common) - 1e-3
    similar &= ids[a][:, None] != ids[b]
    label, count = ids.copy(), np.zeros(len(ids), int)
    count[a] = similar.sum(1)
    if b is not a:
        count[b] = similar.sum(0)
    none = np.iinfo(np.int64).max
    while True:
        before = label.copy()
        label[a] = np.minimum(label[a], np.where(similar, label[b], none).min(1, initial=none))
        label[b] = np.minimum(label[b], np.where(similar, label[a][:, None], none).min(0, initial=none))
        if (label == before).all():
            break
    linked = count > 0
    return pd.DataFrame({"class_id": ids[linked], "n_links": count[linked], "linked_to": label[linked]})


def _verified(texts: DataFrame, threshold: float, block_texts: int, block_shingles: int) -> DataFrame:
    """Exact links among ``texts`` (cluster, class_id, text), one pair of blocks at a time."""

    def prepare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["shingles"] = [shingles(t).tobytes() for t in frame.pop("text")]
            yield frame

    n_blocks = F.greatest(F.ceil(F.col("n_texts") / block_texts), F.ceil(F.col("n_shingles") / block_shingles))
    block = F.pmod(F.xxhash64("class_id"), "n_blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
    placed = (
        texts.withColumn("n_blocks", n_blocks)
        .select("cluster", "class_id", "n_blocks", block.alias("block"), "text")
        .mapInPandas(prepare, "cluster long, class_id long, n_blocks long, block long, shingles binary")
        .withColumn("other", other)
        .select(
            "cluster",
            F.least("block", "other").alias("a"),
            F.greatest("block", "other").alias("b"),
            (F.col("block") <= F.col("other")).alias("is_left"),
            "class_id",
            "shingles",
        )
        .repartition("cluster", "a", "b")
        .sortWithinPartitions("cluster", "a", "b")
    )

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, rows = None, []
        for frame in frames:
            for row in zip(*(frame[c] for c in frame)):
                if row[:3] != key:
                    if len(rows) > 1:
                        yield compared(rows)
                    key, rows = row[:3], []
                rows.append(row)
        if len(rows) > 1:
            yield compared(rows)

    def compared(rows: list[tuple]) -> pd.DataFrame:
        rows = list({r[4]: r for r in rows}.values())  # a repeated document row counts once
        sets = [np.frombuffer(r[5], np.uint64) for r in rows]
        ids, is_left = np.array([r[4] for r in rows]), np.array([r[3] for r in rows])
        return _links(ids, sets, is_left, rows[0][1] == rows[0][2], threshold)

    return placed.mapInPandas(compare, "class_id long, n_links long, linked_to long")


def near_duplicates(
    documents: DataFrame,
    *,
    threshold: float = 0.8,
    target_recall: float = 0.999,
    block_texts: int = 500,
    block_shingles: int = 1_000_000,
    probes: int = 500,
) -> DataFrame:
    """Groups ``documents`` (doc_id, text) whose shingle sets have a Jaccard similarity of ``threshold``.

    One row per document id: ``class_id`` (lowest id with the same shingle
    set), ``n_copies`` (other rows of that class), ``n_links`` (different
    texts that are similar enough) and ``group_id`` (lowest id that is
    connected through copies and links). Documents without words, null texts
    included, stand alone. If an id repeats with different texts, its lowest
    class counts. Rows without an id are left out.

    All links of ``probes`` texts are found by comparing them with every text;
    the forest's prefixes are shortened until it finds ``target_recall`` of them.
    """
    documents = documents.where("doc_id is not null").select("doc_id", "text")
    signed = stored(_signatures(documents, _probes(documents, threshold, probes)), "signatures")
    meeting = signed.select(F.explode("meeting").alias("levels")).groupBy("levels").count().collect()
    length = prefix_length(threshold, target_recall, {r.levels: r["count"] for r in meeting})
    digests = signed.groupBy("digest").agg(F.min("doc_id").alias("class_id"), (F.count("*") - 1).alias("n_copies"))
    members = stored(
        signed.select("doc_id", "digest")
        .join(digests, "digest")
        .groupBy("doc_id")
        .agg(F.min("class_id").alias("class_id"), F.min("n_copies").alias("n_copies")),
        "classes",
    )
    own_class = members.where("doc_id = class_id").select("class_id")
    classes = signed.withColumnRenamed("doc_id", "class_id").join(own_class, "class_id")

    clusters = stored(_candidates(classes, length).toDF("class_id", "cluster"), "clusters")
    sizes = clusters.join(classes.select("class_id", "n_shingles"), "class_id")
    sizes = sizes.groupBy("cluster").agg(F.count("*").alias("n_texts"), F.sum("n_shingles").alias("n_shingles"))
    texts = documents.withColumnRenamed("doc_id", "class_id").join(clusters.join(sizes, "cluster"), "class_id")
    links = stored(_verified(texts, threshold, block_texts, block_shingles), "links")

    groups = components(links.select(F.col("class_id").alias("u"), F.col("linked_to").alias("v")))
    counts = links.groupBy("class_id").agg(F.sum("n_links").alias("n_links"))
    return (
        members.join(counts, "class_id", "left")
        .join(groups.toDF("class_id", "group_id"), "class_id", "left")
        .select(
            "doc_id",
            "class_id",
            "n_copies",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("group_id", "class_id").alias("group_id"),
        )
    )


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class, group and number of links of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a lower id.

    Rows without an id or without words stay. Of rows that repeat an id, one stays.
    """
    surplus = near_duplicates(docs).where("doc_id <> group_id").select("doc_id")
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    kept = docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionAll(once)
