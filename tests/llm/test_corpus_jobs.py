"""Search, duplicates, packing, mixing, secrets and URL lists against brute force. All texts are made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import sf_dir
from wagerflow.llm import common, components, decontamination, mixing, near_duplicates, packing, repeats, secrets, url_lists


def words(rng, n, size=4000):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


@pytest.mark.parametrize("slots", [4, 1 << 20])
def test_benchmark_passages_match_a_plain_search(spark, slots):
    rng = random.Random(1)
    items = [(i, words(rng, n, 6)) for i, n in enumerate([3, 12, 15, 1, 0, 11])] + [(9, None), (0, "w1 w1")]
    texts = [words(rng, rng.randrange(60), 6) for _ in range(60)] + [None, "", "W1 w2, W3!", items[2][1].upper()]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, items int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_test_items(docs, bench, "found", slots=slots)
    n_hit = decontamination.covered_words(F.col("found.spans"))
    for row in found.select("text", "found", n_hit.alias("n_hit"), "items").collect():
        text, hit, ids = decontamination.words_of(row.text), set(), set()
        for item_id, item in items:
            own = decontamination.words_of(item)
            size = min(10, len(own))
            for i in range(len(own) - size + 1 if own else 0):
                for j in range(len(text) - size + 1):
                    if text[j : j + size] == own[i : i + size]:
                        hit |= set(range(j, j + size))
                        ids.add(str(item_id))
        assert (row.found.n_words, row.n_hit, row.found["items"]) == (len(text), len(hit), sorted(ids))


def test_a_phrase_of_thousands_of_items_is_one_row_per_document(spark):
    rng = random.Random(8)
    phrase = words(rng, 10)
    bench = spark.range(3000).select(F.col("id").alias("item_id"), F.concat(F.lit(phrase + " own"), "id").alias("text"))
    texts = spark.range(200).select(F.concat(F.lit(phrase + " w"), "id").alias("text"))
    search = decontamination.ItemSearch(bench)
    found = search.passages(texts.select("text", F.md5("text").alias("digest"), search.scan("text").alias("scan"))).cache()
    assert found.agg(F.count("*"), F.sum(F.size("spans") + F.size("held_by"))).first()[:] == (200, 400)
    assert [len(r["items"]) for r in search.items_of(found).collect()] == [3000]


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_contamination_report_equals_a_plain_search(spark, tables):
    read = lambda name: spark.read.parquet(f"{sf_dir(tables)}/{name}.parquet")
    windows: dict[tuple, set] = {}
    for r in read("benchmark").collect():
        own = decontamination.words_of(r.text)
        for i in range(max(len(own) - 9, 1) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(str(r.item_id))
    lengths = {len(w) for w in windows}
    texts = {r.doc_id: decontamination.words_of(r.text) for r in read("documents").collect()}
    rows = decontamination.contamination_report(spark, sf_dir(tables)).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows:
        own, hit, ids = texts[r.doc_id], set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                held = windows.get(tuple(own[i : i + n]))
                if held:
                    hit |= set(range(i, i + n))
                    ids |= held
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert tuple(r)[1:] == (len(own), len(hit), len(ids), digest, bool(hit))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(2)
    base = [words(rng, 120) for _ in range(15)]
    texts = []
    for text in base:
        for _ in range(8):
            own = text.split()
            for _ in range(rng.randrange(5)):
                own[rng.randrange(len(own))] = f"new{rng.randrange(999)}"
            texts.append(" ".join(own))
    texts += [texts[0], texts[0].upper(), "two words", "two words", "", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, block_texts=3).collect()}
    sets = {i: frozenset(near_duplicates.shingles(t).tolist()) for i, t in enumerate(texts)}
    assert len(got) == len(texts)
    for i, own in sets.items():
        linked = {s for s in sets.values() if own and s and s != own and len(s & own) >= 0.8 * len(s | own)}
        assert got[i].n_links == len(linked)
        assert got[i].class_id == (min(j for j, s in sets.items() if s == own) if own else i)
        assert all(got[i].group_id == got[j].group_id for j, s in sets.items() if s in linked)


def test_prefixes_are_shortened_until_known_links_meet():
    length = near_duplicates.prefix_length
    assert length(0.8, 0.999, {}) == 6 and length(0.95, 0.999, {}) == 8
    assert length(0.95, 0.999, {8: 90, 5: 10}) == 5 and length(0.95, 0.9, {8: 90, 5: 10}) == 8
    assert length(0.95, 0.999, {8: 5, 0: 1}) == 1


def test_probes_know_their_links_and_the_prefixes_they_share():
    rng = random.Random(9)
    texts = [words(rng, 100) for _ in range(20)]
    probes = near_duplicates.Probes(texts, 0.8)
    for k, text in enumerate(texts):
        own = near_duplicates.shingles(text)
        assert probes.meeting(own, near_duplicates.trie_paths(own)) == []  # a copy is no link
        near = near_duplicates.shingles(text + " more")
        paths = near_duplicates.trie_paths(near)
        levels = [next((i for i in range(8) if a[i + 1] != b[i + 1]), 8) for a, b in zip(probes.paths[k].tolist(), paths.tolist())]
        assert probes.meeting(near, paths) == [max(levels)]
    assert near_duplicates.Probes([], 0.8).meeting(own, paths) == []


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_sorted_tries_join_neighbours_in_different_partitions(spark, partitions):
    """Texts that share a prefix end in one cluster, however the sorted entries are divided."""
    rng = random.Random(10)
    sets = [near_duplicates.shingles(words(rng, 60, 30)) for _ in range(3)]
    paths = [near_duplicates.trie_paths(sets[i % 3]) for i in range(30)]
    for i, path in enumerate(paths):
        path[:, 7:] = i  # levels 1 to 6 agree within each third
    rows = [(i, 5, path.tobytes()) for i, path in enumerate(paths)] + [(99, 0, b"")]
    classes = spark.createDataFrame(rows, "class_id long, n_shingles long, paths binary")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        found = {length: near_duplicates._candidates(classes, length).collect() for length in (6, 7)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {tuple(r) for r in found[6]} == {(i, i % 3) for i in range(30)} and found[7] == []


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = components.components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}
    assert components.components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_shared_passages_are_found_wherever_they_stand(spark):
    """Of passages of 50 words at least 99% are found, almost whole, and nothing is reported that no other text holds."""
    rng = random.Random(3)
    texts = [f"{words(rng, rng.randrange(300))} é" for _ in range(900)]
    planted = {}
    for k in range(300):
        passage = words(rng, 50)
        for i in (k, k + 300, 899 - k):
            texts[i] = f"{words(rng, rng.randrange(9))} ü{passage}ß {texts[i]}"
            planted.setdefault(i, []).append(passage.encode())
    docs = spark.createDataFrame([*enumerate(texts), (1000, None), (1001, ""), (None, texts[0])], "doc_id long, text string")
    covered: dict[int, set] = {}
    first: dict[int, set] = {}
    for r in repeats.repeated_passages(docs).collect():
        part = set(range(r.start, r.start + r["size"]))
        assert not part & covered.setdefault(r.doc_id, set())
        covered[r.doc_id] |= part
        first.setdefault(r.doc_id, set()).add(r.is_first)
    assert set(covered) <= set(planted) and {d for d, f in first.items() if f == {True}} == {d for d in range(300) if d in covered}
    shares = []
    for i, passages in planted.items():
        data, own = texts[i].encode(), set()
        for passage in passages:
            at = data.index(passage)
            own |= set(range(at - 8, at + len(passage) + 8))  # the words around it may agree by chance
            shares.append(len(covered.get(i, set()) & set(range(at, at + len(passage)))) / len(passage))
        assert covered.get(i, set()) <= own
    assert np.mean(np.array(shares) > 0) >= 0.99 and np.mean(shares) > 0.8


def test_a_part_known_from_elsewhere_does_not_hide_the_rest_of_a_passage(spark):
    rng = random.Random(5)
    passage = words(rng, 100)
    middle = passage[150:400]
    texts = [f"{words(rng, 50)} {middle} {words(rng, 50)}", f"{words(rng, 9)} {passage}", f"{words(rng, 30)} {passage}"]
    found = repeats.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = [r for r in found.orderBy("start").collect() if r.doc_id == 1]
    assert [r.is_first for r in rows] == [True, False, True]
    assert all(a.start + a["size"] == b.start for a, b in zip(rows, rows[1:]))
    assert sum(r["size"] for r in rows) >= 0.8 * len(passage)


def test_chunks_cover_each_text_and_do_not_depend_on_its_neighbours():
    rng = random.Random(6)
    texts = [words(rng, rng.randrange(80)) + "é🙂" * rng.randrange(20) for _ in range(50)] + ["", "-" * 500, "x", "ab" * 300, ""]
    joined = [repeats.chunk_edges(g, 16) for g in repeats.text_groups(pa.array(texts))]
    assert len(joined) == 1
    group = next(repeats.text_groups(pa.array(texts)))
    starts, ends, owner = joined[0]
    for i, text in enumerate(texts):
        alone = [repeats.chunk_edges(g, 16) for g in repeats.text_groups(pa.array([text]))][0]
        own = owner == i
        assert (starts[own] - group.edges[i]).tolist() == alone[0].tolist() and (ends[own] - group.edges[i]).tolist() == alone[1].tolist()
        data = text.encode()
        assert "".join(data[a:b].decode() for a, b in zip(alone[0], alone[1])) == text
        assert len(alone[0]) <= len(data) // repeats.LEAST_GAP + 2


def test_a_repeated_row_changes_no_passage(spark):
    rng = random.Random(7)
    passage = words(rng, 60)
    rows = [(i, f"{words(rng, 9)} {passage} {words(rng, 9)}") for i in range(3)]
    once, twice = (repeats.repeated_passages(spark.createDataFrame(r, "doc_id long, text string")) for r in (rows, rows + rows[1:2]))
    assert sorted(once.collect()) == sorted(twice.collect())


@pytest.mark.parametrize("length", [1, 7, 64])
def test_best_fit_rows_match_a_plain_search(length):
    rng = random.Random(length)
    sizes = [rng.randint(1, length) for _ in range(300)]
    room, rows = [], []
    for size in sorted(sizes, reverse=True):
        fits = [r for r in room if r >= size]
        room.append((room.pop(room.index(min(fits))) if fits else length) - size)
    rows = packing.best_fit_rows(sizes, length)
    assert sorted(k for row in rows for k in row) == list(range(300))
    assert sorted(length - sum(sizes[k] for k in row) for row in rows) == sorted(room)


def test_packed_rows_give_back_every_token(spark):
    texts = ["short text", "long text " * 300, "", None, "Grüße 🙂", "short text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    parts: dict[int, list] = {}
    for row in packing.pack_documents(docs, packing.default_ranks(), length=64).collect():
        ids, positions = packing.unpack(row.input_ids), packing.unpack(row.position_ids)
        assert len(ids) == len(positions) == 64
        for doc, offset, i, j in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens, row.cu_seqlens[1:]):
            assert (positions[i:j] == np.arange(j - i)).all()
            parts.setdefault(doc, []).append((offset, ids[i:j].tolist()))
    encode, end = packing.byte_pair_encoder(packing.default_ranks())
    assert {d: sum((ids for _, ids in sorted(p)), []) for d, p in parts.items()} == {
        i: [*encode(t), end] for i, t in enumerate(texts) if t
    }


def test_rates_bring_domains_to_their_targets(spark):
    rows = [(i, 10 + i % 7, [0.9, 0.1] if i % 4 else [0.2, 0.8]) for i in range(400)]
    scored = spark.createDataFrame(rows, "doc_id long, _tokens long, _domains array<double>")
    for floor in (0.0, 1.0):
        steps = mixing.fit_rates(scored, ["a", "b"], {"a": 1, "b": 1}, min_rate=floor, max_steps=60)
        rate = mixing.document_rate(steps, floor)
        a, b, least = scored.select(
            F.sum(rate * F.col("_tokens") * F.col("_domains")[0]), F.sum(rate * F.col("_tokens") * F.col("_domains")[1]), F.min(rate)
        ).first()
        assert least >= floor
        # With no rate below 1, raising "b" also raises "a", so the targets are only approached.
        assert a == pytest.approx(b, rel=0.2 if floor else 0.01)
    assert mixing.fit_rates(scored.limit(0), ["a", "b"], {"a": 1}) == []


def test_secrets_are_told_from_checksums(spark):
    key = F.sha1(F.col("id").cast("string").cast("binary"))
    secret = F.col("id") % 2 == 0
    text = F.concat(F.lit("we saw "), F.when(secret, F.lit('token = "')).otherwise("fixed in commit "), key, F.lit(' " today'))
    made = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("a.txt").alias("path"), text.alias("text"), secret.alias("is_secret"))
    model = secrets.train_secrets(made.where("doc_id < 300"), trees=10)
    unseen = made.where("doc_id >= 300")
    found = secrets.scan(unseen.drop("is_secret"), model).join(unseen.select("doc_id", F.col("is_secret").alias("truth")), "doc_id")
    assert found.count() == 100 and found.where("is_secret = truth").count() >= 98
    odd = spark.createDataFrame([(1, None, None), (2, "a", "")], "doc_id long, path string, text string")
    assert secrets.scan(odd, model).count() == 0


def test_every_credential_of_a_word_is_scored(spark):
    a, b, c = "a1" * 20, "b2" * 20, "c3" * 20  # made up for the test
    text = f'see the file {{"commit":"{a}","token":"{b}"}} or https://x.test/{"long/" * 5}?key={c} now'
    found = secrets.candidates(spark.createDataFrame([(1, None, text)], "doc_id long, path string, text string"))
    assert [(r.word, r.part, r.candidate, r.near) for r in found.orderBy("word", "part").collect()] == [
        (3, 0, a, ["the", "file", "commit"]),
        (3, 1, b, ["token", "or"]),
        (5, 0, "test/" + "long/" * 5, ["commit", "token", "or", "https", "x"]),
        (5, 1, "key=" + c, ["now"]),
    ]


def test_short_values_count_behind_the_name_of_a_credential(spark):
    text = (  # made up for the test
        """password=hunter2! then PASSWD: 'Tr0ub4dor&3', or token = "abcdef12" {"api_key":"xy12zz99","b":"short1"} """
        "password: no reset your password today; user=somebody secret"
    )
    found = secrets.candidates(spark.createDataFrame([(1, None, text), (2, None, None)], "doc_id long, path string, text string"))
    assert [r.candidate for r in found.orderBy("word", "part").collect()] == ["hunter2!", "Tr0ub4dor&3", "abcdef12", "xy12zz99"]


def test_a_sample_holds_the_rows_of_smallest_hash(spark):
    rows = spark.range(20_000).select("id", (F.col("id") % 10 == 0).alias("label")).unionAll(spark.sql("select 1L, null"))
    got = sorted(r[:] for r in common.bounded_sample(rows, "id", "label", 50).collect())
    ranked = rows.where("label is not null").withColumn("h", F.xxhash64("id")).toPandas().sort_values("h")
    assert got == sorted(ranked.groupby("label").head(50)[["id", "label"]].itertuples(index=False, name=None))
    assert common.bounded_sample(rows.limit(0), "id", "label", 50).count() == 0


def test_pages_are_judged_by_the_list_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)
    changes = [("bad.test", "spam", day(5), True), ("bad.test", "spam", day(5), False), ("bad.test", "spam", day(10), False),
               ("bad.test", "spam", day(20), True), ("sub.bad.test", "ads", day(1), True), (None, "x", day(1), True)]
    captures = [("http://bad.test/a", 4, None), ("http://BAD.test:80/a", 5, "spam"), ("http://x.bad.test", 9, "spam"),
                ("http://bad.test", 10, None), ("http://bad.test", 25, "spam"), ("http://a.sub.bad.test", 7, "ads"),
                ("http://notbad.test", 7, None), (None, 7, None), ("no url", 7, None)]
    pages = spark.createDataFrame([(i, u, day(d), w) for i, (u, d, w) in enumerate(captures)], "page_id long, url string, fetched_at timestamp, want string")
    intervals = url_lists.validity_intervals(spark.createDataFrame(changes, "domain string, category string, changed_at timestamp, listed boolean"))
    rows = url_lists.listed_captures(pages, intervals).select("page_id", "want", "listed_as.category").collect()
    assert len(rows) == len(captures) and all(r.want == r.category for r in rows)


def test_stages_take_odd_documents_and_keep_clean_ones(spark):
    tables = sf_dir("sf0.001")
    rng = random.Random(4)
    text = words(rng, 80)
    rows = [(1, text, "en", 5), (1, text, "en", 5), (2, text, None, None), (3, None, "de", 5), (None, "some words", "en", 5), (4, "", "en", 5), (5, words(rng, 70), "en", 5)]
    schema = "doc_id long, text string, lang string, score int"
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, tables)
            assert kept.columns == docs.columns
            if docs.count():
                ids = {r.doc_id for r in kept.collect()}
                assert {1, 3, 4, 5, None} <= ids and (2 in ids) == (name != "near duplicates")
        assert (corpus_pipeline.STAGES[-1][1](spark, docs, tables).count() > 0) == (docs.count() > 0)


def test_pipeline_stages_get_texts_in_small_batches(spark):
    from corpus_pipeline import BATCH_ROWS, in_small_batches

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)

    def sizes(spark, docs, tables_dir):
        return docs.mapInPandas(lambda frames: (frame[:1].assign(id=len(frame)) for frame in frames), "id long")

    try:
        found = [r.id for r in in_small_batches(sizes)(spark, spark.range(0, 5_000, 1, 1), "").collect()]
    finally:
        spark.conf.set(setting, before)
    assert sum(found) == 5_000 and max(found) <= BATCH_ROWS
