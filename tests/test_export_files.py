"""Export files are read by pattern and loaded each as a whole. All files are made up for the test."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F
from wagerflow.plans.ingest import backfill_export_files, load_export_files
from wagerflow.sources.files import OPEN_COST, read_text_files, store_whole_files
from wagerflow.sources.tables import read_landing


def line(n: int, **more) -> str:
    fields = {"event_ts": '"2024-01-05T10:00:00Z"', "bet_id": f'"b{n}"', "user_id": '"u"', "game_id": '"g"', "stake_amount": "5", "odds": "2.5"}
    return "{" + ", ".join(f'"{k}": {v}' for k, v in (fields | more).items()) + "}"


def write(folder: str, files: dict[str, str]) -> None:
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(text.encode())


def test_good_files_load_and_bad_ones_are_listed(spark, scratch_dir):
    files = {
        "backfill/2024-01-05/a b+c%.json": line(1) + "\n\n  \n" + line(2) + "\n" + line(2),
        "backfill/x.json": line(3) + "\n{cut",
        "backfill/y.json": line(4, sport="null") + "\n" + line(5, other="1") + "\n" + line(6, other="1") + "\n[]\n",
        "backfill/empty.json": "",
        "backfill/z.txt": "not chosen",
        "other/w.json": line(7),
    }
    write(scratch_dir + "/exports", files)
    aside = scratch_dir + "/aside"
    landing = scratch_dir + "/landing"
    found = backfill_export_files(spark, scratch_dir + "/exports", landing_path=landing, set_aside_path=aside)
    assert sorted(r.bet_id for r in found.collect()) == ["b1", "b2", "b2"]
    assert {tuple(r) for r in spark.read.parquet(aside).collect()} == {
        ("backfill/x.json", "malformed_json", 1),
        ("backfill/y.json", "unknown_key", 3),
    }
    load_export_files(spark, scratch_dir + "/exports", landing, "other/*")
    assert sorted(r.bet_id for r in read_landing(spark, landing).collect()) == ["b1", "b2", "b2", "b7"]
    assert backfill_export_files(spark, scratch_dir + "/exports", "missing/*.json").count() == 0


def test_only_newlines_end_a_line_and_whole_files_stay_unchanged(spark, scratch_dir):
    write(scratch_dir, {"a/1.txt": "x\r\ny z\n", "2.txt": "﻿ \n\n"})
    assert {tuple(r) for r in read_text_files(spark, scratch_dir).collect()} >= {("a/1.txt", "x\r"), ("a/1.txt", "y z")}
    whole = {tuple(r) for r in read_text_files(spark, "file://" + scratch_dir, "*.txt", whole=True).collect()}
    assert whole == {("a/1.txt", "x\r\ny z\n"), ("2.txt", "﻿ \n\n")}


def test_small_files_are_stored_by_few_tasks(spark, scratch_dir):
    """The texts are made up for the test; one is not valid UTF-8, and one is compressed."""
    folder = scratch_dir + "/files"
    write(folder, {f"{i}.txt": f"text {i}\r\n" for i in range(1_000)} | {"sub/gz": "no ending", "b+ c.gz.txt": ""})
    with open(folder + "/bad.txt", "wb") as out:
        out.write(b"\xff\xc3 x")
    with gzip.open(folder + "/packed.gz", "wb") as out:
        out.write(b"packed text")
    before = spark.conf.get(OPEN_COST)
    spark.sparkContext.setJobGroup("small-files", "")
    found = store_whole_files(spark, folder, "*.txt")
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("small-files") for s in tracker.getJobInfo(j).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= spark.sparkContext.defaultParallelism + 1
    assert spark.conf.get(OPEN_COST) == before
    rows = lambda texts: sorted((r.file_name, bytes(r.value)) for r in texts.select("file_name", F.col("value").cast("binary").alias("value")).collect())
    assert rows(found) == rows(read_text_files(spark, folder, "*.txt", whole=True))
    everything = rows(store_whole_files(spark, folder))
    assert everything == rows(read_text_files(spark, folder, whole=True))
    assert ("packed.gz", b"packed text") in everything and len(everything) == 1_003  # an empty file has no row
    assert store_whole_files(spark, folder, "missing/*").count() == 0
