"""Erasure, recovery and stored measures on a small landing table. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from conftest import assert_same_rows, duckdb_rows, sf_dir
from pyspark.sql import functions as F
from wagerflow.plans import compaction
from wagerflow.plans.compaction import compact_closed_days
from wagerflow.plans.measures import refresh_daily_measures
from wagerflow.plans.security import ACCESS_REVIEW_SQL, access_review, erase_user_data
from wagerflow.schemas import LANDING_SCHEMA
from wagerflow.sources import tables
from wagerflow.sources.storage import materialize
from wagerflow.sources.tables import create_landing_table, delete_rows, read_landing, write_landing, write_partitioned
from wagerflow.schemas import EVENT_DATE, LOAD_BATCH, STORED_LANDING_SCHEMA


def bets(spark, rows):
    """Landing rows from (day, user, sport, stake)."""
    full = [
        (dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc), f"b{i}", user, f"g{i % 3}", sport, "PL", "web", Decimal(stake), 2.0, None, "placed", None, None)
        for i, (day, user, sport, stake) in enumerate(rows)
    ]
    return spark.createDataFrame(full, LANDING_SCHEMA)


def files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_erasure_rewrites_only_what_holds_the_account(spark, scratch_dir):
    landing, archive, exports = (f"{scratch_dir}/{n}" for n in ("landing", "archive", "exports"))
    create_landing_table(spark, landing)
    write_landing(bets(spark, [(1, "u-1", "x", 1), (1, "u-12", "x", 1), (2, None, "x", 1), (3, "u-1", "x", 1)]), landing, "a")
    held = [b'{"user_id": "u-1"}', b'\xffu-1\xc3', "żu-1ż".encode(), b"u-12", b"au-1", b"", b"u-1"]
    messages = spark.createDataFrame([(i, None, v, dt.date(2024, 1, 1 + i // 4)) for i, v in enumerate(held)], "msg_id long, publish_ts timestamp, value binary, publish_date date")
    messages.write.partitionBy("publish_date").parquet(archive)
    lines = [("b/1 x.json", 1, "u-1"), ("b/1 x.json", 2, "(u-1)"), ("b/2+.json", 1, "u-1 u-2"), ("b/2+.json", 2, "u-2"), ("c", 1, "other")]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.partitionBy("file_name").parquet(exports)
    untouched = {f: t for p in (landing, exports) for f, t in files(p).items() if "2024-01-02" in f or "file_name=c" in f}
    assert len(untouched) == 2
    run = lambda: {r.table_name: (r.rows_removed, r.rows_left) for r in erase_user_data(spark, landing, archive, exports, ["u-1"]).collect()}
    assert run() == {"live_bets": (2, 2), "bet_messages": (4, 3), "backfill_lines": (3, 2)}
    assert {r.user_id for r in read_landing(spark, landing).collect()} == {"u-12", None}
    assert {bytes(r.value) for r in spark.read.parquet(archive).collect()} == {b"u-12", b"au-1", b""}
    assert {(r.file_name, r.line_no) for r in spark.read.parquet(exports).collect()} == {("b/2+.json", 2), ("c", 1)}
    assert untouched.items() <= (files(landing) | files(exports)).items()
    assert run() == {"live_bets": (0, 2), "bet_messages": (0, 3), "backfill_lines": (0, 2)}


def test_deletion_neither_sorts_nor_shuffles_the_rows_it_keeps(spark, scratch_dir, monkeypatch):
    landing, plans = scratch_dir + "/landing", []
    create_landing_table(spark, landing)
    write_landing(bets(spark, [(1, "u-1", "x", 1), (1, "u-2", "x", 1), (2, "u-1", "x", 1), (3, "u-1", "x", 1)]), landing, "a/ +%")

    def recorded(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr(tables, "materialize", recorded)
    monkeypatch.setattr(tables, "write_partitioned", lambda df, *where: (recorded(df, "checked"), write_partitioned(df, *where)))
    assert delete_rows(spark, landing, STORED_LANDING_SCHEMA, [EVENT_DATE, LOAD_BATCH], F.col("user_id") == "u-1", ["game_id"]) == (3, 1)
    assert {r.user_id for r in read_landing(spark, landing).collect()} == {"u-2"}
    counting, keeping, writing = plans
    assert "SortAggregate" not in counting
    assert "hashpartitioning" not in keeping and "rangepartitioning" not in writing


def test_daily_measures_follow_late_and_removed_bets(spark, scratch_dir):
    landing, stored = scratch_dir + "/landing", scratch_dir + "/measures"
    create_landing_table(spark, landing)

    def refreshed():
        found = refresh_daily_measures(spark, landing, stored).collect()
        rows = read_landing(spark, landing).groupBy(F.to_date("event_ts").alias("d"), "sport").agg(F.count("*"), F.sum("stake_amount"), F.sum("odds"))
        assert {(r.event_date, r.sport, r.bets_count, r.total_stake, r.odds_sum) for r in found} == {tuple(r) for r in rows.collect()}
        return files(stored)

    assert refreshed() == {}
    write_landing(bets(spark, [(1, "a", "x", 1), (1, "b", None, 2), (2, "a", "x", 4), (3, "c", "x", 8)]), landing, "first")
    first = refreshed()
    assert refreshed() == first
    write_landing(bets(spark, [(2, "late", "y", 16)]), landing, "late")
    second = refreshed()
    assert {f for f in first if second.get(f) != first[f]} == {f for f in first if "2024-01-02" in f}
    delete_rows(spark, landing, STORED_LANDING_SCHEMA, [EVENT_DATE, LOAD_BATCH], F.col("user_id") == "c")
    refreshed()


def test_access_review_matches_sql(spark):
    tables = sf_dir("sf0.01")
    assert_same_rows(access_review(spark, tables), duckdb_rows(tables, ACCESS_REVIEW_SQL))


def stored_rows(spark, landing):
    return sorted((str(r.event_date), r.bet_id, r.user_id or "") for r in read_landing(spark, landing).collect())


def several_loads(spark, landing):
    create_landing_table(spark, landing)
    for load, rows in {"a": [(1, "u1"), (2, "u1"), (30, "u2")], "b": [(1, "u1"), (1, None), (30, "u3")], "c/ +%": [(1, "u4"), (3, "u4")]}.items():
        write_landing(bets(spark, [(day, user, "x", 1) for day, user in rows]), landing, load)


def test_compaction_merges_closed_days_and_late_loads_reopen_them(spark, scratch_dir):
    landing, journal = scratch_dir + "/landing", scratch_dir + "/journal"
    several_loads(spark, landing)
    before, rows = files(landing), stored_rows(spark, landing)
    run = lambda: {(r.event_date.day, r.loads, r.bets) for r in compact_closed_days(spark, landing, journal).collect()}
    assert run() == {(1, 3, 4)}
    after = files(landing)
    assert stored_rows(spark, landing) == rows
    assert {f: t for f, t in before.items() if "2024-01-01" not in f}.items() <= after.items()
    assert len([f for f in after if "2024-01-01" in f]) == 1
    assert run() == set() and files(landing) == after
    write_landing(bets(spark, [(2, "late", "x", 1)]), landing, "late")
    rows = stored_rows(spark, landing)
    assert run() == {(2, 2, 2)} and stored_rows(spark, landing) == rows


@pytest.mark.parametrize("step", ["_write_merged", "after _write_merged", "_empty_folders", "after _empty_folders"])
def test_stopped_compaction_is_finished_by_the_next_run(spark, scratch_dir, monkeypatch, step):
    landing, journal = scratch_dir + "/landing", scratch_dir + "/journal"
    several_loads(spark, landing)
    rows = stored_rows(spark, landing)
    name = step.split()[-1]
    original = getattr(compaction, name)

    def stop(*args):
        if step.startswith("after"):
            original(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(compaction, name, stop)
        with pytest.raises(KeyboardInterrupt):
            compact_closed_days(spark, landing, journal)
    write_landing(bets(spark, [(1, "late", "x", 1)]), landing, "late")
    found = compact_closed_days(spark, landing, journal).collect()
    assert [(r.event_date.day, r.loads, r.bets) for r in found] == [(1, 4, 5)]
    assert stored_rows(spark, landing) == sorted([*rows, ("2024-01-01", "b0", "late")])
    assert compact_closed_days(spark, landing, journal).isEmpty()
