"""Results must not depend on shuffle partitions, file layout or how a table is stored."""

from __future__ import annotations

import datetime as dt
import os
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from wagerflow.functions import json as J
from wagerflow.plans import ingest, quality, streams
from wagerflow.sources.tables import create_landing_table

AS_OF = dt.datetime(2024, 1, 30, 23, 30, tzinfo=dt.timezone.utc)


@contextmanager
def setting(spark, key, value):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@pytest.mark.parametrize(
    "text, ok",
    [
        ('{"a": 1}', True),
        (' [1, 2] ', True),
        ('{"a": 1}] x', False),
        ('{"a": 1}]', False),
        ('{"a": 1}],[1', False),
        ('{"a": 1},2', False),
        ('{"a": 1} x', False),
        ("", False),
        (None, False),
    ],
)
def test_strict_json_takes_exactly_one_value(spark, text, ok):
    row = spark.createDataFrame([(text,)], "t string").select(J.parse_strict(F.col("t"))[1].alias("ok")).first()
    assert row.ok is ok


def test_numbers_in_text_are_decimal_notation_only(spark):
    texts = ["1.5", " -2e3 ", ".5", "NaN", "Infinity", "1.5d", "1.5f", "0x1", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(J.numeric_text(F.col("t"), "double").alias("n"))
    assert [r.n for r in rows.collect()] == [1.5, -2000.0, 0.5, None, None, None, None, None, None]


def _as_folders(spark, scratch_dir):
    """The small tables stored as folders of several files."""
    for name in ("bet_messages", "live_bets"):
        table = spark.read.parquet(f"{sf_dir('sf0.001')}/{name}.parquet")
        table.repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_streams_read_tables_stored_as_one_file_or_as_a_folder(spark, scratch_dir):
    results = []
    for tables in (sf_dir("sf0.001"), _as_folders(spark, scratch_dir)):
        landing = os.path.join(scratch_dir, f"landing-{len(results)}")
        create_landing_table(spark, landing)
        loaded = streams.ingest_bet_stream(spark, tables, landing).count()
        windows = streams.hot_window_stream(spark, tables).count()
        results.append((loaded, windows))
    assert results[0] == results[1]
    assert results[0][0] == ingest.parse_and_validate(spark, sf_dir("sf0.001"), AS_OF).count() > 0


def test_a_day_without_bets_empties_only_its_own_snapshot(spark, scratch_dir):
    path = os.path.join(scratch_dir, "snapshots")
    tables = sf_dir("sf0.001")
    earlier = AS_OF - dt.timedelta(days=1)
    kept = quality.snapshot_daily_partition(spark, tables, earlier, path).count()
    assert quality.snapshot_daily_partition(spark, tables, AS_OF, path).count() > 0
    none = spark.read.parquet(f"{tables}/live_bets.parquet").limit(0)
    quality.write_daily_snapshot(none, path, AS_OF)
    assert quality.read_snapshot_partition(spark, path, AS_OF).count() == 0
    assert quality.read_snapshot_partition(spark, path, earlier).count() == kept > 0


def test_jobs_that_find_no_rows_return_none(spark):
    tables, later = sf_dir("sf0.001"), AS_OF + dt.timedelta(days=300)
    assert quality.snapshot_daily_partition(spark, tables, later).count() == 0
    assert quality.snapshot_if_absent(spark, tables, later).count() == 0
