"""Shared fixtures: one local Spark session and helpers to compare with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]

PROJECT_TABLES = [
    "live_bets",
    "bet_messages",
    "backfill_lines",
    "docs_index",
    "questions",
    "qa_cache",
    "dq_log",
    "grants",
    "policy_tags",
]


def sf_dir(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="wagerflow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("wagerflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="wagerflow-test-")


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(value.timestamp() * 1_000_000))
    if isinstance(value, decimal.Decimal):
        return ("num", round(float(value), 6))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 6))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", round(float(value), 6))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return ("dict", tuple(sorted((k, _norm(v)) for k, v in value.items())))
    if hasattr(value, "asDict"):
        return ("list", tuple(_norm(v) for v in value))
    return ("v", value)


def normalise_rows(rows):
    return [tuple(_norm(v) for v in row) for row in rows]


def duckdb_rows(tables_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, expected_rows, ordered: bool = False):
    got = normalise_rows(spark_df.collect())
    want = normalise_rows(expected_rows)
    if not ordered:
        got = sorted(got, key=repr)
        want = sorted(want, key=repr)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
