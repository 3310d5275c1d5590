"""Backfill of export files: line validation and the all-or-nothing load."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from wagerflow.operators import backfill
from wagerflow.plans import ingest as ingest_jobs
from wagerflow.sources.tables import read_landing

# Made-up export lines for the test, not real bets.
BASE = {
    "event_ts": "2024-01-01T02:00:00+02:00",
    "bet_id": "b1",
    "user_id": "u1",
    "game_id": "g1",
    "stake_amount": 10,
    "odds": 2.5,
}


def _line(change=None, drop=None):
    row = dict(BASE)
    row.update(change or {})
    for key in drop or []:
        row.pop(key)
    return json.dumps(row)


def _lines(spark, lines, name="backfill/2024-01-01/export-1.json"):
    rows = [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.mark.parametrize(
    "line,reason",
    [
        ("{\"bet_id\": ", "malformed_json"),
        (_line() + " x", "malformed_json"),
        ("[1]", "not_an_object"),
        (_line({"extra": 1}), "unknown_key"),
        (_line({"Bet_id": "b1"}, drop=["bet_id"]), "unknown_key"),
        (_line(drop=["event_ts"]), "missing_required"),
        (_line({"odds": None}), "null_required"),
        (_line({"odds": "abc"}), "bad_type"),
        (_line({"event_ts": "yesterday"}), "bad_type"),
        (_line({"event_ts": 1704067200}), "bad_type"),
    ],
)
def test_problem_reasons(spark, line, reason):
    out = backfill.backfill_problems(_lines(spark, [line])).collect()
    assert [r.reason for r in out] == [reason]


def test_valid_lines_load_without_enrichment(spark):
    lines = [_line(), "   ", _line({"stake_amount": "10.5", "event_ts": "2024-01-01 00:00:00Z"}), _line()]
    assert backfill.backfill_problems(_lines(spark, lines)).count() == 0
    rows = backfill.backfill_rows(_lines(spark, lines)).collect()
    assert len(rows) == 3  # the blank line is skipped, the repeated line kept
    first = rows[0]
    assert first.event_ts == dt.datetime(2024, 1, 1)
    assert first.payout is None and first.sport is None and first.load_ts is None
    assert rows[1].stake_amount == Decimal("10.500000000")


def test_pattern_selects_files(spark):
    lines = _lines(spark, [_line()], "backfill/2024-01-02/export-9.json").unionByName(
        _lines(spark, ["not json"], "other/export.json")
    )
    assert backfill.backfill_problems(lines, "backfill/*.json").count() == 0
    assert backfill.backfill_problems(lines, "*").count() == 1
    assert backfill.glob_to_like("a_b%*") == "a\\_b\\%%"


def test_load_is_all_or_nothing_and_reruns_append(spark, scratch_dir):
    path = f"{scratch_dir}/landing"
    good = _lines(spark, [_line(), _line({"bet_id": "b2"})])
    ingest_jobs.load_backfill(good, path)
    ingest_jobs.load_backfill(good, path)
    assert read_landing(spark, path).count() == 4
    bad = _lines(spark, [_line(), "oops"])
    with pytest.raises(ingest_jobs.BackfillRejected):
        ingest_jobs.load_backfill(bad, path)
    assert read_landing(spark, path).count() == 4
    days = {r.event_date for r in read_landing(spark, path).select("event_date").distinct().collect()}
    assert days == {dt.date(2024, 1, 1)}


def test_default_pattern_on_dirty_files_fails_whole_load(spark):
    tables = sf_dir("sf0.01")
    problems = ingest_jobs.backfill_validation(spark, tables).count()
    loaded = ingest_jobs.backfill_bets(spark, tables).count()
    if problems:
        assert loaded == 0
    else:
        total = spark.read.parquet(f"{tables}/backfill_lines.parquet").where(~F.col("line").rlike("^\\s*$")).count()
        assert loaded == total
