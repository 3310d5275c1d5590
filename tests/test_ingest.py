"""Message validation and enrichment: golden cases and whole-table laws."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from wagerflow.operators import ingest
from wagerflow.plans import ingest as ingest_jobs

AS_OF = dt.datetime(2024, 1, 30, 23, 30, tzinfo=dt.timezone.utc)
UTC = dt.timezone.utc

# Made-up messages for the test, not real bets.
BASE = {"bet_id": "b1", "user_id": "u1", "game_id": "g1", "stake_amount": 10, "odds": 2.5}


def _msg(change=None, drop=None):
    payload = dict(BASE)
    payload.update(change or {})
    for key in drop or []:
        payload.pop(key)
    return json.dumps(payload).encode()


def _parse(spark, payloads):
    rows = [(i, AS_OF, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "msg_id bigint, publish_ts timestamp, value binary")
    return {r.msg_id: r for r in ingest.parse_messages(df, AS_OF).collect()}


def test_base_message_gets_defaults(spark):
    r = _parse(spark, [_msg()])[0]
    assert r.reason is None
    assert r.payout == Decimal("25.000000000")
    assert r.event_ts == AS_OF.replace(tzinfo=None) and r.load_ts == AS_OF.replace(tzinfo=None)
    assert (r.sport, r.country, r.channel, r.status) == ("football", "PL", "web", "placed")
    assert r.ingest_id == "b1:1706657400"


@pytest.mark.parametrize(
    "change,column,expected",
    [
        ({"event_ts": 1704067200.25}, "event_ts", dt.datetime(2024, 1, 1, 0, 0, 0, 250000)),
        ({"event_ts": "2024-01-01T02:00:00+02:00"}, "event_ts", dt.datetime(2024, 1, 1)),
        ({"event_ts": "2024-01-01 00:00:00"}, "event_ts", dt.datetime(2024, 1, 1)),
        ({"event_ts": 1704067200000}, "event_ts", dt.datetime(2024, 1, 30, 23, 30)),
        ({"payout": 7}, "payout", Decimal("7.000000000")),
        ({"payout": None}, "payout", None),
        ({"sport": None}, "sport", None),
        ({"status": "void"}, "payout", Decimal("25.000000000")),
        ({"stake_amount": "10.5"}, "payout", Decimal("26.250000000")),
        ({"stake_amount": -10}, "payout", Decimal("-25.000000000")),
        ({"ingest_id": "x"}, "ingest_id", "x"),
        ({"load_ts": "2024-01-02T00:00:00Z"}, "load_ts", dt.datetime(2024, 1, 2)),
        ({"extra": 1}, "bet_id", "b1"),
        ({"country": "Łódź ✓"}, "country", "Łódź ✓"),
    ],
)
def test_golden_accepts(spark, change, column, expected):
    r = _parse(spark, [_msg(change)])[0]
    assert r.reason is None
    assert getattr(r, column) == expected


def test_repeated_key_takes_last_value(spark):
    payload = b'{"bet_id":"b1","user_id":"u1","game_id":"g1","stake_amount":10,"odds":2.5,"odds":3}'
    r = _parse(spark, [payload])[0]
    assert r.reason is None and r.payout == Decimal("30.000000000")


@pytest.mark.parametrize(
    "payload,reason",
    [
        (b"\xff", "invalid_utf8"),
        (b"", "malformed_json"),
        (b'{"bet_id":"b1"', "malformed_json"),
        (b"{'bet_id':'b1','user_id':'u1','game_id':'g1','stake_amount':10,'odds':2.5}", "malformed_json"),
        (_msg() + b" x", "malformed_json"),
        (_msg() + b" " + _msg(), "malformed_json"),
        (b'{"bet_id":"b1","user_id":"u1","game_id":"g1","stake_amount":10,"odds":NaN}', "malformed_json"),
        (b"[1]", "not_an_object"),
        (b"7", "not_an_object"),
        (b"null", "not_an_object"),
        (_msg(drop=["odds"]), "missing_required"),
        (_msg(drop=["bet_id"]), "missing_required"),
        (_msg({"Bet_id": "b1"}, drop=["bet_id"]), "missing_required"),
        (_msg({"bet_id": None}), "null_required"),
        (_msg({"event_ts": None}), "null_required"),
        (_msg({"stake_amount": "abc"}), "bad_type"),
        (_msg({"event_ts": "nope"}), "bad_type"),
        (_msg({"event_ts": True}), "bad_type"),
        (_msg({"event_ts": "2024"}), "bad_type"),
        (_msg({"odds": [2.5]}), "bad_type"),
    ],
)
def test_golden_rejects(spark, payload, reason):
    r = _parse(spark, [payload])[0]
    assert r.reason == reason
    assert r.bet_id is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_accepted_plus_rejected_is_every_message(spark, scale):
    tables = sf_dir(scale)
    total = spark.read.parquet(f"{tables}/bet_messages.parquet").count()
    accepted = ingest_jobs.parse_and_validate(spark, tables).count()
    rejected = ingest_jobs.reject_messages(spark, tables).count()
    assert accepted + rejected == total
    assert rejected > 0
    counts = ingest_jobs.reject_reason_counts(spark, tables).agg(F.sum("messages")).first()[0]
    assert counts == rejected


def test_accepted_rows_have_required_values(spark):
    rows = ingest_jobs.parse_and_validate(spark, sf_dir("sf0.01"))
    bad = rows.where(
        F.col("event_ts").isNull() | F.col("bet_id").isNull() | F.col("stake_amount").isNull()
        | F.col("odds").isNull() | F.col("user_id").isNull() | F.col("game_id").isNull()
    )
    assert bad.count() == 0


def test_clean_bets_keep_one_row_per_bet(spark):
    clean = ingest_jobs.clean_bets_from_messages(spark, sf_dir("sf0.01"))
    assert clean.count() == clean.select("bet_id").distinct().count()
    accepted = ingest_jobs.parse_and_validate(spark, sf_dir("sf0.01"))
    assert clean.count() == accepted.select("bet_id").distinct().count()


def test_plan_has_no_python(spark):
    plan = ingest_jobs.parse_and_validate(spark, sf_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
