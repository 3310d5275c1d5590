"""The Spark ingest against a plain-Python reading of the same validation rules, message by message."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from conftest import sf_dir
from wagerflow.operators import ingest

AS_OF = dt.datetime(2024, 1, 30, 23, 30, tzinfo=dt.timezone.utc)
REQUIRED = ["bet_id", "user_id", "game_id", "stake_amount", "odds"]
FULL_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}")


def _reject_constant(token):
    raise ValueError(token)


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _numeric(v):
    if _is_number(v):
        return True
    if isinstance(v, str):
        try:
            Decimal(v.strip())
            return True
        except ArithmeticError:
            return False
    return False


def _iso(text):
    if not FULL_DATE.match(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def classify(raw: bytes):
    """(reason, document) by the rules, written without Spark."""
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "malformed_json", None
    if not isinstance(doc, dict):
        return "not_an_object", None
    if any(k not in doc for k in REQUIRED):
        return "missing_required", None
    if any(doc[k] is None for k in REQUIRED) or ("event_ts" in doc and doc["event_ts"] is None):
        return "null_required", None
    if not _numeric(doc["stake_amount"]) or not _numeric(doc["odds"]):
        return "bad_type", None
    if "event_ts" in doc:
        ts = doc["event_ts"]
        if not _is_number(ts) and not (isinstance(ts, str) and _iso(ts) is not None):
            return "bad_type", None
    return None, doc


def expected_event_ts(doc):
    ts = doc.get("event_ts")
    if _is_number(ts):
        if -62135596800 <= ts < 253402300800:
            return dt.datetime.fromtimestamp(ts, dt.timezone.utc).replace(tzinfo=None)
        return AS_OF.replace(tzinfo=None)
    if isinstance(ts, str):
        return _iso(ts)
    return AS_OF.replace(tzinfo=None)


def _money(value):
    """A number or numeric string as decimal(38,9); None when it is neither or too large."""
    if value is None or isinstance(value, bool) or not isinstance(value, (int, float, str)):
        return None
    try:
        amount = Decimal(value.strip() if isinstance(value, str) else repr(value))
        if not amount.is_finite() or abs(amount) >= Decimal(10) ** 29:
            return None
        return amount.quantize(Decimal("1e-9"), ROUND_HALF_UP)
    except ArithmeticError:
        return None


def expected_payout(doc):
    if "payout" in doc:
        return _money(doc["payout"])
    return _money(float(doc["stake_amount"]) * float(doc["odds"]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_message_matches_plain_python(spark, scale):
    path = f"{sf_dir(scale)}/bet_messages.parquet"
    wanted = [(r["msg_id"], r["value"]) for r in pq.read_table(path, columns=["msg_id", "value"]).to_pylist()]
    got = {}
    cols = ["msg_id", "value", "reason", "event_ts", "payout", "sport"]
    for r in ingest.parse_messages(spark.read.parquet(path), AS_OF).select(*cols).collect():
        got.setdefault((r.msg_id, bytes(r.value)), r)
    mismatches = []
    for msg_id, value in wanted:
        reason, doc = classify(value)
        row = got[(msg_id, bytes(value))]
        if reason != row.reason:
            mismatches.append((msg_id, reason, row.reason))
        elif doc is not None:
            if row.event_ts != expected_event_ts(doc) or row.payout != expected_payout(doc):
                mismatches.append((msg_id, "values", row.event_ts, row.payout))
            if row.sport != doc.get("sport", "football"):
                mismatches.append((msg_id, "sport", row.sport))
    assert not mismatches, mismatches[:10]


def test_reject_counts_and_clean_bets_match_plain_python(spark):
    from wagerflow.plans import ingest as jobs

    tables = sf_dir("sf0.01")
    rows = pq.read_table(f"{tables}/bet_messages.parquet").to_pylist()
    counts, first = {}, {}
    for r in rows:
        reason, doc = classify(r["value"])
        if reason:
            day = r["publish_ts"].astimezone(dt.timezone.utc).date()
            counts[(day, reason)] = counts.get((day, reason), 0) + 1
        else:
            rank = (r["publish_ts"], r["msg_id"])
            bet = doc["bet_id"]
            if bet not in first or rank < first[bet]:
                first[bet] = rank
    got = {(r.publish_date, r.reason): r.messages for r in jobs.reject_reason_counts(spark, tables).collect()}
    assert got == counts
    clean = {r.bet_id: r.msg_id for r in jobs.clean_bets_from_messages(spark, tables).collect()}
    assert clean == {bet: rank[1] for bet, rank in first.items()}
