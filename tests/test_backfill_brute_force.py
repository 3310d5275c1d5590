"""Backfill validation against a plain-Python reading of the load rules, line by line."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from conftest import sf_dir
from wagerflow.operators import backfill
from wagerflow.schemas import LANDING_COLUMNS

REQUIRED = ["event_ts", "bet_id", "user_id", "game_id", "stake_amount", "odds"]
TIMESTAMPS = {"event_ts", "load_ts"}
NUMBERS = {"stake_amount", "odds", "payout"}
DATE_TIME = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)?$")


def _reject_constant(token):
    raise ValueError(token)


def _convertible(key, value):
    if value is None:
        return True
    if key in TIMESTAMPS:
        if not isinstance(value, str) or not DATE_TIME.match(value):
            return False
        try:
            dt.datetime.fromisoformat(value.replace("z", "Z"))
            return True
        except ValueError:
            return False
    if key in NUMBERS:
        if isinstance(value, bool):
            return False
        if isinstance(value, (int, float)):
            return True
        if isinstance(value, str):
            try:
                Decimal(value.strip())
                return True
            except ArithmeticError:
                return False
        return False
    return isinstance(value, (str, int, float, bool))


def classify(line: str):
    try:
        doc = json.loads(line, parse_constant=_reject_constant)
    except ValueError:
        return "malformed_json"
    if not isinstance(doc, dict):
        return "not_an_object"
    if set(doc) - set(LANDING_COLUMNS):
        return "unknown_key"
    if any(k not in doc for k in REQUIRED):
        return "missing_required"
    if any(doc[k] is None for k in REQUIRED):
        return "null_required"
    if not all(_convertible(k, v) for k, v in doc.items()):
        return "bad_type"
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_every_line_matches_plain_python(spark, scale):
    path = f"{sf_dir(scale)}/backfill_lines.parquet"
    expected = {}
    for r in pq.read_table(path).to_pylist():
        if r["line"].strip() == "":
            continue
        reason = classify(r["line"])
        if reason:
            expected[(r["file_name"], r["line_no"])] = reason
    got = {
        (r.file_name, r.line_no): r.reason
        for r in backfill.backfill_problems(spark.read.parquet(path), "*").collect()
    }
    assert got == expected
