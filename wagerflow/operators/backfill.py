"""Loading newline-delimited JSON export files into the landing table.

A backfill applies the landing table's fixed schema and nothing else: no
defaults and no derived payout. The load is all or nothing, so every selected
line is validated first; ``backfill_problems`` lists the lines that would make
it fail, with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerflow.functions import json as J
from wagerflow.operators.ingest import rows_where, stage_fields
from wagerflow.schemas import LANDING_COLUMNS, LANDING_SCHEMA, REQUIRED_COLUMNS
from wagerflow.sources.files import glob_to_like

UNKNOWN_KEY = "unknown_key"
MALFORMED_JSON = "malformed_json"
NOT_AN_OBJECT = "not_an_object"
MISSING_REQUIRED = "missing_required"
NULL_REQUIRED = "null_required"
BAD_TYPE = "bad_type"

_V = "_v"
_TYPES = {f.name: f.dataType.simpleString() for f in LANDING_SCHEMA.fields}


def select_lines(lines: DataFrame, pattern: str) -> DataFrame:
    """Lines of the files matching ``pattern``, without blank or white-space lines."""
    return lines.where(F.col("file_name").like(glob_to_like(pattern))).where(
        ~F.col("line").rlike("^\\s*$")
    )


def _f(key: str) -> Column:
    return F.col(f"_f_{key}")


def _t(key: str) -> Column:
    return F.col(f"_t_{key}")


def _value(key: str) -> Column:
    """The staged value of ``key`` converted to its landing column type; null if it cannot be."""
    raw, kind, json_kind = _f(key), _TYPES[key], _t(key)
    is_string = json_kind == F.lit("STRING")
    is_number = json_kind.rlike(J.NUMBER_TYPE)
    if kind == "timestamp":
        return F.when(is_string, J.iso_timestamp(J.as_text(raw), require_time=True))
    if kind.startswith("decimal") or kind == "double":
        return F.when(is_number, F.try_variant_get(raw, "$", kind)).when(
            is_string, J.numeric_text(J.as_text(raw), kind)
        )
    # Text columns take any JSON scalar as its text.
    return F.when(is_string | is_number | (json_kind == F.lit("BOOLEAN")), J.as_text(raw))


def _convertible(key: str) -> Column:
    return _f(key).isNull() | (_t(key) == F.lit("VOID")) | _value(key).isNotNull()


def parse_lines(lines: DataFrame) -> DataFrame:
    """All line columns plus ``reason`` (null when the line loads) and the 13 landing columns."""
    J.enable_duplicate_keys(lines.sparkSession)
    staged = stage_fields(lines, F.col("line"), LANDING_COLUMNS, LANDING_COLUMNS)
    keys = F.json_object_keys(F.col("line"))
    unknown = F.size(F.array_except(keys, F.array(*[F.lit(c) for c in LANDING_COLUMNS]))) > 0
    reason = (
        F.when(~F.col("_json_ok"), F.lit(MALFORMED_JSON))
        .when(~F.col("_is_object"), F.lit(NOT_AN_OBJECT))
        .when(unknown, F.lit(UNKNOWN_KEY))
        .when(_any([_f(k).isNull() for k in REQUIRED_COLUMNS]), F.lit(MISSING_REQUIRED))
        .when(_any([_t(k) == F.lit("VOID") for k in REQUIRED_COLUMNS]), F.lit(NULL_REQUIRED))
        .when(~_all([F.coalesce(_convertible(k), F.lit(False)) for k in LANDING_COLUMNS]), F.lit(BAD_TYPE))
    )
    with_reason = staged.withColumn("reason", reason)
    return with_reason.select(
        *lines.columns, "reason", *[_value(c).alias(c) for c in LANDING_COLUMNS]
    )


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def backfill_problems(lines: DataFrame, pattern: str = "backfill/*.json") -> DataFrame:
    """Every selected non-blank line that would fail the load, with its reason."""
    parsed = parse_lines(select_lines(lines, pattern))
    return rows_where(parsed, F.col("reason").isNotNull(), ["file_name", "line_no", "reason"])


def backfill_rows(lines: DataFrame, pattern: str = "backfill/*.json") -> DataFrame:
    """The landing rows of the selected lines (valid lines only)."""
    parsed = parse_lines(select_lines(lines, pattern))
    return rows_where(parsed, F.col("reason").isNull(), LANDING_COLUMNS)


def files_set_aside(parsed: DataFrame) -> DataFrame:
    """Files with a line that does not load: ``file_name``, ``reason`` (of most bad lines) and ``bad_lines``."""
    bad = parsed.where(F.col("reason").isNotNull()).groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("n"))
    return bad.groupBy("file_name").agg(
        F.max_by("reason", F.struct("n", "reason")).alias("reason"), F.sum("n").alias("bad_lines")
    )
