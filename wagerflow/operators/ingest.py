"""Validating and enriching raw bet messages, for streams and batch alike.

``parse_messages`` turns each raw message into zero or one landing row plus a
reject reason, in one narrow ``select`` chain of built-in expressions, so the
same code serves a micro-batch, a backfill of the message archive and a
monitoring report, and never leaves the JVM.

The steps, in order, for each message:

1. the payload bytes must be valid UTF-8;
2. the text must be exactly one strict JSON object (no NaN or Infinity, no
   single quotes, no trailing text; a repeated key keeps its last value);
3. ``load_ts`` is stamped with ``as_of`` when absent;
4. ``bet_id``, ``user_id``, ``game_id``, ``stake_amount`` and ``odds`` must be
   present, and neither they nor ``event_ts`` may be JSON null;
5. an absent ``payout`` is derived as stake x odds (as doubles, 9 places);
6. ``event_ts`` is epoch seconds (rounded to microseconds; out of range means
   ``as_of``), an ISO date-time with a full date, or ``as_of`` when absent;
7. absent ``sport``, ``country``, ``channel`` and ``status`` get defaults;
8. an absent ``ingest_id`` becomes ``<bet_id>:<whole epoch seconds of as_of>``.

Only keys that are absent get defaults; a key present with JSON null stays
null. Unknown keys are dropped. Reject reasons, first match wins:

``invalid_utf8``, ``malformed_json``, ``not_an_object``, ``missing_required``,
``null_required``, ``bad_type``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerflow.functions import json as J
from wagerflow.functions.time import epoch_seconds, ts_lit, to_utc, utc_date
from wagerflow.schemas import (
    ABSENT_KEY_DEFAULTS,
    LANDING_COLUMNS,
    MONEY,
    REQUIRED_MESSAGE_KEYS,
)

INVALID_UTF8 = "invalid_utf8"
MALFORMED_JSON = "malformed_json"
NOT_AN_OBJECT = "not_an_object"
MISSING_REQUIRED = "missing_required"
NULL_REQUIRED = "null_required"
BAD_TYPE = "bad_type"
REASONS = [INVALID_UTF8, MALFORMED_JSON, NOT_AN_OBJECT, MISSING_REQUIRED, NULL_REQUIRED, BAD_TYPE]

_V = "_v"
_MESSAGE_KEYS = [
    "event_ts", "bet_id", "user_id", "game_id", "sport", "country", "channel",
    "stake_amount", "odds", "payout", "status", "ingest_id", "load_ts",
]
# Keys whose JSON type decides how they are read.
_TYPED_KEYS = ["event_ts", "stake_amount", "odds", "payout", "load_ts"]


def _f(key: str) -> Column:
    """The staged variant of ``key``: SQL null when absent, variant null for JSON null."""
    return F.col(f"_f_{key}")


def _t(key: str) -> Column:
    """The staged JSON type name of ``key`` (``VOID`` for JSON null)."""
    return F.col(f"_t_{key}")


def _present(key: str) -> Column:
    return _f(key).isNotNull()


def _is_null(key: str) -> Column:
    return F.coalesce(_t(key) == F.lit("VOID"), F.lit(False))


def _is_number(key: str) -> Column:
    return F.coalesce(_t(key).rlike(J.NUMBER_TYPE), F.lit(False))


def _is_string(key: str) -> Column:
    return F.coalesce(_t(key) == F.lit("STRING"), F.lit(False))


def _number(key: str, type_name: str) -> Column:
    """A JSON number or numeric string as ``type_name``; null otherwise."""
    return F.when(_is_number(key), F.try_variant_get(_f(key), "$", type_name)).when(
        _is_string(key), J.numeric_text(J.as_text(_f(key)), type_name)
    )


def _timestamp(key: str, fallback: Column | None) -> Column:
    """Epoch seconds or ISO text as a timestamp; ``fallback`` when absent or out of range."""
    from_number = J.epoch_timestamp(_number(key, "decimal(38,9)"))
    if fallback is not None:
        from_number = F.coalesce(from_number, fallback)
    return (
        F.when(~_present(key), fallback)
        .when(_is_number(key), from_number)
        .when(_is_string(key), J.iso_timestamp(J.as_text(_f(key))))
    )


def stage_fields(df: DataFrame, text: Column, keys: list[str], typed_keys: list[str]) -> DataFrame:
    """Parse ``text`` once and extract each key and its JSON type once per row.

    Later expressions read these columns; Spark keeps the stages apart
    instead of repeating the extraction inside every branch.
    """
    variant, json_ok = J.parse_strict(text)
    staged = df.withColumn("_text", text).withColumn(_V, variant).withColumn("_json_ok", json_ok)
    staged = staged.select(
        "*",
        J.is_object(F.col(_V)).alias("_is_object"),
        *[J.field(F.col(_V), k).alias(f"_f_{k}") for k in keys],
    )
    return staged.select("*", *[J.json_type(_f(k)).alias(f"_t_{k}") for k in typed_keys])


def parse_messages(messages: DataFrame, as_of=None, payload_col: str = "value") -> DataFrame:
    """All input columns plus ``reason`` (null when accepted) and the 13 landing columns.

    ``as_of`` stands for processing time: it fills ``load_ts``, an absent or
    out-of-range ``event_ts`` and the generated ``ingest_id``.
    """
    J.enable_duplicate_keys(messages.sparkSession)
    now = ts_lit(as_of)
    now_seconds = F.lit(str(epoch_seconds(to_utc(as_of))))
    staged = stage_fields(
        messages, F.col(payload_col).cast("string"), _MESSAGE_KEYS, _TYPED_KEYS
    )

    stake_dec = _number("stake_amount", "decimal(38,9)")
    stake_num = _number("stake_amount", "double")
    odds_num = _number("odds", "double")
    event_ts = _timestamp("event_ts", now)
    event_ts_ok = ~_present("event_ts") | _is_null("event_ts") | _is_number("event_ts") | (
        _is_string("event_ts") & J.iso_timestamp(J.as_text(_f("event_ts"))).isNotNull()
    )

    reason = (
        F.when(~F.is_valid_utf8(F.col("_text")), F.lit(INVALID_UTF8))
        .when(~F.col("_json_ok"), F.lit(MALFORMED_JSON))
        .when(~F.col("_is_object"), F.lit(NOT_AN_OBJECT))
        .when(~_all([_present(k) for k in REQUIRED_MESSAGE_KEYS]), F.lit(MISSING_REQUIRED))
        .when(
            _any([_is_json_null(k) for k in REQUIRED_MESSAGE_KEYS + ["event_ts"]]),
            F.lit(NULL_REQUIRED),
        )
        .when(
            stake_dec.isNull() | odds_num.isNull() | stake_num.isNull() | ~event_ts_ok,
            F.lit(BAD_TYPE),
        )
    )

    def text_or_default(key: str) -> Column:
        return F.when(~_present(key), F.lit(ABSENT_KEY_DEFAULTS[key])).otherwise(J.as_text(_f(key)))

    bet_id = J.as_text(_f("bet_id"))
    derived_payout = (stake_num * odds_num).try_cast(MONEY)
    payout = F.when(~_present("payout"), derived_payout).otherwise(
        _number("payout", "decimal(38,9)")
    )
    ingest_id = F.when(
        ~_present("ingest_id"), F.concat(bet_id, F.lit(":"), now_seconds)
    ).otherwise(J.as_text(_f("ingest_id")))

    landing = {
        "event_ts": event_ts,
        "bet_id": bet_id,
        "user_id": J.as_text(_f("user_id")),
        "game_id": J.as_text(_f("game_id")),
        "sport": text_or_default("sport"),
        "country": text_or_default("country"),
        "channel": text_or_default("channel"),
        "stake_amount": stake_dec,
        "odds": odds_num,
        "payout": payout,
        "status": text_or_default("status"),
        "ingest_id": ingest_id,
        "load_ts": _timestamp("load_ts", now),
    }
    with_reason = staged.withColumn("reason", reason)
    accepted = F.col("reason").isNull()
    return with_reason.select(
        *messages.columns,
        "reason",
        *[F.when(accepted, expr).alias(name) for name, expr in landing.items()],
    )


def _is_json_null(key: str) -> Column:
    # Required keys are not type-staged; a JSON null is a variant null.
    if key in _TYPED_KEYS:
        return _is_null(key)
    return J.is_json_null(_f(key))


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


def rows_where(parsed: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """``columns`` of the rows meeting ``condition``, as a generator rather than a filter.

    Each message yields zero or one row. Written as ``inline`` of a
    zero-or-one-element array, the selection cannot be pushed below the
    parse by the optimizer, which would otherwise inline the whole parse into
    a filter next to the scan and evaluate it there once more for every use.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return parsed.select(F.inline(F.when(condition, F.array(row))))


def accepted_rows(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Landing rows of accepted messages, optionally led by some message columns."""
    return rows_where(parsed, F.col("reason").isNull(), [*(keep or []), *LANDING_COLUMNS])


def rejected_rows(parsed: DataFrame, keep: list[str]) -> DataFrame:
    return rows_where(parsed, F.col("reason").isNotNull(), [*keep, "reason"])


def reject_reason_counts(parsed: DataFrame) -> DataFrame:
    """Rejected messages per UTC publish day and reason."""
    rejected = rejected_rows(parsed, ["publish_ts"])
    return rejected.groupBy(utc_date(F.col("publish_ts")).alias("publish_date"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )
