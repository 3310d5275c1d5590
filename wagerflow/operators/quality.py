"""Data-quality checks, the DQ log and alerts.

Both daily checks are fused into one aggregate, so the landing table is scanned
once per run. Alert payloads are built with column expressions, so a log of any
size is evaluated without leaving the JVM.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerflow.functions.text import python_list_literal
from wagerflow.functions.time import ts_lit, to_utc, utc_date, utc_hour
from wagerflow.operators.windows import trailing
from wagerflow.schemas import LANDING_COLUMNS, LANDING_SCHEMA, REQUIRED_COLUMNS

NO_RECENT_DATA = "no_recent_data"
NULL_KEYS = "null_keys"


def _check_counts(bets: DataFrame, as_of, hours: float) -> DataFrame:
    bound = to_utc(as_of) - dt.timedelta(hours=hours)
    return bets.agg(
        F.count_if(F.col("event_ts") >= ts_lit(bound)).alias("recent_rows"),
        F.count_if(F.col("bet_id").isNull() | F.col("user_id").isNull()).alias("null_key_rows"),
    )


def dq_freshness(bets: DataFrame, as_of=None, hours: float = 2) -> DataFrame:
    """One row: rows in the last ``hours`` and ``no_recent_data`` when there are none.

    An empty table raises the finding too.
    """
    recent = trailing(bets, as_of, dt.timedelta(hours=hours)).agg(
        F.count(F.lit(1)).alias("recent_rows")
    )
    return recent.select(
        "recent_rows",
        F.when(F.col("recent_rows") == 0, F.lit(NO_RECENT_DATA)).alias("finding"),
    )


def dq_null_keys(bets: DataFrame) -> DataFrame:
    """One row over the whole table: rows lacking bet_id or user_id, and ``null_keys``."""
    counted = bets.agg(
        F.count_if(F.col("bet_id").isNull() | F.col("user_id").isNull()).alias("null_key_rows")
    )
    return counted.select(
        "null_key_rows",
        F.when(F.col("null_key_rows") > 0, F.lit(NULL_KEYS)).alias("finding"),
    )


def dq_report(bets: DataFrame, as_of=None, hours: float = 2) -> DataFrame:
    """One DQ log row ``(ts, status, findings)`` from both checks in one scan.

    Findings keep check order (freshness, then null keys); status is ``OK``
    when there are none and ``WARN`` otherwise.
    """
    counts = _check_counts(bets, as_of, hours)
    findings = F.array_compact(
        F.array(
            F.when(F.col("recent_rows") == 0, F.lit(NO_RECENT_DATA)),
            F.when(F.col("null_key_rows") > 0, F.lit(NULL_KEYS)),
        )
    )
    return counts.select(
        ts_lit(as_of).alias("ts"),
        F.when(F.size(findings) == 0, F.lit("OK")).otherwise(F.lit("WARN")).alias("status"),
        findings.alias("findings"),
    )


def latest_dq_status(log: DataFrame, as_of=None, days: float = 1) -> DataFrame:
    """The newest log row of the trailing day; no row when the log is stale or empty.

    Ties on ``ts`` go to the greater status (``WARN`` over ``OK``), null last.
    """
    recent = trailing(log, as_of, dt.timedelta(days=days), ts_col="ts")
    return recent.orderBy(F.desc("ts"), F.desc_nulls_last("status")).limit(1)


def alert_message(status: Column, findings: Column) -> Column:
    """``*DQ WARNING*: status=WARN, findings=['no_recent_data']``; None for nulls."""
    return F.concat(
        F.lit("*DQ WARNING*: status="),
        F.coalesce(status, F.lit("None")),
        F.lit(", findings="),
        python_list_literal(findings),
    )


def dq_alert_messages(log: DataFrame, as_of=None) -> DataFrame:
    """Alert text for the latest DQ row of the last day unless its status is ``OK``.

    A null status alerts. A stale or empty log raises no alert.
    """
    latest = latest_dq_status(log, as_of)
    return latest.where(~F.col("status").eqNullSafe(F.lit("OK"))).select(
        "ts", alert_message(F.col("status"), F.col("findings")).alias("message")
    )


SLACK = "slack"
TEAMS = "teams"
DEFAULT_CHANNELS = (SLACK, TEAMS)


def _payload(channel: Column, message: Column) -> Column:
    slack = F.to_json(F.struct(message.alias("text")))
    teams = F.to_json(
        F.struct(
            F.lit("MessageCard").alias("@type"),
            F.lit("http://schema.org/extensions").alias("@context"),
            F.lit("DQ Alert").alias("summary"),
            F.lit("FF0000").alias("themeColor"),
            F.lit("DQ Alert").alias("title"),
            message.alias("text"),
        )
    )
    return F.when(channel == F.lit(SLACK), slack).when(channel == F.lit(TEAMS), teams)


def alert_payloads(alerts: DataFrame, channels: Sequence[str] = DEFAULT_CHANNELS) -> DataFrame:
    """One chat payload per alert and configured channel (Slack text, Teams card)."""
    unknown = [c for c in channels if c not in DEFAULT_CHANNELS]
    if unknown:
        raise ValueError(f"unknown channels {unknown}")
    per_channel = alerts.select(
        F.explode(F.array(*[F.lit(c) for c in channels])).alias("channel"), "message"
    )
    return per_channel.select(
        "channel", "message", _payload(F.col("channel"), F.col("message")).alias("payload")
    )


def schema_violations(bets: DataFrame) -> DataFrame:
    """Rows that break a required column, with the names of the null ones in schema order."""
    violations = F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS])
    )
    return bets.select(*LANDING_COLUMNS, violations.alias("violations")).where(
        F.size("violations") > 0
    )


def load_lag_by_hour(bets: DataFrame, late_after: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per UTC hour of ``load_ts``: rows loaded, how many came late, and the lag spread.

    Lag is ``load_ts - event_ts`` in seconds. Rows without a load time (file
    backfills) are left out. The median is approximate (a mergeable sketch),
    so the aggregate stays partial before the shuffle.
    """
    lag = (F.unix_micros("load_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000)
    late = F.lit(late_after.total_seconds())
    loaded = bets.where(F.col("load_ts").isNotNull() & F.col("event_ts").isNotNull())
    return loaded.groupBy(utc_hour(F.col("load_ts")).alias("load_hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > late).alias("late_rows"),
        F.percentile_approx(lag, 0.5).alias("median_lag_s"),
        F.max(lag).alias("max_lag_s"),
    )


def redeliveries_by_day(bets: DataFrame) -> DataFrame:
    """Per UTC event date: rows, distinct bets and the rows that repeat a bet already loaded.

    Two partial aggregates: rows per (day, bet) first, so a bet loaded many
    times collapses map-side, then per day.
    """
    per_bet = (
        bets.where(F.col("bet_id").isNotNull())
        .groupBy(utc_date(F.col("event_ts")).alias("event_date"), "bet_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_bet.groupBy("event_date").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("bets"),
        F.sum(F.col("n") - 1).alias("repeated_rows"),
    )


def enforce_schema(df: DataFrame) -> DataFrame:
    """The landing columns cast to their declared types, plus the required ones that are null.

    Values that do not convert become null (``try_cast``) and then show up in
    ``violations`` if their column is required; the backfill rejects such
    rows before loading, the ingest rejects the message.
    """
    typed = df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in LANDING_SCHEMA.fields])
    violations = F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS])
    )
    return typed.withColumn("violations", violations)
