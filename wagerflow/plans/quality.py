"""Daily operations: snapshots, data-quality checks, the DQ log and alerts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerflow.functions.time import ts_lit, to_utc
from wagerflow.operators import quality
from wagerflow.operators.windows import trailing
from wagerflow.plans import REPORT_TIME
from wagerflow.schemas import DQ_LOG_SCHEMA, LANDING_COLUMNS, OUTBOX_SCHEMA, SNAPSHOT_DATE, SNAPSHOT_SCHEMA
from wagerflow.sources.storage import new_folder
from wagerflow.sources.tables import (
    append,
    append_dq_log,
    read_existing,
    read_table,
    replace_partition,
)


def _bets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "live_bets")


def dq_freshness(spark: SparkSession, tables_dir: str, as_of=REPORT_TIME, hours: float = 2) -> DataFrame:
    """Freshness check: ``no_recent_data`` when no bet arrived in the last two hours."""
    return quality.dq_freshness(_bets(spark, tables_dir), as_of, hours)


DQ_FRESHNESS_SQL = """
SELECT count(*) AS recent_rows,
       CASE WHEN count(*) = 0 THEN 'no_recent_data' END AS finding
FROM live_bets
WHERE event_ts >= TIMESTAMPTZ '2024-01-30 23:30:00+00' - INTERVAL 2 HOUR
"""


def dq_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null-key check over the whole table: ``null_keys`` when bet_id or user_id is missing."""
    return quality.dq_null_keys(_bets(spark, tables_dir))


DQ_NULL_KEYS_SQL = """
SELECT count(*) FILTER (WHERE bet_id IS NULL OR user_id IS NULL) AS null_key_rows,
       CASE WHEN count(*) FILTER (WHERE bet_id IS NULL OR user_id IS NULL) > 0
            THEN 'null_keys' END AS finding
FROM live_bets
"""


def dq_report(spark: SparkSession, tables_dir: str, as_of=REPORT_TIME) -> DataFrame:
    """Both checks as one DQ log row with status OK or WARN."""
    return quality.dq_report(_bets(spark, tables_dir), as_of)


DQ_REPORT_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE event_ts >= TIMESTAMPTZ '2024-01-30 23:30:00+00' - INTERVAL 2 HOUR) AS recent,
         count(*) FILTER (WHERE bet_id IS NULL OR user_id IS NULL) AS null_keys
  FROM live_bets
), f AS (
  SELECT list_filter([CASE WHEN recent = 0 THEN 'no_recent_data' END,
                      CASE WHEN null_keys > 0 THEN 'null_keys' END], lambda x: x IS NOT NULL) AS findings
  FROM c
)
SELECT TIMESTAMPTZ '2024-01-30 23:30:00+00' AS ts,
       CASE WHEN len(findings) = 0 THEN 'OK' ELSE 'WARN' END AS status,
       findings
FROM f
"""


def latest_dq_status(spark: SparkSession, tables_dir: str, as_of=REPORT_TIME) -> DataFrame:
    """The newest DQ log row of the last day, which the alert job evaluates."""
    return quality.latest_dq_status(read_table(spark, tables_dir, "dq_log"), as_of)


LATEST_DQ_STATUS_SQL = """
SELECT ts, status, findings FROM dq_log
WHERE ts >= TIMESTAMPTZ '2024-01-30 23:30:00+00' - INTERVAL 1 DAY
ORDER BY ts DESC, status DESC NULLS LAST
LIMIT 1
"""


def dq_alert_messages(spark: SparkSession, tables_dir: str, as_of=REPORT_TIME) -> DataFrame:
    """Alert text for the newest DQ result of the last day when it is not OK."""
    return quality.dq_alert_messages(read_table(spark, tables_dir, "dq_log"), as_of)


DQ_ALERT_MESSAGES_SQL = """
WITH latest AS (
  SELECT ts, status, findings FROM dq_log
  WHERE ts >= TIMESTAMPTZ '2024-01-30 23:30:00+00' - INTERVAL 1 DAY
  ORDER BY ts DESC, status DESC NULLS LAST
  LIMIT 1
)
SELECT ts,
       '*DQ WARNING*: status=' || coalesce(status, 'None') || ', findings=' ||
       CASE WHEN findings IS NULL THEN 'None'
            ELSE '[' || array_to_string(list_transform(findings, lambda x: '''' || x || ''''), ', ') || ']'
       END AS message
FROM latest
WHERE status IS DISTINCT FROM 'OK'
"""


def dq_alert_job(
    spark: SparkSession,
    tables_dir: str,
    as_of=REPORT_TIME,
    channels: Sequence[str] = quality.DEFAULT_CHANNELS,
    outbox_path: str | None = None,
) -> DataFrame:
    """Build one chat payload per channel for a failing DQ result and queue it.

    The payloads are appended to an outbox table that a delivery worker
    drains; at most one alert per channel exists, so the rows are collected
    once and written and returned from that single evaluation.
    """
    log = read_table(spark, tables_dir, "dq_log")
    payloads = quality.alert_payloads(quality.dq_alert_messages(log, as_of), channels)
    rows = payloads.collect()
    out = spark.createDataFrame(
        [(r.channel, r.message, r.payload, to_utc(as_of)) for r in rows], OUTBOX_SCHEMA
    )
    if rows:
        append(out, outbox_path or new_folder(spark, "alert_outbox"))
    return out.select("channel", "message", "payload")


def snapshot_rows(bets: DataFrame, as_of=REPORT_TIME, days: float = 1) -> DataFrame:
    """The last day of bets, each preceded by ``snapshot_ts = as_of``."""
    recent = trailing(bets, as_of, dt.timedelta(days=days))
    return recent.select(ts_lit(as_of).alias("snapshot_ts"), *LANDING_COLUMNS)


def read_snapshot_partition(spark: SparkSession, path: str, as_of) -> DataFrame:
    day = to_utc(as_of).date()
    return (
        spark.read.schema(SNAPSHOT_SCHEMA)
        .parquet(path)
        .where(F.col(SNAPSHOT_DATE) == F.lit(day))
        .select("snapshot_ts", *LANDING_COLUMNS)
    )


def write_daily_snapshot(bets: DataFrame, path: str, as_of=REPORT_TIME) -> None:
    """Create or replace the snapshot partition of the UTC date of ``as_of``.

    Other dates stay untouched, and a rerun on the same day replaces its
    partition instead of adding to it, also when no bet is left to copy.
    """
    replace_partition(snapshot_rows(bets, as_of), path, SNAPSHOT_DATE, str(to_utc(as_of).date()))


def snapshot_daily_partition(
    spark: SparkSession, tables_dir: str, as_of=REPORT_TIME, snapshot_path: str | None = None
) -> DataFrame:
    """Create or replace today's snapshot partition and return its contents."""
    path = snapshot_path or new_folder(spark, "live_bets_snapshot")
    write_daily_snapshot(_bets(spark, tables_dir), path, as_of)
    return read_snapshot_partition(spark, path, as_of)


SNAPSHOT_SQL = """
SELECT TIMESTAMPTZ '2024-01-30 23:30:00+00' AS snapshot_ts, *
FROM live_bets
WHERE event_ts >= TIMESTAMPTZ '2024-01-30 23:30:00+00' - INTERVAL 1 DAY
"""


def snapshot_if_absent(
    spark: SparkSession, tables_dir: str, as_of=REPORT_TIME, snapshot_path: str | None = None
) -> DataFrame:
    """Copy the last day of bets into a new snapshot table, only if none exists yet.

    This is the create-if-not-exists form: once the table exists, later runs
    write nothing and return no rows. ``snapshot_daily_partition`` is the form
    that refreshes the day's partition.
    """
    path = snapshot_path or new_folder(spark, "live_bets_snapshot")
    if read_existing(spark, path, None) is not None:
        return snapshot_rows(_bets(spark, tables_dir), as_of).limit(0)
    write_daily_snapshot(_bets(spark, tables_dir), path, as_of)
    return read_snapshot_partition(spark, path, as_of)


def daily_snapshot_and_dq(
    spark: SparkSession,
    tables_dir: str,
    as_of=REPORT_TIME,
    snapshot_path: str | None = None,
    dq_log_path: str | None = None,
) -> DataFrame:
    """The daily job: refresh the snapshot partition, check the live table, log the result.

    Returns the DQ log row it appended. The checks read the live table, not
    the snapshot, and every step uses the same ``as_of``.
    """
    bets = _bets(spark, tables_dir)
    write_daily_snapshot(bets, snapshot_path or new_folder(spark, "live_bets_snapshot"), as_of)
    report = quality.dq_report(bets, as_of).collect()
    row = spark.createDataFrame(
        [(to_utc(as_of), r.status, list(r.findings)) for r in report], DQ_LOG_SCHEMA
    )
    append_dq_log(row, dq_log_path or new_folder(spark, "dq_log"))
    return row


def load_lag_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitoring: loads per hour, late arrivals and lag spread."""
    return quality.load_lag_by_hour(_bets(spark, tables_dir))


def redeliveries_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitoring: repeated loads of the same bet per event day."""
    return quality.redeliveries_by_day(_bets(spark, tables_dir))


REDELIVERIES_BY_DAY_SQL = """
WITH per_bet AS (
  SELECT CAST(event_ts AS DATE) AS event_date, bet_id, count(*) AS n
  FROM live_bets WHERE bet_id IS NOT NULL GROUP BY 1, 2
)
SELECT event_date, sum(n) AS rows, count(*) AS bets, sum(n - 1) AS repeated_rows
FROM per_bet GROUP BY event_date
"""
