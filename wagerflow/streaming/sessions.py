"""Alerts on the bet stream for accounts that bet for long without a break.

A late bet can lengthen a session or join two, however late it comes. So the
bets seen are kept as a table, one partition per micro-batch, and each batch
recomputes the sessions of just the accounts that it touches. Both tables are
written with dynamic overwrite under the batch id: a replayed batch replaces
its own rows, and a restarted stream goes on from what is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wagerflow.operators.players import long_sessions
from wagerflow.schemas import LANDING_COLUMNS, LANDING_SCHEMA
from wagerflow.sources.storage import materialize
from wagerflow.sources.tables import write_partitioned

BATCH = "batch_id"
HISTORY = T.StructType([*LANDING_SCHEMA.fields, T.StructField(BATCH, T.LongType())])
ALERT = "session_start: timestamp, alert_ts: timestamp, bets: bigint, stake: decimal(38,9)"
CHANGES = f"user_id string, alerts array<struct<{ALERT}>>, {BATCH} bigint"


def touched_accounts(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Accounts with a bet in ``batch``, or whose bet was delivered again there for another account."""
    again = history.join(batch.select("bet_id").distinct(), "bet_id", "left_semi")
    return batch.select("user_id").unionAll(again.select("user_id")).where("user_id is not null").distinct()


def alerts_of(accounts: DataFrame, history: DataFrame, gap: dt.timedelta, limit: dt.timedelta) -> DataFrame:
    """``user_id`` and the list of its alerts for each of ``accounts``, empty if there are none."""
    own = history.join(accounts, "user_id", "left_semi")
    # Other deliveries of their bets decide which one counts, even under another account.
    others = history.join(accounts, "user_id", "left_anti").join(own.select("bet_id").distinct(), "bet_id", "left_semi")
    alerts = long_sessions(own.select(*LANDING_COLUMNS).unionAll(others.select(*LANDING_COLUMNS)), gap, limit)
    listed = alerts.groupBy("user_id").agg(F.collect_list(F.struct("session_start", "alert_ts", "bets", "stake")).alias("alerts"))
    return accounts.join(listed, "user_id", "left").select("user_id", F.coalesce("alerts", F.array().cast(f"array<struct<{ALERT}>>")).alias("alerts"))


def start_session_alerts(
    bets: DataFrame,
    history_path: str,
    alerts_path: str,
    checkpoint_path: str,
    gap: dt.timedelta,
    limit: dt.timedelta,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the alerts; each batch writes the present alerts of the accounts it touches."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_partitioned(batch.select(*LANDING_COLUMNS).withColumn(BATCH, F.lit(batch_id)), history_path, BATCH)
        history = spark.read.schema(HISTORY).parquet(history_path).where(F.col(BATCH) <= batch_id)
        accounts = materialize(touched_accounts(history.where(F.col(BATCH) == batch_id), history), "accounts")
        write_partitioned(alerts_of(accounts, history, gap, limit).withColumn(BATCH, F.lit(batch_id)), alerts_path, BATCH)

    writer = bets.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alert table: the newest list of each account."""
    changes = spark.read.schema(CHANGES).parquet(alerts_path)
    newest = changes.groupBy("user_id").agg(F.max_by("alerts", BATCH).alias("alerts"))
    return newest.select("user_id", F.inline("alerts"))
