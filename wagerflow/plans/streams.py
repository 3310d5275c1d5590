"""Streaming jobs over a folder of tables, run until the available input is consumed.

Each job reads its table as a stream of Parquet files, runs with
``availableNow`` (so it stops once the current input is processed, and a
later run continues from the checkpoint), then returns the table it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerflow.functions.models import Embedder, Generator
from wagerflow.plans import REPORT_TIME
from wagerflow.sources.storage import new_folder, shared_root
from wagerflow.sources.tables import read_table, write_partitioned
from wagerflow.streaming import answers as stream_answers
from wagerflow.streaming import ingest as stream_ingest
from wagerflow.streaming import reports as stream_reports
from wagerflow.streaming import sessions as stream_sessions


def _table(tables_dir: str, name: str) -> str:
    """Pattern that matches a table, whether it is one file or a folder of files.

    A stream takes a plain path only for a folder, a pattern for both.
    """
    return f"{tables_dir}/{name}.parque[t]"


def run_ingest_stream(
    spark: SparkSession,
    tables_dir: str,
    landing_path: str,
    errors_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    publish_rejected: stream_ingest.Publisher | None = None,
) -> None:
    """Ingest the raw message files of ``tables_dir`` into an existing landing table."""
    messages = stream_ingest.read_message_stream(
        spark, _table(tables_dir, "bet_messages"), max_files_per_trigger=max_files_per_trigger
    )
    query = stream_ingest.start_ingest(
        messages, landing_path, errors_path, checkpoint_path, available_now=True, publish_rejected=publish_rejected
    )
    query.awaitTermination()


def ingest_bet_stream(
    spark: SparkSession,
    tables_dir: str,
    landing_path: str,
    errors_path: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Stream the message archive into the landing table; returns the landing rows."""
    errors_path = errors_path or new_folder(spark, "bets_errors")
    checkpoint_path = checkpoint_path or new_folder(spark, "ingest_checkpoint")
    run_ingest_stream(spark, tables_dir, landing_path, errors_path, checkpoint_path)
    return stream_ingest.read_ingested(spark, landing_path)


def stream_error_rows(
    spark: SparkSession,
    tables_dir: str,
    landing_path: str,
    errors_path: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Stream the message archive into the landing table; returns the error table."""
    errors_path = errors_path or new_folder(spark, "bets_errors")
    checkpoint_path = checkpoint_path or new_folder(spark, "ingest_checkpoint")
    run_ingest_stream(spark, tables_dir, landing_path, errors_path, checkpoint_path)
    return stream_ingest.read_errors(spark, errors_path)


def hot_window_stream(
    spark: SparkSession,
    tables_dir: str,
    watermark: str | None = None,
    changes_path: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Keep the per-minute, per-game measures up to date over the landing table as a stream."""
    changes_path = changes_path or new_folder(spark, "hot_window_changes")
    checkpoint_path = checkpoint_path or new_folder(spark, "hot_window_checkpoint")
    bets = stream_reports.read_bet_stream(spark, _table(tables_dir, "live_bets"))
    query = stream_reports.start_hot_window(
        bets, changes_path, checkpoint_path, watermark, available_now=True
    )
    query.awaitTermination()
    return stream_reports.current_hot_window(spark, changes_path)


def long_session_alerts(
    spark: SparkSession,
    tables_dir: str,
    gap: dt.timedelta = dt.timedelta(minutes=30),
    limit: dt.timedelta = dt.timedelta(hours=1),
    history_path: str | None = None,
    alerts_path: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Alerts for accounts that bet for longer than ``limit`` without a break, over the landing table as a stream."""
    alerts_path = alerts_path or new_folder(spark, "session_alerts")
    query = stream_sessions.start_session_alerts(
        stream_reports.read_bet_stream(spark, _table(tables_dir, "live_bets")),
        history_path or new_folder(spark, "session_history"),
        alerts_path,
        checkpoint_path or new_folder(spark, "session_checkpoint"),
        gap,
        limit,
        available_now=True,
    )
    query.awaitTermination()
    return stream_sessions.current_alerts(spark, alerts_path)


def dedupe_stream(
    spark: SparkSession,
    tables_dir: str,
    delay: str = "1 hour",
    as_of=REPORT_TIME,
    output_path: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Accepted bets of the message stream with redeliveries dropped as they arrive."""
    output_path = output_path or new_folder(spark, "deduped_bets")
    checkpoint_path = checkpoint_path or new_folder(spark, "dedupe_checkpoint")
    messages = stream_ingest.read_message_stream(spark, _table(tables_dir, "bet_messages"))
    deduped = stream_ingest.dedupe_accepted_stream(messages, delay, as_of)

    def run(batch: DataFrame, batch_id: int) -> None:
        write_partitioned(batch.withColumn("batch_id", F.lit(batch_id)), output_path, "batch_id")

    query = (
        deduped.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(deduped.schema).parquet(output_path)


def answer_question_stream(
    spark: SparkSession,
    tables_dir: str,
    cache_path: str,
    embedder: Embedder,
    generator: Generator,
    as_of=REPORT_TIME,
    answers_path: str | None = None,
    checkpoint_path: str | None = None,
) -> DataFrame:
    """Answer the question files as a stream against the cache at ``cache_path``."""
    shared_root(spark)
    answers_path = answers_path or new_folder(spark, "answers")
    checkpoint_path = checkpoint_path or new_folder(spark, "answers_checkpoint")
    questions = stream_answers.read_question_stream(spark, _table(tables_dir, "questions"))
    query = stream_answers.start_answering(
        questions,
        read_table(spark, tables_dir, "docs_index"),
        read_table(spark, tables_dir, "live_bets"),
        cache_path,
        answers_path,
        checkpoint_path,
        embedder,
        generator,
        as_of,
        available_now=True,
    )
    query.awaitTermination()
    return spark.read.schema(stream_answers.ANSWER_SCHEMA).parquet(answers_path)
