"""Streaming ingest of raw bet messages into the landing table.

Each micro-batch is validated with the same expressions as the batch job
(``operators.ingest.parse_messages``), then written in ``foreachBatch``:
accepted rows to the landing table (partitioned by UTC event day and by the
load), rejected messages with their reason to the error table.

Exactly-once output comes from three things together: the checkpoint records
which input each batch id covers; the processing time of a batch id is
recorded before its first write and reused on a replay, so a replay produces
identical rows; and both tables are written with dynamic partition overwrite
under a load id derived from the checkpoint and the batch id, so a replayed
batch replaces its own earlier output instead of adding to it.

No watermark is used: late events are accepted, as they always were.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wagerflow.functions.time import UTC, ts_lit
from wagerflow.operators import ingest
from wagerflow.schemas import LANDING_COLUMNS, LOAD_BATCH, MESSAGE_SCHEMA
from wagerflow.sources.tables import read_existing, read_landing, spread, write_landing, write_partitioned

#: Sends messages (value, reason) to a topic.
Publisher = Callable[[DataFrame], None]


def read_message_stream(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw messages (msg_id, publish_ts, value) from Parquet files arriving in ``path``.

    ``file_glob`` picks the files of one table out of a shared folder.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_kafka_messages(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Raw messages from a Kafka topic, in the same shape as the file source.

    Offsets repeat across partitions, so the message id holds both: the
    partition in the upper bits and the offset in the lower 48. Needs the Kafka
    connector on the cluster's class path.
    """
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(
        (F.shiftleft(F.col("partition").cast("long"), 48) + F.col("offset")).alias("msg_id"),
        F.col("timestamp").alias("publish_ts"),
        F.col("value").cast("binary").alias("value"),
    )


def stream_tag(spark: SparkSession, checkpoint_path: str) -> str:
    """Id of the query that owns a checkpoint.

    Spark makes it with the checkpoint and keeps it over restarts. A new
    checkpoint at an old path has a new id, so it never replaces earlier loads.
    """
    metadata = spark.read.text(f"{checkpoint_path}/metadata")
    return "stream-" + metadata.select(F.get_json_object("value", "$.id")).first()[0]


def batch_clock(spark: SparkSession, clock_path: str, batch_id: int) -> dt.datetime:
    """The processing time of a micro-batch, recorded on its first run and reused on replays.

    Each batch has a folder of its own, so a look-up reads one file however
    long the stream has run.
    """
    path = f"{clock_path}/{batch_id:012d}"
    seen = read_existing(spark, path, "as_of timestamp")
    row = seen.select(F.unix_micros("as_of").alias("us")).first() if seen is not None else None
    if row is not None:
        return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=row.us)
    now = dt.datetime.now(UTC)
    spark.createDataFrame([(now,)], "as_of timestamp").write.mode("overwrite").parquet(path)
    return now


def kafka_topic(options: dict[str, str]) -> Publisher:
    """Publisher to a Kafka topic: the payload unchanged, the reason as a header.

    ``options`` name the topic and the brokers. Needs the Kafka connector on
    the cluster's class path.
    """

    def publish(messages: DataFrame) -> None:
        reason = F.struct(F.lit("reason").alias("key"), F.col("reason").cast("binary").alias("value"))
        messages.select("value", F.array(reason).alias("headers")).write.format("kafka").options(**options).save()

    return publish


def write_ingest_batch(
    batch: DataFrame,
    batch_id: int,
    landing_path: str,
    errors_path: str,
    checkpoint_path: str,
    stream: str,
    publish_rejected: Publisher | None = None,
) -> None:
    """Validate one micro-batch and write accepted and rejected rows, replacing a replay.

    ``stream`` names the query; its loads have that name and the batch id.
    ``publish_rejected`` gets every rejected message (value, reason) before the
    batch counts as done, so none is lost; a replayed batch publishes again.
    """
    spark = batch.sparkSession
    as_of = batch_clock(spark, f"{checkpoint_path}/batch_clock", batch_id)
    load = f"{stream}-{batch_id:012d}"
    parsed = ingest.parse_messages(spread(batch), as_of).persist()
    try:
        write_landing(ingest.accepted_rows(parsed), landing_path, load)
        rejected = ingest.rejected_rows(parsed, ["value"])
        if publish_rejected:
            publish_rejected(rejected)
        errors = rejected.select(
            F.col("value").alias("raw"),
            "reason",
            ts_lit(as_of).alias("error_ts"),
            F.lit(load).alias(LOAD_BATCH),
        )
        write_partitioned(errors, errors_path, LOAD_BATCH)
    finally:
        parsed.unpersist()


def start_ingest(
    messages: DataFrame,
    landing_path: str,
    errors_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str | None = None,
    publish_rejected: Publisher | None = None,
) -> StreamingQuery:
    """Start the ingest stream into an existing landing table (it is never created here).

    Rejected messages go to the error table and, with ``publish_rejected``
    (such as ``kafka_topic``), to a dead-letter topic as well.
    """
    read_landing(messages.sparkSession, landing_path)  # raises when the table is missing

    def run(batch: DataFrame, batch_id: int) -> None:
        stream = stream_tag(batch.sparkSession, checkpoint_path)
        write_ingest_batch(batch, batch_id, landing_path, errors_path, checkpoint_path, stream, publish_rejected)

    writer = messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_errors(spark: SparkSession, errors_path: str) -> DataFrame:
    errors = read_existing(spark, errors_path, "raw binary, reason string, error_ts timestamp, load_batch string")
    if errors is None:
        return spark.createDataFrame([], "raw binary, reason string, error_ts timestamp")
    return errors.select("raw", "reason", "error_ts")


def read_ingested(spark: SparkSession, landing_path: str) -> DataFrame:
    return read_landing(spark, landing_path).select(*LANDING_COLUMNS)


def dedupe_accepted_stream(messages: DataFrame, delay: str = "1 hour", as_of=None) -> DataFrame:
    """Accepted rows of a message stream with repeated bets dropped as they arrive.

    The watermark is on ``publish_ts`` (arrival order), not on event time: a
    redelivery shortly after the first copy is dropped, while a bet whose
    event time is days old is still accepted, as the ingest always did. State
    for a bet id is kept for ``delay`` of arrival time.
    """
    parsed = ingest.parse_messages(messages, as_of)
    accepted = ingest.accepted_rows(parsed, keep=["msg_id", "publish_ts"])
    return accepted.withWatermark("publish_ts", delay).dropDuplicatesWithinWatermark(["bet_id"])
