"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)

# The landing fact table, in its declared column order.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("event_ts", T.TimestampType(), True),
        T.StructField("bet_id", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("game_id", T.StringType(), True),
        T.StructField("sport", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("stake_amount", MONEY, True),
        T.StructField("odds", T.DoubleType(), True),
        T.StructField("payout", MONEY, True),
        T.StructField("status", T.StringType(), True),
        T.StructField("ingest_id", T.StringType(), True),
        T.StructField("load_ts", T.TimestampType(), True),
    ]
)
LANDING_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]

# Columns the declared schema marks as required, in schema order. Parquet does
# not enforce them, so they are checked explicitly.
REQUIRED_COLUMNS = ["event_ts", "bet_id", "user_id", "game_id", "stake_amount", "odds"]

# Keys a raw message must carry for the ingest to accept it.
REQUIRED_MESSAGE_KEYS = ["bet_id", "user_id", "game_id", "stake_amount", "odds"]

# Values filled in by the ingest when a key is absent from the message.
ABSENT_KEY_DEFAULTS = {
    "sport": "football",
    "country": "PL",
    "channel": "web",
    "status": "placed",
}

# Physical partition columns of the stored landing table: the UTC day of
# event_ts, then the load that wrote the rows (so a replayed load can replace
# exactly its own files).
EVENT_DATE = "event_date"
LOAD_BATCH = "load_batch"

STORED_LANDING_SCHEMA = T.StructType(
    LANDING_SCHEMA.fields
    + [
        T.StructField(EVENT_DATE, T.DateType(), True),
        T.StructField(LOAD_BATCH, T.StringType(), True),
    ]
)

#: The landing table rewritten by day, and daily snapshots of it.
DAY_LANDING_SCHEMA = T.StructType([*LANDING_SCHEMA.fields, T.StructField(EVENT_DATE, T.DateType(), True)])
SNAPSHOT_DATE = "snapshot_date"
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_ts", T.TimestampType(), True),
        *LANDING_SCHEMA.fields,
        T.StructField(SNAPSHOT_DATE, T.DateType(), True),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType(), True),
        T.StructField("publish_ts", T.TimestampType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

#: Raw messages kept by the UTC day they were published, and export lines kept by file.
ARCHIVE_DATE = "publish_date"
ARCHIVE_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField(ARCHIVE_DATE, T.DateType(), True)])
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
    ]
)

ERROR_SCHEMA = T.StructType(
    [
        T.StructField("raw", T.BinaryType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("error_ts", T.TimestampType(), True),
    ]
)

DQ_LOG_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("findings", T.ArrayType(T.StringType()), True),
    ]
)

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("content", T.StringType(), True),
        T.StructField("source_uri", T.StringType(), True),
        T.StructField("embedding", T.ArrayType(T.DoubleType()), True),
    ]
)

CACHE_SCHEMA = T.StructType(
    [
        T.StructField("q_hash", T.StringType(), True),
        T.StructField("question", T.StringType(), True),
        T.StructField("answer", T.StringType(), True),
        T.StructField("context_json", T.StringType(), True),
        T.StructField("facts_json", T.StringType(), True),
        T.StructField("created_ts", T.TimestampType(), True),
    ]
)
CACHE_COLUMNS = [f.name for f in CACHE_SCHEMA.fields]

CONTEXT_ITEM = T.StructType(
    [
        T.StructField("content", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("distance", T.DoubleType(), True),
    ]
)
CONTEXT_TYPE = T.ArrayType(CONTEXT_ITEM)

FACT_ITEM = T.StructType(
    [
        T.StructField("game_id", T.StringType(), True),
        T.StructField("bets", T.LongType(), True),
        T.StructField("stake", MONEY, True),
        T.StructField("avg_odds", T.DoubleType(), True),
    ]
)
FACTS_TYPE = T.ArrayType(FACT_ITEM)

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType(), True),
        T.StructField("message", T.StringType(), True),
        T.StructField("payload", T.StringType(), True),
        T.StructField("created_ts", T.TimestampType(), True),
    ]
)
