"""The hot-window measures kept up to date on the bet stream.

A stateful aggregation per one-minute tumbling window and game replaces
re-running the hot-window query. Without a watermark no late row is dropped,
matching the ingest, which accepts all late data; the price is state that
keeps every window. Pass ``watermark`` to bound the state when dropping rows
later than that is acceptable.

Output is written in update mode through ``foreachBatch`` as a change log,
one partition per batch id with dynamic overwrite, so a replayed batch
replaces its own changes. The current table is the newest change per window
and game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wagerflow.schemas import LANDING_SCHEMA
from wagerflow.sources.tables import write_partitioned

BATCH = "batch_id"
CHANGE_SCHEMA = (
    "window_start timestamp, window_end timestamp, game_id string, bets bigint, "
    f"stake decimal(38,9), payout decimal(38,9), avg_odds double, {BATCH} bigint"
)


def read_bet_stream(spark: SparkSession, path: str, file_glob: str | None = None) -> DataFrame:
    """Landing rows arriving as Parquet files in ``path``."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def hot_window_updates(bets: DataFrame, watermark: str | None = None) -> DataFrame:
    """Streaming aggregate: bets, stake, payout and mean odds per minute window and game."""
    if watermark:
        bets = bets.withWatermark("event_ts", watermark)
    grouped = bets.groupBy(F.window("event_ts", "1 minute").alias("w"), F.col("game_id")).agg(
        F.count(F.lit(1)).alias("bets"),
        F.sum("stake_amount").alias("stake"),
        F.sum("payout").alias("payout"),
        F.avg("odds").alias("avg_odds"),
    )
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "game_id",
        "bets",
        "stake",
        "payout",
        "avg_odds",
    )


def start_hot_window(
    bets: DataFrame,
    changes_path: str,
    checkpoint_path: str,
    watermark: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the live hot window, appending each batch's changed groups to ``changes_path``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write_partitioned(batch.withColumn(BATCH, F.lit(batch_id)), changes_path, BATCH)

    writer = (
        hot_window_updates(bets, watermark)
        .writeStream.outputMode("update")
        .foreachBatch(run)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_hot_window(spark: SparkSession, changes_path: str) -> DataFrame:
    """The live table: the newest change per window and game (a partial aggregate)."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(changes_path)
    value_cols = ["window_end", "bets", "stake", "payout", "avg_odds"]
    latest = changes.groupBy("window_start", "game_id").agg(
        F.max_by(F.struct(*value_cols), F.col(BATCH)).alias("_v")
    )
    return latest.select("window_start", "_v.window_end", "game_id", *[f"_v.{c}" for c in value_cols[1:]])
