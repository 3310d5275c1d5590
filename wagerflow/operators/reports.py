"""Trailing-window reports over the landing table.

Each report filters with ``trailing`` (pushed into the Parquet scan), then runs
a grouped aggregate. None of them filters on status: void bets count.
Orderings carry a final tie-break so results are repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerflow.functions.time import utc_minute
from wagerflow.operators.windows import trailing


def hot_window(bets: DataFrame, as_of=None, minutes: int = 10) -> DataFrame:
    """Bets, stake, payout and mean odds per UTC minute and game.

    Covers ``event_ts >= as_of - minutes`` with no upper bound; the oldest
    minute may be partial. Newest minute first, busiest game first.
    """
    recent = trailing(bets, as_of, dt.timedelta(minutes=minutes))
    return (
        recent.groupBy(utc_minute(F.col("event_ts")).alias("minute"), F.col("game_id"))
        .agg(
            F.count(F.lit(1)).alias("bets"),
            F.sum("stake_amount").alias("stake"),
            F.sum("payout").alias("payout"),
            F.avg("odds").alias("avg_odds"),
        )
        .orderBy(F.desc("minute"), F.desc("bets"), F.asc_nulls_last("game_id"))
    )


def recent_activity(bets: DataFrame, as_of=None, minutes: int = 15) -> DataFrame:
    """The hot window over 15 minutes without the mean odds: a smoke check."""
    return hot_window(bets, as_of, minutes).drop("avg_odds")


def country_breakdown(bets: DataFrame, as_of=None, days: float = 1) -> DataFrame:
    """Bets and stake per stored country value over the trailing days."""
    recent = trailing(bets, as_of, dt.timedelta(days=days))
    return (
        recent.groupBy("country")
        .agg(F.count(F.lit(1)).alias("bets"), F.sum("stake_amount").alias("stake"))
        .orderBy(F.desc_nulls_last("stake"), F.asc_nulls_last("country"))
    )


def top_games(bets: DataFrame, as_of=None, hours: float = 6, n: int = 5) -> DataFrame:
    """The ``n`` games with the largest stake over the trailing hours, ranked.

    The limit is the report itself: Spark plans it as a per-partition top-n
    followed by one small merge, so only ``n`` rows per partition move.
    """
    recent = trailing(bets, as_of, dt.timedelta(hours=hours))
    order = [F.desc_nulls_last("stake"), F.asc_nulls_last("game_id")]
    top = (
        recent.groupBy("game_id")
        .agg(
            F.count(F.lit(1)).alias("bets"),
            F.sum("stake_amount").alias("stake"),
            F.avg("odds").alias("avg_odds"),
        )
        .orderBy(*order)
        .limit(n)
    )
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "game_id", "bets", "stake", "avg_odds")
