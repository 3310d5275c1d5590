"""How accounts bet over time, and what the book risks on each game."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagerflow.functions.time import to_utc, ts_lit, utc_date
from wagerflow.operators.dedupe import dedupe_by_bet_id
from wagerflow.operators.windows import trailing
from wagerflow.schemas import LANDING_COLUMNS


def stake_anomalies(bets: DataFrame, as_of=None, factor: float = 10) -> DataFrame:
    """Games whose stake in the trailing hour exceeds ``factor`` times their mean hourly stake of the trailing week.

    Hours without bets count as zero, and the trailing hour is part of the week.
    """
    hour = F.col("event_ts") >= ts_lit(to_utc(as_of) - dt.timedelta(hours=1))
    games = trailing(bets, as_of, dt.timedelta(days=7)).groupBy("game_id").agg(
        F.sum(F.when(hour, F.col("stake_amount"))).alias("hour_stake"), F.sum("stake_amount").alias("week_stake")
    )
    # Products of narrower decimals stay exact, so a game at the limit is not listed.
    exact = [F.col(c).cast("decimal(32,9)") for c in ("hour_stake", "week_stake")]
    above = exact[0] * F.lit(Decimal(168)) > exact[1] * F.lit(Decimal(str(factor)))
    return (
        games.where((F.col("hour_stake") > 0) & above)
        .select("game_id", "hour_stake", (F.col("week_stake").cast("double") / 168).alias("hourly_mean"))
        .orderBy(F.desc("hour_stake"), "game_id")
    )


def open_liability(bets: DataFrame) -> DataFrame:
    """Per game, what the book would owe beyond the stakes if every open bet won.

    The newest row of a bet decides whether it is open (status ``placed``).
    Rows without a bet_id count once per distinct row. A null payout counts as
    stake times odds.
    """
    order = ["load_ts", "ingest_id", "status", "game_id", "stake_amount", "odds", "payout"]
    newest = bets.where("bet_id is not null").groupBy("bet_id").agg(F.max(F.struct(*order)).alias("row")).select("row.*")
    unnamed = bets.where("bet_id is null").select(*LANDING_COLUMNS).distinct().select(*order)
    stake = F.col("stake_amount").cast("double")
    owed = F.coalesce(F.col("payout").cast("double"), stake * F.col("odds"))
    games = newest.unionByName(unnamed).where("status = 'placed'").groupBy("game_id").agg(
        F.count("*").alias("open_bets"), F.sum("stake_amount").alias("stake"), F.sum(owed).alias("payout")
    )
    return games.withColumn("liability", F.col("payout") - F.col("stake").cast("double"))


def with_session_start(bets: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Distinct bets of accounts with ``session_start``; a bet more than ``gap`` after the one before opens a session."""
    account = Window.partitionBy("user_id").orderBy("event_ts")
    waited = F.unix_micros("event_ts") - F.unix_micros(F.lag("event_ts").over(account))
    opened = F.when(F.coalesce(waited > gap // dt.timedelta(microseconds=1), F.lit(True)), F.col("event_ts"))
    return (
        dedupe_by_bet_id(bets)
        .where("user_id is not null")
        .withColumn("_opened", opened)
        .withColumn("session_start", F.max("_opened").over(account.rowsBetween(Window.unboundedPreceding, 0)))
        .drop("_opened")
    )


def betting_sessions(bets: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Sittings of each account: a bet more than ``gap`` after the one before starts a new one.

    Redelivered bets count once; rows without an account are left out.
    """
    return (
        with_session_start(bets, gap)
        .groupBy("user_id", "session_start")
        .agg(
            F.max("event_ts").alias("session_end"),
            F.count("*").alias("bets"),
            F.count_distinct("game_id").alias("games"),
            F.sum("stake_amount").alias("stake"),
        )
    )


def long_sessions(
    bets: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30), limit: dt.timedelta = dt.timedelta(hours=1)
) -> DataFrame:
    """Sessions that last longer than ``limit``, as they stood when a bet first went beyond it.

    ``alert_ts`` is the time of that bet; ``bets`` and ``stake`` count what the
    account had bet in the session up to then.
    """
    session = Window.partitionBy("user_id", "session_start")
    beyond = F.min(F.when(F.col("event_ts") > F.col("session_start") + F.lit(limit), F.col("event_ts")))
    return (
        with_session_start(bets, gap)
        .withColumn("alert_ts", beyond.over(session))
        .where("event_ts <= alert_ts")
        .groupBy("user_id", "session_start", "alert_ts")
        .agg(F.count("*").alias("bets"), F.sum("stake_amount").alias("stake"))
    )


def weekly_retention(bets: DataFrame) -> DataFrame:
    """Of the accounts that first bet in a week (from Monday, UTC), how many bet again in each later week."""
    week = F.trunc(utc_date(F.col("event_ts")), "week")
    accounts = bets.where("user_id is not null").groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = accounts.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    players = active.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("players"))
    # Every account bets in its first week, so that week has the largest count.
    return players.withColumn("cohort_players", F.max("players").over(Window.partitionBy("cohort_week")))
