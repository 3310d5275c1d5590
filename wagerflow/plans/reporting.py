"""Reporting jobs over the landing table: trailing reports, dashboard and semantic layer.

Each ``*_SQL`` constant states the same result in portable SQL over the tables
as views of the same names, for checking the Spark job against another engine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wagerflow.operators import players, reports, semantic
from wagerflow.operators.windows import trailing
from wagerflow.plans import REPORT_TIME
from wagerflow.plans.ingest import DEDUPE_BY_BET_ID_SQL
from wagerflow.schemas import LANDING_COLUMNS
from wagerflow.sources.tables import read_table


def _bets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "live_bets")


def hot_window_report(
    spark: SparkSession, tables_dir: str, as_of=REPORT_TIME, minutes: int = 10
) -> DataFrame:
    """Per minute and game over the trailing minutes: what is hot right now."""
    return reports.hot_window(_bets(spark, tables_dir), as_of, minutes)


HOT_WINDOW_SQL = """
SELECT date_trunc('minute', event_ts) AS minute, game_id,
       count(*) AS bets, sum(stake_amount) AS stake, sum(payout) AS payout,
       avg(odds) AS avg_odds
FROM live_bets
WHERE event_ts >= TIMESTAMPTZ '2024-01-30 23:30:00+00' - INTERVAL 10 MINUTE
GROUP BY 1, 2
ORDER BY minute DESC, bets DESC, game_id ASC
"""


def recent_activity_report(
    spark: SparkSession, tables_dir: str, as_of=REPORT_TIME, minutes: int = 15
) -> DataFrame:
    """Smoke check after deploys: bets, stake and payout per minute and game."""
    return reports.recent_activity(_bets(spark, tables_dir), as_of, minutes)


RECENT_ACTIVITY_SQL = """
SELECT date_trunc('minute', event_ts) AS minute, game_id,
       count(*) AS bets, sum(stake_amount) AS stake, sum(payout) AS payout
FROM live_bets
WHERE event_ts >= TIMESTAMPTZ '2024-01-30 23:30:00+00' - INTERVAL 15 MINUTE
GROUP BY 1, 2
ORDER BY minute DESC, bets DESC, game_id ASC
"""


def country_breakdown_report(
    spark: SparkSession, tables_dir: str, as_of=REPORT_TIME, days: float = 1
) -> DataFrame:
    """Bets and stake per country over the trailing day, largest stake first."""
    return reports.country_breakdown(_bets(spark, tables_dir), as_of, days)


COUNTRY_BREAKDOWN_SQL = """
SELECT country, count(*) AS bets, sum(stake_amount) AS stake
FROM live_bets
WHERE event_ts >= TIMESTAMPTZ '2024-01-30 23:30:00+00' - INTERVAL 1 DAY
GROUP BY country
ORDER BY stake DESC NULLS LAST, country ASC
"""


def top_games_report(
    spark: SparkSession, tables_dir: str, as_of=REPORT_TIME, hours: float = 6, n: int = 5
) -> DataFrame:
    """The games with the most stake over the trailing hours, ranked."""
    return reports.top_games(_bets(spark, tables_dir), as_of, hours, n)


TOP_GAMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY stake DESC NULLS LAST, game_id ASC) AS INTEGER) AS rank,
       game_id, bets, stake, avg_odds
FROM (
  SELECT game_id, count(*) AS bets, sum(stake_amount) AS stake, avg(odds) AS avg_odds
  FROM live_bets
  WHERE event_ts >= TIMESTAMPTZ '2024-01-30 23:30:00+00' - INTERVAL 6 HOUR
  GROUP BY game_id
) g
ORDER BY rank
LIMIT 5
"""


def trailing_bets(
    spark: SparkSession, tables_dir: str, as_of=REPORT_TIME, interval=dt.timedelta(days=1)
) -> DataFrame:
    """The landing rows of a trailing window, as every windowed report scans them."""
    return trailing(_bets(spark, tables_dir), as_of, interval).select(*LANDING_COLUMNS)


TRAILING_BETS_SQL = """
SELECT * FROM live_bets
WHERE event_ts >= TIMESTAMPTZ '2024-01-30 23:30:00+00' - INTERVAL 1 DAY
"""


def dashboard_scorecards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total bets and total stake over the whole landing table."""
    return semantic.scorecards(_bets(spark, tables_dir))


DASHBOARD_SCORECARDS_SQL = """
SELECT count(*) AS total_bets, sum(stake_amount) AS total_stake FROM live_bets
"""

_MEASURES_SQL = (
    "count(*) AS bets_count, sum(stake_amount) AS total_stake, "
    "sum(payout) AS total_payout, avg(odds) AS avg_odds"
)


def dashboard_minute_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four measures per UTC minute over the whole table, for the time-series tile."""
    return semantic.minute_series(_bets(spark, tables_dir))


DASHBOARD_MINUTE_SERIES_SQL = f"""
SELECT date_trunc('minute', event_ts) AS minute, {_MEASURES_SQL}
FROM live_bets GROUP BY 1
"""


def dashboard_game_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four measures per game and country, for the dashboard table."""
    return semantic.game_country_table(_bets(spark, tables_dir))


DASHBOARD_GAME_COUNTRY_SQL = f"""
SELECT game_id, country, {_MEASURES_SQL} FROM live_bets GROUP BY 1, 2
"""


def whole_table_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The semantic layer's four measures over the whole landing table."""
    return semantic.whole_table_measures(_bets(spark, tables_dir))


WHOLE_TABLE_MEASURES_SQL = f"SELECT {_MEASURES_SQL} FROM live_bets"


def explore_measures(
    spark: SparkSession,
    tables_dir: str,
    dimensions=("sport", "channel", "status"),
    measure_names=tuple(semantic.MEASURE_NAMES),
    where=None,
    order_by=None,
    limit=None,
) -> DataFrame:
    """Semantic-layer explore: chosen dimensions against chosen measures."""
    return semantic.explore(
        _bets(spark, tables_dir), dimensions, measure_names, where, order_by, limit
    )


EXPLORE_MEASURES_SQL = f"""
SELECT sport, channel, status, {_MEASURES_SQL} FROM live_bets GROUP BY 1, 2, 3
"""


def timeframes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bet's event time as raw, second, hour, date, week and month (UTC)."""
    return semantic.timeframes(_bets(spark, tables_dir))


TIMEFRAMES_SQL = """
SELECT bet_id,
       event_ts AS event_ts_raw,
       date_trunc('second', event_ts) AS event_ts_time,
       date_trunc('hour', event_ts) AS event_ts_hour,
       CAST(event_ts AS DATE) AS event_ts_date,
       CAST(date_trunc('week', event_ts) AS DATE) AS event_ts_week,
       CAST(date_trunc('month', event_ts) AS DATE) AS event_ts_month
FROM live_bets
"""


def measures_by_timeframe(spark: SparkSession, tables_dir: str, grain: str = "date") -> DataFrame:
    """The four measures per UTC hour, date, week or month of event time."""
    return semantic.measures_by_timeframe(_bets(spark, tables_dir), grain)


MEASURES_BY_TIMEFRAME_SQL = f"""
SELECT CAST(event_ts AS DATE) AS period, {_MEASURES_SQL} FROM live_bets GROUP BY 1
"""


def measures_by_dimension(
    spark: SparkSession, tables_dir: str, dimension: str = "sport"
) -> DataFrame:
    """The four measures per stored value of one dimension."""
    return semantic.measures_by_dimension(_bets(spark, tables_dir), dimension)


MEASURES_BY_DIMENSION_SQL = f"""
SELECT sport AS value, {_MEASURES_SQL} FROM live_bets GROUP BY 1
"""


def measures_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account totals over the whole table."""
    return semantic.measures_by_user(_bets(spark, tables_dir))


MEASURES_BY_USER_SQL = f"""
SELECT user_id, {_MEASURES_SQL} FROM live_bets GROUP BY 1
"""


def measures_by_game_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-game daily totals by UTC event date."""
    return semantic.measures_by_game_day(_bets(spark, tables_dir))


MEASURES_BY_GAME_DAY_SQL = f"""
SELECT game_id, CAST(event_ts AS DATE) AS event_date, {_MEASURES_SQL}
FROM live_bets GROUP BY 1, 2
"""


def stake_anomalies(spark: SparkSession, tables_dir: str, as_of=REPORT_TIME, factor: float = 10) -> DataFrame:
    """Risk alert: games with far more stake in the last hour than usual this week."""
    return players.stake_anomalies(_bets(spark, tables_dir), as_of, factor)


STAKE_ANOMALIES_SQL = """
SELECT game_id, hour_stake, CAST(week_stake AS DOUBLE) / 168 AS hourly_mean
FROM (
  SELECT game_id, sum(stake_amount) AS week_stake,
         sum(stake_amount) FILTER (event_ts >= TIMESTAMPTZ '2024-01-30 22:30:00+00') AS hour_stake
  FROM live_bets WHERE event_ts >= TIMESTAMPTZ '2024-01-23 23:30:00+00' GROUP BY game_id
)
WHERE hour_stake > 0 AND hour_stake * 168 > week_stake * 10
ORDER BY hour_stake DESC, game_id
"""


def open_liability_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk exposure: what the book would owe on each game if all its open bets won."""
    return players.open_liability(_bets(spark, tables_dir))


OPEN_LIABILITY_SQL = """
WITH newest AS (
  SELECT * FROM live_bets WHERE bet_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY load_ts DESC NULLS LAST, ingest_id DESC NULLS LAST,
    status DESC NULLS LAST, game_id DESC NULLS LAST, stake_amount DESC NULLS LAST, odds DESC NULLS LAST,
    payout DESC NULLS LAST) = 1
  UNION ALL SELECT DISTINCT * FROM live_bets WHERE bet_id IS NULL
)
SELECT game_id, count(*) AS open_bets, sum(stake_amount) AS stake,
       sum(coalesce(CAST(payout AS DOUBLE), CAST(stake_amount AS DOUBLE) * odds)) AS payout,
       sum(coalesce(CAST(payout AS DOUBLE), CAST(stake_amount AS DOUBLE) * odds)) - CAST(sum(stake_amount) AS DOUBLE) AS liability
FROM newest WHERE status = 'placed' GROUP BY game_id
"""


def betting_sessions(spark: SparkSession, tables_dir: str, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Sittings of each account, for marketing and responsible-gambling review."""
    return players.betting_sessions(_bets(spark, tables_dir), gap)


BETTING_SESSIONS_SQL = f"""
WITH bets AS ({DEDUPE_BY_BET_ID_SQL}),
marked AS (
  SELECT *, CASE WHEN event_ts - lag(event_ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM bets WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY event_ts)
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_ts RANGE UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(event_ts), max(event_ts), count(*), count(DISTINCT game_id), sum(stake_amount)
FROM numbered GROUP BY user_id, session
"""


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marketing cohorts by the week of an account's first bet."""
    return players.weekly_retention(_bets(spark, tables_dir))


WEEKLY_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', event_ts) AS DATE) AS week
  FROM live_bets WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
),
cohorts AS (SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM active),
sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_players FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS players,
       any_value(cohort_players) AS cohort_players
FROM cohorts JOIN sizes USING (cohort_week) GROUP BY cohort_week, weeks_later
"""
