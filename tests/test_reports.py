"""Reports and semantic-layer jobs against the same results written in SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duckdb_rows, sf_dir
from wagerflow.operators import reports, semantic
from wagerflow.plans import reporting

SQL_CASES = [
    (reporting.hot_window_report, reporting.HOT_WINDOW_SQL, True),
    (reporting.recent_activity_report, reporting.RECENT_ACTIVITY_SQL, True),
    (reporting.country_breakdown_report, reporting.COUNTRY_BREAKDOWN_SQL, True),
    (reporting.top_games_report, reporting.TOP_GAMES_SQL, True),
    (reporting.trailing_bets, reporting.TRAILING_BETS_SQL, False),
    (reporting.dashboard_scorecards, reporting.DASHBOARD_SCORECARDS_SQL, False),
    (reporting.dashboard_minute_series, reporting.DASHBOARD_MINUTE_SERIES_SQL, False),
    (reporting.dashboard_game_country, reporting.DASHBOARD_GAME_COUNTRY_SQL, False),
    (reporting.whole_table_measures, reporting.WHOLE_TABLE_MEASURES_SQL, False),
    (reporting.explore_measures, reporting.EXPLORE_MEASURES_SQL, False),
    (reporting.timeframes, reporting.TIMEFRAMES_SQL, False),
    (reporting.measures_by_timeframe, reporting.MEASURES_BY_TIMEFRAME_SQL, False),
    (reporting.measures_by_dimension, reporting.MEASURES_BY_DIMENSION_SQL, False),
    (reporting.measures_by_user, reporting.MEASURES_BY_USER_SQL, False),
    (reporting.measures_by_game_day, reporting.MEASURES_BY_GAME_DAY_SQL, False),
    (reporting.stake_anomalies, reporting.STAKE_ANOMALIES_SQL, True),
    (reporting.open_liability_by_game, reporting.OPEN_LIABILITY_SQL, False),
    (reporting.betting_sessions, reporting.BETTING_SESSIONS_SQL, False),
    (reporting.weekly_retention, reporting.WEEKLY_RETENTION_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_job_matches_sql(spark, scale, job, sql, ordered):
    tables = sf_dir(scale)
    assert_same_rows(job(spark, tables), duckdb_rows(tables, sql), ordered=ordered)


def _bets(spark, rows):
    from wagerflow.schemas import LANDING_SCHEMA

    return spark.createDataFrame(rows, LANDING_SCHEMA)


def _row(ts, game="g1", stake="10", odds=2.0, payout=None, country="PL", bet="b"):
    from decimal import Decimal

    return (
        ts, bet, "u1", game, "football", country, "web", Decimal(stake), odds,
        None if payout is None else Decimal(payout), "placed", None, None,
    )


AS_OF = dt.datetime(2024, 1, 30, 23, 30, tzinfo=dt.timezone.utc)


def test_trailing_window_is_inclusive_and_open_ended(spark):
    rows = [
        _row(AS_OF - dt.timedelta(minutes=10)),  # exactly on the bound
        _row(AS_OF - dt.timedelta(minutes=10, microseconds=1)),  # just before
        _row(AS_OF + dt.timedelta(minutes=20)),  # after the report time
    ]
    out = reports.hot_window(_bets(spark, rows), AS_OF, 10).collect()
    assert sum(r.bets for r in out) == 2
    assert all(r.payout is None for r in out)


def test_top_games_ties_break_on_game_id(spark):
    rows = [_row(AS_OF, game=g, stake="5") for g in ["b", "a", "c"]] + [_row(AS_OF, game=None, stake="5")]
    out = reports.top_games(_bets(spark, rows), AS_OF, n=3).collect()
    assert [r.game_id for r in out] == ["a", "b", "c"]
    assert [r.rank for r in out] == [1, 2, 3]


def test_country_groups_keep_case_and_nulls(spark):
    rows = [_row(AS_OF, country=c) for c in ["PL", "pl", "PL ", None, None]]
    out = {r.country: r.bets for r in reports.country_breakdown(_bets(spark, rows), AS_OF).collect()}
    assert out == {"PL": 1, "pl": 1, "PL ": 1, None: 2}


def test_grouped_totals_add_up_to_scorecards(spark):
    tables = sf_dir("sf0.01")
    bets = spark.read.parquet(f"{tables}/live_bets.parquet")
    total = semantic.scorecards(bets).first()
    grouped = semantic.game_country_table(bets).agg(
        F.sum("bets_count").alias("n"), F.sum("total_stake").alias("s")
    ).first()
    assert grouped.n == total.total_bets
    assert grouped.s == total.total_stake


def test_week_starts_on_monday_in_utc(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 7, 23, 59, tzinfo=dt.timezone.utc),), (dt.datetime(1969, 12, 31, 12, tzinfo=dt.timezone.utc),)],
        "event_ts timestamp",
    ).withColumn("bet_id", F.lit("b"))
    rows = semantic.timeframes(df).collect()
    assert rows[0].event_ts_week == dt.date(2024, 1, 1)
    assert rows[0].event_ts_month == dt.date(2024, 1, 1)
    assert rows[1].event_ts_week == dt.date(1969, 12, 29)
    assert rows[1].event_ts_date == dt.date(1969, 12, 31)


def test_trailing_filter_reaches_the_scan(spark):
    tables = sf_dir("sf0.01")
    plan = reporting.hot_window_report(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_ts), GreaterThanOrEqual(event_ts" in plan


def test_explore_with_filter_order_and_limit(spark):
    bets = spark.read.parquet(f"{sf_dir('sf0.01')}/live_bets.parquet")
    out = semantic.explore(
        bets,
        ["country", "event_ts_date"],
        ["bets_count", "total_stake"],
        where="status = 'void'",
        order_by=[F.desc("bets_count"), "country"],
        limit=3,
    ).collect()
    assert len(out) <= 3
    assert [r.bets_count for r in out] == sorted((r.bets_count for r in out), reverse=True)
    voids = bets.where("status = 'void'").count()
    total = semantic.explore(bets, [], ["bets_count"], where=F.col("status") == "void").first().bets_count
    assert total == voids
