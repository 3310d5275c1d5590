"""DQ checks, alerts, snapshots, dedupe and security jobs."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duckdb_rows, sf_dir
from wagerflow.operators import dedupe, policies, quality
from wagerflow.plans import ingest as ingest_jobs
from wagerflow.plans import quality as quality_jobs
from wagerflow.plans import security
from wagerflow.schemas import DQ_LOG_SCHEMA, LANDING_SCHEMA

AS_OF = dt.datetime(2024, 1, 30, 23, 30, tzinfo=dt.timezone.utc)

SQL_CASES = [
    (quality_jobs.dq_freshness, quality_jobs.DQ_FRESHNESS_SQL),
    (quality_jobs.dq_null_keys, quality_jobs.DQ_NULL_KEYS_SQL),
    (quality_jobs.dq_report, quality_jobs.DQ_REPORT_SQL),
    (quality_jobs.latest_dq_status, quality_jobs.LATEST_DQ_STATUS_SQL),
    (quality_jobs.dq_alert_messages, quality_jobs.DQ_ALERT_MESSAGES_SQL),
    (quality_jobs.snapshot_daily_partition, quality_jobs.SNAPSHOT_SQL),
    (quality_jobs.snapshot_if_absent, quality_jobs.SNAPSHOT_SQL),
    (quality_jobs.redeliveries_by_day, quality_jobs.REDELIVERIES_BY_DAY_SQL),
    (ingest_jobs.dedupe_by_ingest_id, ingest_jobs.DEDUPE_BY_INGEST_ID_SQL),
    (ingest_jobs.dedupe_by_bet_id, ingest_jobs.DEDUPE_BY_BET_ID_SQL),
    (ingest_jobs.schema_violations, ingest_jobs.SCHEMA_VIOLATIONS_SQL),
    (ingest_jobs.rewrite_day_partitions, ingest_jobs.REWRITE_DAY_PARTITIONS_SQL),
    (security.row_policy, security.ROW_POLICY_SQL),
    (security.secured_country_breakdown, security.SECURED_COUNTRY_BREAKDOWN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_job_matches_sql(spark, scale, job, sql):
    tables = sf_dir(scale)
    assert_same_rows(job(spark, tables), duckdb_rows(tables, sql))


def _bets(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def _row(ts, bet="b1", user="u1", ingest_id=None, load_ts=None, stake="1"):
    return (ts, bet, user, "g1", None, "PL", None, Decimal(stake), 2.0, None, None, ingest_id, load_ts)


def _report(spark, rows, as_of=AS_OF):
    r = quality.dq_report(_bets(spark, rows), as_of).first()
    return r.status, list(r.findings)


def test_dq_outcomes(spark):
    fresh = _row(AS_OF - dt.timedelta(hours=2))
    old = _row(AS_OF - dt.timedelta(days=3))
    assert _report(spark, [fresh]) == ("OK", [])
    assert _report(spark, []) == ("WARN", ["no_recent_data"])
    assert _report(spark, [fresh], dt.datetime(2024, 2, 5, tzinfo=dt.timezone.utc)) == ("WARN", ["no_recent_data"])
    assert _report(spark, [fresh, _row(old[0], user=None)]) == ("WARN", ["null_keys"])
    assert _report(spark, [_row(old[0], bet=None)]) == ("WARN", ["no_recent_data", "null_keys"])


def _log(spark, rows):
    return spark.createDataFrame(rows, DQ_LOG_SCHEMA)


def test_alerts_follow_latest_row(spark):
    t = AS_OF - dt.timedelta(hours=1)
    log = _log(spark, [(t, "OK", []), (t, "WARN", ["no_recent_data", "null_keys"])])
    msgs = quality.dq_alert_messages(log, AS_OF).collect()
    assert [m.message for m in msgs] == [
        "*DQ WARNING*: status=WARN, findings=['no_recent_data', 'null_keys']"
    ]
    stale = _log(spark, [(AS_OF - dt.timedelta(days=2), "WARN", ["null_keys"])])
    assert quality.dq_alert_messages(stale, AS_OF).count() == 0
    nulls = _log(spark, [(t, None, None)])
    assert quality.dq_alert_messages(nulls, AS_OF).first().message == "*DQ WARNING*: status=None, findings=None"
    ok = _log(spark, [(t, "OK", [])])
    assert quality.dq_alert_messages(ok, AS_OF).count() == 0
    empty = _log(spark, [(t, "WARN", [])])
    assert quality.dq_alert_messages(empty, AS_OF).first().message.endswith("findings=[]")


def test_alert_payloads_per_channel(spark):
    alerts = spark.createDataFrame([("*DQ WARNING*: status=WARN, findings=[]",)], "message string")
    rows = {r.channel: json.loads(r.payload) for r in quality.alert_payloads(alerts).collect()}
    assert rows["slack"] == {"text": "*DQ WARNING*: status=WARN, findings=[]"}
    assert rows["teams"] == {
        "@type": "MessageCard",
        "@context": "http://schema.org/extensions",
        "summary": "DQ Alert",
        "themeColor": "FF0000",
        "title": "DQ Alert",
        "text": "*DQ WARNING*: status=WARN, findings=[]",
    }


def test_dq_alert_job_writes_outbox(spark, scratch_dir):
    out = quality_jobs.dq_alert_job(spark, sf_dir("sf0.01"), outbox_path=f"{scratch_dir}/outbox")
    expected = quality_jobs.dq_alert_messages(spark, sf_dir("sf0.01")).count()
    assert out.count() == 2 * expected
    if expected:
        assert spark.read.parquet(f"{scratch_dir}/outbox").count() == 2 * expected


def test_snapshot_rerun_replaces_the_day(spark, scratch_dir):
    path = f"{scratch_dir}/snap"
    first = quality_jobs.snapshot_daily_partition(spark, sf_dir("sf0.01"), snapshot_path=path).count()
    earlier = AS_OF - dt.timedelta(days=3)
    quality_jobs.snapshot_daily_partition(spark, sf_dir("sf0.01"), as_of=earlier, snapshot_path=path)
    again = quality_jobs.snapshot_daily_partition(spark, sf_dir("sf0.01"), snapshot_path=path).count()
    assert first == again
    days = {r.snapshot_date for r in spark.read.parquet(path).select("snapshot_date").distinct().collect()}
    assert days == {AS_OF.date(), earlier.date()}


def test_snapshot_if_absent_writes_once(spark, scratch_dir):
    path = f"{scratch_dir}/snap"
    n = quality_jobs.snapshot_if_absent(spark, sf_dir("sf0.01"), snapshot_path=path).count()
    assert n > 0
    assert quality_jobs.snapshot_if_absent(spark, sf_dir("sf0.01"), snapshot_path=path).count() == 0
    assert spark.read.parquet(path).count() == n


def test_daily_job_logs_one_row(spark, scratch_dir):
    log = f"{scratch_dir}/dq_log"
    row = quality_jobs.daily_snapshot_and_dq(
        spark, sf_dir("sf0.01"), snapshot_path=f"{scratch_dir}/snap", dq_log_path=log
    ).collect()
    assert len(row) == 1
    quality_jobs.daily_snapshot_and_dq(
        spark, sf_dir("sf0.01"), snapshot_path=f"{scratch_dir}/snap", dq_log_path=log
    )
    assert spark.read.parquet(log).count() == 2


def test_dedupe_is_idempotent(spark):
    bets = spark.read.parquet(f"{sf_dir('odd')}/live_bets.parquet")
    once = dedupe.dedupe_by_bet_id(bets)
    twice = dedupe.dedupe_by_bet_id(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_dedupe_keeps_distinct_ties(spark):
    t = AS_OF
    rows = [
        _row(t, ingest_id="i1", load_ts=t),
        _row(t, ingest_id="i1", load_ts=t),  # exact copy: counts once
        _row(t, ingest_id="i1", load_ts=t, stake="2"),  # distinct tie: kept
        _row(t, ingest_id="i1", load_ts=t + dt.timedelta(seconds=1)),  # later load: dropped
        _row(t, ingest_id=None),
        _row(t, ingest_id=None),
    ]
    out = dedupe.dedupe_by_ingest_id(_bets(spark, rows)).collect()
    assert len(out) == 3


def test_column_policy_hides_tagged_columns(spark):
    tables = sf_dir("sf0.01")
    out = security.column_policy(spark, tables)
    hidden = {"bet_id", "user_id", "stake_amount", "payout", "ingest_id", "load_ts"}
    for c in out.columns:
        nonnull = out.where(F.col(c).isNotNull()).count()
        assert (nonnull == 0) == (c in hidden), c
    assert out.count() == spark.read.parquet(f"{tables}/live_bets.parquet").count()
    cleared = security.column_policy(spark, tables, allowed=["pii", "financial", "internal"])
    assert cleared.where(F.col("bet_id").isNotNull()).count() > 0


def test_row_policy_without_grants_sees_nothing(spark):
    bets = spark.read.parquet(f"{sf_dir('sf0.01')}/live_bets.parquet")
    grants = spark.read.parquet(f"{sf_dir('sf0.01')}/grants.parquet")
    assert policies.row_policy(bets, grants, "nobody").count() == 0


def test_load_lag_counts_late_rows(spark):
    t = AS_OF
    rows = [
        _row(t, load_ts=t + dt.timedelta(seconds=5)),
        _row(t, load_ts=t + dt.timedelta(hours=3)),  # arrives three hours late
        _row(t, load_ts=None),  # file backfill: no load time
    ]
    out = quality.load_lag_by_hour(_bets(spark, rows)).collect()
    assert sum(r.rows for r in out) == 2
    assert sum(r.late_rows for r in out) == 1
    assert max(r.max_lag_s for r in out) == 3 * 3600


def test_enforce_schema_casts_and_flags(spark):
    # Made-up rows for the test: text values where numbers and times belong.
    raw = spark.createDataFrame(
        [("2024-01-01 00:00:00", "b1", "u1", "g1", "10.5", "2.0"), ("nope", None, "u1", "g1", "abc", "2")],
        "event_ts string, bet_id string, user_id string, game_id string, stake_amount string, odds string",
    )
    for c in ["sport", "country", "channel", "payout", "status", "ingest_id", "load_ts"]:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    out = quality.enforce_schema(raw).collect()
    assert out[0].stake_amount == Decimal("10.500000000") and out[0].violations == []
    assert out[1].violations == ["event_ts", "bet_id", "stake_amount"]


def test_read_bets_since_prunes_days(spark, scratch_dir):
    from wagerflow.sources.tables import read_bets, write_landing

    source = f"{sf_dir('sf0.01')}/live_bets.parquet"
    path = f"{scratch_dir}/landing"
    write_landing(spark.read.parquet(source), path, "load-1")
    since = AS_OF - dt.timedelta(days=1)
    recent = read_bets(spark, path, since)
    assert "PartitionFilters: [isnotnull(event_date" in recent._jdf.queryExecution().executedPlan().toString()
    plain = read_bets(spark, source, since)
    assert recent.count() == plain.count() == spark.read.parquet(source).where(F.col("event_ts") >= since).count()
