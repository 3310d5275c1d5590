"""Streaming jobs: stream equals batch, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

from conftest import sf_dir
from wagerflow.operators import ingest, players, reports
from wagerflow.plans import streams
from wagerflow.schemas import LANDING_COLUMNS, LANDING_SCHEMA, MESSAGE_SCHEMA
from wagerflow.sources.tables import TableMissing, create_landing_table, read_landing
from wagerflow.streaming import ingest as stream_ingest
from wagerflow.streaming import reports as stream_reports

AS_OF = dt.datetime(2024, 1, 30, 23, 30, tzinfo=dt.timezone.utc)


def _message_files(spark, folder, start, count, bad_every=7):
    # Made-up messages for the test; every seventh one is malformed on purpose.
    rows = []
    for i in range(start, start + count):
        payload = {
            "event_ts": 1706650000 + i,
            "bet_id": f"b{i % 50}",
            "user_id": "u1",
            "game_id": f"g{i % 3}",
            "stake_amount": 1 + i,
            "odds": 2.0,
        }
        text = json.dumps(payload) if i % bad_every else "{not json"
        rows.append((i, AS_OF + dt.timedelta(seconds=i), text.encode()))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_stream_equals_batch_across_restart(spark, scratch_dir):
    source = os.path.join(scratch_dir, "messages")
    landing = os.path.join(scratch_dir, "landing")
    errors = os.path.join(scratch_dir, "errors")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    create_landing_table(spark, landing)

    _message_files(spark, source, 0, 40)
    stream_ingest.start_ingest(
        stream_ingest.read_message_stream(spark, source), landing, errors, checkpoint, available_now=True
    ).awaitTermination()
    first = read_landing(spark, landing).count()

    # More input arrives; the restarted query continues from its checkpoint.
    _message_files(spark, source, 40, 40)
    stream_ingest.start_ingest(
        stream_ingest.read_message_stream(spark, source), landing, errors, checkpoint, available_now=True
    ).awaitTermination()

    batch = ingest.parse_messages(spark.read.parquet(source), AS_OF)
    accepted = ingest.accepted_rows(batch)
    rejected = ingest.rejected_rows(batch, ["value"])
    streamed = read_landing(spark, landing).select(*LANDING_COLUMNS)
    assert first < streamed.count() == accepted.count() == 80 - 12
    stable = ["event_ts", "bet_id", "user_id", "game_id", "stake_amount", "odds", "payout"]
    assert streamed.select(*stable).exceptAll(accepted.select(*stable)).count() == 0
    assert accepted.select(*stable).exceptAll(streamed.select(*stable)).count() == 0
    errs = stream_ingest.read_errors(spark, errors)
    assert errs.count() == rejected.count() == 12
    assert {r.reason for r in errs.collect()} == {"malformed_json"}


def test_replayed_batch_replaces_its_output(spark, scratch_dir):
    source = os.path.join(scratch_dir, "messages")
    landing = os.path.join(scratch_dir, "landing")
    errors = os.path.join(scratch_dir, "errors")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    create_landing_table(spark, landing)
    _message_files(spark, source, 0, 30)
    batch = spark.read.parquet(source)
    published = []
    publish = lambda messages: published.append([tuple(r) for r in messages.collect()])
    stream_ingest.write_ingest_batch(batch, 0, landing, errors, checkpoint, "stream-a", publish)
    stream_ingest.write_ingest_batch(batch, 0, landing, errors, checkpoint, "stream-a", publish)
    assert len(published) == 2 and len(published[0]) == 5 and sorted(published[0]) == sorted(published[1])
    assert read_landing(spark, landing).count() == 30 - 5
    assert stream_ingest.read_errors(spark, errors).count() == 5
    stream_ingest.write_ingest_batch(batch, 1, landing, errors, checkpoint, "stream-a")
    assert read_landing(spark, landing).count() == 2 * (30 - 5)


def test_stream_never_creates_the_landing_table(spark, scratch_dir):
    source = os.path.join(scratch_dir, "messages")
    _message_files(spark, source, 0, 5)
    try:
        stream_ingest.start_ingest(
            stream_ingest.read_message_stream(spark, source),
            os.path.join(scratch_dir, "missing"),
            os.path.join(scratch_dir, "errors"),
            os.path.join(scratch_dir, "checkpoint"),
            available_now=True,
        )
        raise AssertionError("expected TableMissing")
    except TableMissing:
        pass
    assert not os.path.exists(os.path.join(scratch_dir, "missing"))


def test_hot_window_stream_equals_batch_after_restart(spark, scratch_dir):
    tables = sf_dir("sf0.01")
    bets = spark.read.parquet(f"{tables}/live_bets.parquet")
    source = os.path.join(scratch_dir, "bets")
    changes = os.path.join(scratch_dir, "changes")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    halves = bets.randomSplit([0.5, 0.5], seed=1)
    for half in halves:
        half.select(*LANDING_COLUMNS).write.mode("append").parquet(source)
        stream_reports.start_hot_window(
            stream_reports.read_bet_stream(spark, source), changes, checkpoint, available_now=True
        ).awaitTermination()
    live = stream_reports.current_hot_window(spark, changes)
    batch = reports.hot_window(bets, AS_OF, minutes=60 * 24 * 365).drop("minute")
    cols = ["game_id", "bets", "stake", "payout"]
    assert live.count() == batch.count()
    assert live.select(*cols).exceptAll(batch.select(*cols)).count() == 0


def test_dedupe_stream_keeps_first_copy(spark, scratch_dir):
    tables = sf_dir("sf0.01")
    out = streams.dedupe_stream(spark, tables, output_path=os.path.join(scratch_dir, "out"))
    assert out.count() == out.select("bet_id").distinct().count()
    accepted = ingest.accepted_rows(ingest.parse_messages(spark.read.parquet(f"{tables}/bet_messages.parquet"), AS_OF))
    assert out.count() == accepted.select("bet_id").distinct().count()


def test_landing_schema_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "landing")
    create_landing_table(spark, path)
    assert read_landing(spark, path).count() == 0
    assert [f.name for f in read_landing(spark, path).schema.fields][:13] == [f.name for f in LANDING_SCHEMA.fields]


def test_session_alerts_are_corrected_by_late_bets_after_a_restart(spark, scratch_dir):
    bets = spark.read.parquet(f"{sf_dir('sf0.01')}/live_bets.parquet").select(*LANDING_COLUMNS)
    source = os.path.join(scratch_dir, "live_bets.parquet")
    places = {f"{name}_path": os.path.join(scratch_dir, name) for name in ("history", "alerts", "checkpoint")}
    gap = dt.timedelta(hours=12)  # long enough for many sessions, which late bets then join
    for part in bets.randomSplit([0.4, 0.3, 0.3], seed=3):
        part.coalesce(1).write.mode("append").parquet(source)
        found = streams.long_session_alerts(spark, scratch_dir, gap, dt.timedelta(hours=3), **places)
    expected = players.long_sessions(bets, gap, dt.timedelta(hours=3))
    assert found.count() == expected.count() > 100
    assert found.exceptAll(expected).count() == 0


def test_an_alert_needs_more_than_the_limit(spark):
    # Made-up bets: minutes after noon of each account, one of them delivered twice.
    minutes = {"at the limit": [0, 30, 60], "beyond": [0, 25, 50, 61, 62], "a break": [0, 31, 62]}
    rows = [(f"{user}{m}", user, m) for user, times in minutes.items() for m in times] + [("beyond25", "beyond", 25), (None, None, 5)]
    noon = dt.datetime(2024, 1, 5, 12, tzinfo=dt.timezone.utc)
    full = [(noon + dt.timedelta(minutes=m), b, u, "g", None, None, None, Decimal(2), 2.0, None, None, None, None) for b, u, m in rows]
    (alert,) = players.long_sessions(spark.createDataFrame(full, LANDING_SCHEMA)).collect()
    assert (alert.user_id, alert.bets, alert.stake) == ("beyond", 4, 8)
    assert alert.alert_ts - alert.session_start == dt.timedelta(minutes=61)
