"""Physical plans keep their scale properties: pruned scans, no cross joins, no Python in the ingest."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import sf_dir
from wagerflow.operators import reports
from wagerflow.plans import answering, ingest, quality, reporting, security
from wagerflow.sources.tables import read_landing, rewrite_by_day

AS_OF = dt.datetime(2024, 1, 30, 23, 30, tzinfo=dt.timezone.utc)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_partitions_are_pruned(spark, scratch_dir):
    path = f"{scratch_dir}/by_day"
    rewrite_by_day(spark.read.parquet(f"{sf_dir('sf0.01')}/live_bets.parquet"), path)
    bets = spark.read.parquet(path)
    plan = _plan(reports.hot_window(bets, AS_OF, 10))
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_date" in plan.split("PartitionFilters")[1][:120]
    assert "PushedFilters: [IsNotNull(event_ts), GreaterThanOrEqual(event_ts" in plan


def test_stored_landing_table_prunes_too(spark, scratch_dir):
    from wagerflow.sources.tables import write_landing

    path = f"{scratch_dir}/landing"
    write_landing(spark.read.parquet(f"{sf_dir('sf0.01')}/live_bets.parquet"), path, "load-1")
    plan = _plan(reports.country_breakdown(read_landing(spark, path), AS_OF))
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_reports_read_only_needed_columns(spark):
    plan = _plan(reporting.country_breakdown_report(spark, sf_dir("sf0.01")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<event_ts:timestamp,country:string,stake_amount:decimal(38,9)>"


@pytest.mark.parametrize(
    "job",
    [
        answering.cosine_distance,
        answering.retrieve_top_k,
        answering.retrieve_batch,
        answering.attach_facts,
        answering.ann_retrieve,
        security.column_policy,
        security.row_policy,
    ],
    ids=lambda j: j.__name__,
)
def test_no_cross_joins(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.01")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [ingest.parse_and_validate, ingest.backfill_validation, quality.dq_report])
def test_no_python_in_jvm_jobs(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.01")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_dq_checks_scan_once(spark):
    plan = _plan(quality.dq_report(spark, sf_dir("sf0.01")))
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize("job", [ingest.dedupe_by_bet_id, ingest.dedupe_by_ingest_id], ids=lambda j: j.__name__)
def test_dedupe_shuffles_keyed_rows_once(spark, job):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(job(spark, sf_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange") == 2  # one for the rows with a key, one for those without
    assert "WindowGroupLimit" in plan
    assert "Join" not in plan
