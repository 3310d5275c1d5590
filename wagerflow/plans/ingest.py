"""Batch ingest jobs: message validation, reject monitoring, backfill, dedupe, layout."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerflow.operators import backfill, dedupe, ingest, quality
from wagerflow.plans import REPORT_TIME
from wagerflow.schemas import DAY_LANDING_SCHEMA, LANDING_COLUMNS, LOAD_BATCH, STORED_LANDING_SCHEMA
from wagerflow.sources.files import read_text_files
from wagerflow.sources.storage import materialize, new_folder
from wagerflow.sources.tables import append, read_existing, read_landing, read_table, rewrite_by_day, spread, write_landing


class BackfillRejected(ValueError):
    """The selected export files hold lines the fixed schema cannot load."""


def _parsed_messages(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    return ingest.parse_messages(spread(read_table(spark, tables_dir, "bet_messages")), as_of)


def parse_and_validate(spark: SparkSession, tables_dir: str, as_of=REPORT_TIME) -> DataFrame:
    """Validated, enriched landing rows of the raw message archive, one per accepted message."""
    return ingest.accepted_rows(_parsed_messages(spark, tables_dir, as_of), keep=["msg_id"])


def reject_messages(spark: SparkSession, tables_dir: str, as_of=REPORT_TIME) -> DataFrame:
    """Every raw message the ingest rejects, with the first reason that applies."""
    return ingest.rejected_rows(_parsed_messages(spark, tables_dir, as_of), ["msg_id", "publish_ts"])


def reject_reason_counts(spark: SparkSession, tables_dir: str, as_of=REPORT_TIME) -> DataFrame:
    """Monitoring: rejected messages per UTC publish day and reason."""
    return ingest.reject_reason_counts(_parsed_messages(spark, tables_dir, as_of))


def clean_bets_from_messages(spark: SparkSession, tables_dir: str, as_of=REPORT_TIME) -> DataFrame:
    """Rebuild clean bets from the archive: validate, then keep the first-published message per bet."""
    accepted = ingest.accepted_rows(
        _parsed_messages(spark, tables_dir, as_of), keep=["msg_id", "publish_ts"]
    )
    first = dedupe.keep_first_message(accepted)
    return first.select("msg_id", *LANDING_COLUMNS)


def recover_lost_bets(spark: SparkSession, tables_dir: str, landing_path: str, as_of=REPORT_TIME) -> DataFrame:
    """Append the bets of the message archive that the landing table at ``landing_path`` lacks, and return them.

    Each lost bet is loaded once, from its first message. Run again, it finds none.
    """
    accepted = ingest.accepted_rows(_parsed_messages(spark, tables_dir, as_of), keep=["msg_id", "publish_ts"])
    known = read_landing(spark, landing_path).select("bet_id")
    first = dedupe.keep_first_message(accepted.join(known, "bet_id", "left_anti"))
    lost = materialize(first.select(*LANDING_COLUMNS), "lost-bets")
    write_landing(lost, landing_path, f"recovery-{uuid.uuid4().hex}")
    return lost


def dedupe_by_ingest_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing table without repeated loads of one idempotency key."""
    return dedupe.dedupe_by_ingest_id(read_table(spark, tables_dir, "live_bets"))


DEDUPE_BY_INGEST_ID_SQL = """
WITH d AS (SELECT DISTINCT * FROM live_bets),
best AS (
  SELECT ingest_id, min(load_ts) AS first_load FROM d WHERE ingest_id IS NOT NULL GROUP BY ingest_id
)
SELECT d.* FROM d JOIN best USING (ingest_id)
WHERE d.load_ts IS NOT DISTINCT FROM best.first_load
UNION ALL
SELECT * FROM d WHERE ingest_id IS NULL
"""


def dedupe_by_bet_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing table with one row per bet: the first load, then the smallest ingest id."""
    return dedupe.dedupe_by_bet_id(read_table(spark, tables_dir, "live_bets"))


DEDUPE_BY_BET_ID_SQL = """
WITH d AS (SELECT DISTINCT * FROM live_bets),
r AS (
  SELECT *, rank() OVER (PARTITION BY bet_id ORDER BY load_ts ASC NULLS LAST,
                                                  ingest_id ASC NULLS LAST) AS rk
  FROM d WHERE bet_id IS NOT NULL
)
SELECT * EXCLUDE (rk) FROM r WHERE rk = 1
UNION ALL
SELECT * FROM d WHERE bet_id IS NULL
"""


def schema_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows that break a required column, with the names of the null ones."""
    return quality.schema_violations(read_table(spark, tables_dir, "live_bets"))


SCHEMA_VIOLATIONS_SQL = """
SELECT *, list_filter([
    CASE WHEN event_ts IS NULL THEN 'event_ts' END,
    CASE WHEN bet_id IS NULL THEN 'bet_id' END,
    CASE WHEN user_id IS NULL THEN 'user_id' END,
    CASE WHEN game_id IS NULL THEN 'game_id' END,
    CASE WHEN stake_amount IS NULL THEN 'stake_amount' END,
    CASE WHEN odds IS NULL THEN 'odds' END], lambda x: x IS NOT NULL) AS violations
FROM live_bets
WHERE event_ts IS NULL OR bet_id IS NULL OR user_id IS NULL OR game_id IS NULL
   OR stake_amount IS NULL OR odds IS NULL
"""


def rewrite_day_partitions(
    spark: SparkSession, tables_dir: str, target_path: str | None = None
) -> DataFrame:
    """Rewrite the landing table by UTC event day, clustered on game and user, compacted.

    Returns the rewritten table read back, with its ``event_date`` column.
    """
    path = target_path or new_folder(spark, "live_bets_by_day")
    rewrite_by_day(read_table(spark, tables_dir, "live_bets"), path)
    return spark.read.schema(DAY_LANDING_SCHEMA).parquet(path).select(*LANDING_COLUMNS, "event_date")


REWRITE_DAY_PARTITIONS_SQL = """
SELECT *, CAST(event_ts AS DATE) AS event_date FROM live_bets
"""


def backfill_validation(
    spark: SparkSession, tables_dir: str, pattern: str = "backfill/*.json"
) -> DataFrame:
    """Every line of the selected export files that would make the backfill fail."""
    return backfill.backfill_problems(spread(read_table(spark, tables_dir, "backfill_lines")), pattern)


def load_backfill(lines: DataFrame, landing_path: str, pattern: str = "backfill/*.json") -> str:
    """Append the selected export lines to the landing table; all or nothing.

    Raises ``BackfillRejected`` (writing nothing) when any selected line fails.
    A rerun appends again under a new load id. Returns that load id.
    """
    problems = backfill.backfill_problems(lines, pattern).agg(F.count(F.lit(1))).first()[0]
    if problems:
        raise BackfillRejected(f"{problems} selected lines cannot be loaded")
    load_id = f"backfill-{uuid.uuid4().hex}"
    write_landing(backfill.backfill_rows(lines, pattern), landing_path, load_id)
    return load_id


def backfill_bets(
    spark: SparkSession,
    tables_dir: str,
    pattern: str = "backfill/*.json",
    landing_path: str | None = None,
) -> DataFrame:
    """Load export files into the landing table and return the rows this run loaded.

    When the load is rejected nothing is written and no rows are returned.
    """
    path = landing_path or new_folder(spark, "live_bets")
    try:
        load_id = load_backfill(spread(read_table(spark, tables_dir, "backfill_lines")), path, pattern)
    except BackfillRejected:
        return spark.createDataFrame([], STORED_LANDING_SCHEMA).select(*LANDING_COLUMNS)
    return _loaded(spark, path, load_id)


def _loaded(spark: SparkSession, landing_path: str, load_id: str) -> DataFrame:
    stored = read_existing(spark, landing_path, STORED_LANDING_SCHEMA)
    return stored.where(F.col(LOAD_BATCH) == F.lit(load_id)).select(*LANDING_COLUMNS)


def load_export_files(
    spark: SparkSession, exports_dir: str, landing_path: str, pattern: str = "backfill/*.json"
) -> tuple[str, DataFrame]:
    """Append the export files below ``exports_dir`` to the landing table, each all or nothing.

    A file with a bad line is left out whole and does not stop the others.
    Returns the load id and the files set aside, each with its reason. The
    lines are parsed once; what they gave is stored before a file is judged.
    """
    lines = read_text_files(spark, exports_dir, pattern).withColumnRenamed("value", "line")
    parsed = materialize(backfill.parse_lines(backfill.select_lines(lines, pattern)).drop("line"), "export-lines")
    aside = materialize(backfill.files_set_aside(parsed), "files-set-aside")
    load_id = f"backfill-{uuid.uuid4().hex}"
    write_landing(parsed.join(aside.select("file_name"), "file_name", "left_anti"), landing_path, load_id)
    return load_id, aside


def backfill_export_files(
    spark: SparkSession,
    exports_dir: str,
    pattern: str = "backfill/*.json",
    landing_path: str | None = None,
    set_aside_path: str | None = None,
) -> DataFrame:
    """Load newline-delimited JSON files from storage and return the rows this run loaded.

    Files that cannot be loaded are appended to the table at ``set_aside_path``.
    A rerun loads the good files again.
    """
    path = landing_path or new_folder(spark, "live_bets")
    load_id, aside = load_export_files(spark, exports_dir, path, pattern)
    append(aside, set_aside_path or new_folder(spark, "export_files_set_aside"))
    return _loaded(spark, path, load_id)
