"""Reports under row- and column-level security."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerflow.operators import policies, reports
from wagerflow.operators.windows import trailing
from wagerflow.plans import REPORT_TIME
from wagerflow.schemas import (
    ARCHIVE_DATE,
    ARCHIVE_SCHEMA,
    EVENT_DATE,
    EXPORT_SCHEMA,
    LOAD_BATCH,
    SNAPSHOT_DATE,
    SNAPSHOT_SCHEMA,
    STORED_LANDING_SCHEMA,
)
from wagerflow.sources.tables import delete_rows, read_table

DEFAULT_PRINCIPAL = "grp:risk-north-east"


def row_policy(spark: SparkSession, tables_dir: str, principal: str = DEFAULT_PRINCIPAL) -> DataFrame:
    """The landing rows a principal may see, by the countries granted to it."""
    bets = read_table(spark, tables_dir, "live_bets")
    grants = read_table(spark, tables_dir, "grants")
    return policies.row_policy(bets, grants, principal)


ROW_POLICY_SQL = """
SELECT * FROM live_bets b
WHERE b.country IN (
  SELECT country FROM grants WHERE principal = 'grp:risk-north-east' AND country IS NOT NULL
)
"""


def column_policy(spark: SparkSession, tables_dir: str, allowed: Iterable[str] = ()) -> DataFrame:
    """The landing table with columns hidden whose tag the reader is not cleared for."""
    bets = read_table(spark, tables_dir, "live_bets")
    tags = read_table(spark, tables_dir, "policy_tags")
    return policies.column_policy(bets, tags, allowed)


def secured_country_breakdown(
    spark: SparkSession,
    tables_dir: str,
    principal: str = DEFAULT_PRINCIPAL,
    as_of=REPORT_TIME,
    days: float = 1,
) -> DataFrame:
    """The country breakdown as a principal sees it.

    The time filter is applied before the semi join so it reaches the scan.
    """
    bets = read_table(spark, tables_dir, "live_bets")
    grants = read_table(spark, tables_dir, "grants")
    recent = trailing(bets, as_of, dt.timedelta(days=days))
    visible = policies.row_policy(recent, grants, principal)
    return reports.country_breakdown(visible, as_of, days)


SECURED_COUNTRY_BREAKDOWN_SQL = """
SELECT country, count(*) AS bets, sum(stake_amount) AS stake
FROM live_bets
WHERE event_ts >= TIMESTAMPTZ '2024-01-30 23:30:00+00' - INTERVAL 1 DAY
  AND country IN (
    SELECT country FROM grants WHERE principal = 'grp:risk-north-east' AND country IS NOT NULL
  )
GROUP BY country
ORDER BY stake DESC NULLS LAST, country ASC
"""


def access_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Governance review: what every principal sees, and which of its grants have no effect."""
    return policies.access_review(read_table(spark, tables_dir, "live_bets"), read_table(spark, tables_dir, "grants"))


ACCESS_REVIEW_SQL = """
WITH g AS (SELECT DISTINCT principal, country FROM grants WHERE principal IS NOT NULL)
SELECT g.principal, count(DISTINCT g.country) AS countries, count(b.game_id) AS bets,
       count(DISTINCT b.user_id) AS accounts,
       coalesce(list_sort(list(DISTINCT g.country) FILTER (
         WHERE g.country IS NOT NULL AND g.country NOT IN (SELECT country FROM live_bets WHERE country IS NOT NULL)
       )), []) AS unused_grants
FROM g LEFT JOIN live_bets b ON b.country = g.country
GROUP BY g.principal
"""


def containing_account(value: Column, users: Iterable[str]) -> Column:
    """Whether the bytes of ``value`` hold one of the ids, not next to an ASCII letter or digit.

    Each byte is read as one character, so text that is not valid UTF-8 is searched too.
    """
    ids = "|".join(re.escape(user.encode().decode("latin-1")) for user in users)
    return F.decode(value.cast("binary"), "ISO-8859-1").rlike(f"(?<![0-9A-Za-z])(?:{ids})(?![0-9A-Za-z])")


def erase_user_data(
    spark: SparkSession,
    landing_path: str,
    archive_path: str,
    exports_path: str,
    users: Iterable[str] = ("u-000000042",),
    snapshots_path: str | None = None,
) -> DataFrame:
    """Remove accounts from the landing table, the message archive, the export lines and the daily snapshots.

    The archive is partitioned by the day of publication, the export lines by
    file; only partitions that hold one of the accounts are rewritten. Returns
    ``rows_removed`` and ``rows_left`` of the first three tables.
    """
    users = sorted(set(users))
    own = F.col("user_id").isin(users)
    by_game = ["game_id", "user_id"]
    counts = {
        "live_bets": delete_rows(spark, landing_path, STORED_LANDING_SCHEMA, [EVENT_DATE, LOAD_BATCH], own, by_game),
        "bet_messages": delete_rows(spark, archive_path, ARCHIVE_SCHEMA, [ARCHIVE_DATE], containing_account(F.col("value"), users)),
        "backfill_lines": delete_rows(spark, exports_path, EXPORT_SCHEMA, ["file_name"], containing_account(F.col("line"), users), ["line_no"]),
    }
    if snapshots_path:
        delete_rows(spark, snapshots_path, SNAPSHOT_SCHEMA, [SNAPSHOT_DATE], own, by_game)
    rows = [(name, *n) for name, n in counts.items()]
    return spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_left bigint")
