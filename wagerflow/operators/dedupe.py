"""Removing repeated loads from the landing table.

The broker redelivers messages and exports get re-run, so the same bet can land
several times. Rows are ranked within their key, which takes one shuffle: Spark
already drops all but the best rows of a key in each input partition, so a key
with very many loads sends few rows. Rows without a key never enter the keyed
path, so a large block of null keys does not become one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagerflow.schemas import LANDING_COLUMNS


def _keep_best(rows: DataFrame, key: str, *order: Column) -> DataFrame:
    """Distinct rows that come first in ``order`` within their ``key``, and all distinct rows without a key.

    Distinct rows that tie for the first place are all kept.
    """
    place = F.rank().over(Window.partitionBy(key).orderBy(*order))
    keyed = rows.where(F.col(key).isNotNull()).withColumn("_place", place)
    best = keyed.where("_place = 1").drop("_place").distinct()
    return best.unionByName(rows.where(F.col(key).isNull()).distinct())


def dedupe_by_ingest_id(bets: DataFrame) -> DataFrame:
    """One row per idempotency key, earliest ``load_ts`` first (nulls last).

    Rows identical in all columns count once; rows without an ingest_id are
    all kept after that collapse.
    """
    return _keep_best(bets.select(*LANDING_COLUMNS), "ingest_id", F.asc_nulls_last("load_ts"))


def dedupe_by_bet_id(bets: DataFrame) -> DataFrame:
    """One row per bet: earliest ``load_ts``, then smallest ``ingest_id`` (nulls last).

    Identical rows count once; distinct rows that still tie are all kept.
    Rows without a bet_id are kept once per distinct row. Idempotent.
    """
    order = F.asc_nulls_last("load_ts"), F.asc_nulls_last("ingest_id")
    return _keep_best(bets.select(*LANDING_COLUMNS), "bet_id", *order)


def keep_first_message(accepted: DataFrame) -> DataFrame:
    """One row per bet_id: the message published first, ties to the smallest msg_id.

    ``min_by`` is a partial aggregate, so redeliveries of a hot bet collapse
    before the shuffle.
    """
    value_cols = [c for c in accepted.columns if c != "bet_id"]
    picked = accepted.groupBy("bet_id").agg(
        F.min_by(F.struct(*value_cols), F.struct("publish_ts", "msg_id")).alias("_row")
    )
    return picked.select("bet_id", "_row.*")
