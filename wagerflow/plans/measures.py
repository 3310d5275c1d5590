"""Daily measures for the dashboards, stored and kept up to date with the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerflow.operators.semantic import measures
from wagerflow.schemas import EVENT_DATE, MONEY, STORED_LANDING_SCHEMA
from wagerflow.sources.files import source_file
from wagerflow.sources.storage import materialize
from wagerflow.sources.tables import read_existing, replace_partition, write_partitioned

GROUP = ["sport", "country", "channel", "status"]
#: Each row also holds which landing files its day was computed from.
STORED = (
    f"{', '.join(f'{c} string' for c in GROUP)}, bets_count bigint, total_stake {MONEY.simpleString()}, "
    f"total_payout {MONEY.simpleString()}, odds_sum double, files string, {EVENT_DATE} date"
)
COLUMNS = [EVENT_DATE, *GROUP, "bets_count", "total_stake", "total_payout", "odds_sum"]


def _files_by_day(landing: DataFrame) -> DataFrame:
    """Digest of the names, sizes and times of each day's files; reads no column of the bets."""
    file = F.concat_ws(" ", source_file(), "_metadata.file_size", F.unix_micros("_metadata.file_modification_time"))
    days = landing.select(EVENT_DATE, file.alias("file")).distinct().groupBy(EVENT_DATE)
    return days.agg(F.sha2(F.concat_ws("\n", F.sort_array(F.collect_list("file"))), 256).alias("files"))


def refresh_daily_measures(spark: SparkSession, landing_path: str, measures_path: str) -> DataFrame:
    """Bring the measures at ``measures_path`` in line with the landing table, and return them.

    One row per event date, sport, country, channel and status. All columns can
    be added up over any larger group; its mean odds are ``odds_sum`` divided
    by ``bets_count``. Only days whose files differ from those that their stored
    rows were computed from are read and written; days without bets go.
    """
    landing = spark.read.schema(STORED_LANDING_SCHEMA).parquet(landing_path)
    stored = read_existing(spark, measures_path, STORED)
    if stored is None:
        stored = spark.createDataFrame([], STORED)
    now = materialize(_files_by_day(landing), "landing-files")
    before = stored.select(F.col(EVENT_DATE).alias("_day"), F.col("files").alias("_files")).distinct()
    same_day = F.col(EVENT_DATE).eqNullSafe(F.col("_day"))
    changed = now.join(before, same_day & (F.col("files") == F.col("_files")), "left_anti")
    days = [r[0] for r in changed.select(EVENT_DATE).collect()]  # a row per day
    gone = [r[0] for r in before.join(now, same_day, "left_anti").select("_day").distinct().collect()]
    if days:
        sums = measures()
        rows = (
            landing.where(F.col(EVENT_DATE).isin(days))
            .groupBy(EVENT_DATE, *GROUP)
            .agg(*[sums[m].alias(m) for m in ("bets_count", "total_stake", "total_payout")], F.sum("odds").alias("odds_sum"))
            .join(now, EVENT_DATE)
        )
        write_partitioned(rows.select(*COLUMNS, "files").repartition(EVENT_DATE), measures_path, EVENT_DATE)
    for day in gone:
        replace_partition(stored.drop(EVENT_DATE).limit(0), measures_path, EVENT_DATE, str(day))
    stored = read_existing(spark, measures_path, STORED)
    return (stored if stored is not None else spark.createDataFrame([], STORED)).select(*COLUMNS)
