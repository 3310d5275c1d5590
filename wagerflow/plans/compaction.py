"""Merges the many small loads of finished days in the stored landing table."""

from __future__ import annotations

import uuid
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerflow.functions.time import to_utc
from wagerflow.plans import REPORT_TIME
from wagerflow.schemas import EVENT_DATE, LOAD_BATCH, STORED_LANDING_SCHEMA
from wagerflow.sources.files import source_file
from wagerflow.sources.tables import read_existing, write_landing

#: The loads to merge: where each one's files are, and the load that takes their place.
PLAN = f"{EVENT_DATE} date, {LOAD_BATCH} string, bets bigint, folder string, merged string"
WRITTEN = "merged string"


def _plan(spark: SparkSession, landing_path: str, as_of) -> DataFrame:
    """The loads of closed days that have more than one; counts rows from file footers."""
    landing = spark.read.schema(STORED_LANDING_SCHEMA).parquet(landing_path)
    loads = (
        landing.where(F.col(EVENT_DATE) < F.lit(to_utc(as_of).date()))
        .select(EVENT_DATE, LOAD_BATCH, F.regexp_replace(source_file(), "/[^/]*$", "").alias("folder"))
        .groupBy(EVENT_DATE, LOAD_BATCH)
        .agg(F.count("*").alias("bets"), F.min("folder").alias("folder"))
    )
    several = loads.groupBy(EVENT_DATE).count().where("count > 1").select(EVENT_DATE)
    return loads.join(several, EVENT_DATE, "left_semi").withColumn("merged", F.lit(f"merged-{uuid.uuid4().hex}"))


def _write_merged(spark: SparkSession, landing_path: str, plan: DataFrame, merged: str) -> None:
    days = [r[0] for r in plan.select(EVENT_DATE).distinct().collect()]  # a row per day
    landing = spark.read.schema(STORED_LANDING_SCHEMA).parquet(landing_path).where(F.col(EVENT_DATE).isin(days))
    same_load = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (EVENT_DATE, LOAD_BATCH)]
    planned = plan.select(*[F.col(c).alias(f"_{c}") for c in (EVENT_DATE, LOAD_BATCH)])
    write_landing(landing.join(planned, same_load, "left_semi"), landing_path, merged)


def _empty_folders(spark: SparkSession, plan: DataFrame, at_once: int) -> None:
    """Leaves no file with rows in the folders of the merged loads.

    A partitioned write of no rows creates no data file.
    """
    nothing = spark.sql("SELECT 0 AS value, 0 AS part WHERE false")

    def empty(row) -> None:
        writer = nothing.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("part").parquet(row.folder)

    with ThreadPool(at_once) as pool:
        for _ in pool.imap_unordered(empty, plan.select("folder").toLocalIterator()):
            pass


def _carry_out(spark: SparkSession, landing_path: str, journal_path: str, at_once: int) -> DataFrame | None:
    """Carries out the plan in the journal, from where an earlier run stopped; None if there is none."""
    plan = read_existing(spark, f"{journal_path}/plan", PLAN)
    first = plan.first() if plan is not None else None
    if first is None:
        return None
    written = read_existing(spark, f"{journal_path}/written", WRITTEN)
    if written is None or written.where(F.col("merged") == first.merged).isEmpty():
        _write_merged(spark, landing_path, plan, first.merged)
        done = spark.createDataFrame([(first.merged,)], WRITTEN)
        done.write.mode("overwrite").parquet(f"{journal_path}/written")
    _empty_folders(spark, plan, at_once)
    report = plan.groupBy(EVENT_DATE).agg(F.count("*").alias("loads"), F.sum("bets").alias("bets"))
    days = spark.createDataFrame(report.collect(), report.schema)  # a row per day
    plan.limit(0).write.mode("overwrite").parquet(f"{journal_path}/plan")
    return days


def compact_closed_days(
    spark: SparkSession, landing_path: str, journal_path: str, as_of=REPORT_TIME, *, at_once: int = 8
) -> DataFrame:
    """Merge the loads of every day before the UTC date of ``as_of`` into one load of few, sorted files.

    Returns ``event_date``, ``loads`` and ``bets`` of each merged day. Days with
    one load and open days keep their files. Loads that arrive during the run
    are left for the next one.

    The journal says which loads a run replaces and whether their rows are
    already written again, so the next run finishes what a stopped one began
    (and reports those days) without losing or doubling a row. Until then, and
    while old loads are being emptied, readers may see rows twice. Run one
    compaction at a time, and none while a stream repeats an unfinished batch:
    a batch written again after its merge would add its rows once more.
    """
    finished = _carry_out(spark, landing_path, journal_path, at_once)
    _plan(spark, landing_path, as_of).coalesce(1).write.mode("overwrite").parquet(f"{journal_path}/plan")
    merged = _carry_out(spark, landing_path, journal_path, at_once)
    reports = [r for r in (finished, merged) if r is not None]
    if not reports:
        return spark.createDataFrame([], f"{EVENT_DATE} date, loads bigint, bets bigint")
    if len(reports) == 1:
        return reports[0]
    # A day can be merged twice if a late load came between the two runs; the merged load then counts as one.
    both = finished.withColumn("run", F.lit(1)).unionAll(merged.withColumn("run", F.lit(2)))
    again = F.count("*") - 1
    return both.groupBy(EVENT_DATE).agg((F.sum("loads") - again).alias("loads"), F.max_by("bets", "run").alias("bets"))
