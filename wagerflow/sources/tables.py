"""Reading and writing the jobs' tables as Parquet.

The landing table is stored partitioned by the UTC day of ``event_ts`` and by
the load that wrote the rows. Every load (a stream micro-batch, a backfill run)
has its own ``load_batch`` value and is written with dynamic partition
overwrite, so replaying a load replaces exactly its own files and never
touches other loads. Within a day rows are range-partitioned and sorted on
``game_id`` then ``user_id``; a hot day or game is spread over several files
instead of one task, and Parquet min/max statistics make game and user filters
selective.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from wagerflow.functions.time import ts_lit, to_utc, utc_date
from wagerflow.schemas import (
    CACHE_COLUMNS,
    DQ_LOG_SCHEMA,
    EVENT_DATE,
    LANDING_COLUMNS,
    LOAD_BATCH,
    STORED_LANDING_SCHEMA,
)
from wagerflow.sources.files import decoded_path, source_path
from wagerflow.sources.storage import materialize


class TableMissing(RuntimeError):
    """A job that only appends found no table at the given path."""


def _prepare_writes(spark: SparkSession) -> None:
    # Timestamps as INT64 microseconds carry min/max statistics, so time
    # filters prune row groups; the legacy INT96 encoding has none.
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet`` (file or folder)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_existing(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame | None:
    """The table at ``path`` (read with ``schema`` if given), or None when there is none."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """The stored landing table with its ``event_date`` partition column.

    Filters on ``event_date`` prune whole day folders; ``trailing`` adds one
    automatically when it sees the column.
    """
    df = read_existing(spark, path, STORED_LANDING_SCHEMA)
    if df is None:
        raise TableMissing(f"no landing table at {path}")
    return df.drop(LOAD_BATCH)


def create_landing_table(spark: SparkSession, path: str) -> None:
    """Create an empty landing table at ``path``."""
    _prepare_writes(spark)
    empty = spark.createDataFrame([], STORED_LANDING_SCHEMA)
    empty.write.mode("errorifexists").partitionBy(EVENT_DATE, LOAD_BATCH).parquet(path)


def landing_layout(bets: DataFrame) -> DataFrame:
    """Rows of the landing columns with ``event_date``, laid out for writing."""
    with_day = bets.select(*LANDING_COLUMNS).withColumn(EVENT_DATE, utc_date(F.col("event_ts")))
    # Range partitioning splits a busy day (or a hot game inside it) across
    # several tasks and files; adaptive execution coalesces the rest.
    return with_day.repartitionByRange(EVENT_DATE, "game_id", "user_id").sortWithinPartitions(
        EVENT_DATE, "game_id", "user_id"
    )


def write_landing(bets: DataFrame, path: str, load_batch: str) -> None:
    """Write one load into the landing table, replacing an earlier copy of the same load."""
    _prepare_writes(bets.sparkSession)
    (
        landing_layout(bets)
        .withColumn(LOAD_BATCH, F.lit(load_batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EVENT_DATE, LOAD_BATCH)
        .parquet(path)
    )


def rewrite_by_day(bets: DataFrame, path: str) -> None:
    """Write the landing rows as a fresh table partitioned by day, compacted.

    Without a fixed partition count, adaptive execution sizes the range
    partitions to ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, which
    replaces many small files by few large ones.
    """
    _prepare_writes(bets.sparkSession)
    landing_layout(bets).write.mode("overwrite").partitionBy(EVENT_DATE).parquet(path)


def write_partitioned(
    df: DataFrame, path: str, partition_col: str | list[str], *, replace_partitions: bool = True
) -> None:
    """Write ``df`` partitioned by one or more columns.

    With ``replace_partitions`` only the partitions present in ``df`` are
    replaced (others stay as they are); otherwise the rows are appended.
    """
    _prepare_writes(df.sparkSession)
    writer = df.write.partitionBy(partition_col)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


def replace_partition(df: DataFrame, path: str, partition_col: str, value: str) -> None:
    """Write ``df`` as the one partition ``partition_col=value``, replacing what it held.

    Unlike a dynamic overwrite, this also empties the partition if ``df`` has no rows.
    """
    _prepare_writes(df.sparkSession)
    df.write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")


def delete_rows(
    spark: SparkSession, path: str, schema: StructType, partition_cols: list[str], doomed: Column, cluster_by: list[str] = ()
) -> tuple[int, int]:
    """Delete the rows that meet ``doomed`` from a partitioned table; returns rows removed and left.

    One narrow scan counts such rows per file. Only partitions that hold any
    are read whole and written again; the files of all others stay as they
    are. The rows to keep are stored aside before the first partition is
    replaced, and a stopped run can simply be repeated. Rows stay near those
    of their old file, so the layout of a partition is kept without a shuffle.
    """
    table = spark.read.schema(schema).parquet(path)
    doomed = F.coalesce(doomed, F.lit(False))
    # Grouped by file first, so that paths are decoded once for each file and not for each row.
    files = (
        table.select(*partition_cols, source_path().alias("_path"), doomed.alias("_doomed"))
        .groupBy(*partition_cols, "_path")
        .agg(F.count_if("_doomed").alias("_removed"), F.count("*").alias("_rows"))
    )
    folder = F.regexp_replace(decoded_path(F.col("_path")), "/[^/]*$", "")
    held = materialize(
        files.withColumn("_folder", folder)
        .groupBy(*partition_cols, "_folder")
        .agg(F.sum("_removed").alias("_removed"), F.sum(F.col("_rows") - F.col("_removed")).alias("_left")),
        "partitions",
    )
    removed, left = held.agg(F.coalesce(F.sum("_removed"), F.lit(0)), F.coalesce(F.sum("_left"), F.lit(0))).first()
    if removed:
        touched = held.where("_removed > 0 and _left > 0").select(*[F.col(c).alias(f"_{c}") for c in partition_cols])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in partition_cols]
        kept = materialize(table.join(F.broadcast(touched), same, "left_semi").where(~doomed), "rows-kept")
        write_partitioned(kept.sortWithinPartitions(*partition_cols, *cluster_by), path, partition_cols)
        nothing = kept.drop(*partition_cols).limit(0)
        emptied = held.where("_removed > 0 and _left = 0").select("_folder")
        with ThreadPool(8) as pool:
            for _ in pool.imap_unordered(lambda row: nothing.write.mode("overwrite").parquet(row[0]), emptied.toLocalIterator()):
                pass
    return removed, left


def append(df: DataFrame, path: str) -> None:
    """Append rows to a table, creating it when absent."""
    _prepare_writes(df.sparkSession)
    df.write.mode("append").parquet(path)


def append_dq_log(report: DataFrame, path: str) -> None:
    append(report.select(*[f.name for f in DQ_LOG_SCHEMA.fields]), path)


def append_cache(rows: DataFrame, path: str) -> None:
    append(rows.select(*CACHE_COLUMNS), path)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy narrow work, if the scan gave too few splits.

    A small file with one row group reads as one partition, which would run a
    per-row parse on a single core. Large inputs already have at least as
    many splits as the cluster has cores and are left as they are, so no
    shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_bets(spark: SparkSession, path: str, since=None) -> DataFrame:
    """The landing rows at ``path`` (a day-partitioned table or a plain Parquet table).

    With ``since``, only rows with ``event_ts >= since`` are read; on a
    day-partitioned table the bound also prunes whole day folders.
    """
    stored = read_existing(spark, path, STORED_LANDING_SCHEMA)
    partitioned = stored is not None and EVENT_DATE in [
        f.name for f in spark.read.parquet(path).schema.fields
    ]
    bets = stored.drop(LOAD_BATCH) if partitioned else spark.read.parquet(path)
    if since is None:
        return bets
    bound = to_utc(since)
    cond = F.col("event_ts") >= ts_lit(bound)
    if partitioned:
        cond = (F.col(EVENT_DATE) >= F.lit(bound.date())) & cond
    return bets.where(cond)
