"""Keeps the retrieval index in step with a folder of document files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wagerflow.functions.models import Embedder
from wagerflow.plans.answering import default_embedder
from wagerflow.schemas import INDEX_SCHEMA
from wagerflow.sources.files import store_whole_files
from wagerflow.sources.storage import materialize
from wagerflow.sources.tables import read_existing, replace_partition, write_partitioned

#: The stored index also holds the digest of each text, and the bucket of its source that it is partitioned by.
BUCKET = "bucket"
STORED_INDEX = T.StructType([*INDEX_SCHEMA.fields, T.StructField("digest", T.StringType()), T.StructField(BUCKET, T.IntegerType())])


def _digested(files: DataFrame, buckets: int) -> DataFrame:
    uri = F.concat(F.lit("docs://"), "file_name")
    return files.where(F.length("value") > 0).select(
        F.col("value").alias("content"),
        uri.alias("source_uri"),
        F.sha2("value", 256).alias("digest"),
        F.pmod(F.hash(uri), F.lit(buckets)).alias(BUCKET),
    )


def sync_document_index(
    spark: SparkSession,
    documents_dir: str,
    index_path: str,
    embedder: Embedder | None = None,
    *,
    pattern: str = "*",
    buckets: int = 64,
) -> DataFrame:
    """Index the files below ``documents_dir`` at ``index_path`` and return the index.

    Each non-empty file is one row. A file whose text digest the index already
    holds keeps its vector; only new and changed ones go through the
    ``embedder``, and rows of deleted files go. The index is partitioned by a
    hash of the source, and only buckets in which something changed are written.
    A stopped run is mended by the next one. ``buckets`` must stay the same.
    """
    files = _digested(store_whole_files(spark, documents_dir, pattern), buckets)
    index = read_existing(spark, index_path, STORED_INDEX)
    if index is None:
        index = spark.createDataFrame([], STORED_INDEX).limit(0)  # known to be empty, so no text is shuffled to join it
    key = ["source_uri", "digest", BUCKET]
    states = files.select(*key, F.lit(1).alias("n")).unionAll(index.select(*key, F.lit(-1)))
    uneven = states.groupBy(*key).agg(F.sum("n").alias("n")).where("n <> 0")
    changed = [r[0] for r in uneven.select(BUCKET).distinct().collect()]  # at most one per bucket
    if changed:
        now, before = files.where(F.col(BUCKET).isin(changed)), index.where(F.col(BUCKET).isin(changed))
        kept = before.join(now.select("source_uri", "digest"), ["source_uri", "digest"], "left_semi").dropDuplicates(["source_uri"])
        fresh = now.join(before.select("source_uri", "digest"), ["source_uri", "digest"], "left_anti")
        embedded = (embedder or default_embedder()).transform(fresh, "content", "embedding")
        rows = materialize(kept.select(*STORED_INDEX.names).unionAll(embedded.select(*STORED_INDEX.names)), "index-rows")
        write_partitioned(rows.repartition(BUCKET), index_path, BUCKET)
        filled = {r[0] for r in rows.select(BUCKET).distinct().collect()}
        for bucket in set(changed) - filled:
            replace_partition(rows.drop(BUCKET).limit(0), index_path, BUCKET, str(bucket))
    index = read_existing(spark, index_path, STORED_INDEX)
    return (index if index is not None else spark.createDataFrame([], STORED_INDEX)).select("content", "source_uri", "embedding")
