"""Prepares a document corpus for training, one stage after the other.

Each stage is a function of (spark, docs, folder of tables) and works on all
documents that the stage before it kept.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from wagerflow.llm.common import read_table, stored
from wagerflow.llm.decontamination import drop_contaminated
from wagerflow.llm.mixing import raise_to_weights
from wagerflow.llm.near_duplicates import keep_one_per_group
from wagerflow.llm.packing import default_ranks, pack_documents
from wagerflow.llm.toxicity import drop_toxic


#: Whole texts that a Python worker gets at once; Spark's 10,000 can take hundreds of MB.
BATCH_ROWS = 1_000


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``stage`` with texts sent to Python ``BATCH_ROWS`` at a time.

    The setting stays in the session, as the returned rows are computed later.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, tables_dir)

    return run_stage


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token rows of the documents; no table is needed."""
    return pack_documents(docs, default_ranks())


STAGES = [
    ("toxicity", in_small_batches(drop_toxic)),
    ("near duplicates", in_small_batches(keep_one_per_group)),
    ("benchmark decontamination", in_small_batches(drop_contaminated)),
    ("language mix", in_small_batches(raise_to_weights)),
    ("token packing", in_small_batches(pack)),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is written and read again by the next stage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
