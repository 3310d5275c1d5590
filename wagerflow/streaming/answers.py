"""Answering questions as they arrive, with the cache, retrieval and recent facts.

Each micro-batch of questions runs the batch answer flow: cache hits are
answered from the cache, distinct misses are generated once and appended to
the cache, so a question asked again in a later batch is a hit. Answers are
written per batch id with dynamic overwrite, so a replay replaces its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wagerflow.functions.models import Embedder, Generator
from wagerflow.operators import answers
from wagerflow.schemas import CACHE_SCHEMA, CONTEXT_TYPE, FACTS_TYPE
from wagerflow.sources.tables import append_cache, write_partitioned

BATCH = "batch_id"
ANSWER_SCHEMA = (
    f"question_id bigint, q_hash string, answer string, context {CONTEXT_TYPE.simpleString()}, "
    f"facts {FACTS_TYPE.simpleString()}, cached boolean, error string"
)
QUESTION_SCHEMA = "question_id bigint, asked_ts timestamp, question string"


def read_question_stream(spark: SparkSession, path: str, file_glob: str | None = None) -> DataFrame:
    reader = spark.readStream.schema(QUESTION_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def start_answering(
    questions: DataFrame,
    index: DataFrame,
    bets: DataFrame,
    cache_path: str,
    answers_path: str,
    checkpoint_path: str,
    embedder: Embedder,
    generator: Generator,
    as_of=None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start answering the question stream; answers go to ``answers_path``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        out, _ = answers.answer_questions(
            batch,
            index,
            bets,
            lambda: spark.read.schema(CACHE_SCHEMA).parquet(cache_path),
            lambda rows: append_cache(rows, cache_path),
            embedder,
            generator,
            as_of,
        )
        write_partitioned(out.withColumn(BATCH, F.lit(batch_id)), answers_path, BATCH)

    writer = questions.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
