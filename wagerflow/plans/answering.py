"""Question-answering and retrieval jobs over the tables.

Models are arguments: ``embedder`` and ``generator`` default to the
deterministic stand-ins of ``wagerflow.functions.models``; pass real ones for
production.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerflow.functions.json import is_array_text
from wagerflow.functions.models import Embedder, ExtractiveGenerator, Generator, HashingEmbedder
from wagerflow.functions import text
from wagerflow.operators import answers, retrieval
from wagerflow.plans import REPORT_TIME
from wagerflow.schemas import CACHE_SCHEMA, INDEX_SCHEMA
from wagerflow.sources.storage import materialize, new_folder, shared_root
from wagerflow.sources.tables import append, append_cache, read_table, spread


def default_embedder() -> Embedder:
    return HashingEmbedder(dim=64)


def default_generator() -> Generator:
    return ExtractiveGenerator(max_output_tokens=512, temperature=0.2)


def prepare_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions cut to 2,000 characters, with ``Missing question`` for empty ones."""
    return answers.prepare_questions(read_table(spark, tables_dir, "questions"))


PREPARE_QUESTIONS_SQL = """
SELECT question_id,
       CASE WHEN question IS NULL OR question = '' THEN NULL ELSE substring(question, 1, 2000) END AS question,
       CASE WHEN question IS NULL OR question = '' THEN 'Missing question' END AS error
FROM questions
"""


def question_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cache key of every question: SHA-256 of its cut text."""
    hashed = answers.hashed_questions(read_table(spark, tables_dir, "questions"))
    return hashed.select("question_id", "q_hash")


QUESTION_HASH_SQL = """
SELECT question_id,
       CASE WHEN question IS NULL OR question = '' THEN NULL
            ELSE sha256(substring(question, 1, 2000)) END AS q_hash
FROM questions
"""


def cache_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The append-only answer cache compacted to its newest row per hash."""
    return answers.latest_cache(read_table(spark, tables_dir, "qa_cache"))


CACHE_LATEST_SQL = """
SELECT q_hash, question, answer, context_json, facts_json, created_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY q_hash
                               ORDER BY created_ts DESC NULLS LAST, answer DESC) AS rn
  FROM qa_cache
) WHERE rn = 1
"""


def cache_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each question's newest cached answer, with stored context and facts decoded."""
    return answers.cache_lookup(
        read_table(spark, tables_dir, "questions"), read_table(spark, tables_dir, "qa_cache")
    )


def cache_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct questions that need retrieval and generation."""
    return answers.cache_misses(
        read_table(spark, tables_dir, "questions"), read_table(spark, tables_dir, "qa_cache")
    )


CACHE_MISSES_SQL = """
WITH q AS (
  SELECT question_id, substring(question, 1, 2000) AS question,
         sha256(substring(question, 1, 2000)) AS q_hash
  FROM questions WHERE question IS NOT NULL AND question <> ''
)
SELECT q_hash, min(question) AS question, count(*) AS asked, min(question_id) AS first_question_id
FROM q WHERE q_hash NOT IN (SELECT q_hash FROM qa_cache WHERE q_hash IS NOT NULL)
GROUP BY q_hash
"""


def attach_facts(spark: SparkSession, tables_dir: str, as_of=REPORT_TIME) -> DataFrame:
    """Every question with the recent top games by stake."""
    return answers.attach_facts(
        read_table(spark, tables_dir, "questions"), read_table(spark, tables_dir, "live_bets"), as_of
    )


def valid_index_rows(spark: SparkSession, tables_dir: str, dim: int = 64) -> DataFrame:
    """Index rows whose vectors can be compared."""
    return retrieval.valid_index_rows(read_table(spark, tables_dir, "docs_index"), dim)


VALID_INDEX_ROWS_SQL = """
SELECT * FROM docs_index
WHERE embedding IS NOT NULL AND len(embedding) = 64
  AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
  AND list_sum(list_transform(embedding, lambda x: x * x)) > 0
"""


def cosine_distance(spark: SparkSession, tables_dir: str, dim: int = 64) -> DataFrame:
    """Distance from the first valid index vector to every index row."""
    index = read_table(spark, tables_dir, "docs_index")
    return retrieval.cosine_distance(index, retrieval.first_valid_vector(index, dim))


_QUERY_VECTOR_SQL = """
WITH valid AS (
  SELECT * FROM docs_index
  WHERE embedding IS NOT NULL AND len(embedding) = 64
    AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
    AND list_sum(list_transform(embedding, lambda x: x * x)) > 0
), q AS (
  SELECT embedding AS qv FROM valid ORDER BY source_uri, content NULLS LAST LIMIT 1
), scored AS (
  SELECT source_uri, content,
         CASE WHEN embedding IS NULL OR len(embedding) <> len(qv)
                   OR len(list_filter(embedding, lambda x: x IS NULL)) > 0
                   OR list_sum(list_transform(embedding, lambda x: x * x)) = 0 THEN NULL
              ELSE 1 - list_sum(list_transform(list_zip(embedding, qv), lambda p: p[1] * p[2]))
                       / (sqrt(list_sum(list_transform(embedding, lambda x: x * x)))
                          * sqrt(list_sum(list_transform(qv, lambda x: x * x)))) END AS distance
  FROM docs_index, q
)
"""

COSINE_DISTANCE_SQL = _QUERY_VECTOR_SQL + "SELECT source_uri, content, distance FROM scored"


def retrieve_top_k(spark: SparkSession, tables_dir: str, k: int = 5, dim: int = 64) -> DataFrame:
    """The k nearest index rows to the first valid index vector."""
    index = read_table(spark, tables_dir, "docs_index")
    return retrieval.retrieve_top_k(index, retrieval.first_valid_vector(index, dim), k)


RETRIEVE_TOP_K_SQL = _QUERY_VECTOR_SQL + """
SELECT CAST(row_number() OVER (ORDER BY distance, source_uri, content NULLS LAST) AS INTEGER) AS rank,
       content, source_uri AS source, distance
FROM scored WHERE distance IS NOT NULL
ORDER BY rank LIMIT 5
"""


def embed_questions(
    spark: SparkSession, tables_dir: str, embedder: Embedder | None = None
) -> DataFrame:
    """Every answerable question's vector from the embedding model."""
    return answers.embed_questions(
        read_table(spark, tables_dir, "questions"), embedder or default_embedder()
    )


def retrieve_batch(
    spark: SparkSession, tables_dir: str, k: int = 5, embedder: Embedder | None = None
) -> DataFrame:
    """Exact top-k context for every answerable question at once."""
    return answers.retrieve_for_questions(
        read_table(spark, tables_dir, "questions"),
        read_table(spark, tables_dir, "docs_index"),
        embedder or default_embedder(),
        k,
    )


def ann_cells(spark: SparkSession, tables_dir: str, k: int = 32, dim: int = 64) -> DataFrame:
    """The index vectors clustered into cells, the coarse level of approximate search."""
    return retrieval.ann_cells(read_table(spark, tables_dir, "docs_index"), k, dim)


def ann_retrieve(
    spark: SparkSession,
    tables_dir: str,
    k: int = 5,
    cells: int = 32,
    probes: int = 8,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Approximate top-k context per question, searching only the nearest cells."""

    def search(vectors, index, k_):
        return retrieval.ann_batch(vectors, index, k_, cells=cells, probes=probes)

    return answers.retrieve_for_questions(
        read_table(spark, tables_dir, "questions"),
        read_table(spark, tables_dir, "docs_index"),
        embedder or default_embedder(),
        k,
        search,
    )


def _answerable_with_context(spark, tables_dir, as_of, embedder):
    questions = read_table(spark, tables_dir, "questions")
    contexts = answers.retrieve_for_questions(
        questions, read_table(spark, tables_dir, "docs_index"), embedder or default_embedder()
    )
    prepared = answers.prepare_questions(questions).where(F.col("question").isNotNull())
    facts = answers.recent_facts(read_table(spark, tables_dir, "live_bets"), as_of)
    return prepared.join(contexts, on="question_id").withColumn("facts", facts)


def assemble_prompt(
    spark: SparkSession,
    tables_dir: str,
    as_of=REPORT_TIME,
    embedder: Embedder | None = None,
    template: str = answers.DEFAULT_TEMPLATE,
) -> DataFrame:
    """The filled prompt for every answerable question."""
    staged = _answerable_with_context(spark, tables_dir, as_of, embedder)
    return staged.select(
        "question_id",
        answers.assemble_prompt(F.col("question"), F.col("context"), F.col("facts"), template).alias("prompt"),
    )


def generate_answers(
    spark: SparkSession,
    tables_dir: str,
    as_of=REPORT_TIME,
    embedder: Embedder | None = None,
    generator: Generator | None = None,
) -> DataFrame:
    """Model text for every answerable question's prompt."""
    prompts = assemble_prompt(spark, tables_dir, as_of, embedder)
    generated = (generator or default_generator()).transform(prompts, "prompt", "text")
    return generated.select("question_id", "prompt", F.coalesce(F.col("text"), F.lit("")).alias("text"))


def truncate_sentences(spark: SparkSession, tables_dir: str, max_sentences: int = 10) -> DataFrame:
    """Each cached answer cut to its first sentences."""
    cache = read_table(spark, tables_dir, "qa_cache")
    return cache.select("q_hash", "created_ts", text.truncate_sentences(F.col("answer"), max_sentences).alias("text"))


_CITATION_SOURCES = "array<struct<source:string>>"


def _cited_sources(context_json):
    parsed = F.from_json(context_json, _CITATION_SOURCES)
    return F.when(is_array_text(context_json), F.transform(parsed, lambda c: c["source"]))


def format_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbered source list of each cached context."""
    cache = read_table(spark, tables_dir, "qa_cache")
    return cache.select(
        "q_hash", "created_ts", text.numbered_citations(_cited_sources(F.col("context_json"))).alias("citations")
    )


def finalize_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached answers re-finished: first sentences, stripped, then the Sources block."""
    cache = read_table(spark, tables_dir, "qa_cache")
    sources = _cited_sources(F.col("context_json"))
    final = answers.finalize_text(F.col("answer"), text.numbered_citations(sources))
    return cache.where(sources.isNotNull()).select("q_hash", "created_ts", final.alias("final"))


def index_documents(
    spark: SparkSession,
    tables_dir: str,
    embedder: Embedder | None = None,
    index_path: str | None = None,
) -> DataFrame:
    """Embed the stored documents into index rows, write the index table and read it back."""
    docs = spread(read_table(spark, tables_dir, "documents").where(F.col("text").isNotNull()))
    rows = docs.select(
        F.col("text").alias("content"),
        F.concat(F.lit("docs://"), F.col("source"), F.lit("/"), F.col("doc_id").cast("string")).alias("source_uri"),
    )
    embedded = (embedder or default_embedder()).transform(rows, "content", "embedding")
    path = index_path or new_folder(spark, "docs_index")
    append(embedded.select(*[f.name for f in INDEX_SCHEMA.fields]), path)
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def answer_questions_with_cache(
    spark: SparkSession,
    tables_dir: str,
    cache_path: str,
    as_of=REPORT_TIME,
    embedder: Embedder | None = None,
    generator: Generator | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Answer the questions table against the cache table at ``cache_path``.

    New answers are appended to that table. Returns (answers, appended rows).
    """
    shared_root(spark)
    return answers.answer_questions(
        read_table(spark, tables_dir, "questions"),
        read_table(spark, tables_dir, "docs_index"),
        read_table(spark, tables_dir, "live_bets"),
        lambda: spark.read.schema(CACHE_SCHEMA).parquet(cache_path),
        lambda rows: append_cache(rows, cache_path),
        embedder or default_embedder(),
        generator or default_generator(),
        as_of,
    )


def refresh_stale_answers(
    spark: SparkSession,
    tables_dir: str,
    cache_path: str,
    as_of=REPORT_TIME,
    max_age: dt.timedelta = dt.timedelta(hours=6),
    embedder: Embedder | None = None,
    generator: Generator | None = None,
    settings: answers.PromptSettings = answers.PromptSettings(),
) -> DataFrame:
    """Answer every cached question anew whose newest answer is older than ``max_age``.

    The new answers rest on the current index, betting facts and prompt
    ``settings``. They are appended to the cache at ``cache_path`` with
    ``created_ts = as_of`` and returned, context and facts decoded; older rows
    stay. A second run at the same time finds nothing stale.
    """
    cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    # Stored first, so that the appended rows cannot change which questions were stale.
    stale = materialize(answers.stale_questions(cache, as_of, max_age), "stale-questions")
    rows = answers.generate_for_misses(
        stale,
        read_table(spark, tables_dir, "docs_index"),
        read_table(spark, tables_dir, "live_bets"),
        embedder or default_embedder(),
        generator or default_generator(),
        as_of,
        template=settings.template,
        max_sentences=settings.max_sentences,
    )
    rows = materialize(rows, "refreshed-answers")
    append_cache(rows, cache_path)
    return rows.select(
        "q_hash",
        "question",
        "answer",
        answers.decode_context(F.col("context_json")).alias("context"),
        answers.decode_facts(F.col("facts_json")).alias("facts"),
        "created_ts",
    )


def withdraw_outdated_answers(spark: SparkSession, cache_path: str, index: DataFrame, kept_path: str) -> DataFrame:
    """Write the cache to ``kept_path`` without the answers that rest on changed or deleted documents.

    Returns the withdrawn hashes with the number of kept, changed and gone
    context items. Every row of such a hash is left out, older ones too. The
    cache at ``cache_path`` stays as it is, so that readers can switch over
    when the new one is complete.
    """
    cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    outdated = materialize(answers.outdated_answers(cache, index), "outdated-answers")
    hashes = outdated.select(F.col("q_hash").alias("_hash"))
    cache.join(hashes, F.col("q_hash").eqNullSafe(F.col("_hash")), "left_anti").write.parquet(kept_path)
    return outdated


def cache_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitoring: per day, the share of questions the answer cache could answer when asked."""
    return answers.cache_hit_rate(
        read_table(spark, tables_dir, "questions"), read_table(spark, tables_dir, "qa_cache")
    )
