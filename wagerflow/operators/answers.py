"""Answering a table of questions from the cache, the index and recent betting facts.

The flow for a batch (or a micro-batch) of questions:

1. cut each question to 2,000 characters and hash it (the cache key);
2. questions whose hash the append-only cache holds are answered from the
   newest cached row;
3. the remaining distinct hashes are embedded, matched against the index,
   given the recent top games as facts, turned into a prompt and generated
   once each; the new answers are appended to the cache;
4. every question is then answered from the updated cache, so equal
   questions get equal answers and nothing is generated twice.

Facts do not depend on the question: they are computed once and inlined as a
scalar subquery rather than joined to every question.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerflow.functions.json import is_array_text
from wagerflow.functions.models import Embedder, Generator
from wagerflow.functions.text import numbered_citations, strip_whitespace, truncate_sentences
from wagerflow.functions.time import to_utc, ts_lit, utc_date
from wagerflow.operators import reports, retrieval
from wagerflow.schemas import CACHE_COLUMNS, CONTEXT_TYPE
from wagerflow.sources.storage import shared_root

MAX_QUESTION_CHARS = 2000
MISSING_QUESTION = "Missing question"
MAX_SENTENCES = 10
SOURCES_HEADER = "\n\nSources:\n"



@dataclass(frozen=True)
class PromptSettings:
    """What a model is told, and how many sentences of its answer are kept.

    ``user`` has the placeholders {question}, {context} and {facts}.
    """

    system: str = (
        "You are a betting analytics assistant. Answer the question using only the documents "
        "and the recent facts below, and say so when they do not contain the answer."
    )
    user: str = (
        "Question: {question}\n\n"
        "Documents:\n{context}\n\n"
        "Recent facts (top games by stake, last 6 hours):\n{facts}\n\n"
        "Answer:"
    )
    max_sentences: int = MAX_SENTENCES

    @property
    def template(self) -> str:
        return f"{self.system}\n\n{self.user}"


DEFAULT_TEMPLATE = PromptSettings().template


def prepare_questions(questions: DataFrame, max_chars: int = MAX_QUESTION_CHARS) -> DataFrame:
    """question_id, the question cut to ``max_chars`` code points, and an error flag.

    Null or empty text gives ``Missing question`` and a null question; blank
    text is a valid question. No trimming or case folding.
    """
    text = F.col("question")
    missing = text.isNull() | (text == F.lit(""))
    return questions.select(
        "question_id",
        F.when(~missing, F.substring(text, 1, max_chars)).alias("question"),
        F.when(missing, F.lit(MISSING_QUESTION)).alias("error"),
    )


def question_hash(question: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text; null for null."""
    return F.sha2(question, 256)


def hashed_questions(questions: DataFrame) -> DataFrame:
    prepared = prepare_questions(questions)
    return prepared.withColumn("q_hash", question_hash(F.col("question")))


def latest_cache(cache: DataFrame) -> DataFrame:
    """The newest row per hash: latest ``created_ts`` (null oldest), ties to the greatest answer.

    ``max_by`` is a partial aggregate, so a hash cached many times collapses
    map-side. Idempotent.
    """
    order = F.struct(
        F.col("created_ts").isNotNull(), F.col("created_ts"), F.col("answer")
    )
    picked = cache.groupBy("q_hash").agg(
        F.max_by(F.struct(*[c for c in CACHE_COLUMNS if c != "q_hash"]), order).alias("_row")
    )
    return picked.select("q_hash", "_row.*")


def decode_context(context_json: Column) -> Column:
    """The stored context list; null when the text is not a JSON array."""
    is_array = is_array_text(context_json)
    return F.when(is_array, F.from_json(context_json, CONTEXT_TYPE))


_FACTS_AS_TEXT = "array<struct<game_id:string,bets:bigint,stake:string,avg_odds:double>>"


def decode_facts(facts_json: Column) -> Column:
    """The stored facts list; stakes may be numbers or numeric strings."""
    is_array = is_array_text(facts_json)
    parsed = F.from_json(facts_json, _FACTS_AS_TEXT)
    typed = F.transform(
        parsed,
        lambda f: F.struct(
            f["game_id"].alias("game_id"),
            f["bets"].alias("bets"),
            f["stake"].try_cast("decimal(38,9)").alias("stake"),
            f["avg_odds"].alias("avg_odds"),
        ),
    )
    return F.when(is_array, typed)


def is_stale(as_of, max_age: dt.timedelta) -> Column:
    """Whether a cached row is older than ``max_age``; one without a creation time always is."""
    return F.col("created_ts").isNull() | (F.col("created_ts") < ts_lit(to_utc(as_of) - max_age))


def stale_questions(cache: DataFrame, as_of, max_age: dt.timedelta) -> DataFrame:
    """q_hash and question of every hash whose newest answer is stale."""
    return latest_cache(cache).where(is_stale(as_of, max_age)).select("q_hash", "question")


def cache_lookup(questions: DataFrame, cache: DataFrame) -> DataFrame:
    """Each answerable question with its newest cached answer, context and facts decoded."""
    asked = hashed_questions(questions).where(F.col("q_hash").isNotNull())
    newest = latest_cache(cache).select(
        "q_hash",
        F.lit(True).alias("hit"),
        "answer",
        decode_context(F.col("context_json")).alias("context"),
        decode_facts(F.col("facts_json")).alias("facts"),
    )
    looked = asked.join(newest, on="q_hash", how="left")
    return looked.select(
        "question_id",
        "q_hash",
        F.coalesce(F.col("hit"), F.lit(False)).alias("hit"),
        "answer",
        "context",
        "facts",
    )


def cache_misses(questions: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct hashes of answerable questions that the cache does not hold.

    One row per hash with the cut text, how often it was asked and the
    smallest question id. Repeated questions collapse in a partial aggregate
    before the shuffle.
    """
    asked = hashed_questions(questions).where(F.col("q_hash").isNotNull())
    cached = cache.select("q_hash").where(F.col("q_hash").isNotNull())
    distinct = asked.groupBy("q_hash").agg(
        F.min("question").alias("question"),
        F.count(F.lit(1)).alias("asked"),
        F.min("question_id").alias("first_question_id"),
    )
    return distinct.join(cached, on="q_hash", how="left_anti")


def recent_facts(bets: DataFrame, as_of=None, hours: float = 6, n: int = 5) -> Column:
    """The top games by stake as one ordered array, as a scalar subquery."""
    top = reports.top_games(bets, as_of, hours, n)
    facts = top.agg(
        F.transform(
            F.array_sort(
                F.collect_list(
                    F.struct("rank", F.struct("game_id", "bets", "stake", "avg_odds").alias("f"))
                )
            ),
            lambda x: x["f"],
        ).alias("facts")
    )
    return facts.scalar()


def attach_facts(questions: DataFrame, bets: DataFrame, as_of=None) -> DataFrame:
    """Every question with the same recent facts."""
    return questions.select("question_id", recent_facts(bets, as_of).alias("facts"))


def embed_questions(questions: DataFrame, embedder: Embedder) -> DataFrame:
    """question_id and the vector of the cut text, for questions that have one."""
    prepared = prepare_questions(questions).where(F.col("question").isNotNull())
    return embedder.transform(prepared, "question", "vector").select("question_id", "vector")


def retrieve_for_questions(
    questions: DataFrame, index: DataFrame, embedder: Embedder, k: int = retrieval.DEFAULT_K, search=None
) -> DataFrame:
    """question_id and the ordered context list, one search per distinct cut text."""
    asked = hashed_questions(questions).where(F.col("q_hash").isNotNull())
    distinct = asked.groupBy("q_hash").agg(F.min("question").alias("question"))
    contexts = contexts_for_hashes(distinct, index, embedder, k, search)
    joined = asked.join(contexts, on="q_hash", how="left")
    return joined.select(
        "question_id",
        F.coalesce(F.col("context"), F.array().cast(CONTEXT_TYPE)).alias("context"),
    )


def contexts_for_hashes(
    distinct: DataFrame, index: DataFrame, embedder: Embedder, k: int, search=None
) -> DataFrame:
    """q_hash and context for distinct (q_hash, question) rows.

    The vectors are checkpointed to the shared folder before the search: the
    search counts them to size its blocks and then reads them again, and the
    embedding model must run only once per question.
    """
    shared_root(distinct.sparkSession)
    vectors = (
        embedder.transform(distinct, "question", "vector")
        .select(F.col("q_hash").alias("qid"), "vector")
        .checkpoint(eager=True)
    )
    search = search or retrieval.nearest_batch
    found = search(vectors, index, k)
    return found.select(F.col("qid").alias("q_hash"), "context")


def render_context(context: Column) -> Column:
    lines = F.transform(
        context,
        lambda c, i: F.concat(
            F.lit("["), (i + 1).cast("string"), F.lit("] (source: "),
            F.coalesce(c["source"], F.lit("")), F.lit(") "), F.coalesce(c["content"], F.lit("")),
        ),
    )
    return F.array_join(lines, "\n")


def render_facts(facts: Column) -> Column:
    return F.coalesce(F.to_json(facts), F.lit("[]"))


def assemble_prompt(
    question: Column, context: Column, facts: Column, template: str = DEFAULT_TEMPLATE
) -> Column:
    """The template with {question}, {context} and {facts} filled in.

    The template is split on its placeholders once, while the plan is built, and the
    pieces are concatenated per row.
    """
    values = {
        "question": F.coalesce(question, F.lit("")),
        "context": render_context(context),
        "facts": render_facts(facts),
    }
    parts: list[Column] = []
    rest = template
    while rest:
        positions = [(rest.find("{" + name + "}"), name) for name in values if "{" + name + "}" in rest]
        if not positions:
            parts.append(F.lit(rest))
            break
        pos, name = min(positions)
        if pos:
            parts.append(F.lit(rest[:pos]))
        parts.append(values[name])
        rest = rest[pos + len(name) + 2 :]
    return F.concat(*parts)


def format_citations(context: Column) -> Column:
    """``[n] source`` per context item in rank order, one per line."""
    return numbered_citations(F.transform(context, lambda c: c["source"]))


def finalize_text(raw: Column, citations: Column, max_sentences: int = MAX_SENTENCES) -> Column:
    """The model text cut to its first sentences and stripped, then the Sources block.

    A null model text counts as empty.
    """
    text = strip_whitespace(truncate_sentences(F.coalesce(raw, F.lit("")), max_sentences))
    return F.concat(text, F.lit(SOURCES_HEADER), citations)


def finalize_answer(raw: Column, context: Column, max_sentences: int = MAX_SENTENCES) -> Column:
    """``finalize_text`` with the citations of a context list."""
    return finalize_text(raw, format_citations(context), max_sentences)


def generate_for_misses(
    misses: DataFrame,
    index: DataFrame,
    bets: DataFrame,
    embedder: Embedder,
    generator: Generator,
    as_of=None,
    k: int = retrieval.DEFAULT_K,
    template: str = DEFAULT_TEMPLATE,
    search=None,
    max_sentences: int = MAX_SENTENCES,
) -> DataFrame:
    """New cache rows for the missing hashes: retrieval, facts, prompt, generation, final text."""
    contexts = contexts_for_hashes(misses.select("q_hash", "question"), index, embedder, k, search)
    staged = misses.join(contexts, on="q_hash", how="left").select(
        "q_hash",
        "question",
        F.coalesce(F.col("context"), F.array().cast(CONTEXT_TYPE)).alias("context"),
        recent_facts(bets, as_of).alias("facts"),
    )
    prompted = staged.withColumn(
        "prompt", assemble_prompt(F.col("question"), F.col("context"), F.col("facts"), template)
    )
    generated = generator.transform(prompted, "prompt", "_raw")
    keep_nulls = {"ignoreNullFields": "false"}
    return generated.select(
        "q_hash",
        "question",
        finalize_answer(F.col("_raw"), F.col("context"), max_sentences).alias("answer"),
        F.to_json("context", keep_nulls).alias("context_json"),
        F.coalesce(F.to_json("facts", keep_nulls), F.lit("[]")).alias("facts_json"),
        ts_lit(as_of).alias("created_ts"),
    )


def answer_questions(
    questions: DataFrame,
    index: DataFrame,
    bets: DataFrame,
    read_cache: Callable[[], DataFrame],
    append_to_cache: Callable[[DataFrame], None],
    embedder: Embedder,
    generator: Generator,
    as_of=None,
    k: int = retrieval.DEFAULT_K,
    template: str = DEFAULT_TEMPLATE,
    search=None,
) -> tuple[DataFrame, DataFrame]:
    """Answer every question; returns (answers, appended cache rows).

    Missing hashes are generated once each and appended to the cache before
    anything is returned; answers are then read from the updated cache, so a
    model that is not deterministic cannot give two answers to one question.
    Cache hits write nothing.
    """
    before = read_cache()
    # Materialised once (to the shared checkpoint folder): the miss set must
    # be the one seen before the append, not recomputed after it.
    misses = cache_misses(questions, before).select("q_hash", "question").checkpoint(eager=True)
    new_rows = generate_for_misses(
        misses, index, bets, embedder, generator, as_of, k, template, search
    )
    append_to_cache(new_rows)
    after = read_cache()
    appended = after.join(misses.select("q_hash"), on="q_hash", how="left_semi")

    asked = hashed_questions(questions)
    looked = cache_lookup(questions, after).drop("q_hash", "hit")
    was_missing = misses.select("q_hash", F.lit(True).alias("_new"))
    answers = (
        asked.join(looked, on="question_id", how="left")
        .join(was_missing, on="q_hash", how="left")
        .select(
            "question_id",
            "q_hash",
            "answer",
            "context",
            "facts",
            F.when(F.col("q_hash").isNotNull(), F.col("_new").isNull()).alias("cached"),
            "error",
        )
    )
    return answers, appended


def outdated_answers(cache: DataFrame, index: DataFrame) -> DataFrame:
    """Hashes whose newest answer rests on text that the index no longer holds.

    Each context item counts as ``kept`` if an index row has its source and
    content, ``changed`` if only its source is there, else ``gone``. A context
    that does not decode gives null counts; an empty one is never outdated.
    """
    newest = latest_cache(cache).select("q_hash", decode_context(F.col("context_json")).alias("context"))
    item = F.explode("context").alias("item")
    items = newest.select("q_hash", item).select("q_hash", "item.source", "item.content")
    texts = index.select(F.col("source_uri").alias("_source"), F.col("content").alias("_content")).distinct()
    sources = texts.select("_source", F.lit(True).alias("_listed")).distinct()
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    same_text = same_source & F.col("content").eqNullSafe(F.col("_content"))
    kept = F.coalesce("_kept", F.lit(False))
    listed = F.coalesce("_listed", F.lit(False))
    counted = (
        items.join(texts.withColumn("_kept", F.lit(True)), same_text, "left")
        .drop("_source", "_content")
        .join(sources, same_source, "left")
        .groupBy("q_hash")
        .agg(
            F.count_if(kept).alias("kept"),
            F.count_if(~kept & listed).alias("changed"),
            F.count_if(~kept & ~listed).alias("gone"),
        )
        .where("changed + gone > 0")
    )
    unknown = F.lit(None).cast("long")
    unread = newest.where(F.col("context").isNull())
    return counted.unionAll(unread.select("q_hash", *[unknown.alias(c) for c in ("kept", "changed", "gone")]))


def cache_hit_rate(questions: DataFrame, cache: DataFrame) -> DataFrame:
    """Per UTC day of ``asked_ts``: answerable questions, those the cache held when asked, and the share.

    A cached row counts from its ``created_ts``; rows without one are older
    than any question. The cache side is reduced to one row per hash (a
    partial aggregate) before the join.
    """
    asked = questions.select("question_id", "asked_ts", "question").join(
        hashed_questions(questions).select("question_id", "q_hash"), "question_id"
    ).where(F.col("q_hash").isNotNull())
    first_cached = cache.groupBy("q_hash").agg(
        F.max(F.col("created_ts").isNull()).alias("_legacy"), F.min("created_ts").alias("_first")
    )
    looked = asked.join(first_cached, on="q_hash", how="left")
    hit = F.coalesce(F.col("_legacy"), F.lit(False)) | F.coalesce(
        F.col("_first") <= F.col("asked_ts"), F.lit(False)
    )
    daily = looked.groupBy(utc_date(F.col("asked_ts")).alias("asked_date")).agg(
        F.count(F.lit(1)).alias("questions"), F.count_if(hit).alias("hits")
    )
    return daily.withColumn("hit_rate", F.col("hits") / F.col("questions"))
