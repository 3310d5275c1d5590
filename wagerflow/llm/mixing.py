"""Mixes documents so that the tokens of each domain reach target weights.

A classifier learned from a labelled table gives every document a probability
per domain, so a document can belong to several domains in part. Projected
gradient descent then finds a rate for each document, such that the expected
tokens of each domain (rate x tokens x probability, summed over all documents)
match the targets. Only DataFrame operations and Spark ML are used; each descent
step is one small aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerflow.llm.common import bounded_sample, read_table, stored

#: Share of all tokens that each language gets by default.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
WORK_COLUMNS = ["_words", "_counts", "_shares", "_raw", "_probability", "_prediction"]


@dataclass(frozen=True)
class DomainModel:
    """Domains and the fitted classifier of word shares."""

    domains: list[str]
    classifier: PipelineModel


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


def train_domains(documents: DataFrame, labels: DataFrame, *, per_domain: int = 500) -> DomainModel:
    """Learns from the texts that ``labels`` (doc_id, domain) covers, at most ``per_domain`` of each domain."""
    chosen = bounded_sample(labels.where("domain is not null").select("doc_id", "domain"), "doc_id", "domain", per_domain)
    sample = documents.where("text is not null").select("doc_id", "text").join(chosen, "doc_id")
    sample = stored(sample.select("domain", _words("text").alias("_words")), "domain-sample")
    domains = [r[0] for r in sample.select("domain").distinct().sort("domain").collect()]
    steps = [
        HashingTF(inputCol="_words", outputCol="_counts", numFeatures=1 << 13),
        Normalizer(inputCol="_counts", outputCol="_shares", p=1.0),
    ]
    if len(domains) > 1:
        indexed = StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc").fit(sample)
        train = indexed.transform(PipelineModel(steps).transform(sample)).select("label", "_shares").coalesce(4).cache()
        fitted = LogisticRegression(
            featuresCol="_shares", rawPredictionCol="_raw", probabilityCol="_probability", predictionCol="_prediction", maxIter=30, regParam=1e-3
        ).fit(train)
        train.unpersist()
        steps.append(fitted)
    return DomainModel(domains, PipelineModel(steps))


def with_domains(documents: DataFrame, model: DomainModel) -> DataFrame:
    """Adds ``_tokens`` (words of the text) and ``_domains`` (probability of each domain)."""
    worded = documents.withColumn("_words", _words("text"))
    if len(model.domains) < 2:
        return worded.withColumns({"_tokens": F.size("_words").cast("long"), "_domains": F.array(F.lit(1.0))}).drop("_words")
    scored = model.classifier.transform(worded)
    scored = scored.withColumns({"_tokens": F.size("_words").cast("long"), "_domains": vector_to_array("_probability")})
    return scored.drop(*WORK_COLUMNS)


def document_rate(steps: list[list[float]], min_rate: float) -> Column:
    """Rate of a row with ``_domains`` after the given descent steps from rate 1."""
    rate = F.lit(1.0)
    for step in steps:
        change = sum((F.col("_domains")[k] * F.lit(s) for k, s in enumerate(step)), F.lit(0.0))
        rate = F.greatest(F.lit(float(min_rate)), rate - change)
    return rate


def fit_rates(
    scored: DataFrame,
    domains: list[str],
    weights: Mapping[str, float],
    *,
    min_rate: float = 0.0,
    tolerance: float = 1e-3,
    max_steps: int = 25,
) -> list[list[float]]:
    """Descent steps that bring the expected tokens of each domain to ``weights``.

    Minimises the squared gaps between totals and targets, each divided by the
    domain's own tokens, over rates of at least ``min_rate``. The mix has as
    many tokens as the input, or as many as needed if no rate may be below 1.
    Domains without a weight or without tokens have no target. Where rates of
    at least ``min_rate`` cannot meet the targets, the descent ends once a step
    no longer moves the totals; the mix is then as close as it can come.
    """
    if not domains:
        return []

    def totals(steps: list[list[float]]) -> list[float]:
        weight = document_rate(steps, min_rate) * F.col("_tokens")
        sums = [F.sum(weight * F.col("_domains")[k]) for k in range(len(domains))]
        return [float(x or 0) for x in scored.agg(*(s.alias(f"d{k}") for k, s in enumerate(sums))).first()]

    own = totals([])
    wanted = [weights.get(d, 0.0) if n > 0 else 0.0 for d, n in zip(domains, own)]
    if not sum(wanted):
        return []
    share = [w / sum(wanted) for w in wanted]
    size = sum(n for n, w in zip(own, share) if w)
    if min_rate >= 1:
        size = max(n / w for n, w in zip(own, share) if w) * min_rate
    steps: list[list[float]] = []
    now = own
    while len(steps) < max_steps:
        gaps = [(t - w * size) / n if w else 0.0 for t, w, n in zip(now, share, own)]
        if max(map(abs, gaps)) < tolerance:
            break
        steps.append(gaps)
        before, now = now, totals(steps)
        if all(abs(t - b) <= 0.1 * tolerance * n for t, b, n in zip(now, before, own)):
            break
    return steps


def copies(rate: Column, doc_id: str) -> Column:
    """Whole number of copies whose mean over documents is the rate; a hash of the id settles the fraction."""
    chance = F.pmod(F.xxhash64(F.coalesce(doc_id, F.lit(0)), F.lit("copies")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return F.floor(rate + chance).cast("int")


def language_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate and number of copies of every document that bring its language to its default weight.

    Languages are learned from the documents that have one. Null and empty
    texts have no tokens, so their rate changes nothing.
    """
    documents = read_table(spark, tables_dir, "documents")
    model = train_domains(documents, documents.select("doc_id", F.col("lang").alias("domain")))
    scored = stored(with_domains(documents.select("doc_id", "text"), model).drop("text"), "domains")
    rate = document_rate(fit_rates(scored, model.domains, LANGUAGE_WEIGHTS), 0.0)
    names = F.array(*map(F.lit, model.domains)) if model.domains else F.array(F.lit(None).cast("string"))
    return scored.select(
        "doc_id",
        F.col("_tokens").alias("n_tokens"),
        F.map_from_arrays(names, "_domains").alias("domains") if model.domains else F.lit(None).cast("map<string,double>").alias("domains"),
        rate.alias("rate"),
        copies(rate, "doc_id").alias("copies"),
    )


def raise_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with documents of rare languages repeated until the default weights hold; none is lost."""
    model = train_domains(docs, docs.select("doc_id", F.col("lang").alias("domain")))
    scored = with_domains(docs, model)
    steps = fit_rates(stored(scored.select("_tokens", "_domains"), "domains"), model.domains, LANGUAGE_WEIGHTS, min_rate=1.0)
    repeated = scored.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies(document_rate(steps, 1.0), "doc_id"))))
    return repeated.select(*docs.columns)
