"""Secret scan: a random forest tells leaked credentials from harmless long strings.

Candidates are runs of 20 or more characters of the kind keys are made of, and
values of six or more characters that are assigned to a name such as
``password`` or ``token``. The forest looks at a candidate's length and character transitions, at how much of
it ordinary words cover, at the kind of file and at the words around it. It is
trained on labelled findings, so checksums, commit ids and long ordinary words
drop out. Only DataFrame operations and Spark ML are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagerflow.llm.common import bounded_sample, stored

KEY_CHARACTERS = "[A-Za-z0-9+/_=-]{20,}"
#: Names of settings that hold credentials, with the sign that assigns a value.
CREDENTIAL_NAMES = r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|api_?key|access_?key|credentials?)"
ASSIGNED = CREDENTIAL_NAMES + r"""["']?\s?(?:[:=]|:=|=>)"""
VALUE = r"""[^\s"'`,;()<>{}\[\]]{6,}"""
#: Candidates of a word: also a short value behind its name, or at the start of a word that follows its name.
IN_WORD = rf"""{KEY_CHARACTERS}|(?<={ASSIGNED}["'`]?){VALUE}"""
AFTER_NAME = rf"""(?<=^["'`]?){VALUE}|{KEY_CHARACTERS}"""
#: Kinds of files by their path.
PATH_KINDS = {
    "config_file": r"(?i)\.(env|ini|cfg|conf|ya?ml|toml|properties|tfvars)$",
    "code_file": r"(?i)\.(py|js|ts|java|go|rb|php|c|cpp|cs|sh|scala|kt)$",
    "text_file": r"(?i)\.(md|txt|rst|html?)$",
    "lock_file": r"(?i)(lock|sum|checksums?)(\.\w+)?$",
}
NUMBERS = ["chars", "digit_share", "upper_share", "transitions", "repeats", "dictionary_share", *PATH_KINDS]


@dataclass(frozen=True)
class SecretModel:
    """Ordinary words as one pattern, and the fitted forest."""

    dictionary: str
    forest: PipelineModel | None


def candidates(documents: DataFrame) -> DataFrame:
    """Possible secrets in ``documents`` (doc_id, path, text) with the words around them.

    One row each, also for repeated ones; ``word`` is the 0-based number of the
    word in the text that holds it, and ``part`` its number among the
    candidates of that word. Text between two candidates of a word, such as the
    next key in JSON without spaces, counts as near the later one only. Null
    and empty texts have none.
    """
    words = F.split("text", r"\s+")
    before = lambda i: F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1))

    def pattern(w: Column, i: Column) -> Column:
        """What to look for in a word; null where it cannot hold a candidate."""
        named = F.col("has_names") & (F.length(w) >= 6)
        return (
            F.when(named & before(i).rlike(ASSIGNED + "$"), AFTER_NAME)
            .when((F.length(w) >= 20) | (named & w.rlike(ASSIGNED)), IN_WORD)
        )

    looked_at = F.filter(
        F.transform("words", lambda w, i: F.struct(i.alias("i"), w.alias("w"), pattern(w, i).alias("pattern"))),
        lambda x: x.pattern.isNotNull(),
    )
    texts = documents.select("doc_id", "path", words.alias("words"), F.col("text").rlike(ASSIGNED).alias("has_names"))
    found = texts.select(
        "doc_id", "path", F.explode(F.transform(looked_at, lambda x: F.struct(
            x.i.alias("i"),
            F.regexp_extract_all(x.w, x.pattern, F.lit(0)).alias("keys"),
            F.split(x.w, x.pattern).alias("between"),
            F.slice("words", F.greatest(x.i - 1, F.lit(1)), F.least(x.i, F.lit(2))).alias("before"),
            F.get("words", x.i + 1).alias("after"),
        ))).alias("c")
    )
    # Only the outer candidates of a word get its neighbours, so rows stay small where a whole file is one word.
    each = F.transform("c.keys", lambda key, k: F.struct(
        key.alias("key"),
        F.concat_ws(
            " ",
            F.when(k == 0, F.col("c.before")),
            F.get("c.between", k),
            F.when(k == F.size("c.keys") - 1, F.concat_ws(" ", F.get("c.between", k + 1), "c.after")),
        ).alias("near"),
    ))
    around = F.regexp_replace("m.near", KEY_CHARACTERS, " ")
    return found.select("doc_id", "path", "c.i", F.posexplode(each).alias("part", "m")).select(
        "doc_id",
        F.coalesce("path", F.lit("")).alias("path"),
        F.col("i").alias("word"),
        "part",
        F.col("m.key").alias("candidate"),
        F.array_remove(F.split(F.lower(around), "[^a-z]+"), "").alias("near"),
    )


def _features(found: DataFrame, dictionary: str) -> DataFrame:
    size = F.length("candidate")
    letters = F.regexp_replace(F.lower("candidate"), dictionary, "") if dictionary else F.col("candidate")
    changes = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    return found.withColumns(
        {
            "chars": size.cast("double"),
            "digit_share": F.regexp_count("candidate", F.lit("[0-9]")) / size,
            "upper_share": F.regexp_count("candidate", F.lit("[A-Z]")) / size,
            "transitions": F.regexp_count("candidate", F.lit(changes)) / size,
            "repeats": F.regexp_count("candidate", F.lit(r"(.)\1")) / size,
            "dictionary_share": 1 - F.length(letters) / size,
            **{name: F.col("path").rlike(pattern).cast("double") for name, pattern in PATH_KINDS.items()},
        }
    )


def common_words(documents: DataFrame, labelled: DataFrame, size: int) -> str:
    """Pattern of the ``size`` words of 4 to 10 letters that most labelled texts hold."""
    words = F.array_distinct(F.filter(F.split(F.lower("text"), "[^a-z]+"), lambda w: F.length(w).between(4, 10)))
    texts = documents.join(labelled.select("doc_id").distinct(), "doc_id", "left_semi")
    top = texts.select(F.explode(words).alias("w")).groupBy("w").count().orderBy(F.desc("count"), "w").limit(size)
    return "|".join(sorted((r.w for r in top.collect()), key=lambda w: (-len(w), w)))


def train_secrets(findings: DataFrame, *, per_label: int = 5_000, dictionary_words: int = 300, trees: int = 30) -> SecretModel:
    """Fits the forest on ``findings`` (doc_id, path, text, is_secret), texts whose candidates share the label.

    At most ``per_label`` texts of each label are used; rows with a null text or label are left out.
    Without any candidate in them there is no forest, and every score is 0.
    """
    usable = findings.where("text is not null and is_secret is not null")
    chosen = bounded_sample(usable.select("doc_id", "is_secret"), "doc_id", "is_secret", per_label)
    sample = stored(usable.join(F.broadcast(chosen), ["doc_id", "is_secret"], "left_semi"), "findings")
    dictionary = common_words(sample, sample, dictionary_words)
    labels = sample.select("doc_id", F.col("is_secret").cast("double").alias("label"))
    rows = _features(candidates(sample), dictionary).join(labels, "doc_id").coalesce(4)
    if rows.isEmpty():
        return SecretModel(dictionary, None)
    steps = [
        HashingTF(inputCol="near", outputCol="near_counts", numFeatures=256, binary=True),
        VectorAssembler(inputCols=[*NUMBERS, "near_counts"], outputCol="features"),
    ]
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=1, featureSubsetStrategy="0.3")
    steps.append(forest.fit(PipelineModel(steps).transform(rows)))
    return SecretModel(dictionary, PipelineModel(steps))


def scan(documents: DataFrame, model: SecretModel) -> DataFrame:
    """Candidates of ``documents`` (doc_id, path, text) with the probability that they are secrets.

    The string itself is not repeated: ``preview`` has its first four
    characters and ``digest`` its SHA-256, which finds the same secret elsewhere.
    """
    scored = _features(candidates(documents), model.dictionary)
    score = F.lit(0.0)
    if model.forest:
        scored = model.forest.transform(scored)
        score = F.coalesce(F.get(vector_to_array("probability"), 1), score)
    return scored.select(
        "doc_id",
        "path",
        "word",
        "part",
        F.left("candidate", F.lit(4)).alias("preview"),
        F.sha2("candidate", 256).alias("digest"),
        score.alias("score"),
        (score >= 0.5).alias("is_secret"),
    )
