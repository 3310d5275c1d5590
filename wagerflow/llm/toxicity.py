"""Toxicity scores from a subsequence string kernel and a support vector machine.

Toxic words make a text toxic. Two words are alike if they share
subsequences of three symbols (letters and the word's start); these may lie
apart, and each letter in between costs a factor. Insults with gaps or inserted characters (``id-i-ot``, ``stuxpid``,
``m o r o n``) therefore stay close to the plain form. The machine is trained on the words of labelled
sentences in the space that a few hundred landmark words span (Nyström). As
the kernel is a sum over subsequences, the trained machine folds into one table
of subsequence weights, and scoring a word costs a few table look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerflow.llm.common import bounded_sample, char_codes, fold, pieces, read_table, stored

#: Symbols of the coded alphabet: 0 ends a word, the last one is any letter that no landmark has.
SYMBOLS = 32
OTHER = SYMBOLS - 1
DROPPED = 255
MAX_SPAN = 5
#: A letter that stands for any inserted one.
FOREIGN = "\u0250"
MAX_WORD = 64


@dataclass(frozen=True)
class ToxicityModel:
    """Alphabet, subsequence weights and calibration of a trained machine."""

    letters: str
    weights: np.ndarray
    bias: float
    decay: float
    curve: np.ndarray


def _gaps() -> list[tuple[int, int]]:
    """Distances of the second and third letter from the first, within the span."""
    return [(a, b) for b in range(2, MAX_SPAN) for a in range(1, b)]


def _length_norms(decay: float) -> np.ndarray:
    """Self-similarity of a word of each length whose letters all differ."""
    total = np.zeros(MAX_WORD + 1)
    for _, b in _gaps():
        total += np.maximum(np.arange(MAX_WORD + 1) - b, 0) * decay ** (2 * (b - 2))
    return np.sqrt(np.maximum(total, 1.0))


def _symbol_table(letters: str) -> np.ndarray:
    """Symbol of every code point; both cases of a letter share one."""
    table = np.full(0x110000, DROPPED, np.uint8)
    table[[c for c in range(0x3000) if chr(c).isalnum()]] = OTHER
    table[0x3000:] = OTHER
    table[[c for c in range(0x3001) if chr(c).isspace()]] = 0
    for symbol, letter in enumerate(letters, 1):
        table[ord(letter)] = symbol
        if len(letter.upper()) == 1:
            table[ord(letter.upper())] = symbol
    return table


def _word_codes(text: str, part_starts: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of a text, where each word starts, and the part that each word is in.

    A word starts with the blank before it, which so marks the start of the
    word in subsequences. Punctuation inside words is dropped, and runs of
    single letters are joined into one word, but not over the start of a part.
    """
    symbols = table[char_codes(text)]
    symbols[part_starts] = 0
    at = np.flatnonzero(symbols != DROPPED)
    symbols = symbols[at]
    starts = np.flatnonzero(symbols == 0)
    single = np.diff(starts, append=len(symbols)) == 2
    joined = single[1:] & single[:-1] & ~np.isin(at[starts[1:]], part_starts, assume_unique=True)
    if joined.any():
        symbols, at = np.delete(symbols, starts[1:][joined]), np.delete(at, starts[1:][joined])
        starts = np.flatnonzero(symbols == 0)
    return symbols, starts, np.searchsorted(part_starts, at[starts], side="right") - 1


def _subsequences(symbols: np.ndarray, decay: float):
    """For each pattern of gaps: code of the three symbols from each position on, and their weight."""
    wide = symbols.astype(np.int32)
    word = np.cumsum(symbols == 0, dtype=np.int32)
    n = len(symbols)
    for a, b in _gaps():
        if n > b:
            code = (wide[: n - b] * SYMBOLS + wide[a : n - b + a]) * SYMBOLS + wide[b:]
            yield code, (word[: n - b] == word[b:]) * np.float32(decay ** (b - 2))


def _word_sums(symbols: np.ndarray, starts: np.ndarray, weights: np.ndarray, decay: float) -> np.ndarray:
    """Sum of ``weights`` over the subsequences of each word, divided by the word's norm.

    ``weights`` has one row per subsequence code; further axes are kept.
    """
    total = np.zeros((len(symbols), *weights.shape[1:]), np.float32)
    for code, weight in _subsequences(symbols, decay):
        total[: len(code)] += weights[code] * weight.reshape(-1, *[1] * (weights.ndim - 1))
    norms = _length_norms(decay)[np.minimum(np.diff(starts, append=len(symbols)), MAX_WORD)]
    return np.add.reduceat(total, starts, axis=0) / norms.reshape(-1, *[1] * (weights.ndim - 1))


def text_evidence(texts, model: ToxicityModel) -> np.ndarray:
    """Per text: largest word margin, log of the number of toxic words, and of their number per 1,000 words."""
    table = _symbol_table(model.letters)
    best, toxic, words = np.full(len(texts), -1.0), np.zeros(len(texts)), np.zeros(len(texts))
    for owners, part_starts, joined in pieces(texts):
        symbols, starts, part = _word_codes(joined, part_starts, table)
        margins = np.clip(_word_sums(symbols, starts, model.weights, model.decay) + model.bias, -1, 1)
        owner = owners[part]
        np.maximum.at(best, owner, margins)
        toxic += np.bincount(owner, margins > 0, len(texts))
        words += np.bincount(owner, minlength=len(texts))
    return np.column_stack([best, np.log1p(toxic), np.log1p(1000 * toxic / np.maximum(words, 1))])


def _landmark_basis(words: list[str], table: np.ndarray, decay: float) -> np.ndarray:
    """Normalised subsequence vectors of the landmarks, one column each."""
    out = np.zeros((SYMBOLS**3, len(words)), np.float32)
    for column, word in enumerate(words):
        for code, weight in _subsequences(table[char_codes("\n" + word)], decay):
            np.add.at(out[:, column], code, weight)
    cube = out.reshape(SYMBOLS, SYMBOLS, SYMBOLS, -1)
    cube[OTHER] = cube[:, OTHER] = cube[:, :, OTHER] = 0
    out /= np.maximum(np.sqrt(np.einsum("ij,ij->j", out, out)), 1e-6)
    return out


def _kernel(words: list[str], basis: np.ndarray, table: np.ndarray, decay: float) -> Iterator[np.ndarray]:
    """Similarity of each word to each landmark, for 500 words at a time."""
    for i in range(0, len(words), 500):
        some = words[i : i + 500]
        part_starts = np.cumsum([0, *(len(w) + 1 for w in some[:-1])])
        symbols, starts, _ = _word_codes("\n" + "\n".join(some), part_starts, table)
        yield _word_sums(symbols, starts, basis, decay)


def _fit_margin(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float, rounds: int = 30) -> np.ndarray:
    """Linear machine with squared hinge loss by Newton steps; the last column of ``x`` is 1 for the bias."""
    penalty = ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        active = np.flatnonzero(y * (x @ w.astype(x.dtype)) < 1)
        left, right = penalty.copy(), np.zeros(len(w))
        for i in range(0, len(active), 2_000):
            some = active[i : i + 2_000]
            weighted = x[some] * weight[some, None].astype(x.dtype)
            left += weighted.T @ x[some]
            right += weighted.T @ y[some]
        new = np.linalg.solve(left, right)
        if np.allclose(new, w, atol=1e-5):
            break
        w = new
    return w


def _calibrate(evidence: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Coefficients of the logistic curve from evidence to probability; the last one is the offset."""
    x = np.column_stack([evidence, np.ones(len(evidence))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (p - y) + 0.1 * w)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _labelled_words(sample: DataFrame, max_words: int) -> pd.DataFrame:
    """Words of the sample with the number of toxic and clean texts that hold them, most frequent first.

    Texts that share their word of smallest hash are mostly copies of each
    other; one of them counts, else the words of one copied text would look
    typical of its label.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    words = F.filter(words, lambda w: (F.length(w) > 2) & (F.length(w) <= MAX_WORD))
    hashes = F.transform(F.filter(words, lambda w: F.length(w) > 5), lambda w: F.xxhash64(w))
    texts = sample.select("toxic", words.alias("words"), F.coalesce(F.array_min(hashes), F.col("doc_id")).alias("family"))
    return (
        texts.groupBy("family", "toxic")
        .agg(F.min("words").alias("words"))
        .select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").cast("double").alias("toxic"), F.sum(1 - F.col("toxic")).cast("double").alias("clean"))
        .orderBy(F.desc(F.col("toxic") + F.col("clean")), "word")
        .limit(max_words)
        .toPandas()
    )


def fit_words(
    words: pd.DataFrame,
    toxic_texts: int,
    clean_texts: int,
    *,
    landmarks: int,
    decay: float,
    ridge: float,
    toxic_weight: float = 0.05,
) -> ToxicityModel:
    """Machine that tells the words typical of toxic texts from clean ones, not yet calibrated.

    All toxic examples together weigh ``toxic_weight`` times the clean ones,
    as a text has many words and one false alarm spoils it.
    """
    rate = words.toxic / max(toxic_texts, 1)
    ratio = rate / ((words.clean + 0.5) / (clean_texts + 1))
    is_toxic = ((ratio > 5) & (words.toxic > 2) & (rate > 0.01)).to_numpy()
    is_clean = (ratio < 2).to_numpy()
    listed = words.word[is_toxic]
    suspects = list(listed[: landmarks // 2])
    if not suspects:
        return ToxicityModel("", np.zeros(SYMBOLS**3, np.float32), -1.0, decay, np.array([0, 0, 0, -3.0]))
    counts = pd.Series(list("".join(suspects))).value_counts(sort=False)
    letters = "".join(sorted(counts.sort_values(ascending=False, kind="stable").index[: SYMBOLS - 2]))
    table = _symbol_table(letters)
    similar = _kernel(list(words.word), _landmark_basis(suspects, table, decay), table, decay)
    closeness = np.concatenate([k.max(1) for k in similar])
    decoys = words.word[is_clean].iloc[np.argsort(-closeness[is_clean], kind="stable")[: landmarks - len(suspects)]]

    basis = _landmark_basis([*suspects, *decoys], table, decay)
    values, vectors = np.linalg.eigh((basis.T @ basis).astype(float))
    good = values > 1e-3
    to_features = vectors[:, good] / np.sqrt(values[good])
    y = np.where(is_toxic, 1.0, -1.0)
    weight = np.sqrt(words.toxic + words.clean).to_numpy()
    weight[~is_toxic & ~is_clean] = 0
    weight[is_toxic] *= toxic_weight * weight[is_clean].sum() / weight[is_toxic].sum()
    # Toxic examples also enter with a foreign letter at each inner place.
    gapped = [(k, w[:i] + FOREIGN + w[i:]) for k, w in words.word[is_toxic].items() for i in range(1, len(w))]
    example = np.array([*range(len(words)), *(k for k, _ in gapped)])
    shares = np.ones(len(example))
    shares[len(words) :] = [0.1 / (len(w) - 2) for _, w in gapped]
    features = np.ones((len(example), to_features.shape[1] + 1), np.float32)
    for i, similar in enumerate(_kernel([*words.word, *(w for _, w in gapped)], basis, table, decay)):
        features[500 * i : 500 * i + len(similar), :-1] = similar @ to_features
    machine = _fit_margin(features, y[example], weight[example] * shares, ridge)
    weights = basis @ (to_features @ machine[:-1]).astype(np.float32)
    return ToxicityModel(letters, weights, float(machine[-1]), decay, np.zeros(4))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    per_label: int = 2_000,
    max_words: int = 20_000,
    landmarks: int = 500,
    decay: float = 0.7,
    ridge: float = 1.0,
) -> ToxicityModel:
    """Fits the machine on ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) covers.

    It learns from a bounded sample: at most ``per_label`` texts of each label
    and their ``max_words`` most frequent words. A word is a toxic example if its rate
    in toxic texts is over five times that in clean ones, a clean example below twice. Half of the landmarks are such
    words, the others are the clean words closest to them. Rows with a null label
    or text are left out; without words typical of toxic texts every score is near 0.
    """
    usable = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    chosen = bounded_sample(usable, "doc_id", "toxic", per_label)
    sample = stored(
        documents.where(F.col("text").isNotNull()).select("doc_id", "text").join(chosen, "doc_id"), "toxicity-sample"
    )
    words = _labelled_words(sample, max_words)
    texts = sample.groupBy("toxic").count().toPandas().set_index("toxic")["count"].reindex([0, 1], fill_value=0)
    model = fit_words(words, texts[1], texts[0], landmarks=landmarks, decay=decay, ridge=ridge)
    evidence = F.pandas_udf(lambda texts: pd.Series(list(text_evidence(texts, model))), "array<double>")
    known = sample.select("toxic", evidence("text").alias("evidence")).toPandas()
    if known.empty:
        return model
    return replace(model, curve=_calibrate(np.vstack(known.evidence), known.toxic.to_numpy(float)))


def toxicity_score(model: ToxicityModel) -> Column:
    """Function of a text column: probability from 0 to 1 that the text is toxic."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        value = text_evidence(texts, model) @ model.curve[:-1] + model.curve[-1]
        return pd.Series(1 / (1 + np.exp(-np.clip(value, -30, 30))))

    return score


def train_on_labels(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Trains on the labelled documents outside the held-out fold."""
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    return train_toxicity(read_table(spark, tables_dir, "documents"), labels)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one in five labelled documents is held out of training.

    Null and empty texts get the score of a text without words.
    """
    score = toxicity_score(train_on_labels(spark, tables_dir))
    return (
        read_table(spark, tables_dir, "documents")
        .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score("text").alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    score = toxicity_score(train_on_labels(spark, tables_dir))
    return docs.where(score("text") < 0.5)
