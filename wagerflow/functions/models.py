"""Embedding and text-generation models as DataFrame transformations.

A model is anything with ``transform(df, input_col, output_col) -> DataFrame``.
That keeps the model call inside the Spark plan: a JVM feature pipeline stays
in the JVM, and a Python model runs in an Arrow-batched iterator UDF that loads
it once per task rather than once per row.

Two deterministic stand-ins are included for offline runs and tests: a
feature-hashing embedder and an extractive generator that answers from the
documents named in the prompt. They exercise the data flow; they are not
meant to answer well.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Embedder(Protocol):
    def transform(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame: ...


class Generator(Protocol):
    def transform(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame: ...


def _tmp() -> str:
    return f"_m{uuid.uuid4().hex[:8]}"


class HashingEmbedder:
    """Bag of words hashed into ``dim`` buckets, L2-normalised, on Spark ML's JVM transformers.

    Text is lower-cased and split on anything that is not a letter or digit,
    so Polish, German and other scripts tokenise. Text without tokens gives
    the zero vector.
    """

    def __init__(self, dim: int = 64):
        self.dim = dim

    def transform(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
        from pyspark.ml.functions import vector_to_array

        text, tokens, counts, unit = _tmp(), _tmp(), _tmp(), _tmp()
        staged = df.withColumn(text, F.coalesce(F.col(input_col), F.lit("")))
        staged = RegexTokenizer(
            inputCol=text, outputCol=tokens, pattern="[^\\p{L}\\p{N}]+", gaps=True
        ).transform(staged)
        staged = HashingTF(inputCol=tokens, outputCol=counts, numFeatures=self.dim).transform(staged)
        staged = Normalizer(inputCol=counts, outputCol=unit, p=2.0).transform(staged)
        out = staged.withColumn(output_col, vector_to_array(F.col(unit)))
        return out.drop(text, tokens, counts, unit)


class PandasEmbedder:
    """Any Python embedding model, called on Arrow batches.

    ``load_model()`` runs once per task and returns a function from a list of
    texts to a list of vectors.
    """

    def __init__(self, load_model: Callable[[], Callable[[list[str]], list]]):
        self.load_model = load_model

    def transform(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        load_model = self.load_model

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = load_model()
            for texts in batches:
                vectors = model(texts.tolist())
                yield pd.Series([[float(x) for x in v] for v in vectors])

        return df.withColumn(output_col, embed(F.col(input_col)))


class ExtractiveGenerator:
    """Answers with the first words of the documents listed in the prompt.

    Reads from ``Documents:`` to the last line that starts the recent facts, or
    to the end of the prompt, drops the citation markers and keeps at most
    ``max_output_tokens`` words. Blank lines inside documents end nothing.
    """

    def __init__(self, max_output_tokens: int = 512, temperature: float = 0.2):
        self.max_output_tokens = max_output_tokens
        self.temperature = temperature

    def transform(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        block = F.regexp_extract(F.col(input_col), "(?s)Documents:\\n(.*)", 1)
        block = F.regexp_replace(block, "(?s)^(.*)\\n\\nRecent facts.*$", "$1")
        lines = F.regexp_replace(block, "(?m)^\\[\\d+\\] \\(source: [^)]*\\) ", "")
        words = F.split(F.trim(F.regexp_replace(lines, "\\s+", " ")), " ")
        kept = F.array_join(F.slice(words, 1, self.max_output_tokens), " ")
        return df.withColumn(output_col, kept)


class PandasGenerator:
    """Any Python language model, called on Arrow batches.

    ``load_model()`` runs once per task and returns a function taking a list
    of prompts plus ``temperature`` and ``max_output_tokens`` and returning a
    list of texts (None allowed).
    """

    def __init__(
        self,
        load_model: Callable[[], Callable[..., list]],
        temperature: float = 0.2,
        max_output_tokens: int = 512,
    ):
        self.load_model = load_model
        self.temperature = temperature
        self.max_output_tokens = max_output_tokens

    def transform(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        load_model, temperature, limit = self.load_model, self.temperature, self.max_output_tokens

        @F.pandas_udf(T.StringType())
        def generate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = load_model()
            for prompts in batches:
                yield pd.Series(
                    model(prompts.tolist(), temperature=temperature, max_output_tokens=limit)
                )

        return df.withColumn(output_col, generate(F.col(input_col)))
