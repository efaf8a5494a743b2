"""Sentiment scorers that label posts by text polarity.

A scorer is any object with a `label(posts)` method that sets the `sentiment` column and preserves
every row. Jobs accept any scorer, including the two defined here and a trained `SentimentModel`.
"""

import functools
import math
from collections.abc import Callable
from typing import Protocol

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse import english
from postpulse.functions import prevent_pushdown
from postpulse.functions.polarity import (
    INTENSIFIER,
    NEGATOR,
    label,
    mean_polarity,
    word_score,
)
from postpulse.functions.ratios import count_label, percent
from postpulse.functions.text import tokenize
from postpulse.operators.lookup import MAX_DICTIONARY_BYTES, WordLookup
from postpulse.schema import (
    LABELS,
    require_columns,
    require_label,
    get_unused_column_name,
)


class Scorer(Protocol):
    def label(self, posts: DataFrame) -> DataFrame:
        """Set `sentiment` from `text`, preserving all rows and all other columns."""


def get_label_source_column(scorer: Scorer | None) -> str:
    """Return the column a job derives its labels from: `text` if it has a scorer, otherwise `sentiment`."""
    return "text" if scorer else "sentiment"


class LexiconScorer:
    """Scores text using a lexicon table (`word`, `weight`) and a modifiers table (`word`, `kind`).

    Weights are integers from -100 to 100, and `kind` is "negator" or "intensifier". Scoring runs in the JVM and
    supports both batch and streaming DataFrames. No shuffle is needed unless the lexicon is too large to broadcast.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        modifiers: DataFrame | None = None,
        max_broadcast_bytes: int = MAX_DICTIONARY_BYTES,
    ) -> None:
        require_columns(lexicon, "word", "weight")
        modifiers = (
            load_english_modifiers(lexicon.sparkSession)
            if modifiers is None
            else modifiers
        )
        require_columns(modifiers, "word", "kind")
        words = lexicon.select("word", "weight").unionByName(
            modifiers.select("word", "kind"), allowMissingColumns=True
        )
        entries = words.groupBy("word").agg(
            F.max("weight").alias("weight"), F.max("kind").alias("kind")
        )
        self._words = WordLookup(
            entries.withColumn("spelling", F.col("word")), max_broadcast_bytes
        )

    def score(self, posts: DataFrame) -> DataFrame:
        """Add `hits` (the number of weighted words), `polarity` in [-1, 1], and `sentiment`."""

        def build_scores(sums: Column) -> Column:
            polarity = mean_polarity(sums["total"], sums["hits"]).alias("polarity")
            return F.struct(
                sums["hits"].alias("hits"),
                polarity,
                label(sums["total"]).alias("sentiment"),
            )

        return self._from_sums(posts, build_scores)

    def label(self, posts: DataFrame) -> DataFrame:
        return self._from_sums(
            posts, lambda sums: F.struct(label(sums["total"]).alias("sentiment"))
        )

    def hits(self, posts: DataFrame) -> DataFrame:
        """Explode `text` into one row per weighted word, with the `word` and its `score` in context."""
        require_columns(posts, "text")

        def build_hits(entries: Column) -> Column:
            scored = F.arrays_zip(
                entries["spelling"].alias("word"),
                _compute_word_scores(entries).alias("score"),
            )
            return F.struct(
                F.filter(scored, lambda word: word["score"].isNotNull()).alias("text")
            )

        return (
            self._words.with_columns(posts, tokenize(), build_hits)
            .select("*", F.inline("text"))
            .drop("text")
        )

    def _from_sums(
        self, posts: DataFrame, finish: Callable[[Column], Column]
    ) -> DataFrame:
        """Aggregate each text's `hits` count and `total` score, then set the columns `finish` derives from them."""
        require_columns(posts, "text")
        initial_sums = F.struct(
            F.lit(0).cast("long").alias("hits"), F.lit(0.0).alias("total")
        )

        def add_score(acc: Column, score: Column) -> Column:
            return F.struct(
                (acc["hits"] + 1).alias("hits"), (acc["total"] + score).alias("total")
            )

        def aggregate_scores(entries: Column) -> Column:
            return F.aggregate(
                F.array_compact(_compute_word_scores(entries)),
                initial_sums,
                add_score,
                finish,
            )

        return self._words.with_columns(posts, tokenize(), aggregate_scores)


def _compute_word_scores(entries: Column) -> Column:
    """Score each word of a text from its ordered lookup entries. Words without a weight get a null score."""

    def score_entry(entry: Column, index: Column) -> Column:
        return word_score(
            entry["weight"],
            *(F.get(entries, index - offset)["kind"] for offset in (1, 2))
        )

    return F.transform(entries, score_entry)


class FunctionScorer:
    """Scores text with any Python function from string to number, run on the executors as a pandas UDF.

    If the function raises, or returns NaN or a non-numeric value, the post is labelled neutral and
    marked as failed without failing the job. Empty and null texts are labelled neutral without
    calling the function, and duplicate texts within an Arrow batch are scored only once.
    """

    def __init__(self, polarity_fn: Callable[[str], float]) -> None:
        def polarity_or_nan(text: str) -> float:
            try:
                return float(polarity_fn(text)) if text else 0.0
            except Exception:
                return math.nan

        def score_batch(texts: pd.Series) -> pd.Series:
            return (
                texts.fillna("").map(functools.cache(polarity_or_nan)).astype("float64")
            )

        self._polarity = F.pandas_udf(score_batch, "double")

    def score(self, posts: DataFrame) -> DataFrame:
        """Add `polarity`, `failed` and `sentiment`."""
        require_columns(posts, "text")
        tmp_col = get_unused_column_name(posts)
        # The Arrow conversion turns NaN into null.
        result = F.col(tmp_col)
        scores = {
            "polarity": F.coalesce(result, F.lit(0.0)),
            "failed": result.isNull(),
            "sentiment": label(result),
        }
        return (
            posts.withColumn(tmp_col, prevent_pushdown(self._polarity("text")))
            .withColumns(scores)
            .drop(tmp_col)
        )

    def label(self, posts: DataFrame) -> DataFrame:
        require_columns(posts, "text")
        scored = posts.withColumn("sentiment", prevent_pushdown(self._polarity("text")))
        return scored.withColumn("sentiment", label("sentiment"))


def build_emoticon_scorer() -> FunctionScorer:
    """Build a language-independent scorer that compares ":)" and ":(" counts. Texts with neither are marked failed."""

    def emoticon_polarity(text: str) -> float:
        n_smiles = text.count(":)")
        n_frowns = text.count(":(")
        return (n_smiles - n_frowns) / (n_smiles + n_frowns)

    return FunctionScorer(emoticon_polarity)


def build_textblob_scorer() -> FunctionScorer:
    """Build a scorer that uses TextBlob's English model, for consistency with stores labelled by TextBlob.

    TextBlob must be installed on the driver and on every executor.
    """
    try:
        from textblob import TextBlob
    except ImportError as error:
        raise ImportError(
            "this scorer needs the textblob package: pip install 'postpulse[textblob]'"
        ) from error
    return FunctionScorer(lambda text: TextBlob(text).sentiment.polarity)


def load_english_lexicon(spark: SparkSession) -> DataFrame:
    """Return the built-in sentiment lexicon as a DataFrame of `word` and `weight`."""
    weights = {
        word: weight
        for weight, words in english.WORDS_BY_WEIGHT.items()
        for word in words.split()
    }
    return spark.createDataFrame(
        pa.table(
            {"word": list(weights), "weight": pa.array(weights.values(), pa.int32())}
        )
    )


def load_english_modifiers(spark: SparkSession) -> DataFrame:
    """Return the built-in negators and intensifiers as a DataFrame of `word` and `kind`."""
    kinds = dict.fromkeys(english.INTENSIFIERS, INTENSIFIER) | dict.fromkeys(
        english.NEGATORS, NEGATOR
    )
    return spark.createDataFrame(
        pa.table({"word": list(kinds), "kind": list(kinds.values())})
    )


def filter_by_label(posts: DataFrame, sentiment: str) -> DataFrame:
    """Return the posts with the given sentiment label."""
    require_label(sentiment)
    return posts.where(F.col("sentiment") == sentiment)


def compute_label_agreement(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the confusion matrix of `stored_label` against the scorer's `new_label`, including all nine pairs.

    `pct` is the pair's percentage of the posts with that stored label.
    """
    relabelled = scorer.label(
        posts.select("text", F.col("sentiment").alias("stored_label"))
    )
    pair_counts = [
        F.struct(
            F.lit(stored_label).alias("stored_label"),
            F.lit(new_label).alias("new_label"),
            F.count_if(
                (F.col("stored_label") == stored_label)
                & (F.col("sentiment") == new_label)
            ).alias("n_posts"),
        )
        for stored_label in LABELS
        for new_label in LABELS
    ]
    counts = relabelled.agg(F.array(*pair_counts).alias("pairs")).select(
        F.inline("pairs")
    )
    return counts.withColumn(
        "pct",
        percent("n_posts", F.sum("n_posts").over(Window.partitionBy("stored_label"))),
    )


def estimate_label_counts(sample: DataFrame, fraction: float) -> DataFrame:
    """Extrapolate label counts from a labelled sample to the full dataset, returning one row per label."""
    per_label = [
        F.struct(F.lit(name).alias("sentiment"), count_label(name).alias("n_sampled"))
        for name in LABELS
    ]
    counts = sample.agg(
        F.array(*per_label).alias("labels"), F.count("*").alias("total")
    )
    return counts.select(F.inline("labels"), "total").select(
        "sentiment",
        "n_sampled",
        F.rint(F.col("n_sampled") / fraction).cast("long").alias("est_posts"),
        percent("n_sampled", "total").alias("pct"),
    )
