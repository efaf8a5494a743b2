"""A naive Bayes classifier trained on a store's labels, usable as a drop-in replacement for the original scorer."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import english
from postpulse.functions.ratios import COUNT_COLUMNS, label_counts, zero_fill
from postpulse.functions.text import normalize_text
from postpulse.operators.lookup import MAX_DICTIONARY_BYTES, WordLookup
from postpulse.schema import NEGATIVE, NEUTRAL, POSITIVE, require_columns
from postpulse.sources.tables import replace_table

_MODEL_SCHEMA = ", ".join(
    ["word STRING", *(f"{name} BIGINT" for name in COUNT_COLUMNS)]
)
_LABEL_COUNT_COLUMNS = ("n_positive", "n_negative", "n_neutral")

# Each of these labels is scored relative to neutral, the reference class.
_POLAR_LABELS = ("positive", "negative")

# Sentinel token added once to every post, so its row holds the number of posts per label.
_PRIOR_TOKEN = ""

# Log ratios are stored as integer thousandths so that a text's score does not depend on summation order.
_SCALE = 1_000

_NEGATION_PREFIX = "¬"
_NEGATION_PATTERN = rf"(?<!\p{{L}})(?:{'|'.join(english.NEGATORS)})\P{{L}}+(?:(?:{'|'.join(english.INTENSIFIERS)})\P{{L}}+)?"


def _extract_features() -> Column:
    """Return the distinct words of `text`. Negated words are separate features: "not very good" gives "¬good"."""
    marked_text = F.regexp_replace(
        normalize_text("text"), _NEGATION_PATTERN, f" {_NEGATION_PREFIX}"
    )
    return F.array_distinct(
        F.regexp_extract_all(marked_text, F.lit(rf"{_NEGATION_PREFIX}?\p{{L}}+"), 0)
    )


def train_sentiment_model(posts: DataFrame, path: str) -> None:
    """Train on the `text` and `sentiment` of `posts` in a single pass, and save the model to `path`.

    The model is a table of word counts per label, with no vocabulary pruning.
    """
    require_columns(posts, "text", "sentiment")
    words = posts.select(
        "sentiment",
        F.explode(F.array_append(_extract_features(), _PRIOR_TOKEN)).alias("word"),
    )
    replace_table(words.groupBy("word").agg(*label_counts()), path)


class SentimentModel:
    """A scorer backed by a saved model. Text that is empty or entirely out of vocabulary is labelled neutral."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_broadcast_bytes: int = MAX_DICTIONARY_BYTES,
    ) -> None:
        counts = spark.read.schema(_MODEL_SCHEMA).parquet(path)
        is_word = F.col("word") != _PRIOR_TOKEN

        def smoothed_totals(condition: Column, smoothing: Column) -> Column:
            sums = {
                name: zero_fill(F.sum(F.when(condition, F.col(name)))) + smoothing
                for name in _LABEL_COUNT_COLUMNS
            }
            return F.struct(*(total.alias(name) for name, total in sums.items()))

        token_totals, post_totals = counts.agg(
            smoothed_totals(is_word, F.count_if(is_word) + 1),
            smoothed_totals(~is_word, F.lit(1)),
        ).first()

        def log_likelihood_ratio(count_col: str) -> Column:
            """Return a word's scaled log-likelihood ratio for this label versus neutral, with add-one smoothing."""
            ratio = (
                (F.col(count_col) + 1)
                / (F.col("n_neutral") + 1)
                * (token_totals["n_neutral"] / token_totals[count_col])
            )
            return F.rint(F.log(ratio) * _SCALE).cast("int")

        self._priors = {
            label: round(
                math.log(post_totals[f"n_{label}"] / post_totals["n_neutral"]) * _SCALE
            )
            for label in _POLAR_LABELS
        }
        log_ratios = [
            log_likelihood_ratio(f"n_{label}").alias(label) for label in _POLAR_LABELS
        ]
        self._words = WordLookup(
            counts.filter(is_word).select("word", *log_ratios), max_broadcast_bytes
        )

    def label(self, posts: DataFrame) -> DataFrame:
        """Set `sentiment` to the most likely label for `text`."""
        require_columns(posts, "text")
        return self._words.with_columns(posts, _extract_features(), self._likeliest)

    def _likeliest(self, entries: Column) -> Column:
        def add_log_ratios(log_odds: Column, entry: Column) -> Column:
            return F.struct(
                *(
                    (log_odds[label] + entry[label]).alias(label)
                    for label in _POLAR_LABELS
                ),
                F.lit(True).alias("is_known"),
            )

        def select_label(log_odds: Column) -> Column:
            is_neutral = ~log_odds["is_known"] | (
                F.greatest(log_odds["positive"], log_odds["negative"]) <= 0
            )
            sentiment = F.when(is_neutral, NEUTRAL).when(
                log_odds["positive"] >= log_odds["negative"], POSITIVE
            )
            return F.struct(sentiment.otherwise(NEGATIVE).alias("sentiment"))

        priors = (
            F.lit(self._priors[label]).cast("long").alias(label)
            for label in _POLAR_LABELS
        )
        return F.aggregate(
            F.array_compact(entries),
            F.struct(*priors, F.lit(False).alias("is_known")),
            add_log_ratios,
            select_label,
        )
