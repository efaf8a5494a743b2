"""Word-level reports that explain sentiment scores and support lexicon maintenance."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.learning.lexicon import propagate_polarity
from postpulse.operators import words
from postpulse.plans.inputs import (
    load_lexicon_scorer,
    stored_posts,
    read_repartitioned_posts,
)
from postpulse.sources.tables import read_table


def topic_sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten positive and top ten negative words per topic, ranked by score contribution."""
    return words.find_top_contributing_words(
        read_repartitioned_posts(spark, data_dir), load_lexicon_scorer(spark, data_dir)
    )


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post counts and label percentages per hashtag, a finer grain than producer-assigned topics."""
    return words.compute_hashtag_kpis(stored_posts(spark, data_dir))


def lexicon_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the scorer's out-of-vocabulary words, with stored label counts for the posts that contain them."""
    lexicon, modifiers = (
        read_table(spark, data_dir, name)
        for name in ("sentiment_lexicon", "modifier_words")
    )
    return words.find_unknown_words(
        read_repartitioned_posts(spark, data_dir),
        lexicon.select("word").union(modifiers.select("word")),
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words for each sentiment label, with approximate counts."""
    return words.estimate_frequent_words(read_repartitioned_posts(spark, data_dir))


def expand_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose polarities for words missing from the lexicon by propagating scores from known words."""
    return propagate_polarity(
        read_repartitioned_posts(spark, data_dir),
        read_table(spark, data_dir, "sentiment_lexicon"),
    )
