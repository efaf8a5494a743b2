"""Author reports. These read from the message log because the store does not retain authors."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.learning.segments import cluster_authors_by_sentiment
from postpulse.operators import authors
from postpulse.operators.messages import decode_posts
from postpulse.operators.waves import detect_duplicate_waves
from postpulse.plans.inputs import load_lexicon_scorer, messages
from postpulse.schema import SENT_POST_SCHEMA


def _load_labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lexicon_scorer(spark, data_dir).label(
        decode_posts(messages(spark, data_dir), SENT_POST_SCHEMA)
    )


def author_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's post count, distinct topic count and label percentages."""
    return authors.compute_author_profiles(_load_labelled_posts(spark, data_dir))


def author_balanced_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's positive share with authors weighted equally, so high-volume authors cannot dominate it."""
    return authors.compute_balanced_positive_share(
        _load_labelled_posts(spark, data_dir)
    )


def approx_topic_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors per topic."""
    return authors.estimate_distinct_authors(
        decode_posts(messages(spark, data_dir), SENT_POST_SCHEMA)
    )


def cluster_authors_by_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequent authors into four segments: mostly negative, mostly neutral, mostly positive and mixed."""
    return cluster_authors_by_sentiment(_load_labelled_posts(spark, data_dir))


def copied_post_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find waves of duplicate posts from two or more accounts, with at most an hour between consecutive posts."""
    return detect_duplicate_waves(
        decode_posts(messages(spark, data_dir), SENT_POST_SCHEMA),
        load_lexicon_scorer(spark, data_dir),
    )
