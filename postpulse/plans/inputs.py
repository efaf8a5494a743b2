"""Input readers shared by multiple reports."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.recent import drop_invalid_time
from postpulse.operators.scoring import LexiconScorer
from postpulse.sources.tables import read_table, repartition_if_small


def stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_posts")


def read_valid_time_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored posts with a valid timestamp, which are the ones the dashboard counts."""
    return drop_invalid_time(stored_posts(spark, data_dir))


def read_repartitioned_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored posts, repartitioning small inputs to parallelize text processing."""
    return repartition_if_small(stored_posts(spark, data_dir))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log, repartitioning small inputs to parallelize parsing."""
    return repartition_if_small(read_table(spark, data_dir, "post_messages"))


def load_lexicon_scorer(spark: SparkSession, data_dir: str) -> LexiconScorer:
    """Build a scorer from the lexicon and modifier tables in `data_dir`."""
    lexicon, modifiers = (
        read_table(spark, data_dir, name)
        for name in ("sentiment_lexicon", "modifier_words")
    )
    return LexiconScorer(lexicon, modifiers)
