"""Author activity and per-topic influence metrics. Decode posts with `SENT_POST_SCHEMA` to keep the author."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.ratios import (
    label_counts,
    label_percentages,
    percent,
    sum_label_counts,
)
from postpulse.operators.metrics import drop_null_topic
from postpulse.operators.sketches import build_group_sketches
from postpulse.schema import require_columns

# Exact up to 2^14 authors per topic, with a standard error of 0.8% beyond.
_AUTHOR_SKETCH_BITS = 14


def drop_null_author(posts: DataFrame) -> DataFrame:
    """Drop posts with a null author. Empty strings are kept."""
    require_columns(posts, "author")
    return posts.filter(F.col("author").isNotNull())


def compute_author_profiles(posts: DataFrame) -> DataFrame:
    """Return the post count, topic count and label percentages for each author."""
    per_topic = drop_null_author(posts).groupBy("author", "topic").agg(*label_counts())
    authors = per_topic.groupBy("author").agg(
        *sum_label_counts(), F.count("topic").alias("n_topics")
    )
    return authors.select("author", "n_posts", "n_topics", *label_percentages())


def compute_balanced_positive_share(posts: DataFrame) -> DataFrame:
    """Return each topic's post-weighted and author-weighted positive share, and its top author's share of posts."""
    per_author = (
        drop_null_topic(drop_null_author(posts))
        .groupBy("topic", "author")
        .agg(*label_counts())
    )
    return per_author.groupBy("topic").agg(
        F.sum("n_posts").alias("n_posts"),
        F.count("*").alias("n_authors"),
        percent(F.sum("n_positive"), F.sum("n_posts")).alias("pos_pct"),
        F.avg(percent("n_positive", "n_posts")).alias("balanced_pos_pct"),
        percent(F.max("n_posts"), F.sum("n_posts")).alias("top_author_pct"),
    )


def estimate_distinct_authors(posts: DataFrame) -> DataFrame:
    """Return each topic's post count and approximate distinct author count, without shuffling the authors.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect the estimate.
    """
    # Hash the author first because the sketch ignores empty strings.
    author_hash = F.when(F.col("author").isNotNull(), F.xxhash64("author"))
    sketch_agg = F.theta_sketch_agg(author_hash, _AUTHOR_SKETCH_BITS)
    topics = build_group_sketches(
        drop_null_topic(posts),
        ["topic"],
        sketch_agg,
        lambda sketch: F.theta_union_agg(sketch, _AUTHOR_SKETCH_BITS),
    )
    n_authors = F.theta_sketch_estimate("sketch")
    return topics.select(
        "topic", F.col("n_rows").alias("n_posts"), n_authors.alias("n_authors")
    )
