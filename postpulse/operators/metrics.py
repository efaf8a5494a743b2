"""Counts and shares of labelled posts, overall and per topic.

The input can be a recent window, the whole store, or any subset of it. Posts with a null topic
are included in the overall metrics and excluded from the per-topic ones. Every aggregation uses
a map-side combine before its shuffle, so a heavily skewed topic costs no more than any other.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.ratios import (
    count_label,
    label_counts,
    label_percentages,
    round_to_one_decimal,
    percent,
    sum_label_counts,
)
from postpulse.functions.times import utc_day
from postpulse.operators.recent import drop_invalid_time
from postpulse.schema import LABELS, require_columns


def drop_null_topic(posts: DataFrame) -> DataFrame:
    """Drop posts with a null topic. Empty strings are kept."""
    require_columns(posts, "topic")
    return posts.filter(F.col("topic").isNotNull())


def count_posts(posts: DataFrame) -> DataFrame:
    """Return a single row with the total count as `n_posts`."""
    return posts.agg(F.count("*").alias("n_posts"))


def compute_sentiment_kpis(posts: DataFrame, *group_cols: str) -> DataFrame:
    """Return `n_posts` and the percentage of each label per group.

    Without `group_cols`, the result is a single row, which is all zeros for empty input.
    """
    require_columns(posts, "sentiment", *group_cols)
    return (
        posts.groupBy(*group_cols)
        .agg(*label_counts())
        .select(*group_cols, "n_posts", *label_percentages())
    )


def with_display_percentages(kpis: DataFrame) -> DataFrame:
    """Add `pos_shown`, `neg_shown` and `neu_shown`: the percentages rounded to one decimal place."""
    return kpis.withColumns(
        {
            f"{label}_shown": round_to_one_decimal(f"{label}_pct")
            for label in ("pos", "neg", "neu")
        }
    )


def label_tiles(posts: DataFrame) -> DataFrame:
    """Return one row per label with its `pct`, rounded to one decimal as `shown`. Empty input yields no rows."""
    require_columns(posts, "sentiment")
    counts = posts.agg(
        F.count("*").alias("n_posts"),
        *(count_label(label).alias(label) for label in LABELS),
    )
    tiles = counts.filter(F.col("n_posts") > 0).unpivot(
        "n_posts", list(LABELS), "sentiment", "n_labelled"
    )
    pct = percent("n_labelled", "n_posts")
    return tiles.select(
        "sentiment", pct.alias("pct"), round_to_one_decimal(pct).alias("shown")
    )


def count_by_sentiment(posts: DataFrame) -> DataFrame:
    """Return `n_posts` for each label present in the input."""
    require_columns(posts, "sentiment")
    return posts.groupBy("sentiment").agg(F.count("*").alias("n_posts"))


def sentiment_share(posts: DataFrame) -> DataFrame:
    """Return each label's count and `pct` of all posts, ranked by descending count in `position`."""
    # Unpartitioned windows are safe here because there is only one row per label.
    rank_window = Window.orderBy(F.desc("n_posts"), "sentiment")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return count_by_sentiment(posts).withColumns(
        {
            "pct": percent("n_posts", F.sum("n_posts").over(total_window)),
            "position": F.row_number().over(rank_window),
        }
    )


def topic_counts(posts: DataFrame) -> DataFrame:
    """Return `n_posts` for each topic."""
    return drop_null_topic(posts).groupBy("topic").agg(F.count("*").alias("n_posts"))


def topic_sentiment_counts(posts: DataFrame) -> DataFrame:
    """Return `n_posts` for each (topic, label) pair present in the input."""
    require_columns(posts, "sentiment")
    return (
        drop_null_topic(posts)
        .groupBy("topic", "sentiment")
        .agg(F.count("*").alias("n_posts"))
    )


def topic_sentiment_share(posts: DataFrame) -> DataFrame:
    """Return the count for each (topic, label) pair and its `pct` of the topic's posts."""
    topic_total = F.sum("n_posts").over(Window.partitionBy("topic"))
    return topic_sentiment_counts(posts).withColumn(
        "pct", percent("n_posts", topic_total)
    )


def topic_sentiment_matrix(posts: DataFrame) -> DataFrame:
    """Return one row per topic with `negatif`, `neutre` and `positif` counts. Supports streaming input."""
    require_columns(posts, "sentiment")
    return (
        drop_null_topic(posts)
        .groupBy("topic")
        .agg(*(count_label(label).alias(label.lower()) for label in LABELS))
    )


def heatmap_cells(posts: DataFrame) -> DataFrame:
    """Unpivot the topic-sentiment matrix, keeping zero counts but omitting labels that occur in no topic."""
    cells = topic_sentiment_matrix(posts).unpivot(
        "topic",
        [F.col(label.lower()).alias(label) for label in LABELS],
        "sentiment",
        "n_posts",
    )
    used_labels = cells.filter(F.col("n_posts") > 0).agg(F.collect_set("sentiment"))
    return cells.filter(F.array_contains(used_labels.scalar(), F.col("sentiment")))


def compute_daily_counts(posts: DataFrame) -> DataFrame:
    """Return `n_posts` for each combination of UTC day, topic and label present in the input."""
    valid_posts = drop_null_topic(drop_invalid_time(posts))
    return valid_posts.groupBy(utc_day().alias("day"), "topic", "sentiment").agg(
        F.count("*").alias("n_posts")
    )


def build_sentiment_cube(posts: DataFrame) -> DataFrame:
    """Return counts and percentages by UTC day and topic with all subtotals, identified by `level`.

    The levels are "day_topic", "day", "topic" and "all". Subtotals are rolled up from pre-aggregated
    (day, topic) counts, so the posts are scanned and expanded only once.
    """
    base_counts = (
        drop_invalid_time(posts)
        .groupBy(utc_day().alias("day"), "topic")
        .agg(*label_counts())
    )
    # Spark returns no grand total for empty input, so add a zero-count row to guarantee one.
    zero_row = posts.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).cast("long").alias("n_posts")
    )
    by_day = F.grouping("day") == 0
    by_topic = F.grouping("topic") == 0
    level = (
        F.when(by_day & by_topic, "day_topic")
        .when(by_day, "day")
        .when(by_topic, "topic")
        .otherwise("all")
    )
    cube = (
        base_counts.unionByName(zero_row, allowMissingColumns=True)
        .cube("day", "topic")
        .agg(level.alias("level"), *sum_label_counts())
    )
    has_required_topic = F.col("topic").isNotNull() | (F.col("level") == "day")
    should_keep = (F.col("level") == "all") | (
        has_required_topic & (F.col("n_posts") > 0)
    )
    return cube.filter(should_keep).select(
        "level", "day", "topic", "n_posts", *label_percentages()
    )
