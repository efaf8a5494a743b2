"""Operators that select recent posts for the dashboard window and the latest-post feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from postpulse.functions.times import is_valid_time, to_event_time, to_number
from postpulse.operators.ordering import OrderedRanges, top_n_threshold, top_k_per_group
from postpulse.schema import require_columns

WINDOW_POSTS = 2_000
FEED_POSTS = 50

_CELL_SIZE = 1 << 16


def with_numeric_time(posts: DataFrame) -> DataFrame:
    """Cast `timestamp` to double, regardless of its source type. Non-numeric values become null."""
    if "timestamp" not in posts.columns:
        return posts
    is_string = isinstance(posts.schema["timestamp"].dataType, StringType)
    return posts.withColumn(
        "timestamp",
        to_number("timestamp") if is_string else F.col("timestamp").try_cast("double"),
    )


def drop_invalid_time(posts: DataFrame) -> DataFrame:
    """Drop posts with an invalid timestamp. If there is no `timestamp` column, return the input unchanged."""
    return posts.filter(is_valid_time()) if "timestamp" in posts.columns else posts


def with_event_time(posts: DataFrame) -> DataFrame:
    """Drop posts with an invalid timestamp and add the event time as `datetime`."""
    require_columns(posts, "timestamp")
    return drop_invalid_time(posts).withColumn("datetime", to_event_time())


def newest(posts: DataFrame, n: int | None = WINDOW_POSTS) -> DataFrame:
    """Return the `n` most recently ingested posts, regardless of event time, or all posts if `n` is None.

    A plain top-n would scan the entire `text` column. Instead, a first pass reads only `ingest_seq`
    and counts rows in coarse buckets to find a lower bound for the window. Filtering on that bound
    lets the second pass skip all older row groups.
    """
    if n is None:
        return posts
    require_columns(posts, "ingest_seq")
    if isinstance(posts.schema["ingest_seq"].dataType, IntegralType):
        seq_bucket_start = F.col("ingest_seq").cast("long").bitwiseAND(-_CELL_SIZE)
        posts = posts.filter(
            F.col("ingest_seq") >= top_n_threshold(posts, seq_bucket_start, n)
        )
    return posts.orderBy(F.desc("ingest_seq")).limit(n)


def get_recent_window(posts: DataFrame, n: int | None = WINDOW_POSTS) -> DataFrame:
    """Return the newest `n` posts, dropping invalid timestamps after the limit, so fewer than `n` may remain."""
    return drop_invalid_time(newest(posts, n))


def get_chronological_window(posts: DataFrame, n: int = WINDOW_POSTS) -> DataFrame:
    """Return the recent window in event-time order, with `datetime` and a 1-based `position`."""
    time_window = Window.orderBy("timestamp", "ingest_seq")
    return with_event_time(newest(posts, n)).withColumn(
        "position", F.row_number().over(time_window).cast("long")
    )


def sort_by_event_time(posts: DataFrame) -> DataFrame:
    """Sort all posts with a valid timestamp by event time, adding `datetime` and a 1-based `position`.

    Ties are broken by ascending `ingest_seq`. When the result is written, its files sort in the same order.
    """
    return OrderedRanges.by_sample(
        with_event_time(posts), "timestamp", "ingest_seq"
    ).with_position()


def get_feed_columns(posts: DataFrame) -> list[str]:
    """Return the column names shown in a feed, starting with `datetime` if present."""
    return (["datetime"] if "datetime" in posts.columns else []) + [
        "topic",
        "sentiment",
        "text",
    ]


def latest_posts(posts: DataFrame, k: int = FEED_POSTS) -> DataFrame:
    """Return the `k` latest posts by event time, numbered from 1. Ties are broken by descending `ingest_seq`.

    If there is no `timestamp` column, posts are sorted by descending topic instead.
    """
    require_columns(posts, "ingest_seq", "topic", "sentiment", "text")
    has_timestamp = "timestamp" in posts.columns
    posts = with_event_time(posts) if has_timestamp else posts
    sort_keys = [
        F.desc_nulls_last("timestamp" if has_timestamp else "topic"),
        F.desc("ingest_seq"),
    ]
    position = F.row_number().over(Window.orderBy(*sort_keys)).alias("position")
    return posts.orderBy(*sort_keys).limit(k).select(position, *get_feed_columns(posts))


def get_latest_posts_by_topic(posts: DataFrame, k: int = FEED_POSTS) -> DataFrame:
    """Return the `k` latest posts by event time for each topic."""
    valid_posts = drop_invalid_time(posts).filter(F.col("topic").isNotNull())
    feeds = top_k_per_group(
        valid_posts, "topic", [F.desc("timestamp"), F.desc("ingest_seq")], k
    )
    return feeds.select(
        "topic",
        "position",
        "ingest_seq",
        to_event_time().alias("datetime"),
        "sentiment",
        "text",
    )
