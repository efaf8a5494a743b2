"""Gap-filled time series of post counts and label shares, by event time.

A series has one row per bucket, keyed by its start time in `datetime`. Widths are in seconds. Late
posts are counted in their event-time bucket, and posts without a valid timestamp are excluded.
"""

import math
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.ratios import (
    count_label,
    label_counts,
    label_percentages,
    percent,
    zero_fill,
)
from postpulse.functions.times import DAY, HOUR, MINUTE, bucket_start
from postpulse.operators.metrics import drop_null_topic
from postpulse.operators.ordering import OrderedRanges
from postpulse.operators.recent import drop_invalid_time
from postpulse.schema import POSITIVE, require_columns

VOLUME_WIDTH = MINUTE
SHARE_WIDTH = 5 * MINUTE

_BUCKETS_PER_CHUNK = 10_000


def count_by_bucket(
    posts: DataFrame, width: int, agg_exprs: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `agg_exprs` for each non-empty bucket. Also supports streaming DataFrames."""
    require_columns(posts, "timestamp", *by)
    return (
        drop_invalid_time(posts)
        .groupBy(*by, bucket_start("timestamp", width).alias("datetime"))
        .agg(*agg_exprs)
    )


def volume_counts(posts: DataFrame, width: int = VOLUME_WIDTH) -> DataFrame:
    """Return `n_posts` for each non-empty bucket."""
    return count_by_bucket(posts, width, [F.count("*").alias("n_posts")])


def positive_counts(posts: DataFrame, width: int = SHARE_WIDTH) -> DataFrame:
    """Return `n_posts` and `n_positive` for each non-empty bucket."""
    require_columns(posts, "sentiment")
    return count_by_bucket(
        posts,
        width,
        [F.count("*").alias("n_posts"), count_label(POSITIVE).alias("n_positive")],
    )


def outer_join_counts(keys: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Combine count tables as a null-safe full outer join on `keys`, filling missing counts with 0."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    return unioned.groupBy(*keys).agg(
        *(zero_fill(F.sum(name)).alias(name) for name in unioned.drop(*keys).columns)
    )


def align_buckets(*series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Outer join count series on `by` and `datetime`, keeping every bucket present in any of them."""
    return outer_join_counts([*by, "datetime"], *series)


def fill_gaps(
    counts: DataFrame,
    width: int,
    by: Sequence[str] = (),
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Add a zero-filled row for each empty bucket between a series' first and last non-empty buckets.

    `start` (inclusive) and `end` (exclusive) filter buckets by start time. Without them, a single
    post dated 1970 produces tens of millions of one-minute buckets. The time range is therefore split
    into chunks, which are distributed across the cluster and generate their empty buckets with no further shuffle.
    """
    if start is not None:
        counts = counts.filter(F.col("datetime") >= start)
    if end is not None:
        counts = counts.filter(F.col("datetime") < end)
    count_cols = counts.drop(*by, "datetime").columns
    # This filter reads every count column, so all three branches reuse one shuffle and the posts are scanned once.
    non_empty = counts.filter(F.array_max(F.array(*count_cols)) > 0)
    buckets = non_empty.select(*by, F.unix_seconds("datetime").alias("second"))
    empty_buckets = _find_empty_buckets(buckets, width, by).withColumns(
        {name: F.lit(0) for name in count_cols}
    )
    return non_empty.unionByName(empty_buckets)


def _find_empty_buckets(buckets: DataFrame, width: int, by: Sequence[str]) -> DataFrame:
    """Return the `datetime` of each bucket missing between a series' minimum and maximum `second`."""
    chunk_width = width * _BUCKETS_PER_CHUNK

    def chunk_index(col_name: str) -> Column:
        return F.floor(F.col(col_name) / chunk_width)

    bounds = buckets.groupBy(*by).agg(
        F.min("second").alias("first"), F.max("second").alias("last")
    )
    all_chunks = bounds.withColumn(
        "chunk", F.explode(F.sequence(chunk_index("first"), chunk_index("last")))
    )
    chunks = (
        all_chunks.unionByName(
            buckets.withColumn("chunk", chunk_index("second")), allowMissingColumns=True
        )
        .repartition(buckets.sparkSession.sparkContext.defaultParallelism, *by, "chunk")
        .groupBy(*by, "chunk")
        .agg(
            F.max("first").alias("first"),
            F.max("last").alias("last"),
            F.collect_list("second").alias("taken"),
        )
    )
    chunk_start = F.col("chunk") * chunk_width
    expected_buckets = F.sequence(
        F.greatest("first", chunk_start),
        F.least("last", chunk_start + chunk_width - width),
        F.lit(width).cast("long"),
    )
    missing = chunks.select(
        *by, F.explode(F.array_except(expected_buckets, "taken")).alias("second")
    )
    return missing.select(*by, F.timestamp_seconds("second").alias("datetime"))


def with_empty_intervals(counts: DataFrame, width: int) -> DataFrame:
    """Add `empty_from`, the start of the gap immediately before each bucket, or null if there is no gap.

    This encodes the full gap-filled series in one row per non-empty bucket, regardless of gap length.
    """
    epoch_seconds = F.unix_seconds("datetime")
    prev_end = F.col("empty_from")
    weekly_ranges = OrderedRanges.by_column(
        counts, F.floor(epoch_seconds / (7 * DAY)), "datetime"
    )
    with_prev_end = weekly_ranges.with_earlier_max("empty_from", epoch_seconds + width)
    return with_prev_end.withColumn(
        "empty_from", F.timestamp_seconds(F.when(prev_end < epoch_seconds, prev_end))
    )


def expand_empty_intervals(
    sparse_counts: DataFrame,
    width: int,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Expand the output of `with_empty_intervals` into a gap-filled series, optionally limited to [`start`, `end`).

    Intervals are clipped to that range before expansion, and long ones are distributed across the cluster in chunks.
    """
    first = F.unix_seconds("empty_from")
    last = F.unix_seconds("datetime") - width
    non_empty = sparse_counts.drop("empty_from")
    if start is not None:
        first = F.greatest(first, F.lit(math.ceil(start.timestamp() / width) * width))
        non_empty = non_empty.filter(F.col("datetime") >= start)
    if end is not None:
        last = F.least(last, F.lit(math.ceil(end.timestamp() / width) * width - width))
        non_empty = non_empty.filter(F.col("datetime") < end)
    intervals = sparse_counts.filter(F.col("empty_from").isNotNull() & (first <= last))
    step = F.lit(width).cast("long")
    chunk_width = F.lit(width * _BUCKETS_PER_CHUNK).cast("long")
    chunks = intervals.select(
        F.explode(F.sequence(first, last, chunk_width)).alias("first"),
        last.alias("last"),
    )
    bucket_starts = F.sequence(
        "first", F.least("last", F.col("first") + chunk_width - step), step
    )
    n_partitions = sparse_counts.sparkSession.sparkContext.defaultParallelism
    empty_buckets = chunks.repartition(n_partitions).select(
        F.explode(bucket_starts).alias("at")
    )
    zero_counts = (F.lit(0).alias(name) for name in non_empty.drop("datetime").columns)
    return non_empty.unionByName(
        empty_buckets.select(F.timestamp_seconds("at").alias("datetime"), *zero_counts)
    )


def with_positive_share(counts: DataFrame) -> DataFrame:
    """Add `pos_pct`, which is `n_positive` as a percentage of `n_posts`, or 0 for an empty bucket."""
    return counts.withColumn("pos_pct", percent("n_positive", "n_posts"))


def build_volume_series(posts: DataFrame, width: int = VOLUME_WIDTH) -> DataFrame:
    """Return `n_posts` for every bucket from the earliest post to the latest."""
    return fill_gaps(volume_counts(posts, width), width)


def build_positive_share_series(
    posts: DataFrame, width: int = SHARE_WIDTH
) -> DataFrame:
    """Return `n_posts`, `n_positive` and `pos_pct` for every bucket from the earliest post to the latest."""
    return with_positive_share(fill_gaps(positive_counts(posts, width), width))


def build_topic_series(posts: DataFrame, width: int = HOUR) -> DataFrame:
    """Return each topic's volume and label percentages for every bucket from its first post to its last."""
    counts = count_by_bucket(
        drop_null_topic(posts), width, label_counts(), by=["topic"]
    )
    return fill_gaps(counts, width, by=["topic"]).select(
        "topic", "datetime", "n_posts", *label_percentages()
    )
