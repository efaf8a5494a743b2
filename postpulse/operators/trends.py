"""Volume and sentiment trends: smoothed shares, daily changes, spikes, alerts and rolling KPIs."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.ratios import (
    COUNT_COLUMNS,
    count_label,
    label_counts,
    label_percentages,
    percent,
    zero_fill,
)
from postpulse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    is_valid_time,
    utc_day,
    floor_seconds,
)
from postpulse.operators.metrics import drop_null_topic
from postpulse.operators.ordering import OrderedRanges, with_rolling_sums
from postpulse.operators.recent import WINDOW_POSTS, drop_invalid_time
from postpulse.operators.series import (
    SHARE_WIDTH,
    count_by_bucket,
    fill_gaps,
    positive_counts,
)
from postpulse.schema import NEGATIVE, NEUTRAL, POSITIVE

ALERT_MIN_POSTS = 5
ALERT_NEGATIVE_SHARE = Fraction(2, 3)


def compute_smoothed_positive_share(
    posts: DataFrame, width: int = SHARE_WIDTH
) -> DataFrame:
    """Compute the trailing one-hour and cumulative positive shares as of the end of each bucket."""
    if HOUR % width:
        raise ValueError(
            f"the bucket width must divide an hour, which {width} seconds do not"
        )
    epoch_seconds = F.unix_seconds("datetime")
    series = fill_gaps(positive_counts(posts, width), width)
    # Valid timestamps span about 30,000 weeks, which bounds the number of weekly ranges.
    cumulative = OrderedRanges.by_column(
        series, F.floor(epoch_seconds / (7 * DAY)), "datetime"
    ).with_running_sums(
        {"n_posts_running": F.col("n_posts"), "n_positive_running": F.col("n_positive")}
    )
    rolling_cols = {
        "n_posts_hour": F.col("n_posts"),
        "n_positive_hour": F.col("n_positive"),
    }
    return with_rolling_sums(
        cumulative, F.floor(epoch_seconds / width), HOUR // width, rolling_cols
    ).select(
        "datetime",
        "n_posts_hour",
        percent("n_positive_hour", "n_posts_hour").alias("pos_pct_hour"),
        percent("n_positive_running", "n_posts_running").alias("pos_pct_running"),
    )


def compute_daily_sentiment_change(posts: DataFrame) -> DataFrame:
    """Compute each topic's net sentiment per UTC day, its day-over-day `change`, and its rank by volume.

    `net_pct` is positive minus negative posts as a percentage of the total. `change` is null if the
    topic had no posts on the previous calendar day. Topics with equal volumes share a rank.
    """
    daily = (
        drop_null_topic(drop_invalid_time(posts))
        .groupBy("topic", utc_day().alias("day"))
        .agg(*label_counts())
    )
    topic_window = Window.partitionBy("topic").orderBy("day")
    is_consecutive_day = F.datediff("day", F.lag("day").over(topic_window)) == 1
    return daily.withColumn(
        "net_pct", percent(F.col("n_positive") - F.col("n_negative"), "n_posts")
    ).select(
        "topic",
        "day",
        "n_posts",
        "net_pct",
        F.when(
            is_consecutive_day, F.col("net_pct") - F.lag("net_pct").over(topic_window)
        ).alias("change"),
        F.rank()
        .over(Window.partitionBy("day").orderBy(F.desc("n_posts")))
        .alias("volume_rank"),
    )


def detect_volume_spikes(
    posts: DataFrame, min_posts: int = 5, factor: int = 3, baseline_hours: int = 24
) -> DataFrame:
    """Find the hours in which a topic has at least `min_posts` posts and more than `factor` times its `baseline`.

    The baseline is the topic's mean hourly volume over the preceding `baseline_hours`, including empty hours.
    """
    hourly = count_by_bucket(drop_null_topic(posts), HOUR, label_counts(), by=["topic"])
    lookback = (
        Window.partitionBy("topic")
        .orderBy(F.unix_seconds("datetime"))
        .rangeBetween(-baseline_hours * HOUR, -1)
    )
    n_posts = F.col("n_posts")
    n_before = F.col("n_before")
    return (
        hourly.withColumn("n_before", zero_fill(F.sum(n_posts).over(lookback)))
        .filter((n_posts >= min_posts) & (n_posts * baseline_hours > n_before * factor))
        .select(
            "topic",
            "datetime",
            n_posts,
            (n_before / baseline_hours).alias("baseline"),
            *label_percentages(),
        )
        .drop("neu_pct")
    )


def period_counts(
    posts: DataFrame, length: int = HOUR, slide: int = 15 * MINUTE
) -> DataFrame:
    """Return `n_posts` and `n_negative` per topic and sliding window, with the window start in `datetime`."""
    sliding_window = F.window(
        F.timestamp_seconds(floor_seconds()), f"{length} seconds", f"{slide} seconds"
    )
    counts = (
        drop_null_topic(drop_invalid_time(posts))
        .groupBy("topic", sliding_window)
        .agg(F.count("*").alias("n_posts"), count_label(NEGATIVE).alias("n_negative"))
    )
    return counts.select(
        "topic", F.col("window.start").alias("datetime"), "n_posts", "n_negative"
    )


def flag_negative_periods(
    counts: DataFrame,
    min_posts: int = ALERT_MIN_POSTS,
    min_share: Fraction = ALERT_NEGATIVE_SHARE,
) -> DataFrame:
    """Keep `period_counts` rows with at least `min_posts` posts; set `alert` if at least `min_share` are negative."""
    return counts.filter(F.col("n_posts") >= min_posts).select(
        "topic",
        "datetime",
        "n_posts",
        percent("n_negative", "n_posts").alias("neg_pct"),
        (
            F.col("n_negative") * min_share.denominator
            >= F.col("n_posts") * min_share.numerator
        ).alias("alert"),
    )


def compute_rolling_kpis(posts: DataFrame, n: int = WINDOW_POSTS) -> DataFrame:
    """For each post, compute the headline KPIs over the last `n` ingested posts, up to and including it."""
    labels = posts.select(
        "ingest_seq", F.when(is_valid_time(), F.col("sentiment")).alias("counted_as")
    )
    numbered = OrderedRanges.by_sample(labels, "ingest_seq").with_position()
    valid_label = F.col("counted_as")
    flags = [
        valid_label.isNotNull(),
        *(valid_label.eqNullSafe(label) for label in (POSITIVE, NEGATIVE, NEUTRAL)),
    ]
    indicator_cols = {
        name: flag.cast("int") for name, flag in zip(COUNT_COLUMNS, flags)
    }
    rolling_counts = with_rolling_sums(numbered, F.col("position"), n, indicator_cols)
    return rolling_counts.select("ingest_seq", "n_posts", *label_percentages())
