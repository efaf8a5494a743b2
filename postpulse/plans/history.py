"""Reports over the full post history. Only posts with a valid timestamp are included."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import metrics, recent, series, trends
from postpulse.plans.inputs import stored_posts, read_valid_time_posts


def history_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total post count and the percentage of each sentiment label."""
    return metrics.compute_sentiment_kpis(read_valid_time_posts(spark, data_dir))


def history_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sentiment labels by post count, with each label's percentage of the total."""
    return metrics.sentiment_share(read_valid_time_posts(spark, data_dir))


def history_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per topic."""
    return metrics.topic_counts(read_valid_time_posts(spark, data_dir))


def history_topic_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per topic and label, with each label's percentage within its topic."""
    return metrics.topic_sentiment_share(read_valid_time_posts(spark, data_dir))


def history_topic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic-by-label count matrix for the heatmap."""
    return metrics.topic_sentiment_matrix(read_valid_time_posts(spark, data_dir))


def history_volume_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled series of post counts per minute of event time."""
    return series.build_volume_series(stored_posts(spark, data_dir))


def history_positive_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled series of the positive percentage per five-minute event-time bucket."""
    return series.build_positive_share_series(stored_posts(spark, data_dir))


def moving_positive_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling one-hour and cumulative positive share at five-minute intervals."""
    return trends.compute_smoothed_positive_share(stored_posts(spark, data_dir))


def topic_sentiment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled hourly series of post counts and label percentages per topic."""
    return series.build_topic_series(stored_posts(spark, data_dir))


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post counts and label percentages by day and topic, with all subtotals."""
    return metrics.build_sentiment_cube(stored_posts(spark, data_dir))


def topic_daily_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's daily net sentiment, day-over-day change and volume rank."""
    return trends.compute_daily_sentiment_change(stored_posts(spark, data_dir))


def topic_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a topic's volume spikes above its trailing 24-hour baseline, with their sentiment."""
    return trends.detect_volume_spikes(stored_posts(spark, data_dir))


def latest_posts_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest posts for each topic."""
    return recent.get_latest_posts_by_topic(stored_posts(spark, data_dir))
