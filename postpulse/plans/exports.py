"""Reports that export posts from the current store or read posts from the legacy store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.jobs.exports import export_in_time_order, export_label
from postpulse.operators import legacy, series
from postpulse.operators.recent import with_event_time
from postpulse.plans.inputs import stored_posts
from postpulse.schema import POSITIVE
from postpulse.session import new_temp_path
from postpulse.sources.tables import read_table


def chronological_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the entire store in event-time order, with row numbers."""
    return export_in_time_order(
        stored_posts(spark, data_dir), new_temp_path(spark, "chronological")
    )


def export_positive_posts(
    spark: SparkSession, data_dir: str, label: str = POSITIVE
) -> DataFrame:
    """Export the posts with the given label (positive by default), partitioned by day."""
    return export_label(
        stored_posts(spark, data_dir), new_temp_path(spark, "label-export"), label
    )


def convert_legacy_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the legacy store's string timestamps into event times, dropping posts that fail to convert."""
    posts = with_event_time(
        legacy.parse_legacy_posts(
            read_table(spark, data_dir, "legacy_posts").drop("text")
        )
    )
    return posts.select(
        "store_id",
        F.col("timestamp").alias("seconds"),
        "datetime",
        "topic",
        "sentiment",
    )


def combined_store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume and label percentages across the legacy and current stores."""
    return legacy.build_daily_report(
        read_table(spark, data_dir, "legacy_posts"), stored_posts(spark, data_dir)
    )


def legacy_volume_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy post counts per minute, encoding gaps as intervals because outlier timestamps span decades."""
    posts = legacy.parse_legacy_posts(
        read_table(spark, data_dir, "legacy_posts").drop("text")
    )
    return series.with_empty_intervals(series.volume_counts(posts), series.VOLUME_WIDTH)
