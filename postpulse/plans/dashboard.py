"""Reports on the dashboard window: the newest 2,000 posts, minus those without a valid timestamp."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.jobs.dashboard import refresh_dashboard
from postpulse.operators import metrics, recent, trends
from postpulse.operators.dashboard import (
    SPARSE_PANELS,
    combine_panel_metrics,
    combine_panel_metrics_and_feed,
)
from postpulse.plans.inputs import stored_posts
from postpulse.session import new_temp_path
from postpulse.sources.stores import ExportedStore, ParquetStore
from postpulse.sources.tables import table_path


def recent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts in the window, numbered in event-time order."""
    window_posts = recent.get_chronological_window(stored_posts(spark, data_dir))
    return window_posts.select(
        "ingest_seq", "position", *recent.get_feed_columns(window_posts)
    )


def window_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four headline KPIs, both unrounded and rounded for display."""
    return metrics.with_display_percentages(
        metrics.compute_sentiment_kpis(
            recent.get_recent_window(stored_posts(spark, data_dir))
        )
    )


def window_topic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's share of positive, negative and neutral posts in the window."""
    return metrics.topic_sentiment_share(
        recent.get_recent_window(stored_posts(spark, data_dir))
    )


def latest_posts_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest posts in the window by event time."""
    return recent.latest_posts(recent.newest(stored_posts(spark, data_dir)))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dashboard table once and return all their metrics in long format."""
    store = ParquetStore(table_path(data_dir, "stored_posts"))
    return combine_panel_metrics(
        refresh_dashboard(spark, store, new_temp_path(spark, "dashboard"))
    )


def legacy_export_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard from a legacy store export and return its metrics and feed in long format."""
    store = ExportedStore(table_path(data_dir, "legacy_posts"))
    return combine_panel_metrics_and_feed(
        refresh_dashboard(
            spark, store, new_temp_path(spark, "dashboard"), layout=SPARSE_PANELS
        )
    )


def window_kpi_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs as of each ingested post in the store's history."""
    return trends.compute_rolling_kpis(stored_posts(spark, data_dir))
