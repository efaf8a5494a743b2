"""Data quality reports for the message log and the post store."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.jobs.messages import quarantine
from postpulse.operators import quality
from postpulse.plans.inputs import messages, stored_posts
from postpulse.session import new_temp_path
from postpulse.sources.tables import read_table


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return each one's failure reason and whether it was still stored."""
    invalid_df = quarantine(
        messages(spark, data_dir), new_temp_path(spark, "quarantine")
    )
    return invalid_df.select("log_offset", "reason", "stored")


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile message fields and their JSON types to detect schema drift, flagging fields that labelling ignores."""
    return quality.profile_fields(messages(spark, data_dir))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by ingestion outcome for each arrival hour."""
    return quality.reconcile_ingest(messages(spark, data_dir))


def arrival_lag_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between event time and log arrival time for each topic."""
    return quality.compute_lag_by_topic(messages(spark, data_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail lag per hour, to help choose a watermark delay."""
    return quality.estimate_lag_quantiles(messages(spark, data_dir))


def out_of_order_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored posts that arrived over ten minutes out of order and therefore changed past buckets."""
    return quality.find_late_arrivals(stored_posts(spark, data_dir))


def late_posts_by_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored posts a stream could have dropped as late, for watermark delays from a minute to a day."""
    return quality.count_drops_by_watermark(stored_posts(spark, data_dir))


def message_log_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of over ten minutes with no logged messages, which explain gaps in the time series."""
    return quality.find_log_outages(read_table(spark, data_dir, "post_messages"))


def topic_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topics that are spelling variants of a more frequent topic and therefore split its metrics."""
    return quality.find_topic_variants(stored_posts(spark, data_dir))


def store_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each topic's empty posts, duplicates, and posts excluded from the dashboard for invalid timestamps."""
    return quality.audit_store(stored_posts(spark, data_dir))
