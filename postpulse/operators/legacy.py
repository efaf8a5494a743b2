"""Parse and report on legacy store exports, which have string timestamps and contain duplicate posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.ratios import label_counts, label_percentages
from postpulse.functions.times import utc_day
from postpulse.operators.recent import drop_invalid_time, with_numeric_time
from postpulse.schema import require_columns


def parse_legacy_posts(export: DataFrame) -> DataFrame:
    """Deduplicate to one row per `store_id` and cast `timestamp` to a number, or null if it cannot be parsed.

    Rows with the same id are exact duplicates, so deduplicating whole rows is equivalent to
    deduplicating by id, and lets Spark use a hash aggregate instead of a sort.
    """
    require_columns(export, "store_id", "timestamp")
    return with_numeric_time(export).distinct()


def build_daily_report(export: DataFrame, posts: DataFrame) -> DataFrame:
    """Return legacy and current post counts per UTC day, with label percentages across both stores."""
    legacy = parse_legacy_posts(
        export.select("store_id", "timestamp", "sentiment")
    ).drop("store_id")
    current = posts.select("timestamp", "sentiment")
    combined = legacy.withColumn("is_legacy", F.lit(True)).unionByName(
        current.withColumn("is_legacy", F.lit(False))
    )
    daily_counts = (
        drop_invalid_time(combined)
        .groupBy(utc_day().alias("day"))
        .agg(F.count_if("is_legacy").alias("n_legacy"), *label_counts())
    )
    return daily_counts.select(
        "day",
        "n_legacy",
        (F.col("n_posts") - F.col("n_legacy")).alias("n_current"),
        *label_percentages()
    )
