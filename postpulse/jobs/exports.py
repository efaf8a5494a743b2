"""Export stored posts for downstream use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.times import utc_day
from postpulse.operators.recent import (
    sort_by_event_time,
    get_feed_columns,
    with_event_time,
)
from postpulse.operators.scoring import filter_by_label
from postpulse.schema import POSITIVE
from postpulse.sources.tables import replace_table


def export_in_time_order(posts: DataFrame, output: str) -> DataFrame:
    """Write the posts with a valid timestamp so that reading the files in name order yields `position` order."""
    sorted_posts = sort_by_event_time(posts)
    return replace_table(
        sorted_posts.select("ingest_seq", "position", *get_feed_columns(sorted_posts)),
        output,
    )


def export_label(posts: DataFrame, output: str, label: str = POSITIVE) -> DataFrame:
    """Write the posts with the given label and a valid timestamp to a table partitioned by UTC `day`.

    The store is in ingestion order, so each task covers only a few days and no shuffle is needed.
    """
    valid_posts = with_event_time(filter_by_label(posts, label))
    day = utc_day(F.unix_seconds("datetime")).alias("day")
    return replace_table(
        valid_posts.select("ingest_seq", day, *get_feed_columns(valid_posts)),
        output,
        partition_by="day",
    )
