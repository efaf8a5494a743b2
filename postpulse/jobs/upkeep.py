"""Incremental table maintenance jobs: compaction, retention, relabelling and legacy store imports.

Each job rewrites only the affected directories. Readers switch to the result atomically, incremental consumers of the
store are unaffected, and the labelling job can keep appending concurrently.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.functions.times import is_valid_time
from postpulse.jobs.counts import DAILY_KEY, to_count_rows, sum_counts
from postpulse.operators.legacy import parse_legacy_posts
from postpulse.operators.scoring import Scorer
from postpulse.operators.series import outer_join_counts
from postpulse.schema import STORED_POST_SCHEMA, POST_WITH_LINEAGE_SCHEMA
from postpulse.session import scratch_tables
from postpulse.sources.changes import to_count_corrections
from postpulse.sources.snapshots import BATCH_PREFIX, find_source_folders
from postpulse.sources.stores import TARGET_FILE_BYTES, ParquetStore
from postpulse.sources.tables import read_result, repartition_if_small

logger = logging.getLogger(__name__)

MERGED_POST_SCHEMA = (
    "store_id STRING, text STRING, topic STRING, timestamp DOUBLE, sentiment STRING"
)


def compact_store(
    spark: SparkSession, store: ParquetStore, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact batches and small files into files of about `file_bytes`, in ingestion order.

    Already compacted files of at least half that size are left unchanged.
    """
    snapshot = store.snapshot(spark)
    batch_folders = [
        part.folder for part in snapshot.parts if part.folder.startswith(BATCH_PREFIX)
    ]
    folders = {
        *batch_folders,
        *(part.folder for part in snapshot.parts if 2 * part.n_bytes < file_bytes),
    }
    if batch_folders or len(folders) > 1:
        store.revise(
            snapshot, folders, snapshot.read_folders(folders), file_bytes=file_bytes
        )


def is_older_than(cutoff_seconds: float | None) -> Column:
    """Return a non-null predicate that is true for posts with a valid timestamp before `cutoff_seconds`."""
    return (
        F.col("timestamp").isNotNull()
        & is_valid_time()
        & (cutoff_seconds is not None and F.col("timestamp") < cutoff_seconds)
    )


def expire_posts(spark: SparkSession, store: ParquetStore, cutoff: datetime) -> None:
    """Delete posts with a valid timestamp before `cutoff` from the store, retaining their daily counts.

    Compacted directories are read only if their minimum timestamp is before the cutoff. The remaining posts and the
    counts are committed atomically, so a repeated or interrupted run never loses or double-counts posts.
    """
    if cutoff.tzinfo is None:
        raise ValueError("the cutoff needs a time zone")
    snapshot = store.snapshot(spark)
    cutoff_seconds = cutoff.timestamp()
    if folders := snapshot.folders_before(cutoff_seconds):
        posts = snapshot.read_folders(folders)
        is_expired = is_older_than(cutoff_seconds)
        expired_counts = sum_counts(to_count_rows(posts.filter(is_expired)))
        store.revise(
            snapshot,
            folders,
            posts.filter(~is_expired),
            expired=expired_counts,
            expired_before=cutoff_seconds,
        )


def retention_counts(spark: SparkSession, store: ParquetStore) -> DataFrame:
    """Count expired and retained posts per UTC day, topic and label, including null keys."""
    snapshot = store.snapshot(spark)
    retained_counts = to_count_rows(snapshot.read()).select(
        *DAILY_KEY, F.col("n_posts").alias("n_kept")
    )
    return outer_join_counts(
        DAILY_KEY,
        snapshot.expired().withColumnRenamed("n_posts", "n_expired"),
        retained_counts,
    )


def relabel_posts(spark: SparkSession, store: ParquetStore, scorer: Scorer) -> int:
    """Rescore the store, update the labels that changed, and return the number of updated posts.

    Updated posts keep their old label in `previous_sentiment`. The store is not rewritten if no label changed.
    """
    snapshot = store.snapshot(spark)
    rescored_posts = scorer.label(
        repartition_if_small(snapshot.located()).withColumn(
            "stored_label", F.col("sentiment")
        )
    )
    mismatched_posts = rescored_posts.filter(
        ~F.col("sentiment").eqNullSafe(F.col("stored_label"))
    )
    with scratch_tables(spark) as save:
        changed_posts = save(
            mismatched_posts.select(
                "file", "ingest_seq", "topic", "timestamp", "sentiment", "stored_label"
            )
        )
        n_changed = changed_posts.count()
        if n_changed:
            folders = find_source_folders(changed_posts)
            is_changed = F.col("new_label").isNotNull()
            new_labels = changed_posts.select(
                "ingest_seq", F.col("sentiment").alias("new_label")
            )
            label_updates = {
                "previous_sentiment": F.when(is_changed, F.col("sentiment")).otherwise(
                    F.col("previous_sentiment")
                ),
                "sentiment": F.coalesce("new_label", "sentiment"),
            }
            posts = (
                snapshot.read_folders(folders)
                .join(new_labels, "ingest_seq", "left")
                .withColumns(label_updates)
            )
            retractions = to_count_corrections(
                changed_posts.withColumn("sentiment", F.col("stored_label")), -1
            )
            store.revise(
                snapshot,
                folders,
                posts,
                corrections=retractions.union(to_count_corrections(changed_posts, 1)),
            )
    logger.info("relabelled %d posts", n_changed)
    return n_changed


def read_relabelled(spark: SparkSession, store: ParquetStore) -> DataFrame:
    """Read the stored posts with `previous_sentiment`, which is null for posts that were never relabelled."""
    return store.read(spark, POST_WITH_LINEAGE_SCHEMA).select(
        *STORED_POST_SCHEMA.fieldNames(), "previous_sentiment"
    )


def merge_export(legacy_batch: DataFrame, table_path: str) -> int:
    """Append the posts of a legacy export batch that are not yet in the table, and return the count.

    Exported posts are immutable, so the merge is insert-only and rewrites nothing. Rerunning a
    completed or interrupted load appends only the IDs that are still missing.
    """
    # IDs increase over time, so filtering on the batch's ID range lets the scan skip most of the table.
    min_id, max_id = legacy_batch.agg(F.min("store_id"), F.max("store_id")).first()
    existing_ids = (
        read_merged(legacy_batch.sparkSession, table_path)
        .filter(F.col("store_id").between(min_id, max_id))
        .select("store_id")
    )
    missing_posts = (
        parse_legacy_posts(legacy_batch)
        .join(existing_ids, "store_id", "left_anti")
        .to(StructType.fromDDL(MERGED_POST_SCHEMA))
    )
    with scratch_tables(legacy_batch.sparkSession) as save:
        new_posts = save(missing_posts)
        n_new = new_posts.count()
        if n_new:
            new_posts.write.mode("append").parquet(table_path)
    logger.info("merged %d new posts into %s", n_new, table_path)
    return n_new


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by `merge_export`, or return an empty DataFrame before the first load."""
    return read_result(spark, table_path, MERGED_POST_SCHEMA)
