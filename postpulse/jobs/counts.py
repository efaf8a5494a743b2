"""Count tables maintained incrementally from a store's changes.

A table's high-water mark is committed atomically with its counts, so a retried or interrupted run never
adds or subtracts a post twice.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.times import DAY, utc_day
from postpulse.sources.changes import ChangeSet, get_next_version_and_position
from postpulse.sources.keyed import CountTable
from postpulse.sources.snapshots import DAILY_COUNTS_SCHEMA, Snapshot

logger = logging.getLogger(__name__)

DAILY_KEY = ("day", "topic", "sentiment")


def _get_daily_table(path: str) -> CountTable:
    return CountTable(path, DAILY_COUNTS_SCHEMA, DAILY_KEY, F.unix_date("day"))


def to_count_rows(posts: DataFrame) -> DataFrame:
    """Map each post to a `DAILY_COUNTS_SCHEMA` row with a count of 1 for its UTC day, topic and label."""
    return posts.select(
        utc_day().alias("day"),
        "topic",
        "sentiment",
        F.lit(1).cast("long").alias("n_posts"),
    )


def sum_counts(counts: DataFrame, key_columns: Sequence[str] = DAILY_KEY) -> DataFrame:
    return counts.groupBy(*key_columns).agg(F.sum("n_posts").alias("n_posts"))


def update_counts(
    snapshot: Snapshot, table: CountTable, count_fn: Callable[[DataFrame], DataFrame]
) -> bool:
    """Apply new, erased and relabelled posts to a count table. Return False if it was already up to date.

    `count_fn` aggregates posts into the table's rows and may read `topic`, `timestamp` and `sentiment`.
    Expired posts remain counted, but posts that expired before the table processed them are never counted.
    """
    if changes := ChangeSet(snapshot, table):
        table.add(
            _compute_increments(changes, table, count_fn),
            changes.version,
            changes.progress,
        )
    return bool(changes)


def update_daily_counts(source: Snapshot | DataFrame, table: str) -> int | None:
    """Incrementally update the counts by day, topic and label. Return the `ingest_seq` high-water mark.

    If `source` is a snapshot, erasures and relabelling are also applied and all expired posts are counted, including
    those that expired before the table was created or that arrived and expired between two runs.
    """
    high_water_mark = (
        _update_from_snapshot if isinstance(source, Snapshot) else _update_from_posts
    )(source, _get_daily_table(table))
    logger.info("daily counts cover the store up to ingest_seq %s", high_water_mark)
    return high_water_mark


def read_daily_counts(
    spark: SparkSession, table: str, with_unplaced: bool = False
) -> DataFrame:
    """Read the table maintained by `update_daily_counts`. `with_unplaced` includes rows with a null day or topic."""
    counts = _get_daily_table(table).read(spark)
    return counts if with_unplaced else counts.dropna(subset=["day", "topic"])


def _count_by_day(posts: DataFrame) -> DataFrame:
    return sum_counts(to_count_rows(posts))


def _compute_increments(
    changes: ChangeSet, table: CountTable, count_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    new_counts = count_fn(changes.arrivals())
    corrections = changes.corrections()
    if corrections is None:
        return new_counts
    additions, retractions = (
        count_fn(corrections.filter(F.col("n_posts") == sign)) for sign in (1, -1)
    )
    return table.difference(new_counts.unionByName(additions), retractions)


def _update_from_snapshot(snapshot: Snapshot, table: CountTable) -> int | None:
    if changes := ChangeSet(snapshot, table):
        increments = _compute_increments(changes, table, _count_by_day)
        if changes.may_hide_expired_posts():
            increments = _reconcile_expired_days(increments, snapshot, table)
        table.add(increments, changes.version, changes.progress)
    return changes.until.reach


def _reconcile_expired_days(
    increments: DataFrame, snapshot: Snapshot, table: CountTable
) -> DataFrame:
    """Recompute the increments through the expiry cutoff day as the store's totals minus the table's counts.

    The expired counts do not record which posts the table has already processed. Few posts remain for those days,
    so recomputing their totals reads only the expired counts and the directories that overlap those days.
    """
    first_unexpired_day = int(snapshot.expired_before // DAY) + 1
    is_expired_day = F.coalesce(F.unix_date("day") < first_unexpired_day, F.lit(False))
    retained_counts = to_count_rows(
        snapshot.read_folders(snapshot.folders_before(first_unexpired_day * DAY))
    )
    totals = snapshot.expired().unionByName(retained_counts.filter(is_expired_day))
    return table.difference(
        increments.filter(~is_expired_day).unionByName(totals),
        table.read(snapshot.spark).filter(is_expired_day),
    )


def _update_from_posts(posts: DataFrame, table: CountTable) -> int | None:
    version, last_position = get_next_version_and_position(posts.sparkSession, table)
    new_posts = (
        posts
        if last_position.reach is None
        else posts.filter(F.col("ingest_seq") > last_position.reach)
    )
    (high_water_mark,) = new_posts.agg(F.max("ingest_seq")).first()
    if high_water_mark is None:
        return last_position.reach
    table.add(
        _count_by_day(new_posts.filter(F.col("ingest_seq") <= high_water_mark)),
        version,
        last_position._replace(reach=high_water_mark)._asdict(),
    )
    return high_water_mark
