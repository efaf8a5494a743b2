"""Change data capture from a folder store to its downstream tables.

A table commits its position in the store together with its rows. A retried or interrupted run therefore never applies
a change twice, regardless of any appends, compactions, relabelling or erasures in between.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.times import floor_seconds
from postpulse.sources.keyed import KeyedTable
from postpulse.sources.snapshots import CORRECTIONS, EXPIRED, Snapshot


class Position(NamedTuple):
    """A table's position in a store: the highest `ingest_seq` (`reach`) and the latest revision it has processed."""

    reach: int | None = None
    revision: int = 0

    def is_beyond(self, other: "Position") -> bool:
        has_more_posts = self.reach is not None and (
            other.reach is None or self.reach > other.reach
        )
        return has_more_posts or self.revision > other.revision


def get_next_version_and_position(
    spark: SparkSession, table: KeyedTable
) -> tuple[int, Position]:
    """Return the table's next version number and the position to resume from."""
    version, progress = table.progress(spark)
    if version is None:
        return 0, Position()
    if progress is None:
        raise ValueError(
            f"{table.path} does not say how far it has followed the store; give this job its own table"
        )
    return version + 1, Position(**progress)


def to_count_corrections(posts: DataFrame, delta: int) -> DataFrame:
    """Convert posts to `COUNT_CORRECTIONS_SCHEMA` rows of `delta` each, dropping text and flooring times to seconds."""
    timestamp_col = floor_seconds().cast("double").alias("timestamp")
    delta_col = F.lit(delta).cast("long").alias("n_posts")
    return posts.select("ingest_seq", "topic", timestamp_col, "sentiment", delta_col)


class ChangeSet:
    """The changes between a table's position and a snapshot. The table commits them as `version`, with `progress`."""

    def __init__(self, snapshot: Snapshot, table: KeyedTable) -> None:
        self.snapshot = snapshot
        self.version, self.since = get_next_version_and_position(snapshot.spark, table)
        self.until = Position(snapshot.receipt.reach, snapshot.revision)
        if self.since.is_beyond(self.until):
            raise ValueError(
                "the table has counted more than this store holds; does it belong to another store?"
            )

    def __bool__(self) -> bool:
        return self.since != self.until

    @property
    def progress(self) -> dict[str, int | None]:
        return self.until._asdict()

    def arrivals(self) -> DataFrame:
        """Return the posts the table has not processed. They reflect the current state, so they need no corrections."""
        return self.snapshot.arrivals(self.since.reach, self.until.reach)

    def corrections(self) -> DataFrame | None:
        """Return count corrections for already processed posts, or None if nothing was erased or relabelled."""
        if self.since.reach is None or not self.snapshot.side_folders(
            CORRECTIONS, self.since.revision
        ):
            return None
        return self.snapshot.corrections(self.since.revision).filter(
            F.col("ingest_seq") <= self.since.reach
        )

    def may_hide_expired_posts(self) -> bool:
        """Return whether `arrivals` may be missing posts that were both ingested and expired within this change set."""
        return self.since.reach != self.until.reach and bool(
            self.snapshot.side_folders(EXPIRED, self.since.revision)
        )
