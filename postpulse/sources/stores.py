"""Stores for labelled posts. Executors write to them directly, and batch writes are idempotent."""

import json
import math
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from itertools import chain, repeat

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.functions.messages import fingerprint
from postpulse.operators.legacy import parse_legacy_posts
from postpulse.operators.lookup import SkewSafeJoin
from postpulse.operators.recent import newest, with_numeric_time
from postpulse.schema import (
    LOG_POSITION_SCHEMA,
    STORED_POST_SCHEMA,
    POST_WITH_LINEAGE_SCHEMA,
    conform_to_schema,
    require_columns,
)
from postpulse.sources import files
from postpulse.sources.snapshots import (
    BLOCKLIST_FOLDER,
    BATCH_PREFIX,
    BATCH_COLUMN,
    BATCH_MANIFEST_FILE,
    CORRECTIONS,
    EXPIRED,
    NOTES,
    REVISION_PREFIX,
    BatchOrigin,
    Receipt,
    Snapshot,
    get_blocklist_version,
    collect_folder_stats,
)
from postpulse.sources.tables import create_overwrite_writer, stream_files

TARGET_FILE_BYTES = 256 << 20

# Sequence numbers a batch leaves free for concurrent writers, on its first attempt and on each retry.
_SEQUENCE_GAPS = (0, 1 << 26, 1 << 31, 1 << 36, 1 << 41)

_SINGLE_PARTITION_PARTITIONER = (
    "com.mongodb.spark.sql.connector.read.partitioner.SinglePartitionPartitioner"
)


def _observe_count(posts: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the posts and an observation that collects their row count and `ingest_seq` range during the write."""
    observation = Observation()
    seq_bounds = (
        F.min("ingest_seq").alias("lowest"),
        F.max("ingest_seq").alias("reach"),
    )
    return (
        posts.observe(observation, F.count("*").alias("n_posts"), *seq_bounds),
        observation,
    )


def _read_blocklist(snapshot: Snapshot) -> DataFrame:
    return snapshot.read_folders(
        filter(None, [snapshot.receipt.barred]), "author_digest BINARY"
    )


@dataclass(frozen=True)
class StoreStream:
    """A Parquet store used as a streaming source, delivering existing and new posts exactly once.

    The `notices` stream only signals that the store has changed. The job tracks an `ingest_seq` high-water mark and
    reads the posts above it from whichever folders currently hold them. It can therefore start, stop and resume at
    any time, even if the store is compacted and vacuumed in between.
    """

    store: "ParquetStore"
    notices: DataFrame


@dataclass(frozen=True)
class ParquetStore:
    """A Parquet store with a global ingestion order across all writers. See `snapshots` for the folder layout.

    Each write is staged in a hidden folder and committed by rename, so it is atomic for batch and streaming readers.
    This requires a file system with atomic folder renames, such as HDFS. Nothing is modified in place or deleted.
    A plain Parquet table with the same columns can also be read as a store.
    """

    path: str

    def snapshot(self, spark: SparkSession) -> Snapshot:
        return Snapshot(spark, self.path)

    def append(
        self,
        posts: DataFrame,
        origin: BatchOrigin | None = None,
        min_seq: int | None = None,
    ) -> int:
        """Append `posts` and return the number added. An empty batch is not committed.

        `ingest_seq` orders the posts within the batch and is offset as needed to exceed every value ever stored.
        Passing its lower bound as `min_seq` saves a scan. A batch whose `origin` is already committed is skipped,
        regardless of age. The `author` column is not stored; it is only used to filter out blocked authors.

        If concurrent writers claim the batch's sequence numbers, the write is retried above a gap. The other writers
        continue within that gap, so a slow writer is not starved on a busy store.
        """
        require_columns(posts, *STORED_POST_SCHEMA.fieldNames())
        for gap in chain(_SEQUENCE_GAPS, repeat(_SEQUENCE_GAPS[-1])):
            snapshot = self.snapshot(posts.sparkSession)
            seq_offset = 0
            if snapshot.receipt.covers(origin):
                return 0
            if snapshot.receipt.reach is not None:
                if min_seq is None:
                    min_seq = posts.agg(F.min("ingest_seq")).first()[0] or 0
                seq_offset = max(0, snapshot.receipt.reach + 1 + gap - min_seq)
            sequenced = posts.withColumn(
                "ingest_seq", F.col("ingest_seq").cast("long") + seq_offset
            )
            if (
                n_posts := self._try_to_append(snapshot, sequenced, origin)
            ) is not None:
                return n_posts

    def read(
        self, spark: SparkSession, schema: StructType = STORED_POST_SCHEMA
    ) -> DataFrame:
        """Read all posts. A new store is empty.

        `schema` may extend `STORED_POST_SCHEMA` with columns from `POST_WITH_LINEAGE_SCHEMA`.
        """
        return self.snapshot(spark).read(schema)

    def read_newest(self, spark: SparkSession, n: int | None) -> DataFrame:
        """Read the latest `n` posts, scanning only the most recent folders, or all posts if `n` is None."""
        return self.snapshot(spark).newest(n)

    def read_stream(self, spark: SparkSession) -> "PostStream":
        """Stream existing and new posts exactly once, as input for the jobs in `postpulse.streaming`."""
        return (
            self.notices(spark)
            if self.snapshot(spark).is_plain_table
            else StoreStream(self, self.notices(spark))
        )

    def notices(self, spark: SparkSession) -> DataFrame:
        """Return a notification stream that produces a micro-batch whenever the store changes."""
        if self.snapshot(spark).is_plain_table:
            return stream_files(spark, self.path, "parquet", STORED_POST_SCHEMA)
        return spark.readStream.text(
            f"{files.escape_glob(self.path)}/{{{BATCH_PREFIX}*,{REVISION_PREFIX}*/{NOTES}}}"
        )

    def superseded_folders(self, spark: SparkSession) -> list[str]:
        """List the folders that are safe to delete once in-flight reads have finished."""
        return self.snapshot(spark).superseded_folders()

    def revise(
        self,
        snapshot: Snapshot,
        folders: Collection[str],
        posts: DataFrame,
        *,
        corrections: DataFrame | None = None,
        expired: DataFrame | None = None,
        expired_before: float | None = None,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        """Replace `folders` of a snapshot with `posts`, sorted by `ingest_seq` into files of about `file_bytes`.

        The posts and any side tables are committed atomically. Other folders and concurrently appended batches are
        unaffected. If another job has revised the store since the snapshot, this fails without changing anything.
        """
        replaced_folders = set(folders)
        revision = f"{REVISION_PREFIX}{snapshot.revision + 1}"
        retained_parts = [
            part for part in snapshot.parts if part.folder not in replaced_folders
        ]
        n_files = math.ceil(
            sum(
                part.n_bytes
                for part in snapshot.parts
                if part.folder in replaced_folders
            )
            / file_bytes
        )
        range_partitioned = conform_to_schema(
            posts, POST_WITH_LINEAGE_SCHEMA
        ).repartitionByRange(max(n_files, 1), "ingest_seq")
        with_part_id = range_partitioned.withColumn(
            "part", F.format_string("%06d", F.spark_partition_id())
        )
        cutoffs = [
            cutoff
            for cutoff in (snapshot.expired_before, expired_before)
            if cutoff is not None
        ]
        with files.appearing_as(snapshot.spark, f"{self.path}/{revision}") as staging:
            with_part_id.sortWithinPartitions("part", "ingest_seq").write.partitionBy(
                "part"
            ).parquet(staging)
            new_parts = collect_folder_stats(
                snapshot.spark.read.schema(STORED_POST_SCHEMA).parquet(staging)
            )
            for name, table in ((CORRECTIONS, corrections), (EXPIRED, expired)):
                if table is not None:
                    table.hint("rebalance").write.parquet(f"{staging}/{name}")
            parts = [
                *retained_parts,
                *(
                    part._replace(folder=f"{revision}/{part.folder}")
                    for part in new_parts
                ),
            ]
            metadata = {
                "parts": sorted(parts, key=lambda part: part.reach),
                "receipt": {
                    "receipt": snapshot.receipt,
                    "expired_before": max(cutoffs, default=None),
                },
            }
            for name, content in metadata.items():
                files.write_text(
                    snapshot.spark,
                    f"{staging}/{NOTES}/{name}.json",
                    json.dumps(content),
                )
            if self.snapshot(snapshot.spark).revision != snapshot.revision:
                raise FileExistsError(f"another job has revised {self.path} meanwhile")

    def bar(self, authors: DataFrame) -> None:
        """Block further posts from each `author`, including those in in-flight batches. Only digests are stored.

        The new blocklist takes effect by committing an empty batch. In-flight batches that used the old one are retried.
        """
        require_columns(authors, "author")
        digests = authors.select(fingerprint("author").alias("author_digest")).dropna()
        while not self._try_to_bar(self.snapshot(authors.sparkSession), digests):
            continue

    def with_barred(self, snapshot: Snapshot, posts: DataFrame) -> DataFrame:
        """Add an `is_barred` column that is true when a post's `author` exactly matches a blocklist entry."""
        if snapshot.receipt.barred is None:
            return posts.withColumn("is_barred", F.lit(False))
        keyed_posts = posts.withColumn("author_digest", fingerprint("author"))
        blocklist = _read_blocklist(snapshot).withColumn("mark", F.lit(True))
        # Digests do not compress, so their size on disk is a good basis for estimating their size in memory.
        blocklist_bytes = 2 * files.size(
            snapshot.spark, f"{self.path}/{snapshot.receipt.barred}"
        )
        joined = SkewSafeJoin(
            keyed_posts, blocklist, "author_digest", table_bytes=blocklist_bytes
        )(keyed_posts, blocklist, "left")
        return joined.withColumn("is_barred", F.col("mark").isNotNull()).drop(
            "author_digest", "mark"
        )

    def _try_to_append(
        self, snapshot: Snapshot, posts: DataFrame, origin: BatchOrigin | None
    ) -> int | None:
        """Attempt one append. Return the number of posts added, or None if a conflicting commit requires a retry."""
        snapshot.require_batches()
        if "author" in posts.columns:
            posts = self.with_barred(snapshot, posts).filter(~F.col("is_barred"))
        observed_posts, observation = _observe_count(
            conform_to_schema(posts, POST_WITH_LINEAGE_SCHEMA)
        )

        def build_receipt(previous: Receipt) -> Receipt | None:
            is_in_order = (
                previous.reach is None or previous.reach < observation.get["lowest"]
            )
            can_commit = (
                is_in_order
                and previous.barred == snapshot.receipt.barred
                and not previous.covers(origin)
            )
            return (
                previous.followed_by(origin, observation.get["reach"])
                if can_commit
                else None
            )

        with files.staging_folder(snapshot.spark, self.path) as staging:
            create_overwrite_writer(observed_posts).parquet(staging)
            n_posts = observation.get["n_posts"]
            return (
                n_posts
                if not n_posts or self._commit(snapshot.spark, staging, build_receipt)
                else None
            )

    def _try_to_bar(self, snapshot: Snapshot, digests: DataFrame) -> bool:
        snapshot.require_batches()
        blocklist_path = f"{BLOCKLIST_FOLDER}/{get_blocklist_version(snapshot.receipt.barred) + 1}-{uuid.uuid4().hex}"
        digests.union(_read_blocklist(snapshot)).distinct().write.parquet(
            f"{self.path}/{blocklist_path}"
        )

        def build_receipt(previous: Receipt) -> Receipt | None:
            blocklist_unchanged = previous.barred == snapshot.receipt.barred
            return (
                previous.followed_by(None, previous.reach)._replace(
                    barred=blocklist_path
                )
                if blocklist_unchanged
                else None
            )

        with files.staging_folder(snapshot.spark, self.path) as staging:
            files.touch(snapshot.spark, f"{staging}/{files.SUCCESS_MARKER}")
            return self._commit(snapshot.spark, staging, build_receipt)

    def _commit(
        self,
        spark: SparkSession,
        staging: str,
        build_receipt: Callable[[Receipt], Receipt | None],
    ) -> bool:
        """Commit a staging folder as the next batch. Return False if `build_receipt` signals a conflict with None.

        `build_receipt` derives the new receipt from the latest one. All writers compete for the same next batch ID,
        so the receipts form a linear history.
        """
        while receipt := build_receipt(self.snapshot(spark).receipt):
            files.write_text(
                spark, f"{staging}/{BATCH_MANIFEST_FILE}", json.dumps(receipt)
            )
            if files.publish(
                spark, staging, f"{self.path}/{BATCH_PREFIX}{receipt.batch_id}"
            ):
                return True
        return False


@dataclass(frozen=True)
class ExportedStore:
    """A raw or merged Parquet export of a legacy store. The string `store_id` defines the ingestion order."""

    path: str

    def read_newest(self, spark: SparkSession, n: int | None) -> DataFrame:
        """Read the `n` posts with the highest IDs (all if `n` is None), deduplicated and with numeric timestamps."""
        export = spark.read.parquet(self.path).select(
            "store_id", "text", "topic", "timestamp", "sentiment"
        )
        if n is not None:
            # Compute a lower bound from the IDs alone, so the scan of the text column can skip older row groups.
            latest_ids = (
                export.select("store_id")
                .distinct()
                .orderBy(F.desc("store_id"))
                .limit(n)
            )
            export = export.filter(
                F.col("store_id") >= latest_ids.agg(F.min("store_id")).scalar()
            )
        return parse_legacy_posts(export).withColumnRenamed("store_id", "ingest_seq")


@dataclass(frozen=True)
class DocumentStore:
    """A store backed by a MongoDB collection. Requires MongoDB Spark connector 10, which receives `options`.

    The database assigns each post's `_id`. Writes are upserts keyed on `writer`, `log_partition` and `log_offset`,
    or on `writer`, `batch_id` and `ingest_seq` for a log without offsets. Task retries and batch replays are therefore
    idempotent, and jobs cannot overwrite each other's posts. Create an index on the key fields.
    """

    uri: str
    database: str
    collection: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "mongodb"

    def append(
        self,
        posts: DataFrame,
        origin: BatchOrigin | None = None,
        min_seq: int | None = None,
    ) -> int:
        """Upsert a batch and return its post count. `min_seq` is ignored because the database orders the posts."""
        writer, batch_id = origin or ("", 0)
        columns = [
            name
            for name in (
                *STORED_POST_SCHEMA.fieldNames(),
                *LOG_POSITION_SCHEMA.fieldNames(),
            )
            if name in posts.columns
        ]
        origin_columns = F.lit(writer).alias("writer"), F.lit(batch_id).alias(
            BATCH_COLUMN
        )
        observed_posts, observation = _observe_count(
            posts.select(*columns, *origin_columns)
        )
        position_columns = [
            name for name in ("log_partition", "log_offset") if name in columns
        ]
        upsert_key = ",".join(
            ["writer", *(position_columns or [BATCH_COLUMN, "ingest_seq"])]
        )
        self._connect(observed_posts.write).options(
            operationType="replace", idFieldList=upsert_key
        ).mode("append").save()
        return observation.get["n_posts"]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all posts, using `_id` as `ingest_seq` so that posts from other writers are ordered too."""
        return self._posts(spark, {})

    def read_newest(self, spark: SparkSession, n: int | None) -> DataFrame:
        """Read the latest `n` posts using the database's `_id` index, or all posts if `n` is None."""
        if n is None:
            return self.read(spark)
        pipeline = json.dumps([{"$sort": {"_id": -1}}, {"$limit": n}])
        return newest(
            self._posts(
                spark,
                {
                    "aggregation.pipeline": pipeline,
                    "partitioner": _SINGLE_PARTITION_PARTITIONER,
                },
            ),
            n,
        )

    def _posts(self, spark: SparkSession, read_options: Mapping[str, str]) -> DataFrame:
        # Read the timestamp as a string, so a value of the wrong type becomes null instead of failing the read.
        schema = (
            "_id STRING, text STRING, topic STRING, timestamp STRING, sentiment STRING"
        )
        documents = (
            self._connect(spark.read)
            .options(outputExtendedJson="relaxed", **read_options)
            .schema(schema)
            .load()
        )
        return with_numeric_time(documents.withColumnRenamed("_id", "ingest_seq"))

    def _connect(self, reader_or_writer):
        connection_options = {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.collection,
        }
        return reader_or_writer.format(self.connector).options(
            **{**connection_options, **self.options}
        )


PostStore = ParquetStore | DocumentStore
PostStream = DataFrame | StoreStream
