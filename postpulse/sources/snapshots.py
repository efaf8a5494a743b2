"""Point-in-time snapshots of a folder store, which has the following layout.

    batch_id=7/                  an appended batch and its manifest
    _revision-2/part=000000/     posts rewritten by compaction, expiry, relabelling or erasure
    _revision-2/notes/           the manifest of the last batch the revision covers, and the active folders up to it
    _revision-2/expired/         daily counts of the posts the revision expired
    _revision-2/corrections/     count corrections for downstream tables that had already counted the posts
    _barred/3-<name>/            version 3 of the blocklist, which stores hashes of the blocked authors

A snapshot consists of the folders listed by the latest revision plus all later batches. Spark's readers ignore
names that start with an underscore.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property
from itertools import islice, takewhile
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.functions.times import is_valid_time
from postpulse.operators.recent import newest, with_numeric_time
from postpulse.schema import (
    STORED_POST_SCHEMA,
    POST_WITH_LINEAGE_SCHEMA,
    conform_to_schema,
    require_columns,
)
from postpulse.sources import files

BATCH_COLUMN = "batch_id"
BATCH_PREFIX = f"{BATCH_COLUMN}="
REVISION_PREFIX = "_revision-"
BLOCKLIST_FOLDER = "_barred"
BATCH_MANIFEST_FILE = "_receipt.json"
NOTES = "notes"
EXPIRED = "expired"
CORRECTIONS = "corrections"

DAILY_COUNTS_SCHEMA = "day DATE, topic STRING, sentiment STRING, n_posts BIGINT"
COUNT_CORRECTIONS_SCHEMA = "ingest_seq BIGINT, topic STRING, timestamp DOUBLE, sentiment STRING, n_posts BIGINT"

_INITIAL_FOLDER_COUNT = 4


class BatchOrigin(NamedTuple):
    """Identifies a batch by the job that wrote it and that job's monotonically increasing batch number."""

    writer: str
    batch: int


class Receipt(NamedTuple):
    """A batch manifest, recording the store's state after the batch.

    `reach` is the high-water mark of `ingest_seq`, `writers` maps each writer to its last batch number, and `barred`
    is the active blocklist. Every batch and revision carries this state forward, so it survives folder deletion.
    """

    batch_id: int
    reach: int | None
    writers: Mapping[str, int]
    barred: str | None = None

    def covers(self, origin: BatchOrigin | None) -> bool:
        return origin is not None and origin.batch <= self.writers.get(
            origin.writer, origin.batch - 1
        )

    def followed_by(
        self, origin: BatchOrigin | None, high_water_mark: int | None
    ) -> "Receipt":
        return Receipt(
            self.batch_id + 1,
            high_water_mark,
            {**self.writers, **dict([origin] if origin else [])},
            self.barred,
        )


class FolderStats(NamedTuple):
    """A folder's path relative to the store, with its highest `ingest_seq`, earliest valid timestamp and size."""

    folder: str
    reach: int
    earliest: float | None
    n_bytes: int


def get_blocklist_version(blocklist_path: str | None) -> int:
    """Return the version number of a blocklist, or 0 if there is none."""
    return (
        int(blocklist_path.removeprefix(f"{BLOCKLIST_FOLDER}/").partition("-")[0])
        if blocklist_path
        else 0
    )


def _extract_folder(path_column: str) -> Column:
    return F.regexp_extract(
        path_column, rf"/((?:{REVISION_PREFIX}\d+/)?[^/]+)/[^/]+$", 1
    )


def find_source_folders(posts: DataFrame) -> list[str]:
    """Return the distinct folders containing `posts`, which must come from `Snapshot.located`."""
    return [
        folder
        for (folder,) in posts.select("file")
        .distinct()
        .select(_extract_folder("file"))
        .distinct()
        .collect()
    ]


def collect_folder_stats(posts: DataFrame) -> list[FolderStats]:
    """Return stats for each source folder of `posts`, in ingestion order. Collects only one row per folder."""
    file_stats = posts.groupBy("_metadata.file_path", "_metadata.file_size").agg(
        F.max("ingest_seq").alias("reach"),
        F.min(F.when(is_valid_time(), F.col("timestamp"))).alias("earliest"),
    )
    folder_stats = file_stats.groupBy(_extract_folder("file_path")).agg(
        F.max("reach"), F.min("earliest"), F.sum("file_size")
    )
    return sorted(
        (FolderStats(*row) for row in folder_stats.collect()),
        key=lambda part: part.reach,
    )


class Snapshot:
    """A point-in-time view of a store, based on a single folder listing and unaffected by later writes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self._path = spark, path
        names = files.list_entry_names(spark, path)
        self._batch_ids, self._revisions = (
            sorted(
                int(name.removeprefix(prefix))
                for name in names
                if name.startswith(prefix)
            )
            for prefix in (BATCH_PREFIX, REVISION_PREFIX)
        )
        self.revision = max(self._revisions, default=0)
        self.is_plain_table = not (self._batch_ids or self._revisions) and any(
            name[0] not in "_." for name in names
        )
        metadata = (
            self._note("receipt")
            if self.revision
            else {"receipt": (-1, None, {}), "expired_before": None}
        )
        self._revised = Receipt(*metadata["receipt"])
        self.last_batch_id = max([self._revised.batch_id, *self._batch_ids[-1:]])
        self.expired_before: float | None = metadata["expired_before"]

    @cached_property
    def receipt(self) -> Receipt:
        """The latest batch manifest. Externally written batches have none and are scanned for their high-water mark."""
        latest_manifest = self._revised
        external_folders = []
        for folder, manifest in self._batches_from_newest():
            if manifest:
                latest_manifest = manifest
                break
            external_folders.append(folder)
        max_seqs = [latest_manifest.reach]
        if external_folders or self.is_plain_table:
            max_seqs += (
                (
                    self.read_folders(external_folders)
                    if external_folders
                    else self.read()
                )
                .agg(F.max("ingest_seq"))
                .first()
            )
        high_water_mark = max(
            (seq for seq in max_seqs if seq is not None), default=None
        )
        return latest_manifest._replace(
            batch_id=self.last_batch_id, reach=high_water_mark
        )

    @cached_property
    def parts(self) -> list[FolderStats]:
        """Stats for each active, non-empty folder."""
        self.require_batches()
        return [
            *self._revised_parts,
            *(
                collect_folder_stats(self.read_folders(self._tail))
                if self._tail
                else []
            ),
        ]

    def require_batches(self) -> None:
        """Raise ValueError for a plain table, which can be read as a store but not modified."""
        if self.is_plain_table:
            raise ValueError(
                f"{self._path} is not laid out in {BATCH_PREFIX}<n> folders"
            )

    def read(self, schema: StructType = STORED_POST_SCHEMA) -> DataFrame:
        """Read all posts. `schema` may extend `STORED_POST_SCHEMA` with columns from `POST_WITH_LINEAGE_SCHEMA`."""
        if self.is_plain_table:
            return self._read_plain_table(schema)
        return self.read_folders(
            [*(part.folder for part in self._revised_parts), *self._tail], schema
        )

    def located(self) -> DataFrame:
        """Read all posts with `POST_WITH_LINEAGE_SCHEMA` plus their source `file`, for jobs that rewrite posts."""
        self.require_batches()
        return self.read(POST_WITH_LINEAGE_SCHEMA).withColumn(
            "file", F.col("_metadata.file_path")
        )

    def read_folders(
        self,
        folders: Iterable[str],
        schema: StructType | str = POST_WITH_LINEAGE_SCHEMA,
    ) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self._path}/{folder}" for folder in folders)
        )

    def newest(self, n: int | None) -> DataFrame:
        """Return the `n` most recently ingested posts, scanning only recent folders, or all posts if `n` is None."""
        folder_iter, candidates = self._folders_from_newest(), []
        while n is not None:
            target_count = max(_INITIAL_FOLDER_COUNT + 1, 4 * len(candidates))
            candidates += islice(folder_iter, target_count - len(candidates))
            if len(candidates) < target_count or candidates[-1][1] is None:
                break
            posts = self.read_folders(
                (folder for folder, _ in candidates[:-1]), STORED_POST_SCHEMA
            )
            if posts.filter(F.col("ingest_seq") > candidates[-1][1]).count() >= n:
                return newest(posts, n)
        return newest(self.read(), n)

    def arrivals(self, after_seq: int | None, up_to_seq: int | None) -> DataFrame:
        """Return posts with `after_seq < ingest_seq <= up_to_seq`. None is the high-water mark of an empty store."""
        if after_seq is None or self.is_plain_table:
            posts = self.read()
        else:
            include_revised = (
                self._revised.reach is not None and after_seq < self._revised.reach
            )
            newer_folders = takewhile(
                lambda entry: entry[1] is None or entry[1] > after_seq,
                self._folders_from_newest(include_revised),
            )
            posts = self.read_folders(
                (folder for folder, _ in newer_folders), STORED_POST_SCHEMA
            )
        posts = posts.filter(F.col("ingest_seq") <= F.lit(up_to_seq))
        return (
            posts
            if after_seq is None
            else posts.filter(F.col("ingest_seq") > after_seq)
        )

    def expired(self) -> DataFrame:
        """Return daily counts of expired posts (`DAILY_COUNTS_SCHEMA`), with one row per key per expiry run."""
        return self.read_folders(self.side_folders(EXPIRED, 0), DAILY_COUNTS_SCHEMA)

    def corrections(self, after_revision: int) -> DataFrame:
        """Return count corrections from later revisions: -1 per erased post, and a -1/+1 pair per relabelled post."""
        return self.read_folders(
            self.side_folders(CORRECTIONS, after_revision), COUNT_CORRECTIONS_SCHEMA
        )

    def side_folders(self, table_name: str, after_revision: int) -> list[str]:
        """Return the `EXPIRED` or `CORRECTIONS` folders written by revisions later than `after_revision`."""
        folders = (
            f"{REVISION_PREFIX}{number}/{table_name}"
            for number in self._revisions
            if number > after_revision
        )
        return [
            folder
            for folder in folders
            if files.exists(self.spark, f"{self._path}/{folder}")
        ]

    def folders_before(self, cutoff_seconds: float) -> list[str]:
        """Return the active folders containing a post with a valid timestamp earlier than `cutoff_seconds`."""
        return [
            part.folder
            for part in self.parts
            if part.earliest is not None and part.earliest < cutoff_seconds
        ]

    def superseded_folders(self) -> list[str]:
        """Return the folders not needed by any reader, writer or downstream consumer that starts from now on."""
        retained = {part.folder for part in self._revised_parts}
        folders = [
            f"{BATCH_PREFIX}{batch_id}"
            for batch_id in self._batch_ids
            if batch_id <= self._revised.batch_id
        ]
        for revision in (
            f"{REVISION_PREFIX}{number}" for number in self._revisions[:-1]
        ):
            retained |= {f"{revision}/{EXPIRED}", f"{revision}/{CORRECTIONS}"}
            names = files.list_entry_names(self.spark, f"{self._path}/{revision}")
            subfolders = [
                f"{revision}/{name}" for name in sorted(names) if name[0] not in "_."
            ]
            folders += [revision] if retained.isdisjoint(subfolders) else subfolders
        if active_blocklist := self.receipt.barred:
            retained.add(active_blocklist)
            blocklists = files.list_entry_names(
                self.spark, f"{self._path}/{BLOCKLIST_FOLDER}"
            )
            folders += [
                f"{BLOCKLIST_FOLDER}/{name}"
                for name in sorted(blocklists)
                if get_blocklist_version(name)
                <= get_blocklist_version(active_blocklist)
            ]
        return [
            f"{self._path}/{folder}" for folder in folders if folder not in retained
        ]

    @cached_property
    def _revised_parts(self) -> list[FolderStats]:
        return (
            [FolderStats(*part) for part in self._note("parts")]
            if self.revision
            else []
        )

    @cached_property
    def _tail(self) -> list[str]:
        """The batch folders appended since the latest revision, excluding incomplete writes by external tools."""
        hidden_entries = defaultdict(list)
        for folder, name in files.glob_entries(
            self.spark, self._path, f"{BATCH_PREFIX}*/_*"
        ):
            hidden_entries[folder].append(name)
        newer_folders = (
            f"{BATCH_PREFIX}{batch_id}"
            for batch_id in self._batch_ids
            if batch_id > self._revised.batch_id
        )
        return [
            folder
            for folder in newer_folders
            if not files.is_write_incomplete(hidden_entries[folder])
        ]

    def _batches_from_newest(self) -> Iterator[tuple[str, Receipt | None]]:
        for batch_id in takewhile(
            lambda number: number > self._revised.batch_id, reversed(self._batch_ids)
        ):
            folder = f"{BATCH_PREFIX}{batch_id}"
            names = files.list_entry_names(self.spark, f"{self._path}/{folder}")
            if not files.is_write_incomplete(names):
                yield folder, (
                    Receipt(*self._json(f"{folder}/{BATCH_MANIFEST_FILE}"))
                    if BATCH_MANIFEST_FILE in names
                    else None
                )

    def _folders_from_newest(
        self, include_revised: bool = True
    ) -> Iterator[tuple[str, int | None]]:
        """Yield each active folder with an upper bound, if known, on `ingest_seq` in it and all older folders."""
        for folder, manifest in self._batches_from_newest():
            yield folder, manifest and manifest.reach
        if include_revised:
            yield from (
                (part.folder, part.reach) for part in reversed(self._revised_parts)
            )

    def _read_plain_table(self, schema: StructType) -> DataFrame:
        """Read a plain table. `timestamp` is the only optional `STORED_POST_SCHEMA` column, and may be a string."""
        try:
            df = self.spark.read.parquet(self._path)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return self.read_folders([], schema)
        require_columns(df, "ingest_seq", "text", "topic", "sentiment")
        return conform_to_schema(with_numeric_time(df), schema).drop(
            *{"timestamp"} - set(df.columns)
        )

    def _note(self, name: str):
        return self._json(f"{REVISION_PREFIX}{self.revision}/{NOTES}/{name}.json")

    def _json(self, path: str):
        return json.loads(files.read_text(self.spark, f"{self._path}/{path}"))
