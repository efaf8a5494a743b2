"""Helpers for starting streaming queries with the required trigger and Spark configuration."""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postpulse.schema import require_columns
from postpulse.sources import files
from postpulse.sources.snapshots import Snapshot
from postpulse.sources.stores import StoreStream, PostStream

# The keyword argument of `DataStreamWriter.trigger`, as a mapping.
Trigger = Mapping[str, Any]

AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
ZERO_INTERVAL_TRIGGER: Trigger = {"processingTime": "0 seconds"}

# For state that grows with the number of posts: RocksDB keeps it on executor disks and checkpoints only the changelog.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_WRITER_PREFIX = "writer-"

# On a local file system, Spark's default checkpoint file manager spawns several processes per committed file.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def every(seconds: float) -> Trigger:
    """Return a processing-time trigger that starts a micro-batch at the given interval if there is new data."""
    return {"processingTime": f"{round(seconds * 1000)} milliseconds"}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: Trigger,
    default_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query. `default_conf` applies to this query only, and existing session settings take precedence.

    Streaming shuffles are not resized at runtime, so they default to one partition per core.
    """
    query_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        **(_LOCAL_CHECKPOINT_CONF if files.is_local(spark, checkpoint) else {}),
        **(default_conf or {}),
    }
    applied_conf = {
        key: value
        for key, value in query_conf.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in applied_conf.items():
            spark.conf.set(key, value)
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    finally:
        for key in applied_conf:
            spark.conf.unset(key)


def for_each_batch(
    stream: PostStream,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger,
    default_conf: Mapping[str, str] | None = None,
    columns: Sequence[str] = (),
) -> StreamingQuery:
    """Call `handler` with each micro-batch, projected to `columns` if given, and its batch ID.

    An error in the handler stops the query. After a crash, the last batch is replayed with the same ID.
    """
    if isinstance(stream, StoreStream):

        def on_notification(notifications: DataFrame, batch_id: int) -> None:
            posts = _read_new_posts(
                notifications.sparkSession, stream, checkpoint, batch_id
            )
            handler(posts.select(*columns or posts.columns), batch_id)

        return for_each_batch(
            stream.notices, on_notification, checkpoint, trigger, default_conf
        )
    require_columns(stream, *columns)
    writer = (
        (stream.select(*columns) if columns else stream)
        .writeStream.outputMode("update")
        .foreachBatch(handler)
    )
    return start(stream.sparkSession, writer, checkpoint, trigger, default_conf)


def for_each_snapshot(
    stream: StoreStream,
    handler: Callable[[Snapshot], object],
    checkpoint: str,
    trigger: Trigger,
    default_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Call `handler` with a snapshot whenever the store changes, for jobs whose table tracks its own progress."""

    def on_notification(notifications: DataFrame, batch_id: int) -> None:
        handler(stream.store.snapshot(notifications.sparkSession))

    return for_each_batch(
        stream.notices, on_notification, checkpoint, trigger, default_conf
    )


def _read_new_posts(
    spark: SparkSession, stream: StoreStream, checkpoint: str, batch_id: int
) -> DataFrame:
    """Read posts stored since the last batch, saving the high-water mark first so a replay reads the same posts."""
    snapshot = stream.store.snapshot(spark)
    previous_path, current_path = (
        f"{checkpoint}/reach-{batch % 2}" for batch in (batch_id - 1, batch_id)
    )
    previous_high_water_mark = (
        json.loads(files.read_text(spark, previous_path))["reach"] if batch_id else None
    )
    # The file is empty if the job crashed while writing it.
    progress = json.loads(
        files.exists(spark, current_path)
        and files.read_text(spark, current_path)
        or "{}"
    )
    if progress.get("batch_id") != batch_id:
        progress = {"batch_id": batch_id, "reach": snapshot.receipt.reach}
        files.write_text(spark, current_path, json.dumps(progress))
    return snapshot.arrivals(previous_high_water_mark, progress["reach"])


def read_writer_name(spark: SparkSession, checkpoint: str) -> str | None:
    """Return the name that `get_or_create_writer_name` assigned to this checkpoint's job, if any."""
    marker_files = [
        name
        for name in files.list_entry_names(spark, checkpoint)
        if name.startswith(_WRITER_PREFIX)
    ]
    return marker_files[0].removeprefix(_WRITER_PREFIX) if marker_files else None


def get_or_create_writer_name(spark: SparkSession, checkpoint: str) -> str:
    """Return a persistent name that identifies this checkpoint's job to sinks, as every job's batch IDs start at 0."""
    writer_name = read_writer_name(spark, checkpoint)
    if writer_name is None:
        writer_name = uuid.uuid4().hex
        files.touch(spark, f"{checkpoint}/{_WRITER_PREFIX}{writer_name}")
    return writer_name
