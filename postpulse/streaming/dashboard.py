"""Streaming jobs that maintain tables over the latest posts: the dashboard, a feed, and per-topic KPIs.

Structured Streaming has no count-based windows, so each job persists its window as a table, unions it
with each batch and keeps the latest posts. History is never rescanned, and batches may arrive in any
order. The dashboard for a Parquet store needs no such table because it reads the window from the store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.ratios import COUNT_COLUMNS, label_percentages
from postpulse.functions.times import is_valid_time
from postpulse.jobs.counts import read_daily_counts, sum_counts, update_daily_counts
from postpulse.jobs.dashboard import (
    new_refresh,
    publish_window,
    read_panels,
    write_panels,
)
from postpulse.operators.arrival import has_global_offsets, with_ingest_seq
from postpulse.operators.dashboard import PANELS
from postpulse.operators.messages import decode_posts
from postpulse.operators.metrics import drop_null_topic
from postpulse.operators.ordering import top_k_per_group
from postpulse.operators.recent import FEED_POSTS, WINDOW_POSTS, latest_posts, newest
from postpulse.operators.scoring import Scorer, get_label_source_column
from postpulse.schema import NEGATIVE, NEUTRAL, POSITIVE
from postpulse.session import scratch_tables
from postpulse.sources.changes import ChangeSet
from postpulse.sources.keyed import KeyedTable
from postpulse.sources.snapshots import Snapshot
from postpulse.sources.stores import StoreStream, ParquetStore, PostStream
from postpulse.sources.tables import create_overwrite_writer, replace_table
from postpulse.streaming.running import (
    Trigger,
    every,
    for_each_batch,
    for_each_snapshot,
    get_or_create_writer_name,
)

REFRESH_SECONDS = 3

_TOPIC_KPIS_SCHEMA = "topic STRING, newest_seq BIGINT, n_posts BIGINT, pos_pct DOUBLE, neg_pct DOUBLE, neu_pct DOUBLE"
_TOPIC_WINDOW_SCHEMA = "posts ARRAY<STRUCT<ingest_seq: BIGINT, counted_as: STRING>>"


def advance_window(
    batch: DataFrame, batch_id: int, checkpoint: str, n: int, from_zero: bool = False
) -> DataFrame:
    """Return the latest `n` posts up to and including this batch, and persist them in the checkpoint folder.

    Batches alternate between two folders, so a batch never overwrites the window it reads and can be replayed
    safely. Set `from_zero` if `ingest_seq` restarts in each batch; it is then offset past all earlier batches.
    """
    spark = batch.sparkSession
    previous_path, current_path = (
        f"{checkpoint}/window-{number % 2}" for number in (batch_id - 1, batch_id)
    )
    previous_window = spark.read.schema(batch.schema).parquet(
        *([previous_path] if batch_id else [])
    )
    if from_zero:
        max_seq = previous_window.agg(F.max("ingest_seq")).first()[0] or 0
        batch = batch.withColumn("ingest_seq", F.col("ingest_seq") + max_seq + 1)
    create_overwrite_writer(newest(batch.union(previous_window), n)).parquet(
        current_path
    )
    return spark.read.schema(batch.schema).parquet(current_path).coalesce(1)


def start_dashboard(
    posts: PostStream,
    output: str,
    checkpoint: str,
    *,
    n: int = WINDOW_POSTS,
    trigger: Trigger = every(REFRESH_SECONDS),
) -> StreamingQuery:
    """Publish a full dashboard refresh under `output` whenever stored posts arrive, until stopped."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with new_refresh(batch.sparkSession, output) as folder:
            write_panels(advance_window(batch, batch_id, checkpoint, n), folder)

    return for_each_batch(posts, process_batch, checkpoint, trigger)


def start_store_dashboard(
    spark: SparkSession,
    store: ParquetStore,
    output: str,
    checkpoint: str,
    *,
    n: int = WINDOW_POSTS,
    trigger: Trigger = every(REFRESH_SECONDS),
) -> StreamingQuery:
    """Publish a full dashboard refresh under `output` and update the historical counts whenever the store changes.

    The job can start or resume at any time and counts each post exactly once, whichever folder currently holds it.
    Both the window and the counts reflect erasure and relabelling, and the counts include all expired posts. Only the
    first run scans the whole store.
    """

    def process_batch(notifications: DataFrame, batch_id: int) -> None:
        snapshot = store.snapshot(notifications.sparkSession)
        update_daily_counts(snapshot, f"{output}/history")
        publish_window(snapshot.newest(n), output)

    return for_each_batch(store.notices(spark), process_batch, checkpoint, trigger)


def read_history(spark: SparkSession, output: str) -> DataFrame:
    """Read `n_posts` by topic and label from `start_store_dashboard`, covering all posts with a valid timestamp."""
    return sum_counts(
        read_daily_counts(spark, f"{output}/history"), ["topic", "sentiment"]
    )


def start_feed(
    messages: DataFrame,
    scorer: Scorer,
    output: str,
    checkpoint: str,
    *,
    n: int = WINDOW_POSTS,
    k: int = FEED_POSTS,
    trigger: Trigger = every(REFRESH_SECONDS),
) -> StreamingQuery:
    """Maintain the feed under `output` directly from the message stream, without an intermediate store.

    Only the `k` displayed posts are scored.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        posts = decode_posts(with_ingest_seq(batch)).select(
            "ingest_seq", "text", "topic", "timestamp"
        )
        window = advance_window(
            posts, batch_id, checkpoint, n, from_zero=not has_global_offsets(batch)
        )
        feed = scorer.label(latest_posts(window.withColumn("sentiment", F.lit("")), k))
        with new_refresh(batch.sparkSession, output) as folder:
            replace_table(
                feed.coalesce(1).sortWithinPartitions("position"), f"{folder}/feed"
            )

    return for_each_batch(messages, process_batch, checkpoint, trigger)


def read_feed(spark: SparkSession, output: str) -> DataFrame:
    """Read the feed maintained by `start_feed`."""
    return read_panels(spark, output, {"feed": PANELS["feed"]})["feed"]


def _topic_kpi_table(path: str, writer: str = "") -> KeyedTable:
    return KeyedTable(
        path, f"{_TOPIC_KPIS_SCHEMA}, {_TOPIC_WINDOW_SCHEMA}", ["topic"], writer=writer
    )


def start_topic_kpis(
    posts: PostStream,
    output: str,
    checkpoint: str,
    *,
    scorer: Scorer | None = None,
    n: int = WINDOW_POSTS,
    trigger: Trigger = every(REFRESH_SECONDS),
) -> StreamingQuery:
    """Maintain KPIs over the latest `n` posts of each topic. Only topics with new posts are recomputed.

    A topic's window and KPIs share one row, so they are updated atomically. Unlabelled posts are
    labelled by `scorer`. With a Parquet store and no scorer, a window containing an erased or
    relabelled post is rebuilt from the store, and topics with no remaining posts are deleted.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch, table = drop_null_topic(batch), _topic_kpi_table(
            output, get_or_create_writer_name(batch.sparkSession, checkpoint)
        )
        labelled = _select_window_posts(scorer.label(batch) if scorer else batch)
        windows = table.read(
            batch.sparkSession, before=batch_id, keys=batch.select("topic").distinct()
        )
        table.upsert(
            _with_topic_kpis(_advance_topic_windows(labelled, windows, n)), batch_id
        )

    def process_snapshot(snapshot: Snapshot) -> None:
        _sync_topic_windows(
            snapshot,
            _topic_kpi_table(
                output, get_or_create_writer_name(snapshot.spark, checkpoint)
            ),
            n,
        )

    columns = ["topic", "ingest_seq", "timestamp", get_label_source_column(scorer)]
    # Let Spark limit each topic to n posts before the shuffle. By default it only does so for limits up to 1,000.
    group_limit_conf = {"spark.sql.optimizer.windowGroupLimitThreshold": str(n)}
    if isinstance(posts, StoreStream) and scorer is None:
        return for_each_snapshot(
            posts, process_snapshot, checkpoint, trigger, group_limit_conf
        )
    return for_each_batch(
        posts, process_batch, checkpoint, trigger, group_limit_conf, columns
    )


def read_topic_kpis(spark: SparkSession, output: str) -> DataFrame:
    """Read the KPIs maintained by `start_topic_kpis`. `newest_seq` is each topic's highest `ingest_seq`."""
    return _topic_kpi_table(output).read(spark).drop("posts")


def _select_window_posts(posts: DataFrame) -> DataFrame:
    counted_label = F.when(is_valid_time(), F.col("sentiment")).alias("counted_as")
    return drop_null_topic(posts).select("topic", "ingest_seq", counted_label)


def _sync_topic_windows(snapshot: Snapshot, table: KeyedTable, n: int) -> None:
    """Apply a store's changes to the topic windows. Older posts are only read if a correction affects a window."""
    if not (changes := ChangeSet(snapshot, table)):
        return
    new_posts = _select_window_posts(changes.arrivals())
    corrections = changes.corrections()
    windows = _advance_topic_windows(
        new_posts,
        table.read(snapshot.spark, keys=new_posts.select("topic").distinct()),
        n,
    )
    with scratch_tables(snapshot.spark) as materialize:
        if (
            corrections is not None
            and not (
                stale_topics := materialize(_find_stale_topics(table, corrections))
            ).isEmpty()
        ):
            # Filter to stale topics after limiting each to n posts, because joining first would shuffle the whole store.
            rebuilt_windows = _build_topic_windows(
                _select_window_posts(snapshot.read()), n
            )
            windows = windows.join(stale_topics, "topic", "left_anti").unionByName(
                stale_topics.join(rebuilt_windows, "topic", "left")
            )
        table.upsert(
            _with_topic_kpis(windows),
            changes.version,
            F.col("posts").isNull(),
            changes.progress,
        )


def _find_stale_topics(table: KeyedTable, corrections: DataFrame) -> DataFrame:
    """Return each `topic` whose window starts at or before a corrected post."""
    corrected = (
        drop_null_topic(corrections)
        .groupBy("topic")
        .agg(F.max("ingest_seq").alias("last_corrected"))
    )
    windows = table.read(corrections.sparkSession, keys=corrected.select("topic")).join(
        corrected, "topic"
    )
    return windows.filter(
        F.array_min("posts.ingest_seq") <= F.col("last_corrected")
    ).select("topic")


def _build_topic_windows(posts: DataFrame, n: int) -> DataFrame:
    newest_posts = top_k_per_group(posts, "topic", [F.desc("ingest_seq")], n)
    return newest_posts.groupBy("topic").agg(
        F.collect_list(F.struct("ingest_seq", "counted_as")).alias("posts")
    )


def _advance_topic_windows(batch: DataFrame, windows: DataFrame, n: int) -> DataFrame:
    """Return the updated window for each topic in the batch, as an array of at most `n` posts."""
    return _build_topic_windows(
        batch.unionByName(windows.select("topic", F.inline("posts"))), n
    )


def _with_topic_kpis(windows: DataFrame) -> DataFrame:
    labels = F.array_compact("posts.counted_as")
    label_counts = [
        F.size(labels) - F.size(F.array_remove(labels, label))
        for label in (POSITIVE, NEGATIVE, NEUTRAL)
    ]
    counts = {
        name: count.cast("long")
        for name, count in zip(COUNT_COLUMNS, [F.size(labels), *label_counts])
    }
    return windows.withColumns(counts).select(
        "topic",
        F.array_max("posts.ingest_seq").alias("newest_seq"),
        "n_posts",
        *label_percentages(),
        "posts",
    )
