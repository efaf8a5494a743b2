"""The labelling job: read messages as they arrive, label each post and append it to the store."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.messages import fingerprint
from postpulse.operators.arrival import (
    get_min_ingest_seq,
    with_ingest_seq,
    with_line_numbers,
)
from postpulse.operators.messages import decode_posts
from postpulse.operators.scoring import Scorer
from postpulse.schema import SENT_POST_SCHEMA
from postpulse.sources.channels import (
    EARLIEST,
    LATEST,
    MessageSource,
    with_source_metadata,
)
from postpulse.sources.snapshots import BatchOrigin
from postpulse.sources.stores import PostStore
from postpulse.streaming.running import (
    LARGE_STATE_CONF,
    AVAILABLE_NOW_TRIGGER,
    ZERO_INTERVAL_TRIGGER,
    Trigger,
    for_each_batch,
    read_writer_name,
    get_or_create_writer_name,
)

logger = logging.getLogger(__name__)

# Sort keys for arrival order. Only the columns present in a batch are used.
_ARRIVAL_COLUMNS = (
    "log_offset",
    "log_time",
    "log_partition",
    "partition_offset",
    "log_file",
    "log_line",
)


def start_labelling(
    spark: SparkSession,
    source: MessageSource,
    store: PostStore,
    scorer: Scorer,
    checkpoint: str,
    *,
    start: str = LATEST,
    drop_resends: bool = False,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Start labelling messages from `source` and appending them to `store`. Runs until stopped by default.

    `start` controls whether the first run skips existing messages ("latest") or labels them
    ("earliest"). Later runs resume from the checkpoint, so no message is lost or stored twice.
    Jobs for different logs can write to the same store concurrently. With `drop_resends`,
    messages are deduplicated by their raw bytes across the entire history of their log.
    """
    if start not in (EARLIEST, LATEST):
        raise ValueError(f"start must be {EARLIEST!r} or {LATEST!r}, not {start!r}")
    messages = with_source_metadata(
        (
            source.read_stream(spark, start)
            if source.can_seek
            else source.read_stream(spark)
        ),
        source,
    )
    stream = _with_delivery_counts(messages) if drop_resends else messages

    def start_query(
        handler: Callable[[DataFrame, int], None], query_trigger: Trigger
    ) -> StreamingQuery:
        if drop_resends:
            return for_each_batch(
                stream,
                _make_deduplicating_handler(handler),
                checkpoint,
                query_trigger,
                LARGE_STATE_CONF,
            )
        return for_each_batch(stream, handler, checkpoint, query_trigger)

    if (
        start == LATEST
        and not source.can_seek
        and read_writer_name(spark, checkpoint) is None
    ):
        # A file source cannot seek to "latest", so run a no-op handler to checkpoint past the backlog.
        start_query(
            lambda batch, batch_id: None, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()
    writer = get_or_create_writer_name(spark, checkpoint)
    return start_query(
        lambda batch, batch_id: label_batch(
            batch, BatchOrigin(writer, batch_id), store, scorer
        ),
        trigger,
    )


def label_batch(
    messages: DataFrame, origin: BatchOrigin, store: PostStore, scorer: Scorer
) -> int:
    """Decode, label and store a batch of messages. Return the number of posts added; an empty batch writes nothing."""
    posts = scorer.label(decode_posts(with_ingest_seq(messages), SENT_POST_SCHEMA))
    n_posts = store.append(posts, origin, get_min_ingest_seq(messages))
    if n_posts:
        logger.info("batch %d: %d posts saved", origin.batch, n_posts)
    return n_posts


def _with_delivery_counts(messages: DataFrame) -> DataFrame:
    """Union the messages with one row per distinct payload, holding its cumulative delivery count.

    `dropDuplicates` would keep an arbitrary copy and shuffle all copies to one task. A count is partially
    aggregated before the shuffle, and its state is only a fingerprint and a counter per message.
    """
    fingerprinted = messages.withColumn("content", fingerprint("value"))
    counts = fingerprinted.groupBy("content").agg(F.count("*").alias("deliveries"))
    return fingerprinted.unionByName(counts, allowMissingColumns=True)


def _make_deduplicating_handler(
    handler: Callable[[DataFrame, int], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap `handler` so it only receives the earliest copy of each message not seen in a previous batch."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = with_line_numbers(batch) if "log_file" in batch.columns else batch
        sortable_message = F.struct(
            *(name for name in _ARRIVAL_COLUMNS if name in batch.columns),
            "log_name",
            "value",
        )
        message = F.when(F.col("deliveries").isNull(), sortable_message)
        deduplicated = batch.groupBy("content").agg(
            F.min(message).alias("message"),
            (F.count(message) == F.max("deliveries")).alias("is_new"),
        )
        new_messages = deduplicated.filter("is_new").select("message.*").persist()
        try:
            # Consume the whole batch so its state is committed, even if the store already has these posts.
            new_messages.count()
            handler(new_messages, batch_id)
        finally:
            new_messages.unpersist()

    return process_batch
