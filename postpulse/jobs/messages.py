"""Batch jobs that publish messages, label them and quarantine invalid ones."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.functions.times import utc_day
from postpulse.operators.messages import decode_posts, encode_posts
from postpulse.operators.metrics import topic_sentiment_share
from postpulse.operators.quality import find_invalid_messages
from postpulse.operators.recent import WINDOW_POSTS, drop_invalid_time
from postpulse.operators.scoring import Scorer
from postpulse.sources.channels import EARLIEST, MessageDestination, MessageSource
from postpulse.sources.stores import PostStore
from postpulse.sources.tables import replace_table, repartition_if_small
from postpulse.streaming.labelling import start_labelling
from postpulse.streaming.running import AVAILABLE_NOW_TRIGGER


def publish(posts: DataFrame, destination: MessageDestination) -> None:
    """Send each post to `destination` as a JSON message. Not idempotent: a rerun sends duplicates."""
    destination.write(encode_posts(posts))


def backfill_archive(
    spark: SparkSession, archive: MessageSource, scorer: Scorer, output: str
) -> DataFrame:
    """Label archived messages and overwrite `output` with the result, partitioned by UTC `day`.

    Posts without a valid timestamp go to the null partition. The archive is in ingestion order, so
    each task covers only a few days and no shuffle is needed.
    """
    posts = scorer.label(decode_posts(repartition_if_small(archive.read(spark))))
    return replace_table(posts.withColumn("day", utc_day()), output, partition_by="day")


def quarantine(messages: DataFrame, output: str) -> DataFrame:
    """Write invalid messages, including their raw bytes, to a table partitioned by `reason`."""
    # Invalid messages are rare and scattered. Rebalance so that tasks don't each write a tiny file per reason.
    return replace_table(
        find_invalid_messages(messages).hint("rebalance", "reason"),
        output,
        partition_by="reason",
    )


def label_new_messages(
    spark: SparkSession,
    source: MessageSource,
    store: PostStore,
    scorer: Scorer,
    checkpoint: str,
) -> None:
    """Label and store all available messages not yet processed under this checkpoint, then stop."""
    query = start_labelling(
        spark,
        source,
        store,
        scorer,
        checkpoint,
        start=EARLIEST,
        trigger=AVAILABLE_NOW_TRIGGER,
    )
    query.awaitTermination()


def label_and_write_topic_shares(
    spark: SparkSession,
    source: MessageSource,
    store: PostStore,
    scorer: Scorer,
    checkpoint: str,
    output: str,
    n: int | None = WINDOW_POSTS,
) -> DataFrame:
    """Label and store new messages, then write per-topic label shares for the store's latest `n` posts."""
    label_new_messages(spark, source, store, scorer, checkpoint)
    return replace_table(
        topic_sentiment_share(drop_invalid_time(store.read_newest(spark, n))), output
    )
