"""Streaming job that publishes posts as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.messages import encode_posts
from postpulse.sources.channels import MessageDestination
from postpulse.streaming.running import ZERO_INTERVAL_TRIGGER, Trigger, start


def start_publishing(
    posts: DataFrame,
    destination: MessageDestination,
    checkpoint: str,
    *,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER
) -> StreamingQuery:
    """Publish each post in a stream to `destination` as a JSON message, resuming from the checkpoint on restart."""
    return start(
        posts.sparkSession,
        destination.stream_writer(encode_posts(posts)),
        checkpoint,
        trigger,
    )
