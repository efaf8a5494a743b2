"""Quarantine invalid messages on arrival, so that records dropped by labelling can be inspected and replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.quality import find_invalid_messages
from postpulse.sources.tables import read_result
from postpulse.streaming.running import ZERO_INTERVAL_TRIGGER, Trigger, start

_SCHEMA = (
    "log_offset BIGINT, log_time TIMESTAMP, value BINARY, reason STRING, stored BOOLEAN"
)


def start_quarantine(
    messages: DataFrame,
    output_path: str,
    checkpoint: str,
    *,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER
) -> StreamingQuery:
    """Append each invalid message once, with its raw bytes and a reason, to the Parquet table at `output_path`."""
    invalid_messages = find_invalid_messages(messages).withColumn(
        "value", F.col("value").cast("binary")
    )
    writer = invalid_messages.writeStream.format("parquet").option("path", output_path)
    return start(messages.sparkSession, writer, checkpoint, trigger)


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the messages written by `start_quarantine`. Offset and time are null if their source had none."""
    return read_result(spark, output_path, _SCHEMA)
