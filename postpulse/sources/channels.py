"""Message sources and sinks. Every channel stores the message payload in the `value` column.

A log's `name` is stored with its posts. It defaults to the log's location, so set it explicitly if the log may move.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from postpulse.schema import LOGGED_MESSAGE_SCHEMA, PARTITIONED_MESSAGE_SCHEMA
from postpulse.sources import files
from postpulse.sources.tables import stream_files

EARLIEST = "earliest"
LATEST = "latest"

# A backlog is processed in micro-batches of this size, with progress checkpointed after each.
_RECORDS_PER_BATCH = 1_000_000_000


@dataclass(frozen=True)
class JsonLines:
    """A folder of text files with one message per line.

    Streaming writes are exactly-once, using the commit log that Spark keeps in the folder. Spark then
    reads only the files in that log, so a folder supports either batch writes or one stream, not both.
    """

    path: str
    files_per_batch: int | None = None
    name: str | None = None
    can_seek: ClassVar[bool] = False

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.option("recursiveFileLookup", True).text(self.path)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(
            spark, self.path, "text", "value STRING", self.files_per_batch
        )

    def write(self, messages: DataFrame) -> None:
        messages.select(F.col("value").cast("string")).write.mode("append").text(
            self.path
        )

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            messages.select(F.col("value").cast("string"))
            .writeStream.format("text")
            .option("path", self.path)
        )


@dataclass(frozen=True)
class MessageLog:
    """A read-only folder of Parquet files that store each message with its `log_offset` and `log_time`."""

    path: str
    files_per_batch: int | None = None
    name: str | None = None
    can_seek: ClassVar[bool] = False
    schema: ClassVar[StructType] = LOGGED_MESSAGE_SCHEMA

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(
            spark, self.path, "parquet", self.schema, self.files_per_batch
        )


class PartitionedLog(MessageLog):
    """A Parquet message log with `log_partition`, `partition_offset` and `log_time` columns."""

    schema = PARTITIONED_MESSAGE_SCHEMA


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package; `options` are passed to that connector.

    Messages are produced without a key, which distributes them evenly across the topic's partitions.
    Delivery is at-least-once: a retried task resends its messages.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"
    name: str | None = None
    can_seek: ClassVar[bool] = True

    def read(self, spark: SparkSession) -> DataFrame:
        return self._messages(spark.read, EARLIEST)

    def read_stream(
        self, spark: SparkSession, starting_offsets: str = EARLIEST
    ) -> DataFrame:
        """Stream the topic. `starting_offsets` applies only to the first run; restarts resume from the checkpoint."""
        return self._messages(
            spark.readStream.option("maxOffsetsPerTrigger", _RECORDS_PER_BATCH),
            starting_offsets,
        )

    def write(self, messages: DataFrame) -> None:
        self._connect(messages.select("value").write).option("topic", self.topic).mode(
            "append"
        ).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return self._connect(messages.select("value").writeStream).option(
            "topic", self.topic
        )

    def _connect(self, reader_or_writer):
        kafka_options = {"kafka.bootstrap.servers": self.servers, **self.options}
        return reader_or_writer.format(self.connector).options(**kafka_options)

    def _messages(self, reader, starting_offsets: str) -> DataFrame:
        records = (
            self._connect(reader)
            .options(subscribe=self.topic, startingOffsets=starting_offsets)
            .load()
        )
        return records.select("partition", "offset", "timestamp", "value").toDF(
            *PARTITIONED_MESSAGE_SCHEMA.fieldNames()
        )


MessageSource = JsonLines | MessageLog | KafkaTopic
MessageDestination = JsonLines | KafkaTopic


def log_name(spark: SparkSession, source: MessageSource) -> str:
    """Return the name that identifies this source's posts in a store."""
    return source.name or (
        source.topic
        if isinstance(source, KafkaTopic)
        else files.qualify_path(spark, source.path)
    )


def with_source_metadata(messages: DataFrame, source: MessageSource) -> DataFrame:
    """Add `log_name` to messages read directly from `source`, plus `log_file` if the source has no offsets.

    `log_file` identifies a file split and sorts by modification time, then path, then the split's start offset.
    """
    if isinstance(source, JsonLines):
        metadata_fields = ("file_modification_time", "file_path", "file_block_start")
        messages = messages.withColumn(
            "log_file", F.struct(*(f"_metadata.{name}" for name in metadata_fields))
        )
    return messages.withColumn(
        "log_name", F.lit(log_name(messages.sparkSession, source))
    )
