"""Sentiment labels and the post schemas for each stage from producer to store."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Existing stores and their consumers depend on these label spellings.
POSITIVE = "POSITIF"
NEGATIVE = "NEGATIF"
NEUTRAL = "NEUTRE"
LABELS = (NEGATIVE, NEUTRAL, POSITIVE)

_TEXT = StructField("text", StringType())
_AUTHOR = StructField("author", StringType())
_TOPIC = StructField("topic", StringType())
_TIMESTAMP = StructField("timestamp", DoubleType())

# The message payload. `timestamp` is the event time from the producer's clock, in fractional Unix seconds.
SENT_POST_SCHEMA = StructType([_TEXT, _AUTHOR, _TOPIC, _TIMESTAMP])

# The payload fields read by labelling. The author is not stored.
POST_SCHEMA = StructType([_TEXT, _TOPIC, _TIMESTAMP])

# A stored post. `ingest_seq` is unique and increases in arrival order, possibly with gaps.
STORED_POST_SCHEMA = StructType(
    [
        StructField("ingest_seq", LongType()),
        *POST_SCHEMA.fields,
        StructField("sentiment", StringType()),
    ]
)

_LOG_OFFSET = StructField("log_offset", LongType())
_LOG_PARTITION = StructField("log_partition", IntegerType())

# The position of a post's source message: log name, partition (for partitioned logs) and offset.
LOG_POSITION_SCHEMA = StructType(
    [StructField("log_name", StringType()), _LOG_PARTITION, _LOG_OFFSET]
)

# The full schema of a post in a file-based store. The lineage columns are null where they do not apply.
POST_WITH_LINEAGE_SCHEMA = StructType(
    [
        *STORED_POST_SCHEMA.fields,
        *LOG_POSITION_SCHEMA.fields,
        StructField("previous_sentiment", StringType()),
        StructField("recovered", BooleanType()),
    ]
)

_RAW_MESSAGE_FIELDS = [
    StructField("log_time", TimestampType()),
    StructField("value", BinaryType()),
]

# A raw message with its log offset and append time.
LOGGED_MESSAGE_SCHEMA = StructType([_LOG_OFFSET, *_RAW_MESSAGE_FIELDS])

# A raw message from a log with per-partition offsets, such as Kafka.
PARTITIONED_MESSAGE_SCHEMA = StructType(
    [_LOG_PARTITION, StructField("partition_offset", LongType()), *_RAW_MESSAGE_FIELDS]
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns in `schema`, filling any that are missing from `df` with null."""
    existing_columns = set(df.columns)
    columns = (
        F.col(field.name) if field.name in existing_columns else F.lit(None)
        for field in schema
    )
    return df.select(
        *(
            column.cast(field.dataType).alias(field.name)
            for column, field in zip(columns, schema)
        )
    )


def get_unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_columns = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_spare_{suffix}") not in existing_columns
    )


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise a ValueError listing any required columns that are missing from `df`."""
    existing_columns = df.columns
    missing_columns = [name for name in names if name not in existing_columns]
    if missing_columns:
        raise ValueError(
            f"missing column(s) {', '.join(missing_columns)}; found {', '.join(existing_columns)}"
        )


def require_label(label: str) -> None:
    """Raise a ValueError unless `label` is one of the three sentiment labels."""
    if label not in LABELS:
        raise ValueError(
            f"unknown label {label!r}; expected one of {', '.join(LABELS)}"
        )
