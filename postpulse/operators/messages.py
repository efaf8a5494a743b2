"""Decode raw messages into posts and encode posts as messages, for batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.functions import prevent_pushdown
from postpulse.functions.messages import (
    PARSE_ERROR_COLUMN,
    encode_post,
    parse_json_fields,
    parse_post,
)
from postpulse.schema import POST_SCHEMA, SENT_POST_SCHEMA, require_columns

_SAMPLE_RESOLUTION = 1 << 32


def parse_messages(messages: DataFrame, schema: StructType = POST_SCHEMA) -> DataFrame:
    """Parse `value` into the fields of `schema` and add a `well_formed` flag. No messages are dropped.

    A message is well formed if it is a single JSON object. Otherwise all of its parsed fields are null.
    """
    require_columns(messages, "value")
    parsed = F.col("_parsed")
    # The parser reports type mismatches and syntax errors alike, so reparse those few messages to tell them apart.
    well_formed = parsed.isNotNull() & (
        parsed[PARSE_ERROR_COLUMN].isNull() | parse_json_fields("value").isNotNull()
    )
    fields = {
        name: F.when(F.col("well_formed"), parsed[name]) for name in schema.fieldNames()
    }
    return (
        messages.withColumn("_parsed", prevent_pushdown(parse_post("value", schema)))
        .withColumn("well_formed", well_formed)
        .withColumns(fields)
        .drop("_parsed")
    )


def drop_null_text(posts: DataFrame) -> DataFrame:
    """Drop posts with null text. Empty strings are kept."""
    return posts.filter(F.col("text").isNotNull())


def decode_posts(messages: DataFrame, schema: StructType = POST_SCHEMA) -> DataFrame:
    """Replace `value` with the fields of `schema`, dropping messages that are malformed or have no text.

    Other columns, such as `log_offset`, pass through. Pass `SENT_POST_SCHEMA` to keep the author.
    """
    return drop_null_text(parse_messages(messages, schema)).drop("value", "well_formed")


def encode_posts(posts: DataFrame) -> DataFrame:
    """Serialize each post to a message `value`, including posts with null fields."""
    require_columns(posts, *SENT_POST_SCHEMA.fieldNames())
    return posts.select(encode_post().alias("value"))


def sample_messages(messages: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each message independently with probability `fraction`.

    Sampling hashes `log_offset` with the seed, so the result is deterministic regardless of
    partitioning and task retries.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), "log_offset"), F.lit(_SAMPLE_RESOLUTION)
    )
    return messages.filter(hash_bucket < fraction * _SAMPLE_RESOLUTION)
