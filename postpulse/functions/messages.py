"""Serialization and parsing for the wire format: one UTF-8 JSON object per post."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postpulse.functions import ColumnOrName, as_column

# Corrupt record column: holds the raw message on malformed JSON or a field type mismatch.
PARSE_ERROR_COLUMN = "_parse_problem"

# Without this option, the quoted string "NaN" would be parsed as a number.
_STRICT_NUMBER_OPTIONS = {"allowNonNumericNumbers": "false"}

_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def to_text(value: ColumnOrName) -> Column:
    """Cast message bytes to a string. Unlike `decode`, the cast does not raise on invalid UTF-8."""
    return as_column(value).cast("string")


def parse_post(value: ColumnOrName, schema: StructType) -> Column:
    """Parse a message into a struct of the fields in `schema` plus `PARSE_ERROR_COLUMN`. Never raises.

    Field names are case-sensitive. String fields accept any JSON value as compact JSON text. A
    type mismatch sets that field to null and leaves the others intact. Invalid UTF-8 is replaced
    with U+FFFD.
    """
    parse_schema = StructType(
        [*schema.fields, StructField(PARSE_ERROR_COLUMN, StringType())]
    )
    return F.from_json(
        to_text(value),
        parse_schema,
        {**_STRICT_NUMBER_OPTIONS, "columnNameOfCorruptRecord": PARSE_ERROR_COLUMN},
    )


def parse_json_fields(value: ColumnOrName) -> Column:
    """Parse the top-level fields into a map of name to variant; null unless `value` is a JSON object."""
    return F.from_json(to_text(value), "map<string, variant>", _STRICT_NUMBER_OPTIONS)


def json_type(variant: ColumnOrName) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    sql_type = F.substring_index(
        F.coalesce(F.schema_of_variant(variant), F.lit("VOID")), "<", 1
    )
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    return F.coalesce(F.try_element_at(type_map, sql_type), F.lit("number"))


def encode_post(
    text: ColumnOrName = "text",
    author: ColumnOrName = "author",
    topic: ColumnOrName = "topic",
    timestamp: ColumnOrName = "timestamp",
) -> Column:
    """Serialize a post as one JSON line with all four fields. NaN and infinity are not valid JSON and become null."""
    seconds = as_column(timestamp).cast("double")
    post = F.struct(
        as_column(text).alias("text"),
        as_column(author).alias("author"),
        as_column(topic).alias("topic"),
        F.when(F.abs(seconds) < float("inf"), seconds).alias("timestamp"),
    )
    return F.to_json(post, {"ignoreNullFields": "false"})


def fingerprint(value: ColumnOrName) -> Column:
    """Return a message's 32-byte SHA-256 digest, to shuffle or keep in state instead of the full payload."""
    return F.unhex(F.sha2(as_column(value).cast("binary"), 256))
