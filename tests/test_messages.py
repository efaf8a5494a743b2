"""Tests for message decoding and encoding. The invalid messages are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.operators.messages import (
    decode_posts,
    encode_posts,
    parse_messages,
    sample_messages,
)
from postpulse.operators.quality import find_invalid_messages, profile_fields
from postpulse.schema import SENT_POST_SCHEMA
from tests.support import T, assert_rows, create_df, get_physical_plan, rows

LOG_SCHEMA = "log_offset BIGINT, value BINARY"

# Each case is (raw message, expected post or None, expected error reason or None).
CASES = [
    (
        b'{"text":"good","author":"a","topic":"tech","timestamp":1704067200.5}',
        ("good", "tech", T + 0.5),
        None,
    ),
    (b'{"text":"","topic":"tech","timestamp":1704067201}', ("", "tech", T + 1), None),
    (
        b' {"text":" x ","timestamp":1704067202,"more":{"text":1}} ',
        (" x ", None, T + 2),
        None,
    ),
    (b'{"text":42,"topic":false,"timestamp":-1}', ("42", "false", -1.0), None),
    (b'{"text":"a\xffb","timestamp":0}', ("a�b", None, 0.0), None),
    (
        b'{"text":"\\u00e9\\ud83d\\ude00","timestamp":9223372036}',
        ("é😀", None, 9223372036.0),
        None,
    ),
    (b'{"text": {"a": [1, 2]}}', ('{"a":[1,2]}', None, None), "no_time"),
    (
        b'{"text":"good","timestamp":"soon","topic":"sport"}',
        ("good", "sport", None),
        "no_time",
    ),
    (b'{"text":"good","timestamp":"1704067203"}', ("good", None, None), "no_time"),
    (b'{"text":"good","timestamp":"Infinity"}', ("good", None, None), "no_time"),
    (b'{"timestamp":{"text":"bad"},"text":"good"}', ("good", None, None), "no_time"),
    (
        b'{"text":"good","timestamp":1704067200000}',
        ("good", None, T * 1000),
        "time_out_of_range",
    ),
    (
        b'{"text":"good","timestamp":1e999}',
        ("good", None, float("inf")),
        "time_out_of_range",
    ),
    (b'{"text":null,"topic":"tech","timestamp":1}', None, "no_text"),
    (b'{"Text":"good","timestamp":"soon"}', None, "no_text"),
    (b"{}", None, "no_text"),
    (b"not json", None, "malformed"),
    (b'[{"text":"good"}]', None, "malformed"),
    (b"null", None, "malformed"),
    (b" ", None, "malformed"),
    (b'{"text":"good","topic":{"a":tru}}', None, "malformed"),
    (b"", None, "empty"),
    (None, None, "empty"),
]


@pytest.fixture
def log(spark):
    return create_df(
        spark, [(offset, case[0]) for offset, case in enumerate(CASES)], LOG_SCHEMA
    )


def test_decoding_keeps_only_messages_with_text(log):
    assert_rows(
        decode_posts(log),
        [(offset, *post) for offset, (_, post, _) in enumerate(CASES) if post],
    )


def test_invalid_messages_keep_raw_bytes_and_report_first_error_reason(log):
    expected = [
        (offset, value, reason, post is not None)
        for offset, (value, post, reason) in enumerate(CASES)
        if reason
    ]
    assert_rows(find_invalid_messages(log), expected)


def test_truncated_messages_are_malformed(spark):
    message = b'{"text": "good", "timestamp": "soon", "topic": {"a": [1, "b"]}, "author": "caf\xc3\xa9"}'
    prefixes = create_df(
        spark,
        [(length, message[:length]) for length in range(len(message) + 1)],
        LOG_SCHEMA,
    )
    assert rows(decode_posts(prefixes).select("log_offset")) == [(len(message),)]


def test_json_is_parsed_once_when_filtering_on_decoded_fields(log):
    filtered = decode_posts(log.repartition(2)).filter(
        "timestamp > 0 AND topic = 'tech'"
    )
    assert get_physical_plan(filtered).count("from_json(StructField") == 1


def test_field_profile_distinguishes_json_types(spark):
    message = b'{"text":"1","n":1,"f":1.5e300,"big":1e999,"yes":true,"none":null,"list":[{}],"map":{"text":1}}'
    profile = profile_fields(
        create_df(spark, [(5, message), (3, message), (1, b"[1]")], LOG_SCHEMA)
    )
    types = {
        "n": "number",
        "f": "number",
        "big": "number",
        "yes": "boolean",
        "none": "null",
        "list": "array",
    }
    expected = [
        (field, json_type, 2, 3, False)
        for field, json_type in {**types, "map": "object"}.items()
    ]
    assert_rows(profile, [*expected, ("text", "string", 2, 3, True)])


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.none() | st.text()] * 3, st.none() | st.floats()),
        min_size=20,
        max_size=40,
    )
)
def test_encoding_produces_single_line_json_that_round_trips(spark, posts):
    expected = [
        (*strings, time if time is not None and abs(time) < float("inf") else None)
        for *strings, time in posts
    ]
    messages = encode_posts(create_df(spark, posts, SENT_POST_SCHEMA))
    parsed = rows(parse_messages(messages, SENT_POST_SCHEMA).drop("well_formed"))
    assert [message[1:] for message in parsed] == expected
    assert [json.loads(message[0]) for message in parsed] == [
        dict(zip(SENT_POST_SCHEMA.names, post)) for post in expected
    ]
    assert not any("\n" in message[0] or "\r" in message[0] for message in parsed)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    log = spark.range(0, 2_000_000, 100).select(F.col("id").alias("log_offset"))
    sampled = set(rows(sample_messages(log, 0.1, seed=1)))
    assert 1_800 < len(sampled) < 2_200
    assert set(rows(sample_messages(log.repartition(3), 0.1, seed=1))) == sampled
    assert len(sampled & set(rows(sample_messages(log, 0.1, seed=2)))) < 300
    assert sample_messages(log, 1.0, seed=1).count() == 20_000


def test_encoding_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="missing column.* author, topic"):
        encode_posts(create_df(spark, [], "text STRING, timestamp DOUBLE"))
