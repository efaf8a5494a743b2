from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions.ratios import round_to_one_decimal, percent
from postpulse.functions.times import (
    MAX_SECONDS,
    bucket_start,
    epoch_micros,
    to_event_time,
    to_number,
    utc_day,
)
from tests.support import T, at, create_df, rows

INVALID_TIMESTAMPS = [
    None,
    float("nan"),
    float("inf"),
    -1e18,
    T * 1000,
    MAX_SECONDS + 0.001,
]


def evaluate(spark, values, data_type, column):
    df = create_df(spark, [(value,) for value in values], f"timestamp {data_type}")
    return [value for (value,) in rows(df.select(column))]


def test_to_number_parses_only_ascii_decimals(spark):
    valid = {
        "5": 5.0,
        "  -1.5 ": -1.5,
        "+2.": 2.0,
        ".5": 0.5,
        "1.7E9": 1.7e9,
        "1e-2": 0.01,
    }
    invalid = [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "1,5",
        "1d",
        "0x10",
        "\t5",
        "5\n",
        "٥",
        "1e",
        ".",
        "2024-01-01",
    ]
    assert evaluate(spark, [*valid, *invalid], "STRING", to_number("timestamp")) == [
        *valid.values(),
        *[None] * 14,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_timestamps_return_null_without_raising(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    for column in (to_event_time(), utc_day(), bucket_start("timestamp", 60)):
        assert evaluate(session, INVALID_TIMESTAMPS, "DOUBLE", column) == [None] * len(
            INVALID_TIMESTAMPS
        )


def test_min_and_max_timestamps_are_valid(spark):
    bounds = [-float(MAX_SECONDS), float(MAX_SECONDS)]
    assert evaluate(spark, bounds, "DOUBLE", to_event_time()) == [
        at(bound) for bound in bounds
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.floats(-MAX_SECONDS, MAX_SECONDS) | st.floats(T, T + 1),
        min_size=100,
        max_size=200,
    )
)
def test_timestamps_round_to_nearest_microsecond(spark, times):
    for seconds, micros in zip(times, evaluate(spark, times, "DOUBLE", epoch_micros())):
        assert abs(Fraction(seconds) * 1_000_000 - micros) < Fraction(
            500_001, 1_000_000
        )


def test_buckets_and_days_are_half_open_intervals(spark):
    timestamps = [T, T + 299.9999997, T + 300, T - 0.0000003, -0.5, -300.0]
    starts = [T, T, T + 300, T - 300, -300, -300]
    assert evaluate(spark, timestamps, "DOUBLE", bucket_start("timestamp", 300)) == [
        at(start) for start in starts
    ]
    days = [date(2024, 1, 1)] * 3 + [date(2023, 12, 31)] + [date(1969, 12, 31)] * 2
    assert evaluate(spark, timestamps, "DOUBLE", utc_day()) == days


def test_percentage_rounding_matches_python_formatting(spark):
    df = (
        spark.range(2_001)
        .select(percent("id", F.lit(2_000)).alias("pct"))
        .select("pct", round_to_one_decimal("pct"))
    )
    assert rows(df) == [
        (k / 2_000 * 100, float(f"{k / 2_000 * 100:.1f}")) for k in range(2_001)
    ]
