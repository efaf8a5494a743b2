"""Tests for the outage, late post, topic variant and hashtag reports, using inputs small enough to check by hand."""

import pytest

from postpulse.operators.quality import (
    find_log_outages,
    count_drops_by_watermark,
    find_topic_variants,
)
from postpulse.operators.words import compute_hashtag_kpis
from postpulse.schema import NEGATIVE, POSITIVE, STORED_POST_SCHEMA
from tests.support import T, assert_rows, at, create_df


def test_outage_requires_gap_strictly_longer_than_threshold(spark):
    ten_years = 3_650 * 86_400
    timestamps = [T, T + 59, T + 659, T + 659, T + 1_259.001, T + ten_years]
    log_df = create_df(spark, [(at(ts),) for ts in timestamps], "log_time TIMESTAMP")
    expected = [
        (at(T + 659), at(T + 1_259.001), 600.001),
        (at(T + 1_259.001), at(T + ten_years), (ten_years * 1_000 - 1_259_001) / 1_000),
    ]
    assert_rows(find_log_outages(log_df), expected)
    with pytest.raises(ValueError, match="at least a minute"):
        find_log_outages(log_df, min_minutes=0)


def test_longer_watermark_delay_drops_fewer_posts(spark):
    timestamps = [T + 1_000, T + 940, None, T + 939, 1e30, T]
    posts = create_df(
        spark,
        [(seq, "", None, ts, POSITIVE) for seq, ts in enumerate(timestamps)],
        STORED_POST_SCHEMA,
    )
    assert_rows(
        count_drops_by_watermark(posts, [60, 600, 1_000]),
        [(60, 2, 4, 50.0), (600, 1, 4, 25.0), (1_000, 0, 4, 0.0)],
    )


def test_most_frequent_topic_spelling_is_canonical(spark):
    topics = ["tech"] * 3 + ["Tech", "Tech", " tech ", "te ch", "b", "B", None, None]
    variants = find_topic_variants(
        create_df(spark, [(topic,) for topic in topics], "topic STRING")
    )
    assert_rows(
        variants, [("Tech", 2, "tech", 3), (" tech ", 1, "tech", 3), ("b", 1, "B", 1)]
    )


def test_hashtags_are_counted_once_per_post_and_exclude_url_fragments(spark):
    posts = [
        ("#Goal! #goal\n#été_2", POSITIVE),
        ("no #goal", NEGATIVE),
        ("c# at https://a.example/#top #", NEGATIVE),
    ]
    kpis = compute_hashtag_kpis(
        create_df(spark, posts, "text STRING, sentiment STRING")
    )
    assert_rows(kpis, [("#goal", 2, 50.0, 50.0, 0.0), ("#été_2", 1, 100.0, 0.0, 0.0)])
