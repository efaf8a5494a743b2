"""Tests for the recent window and its metrics, using ten posts that each cover an edge case."""

from datetime import UTC

import pytest
from pyspark.sql import functions as F

from postpulse.operators import dashboard, metrics, recent, series, trends
from postpulse.schema import NEGATIVE, NEUTRAL, POSITIVE, STORED_POST_SCHEMA
from tests.support import T, assert_rows, at, create_df, rows

POSTS = [
    (1, "ordinary", "tech", T + 10, POSITIVE),
    (2, "just before a minute ends", "tech", T + 59.5, NEGATIVE),
    (3, "on a minute boundary", "sport", T + 60, POSITIVE),
    (4, "no topic", None, T + 299, NEUTRAL),
    (5, "in a bucket without positives", "tech", T + 300, NEGATIVE),
    (6, "after a gap", "music", T + 900, NEUTRAL),
    (7, "tied", "sport", T + 900, POSITIVE),
    (8, "late", "tech", T + 30, POSITIVE),
    (9, "no time", "politics", None, NEGATIVE),
    (10, "absurd time", "music", 1e30, POSITIVE),
]


@pytest.fixture
def posts(spark):
    return create_df(spark, POSTS, STORED_POST_SCHEMA)


@pytest.fixture
def window(posts):
    return recent.get_recent_window(posts)


def get_post_texts(*sequence_numbers):
    return [(POSTS[seq - 1][1],) for seq in sequence_numbers]


def test_posts_with_invalid_timestamps_count_toward_window_size(posts):
    assert_rows(recent.get_recent_window(posts, 4).select("ingest_seq"), [(7,), (8,)])
    assert rows(metrics.compute_sentiment_kpis(recent.get_recent_window(posts, 2))) == [
        (0, 0.0, 0.0, 0.0)
    ]
    assert rows(metrics.count_posts(recent.get_recent_window(posts, None))) == [(8,)]


@pytest.mark.parametrize("step", [1, 1_000, 70_000, 2**55])
def test_window_is_exact_for_any_ingest_seq_spacing(spark, step):
    posts = spark.range(-150, 150).select((F.col("id") * step).alias("ingest_seq"))
    assert rows(recent.newest(posts, 200)) == [(i * step,) for i in range(149, -51, -1)]


def test_ingest_seq_supports_sortable_string_ids(posts):
    string_ids_df = posts.withColumn(
        "ingest_seq", F.format_string("%024x", "ingest_seq")
    )
    assert rows(recent.newest(string_ids_df, 3).select("text")) == get_post_texts(
        10, 9, 8
    )


def test_chronological_window_sorts_late_posts_by_event_time(posts):
    expected = [
        (seq, position)
        for position, seq in enumerate([1, 8, 2, 3, 4, 5, 6, 7], start=1)
    ]
    assert (
        rows(recent.get_chronological_window(posts).select("ingest_seq", "position"))
        == expected
    )
    assert (
        rows(recent.sort_by_event_time(posts).select("ingest_seq", "position"))
        == expected
    )


def test_feed_sorts_newest_first_and_breaks_ties_by_latest_arrival(window):
    feed = recent.latest_posts(window, 7)
    assert feed.columns == ["position", "datetime", "topic", "sentiment", "text"]
    assert rows(feed.select("text")) == get_post_texts(7, 6, 5, 4, 3, 2, 8)


def test_feed_sorts_by_topic_without_timestamp_column(posts):
    feed = recent.latest_posts(recent.get_recent_window(posts.drop("timestamp")))
    assert feed.columns == ["position", "topic", "sentiment", "text"]
    assert rows(feed.select("text")) == get_post_texts(8, 5, 2, 1, 7, 3, 9, 10, 6, 4)


def test_labels_are_ranked_by_count_then_name(window):
    expected = [(POSITIVE, 4, 50.0, 1), (NEGATIVE, 2, 25.0, 2), (NEUTRAL, 2, 25.0, 3)]
    assert rows(metrics.sentiment_share(window)) == expected


def test_topic_metrics_exclude_null_topics(window):
    assert_rows(metrics.topic_counts(window), [("music", 1), ("sport", 2), ("tech", 4)])
    assert_rows(
        metrics.topic_sentiment_matrix(window),
        [("music", 0, 1, 0), ("sport", 0, 0, 2), ("tech", 2, 0, 2)],
    )
    expected_shares = [
        ("music", NEUTRAL, 1, 100.0),
        ("sport", POSITIVE, 2, 100.0),
        ("tech", NEGATIVE, 2, 50.0),
        ("tech", POSITIVE, 2, 50.0),
    ]
    assert_rows(metrics.topic_sentiment_share(window), expected_shares)


def test_heatmap_fills_zeros_and_omits_labels_seen_only_with_null_topics(window):
    expected = [
        ("sport", NEGATIVE, 0),
        ("sport", POSITIVE, 2),
        ("tech", NEGATIVE, 2),
        ("tech", POSITIVE, 2),
    ]
    assert_rows(metrics.heatmap_cells(window.filter("ingest_seq <> 6")), expected)


def test_series_fill_gaps_between_first_and_last_bucket(window):
    volume = {0: 3, 1: 1, 4: 1, 5: 1, 15: 2}
    assert_rows(
        series.build_volume_series(window),
        [(at(T + 60 * minute), volume.get(minute, 0)) for minute in range(16)],
    )
    shares = [
        (at(T), 5, 3, 60.0),
        (at(T + 300), 1, 0, 0.0),
        (at(T + 600), 0, 0, 0.0),
        (at(T + 900), 2, 1, 50.0),
    ]
    assert_rows(series.build_positive_share_series(window), shares)


def test_align_buckets_matches_single_pass_aggregation(window):
    positive_counts_df = series.volume_counts(
        window.filter(F.col("sentiment") == POSITIVE), 300
    )
    aligned_df = series.align_buckets(
        series.volume_counts(window, 300),
        positive_counts_df.withColumnRenamed("n_posts", "n_positive"),
    )
    assert_rows(aligned_df, rows(series.positive_counts(window, 300)))


def test_outlier_timestamp_extends_series_unless_bounded(spark):
    posts = create_df(
        spark, [(T - 60 * 250_000,), (T,), (T + 120,)], "timestamp DOUBLE"
    )
    summary_df = series.build_volume_series(posts).agg(
        F.count("*"), F.count_distinct("datetime"), F.sum("n_posts")
    )
    assert rows(summary_df) == [(250_003, 250_003, 3)]
    start, end = (at(ts).replace(tzinfo=UTC) for ts in (T - 600, T + 120))
    assert rows(
        series.fill_gaps(series.volume_counts(posts), 60, start=start, end=end)
    ) == [(at(T), 1)]


def test_final_rolling_kpis_match_current_window_kpis(posts):
    kpis_by_seq = {
        seq: tuple(kpis) for seq, *kpis in rows(trends.compute_rolling_kpis(posts, 4))
    }
    assert kpis_by_seq[1] == (1, 100.0, 0.0, 0.0)
    assert [kpis_by_seq[10]] == rows(
        metrics.compute_sentiment_kpis(recent.get_recent_window(posts, 4))
    )


def test_spike_must_strictly_exceed_three_times_baseline(spark):
    counts = {
        "level": {0: 40, 24: 5},
        "above": {0: 39, 24: 5},
        "long ago": {0: 99, 25: 5},
        "small": {24: 4},
    }
    records = [
        (topic, T + 3_600 * hour, POSITIVE)
        for topic in counts
        for hour, n in counts[topic].items()
        for _ in range(n)
    ]
    spikes = trends.detect_volume_spikes(
        create_df(spark, records, "topic STRING, timestamp DOUBLE, sentiment STRING")
    )
    assert_rows(
        spikes.filter("n_posts = 5").select("topic", "baseline"),
        [("above", 39 / 24), ("long ago", 0.0)],
    )


def test_panels_match_declared_schemas(spark, posts):
    for name, panel in dashboard.build_panels(posts).items():
        assert (
            panel.dtypes == create_df(spark, [], dashboard.PANELS[name].schema).dtypes
        )


def test_missing_timestamp_column_skips_only_time_series_panels(posts):
    panels = dashboard.build_panels(posts.drop("timestamp"))
    assert [name for name, panel in panels.items() if panel.isEmpty()] == [
        "volume",
        "positive_share",
    ]
    assert rows(panels["total"]) == [(10,)]
