"""Tests that sketch-based and sample-based estimates stay within their error bounds."""

import bisect
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from postpulse.operators.authors import estimate_distinct_authors
from postpulse.operators.quality import estimate_lag_quantiles, with_lag
from postpulse.operators.words import estimate_frequent_words
from postpulse.plans import authors, labelling, quality, words
from postpulse.plans.inputs_sql import DECODED_POSTS, LABELLED_MESSAGES
from postpulse.plans.quality_sql import POST_LAGS
from postpulse.schema import LABELS
from tests.brute_force import split_words
from tests.support import assert_rows, create_df, rows, run_sql


def assert_quantiles_close(estimates, lags):
    by_hour = defaultdict(list)
    for hour, lag in sorted(lags):
        by_hour[hour].append(lag)
    assert_rows(
        [row[:2] for row in estimates],
        [(hour, len(lags)) for hour, lags in by_hour.items()],
    )
    for hour, n_posts, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect.bisect_left(by_hour[hour], lag) + 1
            max_rank = bisect.bisect_right(by_hour[hour], lag)
            tolerance = 0.005 * n_posts + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * n_posts
                <= max_rank + tolerance
            )


def assert_frequent_words_close(estimates, posts):
    word_counts = Counter(
        (sentiment, word) for sentiment, text in posts for word in split_words(text)
    )
    totals = Counter(sentiment for sentiment, _ in word_counts.elements())
    reported = {(sentiment, word) for sentiment, word, _, _ in estimates}
    assert len(reported) == len(estimates)
    assert {
        key for key, n in word_counts.items() if n >= 0.002 * totals[key[0]]
    } <= reported
    for sentiment, word, n_uses, n_tokens in estimates:
        assert n_tokens == totals[sentiment]
        assert word_counts[sentiment, word] >= 0.001 * n_tokens
        assert abs(n_uses - word_counts[sentiment, word]) <= 0.001 * n_tokens


def test_lag_quantiles(spark, data_dir):
    _, lags = run_sql(f"SELECT hour, lag_us FROM ({POST_LAGS})", data_dir)
    assert_quantiles_close(rows(quality.approx_lag_quantiles(spark, data_dir)), lags)


def test_lag_quantiles_when_hour_exceeds_sketch_capacity(spark):
    post = F.struct(
        F.lit("").alias("text"),
        (F.xxhash64("id") % 9_000_000_000_000_000 / 1e6).alias("timestamp"),
    )
    log_time = F.timestamp_seconds(F.lit(1_710_000_000))
    log = spark.range(100_000).select(
        log_time.alias("log_time"), F.to_json(post).alias("value")
    )
    assert_quantiles_close(
        rows(estimate_lag_quantiles(log)),
        rows(with_lag(log).select("log_time", "lag_us")),
    )


def test_frequent_words(spark, data_dir):
    _, posts = run_sql("SELECT sentiment, text FROM stored_posts", data_dir)
    assert_frequent_words_close(
        rows(words.approx_frequent_words(spark, data_dir)), posts
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    word_id = F.when(
        F.col("id") % 3 == 0, F.floor(F.pow(F.lit(2), F.col("id") % 1_000 / 100))
    ).otherwise(F.col("id"))
    text = F.translate(word_id.cast("string"), "0123456789", "abcdefghij")
    posts = spark.range(0, 300_000, 1, 3).select(
        F.lit(LABELS[0]).alias("sentiment"), text.alias("text")
    )
    assert_frequent_words_close(rows(estimate_frequent_words(posts)), rows(posts))


def test_distinct_authors_is_exact_at_low_cardinality(spark, data_dir):
    sql = f"SELECT topic, count(*), count(DISTINCT author) FROM ({DECODED_POSTS}) WHERE topic IS NOT NULL GROUP BY 1"
    assert_rows(
        authors.approx_topic_authors(spark, data_dir), run_sql(sql, data_dir)[1]
    )


def test_distinct_authors_counts_empty_string_and_ignores_null(spark):
    posts = create_df(
        spark,
        [("a", ""), ("a", None), ("b", None), (None, "x")],
        "topic STRING, author STRING",
    )
    assert_rows(estimate_distinct_authors(posts), [("a", 2, 1), ("b", 1, 0)])


def test_distinct_authors_is_within_tolerance_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    posts = spark.range(0, 300_000, 1, 1).selectExpr(
        "'tech' AS topic", "CAST(id AS STRING) AS author"
    )
    estimate = estimate_distinct_authors(posts).first()["n_authors"]
    assert abs(estimate - 300_000) <= 0.05 * 300_000
    assert (
        estimate_distinct_authors(posts.union(posts).repartition(5)).first()[
            "n_authors"
        ]
        == estimate
    )


def test_sampled_label_counts(spark, data_dir):
    true_counts = dict(
        run_sql(
            f"SELECT sentiment, count(*) FROM ({LABELLED_MESSAGES}) GROUP BY ALL",
            data_dir,
        )[1]
    )
    estimates = rows(labelling.sampled_sentiment_share(spark, data_dir))
    sample_size = sum(row[1] for row in estimates)
    assert sorted(row[0] for row in estimates) == sorted(LABELS)
    for sentiment, n_sampled, est_posts, pct in estimates:
        n_true = true_counts.get(sentiment, 0)
        assert (
            est_posts == 10 * n_sampled
            and abs(est_posts - n_true) <= 15 * math.sqrt(n_true) + 50
        )
        assert pct == (n_sampled / sample_size * 100 if sample_size else 0)
    assert_rows(labelling.sampled_sentiment_share(spark, data_dir), estimates)
