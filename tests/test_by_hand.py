"""Test reports on a few synthetic posts against hand-computed results."""

from datetime import date

from postpulse.operators import authors, legacy, metrics, quality, trends, words
from postpulse.operators.scoring import compute_label_agreement
from postpulse.schema import LABELS, NEGATIVE, NEUTRAL, POSITIVE
from postpulse.sources.tables import TABLE_SCHEMAS
from tests.support import T, assert_rows, at, create_df

DAY = 86_400
TIMED_POSTS_SCHEMA = "topic STRING, timestamp DOUBLE, sentiment STRING"
AUTHORED_POSTS = [
    *[("flood", "tech", NEGATIVE)] * 3,
    ("ann", "tech", POSITIVE),
    ("ann", None, NEUTRAL),
    ("", "sport", POSITIVE),
    (None, "tech", POSITIVE),
]


def test_daily_sentiment_change(spark):
    posts = [
        ("a", T, POSITIVE),
        ("a", T + 1, NEUTRAL),
        ("b", T, NEGATIVE),
        ("a", T + DAY, NEGATIVE),
    ]
    posts += [
        ("a", T + 3 * DAY, POSITIVE),
        ("b", T + 3 * DAY, NEUTRAL),
        (None, T, POSITIVE),
        ("a", None, POSITIVE),
    ]
    expected = [
        ("a", date(2024, 1, 1), 2, 50.0, None, 1),
        ("b", date(2024, 1, 1), 1, -100.0, None, 2),
        ("a", date(2024, 1, 2), 1, -100.0, -150.0, 1),
        ("a", date(2024, 1, 4), 1, 100.0, None, 1),
        ("b", date(2024, 1, 4), 1, 0.0, None, 1),
    ]
    assert_rows(
        trends.compute_daily_sentiment_change(
            create_df(spark, posts, TIMED_POSTS_SCHEMA)
        ),
        expected,
    )


def test_sentiment_cube(spark):
    posts = [
        ("a", T, POSITIVE),
        (None, T, NEGATIVE),
        ("a", T + DAY, NEUTRAL),
        ("b", T + DAY, NEUTRAL),
        ("c", 1e30, NEUTRAL),
    ]
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    expected = [
        ("day_topic", first_day, "a", 1, 100.0, 0.0, 0.0),
        ("day_topic", second_day, "a", 1, 0.0, 0.0, 100.0),
        ("day_topic", second_day, "b", 1, 0.0, 0.0, 100.0),
        ("day", first_day, None, 2, 50.0, 50.0, 0.0),
        ("day", second_day, None, 2, 0.0, 0.0, 100.0),
        ("topic", None, "a", 2, 50.0, 0.0, 50.0),
        ("topic", None, "b", 1, 0.0, 0.0, 100.0),
        ("all", None, None, 4, 25.0, 25.0, 50.0),
    ]
    assert_rows(
        metrics.build_sentiment_cube(create_df(spark, posts, TIMED_POSTS_SCHEMA)),
        expected,
    )


def test_smoothed_positive_share(spark):
    posts = [
        ("a", T, POSITIVE),
        ("a", T + 1_800, NEGATIVE),
        ("a", T + 7_200, POSITIVE),
        ("a", T + 7_201, POSITIVE),
    ]
    expected = [
        (1, 100.0, 100.0),
        (2, 50.0, 50.0),
        (1, 0.0, 50.0),
        (0, 0.0, 50.0),
        (2, 100.0, 75.0),
    ]
    smoothed = trends.compute_smoothed_positive_share(
        create_df(spark, posts, TIMED_POSTS_SCHEMA), width=1_800
    )
    assert_rows(
        smoothed, [(at(T + 1_800 * index), *row) for index, row in enumerate(expected)]
    )


def test_store_audit(spark):
    posts = [
        *[("a", "same", T)] * 3,
        ("a", "same", None),
        ("a", "", float("nan")),
        (None, "x", 1e30),
        (None, "x", 1e30),
    ]
    audit = quality.audit_store(
        create_df(spark, posts, "topic STRING, text STRING, timestamp DOUBLE")
    )
    assert_rows(audit, [("a", 5, 2, 0, 3, 1, 2), (None, 2, 0, 2, 0, 0, 1)])


def test_author_profiles(spark):
    profiles = authors.compute_author_profiles(
        create_df(
            spark, AUTHORED_POSTS, "author STRING, topic STRING, sentiment STRING"
        )
    )
    assert_rows(
        profiles,
        [
            ("flood", 3, 1, 0.0, 100.0, 0.0),
            ("ann", 2, 1, 50.0, 0.0, 50.0),
            ("", 1, 1, 100.0, 0.0, 0.0),
        ],
    )


def test_balanced_positive_share(spark):
    shares = authors.compute_balanced_positive_share(
        create_df(
            spark, AUTHORED_POSTS, "author STRING, topic STRING, sentiment STRING"
        )
    )
    assert_rows(
        shares, [("tech", 4, 2, 25.0, 50.0, 75.0), ("sport", 1, 1, 100.0, 100.0, 100.0)]
    )


def test_daily_report_combines_legacy_and_current_posts(spark):
    legacy_posts = [("1", "", None, f"{T}", NEGATIVE)] * 2 + [
        ("2", "", None, f"{T - 1}", NEUTRAL),
        ("3", "", None, "soon", NEUTRAL),
    ]
    current_posts = create_df(
        spark, [("a", T + 5, POSITIVE), ("a", None, POSITIVE)], TIMED_POSTS_SCHEMA
    )
    expected = [
        (date(2023, 12, 31), 1, 0, 0.0, 0.0, 100.0),
        (date(2024, 1, 1), 1, 1, 50.0, 50.0, 0.0),
    ]
    assert_rows(
        legacy.build_daily_report(
            create_df(spark, legacy_posts, TABLE_SCHEMAS["legacy_posts"]), current_posts
        ),
        expected,
    )


def test_top_contributing_words(spark, scorer):
    posts = [
        ("a", "good, very good"),
        ("a", "great"),
        ("a", "bad"),
        ("b", "not good"),
        (None, "great"),
    ]
    top_words = words.find_top_contributing_words(
        create_df(spark, posts, "topic STRING, text STRING"), scorer, k=1
    )
    expected = [
        ("a", "positive", 1, "good", 2, 150.0),
        ("a", "negative", 1, "bad", 1, -60.0),
        ("b", "negative", 1, "good", 1, -30.0),
    ]
    assert_rows(top_words, expected)


def test_label_agreement(spark, scorer):
    posts = [*[("good", POSITIVE)] * 3, ("bad", POSITIVE), ("", NEGATIVE)]
    nonzero_cells = {
        (POSITIVE, POSITIVE): (3, 75.0),
        (POSITIVE, NEGATIVE): (1, 25.0),
        (NEGATIVE, NEUTRAL): (1, 100.0),
    }
    expected = [
        (stored, new, *nonzero_cells.get((stored, new), (0, 0.0)))
        for stored in LABELS
        for new in LABELS
    ]
    assert_rows(
        compute_label_agreement(
            create_df(spark, posts, "text STRING, sentiment STRING"), scorer
        ),
        expected,
    )
