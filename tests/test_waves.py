"""Test duplicate wave detection against hand-computed results and a reference implementation, using synthetic data."""

import random

import pytest

from postpulse.operators.waves import detect_duplicate_waves
from postpulse.schema import NEGATIVE, NEUTRAL, SENT_POST_SCHEMA
from tests.support import assert_rows, at, create_df


def test_max_gap_is_inclusive_and_single_author_duplicates_are_not_a_wave(
    spark, scorer
):
    posts = [
        ("Isn't GOOD!", "ann", "a", -3_600.0),
        ("is not... good", None, None, 0.0),
        ("is not good", "", "A", 3_600.0),
        ("is not good", "bob", "a", 7_200.000001),
        ("is not good", "bob", "a", 7_201.0),
        ("is not good", "cat", "a", None),
        ("is not good", "cat", "a", 1e30),
        (":) 42", "ann", "a", 0.0),
        (":) 42", "bob", "a", 0.0),
    ]
    waves_df = detect_duplicate_waves(create_df(spark, posts, SENT_POST_SCHEMA), scorer)
    assert_rows(waves_df, [("is not good", at(-3_600), at(3_600), 3, 2, 2, NEGATIVE)])


@pytest.mark.parametrize(("max_gap", "min_authors"), [(7, 3), (0, 1)])
def test_waves_match_reference_sessionization(spark, scorer, max_gap, min_authors):
    rng = random.Random(max_gap)
    posts = [
        (
            *map(rng.choice, ("xxxyz", [None, *"abcde"], [None, *"st"])),
            float(rng.randrange(-900, 900)),
        )
        for _ in range(900)
    ]
    waves = []
    for post in sorted(posts, key=lambda post: (post[0], post[3])):
        if (
            not waves
            or waves[-1][-1][0] != post[0]
            or post[3] - waves[-1][-1][3] > max_gap
        ):
            waves.append([])
        waves[-1].append(post)
    expected = []
    for phrases, authors, topics, timestamps in (zip(*wave) for wave in waves):
        n_authors = len({*authors} - {None})
        n_topics = len({*topics} - {None})
        if n_authors >= min_authors:
            expected.append(
                (
                    phrases[0],
                    at(timestamps[0]),
                    at(timestamps[-1]),
                    len(timestamps),
                    n_authors,
                    n_topics,
                    NEUTRAL,
                )
            )
    assert_rows(
        detect_duplicate_waves(
            create_df(spark, posts, SENT_POST_SCHEMA), scorer, max_gap, min_authors
        ),
        expected,
    )
