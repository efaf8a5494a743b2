"""Tests for the ML jobs, using held-out posts, synthetic data with known structure, or reference implementations."""

import logging
import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, product
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from postpulse.learning.forecast import forecast_day
from postpulse.learning.lexicon import propagate_polarity
from postpulse.learning.segments import INITIAL_CENTROIDS, cluster_authors_by_sentiment
from postpulse.learning.sentiment import SentimentModel, train_sentiment_model
from postpulse.learning.themes import describe_themes
from postpulse.learning.topics import TopicModel
from postpulse.operators.scoring import LexiconScorer
from postpulse.plans import authors, labelling, learning, streams
from postpulse.plans.inputs_sql import (
    LABELLED_MESSAGES,
    VALID_TIME_POSTS,
    TOKENS,
    bucket_start_sql,
)
from postpulse.plans.streams_sql import LABELLED_LOG
from postpulse.schema import LABELS, NEGATIVE, NEUTRAL, POSITIVE
from postpulse.sources.tables import read_table
from tests import brute_force
from tests.odd_data import generate_edge_case_tables, write_tables
from tests.support import T, assert_rows, at, create_df, rows, run_sql

LABELLED_TEXT_SCHEMA = "text STRING, sentiment STRING"


def fraction_true(flags):
    flags = list(flags)
    return sum(flags) / len(flags)


def create_texts_df(spark, values):
    return create_df(spark, [(text,) for text in values], "text STRING")


def test_classifier_meets_held_out_accuracy_and_per_label_recall_thresholds(
    spark, sample_dir, caplog
):
    caplog.set_level(logging.INFO, "postpulse")
    predictions = rows(learning.train_sentiment_classifier(spark, sample_dir))
    _, expected = run_sql(
        "SELECT ingest_seq, ingest_seq % 5 = 0, sentiment FROM stored_posts", sample_dir
    )
    assert_rows([row[:3] for row in predictions], expected)
    held_out = [
        (actual, predicted)
        for _, is_held_out, actual, predicted in predictions
        if is_held_out
    ]
    accuracy = fraction_true(actual == predicted for actual, predicted in held_out)
    assert accuracy >= 0.78 and f"{accuracy:.4f}" in caplog.text
    for label in LABELS:
        assert (
            fraction_true(
                predicted == label for actual, predicted in held_out if actual == label
            )
            >= 0.7
        )


def test_classifier_learns_negation_and_ignores_case(spark, tmp_path):
    examples = [
        ("nice day", POSITIVE),
        ("not very nice day", NEGATIVE),
        ("awful day", NEGATIVE),
        ("plain day", NEUTRAL),
    ]
    train_sentiment_model(
        create_df(spark, [*examples * 9, ("rare", POSITIVE)], LABELLED_TEXT_SCHEMA),
        str(tmp_path),
    )
    expected = {
        "NICE": POSITIVE,
        "isn't nice": NEGATIVE,
        "knot nice": POSITIVE,
        "plain": NEUTRAL,
    }
    expected |= {"unseen": NEUTRAL, "": NEUTRAL, "rare": POSITIVE}
    assert_rows(
        SentimentModel(spark, str(tmp_path)).label(create_texts_df(spark, expected)),
        expected.items(),
    )


def test_rare_word_determines_label_in_large_vocabulary(spark, tmp_path):
    common_text = " ".join(map("".join, product("abcdefghijklmnop", repeat=4)))
    examples = [
        *((common_text, label) for label in LABELS),
        ("zebra", POSITIVE),
        ("zombie", NEGATIVE),
        ("zero", NEUTRAL),
    ]
    train_sentiment_model(
        create_df(spark, examples, LABELLED_TEXT_SCHEMA), str(tmp_path)
    )
    assert spark.read.parquet(str(tmp_path)).count() > 65_000
    expected = {"abcd zebra": POSITIVE, "abcd zombie": NEGATIVE}
    assert_rows(
        SentimentModel(spark, str(tmp_path)).label(create_texts_df(spark, expected)),
        expected.items(),
    )


def test_streaming_model_labels_mostly_agree_with_lexicon(spark, sample_dir):
    model_rows = rows(streams.stream_label_with_model(spark, sample_dir))
    _, lexicon_rows = run_sql(LABELLED_LOG, sample_dir)
    assert_rows(
        [post[:-1] for post in model_rows], [post[:-1] for post in lexicon_rows]
    )
    lexicon_labels = {post[0]: post[-1] for post in lexicon_rows}
    assert (
        fraction_true(post[-1] == lexicon_labels[post[0]] for post in model_rows) >= 0.8
    )


def test_learned_weights_predict_polarity_of_held_out_posts(spark, sample_dir):
    lexicon = learning.learn_lexicon_weights(spark, sample_dir)
    _, posts = run_sql(
        "SELECT ingest_seq % 5 = 0, text, sentiment FROM stored_posts", sample_dir
    )
    doc_freq = Counter(
        word
        for held_out, text, _ in posts
        if not held_out
        for word in set(brute_force.split_words(text))
    )
    assert_rows(
        lexicon.drop("weight"), [(word, n) for word, n in doc_freq.items() if n >= 5]
    )
    weights = dict(rows(lexicon.select("word", "weight")))
    assert all(-100 <= weight <= 100 for weight in weights.values())
    signs = {POSITIVE: 1, NEGATIVE: -1}
    eval_posts = [
        (text, signs[sentiment])
        for held_out, text, sentiment in posts
        if held_out and sentiment in signs
    ]
    margins = [
        sign * sum(weights.get(word, 0) for word in brute_force.split_words(text))
        for text, sign in eval_posts
    ]
    assert fraction_true(margin > 0 for margin in margins) >= 0.8
    expected = {"great": POSITIVE, "not great": NEGATIVE}
    assert_rows(
        LexiconScorer(lexicon).label(create_texts_df(spark, expected)), expected.items()
    )


def test_learned_weights_match_reference_log_odds_on_edge_cases(spark, odd_dir):
    posts = [
        (text, sentiment)
        for seq, text, _, _, sentiment in generate_edge_case_tables()["stored_posts"]
        if seq % 5
    ]
    assert_rows(
        learning.learn_lexicon_weights(spark, odd_dir),
        brute_force.compute_word_weights(posts, min_posts=5),
    )


def test_streaming_model_labels_match_batch_on_edge_cases(spark, odd_dir, tmp_path):
    train_sentiment_model(read_table(spark, odd_dir, "stored_posts"), str(tmp_path))
    batch_rows = rows(
        SentimentModel(spark, str(tmp_path)).label(
            labelling.decode_messages(spark, odd_dir)
        )
    )
    assert_rows(streams.stream_label_with_model(spark, odd_dir), batch_rows)
    assert {sentiment for _, text, _, _, sentiment in batch_rows if text == ""} == {
        NEUTRAL
    }


def test_held_out_labels_and_topics_do_not_leak_into_training(spark, odd_dir, tmp_path):
    posts = [
        (
            (seq, text, topic, time, sentiment)
            if seq % 5
            else (seq, text, "planted", time, NEGATIVE)
        )
        for seq, text, topic, time, sentiment in generate_edge_case_tables()[
            "stored_posts"
        ]
    ]
    altered_dir = write_tables(tmp_path, {"stored_posts": posts})
    for report, target_col in (
        (learning.train_sentiment_classifier, "sentiment"),
        (learning.infer_missing_topics, "topic"),
    ):
        assert_rows(
            report(spark, altered_dir).drop(target_col),
            rows(report(spark, odd_dir).drop(target_col)),
        )


def test_polarity_propagation_matches_hand_computed_values_and_is_sign_symmetric(spark):
    posts = create_df(
        spark,
        enumerate(["good new NEW", "new newer", "bad", "", "alone"]),
        "ingest_seq BIGINT, text STRING",
    )
    for sign in (1, -1):
        lexicon = create_df(
            spark, [("good", 80 * sign), ("bad", -60 * sign)], "word STRING, weight INT"
        )
        expected = [("new", 2, 0.3 * sign), ("newer", 1, 0.1 * sign), ("alone", 1, 0.0)]
        assert_rows(propagate_polarity(posts, lexicon, passes=2), expected)


def test_inferred_topics_meet_held_out_accuracy_threshold(spark, sample_dir):
    predictions = rows(learning.infer_missing_topics(spark, sample_dir))
    _, expected = run_sql(
        "SELECT ingest_seq, topic FROM stored_posts WHERE ingest_seq % 5 = 0 OR topic IS NULL",
        sample_dir,
    )
    assert_rows([row[:2] for row in predictions], expected)
    assert all(predicted is not None for _, _, predicted in predictions)
    assert (
        fraction_true(
            topic == predicted
            for _, topic, predicted in predictions
            if topic is not None
        )
        >= 0.5
    )


def test_text_without_known_words_falls_back_to_most_frequent_topic(spark):
    training_df = create_df(
        spark,
        [("goal", "sport")] * 3 + [("chip", "")] * 4 + [("goal", None)] * 9,
        "text STRING, topic STRING",
    )
    expected = {"GOAL": "sport", "unseen": "", "": ""}
    assert_rows(
        TopicModel(training_df).predict(create_texts_df(spark, expected)),
        expected.items(),
    )
    assert rows(
        TopicModel(training_df.filter("topic IS NULL")).predict(
            create_texts_df(spark, ["goal"])
        )
    ) == [("goal", None)]


def test_author_clusters_match_reference_k_means(spark, data_dir):
    sql = f"SELECT author, list(sentiment) FROM ({LABELLED_MESSAGES}) WHERE author IS NOT NULL GROUP BY ALL"
    _, author_labels = run_sql(sql, data_dir)
    active_authors = {
        author: labels for author, labels in author_labels if len(labels) >= 5
    }
    points = {
        author: tuple(labels.count(label) / len(labels) for label in LABELS)
        for author, labels in active_authors.items()
    }
    clusters = brute_force.k_means(points, list(INITIAL_CENTROIDS), 20)
    assert_rows(
        authors.cluster_authors_by_mood(spark, data_dir),
        [
            (name, len(active_authors[name]), cluster_id)
            for name, cluster_id in clusters.items()
        ],
    )


@pytest.mark.parametrize("max_passes", [1, 2, 20])
def test_clustering_breaks_ties_by_lowest_id_and_respects_iteration_limit(
    spark, max_passes
):
    label_counts = {
        f"{a} {b} {6 - a - b}": (a, b, 6 - a - b)
        for a in range(7)
        for b in range(7 - a)
        if a + b > 1
    }
    posts = [
        (author, label)
        for author, counts in label_counts.items()
        for label, n in zip(LABELS, counts)
        for _ in range(n)
    ]
    points = {
        author: tuple(n / 6 for n in counts) for author, counts in label_counts.items()
    }
    clusters = cluster_authors_by_sentiment(
        create_df(spark, posts, "author STRING, sentiment STRING"),
        max_passes=max_passes,
    )
    assert_rows(
        clusters.drop("n_posts"),
        brute_force.k_means(points, list(INITIAL_CENTROIDS), max_passes).items(),
    )


def test_forecast_outperforms_previous_day_baseline(spark, sample_dir):
    sql = f"SELECT topic, {bucket_start_sql(3600)}, count(*) FROM ({VALID_TIME_POSTS}) WHERE topic IS NOT NULL GROUP BY ALL"
    counts = defaultdict(
        int, {(topic, at(start)): n for topic, start, n in run_sql(sql, sample_dir)[1]}
    )
    hours = [at(1_710_633_600 + 3_600 * hour) for hour in range(24)]
    topics = {topic for topic, start in counts if start < hours[0]}
    forecast = rows(learning.forecast_topic_volume(spark, sample_dir))
    assert_rows(
        [row[:3] for row in forecast],
        [(topic, hour, counts[topic, hour]) for topic in topics for hour in hours],
    )
    error = sum((n_posts - predicted) ** 2 for _, _, n_posts, predicted in forecast)
    naive_error = sum(
        (n_posts - counts[topic, hour.replace(day=16)]) ** 2
        for topic, hour, n_posts, _ in forecast
    )
    assert error <= 0.6 * naive_error


def test_forecast_excludes_target_day_from_history_and_keeps_dormant_topics(spark):
    history = [("daily", T - day * 86_400 + 3_600) for day in (1, 2, 3)]
    history += [("dormant", 0.0), (None, T - 5), ("daily", None)]
    future_posts = [("daily", T + 7_200), ("new", T), ("daily", T + 86_400)]
    forecast = forecast_day(
        create_df(spark, history + future_posts, "topic STRING, timestamp DOUBLE"),
        date(2024, 1, 1),
    )
    assert forecast.count() == 48
    assert_rows(
        forecast.filter("n_posts > 0 OR forecast <> 0"),
        [("daily", at(T + 3_600), 0, 1.0), ("daily", at(T + 7_200), 1, 0.0)],
    )


def test_forecast_includes_month_old_posts_with_decayed_weight(spark):
    history = [("recent", T - 86_400), ("earlier", T - 29 * 86_400)]
    forecast = forecast_day(
        create_df(spark, history, "topic STRING, timestamp DOUBLE"), date(2024, 1, 1)
    )
    # The earlier post is two half-lives older, so it has a quarter of the weight.
    assert_rows(
        forecast.filter("forecast > 0"),
        [("recent", at(T), 0, 0.8), ("earlier", at(T), 0, 0.2)],
    )


def test_detects_cross_topic_theme_and_ignores_topic_specific_vocabulary(spark):
    rng = random.Random(12)
    vocabularies = {
        topic: [topic + "".join(rng.choices("bcdfg", k=5)) for _ in range(12)]
        for topic in "hijklmpq"
    }
    theme_words = "comet orbit telescope crater".split()
    posts = []
    for post_id in range(4_000):
        topic = rng.choice(list(vocabularies))
        words = [
            *rng.sample(vocabularies[topic], 4),
            *(rng.sample(theme_words, 3) if post_id % 20 == 0 else []),
        ]
        rng.shuffle(words)
        posts.append((" ".join(words), topic, NEUTRAL))
    themes_df = describe_themes(
        create_df(spark, posts, "text STRING, topic STRING, sentiment STRING")
    )
    summary = themes_df.select(
        F.sort_array(F.split("words", " ")), "n_posts", F.col("main_topic_pct") < 25
    )
    assert_rows(summary, [(sorted(theme_words), 200, True), (None, 3_800, True)])


def test_sample_data_stories_span_multiple_topics(spark, sample_dir):
    stories = rows(
        learning.discover_stories(spark, sample_dir)
        .filter("theme IS NOT NULL")
        .select("main_topic_pct")
    )
    assert len(stories) >= 10 and fraction_true(pct < 50 for (pct,) in stories) >= 0.8


def test_detects_synthetic_themes_and_ignores_noise_and_repeated_spam(spark):
    rng = random.Random(11)
    noise = ["".join(rng.choices("bcdfg", k=6)) for _ in range(150)]
    themes = {
        POSITIVE: "oven dough yeast crust flour".split(),
        NEGATIVE: "train delay platform ticket".split(),
    }
    posts = [("buy cheap pills https://spam.example/now", "ads", NEUTRAL)] * 500
    for _ in range(4_000):
        label = rng.choices(LABELS, weights=[1, 18, 1])[0]
        words = [
            *rng.sample(noise, 4),
            "the",
            *(rng.sample(themes[label], 3) if label in themes else []),
        ]
        rng.shuffle(words)
        posts.append((" ".join(words), rng.choice(["a", "b", None]), label))
    themes_df = describe_themes(
        create_df(spark, posts, "text STRING, topic STRING, sentiment STRING")
    )
    n_posts = Counter(label for _, _, label in posts)
    expected = [
        (sorted(themes[POSITIVE]), n_posts[POSITIVE], 100.0, 0.0),
        (sorted(themes[NEGATIVE]), n_posts[NEGATIVE], 0.0, 100.0),
        (None, n_posts[NEUTRAL], 0.0, 0.0),
    ]
    assert_rows(
        themes_df.select(
            F.sort_array(F.split("words", " ")), "n_posts", "pos_pct", "neg_pct"
        ),
        expected,
    )


def test_stories_count_each_post_once(spark, data_dir):
    themes = rows(learning.discover_stories(spark, data_dir).select("theme", "n_posts"))
    assert len(dict(themes)) == len(themes)
    assert [(sum(n_posts for _, n_posts in themes),)] == run_sql(
        "SELECT count(*) FROM story_posts", data_dir
    )[1]


def test_themes_are_coherent_span_topics_and_are_measured_on_all_posts(
    spark, data_dir, sample_dir
):
    queries = (
        f"SELECT {TOKENS}, topic, sentiment, '{name}' FROM {name}"
        for name in ("stored_posts", "story_posts")
    )
    posts = run_sql(" UNION ALL ".join(queries), data_dir)[1]
    inverted_index = defaultdict(set)
    for post_id, (words, *_) in enumerate(posts):
        for word in words:
            inverted_index[word].add(post_id)

    def npmi(a, b):
        p_a, p_b, p_ab = (
            len(ids) / len(posts)
            for ids in (
                inverted_index[a],
                inverted_index[b],
                inverted_index[a] & inverted_index[b],
            )
        )
        return math.log(p_a * p_b / p_ab) / math.log(p_ab) if p_ab else -1

    themes, covered_ids = sorted(rows(learning.discover_themes(spark, data_dir))), set()
    assert [theme for theme, *_ in themes] == list(range(1, len(themes) + 1))
    assert set(Counter(word for _, words, *_ in themes for word in words).values()) <= {
        1
    }
    for _, words, n_posts, *shares in themes:
        matched_ids = [
            post_id
            for post_id, n in Counter(
                i for word in words for i in inverted_index[word]
            ).items()
            if n >= 2
        ]
        topics, labels = (
            Counter(posts[post_id][column] for post_id in matched_ids)
            for column in (1, 2)
        )
        assert (
            5 <= len(words) <= 15
            and fmean(npmi(*pair) for pair in combinations(words, 2)) >= 0.4
        )
        assert n_posts == len(matched_ids) and all(
            2 * n <= n_posts for topic, n in topics.items() if topic is not None
        )
        assert shares == pytest.approx(
            [labels[label] / n_posts * 100 for label in (POSITIVE, NEGATIVE, NEUTRAL)]
        )
        covered_ids |= set(matched_ids)
    if data_dir == sample_dir:
        assert 30 <= len(themes) <= 70
        assert (
            fraction_true(
                post_id in covered_ids
                for post_id, post in enumerate(posts)
                if post[3] == "story_posts"
            )
            >= 0.4
        )


@pytest.mark.parametrize(
    "report",
    [
        learning.train_sentiment_classifier,
        learning.learn_lexicon_weights,
        learning.infer_missing_topics,
        learning.forecast_topic_volume,
    ],
    ids=lambda report: report.__name__,
)
def test_ml_job_is_deterministic_on_edge_cases_and_handles_empty_input(
    spark, odd_dir, empty_dir, report
):
    assert_rows(report(spark, odd_dir), rows(report(spark, odd_dir)))
    assert report(spark, empty_dir).isEmpty()
