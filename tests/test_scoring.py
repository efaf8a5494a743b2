import re
import sys
from types import ModuleType, SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions.polarity import label
from postpulse.operators.messages import decode_posts
from postpulse.operators.scoring import (
    FunctionScorer,
    LexiconScorer,
    load_english_lexicon,
    filter_by_label,
    build_textblob_scorer,
)
from postpulse.schema import NEGATIVE, NEUTRAL, POSITIVE
from tests import brute_force
from tests.odd_data import LEXICON, MODIFIERS
from tests.support import assert_rows, create_df, get_physical_plan, rows

POLARITIES = {
    "good launch today": 0.6,
    "a very good match": 0.9,
    "GREAT album!": 0.8,
    "not bad at all": 0.3,
    "this is not very good": -0.45,
    "it ISN'T good": -0.3,
    "it isn’t good": 0.6,
    "not very very good": 0.9,
    "very not good": -0.3,
    "not a good one": 0.6,
    "not...\n\tgood": -0.3,
    "very best": 1.0,
    "no super good": -0.8 / 3,
    "good and bad": 0.0,
    "meh good": 0.3,
    "ПЛОХО": -0.6,
    "génial": 0.0,
    "well done": 0.0,
    "good4u": 0.6,
    "": 0.0,
    None: 0.0,
}

TEXT_FRAGMENTS = st.sampled_from(
    [*LEXICON, *MODIFIERS, " ", " ", " ", "n't", "N'T", "x", "İ", "Σ", "!", "\n", "7"]
)
TEXTS = st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=40, max_size=80)


def create_texts_df(spark, texts):
    return create_df(spark, [(text,) for text in texts], "text STRING")


@pytest.fixture(scope="module")
def joining_scorer(word_lists):
    return LexiconScorer(*word_lists, max_broadcast_bytes=0)


def test_known_polarities(spark, scorer):
    assert_rows(
        scorer.score(create_texts_df(spark, POLARITIES)).select("text", "polarity"),
        POLARITIES.items(),
    )


@settings(max_examples=10, deadline=None, database=None)
@given(TEXTS)
def test_scores_and_hits_match_brute_force(spark, scorer, values):
    posts = create_texts_df(spark, values)
    assert_rows(
        scorer.score(posts),
        [(text, *brute_force.polarity(text, LEXICON, MODIFIERS)) for text in values],
    )
    assert_rows(
        scorer.hits(posts),
        [
            hit
            for text in values
            for hit in brute_force.score_words(text, LEXICON, MODIFIERS)
        ],
    )


def test_lexicon_above_broadcast_limit_returns_same_rows(spark, scorer, joining_scorer):
    posts = create_texts_df(spark, [*POLARITIES, *POLARITIES, "very good " * 3_000])
    assert_rows(joining_scorer.score(posts), rows(scorer.score(posts)))
    assert_rows(joining_scorer.hits(posts), rows(scorer.hits(posts)))


def test_scoring_tokenizes_once_without_shuffle_sort_join_or_python_udf(spark, scorer):
    posts = spark.range(3).select(F.col("id").cast("string").alias("text"))
    plan = get_physical_plan(
        filter_by_label(scorer.score(posts).filter("polarity < 0.9"), POSITIVE)
    )
    assert (
        not re.search("Exchange|Sort|Join|Python", plan)
        and plan.count("regexp_extract_all") == 1
    )


def test_lexicon_is_not_materialized_per_row_regardless_of_surrounding_operators(
    spark, scorer
):
    messages = spark.range(3).select(
        "id", F.to_json(F.struct(F.col("id").alias("text"))).alias("value")
    )
    input_dfs = [
        decode_posts(messages),
        messages.withColumns({"text": F.upper("value"), "draw": F.rand(0)}),
        messages.groupBy("id").agg(F.upper(F.max("value")).alias("text")),
        scorer.label(decode_posts(messages)).limit(2),
    ]
    for posts in input_dfs:
        plan = get_physical_plan(
            scorer.score(posts).filter("id >= 0 AND hits < 9").limit(5)
        )
        plan_nodes = [
            line
            for line in plan.splitlines()
            if "Subquery" in line and "- Subquery" not in line
        ]
        assert plan_nodes and all(
            "lambdafunction(" in line
            for line in plan_nodes
            if "- ReusedSubquery" not in line
        )


def test_scoring_preserves_duplicates_and_rows_differing_only_in_null_position(
    spark, scorer
):
    records = [("very good", "a", None)] * 3 + [
        ("very good", None, "a"),
        (None, None, None),
        (None, None, None),
    ]
    scored_df = scorer.score(
        create_df(spark, records, "text STRING, topic STRING, word STRING").coalesce(1)
    )
    assert_rows(
        scored_df,
        [
            (*row, 1, 0.9, POSITIVE) if row[0] else (*row, 0, 0.0, NEUTRAL)
            for row in records
        ],
    )


def test_last_word_of_long_text_is_scored(spark, scorer):
    long_text_df = create_texts_df(spark, ["filler " * 200_000 + "not good"])
    assert rows(scorer.score(long_text_df).drop("text")) == [(1, -0.3, NEGATIVE)]
    assert rows(scorer.hits(long_text_df)) == [("good", -30.0)]


def test_empty_lexicon_labels_all_posts_neutral(spark, word_lists):
    empty_scorer = LexiconScorer(*(df.limit(0) for df in word_lists))
    assert rows(empty_scorer.label(create_texts_df(spark, ["good"]))) == [
        ("good", NEUTRAL)
    ]


def test_built_in_lexicon_labels_english_text(spark):
    expected = {
        "What a wonderful day": POSITIVE,
        "I don't love it": NEGATIVE,
        "See you at noon": NEUTRAL,
    }
    assert_rows(
        LexiconScorer(load_english_lexicon(spark)).label(
            create_texts_df(spark, expected)
        ),
        expected.items(),
    )


def test_label_follows_polarity_sign_without_neutral_threshold(spark):
    polarities = create_df(
        spark,
        [(1e-300,), (-1e-300,), (0.0,), (-0.0,), (float("nan"),), (None,)],
        "polarity DOUBLE",
    )
    assert rows(polarities.select(label("polarity"))) == [
        (POSITIVE,),
        (NEGATIVE,),
        *[(NEUTRAL,)] * 4,
    ]


def test_function_scorer_isolates_failures_per_row(spark):
    scorer = FunctionScorer(lambda text: None if text == "none" else float(text))
    expected = [
        ("0.5", 0.5, False, POSITIVE),
        ("-2", -2.0, False, NEGATIVE),
        ("0", 0.0, False, NEUTRAL),
        ("raises", 0.0, True, NEUTRAL),
        ("nan", 0.0, True, NEUTRAL),
        ("none", 0.0, True, NEUTRAL),
        ("", 0.0, False, NEUTRAL),
        (None, 0.0, False, NEUTRAL),
    ]
    scored_df = scorer.score(
        create_texts_df(spark, [row[0] for row in expected]).coalesce(1)
    )
    assert_rows(scored_df, expected)
    assert (
        get_physical_plan(filter_by_label(scored_df, POSITIVE)).count("ArrowEvalPython")
        == 1
    )


def test_textblob_scorer_uses_library_polarity(spark, monkeypatch):
    textblob_stub = ModuleType("textblob")
    textblob_stub.TextBlob = lambda text: SimpleNamespace(
        sentiment=SimpleNamespace(polarity=len(text) - 2)
    )
    monkeypatch.setitem(sys.modules, "textblob", textblob_stub)
    expected = {"a": NEGATIVE, "ab": NEUTRAL, "abc": POSITIVE, "": NEUTRAL}
    assert_rows(
        build_textblob_scorer().label(create_texts_df(spark, expected)),
        expected.items(),
    )


def test_textblob_scorer_fails_fast_when_library_is_missing(spark, monkeypatch):
    monkeypatch.setitem(sys.modules, "textblob", None)
    with pytest.raises(ImportError, match="needs the textblob package"):
        build_textblob_scorer()


def test_filter_by_label_rejects_unknown_label(spark):
    with pytest.raises(ValueError, match="unknown label"):
        filter_by_label(create_df(spark, [], "sentiment STRING"), "positive")
