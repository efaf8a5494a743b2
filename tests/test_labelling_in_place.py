"""Tests that each scorer appends one column and preserves all input rows and columns. All posts are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from postpulse.learning.sentiment import SentimentModel, train_sentiment_model
from postpulse.learning.topics import TopicModel
from postpulse.operators.lookup import MAX_DICTIONARY_BYTES
from postpulse.operators.scoring import FunctionScorer, LexiconScorer
from postpulse.schema import NEGATIVE, NEUTRAL, POSITIVE
from tests.support import create_df, get_physical_plan, rows

LABELS = {"good": POSITIVE, "bad": NEGATIVE, "": NEUTRAL, None: NEUTRAL}

EDGE_CASE_COLUMNS = [
    "IF(id % 8 < 4, named_struct('from', 'ann', 'to', NULL), named_struct('from', NULL, 'to', 'ann')) AS route",
    "map('key', array(id % 2, NULL)) AS tags",
    "'ann' AS `user.id`",
    "double('NaN') AS `back``tick`",
    "timestamp_seconds(0) AS `row`",
    *(
        f"'{name}' AS {name}"
        for name in ("word", "words", "entry", "polarity", "failed", "_SPARE_0")
    ),
]


@pytest.fixture(scope="module")
def labellers(spark, word_lists, tmp_path_factory):
    """Return a labeller factory per scorer, taking a size limit. The topic model is trained with labels as topics."""
    training_rows = [(text, label, label) for text, label in LABELS.items()] * 5
    posts = create_df(
        spark, training_rows, "text STRING, topic STRING, sentiment STRING"
    )
    model_path = str(tmp_path_factory.mktemp("model"))
    train_sentiment_model(
        posts.withColumn("text", F.expr("IF(text <> '', text, 'plain')")), model_path
    )
    return {
        "lexicon": lambda limit: LexiconScorer(*word_lists, limit).label,
        "model": lambda limit: SentimentModel(spark, model_path, limit).label,
        "topics": lambda limit: TopicModel(posts, limit).predict,
        "function": lambda limit: FunctionScorer({"good": 1, "bad": -1}.get).label,
    }


def create_user_table(ids_df):
    """Build a table with no unique key, duplicate rows, and rows that differ only in the position of a nested null."""
    text = F.get(F.lit(list(LABELS)), (F.col("id") % 4).cast("int"))
    return ids_df.select(text.alias("text"), *map(F.expr, EDGE_CASE_COLUMNS))


def to_reprs(records):
    return [repr(record) for record in records]


def expected_rows(table):
    return to_reprs((*row, LABELS[row[0]]) for row in rows(table))


@pytest.mark.parametrize("name", ["lexicon", "model", "topics", "function"])
def test_labelling_appends_one_column_without_shuffling_or_reordering(
    spark, labellers, name
):
    table = create_user_table(spark.range(0, 24, 1, 3))
    labelled = labellers[name](MAX_DICTIONARY_BYTES)(table)
    assert labelled.schema[:-1] == table.schema and to_reprs(
        rows(labelled)
    ) == expected_rows(table)
    assert not re.search(
        "Exchange|Sort|Join|BatchEvalPython", get_physical_plan(labelled)
    )


@pytest.mark.parametrize("name", ["lexicon", "model", "topics"])
def test_labelling_preserves_rows_and_columns_when_lookup_exceeds_size_limit(
    spark, labellers, name
):
    table = create_user_table(spark.range(0, 24, 1, 1))
    labelled = labellers[name](0)(table)
    assert labelled.dtypes[:-1] == table.dtypes and sorted(
        to_reprs(rows(labelled))
    ) == sorted(expected_rows(table))


@pytest.mark.parametrize("limit", [MAX_DICTIONARY_BYTES, 0])
def test_streaming_labelling_is_stateless_and_matches_batch(
    spark, labellers, tmp_path, limit
):
    source, output, checkpoint = (
        str(tmp_path / name) for name in ("numbers", "output", "checkpoint")
    )
    spark.range(0, 24, 1, 2).write.parquet(source)
    labelled = labellers["lexicon"](limit)(
        create_user_table(spark.readStream.schema("id LONG").parquet(source))
    )
    query = labelled.writeStream.trigger(availableNow=True).start(
        output, "parquet", checkpointLocation=checkpoint
    )
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    assert sorted(to_reprs(rows(spark.read.parquet(output)))) == sorted(
        expected_rows(create_user_table(spark.range(24)))
    )


def test_labelling_preserves_columns_with_duplicate_names(spark, scorer):
    table = spark.range(1).selectExpr("1 AS n", "'good' AS text", "2 AS n")
    assert scorer.label(table).first() == (1, "good", 2, POSITIVE)
