"""Reports that train models on stored posts. Those that measure accuracy use a 20% holdout set and log the result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.learning.forecast import forecast_day
from postpulse.learning.holdout import is_held_out, report_accuracy
from postpulse.learning.lexicon import learn_weights
from postpulse.learning.sentiment import SentimentModel, train_sentiment_model
from postpulse.learning.themes import describe_themes
from postpulse.learning.topics import TopicModel
from postpulse.learning.word_clusters import find_coherent_themes
from postpulse.plans.inputs import stored_posts, read_repartitioned_posts
from postpulse.session import new_temp_path
from postpulse.sources.tables import read_table, replace_table, repartition_if_small


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the stored labels, save it, and return each post's stored and predicted label."""
    posts_df = read_repartitioned_posts(spark, data_dir)
    base_dir = new_temp_path(spark, "sentiment-classifier")
    train_sentiment_model(posts_df.filter(~is_held_out()), f"{base_dir}/model")
    labelled_df = SentimentModel(spark, f"{base_dir}/model").label(
        posts_df.withColumn("stored", F.col("sentiment"))
    )
    comparison_df = labelled_df.select(
        "ingest_seq",
        is_held_out().alias("held_out"),
        F.col("stored").alias("sentiment"),
        F.col("sentiment").alias("predicted"),
    )
    predictions_df = replace_table(comparison_df, f"{base_dir}/predictions")
    report_accuracy(predictions_df, "sentiment", "predicted")
    return predictions_df


def learn_lexicon_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word weights from the stored labels and write them as a lexicon for `LexiconScorer`."""
    weights_df = learn_weights(
        read_repartitioned_posts(spark, data_dir).filter(~is_held_out())
    )
    return replace_table(weights_df, new_temp_path(spark, "learned-lexicon"))


def infer_missing_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a topic from the text for posts with a null topic and for the holdout set."""
    posts_df = read_repartitioned_posts(spark, data_dir)
    inferred_df = TopicModel(posts_df.filter(~is_held_out())).predict(
        posts_df.filter(is_held_out() | F.col("topic").isNull())
    )
    predictions_df = replace_table(
        inferred_df.select("ingest_seq", "topic", "predicted_topic"),
        new_temp_path(spark, "topics"),
    )
    report_accuracy(predictions_df, "topic", "predicted_topic")
    return predictions_df


def forecast_topic_volume(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 17)
) -> DataFrame:
    """Forecast each topic's hourly volume on `day` from the preceding days and return it with the actuals."""
    return forecast_day(stored_posts(spark, data_dir), day)


def discover_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-topic themes in `stored_posts` and `story_posts`, with their words, volume and label percentages."""
    return find_coherent_themes(
        repartition_if_small(
            stored_posts(spark, data_dir).union(
                read_table(spark, data_dir, "story_posts")
            )
        )
    )


def discover_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post in `story_posts` to at most one story, with each story's words, volume and label percentages."""
    return describe_themes(
        repartition_if_small(read_table(spark, data_dir, "story_posts"))
    )
