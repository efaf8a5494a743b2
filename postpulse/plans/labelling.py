"""Reports on publishing, decoding and labelling."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.jobs.messages import label_and_write_topic_shares, publish
from postpulse.operators.messages import decode_posts, parse_messages, sample_messages
from postpulse.operators.scoring import (
    build_emoticon_scorer,
    estimate_label_counts,
    compute_label_agreement,
)
from postpulse.plans.inputs import (
    load_lexicon_scorer,
    messages,
    stored_posts,
    read_repartitioned_posts,
)
from postpulse.schema import SENT_POST_SCHEMA
from postpulse.session import new_temp_path
from postpulse.sources.channels import JsonLines, MessageLog
from postpulse.sources.stores import ParquetStore
from postpulse.sources.tables import read_table, repartition_if_small, table_path


def publish_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outgoing posts as JSON Lines, then read the messages back with their parsed fields."""
    destination = JsonLines(new_temp_path(spark, "messages"))
    publish(read_table(spark, data_dir, "outgoing_posts"), destination)
    return parse_messages(destination.read(spark), SENT_POST_SCHEMA).drop("well_formed")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the message log into posts, dropping messages that are malformed or have no text."""
    return decode_posts(messages(spark, data_dir).select("log_offset", "value"))


def score_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored post's polarity and label with the lexicon, ignoring its stored label."""
    scored_df = load_lexicon_scorer(spark, data_dir).score(
        read_repartitioned_posts(spark, data_dir)
    )
    return scored_df.select("ingest_seq", "hits", "polarity", "sentiment")


def label_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score long documents with the lexicon scorer, treating each document as a single text."""
    scored_df = load_lexicon_scorer(spark, data_dir).score(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    return scored_df.select("doc_id", "hits", "polarity", "sentiment")


def label_with_custom_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stored posts with a custom Python function (the emoticon scorer), labelling failures as neutral."""
    scored_df = build_emoticon_scorer().score(stored_posts(spark, data_dir))
    return scored_df.select("ingest_seq", "polarity", "failed", "sentiment")


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored labels with lexicon labels to assess the impact of switching scorers."""
    agreement_df = compute_label_agreement(
        read_repartitioned_posts(spark, data_dir), load_lexicon_scorer(spark, data_dir)
    )
    return agreement_df.withColumnRenamed("new_label", "lexicon_label")


def sampled_sentiment_share(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the message log's label counts by decoding and scoring only a random `fraction` of it."""
    sample_df = decode_posts(sample_messages(messages(spark, data_dir), fraction, seed))
    return estimate_label_counts(
        load_lexicon_scorer(spark, data_dir).label(sample_df), fraction
    )


def messages_to_topic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and store raw messages, then compute each topic's label shares over the latest posts."""
    base_dir = new_temp_path(spark, "topic-shares")
    message_log = MessageLog(table_path(data_dir, "post_messages"))
    store = ParquetStore(f"{base_dir}/store")
    scorer = load_lexicon_scorer(spark, data_dir)
    return label_and_write_topic_shares(
        spark,
        message_log,
        store,
        scorer,
        f"{base_dir}/checkpoint",
        f"{base_dir}/shares",
    )
