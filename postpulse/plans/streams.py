"""Reports that replay a table through a streaming job and return the job's final output."""

from pyspark.sql import DataFrame, SparkSession

from postpulse.jobs.dashboard import read_panels
from postpulse.jobs.messages import label_new_messages, publish
from postpulse.learning.sentiment import SentimentModel, train_sentiment_model
from postpulse.operators.dashboard import combine_panel_metrics
from postpulse.operators.messages import decode_posts, parse_messages
from postpulse.operators.metrics import drop_null_topic, compute_sentiment_kpis
from postpulse.operators.recent import drop_invalid_time
from postpulse.operators.scoring import Scorer
from postpulse.plans.inputs import (
    load_lexicon_scorer,
    messages,
    stored_posts,
    read_repartitioned_posts,
)
from postpulse.schema import POST_SCHEMA, SENT_POST_SCHEMA, POST_WITH_LINEAGE_SCHEMA
from postpulse.session import new_temp_path
from postpulse.sources.channels import EARLIEST, JsonLines, MessageLog
from postpulse.sources.stores import ParquetStore
from postpulse.sources.tables import read_table, repartition_if_small
from postpulse.streaming import dashboard, metrics
from postpulse.streaming.labelling import start_labelling
from postpulse.streaming.publishing import start_publishing
from postpulse.streaming.quarantine import read_quarantine, start_quarantine
from postpulse.streaming.replay import replay
from postpulse.streaming.running import ZERO_INTERVAL_TRIGGER


def new_job_folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """Return new temporary output and checkpoint paths for a job."""
    base_dir = new_temp_path(spark, purpose)
    return f"{base_dir}/output", f"{base_dir}/checkpoint"


def read_posts_with_offsets(spark: SparkSession, store: ParquetStore) -> DataFrame:
    """Read a store populated from a message log, including each post's log offset."""
    return store.read(spark, POST_WITH_LINEAGE_SCHEMA).select(
        "log_offset", *POST_SCHEMA.fieldNames(), "sentiment"
    )


def _label_message_log(
    spark: SparkSession, data_dir: str, scorer: Scorer, drop_resends: bool = False
) -> DataFrame:
    output_dir, checkpoint_dir = new_job_folders(spark, "labelling")
    store = ParquetStore(output_dir)
    replay(
        messages(spark, data_dir),
        lambda source: start_labelling(
            spark,
            MessageLog(source.inbox),
            store,
            scorer,
            checkpoint_dir,
            start=EARLIEST,
            drop_resends=drop_resends,
        ),
        order="log_offset",
    )
    return read_posts_with_offsets(spark, store)


def stream_enrich_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the message stream and return the stored posts."""
    return _label_message_log(spark, data_dir, load_lexicon_scorer(spark, data_dir))


def stream_enrich_without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and label the message stream, keeping each first delivery, and return the stored posts."""
    return _label_message_log(
        spark, data_dir, load_lexicon_scorer(spark, data_dir), drop_resends=True
    )


def stream_label_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the stored posts, label the message stream with it, and return the newly stored posts."""
    model_path = new_temp_path(spark, "sentiment-model")
    train_sentiment_model(read_repartitioned_posts(spark, data_dir), model_path)
    return _label_message_log(spark, data_dir, SentimentModel(spark, model_path))


def stream_quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages from the stream over two runs and return each one's failure reason."""
    output_dir, checkpoint_dir = new_job_folders(spark, "quarantine")
    replay(
        messages(spark, data_dir),
        lambda source: start_quarantine(source.stream(), output_dir, checkpoint_dir),
        order="log_offset",
        runs=2,
    )
    return read_quarantine(spark, output_dir).select("log_offset", "reason", "stored")


def stream_publish_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outgoing posts as a stream over two runs and return the parsed messages."""
    output_dir, checkpoint_dir = new_job_folders(spark, "publishing")
    destination = JsonLines(output_dir)
    posts_df = read_table(spark, data_dir, "outgoing_posts")
    replay(
        posts_df,
        lambda source: start_publishing(source.stream(), destination, checkpoint_dir),
        runs=2,
    )
    return parse_messages(destination.read(spark), SENT_POST_SCHEMA).select(
        *SENT_POST_SCHEMA.fieldNames()
    )


def publish_enrich_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: publish the outgoing posts, label the stream, and compute KPIs per topic."""
    channel = JsonLines(new_temp_path(spark, "messages"))
    publish(
        repartition_if_small(read_table(spark, data_dir, "outgoing_posts")), channel
    )
    output_dir, checkpoint_dir = new_job_folders(spark, "labelling")
    store = ParquetStore(output_dir)
    label_new_messages(
        spark, channel, store, load_lexicon_scorer(spark, data_dir), checkpoint_dir
    )
    return compute_sentiment_kpis(
        drop_null_topic(drop_invalid_time(store.read(spark))), "topic"
    )


def stream_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard from a stream of stored posts over two runs and return its final metrics."""
    output_dir, checkpoint_dir = new_job_folders(spark, "dashboard")
    replay(
        stored_posts(spark, data_dir),
        lambda source: dashboard.start_dashboard(
            source.stream(), output_dir, checkpoint_dir, trigger=ZERO_INTERVAL_TRIGGER
        ),
        order="ingest_seq",
        runs=2,
    )
    return combine_panel_metrics(read_panels(spark, output_dir))


def stream_latest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the feed directly from the message stream and return the final feed."""
    output_dir, checkpoint_dir = new_job_folders(spark, "feed")
    scorer = load_lexicon_scorer(spark, data_dir)
    replay(
        messages(spark, data_dir),
        lambda source: dashboard.start_feed(
            source.stream(),
            scorer,
            output_dir,
            checkpoint_dir,
            trigger=ZERO_INTERVAL_TRIGGER,
        ),
        order="log_offset",
    )
    return dashboard.read_feed(spark, output_dir)


def stream_topic_recent_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each topic's KPIs from that topic's latest 2,000 posts, over two runs."""
    output_dir, checkpoint_dir = new_job_folders(spark, "topic-kpis")
    replay(
        stored_posts(spark, data_dir),
        lambda source: dashboard.start_topic_kpis(
            source.stream(), output_dir, checkpoint_dir, trigger=ZERO_INTERVAL_TRIGGER
        ),
        order="ingest_seq",
        runs=2,
    )
    return dashboard.read_topic_kpis(spark, output_dir)


def stream_volume_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update per-minute post counts directly from the message stream, including arbitrarily late posts."""
    output_dir, checkpoint_dir = new_job_folders(spark, "volume")
    replay(
        messages(spark, data_dir),
        lambda source: metrics.start_volume(
            decode_posts(source.stream()), output_dir, checkpoint_dir
        ),
        order="log_offset",
    )
    return metrics.read_volume(spark, output_dir)


def stream_positive_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the message stream and update the positive share per five-minute bucket."""
    output_dir, checkpoint_dir = new_job_folders(spark, "positive-share")
    scorer = load_lexicon_scorer(spark, data_dir)
    replay(
        messages(spark, data_dir),
        lambda source: metrics.start_positive_share(
            decode_posts(source.stream()), output_dir, checkpoint_dir, scorer=scorer
        ),
        order="log_offset",
    )
    return metrics.read_positive_share(spark, output_dir).drop("n_positive")


def stream_topic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the message stream and update the topic-by-label count matrix, over two runs."""
    output_dir, checkpoint_dir = new_job_folders(spark, "topic-matrix")
    scorer = load_lexicon_scorer(spark, data_dir)
    replay(
        messages(spark, data_dir),
        lambda source: metrics.start_topic_matrix(
            decode_posts(source.stream()), output_dir, checkpoint_dir, scorer=scorer
        ),
        order="log_offset",
        runs=2,
    )
    return metrics.read_topic_matrix(spark, output_dir)


def stream_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored posts and return the topics and one-hour windows whose final counts are mostly negative."""
    output_dir, checkpoint_dir = new_job_folders(spark, "alerts")
    replay(
        stored_posts(spark, data_dir),
        lambda source: metrics.start_negative_alerts(
            source.stream(), output_dir, checkpoint_dir
        ),
        order="ingest_seq",
    )
    return metrics.read_negative_alerts(spark, output_dir)


def stream_closed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each minute's final post count once, using a ten-minute watermark for late posts."""
    output_dir, checkpoint_dir = new_job_folders(spark, "closed-minutes")
    replay(
        stored_posts(spark, data_dir),
        lambda source: metrics.start_closed_buckets(
            source.stream(), output_dir, checkpoint_dir
        ),
        order="ingest_seq",
    )
    return metrics.read_closed_buckets(spark, output_dir)
