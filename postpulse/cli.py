"""The command line: one subcommand per job. Run `python -m postpulse --help`."""

import argparse
import inspect
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postpulse.jobs import counts, exports, messages, reconciling, upkeep
from postpulse.jobs.dashboard import read_panels, refresh_dashboard
from postpulse.learning.forecast import forecast_day
from postpulse.learning.sentiment import SentimentModel, train_sentiment_model
from postpulse.operators import scoring
from postpulse.operators.dashboard import PANELS, SPARSE_PANELS
from postpulse.operators.messages import decode_posts
from postpulse.operators.recent import WINDOW_POSTS
from postpulse.plans import (
    authors,
    dashboard,
    history,
    labelling,
    learning,
    quality,
    streams,
    words,
)
from postpulse.plans import exports as export_reports
from postpulse.schema import LABELS, SENT_POST_SCHEMA
from postpulse.session import build_session, new_temp_path
from postpulse.sources.channels import (
    EARLIEST,
    LATEST,
    JsonLines,
    KafkaTopic,
    MessageLog,
    MessageSource,
    PartitionedLog,
    with_source_metadata,
)
from postpulse.sources.stores import (
    TARGET_FILE_BYTES,
    DocumentStore,
    ExportedStore,
    ParquetStore,
    PostStore,
)
from postpulse.sources.tables import replace_table, stream_files
from postpulse.streaming import dashboard as live_windows
from postpulse.streaming import metrics as live_counts
from postpulse.streaming.labelling import start_labelling
from postpulse.streaming.publishing import start_publishing
from postpulse.streaming.quarantine import start_quarantine
from postpulse.streaming.replay import REPLAY_BATCHES, replay
from postpulse.streaming.running import (
    AVAILABLE_NOW_TRIGGER,
    ZERO_INTERVAL_TRIGGER,
    Trigger,
    every,
)

Arguments = argparse.Namespace

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: report
    for module in (
        labelling,
        dashboard,
        history,
        quality,
        export_reports,
        authors,
        words,
        learning,
        streams,
    )
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
    if "data_dir" in inspect.signature(report).parameters
}

_LIVE_COUNTS = {
    "volume": (live_counts.start_volume, live_counts.read_volume),
    "positive-share": (
        live_counts.start_positive_share,
        live_counts.read_positive_share,
    ),
    "topic-matrix": (live_counts.start_topic_matrix, live_counts.read_topic_matrix),
    "negative-alerts": (
        live_counts.start_negative_alerts,
        live_counts.read_negative_alerts,
    ),
    "closed-minutes": (
        live_counts.start_closed_buckets,
        live_counts.read_closed_buckets,
    ),
    "topic-kpis": (live_windows.start_topic_kpis, live_windows.read_topic_kpis),
}
_LIVE_SERIES = ("volume", "positive-share")

_PARQUET_LOGS = {"log": MessageLog, "partitioned-log": PartitionedLog}

_CHANNEL_HELP = "a folder of JSON lines, [partitioned-]log:FOLDER, or kafka://HOST:PORT/TOPIC[?OPTION=VALUE&...]"
_CHECKPOINT_HELP = "the folder in which this job keeps its progress"
_STORE_HELP = "a folder, or mongodb://HOST:PORT/DATABASE.COLLECTION"


def parse_channel(location: str) -> MessageSource:
    if location.startswith("kafka://"):
        parts = urlsplit(location)
        topic = parts.path.lstrip("/")
        if not parts.netloc or not topic:
            raise argparse.ArgumentTypeError("expected kafka://HOST:PORT/TOPIC")
        return KafkaTopic(parts.netloc, topic, dict(parse_qsl(parts.query)))
    kind, _, folder = location.partition(":")
    return (
        _PARQUET_LOGS[kind](folder)
        if folder and kind in _PARQUET_LOGS
        else JsonLines(location)
    )


def parse_store(location: str) -> PostStore:
    parts = urlsplit(location)
    if parts.scheme not in ("mongodb", "mongodb+srv"):
        return ParquetStore(location)
    database, _, collection = parts.path.lstrip("/").partition(".")
    if not database or not collection:
        raise argparse.ArgumentTypeError(
            "expected mongodb://HOST:PORT/DATABASE.COLLECTION"
        )
    return DocumentStore(parts._replace(path="/").geturl(), database, collection)


def _destination(location: str) -> JsonLines | KafkaTopic:
    channel = parse_channel(location)
    if isinstance(channel, MessageLog):
        raise argparse.ArgumentTypeError("a message log can only be read")
    return channel


def _window_size(text: str) -> int | None:
    return None if text == "all" else int(text)


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_scorer(spark: SparkSession, arguments: Arguments) -> scoring.Scorer:
    if arguments.model:
        return SentimentModel(spark, arguments.model)
    if arguments.function:
        return scoring.FunctionScorer(pkgutil.resolve_name(arguments.function))
    if arguments.textblob:
        return scoring.build_textblob_scorer()
    modifiers = spark.read.parquet(arguments.modifiers) if arguments.modifiers else None
    lexicon = (
        spark.read.parquet(arguments.lexicon)
        if arguments.lexicon
        else scoring.load_english_lexicon(spark)
    )
    return scoring.LexiconScorer(lexicon, modifiers)


def _get_named_source(arguments: Arguments) -> MessageSource:
    return replace(arguments.source, name=arguments.log_name)


def _build_trigger(arguments: Arguments) -> Trigger:
    return (
        AVAILABLE_NOW_TRIGGER if arguments.until_caught_up else every(arguments.every)
    )


def _publish(spark: SparkSession, arguments: Arguments) -> None:
    """Send a Parquet table of posts as JSON messages. With --checkpoint, keep sending new files as they appear."""
    if arguments.checkpoint is None:
        messages.publish(
            spark.read.schema(SENT_POST_SCHEMA).parquet(arguments.posts), arguments.to
        )
        return
    posts = stream_files(spark, arguments.posts, "parquet", SENT_POST_SCHEMA)
    start_publishing(
        posts, arguments.to, arguments.checkpoint, trigger=_build_trigger(arguments)
    ).awaitTermination()


def _label(spark: SparkSession, arguments: Arguments) -> None:
    """Label messages as they arrive and append the posts to a store, until stopped."""
    start_labelling(
        spark,
        _get_named_source(arguments),
        arguments.store,
        _build_scorer(spark, arguments),
        arguments.checkpoint,
        start=arguments.start,
        drop_resends=arguments.drop_resends,
        trigger=_build_trigger(arguments),
    ).awaitTermination()


def _dashboard(spark: SparkSession, arguments: Arguments) -> None:
    """Write the dashboard's tables once, for the newest posts in a store or for all of them."""
    refresh_dashboard(spark, arguments.store, arguments.output, arguments.window)


def _export_dashboard(spark: SparkSession, arguments: Arguments) -> None:
    """Write the dashboard's tables for an older store's export, raw or merged. Series leave empty buckets out."""
    refresh_dashboard(
        spark, arguments.export, arguments.output, arguments.window, SPARSE_PANELS
    )


def _panel(spark: SparkSession, arguments: Arguments) -> None:
    """Print the first rows of one table of the newest complete dashboard refresh or feed."""
    name, output = arguments.name, arguments.table
    if name == "history":
        table = live_windows.read_history(spark, output)
    else:
        table = read_panels(
            spark, output, {name: PANELS[name]}, arguments.start, arguments.end
        )[name]
    table.show(arguments.rows, truncate=80)


def _live_dashboard(spark: SparkSession, arguments: Arguments) -> None:
    """Keep the dashboard's tables, and a folder store's history counts, current until stopped."""
    store = arguments.store
    output = arguments.output
    n = arguments.window
    if isinstance(store, ParquetStore):
        checkpoint = arguments.checkpoint
        trigger = _build_trigger(arguments)
        live_windows.start_store_dashboard(
            spark, store, output, checkpoint, n=n, trigger=trigger
        ).awaitTermination()
        return
    # A database is not read as a stream. It finds its newest posts by index, so asking again is cheap.
    refresh_dashboard(spark, store, output, n)
    while not arguments.until_caught_up:
        time.sleep(arguments.every)
        refresh_dashboard(spark, store, output, n)


def _live_feed(spark: SparkSession, arguments: Arguments) -> None:
    """Keep the feed of the latest posts current straight from the messages, until stopped."""
    stream = with_source_metadata(arguments.source.read_stream(spark), arguments.source)
    scorer = _build_scorer(spark, arguments)
    query = live_windows.start_feed(
        stream,
        scorer,
        arguments.output,
        arguments.checkpoint,
        trigger=_build_trigger(arguments),
    )
    query.awaitTermination()


def _live(spark: SparkSession, arguments: Arguments) -> None:
    """Keep a metric table current from a store or straight from the messages, until stopped."""
    if arguments.store:
        posts = arguments.store.read_stream(spark)
        scorer = None
    else:
        posts = decode_posts(arguments.source.read_stream(spark)).withColumnRenamed(
            "log_offset", "ingest_seq"
        )
        scorer = _build_scorer(spark, arguments)
    _start_metric_query(
        posts, arguments, arguments.checkpoint, _build_trigger(arguments), scorer
    ).awaitTermination()


def _replay(spark: SparkSession, arguments: Arguments) -> None:
    """Try a `live` metric out on history: feed it a store in arrival order, in batches, and write its table."""
    checkpoint = new_temp_path(spark, "replay-progress")
    replay(
        arguments.store.read(spark),
        lambda staged: _start_metric_query(
            staged.stream(), arguments, checkpoint, ZERO_INTERVAL_TRIGGER
        ),
        order="ingest_seq",
        batches=arguments.batches,
    )


def _start_metric_query(
    posts: DataFrame,
    arguments: Arguments,
    checkpoint: str,
    trigger: Trigger,
    scorer: scoring.Scorer | None = None,
) -> StreamingQuery:
    start, _ = _LIVE_COUNTS[arguments.metric]
    options = {"volume": {}, "closed-minutes": {"wait": arguments.wait}}.get(
        arguments.metric, {"scorer": scorer}
    )
    return start(posts, arguments.output, checkpoint, trigger=trigger, **options)


def _show(spark: SparkSession, arguments: Arguments) -> None:
    """Print the first rows of a metric table that `live` keeps."""
    _, read = _LIVE_COUNTS[arguments.metric]
    span = {
        bound: moment
        for bound in ("start", "end")
        if (moment := getattr(arguments, bound))
    }
    if span and arguments.metric not in _LIVE_SERIES:
        raise ValueError(
            f"--start and --end apply only to {' and '.join(_LIVE_SERIES)}"
        )
    read(spark, arguments.table, **span).show(arguments.rows, truncate=80)


def _topic_shares(spark: SparkSession, arguments: Arguments) -> None:
    """Label the messages not yet stored, then write each topic's label shares among the newest posts."""
    scorer = _build_scorer(spark, arguments)
    messages.label_and_write_topic_shares(
        spark,
        arguments.source,
        arguments.store,
        scorer,
        arguments.checkpoint,
        arguments.output,
        arguments.window,
    )


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    """Label an archive of messages into a table with one folder per day."""
    messages.backfill_archive(
        spark, arguments.source, _build_scorer(spark, arguments), arguments.output
    )


def _quarantine(spark: SparkSession, arguments: Arguments) -> None:
    """Write the faulty messages, with their bytes and a reason, to a table. With --checkpoint, keep adding to it."""
    if arguments.checkpoint is None:
        messages.quarantine(arguments.source.read(spark), arguments.output)
        return
    stream = arguments.source.read_stream(spark)
    start_quarantine(
        stream,
        arguments.output,
        arguments.checkpoint,
        trigger=_build_trigger(arguments),
    ).awaitTermination()


def _export(spark: SparkSession, arguments: Arguments) -> None:
    """Export a store in event-time order, or with --label the posts with that label by day."""
    if arguments.label:
        exports.export_label(
            arguments.store.read(spark), arguments.output, arguments.label
        )
    else:
        exports.export_in_time_order(arguments.store.read(spark), arguments.output)


def _relabel(spark: SparkSession, arguments: Arguments) -> None:
    """Rescore a store and update the labels that differ."""
    upkeep.relabel_posts(spark, arguments.store, _build_scorer(spark, arguments))


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Copy a store's small batches into large files in arrival order."""
    upkeep.compact_store(spark, arguments.store, arguments.file_bytes)


def _expire(spark: SparkSession, arguments: Arguments) -> None:
    """Take the posts from before a moment out of a store, and keep their daily counts."""
    upkeep.expire_posts(spark, arguments.store, arguments.before)


def _superseded(spark: SparkSession, arguments: Arguments) -> None:
    """List the folders of a store that compact, expire, relabel or erase have made dispensable."""
    for folder in arguments.store.superseded_folders(spark):
        print(folder)


def _recover(spark: SparkSession, arguments: Arguments) -> None:
    """Label the logged posts that a store has lost, and append them to it."""
    reconciling.recover_posts(
        spark,
        _get_named_source(arguments),
        arguments.store,
        _build_scorer(spark, arguments),
    )


def _erase(spark: SparkSession, arguments: Arguments) -> None:
    """Take the listed authors' posts out of a store and its daily counts, and keep them out from then on."""
    requests = spark.read.parquet(arguments.requests)
    reconciling.erase_authors(
        requests, _get_named_source(arguments), arguments.store, arguments.table
    )


def _merge_export(spark: SparkSession, arguments: Arguments) -> None:
    """Merge one load of an older store's export into a table that holds each post once."""
    upkeep.merge_export(spark.read.parquet(arguments.load), arguments.table)


def _daily_counts(spark: SparkSession, arguments: Arguments) -> None:
    """Add the posts stored since the last run to a table of counts by day, topic and label."""
    counts.update_daily_counts(arguments.store.snapshot(spark), arguments.table)


def _train(spark: SparkSession, arguments: Arguments) -> None:
    """Learn a store's labels and save a model for use with --model."""
    train_sentiment_model(arguments.store.read(spark), arguments.output)


def _forecast(spark: SparkSession, arguments: Arguments) -> None:
    """Forecast each topic's hourly volume on a UTC day from the days before it."""
    replace_table(
        forecast_day(arguments.store.read(spark), arguments.day), arguments.output
    )


def _report(spark: SparkSession, arguments: Arguments) -> None:
    """Run a ready-made report over a data folder, and print its first rows or write it to --output."""
    result = REPORTS[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        replace_table(result, arguments.output)
    else:
        result.show(arguments.rows, truncate=80)


def _format_report_list() -> str:
    return "reports:\n" + "\n".join(
        f"  {name}\n      {report.__doc__}" for name, report in REPORTS.items()
    )


def _build_shared_option(*names: str, **settings) -> argparse.ArgumentParser:
    """An option that several subcommands share."""
    holder = argparse.ArgumentParser(add_help=False)
    holder.add_argument(*names, **settings)
    return holder


def _build_scorer_options() -> argparse.ArgumentParser:
    holder = _build_shared_option(
        "--modifiers",
        help="Parquet table of word and kind, for a lexicon (default: built-in English)",
    )
    choice = holder.add_mutually_exclusive_group()
    choice.add_argument(
        "--lexicon", help="Parquet table of word and weight (default: built-in English)"
    )
    choice.add_argument("--model", help="a model saved by `train`")
    choice.add_argument(
        "--function",
        metavar="MODULE:NAME",
        help="a Python function from text to polarity",
    )
    choice.add_argument(
        "--textblob", action="store_true", help="TextBlob's English model"
    )
    return holder


def _build_trigger_options(default_seconds: float) -> argparse.ArgumentParser:
    holder = _build_shared_option(
        "--every",
        type=float,
        default=default_seconds,
        help="seconds between batches (%(default)s)",
    )
    holder.add_argument(
        "--until-caught-up",
        action="store_true",
        help="stop once all that is there now is done",
    )
    return holder


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="postpulse",
        description="Label short posts by sentiment and report on them.",
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[*]; leave it out under spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=options
        )
        added.set_defaults(run=run)
        return added

    source = _build_shared_option(
        "--from", dest="source", type=parse_channel, required=True, help=_CHANNEL_HELP
    )
    log_name = _build_shared_option(
        "--log-name",
        help="the name under which the store knows this log (default: its location)",
    )
    store = _build_shared_option(
        "--store", type=parse_store, required=True, help=_STORE_HELP
    )
    folder_store = _build_shared_option(
        "--store", type=ParquetStore, required=True, help="the store's folder"
    )
    output = _build_shared_option(
        "--output", required=True, help="the folder to write to"
    )
    table = _build_shared_option("--table", required=True, help="the table's folder")
    checkpoint = _build_shared_option(
        "--checkpoint", required=True, help=_CHECKPOINT_HELP
    )
    optional_checkpoint = _build_shared_option("--checkpoint", help=_CHECKPOINT_HELP)
    window = _build_shared_option(
        "--window",
        type=_window_size,
        default=WINDOW_POSTS,
        help="newest posts to use, or 'all'",
    )
    metric = _build_shared_option("metric", choices=_LIVE_COUNTS)
    rows = _build_shared_option("--rows", type=int, default=20, help="rows to print")
    span = [
        _build_shared_option(
            name, type=_moment, help="of a series: ISO time, UTC by default"
        )
        for name in ("--start", "--end")
    ]
    scorer = _build_scorer_options()
    at_once = _build_trigger_options(0)
    paced = _build_trigger_options(live_windows.REFRESH_SECONDS)

    publish = command(_publish, optional_checkpoint, at_once)
    publish.add_argument(
        "--posts",
        required=True,
        help="Parquet table of text, author, topic and timestamp",
    )
    publish.add_argument(
        "--to",
        type=_destination,
        required=True,
        help="a folder, or kafka://HOST:PORT/TOPIC",
    )

    label = command(_label, source, log_name, store, checkpoint, scorer, at_once)
    label.add_argument(
        "--start",
        choices=(LATEST, EARLIEST),
        default=LATEST,
        help="where a first start begins",
    )
    label.add_argument(
        "--drop-resends",
        action="store_true",
        help="drop messages whose bytes came before",
    )

    command(_dashboard, store, output, window)
    export_dashboard = command(_export_dashboard, output, window)
    export_dashboard.add_argument(
        "--export",
        type=ExportedStore,
        required=True,
        help="Parquet table with store_id",
    )
    panel = command(_panel, table, rows, *span)
    panel.add_argument("name", choices=[*PANELS, "history"])
    live_dashboard = command(_live_dashboard, store, output, checkpoint, paced)
    live_dashboard.add_argument(
        "--window", type=int, default=WINDOW_POSTS, help="newest posts to use"
    )
    command(_live_feed, source, output, checkpoint, scorer, paced)

    wait = _build_shared_option(
        "--wait",
        type=int,
        default=live_counts.WATERMARK_DELAY_SECONDS,
        help="seconds that closed-minutes waits",
    )
    live = command(_live, metric, output, checkpoint, wait, scorer, paced)
    posts_from = live.add_mutually_exclusive_group(required=True)
    posts_from.add_argument("--store", type=ParquetStore, help="the store's folder")
    posts_from.add_argument(
        "--from", dest="source", type=parse_channel, help=_CHANNEL_HELP
    )
    command(_replay, metric, folder_store, output, wait).add_argument(
        "--batches", type=int, default=REPLAY_BATCHES
    )
    command(_show, metric, table, rows, *span)

    command(_topic_shares, source, store, checkpoint, output, window, scorer)
    command(_backfill, source, output, scorer)
    command(_quarantine, source, output, optional_checkpoint, paced)
    command(_export, folder_store, output).add_argument("--label", choices=LABELS)
    command(_relabel, folder_store, scorer)
    command(_compact, folder_store).add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="target file size"
    )
    command(_expire, folder_store).add_argument(
        "--before", type=_moment, required=True, help="ISO time, UTC by default"
    )
    command(_superseded, folder_store)
    command(_recover, source, log_name, folder_store, scorer)
    erase = command(_erase, source, log_name, folder_store)
    erase.add_argument(
        "--requests", required=True, help="Parquet table with the column author"
    )
    erase.add_argument("--table", help="the folder of the store's daily counts")
    command(_merge_export, table).add_argument(
        "--load", required=True, help="Parquet table with times as text"
    )
    command(_daily_counts, folder_store, table)
    command(_train, store, output)
    command(_forecast, store, output).add_argument(
        "--day", type=date.fromisoformat, required=True, help="YYYY-MM-DD"
    )

    report = command(_report, rows)
    report.formatter_class, report.epilog = (
        argparse.RawDescriptionHelpFormatter,
        _format_report_list(),
    )
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of the reports below"
    )
    report.add_argument(
        "--data-dir", required=True, help="the folder that holds the input tables"
    )
    report.add_argument("--output", help="the folder to write the result to")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("postpulse").setLevel(logging.INFO)
    arguments.run(build_session(arguments.master), arguments)
