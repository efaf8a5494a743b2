"""Streaming jobs that maintain running counts over all history: time series, the topic matrix and alerts.

Each micro-batch is aggregated separately and added to a keyed table under its batch ID, so replays are
idempotent. Series are partitioned by day, and a batch only reads the days it affects. A table is tied to
the checkpoint that created it. Only `start_closed_buckets` uses a watermark; the other jobs count posts
however late they arrive. Jobs that need labels accept either labelled posts or any `scorer` to label
them.

With a Parquet store and no scorer, the series, matrix and alerts also reflect erasure and relabelling:
they retract counts using the store's corrections, without rescanning older posts.
"""

from collections.abc import Callable
from datetime import datetime
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.times import DAY, MAX_SECONDS, MICROS_PER_SECOND, MINUTE
from postpulse.jobs.counts import update_counts
from postpulse.operators import series, trends
from postpulse.operators.metrics import topic_sentiment_matrix
from postpulse.operators.recent import drop_invalid_time
from postpulse.operators.scoring import Scorer, get_label_source_column
from postpulse.sources import files
from postpulse.sources.keyed import CountTable, KeyedTable
from postpulse.sources.snapshots import Snapshot
from postpulse.sources.stores import StoreStream, PostStream
from postpulse.sources.tables import read_result, stream_files
from postpulse.streaming.running import (
    AVAILABLE_NOW_TRIGGER,
    ZERO_INTERVAL_TRIGGER,
    Trigger,
    for_each_batch,
    for_each_snapshot,
    start,
    get_or_create_writer_name,
)

VOLUME_SCHEMA = "datetime TIMESTAMP, n_posts BIGINT"
WATERMARK_DELAY_SECONDS = 10 * MINUTE

_PERIOD_KEY = ("topic", "datetime")


def _epoch_day() -> Column:
    return F.floor(F.unix_seconds("datetime") / DAY)


def _volume_table(path: str, writer: str = "") -> CountTable:
    return CountTable(path, VOLUME_SCHEMA, ["datetime"], _epoch_day(), writer)


def _positive_table(path: str, writer: str = "") -> CountTable:
    return CountTable(
        path, f"{VOLUME_SCHEMA}, n_positive BIGINT", ["datetime"], _epoch_day(), writer
    )


def _matrix_table(path: str, writer: str = "") -> CountTable:
    return CountTable(
        path,
        "topic STRING, negatif BIGINT, neutre BIGINT, positif BIGINT",
        ["topic"],
        writer=writer,
    )


def _alert_table(path: str, writer: str = "") -> KeyedTable:
    return KeyedTable(
        path,
        f"topic STRING, {VOLUME_SCHEMA}, neg_pct DOUBLE",
        _PERIOD_KEY,
        _epoch_day(),
        writer,
    )


def _period_table(path: str, writer: str = "") -> CountTable:
    return CountTable(
        path,
        f"topic STRING, {VOLUME_SCHEMA}, n_negative BIGINT",
        _PERIOD_KEY,
        _epoch_day(),
        writer,
    )


def _make_increment_handler(
    table_factory: Callable[[str], CountTable],
    checkpoint: str,
    aggregate: Callable[[DataFrame], DataFrame],
    scorer: Scorer | None = None,
) -> Callable[[DataFrame, int], None]:
    """Return a handler that adds each batch's counts to the table that `table_factory` builds from a writer name."""

    def increment_counts(batch: DataFrame, batch_id: int) -> None:
        valid_posts = drop_invalid_time(batch)
        counts = aggregate(scorer.label(valid_posts) if scorer else valid_posts)
        table_factory(get_or_create_writer_name(batch.sparkSession, checkpoint)).add(
            counts, batch_id
        )

    return increment_counts


def _start_counting(
    posts: PostStream,
    table_factory: Callable[[str], CountTable],
    aggregate: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    trigger: Trigger,
    columns: list[str],
    scorer: Scorer | None = None,
) -> StreamingQuery:
    def process_snapshot(snapshot: Snapshot) -> None:
        table = table_factory(get_or_create_writer_name(snapshot.spark, checkpoint))
        update_counts(
            snapshot,
            table,
            lambda changed_posts: aggregate(drop_invalid_time(changed_posts)),
        )

    if isinstance(posts, StoreStream) and scorer is None:
        return for_each_snapshot(posts, process_snapshot, checkpoint, trigger)
    return for_each_batch(
        posts,
        _make_increment_handler(table_factory, checkpoint, aggregate, scorer),
        checkpoint,
        trigger,
        columns=columns,
    )


def _read_series(
    spark: SparkSession,
    table: CountTable,
    width: int,
    start: datetime | None,
    end: datetime | None,
) -> DataFrame:
    start_seconds = start.timestamp() if start else -MAX_SECONDS - width
    end_seconds = end.timestamp() if end else MAX_SECONDS
    days = range(int(start_seconds // DAY), int(end_seconds // DAY) + 1)
    return series.fill_gaps(table.read_ranges(spark, days), width, start=start, end=end)


def start_volume(
    posts: PostStream,
    output: str,
    checkpoint: str,
    *,
    width: int = series.VOLUME_WIDTH,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Maintain the post count per time bucket. Labels are not required."""
    aggregate = partial(series.volume_counts, width=width)
    return _start_counting(
        posts,
        partial(_volume_table, output),
        aggregate,
        checkpoint,
        trigger,
        ["timestamp"],
    )


def read_volume(
    spark: SparkSession,
    output: str,
    width: int = series.VOLUME_WIDTH,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read the time series maintained by `start_volume`, with gaps filled.

    If `start` or `end` is given, only the days in that range are read, and the series spans the first to the last
    non-empty bucket in the range.
    """
    return _read_series(spark, _volume_table(output), width, start, end)


def start_positive_share(
    posts: PostStream,
    output: str,
    checkpoint: str,
    *,
    scorer: Scorer | None = None,
    width: int = series.SHARE_WIDTH,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Maintain the total and positive post counts per time bucket."""
    aggregate = partial(series.positive_counts, width=width)
    columns = ["timestamp", get_label_source_column(scorer)]
    return _start_counting(
        posts,
        partial(_positive_table, output),
        aggregate,
        checkpoint,
        trigger,
        columns,
        scorer,
    )


def read_positive_share(
    spark: SparkSession,
    output: str,
    width: int = series.SHARE_WIDTH,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read the gap-filled series from `start_positive_share`, adding `pos_pct`. See `read_volume` for time ranges."""
    return series.with_positive_share(
        _read_series(spark, _positive_table(output), width, start, end)
    )


def start_topic_matrix(
    posts: PostStream,
    output: str,
    checkpoint: str,
    *,
    scorer: Scorer | None = None,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Maintain counts by topic and label for posts with a valid timestamp."""
    table_factory = partial(_matrix_table, output)
    columns = ["topic", "timestamp", get_label_source_column(scorer)]
    return _start_counting(
        posts,
        table_factory,
        topic_sentiment_matrix,
        checkpoint,
        trigger,
        columns,
        scorer,
    )


def read_topic_matrix(spark: SparkSession, output: str) -> DataFrame:
    """Read the matrix maintained by `start_topic_matrix`."""
    return _matrix_table(output).read(spark)


def start_negative_alerts(
    posts: PostStream,
    output: str,
    checkpoint: str,
    *,
    scorer: Scorer | None = None,
    min_posts: int = trends.ALERT_MIN_POSTS,
    min_share: Fraction = trends.ALERT_NEGATIVE_SHARE,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Maintain a table of alerts for each topic and hour with mostly negative posts.

    Late posts can raise or clear alerts, as can erasure and relabelling when the job tracks a store's changes.
    """
    period_table = partial(_period_table, f"{checkpoint}/periods")
    increment_counts = _make_increment_handler(
        period_table, checkpoint, trends.period_counts, scorer
    )
    tracks_store_changes = isinstance(posts, StoreStream) and scorer is None

    def update_alerts(spark: SparkSession) -> None:
        deltas = period_table().changes(spark)
        evaluated = trends.flag_negative_periods(
            period_table().read(spark, keys=deltas.select(*_PERIOD_KEY)),
            min_posts,
            min_share,
        )
        if tracks_store_changes:
            # A period below `min_posts` can only have an alert to clear if its post count has just decreased.
            evaluated = evaluated.join(
                deltas.filter(F.col("n_posts") < 0).select(*_PERIOD_KEY),
                list(_PERIOD_KEY),
                "full",
            )
        alerts = _alert_table(output, get_or_create_writer_name(spark, checkpoint))
        alerts.upsert(
            evaluated,
            period_table().latest_version(spark),
            removed=~F.col("alert").eqNullSafe(True),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        increment_counts(batch, batch_id)
        update_alerts(batch.sparkSession)

    def process_snapshot(snapshot: Snapshot) -> None:
        spark = snapshot.spark
        # Recover from a run that failed after writing the period counts but before updating the alerts.
        if period_table().latest_version(spark) not in (
            None,
            _alert_table(output).latest_version(spark),
        ):
            update_alerts(spark)
        if update_counts(
            snapshot,
            period_table(get_or_create_writer_name(spark, checkpoint)),
            trends.period_counts,
        ):
            update_alerts(spark)

    if tracks_store_changes:
        return for_each_snapshot(posts, process_snapshot, checkpoint, trigger)
    return for_each_batch(
        posts,
        process_batch,
        checkpoint,
        trigger,
        columns=["topic", "timestamp", get_label_source_column(scorer)],
    )


def read_negative_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the currently active alerts."""
    return _alert_table(output).read(spark)


def start_closed_buckets(
    posts: PostStream,
    output: str,
    checkpoint: str,
    *,
    wait: int = WATERMARK_DELAY_SECONDS,
    width: int = series.VOLUME_WIDTH,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Append each bucket's final count to a Parquet table once, `wait` seconds of event time after the bucket ends.

    Closed buckets are evicted from state and late posts for them are dropped, so the job can run indefinitely.
    """
    if not isinstance(posts, StoreStream):
        unit_counts = drop_invalid_time(posts).withColumn("n_posts", F.lit(1))
        return _start_finalizing_windows(
            unit_counts, output, checkpoint, wait, width, trigger
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        """Write the batch's bucket counts to files and stream them back, as watermarks need a native Spark stream."""
        spark = batch.sparkSession
        counts_path = f"{checkpoint}/counts"
        max_timestamp = F.max("timestamp").alias("timestamp")
        counts = series.count_by_bucket(
            batch, width, [max_timestamp, F.count("*").alias("n_posts")]
        )
        if not files.exists(spark, f"{counts_path}/{batch_id}"):
            with files.appearing_as(spark, f"{counts_path}/{batch_id}") as staging:
                counts.write.parquet(staging)
        counts_stream = stream_files(spark, counts_path, "parquet", counts.schema)
        _start_finalizing_windows(
            counts_stream,
            output,
            f"{checkpoint}/closing",
            wait,
            width,
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()

    return for_each_batch(
        posts, process_batch, checkpoint, trigger, columns=["timestamp"]
    )


def _start_finalizing_windows(
    counts: DataFrame,
    output: str,
    checkpoint: str,
    wait: int,
    width: int,
    trigger: Trigger,
) -> StreamingQuery:
    # The watermark starts at the Unix epoch and would drop pre-1970 posts, so shift all event times past it.
    offset_seconds = (MAX_SECONDS // width + 1) * width
    shifted_time = F.timestamp_micros(
        F.floor(F.col("timestamp") * MICROS_PER_SECOND)
        + offset_seconds * MICROS_PER_SECOND
    )
    closed_buckets = (
        counts.select(shifted_time.alias("moved_time"), "n_posts")
        .withWatermark("moved_time", f"{wait} seconds")
        .groupBy(F.window("moved_time", f"{width} seconds"))
        .agg(F.sum("n_posts").alias("n_posts"))
        .select(
            F.timestamp_seconds(F.unix_seconds("window.start") - offset_seconds).alias(
                "datetime"
            ),
            "n_posts",
        )
    )
    writer = (
        closed_buckets.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
    )
    return start(counts.sparkSession, writer, checkpoint, trigger)


def read_closed_buckets(spark: SparkSession, output: str) -> DataFrame:
    """Read the counts that `start_closed_buckets` has emitted so far."""
    return read_result(spark, output, VOLUME_SCHEMA)
