"""Data quality checks for missing, late and duplicate records in the message log and the store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.messages import fingerprint, parse_json_fields, json_type
from postpulse.functions.ratios import percent, zero_fill
from postpulse.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    epoch_micros,
    is_valid_time,
    utc_hour,
)
from postpulse.operators.messages import decode_posts, parse_messages
from postpulse.operators.metrics import drop_null_topic, topic_counts
from postpulse.operators.ordering import OrderedRanges, compute_lower_median
from postpulse.operators.recent import drop_invalid_time
from postpulse.operators.sketches import build_group_sketches
from postpulse.schema import POST_SCHEMA
from postpulse.session import materialize, scratch_tables

WATERMARK_DELAYS = (MINUTE, 5 * MINUTE, 10 * MINUTE, 30 * MINUTE, HOUR, 6 * HOUR, DAY)

# Gives a rank error below 0.1%, and exact quantiles for up to this many values.
_QUANTILE_SKETCH_SIZE = 4_096


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return messages that labelling drops or that have an invalid timestamp, with the first matching `reason`.

    `stored` distinguishes the two cases: a post with an invalid timestamp is still written to the store.
    """
    reason = (
        F.when(F.col("value").isNull() | (F.octet_length("value") == 0), "empty")
        .when(~F.col("well_formed"), "malformed")
        .when(F.col("text").isNull(), "no_text")
        .when(F.col("timestamp").isNull(), "no_time")
        .when(~is_valid_time(), "time_out_of_range")
    )
    validated = parse_messages(messages).select(
        *messages.columns,
        reason.alias("reason"),
        F.col("text").isNotNull().alias("stored"),
    )
    return validated.filter(F.col("reason").isNotNull())


def profile_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first offset for each top-level field and JSON type.

    `declared` is false for fields outside `POST_SCHEMA`, which labelling does not read.
    """
    return (
        messages.select(
            "log_offset",
            F.explode(parse_json_fields("value")).alias("field", "content"),
        )
        .groupBy("field", json_type("content").alias("json_type"))
        .agg(
            F.count("*").alias("n_messages"), F.min("log_offset").alias("first_offset")
        )
        .withColumn("declared", F.col("field").isin(POST_SCHEMA.fieldNames()))
    )


def reconcile_ingest(messages: DataFrame) -> DataFrame:
    """Reconcile message counts by UTC hour of arrival.

    Each message is either stored or dropped. Stored messages are also checked for an invalid timestamp, a null
    topic, and being resent: a byte-for-byte duplicate of a message with a lower offset, in any hour.
    """
    is_stored = F.col("text").isNotNull()
    flagged = parse_messages(messages).select(
        "log_offset",
        utc_hour("log_time").alias("hour"),
        F.when(is_stored, fingerprint("value")).alias("content"),
        (is_stored & ~F.coalesce(is_valid_time(), F.lit(False))).alias("bad_time"),
        (is_stored & F.col("topic").isNull()).alias("no_topic"),
    )
    # Grouping sets aggregate in one pass: by hour for the counts, and by content to find each first delivery.
    # An hour's duplicates are then its stored messages minus its first deliveries, which avoids a join.
    flagged = flagged.withColumns(
        {"by_hour": F.col("hour"), "by_content": F.col("content")}
    )
    groups = flagged.groupingSets(
        [["by_hour"], ["by_content"]], "by_hour", "by_content"
    ).agg(
        F.min_by("hour", "log_offset").alias("hour"),
        F.count("*").alias("n_messages"),
        F.count("content").alias("n_stored"),
        F.count_if("bad_time").alias("n_bad_time"),
        F.count_if("no_topic").alias("n_no_topic"),
    )
    count_cols = ("n_messages", "n_stored", "n_bad_time", "n_no_topic")
    hourly_counts = groups.groupBy("hour").agg(
        *(
            F.sum(F.when(F.col("by_hour").isNotNull(), F.col(name))).alias(name)
            for name in count_cols
        ),
        F.count("by_content").alias("n_first"),
    )
    return hourly_counts.select(
        "hour",
        "n_messages",
        "n_stored",
        (F.col("n_messages") - F.col("n_stored")).alias("n_dropped"),
        "n_bad_time",
        "n_no_topic",
        (F.col("n_stored") - F.col("n_first")).alias("n_resent"),
    )


def with_lag(messages: DataFrame) -> DataFrame:
    """Decode posts with a valid timestamp and add `lag_us`: log time minus the sender's event time."""
    return drop_invalid_time(decode_posts(messages)).withColumn(
        "lag_us", F.unix_micros("log_time") - epoch_micros()
    )


def compute_lag_by_topic(messages: DataFrame, late_after: int = MINUTE) -> DataFrame:
    """Return per-topic counts of early and late posts, with the exact median and maximum lag.

    A post is early if its lag is negative, and late if its lag exceeds `late_after` seconds.
    """
    lag, count = F.col("lag_us"), F.col("count")
    with scratch_tables(messages.sparkSession) as save:
        lag_counts = save(
            drop_null_topic(with_lag(messages)).groupBy("topic", "lag_us").count()
        )
        summary = lag_counts.groupBy("topic").agg(
            F.sum(count).alias("n_posts"),
            zero_fill(F.sum(F.when(lag < 0, count))).alias("n_early"),
            zero_fill(F.sum(F.when(lag > late_after * MICROS_PER_SECOND, count))).alias(
                "n_late"
            ),
            F.max(lag).alias("max_lag_us"),
        )
        topic_stats = materialize(
            summary.join(
                compute_lower_median(lag_counts, "topic", "lag_us", "count"), "topic"
            )
        )
    return topic_stats.select(
        "topic",
        "n_posts",
        "n_early",
        "n_late",
        lag.alias("median_lag_us"),
        "max_lag_us",
    )


def estimate_lag_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 lag for each UTC hour of log time using a KLL sketch."""
    lags = with_lag(messages).withColumn("hour", utc_hour("log_time"))
    sketch_agg = F.kll_sketch_agg_bigint("lag_us", _QUANTILE_SKETCH_SIZE)
    sketches = build_group_sketches(
        lags,
        ["hour"],
        sketch_agg,
        lambda sketch: F.kll_merge_agg_bigint(sketch, _QUANTILE_SKETCH_SIZE),
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).alias(f"p{p}_us")
        for p in (50, 95, 99)
    ]
    return sketches.select("hour", F.col("n_rows").alias("n_posts"), *quantiles)


def find_log_outages(messages: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Find gaps in `log_time` longer than `min_minutes` between consecutive messages.

    Such a gap cannot fit within a minute, so only the first and last message of each minute are compared.
    """
    if min_minutes < 1:
        raise ValueError(f"an outage must last at least a minute, not {min_minutes}")
    minutes = messages.groupBy(
        F.floor(F.unix_seconds("log_time") / MINUTE).alias("minute")
    ).agg(F.min("log_time").alias("silent_until"), F.max("log_time").alias("last"))
    by_year = OrderedRanges.by_column(
        minutes, F.floor(F.col("minute") * MINUTE / (365 * DAY)), "minute"
    )
    gap_seconds = (
        F.unix_micros("silent_until") - F.unix_micros("silent_from")
    ) / MICROS_PER_SECOND
    return (
        by_year.with_earlier_max("silent_from", F.col("last"))
        .select("silent_from", "silent_until", gap_seconds.alias("seconds"))
        .filter(F.col("seconds") > min_minutes * MINUTE)
    )


def with_lateness(posts: DataFrame) -> DataFrame:
    """Return posts with a valid timestamp and `behind_us`: how far each lags the max event time before its arrival."""
    events = drop_invalid_time(posts).select(
        "ingest_seq", "topic", epoch_micros().alias("micros")
    )
    with_high_watermark = OrderedRanges.by_sample(
        events, "ingest_seq"
    ).with_earlier_max("high_mark", F.col("micros"))
    return with_high_watermark.select(
        "ingest_seq",
        "topic",
        F.timestamp_micros("micros").alias("datetime"),
        (F.col("high_mark") - F.col("micros")).alias("behind_us"),
    )


def find_late_arrivals(posts: DataFrame, late_after: int = 10 * MINUTE) -> DataFrame:
    """Return stored posts that arrived more than `late_after` seconds behind the max event time seen before them."""
    return with_lateness(posts).filter(
        F.col("behind_us") > late_after * MICROS_PER_SECOND
    )


def count_drops_by_watermark(
    posts: DataFrame, delays: Sequence[int] = WATERMARK_DELAYS
) -> DataFrame:
    """Return an upper bound on the posts a stream would drop as late for each watermark delay, given in seconds."""
    per_delay = [
        F.struct(
            F.lit(delay).cast("long").alias("wait_seconds"),
            F.count_if(F.col("behind_us") > delay * MICROS_PER_SECOND).alias("n_late"),
        )
        for delay in delays
    ]
    counts = with_lateness(posts).agg(
        F.array(*per_delay).alias("waits"), F.count("*").alias("n_posts")
    )
    return counts.select(F.inline("waits"), "n_posts").withColumn(
        "late_pct", percent("n_late", "n_posts")
    )


def find_topic_variants(posts: DataFrame) -> DataFrame:
    """Find topics that differ from their most frequent spelling, `usual_topic`, only in case or surrounding spaces.

    The metrics match topics exactly, so these posts are excluded from the metrics for `usual_topic`.
    """
    frequency_window = Window.partitionBy(F.lower(F.trim("topic"))).orderBy(
        F.desc("n_posts"), "topic"
    )
    spellings = topic_counts(posts).select(
        "topic",
        "n_posts",
        F.first("topic").over(frequency_window).alias("usual_topic"),
        F.first("n_posts").over(frequency_window).alias("n_usual_posts"),
    )
    return spellings.filter(F.col("topic") != F.col("usual_topic"))


def audit_store(posts: DataFrame) -> DataFrame:
    """Count missing, out-of-range and valid timestamps, empty texts and duplicates per topic, including null.

    A duplicate (`n_resent`) has the same text and timestamp as another post in its topic.
    """
    occurrences = posts.groupBy("topic", "text", "timestamp").count()
    is_missing_time = F.col("timestamp").isNull() | F.isnan("timestamp")
    conditions = {
        "n_missing_time": is_missing_time,
        "n_out_of_range": ~is_missing_time & ~is_valid_time(),
        "n_usable": is_valid_time(),
        "n_empty_text": F.col("text") == "",
    }
    return occurrences.groupBy("topic").agg(
        F.sum("count").alias("n_posts"),
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        F.sum(F.col("count") - 1).alias("n_resent"),
    )
