"""Jobs that reconcile a store with its message log: recovering missing posts and erasing posts by author.

Posts stored with a log position are matched on that position. The rest, such as imported posts or those from a log
without offsets, are matched on text, topic and timestamp using null-safe equality.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse.functions.messages import fingerprint
from postpulse.functions.ratios import zero_fill
from postpulse.jobs.counts import (
    DAILY_KEY,
    to_count_rows,
    read_daily_counts,
    update_daily_counts,
)
from postpulse.jobs.upkeep import is_older_than
from postpulse.operators.arrival import with_ingest_seq, with_log_offset
from postpulse.operators.messages import decode_posts
from postpulse.operators.scoring import Scorer
from postpulse.operators.series import outer_join_counts
from postpulse.schema import (
    LOG_POSITION_SCHEMA,
    SENT_POST_SCHEMA,
    POST_WITH_LINEAGE_SCHEMA,
    conform_to_schema,
)
from postpulse.session import scratch_tables
from postpulse.sources.changes import to_count_corrections
from postpulse.sources.channels import MessageSource, log_name, with_source_metadata
from postpulse.sources.snapshots import find_source_folders
from postpulse.sources.stores import ParquetStore

logger = logging.getLogger(__name__)

_LOGGED_POST_SCHEMA = StructType(
    [
        POST_WITH_LINEAGE_SCHEMA["ingest_seq"],
        *LOG_POSITION_SCHEMA.fields,
        *SENT_POST_SCHEMA.fields,
    ]
)

# Rank duplicates within buckets of about a million `ingest_seq` values to bound the window partition size.
_CELL_BITS = 20


def recover_posts(
    spark: SparkSession, log: MessageSource, store: ParquetStore, scorer: Scorer
) -> int:
    """Label logged posts missing from the store, append them in log order as `recovered`, and return the count.

    If a post was logged n times and stored m times, the last n - m copies are added. Expired posts and posts by
    blocked authors are not restored. The job is idempotent. Let the log's labelling job catch up first, or it will
    store duplicates of the latest messages.
    """
    snapshot = store.snapshot(spark)
    stored_posts = _filter_by_source_log(snapshot.read(POST_WITH_LINEAGE_SCHEMA), log)
    logged_posts = store.with_barred(
        snapshot,
        _decode_logged_posts(
            with_ingest_seq(with_source_metadata(log.read(spark), log))
        ),
    )
    logged_posts = logged_posts.filter(
        ~F.col("is_barred") & ~is_older_than(snapshot.expired_before)
    )
    with scratch_tables(spark) as save:
        unmatched_by_position = save(
            logged_posts.join(
                stored_posts.filter(_has_log_offset()), "place", "left_anti"
            ).withColumn("content", _content_hash())
        )
        missing_posts = _find_unmatched_posts(
            unmatched_by_position,
            stored_posts.filter(~_has_log_offset()).select(
                _content_hash().alias("content")
            ),
        )
        n_recovered = store.append(
            scorer.label(save(missing_posts)).withColumn("recovered", F.lit(True))
        )
    logger.info("recovered %d posts into %s", n_recovered, store.path)
    return n_recovered


def erase_authors(
    requests: DataFrame,
    log: MessageSource,
    store: ParquetStore,
    counts_path: str | None = None,
) -> int:
    """Delete the posts of each `author` in `requests` from the store and its daily counts. Return the number deleted.

    The store has no author column, so posts are looked up through `log`; run this for each log that feeds the store.
    Authors are matched exactly and stay blocked for every job that writes to the store. Only directories containing
    their posts are rewritten. The job is idempotent and safe to retry after an interruption.
    """
    spark = requests.sparkSession
    store.bar(requests)
    snapshot = store.snapshot(spark)
    # Messages need unique IDs but no ordering, which avoids sorting a partitioned log.
    messages = with_log_offset(with_source_metadata(log.read(spark), log)).withColumn(
        "ingest_seq", F.monotonically_increasing_id()
    )
    with scratch_tables(spark) as save:
        logged_posts = store.with_barred(snapshot, _decode_logged_posts(messages))
        logged_posts = save(
            logged_posts.select("place", _content_hash().alias("content"), "is_barred")
        )
        posts_to_erase = save(
            _find_posts_to_erase(
                _filter_by_source_log(snapshot.located(), log), logged_posts
            )
        )
        n_erased = posts_to_erase.count()
        if n_erased:
            folders = find_source_folders(posts_to_erase)
            retained_posts = snapshot.read_folders(folders).join(
                posts_to_erase.select("ingest_seq"), "ingest_seq", "left_anti"
            )
            store.revise(
                snapshot,
                folders,
                retained_posts,
                corrections=to_count_corrections(posts_to_erase, -1),
            )
    logger.info("erased %d posts from %s", n_erased, store.path)
    if counts_path is not None:
        update_daily_counts(store.snapshot(spark), counts_path)
    return n_erased


def compare_daily_counts(
    spark: SparkSession, store: ParquetStore, counts_path: str
) -> DataFrame:
    """Compare stored post counts with the daily counts table per UTC day, topic and label, including null keys."""
    stored_counts = to_count_rows(store.read(spark)).select(
        *DAILY_KEY, F.col("n_posts").alias("n_stored")
    )
    daily_counts = read_daily_counts(
        spark, counts_path, with_unplaced=True
    ).withColumnRenamed("n_posts", "n_counted")
    return outer_join_counts(DAILY_KEY, stored_counts, daily_counts)


def _has_log_offset() -> Column:
    return F.col("log_offset").isNotNull()


def _with_log_position_key(posts: DataFrame) -> DataFrame:
    """Add the `place` join key. Posts without an offset each get a unique key to avoid join skew."""
    offset_or_seq = F.coalesce("log_offset", "ingest_seq").alias("number")
    return posts.withColumn(
        "place",
        F.struct(_has_log_offset().alias("is_known"), "log_partition", offset_or_seq),
    )


def _content_hash() -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    return fingerprint(
        F.to_json(
            F.struct("text", "topic", (F.col("timestamp") + 0.0).alias("timestamp"))
        )
    )


def _decode_logged_posts(messages: DataFrame) -> DataFrame:
    return _with_log_position_key(
        conform_to_schema(decode_posts(messages, SENT_POST_SCHEMA), _LOGGED_POST_SCHEMA)
    )


def _filter_by_source_log(stored_posts: DataFrame, log: MessageSource) -> DataFrame:
    """Return the posts whose source log is `log` or unknown, with the `place` join key added.

    Raises ValueError if the store only has posts from other logs. With a wrong log name, recovery would duplicate
    the entire log and erasure would match nothing.
    """
    source_name = log_name(stored_posts.sparkSession, log)
    matching_posts = stored_posts.filter(
        F.col("log_name").isNull() | (F.col("log_name") == source_name)
    )
    if matching_posts.isEmpty() and (
        other_log_row := stored_posts.select("log_name").first()
    ):
        raise ValueError(
            f"the store has no posts of a log named {source_name}, but some of {other_log_row[0]}"
        )
    return _with_log_position_key(matching_posts)


def _find_posts_to_erase(stored_posts: DataFrame, logged_posts: DataFrame) -> DataFrame:
    """Return stored posts by blocked authors. Of duplicates with no offset, spare as many as other authors sent."""
    blocked_posts = logged_posts.filter("is_barred")
    allowed_posts = logged_posts.filter(~F.col("is_barred"))
    columns = ["file", "ingest_seq", "topic", "timestamp", "sentiment"]
    with_offset = stored_posts.filter(_has_log_offset())
    without_offset = stored_posts.filter(~_has_log_offset())
    position_matches = with_offset.join(blocked_posts, "place", "left_semi").select(
        *columns
    )
    if without_offset.isEmpty():
        return position_matches
    candidates = without_offset.select(*columns, _content_hash().alias("content"))
    unmatched_allowed_posts = allowed_posts.join(with_offset, "place", "left_anti")
    return position_matches.union(
        _find_unmatched_posts(
            candidates,
            unmatched_allowed_posts,
            blocked_posts.select("content").distinct(),
        ).select(*columns)
    )


def _find_unmatched_posts(
    posts: DataFrame,
    reference_posts: DataFrame,
    content_filter: DataFrame | None = None,
) -> DataFrame:
    """Return the multiset difference of `posts` and `reference_posts` on the `content` hash.

    If a hash occurs m times in `reference_posts`, its first m posts by `ingest_seq` are dropped.
    `content_filter` optionally restricts the result to a set of distinct hashes.
    """
    bucketed_posts = posts.withColumn("cell", F.shiftright("ingest_seq", _CELL_BITS))
    bucket_counts = bucketed_posts.groupBy("content", "cell").agg(
        F.count("*").alias("n")
    )
    if content_filter is not None:
        bucket_counts = bucket_counts.join(content_filter, "content", "left_semi")
    bucket_counts = bucket_counts.join(
        reference_posts.groupBy("content").agg(F.count("*").alias("m")),
        "content",
        "left",
    )
    n_preceding = F.sum("n").over(
        Window.partitionBy("content").orderBy("cell")
    ) - F.col("n")
    bucket_counts = bucket_counts.select(
        "content", "cell", "n", (zero_fill("m") - n_preceding).alias("n_matched")
    )
    candidates = bucketed_posts.join(
        bucket_counts.filter(F.col("n") > F.col("n_matched")), ["content", "cell"]
    )
    rank = F.row_number().over(
        Window.partitionBy("content", "cell").orderBy("ingest_seq")
    )
    return (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") > F.col("n_matched"))
        .select(*posts.columns)
    )
