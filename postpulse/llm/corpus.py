"""Shared Spark helpers for the corpus operators: word splitting, deduplication by key and scratch tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.session import scratch_tables
from postpulse.sources.tables import repartition_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SaveFn = Callable[[DataFrame], DataFrame]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def quoted(name: str) -> Column:
    """Return a column reference, quoting the name so that it may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def passthrough_struct(df: DataFrame, *exclude_cols: str) -> Column:
    """Pack all columns except `exclude_cols` into a struct, so they pass through an operator without name clashes."""
    return F.struct(
        *(quoted(name) for name in df.columns if name.lower() not in exclude_cols)
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", *tie_break_cols: str
) -> DataFrame:
    """Drop rows with a null `key` and keep one row per key.

    The row with the greatest `tie_break_cols` values (`text` by default) is kept. If there are no duplicates,
    only the keys are shuffled.
    """
    keyed = df.filter(F.col(key).isNotNull())
    if keyed.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return keyed
    row_struct = F.struct(*map(quoted, df.columns))
    max_row = F.max_by(
        row_struct, F.struct(*(tie_break_cols or ("text",)), F.to_json(row_struct))
    ).alias("row")
    return keyed.groupBy(F.col(key).alias("key")).agg(max_row).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, treating null text as empty and repartitioning small inputs across all cores."""
    return repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame before joining it on its grouping key to a potentially skewed input.

    Otherwise the join would reuse the aggregation's partitioning, and adaptive query execution could not split
    the skewed partition.
    """
    return aggregated_df.hint("rebalance")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function that saves an intermediate result as a table in shared storage, where it survives executor loss.

    A step's shuffle files are cleaned up once it is saved, and the tables are removed on exit, so peak disk usage
    depends on the largest step rather than the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_tables(spark) as save:
            yield save
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
