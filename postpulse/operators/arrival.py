"""Assign arrival-order sequence numbers to a batch of messages across log partitions or files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.sources.tables import repartition_if_small

_MIN_REPARTITION_BYTES = 2 << 20
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def has_global_offsets(messages: DataFrame) -> bool:
    """Return whether the messages have a `log_offset` that is global across the log."""
    return "log_offset" in messages.columns


def with_ingest_seq(messages: DataFrame) -> DataFrame:
    """Add `ingest_seq`, which increases in arrival order and may have gaps, and repartition for parallel parsing.

    - A log with global offsets uses `log_offset` directly.
    - A partitioned log is ordered by `log_time`, `log_partition` and `partition_offset`, which is renamed to
      `log_offset`. This requires one sort.
    - Files are ordered by `log_file`, oldest first, preserving line order within each file.

    In the last two cases the sequence starts at 0.
    """
    if has_global_offsets(messages):
        return repartition_if_small(messages, _MIN_REPARTITION_BYTES).withColumn(
            "ingest_seq", F.col("log_offset")
        )
    if "partition_offset" in messages.columns:
        sort_keys = ("log_time", "log_partition", "partition_offset")
        ordered = messages.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        # Spark's ids are 2^33 apart between partitions, which would exhaust a busy store's sequence within months.
        row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
        numbered = ordered.withColumn(
            "ingest_seq",
            F.spark_partition_id().cast("long") * messages.count() + row_index,
        )
        return with_log_offset(numbered)
    return _with_ingest_seq_from_files(with_line_numbers(messages))


def with_log_offset(messages: DataFrame) -> DataFrame:
    """Rename `partition_offset` to `log_offset` to match the store schema."""
    return messages.withColumnRenamed("partition_offset", "log_offset")


def get_min_ingest_seq(messages: DataFrame) -> int:
    """Return a lower bound for the sequence numbers assigned by `with_ingest_seq`."""
    return (
        (messages.agg(F.min("log_offset")).first()[0] or 0)
        if has_global_offsets(messages)
        else 0
    )


def with_line_numbers(messages: DataFrame) -> DataFrame:
    """Record the read order as `log_line` so that it survives a shuffle.

    If `log_file` is missing, each partition is treated as a file.
    """
    columns = {
        "log_file": F.spark_partition_id(),
        "log_line": F.monotonically_increasing_id(),
    }
    return messages.withColumns(
        {
            name: column
            for name, column in columns.items()
            if name not in messages.columns
        }
    )


def _with_ingest_seq_from_files(lines: DataFrame) -> DataFrame:
    splits = lines.groupBy("log_file").agg(
        F.min("log_line").alias("first"), F.max("log_line").alias("last")
    )
    # One row per input split. The driver already lists these, so the global window and the broadcast are bounded.
    end_offset = F.sum(F.col("last") - F.col("first") + 1).over(
        Window.orderBy("log_file")
    )
    shifts = splits.select("log_file", (end_offset - F.col("last") - 1).alias("shift"))
    joined = repartition_if_small(lines, _MIN_REPARTITION_BYTES).join(
        F.broadcast(shifts), "log_file"
    )
    return joined.withColumn("ingest_seq", F.col("log_line") + F.col("shift")).drop(
        "log_file", "log_line", "shift"
    )
