"""Distributed row numbers, running totals, top-k and medians that never put a whole table or group in one task."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.ratios import zero_fill

ROWS_PER_RANGE = 2_000_000
ROWS_PER_BLOCK = 100_000

# Keeps the range boundaries and per-range totals small, and file numbers within five digits.
MAX_RANGES = 50_000

_RANGE_COLUMN = "_range"
_SAMPLES_PER_RANGE = 200
_MAX_SAMPLES = 1_000_000
_SALTS_PER_GROUP = 256
_BITS_PER_LEVEL = 21


@dataclass(frozen=True)
class OrderedRanges:
    """A DataFrame range-partitioned by a unique sort key.

    Global cumulative aggregates are computed within each range in parallel, then combined with a
    carry: the aggregate of all preceding ranges, stored as one small row per range.
    """

    rows: DataFrame
    order: tuple[str, ...]
    n_ranges: int | None = None

    @classmethod
    def by_sample(
        cls, rows: DataFrame, *order_by: str, rows_per_range: int = ROWS_PER_RANGE
    ) -> "OrderedRanges":
        """Split `rows` into ranges of roughly equal size using sampled boundaries. Keys must not be null.

        The boundaries are literals in the query plan, so every pass and task retry sees the same ranges.
        A skewed value, such as one shared by a third of the rows, is split by the next key column.
        """
        keys = rows.select(F.struct(*order_by).alias("key"))
        n_rows = keys.count()
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        target_ranges = min(
            MAX_RANGES, max(parallelism, math.ceil(n_rows / rows_per_range))
        )
        step = max(
            1,
            min(
                _SAMPLES_PER_RANGE,
                _MAX_SAMPLES // target_ranges,
                n_rows // target_ranges,
            ),
        )
        sample = keys.sample(min(1.0, step * target_ranges / max(n_rows, 1)), seed=0)
        sorted_sample = sample.agg(F.sort_array(F.collect_list("key")).alias("keys"))
        bounds = F.filter("keys", lambda _, index: index % step == step - 1)
        bounds_json, n_bounds = sorted_sample.select(
            F.to_json(bounds), F.size(bounds)
        ).first()
        sorted_bounds = F.from_json(
            F.lit(bounds_json), sorted_sample.schema["keys"].dataType
        )
        return cls(
            _with_range_id(rows, sorted_bounds, n_bounds, F.struct(*order_by)),
            order_by,
            n_bounds + 1,
        )

    @classmethod
    def by_column(
        cls, rows: DataFrame, range_id: Column, *order_by: str
    ) -> "OrderedRanges":
        """Use caller-defined ranges, such as weeks. There must be at most `MAX_RANGES`."""
        return cls(rows.withColumn(_RANGE_COLUMN, range_id), order_by)

    def with_position(self, name: str = "position") -> DataFrame:
        """Add a global row number starting at 1. With sampled ranges, output partitions follow the same order."""
        return self.with_running_sums({name: F.lit(1)})

    def with_running_sums(self, values: Mapping[str, Column]) -> DataFrame:
        """Add a cumulative sum column for each entry in `values`, including the current row."""
        frame = (
            Window.partitionBy(_RANGE_COLUMN)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        sums = {
            name: zero_fill(name) + F.sum(value).over(frame)
            for name, value in values.items()
        }
        return self._with_carry(F.sum, values).withColumns(sums).drop(_RANGE_COLUMN)

    def with_earlier_max(self, name: str, value: Column) -> DataFrame:
        """Add the maximum `value` over all preceding rows, or null for the first row."""
        frame = (
            Window.partitionBy(_RANGE_COLUMN)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_max = F.greatest(name, F.max(value).over(frame))
        return (
            self._with_carry(F.max, {name: value})
            .withColumn(name, preceding_max)
            .drop(_RANGE_COLUMN)
        )

    def _with_carry(
        self, aggregate: Callable[..., Column], values: Mapping[str, Column]
    ) -> DataFrame:
        totals = self.rows.groupBy(_RANGE_COLUMN).agg(
            *(aggregate(value).alias(name) for name, value in values.items())
        )
        # One row per range, so this window and the broadcast are bounded by MAX_RANGES.
        preceding = Window.orderBy(_RANGE_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry = totals.select(
            _RANGE_COLUMN,
            *(aggregate(name).over(preceding).alias(name) for name in values),
        )
        rows = (
            self.rows.repartitionById(self.n_ranges, _RANGE_COLUMN)
            if self.n_ranges
            else self.rows
        )
        return rows.join(F.broadcast(carry), _RANGE_COLUMN, "left")


def _with_range_id(
    rows: DataFrame, bounds: Column, n_bounds: int, key: Column
) -> DataFrame:
    """Add each row's range id by binary search: the number of ascending `bounds` less than or equal to its `key`.

    Each step is a separate projection so that Spark can use code generation, unlike a loop in `aggregate`.
    """
    range_id = F.col(_RANGE_COLUMN)
    rows = rows.withColumn(_RANGE_COLUMN, F.lit(0))
    for step in (1 << bit for bit in reversed(range(n_bounds.bit_length()))):
        rows = rows.withColumn(
            _RANGE_COLUMN,
            range_id
            + F.when(F.get(bounds, range_id + step - 1) <= key, step).otherwise(0),
        )
    return rows


def with_rolling_sums(
    rows: DataFrame,
    position: Column,
    length: int,
    values: Mapping[str, Column],
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add a rolling sum column for each entry in `values`, over the current row and the preceding `length` - 1 rows.

    `position` must number the rows without gaps. Rows are split into blocks, each overlapping the end
    of the previous one. Within a block the sum is the difference of two running totals, since a
    sliding frame would re-aggregate all `length` rows for every row.
    """
    block_size = max(rows_per_block, length)
    home_block = F.floor(F.col("_position") / block_size)
    overlap_block = F.floor((F.col("_position") + length - 1) / block_size)
    blocks = rows.withColumn("_position", position).withColumn(
        "_block", F.explode(F.sequence(home_block, overlap_block))
    )
    block_window = Window.partitionBy("_block").orderBy("_position")
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        blocks.withColumns(
            {
                name: F.sum(value).over(cumulative_window)
                for name, value in values.items()
            }
        )
        .withColumns(
            {
                name: F.col(name) - F.lag(name, length, 0).over(block_window)
                for name in values
            }
        )
        .filter(F.col("_block") == home_block)
        .drop("_position", "_block")
    )


def top_n_threshold(rows: DataFrame, rank: Column, n: int) -> Column:
    """Return the minimum `rank` among the top `n` rows as a scalar subquery.

    A plain top-n merges `n` rows from every task in one place. Pre-filtering on this threshold reduces
    that to little more than the result. `rank` should have low cardinality, since its distinct values are shuffled.
    """
    top_ranks = (
        rows.groupBy(rank.alias("rank")).count().orderBy(F.desc("rank")).limit(n)
    )
    n_above = F.sum("count").over(Window.orderBy(F.desc("rank"))) - F.col("count")
    return (
        top_ranks.withColumn("n_above", n_above)
        .filter(F.col("n_above") < n)
        .agg(F.min("rank"))
        .scalar()
    )


def top_k_per_group(
    rows: DataFrame, key: str, order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `position`. `order_by` must not produce ties.

    Groups are salted and reduced to a partial top-k first, so the task that ranks a hot key
    sees at most `k` rows per salt.
    """

    def take_top_k(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("position", position).filter(
            F.col("position") <= k
        )

    salted = rows.withColumn("_share", F.spark_partition_id() % _SALTS_PER_GROUP)
    return take_top_k(take_top_k(salted, key, "_share").drop("_share"), key)


def compute_lower_median(
    counts: DataFrame, key: str, value_col: str, count_col: str
) -> DataFrame:
    """Return the exact median of `value_col` for each `key`, using the lower middle value for even counts.

    `counts` holds the frequency of each integer value per non-null key. Instead of sorting a key's
    values in one task, this runs a three-level radix select from the most significant bits, following
    only the bucket that contains the median. No window partition exceeds 2^22 buckets.
    """
    cumulative_window = (
        Window.partitionBy(key)
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    median_buckets = None
    for shift in (2 * _BITS_PER_LEVEL, _BITS_PER_LEVEL, 0):
        buckets = counts.groupBy(key, F.shiftright(value_col, shift).alias("cell")).agg(
            F.sum(count_col).alias("n")
        )
        if median_buckets is None:
            buckets = buckets.withColumn(
                "rank", F.shiftright(F.sum("n").over(Window.partitionBy(key)) + 1, 1)
            )
        else:
            buckets = buckets.withColumn(
                "parent", F.shiftright("cell", _BITS_PER_LEVEL)
            ).join(median_buckets, [key, "parent"])
        median_buckets = (
            buckets.withColumn(
                "rank", F.col("rank") - F.sum("n").over(cumulative_window) + F.col("n")
            )
            .filter(F.col("rank").between(1, F.col("n")))
            .select(key, F.col("cell").alias("parent"), "rank")
        )
    return median_buckets.select(key, F.col("parent").alias(value_col))
