"""Salted two-stage aggregation of Spark's mergeable sketches, to avoid a bottleneck in the final merge."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALTS_PER_GROUP = 1_024


def build_group_sketches(
    df: DataFrame,
    by: Sequence[str],
    sketch_agg: Column,
    merge_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return `n_rows` and `sketch` per group, building sketches with `sketch_agg` and merging them with `merge_fn`.

    Every task builds one sketch per group, and sketches are large. To avoid overloading one task when a
    group spans all partitions, sketches are first merged by salted key, and only those partial results
    reach the final merge.
    """
    partial_sketches = df.groupBy(*by, F.spark_partition_id() % _SALTS_PER_GROUP).agg(
        F.count("*").alias("n_rows"), sketch_agg.alias("sketch")
    )
    return partial_sketches.groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"), merge_fn(F.col("sketch")).alias("sketch")
    )


def estimate_frequent_items(
    df: DataFrame, item: Column, min_share: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return each `item` whose estimated `count` is at least `min_share` of its group's `n_rows`.

    The sketch is sized to keep the count error below `min_share * n_rows / 3`.
    """
    max_results = F.lit(int(2 / min_share))
    max_tracked = F.lit(int(16 / min_share))
    sketch_agg = F.call_function("approx_top_k_accumulate", item, max_tracked)
    sketches = build_group_sketches(
        df,
        by,
        sketch_agg,
        lambda sketch: F.call_function("approx_top_k_combine", sketch, max_tracked),
    )
    top_items = F.when(
        F.col("n_rows") > 0,
        F.call_function("approx_top_k_estimate", F.col("sketch"), max_results),
    )
    return sketches.select(*by, F.inline(top_items), "n_rows").filter(
        F.col("count") >= F.col("n_rows") * min_share
    )
