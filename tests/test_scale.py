"""Tests for the operators that avoid data skew and single-partition bottlenecks, and for their physical plans."""

import random
from collections import Counter
from itertools import accumulate
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from postpulse.learning.sentiment import SentimentModel, train_sentiment_model
from postpulse.learning.topics import TopicModel
from postpulse.operators.lookup import MAX_BROADCAST_BYTES, SkewSafeJoin
from postpulse.operators.ordering import (
    MAX_RANGES,
    OrderedRanges,
    compute_lower_median,
    top_k_per_group,
    with_rolling_sums,
)
from postpulse.plans import dashboard, history, quality
from postpulse.sources.tables import read_table, repartition_if_small
from tests.support import assert_rows, create_df, get_physical_plan, rows


@pytest.fixture(scope="module")
def skewed():
    """Return (id, key, value) rows with unique ids, about a third of which share one hot key."""
    rng = random.Random(3)
    ids = rng.sample(range(-(10**6), 10**6), 3_000)
    return [
        (
            n,
            0.0 if rng.random() < 1 / 3 else float(rng.randrange(-40, 40)),
            rng.randrange(100),
        )
        for n in ids
    ]


@pytest.fixture
def table(spark, skewed):
    return create_df(spark, skewed, "id BIGINT, key DOUBLE, value BIGINT")


def get_partition_sizes(df):
    return [size for _, size in rows(df.groupBy(F.spark_partition_id()).count())]


def test_positions_are_globally_ordered_across_balanced_partitions(table, skewed):
    numbered_df = OrderedRanges.by_sample(
        table, "key", "id", rows_per_range=100
    ).with_position()
    sorted_rows = sorted(skewed, key=lambda row: (row[1], row[0]))
    assert rows(numbered_df) == [
        (*row, position) for position, row in enumerate(sorted_rows, start=1)
    ]
    assert max(get_partition_sizes(numbered_df)) < 250


def test_ranges_are_consecutive_and_balanced_at_max_ranges(spark):
    ranges = OrderedRanges.by_sample(
        spark.range(10 * MAX_RANGES), "id", rows_per_range=1
    )
    range_ids = [range_id for (range_id,) in rows(ranges.rows.drop("id"))]
    assert (
        range_ids == sorted(range_ids)
        and range_ids[-1] == ranges.n_ranges - 1 == MAX_RANGES
    )
    assert max(Counter(range_ids).values()) == 10


def test_running_sums_and_maxima_accumulate_across_ranges(table, skewed):
    ids, _, values = zip(*sorted(skewed))
    ranges = OrderedRanges.by_sample(
        table.withColumn("rising", F.col("id") + 9_000 * F.col("value")),
        "id",
        rows_per_range=100,
    )
    assert_rows(
        ranges.with_running_sums({"sum": F.col("value")}).select("id", "sum"),
        zip(ids, accumulate(values)),
    )
    maxima = [
        None,
        *accumulate((n + 9_000 * value for n, value in zip(ids, values)), max),
    ]
    assert_rows(
        ranges.with_earlier_max("max", F.col("rising")).select("id", "max"),
        zip(ids, maxima),
    )


@pytest.mark.parametrize(
    ("length", "rows_per_block"), [(1, 10), (7, 10), (10, 10), (25, 10)]
)
def test_rolling_sums_span_block_boundaries(spark, length, rows_per_block):
    df = spark.range(-43, 58)
    rolling_df = with_rolling_sums(
        df, F.col("id"), length, {"sum": F.col("id") * F.col("id")}, rows_per_block
    )
    assert_rows(
        rolling_df,
        [
            (n, sum(k * k for k in range(max(-43, n - length + 1), n + 1)))
            for n in range(-43, 58)
        ],
    )


def test_top_k_per_group(table, skewed):
    expected = [
        (*row, position)
        for key in {row[1] for row in skewed}
        for position, row in enumerate(
            sorted((row for row in skewed if row[1] == key), reverse=True)[:30], start=1
        )
    ]
    assert_rows(top_k_per_group(table, "key", [F.desc("id")], 30), expected)


def test_median_is_exact_over_full_bigint_range(spark):
    rng = random.Random(5)
    groups = {
        "one": [7],
        "even": [4, -1, 9, 2],
        "ties": [5] * 50 + [-3] * 50,
        "ends": [-(2**63), 2**63 - 1, 2**63 - 1],
        "wide": [
            rng.randrange(-(2**bits), 2**bits)
            for bits in range(1, 63)
            for _ in range(5)
        ],
        "narrow": [2**42 + rng.randrange(-3, 3) for _ in range(101)],
    }
    df = create_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key STRING, value BIGINT",
    )
    medians = compute_lower_median(
        df.groupBy("key", "value").count(), "key", "value", "count"
    )
    assert_rows(medians, [(key, median_low(group)) for key, group in groups.items()])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcast_and_salted_joins_return_same_rows(spark, table, how):
    lookup_df = create_df(
        spark,
        [(float(key), f"name {key}") for key in range(-20, 60)],
        "key DOUBLE, name STRING",
    )
    joined_df = SkewSafeJoin(table, lookup_df, "key")(table, lookup_df, how)
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert_rows(joined_df, rows(table.join(lookup_df, "key", how)))
    assert_rows(
        SkewSafeJoin(table, lookup_df, "key", max_broadcast_bytes=100)(
            table, lookup_df, how
        ),
        rows(joined_df),
    )


def test_salted_join_distributes_identical_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(0, 32_000, 1, 32).select(F.lit(1).alias("id"))
    lookup_df = session.range(10)
    assert (
        max(
            get_partition_sizes(
                SkewSafeJoin(df, lookup_df, "id", max_broadcast_bytes=0)(df, lookup_df)
            )
        )
        <= 10_000
    )


def test_models_scan_posts_once_and_shuffle_only_above_broadcast_limit(
    spark, odd_dir, tmp_path
):
    posts = read_table(spark, odd_dir, "stored_posts")
    results = []
    train_sentiment_model(posts, str(tmp_path))
    for max_bytes in (MAX_BROADCAST_BYTES, 0):
        labelled_df = SentimentModel(spark, str(tmp_path), max_bytes).label(posts)
        for result_df in (labelled_df, TopicModel(posts, max_bytes).predict(posts)):
            plan = get_physical_plan(result_df)
            assert (
                sum(
                    "FileScan" in line and "ingest_seq" in line
                    for line in plan.splitlines()
                )
                == 1
            )
            assert ("Exchange" in plan) == ("_salt" in plan) == (max_bytes == 0)
            assert all(
                "row_id" in line for line in plan.splitlines() if "collect_list" in line
            )
            results.append(rows(result_df))
    assert_rows(results[0], results[2])
    assert_rows(results[1], results[3])


def test_only_small_tables_are_repartitioned(spark):
    assert "Exchange" in get_physical_plan(
        repartition_if_small(spark.range(100, numPartitions=1))
    )
    large_df = spark.range(10**12)
    assert repartition_if_small(large_df) is large_df


def test_repartition_skips_tiny_or_sufficiently_partitioned_tables(spark):
    tiny_df = spark.range(100, numPartitions=1)
    partitioned_df = spark.range(100)
    assert repartition_if_small(tiny_df, min_bytes=10_000) is tiny_df
    assert repartition_if_small(partitioned_df) is partitioned_df


@pytest.mark.parametrize(
    "report",
    [
        history.history_volume_per_minute,
        history.history_positive_share,
        history.moving_positive_share,
        history.topic_sentiment_series,
        history.sentiment_rollup,
        history.topic_daily_shift,
        history.topic_volume_spikes,
        history.history_topic_sentiment_share,
    ],
    ids=lambda report: report.__name__,
)
def test_history_reports_scan_store_once_and_prune_text_column(
    spark, sample_dir, report
):
    plan = get_physical_plan(report(spark, sample_dir))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 1
    assert "text" not in scans[0].split("ReadSchema")[1]
    assert "GreaterThanOrEqual(timestamp" in scans[0]
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_recent_window_pushes_down_lower_bound_filter(spark, sample_dir):
    window_df = dashboard.recent_window(spark, sample_dir)
    window_df.collect()
    plan = window_df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ingest_seq" in plan
    assert "rangepartitioning" not in plan


def test_reconciliation_scans_log_once(spark, sample_dir):
    plan = get_physical_plan(quality.ingest_reconciliation(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan
