"""Test that batch and refresh cost scales with the changed data, not the history size. All posts are synthetic."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from postpulse.jobs.dashboard import (
    get_latest_refresh_path,
    read_panels,
    refresh_dashboard,
)
from postpulse.operators import series
from postpulse.operators.dashboard import PANELS
from postpulse.schema import NEUTRAL, POSITIVE, STORED_POST_SCHEMA
from postpulse.sources.keyed import CountTable
from postpulse.sources.slots import VersionSlots
from postpulse.sources.stores import ParquetStore
from postpulse.streaming import metrics
from postpulse.streaming.running import AVAILABLE_NOW_TRIGGER
from tests.support import T, assert_rows, at, list_data_files, create_df, rows

MINUTE_COUNTS_SCHEMA = "minute LONG, n LONG"


def create_minute_table(path):
    return CountTable(
        str(path),
        MINUTE_COUNTS_SCHEMA,
        ["minute"],
        F.floor(F.col("minute") / 1_440),
        fold_every=1,
    )


def to_utc_datetime(seconds):
    return datetime.fromtimestamp(seconds, UTC)


def test_batch_reads_only_affected_day_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("postpulse.sources.keyed._MAX_UNFOLDED_ROWS", 20_000)
    table = create_minute_table(tmp_path)
    delta = create_df(spark, [(3_000, 1)], MINUTE_COUNTS_SCHEMA)
    table.add(spark.range(40 * 1_440).selectExpr("id AS minute", "1L AS n"), 0)
    unaffected_files = {
        file: file.read_bytes()
        for file in list_data_files(tmp_path)
        if not file.parent.name.startswith("range=2_")
    }
    for file in unaffected_files:
        # Corrupt the file so that any job reading another day's partition fails.
        file.write_bytes(b"unreadable")
    for version in (1, 2):
        table.add(delta, version)
        assert rows(table.read(spark, keys=delta)) == [(3_000, 1 + version)]
    for file, content in unaffected_files.items():
        file.write_bytes(content)
    assert table.read(spark).agg(F.count("*"), F.sum("n")).first() == (
        40 * 1_440,
        40 * 1_440 + 2,
    )


def test_compaction_failure_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    table = create_minute_table(tmp_path)
    delta = create_df(spark, [(1, 1), (None, 2), (5_000, -1)], MINUTE_COUNTS_SCHEMA)
    table.add(create_df(spark, [(5_000, 3)], MINUTE_COUNTS_SCHEMA), 0)
    for version in (1, 2):
        table.add(delta, version)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionSlots, "mark", lambda *args: 1 / 0)
        table.add(delta, 3)
    assert_rows(table.read(spark), [(1, 2), (None, 4), (5_000, 1)])
    for _ in range(2):
        table.add(delta, 3)
    assert_rows(table.read(spark), [(1, 3), (None, 6)])


def test_count_table_rejects_writer_with_different_checkpoint(spark, tmp_path):
    store = ParquetStore(str(tmp_path / "store"))
    output = str(tmp_path / "volume")
    store.append(create_df(spark, [(1, "", None, T, NEUTRAL)], STORED_POST_SCHEMA))

    def run_volume_query(checkpoint):
        posts = store.read_stream(spark)
        metrics.start_volume(
            posts, output, str(tmp_path / checkpoint), trigger=AVAILABLE_NOW_TRIGGER
        ).awaitTermination()

    run_volume_query("first")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_volume_query("second")
    assert rows(metrics.read_volume(spark, output)) == [(at(T), 1)]


def test_expand_empty_intervals_matches_fill_gaps_for_full_and_partial_ranges(spark):
    timestamps = [-700_000.0, -30.0, 0.0, 70.0, 200.0, 604_800.0, 1_300_000.0]
    counts = series.volume_counts(
        create_df(spark, [(timestamp,) for timestamp in timestamps], "timestamp DOUBLE")
    )
    sparse_series = series.with_empty_intervals(counts, 60)
    dense_rows = rows(series.fill_gaps(counts, 60))
    assert sparse_series.count() == len(timestamps)
    assert_rows(series.expand_empty_intervals(sparse_series, 60), dense_rows)
    for start, end in ((-150, 240), (1_000.5, 1_201)):
        expanded_range = series.expand_empty_intervals(
            sparse_series, 60, to_utc_datetime(start), to_utc_datetime(end)
        )
        assert_rows(
            expanded_range, [row for row in dense_rows if at(start) <= row[0] < at(end)]
        )


def test_epoch_zero_post_stores_one_row_and_gaps_are_filled_on_read(spark, tmp_path):
    store = ParquetStore(str(tmp_path / "store"))
    output = str(tmp_path / "dashboard")
    store.append(
        create_df(
            spark,
            [(1, "", None, T, POSITIVE), (2, "", None, 0.0, NEUTRAL)],
            STORED_POST_SCHEMA,
        )
    )
    layout = {name: PANELS[name] for name in ("volume", "positive_share", "feed")}
    refresh_dashboard(spark, store, output, layout=layout)
    for name, width in (("volume", 60), ("positive_share", 300)):
        full_series = read_panels(spark, output, layout)[name]
        assert (
            pq.read_table(Path(get_latest_refresh_path(spark, output), name)).num_rows
            == 2
        )
        assert full_series.agg(F.count("*"), F.sum("n_posts")).first() == (
            T // width + 1,
            2,
        )
    recent_series = read_panels(spark, output, layout, start=to_utc_datetime(T - 600))[
        "positive_share"
    ]
    assert_rows(
        recent_series,
        [(at(T - 600), 0, 0, 0.0), (at(T - 300), 0, 0, 0.0), (at(T), 1, 1, 100.0)],
    )
