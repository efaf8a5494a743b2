"""Tests for batch job outputs and idempotency. All posts are synthetic."""

import json
import logging
from datetime import UTC, date, datetime
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postpulse.jobs import counts, exports, messages, upkeep
from postpulse.jobs.dashboard import read_panels, refresh_dashboard
from postpulse.operators.dashboard import (
    PANELS,
    SPARSE_PANELS,
    combine_panel_metrics_and_feed,
)
from postpulse.operators.metrics import compute_daily_counts
from postpulse.plans import labelling
from postpulse.plans.inputs_sql import SENDABLE_POSTS
from postpulse.schema import LABELS, NEGATIVE, NEUTRAL, POSITIVE, STORED_POST_SCHEMA
from postpulse.session import scratch_tables
from postpulse.sources import files
from postpulse.sources.channels import JsonLines
from postpulse.sources.keyed import CountTable, KeyedTable
from postpulse.sources.snapshots import BatchOrigin
from postpulse.sources.stores import ExportedStore, ParquetStore
from postpulse.sources.tables import TABLE_SCHEMAS, read_table, replace_table
from tests.support import (
    T,
    create_arrow_table,
    assert_matches_sql,
    assert_rows,
    at,
    list_data_files,
    create_df,
    rows,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def store(tmp_path):
    return ParquetStore(str(tmp_path / "store"))


@pytest.fixture
def odd_posts(spark, odd_dir):
    return read_table(spark, odd_dir, "stored_posts")


def list_subfolders(path):
    return sorted(entry.name for entry in Path(path).iterdir() if entry.is_dir())


def fail(*arguments):
    raise OSError("the disk is on fire")


def append(spark, store, *posts):
    store.append(create_df(spark, posts, STORED_POST_SCHEMA))


def test_published_posts_round_trip(spark, data_dir):
    assert_matches_sql(
        labelling.publish_posts(spark, data_dir).drop("value"), SENDABLE_POSTS, data_dir
    )


def test_refresh_replaces_previous_dashboard(spark, store, output):
    assert all(
        table.isEmpty() for table in refresh_dashboard(spark, store, output).values()
    )
    store.append(
        create_df(
            spark,
            [(1, "a", "tech", T, POSITIVE), (2, "b", "sport", T, NEGATIVE)],
            STORED_POST_SCHEMA,
        )
    )
    refresh_dashboard(spark, store, output, n=None)
    assert rows(read_panels(spark, output)["total"]) == [(2,)]
    refresh_dashboard(spark, store, output, n=1)
    tables = read_panels(spark, output)
    assert rows(tables["topic"]) == [("sport", 1)]
    assert_rows(
        tables["kpi"],
        [(POSITIVE, 0.0, 0.0), (NEGATIVE, 100.0, 100.0), (NEUTRAL, 0.0, 0.0)],
    )


def test_refresh_is_atomic_and_prunes_old_versions(spark, store, output):
    layout = {name: PANELS[name] for name in ("total", "feed")}
    for seq in range(1, 7):
        append(spark, store, (seq, "", "tech", T, POSITIVE))
        if seq in (2, 6):
            with pytest.raises(OSError, match="on fire"):
                refresh_dashboard(
                    spark,
                    store,
                    output,
                    layout=layout | {"kpi": PANELS["kpi"]._replace(compute=fail)},
                )
            tables = read_panels(spark, output, layout)
            assert (
                rows(tables["total"]) == [(seq - 1,)]
                and tables["feed"].count() == seq - 1
            )
        refresh_dashboard(spark, store, output, layout=layout)
    assert (
        rows(read_panels(spark, output, layout)["total"]) == [(6,)]
        and len(list_subfolders(output)) == 4
    )


def test_export_dashboard_takes_highest_distinct_ids_before_dropping_invalid_timestamps(
    spark, tmp_path, output
):
    posts = [
        ("0a", "too old", "tech", "5", NEGATIVE),
        ("0b", "epoch", None, "0", NEUTRAL),
        ("10", "bad time", "tech", "soon", NEGATIVE),
        ("9f", "tied", "tech", " 6.0e2 ", POSITIVE),
        ("a0", "tied, later", "tech", "+600", POSITIVE),
    ]
    export = create_df(spark, posts + posts[3:] * 2, TABLE_SCHEMAS["legacy_posts"])
    export.write.parquet(str(tmp_path / "raw"))
    upkeep.merge_export(export, str(tmp_path / "merged"))
    for name in ("raw", "merged"):
        tables = refresh_dashboard(
            spark, ExportedStore(str(tmp_path / name)), output, 4, SPARSE_PANELS
        )
        assert rows(tables["feed"].select("position", "text")) == [
            (1, "tied, later"),
            (2, "tied"),
            (3, "epoch"),
        ]
        assert_rows(tables["volume"], [(at(0), 1), (at(600), 2)])
        assert rows(
            combine_panel_metrics_and_feed(tables)
            .filter("panel = 'total'")
            .select("value")
        ) == [(3.0,)]


def test_store_supports_string_or_missing_timestamp_column(spark, tmp_path):
    schema = "ingest_seq BIGINT, text STRING, topic STRING, timestamp STRING, sentiment STRING"
    posts = create_df(
        spark,
        [(1, "a", "tech", " 60.5", POSITIVE), (2, "b", "sport", "soon", NEGATIVE)],
        schema,
    )
    feeds = {}
    for name, stored in {"text": posts, "none": posts.drop("timestamp")}.items():
        stored.write.parquet(str(tmp_path / name))
        tables = refresh_dashboard(
            spark,
            ParquetStore(str(tmp_path / name)),
            str(tmp_path / f"{name}-dashboard"),
        )
        feeds[name] = rows(tables["feed"].select("text"))
    assert feeds == {"text": [("a",)], "none": [("a",), ("b",)]}


@pytest.mark.parametrize("n", [1, 5, 12, 50, None])
def test_read_newest_is_exact_when_old_batch_has_highest_ingest_seq(spark, store, n):
    batches = [[0, 1_000], *([10 * batch, 10 * batch + 1] for batch in range(1, 20))]
    for batch_id, batch in enumerate(batches):
        folder = Path(store.path) / f"batch_id={batch_id}"
        folder.mkdir(parents=True)
        pq.write_table(
            create_arrow_table(
                [(seq, "", None, T, NEUTRAL) for seq in batch], STORED_POST_SCHEMA
            ),
            folder / "part-0",
        )
    expected = sorted(((seq,) for batch in batches for seq in batch), reverse=True)[:n]
    assert_rows(store.read_newest(spark, n).select("ingest_seq"), expected)


def test_reads_skip_uncommitted_batches(spark, store):
    for batch_id in range(2):
        store.append(
            create_df(spark, [(batch_id, "", None, T, NEUTRAL)], STORED_POST_SCHEMA)
        )
    last_batch_dir = Path(store.path) / "batch_id=1"
    (last_batch_dir / "_SUCCESS").unlink()
    (last_batch_dir / "_temporary").mkdir()
    for posts in (store.read(spark), store.read_newest(spark, 1)):
        assert rows(posts.select("ingest_seq")) == [(0,)]
    append(spark, store, (1, "", None, T, NEUTRAL))
    assert_rows(store.read(spark).select("ingest_seq"), [(0,), (1,)])


def test_append_detects_replayed_batches_per_writer(spark, store):
    posts = create_df(spark, [(1, "", None, T, NEUTRAL)], STORED_POST_SCHEMA)
    origins = [
        BatchOrigin("a", 0),
        BatchOrigin("a", 0),
        BatchOrigin("b", 0),
        BatchOrigin("a", 1),
        None,
        BatchOrigin("a", 0),
        BatchOrigin("b", 0),
    ]
    assert [store.append(posts, origin) for origin in origins] == [1, 0, 1, 1, 1, 0, 0]
    assert_rows(store.read(spark).select("ingest_seq"), [(1,), (2,), (3,), (4,)])


def test_read_newest_scans_only_latest_batches(spark, store):
    append(spark, store, (0, "", None, T, NEUTRAL))
    for batch_id in range(1, 1_200):
        folder = Path(store.path) / f"batch_id={batch_id}"
        folder.mkdir()
        posts = [(10 * batch_id + offset, "", None, T, NEUTRAL) for offset in range(10)]
        pq.write_table(create_arrow_table(posts, STORED_POST_SCHEMA), folder / "part-0")
        # Write the commit metadata directly; calling `append` for 1,200 batches would take minutes.
        (folder / "_SUCCESS").touch()
        (folder / "_receipt.json").write_text(json.dumps([batch_id, posts[-1][0], {}]))
    latest_posts = store.read_newest(spark, 25)
    assert len(latest_posts.inputFiles()) == 4
    assert_rows(
        latest_posts.select("ingest_seq"), [(seq,) for seq in range(11_975, 12_000)]
    )


def test_read_newest_follows_append_order_regardless_of_input_ingest_seq(spark, store):
    for seq in (100, 1, 2, 3, 4, 5, 6):
        append(spark, store, (seq, str(seq), None, T, NEUTRAL))
    assert_rows(
        store.read_newest(spark, 2).select("ingest_seq", "text"),
        [(105, "5"), (106, "6")],
    )


def test_compaction_is_atomic_preserves_rows_and_skips_full_files(
    spark, store, odd_posts, monkeypatch
):
    for batch_id in range(3):
        store.append(
            odd_posts.filter(
                F.floor((F.col("ingest_seq") + 200_000) / 400_000) == batch_id
            )
        )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on fire"):
        patch.setattr(files, "move", fail)
        upkeep.compact_store(spark, store)
    assert_rows(store.read(spark), rows(odd_posts))
    assert store.superseded_folders(spark) == []

    upkeep.compact_store(spark, store, file_bytes=8_000)
    compacted = sorted(store.read(spark).inputFiles())
    written_seqs = [
        seq
        for file in compacted
        for seq in pq.read_table(urlsplit(file).path)["ingest_seq"].to_pylist()
    ]
    assert len(compacted) > 8 and written_seqs == sorted(
        seq for (seq,) in rows(odd_posts.select("ingest_seq"))
    )

    new_posts = [(10**6 + n, "later", None, None, NEUTRAL) for n in range(2)]
    for post in new_posts:
        append(spark, store, post)
        upkeep.compact_store(spark, store, file_bytes=8_000)
    assert set(compacted) < set(store.read(spark).inputFiles())
    superseded = [
        folder.removeprefix(f"{store.path}/")
        for folder in store.superseded_folders(spark)
    ]
    assert superseded == [
        *(f"batch_id={n}" for n in range(5)),
        "_revision-1/notes",
        "_revision-2",
    ]
    assert_rows(store.read(spark), rows(odd_posts) + new_posts)
    latest_posts = store.read_newest(spark, 30)
    assert len(latest_posts.inputFiles()) == 4
    assert_rows(
        latest_posts.select("ingest_seq"),
        [(seq,) for seq in [*written_seqs[-28:], 10**6, 10**6 + 1]],
    )


def test_expiry_counts_each_post_once_across_failures_reruns_and_compaction(
    spark, store, monkeypatch
):
    times = (T - 1, T, T + 86_400, None, float("nan"), -1e18)
    append(
        spark,
        store,
        *((seq, "", None, time, NEUTRAL) for seq, time in enumerate(times)),
    )
    upkeep.expire_posts(spark, store, datetime(2024, 1, 1, tzinfo=UTC))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on fire"):
        patch.setattr(files, "move", fail)
        upkeep.expire_posts(spark, store, datetime(2024, 1, 2, tzinfo=UTC))
    append(spark, store, (9, "late", None, T - 2, NEUTRAL))
    for _ in range(2):
        upkeep.expire_posts(spark, store, datetime(2024, 1, 2, tzinfo=UTC))
    upkeep.compact_store(spark, store)
    expected = [
        (date(2023, 12, 31), 2, 0),
        (date(2024, 1, 1), 1, 0),
        (date(2024, 1, 2), 0, 1),
        (None, 0, 3),
    ]
    assert_rows(
        upkeep.retention_counts(spark, store).select("day", "n_expired", "n_kept"),
        expected,
    )


def test_scratch_tables_are_cleaned_up_on_error(spark):
    with pytest.raises(ZeroDivisionError), scratch_tables(spark) as save:
        scratch_files = [
            Path(urlsplit(file).path)
            for _ in range(2)
            for file in save(spark.range(3)).inputFiles()
        ]
        assert scratch_files and all(file.exists() for file in scratch_files)
        raise ZeroDivisionError
    assert not any(file.exists() for file in scratch_files)


def test_backfill_partitions_by_day_and_overwrites_on_rerun(
    spark, scorer, tmp_path, output
):
    archive = tmp_path / "archive"
    archive.mkdir()
    valid_line = b'{"text":"good","timestamp":1704067199.5}\n'
    (archive / "a.jsonl").write_bytes(
        valid_line + b"junk\n\n" + valid_line + b'{"text":"b\xffad","timestamp":1e30}'
    )
    expected = [("good", None, T - 0.5, POSITIVE, date(2023, 12, 31))] * 2 + [
        ("b�ad", None, 1e30, NEUTRAL, None)
    ]
    for _ in range(2):
        assert_rows(
            messages.backfill_archive(spark, JsonLines(str(archive)), scorer, output),
            expected,
        )
    assert list_subfolders(output) == [
        "day=2023-12-31",
        "day=__HIVE_DEFAULT_PARTITION__",
    ]


def test_quarantine_preserves_raw_bytes(spark, output):
    log = [(1, b"\xff{"), (2, b'{"text":"a","timestamp":1}'), (3, None)]
    messages.quarantine(
        create_df(spark, log, "log_offset BIGINT, value BINARY"), output
    )
    assert_rows(
        spark.read.parquet(output),
        [(1, b"\xff{", False, "malformed"), (3, None, False, "empty")],
    )


def test_topic_shares_process_only_new_messages_on_rerun(
    spark, scorer, store, tmp_path, output
):
    channel = JsonLines(str(tmp_path / "messages"))
    for text in ("good", "bad"):
        messages.publish(
            create_df(
                spark, [(text, "ann", "tech", T)], TABLE_SCHEMAS["outgoing_posts"]
            ),
            channel,
        )
        shares = messages.label_and_write_topic_shares(
            spark, channel, store, scorer, str(tmp_path / "checkpoint"), output
        )
    assert_rows(shares, [("tech", POSITIVE, 1, 50.0), ("tech", NEGATIVE, 1, 50.0)])


def test_export_is_time_ordered_across_files_sorted_by_name(odd_posts, output):
    n_posts = exports.export_in_time_order(odd_posts, output).count()
    positions = [
        position
        for file in list_data_files(output)
        for position in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(list_data_files(output)) > 1
    assert positions == list(range(1, n_posts + 1))


def test_label_exports_cover_each_post_with_valid_timestamp_once(odd_posts, output):
    exported = [
        row
        for label in LABELS
        for row in rows(
            exports.export_label(odd_posts, output, label).select("ingest_seq")
        )
    ]
    assert_rows(
        odd_posts.filter("abs(timestamp) <= 9223372036").select("ingest_seq"), exported
    )
    assert all(name.startswith("day=") for name in list_subfolders(output))


def test_replace_table_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        replace_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_relabelling_recovers_from_failed_commit_and_is_idempotent(
    spark, scorer, store, caplog, monkeypatch
):
    caplog.set_level(logging.INFO, "postpulse")
    nan = float("nan")
    store.append(
        create_df(spark, [(1, "good", "tech", T, POSITIVE)], STORED_POST_SCHEMA)
    )
    store.append(
        create_df(
            spark,
            [(2, "bad", None, nan, POSITIVE), (3, "", "", None, NEUTRAL)],
            STORED_POST_SCHEMA,
        )
    )
    original_files = list_data_files(store.path)
    original_rows = rows(store.read(spark))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on fire"):
        patch.setattr(files, "move", fail)
        upkeep.relabel_posts(spark, store, scorer)
    assert_rows(store.read(spark), original_rows)
    assert upkeep.relabel_posts(spark, store, scorer) == 1
    files_after_first_run = list_data_files(store.path)
    assert upkeep.relabel_posts(spark, store, scorer) == 0
    assert list_data_files(store.path) == files_after_first_run and set(
        original_files
    ) < set(files_after_first_run)
    expected = [
        (1, "good", "tech", T, POSITIVE, None),
        (2, "bad", None, nan, NEGATIVE, POSITIVE),
        (3, "", "", None, NEUTRAL, None),
    ]
    assert_rows(upkeep.read_relabelled(spark, store), expected)
    assert_rows(store.read(spark), [post[:-1] for post in expected])
    assert caplog.messages == ["relabelled 1 posts", "relabelled 0 posts"]


def test_relabelling_rejects_table_not_partitioned_by_batch(
    spark, scorer, store, odd_posts
):
    assert upkeep.relabel_posts(spark, store, scorer) == 0
    odd_posts.write.parquet(store.path)
    with pytest.raises(ValueError, match="not laid out"):
        upkeep.relabel_posts(spark, store, scorer)


def test_merge_export_deduplicates_by_id_and_is_idempotent(spark, output):
    a, b, c = [
        (store_id, "same", None, time, NEUTRAL)
        for store_id, time in (("a", "1e30"), ("b", "NaN"), ("c", " 2 "))
    ]
    first, second, empty = (
        create_df(spark, load, TABLE_SCHEMAS["legacy_posts"])
        for load in ([a, c, c], [b, c], [])
    )
    assert [upkeep.merge_export(load, output) for load in (empty, first, second)] == [
        0,
        2,
        1,
    ]
    files_before = list_data_files(output)
    assert (
        upkeep.merge_export(first, output) == 0
        and list_data_files(output) == files_before
    )
    assert_rows(
        upkeep.read_merged(spark, output).select("store_id", "timestamp"),
        [("a", 1e30), ("b", None), ("c", 2.0)],
    )


def test_daily_counts_are_correct_after_repeated_and_interrupted_runs(
    spark, odd_posts, output
):
    def update_counts(max_seq):
        return counts.update_daily_counts(
            odd_posts.filter(F.col("ingest_seq") <= max_seq), output
        )

    assert update_counts(-(10**9)) is None
    assert update_counts(-100_000) == update_counts(-100_000)
    update_counts(400_000)
    next(Path(output).rglob("_version.1.*")).unlink()
    update_counts(10**9)
    assert_rows(
        counts.read_daily_counts(spark, output), rows(compute_daily_counts(odd_posts))
    )


def test_count_table_folder_count_stays_bounded_across_runs(spark, output):
    for version in range(12):
        table = CountTable(output, "key STRING, n BIGINT", ["key"], fold_every=2)
        table.add(create_df(spark, [("a", 1)], "key STRING, n BIGINT"), version)
    assert rows(table.read(spark)) == [("a", 12)]
    assert (
        len(list_subfolders(output)) == 5 + 1
        and len(list_subfolders(f"{output}/ranges")) == 4
    )


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, output):
    def upsert(table, version, changes):
        table.upsert(
            create_df(spark, changes.items(), "key STRING, n INT"),
            version,
            removed=F.col("n") < 0,
        )

    previous_run_table, table = (
        KeyedTable(output, "key STRING, n INT", ["key"], fold_every=2) for _ in range(2)
    )
    assert table.latest_version(spark) is None and table.read(spark).isEmpty()
    upsert(previous_run_table, 0, {"kept": 0, None: 0})
    expected = {"kept": 0, None: 0}
    for version in range(1, 8):
        previous_state = dict(expected)
        changes = {f"key {version}": version, f"key {version - 2}": -1, None: version}
        expected = {key: n for key, n in {**expected, **changes}.items() if n >= 0}
        for _ in range(1 + version % 3 // 2):
            upsert(table, version, changes)
        assert_rows(table.read(spark), expected.items())
    assert_rows(table.read(spark, before=7), previous_state.items())
    assert sorted(
        int(marker.name.split(".")[1]) for marker in Path(output).rglob("_version.*")
    ) == [3, 4, 5, 6, 7]
    with pytest.raises(RuntimeError, match="another checkpoint"):
        upsert(table, 0, {})
