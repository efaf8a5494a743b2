"""Tests for how streaming jobs handle restarts, crashes, late data and duplicates. All messages are synthetic."""

import json
import logging
import os
import time
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from postpulse.jobs import upkeep
from postpulse.jobs.dashboard import read_panels
from postpulse.operators.arrival import with_ingest_seq
from postpulse.operators.dashboard import combine_panel_metrics, build_panels
from postpulse.operators.metrics import topic_sentiment_matrix
from postpulse.operators.recent import newest
from postpulse.operators.scoring import FunctionScorer, LexiconScorer
from postpulse.plans import streams
from postpulse.schema import (
    LOGGED_MESSAGE_SCHEMA,
    NEGATIVE,
    NEUTRAL,
    POSITIVE,
    STORED_POST_SCHEMA,
)
from postpulse.sources import files
from postpulse.sources.channels import EARLIEST, JsonLines, MessageLog
from postpulse.sources.keyed import KeyedTable
from postpulse.sources.stores import ParquetStore
from postpulse.sources.tables import read_table
from postpulse.streaming import dashboard, metrics
from postpulse.streaming.labelling import start_labelling
from postpulse.streaming.replay import replay
from postpulse.streaming.running import AVAILABLE_NOW_TRIGGER, ZERO_INTERVAL_TRIGGER
from tests.support import (
    T,
    create_arrow_table,
    assert_rows,
    at,
    list_data_files,
    create_df,
    rows,
    run_sql,
)


@dataclass(frozen=True)
class CrashingStore(ParquetStore):
    """Store that raises after writing a batch, before the stream can commit it to the checkpoint."""

    def append(self, *args):
        super().append(*args)
        raise OSError("the disk is on fire")


class StreamingHarness:
    """Manage input, output and checkpoint directories, and run jobs until all available input is processed."""

    def __init__(self, spark, scorer, folder: Path):
        self.spark, self.scorer = spark, scorer
        self.inbox, self.output, self.checkpoint = (
            str(folder / name) for name in ("inbox", "output", "checkpoint")
        )
        self.store = ParquetStore(self.output)
        Path(self.inbox).mkdir()

    def _new_file(self) -> Path:
        return Path(self.inbox) / f"part-{len(list_data_files(self.inbox))}"

    def send(self, *texts):
        self._new_file().write_text(
            "".join(json.dumps({"text": text}) + "\n" for text in texts)
        )

    def log(self, *offsets_and_values):
        records = [(offset, None, value) for offset, value in offsets_and_values]
        pq.write_table(
            create_arrow_table(records, LOGGED_MESSAGE_SCHEMA), self._new_file()
        )

    def arrive(self, *posts):
        pq.write_table(
            create_arrow_table(
                [(seq, "", *rest) for seq, *rest in posts], STORED_POST_SCHEMA
            ),
            self._new_file(),
        )

    def label(self, channel_cls=JsonLines, store=None, **options):
        source = channel_cls(self.inbox)
        store = store or self.store
        start_labelling(
            self.spark,
            source,
            store,
            self.scorer,
            self.checkpoint,
            trigger=AVAILABLE_NOW_TRIGGER,
            **options,
        ).awaitTermination()

    def run(self, start_query, **options):
        posts = ParquetStore(self.inbox).read_stream(self.spark)
        query = start_query(
            posts,
            self.output,
            self.checkpoint,
            trigger=AVAILABLE_NOW_TRIGGER,
            **options,
        )
        query.awaitTermination()
        return query

    def stored(self, column="text"):
        return [
            value
            for (value,) in rows(
                self.store.read(self.spark).orderBy("ingest_seq").select(column)
            )
        ]


@pytest.fixture
def rig(spark, scorer, tmp_path):
    return StreamingHarness(spark, scorer, tmp_path)


def test_non_empty_batches_are_saved_and_logged(rig, caplog):
    caplog.set_level(logging.INFO, "postpulse")
    for texts in (["good", "", None], [None], ["bad"]):
        rig.send(*texts)
        rig.label(start=EARLIEST)
    assert rig.stored("sentiment") == [POSITIVE, NEUTRAL, NEGATIVE]
    assert caplog.messages == ["batch 0: 2 posts saved", "batch 2: 1 posts saved"]
    assert sorted(path.name for path in Path(rig.output).iterdir()) == [
        "batch_id=0",
        "batch_id=1",
    ]


@pytest.mark.parametrize("backlog", [["old"], []])
def test_backlog_is_skipped_only_on_first_start(rig, backlog):
    if backlog:
        rig.send(*backlog)
    rig.label()
    assert rig.stored() == []
    rig.send("old", "sent while down")
    rig.label()
    assert rig.stored() == ["old", "sent while down"]


@pytest.mark.parametrize("drop_resends", [False, True])
def test_posts_are_stored_exactly_once_despite_crash_after_write(rig, drop_resends):
    rig.send("one")
    rig.label(start=EARLIEST, drop_resends=drop_resends)
    rig.send("two")
    with pytest.raises(StreamingQueryException, match="on fire"):
        rig.label(store=CrashingStore(rig.output), drop_resends=drop_resends)
    files_at_crash = list_data_files(rig.output)
    rig.send("three", "two")
    for _ in range(2):
        rig.label(drop_resends=drop_resends)
        assert rig.stored() == [
            "one",
            "two",
            "three",
            *([] if drop_resends else ["two"]),
        ]
    assert set(files_at_crash) < set(list_data_files(rig.output))


def test_posts_are_stored_exactly_once_despite_mid_batch_task_failure(rig, tmp_path):
    crash_marker = tmp_path / "died"

    def score_or_crash_once(text):
        if text == "25000" and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return 1.0

    texts = [str(number) for number in range(30_000)]
    rig.scorer = FunctionScorer(score_or_crash_once)
    rig.send(*texts)
    rig.label(start=EARLIEST)
    assert crash_marker.exists() and rig.stored() == texts


def test_large_single_file_batch_preserves_order(rig):
    texts = [f"{number} {'filler ' * 100}" for number in range(4_000)]
    rig.send(*texts)
    rig.label(start=EARLIEST)
    assert rig.stored() == texts


def test_partially_written_batch_is_overwritten(rig):
    rig.send("one", "two")
    with pytest.raises(StreamingQueryException):
        rig.label(store=CrashingStore(rig.output), start=EARLIEST)
    (Path(rig.output) / "batch_id=0" / "_SUCCESS").unlink()
    pq.write_table(
        create_arrow_table([(0, "one", None, None, NEUTRAL)], STORED_POST_SCHEMA),
        Path(rig.output) / "batch_id=0" / "part-x",
    )
    rig.label()
    assert rig.stored() == ["one", "two"]


def test_new_checkpoint_appends_to_existing_store(rig):
    rig.send("first job")
    rig.label(start=EARLIEST)
    rig.checkpoint += "-new"
    rig.label()
    rig.send("second job")
    rig.label()
    assert rig.stored() == ["first job", "second job"]


def test_interleaved_jobs_store_each_post_exactly_once(rig, tmp_path):
    (tmp_path / "other").mkdir()
    other_harness = StreamingHarness(rig.spark, rig.scorer, tmp_path / "other")
    for harness, text in ((rig, "a1"), (other_harness, "b1"), (rig, "a2")):
        harness.send(text)
        harness.label(store=rig.store, start=EARLIEST)
    rig.send("a3")
    with pytest.raises(StreamingQueryException, match="on fire"):
        rig.label(store=CrashingStore(rig.output))
    other_harness.send("b2")
    other_harness.label(store=rig.store)
    rig.label()
    assert rig.stored() == ["a1", "b1", "a2", "a3", "b2"]


def test_file_with_month_old_modification_time_is_ingested(rig):
    rig.send("new")
    rig.label(start=EARLIEST)
    rig.send("restored")
    os.utime(list_data_files(rig.inbox)[-1], (time.time() - 30 * 86_400,) * 2)
    rig.label()
    assert rig.stored() == ["new", "restored"]


def test_downstream_consumer_counts_posts_once_despite_failed_writes_and_rewrites(
    rig, monkeypatch
):
    spark, store = rig.spark, ParquetStore(rig.inbox)
    posts = create_df(
        spark,
        [(1, "good", "a", T, NEUTRAL), (2, "bad", "a", T, NEUTRAL)],
        STORED_POST_SCHEMA,
    )

    def run_consumer():
        rig.run(metrics.start_topic_matrix)
        return rows(metrics.read_topic_matrix(spark, rig.output))

    def run_consumer_and_fail(*args):
        assert len(list_data_files(rig.inbox)) > 1 and run_consumer() == []
        raise OSError("the disk is on fire")

    partial_batch_dir = Path(rig.inbox) / "batch_id=0"
    (partial_batch_dir / "_temporary").mkdir(parents=True)
    pq.write_table(
        create_arrow_table(rows(posts), STORED_POST_SCHEMA),
        partial_batch_dir / "part-0",
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on fire"):
        patch.setattr(files, "move", run_consumer_and_fail)
        store.append(posts)
    store.append(posts)
    assert run_consumer() == [("a", 0, 2, 0)]
    upkeep.compact_store(spark, store)
    upkeep.relabel_posts(spark, store, rig.scorer)
    store.append(create_df(spark, [(3, "", "a", T, POSITIVE)], STORED_POST_SCHEMA))
    assert (
        run_consumer()
        == rows(topic_sentiment_matrix(store.read(spark)))
        == [("a", 1, 0, 2)]
    )


def test_deduplicates_across_batches_and_keeps_lowest_offset(rig):
    message = b'{"text":"good"}'
    whitespace_variant = b'{"text": "good"}'
    rig.log(
        (9, message), (4, message), (6, whitespace_variant), (7, None), (8, b"junk")
    )
    rig.log((2, message))
    rig.label(MessageLog, start=EARLIEST, drop_resends=True)
    rig.log(
        (20, whitespace_variant),
        (21, message),
        (23, b'{"text":"new"}'),
        (22, b'{"text":"new"}'),
    )
    rig.label(MessageLog, drop_resends=True)
    assert rig.stored("ingest_seq") == [2, 6, 22]


def test_deduplication_state_includes_skipped_backlog(rig):
    rig.send("old")
    rig.label(drop_resends=True)
    rig.send("old", "new")
    rig.label(drop_resends=True)
    assert rig.stored() == ["new"]
    assert (
        rig.spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )


def test_labelling_supports_lexicon_above_broadcast_limit(rig, word_lists):
    rig.scorer = LexiconScorer(*word_lists, max_broadcast_bytes=0)
    rig.send("good", "not good", "good")
    rig.label(start=EARLIEST)
    assert rig.stored("sentiment") == [POSITIVE, NEGATIVE, POSITIVE]


def test_messages_without_offsets_get_consecutive_ingest_seq(spark):
    batch_df = spark.range(0, 100, 1, 10).filter("id % 50 >= 20")
    assert [
        seq for (seq,) in rows(with_ingest_seq(batch_df).select("ingest_seq"))
    ] == list(range(60))


def test_late_post_increments_its_event_time_bucket_after_restart(rig):
    rig.arrive((1, "a", T + 10, POSITIVE), (2, "a", T + 130, POSITIVE))
    rig.run(metrics.start_volume)
    rig.arrive((3, "a", T + 20, POSITIVE), (4, "a", None, POSITIVE))
    rig.run(metrics.start_volume)
    assert_rows(
        metrics.read_volume(rig.spark, rig.output),
        [(at(T), 2), (at(T + 60), 0), (at(T + 120), 1)],
    )


def test_topic_matrix_is_idempotent_on_batch_replay(rig, monkeypatch):
    original_upsert = KeyedTable.upsert

    def upsert_and_fail(*args):
        original_upsert(*args)
        raise OSError("the disk is on fire")

    rig.arrive((1, "a", T, POSITIVE), (2, "b", T, NEGATIVE))
    rig.run(metrics.start_topic_matrix)
    rig.arrive((3, "a", T, POSITIVE))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_and_fail)
        rig.run(metrics.start_topic_matrix)
    rig.run(metrics.start_topic_matrix)
    assert_rows(
        metrics.read_topic_matrix(rig.spark, rig.output),
        [("a", 0, 0, 2), ("b", 1, 0, 0)],
    )


def test_late_posts_trigger_update_and_clear_alerts(rig):
    def ingest_and_read_alerts(*labels):
        rig.arrive(*((0, "a", T, label) for label in labels))
        rig.run(metrics.start_negative_alerts)
        return metrics.read_negative_alerts(rig.spark, rig.output)

    window_starts = [at(T - 900 * i) for i in range(4)]
    assert_rows(ingest_and_read_alerts(*[NEGATIVE] * 4), [])
    assert_rows(
        ingest_and_read_alerts(POSITIVE),
        [("a", start, 5, 80.0) for start in window_starts],
    )
    assert_rows(
        ingest_and_read_alerts(NEUTRAL),
        [("a", start, 6, 4 / 6 * 100) for start in window_starts],
    )
    assert_rows(ingest_and_read_alerts(NEUTRAL), [])


@pytest.mark.parametrize("origin", [T, -86_400.0])
def test_closed_bucket_is_emitted_once_and_evicted_from_state(rig, origin):
    for offsets in ([10, 70], [1_800], [3_600], [20, 3_400]):
        rig.arrive(*((0, "a", origin + offset, POSITIVE) for offset in offsets))
        query = rig.run(metrics.start_closed_buckets, wait=300)
    expected = [(at(origin + minute * 60), 1) for minute in (0, 1, 30)]
    assert_rows(metrics.read_closed_buckets(rig.spark, rig.output), expected)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_closed_minutes_include_all_on_time_posts_and_exclude_open_buckets(
    spark, data_dir
):
    _, buckets = run_sql(
        """
        SELECT make_timestamp(CAST(start AS BIGINT) * 1000000), count(*) FILTER (high_mark - timestamp <= 600),
               count(*), max(max(high_mark)) OVER () - start - 60
        FROM (SELECT *, floor(timestamp / 60) * 60 AS start, max(timestamp) OVER (ORDER BY ingest_seq) AS high_mark
              FROM stored_posts WHERE abs(timestamp) <= 9223372036)
        GROUP BY start
        """,
        data_dir,
    )
    emitted = rows(streams.stream_closed_minutes(spark, data_dir))
    counts = dict(emitted)
    assert len(counts) == len(emitted) and counts.keys() <= {
        start for start, *_ in buckets
    }
    for start, n_on_time, n_posts, age_seconds in buckets:
        if age_seconds > 601:
            assert n_on_time <= counts.get(start, 0) <= n_posts
        elif age_seconds < 599:
            assert start not in counts


def test_dashboard_window_recovers_from_failed_refresh(rig, monkeypatch):
    def fail_write(window, output):
        raise OSError("the disk is on fire")

    rig.arrive(
        (5, "a", T, POSITIVE), (1, "pushed out", T, POSITIVE), (6, "b", None, NEGATIVE)
    )
    rig.run(dashboard.start_dashboard, n=3)
    rig.arrive((3, "c", T + 60, NEUTRAL), (2, "too old", T, NEUTRAL))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(dashboard, "write_panels", fail_write)
        rig.run(dashboard.start_dashboard, n=3)
    rig.run(dashboard.start_dashboard, n=3)
    panels = read_panels(rig.spark, rig.output)
    assert_rows(panels["feed"].select("position", "topic"), [(1, "c"), (2, "a")])
    assert_rows(
        combine_panel_metrics(panels),
        rows(
            combine_panel_metrics(
                build_panels(newest(ParquetStore(rig.inbox).read(rig.spark), 3))
            )
        ),
    )


def test_failed_feed_refresh_preserves_previous_feed(rig, monkeypatch):
    def refresh_feed():
        stream = JsonLines(rig.inbox).read_stream(rig.spark)
        dashboard.start_feed(
            stream,
            rig.scorer,
            rig.output,
            rig.checkpoint,
            trigger=AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()

    def write_and_fail(feed, path):
        feed.write.parquet(path)
        raise OSError("the disk is on fire")

    Path(rig.inbox, "first").write_text('{"text": "good", "timestamp": 1}')
    refresh_feed()
    Path(rig.inbox, "second").write_text('{"text": "bad", "timestamp": 2}')
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(dashboard, "replace_table", write_and_fail)
        refresh_feed()
    assert rows(dashboard.read_feed(rig.spark, rig.output).select("sentiment")) == [
        (POSITIVE,)
    ]
    refresh_feed()
    assert rows(dashboard.read_feed(rig.spark, rig.output).select("sentiment")) == [
        (NEGATIVE,),
        (POSITIVE,),
    ]


def test_topic_windows_are_independent_of_batch_order(spark, odd_dir, tmp_path):
    posts = read_table(spark, odd_dir, "stored_posts")
    results = []
    for order_by, n_batches in (("ingest_seq", 1), (None, 3)):
        output, checkpoint = (
            str(tmp_path / f"{name}-{n_batches}") for name in ("output", "checkpoint")
        )
        replay(
            posts,
            lambda staged: dashboard.start_topic_kpis(
                staged.stream(), output, checkpoint, n=9, trigger=ZERO_INTERVAL_TRIGGER
            ),
            order_by,
            n_batches,
            runs=n_batches,
        )
        results.append(rows(dashboard.read_topic_kpis(spark, output)))
    assert results[0]
    assert_rows(*results)


def test_only_topics_with_new_posts_are_rewritten(rig):
    rig.arrive((1, "quiet", T, NEGATIVE), (2, "busy", T, NEGATIVE))
    rig.run(dashboard.start_topic_kpis, n=2)
    rig.arrive((3, "busy", None, POSITIVE), (4, "busy", None, POSITIVE))
    rig.run(dashboard.start_topic_kpis, n=2)
    expected_kpis = [("quiet", 1, 1, 0.0, 100.0, 0.0), ("busy", 4, 0, 0.0, 0.0, 0.0)]
    assert_rows(dashboard.read_topic_kpis(rig.spark, rig.output), expected_kpis)
    assert rows(
        rig.spark.read.parquet(f"{rig.output}/slot-1/rows").select("topic")
    ) == [("busy",)]


def test_replay_cleans_up_staging_directory(spark, tmp_path):
    input_dirs = []

    def start_query(staged):
        input_dirs.append(Path(staged.inbox))
        return metrics.start_volume(
            staged.stream(), str(tmp_path / "output"), str(tmp_path / "checkpoint")
        )

    replay(create_df(spark, [(T,)], "timestamp DOUBLE"), start_query)
    assert not input_dirs[0].parent.exists()
    assert rows(metrics.read_volume(spark, str(tmp_path / "output"))) == [(at(T), 1)]
