"""End-to-end tests for the CLI. All posts and URIs are synthetic."""

from types import SimpleNamespace

import pytest

from postpulse import cli
from postpulse.jobs import counts, upkeep
from postpulse.jobs.dashboard import read_panels
from postpulse.schema import NEGATIVE, POSITIVE, SENT_POST_SCHEMA
from postpulse.session import get_shared_folder
from postpulse.sources.channels import JsonLines, KafkaTopic, MessageLog, PartitionedLog
from postpulse.sources.stores import DocumentStore, ParquetStore
from tests.support import T, assert_rows, create_df

FULL_LOG_ARGS = "--start earliest --until-caught-up"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Publish, label and store three posts through the CLI, and return the base directory."""
    folder = tmp_path_factory.mktemp("cli")
    posts = [
        ("I love it", "ann", "tech", T),
        ("so awful", "bob", "tech", T + 90),
        ("lovely", "ann", None, None),
    ]
    create_df(spark, posts, SENT_POST_SCHEMA).write.parquet(f"{folder}/outbox")
    run(
        f"publish --posts {folder}/outbox --to {folder}/messages --checkpoint {folder}/publishing --until-caught-up"
    )
    run(
        f"label --from {folder}/messages --store {folder}/store --checkpoint {folder}/labelling {FULL_LOG_ARGS}"
    )
    return folder


def run(command: str) -> None:
    cli.main(command.split())


@pytest.mark.parametrize(
    "command",
    [
        "dashboard --window all",
        "live-dashboard --until-caught-up --checkpoint {}/checkpoint",
    ],
)
def test_dashboard_shows_published_posts(spark, folder, tmp_path, command):
    run(f"{command.format(tmp_path)} --store {folder}/store --output {tmp_path}/tables")
    assert_rows(
        read_panels(spark, f"{tmp_path}/tables")["topic_sentiment"],
        [("tech", POSITIVE, 1), ("tech", NEGATIVE, 1)],
    )


@pytest.mark.parametrize("posts", ["--store {}/store", "--from {}/messages"])
def test_writes_and_shows_live_table(folder, tmp_path, capsys, posts):
    path_args = f"--output {tmp_path}/table --checkpoint {tmp_path}/checkpoint"
    run(f"live topic-matrix {posts.format(folder)} {path_args} --until-caught-up")
    run(f"show topic-matrix --table {tmp_path}/table")
    assert "|tech|1|0|1|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    "extra_words",
    [[f"unused {n}" for n in range(60_000)], ["x" * 2_000]],
    ids=["many", "long"],
)
def test_live_table_supports_large_lexicons_and_long_words(
    spark, folder, tmp_path, capsys, extra_words
):
    lexicon = create_df(
        spark,
        [(word, 50) for word in ["love", "awful", *extra_words]],
        "word STRING, weight INT",
    )
    lexicon.write.parquet(f"{tmp_path}/lexicon")
    path_args = f"--output {tmp_path}/table --checkpoint {tmp_path}/checkpoint --lexicon {tmp_path}/lexicon"
    run(f"live topic-matrix --from {folder}/messages {path_args} --until-caught-up")
    run(f"show topic-matrix --table {tmp_path}/table")
    assert "|tech|0|0|2|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (
            "live-feed --from {folder}/messages --checkpoint {tmp}/checkpoint --until-caught-up",
            "so awful",
        ),
        ("export-dashboard --export {data}/legacy_posts.parquet", "tech"),
    ],
)
def test_writes_and_shows_feed(folder, tmp_path, odd_dir, capsys, command, shown):
    run(
        f"{command.format(folder=folder, tmp=tmp_path, data=odd_dir)} --output {tmp_path}/table"
    )
    run(f"panel feed --table {tmp_path}/table")
    assert shown in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "n_rows"),
    [
        (
            "topic-shares --from {folder}/messages --store {tmp}/store --checkpoint {tmp}/checkpoint",
            2,
        ),
        ("backfill --from {folder}/messages --function builtins:len", 3),
        ("quarantine --from {folder}/messages", 1),
        (
            "quarantine --from {folder}/messages --checkpoint {tmp}/checkpoint --until-caught-up",
            1,
        ),
        ("replay closed-minutes --store {folder}/store --wait 20 --batches 2", 1),
        ("export --store {folder}/store", 2),
        ("export --store {folder}/store --label NEGATIF", 1),
        ("forecast --store {folder}/store --day 2024-01-02", 24),
        ("report history_kpis --data-dir {data}", 1),
    ],
)
def test_commands_write_expected_row_count(
    spark, folder, tmp_path, odd_dir, command, n_rows
):
    run(
        f"{command.format(folder=folder, tmp=tmp_path, data=odd_dir)} --output {tmp_path}/table"
    )
    assert spark.read.parquet(f"{tmp_path}/table").count() == n_rows


def test_maintenance_commands(spark, folder, tmp_path, odd_dir, capsys):
    run(f"publish --posts {folder}/outbox --to {tmp_path}/messages")
    store_args = f"--store {tmp_path}/store"
    lexicon_args = f"--lexicon {odd_dir}/sentiment_lexicon.parquet --modifiers {odd_dir}/modifier_words.parquet"
    run(
        f"label --from {tmp_path}/messages {store_args} --checkpoint {tmp_path}/c {FULL_LOG_ARGS} {lexicon_args}"
    )
    run(f"train --store {folder}/store --output {tmp_path}/model")
    run(f"relabel {store_args} --model {tmp_path}/model")
    run(f"daily-counts {store_args} --table {tmp_path}/daily")
    assert_rows(
        counts.read_daily_counts(spark, f"{tmp_path}/daily").select("sentiment"),
        [(NEGATIVE,), (POSITIVE,)],
    )
    run(f"merge-export --load {odd_dir}/legacy_posts.parquet --table {tmp_path}/merged")
    assert upkeep.read_merged(spark, f"{tmp_path}/merged").count() == 200
    for command in ("compact", "expire --before 2024-01-01T00:01", "superseded"):
        run(f"{command} {store_args}")
    assert (
        ParquetStore(f"{tmp_path}/store").read(spark).count() == 2
        and "batch_id=0" in capsys.readouterr().out
    )
    run(f"recover --from {tmp_path}/messages --store {tmp_path}/lost")
    assert ParquetStore(f"{tmp_path}/lost").read(spark).count() == 3
    create_df(spark, [("ann",)], "author STRING").write.parquet(f"{tmp_path}/requests")
    run(
        f"erase --requests {tmp_path}/requests --from {tmp_path}/messages --store {tmp_path}/lost"
    )
    assert_rows(
        ParquetStore(f"{tmp_path}/lost").read(spark).select("text"), [("so awful",)]
    )


def test_help_describes_every_report(capsys):
    with pytest.raises(SystemExit):
        run("report --help")
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and report.__doc__ in help_text
        for name, report in cli.REPORTS.items()
    )


def test_parses_channel_and_store_uris():
    assert cli.parse_channel("kafka://a:9092,b:9092/posts") == KafkaTopic(
        "a:9092,b:9092", "posts"
    )
    assert cli.parse_channel("kafka://a:1/posts?minPartitions=9") == KafkaTopic(
        "a:1", "posts", {"minPartitions": "9"}
    )
    assert cli.parse_channel("log:s3a://bucket/log") == MessageLog("s3a://bucket/log")
    assert cli.parse_channel("partitioned-log:/data/log") == PartitionedLog("/data/log")
    assert cli.parse_channel("hdfs:///messages") == JsonLines("hdfs:///messages")
    assert cli.parse_store("mongodb://host:1/mood.posts?w=1") == DocumentStore(
        "mongodb://host:1/?w=1", "mood", "posts"
    )
    assert cli.parse_store("/data/store") == ParquetStore("/data/store")


@pytest.mark.parametrize(
    "command",
    ["publish --posts a --to log:b", "dashboard --store mongodb://host --output b"],
)
def test_invalid_uri_raises_usage_error(command):
    with pytest.raises(SystemExit):
        run(command)


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
