"""Test harness for a Parquet store, its message logs and downstream consumers. All posts and authors are synthetic."""

import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq

from postpulse.jobs import counts, reconciling, upkeep
from postpulse.jobs.messages import label_new_messages
from postpulse.schema import (
    LOGGED_MESSAGE_SCHEMA,
    NEUTRAL,
    STORED_POST_SCHEMA,
    POST_WITH_LINEAGE_SCHEMA,
)
from postpulse.sources.channels import MessageLog
from postpulse.sources.stores import ParquetStore
from postpulse.streaming import metrics
from postpulse.streaming.running import AVAILABLE_NOW_TRIGGER
from tests.support import T, create_arrow_table, list_data_files, create_df, rows


class StoreHarness:
    """Wrap a store together with its source logs and downstream tables."""

    def __init__(self, spark, scorer, folder: Path):
        self.spark = spark
        self.scorer = scorer
        self.folder = folder
        self.store = ParquetStore(str(folder / "store"))
        self.daily = str(folder / "daily")

    def append(self, *texts, time=T, origin=None):
        posts = [(seq, text, "a", time, NEUTRAL) for seq, text in enumerate(texts)]
        return self.store.append(
            create_df(self.spark, posts, STORED_POST_SCHEMA), origin
        )

    def log(self, name, messages):
        """Append messages to the named log. `messages` maps each offset to an "author: text" string."""
        folder = self.folder / name
        folder.mkdir(exist_ok=True)
        records = [
            (offset, None, encode_message(message))
            for offset, message in messages.items()
        ]
        pq.write_table(
            create_arrow_table(records, LOGGED_MESSAGE_SCHEMA),
            folder / f"part-{len(list_data_files(folder))}",
        )
        return MessageLog(str(folder), name=name)

    def label(self, log, store=None):
        label_new_messages(
            self.spark, log, store or self.store, self.scorer, f"{log.path}-checkpoint"
        )

    def clean_up(self):
        for folder in self.store.superseded_folders(self.spark):
            shutil.rmtree(folder)

    def compact_and_clean_up(self):
        upkeep.compact_store(self.spark, self.store)
        self.clean_up()
        assert not list(Path(self.store.path).glob("batch_id=*"))

    def follow(self, start_query, name="follower", **options):
        output = str(self.folder / name)
        posts = self.store.read_stream(self.spark)
        start_query(
            posts,
            output,
            f"{output}-checkpoint",
            trigger=AVAILABLE_NOW_TRIGGER,
            **options,
        ).awaitTermination()
        return output

    def followed_count(self, name="follower"):
        matrix = metrics.read_topic_matrix(
            self.spark, self.follow(metrics.start_topic_matrix, name)
        )
        return sum(sum(row[1:]) for row in rows(matrix))

    def counted(self):
        counts.update_daily_counts(self.store.snapshot(self.spark), self.daily)
        return dict(
            rows(
                counts.read_daily_counts(self.spark, self.daily).select(
                    "sentiment", "n_posts"
                )
            )
        )

    def erase(self, log, *authors):
        requests = create_df(
            self.spark, [(author,) for author in authors], "author STRING"
        )
        return reconciling.erase_authors(requests, log, self.store, self.daily)

    def stored(self, *columns):
        stored_rows = rows(
            self.store.read(self.spark, POST_WITH_LINEAGE_SCHEMA).select(
                "ingest_seq", *columns or ["text"]
            )
        )
        return [row[1:] if len(columns) > 1 else row[1] for row in sorted(stored_rows)]


def encode_message(message: str) -> bytes:
    author, _, text = message.rpartition(": ")
    return json.dumps(
        {"text": text, "author": author or None, "topic": "a", "timestamp": T}
    ).encode()


def raise_disk_error(*args):
    raise OSError("the disk is on fire")
