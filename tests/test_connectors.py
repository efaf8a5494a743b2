"""Test the Kafka and MongoDB connector setup against fake, file-backed data sources.

The fakes check which options and columns are passed to a connector. They do not verify the behaviour
of a real broker or database. All addresses and messages are synthetic.
"""

import json
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
)

from postpulse.jobs.dashboard import refresh_dashboard
from postpulse.jobs.messages import publish
from postpulse.schema import (
    NEGATIVE,
    POSITIVE,
    SENT_POST_SCHEMA,
    STORED_POST_SCHEMA,
    POST_WITH_LINEAGE_SCHEMA,
)
from postpulse.sources.channels import EARLIEST, LATEST, KafkaTopic
from postpulse.sources.snapshots import BatchOrigin
from postpulse.sources.stores import DocumentStore, ParquetStore
from postpulse.streaming.labelling import start_labelling
from tests.support import T, assert_rows, create_df, rows


def make_fake_connectors():
    """Return fake Kafka and MongoDB sources, defined locally so they are pickled by value for Spark's Python workers."""

    class Writer(DataSourceWriter):
        def __init__(self, save):
            self.save = save

        def write(self, iterator):
            from pyspark.sql.datasource import WriterCommitMessage

            for row in iterator:
                self.save(row.asDict())
            return WriterCommitMessage()

    class Reader(DataSourceReader):
        def __init__(self, load):
            self.load = load

        def read(self, partition):
            yield from self.load()

    class FakeKafkaSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in_broker"

        def schema(self):
            return "key BINARY, value BINARY, partition INT, offset LONG, timestamp TIMESTAMP"

        def _log(self, topic_option):
            assert self.options["kafka.bootstrap.servers"] == "broker.invalid:9092"
            return Path(self.options["folder"]) / self.options[topic_option]

        def _records(self):
            lines = self._log("subscribe").read_bytes().splitlines()
            return [
                (None, line, n % 3, n // 3, datetime.fromtimestamp(n, UTC))
                for n, line in enumerate(lines)
            ]

        def writer(self, schema, overwrite):
            assert schema.names == ["value"] and not overwrite
            log_path = self._log("topic")

            def append_record(record):
                with log_path.open("a") as file:
                    file.write(record["value"] + "\n")

            return Writer(append_record)

        def reader(self, schema):
            return Reader(self._records)

        def simpleStreamReader(self, schema):
            load_records = self._records
            starting_offsets = self.options["startingOffsets"]

            class StreamReader(SimpleDataSourceStreamReader):
                def initialOffset(self):
                    return {
                        "next": {"earliest": 0, "latest": len(load_records())}[
                            starting_offsets
                        ]
                    }

                def read(self, offset):
                    end = {"next": len(load_records())}
                    return self.readBetweenOffsets(offset, end), end

                def readBetweenOffsets(self, start, end):
                    """Return records ordered by partition, then offset, as the real connector does."""
                    return iter(
                        sorted(
                            load_records()[start["next"] : end["next"]],
                            key=lambda record: record[2:4],
                        )
                    )

            return StreamReader()

    class FakeMongoSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in_database"

        def _collection(self):
            assert self.options["connection.uri"] == "mongodb://database.invalid/"
            return (
                Path(self.options["folder"])
                / f"{self.options['database']}.{self.options['collection']}"
            )

        def writer(self, schema, overwrite):
            assert (
                self.options["operationType"] == "replace"
                and "_id" not in schema.names
                and not overwrite
            )
            collection = self._collection()
            keys = self.options["idFieldList"].split(",")
            collection.mkdir(exist_ok=True)

            def upsert_document(document):
                file = collection / "-".join(str(document[key]) for key in keys)
                new_id = f"{datetime.now(UTC):%Y%m%d%H%M%S%f}{uuid.uuid4().hex[:4]}"
                document_id = (
                    json.loads(file.read_text())["_id"] if file.exists() else new_id
                )
                file.write_text(json.dumps({**document, "_id": document_id}))

            return Writer(upsert_document)

        def reader(self, schema):
            collection = self._collection()
            stages = json.loads(self.options.get("aggregation.pipeline", "[]"))
            assert not stages or (
                stages[0] == {"$sort": {"_id": -1}}
                and "Single" in self.options["partitioner"]
            )

            def coerce_value(value, field):
                return (
                    str(value)
                    if value is not None and field.dataType.typeName() == "string"
                    else value
                )

            def load_documents():
                documents = [
                    json.loads(file.read_text()) for file in collection.glob("*")
                ]
                documents.sort(key=lambda document: document["_id"], reverse=True)
                for document in documents[: stages[1]["$limit"] if stages else None]:
                    yield tuple(
                        coerce_value(document.get(field.name), field)
                        for field in schema
                    )

            return Reader(load_documents)

    return FakeKafkaSource, FakeMongoSource


@pytest.fixture(scope="module", autouse=True)
def connectors(spark):
    for source in make_fake_connectors():
        spark.dataSource.register(source)


@pytest.fixture
def topic(tmp_path):
    return KafkaTopic(
        "broker.invalid:9092", "posts", {"folder": str(tmp_path)}, "stand_in_broker"
    )


@pytest.fixture
def store(tmp_path):
    return DocumentStore(
        "mongodb://database.invalid/",
        "mood",
        "posts",
        {"folder": str(tmp_path)},
        "stand_in_database",
    )


@pytest.mark.parametrize(
    ("start", "expected"), [(LATEST, [NEGATIVE]), (EARLIEST, [NEGATIVE, POSITIVE])]
)
def test_kafka_to_mongodb_to_dashboard_pipeline(
    spark, scorer, topic, store, tmp_path, start, expected
):
    publish(create_df(spark, [("good", "ann", "tech", T)], SENT_POST_SCHEMA), topic)
    query = start_labelling(
        spark, topic, store, scorer, str(tmp_path / "checkpoint"), start=start
    )
    try:
        query.processAllAvailable()
        publish(
            create_df(
                spark,
                [("bad", "bob", "tech", T + 1), (None, "bob", "tech", T)],
                SENT_POST_SCHEMA,
            ),
            topic,
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert topic.read(spark).count() == 3
    feed = refresh_dashboard(spark, store, str(tmp_path / "dashboard"))["feed"]
    assert rows(feed.select("sentiment")) == [(label,) for label in expected]


def test_reads_latest_posts_across_partitions_after_backlog(
    spark, scorer, topic, tmp_path
):
    (tmp_path / "posts").write_text(
        "".join(json.dumps({"text": str(n)}) + "\n" for n in range(30))
    )
    store = ParquetStore(str(tmp_path / "store"))
    query = start_labelling(
        spark, topic, store, scorer, str(tmp_path / "checkpoint"), start=EARLIEST
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(store.read_newest(spark, 4).select("text")) == [
        ("29",),
        ("28",),
        ("27",),
        ("26",),
    ]
    lineage = store.read(spark, POST_WITH_LINEAGE_SCHEMA).select(
        "text", "log_name", "log_partition", "log_offset"
    )
    assert_rows(lineage, [(str(n), "posts", n % 3, n // 3) for n in range(30)])


def test_batch_append_is_idempotent(spark, store):
    posts = create_df(
        spark, [(7, "good", "tech", T + 0.5, POSITIVE)], STORED_POST_SCHEMA
    )
    assert [store.append(posts, BatchOrigin("a", 4)) for _ in range(2)] == [1, 1]
    assert_rows(
        store.read(spark).drop("ingest_seq"), [("good", "tech", T + 0.5, POSITIVE)]
    )
    store.append(
        create_df(spark, [(8, "later", None, None, NEGATIVE)], STORED_POST_SCHEMA),
        BatchOrigin("a", 5),
    )
    assert rows(store.read_newest(spark, 1).select("text")) == [("later",)]


def test_partitioned_log_replay_is_idempotent_when_ingest_seq_differs(spark, store):
    for seq in (0, 9):
        post = (seq, "good", None, T, POSITIVE, "posts", 2, 41, None, None)
        store.append(
            create_df(spark, [post], POST_WITH_LINEAGE_SCHEMA), BatchOrigin("a", 0)
        )
    assert store.read(spark).count() == 1


def test_writers_with_same_batch_id_and_ingest_seq_do_not_overwrite_each_other(
    spark, store
):
    for writer, batch_id in (("a", 0), ("b", 0), ("a", 1), ("b", 0)):
        origin = BatchOrigin(writer, batch_id)
        posts = create_df(
            spark,
            [(batch_id, f"{writer}{batch_id}", None, T, POSITIVE)],
            STORED_POST_SCHEMA,
        )
        store.append(posts, origin)
    assert_rows(store.read(spark).select("text"), [("a0",), ("b0",), ("a1",)])
