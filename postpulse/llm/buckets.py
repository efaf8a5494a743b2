"""Bucketed shuffle that co-locates equal hashes across a corpus, which has about one hash per word.

With one row per entry, row overhead would exceed the payload. Instead, each task packs its entries for a bucket
into a single row of arrays, Spark shuffles those rows, and each bucket is processed by one task of bounded size.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import (
    binary_array,
    get_string_buffers,
    find_sorted,
    mix64,
    find_run_offsets,
    iter_text_chunks,
)
from postpulse.llm.corpus import SaveFn

ENTRIES_PER_BUCKET = 1_500_000

# Caps the hot hashes shipped to tasks at 4 MB. Any beyond the cap are still counted exactly, in their own bucket.
MAX_HOT_HASHES = 250_000
MIN_HOT_COUNT = 1_000
_MIN_COUNT_IN_CHUNK = 4

FieldArrays = Mapping[str, np.ndarray]

# Returns the number of hashes per text and a flat array of all the hashes, in order.
Hasher = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class BucketPartitioner:
    """Assigns hashes to buckets. Hot hashes are salted with the document id to spread them across all buckets."""

    count: int
    hot_hashes: np.ndarray
    hot_counts: np.ndarray

    def hot_index(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in `hot_hashes`, or -1 if it is not hot."""
        return find_sorted(self.hot_hashes, hashes)

    def of_hashes(self, hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        return mix64(
            np.where(self.hot_index(hashes) < 0, hashes, hashes ^ doc_ids)
        ) % np.uint64(self.count)

    def of_documents(self, doc_ids: np.ndarray) -> np.ndarray:
        return mix64(doc_ids) % np.uint64(self.count)

    def send(
        self, rows: DataFrame, pack_fn: Callable, fields: Iterable[str]
    ) -> DataFrame:
        """Apply `pack_fn`, which yields `pack_buckets` batches, and shuffle each bucket to its own partition."""
        schema = ", ".join(["bucket INT", *(f"{name} BINARY" for name in fields)])
        return rows.mapInArrow(pack_fn, schema).repartitionById(self.count, "bucket")


def plan_buckets(
    texts: DataFrame, hasher: Hasher, save: SaveFn
) -> tuple[BucketPartitioner, DataFrame]:
    """Scan the texts once to choose the bucket count and detect hot hashes.

    Returns the partitioner and a DataFrame with the number of hashes (`n`) per `doc_id`.
    """

    def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            counts, hashes = hasher(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "hash": pa.nulls(len(chunk), pa.int64()),
                    "n": counts,
                }
            )
            hashes = np.sort(hashes)
            offsets = find_run_offsets(hashes)
            is_frequent = np.diff(offsets) >= _MIN_COUNT_IN_CHUNK
            frequent_hashes = hashes[offsets[:-1][is_frequent]]
            n = np.diff(offsets)[is_frequent]
            yield pa.record_batch(
                {
                    "doc_id": pa.nulls(len(n), pa.int64()),
                    "hash": frequent_hashes,
                    "n": n,
                }
            )

    stats = save(texts.mapInArrow(count_hashes, "doc_id LONG, hash LONG, n LONG"))
    doc_sizes = stats.filter(F.col("doc_id").isNotNull()).select("doc_id", "n")
    hash_counts = (
        stats.filter(F.col("hash").isNotNull())
        .groupBy("hash")
        .agg(F.sum("n").alias("n"))
    )
    hot_hashes = (
        hash_counts.filter(F.col("n") >= MIN_HOT_COUNT)
        .orderBy(F.desc("n"), "hash")
        .limit(MAX_HOT_HASHES)
    )
    hot_hashes = hot_hashes.toArrow().sort_by("hash")
    min_buckets = math.ceil(
        (doc_sizes.agg(F.sum("n")).first()[0] or 0) / ENTRIES_PER_BUCKET
    )
    n_buckets = max(
        min_buckets, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        BucketPartitioner(
            n_buckets, hot_hashes["hash"].to_numpy(), hot_hashes["n"].to_numpy()
        ),
        doc_sizes,
    )


def pack_buckets(bucket: np.ndarray, fields: FieldArrays) -> pa.RecordBatch:
    """Pack entries into one row per non-empty bucket, with one binary column per field."""
    bucket = bucket.astype(np.min_scalar_type(bucket.max(initial=0)))
    order = np.argsort(bucket, kind="stable")
    offsets = find_run_offsets(bucket[order])
    packed = {
        name: binary_array(offsets, values[order]) for name, values in fields.items()
    }
    return pa.record_batch(
        {"bucket": bucket[order[offsets[:-1]]].astype(np.int32), **packed}
    )


def unpack_bucket(
    batches: Iterable[pa.RecordBatch], dtypes: Mapping[str, type]
) -> list[np.ndarray]:
    """Unpack all entries of a bucket into one array per field."""
    chunks = {name: [np.empty(0, dtype)] for name, dtype in dtypes.items()}
    for batch in batches:
        for name, dtype in dtypes.items():
            chunks[name].append(get_string_buffers(batch[name])[1].view(dtype))
    return [np.concatenate(chunks.pop(name)) for name in dtypes]


def count_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return, for each entry, the number of times its hash occurs in the array."""
    order = np.argsort(hashes)
    run_lengths = np.diff(find_run_offsets(hashes[order]))
    counts = np.empty(len(hashes), np.int32)
    counts[order] = np.repeat(run_lengths.astype(np.int32), run_lengths)
    return counts
