"""Read and write token ids as memory-mappable binary files with Elias-Fano encoded document boundaries.

A token folder contains shards of consecutive documents in ascending `doc_id` order:

- `NAME.ids`: the concatenated token ids of the shard's documents, as little-endian unsigned integers;
- `NAME.index`: a header, then the document offsets into that array and the document ids, both Elias-Fano encoded;
- `manifest`: a Parquet table with each shard's `name`, `n_docs`, `n_tokens` and `start` (global token offset).

Each task attempt writes to unique file names, and Spark commits the manifest. The manifest therefore lists only
complete shards and covers each document exactly once, even after executor loss.
"""

import struct
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.arrays import (
    lengths_to_offsets,
    list_array,
    slice_by_weight,
    iter_text_chunks,
)
from postpulse.llm.corpus import deduplicate_by_key, text_or_empty, workspace
from postpulse.llm.elias_fano import EliasFano
from postpulse.llm.encoder import DocumentEncoder
from postpulse.llm.pre_tokens import read_tokenizer_definition
from postpulse.operators.ordering import OrderedRanges
from postpulse.sources import files

TOKENS_PER_SHARD = 1 << 28

_MAX_DOCS_PER_SHARD = 1 << 20
_IDS_PER_READ = 1 << 21
_PARTITIONS_PER_RANGE = 1_000

# Magic bytes (format name and version), followed by the token id width in bytes.
_HEADER_FORMAT = "<8sB"
_MAGIC = b"EFTOKEN1"

_MANIFEST_SCHEMA = "name STRING, n_docs LONG, n_tokens LONG, start LONG"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> None:
    """Encode each text with the tokenizers library, append `end_id`, and write shards to a new or empty `folder`.

    Null or empty text is encoded as `end_id` alone. Texts are never truncated or split across shards. Rows with a
    null `doc_id` are dropped, duplicate ids keep the maximum text, and other columns are ignored. Empty input
    produces a folder with no shards.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 1 << 32:
        raise ValueError("end_id must fit in 32 unsigned bits")
    if files.list_entry_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    definition = spark.sparkContext.broadcast(read_tokenizer_definition(tokenizer_path))
    files.make_folder(spark, folder)
    corpus = deduplicate_by_key(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    write_fn = partial(
        _write_shards,
        definition,
        files.qualify_path(spark, folder),
        end_id,
        tokens_per_shard,
    )
    with workspace(spark) as save:
        sorted_df = corpus.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        shards = save(
            sorted_df.mapInArrow(
                write_fn,
                "name STRING, n_docs LONG, n_tokens LONG, task INT, first_id LONG",
            )
        )
        ranges = OrderedRanges.by_column(
            shards, F.floor(F.col("task") / _PARTITIONS_PER_RANGE), "first_id"
        )
        manifest = ranges.with_running_sums({"end": F.col("n_tokens")})
        start = (F.col("end") - F.col("n_tokens")).alias("start")
        manifest.select("name", "n_docs", "n_tokens", start).write.parquet(
            f"{folder}/manifest"
        )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read a token folder as one row per document: `doc_id`, `start`, `n_tokens`, `ids_crc32` and optionally `ids`.

    `start` is the document's global token offset. The CRC-32 is computed over its token ids as little-endian
    unsigned 32-bit integers, regardless of their width on disk.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    schema = (
        "doc_id LONG, start LONG, n_tokens LONG, ids_crc32 LONG"
        + ", ids ARRAY<LONG>" * with_ids
    )
    read_fn = partial(_read_shards, files.qualify_path(spark, folder), with_ids)
    return manifest.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        read_fn, schema
    )


class ShardReader:
    """Random-access reader for one shard, usable from any Python process. Only the index is held in memory."""

    def __init__(self, folder: str, name: str):
        self._system, self._path = _resolve_path(folder, name)
        with self._system.open_input_stream(f"{self._path}.index") as file:
            index = file.read()
        magic, id_width = struct.unpack_from(_HEADER_FORMAT, index)
        if magic != _MAGIC:
            raise ValueError(f"{self._path}.index is not a token index")
        self._id_type = np.dtype(f"<u{id_width}")
        self.boundaries, offset = EliasFano.from_bytes(
            index, struct.calcsize(_HEADER_FORMAT)
        )
        self.doc_ids, _ = EliasFano.from_bytes(index, offset)

    def ids_between(self, start: int, stop: int) -> np.ndarray:
        width = self._id_type.itemsize
        with self._system.open_input_file(f"{self._path}.ids") as file:
            ids = np.frombuffer(
                file.read_at((stop - start) * width, start * width), self._id_type
            )
        if len(ids) != stop - start:
            raise EOFError(f"{self._path}.ids is shorter than its index says")
        return ids

    def ids_of(self, doc_id: int) -> np.ndarray:
        position = bisect_left(
            range(self.doc_ids.count), doc_id, key=lambda i: self.doc_ids.at([i])[0]
        )
        if position == self.doc_ids.count or self.doc_ids.at([position])[0] != doc_id:
            raise KeyError(doc_id)
        return self.ids_between(*self.boundaries.at([position, position + 1]).tolist())


def _resolve_path(folder: str, name: str) -> tuple[FileSystem, str]:
    fs, path = FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return fs, f"{path}/{name}"


def _write_shards(
    definition, folder: str, end_id: int, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = DocumentEncoder(definition.value, end_id)
    partition_id = TaskContext.get().partitionId()
    chunks = iter_text_chunks(batches, min(4 << 20, limit))
    for first_chunk in chunks:
        name = f"shard-{partition_id:06d}-{uuid.uuid4().hex}"
        doc_ids = []
        lengths = []
        fs, path = _resolve_path(folder, name)
        with fs.open_output_stream(f"{path}.ids") as file:
            for chunk in chain([first_chunk], chunks):
                counts, ids = encoder(chunk["text"])
                file.write(ids)
                doc_ids.append(chunk["doc_id"].to_numpy().copy())
                lengths.append(counts)
                if (
                    file.tell() >= limit * ids.itemsize
                    or sum(map(len, lengths)) >= _MAX_DOCS_PER_SHARD
                ):
                    break
        doc_ids = np.concatenate(doc_ids)
        boundaries = lengths_to_offsets(np.concatenate(lengths))
        with fs.open_output_stream(f"{path}.index") as file:
            file.write(struct.pack(_HEADER_FORMAT, _MAGIC, encoder.id_type.itemsize))
            file.write(
                EliasFano.of(boundaries).to_bytes() + EliasFano.of(doc_ids).to_bytes()
            )
        counts = {"n_docs": [len(doc_ids)], "n_tokens": boundaries[-1:]}
        yield pa.record_batch(
            {
                "name": [name],
                **counts,
                "task": np.int32([partition_id]),
                "first_id": doc_ids[:1],
            }
        )


def _read_shards(
    folder: str, with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        reader = ShardReader(folder, entry["name"])
        positions = np.arange(reader.boundaries.count)
        doc_ids = reader.doc_ids.at(positions[:-1])
        boundaries = reader.boundaries.at(positions)
        for doc_slice in slice_by_weight(np.diff(boundaries), _IDS_PER_READ):
            bounds = boundaries[doc_slice.start : doc_slice.stop + 1]
            ids, offsets = (
                reader.ids_between(int(bounds[0]), int(bounds[-1])).astype("<u4"),
                bounds - bounds[0],
            )
            columns = {
                "doc_id": doc_ids[doc_slice],
                "start": entry["start"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids_crc32": [
                    zlib.crc32(ids[start:stop])
                    for start, stop in pairwise(offsets.tolist())
                ],
            }
            yield pa.record_batch(
                columns
                | (
                    {"ids": list_array(offsets, ids.astype(np.int64))}
                    if with_ids
                    else {}
                )
            )
