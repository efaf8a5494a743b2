"""Pack documents into fixed-size training windows with the Sum-of-Squares bin packing algorithm.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (JACM 2006). The algorithm counts the partially
filled windows at each fill level and assigns each document to the level that minimizes the sum of squared counts.
As a result, there is usually a window that the next document fills exactly.

The algorithm is sequential, so documents are hash-partitioned (with a seed) across many packers of bounded size, each
of which encodes and packs its documents independently. This single shuffle also mixes the sources within each window.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    enumerate_runs,
    list_array,
    find_run_offsets,
    iter_text_chunks,
)
from postpulse.llm.corpus import deduplicate_by_key, text_or_empty
from postpulse.llm.encoder import DocumentEncoder
from postpulse.llm.pre_tokens import read_tokenizer_definition

_PACKERS_PER_TASK = 16
_TASKS_PER_CORE = 3
_IDS_PER_BATCH = 1 << 20

# Fixed per-document overhead added to the text size, so that empty texts are also distributed across packers.
_BYTES_PER_DOCUMENT = 64

_PIECE_COLUMNS = ("doc_id", "doc_tokens", "start", "length", "offset")
_ID_OUTPUT_TYPES = {"ids": "ARRAY<INT>", "id_bytes": "BINARY"}


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. `end_id` is appended to every document, and `pad_id` pads underfilled windows.

    Documents that fit in a window are not split unless a packer's padding ratio would exceed `max_padding`, as happens
    when all documents are just over half a window long. With `max_padding` set to 1, they are never split.
    """

    window: int
    end_id: int
    pad_id: int = 0
    max_padding: float = 0.005
    seed: int = 0
    text_bytes_per_packer: int = 8 << 20

    def __post_init__(self) -> None:
        if min(self.window, self.text_bytes_per_packer) < 1 or self.max_padding < 0:
            raise ValueError(
                "the window and the packers' size must be positive, and max_padding not negative"
            )
        if not all(0 <= token_id < 1 << 31 for token_id in (self.end_id, self.pad_id)):
            raise ValueError("end_id and pad_id must fit in 31 bits")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig, output: str = "ids"
) -> DataFrame:
    """Encode each `text` and pack the token ids into rows of `sequence_id`, `n_tokens`, `pieces` and `output`.

    `output` is "ids" for an array, or "id_bytes" for little-endian 32-bit integers. It is padded to the window size
    unless `n_tokens` is a power of two. Each piece holds its `doc_id`, that document's `doc_tokens`, its `start` in
    the document, its `length` and its `offset` in the sequence. Sequence ids are unique but not necessarily contiguous.

    Every token belongs to exactly one piece. Texts are never truncated: a long text fills complete windows, and its
    remainder is packed like a short document. A null or empty text encodes to just the end id. Ties between fill levels
    go to the fuller window. Rows with a null `doc_id` are dropped, rows are deduplicated by `doc_id` (keeping the
    greatest text), and other columns are ignored. The result is independent of row order and partitioning. Empty input
    produces no sequences.
    """
    sc = docs.sparkSession.sparkContext
    corpus = deduplicate_by_key(docs.select("doc_id", "text"))
    corpus = corpus.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    n_bytes = (
        corpus.agg(
            F.sum(F.octet_length("text").cast("long") + _BYTES_PER_DOCUMENT)
        ).first()[0]
        or 1
    )
    n_packers = math.ceil(n_bytes / packing.text_bytes_per_packer)
    n_tasks = max(
        n_packers // _PACKERS_PER_TASK,
        min(n_packers, _TASKS_PER_CORE * sc.defaultParallelism),
    )

    doc_hash = F.xxhash64("doc_id", F.lit(packing.seed))
    partitioned = corpus.withColumn("packer", F.pmod(doc_hash, F.lit(n_packers)))
    partitioned = partitioned.repartitionById(
        n_tasks, (F.col("packer") % n_tasks).cast("int")
    )
    pack_fn = partial(
        _pack_partition,
        sc.broadcast(read_tokenizer_definition(tokenizer_path)),
        packing,
        n_packers,
        output,
    )
    piece_schema = ", ".join(f"{name}: LONG" for name in _PIECE_COLUMNS)
    schema = f"sequence_id LONG, n_tokens LONG, pieces ARRAY<STRUCT<{piece_schema}>>, {output} {_ID_OUTPUT_TYPES[output]}"
    return partitioned.sortWithinPartitions("packer", doc_hash, "doc_id").mapInArrow(
        pack_fn, schema
    )


class SumOfSquaresPacker:
    """Online bin packer that assigns items to windows numbered from 0. Levels are indexed by free space."""

    _NO_WINDOW = 1 << 30

    def __init__(self, window: int):
        self.n_windows = 0
        self._window = window
        self._levels: list[list[int]] = [[] for _ in range(window)]
        # Change in the sum of squares when a window leaves or joins each level. Empty and full windows are not counted.
        self._leaving = np.full(window + 1, self._NO_WINDOW, np.int32)
        self._joining = np.ones(window + 1, np.int32)
        self._leaving[window] = self._joining[0] = 0

    def place(self, size: int) -> int:
        """Assign an item to a window and return the window's index. `size` must be between 1 and the window size."""
        free_after = int((self._leaving[size:] + self._joining[:-size]).argmin())
        free_before = free_after + size
        if free_before == self._window:
            window_idx, self.n_windows = self.n_windows, self.n_windows + 1
        else:
            window_idx = self._levels[free_before].pop()
            self._recount(free_before)
        if free_after:
            self._levels[free_after].append(window_idx)
            self._recount(free_after)
        return window_idx

    def _recount(self, level: int) -> None:
        count = len(self._levels[level])
        self._leaving[level] = 1 - 2 * count if count else self._NO_WINDOW
        self._joining[level] = 1 + 2 * count


def plan_sequence_layout(
    doc_tokens: np.ndarray, window: int, max_padding: float
) -> np.ndarray:
    """Split documents into pieces, sorted by sequence. Returns four rows: sequence, document, start and length."""
    doc_idx, piece_idx = enumerate_runs(-(-doc_tokens // window))
    start = piece_idx * window
    length = np.minimum(doc_tokens[doc_idx] - start, window)
    sequence_idx = np.fromiter(
        map(SumOfSquaresPacker(window).place, length.tolist()), np.int64, len(length)
    )
    pieces = _repack_underfilled_windows(
        np.stack([sequence_idx, doc_idx, start, length]), window, max_padding
    )
    pieces[0] = np.unique(pieces[0], return_inverse=True)[1]
    return pieces[:, np.argsort(pieces[0], kind="stable")]


def _repack_underfilled_windows(
    pieces: np.ndarray, window: int, max_padding: float
) -> np.ndarray:
    """Concatenate and re-split the emptiest windows, using as few as needed to bring padding within `max_padding`."""
    free_space = window - np.bincount(pieces[0], pieces[3]).astype(np.int64)
    fullest_first = np.argsort(free_space, kind="stable")
    underfilled = fullest_first[
        np.cumsum(free_space[fullest_first]) > max_padding * window * len(free_space)
    ]
    if free_space[underfilled].sum() < window:
        return pieces
    needs_repack = np.isin(pieces[0], underfilled)
    _, doc_idx, start, length = pieces[:, needs_repack]
    offsets = lengths_to_offsets(length)
    splits = np.union1d(offsets, np.arange(0, offsets[-1], window))
    source_idx = np.searchsorted(offsets, splits[:-1], side="right") - 1
    repacked = [
        len(free_space) + splits[:-1] // window,
        doc_idx[source_idx],
        start[source_idx] + splits[:-1] - offsets[source_idx],
        np.diff(splits),
    ]
    return np.hstack([pieces[:, ~needs_repack], np.stack(repacked)])


def _group_chunks_by_packer(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    chunks = (
        chunk[start:stop]
        for chunk in iter_text_chunks(batches)
        for start, stop in pairwise(
            find_run_offsets(chunk["packer"].to_numpy()).tolist()
        )
    )
    return groupby(chunks, lambda chunk: chunk["packer"][0].as_py())


def _pack_partition(
    definition,
    packing: PackingConfig,
    n_packers: int,
    output: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = DocumentEncoder(definition.value, packing.end_id)
    sequences_per_batch = max(1, _IDS_PER_BATCH // packing.window)
    for packer_id, chunks in _group_chunks_by_packer(batches):
        encoded = (
            (chunk["doc_id"].to_numpy().copy(), *encode(chunk["text"]))
            for chunk in chunks
        )
        doc_ids, doc_tokens, token_ids = map(np.concatenate, zip(*encoded))
        sequence_idx, doc_idx, start, length = plan_sequence_layout(
            doc_tokens, packing.window, packing.max_padding
        )
        token_offsets = lengths_to_offsets(doc_tokens)[doc_idx] + start
        for batch_start, batch_stop in pairwise(
            find_run_offsets(sequence_idx // sequences_per_batch).tolist()
        ):
            batch_slice = slice(batch_start, batch_stop)
            piece_idx, position = enumerate_runs(length[batch_slice])
            piece_fields = [
                doc_ids[doc_idx[batch_slice]],
                doc_tokens[doc_idx[batch_slice]],
                start[batch_slice],
                length[batch_slice],
            ]
            sequence_ids = sequence_idx[batch_slice] * n_packers + packer_id
            yield _build_sequence_batch(
                sequence_ids,
                piece_fields,
                token_ids[token_offsets[batch_slice][piece_idx] + position],
                packing,
                output,
            )


def _build_sequence_batch(
    sequence_ids: np.ndarray,
    piece_fields: list[np.ndarray],
    token_ids: np.ndarray,
    packing: PackingConfig,
    output: str,
) -> pa.RecordBatch:
    """Build one row per sequence from each piece's sequence id and fields, and the pieces' concatenated token ids."""
    piece_offsets = find_run_offsets(sequence_ids)
    token_offsets = lengths_to_offsets(piece_fields[-1])
    sequence_offsets = token_offsets[piece_offsets]
    offset_in_sequence = token_offsets[:-1] - np.repeat(
        sequence_offsets[:-1], np.diff(piece_offsets)
    )
    n_tokens = np.diff(sequence_offsets)
    padded_lengths = np.where(np.bitwise_count(n_tokens) == 1, n_tokens, packing.window)
    padded_ids = np.insert(
        token_ids.astype("<i4"),
        np.repeat(sequence_offsets[1:], padded_lengths - n_tokens),
        packing.pad_id,
    )
    return pa.record_batch(
        {
            "sequence_id": sequence_ids[piece_offsets[:-1]],
            "n_tokens": n_tokens,
            "pieces": list_array(
                piece_offsets,
                pa.StructArray.from_arrays(
                    [*piece_fields, offset_in_sequence], _PIECE_COLUMNS
                ),
            ),
            output: (list_array if output == "ids" else binary_array)(
                lengths_to_offsets(padded_lengths), padded_ids
            ),
        }
    )
