"""Executor-side helpers for Arrow batches and their underlying numpy arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for multiplier in _MIX_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(31)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last element, is at most `max_weight`."""
    for start, stop in pairwise(
        find_run_offsets(lengths_to_offsets(weights)[:-1] // max_weight).tolist()
    ):
        yield slice(start, stop)


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in an ascending array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def binary_array(bounds: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array over `values`, split at the element offsets in `bounds`."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and concatenated bytes of a string or binary array."""
    strings = strings.cast(pa.binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield rows in chunks of about `chunk_bytes` bytes of `text` to bound task memory. Texts are never split."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1, chunk_bytes
        ):
            yield batch[row_slice]


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer `key` so that no key spans two output tables."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_run_start = (
            int(find_run_offsets(batch[key].to_numpy())[-2]) if len(batch) else 0
        )
        if last_run_start:
            yield pa.Table.from_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if any(map(len, pending)):
        yield pa.Table.from_batches(pending)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, hashing each distinct value only once."""
    encoded = strings.cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in one contiguous buffer with a single space after each word.

    Text `i` spans words `text_bounds[i]` up to `text_bounds[i + 1]`, and word `j` spans bytes
    `word_bounds[j]` up to `word_bounds[j + 1]` of `data`.
    """

    data: np.ndarray
    word_bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        offsets, data = get_string_buffers(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        in_word = is_word_byte(data)
        is_word_end = np.zeros_like(in_word)
        is_word_end[1:] = in_word[:-1] & ~in_word[1:]
        normalized = np.where(in_word, data, np.uint8(0x20))[in_word | is_word_end]
        word_bounds = np.concatenate([[0], np.flatnonzero(normalized == 0x20) + 1])
        return cls(
            normalized,
            word_bounds,
            np.searchsorted(np.flatnonzero(is_word_end), offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.text_bounds)

    def hashes(self) -> np.ndarray:
        return hash_strings(binary_array(self.word_bounds, self.data))

    def window_hashes(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of sliding windows of `width` words in each text, and their hashes in order.

        With `keep_short`, a non-empty text of fewer than `width` words produces a single window.
        """
        counts = self.counts
        # Zero-pad between texts so that a short text's window does not extend into the next text.
        hashes = np.insert(self.hashes(), np.repeat(self.text_bounds[1:], width), 0)
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
            hashes ^= hashes >> np.uint64(29)
            current_width += step
        n_windows = np.maximum(counts - width + 1, np.minimum(counts, int(keep_short)))
        text_indices, positions = enumerate_runs(n_windows)
        return n_windows, hashes[
            lengths_to_offsets(counts + width)[text_indices] + positions
        ].view(np.int64)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))
