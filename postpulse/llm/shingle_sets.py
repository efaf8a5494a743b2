"""Build per-document shingle sets, keeping only the shingles that occur in more than one document."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from postpulse.llm.arrays import (
    Words,
    lengths_to_offsets,
    list_array,
    mix64,
    find_run_offsets,
    iter_text_chunks,
)
from postpulse.llm.buckets import (
    BucketPartitioner,
    count_occurrences,
    pack_buckets,
    plan_buckets,
    unpack_bucket,
)
from postpulse.llm.corpus import SaveFn

_ENTRY_DTYPES = {"doc_id": np.int64, "size": np.int32, "shingle": np.int64}
_COUNTED_ENTRY_DTYPES = {**_ENTRY_DTYPES, "frequency": np.int32}
_SET_SCHEMA = "doc_id LONG, size LONG, shingles ARRAY<LONG>, copy_key BINARY, family_key LONG, typicality LONG"


def build_shared_shingle_sets(
    texts: DataFrame, width: int, min_percent: int, save: SaveFn
) -> tuple[DataFrame, DataFrame]:
    """Return every document's set size (`doc_id`, `n`) and the shingle sets that could have a near duplicate.

    A shingle unique to one document cannot contribute to an overlap, so it only counts toward the set size.
    Documents with less than `min_percent` shared shingles cannot match and are dropped. The remaining rows have:

    - `shingles`: the shared shingles as 64-bit hashes, in one global order with the rarest first;
    - `copy_key`: a key that is equal for identical sets;
    - `family_key`: a combination of two MinHash values, likely to be equal for highly similar sets;
    - `typicality`: a score that is high for sets of frequent shingles, such as the original of many near duplicates.
    """
    hasher = partial(_distinct_shingles, width=width)
    buckets, sizes_df = plan_buckets(texts, hasher, save)
    by_shingle_df = buckets.send(
        texts, partial(_partition_shingles, buckets, hasher), _ENTRY_DTYPES
    )
    by_document_df = buckets.send(
        by_shingle_df, partial(_route_shared_shingles, buckets), _COUNTED_ENTRY_DTYPES
    )
    return sizes_df, save(
        by_document_df.mapInArrow(
            partial(_build_shingle_sets, min_percent), _SET_SCHEMA
        )
    )


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    lowercased = pc.ascii_lower(texts)
    counts, hashes = Words.of(lowercased).window_hashes(width, keep_short=True)
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.zeros(len(hashes) + 1, bool)
    is_first[find_run_offsets(hashes)] = is_first[offsets] = True
    return np.diff(lengths_to_offsets(is_first)[offsets]), hashes[is_first[:-1]]


def _partition_shingles(
    buckets: BucketPartitioner, hasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        sizes, shingles = hasher(chunk["text"])
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sizes)
        entries = {
            "doc_id": doc_ids,
            "size": np.repeat(sizes.astype(np.int32), sizes),
            "shingle": shingles,
        }
        yield pack_buckets(buckets.of_hashes(shingles, doc_ids), entries)


def _route_shared_shingles(
    buckets: BucketPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_ids, sizes, shingles = unpack_bucket(batches, _ENTRY_DTYPES)
    frequencies = count_occurrences(shingles)
    hot_idx = buckets.hot_index(shingles)
    # Hot shingles are salted across buckets, so use the global count to rank them consistently in every bucket.
    frequencies[hot_idx >= 0] = np.minimum(
        buckets.hot_counts[hot_idx[hot_idx >= 0]], np.iinfo(np.int32).max
    )
    is_shared = frequencies > 1
    entries = {
        name: values[is_shared]
        for name, values in zip(
            _COUNTED_ENTRY_DTYPES, (doc_ids, sizes, shingles, frequencies)
        )
    }
    yield pack_buckets(buckets.of_documents(entries["doc_id"]), entries)


def _build_shingle_sets(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_ids, sizes, shingles, frequencies = unpack_bucket(
        batches, _COUNTED_ENTRY_DTYPES
    )
    order = np.flatnonzero(
        count_occurrences(doc_ids) * np.int64(100) >= sizes * np.int64(min_percent)
    )
    if not len(order):
        return
    order = order[np.lexsort((shingles[order], frequencies[order], doc_ids[order]))]
    offsets = find_run_offsets(doc_ids[order])
    starts, shingles = offsets[:-1], shingles[order]
    doc_ids, sizes = doc_ids[order[starts]], sizes[order[starts]].astype(np.int64)
    copy_keys = [
        (
            xxhash.xxh3_128_digest(shingles[start:stop])
            if stop - start == size
            else str(doc_id).encode()
        )
        for doc_id, size, (start, stop) in zip(
            doc_ids.tolist(), sizes.tolist(), pairwise(offsets.tolist())
        )
    ]
    min_hashes = [
        np.minimum.reduceat(hashes, starts)
        for hashes in (shingles, mix64(shingles).view(np.int64))
    ]
    log_frequencies = np.frexp(frequencies[order])[1].astype(np.int64)
    yield pa.record_batch(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "shingles": list_array(offsets, shingles),
            "copy_key": pa.array(copy_keys, pa.binary()),
            "family_key": min_hashes[0] ^ min_hashes[1],
            "typicality": (np.add.reduceat(log_frequencies, starts) << 20) // sizes,
        }
    )
