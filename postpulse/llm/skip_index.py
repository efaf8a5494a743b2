"""Generate candidate pairs for a set similarity join using an inverted index with block skipping.

Prefix filter: two sets can be similar only if they share a shingle early in the global order. Their overlap
is at most the number of shingles remaining from the first common one, which bounds the size of the other set.
This bound is the entry's `reach`, and it decreases with position. Each posting list is split into blocks by
set size, and each block is sorted by reach. A probe skips blocks whose sizes exceed its own reach, and stops
scanning a block at the first entry whose reach is below the probe's size.

Boilerplate produces long posting lists. Shingles from the same passage usually have identical lists, which are merged
and scanned once. Entries in long lists also carry shingle bitmaps, whose differing bits give a guaranteed upper bound
on the overlap (Sandes et al., "Bitmap Filter", 2017), so pairs that share only a passage are pruned within the task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import (
    enumerate_runs,
    list_array,
    list_lengths,
    find_run_offsets,
    slice_by_weight,
    rebatch_by_key,
)
from postpulse.llm.corpus import prepare_for_skew_join

ENTRIES_PER_SALT = 4_096

_PAIRS_PER_SLICE = 1_000_000
_BLOCKS_PER_DOUBLING = 8
_BLOCK_BITS = 10
_REACH_BITS = 40

# A bitmap saturates at a few thousand shingles. It then prunes fewer pairs, but never causes false negatives.
_BITMAP_WORDS = 32
_BITMAPS_PER_STEP = 8_192
_MIN_LIST_FOR_BITMAPS = 8


def candidate_pairs(
    sets_df: DataFrame, min_percent: int, entries_per_share: int = ENTRIES_PER_SALT
) -> DataFrame:
    """Return the anchor pairs (`left` < `right`) whose groups may contain a pair of similar sets.

    `sets_df` has `anchor`, `size` and the shared `shingles` in global order. Sets with the same anchor are
    aggregated into one entry per posting list, with their minimum size and maximum reach, so large clusters of
    near duplicates do not inflate the lists. Lists that are still long are salted and processed in separate tasks.
    """
    prefix_length = (
        F.size("shingles") - F.ceil(F.col("size") * min_percent / 100).cast("int") + 1
    )
    prefixes_df = sets_df.select(
        "anchor",
        "size",
        F.size("shingles").cast("long").alias("n_shared"),
        F.posexplode(F.slice("shingles", 1, prefix_length)).alias(
            "position", "shingle"
        ),
    )
    reach = F.floor(
        (F.col("n_shared") - F.col("position")) * (100 + min_percent) / min_percent
    ) - F.col("size")
    entries_df = prefixes_df.groupBy("shingle", "anchor").agg(
        F.min("size").alias("size"), F.max(reach).alias("reach")
    )
    # The smaller set of a pair must have a reach of at least its own size, so only those entries are indexed.
    is_indexed = F.col("reach") >= F.col("size")
    list_stats_df = (
        entries_df.groupBy("shingle")
        .agg(
            F.count("*").alias("n_probes"),
            F.count_if(is_indexed).alias("n_indexed"),
            F.bit_xor(F.xxhash64("anchor", is_indexed)).alias("members"),
        )
        .filter((F.col("n_probes") > 1) & (F.col("n_indexed") > 0))
    )
    # A hash collision here only merges two different posting lists, so no pairs are lost.
    grouped_entries = entries_df.join(
        prepare_for_skew_join(list_stats_df), "shingle"
    ).groupBy("members", "n_probes", "n_indexed", "anchor")
    merged_df = grouped_entries.agg(
        F.min("size").alias("size"), F.max("reach").alias("reach")
    )
    partition_key = F.xxhash64(
        "members", "n_probes", "n_indexed", "index_share", "probe_share"
    )
    bitmaps = F.when(F.col("n_probes") >= _MIN_LIST_FOR_BITMAPS, F.col("bitmaps"))

    def explode_salts(count_col: str, is_salted_side: Column) -> Column:
        n_salts = F.ceil(F.col(count_col) / entries_per_share)
        anchor_salt = F.array(F.pmod(F.xxhash64("anchor"), n_salts))
        return F.explode(
            F.when(is_salted_side, anchor_salt).otherwise(
                F.sequence(F.lit(0).cast("long"), n_salts - 1)
            )
        )

    index_flags = F.when(is_indexed, F.array(F.lit(True), F.lit(False))).otherwise(
        F.array(F.lit(False))
    )
    salted_df = (
        merged_df.join(_build_anchor_bitmaps(sets_df, min_percent), "anchor")
        .withColumn("is_indexed", F.explode(index_flags))
        .withColumn("index_share", explode_salts("n_indexed", F.col("is_indexed")))
        .withColumn("probe_share", explode_salts("n_probes", ~F.col("is_indexed")))
        .select(
            partition_key.alias("list"),
            "is_indexed",
            "anchor",
            "size",
            "reach",
            "slack",
            bitmaps.alias("bitmaps"),
        )
    )
    pairs_df = (
        salted_df.repartition("list")
        .sortWithinPartitions("list")
        .mapInArrow(_probe_posting_lists, "left LONG, right LONG")
    )
    return pairs_df.distinct()


def _build_anchor_bitmaps(sets_df: DataFrame, min_percent: int) -> DataFrame:
    """Return `bitmaps` for each anchor: the bitwise AND of its sets' bitmaps, followed by their bitwise OR.

    The number of shared shingles in which two similar sets differ is at most the sum of their anchors' `slack`.
    """
    slack = (
        F.ceil(F.col("size") * (100 - min_percent) / (100 + min_percent))
        - F.col("size")
        + F.size("shingles")
    )
    hashed_df = sets_df.select("anchor", slack.alias("slack"), "shingles")
    hashed_df = hashed_df.mapInArrow(
        _hash_to_bitmaps, "anchor LONG, slack LONG, bits ARRAY<LONG>"
    )
    bitmap_words = (
        agg_fn(F.col("bits")[i])
        for agg_fn in (F.bit_and, F.bit_or)
        for i in range(_BITMAP_WORDS)
    )
    return hashed_df.groupBy("anchor").agg(
        F.max("slack").alias("slack"), F.array(*bitmap_words).alias("bitmaps")
    )


def _hash_to_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (
            batch[start : start + _BITMAPS_PER_STEP]
            for start in range(0, len(batch), _BITMAPS_PER_STEP)
        ):
            bits = np.zeros((len(chunk), 64 * _BITMAP_WORDS), bool)
            row_idx = enumerate_runs(list_lengths(chunk["shingles"]))[0]
            bits[row_idx, chunk["shingles"].flatten().to_numpy() % bits.shape[1]] = True
            bitmap_words = list_array(
                np.arange(len(chunk) + 1) * _BITMAP_WORDS,
                np.packbits(bits).view(np.int64),
            )
            yield pa.record_batch(
                {
                    "anchor": chunk["anchor"],
                    "slack": chunk["slack"],
                    "bits": bitmap_words,
                }
            )


def _get_anchor_bitmaps(
    entries: pa.Table, anchor_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries' bitmaps, followed by a sentinel that prunes nothing, and each anchor's index into them."""
    bitmap_lists = entries["bitmaps"].combine_chunks()
    bitmaps = np.append(
        bitmap_lists.flatten().to_numpy(), np.repeat([0, -1], _BITMAP_WORDS)
    ).view(np.uint64)
    anchors_with_bitmap = anchor_idx[list_lengths(bitmap_lists) > 0]
    bitmap_idx = np.full(anchor_idx.max() + 1, -1)
    bitmap_idx[anchors_with_bitmap] = np.arange(len(anchors_with_bitmap))
    return bitmaps.reshape(-1, 2, _BITMAP_WORDS), bitmap_idx


def _passes_bitmap_filter(
    bitmaps: np.ndarray, slack: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose number of differing bits is within `slack`.

    A bit that is present in all sets of one anchor and none of the other implies a differing shingle in every set pair.
    """
    n_differing = np.empty(len(left), np.int64)
    for chunk in (
        slice(start, start + _BITMAPS_PER_STEP)
        for start in range(0, len(left), _BITMAPS_PER_STEP)
    ):
        lhs = bitmaps[left[chunk]]
        rhs = bitmaps[right[chunk]]
        n_differing[chunk] = np.bitwise_count(
            lhs[:, 0] & ~rhs[:, 1] | rhs[:, 0] & ~lhs[:, 1]
        ).sum(axis=1)
    return n_differing <= slack


def _get_size_block(size: np.ndarray) -> np.ndarray:
    return (np.log2(np.maximum(size, 1)) * _BLOCKS_PER_DOUBLING).astype(np.int64)


def _probe_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "list"):
        size, reach, is_indexed = (
            table[name].to_numpy() for name in ("size", "reach", "is_indexed")
        )
        anchors, first_rows, anchor_idx = np.unique(
            table["anchor"].to_numpy(), return_index=True, return_inverse=True
        )
        slack, (bitmaps, bitmap_idx) = table["slack"].to_numpy()[
            first_rows
        ], _get_anchor_bitmaps(table, anchor_idx)
        list_base_key = (
            enumerate_runs(np.diff(find_run_offsets(table["list"].to_numpy())))[0]
            << _BLOCK_BITS
        )

        index_rows = np.flatnonzero(is_indexed)
        block_keys, block_idx = np.unique(
            list_base_key[index_rows] + _get_size_block(size[index_rows]),
            return_inverse=True,
        )
        sort_keys = (block_idx << _REACH_BITS) - reach[index_rows]
        order = np.argsort(sort_keys)
        index_rows = index_rows[order]
        sort_keys = sort_keys[order]
        block_offsets = find_run_offsets(block_idx[order])

        probe_rows = np.flatnonzero(~is_indexed)
        first_block = np.searchsorted(block_keys, list_base_key[probe_rows])
        end_block = np.searchsorted(
            block_keys,
            list_base_key[probe_rows] + _get_size_block(reach[probe_rows]),
            "right",
        )
        run_idx, position = enumerate_runs(end_block - first_block)
        probe_rows = probe_rows[run_idx]
        blocks = first_block[run_idx] + position
        scan_lengths = (
            np.searchsorted(
                sort_keys, (blocks << _REACH_BITS) - size[probe_rows], "right"
            )
            - block_offsets[blocks]
        )

        for scan_slice in slice_by_weight(scan_lengths, _PAIRS_PER_SLICE):
            run_idx, position = enumerate_runs(scan_lengths[scan_slice])
            probe = probe_rows[scan_slice][run_idx]
            entry = index_rows[block_offsets[blocks[scan_slice]][run_idx] + position]
            is_candidate = (size[entry] <= reach[probe]) & (
                anchor_idx[entry] != anchor_idx[probe]
            )
            anchor_pairs = (
                anchor_idx[probe[is_candidate]],
                anchor_idx[entry[is_candidate]],
            )
            left, right = np.divmod(
                np.unique(
                    np.minimum(*anchor_pairs) * len(anchors) + np.maximum(*anchor_pairs)
                ),
                len(anchors),
            )
            passes_filter = _passes_bitmap_filter(
                bitmaps, slack[left] + slack[right], bitmap_idx[left], bitmap_idx[right]
            )
            yield pa.record_batch(
                {
                    "left": anchors[left[passes_filter]],
                    "right": anchors[right[passes_filter]],
                }
            )
