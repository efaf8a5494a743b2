"""Deduplicate repeated passages in a corpus by compacting its De Bruijn graph.

Every window of `width` words is an edge from the node for its first `width` - 1 words to the node for its last.
Each text is a walk through this graph, and a repeated passage is a path shared by several walks.

1. Shuffle edge occurrences into buckets and keep the edges that occur more than once.
2. Find the non-branching nodes with a self-join, and compact the edges between two branches into one path.
3. Derive the repeated spans from the occurrences of each path's first edge, since each one traverses the whole path.
4. Verify each span's words against its source before removing anything.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.arrays import (
    Words,
    binary_array,
    lengths_to_offsets,
    get_string_buffers,
    enumerate_runs,
    is_word_byte,
    list_array,
    list_lengths,
    mix64,
    find_run_offsets,
    iter_text_chunks,
)
from postpulse.llm.buckets import (
    BucketPartitioner,
    Hasher,
    count_occurrences,
    pack_buckets,
    plan_buckets,
    unpack_bucket,
)
from postpulse.llm.corpus import (
    SaveFn,
    deduplicate_by_key,
    quoted,
    select_texts,
    workspace,
)
from postpulse.session import materialize
from postpulse.sources.tables import repartition_if_small

# Start offsets are shuffled as two 16-bit halves, because the high half is almost always 0 and compresses well.
_OCCURRENCE_DTYPES = {
    "edge": np.int64,
    "doc_id": np.int64,
    "start_low": np.uint16,
    "start_high": np.uint16,
}
_EDGE_SCHEMA = (
    "edge LONG, is_salted BOOLEAN, source_id LONG, source_start INT, from_node LONG, to_node LONG, "
    "doc_ids ARRAY<LONG>, starts ARRAY<INT>"
)
_SPAN_COLUMNS = ("doc_id", "start", "length")

# Span lookups are grouped by length range, which caps a group at this value times the document's word count.
_LENGTHS_PER_GROUP = 1_024


def find_repeated_spans(
    docs_df: DataFrame, width: int = 20, hash_bits: int = 64
) -> DataFrame:
    """Find spans whose `width`-word windows also occur earlier in the same document or in a smaller `doc_id`.

    A span covers `length` words of `doc_id` from the zero-based word offset `start`. Its first occurrence is at
    `source_start` in `source_id`. Spans may overlap. `hash_bits` affects only performance: on a hash collision,
    verification (step 4) fails and the windows are compared by content instead. `doc_id` must be unique.
    """
    if width < 1 or not 0 < hash_bits <= 64:
        raise ValueError("width must be positive, and hash_bits from 1 to 64")
    corpus_df = select_texts(docs_df)
    with workspace(docs_df.sparkSession) as save:
        hasher = partial(_compute_edge_hashes, width=width, hash_bits=hash_bits)
        buckets, _ = plan_buckets(corpus_df, hasher, save)
        bucketed_df = buckets.send(
            corpus_df, partial(_partition_edges, buckets, hasher), _OCCURRENCE_DTYPES
        )
        edges_df = save(
            bucketed_df.mapInArrow(partial(_find_repeated_edges, buckets), _EDGE_SCHEMA)
        )
        spans_df = save(
            _build_spans_from_paths(save(_compact_paths(edges_df)), edges_df, width)
        )
        return materialize(_verify_spans(spans_df, corpus_df, width, save))


def remove_repeated_spans(
    docs_df: DataFrame, width: int = 20, keep_spacing: bool = True
) -> DataFrame:
    """Remove every word covered by a window of `width` words that also occurs earlier in the corpus.

    Returns the rows of `docs_df` with the deduplicated `text`, plus `n_words` (before removal) and `n_removed`, which
    overwrite existing columns with those names. Words are split on ASCII whitespace and compared exactly, and
    duplicates are detected on the original input. Each word is removed along with its preceding whitespace. If
    `keep_spacing` is false, the remaining words are joined with single spaces instead.

    Null text stays null and has no words. Texts shorter than `width` words are never trimmed, and texts of any length
    are read in full. Among duplicates, the smallest `doc_id` keeps its words. Rows with a null `doc_id` are dropped,
    and rows that share a `doc_id` are deduplicated, keeping the greatest text. Empty input returns an empty result.
    """
    docs_df = deduplicate_by_key(docs_df)
    doc_spans_df = (
        find_repeated_spans(docs_df, width)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    )
    passthrough_columns = [
        name
        for name in docs_df.columns
        if name.lower() not in ("text", "n_words", "n_removed")
    ]
    packed_df = docs_df.select(
        "doc_id", "text", F.struct(*map(quoted, passthrough_columns)).alias("row")
    )
    schema = (
        packed_df.select("row", "text")
        .schema.add("n_words", "long")
        .add("n_removed", "long")
    )
    deduped_df = (
        repartition_if_small(packed_df)
        .join(doc_spans_df.hint("shuffle_hash"), "doc_id", "left")
        .mapInArrow(partial(_remove_spans, keep_spacing), schema)
    )
    output_columns = [
        name
        for name in docs_df.columns
        if name in passthrough_columns or name.lower() == "text"
    ]
    unpacked_df = deduped_df.select("row.*", "text", "n_words", "n_removed")
    return unpacked_df.select(*map(quoted, output_columns), "n_words", "n_removed")


def _compute_edge_hashes(
    chunk: pa.Array, width: int, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    counts, hashes = Words.of(chunk).window_hashes(width)
    return counts, hashes >> (64 - hash_bits)


def _partition_edges(
    buckets: BucketPartitioner, hasher: Hasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        counts, edges = hasher(chunk["text"])
        row_idx, start = enumerate_runs(counts)
        doc_ids = chunk["doc_id"].to_numpy()[row_idx]
        start_halves = {
            "start_low": start.astype(np.uint16),
            "start_high": (start >> 16).astype(np.uint16),
        }
        yield pack_buckets(
            buckets.of_hashes(edges, doc_ids),
            {"edge": edges, "doc_id": doc_ids, **start_halves},
        )


def _find_repeated_edges(
    buckets: BucketPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per repeated edge (one per bucket for salted edges), with its occurrences in corpus order.

    An edge identifies each endpoint by a hash of the corpus positions at which it touches that node. Two edges
    therefore get the same node id only if all walks entering on one leave on the other, i.e. there is no branch.
    """
    edges, doc_ids, start_low, start_high = unpack_bucket(batches, _OCCURRENCE_DTYPES)
    starts = start_high.astype(np.int32) << 16 | start_low
    is_salted = buckets.hot_index(edges) >= 0
    order = np.flatnonzero((count_occurrences(edges) > 1) | is_salted)
    if not len(order):
        return
    order = order[np.lexsort((starts[order], doc_ids[order], edges[order]))]
    edges = edges[order]
    doc_ids = doc_ids[order]
    starts = starts[order]
    offsets = find_run_offsets(edges)
    first_idx = offsets[:-1]
    position_keys = mix64(doc_ids).view(np.int64) + starts
    yield pa.record_batch(
        {
            "edge": edges[first_idx],
            "is_salted": is_salted[order[first_idx]],
            "source_id": doc_ids[first_idx],
            "source_start": starts[first_idx],
            "from_node": np.bitwise_xor.reduceat(mix64(position_keys), first_idx).view(
                np.int64
            ),
            "to_node": np.bitwise_xor.reduceat(
                mix64(position_keys + 1), first_idx
            ).view(np.int64),
            "doc_ids": list_array(offsets, doc_ids),
            "starts": list_array(offsets, starts),
        }
    )


def _compact_paths(edges_df: DataFrame) -> DataFrame:
    """Return the first `edge`, source position and `n_edges` of each maximal non-branching path."""
    salted_edges_df = (
        edges_df.filter("is_salted")
        .groupBy("edge")
        .agg(
            F.min(F.struct("source_id", "source_start")).alias("source"),
            F.bit_xor("from_node"),
            F.bit_xor("to_node"),
        )
        .toDF("edge", "source", "from_node", "to_node")
        .select("edge", "source.*", "from_node", "to_node")
    )
    all_edges_df = (
        edges_df.filter(~F.col("is_salted"))
        .select(*salted_edges_df.columns)
        .union(salted_edges_df)
    )
    outgoing_df = all_edges_df.select(
        "source_id",
        F.col("source_start").alias("at"),
        F.col("from_node").alias("node"),
        "edge",
    )
    incoming_df = all_edges_df.select(
        "source_id",
        (F.col("source_start") + 1).alias("at"),
        F.col("to_node").alias("node"),
        F.lit(True).alias("entered"),
    )
    branches_df = outgoing_df.join(
        incoming_df, ["node", "source_id", "at"], "full"
    ).filter(F.col("edge").isNull() | F.col("entered").isNull())
    # A path's edges have consecutive source positions, so it ends at the next branch in the source document.
    source_window = Window.partitionBy("source_id").orderBy(
        "at", F.col("edge").isNotNull()
    )
    return (
        branches_df.withColumn(
            "n_edges", F.lead("at").over(source_window) - F.col("at")
        )
        .filter(F.col("edge").isNotNull())
        .select("edge", "source_id", F.col("at").alias("source_start"), "n_edges")
    )


def _build_spans_from_paths(
    paths_df: DataFrame, edges_df: DataFrame, width: int
) -> DataFrame:
    """Build spans from each path's repeat occurrences, merging those consecutive in both the document and source."""
    repeats_df = (
        edges_df.select("edge", "doc_ids", "starts")
        .join(paths_df.hint("shuffle_hash"), "edge")
        .select(
            F.inline(
                F.arrays_zip(
                    F.col("doc_ids").alias("doc_id"), F.col("starts").alias("start")
                )
            ),
            *paths_df.columns[1:],
        )
        .filter(
            (F.col("doc_id") != F.col("source_id"))
            | (F.col("start") != F.col("source_start"))
        )
        .withColumn("shift", F.col("start") - F.col("source_start"))
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    cumulative_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expected_next = F.struct(
        "source_id", "shift", (F.col("start") + F.col("n_edges")).alias("start")
    )
    is_span_start = (
        ~F.lag(expected_next)
        .over(doc_window)
        .eqNullSafe(F.struct("source_id", "shift", "start"))
    )
    return (
        repeats_df.withColumn("is_first", is_span_start)
        .withColumn("span", F.count_if("is_first").over(cumulative_window))
        .groupBy("doc_id", "span", "source_id")
        .agg(
            F.min("start").alias("start"),
            (F.sum("n_edges") + width - 1).cast("int").alias("length"),
            F.min("source_start").alias("source_start"),
        )
        .select(*_SPAN_COLUMNS, "source_id", "source_start")
    )


def _verify_spans(
    spans_df: DataFrame, corpus_df: DataFrame, width: int, save: SaveFn
) -> DataFrame:
    """Return the spans that match their source, plus the true duplicate windows within any mismatched spans."""
    digests_df = save(_compute_span_digests(spans_df, corpus_df))
    compared_df = save(
        spans_df.join(digests_df, list(_SPAN_COLUMNS))
        .join(
            digests_df.toDF("source_id", "source_start", "length", "source_digest"),
            ["source_id", "source_start", "length"],
        )
        .select(
            *spans_df.columns,
            (F.col("digest") == F.col("source_digest")).alias("is_equal"),
        )
    )
    matched_df, mismatched_df = (
        compared_df.filter(F.col("is_equal") == value).drop("is_equal")
        for value in (True, False)
    )
    if mismatched_df.isEmpty():
        return matched_df
    windows_df = mismatched_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("length") - width))
    ).withColumns(
        {
            "start": F.col("start") + F.col("step"),
            "source_start": F.col("source_start") + F.col("step"),
            "length": F.lit(width),
        }
    )
    digests_df = save(_compute_span_digests(windows_df, corpus_df))
    first_occurrences_df = digests_df.groupBy("digest").agg(
        F.min(F.struct("doc_id", "start")).alias("first")
    )
    duplicates_df = digests_df.join(first_occurrences_df, "digest").filter(
        F.struct("doc_id", "start") != F.col("first")
    )
    return matched_df.union(duplicates_df.select(*_SPAN_COLUMNS, "first.*"))


def _compute_span_digests(spans_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Compute a 128-bit `digest` of the words in each distinct span and source span."""
    distinct_spans_df = (
        spans_df.select(*_SPAN_COLUMNS)
        .union(spans_df.select("source_id", "source_start", "length"))
        .distinct()
    )
    span_groups_df = distinct_spans_df.groupBy(
        "doc_id", F.floor(F.col("length") / _LENGTHS_PER_GROUP)
    ).agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    joined_df = corpus_df.join(
        span_groups_df.select("doc_id", "spans").hint("shuffle_hash"), "doc_id"
    )
    return joined_df.mapInArrow(
        _digest_span_batches, "doc_id LONG, start INT, length INT, digest BINARY"
    )


def _flatten_spans(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and length of every span in the chunk's `spans` column."""
    spans = chunk["spans"].flatten()
    row_idx, _ = enumerate_runs(list_lengths(chunk["spans"]))
    return row_idx, spans.field("start").to_numpy(), spans.field("length").to_numpy()


def _digest_span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words, (row_idx, start, length) = Words.of(chunk["text"]), _flatten_spans(chunk)
        first_word, data = words.text_bounds[row_idx] + start, memoryview(words.data)
        byte_ranges = zip(
            words.word_bounds[first_word].tolist(),
            words.word_bounds[first_word + length].tolist(),
        )
        digests = pa.array(
            [xxhash.xxh3_128_digest(data[begin:end]) for begin, end in byte_ranges],
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_idx),
                "start": start,
                "length": length,
                "digest": digests,
            }
        )


def _remove_spans(
    keep_spacing: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        text = chunk["text"].fill_null("")
        words, (row_idx, start, length) = Words.of(text), _flatten_spans(chunk)
        first_word = words.text_bounds[row_idx] + start
        n_offsets = len(words.word_bounds)
        span_coverage = np.cumsum(
            np.bincount(first_word, minlength=n_offsets)
            - np.bincount(first_word + length, minlength=n_offsets)
        )
        keep_mask = span_coverage[:-1] == 0
        deduped_text = (
            _join_with_original_spacing(text, words, keep_mask)
            if keep_spacing
            else _join_with_single_spaces(words, keep_mask)
        )
        yield pa.record_batch(
            {
                "row": chunk["row"],
                "text": pc.if_else(
                    chunk["text"].is_null(), None, deduped_text.view(pa.string())
                ),
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(~keep_mask)[words.text_bounds]),
            }
        )


def _join_with_single_spaces(words: Words, keep_mask: np.ndarray) -> pa.Array:
    retained_words = binary_array(words.word_bounds, words.data).filter(keep_mask)
    joined = pc.binary_join(
        list_array(lengths_to_offsets(keep_mask)[words.text_bounds], retained_words),
        b"",
    )
    return pc.binary_slice(joined, 0, -1)


def _join_with_original_spacing(
    text: pa.Array, words: Words, keep_mask: np.ndarray
) -> pa.Array:
    """Split each text after every word, drop the segments that end in a removed word, and concatenate the rest."""
    text_offsets, data = get_string_buffers(text)
    in_word = is_word_byte(data)
    next_in_word = np.append(in_word[1:], False)
    next_in_word[text_offsets[text_offsets > 0] - 1] = False
    word_ends = np.flatnonzero(in_word & ~next_in_word[: len(in_word)]) + 1
    # Trailing whitespace after a text's last word is its own segment and is always kept.
    segment_offsets = np.concatenate(
        [[0], np.insert(word_ends, words.text_bounds[1:], text_offsets[1:])]
    )
    segment_mask = np.insert(keep_mask, words.text_bounds[1:], True)
    retained_segments = binary_array(segment_offsets, data).filter(segment_mask)
    return pc.binary_join(
        list_array(
            lengths_to_offsets(segment_mask)[lengths_to_offsets(words.counts + 1)],
            retained_segments,
        ),
        b"",
    )
