"""Batch lexical search using integer BM25 scoring and common subexpression elimination.

Query items tend to share frequent terms, which have the longest posting lists, so term sets common to several items
are mined into a DAG (`sharing_plan`). Each task materializes every node's partial scores for a batch of documents,
combines them along the DAG into item scores, and keeps the top k. Documents and postings are never shuffled.

Items are processed in blocks of bounded size, with one scan of the corpus per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import (
    Words,
    binary_array,
    lengths_to_offsets,
    get_string_buffers,
    enumerate_runs,
    list_array,
    list_lengths,
    find_run_offsets,
    slice_by_weight,
    iter_text_chunks,
)
from postpulse.llm.corpus import (
    SaveFn,
    deduplicate_by_key,
    text_or_empty,
    select_texts,
    workspace,
)
from postpulse.llm.sharing_plan import SharingPlan
from postpulse.operators.ordering import OrderedRanges, top_k_per_group
from postpulse.session import materialize

ITEM_BYTES_PER_BLOCK = 4 << 20

_BYTES_PER_ITEM = 64
_BYTES_PER_CHUNK = 2 << 20
_CELLS_PER_SLAB = 1 << 21

# A dense accumulator row costs one cell per document, so terms in a smaller fraction of documents use postings instead.
_MIN_SHARE_FOR_ACCUMULATORS = 1 / 64

_HIT_SCHEMA = "item_id LONG, doc_id LONG, score LONG"

# Non-alphanumeric ASCII characters are term delimiters, and only A-Z is lowercased.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower(),
    np.uint8,
)


@dataclass(frozen=True)
class Bm25:
    """BM25 with k1 in tenths and b in percent. Only the logarithm uses floats, so sums are order-independent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )

    def weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return IDF weights for the given document frequencies in a corpus of `n_docs` documents."""
        return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

    def damping(self, doc_lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length normalization, which is added to the term frequency in the denominator."""
        # Use Python integers because the intermediate product can overflow 64 bits even when the quotient fits.
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    def impacts(
        self, weights: np.ndarray, term_freqs: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        return weights * (
            1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms)
        )


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    ranking: Bm25 = Bm25(),
    item_bytes_per_block: int = ITEM_BYTES_PER_BLOCK,
) -> DataFrame:
    """Return the top `k` documents scoring above 0 for each item's `text`, as `item_id`, `rank`, `doc_id`, `score`.

    Terms are split on ASCII punctuation, whitespace and control characters, and A-Z is lowercased. Repeated terms in
    an item count once. Every document is scored against every item, and ties are broken by the smaller `doc_id`.

    Texts are never truncated. A null or empty text has no terms: such documents never match and are excluded from
    corpus statistics, and such items produce no rows. Rows with a null id are dropped, duplicate ids are deduplicated
    by keeping the greatest text, and other columns are ignored. The result is empty if either input is empty.
    """
    if min(k, item_bytes_per_block) < 1:
        raise ValueError("k and item_bytes_per_block must be positive")
    spark = docs.sparkSession
    corpus = select_texts(deduplicate_by_key(docs.select("doc_id", "text")))
    with workspace(spark) as save:
        block_hits = [
            _search_block(corpus, block, k, ranking, save)
            for block in _iter_item_blocks(items, item_bytes_per_block, save)
        ]
        hits = (
            reduce(DataFrame.union, block_hits)
            if block_hits
            else spark.read.schema(_HIT_SCHEMA).parquet()
        )
        top_hits = top_k_per_group(
            hits, "item_id", [F.desc("score"), F.col("doc_id")], k
        )
        return materialize(
            top_hits.select(
                "item_id", F.col("position").alias("rank"), "doc_id", "score"
            )
        )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, pa.BinaryArray]:
    """Return the term count of each text and a flat array of all terms, in order."""
    offsets, data = get_string_buffers(texts)
    words = Words.of(binary_array(offsets, _BYTE_NORMALIZATION_TABLE[data]))
    return words.counts, binary_array(words.word_bounds, words.data)


@dataclass(frozen=True)
class _Items:
    """A block of query items, stored as distinct (`term`, `item`) pairs sorted by term. `term` indexes `vocabulary`."""

    ids: np.ndarray
    vocabulary: pa.BinaryArray
    term: np.ndarray
    item: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> "_Items":
        counts, terms = _extract_terms(block["text"].combine_chunks())
        encoded = terms.dictionary_encode()
        pairs = np.unique(
            encoded.indices.to_numpy().astype(np.int64) * len(block)
            + enumerate_runs(counts)[0]
        )
        return cls(
            block["item_id"].to_numpy(),
            encoded.dictionary,
            *np.divmod(pairs, len(block)),
        )


def _iter_item_blocks(
    items: DataFrame, max_bytes: int, save: SaveFn
) -> Iterator[_Items]:
    """Collect items to the driver one block at a time. A block holds at most `max_bytes`, excluding its last item."""
    rows = deduplicate_by_key(items.select("item_id", "text"), "item_id")
    rows = rows.select(F.col("item_id").cast("long"), text_or_empty().alias("text"))
    size = F.octet_length("text").cast("long") + _BYTES_PER_ITEM
    with_offsets = OrderedRanges.by_sample(rows, "item_id").with_running_sums(
        {"end": size}
    )
    with_blocks = save(
        with_offsets.withColumn("block", F.floor((F.col("end") - size) / max_bytes))
    )
    for (block_id,) in with_blocks.select("block").distinct().collect():
        yield _Items.of(with_blocks.filter(F.col("block") == block_id).toArrow())


def _search_block(
    corpus: DataFrame, items: _Items, k: int, ranking: Bm25, save_result: SaveFn
) -> DataFrame:
    """Return the top `k` documents per partition for each item in the block."""
    with workspace(corpus.sparkSession) as save:
        schema = "doc_id LONG, length LONG, terms ARRAY<INT>, counts ARRAY<INT>"
        postings = save(
            corpus.mapInArrow(
                partial(_build_postings, items.vocabulary), schema
            ).filter(F.col("length") > 0)
        )
        n_docs, n_terms = postings.agg(F.count("*"), F.sum("length")).first()
        # Safe to collect: at most one row per term in the block.
        doc_freq_table = (
            postings.select(F.explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        doc_freqs = np.zeros(len(items.vocabulary), np.int64)
        doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table[
            "count"
        ].to_numpy()
        scorer = _BlockScorer(items, doc_freqs, n_docs, n_terms, ranking)
        return save_result(
            postings.filter(F.size("terms") > 0).mapInArrow(
                partial(scorer.best, k), _HIT_SCHEMA
            )
        )


def _build_postings(
    vocabulary: pa.BinaryArray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's length in terms, the vocabulary terms it contains and their frequencies."""
    for chunk in iter_text_chunks(batches, _BYTES_PER_CHUNK):
        lengths, terms = _extract_terms(chunk["text"])
        term_idx = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        doc_term_keys = np.sort(
            enumerate_runs(lengths)[0][term_idx >= 0] << 32 | term_idx[term_idx >= 0]
        )
        run_offsets = find_run_offsets(doc_term_keys)
        doc_idx, term_idx = np.divmod(doc_term_keys[run_offsets[:-1]], 1 << 32)
        offsets = np.searchsorted(doc_idx, np.arange(len(chunk) + 1))
        values = {
            "terms": term_idx.astype(np.int32),
            "counts": np.diff(run_offsets).astype(np.int32),
        }
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "length": lengths,
                **{name: list_array(offsets, values[name]) for name in values},
            }
        )


class _BlockScorer:
    """Scores documents for a block of items, using the sharing plan for frequent terms and postings for rare ones."""

    def __init__(
        self,
        items: _Items,
        doc_freqs: np.ndarray,
        n_docs: int,
        n_terms: int,
        ranking: Bm25,
    ):
        self._item_ids = items.ids
        self._ranking = ranking
        self._corpus = (n_docs, n_terms)
        self._weights = ranking.weights(doc_freqs, n_docs)
        is_frequent = doc_freqs > n_docs * _MIN_SHARE_FOR_ACCUMULATORS
        self._leaf = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
        in_plan = is_frequent[items.term]
        leaves = self._leaf[items.term[in_plan]]
        self._plan = SharingPlan.mine(
            items.item[in_plan], leaves, len(items.ids), int(is_frequent.sum())
        )
        self._rare_items = items.item[~in_plan]
        self._rare_bounds = lengths_to_offsets(
            np.bincount(items.term[~in_plan], minlength=len(doc_freqs))
        )

    def best(
        self, k: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each item's top `k` documents. The running k-th best score prunes most candidates before sorting."""
        top_hits = np.empty((3, 0), np.int64)
        min_scores = np.ones(len(self._item_ids), np.int64)
        for batch in self._slabs(batches):
            scores = self._scores(batch)
            if len(batch) > k:
                min_scores = np.maximum(min_scores, np.partition(scores, -k)[:, -k])
            item_idx, doc_idx = np.nonzero(scores >= min_scores[:, None])
            top_hits = np.hstack(
                [
                    top_hits,
                    [
                        item_idx,
                        batch["doc_id"].to_numpy()[doc_idx],
                        scores[item_idx, doc_idx],
                    ],
                ]
            )
            top_hits = top_hits[:, np.lexsort((top_hits[1], -top_hits[2], top_hits[0]))]
            rank = enumerate_runs(np.diff(find_run_offsets(top_hits[0])))[1]
            min_scores[top_hits[0, rank == k - 1]] = top_hits[2, rank == k - 1]
            top_hits = top_hits[:, rank < k]
        yield pa.record_batch(
            {
                "item_id": self._item_ids[top_hits[0]],
                "doc_id": top_hits[1].copy(),
                "score": top_hits[2].copy(),
            }
        )

    def _slabs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split batches to bound the memory used by the accumulators and the rare-term score updates."""
        items_per_term = np.diff(self._rare_bounds)
        for batch in batches:
            update_offsets = lengths_to_offsets(
                items_per_term[batch["terms"].flatten().to_numpy()] + 1
            )
            cells_per_doc = np.diff(
                update_offsets[lengths_to_offsets(list_lengths(batch["terms"]))]
            )
            for rows in slice_by_weight(
                cells_per_doc + self._plan.n_nodes + self._plan.n_items, _CELLS_PER_SLAB
            ):
                yield batch[rows]

    def _scores(self, batch: pa.RecordBatch) -> np.ndarray:
        doc_idx = enumerate_runs(list_lengths(batch["terms"]))[0]
        term_idx, term_freqs = (
            batch[name].flatten().to_numpy().astype(np.int64)
            for name in ("terms", "counts")
        )
        length_norms = self._ranking.damping(batch["length"].to_numpy(), *self._corpus)
        impacts = self._ranking.impacts(
            self._weights[term_idx], term_freqs, length_norms[doc_idx]
        )
        leaf_idx = self._leaf[term_idx]
        leaf_impacts = np.zeros((self._plan.n_terms, len(batch)), np.int64)
        leaf_impacts[leaf_idx[leaf_idx >= 0], doc_idx[leaf_idx >= 0]] = impacts[
            leaf_idx >= 0
        ]
        scores = self._plan.evaluate(leaf_impacts)
        starts = self._rare_bounds[term_idx]
        posting_idx, item_offset = enumerate_runs(
            self._rare_bounds[term_idx + 1] - starts
        )
        flat_idx = (
            self._rare_items[starts[posting_idx] + item_offset] * len(batch)
            + doc_idx[posting_idx]
        )
        np.add.at(scores.reshape(-1), flat_idx, impacts[posting_idx])
        return scores
