"""Count tokens per document without materializing token ids.

BPE tokenizes each pre-token independently, so a document's token count is the sum of frequency times subword
piece count over its distinct pre-tokens. The model runs once per distinct pre-token in the corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import enumerate_runs, iter_text_chunks
from postpulse.llm.corpus import deduplicate_by_key, select_texts, workspace
from postpulse.llm.pre_tokens import PreTokenizer, read_tokenizer_definition
from postpulse.session import materialize

# The product of these two limits caps the size of the broadcast pre-tokens at 8 MB.
N_COMMON = 250_000
_MAX_COMMON_BYTES = 32

_BYTES_PER_CHUNK = 2 << 20
_DISTINCT_PER_FLUSH = 700_000


def count_document_tokens(
    docs: DataFrame, tokenizer_path: str, n_common: int = N_COMMON
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens`, using `tokenizer.json` without adding special tokens.

    To avoid skew when joining frequencies to piece counts, up to `n_common` of the most frequent pre-tokens (the
    hot keys) are broadcast and joined map-side. The rest use a shuffle join.

    Null text is treated as empty: 0 bytes and 0 tokens. Each occurrence of an added token counts as one token.
    Texts are never truncated. Rows with a null `doc_id` are dropped, duplicate ids keep the maximum text, and
    other columns are ignored. Empty input returns an empty DataFrame.
    """
    sc = docs.sparkSession.sparkContext
    definition = sc.broadcast(read_tokenizer_definition(tokenizer_path))
    corpus = select_texts(deduplicate_by_key(docs.select("doc_id", "text")))
    with workspace(docs.sparkSession) as save:
        pre_token_counts = (
            corpus.mapInArrow(
                partial(_count_pre_tokens, definition), "pre_token BINARY, n LONG"
            )
            .groupBy("pre_token")
            .agg(F.sum("n").alias("n"))
        )
        piece_counts = save(
            pre_token_counts.mapInArrow(
                partial(_count_pieces, definition),
                "pre_token BINARY, n LONG, n_pieces LONG",
            )
        )
        common = sc.broadcast(_get_most_frequent_pre_tokens(piece_counts, n_common))
        schema = "doc_id LONG, n_bytes LONG, pre_token BINARY, n LONG"
        frequencies = save(
            corpus.mapInArrow(
                partial(_compute_document_frequencies, definition, common), schema
            )
        )
        rare_df = frequencies.filter(F.col("pre_token").isNotNull()).join(
            piece_counts.drop("n").hint("shuffle_hash"), "pre_token"
        )
        subtotals = frequencies.filter(F.col("pre_token").isNull()).select(
            "doc_id", "n_bytes", "n"
        )
        subtotals = subtotals.union(
            rare_df.select("doc_id", F.lit(0), F.col("n") * F.col("n_pieces"))
        )
        return materialize(
            subtotals.groupBy("doc_id").agg(
                F.sum("n_bytes").alias("n_bytes"), F.sum("n").alias("n_tokens")
            )
        )


def _get_most_frequent_pre_tokens(piece_counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` of the most frequent short pre-tokens, using a histogram to avoid a single-task sort."""
    short_df = piece_counts.filter(
        F.length("pre_token") <= _MAX_COMMON_BYTES
    ).withColumn("grade", F.floor(F.log2("n") * 8))
    histogram = sorted(short_df.groupBy("grade").count().collect(), reverse=True)
    n_bins = int(
        np.searchsorted(np.cumsum([row["count"] for row in histogram]), limit, "right")
    )
    top_bins = [row["grade"] for row in histogram[:n_bins]]
    return (
        short_df.filter(F.col("grade").isin(top_bins))
        .select("pre_token", "n_pieces")
        .toArrow()
        .combine_chunks()
    )


def _count_pre_tokens(
    definition, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = (
            pa.Table.from_batches(partial_counts)
            .group_by("pre_token", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return (
            totals.rename_columns({"n_sum": "n"})
            .select(["pre_token", "n"])
            .to_batches()
        )

    pre_tokenizer, partial_counts = PreTokenizer(definition.value), []
    for chunk in iter_text_chunks(batches, _BYTES_PER_CHUNK):
        pre_tokens = pre_tokenizer.split(chunk["text"])
        counts = np.bincount(pre_tokens.index, minlength=len(pre_tokens.distinct))
        partial_counts.append(
            pa.record_batch({"pre_token": pre_tokens.distinct, "n": counts})
        )
        if sum(map(len, partial_counts)) >= _DISTINCT_PER_FLUSH:
            yield from merge_counts(partial_counts)
            partial_counts = []
    if partial_counts:
        yield from merge_counts(partial_counts)


def _count_pieces(
    definition, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pre_tokenizer = PreTokenizer(definition.value)
    for batch in batches:
        yield batch.append_column(
            "n_pieces", pa.array(pre_tokenizer.piece_counts(batch["pre_token"]))
        )


def _compute_document_frequencies(
    definition, common, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token subtotal for common pre-tokens, plus a frequency row per rare pre-token in it."""
    pre_tokenizer = PreTokenizer(definition.value)
    for chunk in iter_text_chunks(batches, _BYTES_PER_CHUNK):
        pre_tokens = pre_tokenizer.split(chunk["text"])
        common_idx = pc.index_in(
            pre_tokens.distinct, value_set=common.value["pre_token"]
        )
        n_pieces = common.value["n_pieces"].take(common_idx).fill_null(-1).to_numpy()

        n_distinct = max(len(pre_tokens.distinct), 1)
        pair_keys, frequency = np.unique(
            enumerate_runs(np.diff(pre_tokens.text_bounds))[0] * n_distinct
            + pre_tokens.index,
            return_counts=True,
        )
        doc_idx, pre_token_idx = np.divmod(pair_keys, n_distinct)
        is_rare = n_pieces[pre_token_idx] < 0
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                "pre_token": pa.nulls(len(chunk), pa.binary()),
                "n": np.bincount(
                    doc_idx, frequency * n_pieces[pre_token_idx] * ~is_rare, len(chunk)
                ).astype(np.int64),
            }
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx[is_rare]),
                "n_bytes": pa.nulls(int(is_rare.sum()), pa.int64()),
                "pre_token": pre_tokens.distinct.take(pre_token_idx[is_rare]),
                "n": frequency[is_rare],
            }
        )
