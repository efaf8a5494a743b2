"""Check each query on sample data against SQL, the tokenizers library, a reference implementation or held-out labels."""

import hashlib
import struct
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from postpulse.llm import queries, queries_sql
from postpulse.llm.pre_tokens import get_tokenizer_path
from tests.llm.support import split_words
from tests.llm.test_quality_rules import compute_base_metrics
from tests.llm.test_token_files import expected_rows
from tests.support import assert_rows, rows

SQL_EQUIVALENTS = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.repeated_passages: queries_sql.WORDS_LEFT_BY_REPEATS,
    queries.page_verdicts: queries_sql.PAGE_VERDICTS,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.benchmark_matches: queries_sql.BENCHMARK_MATCHES,
}


def read_column(sample_dir: str, column: str, table: str = "documents") -> dict:
    """Read one column of a sample table into a dict keyed by `doc_id`."""
    return dict(
        zip(
            *pq.read_table(f"{sample_dir}/{table}.parquet", columns=["doc_id", column])
            .to_pydict()
            .values()
        )
    )


def encode_sample_documents(
    sample_dir: str, tokenizer_name: str
) -> tuple[Tokenizer, dict[int, list[int]]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    texts = read_column(sample_dir, "text")
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    return tokenizer, {
        doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)
    }


@pytest.mark.parametrize("query", SQL_EQUIVALENTS, ids=lambda query: query.__name__)
def test_query_matches_sql_equivalent(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "embeddings", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(SQL_EQUIVALENTS[query])
        result = query(spark, sample_dir)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


def test_token_counts(spark, sample_dir):
    texts, (_, ids_by_doc) = read_column(sample_dir, "text"), encode_sample_documents(
        sample_dir, queries.BYTE_TOKENIZER
    )
    expected = [
        (doc_id, len((texts[doc_id] or "").encode()), len(ids), len(ids) > 1024)
        for doc_id, ids in ids_by_doc.items()
    ]
    assert_rows(queries.document_token_counts(spark, sample_dir), expected)


def test_encoding_and_decoding(spark, sample_dir):
    tokenizer, ids_by_doc = encode_sample_documents(sample_dir, queries.WORD_TOKENIZER)
    expected = []
    for doc_id, ids in ids_by_doc.items():
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows(queries.encoded_documents(spark, sample_dir), expected)


def test_token_files(spark, sample_dir):
    expected = expected_rows(
        read_column(sample_dir, "text").items(), queries.END_OF_DOCUMENT_ID
    )
    assert_rows(
        queries.token_file_contents(spark, sample_dir), [row[:-1] for row in expected]
    )


def test_quality_rules_agree_with_labels(spark, sample_dir):
    quality_rows = rows(queries.document_quality(spark, sample_dir))
    labels = read_column(sample_dir, "quality", "labels")
    expected = [
        (doc_id, *compute_base_metrics(text))
        for doc_id, text in read_column(sample_dir, "text").items()
    ]
    assert_rows([row[:7] for row in quality_rows], expected)
    confusion_matrix = Counter(
        (labels.get(doc_id), kept)
        for doc_id, *_, base_failed, kept, _, _ in quality_rows
        if not base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]
    )


def test_toxicity_predictions_agree_with_held_out_labels(spark, sample_dir):
    scored = rows(queries.toxicity_scores(spark, sample_dir))
    labels = read_column(sample_dir, "toxic", "labels")
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id in read_column(sample_dir, "text")
    ]
    assert_rows([row[:2] for row in scored], expected_split)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in scored
    )
    confusion_matrix = Counter(
        (labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in scored
        if held_out
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )


def test_source_mix_meets_targets(spark, sample_dir):
    plan = rows(queries.source_mix(spark, sample_dir))
    sources = read_column(sample_dir, "source")
    sampled_by_source = Counter()
    word_counts = [
        (doc_id, len(split_words(text)))
        for doc_id, text in read_column(sample_dir, "text").items()
    ]
    assert_rows([row[:2] for row in plan], word_counts)
    targets = {sources[doc_id]: target for doc_id, _, _, target, _ in plan}
    for doc_id, n_words, _, _, n_sampled in plan:
        assert 0 <= n_sampled <= 3 * n_words
        sampled_by_source[sources[doc_id]] += n_sampled
    assert sum(targets.values()) == pytest.approx(
        sum(n_words for _, n_words in word_counts)
    )
    assert sampled_by_source == pytest.approx(targets, rel=0.001, abs=5)


def test_packed_pieces_cover_every_token_once_with_little_padding(spark, sample_dir):
    ids_by_doc = {
        doc_id: [*ids, 2]
        for doc_id, ids in encode_sample_documents(sample_dir, queries.WORD_TOKENIZER)[
            1
        ].items()
    }
    pieces = rows(queries.packed_pieces(spark, sample_dir))
    packed_by_doc = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in sorted(pieces):
        assert (start, doc_tokens) == (packed_by_doc[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            struct.pack(f"<{length}I", *ids_by_doc[doc_id][start : start + length])
        )
        packed_by_doc[doc_id] += length
    for sequence_id, offset, length in sorted(
        (*piece[-2:], piece[2]) for piece in pieces
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert packed_by_doc == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(
        sequence_lengths.values()
    ) <= 4_096 and sequence_lengths.total() >= 0.99 * 4_096 * len(sequence_lengths)
