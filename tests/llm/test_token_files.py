import math
import os
import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from postpulse.llm import encoder, token_files
from postpulse.llm.elias_fano import EliasFano
from postpulse.llm.pre_tokens import get_tokenizer_path
from postpulse.llm.queries import WORD_TOKENIZER
from postpulse.llm.token_files import ShardReader, read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_prose,
    with_extra_columns,
)
from tests.support import assert_rows, rows


def expected_rows(records, end_id):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    ids_by_doc = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for doc_id, text in sorted(records)
    }
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    return [
        (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)), ids)
        for (doc_id, ids), offset in zip(ids_by_doc.items(), offsets)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.integers(-(2**63), 2**63 - 1) | st.integers(0, 50), min_size=1, max_size=600
    ).map(sorted)
)
def test_elias_fano_round_trip(values):
    serialized = EliasFano.of(np.array(values)).to_bytes()
    sequence, end_offset = EliasFano.from_bytes(b"??" + serialized, 2)
    assert end_offset == len(serialized) + 2
    assert sequence.at(np.arange(len(values))).tolist() == values
    assert sequence.at([len(values) // 2]).tolist() == [values[len(values) // 2]]


def test_elias_fano_has_near_optimal_size_and_supports_random_access():
    boundaries = np.cumsum(np.random.default_rng(0).integers(1, 2_000, 50_000))
    sequence = EliasFano.of(boundaries)
    assert 8 * len(sequence.to_bytes()) / len(boundaries) < math.log2(1_000) + 2.5
    for index in (0, 255, 256, 257, 30_000, 49_999):
        assert sequence.at([index])[0] == boundaries[index]
    with pytest.raises(IndexError):
        sequence.at([50_000])


@pytest.mark.parametrize("end_id, bytes_per_id", [(2, 2), (70_000, 4)])
def test_shards_match_reference_tokenizer_in_document_order(
    spark, monkeypatch, tmp_path, end_id, bytes_per_id
):
    monkeypatch.setattr(encoder, "_CACHED_PRE_TOKENS", 300)
    rng = random.Random(5)
    output_dir = str(tmp_path / "token files")
    records = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            generate_prose(rng, 40_000),
            *(generate_prose(rng, rng.randrange(60)) for _ in range(400)),
        ]
    )
    write_token_files(
        create_documents_df(spark, records),
        output_dir,
        get_tokenizer_path(WORD_TOKENIZER),
        end_id,
        tokens_per_shard=5_000,
    )
    expected = expected_rows(records, end_id)
    assert_rows(read_token_files(spark, output_dir), expected)

    shard_names = [
        row["name"]
        for row in spark.read.parquet(f"{output_dir}/manifest")
        .orderBy("start")
        .collect()
    ]
    assert len(shard_names) > 3
    stored_ids = np.concatenate(
        [
            np.fromfile(f"{output_dir}/{name}.ids", f"<u{bytes_per_id}")
            for name in shard_names
        ]
    )
    assert stored_ids.tolist() == [token for row in expected for token in row[-1]]
    assert (
        ShardReader(output_dir, shard_names[0]).ids_of(expected[1][0]).tolist()
        == expected[1][-1]
    )
    with pytest.raises(KeyError):
        ShardReader(output_dir, shard_names[0]).ids_of(expected[-1][0])


def test_worker_crash_after_shard_write_does_not_duplicate_documents(
    spark, monkeypatch, tmp_path
):
    write_shards = token_files._write_shards

    def crash_on_first_attempt(*args):
        for entry in write_shards(*args):
            yield entry
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)

    monkeypatch.setattr(token_files, "_write_shards", crash_on_first_attempt)
    records = assign_doc_ids(
        [generate_prose(random.Random(seed), 20) for seed in range(30)]
    )
    write_token_files(
        create_documents_df(spark, records),
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER),
        2,
        tokens_per_shard=300,
    )
    assert_rows(read_token_files(spark, str(tmp_path)), expected_rows(records, 2))


def test_handles_edge_case_rows_and_rejects_existing_output(spark, tmp_path):
    docs = with_extra_columns(
        create_documents_df(
            spark, [(2, "a"), (2, "a"), (1, "a"), (1, "b"), (None, "c"), (3, None)]
        ),
        "start",
        "name",
    )
    write_token_files(docs, str(tmp_path), get_tokenizer_path(WORD_TOKENIZER), 2)
    assert_rows(
        read_token_files(spark, str(tmp_path)),
        expected_rows([(1, "b"), (2, "a"), (3, None)], 2),
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), get_tokenizer_path(WORD_TOKENIZER), 2)


def test_empty_input_writes_no_shards(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []),
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    assert rows(read_token_files(spark, str(tmp_path))) == []
