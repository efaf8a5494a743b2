"""Test packing against the published Sum-of-Squares algorithm and by a round trip with the tokenizers library."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postpulse.llm.packing import (
    PackingConfig,
    SumOfSquaresPacker,
    plan_sequence_layout,
    pack_documents,
)
from postpulse.llm.pre_tokens import get_tokenizer_path
from postpulse.llm.queries import WORD_TOKENIZER
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_prose,
    with_extra_columns,
)
from tests.support import rows

PACKING = PackingConfig(window=48, end_id=2, pad_id=7, text_bytes_per_packer=9_000)


def pack_and_collect(docs, packing=PACKING, output="ids"):
    return sorted(
        rows(pack_documents(docs, get_tokenizer_path(WORD_TOKENIZER), packing, output)),
        key=lambda row: row[0],
    )


def unpack_sequences(sequences, packing=PACKING):
    """Validate the packed sequences and reconstruct each document's token IDs."""
    pieces_by_doc = defaultdict(list)
    assert len({sequence_id for sequence_id, *_ in sequences}) == len(sequences)
    for _, n_tokens, pieces, ids in sequences:
        assert 0 < n_tokens <= packing.window and set(ids[n_tokens:]) <= {
            packing.pad_id
        }
        assert len(ids) == (n_tokens if n_tokens.bit_count() == 1 else packing.window)
        end = 0
        for piece in pieces:
            assert piece["offset"] == end and piece["length"] > 0
            end += piece["length"]
            pieces_by_doc[piece["doc_id"]].append(
                (piece["start"], piece["doc_tokens"], ids[piece["offset"] : end])
            )
        assert end == n_tokens
    ids_by_doc = defaultdict(list)
    for doc_id, pieces in pieces_by_doc.items():
        for start, _, ids in sorted(pieces):
            assert start == len(ids_by_doc[doc_id])
            ids_by_doc[doc_id] += ids
        assert {doc_tokens for _, doc_tokens, _ in pieces} == {len(ids_by_doc[doc_id])}
    return ids_by_doc


def encode_records(records):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in records
    }


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimizes_sum_of_squares(sizes):
    def sum_of_squares(bin_loads):
        return sum(
            count**2 for load, count in Counter(bin_loads).items() if 0 < load < 12
        )

    packer = SumOfSquaresPacker(12)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        costs = {
            bin_id: (
                sum_of_squares(
                    [*bin_loads[:bin_id], load + size, *bin_loads[bin_id + 1 :]]
                ),
                -load,
            )
            for bin_id, load in enumerate(bin_loads)
            if load + size <= 12
        }
        selected_bin = packer.place(size)
        assert costs[selected_bin] == min(costs.values())
        bin_loads[selected_bin] += size


def test_without_padding_limit_packs_densely_and_splits_only_oversized_documents():
    lengths = np.random.default_rng(0).lognormal(6.5, 1.0, 20_000).astype(np.int64) + 1
    sequence, document, _, length = plan_sequence_layout(lengths, 4_096, max_padding=1)
    assert (np.bincount(document) == -(-lengths // 4_096)).all()
    assert np.bincount(
        sequence, length
    ).max() == 4_096 and lengths.sum() > 0.995 * 4_096 * (sequence.max() + 1)


@pytest.mark.parametrize(
    ("max_padding", "n_windows"), [(1, 1_000), (0.1, 613), (0, 513)]
)
def test_documents_just_over_half_a_window_are_split_only_to_meet_padding_limit(
    max_padding, n_windows
):
    sequence, document, _, length = plan_sequence_layout(
        np.full(1_000, 2_100), 4_096, max_padding
    )
    assert (
        sequence.max() + 1 == n_windows and np.bincount(sequence, length).max() <= 4_096
    )
    assert set(np.bincount(document, length)) == {2_100}


@pytest.mark.parametrize(
    "packing",
    [PACKING, replace(PACKING, window=1), replace(PACKING, window=64, max_padding=1)],
)
def test_packing_round_trips_every_document(spark, packing):
    rng = random.Random(1)
    duplicates = [generate_prose(rng, 9)] * 60
    long_text = generate_prose(rng, 30_000 // (1 if packing.window > 1 else 100))
    records = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *duplicates,
            long_text,
            *(generate_prose(rng, rng.randrange(30)) for _ in range(120)),
        ]
    )
    docs = with_extra_columns(
        create_documents_df(spark, records), "packer", "pieces", "ids", "sequence_id"
    )
    assert unpack_sequences(pack_and_collect(docs, packing), packing) == encode_records(
        records
    )


def test_result_depends_on_seed_but_not_on_partitioning(spark):
    rng = random.Random(2)
    records = assign_doc_ids(
        [generate_prose(rng, rng.randrange(20)) for _ in range(200)]
    )
    sequences = pack_and_collect(create_documents_df(spark, records))
    as_bytes = pack_and_collect(
        create_documents_df(spark, records[::-1]).repartition(7), output="id_bytes"
    )
    assert [
        (*row[:-1], np.frombuffer(row[-1], "<u4").tolist()) for row in as_bytes
    ] == sequences
    assert (
        pack_and_collect(create_documents_df(spark, records), replace(PACKING, seed=1))
        != sequences
    )


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    docs = create_documents_df(
        spark, [(1, "a"), (1, "b c"), (1, "b c"), (None, "lost"), (2, None)]
    )
    assert unpack_sequences(pack_and_collect(docs)) == encode_records(
        [(1, "b c"), (2, "")]
    )
    assert pack_and_collect(create_documents_df(spark, [])) == []


@pytest.mark.parametrize(
    "changes", [{"window": 0}, {"max_padding": -1}, {"pad_id": 1 << 31}]
)
def test_rejects_invalid_config(changes):
    with pytest.raises(ValueError):
        replace(PACKING, **changes)
