"""Check pre-tokenization, token counts and BPE against the tokenizers library."""

import json
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postpulse.llm import bpe
from postpulse.llm.pre_tokens import (
    PLAIN_LETTERS,
    PreTokenizer,
    read_tokenizer_definition,
    get_tokenizer_path,
)
from postpulse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from postpulse.llm.token_counts import count_document_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    generate_prose,
    with_extra_columns,
)
from tests.support import assert_rows, create_df, rows

TEXT_FRAGMENTS = [
    *" \n\t\r.,!'-<|>$1aAeéÉ×ßİΣя漢🙂  \u0085́\x1c",
    " ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def path(request) -> str:
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def splitter(path) -> PreTokenizer:
    return PreTokenizer(read_tokenizer_definition(path))


def ids_of(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_with_splitter(splitter: PreTokenizer, texts: list[str]) -> list[list[int]]:
    segments = splitter.split(pa.array(texts, pa.string()))
    return segments.joined(splitter.pieces(segments.distinct)).to_pylist()


def corpus() -> list[tuple]:
    rng = random.Random(4)
    random_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=60)) for _ in range(200)]
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *random_texts,
            generate_prose(rng, 200),
            generate_prose(rng, 40_000),
        ]
    )


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=20
        ).map("".join),
        max_size=4,
    )
)
def test_segmentation_preserves_token_ids(library, splitter, texts):
    assert encode_with_splitter(splitter, texts) == [
        ids_of(library, text) for text in texts
    ]


def test_all_plain_letters_match_reference_tokenizer(library, splitter):
    letters = regex.findall(f"[{PLAIN_LETTERS}]", "".join(map(chr, range(0x500))))
    texts = [f"{letter} a{letter}b {letter}{letter}. {letter}" for letter in letters]
    assert encode_with_splitter(splitter, texts) == [
        ids_of(library, text) for text in texts
    ]


def test_unrecognized_pre_tokenizer_falls_back_to_unsplit_text():
    definition = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    texts = ["one.two\nthree", "four", ""]
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    assert encode_with_splitter(PreTokenizer(json.dumps(definition)), texts) == [
        ids_of(tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("n_common", [0, 40])
def test_token_counts_match_reference_tokenizer(spark, path, library, n_common):
    records = corpus()
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(library, text)))
        for doc_id, text in records
    ]
    assert_rows(
        count_document_tokens(create_documents_df(spark, records), path, n_common),
        expected,
    )


def test_token_counts_handle_edge_case_rows(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    docs = create_documents_df(
        spark, [(1, "a b"), (1, "a b"), (2, "a"), (2, "b c d"), (None, "a"), (3, None)]
    )
    assert_rows(
        count_document_tokens(
            with_extra_columns(docs, "n", "n_tokens", "pre_token"), path
        ),
        [(1, 3, 2), (2, 5, 3), (3, 0, 0)],
    )
    assert rows(count_document_tokens(create_documents_df(spark, []), path)) == []


def test_encoding_and_decoding_match_reference_tokenizer(
    spark, monkeypatch, path, library
):
    monkeypatch.setattr(bpe, "_BYTES_PER_CHUNK", 2_000)
    monkeypatch.setattr(bpe, "_TEXT_BYTES_PER_INDEX", 5_000)
    records, expected = corpus(), []
    for doc_id, text in records:
        ids = ids_of(library, text)
        expected.append(
            (
                doc_id,
                len(ids),
                ids,
                struct.pack(f"<{len(ids)}I", *ids),
                library.decode(ids, skip_special_tokens=False),
            )
        )
    encoded = bpe.encode(
        create_documents_df(spark, records), path, ("ids", "id_bytes", "decoded")
    )
    assert_rows(encoded, expected)
    assert_rows(
        bpe.decode(encoded.select("doc_id", "ids"), path),
        [(row[0], row[-1]) for row in expected],
    )


def test_byte_level_encoding_round_trip(spark):
    records = corpus()
    path = get_tokenizer_path(BYTE_TOKENIZER)
    decoded = bpe.decode(bpe.encode(create_documents_df(spark, records), path), path)
    assert_rows(
        decoded.select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in records],
    )


def test_encoding_preserves_edge_case_rows(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    encoded = bpe.encode(
        with_extra_columns(
            create_documents_df(spark, [(None, "a"), (1, None), (2, "a"), (2, "a")]),
            "ids",
        ),
        path,
    )
    assert encoded.columns == [
        "doc_id",
        "a.b",
        "row",
        "count",
        "key",
        "n_tokens",
        "ids",
    ]
    assert_rows(
        encoded.select("doc_id", "ids"), [(None, [64]), (1, []), (2, [64]), (2, [64])]
    )
    assert rows(bpe.encode(create_documents_df(spark, []), path)) == []


def test_decoding_skips_invalid_token_ids(spark):
    ids_df = create_df(
        spark,
        [(1, None), (2, [64, None, -1, 99_999, 65]), (3, [127])],
        "doc_id LONG, ids ARRAY<INT>",
    )
    assert_rows(
        bpe.decode(ids_df, get_tokenizer_path(BYTE_TOKENIZER)),
        [(1, ""), (2, "ab"), (3, "�")],
    )
