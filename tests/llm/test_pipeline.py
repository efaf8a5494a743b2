import random

import pytest

import corpus_pipeline
from postpulse.session import materialize
from tests.llm.support import (
    FULL_DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_extra_columns,
)
from tests.support import assert_rows, rows


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(13)
    texts = [generate_prose(rng, 204) for _ in range(24)]
    passage = generate_prose(rng, 60)
    texts[1] = texts[0].upper()
    texts[2] = texts[0] + " One more."
    texts[5], texts[6] = f"{texts[5]}\n{passage}", f"{texts[6]}\n{passage}"
    texts[7] = passage
    texts[8] = generate_prose(rng, 20_004)
    records = [
        (doc_id, text, "en", ("a", "b", None)[doc_id % 3], len(text))
        for doc_id, text in enumerate(texts)
    ]
    records[9] = (9, texts[9], None, None, None)
    edge_cases = [
        (100 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS[:5])
    ]
    docs = create_documents_df(
        spark,
        [
            *records,
            records[3],
            (None, generate_prose(rng, 100), "en", "a", 1),
            *edge_cases,
        ],
        FULL_DOCUMENTS_SCHEMA,
    )
    docs = with_extra_columns(
        docs, "n_words", "component_id", "kept", "others", "taken"
    )
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
        results[name] = [row[:5] for row in rows(docs)]
        assert name == "bpe" or docs.dtypes == input_dtypes

    assert {row[0] for row in results["quality_rules"]} == {None, *range(24)} - {1}
    assert_rows(
        results["jaccard_join"], [row for row in records if row[0] not in (1, 2)]
    )
    deduplicated_text = texts[6].removesuffix(f"\n{passage}")
    assert_rows(
        results["substring_dedup"],
        [
            (6, deduplicated_text, "en", "a", len(deduplicated_text)),
            *(row for row in records if row[0] not in (1, 2, 6, 7)),
        ],
    )
    assert set(results["source_mix"]) <= set(results["substring_dedup"])
    assert [row[0] for row in results["source_mix"]].count(0) == 3
    assert sorted(row[0] for row in results["bpe"]) == sorted(
        row[0] for row in results["source_mix"]
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:3]])
def test_deduplication_preserves_null_and_blank_texts(spark, stage):
    records = [
        (1, None, None, None, None),
        (2, None, "en", "a", 0),
        (3, "", "en", "a", 0),
        (4, " \n", "en", "a", 2),
    ]
    assert_rows(
        stage(spark, create_documents_df(spark, records, FULL_DOCUMENTS_SCHEMA), ""),
        records,
    )


def test_mixing_and_encoding_handle_unfiltered_input(spark):
    texts = [None, "", " ", "word " * 50_000]
    records = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(texts), (3, texts[3]), (None, "word")]
    ]
    docs = with_extra_columns(
        create_documents_df(spark, records, FULL_DOCUMENTS_SCHEMA),
        "taken",
        "ids",
        "n_tokens",
    )
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.dtypes == docs.dtypes and [row[:5] for row in rows(mixed)] == [
        records[3]
    ]
    encoded = corpus_pipeline.encode_texts(spark, docs, "").selectExpr(
        "doc_id", "size(ids)"
    )
    assert_rows(encoded, [(0, 0), (1, 0), (2, 0), (3, 50_000), (3, 50_000), (None, 1)])


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, [], FULL_DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
        and rows(result) == []
    )
