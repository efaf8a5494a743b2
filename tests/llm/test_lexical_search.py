"""Test BM25 search against a reference implementation that scores each item-document pair independently."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm.lexical_search import Bm25, search
from postpulse.llm.sharing_plan import SharingPlan
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_doc_ids,
    with_extra_columns,
)
from tests.support import assert_rows

ITEMS_SCHEMA = "item_id LONG, text STRING"


def extract_terms(text):
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def reference_bm25_search(docs, items, k=10, k1=8, b=90):
    term_freqs = {
        doc_id: Counter(extract_terms(text))
        for doc_id, text in docs
        if extract_terms(text)
    }
    n_docs = len(term_freqs)
    n_terms = sum(tf.total() for tf in term_freqs.values())
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    for item_id, text in items:
        query_terms, scores = set(extract_terms(text)), []
        for doc_id, tf in term_freqs.items():
            length_norm = k1 * (100 - b + b * tf.total() * n_docs // n_terms)
            matched_terms = query_terms & tf.keys()
            impacts = (
                idf[term] * (10**9 * tf[term] // (1000 * tf[term] + length_norm))
                for term in matched_terms
            )
            scores.append((-sum(impacts), doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1):
            if score:
                yield item_id, rank, doc_id, -score


def generate_zipf_text(rng, n_words):
    return " ".join(
        f"{rng.choice('wW')}{int(5_000 ** rng.random())}{rng.choice(['', ','])}"
        for _ in range(n_words)
    )


def build_sharing_plan(term_sets, n_terms):
    pairs = np.array(
        [(item, term) for item, terms in enumerate(term_sets) for term in terms],
        np.int64,
    ).reshape(-1, 2)
    return SharingPlan.mine(*pairs.T, len(term_sets), n_terms)


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 24)), max_size=25))
def test_plan_adds_each_item_term_exactly_once(term_sets):
    plan = build_sharing_plan(term_sets, 25)
    sums = plan.evaluate(np.eye(25, dtype=np.int64))
    assert sums.tolist() == [
        [int(term in terms) for term in range(25)] for terms in term_sets
    ]
    assert plan.n_additions <= sum(map(len, term_sets))


def test_shared_term_sets_are_summed_once():
    prompt = set(range(200))
    subjects = [set(range(200 + 30 * n, 230 + 30 * n)) for n in range(4)]
    plan = build_sharing_plan(
        [prompt | subjects[item % 4] | {400 + item} for item in range(100)], 500
    )
    assert plan.n_additions == 199 + 4 * 30 + 2 * 100


@pytest.mark.parametrize(
    ("k", "block_bytes", "ranking"), [(10, 1 << 20, Bm25()), (3, 5_000, Bm25(12, 75))]
)
def test_top_k_results_match_reference(spark, k, block_bytes, ranking):
    rng = random.Random(k)
    duplicates = [generate_zipf_text(rng, 12)] * 150
    long_text = generate_zipf_text(rng, 200_000) + " needle"
    docs = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *duplicates,
            long_text,
            *(generate_zipf_text(rng, rng.randrange(60)) for _ in range(300)),
        ]
    )
    queries = [
        *EDGE_CASE_TEXTS,
        duplicates[0],
        duplicates[0],
        "NEEDLE needle",
        "unknown",
        "ünï ΟΔΟΣ",
        generate_zipf_text(rng, 1_500),
    ]
    items = assign_doc_ids(
        [*queries, *(generate_zipf_text(rng, 15) for _ in range(30))]
    )
    docs_df = with_extra_columns(
        create_documents_df(spark, docs), "item_id", "score", "terms", "length"
    )
    result = search(
        docs_df,
        with_extra_columns(
            create_documents_df(spark, items, ITEMS_SCHEMA), "doc_id", "block"
        ),
        k,
        ranking,
        block_bytes,
    )
    assert result.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(
        result,
        reference_bm25_search(docs, items, k, ranking.k1_tenths, ranking.b_percent),
    )


def test_ties_across_batches_are_broken_by_smallest_doc_id(spark):
    docs = assign_doc_ids([f"common w{i % 7}" for i in range(8_000)] + ["other"] * 100)
    items = [(item_id, f"common w{item_id % 7}") for item_id in range(5_000)]
    result = search(
        create_documents_df(spark, docs),
        create_documents_df(spark, items, ITEMS_SCHEMA),
        4,
    )
    expected = list(reference_bm25_search(docs, items[:7], 4))
    assert_rows(
        result,
        [
            (item_id, *hit[1:])
            for item_id, _ in items
            for hit in expected
            if hit[0] == item_id % 7
        ],
    )


def test_length_normalization_does_not_overflow_on_large_corpus():
    assert Bm25().damping(np.array([10**8]), 10**11, 10**14).tolist() == [
        8 * (10 + 90 * 10**5)
    ]


def test_handles_duplicate_and_null_ids(spark):
    docs = create_documents_df(
        spark, [(1, "a"), (1, "b"), (1, "b"), (None, "b"), (2, "c"), (3, None)]
    )
    items = create_documents_df(
        spark, [(7, "a"), (7, "b c"), (None, "c")], ITEMS_SCHEMA
    )
    assert_rows(
        search(docs, items), reference_bm25_search([(1, "b"), (2, "c")], [(7, "b c")])
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "...")], [(1, None)])]
)
def test_empty_corpus_or_queries_return_no_rows(spark, docs, items):
    assert_rows(
        search(
            create_documents_df(spark, docs),
            create_documents_df(spark, items, ITEMS_SCHEMA),
        ),
        [],
    )
