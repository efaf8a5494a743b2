import math

import numpy as np
import pytest

from postpulse.llm.pivot_table import PivotTable
from postpulse.llm.top_k import CellIndex, quantize_vectors, search_top_k
from tests.llm.support import with_extra_columns
from tests.support import assert_rows, create_df, rows

EMBEDDINGS_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"


def brute_force_top_k(records, k):
    vectors = {
        vec_id: [math.floor(64 * x) for x in embedding] for vec_id, embedding in records
    }
    expected = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 5 == 0):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return expected


def search(embeddings, k, **options):
    vectors = quantize_vectors(embeddings)
    return search_top_k(vectors.filter("vec_id % 5 = 0"), vectors, k, **options)


@pytest.mark.parametrize("width, spread", [(3, 1), (64, 0.1), (4, 1e6)])
def test_results_match_brute_force_with_many_ties(spark, width, spread):
    vectors = np.random.default_rng(width).normal(0, spread, (1_500, width))
    vectors[::3] = vectors[0]
    vectors[1] = 0
    records = list(enumerate(vectors.tolist(), -100))
    result = search(
        create_df(spark, records, EMBEDDINGS_SCHEMA),
        20,
        candidates_per_block=800,
        queries_per_block=120,
    )
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(result, brute_force_top_k(records, 20))


def test_pivots_prune_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(0, 30, (16, 32))[np.arange(8_000) % 16]
        + rng.normal(0, 1, (8_000, 32))
    ).astype(np.int64)
    distances = np.linalg.norm(vectors - vectors[:16, None], axis=2).astype(np.float32)
    table = PivotTable(np.arange(8_000), vectors, np.arange(16), distances)
    for query_id, (_, ids, scores) in enumerate(
        table.search(np.arange(50), vectors[:50], 10)
    ):
        assert (
            scores.tolist()
            == sorted(np.delete(vectors @ vectors[query_id], query_id), reverse=True)[
                :10
            ]
        )
    assert table.n_scored < 0.2 * 50 * 8_000


def test_handles_edge_case_rows(spark):
    valid = [
        (0, [1.0, -0.01]),
        (1, [0.5]),
        (2, []),
        (3, [2.0, 1.0, 9.0]),
        (5, [0.0, 0.0]),
        (13, [0.0, 0.0, 1e30]),
    ]
    invalid = [
        (10, None),
        (11, [1.0, None]),
        (15, [math.nan]),
        (12, [-math.inf]),
        (None, [1.0]),
    ]
    embeddings = create_df(
        spark, [*valid, *invalid, valid[0], (3, [1.0])], EMBEDDINGS_SCHEMA
    )
    assert_rows(
        search(with_extra_columns(embeddings, "vector", "block", "score"), 20),
        brute_force_top_k(valid, 20),
    )


@pytest.mark.parametrize("records", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_other_candidates(spark, records):
    assert rows(search(create_df(spark, records, EMBEDDINGS_SCHEMA), 20)) == []


def test_routing_prunes_most_cells_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(1)
    original_routed = CellIndex.routed
    scan_ratios = []

    def spy_on_routing(index, queries):
        routes = original_routed(index, queries)
        scan_ratios.append(
            sum(index.n_blocks[cell] for (cell,) in rows(routes.select("cell")))
            / index.n_blocks.sum()
        )
        return routes

    monkeypatch.setattr(CellIndex, "routed", spy_on_routing)
    vectors = rng.normal(0, 1, (20, 24))[rng.integers(20, size=2_000)] + rng.normal(
        0, 0.03, (2_000, 24)
    )
    records = list(enumerate(vectors.tolist()))
    result = search(
        create_df(spark, records, EMBEDDINGS_SCHEMA),
        10,
        candidates_per_block=90,
        queries_per_block=15,
    )
    assert_rows(result, brute_force_top_k(records, 10))
    assert sum(scan_ratios) < 0.2 * len(records) / 5


def test_supports_large_norm_vectors_and_raises_only_if_top_k_score_overflows(spark):
    records = [
        (0, [1.0, 0.0, 1.0]),
        (1, [4e7, 0.0]),
        (2, [1.0, 1e30]),
        (3, [1e30, 0.0, -1e30]),
        (4, [-1e30]),
    ]
    assert_rows(
        search(create_df(spark, records, EMBEDDINGS_SCHEMA), 3),
        brute_force_top_k(records, 3),
    )
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        search(create_df(spark, records, EMBEDDINGS_SCHEMA), 4)
    with pytest.raises(OverflowError):
        list(
            PivotTable(
                np.array([1]), np.array([[1e30]]), np.array([0]), np.zeros(1)
            ).search([0], np.ones((1, 1)), 1)
        )
