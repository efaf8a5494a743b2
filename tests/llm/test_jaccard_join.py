import math
import random
import string
from itertools import combinations

import pytest

from postpulse.llm import buckets
from postpulse.llm.components import connected_components
from postpulse.llm.corpus import workspace
from postpulse.llm.jaccard_join import jaccard_join
from postpulse.llm.skip_index import candidate_pairs
from postpulse.session import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
    assign_doc_ids,
    with_extra_columns,
    split_words,
)
from tests.support import assert_rows, create_df, rows

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_duplicate_groups(records, width=5, min_percent=75):
    shingles = {}
    for doc_id, text in records:
        words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, min(len(words), 1)))
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    n_links = dict.fromkeys(shingles, 0)
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= min_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            n_links[a] += 1
            n_links[b] += 1
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), n_links[doc_id])
        for doc_id in shingles
    ]


def make_near_duplicate_corpus():
    """Build near-duplicates of varying similarity, exact duplicates, sliding windows, and texts sharing a passage."""
    rng = random.Random(1)
    texts = [generate_words(rng, rng.randrange(1, 60)) for _ in range(30)]
    for length, n_copies, vocab_size in (
        (90, 150, 3),
        (200, 40, 100_000),
        (40, 20, 5),
        (12, 6, 2),
    ):
        original = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(6), vocab_size)
            for _ in range(n_copies)
        ]
    texts += [texts[40]] * 5 + [texts[3]] * 2
    chain = generate_words(rng, 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 9)]
    passage = generate_words(rng, 60)
    affixes = [generate_words(rng, n) for n in range(0, 30, 2)]
    texts += (
        [passage + affix for affix in affixes]
        + [affix + passage for affix in affixes]
        + affixes
    )
    long_text = generate_words(rng, 30_000)
    texts += [long_text, apply_random_edits(rng, long_text, 200)]
    return assign_doc_ids(
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["ONE", "É a", "é a", "a " * 5, "a " * 9, "a a"]
    )


@pytest.mark.parametrize(
    "width, min_percent, sets_per_tile", [(5, 75, 16), (2, 50, 512)]
)
def test_groups_and_link_counts_match_brute_force(
    spark, monkeypatch, width, min_percent, sets_per_tile
):
    monkeypatch.setattr(buckets, "MIN_HOT_COUNT", 20)
    records = make_near_duplicate_corpus()
    result = jaccard_join(
        create_documents_df(spark, records),
        width,
        min_percent,
        sets_per_tile=sets_per_tile,
    )
    assert result.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert_rows(result, brute_force_duplicate_groups(records, width, min_percent))


def test_shared_passages_yield_few_candidates_without_false_negatives(
    spark, monkeypatch
):
    rng, candidate_counts = random.Random(2), []

    def spy_candidate_pairs(*args):
        pairs = materialize(candidate_pairs(*args))
        candidate_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(
        "postpulse.llm.jaccard_join.candidate_pairs", spy_candidate_pairs
    )
    passages = [" ".join(generate_words(rng, 50)) for _ in range(24)]
    samples = [rng.sample(passages, 6) for _ in range(560)]
    records = assign_doc_ids(
        [
            " ".join(parts)
            for parts in samples + [rng.sample(parts, 6) for parts in samples[:40]]
        ]
    )
    assert_rows(
        jaccard_join(create_documents_df(spark, records)),
        brute_force_duplicate_groups(records),
    )
    assert candidate_counts[0] < math.comb(len(records), 2) / 100


def test_groups_match_brute_force_without_link_counts_when_hot_shingles_exceed_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(buckets, "MIN_HOT_COUNT", 20)
    monkeypatch.setattr(buckets, "MAX_HOT_HASHES", 5)
    records = make_near_duplicate_corpus()
    assert_rows(
        jaccard_join(create_documents_df(spark, records), count_links=False),
        [row[:3] for row in brute_force_duplicate_groups(records)],
    )


def test_threshold_is_inclusive_and_nulls_and_duplicate_ids_are_handled(spark):
    records = [
        (1, "a b c d e f g"),
        (2, "A b c d e f g h"),
        (3, "a b c d e f"),
        (None, "a b c d e f g"),
        (4, "x"),
        (4, "y"),
    ]
    docs = with_extra_columns(
        create_documents_df(
            spark, [*records, (5, "y"), (5, "y"), (6, None), (7, None)]
        ),
        "size",
        "n_links",
        "anchor",
    )
    expected = [
        (1, 3, 1, 1),
        (2, 4, 1, 1),
        (3, 2, 3, 0),
        (4, 1, 4, 1),
        (5, 1, 4, 1),
        (6, 0, 6, 0),
        (7, 0, 7, 0),
    ]
    assert_rows(jaccard_join(docs), expected)


def test_empty_input_returns_no_rows(spark):
    assert rows(jaccard_join(create_documents_df(spark, []))) == []


def test_index_filters_by_position_and_splits_long_posting_lists_without_losing_pairs(
    spark,
):
    # All sets share the same ten shingles, so a pair matches if and only if its sizes sum to at most 23.
    sizes = {anchor: 10 + anchor % 4 for anchor in range(24)}
    shingle_sets = create_df(
        spark,
        [(anchor, size, list(range(10))) for anchor, size in sizes.items()],
        "anchor LONG, size LONG, shingles ARRAY<LONG>",
    )
    expected = [(a, b) for a, b in combinations(sizes, 2) if sizes[a] + sizes[b] <= 23]
    assert_rows(candidate_pairs(shingle_sets, 75), expected)
    assert_rows(candidate_pairs(shingle_sets, 75, entries_per_share=5), expected)


def test_components_merge_across_partitions(spark):
    nodes = random.Random(0).sample(range(1000), 200)
    edges = [
        *zip(nodes[:149], nodes[1:150]),
        *((5000, node) for node in nodes[150:]),
        (7000, 7000),
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with workspace(spark) as save:
            actual = rows(
                connected_components(
                    create_df(spark, edges, "a LONG, b LONG").repartition(8), save
                )
            )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = nodes[:150], [*nodes[150:], 5000]
    assert_rows(
        actual,
        [
            (node, min(group))
            for group in groups
            for node in group
            if node != min(group)
        ],
    )
