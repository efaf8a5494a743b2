import random

import pytest

from postpulse.llm import buckets
from postpulse.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
    assign_doc_ids,
    with_extra_columns,
    split_words,
)
from tests.support import assert_rows, rows


def find_removed_positions(records, width):
    seen, removed = set(), {}
    for doc_id, text in sorted(records):
        words, removed[doc_id] = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed[doc_id].update(range(start, start + width))
            seen.add(window)
    return removed


def make_repetitive_corpus():
    rng = random.Random(2)
    passage = generate_words(rng, 55)
    original = generate_words(rng, 120)
    long_text = generate_words(rng, 70_000)
    texts = [
        generate_words(rng, rng.randrange(40))
        + passage[rng.randrange(10) :]
        + generate_words(rng, 5)
        for _ in range(60)
    ]
    texts += [apply_random_edits(rng, original, rng.randrange(4), 3) for _ in range(40)]
    texts += [
        ["same"] * 300,
        ["a", "b", "c"] * 40,
        passage * 3,
        passage[:19],
        passage[:20],
        generate_words(rng, 400, 2),
    ]
    texts += [long_text, apply_random_edits(rng, long_text, 20)]
    return assign_doc_ids(
        [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
    )


@pytest.mark.parametrize("width", [20, 3])
def test_deduplicated_text_matches_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(buckets, "MIN_HOT_COUNT", 30)
    records = make_repetitive_corpus()
    removed = find_removed_positions(records, width)
    expected = []
    for doc_id, text in records:
        deduplicated = " ".join(
            word
            for position, word in enumerate(split_words(text))
            if position not in removed[doc_id]
        )
        expected.append(
            (
                doc_id,
                None if text is None else deduplicated,
                len(split_words(text)),
                len(removed[doc_id]),
            )
        )
    assert_rows(
        remove_repeated_spans(
            create_documents_df(spark, records), width, keep_spacing=False
        ),
        expected,
    )


def test_hash_collisions_do_not_affect_results(spark):
    records = make_repetitive_corpus()
    words = {doc_id: split_words(text) for doc_id, text in records}
    repeated_positions = {doc_id: set() for doc_id in words}
    for doc_id, start, length, source_id, source_start in rows(
        find_repeated_spans(create_documents_df(spark, records), hash_bits=12)
    ):
        assert (source_id, source_start) < (doc_id, start)
        assert (
            words[doc_id][start : start + length]
            == words[source_id][source_start : source_start + length]
        )
        repeated_positions[doc_id].update(range(start, start + length))
    assert repeated_positions == find_removed_positions(records, 20)


def test_repeated_passage_is_one_span_despite_partial_overlaps(spark):
    passage = generate_words(random.Random(3), 100)
    records = [
        (1, " ".join(["x", *passage])),
        (2, " ".join([*passage, "y"])),
        (3, " ".join(["z", "z", *passage[30:60]])),
    ]
    assert_rows(
        find_repeated_spans(create_documents_df(spark, records)),
        [(2, 0, 100, 1, 1), (3, 2, 30, 1, 31)],
    )


def test_preserves_whitespace_and_extra_columns_and_handles_edge_case_rows(spark):
    records = [
        (1, " a b  c\n"),
        (2, "x\ta b c\n\ny "),
        (3, "a b c"),
        (3, "a b c"),
        (4, None),
        (5, ""),
        (None, "a b c"),
        (6, "é"),
    ]
    result = remove_repeated_spans(
        with_extra_columns(create_documents_df(spark, records), "spans", "n_removed"),
        width=3,
    )
    assert result.columns == [
        "doc_id",
        "text",
        "a.b",
        "row",
        "count",
        "key",
        "spans",
        "n_words",
        "n_removed",
    ]
    expected = [
        (1, " a b  c\n", 3, 0),
        (2, "x\n\ny ", 5, 3),
        (3, "", 3, 3),
        (4, None, 0, 0),
        (5, "", 0, 0),
        (6, "é", 1, 0),
    ]
    assert_rows(result, [(*row[:2], *["clutter"] * 5, *row[2:]) for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_repeated_spans(create_documents_df(spark, []))) == []
