"""Check spelling variant grouping against a brute-force reference that compares all word pairs."""

import os
import random
from itertools import permutations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.llm import spelling_variants
from postpulse.llm.part_enum import PartEnum
from postpulse.llm.spelling_variants import group_spelling_variants, extract_words
from postpulse.session import materialize
from tests.llm.support import create_documents_df, with_extra_columns
from tests.support import assert_rows, create_df

SCHEMES = [PartEnum(), PartEnum(2, 3), PartEnum(3, 1)]


def is_within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if left == right or len(longer) > len(shorter) + 1:
        return False
    prefix_length = len(os.path.commonprefix([left, right]))
    return (
        longer[prefix_length + 1 :]
        == shorter[prefix_length + (len(shorter) == len(longer)) :]
    )


def reference_variants(counts, find_neighbours=None):
    """Yield the expected rows for the given word counts. `find_neighbours` defaults to an all-pairs comparison."""
    vocab = {
        word: n for word, n in counts.items() if word and len(word) >= 7 and n >= 2
    }
    find_neighbours = find_neighbours or (
        lambda word, candidates: [
            other for other in candidates if is_within_one_edit(word, other)
        ]
    )
    neighbours = {word: find_neighbours(word, vocab) for word in vocab}
    top_neighbour = {
        word: min(candidates, key=lambda other: (-vocab[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    forms = {
        word: form
        for word, form in top_neighbour.items()
        if vocab[form] >= 10 * vocab[word]
    }
    for word, n in vocab.items():
        root = word
        while root in forms:
            root = forms[root]
        yield word, forms.get(word), root, n, len(neighbours[word]), vocab.get(
            forms.get(word)
        )


def create_occurrences_df(spark, counts):
    counts_df = create_df(spark, counts.items(), "word STRING, n INT").repartition(3)
    return counts_df.select(F.explode(F.array_repeat("word", "n")).alias("word"))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.text("abcé🙂", max_size=12),
    st.integers(0, 12),
    st.sampled_from("abzé"),
    st.sampled_from(SCHEMES),
)
def test_words_within_one_edit_share_a_signature(word, position, letter, scheme):
    variants = [
        word,
        word[:position] + letter + word[position + 1 :],
        word[:position] + letter + word[position:],
        word[::-1],
    ]
    original, replaced, inserted, anagram = scheme.signatures(pa.array(variants))
    assert (
        (original == replaced).any()
        and (original == inserted)[scheme.enough_for(1)].any()
        and (original == anagram).all()
    )


def test_signatures_of_unrelated_words_rarely_collide():
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=10)) for _ in range(2_000)
    ]
    signatures = PartEnum().signatures(pa.array(words))
    assert (signatures[:1_000] == signatures[1_000:]).any(axis=1).mean() < 0.01


@pytest.mark.parametrize(
    ("scheme", "max_group"), [(SCHEMES[0], 32), (SCHEMES[1], 10**6), (SCHEMES[2], 1)]
)
def test_variants_match_brute_force_on_dense_vocabulary(spark, scheme, max_group):
    rng = random.Random(max_group)
    words = ["".join(rng.choices("aabé", k=rng.randrange(6, 10))) for _ in range(900)]
    words += ["".join(letters) + "xyz" for letters in permutations("st🙂pq")] + [
        "z" * n for n in range(5, 12)
    ]
    counts = {
        word: rng.choice([1, 2, 2, 3, 20, 20, 30, 200, 300]) for word in words
    } | {None: 5, "": 5}
    result = group_spelling_variants(
        with_extra_columns(create_occurrences_df(spark, counts), "n", "form"),
        scheme=scheme,
        max_group=max_group,
    )
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert_rows(result, reference_variants(counts))


def test_tie_breaking_frequency_ratio_and_transitive_roots(spark):
    counts = {
        "aaaaaaa": 2,
        "aaaaaab": 20,
        "aaaaabb": 200,
        "aaaabbb": 2_000,
        "aaaabbbb": 20_000,
    }
    counts |= {
        "tiedword": 2,
        "tiedwordé": 20,
        "ziedword": 20,
        "closely": 2,
        "clasely": 19,
    }
    result = (
        group_spelling_variants(create_occurrences_df(spark, counts))
        .filter("n = 2")
        .select("word", "form", "root")
    )
    expected = [
        ("aaaaaaa", "aaaaaab", "aaaabbbb"),
        ("tiedword", *["tiedwordé"] * 2),
        ("closely", None, "closely"),
    ]
    assert_rows(result, expected)


def test_very_long_words_are_compared_without_truncation(spark):
    word = "".join(random.Random(1).choices("abcdef", k=12_000))
    counts = {
        word: 20,
        word[:-1]: 2,
        word[:7_000] + "z" + word[7_001:]: 2,
        word[::-1]: 2,
        "zz" + word[2:]: 2,
    }
    assert_rows(
        group_spelling_variants(create_occurrences_df(spark, counts)),
        reference_variants(counts),
    )


def test_splits_oversized_groups_of_anagrams_with_common_prefix(spark):
    words = create_df(
        spark,
        [("beginning" + "".join(suffix), 2) for suffix in permutations("abcdefg")],
        "word STRING, n LONG",
    )
    blocking_keys = spelling_variants._build_blocking_keys(
        words, PartEnum(), materialize
    )
    group_sizes = (
        spelling_variants._split_oversized_groups(blocking_keys, 32, materialize)
        .groupBy("key")
        .count()
    )
    assert group_sizes.agg(F.max("count")).first()[0] <= 32


def test_handles_empty_and_single_word_input(spark):
    assert_rows(
        group_spelling_variants(extract_words(create_documents_df(spark, []))), []
    )
    assert_rows(
        group_spelling_variants(create_occurrences_df(spark, {"solitary": 2})),
        [("solitary", None, "solitary", 2, 0, None)],
    )


def test_extract_words_returns_letter_sequences(spark):
    records = [
        (1, "ÉCOLE's a×b x1yz Ājc"),
        (2, None),
        (3, ""),
        (None, "no id"),
        *[(4, "x " * 100_000 + "end")] * 2,
    ]
    result = extract_words(
        with_extra_columns(create_documents_df(spark, records), "word"), min_length=2
    )
    expected = [
        (1, "École"),
        (1, "a×b"),
        (1, "yz"),
        (1, "jc"),
        (None, "no"),
        (None, "id"),
        (4, "end"),
        (4, "end"),
    ]
    assert_rows(result, expected)
