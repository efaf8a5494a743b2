import math
import random
import re
from collections import Counter

import pytest
import regex

from postpulse.llm.languages import CHARACTER_CLASSES, LANGUAGE_REFERENCES
from postpulse.llm.quality_rules import (
    METRIC_COLUMNS,
    fit_references,
    add_quality_metrics,
    filter_by_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    assign_doc_ids,
    generate_prose,
    with_extra_columns,
    split_words,
)
from tests.support import assert_rows, get_physical_plan, rows


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    metrics = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *metrics,
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def jensen_shannon(p, q):
    return math.sqrt(
        sum(x * math.log2(2 * x / (a + b)) for a, b in zip(p, q) for x in (a, b) if x)
        / 2
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(8)
    random_texts = [
        "".join(
            rng.choices(["a ", "b ", "\n", "#|é "], [9, 9, 1, 1], k=rng.randrange(150))
        )
        for _ in range(150)
    ]
    words = generate_words(rng, 30_000)
    boundary_cases = [
        "a " * 8,
        "a " * 9,
        " ".join(words[:12] * 2 + words[12:68]),
        " ".join(words + words[100:120]),
    ]
    records = assign_doc_ids([*EDGE_CASE_TEXTS, *random_texts, *boundary_cases])
    metrics_df = add_quality_metrics(create_documents_df(spark, records)).select(
        "doc_id", *METRIC_COLUMNS[:6]
    )
    assert_rows(
        metrics_df, [(doc_id, *compute_base_metrics(text)) for doc_id, text in records]
    )


def test_distances_match_jensen_shannon_formula(spark):
    text = generate_prose(random.Random(9), 300, "fr") + " 42 € « Été »\n"
    class_counts = [
        len(regex.findall(f"[{char_class}]", text))
        for char_class in CHARACTER_CLASSES.values()
    ]
    character_shares = [
        count / len(text) for count in [*class_counts, len(text) - sum(class_counts)]
    ]
    word_counts = Counter(word.lower().rstrip(".") for word in split_words(text))
    word_distances = []
    for reference in LANGUAGE_REFERENCES.values():
        doc_shares = [
            word_counts[word] / word_counts.total() for word in reference.word_shares
        ]
        ref_shares = list(reference.word_shares.values())
        word_distances.append(
            jensen_shannon(
                [*doc_shares, 1 - sum(doc_shares)], [*ref_shares, 1 - sum(ref_shares)]
            )
        )
    expected = min(
        jensen_shannon(character_shares, reference.character_shares)
        for reference in LANGUAGE_REFERENCES.values()
    ), min(word_distances)
    assert rows(
        add_quality_metrics(create_documents_df(spark, [(1, text)])).select(
            "character_distance", "word_distance"
        )
    ) == [pytest.approx(expected)]


def test_filter_keeps_prose_regardless_of_language_tag_and_drops_junk(spark):
    rng = random.Random(10)
    prose = [
        generate_prose(rng, n_words, language)
        for language in LANGUAGE_REFERENCES
        for n_words in (20, 55, 90, 400, 5_000)
    ]
    words = generate_prose(rng, 300).split()
    # Synthetic junk: all caps, symbols, a navigation menu, numbers, word salad, a repeated sentence, and a fragment.
    junk = [
        " ".join(words).upper(),
        "$$$ ".join(words),
        " | ".join(words),
        " ".join(map(str, range(300))),
    ]
    junk += [
        " ".join(word for word in generate_prose(rng, 900).split() if len(word) > 4),
        " ".join(words[:12] * 9),
        " ".join(words[:19]),
    ]
    docs = create_documents_df(
        spark,
        [(doc_id, text, "de") for doc_id, text in enumerate(prose + junk)],
        "doc_id LONG, text STRING, lang STRING",
    )
    assert sorted(row[0] for row in rows(filter_by_quality(docs))) == list(
        range(len(prose))
    )


def test_language_without_reference_falls_back_to_character_distance(spark):
    latin = "abcdefghijklmnopqrstuvwxyz"
    cyrillic = "абвгдежзийклмнопрстуфхцчшщ"
    text = generate_prose(random.Random(14), 400).translate(
        str.maketrans(latin + latin.upper(), cyrillic + cyrillic.upper())
    )
    kept_by_tag = {
        "ru": True,
        "RU-ru": True,
        "en": False,
        "EN": False,
        "en-US": False,
        " en_GB": False,
        None: False,
    }
    docs = create_documents_df(
        spark,
        [(1, text, tag) for tag in kept_by_tag],
        "doc_id LONG, text STRING, lang STRING",
    )
    assert_rows(add_quality_metrics(docs).select("lang", "kept"), kept_by_tag.items())


def test_edge_case_rows_pass_through_and_plan_has_no_python_udf_or_shuffle(spark):
    text = generate_prose(random.Random(11), 100)
    docs = with_extra_columns(
        create_documents_df(spark, [(None, text), (1, text), (1, text), (2, None)]),
        "kept",
        "words",
        "original",
    )
    assert_rows(filter_by_quality(docs), [row for row in rows(docs) if row[1]])
    assert add_quality_metrics(docs).columns == [
        *(name for name in docs.columns if name != "kept"),
        *METRIC_COLUMNS,
    ]
    assert rows(add_quality_metrics(create_documents_df(spark, []))) == []
    plan = get_physical_plan(
        filter_by_quality(spark.range(0, 64, 1, 64).selectExpr("string(id) AS text"))
    )
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("regexp_extract_all") == 1
    )


def test_fitted_references_match_brute_force_counts(spark):
    rng = random.Random(15)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_prose(rng, 70)] * 2,
        generate_prose(rng, 20_000),
    ]
    records = [(None, text, rng.choice(["en", "EN-us"])) for text in texts]
    records += [
        (1, "b a. C, 7", "nl"),
        (2, "12 34", "fi"),
        (3, None, "sv"),
        (4, "not asked", "de"),
        (5, "none", None),
    ]
    docs = with_extra_columns(
        create_documents_df(spark, records, "doc_id LONG, text STRING, lang STRING"),
        "language",
        "marks",
    )
    fitted = fit_references(docs, ["EN", "nl", "fi", "sv"], n_common=2)
    full_text = "".join(filter(None, texts))
    words = [word for text in texts for word in split_words(text)]
    class_counts = [
        len(regex.findall(f"[{char_class}]", full_text))
        for char_class in CHARACTER_CLASSES.values()
    ]
    top_words = Counter(word.lower().removesuffix(".") for word in words).most_common(2)
    assert fitted.keys() == {"en", "nl"} and fitted["nl"].word_shares == {
        "a": 0.25,
        "b": 0.25,
    }
    assert fitted["en"].word_shares == {word: n / len(words) for word, n in top_words}
    assert fitted["en"].character_shares == tuple(
        n / len(full_text) for n in [*class_counts, len(full_text) - sum(class_counts)]
    )
    assert fit_references(docs.limit(0), ["en"]) == {}


def test_fitted_reference_filters_word_salad_in_new_language(spark):
    rng = random.Random(16)
    latin = "abcdefghijklmnopqrstuvwxyz"
    cyrillic = "абвгдежзийклмнопрстуфхцчшщ"
    to_cyrillic = str.maketrans(latin + latin.upper(), cyrillic + cyrillic.upper())
    word_salad = " ".join(
        word for word in generate_prose(rng, 900).split() if len(word) > 4
    )
    texts = [
        word_salad,
        *(generate_prose(rng, n_words) for n_words in (60, 400, 3_000, *[500] * 20)),
    ]
    records = [
        (doc_id, text.translate(to_cyrillic), "ru") for doc_id, text in enumerate(texts)
    ]
    docs = create_documents_df(spark, records, "doc_id LONG, text STRING, lang STRING")
    held_out = docs.filter("doc_id < 4")
    fitted = fit_references(docs.filter("doc_id >= 4"), ["ru"])
    assert filter_by_quality(held_out).count() == 4
    assert_rows(
        filter_by_quality(held_out, references=LANGUAGE_REFERENCES | fitted).select(
            "doc_id"
        ),
        [(1,), (2,), (3,)],
    )
