import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from postpulse.llm import toxicity
from postpulse.llm.toxicity import FtrlParams, ToxicityModel, train
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    assign_doc_ids,
    with_extra_columns,
)
from tests.support import assert_rows, create_df, rows

LABELS_SCHEMA = "doc_id LONG, toxic INT"

# Made-up words that stand in for insults.
INSULTS = ["grobble", "snarfle", "blurgh", "wumple"]


def generate_labelled_texts(n_docs: int, toxic_phrase, clean_phrase=lambda rng: []):
    """Generate synthetic (doc_id, text, toxic) records in which every fifth text is toxic."""
    rng, records = random.Random(6), []
    for doc_id in range(n_docs):
        words = generate_words(rng, rng.randrange(10, 120), 3_000)
        position = rng.randrange(10)
        words[position:position] = (
            toxic_phrase(rng) if doc_id % 5 == 0 else clean_phrase(rng)
        )
        records.append((doc_id, " ".join(words), int(doc_id % 5 == 0)))
    return records


def train_and_evaluate(spark, records, **options):
    docs = create_documents_df(spark, [record[:2] for record in records])
    model = train(
        docs,
        create_df(
            spark,
            [(doc_id, toxic) for doc_id, _, toxic in records if doc_id % 3],
            LABELS_SCHEMA,
        ),
        **options,
    )
    scores = dict(rows(model.score(docs)))
    return model, np.mean(
        [
            (scores[doc_id] >= 0.7) == toxic
            for doc_id, _, toxic in records
            if doc_id % 3 == 0
        ]
    )


def reference_ftrl(examples, params):
    """Return the non-zero weights from per-coordinate FTRL as described in the paper, without feature screening."""
    feature_sets = [
        set(toxicity._extract_features(pa.array([text]))[1].tolist())
        for text, _ in examples
    ]
    feature_labels = [
        (i, toxic)
        for features, (_, toxic) in zip(feature_sets, examples)
        for i in features
    ]
    counts = [
        Counter(i for i, toxic in feature_labels if toxic == label) for label in (0, 1)
    ]
    totals = [count.total() + 1 for count in counts]
    scale = {toxicity._BIAS: 1.0}
    z = defaultdict(float)
    n = defaultdict(float)
    for i in counts[0] | counts[1]:
        clean, toxic = (
            max(c[i] - 1, 0) * sum(totals) / total + params.smoothing
            for c, total in zip(counts, totals)
        )
        scale[i] = abs(math.log(toxic / clean))

    def compute_weight(i):
        thresholded = math.copysign(max(abs(z[i]) - params.l1, 0), -z[i])
        return thresholded / (
            (params.beta + math.sqrt(n[i])) / params.alpha + params.l2
        )

    for _ in range(params.epochs):
        for features, (_, toxic) in zip(feature_sets, examples):
            x = {
                i: scale[i] * (0.25 if i >> 21 == 1 else 1)
                for i in [*features, toxicity._BIAS]
            }
            w = {i: compute_weight(i) for i in x}
            error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - toxic
            for i in x:
                gradient = error * x[i] * (params.toxic_weight if toxic else 1)
                z[i] += (
                    gradient
                    - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i]))
                    / params.alpha
                    * w[i]
                )
                n[i] += gradient**2
    return {i: compute_weight(i) * scale[i] for i in z if compute_weight(i)}


def test_weights_match_reference_ftrl_despite_unmatched_labels(spark):
    records = generate_labelled_texts(300, lambda rng: rng.sample(INSULTS, 2))
    params = FtrlParams(dropout=0, epochs=3, l2=0.5)
    records[5] = (5, f"{records[5][1]} " * 3_000 + "last", 1)
    docs = create_documents_df(spark, [record[:2] for record in records])
    labels = create_df(
        spark, [(doc_id, toxic) for doc_id, _, toxic in records], LABELS_SCHEMA
    )
    model = train(
        docs, labels.union(spark.range(300, 200_000).selectExpr("id", "0")), 300, params
    )
    ordered_examples = [
        records[doc_id][1:]
        for _, doc_id in sorted(rows(docs.selectExpr("xxhash64(doc_id, 2)", "doc_id")))
    ]
    expected = reference_ftrl(ordered_examples, params)
    assert len(expected) > len(INSULTS)
    assert dict(
        zip(model.coordinates.tolist(), model.weights.tolist())
    ) == pytest.approx(expected, rel=1e-5)


def test_multiple_learners_produce_accurate_sparse_model(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_TEXT_BYTES_PER_LEARNER", 150_000)
    records = generate_labelled_texts(
        1_500, lambda rng: [f"{word.upper()}!" for word in rng.sample(INSULTS, 2)]
    )
    model, accuracy = train_and_evaluate(spark, records)
    assert accuracy >= 0.98
    assert len(model.weights) < 1_500


@pytest.mark.parametrize(
    "bytes_per_learner", [12 << 20, 27_500], ids=["one learner", "fourteen"]
)
def test_learns_rare_insults(spark, monkeypatch, bytes_per_learner):
    monkeypatch.setattr(toxicity, "_TEXT_BYTES_PER_LEARNER", bytes_per_learner)
    # Each synthetic insult appears in about ten training examples.
    rare_insults = [f"insult{i}" for i in range(60)]
    _, accuracy = train_and_evaluate(
        spark, generate_labelled_texts(1_500, lambda rng: rng.sample(rare_insults, 3))
    )
    assert accuracy >= 0.98


@pytest.mark.parametrize("gap", [0, 1])
def test_bigrams_and_skip_grams_capture_word_order(spark, gap):
    def make_phrase_generator(first, second):
        return lambda rng: [first, *generate_words(rng, gap, 3_000), second]

    _, accuracy = train_and_evaluate(
        spark,
        generate_labelled_texts(
            1_500,
            make_phrase_generator("you", "wumple"),
            make_phrase_generator("wumple", "you"),
        ),
    )
    assert accuracy >= 0.95


def test_respects_max_examples_and_reloaded_model_gives_same_scores(spark):
    records = generate_labelled_texts(300, lambda rng: INSULTS)
    model, _ = train_and_evaluate(spark, records)
    # A single training example has one label, so all learned weights have the same sign.
    assert (
        len(
            set(
                np.sign(
                    train_and_evaluate(
                        spark, records, max_examples=1, learner=FtrlParams(l1=0.1)
                    )[0].weights
                )
            )
        )
        == 1
    )
    assert len(set(np.sign(model.weights))) == 2
    docs = create_documents_df(
        spark,
        assign_doc_ids([*EDGE_CASE_TEXTS, "clean " * 200_000 + " ".join(INSULTS)]),
    )
    scores = rows(model.score(docs))
    assert_rows(ToxicityModel.from_table(model.to_table(spark)).score(docs), scores)
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and sum(score >= 0.7 for _, score in scores) == 1
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_extra_columns(
        create_documents_df(spark, [(1, None), (2, ""), (2, ""), (None, "a")]),
        "score",
        "toxic",
        "learner",
    )
    invalid_labels = create_df(spark, [(1, None), (None, 1), (9, 1)], LABELS_SCHEMA)
    scored = train(docs, invalid_labels).score(docs)
    assert scored.columns == [
        "doc_id",
        "a.b",
        "row",
        "count",
        "key",
        "toxic",
        "learner",
        "score",
    ]
    assert_rows(
        scored.select("doc_id", "score"), [(1, 0.5), (2, 0.5), (2, 0.5), (None, 0.5)]
    )
    assert (
        len(
            train(
                docs, create_df(spark, [(1, 0), (1, 1), (2, 1)], LABELS_SCHEMA)
            ).weights
        )
        <= 1
    )
    empty_docs = create_documents_df(spark, [])
    assert (
        rows(train(empty_docs, create_df(spark, [], LABELS_SCHEMA)).score(empty_docs))
        == []
    )
