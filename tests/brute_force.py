"""Pure Python reference implementations for verifying Spark results on small inputs."""

import math
from collections import Counter

import regex

from postpulse.schema import NEGATIVE, NEUTRAL, POSITIVE


def split_words(text: str | None) -> list[str]:
    return regex.findall(r"\p{L}+", (text or "").lower().replace("n't", " not"))


def score_words(
    text: str | None, lexicon: dict[str, int], modifiers: dict[str, str]
) -> list[tuple[str, float]]:
    words = split_words(text)
    modifier_kinds = [None, None, *(modifiers.get(word) for word in words)]
    scores = []
    for word, lag2_kind, lag1_kind in zip(words, modifier_kinds, modifier_kinds[1:]):
        intensified = lag1_kind == "intensifier"
        negated = (lag2_kind if intensified else lag1_kind) == "negator"
        if word in lexicon:
            scores.append(
                (
                    word,
                    lexicon[word]
                    * (1.5 if intensified else 1.0)
                    * (-0.5 if negated else 1.0),
                )
            )
    return scores


def polarity(
    text: str | None, lexicon: dict[str, int], modifiers: dict[str, str]
) -> tuple[int, float, str]:
    scores = [score for _, score in score_words(text, lexicon, modifiers)]
    mean = sum(scores) / (100 * len(scores)) if scores else 0.0
    return (
        len(scores),
        max(-1.0, min(1.0, mean)),
        POSITIVE if mean > 0 else NEGATIVE if mean < 0 else NEUTRAL,
    )


def compute_word_weights(
    posts: list[tuple[str, str]], min_posts: int
) -> list[tuple[str, int, int]]:
    """Return each frequent word's post count and weight: 40 times its log-odds ratio, smoothed by five pseudocounts."""
    label_counts = Counter(sentiment for _, sentiment in posts)
    positive_prior = (label_counts[POSITIVE] + 1) / (
        label_counts[POSITIVE] + label_counts[NEGATIVE] + 2
    )
    counts = Counter(
        (word, sentiment)
        for text, sentiment in posts
        for word in set(split_words(text))
    )
    weights = []
    for word, n_posts in Counter(word for word, _ in counts.elements()).items():
        odds = (counts[word, POSITIVE] + 5 * positive_prior) / (
            counts[word, NEGATIVE] + 5 * (1 - positive_prior)
        )
        weight = round(40 * math.log(odds * (1 - positive_prior) / positive_prior))
        if n_posts >= min_posts:
            weights.append((word, n_posts, max(-100, min(100, weight))))
    return weights


def k_means(
    points: dict[str, tuple], centroids: list[tuple], max_iterations: int
) -> dict[str, int]:
    assignments: dict[str, int] = {}
    for _ in range(max_iterations):
        previous_assignments, assignments = assignments, {}
        for name, point in points.items():
            distances = [
                sum((a - b) ** 2 for a, b in zip(point, centroid))
                for centroid in centroids
            ]
            assignments[name] = next(
                n
                for n, distance in enumerate(distances, 1)
                if distance <= min(distances) + 1e-9
            )
        if assignments == previous_assignments:
            break
        for n in set(assignments.values()):
            members = [
                points[name] for name, cluster in assignments.items() if cluster == n
            ]
            centroids = [
                *centroids[: n - 1],
                tuple(sum(axis) / len(members) for axis in zip(*members)),
                *centroids[n:],
            ]
    return assignments
