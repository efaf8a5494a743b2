"""Extract themes as short lists of co-occurring words that span multiple sender topics.

Word association is scored with normalised pointwise mutual information (NPMI; Bouma, GSCL 2009): 1 if two words always
co-occur, 0 if they are independent and -1 if they never co-occur. Words are linked to their top neighbours and
clustered by label propagation. Each cluster's word list is then scored on all posts and truncated until its mean
pairwise NPMI meets the coherence threshold.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.ratios import (
    label_counts,
    label_percentages,
    sum_label_counts,
    zero_fill,
)
from postpulse.functions.text import distinct_tokens
from postpulse.learning.themes import extract_content_words
from postpulse.operators.lookup import WordLookup
from postpulse.operators.ordering import top_k_per_group
from postpulse.schema import require_columns
from postpulse.session import materialize, scratch_tables

SaveFn = Callable[[DataFrame], DataFrame]

# Pair each word with only this many following words, so the pair count grows linearly with post length.
_COOCCURRENCE_WINDOW = 8

_MIN_TEXTS = 5
_MIN_COOCCURRENCES = 3
_MIN_LOG_LIKELIHOOD_RATIO = 10

_N_SEED_NEIGHBOURS = 3
_N_VOTING_NEIGHBOURS = 10
_N_PASSES = 3


def find_coherent_themes(
    posts: DataFrame,
    n_themes: int = 70,
    min_words: int = 5,
    max_words: int = 15,
    min_coherence: float = 0.4,
) -> DataFrame:
    """Return the `n_themes` largest themes, numbered from 1, with their `words`, post count and label percentages.

    Words are ordered by descending frequency, and each belongs to at most one theme. A post matches a theme if it
    contains at least two of the theme's words, so it may match several themes or none. Each theme has a mean pairwise
    NPMI of at least `min_coherence`, and no topic accounts for more than half of its posts. Texts are deduplicated for
    clustering, but duplicates count towards the theme metrics. The result is deterministic.
    """
    require_columns(posts, "text", "topic", "sentiment")
    if not 2 <= min_words <= max_words:
        raise ValueError(
            "a theme needs at least two words, and min_words must not exceed max_words"
        )
    with scratch_tables(posts.sparkSession) as save:
        token_cols = extract_content_words().alias("content"), distinct_tokens().alias(
            "words"
        )
        tokenized = save(posts.select(*token_cols, "topic", "sentiment"))
        clusters = _propagate_labels(
            save(_find_top_neighbours(tokenized, min_coherence, save))
        )
        theme_words = save(
            top_k_per_group(
                clusters, "theme", [F.desc("n_texts"), F.col("word")], max_words
            )
        )
        patterns = save(_count_word_patterns(tokenized, theme_words))
        coherent = _compute_coherence(patterns, tokenized.count()).filter(
            F.col("coherence") >= min_coherence
        )
        max_lengths = (
            coherent.filter(F.col("length") >= min_words)
            .groupBy("theme")
            .agg(F.max("length").alias("length"))
        )

        sorted_words = F.sort_array(F.collect_list(F.struct("position", "word")))[
            "word"
        ]
        word_lists = (
            theme_words.groupBy("theme")
            .agg(sorted_words.alias("words"))
            .join(max_lengths, "theme")
        )
        matched = patterns.join(word_lists, "theme").filter(
            F.get("places", 1) <= F.col("length")
        )
        per_topic = matched.groupBy(
            F.slice("words", 1, "length").alias("words"), "topic"
        ).agg(*sum_label_counts())
        themes = per_topic.groupBy("words").agg(
            *sum_label_counts(), _spans_topics("n_posts").alias("spans")
        )
        by_size = [F.desc("n_posts"), F.col("words")]
        top_themes = themes.filter("spans").orderBy(*by_size).limit(n_themes)
        theme_id = F.row_number().over(Window.orderBy(*by_size)).alias("theme")
        return materialize(
            top_themes.select(theme_id, "words", "n_posts", *label_percentages())
        )


def _spans_topics(count_col: str) -> Column:
    """Return an aggregate over per-topic counts that is true if no topic exceeds half of the total."""
    return 2 * zero_fill(
        F.max(F.when(F.col("topic").isNotNull(), F.col(count_col)))
    ) <= F.sum(count_col)


def _npmi(count_a: Column, count_b: Column, count_ab: Column, total: int) -> Column:
    return F.coalesce(
        F.try_divide(
            F.log(count_a / total * count_b / count_ab), F.log(count_ab / total)
        ),
        F.lit(1.0),
    )


def _find_top_neighbours(
    tokenized: DataFrame, min_npmi: float, save: SaveFn
) -> DataFrame:
    """Return edges from each cross-topic `word` (`own`) to its top neighbours (`other`), weighted by `strength`."""
    texts = save(tokenized.select("content").distinct())
    topic_counts = (
        tokenized.select("topic", F.explode("content").alias("word"))
        .groupBy("word", "topic")
        .count()
    )
    cross_topic_words = (
        topic_counts.groupBy("word")
        .agg(_spans_topics("count").alias("spans"))
        .filter("spans")
    )
    doc_freqs = (
        texts.select(F.explode("content").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n_texts"))
    )
    vocabulary = doc_freqs.filter(F.col("n_texts") >= _MIN_TEXTS).join(
        cross_topic_words, "word", "left_semi"
    )
    in_vocab = WordLookup(
        save(vocabulary.withColumn("spelling", F.col("word")))
    ).with_columns(
        texts,
        F.col("content"),
        lambda entries: F.struct(F.array_compact(entries).alias("content")),
    )
    tokens = in_vocab.select("content", F.posexplode("content").alias("place", "own"))
    pairs = tokens.select(
        "own",
        F.explode(F.slice("content", F.col("place") + 2, _COOCCURRENCE_WINDOW)).alias(
            "other"
        ),
    )
    pair_counts = pairs.groupBy(
        F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")
    ).count()

    n_texts = max(texts.count(), 1)
    count_a = F.col("a.n_texts")
    count_b = F.col("b.n_texts")
    observed = F.col("count")
    expected = count_a / n_texts * count_b
    npmi = _npmi(count_a, count_b, observed, n_texts)
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    is_significant = (observed >= _MIN_COOCCURRENCES) & (
        log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO
    )
    significant_pairs = pair_counts.filter(is_significant & (npmi >= min_npmi))
    directions = (
        F.struct(F.col(src).alias("own"), F.col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    )
    # Scale the weights to integers so that vote totals do not depend on floating-point summation order.
    edges = significant_pairs.select(
        F.inline(F.array(*directions)), F.floor(npmi * 1_000_000).alias("strength")
    )
    by_strength = [F.desc("strength"), F.col("other")]
    return top_k_per_group(
        edges.withColumn("word", F.col("own.spelling")),
        "word",
        by_strength,
        _N_VOTING_NEIGHBOURS,
    )


def _propagate_labels(edges: DataFrame) -> DataFrame:
    """Assign each `word` a `theme` by weighted label propagation.

    A word's initial label is the most frequent word among itself and its top neighbours.
    """
    seed = F.greatest(
        "own", F.max(F.when(F.col("position") <= _N_SEED_NEIGHBOURS, F.col("other")))
    )
    labels = edges.groupBy("own").agg(seed["spelling"].alias("theme"))
    for _ in range(_N_PASSES):
        neighbour_labels = edges.join(labels.toDF("other", "theme"), "other")
        votes = neighbour_labels.groupBy("own", "theme").agg(
            F.sum("strength").alias("votes")
        )
        labels = votes.groupBy("own").agg(
            F.max(F.struct("votes", "theme"))["theme"].alias("theme")
        )
    return labels.select("theme", F.col("own.spelling").alias("word"), "own.n_texts")


def _count_word_patterns(tokenized: DataFrame, theme_words: DataFrame) -> DataFrame:
    """Count labels by `theme`, `topic` and `places`, the sorted positions of a post's words in the theme's list."""
    matches = WordLookup(theme_words.select("word", "theme", "position")).with_columns(
        tokenized,
        F.col("words"),
        lambda entries: F.struct(F.array_compact(entries).alias("held")),
    )
    by_theme = matches.withColumn("theme", F.explode(F.array_distinct("held.theme")))
    positions = F.sort_array(
        F.filter("held", lambda entry: entry["theme"] == F.col("theme"))["position"]
    )
    return by_theme.groupBy("theme", "topic", positions.alias("places")).agg(
        *label_counts()
    )


def _compute_coherence(patterns: DataFrame, n_posts: int) -> DataFrame:
    """Compute the mean pairwise NPMI of the first `length` words, for each `theme` and `length`."""
    pairs = patterns.withColumn("length", F.explode("places")).withColumn(
        "partner", F.explode("places")
    )
    pair_counts = pairs.groupBy("theme", "length", "partner").agg(
        F.sum("n_posts").alias("both")
    )
    length = F.col("length")
    partner = F.col("partner")
    n_ab = F.col("both")
    # A word's self-pair counts every post that contains it, so its maximum pair count is its document frequency.
    n_a, n_b = (
        F.max(n_ab).over(Window.partitionBy("theme", position))
        for position in (length, partner)
    )
    # Shift scores by 1 so that pairs that never co-occur (NPMI of -1, and no row) contribute 0 to the sum.
    scored = pair_counts.withColumn(
        "lift", F.when(partner < length, _npmi(n_a, n_b, n_ab, max(n_posts, 1)) + 1)
    )
    cum_sum = zero_fill(
        F.sum("lift").over(Window.partitionBy("theme").orderBy("length"))
    )
    return scored.select(
        "theme",
        "length",
        (F.try_divide(2 * cum_sum, length * (length - 1)) - 1).alias("coherence"),
    )
