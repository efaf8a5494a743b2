"""Discover themes: groups of words that co-occur far more often than the sender-assigned topics explain.

Posts are too short for topic models that infer a mixture per document, so this clusters words instead.
Each word gets an edge to the more frequent word with which it is most significantly associated. The edges
form a forest in which each tree is a theme, named after its root word.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse import english
from postpulse.functions.ratios import (
    label_counts,
    label_percentages,
    percent,
    sum_label_counts,
)
from postpulse.functions.text import tokenize
from postpulse.operators.lookup import SkewSafeJoin, WordLookup, resolve_roots
from postpulse.operators.ordering import top_k_per_group
from postpulse.session import materialize, scratch_tables

# Two words co-occur if they are at most this many positions apart, ignoring function words.
_COOCCURRENCE_WINDOW = 4

# An association must reach this lift over its expected count and be statistically significant:
# a Poisson log-likelihood ratio of 12 occurs by chance about once in a million pairs.
_MIN_LIFT = 4
_MIN_LOG_LIKELIHOOD_RATIO = 12
_MIN_COOCCURRENCES = 3

_URL_OR_MENTION_PATTERN = r"(?i)https?://\S+|@\w+"


def extract_content_words() -> Column:
    """Return the distinct words of `text` in order, excluding URLs, mentions and stop words."""
    stop_words = sorted(
        {*english.FUNCTION_WORDS.split(), *english.NEGATORS, *english.INTENSIFIERS}
    )
    words = F.array_distinct(
        tokenize(F.regexp_replace("text", _URL_OR_MENTION_PATTERN, " "))
    )
    return F.filter(words, lambda word: ~word.isin(stop_words))


def describe_themes(
    posts: DataFrame, min_words: int = 3, n_top_words: int = 10
) -> DataFrame:
    """Return the top `words`, post count and label percentages for each `theme` of at least `min_words` words.

    A post is assigned to the theme of its most frequent theme word; posts with none are grouped under a
    null theme. `main_topic_pct` is the percentage of a theme's posts that belong to its `main_topic`.
    """
    with scratch_tables(posts.sparkSession) as save:
        # Tokenize each text once, and deduplicate so that a repeated text counts only once per topic.
        texts = save(
            posts.groupBy(extract_content_words().alias("words"), "topic").agg(
                *label_counts()
            )
        )
        theme_words = save(_assign_words_to_themes(texts, min_words, save))
        texts_with_theme = WordLookup(
            theme_words.select("word", "n_texts", "theme")
        ).with_columns(
            texts,
            F.col("words"),
            lambda entries: F.struct(F.array_max(entries)["theme"].alias("theme")),
        )
        theme_topic_counts = texts_with_theme.groupBy("theme", "topic").agg(
            *sum_label_counts()
        )
        main_topic = F.max(
            F.when(F.col("topic").isNotNull(), F.struct("n_posts", "topic"))
        )
        themes = theme_topic_counts.groupBy("theme").agg(
            *sum_label_counts(), main_topic.alias("main")
        )

        top_words = top_k_per_group(
            theme_words, "theme", [F.desc("n_texts"), F.col("word")], n_top_words
        )
        sorted_words = F.sort_array(F.collect_list(F.struct("position", "word")))[
            "word"
        ]
        word_lists = top_words.groupBy("theme").agg(
            F.array_join(sorted_words, " ").alias("words")
        )
        summary = themes.join(word_lists, "theme", "left").select(
            "theme",
            "words",
            "n_posts",
            *label_percentages(),
            F.col("main.topic").alias("main_topic"),
            percent("main.n_posts", "n_posts").alias("main_topic_pct"),
        )
        return materialize(summary)


def _assign_words_to_themes(
    texts: DataFrame, min_words: int, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each `word` that belongs to a `theme`, with its document frequency `n_texts`."""
    # Use a hash of the topic as the join key, which also gives null topics a non-null key.
    word_positions = texts.select(
        F.xxhash64("topic").alias("topic"),
        "words",
        F.posexplode("words").alias("index", "word"),
    )
    topic_word_counts = save(_count_words_by_topic(word_positions))
    word_counts = save(
        topic_word_counts.groupBy("word").agg(
            *(F.sum(name).alias(name) for name in ("n_texts", "n_neighbours"))
        )
    )
    pairs = save(_count_cooccurrences(word_positions, topic_word_counts, save))
    # Edges always point to a more frequent word, so the graph is acyclic.
    roots = resolve_roots(_find_strongest_associations(pairs, word_counts), save).toDF(
        "word", "theme"
    )
    themes = (
        roots.groupBy("theme")
        .count()
        .filter(F.col("count") >= min_words - 1)
        .select("theme")
    )
    theme_words = SkewSafeJoin(roots, themes, "theme")(roots, themes).unionByName(
        themes.withColumn("word", F.col("theme"))
    )
    return theme_words.join(word_counts, "word").select("theme", "word", "n_texts")


def _count_words_by_topic(word_positions: DataFrame) -> DataFrame:
    """Count, per topic and word, the texts containing the word and its neighbours in the co-occurrence window."""
    n_neighbours = F.least("index", F.lit(_COOCCURRENCE_WINDOW)) + F.least(
        F.size("words") - F.col("index") - 1, F.lit(_COOCCURRENCE_WINDOW)
    )
    return word_positions.groupBy("topic", "word").agg(
        F.count("*").alias("n_texts"), F.sum(n_neighbours).alias("n_neighbours")
    )


def _count_cooccurrences(
    word_positions: DataFrame,
    topic_word_counts: DataFrame,
    save: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return observed (`together`) and expected (`by_topic`) co-occurrence counts for words `first` and `second`.

    Each text contributes at most `_COOCCURRENCE_WINDOW` pairs per word. The expected count is conditioned on topic,
    because words from one topic's vocabulary co-occur often overall even when they are independent within that topic.
    """
    neighbours = word_positions.select(
        "topic",
        "word",
        F.explode(F.slice("words", F.col("index") + 2, _COOCCURRENCE_WINDOW)).alias(
            "other"
        ),
    )
    pairs = neighbours.groupBy(
        "topic",
        F.least("word", "other").alias("first"),
        F.greatest("word", "other").alias("second"),
    )
    pairs = save(pairs.agg(F.count("*").alias("together")))
    for word_col in ("first", "second"):
        pairs = pairs.withColumn("key", F.xxhash64("topic", word_col))
        counts = topic_word_counts.select(
            F.xxhash64("topic", "word").alias("key"),
            F.col("n_neighbours").alias(f"n_{word_col}"),
        )
        pairs = SkewSafeJoin(pairs, counts, "key")(pairs, counts)
    topic_totals = topic_word_counts.groupBy("topic").agg(
        F.sum("n_neighbours").alias("n_all")
    )
    expected_by_topic = F.sum(F.col("n_first") / F.col("n_all") * F.col("n_second"))
    return (
        SkewSafeJoin(pairs, topic_totals, "topic")(pairs, topic_totals)
        .groupBy("first", "second")
        .agg(F.sum("together").alias("together"), expected_by_topic.alias("by_topic"))
        .filter(
            (F.col("together") >= _MIN_COOCCURRENCES)
            & (F.col("together") >= F.col("by_topic") * _MIN_LIFT)
        )
    )


def _find_strongest_associations(pairs: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return each word's strongest significant association with a more frequent word, if any, as `theme`."""
    for word_col in ("first", "second"):
        word_stats = word_counts.select(
            F.col("word").alias(word_col),
            F.struct("n_neighbours", "word").alias(f"{word_col}_word"),
        )
        pairs = SkewSafeJoin(pairs, word_stats, word_col)(pairs, word_stats)
    less_frequent = F.least("first_word", "second_word")
    more_frequent = F.greatest("first_word", "second_word")
    total_neighbours = word_counts.agg(F.sum("n_neighbours")).scalar()
    # `by_topic` covers only the topics where the pair co-occurred, so it is an underestimate for words used in all.
    expected_overall = (
        less_frequent["n_neighbours"] / total_neighbours * more_frequent["n_neighbours"]
    )
    candidate_edges = pairs.select(
        less_frequent["word"].alias("word"),
        more_frequent["word"].alias("theme"),
        "together",
        F.greatest("by_topic", expected_overall).alias("expected"),
    )
    observed = F.col("together")
    expected = F.col("expected")
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    significant_edges = candidate_edges.filter(
        (observed >= expected * _MIN_LIFT)
        & (log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    return significant_edges.groupBy("word").agg(
        F.max(F.struct(log_likelihood_ratio, "theme"))["theme"].alias("theme")
    )
