"""Learn a sentiment lexicon from stored posts, using either their labels or co-occurrence with known words."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.polarity import MAX_WEIGHT
from postpulse.functions.ratios import count_label, zero_fill
from postpulse.functions.text import distinct_tokens
from postpulse.operators.lookup import SkewSafeJoin
from postpulse.operators.words import count_words_by_label
from postpulse.schema import NEGATIVE, POSITIVE
from postpulse.session import materialize, scratch_tables

# Additive smoothing: a pseudo-count of average posts per word, which shrinks the weights of rare words.
_PRIOR_POSTS = 5

# Odds about twelve times higher or lower than the baseline reach the maximum absolute weight.
_WEIGHT_PER_LOG_ODDS = 40

_LINKS_PER_TASK = 5_000_000


def learn_weights(posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Learn a `weight` in [-100, 100] from post labels for each word that occurs in at least `min_posts` posts.

    The weight is the scaled log odds ratio of positive to negative for posts containing the word,
    relative to all posts.
    """
    n_positive, n_negative = posts.agg(
        count_label(POSITIVE) + 1, count_label(NEGATIVE) + 1
    ).first()
    positive_share = n_positive / (n_positive + n_negative)
    odds_ratio = (F.col("n_positive") / positive_share + _PRIOR_POSTS) / (
        F.col("n_negative") / (1 - positive_share) + _PRIOR_POSTS
    )
    weight = F.rint(F.log(odds_ratio) * _WEIGHT_PER_LOG_ODDS).cast("int")
    clamped_weight = F.greatest(F.lit(-MAX_WEIGHT), F.least(F.lit(MAX_WEIGHT), weight))
    frequent_words = count_words_by_label(posts).filter(F.col("n_posts") >= min_posts)
    return frequent_words.select("word", "n_posts", clamped_weight.alias("weight"))


def propagate_polarity(
    posts: DataFrame, lexicon: DataFrame, passes: int = 10
) -> DataFrame:
    """Compute a `score` in [-1, 1] for each word not in the lexicon, by label propagation on the post-word graph.

    Each iteration sets a post's score to the mean of its distinct words, and an unknown word's score
    to the mean of its posts. Lexicon words are fixed at weight / 100, and the others start at 0.
    """
    if passes < 1:
        raise ValueError(f"there must be at least one pass, not {passes}")
    spark = posts.sparkSession
    with scratch_tables(spark) as save:
        # Posts with the same word set always score the same, so deduplicate them and keep the count in `copies`.
        word_sets = posts.groupBy(F.sort_array(distinct_tokens()).alias("words")).agg(
            F.count("*").alias("copies")
        )
        word_sets = save(word_sets.withColumn("post", F.monotonically_increasing_id()))
        post_words = word_sets.select(
            "post",
            "copies",
            F.size("words").alias("n_words"),
            F.explode("words").alias("word"),
        )
        word_counts = post_words.groupBy("word").agg(
            F.sum("copies").alias("n_posts"), F.count("*").alias("n_links")
        )
        vocabulary = word_counts.join(lexicon.select("word", "weight"), "word", "left")
        vocabulary = save(
            vocabulary.withColumn("word_id", F.monotonically_increasing_id())
        )
        n_edges = vocabulary.agg(zero_fill(F.sum("n_links"))).first()[0]
        n_partitions = max(
            spark.sparkContext.defaultParallelism, n_edges // _LINKS_PER_TASK
        )
        edges = _build_unknown_word_edges(
            post_words, vocabulary.select("word", "word_id", "weight"), n_partitions
        ).persist()
        try:
            scores = _propagate_scores(edges, passes, save)
            return materialize(
                vocabulary.join(scores, "word_id").select("word", "n_posts", "score")
            )
        finally:
            edges.unpersist()


def _build_unknown_word_edges(
    post_words: DataFrame, vocabulary: DataFrame, n_partitions: int
) -> DataFrame:
    """Build one edge per post and unknown word, with `known_total` as the fixed sum of the post's lexicon scores.

    Edges are partitioned by post up front. As long as the scores are small enough to broadcast, each
    iteration shuffles only one partial sum per word and partition.
    """
    partitioned_words = SkewSafeJoin(post_words, vocabulary, "word")(
        post_words, vocabulary
    ).repartition(n_partitions, "post")
    known_total = (
        zero_fill(F.sum("weight").over(Window.partitionBy("post"))) / MAX_WEIGHT
    )
    edges = partitioned_words.select(
        "post",
        "copies",
        "n_words",
        "word_id",
        "weight",
        known_total.alias("known_total"),
    )
    return edges.filter(F.col("weight").isNull()).drop("weight")


def _propagate_scores(
    edges: DataFrame, passes: int, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return word scores after `passes` iterations. Each is checkpointed, so executor loss recomputes at most one."""
    scores = save(_mean_score_per_word(edges, F.col("known_total")))
    join_scores = SkewSafeJoin(edges, scores, "word_id")
    post_total = F.col("known_total") + F.sum("score").over(Window.partitionBy("post"))
    for _ in range(passes - 1):
        scores = save(_mean_score_per_word(join_scores(edges, scores), post_total))
    return scores


def _mean_score_per_word(edges: DataFrame, post_total: Column) -> DataFrame:
    """Return the mean score of the posts containing each unknown word."""
    scored_edges = edges.select(
        "word_id", "copies", (post_total / F.col("n_words")).alias("post_score")
    )
    return scored_edges.groupBy("word_id").agg(
        (F.sum(F.col("post_score") * F.col("copies")) / F.sum("copies")).alias("score")
    )
