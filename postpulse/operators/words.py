"""Word-level sentiment statistics and detection of words missing from the lexicon."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.ratios import label_counts
from postpulse.functions.text import distinct_tokens, extract_hashtags, tokenize
from postpulse.operators.metrics import drop_null_topic, compute_sentiment_kpis
from postpulse.operators.scoring import LexiconScorer
from postpulse.operators.sketches import estimate_frequent_items


def count_words_by_label(posts: DataFrame) -> DataFrame:
    """Count the posts containing each word, in total and per label. A post counts once per word."""
    words = posts.select("sentiment", F.explode(distinct_tokens()).alias("word"))
    return words.groupBy("word").agg(*label_counts())


def compute_hashtag_kpis(posts: DataFrame) -> DataFrame:
    """Compute the post count and label percentages for each hashtag. A post counts once per hashtag."""
    tagged = posts.filter(F.col("text").contains("#")).select(
        "sentiment", F.explode(extract_hashtags()).alias("hashtag")
    )
    return compute_sentiment_kpis(tagged, "hashtag")


def find_top_contributing_words(
    posts: DataFrame, scorer: LexiconScorer, k: int = 10
) -> DataFrame:
    """Return the `k` words that contribute most to each topic's score, per `direction` (positive or negative)."""
    hits = scorer.hits(drop_null_topic(posts).select("topic", "text"))
    totals = hits.groupBy("topic", "word").agg(
        F.count("*").alias("hits"), F.sum("score").alias("total")
    )
    # Each window partition is bounded by the lexicon size, and Spark limits it to k rows before the shuffle.
    rank_window = Window.partitionBy("topic", "direction").orderBy(
        F.abs("total").desc(), "word"
    )
    return (
        totals.filter(F.col("total") != 0)
        .withColumn(
            "direction", F.when(F.col("total") > 0, "positive").otherwise("negative")
        )
        .select(
            "topic",
            "direction",
            F.row_number().over(rank_window).alias("position"),
            "word",
            "hits",
            "total",
        )
        .filter(F.col("position") <= k)
    )


def find_unknown_words(posts: DataFrame, known_words: DataFrame) -> DataFrame:
    """Return words missing from `known_words`. `lean` is the net stored sentiment of their posts, from -1 to 1."""
    net_sentiment = (F.col("n_positive") - F.col("n_negative")) / F.col("n_posts")
    unknown_words = count_words_by_label(posts).join(
        known_words.select("word"), "word", "left_anti"
    )
    return unknown_words.select(
        "word", "n_posts", "n_positive", "n_negative", net_sentiment.alias("lean")
    )


def estimate_frequent_words(posts: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """For each label, return the words that account for roughly `min_share` or more of its `n_tokens`.

    A frequent-items sketch avoids shuffling the full vocabulary, so `n_uses` is an estimate.
    """
    words = posts.select("sentiment", F.explode(tokenize()).alias("word"))
    return estimate_frequent_items(
        words, F.col("word"), min_share, by=["sentiment"]
    ).toDF("sentiment", "word", "n_uses", "n_tokens")
