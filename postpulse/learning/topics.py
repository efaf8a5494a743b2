"""Predict a post's topic from its text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import distinct_tokens
from postpulse.operators.lookup import MAX_DICTIONARY_BYTES, WordLookup
from postpulse.operators.metrics import drop_null_topic
from postpulse.session import materialize

# Sentinel token added once to every post. Its rule predicts the most frequent topic when no word is more confident.
_PRIOR_TOKEN = ""


def _extract_features() -> Column:
    return F.array_append(distinct_tokens(), _PRIOR_TOKEN)


class TopicModel:
    """A decision list (Yarowsky, ACL 1994): each word maps to one topic, and a post's most confident rule applies.

    The model has one rule per word regardless of the number of topics, so prediction never has to
    score a post against every topic.
    """

    def __init__(
        self, posts: DataFrame, max_broadcast_bytes: int = MAX_DICTIONARY_BYTES
    ) -> None:
        """Train on the `text` and `topic` of posts with a non-null topic."""
        words = drop_null_topic(posts).select(
            "topic", F.explode(_extract_features()).alias("word")
        )
        counts = words.groupBy("word", "topic").count()
        # Add 1 to the denominator so that a word seen only once does not get full confidence.
        rules = counts.groupBy("word").agg(
            (F.max("count") / (F.sum("count") + 1)).alias("confidence"),
            F.max(F.struct("count", "topic"))["topic"].alias("topic"),
        )
        self._rules = WordLookup(materialize(rules), max_broadcast_bytes)

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add `predicted_topic`, which is null only if the training set was empty."""
        return self._rules.with_columns(
            posts,
            _extract_features(),
            lambda rules: F.struct(
                F.array_max(rules)["topic"].alias("predicted_topic")
            ),
        )
