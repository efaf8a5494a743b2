"""Text normalization and tokenization for posts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions import ColumnOrName


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase `text` and expand "n't" to " not", so that "isn't" negates. Null becomes an empty string."""
    return F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("n't"), F.lit(" not"))


def tokenize(text: ColumnOrName = "text") -> Column:
    """Split `text` into runs of Unicode letters, preserving order. All other characters are delimiters."""
    return F.regexp_extract_all(normalize_text(text), F.lit(r"\p{L}+"), 0)


def distinct_tokens(text: ColumnOrName = "text") -> Column:
    """Return the distinct tokens in `text`."""
    return F.array_distinct(tokenize(text))


def extract_hashtags(text: ColumnOrName = "text") -> Column:
    """Extract the distinct, lowercased hashtags from `text`. A "#" inside a word or URL is ignored."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"(?:^|\s)(#[\p{L}\p{M}\p{N}_]+)"), 1)
    )
