"""Expressions for label counts and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions import ColumnOrName, as_column
from postpulse.schema import NEGATIVE, NEUTRAL, POSITIVE

COUNT_COLUMNS = ("n_posts", "n_positive", "n_negative", "n_neutral")


def zero_fill(number: ColumnOrName) -> Column:
    """Replace nulls in `number` with a zero of the same type."""
    return F.coalesce(number, F.lit(0))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as an unrounded percentage of `total`; 0 if `total` is 0."""
    return zero_fill(F.try_divide(part, total) * 100)


def round_to_one_decimal(percentage: ColumnOrName) -> Column:
    """Round a percentage for display on a dashboard tile, matching "%.1f" formatting."""
    return F.format_number(percentage, 1).cast("double")


def count_label(label: str, sentiment: ColumnOrName = "sentiment") -> Column:
    """Return an aggregate that counts the posts labelled `label`."""
    return F.count_if(as_column(sentiment) == label)


def label_counts() -> list[Column]:
    """Return aggregates for the total and per-label post counts, named as in `COUNT_COLUMNS`."""
    counts = (
        F.count("*"),
        count_label(POSITIVE),
        count_label(NEGATIVE),
        count_label(NEUTRAL),
    )
    return [count.alias(name) for count, name in zip(counts, COUNT_COLUMNS)]


def sum_label_counts() -> list[Column]:
    """Return aggregates that roll up `label_counts` from finer-grained groups."""
    return [zero_fill(F.sum(name)).alias(name) for name in COUNT_COLUMNS]


def label_percentages() -> list[Column]:
    """Compute `pos_pct`, `neg_pct` and `neu_pct` from the `label_counts` columns."""
    return [
        percent("n_positive", "n_posts").alias("pos_pct"),
        percent("n_negative", "n_posts").alias("neg_pct"),
        percent("n_neutral", "n_posts").alias("neu_pct"),
    ]
