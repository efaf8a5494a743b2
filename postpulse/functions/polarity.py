"""Lexicon-based polarity scoring: word weights are adjusted by preceding modifiers, then averaged.

The method follows Taboada et al., "Lexicon-Based Methods for Sentiment Analysis", Computational
Linguistics 37(2), 2011.

Weights are integers and the factors are multiples of 0.25, so sums are exact in floating
point. This matters because only a sum of exactly zero is neutral.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions import ColumnOrName, as_column
from postpulse.schema import NEGATIVE, NEUTRAL, POSITIVE

NEGATOR = "negator"
INTENSIFIER = "intensifier"
MAX_WEIGHT = 100

_INTENSIFIER_FACTOR = 1.5
_NEGATION_FACTOR = -0.5


def word_score(
    weight: Column, prev_modifier: Column, second_prev_modifier: Column
) -> Column:
    """Score a word given the modifier types of the two preceding words; null if `weight` is null.

    Negation applies across one intensifier, as in "not very good", but not across two.
    """
    intensified_factor = F.when(
        second_prev_modifier == NEGATOR, _NEGATION_FACTOR * _INTENSIFIER_FACTOR
    ).otherwise(_INTENSIFIER_FACTOR)
    return weight * F.when(prev_modifier == NEGATOR, _NEGATION_FACTOR).when(
        prev_modifier == INTENSIFIER, intensified_factor
    ).otherwise(1.0)


def mean_polarity(total_score: Column, match_count: Column) -> Column:
    """Return the mean score per lexicon match, scaled and clamped to [-1, 1]; 0 if there are no matches."""
    mean = F.coalesce(F.try_divide(total_score, match_count * MAX_WEIGHT), F.lit(0.0))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), mean))


def label(polarity: ColumnOrName) -> Column:
    """Map a polarity to a sentiment label by its sign. Zero, null and NaN are neutral."""
    # Spark orders NaN above every number, so it would otherwise be labelled positive.
    polarity = F.nanvl(as_column(polarity).cast("double"), F.lit(0.0))
    return (
        F.when(polarity > 0, POSITIVE).when(polarity < 0, NEGATIVE).otherwise(NEUTRAL)
    )
