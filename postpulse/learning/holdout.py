"""Train/holdout split and model evaluation."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return a predicate selecting the 20% holdout set. The split is stable as the store grows."""
    return F.col("ingest_seq") % HOLDOUT_MODULUS == 0


def report_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> float | None:
    """Log and return the accuracy on held-out posts with a non-null `label_col`, or None if there are none."""
    holdout_predictions = predictions.filter(
        is_held_out() & F.col(label_col).isNotNull()
    )
    n_correct, n_posts = holdout_predictions.agg(
        F.count_if(F.col(label_col) == F.col(prediction_col)), F.count("*")
    ).first()
    if not n_posts:
        logger.info("no held-out posts to measure the %s model on", label_col)
        return None
    logger.info(
        "%s: held-out accuracy %.4f (%d of %d posts)",
        label_col,
        n_correct / n_posts,
        n_correct,
        n_posts,
    )
    return n_correct / n_posts
