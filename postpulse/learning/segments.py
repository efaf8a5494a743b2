"""Segment authors with k-means on their shares of negative, neutral and positive posts."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.ratios import label_counts
from postpulse.operators.authors import drop_null_author
from postpulse.session import materialize

Centroid = tuple[float, float, float]

# Shares of negative, neutral and positive posts: three single-sentiment segments and one mixed segment.
INITIAL_CENTROIDS: tuple[Centroid, ...] = (
    (1.0, 0.0, 0.0),
    (0.0, 1.0, 0.0),
    (0.0, 0.0, 1.0),
    (1 / 3, 1 / 3, 1 / 3),
)

_FEATURE_COLUMNS = ("n_negative", "n_neutral", "n_positive")
_TIE_TOLERANCE = 1e-9


def cluster_authors_by_sentiment(
    posts: DataFrame,
    min_posts: int = 5,
    centroids: Sequence[Centroid] = INITIAL_CENTROIDS,
    max_passes: int = 20,
) -> DataFrame:
    """Assign each author with at least `min_posts` posts a `cluster`, a 1-based index into `centroids`.

    Fixed initial centroids, which Spark ML's k-means does not support, keep each segment's meaning
    stable across runs. Authors with identical counts collapse into one weighted point, so each
    iteration scans only those points and collects one row per centroid.
    """
    counts = drop_null_author(posts).groupBy("author").agg(*label_counts())
    authors = materialize(counts.filter(F.col("n_posts") >= min_posts))
    point = F.array(
        *(F.col(name) / F.col("n_posts") for name in _FEATURE_COLUMNS)
    ).alias("point")
    weighted_points = materialize(
        authors.groupBy("n_posts", *_FEATURE_COLUMNS).count().select(point, "count")
    )
    n_authors = F.col("count")
    weighted_mean = F.array(
        *(
            F.sum(F.col("point")[axis] * n_authors) / F.sum(n_authors)
            for axis in range(len(_FEATURE_COLUMNS))
        )
    )
    n_reassigned = F.count_if(F.col("cluster") != F.col("previous"))

    cluster = _nearest_centroid(centroids)
    previous_cluster = F.lit(0)
    for _ in range(max_passes - 1):
        assignments = weighted_points.select(
            "*", cluster.alias("cluster"), previous_cluster.alias("previous")
        )
        cluster_stats = (
            assignments.groupBy("cluster")
            .agg(weighted_mean.alias("mean"), n_reassigned.alias("n_moved"))
            .collect()
        )
        if not any(row["n_moved"] for row in cluster_stats):
            break
        cluster_means = {row["cluster"]: row["mean"] for row in cluster_stats}
        centroids = [
            cluster_means.get(cluster_id, centroid)
            for cluster_id, centroid in enumerate(centroids, start=1)
        ]
        cluster, previous_cluster = _nearest_centroid(centroids), cluster
    return authors.select("author", "n_posts", point).select(
        "author", "n_posts", cluster.alias("cluster")
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return the 1-based index of the centroid nearest to `point`. Ties within tolerance go to the lowest index."""
    squared_distance_sql = " + ".join(
        f"pow(point[{axis}] - centre[{axis}], 2)"
        for axis in range(len(_FEATURE_COLUMNS))
    )
    distances_sql = f"transform(from_json('{json.dumps(centroids)}', 'array<array<double>>'), centre -> {squared_distance_sql})"
    is_nearest_sql = f"transform({distances_sql}, distance -> distance <= array_min({distances_sql}) + {_TIE_TOLERANCE})"
    return F.expr(f"CAST(array_position({is_nearest_sql}, true) AS INT)")
