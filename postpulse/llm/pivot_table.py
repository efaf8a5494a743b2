"""Maximum inner product search within one block of candidates, pruned with a table of pivot distances.

Uses LAESA (Micó, Oncina and Vidal, 1994). By the triangle inequality, the largest difference between a query's and a
candidate's distance to a pivot is a lower bound L on their distance, so their inner product is at most
(|q|² + |x|² - L²) / 2. Candidates are scored by descending upper bound until it falls below the k-th best score.
"""

from collections.abc import Iterator

import numpy as np

# Sentinel for scores below the int64 range, also used to mean "no score threshold".
MIN_SCORE = -(1 << 63)

# Upper bounds are increased by this fraction of the squared norms to absorb rounding error, even in float32.
ROUNDING_TOLERANCE = 1e-5

_QUERIES_PER_STEP = 16
_INITIAL_CANDIDATES = 256


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=float)


def distances_to(pivot: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(squared_norms(vectors - pivot))


def select_farthest_first_pivots(
    vectors: np.ndarray, n_pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select pivots by farthest-first traversal. Returns their row indices and each one's distances to all vectors."""
    pivots = []
    distance_table = []
    min_distances = np.full(len(vectors), np.inf)
    while len(pivots) < n_pivots and min_distances.max() > 0:
        pivots.append(min_distances.argmax())
        distance_table.append(distances_to(vectors[pivots[-1]], vectors))
        min_distances = np.minimum(min_distances, distance_table[-1])
    return np.int32(pivots), np.stack(distance_table)


class PivotTable:
    """Index of candidate vectors and their pivot distances. `n_scored` counts the inner products computed so far.

    Vector components are integers of any magnitude. Scores are exact, and one above the int64 range raises OverflowError.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        pivots: np.ndarray,
        distances: np.ndarray,
    ):
        self._ids = ids
        self._vectors = vectors
        self._pivots = vectors[pivots]
        self._distances = distances.reshape(len(pivots), -1)
        self._squares = squared_norms(vectors)
        self.n_scored = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | None = None,
    ) -> Iterator[np.ndarray]:
        """Yield each query's top `k` matches scoring at least its `min_scores` entry, as rows: query id, ids, scores."""
        min_scores = (
            np.full(len(queries), MIN_SCORE) if min_scores is None else min_scores
        )
        query_sq_norms = squared_norms(queries)
        # float32 is much faster, and represents every partial sum exactly when the integers are small.
        dtype = (
            np.float32
            if max(query_sq_norms.max(), self._squares.max()) < 2**24
            else float
        )
        vectors, distance_table, sq_norms = (
            array.astype(dtype)
            for array in (self._vectors, self._distances, self._squares)
        )
        query_distance_table = np.stack(
            [distances_to(pivot, queries) for pivot in self._pivots]
        ).astype(dtype)
        for start in range(0, len(queries), _QUERIES_PER_STEP):
            batch = slice(start, start + _QUERIES_PER_STEP)
            lower = np.zeros((len(queries[batch]), len(vectors)), dtype)
            for query_distances, distances in zip(
                query_distance_table[:, batch], distance_table
            ):
                diffs = query_distances[:, None] - distances
                np.maximum(lower, np.abs(diffs, out=diffs), out=lower)
            upper = (
                (query_sq_norms[batch, None].astype(dtype) + sq_norms)
                * (1 + ROUNDING_TOLERANCE)
                - lower**2
            ) / 2
            upper = np.where(np.isnan(upper), np.inf, np.maximum(upper, MIN_SCORE))
            for query_id, query, upper_bounds, min_score in zip(
                query_ids[batch], queries[batch], upper, min_scores[batch]
            ):
                ids, scores = self._best(
                    vectors, query_id, query.astype(dtype), upper_bounds, k, min_score
                )
                yield np.stack([np.full(len(ids), query_id), ids, scores])

    def _best(
        self,
        vectors: np.ndarray,
        query_id: int,
        query: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
        threshold: int,
    ):
        """Find the top `k` by scoring growing batches, highest bounds first. Bounds equal to the threshold can't be pruned."""
        pending = np.flatnonzero((self._ids != query_id) & (upper_bounds >= threshold))
        batch_size = max(_INITIAL_CANDIDATES, k)
        ids, scores = np.empty((2, 0), np.int64)
        while len(pending):
            if len(pending) > batch_size:
                pending = pending[np.argpartition(-upper_bounds[pending], batch_size)]
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            self.n_scored += len(batch)
            ids = np.concatenate([ids, self._ids[batch]])
            scores = np.concatenate(
                [scores, _exact_scores(vectors.take(batch, axis=0), query)]
            )
            if len(scores) >= k:
                threshold = max(threshold, np.partition(scores, -k)[-k])
            ids = ids[scores >= threshold]
            scores = scores[scores >= threshold]
            pending = pending[upper_bounds[pending] >= threshold]
            batch_size *= 4
        order = np.lexsort((ids, ~scores))[:k]
        return ids[order], scores[order]


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if vectors.dtype == np.float32:
        return (vectors @ query).astype(np.int64)
    # Clipping is safe: in rows where no partial sum can overflow, a clipped component is always multiplied by zero.
    scores = np.clip(vectors, -(2**62), 2**62).astype(np.int64) @ np.clip(
        query, -(2**62), 2**62
    ).astype(np.int64)
    for row in np.flatnonzero(np.abs(vectors) @ np.abs(query) >= 2**62):
        score = sum(
            int(x) * int(y) for x, y in zip(vectors[row].tolist(), query.tolist())
        )
        if score >= -MIN_SCORE:
            raise OverflowError(f"the score {score} does not fit in 64 bits")
        scores[row] = max(score, MIN_SCORE)
    return scores
