"""Common subexpression elimination for sums: terms shared by several items are added once and the result reused.

Shared term sets are mined bottom-up, as in Paar's heuristic for linear circuits (ISIT 1997). A pair of operands that
occurs in several items is merged into one node, which can be merged again in the next round. The nodes form a DAG
from the terms to the items.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from postpulse.llm.arrays import enumerate_runs, mix64, find_run_offsets

# An item's operands are sorted by item frequency, and each is paired with at most this many of the following ones.
# This keeps mining linear in the item's length. Any pair that is missed is summed separately for each item.
_MAX_PAIR_CANDIDATES = 8


@dataclass(frozen=True)
class SharingPlan:
    """An evaluation plan that computes each item's sum of terms while reusing shared partial sums.

    Node ids below `n_terms` are terms, and merged nodes follow. Each array in `levels` has two rows: the left and
    right operands of that level's nodes. Each array in `steps` also has two rows: item ids, unique within the step,
    and the node to add to each item.
    """

    n_terms: int
    n_items: int
    levels: tuple[np.ndarray, ...]
    steps: tuple[np.ndarray, ...]

    @classmethod
    def mine(
        cls, item_ids: np.ndarray, term_ids: np.ndarray, n_items: int, n_terms: int
    ) -> "SharingPlan":
        """Build a plan from distinct (item, term) pairs, given as parallel arrays."""
        node_ids = term_ids.astype(np.int64)
        levels = []
        n_nodes = n_terms
        while True:
            order = np.lexsort(
                (
                    node_ids,
                    -np.bincount(node_ids, minlength=n_nodes)[node_ids],
                    item_ids,
                )
            )
            item_ids = item_ids[order]
            node_ids = node_ids[order]
            left, right = _find_mergeable_pairs(item_ids, node_ids)
            if not len(left):
                break
            pairs, pair_ids = np.unique(
                np.stack([node_ids[left], node_ids[right]]), axis=1, return_inverse=True
            )
            node_ids[left] = n_nodes + pair_ids.ravel()
            item_ids = np.delete(item_ids, right)
            node_ids = np.delete(node_ids, right)
            levels.append(pairs)
            n_nodes += pairs.shape[1]
        step_ids = enumerate_runs(np.diff(find_run_offsets(item_ids)))[1]
        order = np.argsort(step_ids, kind="stable")
        additions = np.stack([item_ids, node_ids])[:, order]
        steps = (
            additions[:, start:stop]
            for start, stop in pairwise(find_run_offsets(step_ids[order]).tolist())
        )
        return cls(n_terms, n_items, tuple(levels), tuple(steps))

    @property
    def n_nodes(self) -> int:
        return self.n_terms + sum(level.shape[1] for level in self.levels)

    @property
    def n_additions(self) -> int:
        """Number of additions per document. Without sharing, there would be one per (item, term) pair."""
        return sum(additions.shape[1] for additions in (*self.levels, *self.steps))

    def evaluate(self, term_scores: np.ndarray) -> np.ndarray:
        """Compute item scores from term scores for a batch of documents, evaluating each node only once."""
        accumulators = np.empty((self.n_nodes, term_scores.shape[1]), term_scores.dtype)
        accumulators[: self.n_terms], offset = term_scores, self.n_terms
        for left, right in self.levels:
            np.add(
                accumulators[left],
                accumulators[right],
                out=accumulators[offset : offset + len(left)],
            )
            offset += len(left)
        scores = np.zeros((self.n_items, term_scores.shape[1]), term_scores.dtype)
        for item_ids, node_ids in self.steps:
            scores[item_ids] += accumulators[node_ids]
        return scores


def _find_mergeable_pairs(
    item_ids: np.ndarray, node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return disjoint pairs of entry indices to merge, such that each node pair is merged in at least two items."""
    starts = [
        np.flatnonzero(item_ids[:-distance] == item_ids[distance:])
        for distance in range(1, _MAX_PAIR_CANDIDATES + 1)
    ]
    left = np.concatenate(starts)
    right = np.concatenate(
        [start + distance for distance, start in enumerate(starts, 1)]
    )
    # Hashing breaks ties in support pseudo-randomly, so a long shared set is merged at many positions per round.
    _, pair_ids, support = np.unique(
        mix64(node_ids[left] << 32 | node_ids[right]),
        return_inverse=True,
        return_counts=True,
    )
    # An item selects a pair that ranks highest for both operands, so the top pair overall is always selected.
    priority = support[pair_ids] * len(support) - pair_ids
    max_priority = np.zeros(len(node_ids), np.int64)
    for side in (left, right):
        np.maximum.at(max_priority, side, priority)
    selected = np.flatnonzero(
        (max_priority[left] == priority) & (max_priority[right] == priority)
    )
    shared = selected[
        np.bincount(pair_ids[selected], minlength=len(support))[pair_ids[selected]] > 1
    ]
    return left[shared], right[shared]
