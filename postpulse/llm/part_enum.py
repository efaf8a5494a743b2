"""Compute PartEnum signatures over the character multisets of words.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (VLDB 2006). A multiset is represented as a binary
vector with one dimension per (character, occurrence number) pair. The dimensions are partitioned into parts, and each
part into subparts. Two vectors within Hamming distance d differ in at most d // n_parts dimensions of some part, so
they agree on all but that many of its subparts. A signature hashes a vector's projection onto one such combination.
"""

from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postpulse.llm.arrays import (
    GOLDEN_RATIO_64,
    get_string_buffers,
    enumerate_runs,
    mix64,
    find_run_offsets,
)

_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class PartEnum:
    """PartEnum signature scheme. More subparts produce more signatures per word, but each is more selective."""

    n_parts: int = 1
    n_subparts: int = 4
    distance: int = 2

    def __post_init__(self) -> None:
        if self.n_parts < 1 or self.n_parts * self.n_subparts <= self.distance:
            raise ValueError(
                "there must be more subparts in all than dimensions that may differ"
            )

    @property
    def choices(self) -> list[tuple[int, ...]]:
        """The combination of subparts hashed by each signature."""
        subparts_per_signature = self.n_subparts - self.distance // self.n_parts
        parts = (
            range(part * self.n_subparts, (part + 1) * self.n_subparts)
            for part in range(self.n_parts)
        )
        return [
            choice
            for part in parts
            for choice in combinations(part, subparts_per_signature)
        ]

    def enough_for(self, distance: int) -> list[int]:
        """Greedily select signature indices so that any two vectors within a smaller `distance` share a signature."""
        choices = [set(choice) for choice in self.choices]
        selected = []
        uncovered = list(
            combinations_with_replacement(
                range(self.n_parts * self.n_subparts), distance
            )
        )
        while uncovered:
            best = max(
                choices, key=lambda choice: sum(map(choice.isdisjoint, uncovered))
            )
            selected.append(choices.index(best))
            uncovered = [
                subparts for subparts in uncovered if not best.isdisjoint(subparts)
            ]
        return selected

    def signatures(self, words: pa.StringArray) -> np.ndarray:
        """Return the signature matrix, with one row per word and one column per entry of `choices`."""
        code_points = np.frombuffer(
            get_string_buffers(words)[1].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        word_idx = enumerate_runs(pc.utf8_length(words).to_numpy())[0]
        word_char_keys = np.sort(word_idx << _CODE_POINT_BITS | code_points)
        occurrence = enumerate_runs(np.diff(find_run_offsets(word_char_keys)))[1]
        dimension_hash = mix64(
            (occurrence + 1) << _CODE_POINT_BITS
            | word_char_keys % (1 << _CODE_POINT_BITS)
        )
        projections = np.zeros((len(words), self.n_parts * self.n_subparts), np.uint64)
        subpart_idx = (dimension_hash * GOLDEN_RATIO_64 >> np.uint64(32)).astype(
            np.int64
        ) % projections.shape[1]
        np.add.at(projections, (word_idx, subpart_idx), dimension_hash)
        return np.stack(
            [projections[:, choice].sum(axis=1) for choice in self.choices], axis=1
        ).view(np.int64)
