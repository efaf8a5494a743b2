"""Exact Jaccard similarity self-join on word shingles, using set relations to skip redundant comparisons.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(PVLDB 10(9), 2017). `skip_index` implements index-level skipping. This module implements answer-level skipping:

1. Identical sets are deduplicated. Each set is then assigned a highly similar *anchor* and delta-encoded as
   the shingles removed from and added to that anchor.
2. Only anchors are intersected. A set's overlaps are derived from its anchor's by applying the deltas.
3. Each anchor's sets are grouped into three *rings* by distance from the anchor. For most ring pairs, the
   anchor overlap alone proves that either all or none of their sets link, regardless of ring size.
4. The remaining ring pairs are verified in tiles of bounded size. Each tile emits link counts and a
   spanning forest instead of individual pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import enumerate_runs, find_sorted, list_lengths
from postpulse.llm.components import connected_components, label_components
from postpulse.llm.corpus import (
    prepare_for_skew_join,
    deduplicate_by_key,
    select_texts,
    workspace,
)
from postpulse.llm.shingle_sets import build_shared_shingle_sets
from postpulse.llm.skip_index import candidate_pairs
from postpulse.session import materialize

SETS_PER_TILE = 512

_DELTAS_PER_TILE = 100_000
_SHINGLES_PER_PRODUCT = 4_096
_MIN_ANCHOR_SIMILARITY = 0.6

# Core sets of the same anchor all link with each other. Attached sets link with the anchor; loose sets do not.
_CORE, _ATTACHED, _LOOSE = range(3)


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 75,
    count_links: bool = True,
    sets_per_tile: int = SETS_PER_TILE,
) -> DataFrame:
    """Link documents whose `width`-word shingle sets have a Jaccard similarity of at least `min_percent`.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected
    component) and `n_links` (the number of directly linked documents). If `count_links` is false, `n_links`
    is omitted and sets already known to be connected are not compared.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than `width` words forms a
    single shingle. A null or blank text has no shingles and no links. The threshold is inclusive. Rows with
    a null `doc_id` are dropped, duplicate ids are deduplicated by keeping the greatest text, and other
    columns are ignored. Texts are never truncated. Empty input produces an empty result.
    """
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError("width must be positive, and min_percent from 1 to 100")
    corpus = select_texts(deduplicate_by_key(docs.select("doc_id", "text")))
    with workspace(docs.sparkSession) as save:
        sizes, sets = build_shared_shingle_sets(corpus, width, min_percent, save)
        members = save(_assign_anchors(sets, min_percent))
        rings = save(_aggregate_rings(members, min_percent, sets_per_tile))
        pairs = save(
            _find_candidate_ring_pairs(members, rings, min_percent, count_links)
        )
        verified_links = save(
            _verify_candidate_pairs(
                pairs.filter(~F.col("settled")), members, rings, min_percent
            )
        )

        edges = (
            members.filter(F.col("ring") != _LOOSE)
            .select("set_id", "anchor")
            .union(pairs.filter("anchors_link").select("left.anchor", "right.anchor"))
            .union(verified_links.select("set_id", "peer"))
        )
        components = connected_components(edges, save).toDF("set_id", "component_id")
        per_set = members.join(components, "set_id", "left")
        columns = [
            "doc_id",
            F.col("n").alias("n_shingles"),
            F.coalesce("component_id", "set_id", "doc_id").alias("component_id"),
        ]
        if count_links:
            per_set = per_set.join(
                _count_links_per_set(members, pairs.filter("settled"), verified_links),
                "set_id",
            )
            columns.append(F.coalesce("n_links", F.lit(0)).alias("n_links"))
        per_document = sets.select("doc_id", "copy_key").join(per_set, "copy_key")
        return materialize(sizes.join(per_document, "doc_id", "left").select(*columns))


def _meets_threshold(overlap, size_sum, min_percent: int):
    """Check the Jaccard threshold given two sets' overlap and combined size. Accepts columns or arrays."""
    return overlap * (100 + min_percent) >= size_sum * min_percent


def _overlap_cost(min_percent: int) -> Column:
    """Return a set's overlap cost. Two sets must link if their scaled anchor overlap covers the sum of their costs."""
    return F.col("size") * min_percent + F.size("removed").cast("long") * (
        100 + min_percent
    )


def _assign_anchors(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per distinct set, with its `anchor`, `ring`, and `removed` and `added` shingles."""
    distinct_sets = sets.groupBy("copy_key", "family_key", "size").agg(
        F.min("doc_id").alias("set_id"),
        F.count("*").alias("copies"),
        F.first("shingles").alias("shingles"),
    )
    most_typical = F.max_by(
        F.struct("doc_id", "size", "shingles"),
        F.struct("typicality", F.bitwise_not("doc_id")),
    )
    candidate_anchors = prepare_for_skew_join(
        sets.groupBy("family_key").agg(most_typical.alias("offer"))
    )
    with_deltas = distinct_sets.join(candidate_anchors, "family_key").withColumns(
        {
            "removed": F.array_except("offer.shingles", "shingles"),
            "added": F.array_except("shingles", "offer.shingles"),
        }
    )
    overlap = (F.size("shingles") - F.size("added")).cast("long")
    is_similar = overlap >= _MIN_ANCHOR_SIMILARITY * F.greatest(
        F.size("shingles"), F.size("offer.shingles")
    )
    empty_delta = F.array().cast("array<long>")
    members = with_deltas.withColumns(
        {
            "anchor": F.when(is_similar, F.col("offer.doc_id")).otherwise(
                F.col("set_id")
            ),
            "removed": F.when(is_similar, F.col("removed")).otherwise(empty_delta),
            "added": F.when(is_similar, F.col("added")).otherwise(empty_delta),
        }
    )
    is_attached = (F.col("anchor") == F.col("set_id")) | _meets_threshold(
        overlap, F.col("size") + F.col("offer.size"), min_percent
    )
    is_core = 2 * _overlap_cost(min_percent) <= (overlap + F.size("removed")) * (
        100 + min_percent
    )
    ring = F.when(~is_attached, _LOOSE).when(is_core, _CORE).otherwise(_ATTACHED)
    return members.withColumn("ring", ring).drop("family_key", "offer")


def _aggregate_rings(
    members: DataFrame, min_percent: int, sets_per_tile: int
) -> DataFrame:
    """Return one row per ring, with the min/max statistics that bound the overlaps of its sets."""
    tiles_needed = F.greatest(
        F.count("*") / sets_per_tile,
        F.sum(F.size("removed") + F.size("added")) / _DELTAS_PER_TILE,
    )
    return members.groupBy("anchor", "ring").agg(
        F.count("*").alias("n_sets"),
        F.sum("copies").alias("n_docs"),
        F.min("size").alias("min_size"),
        F.max(F.size("added")).alias("max_added"),
        F.max(_overlap_cost(min_percent)).alias("max_cost"),
        F.ceil(tiles_needed).alias("n_tiles"),
    )


def _select_anchors(members: DataFrame) -> DataFrame:
    return members.filter(F.col("set_id") == F.col("anchor")).select(
        "anchor", "size", "shingles"
    )


def _find_candidate_ring_pairs(
    members: DataFrame, rings: DataFrame, min_percent: int, count_links: bool
) -> DataFrame:
    """Return ring pairs that may contain links, with their anchor `overlap`. `settled` pairs need no verification."""
    anchors = _select_anchors(members)
    cross_anchor_pairs = (
        candidate_pairs(members, min_percent)
        .join(anchors.toDF("left", "left_size", "left_shingles"), "left")
        .join(anchors.toDF("right", "right_size", "right_shingles"), "right")
        .withColumn(
            "overlap",
            F.size(F.array_intersect("left_shingles", "right_shingles")).cast("long"),
        )
        .select(
            F.col("left").alias("left_anchor"),
            F.col("right").alias("right_anchor"),
            "overlap",
            _meets_threshold(
                F.col("overlap"), F.col("left_size") + F.col("right_size"), min_percent
            ).alias("anchors_link"),
        )
    )
    pairs = cross_anchor_pairs.union(
        anchors.select("anchor", "anchor", F.size("shingles"), F.lit(True))
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            rings.select(
                F.col("anchor").alias(f"{side}_anchor"), F.struct("*").alias(side)
            ),
            f"{side}_anchor",
        )

    def sum_sides(field: str) -> Column:
        return F.col(f"left.{field}") + F.col(f"right.{field}")

    left_ring = F.col("left.ring")
    right_ring = F.col("right.ring")
    has_pairs = (
        (F.col("left_anchor") != F.col("right_anchor"))
        | (left_ring < right_ring)
        | ((left_ring == right_ring) & (F.col("left.n_sets") > 1))
    )
    may_link = _meets_threshold(
        F.col("overlap") + sum_sides("max_added"), sum_sides("min_size"), min_percent
    )
    all_link = sum_sides("max_cost") <= F.col("overlap") * (100 + min_percent)
    is_connected = (
        F.col("anchors_link") & (left_ring != _LOOSE) & (right_ring != _LOOSE)
    )
    is_settled = is_connected & all_link if count_links else is_connected
    return pairs.filter(has_pairs & may_link).select(
        "left", "right", "overlap", "anchors_link", is_settled.alias("settled")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, members: DataFrame, rings: DataFrame, min_percent: int
) -> DataFrame:
    """Verify ring pairs by tile, returning each linked set's link count and a connected `peer` per tile pair."""
    tiles = (
        members.join(rings, ["anchor", "ring"])
        .withColumn("tile", F.pmod(F.xxhash64("set_id"), "n_tiles"))
        .repartition("anchor", "ring", "tile")
        .groupBy("anchor", "ring", "tile")
        .agg(
            F.collect_list(
                F.struct("set_id", "size", "copies", "removed", "added")
            ).alias("sets")
        )
        .join(_select_anchors(members), "anchor")
    )
    tile_pairs = pairs
    for side in ("left", "right"):
        tile_pairs = tile_pairs.withColumn(
            f"{side}_tile",
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{side}.n_tiles") - 1)),
        )
    same_ring = F.col("left") == F.col("right")
    tile_pairs = tile_pairs.filter(
        ~same_ring | (F.col("left_tile") <= F.col("right_tile"))
    ).select(
        "overlap",
        (same_ring & (F.col("left_tile") == F.col("right_tile"))).alias("same_tile"),
        *(
            F.array(f"{side}.anchor", f"{side}.ring", f"{side}_tile").alias(side)
            for side in ("left", "right")
        ),
    )
    keyed_tiles = tiles.select(F.array("anchor", "ring", "tile"), "shingles", "sets")
    for side in ("left", "right"):
        tile_pairs = tile_pairs.join(
            keyed_tiles.toDF(side, f"{side}_anchor", f"{side}_sets"), side
        ).drop(side)
    return tile_pairs.mapInArrow(
        partial(_compare_tiles, min_percent), "set_id LONG, n_links LONG, peer LONG"
    )


class _Tile:
    """Sets stored as deltas from their anchor: set `owner[i]` has `shingle[i]` added (`sign` 1) or removed (-1)."""

    def __init__(self, anchor: pa.Array, sets: pa.StructArray):
        self.anchor = np.sort(anchor.to_numpy())
        self.ids, self.sizes, self.copies = (
            sets.field(name).to_numpy() for name in ("set_id", "size", "copies")
        )
        added = sets.field("added")
        removed = sets.field("removed")
        set_indices = [
            enumerate_runs(list_lengths(deltas))[0] for deltas in (added, removed)
        ]
        self.owner = np.concatenate(set_indices)
        self.shingle = np.concatenate(
            [added.flatten().to_numpy(), removed.flatten().to_numpy()]
        )
        self.sign = np.repeat([1, -1], [len(indices) for indices in set_indices])

    def gain_against(self, anchor: np.ndarray) -> np.ndarray:
        """Return each set's overlap with `anchor`, minus the overlap of this tile's anchor with `anchor`."""
        gains = self.sign * (find_sorted(anchor, self.shingle) >= 0)
        return np.bincount(self.owner, gains, len(self.ids)).astype(np.int64)

    def changes_to(self, shingles: np.ndarray) -> np.ndarray:
        col_idx = find_sorted(shingles, self.shingle)
        deltas = np.zeros((len(self.ids), len(shingles)), np.float32)
        deltas[self.owner[col_idx >= 0], col_idx[col_idx >= 0]] = self.sign[
            col_idx >= 0
        ]
        return deltas


def _compute_overlaps(left: _Tile, right: _Tile, anchor_overlap: int) -> np.ndarray:
    """Compute pairwise overlaps of indicator vectors as (a + x)(b + y) = ab + xb + ay + xy; ab is `anchor_overlap`."""
    overlaps = (
        anchor_overlap
        + left.gain_against(right.anchor)[:, None]
        + right.gain_against(left.anchor)
    )
    changed_in_both = np.intersect1d(left.shingle, right.shingle)
    for start in range(0, len(changed_in_both), _SHINGLES_PER_PRODUCT):
        shingles = changed_in_both[start : start + _SHINGLES_PER_PRODUCT]
        overlaps += (left.changes_to(shingles) @ right.changes_to(shingles).T).astype(
            np.int64
        )
    return overlaps


def _compare_tiles(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = []
        for row, (overlap, same_tile) in enumerate(
            zip(batch["overlap"].to_pylist(), batch["same_tile"].to_pylist())
        ):
            left = _Tile(
                batch["left_anchor"][row].values, batch["left_sets"][row].values
            )
            right = _Tile(
                batch["right_anchor"][row].values, batch["right_sets"][row].values
            )
            linked = _meets_threshold(
                _compute_overlaps(left, right, overlap),
                left.sizes[:, None] + right.sizes,
                min_percent,
            )
            if same_tile:
                linked &= left.ids[:, None] < right.ids
            ids = np.concatenate([left.ids, right.ids])
            n_links = np.concatenate([linked @ right.copies, left.copies @ linked])
            rows, columns = np.nonzero(linked)
            peers = ids[label_components(len(ids), rows, columns + len(left.ids))]
            results.append(np.stack([ids, n_links, peers])[:, n_links > 0])
        if results:
            yield pa.record_batch(
                list(np.ascontiguousarray(np.hstack(results))),
                ["set_id", "n_links", "peer"],
            )


def _count_links_per_set(
    members: DataFrame, settled_pairs: DataFrame, verified_links: DataFrame
) -> DataFrame:
    """Sum each set's links from exact duplicates, fully linked ring pairs and tile verification."""
    is_self_pair = F.col("left") == F.col("right")
    directed_pairs = settled_pairs.select(
        "left.anchor", "left.ring", "right.n_docs", is_self_pair.alias("is_own")
    ).union(
        settled_pairs.filter(~is_self_pair).select(
            "right.anchor", "right.ring", "left.n_docs", F.lit(False)
        )
    )
    ring_totals = directed_pairs.groupBy("anchor", "ring").agg(
        F.sum("n_docs").alias("n_docs"), F.max("is_own").alias("is_own")
    )
    uncounted_copies = F.when(F.col("is_own"), 0).otherwise(F.col("copies"))
    settled_links = members.join(
        prepare_for_skew_join(ring_totals), ["anchor", "ring"], "left"
    ).select(
        "set_id",
        (F.coalesce("n_docs", F.lit(0)) + uncounted_copies - 1).alias("n_links"),
    )
    return (
        settled_links.union(verified_links.select("set_id", "n_links"))
        .groupBy("set_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
