"""Exact top-k inner product search with two levels of pivot-based pruning.

Global pivots partition the candidates into cells. Each cell is stored as bounded-size blocks, each with its own
distance table (`pivot_table`). A query first searches one block of its most promising cell to get a score threshold.
It is then routed only to cells whose upper bound reaches that threshold, which prunes most tiles on clustered data.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.arrays import enumerate_runs, list_array, list_lengths
from postpulse.llm.corpus import SaveFn, deduplicate_by_key, workspace
from postpulse.llm.pivot_table import (
    MIN_SCORE,
    ROUNDING_TOLERANCE,
    PivotTable,
    select_farthest_first_pivots,
    squared_norms,
)
from postpulse.session import materialize

N_PIVOTS = 16
CANDIDATES_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 1_024

# Global pivots are sent to every task. They are selected from a sample no larger than one block.
_MAX_CELLS = 1_024
_SAMPLE_PER_CELL = 16

_COMPONENTS_PER_BLOCK = 1 << 21
_ROWS_PER_SLICE = 256

_VECTOR_SCHEMA = "vec_id LONG, vector ARRAY<DOUBLE>"


def quantize_vectors(
    vectors: DataFrame, scale: int = 64, column: str = "embedding"
) -> DataFrame:
    """Return `vec_id` and `vector`, quantized to floor(scale * x) and stored as doubles to avoid integer overflow.

    Null vectors, vectors with a null or non-finite component, and rows with a null `vec_id` are dropped. Duplicate
    ids keep the maximum vector.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    is_finite = F.forall(column, lambda component: F.abs(component) < math.inf)
    valid_df = deduplicate_by_key(
        vectors.select("vec_id", column), "vec_id", column
    ).filter(is_finite)
    return valid_df.select(
        F.col("vec_id").cast("long"),
        F.transform(column, quantize_component).alias("vector"),
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    n_pivots: int = N_PIVOTS,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the top `k` candidates per query by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantize_vectors`; other columns are ignored. A query never
    matches its own `vec_id`. Ties are broken by the smaller `vec_id`, and shorter vectors are zero-padded. If there
    are fewer than `k` candidates, all are returned. If either input is empty, the result is empty. Overflow fails
    the job only if a score that belongs in the result does not fit in 64 bits.
    """
    if min(k, n_pivots) < 1:
        raise ValueError("k and n_pivots must be positive")
    columns = F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")
    with workspace(queries.sparkSession) as save:
        index = CellIndex.of(
            save(candidates.select(*columns)), n_pivots, candidates_per_block, save
        )
        query_df = save(queries.select(*columns))
        width = query_df.agg(F.max(F.size("vector"))).first()[0]
        search = partial(
            index.search,
            k=k,
            rows_per_block=_rows_per_block(queries_per_block, width),
            save=save,
        )

        first_pass = search(index.routed(query_df), first_blocks_only=True).groupBy(
            F.col("query_id").alias("vec_id")
        )
        thresholds = first_pass.agg(
            F.when(F.count("*") == k, F.min("score")).alias("needed")
        )
        matches = search(index.routed(query_df.join(thresholds, "vec_id", "left")))

        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        ranked_df = matches.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)
        overflow_check = F.when(
            F.col("score") == MIN_SCORE,
            F.raise_error("a negative score does not fit in 64 bits"),
        )
        return materialize(
            ranked_df.withColumn("score", overflow_check.otherwise(F.col("score")))
        )


@dataclass(frozen=True)
class CellIndex:
    """Candidate index: a pivot, radius and block count per cell, and a row of `members` and pivot table per block."""

    pivots: np.ndarray
    radii: np.ndarray
    n_blocks: np.ndarray
    blocks: DataFrame

    @classmethod
    def of(
        cls,
        candidates: DataFrame,
        n_pivots: int,
        candidates_per_block: int,
        save: SaveFn,
    ) -> "CellIndex":
        n_rows, width = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
        rows_per_block = _rows_per_block(candidates_per_block, width)
        n_cells = min(_MAX_CELLS, math.ceil(n_rows / rows_per_block))
        sample_size = _rows_per_block(_SAMPLE_PER_CELL * n_cells, width)
        sample = (
            candidates.orderBy(F.xxhash64("vec_id"))
            .limit(sample_size)
            .toArrow()["vector"]
            .combine_chunks()
        )
        sample_matrix = _to_matrix(sample, width) if n_rows else np.zeros((1, 0))
        pivots = sample_matrix[
            select_farthest_first_pivots(sample_matrix, max(n_cells, 1))[0]
        ]

        assigned_df = save(
            candidates.mapInArrow(
                partial(_assign_cells, pivots),
                f"{_VECTOR_SCHEMA}, cell LONG, radius DOUBLE",
            )
        )
        radii = np.zeros(len(pivots))
        n_blocks = np.zeros(len(pivots), np.int64)
        for cell, radius, size in (
            assigned_df.groupBy("cell").agg(F.max("radius"), F.count("*")).collect()
        ):
            radii[cell], n_blocks[cell] = radius, math.ceil(size / rows_per_block)
        blocks = _group_into_blocks(assigned_df.drop("radius"), n_blocks, "block")
        schema = f"{blocks.schema.toDDL()}, pivots ARRAY<INT>, distances ARRAY<DOUBLE>"
        return cls(
            pivots,
            radii,
            n_blocks,
            save(blocks.mapInArrow(partial(_add_pivot_tables, n_pivots), schema)),
        )

    def routed(self, queries: DataFrame) -> DataFrame:
        """Route each query to every `cell` whose upper bound reaches its `needed` score threshold.

        If there is no `needed` column, route it only to the cell with the highest-scoring pivot.
        """
        return queries.mapInArrow(
            partial(_route_queries, self.pivots, self.radii),
            f"{_VECTOR_SCHEMA}, needed LONG, cell LONG",
        )

    def search(
        self,
        routed_df: DataFrame,
        k: int,
        rows_per_block: int,
        save: SaveFn,
        first_blocks_only: bool = False,
    ) -> DataFrame:
        """Return each query's top `k` matches in each block of the cells it was routed to.

        The work is split into tiles, each pairing one query block with one candidate block.
        """
        routed_df = save(routed_df)
        n_query_blocks = np.zeros_like(self.n_blocks)
        for cell, size in routed_df.groupBy("cell").count().collect():
            n_query_blocks[cell] = math.ceil(size / rows_per_block)
        n_candidate_blocks = (
            np.minimum(self.n_blocks, 1) if first_blocks_only else self.n_blocks
        )

        def replicate_to_tiles(
            blocks: DataFrame, replica_col: str, n_replicas: np.ndarray
        ):
            active = blocks.filter(_lookup_by_cell(n_replicas) > 0)
            replicas = active.withColumn(
                replica_col,
                F.explode(
                    F.sequence(F.lit(0).cast("long"), _lookup_by_cell(n_replicas) - 1)
                ),
            )
            return replicas.groupBy("cell", "block", "query_block")

        query_tiles = replicate_to_tiles(
            _group_into_blocks(routed_df, n_query_blocks, "query_block"),
            "block",
            n_candidate_blocks,
        )
        candidate_tiles = replicate_to_tiles(
            self.blocks.filter(F.col("block") < _lookup_by_cell(n_candidate_blocks)),
            "query_block",
            n_query_blocks,
        )
        schema = "query_id LONG, vec_id LONG, score LONG"
        return query_tiles.cogroup(candidate_tiles).applyInArrow(
            lambda left, right: _search_tile(k, left, right), schema
        )


def _rows_per_block(requested_rows: int, width: int | None) -> int:
    return max(1, min(requested_rows, _COMPONENTS_PER_BLOCK // (width or 1)))


def _lookup_by_cell(cell_values: np.ndarray) -> Column:
    return F.get(F.lit(cell_values), F.col("cell").cast("int"))


def _group_into_blocks(
    df: DataFrame, n_blocks: np.ndarray, block_col: str
) -> DataFrame:
    """Return one row of `members` per block. Blocks are assigned by id hash so duplicate vectors do not cause skew."""
    block = F.pmod(F.xxhash64("vec_id"), _lookup_by_cell(n_blocks)).alias(block_col)
    return df.groupBy("cell", block).agg(
        F.collect_list(F.struct(*df.drop("cell").columns)).alias("members")
    )


def _to_matrix(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(vectors), max(width, lengths.max())))
    matrix[enumerate_runs(lengths)] = vectors.flatten().to_numpy()
    return matrix


def _slice_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + size]
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _assign_cells(
    pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches, _ROWS_PER_SLICE):
        vectors = _to_matrix(batch["vector"], pivots.shape[1])
        cell = (2 * vectors @ pivots.T - squared_norms(pivots)).argmax(axis=1)
        radius = np.sqrt(squared_norms(vectors - pivots[cell]))
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                "cell": cell,
                "radius": radius,
            }
        )


def _route_queries(
    pivots: np.ndarray, radii: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route queries to cells, using the score upper bound dot(q, p) + |q| * r for a cell with pivot p and radius r."""
    padded_radii = radii + (radii + np.sqrt(squared_norms(pivots))) * ROUNDING_TOLERANCE
    for batch in _slice_batches(batches, _rows_per_block(_ROWS_PER_SLICE, pivots.size)):
        queries = _to_matrix(batch["vector"], pivots.shape[1])[:, : pivots.shape[1]]
        pivot_scores = queries @ pivots.T
        if "needed" in batch.column_names:
            thresholds = batch["needed"].fill_null(MIN_SCORE).to_numpy()
            upper_bounds = np.maximum(
                pivot_scores + np.outer(np.sqrt(squared_norms(queries)), padded_radii),
                MIN_SCORE,
            )
            query_idx, cell = np.nonzero(~(upper_bounds < thresholds[:, None]))
        else:
            thresholds, query_idx, cell = (
                np.full(len(batch), MIN_SCORE),
                np.arange(len(batch)),
                pivot_scores.argmax(axis=1),
            )
        columns = {name: batch[name].take(query_idx) for name in ("vec_id", "vector")}
        yield pa.record_batch(
            {
                **columns,
                "needed": thresholds[query_idx],
                "cell": np.ascontiguousarray(cell),
            }
        )


def _add_pivot_tables(
    n_pivots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _slice_batches(batches, 1):
        pivots, distances = select_farthest_first_pivots(
            _to_matrix(block["members"].flatten().field("vector")), n_pivots
        )
        for name, values in (("pivots", pivots), ("distances", distances.ravel())):
            block = block.append_column(name, list_array([0, len(values)], values))
        yield block


def _search_tile(k: int, query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if len(query_block) and len(candidate_block):
        query_rows = query_block["members"][0].values
        candidate_rows = candidate_block["members"][0].values
        queries = _to_matrix(
            query_rows.field("vector"),
            list_lengths(candidate_rows.field("vector")).max(),
        )
        index = PivotTable(
            candidate_rows.field("vec_id").to_numpy(),
            _to_matrix(candidate_rows.field("vector"), queries.shape[1]),
            candidate_block["pivots"][0].values.to_numpy(),
            candidate_block["distances"][0].values.to_numpy(),
        )
        matches += index.search(
            query_rows.field("vec_id").to_numpy(),
            queries,
            k,
            query_rows.field("needed").to_numpy(),
        )
    return pa.table(
        list(np.ascontiguousarray(np.hstack(matches))), ["query_id", "vec_id", "score"]
    )
