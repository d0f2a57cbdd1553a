"""Approximate nearest neighbour search by cosine similarity, without comparing all pairs.

The points are partitioned into cells of bounded size, and each query first searches its own cell. That gives a
radius containing any neighbour that is better by more than the tolerance. Probing every cell in that radius
guarantees the tolerance, but the number of such cells grows with the data. Nearly all better neighbours lie in the
few closest cells, so when a recall below 1 is acceptable, a sample is used to calibrate the *reach*: the fraction
of the squared radius to search. The cost per query is then nearly independent of the number of points.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_alarms.operators.cell_tree import (
    CellTree,
    partition_into_cells,
    vector_matrix,
)
from fleet_alarms.operators.shipping import pickle_by_value
from fleet_alarms.sources.workspace import materialize

# Approximate number of vectors per matrix block, regardless of a cell's size or how many queries probe it.
_BLOCK_SIZE = 1_024
_RECALL_SAMPLE_SIZE = 1_024
_SHORT_REACHES = (0.125, 0.25, 0.5)
_FULL_REACH = 1.0
_ROUNDING_EPSILON = 1e-12

# A query's `floor` is its k-th best similarity so far. This sentinel means it has fewer than k neighbours.
_NO_MIN_SIMILARITY = -2.0


def find_nearest_neighbours(
    points: DataFrame,
    k: int,
    tolerance: float,
    share: float = 1.0,
    cell_size: int = 2_048,
) -> DataFrame:
    """Find the `k` most similar points for each point flagged `is_query`, including the point itself.

    Args:
        points: Rows with a unique string `id`, a unit-length `vector` and an `is_query` flag.
        tolerance: How far the similarity at each rank may fall below the exact result; 0 is exact.
        share: Target recall: the fraction of results that must be within the tolerance. At 1, a cell is pruned only
            if it is provably not needed. Below 1, recall is measured on a hash sample of about a thousand queries.
        cell_size: The typical number of points per cell.

    Returns:
        Rows of `id`, `neighbour_id` and their exact `similarity`.
    """
    tree, assigned_points = partition_into_cells(
        points.select("id", "vector", "is_query"), cell_size
    )
    point_blocks = materialize(_pack_into_blocks(assigned_points, "id", "vector"))
    queries = assigned_points.filter("is_query")
    local_top_k = materialize(
        _select_top_k(
            _score_candidates(
                queries.withColumn("floor", F.lit(_NO_MIN_SIMILARITY)), point_blocks, k
            ),
            k,
        )
    )
    if tree.n_cells == 1:
        return local_top_k
    threshold = (
        F.when(F.count("*") == k, F.min("similarity"))
        .otherwise(_NO_MIN_SIMILARITY)
        .alias("floor")
    )
    queries = materialize(
        queries.join(local_top_k.groupBy("id").agg(threshold), "id").select(
            "id", "vector", "floor", "cell"
        )
    )

    def search(query_df: DataFrame, search_tolerance: float, reach: float) -> DataFrame:
        unresolved = (
            query_df.filter(F.col("floor") + search_tolerance < 1)
            .repartition("cell")
            .sortWithinPartitions("cell")
        )
        route_queries = pickle_by_value(
            partial(
                _route_queries_to_cells,
                tree=tree,
                tolerance=search_tolerance,
                reach=reach,
            )
        )
        probes = materialize(
            unresolved.mapInArrow(route_queries, unresolved.schema.toNullable())
        )
        return _select_top_k(
            local_top_k.join(query_df, "id", "left_semi").unionByName(
                _score_candidates(probes, point_blocks, k)
            ),
            k,
        )

    return search(
        queries,
        tolerance,
        (
            _calibrate_search_radius(search, queries, tolerance, share)
            if share < 1
            else _FULL_REACH
        ),
    )


def _calibrate_search_radius(
    search: Callable[..., DataFrame], queries: DataFrame, tolerance: float, share: float
) -> float:
    """Return the smallest reach that meets the target recall on a query sample, compared with an exact search."""
    query_sample = materialize(
        queries.orderBy(F.xxhash64("id"), "id").limit(_RECALL_SAMPLE_SIZE)
    )

    def collect_similarities(search_tolerance: float, reach: float) -> np.ndarray:
        results = (
            search(query_sample, search_tolerance, reach)
            .select("id", "similarity")
            .collect()
        )
        return np.array([similarity for _, similarity in sorted(results)])

    min_similarities = (
        collect_similarities(0.0, _FULL_REACH) - tolerance - _ROUNDING_EPSILON
    )
    sufficient_reaches = (
        reach
        for reach in _SHORT_REACHES
        if np.mean(collect_similarities(tolerance, reach) >= min_similarities) >= share
    )
    return (
        next(sufficient_reaches, _FULL_REACH) if len(min_similarities) else _FULL_REACH
    )


def _pack_into_blocks(df: DataFrame, *fields: str) -> DataFrame:
    """Pack each `cell` into blocks of about `_BLOCK_SIZE` rows. The tree's size limit bounds the broadcast table."""
    block_counts = df.groupBy("cell").agg(
        F.ceil(F.count("*") / _BLOCK_SIZE).alias("n_blocks")
    )
    return (
        df.join(F.broadcast(block_counts), "cell")
        .groupBy("cell", F.pmod(F.hash("id"), F.col("n_blocks")))
        .agg(F.collect_list(F.struct(*fields)).alias("block"))
        .select("cell", "block")
    )


def _score_candidates(probes: DataFrame, point_blocks: DataFrame, k: int) -> DataFrame:
    block_pairs = (
        _pack_into_blocks(probes, "id", "vector", "floor")
        .toDF("cell", "visitors")
        .join(point_blocks.hint("merge"), "cell")
    )
    return block_pairs.mapInArrow(
        pickle_by_value(partial(_compute_block_similarities, k=k)),
        "id string, neighbour_id string, similarity double",
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour_id")
    )
    return (
        candidates.withColumn("place", rank).filter(F.col("place") <= k).drop("place")
    )


def _route_queries_to_cells(
    batches: Iterator[pa.RecordBatch], tree: CellTree, tolerance: float, reach: float
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to the other cells in its search radius that could hold a match above `floor + tolerance`.

    A query with too few neighbours probes all cells, so that a reduced radius never leaves its result incomplete.
    """
    for batch in filter(len, batches):
        assigned_cells = batch["cell"].to_numpy()
        thresholds = batch["floor"].to_numpy()
        queries = batch.drop_columns("cell")
        squared_radii = np.where(
            thresholds == _NO_MIN_SIMILARITY,
            np.inf,
            reach * (2 - 2 * (thresholds + tolerance)) + _ROUNDING_EPSILON,
        )
        for cell, query_idx in tree.cells_near(
            vector_matrix(batch["vector"]), squared_radii
        ):
            if len(probe_idx := query_idx[assigned_cells[query_idx] != cell]):
                yield queries.take(probe_idx).append_column(
                    "cell", pa.repeat(cell, len(probe_idx))
                )


def _compute_block_similarities(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` candidates from its paired block, keeping only those above the query's `floor`."""
    for batch in batches:
        for query_block, point_block in zip(
            batch["visitors"], batch["block"], strict=True
        ):
            query_ids, query_vectors, thresholds = query_block.values.flatten()
            point_ids, point_vectors = point_block.values.flatten()
            similarity = vector_matrix(query_vectors) @ vector_matrix(point_vectors).T
            thresholds = thresholds.to_numpy()
            improved_idx = np.flatnonzero(similarity.max(axis=1) > thresholds)
            n_candidates = min(k, len(point_ids))
            query_idx = np.repeat(improved_idx, n_candidates)
            point_idx = np.argpartition(
                similarity[improved_idx], -n_candidates, axis=1
            )[:, -n_candidates:].ravel()
            top_scores = similarity[query_idx, point_idx]
            columns = [
                query_ids.take(query_idx),
                point_ids.take(point_idx),
                np.minimum(top_scores, 1),
            ]
            yield pa.record_batch(columns, ["id", "neighbour_id", "similarity"]).filter(
                top_scores > thresholds[query_idx]
            )
