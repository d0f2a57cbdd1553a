"""Approximate nearest neighbour search using Gaussian random projections and a kd-tree (Sun et al., 2014).

With `m` projections, the projected squared distance between two vectors is their true squared distance times a
chi-square variable with `m` degrees of freedom. A query scans leaves in order of projected distance and computes
exact distances for the candidates. It terminates early once the chi-square distribution implies that any vector
closer than its current k-th neighbour would, with high probability, already have been seen.

The top-level tree is fitted on a sample and partitions all rows into cells; each cell's subtree is built in a
task. A query searches its home cell first, and the resulting distance bound is used to prune the other cells.
Most are pruned if its neighbours are much closer than other vectors, and almost none if the vectors are pure noise.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_alarms.llm.distribute import adaptive_join, share
from fleet_alarms.llm.kd_tree import KdTree
from fleet_alarms.llm.vectors import as_matrix, squared_distances, select_valid_vectors
from fleet_alarms.operators.shipping import pickle_by_value
from fleet_alarms.sources.workspace import materialize

_CELL_KEY = ("dimension", "cell")
_QUERIES_AT_ONCE, _GAPS_AT_ONCE = 256, 1 << 20


@dataclass(frozen=True)
class ProjectionIndex:
    """Configuration for the random projection index.

    Attributes:
        projections: Dimension of the projected space.
        confidence: Minimum probability of finding each true neighbour. A value of 1 gives a brute-force search.
        cell_size: Number of rows, and of queries, that a task holds at a time. Larger cells are split.
        leaf_size: Maximum number of rows per leaf.
        sample_size: Approximate number of hash-sampled rows used to fit the top-level tree.
        seed: Random seed for the projection matrix.
    """

    projections: int = 16
    confidence: float = 0.99
    cell_size: int = 8192
    leaf_size: int = 64
    sample_size: int = 100_000
    seed: int = 0

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors of equal dimension. Every task derives the same projection matrix from the seed."""
        return vectors @ np.random.default_rng(self.seed).standard_normal(
            (vectors.shape[1], self.projections)
        )

    def horizons(
        self, queries: np.ndarray, distances: np.ndarray, quantile: float
    ) -> np.ndarray:
        """Return each query's squared search radius in projected space, with a tolerance for rounding error."""
        return quantile * (distances + 1e-12 * np.abs(queries).max(axis=1)) ** 2


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    index: ProjectionIndex = ProjectionIndex(),
) -> DataFrame:
    """Find the `k` rows of `embeddings` nearest to each query by Euclidean distance, or all if there are fewer.

    Both DataFrames need `vec_id` and `embedding` columns. A query is compared only with vectors of the same
    dimension, excluding the one with its own id. Rows with a null id are ignored, as are vectors that are null,
    zero or have a null or non-finite component. Rows with the same id are treated as a single vector.

    Returns:
        `query_id`, a 1-based `rank` (ties go to the smaller id), `vec_id`, and the exact distance as `score`.
    """
    if k < 1 or not 0 < index.confidence <= 1:
        raise ValueError("k must be positive, and the confidence above 0 and at most 1")
    vectors = materialize(select_valid_vectors(embeddings))
    tree_bc = share(embeddings.sparkSession, _fit_top_level_tree(vectors, index))
    unbounded = F.lit(math.inf).alias("bound")
    indexed_df = materialize(
        _route_to_cells(vectors.select("*", unbounded), tree_bc, index, home=True).drop(
            "bound"
        )
    )
    query_df = materialize(
        _route_to_cells(
            select_valid_vectors(queries).select("*", unbounded),
            tree_bc,
            index,
            home=True,
        )
    )

    home_matches = materialize(_search_cells(indexed_df, query_df, k, index))
    bounds = (
        _rank_top_k(home_matches, k)
        .filter(F.col("rank") == k)
        .selectExpr("query_id AS vec_id", "score AS bound")
    )
    bounded_df = (
        query_df.select("vec_id", "embedding")
        .join(bounds, "vec_id", "left")
        .fillna({"bound": math.inf})
    )
    other_matches = _search_cells(
        indexed_df,
        materialize(_route_to_cells(bounded_df, tree_bc, index, home=False)),
        k,
        index,
    )
    return _rank_top_k(home_matches.unionByName(other_matches), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def measure_recall(
    embeddings: DataFrame, queries: DataFrame, results: DataFrame, k: int
) -> float:
    """Return the recall@k of `results` against a brute-force search, or 1 if there are no true neighbours."""
    ground_truth = nearest_neighbours(
        embeddings, queries, k, ProjectionIndex(confidence=1.0)
    )
    hits = ground_truth.join(
        results.selectExpr("query_id", "vec_id", "true AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection on the power series of the CDF."""
    if probability == 1:
        return math.inf
    low, high = 0.0, 2.0 * degrees_of_freedom + 100
    powers = degrees_of_freedom / 2 + np.arange(int(high) + 100)
    log_gammas = np.array([math.lgamma(power + 1) for power in powers])
    for _ in range(50):
        middle = (low + high) / 2
        cdf = np.exp(powers * math.log(middle / 2) - middle / 2 - log_gammas).sum()
        low, high = (middle, high) if cdf < probability else (low, middle)
    return high


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _batch_by_dimension(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of at most `max_rows` rows with the same vector dimension, each with its embedding matrix."""
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"])
        for dimension in pc.unique(dimensions):
            group = batch.filter(pc.equal(dimensions, dimension))
            for offset in range(0, len(group), max_rows):
                chunk = group.slice(offset, max_rows)
                yield chunk, as_matrix(chunk["embedding"])


def _fit_top_level_tree(vectors: DataFrame, index: ProjectionIndex) -> KdTree:
    count = vectors.count()
    if count <= index.cell_size:
        return KdTree(np.zeros((1, index.projections)), 0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _batch_by_dimension(batches, index.cell_size):
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "projected": list(index.project(matrix))}
            )

    sample = vectors.filter(
        F.pmod(F.xxhash64("vec_id"), F.lit(count)) < max(index.sample_size, 100)
    )
    projected = (
        sample.mapInArrow(
            pickle_by_value(project), "vec_id long, projected array<double>"
        )
        .toArrow()
        .sort_by("vec_id")
    )
    # Target 75% of the cell size limit so that sampling error rarely causes a cell to overflow.
    return KdTree(
        as_matrix(projected["projected"]),
        math.ceil(math.log2(count / (0.75 * index.cell_size))),
    )


def _route_to_cells(
    vectors: DataFrame, tree_bc: Broadcast, index: ProjectionIndex, home: bool
) -> DataFrame:
    """Assign each vector its home `cell`, or replicate it to every other cell that may have a match within `bound`."""
    quantile = chi_square_quantile(index.confidence, index.projections)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _batch_by_dimension(
            batches, 1 + _GAPS_AT_ONCE // len(tree_bc.value.leaves)
        ):
            projected = index.project(matrix)
            rows = np.arange(len(batch))
            cells = tree_bc.value.locate(projected)
            if not home:
                sq_radii = index.horizons(matrix, batch["bound"].to_numpy(), quantile)
                in_radius = tree_bc.value.squared_gaps(projected) <= sq_radii[:, None]
                in_radius[rows, cells] = False
                rows, cells = np.nonzero(in_radius)
            for offset in range(0, len(rows), index.cell_size):
                chunk = slice(offset, offset + index.cell_size)
                yield batch.take(rows[chunk]).append_column(
                    "cell", pa.array(cells[chunk])
                )

    routed_df = vectors.mapInArrow(
        pickle_by_value(route), f"{vectors.schema.toNullable().toDDL()}, cell long"
    )
    return routed_df.withColumn("dimension", F.size("embedding"))


def _search_cells(
    vectors: DataFrame, queries: DataFrame, k: int, index: ProjectionIndex
) -> DataFrame:
    """Run each cell's queries. Both sides are salted to limit group size, and every pair of buckets is cogrouped."""

    def count_buckets(df: DataFrame, salt_col: str) -> DataFrame:
        return df.groupBy(*_CELL_KEY).agg(
            F.ceil(F.count("*") / index.cell_size).alias(f"{salt_col}s")
        )

    bucket_counts = materialize(
        count_buckets(vectors, "row_share").join(
            count_buckets(queries, "query_share"), list(_CELL_KEY)
        )
    )

    def salt_and_group(df: DataFrame, salt_col: str, other_salt_col: str):
        return (
            adaptive_join(df, bucket_counts, _CELL_KEY, salt_by="vec_id", how="inner")
            .withColumn(salt_col, F.pmod(F.xxhash64("vec_id"), f"{salt_col}s"))
            .withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{other_salt_col}s") - 1)),
            )
            .drop("row_shares", "query_shares")
            .groupBy(*_CELL_KEY, "row_share", "query_share")
        )

    quantile = chi_square_quantile(index.confidence, index.projections)
    search = pickle_by_value(
        lambda vector_table, query_table: _search_cell(
            vector_table, query_table, k, index, quantile
        )
    )
    groups = salt_and_group(vectors, "row_share", "query_share").cogroup(
        salt_and_group(queries, "query_share", "row_share")
    )
    return groups.applyInArrow(search, "query_id long, vec_id long, score double")


def _search_cell(
    vectors: pa.Table,
    queries: pa.Table,
    k: int,
    index: ProjectionIndex,
    quantile: float,
) -> pa.Table:
    """Return each query's `k` nearest vectors in the cell that are within its distance bound."""
    results = [
        pa.table(
            {
                "query_id": np.zeros(0, np.int64),
                "vec_id": np.zeros(0, np.int64),
                "score": np.zeros(0),
            }
        )
    ]
    if len(vectors):
        cell = _Cell(vectors.sort_by("vec_id"), index)
        batches = filter(len, queries.combine_chunks().to_batches(_QUERIES_AT_ONCE))
        results += [cell.search(batch, k, quantile) for batch in batches]
    return pa.concat_tables(results)


class _Cell:
    """A cell's vectors, sorted by id, and the kd-tree built on their projections."""

    def __init__(self, vectors: pa.Table, index: ProjectionIndex) -> None:
        self._index = index
        self._ids = vectors["vec_id"].to_numpy()
        self._vectors = as_matrix(vectors["embedding"])
        projected = index.project(self._vectors)
        self._tree = KdTree(
            projected, math.ceil(math.log2(len(vectors) / index.leaf_size))
        )
        self._leaves = np.full(
            (len(self._tree.leaves), max(map(len, self._tree.leaves))), -1
        )
        for padded, rows in zip(self._leaves, self._tree.leaves):
            padded[: len(rows)] = rows
        self._projected = projected[self._leaves]

    def search(self, query_batch: pa.RecordBatch, k: int, quantile: float) -> pa.Table:
        """Run a vectorised nearest-first leaf scan, stopping each query once no leaf is left in its search radius."""
        query_ids = query_batch["vec_id"].to_numpy()
        bounds = query_batch["bound"].to_numpy()
        queries = as_matrix(query_batch["embedding"])
        projected = self._index.project(queries)
        leaf_sq_dists = self._tree.squared_gaps(projected)
        nearest = np.full((len(query_batch), k), -1)
        distances = np.full((len(query_batch), k), np.inf)
        for leaves in np.argsort(leaf_sq_dists, axis=1, kind="stable").T:
            max_dists = np.minimum(bounds, distances[:, -1])
            sq_radii = self._index.horizons(queries, max_dists, quantile)
            if not len(
                active := np.flatnonzero(
                    leaf_sq_dists[np.arange(len(query_batch)), leaves] <= sq_radii
                )
            ):
                break
            rows = self._leaves[leaves[active]]
            offsets = self._projected[leaves[active]] - projected[active, None]
            is_candidate = (
                np.einsum("ijk,ijk->ij", offsets, offsets) <= sq_radii[active, None]
            )
            is_candidate &= (rows >= 0) & (self._ids[rows] != query_ids[active, None])
            exact_dists = np.full(rows.shape, np.inf)
            pair_queries = active[np.nonzero(is_candidate)[0]]
            exact_dists[is_candidate] = np.sqrt(
                squared_distances(
                    queries, pair_queries, self._vectors, rows[is_candidate]
                )
            )

            improved = (is_candidate & (exact_dists <= max_dists[active, None])).any(
                axis=1
            )
            active = active[improved]
            merged_rows = np.hstack([nearest[active], rows[improved]])
            merged_dists = np.hstack([distances[active], exact_dists[improved]])
            top_k = (
                np.arange(len(active))[:, None],
                np.lexsort((merged_rows, merged_dists))[:, :k],
            )
            nearest[active], distances[active] = merged_rows[top_k], merged_dists[top_k]
        is_valid = np.isfinite(distances) & (distances <= bounds[:, None])
        pair_queries = query_ids[np.nonzero(is_valid)[0]]
        return pa.table(
            {
                "query_id": pair_queries,
                "vec_id": self._ids[nearest[is_valid]],
                "score": distances[is_valid],
            }
        )
