"""Shard vectors into overlapping clusters of bounded size, so that similar vectors share a cluster."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_alarms.llm.distribute import adaptive_join
from fleet_alarms.llm.vectors import as_matrix, normalize_rows
from fleet_alarms.operators.shipping import pickle_by_value
from fleet_alarms.sources.workspace import materialize

_MAX_CENTRES = 256
_SAMPLE_SIZE = 4096
_LLOYD_STEPS = 5
_VECTORS_PER_CHUNK = 8192

# A cluster retaining this fraction of its parent consists of near duplicates, which splitting would only separate.
_UNSPLITTABLE_FRACTION = 0.8


def overlapping_clusters(
    members_df: DataFrame, shard_size: int, overlap: int, threshold: float
) -> DataFrame:
    """Repeatedly split each `cell` with more than `shard_size` vectors using spherical k-means.

    A cell's centroids are fitted on a hash sample of about `_SAMPLE_SIZE` vectors. Each vector is assigned to its
    nearest centroid, and to up to `overlap - 1` more whose clusters are close enough to contain a match.

    Args:
        members_df: A materialized DataFrame with `cell`, `node` (the id), `copies` and `embedding` columns.
        shard_size: Target maximum cluster size. Only unsplittable clusters exceed it.
        overlap: Maximum number of clusters a vector is assigned to per split.
        threshold: Minimum cosine similarity for two vectors to match.

    Returns:
        The same columns, with one row per vector and final cell.
    """
    members_df = members_df.select(
        "cell", "node", "copies", "embedding", F.lit(math.inf).alias("parent_size")
    )
    schema = members_df.schema.toNullable()
    result_df = None

    def fit_centroids(sample: pa.Table) -> pa.Table:
        size = sample["size"][0].as_py()
        max_clusters = min(
            _MAX_CENTRES, math.ceil(1.5 * overlap * size / shard_size) + overlap
        )
        centroids = _k_means(
            normalize_rows(as_matrix(sample.sort_by("draw")["embedding"])),
            max_clusters,
            threshold,
        )
        return pa.table(
            {"cell": sample["cell"][:1], "size": [size], "centres": [centroids.ravel()]}
        )

    def assign_clusters(chunk: pa.Table, model: pa.Table) -> pa.Table:
        if len(chunk):
            points = normalize_rows(as_matrix(chunk["embedding"]))
            row_idx, centroid_idx = _nearest_centres(
                points, as_matrix(model["centres"]), overlap, threshold
            )
            parent_sizes = np.full(len(row_idx), float(model["size"][0].as_py()))
            chunk = (
                chunk.take(row_idx)
                .set_column(4, "parent_size", [parent_sizes])
                .set_column(5, "centre", [centroid_idx])
            )
        return chunk.rename_columns([*chunk.column_names[:5], "centre"])

    while True:
        sizes_df = members_df.groupBy("cell", "parent_size").agg(
            F.count("*").alias("size")
        )
        should_split = (F.col("size") > shard_size) & (
            F.col("size") < _UNSPLITTABLE_FRACTION * F.col("parent_size")
        )
        sizes_df = materialize(sizes_df.filter(should_split).select("cell", "size"))
        if not sizes_df.count():
            return (
                members_df if result_df is None else members_df.unionByName(result_df)
            ).drop("parent_size")
        with_size_df = adaptive_join(members_df, sizes_df, ["cell"], salt_by="node")
        finished_df = with_size_df.filter("size IS NULL").drop("size")
        result_df = (
            finished_df if result_df is None else result_df.unionByName(finished_df)
        )

        oversized_df = with_size_df.filter("size IS NOT NULL").withColumn(
            "draw", F.xxhash64("cell", "node")
        )
        sample_df = oversized_df.filter(F.pmod("draw", "size") < _SAMPLE_SIZE)
        models = sample_df.groupBy("cell").applyInArrow(
            pickle_by_value(fit_centroids),
            "cell long, size long, centres array<double>",
        )
        n_chunks = F.ceil(F.col("size") / _VECTORS_PER_CHUNK)
        by_chunk = oversized_df.select(
            *members_df.columns, F.pmod("draw", n_chunks).alias("piece")
        ).groupBy("cell", "piece")
        models = models.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), n_chunks - 1))
        ).groupBy("cell", "piece")
        assigned_df = by_chunk.cogroup(models).applyInArrow(
            pickle_by_value(assign_clusters), f"{schema.toDDL()}, centre long"
        )
        members_df = materialize(
            assigned_df.withColumn("cell", F.xxhash64("cell", "centre")).drop("centre")
        )


def _k_means(points: np.ndarray, max_clusters: int, threshold: float) -> np.ndarray:
    """Fit up to `max_clusters` unit centroids. No two seeds match, so a near-duplicate group gets only one."""
    eligible, seeds = np.ones(len(points), bool), []
    while len(seeds) < max_clusters and eligible.any():
        seeds.append(eligible.argmax())
        eligible &= points @ points[seeds[-1]] < threshold
        eligible[seeds[-1]] = False
    centroids = points[seeds]
    for _ in range(_LLOYD_STEPS):
        sums = 0.5 * centroids
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        centroids = normalize_rows(sums)
    return centroids


def _nearest_centres(
    points: np.ndarray, centroids: np.ndarray, overlap: int, threshold: float
) -> tuple:
    """Return cluster assignments as parallel arrays of point indices and centroid indices."""
    distances = np.sqrt(
        np.maximum(2 - 2 * points @ centroids.reshape(-1, points.shape[1]).T, 0)
    )
    nearest = np.argsort(distances, axis=1)[:, :overlap]
    distances = np.take_along_axis(distances, nearest, axis=1)
    row_idx, ranks = np.nonzero(
        distances - distances[:, :1] <= math.sqrt(2 - 2 * threshold)
    )
    return row_idx, nearest[row_idx, ranks]
