"""Multi-hop graph algorithms: connected components and tree roots.

These graphs have a large diameter because their edges connect neighbours in time. Message passing
at one hop per job would take thousands of jobs. Instead, tasks resolve all edges within bounded time
ranges, a few ranges at a time, and only edges that cross ranges go into much smaller follow-up jobs.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_alarms.operators.chunks import rebatch_by_group
from fleet_alarms.operators.shipping import pickle_by_value
from fleet_alarms.sources.workspace import materialize

# Each subsequent pass over a grid increases the tile width by a factor of 2 ** 4.
_TILE_GROWTH_BITS = 4

_LABEL_SCHEMA = "node long, label long, grid long, x long, y long"


def grid_components(edges: DataFrame, tile_bits: int = 9) -> DataFrame:
    """Find the connected components of a graph whose edges connect neighbours on grids.

    Args:
        edges: The endpoint IDs `node` and `neighbour`, and the edge's location: its `grid` and
            non-negative `x` and `y` coordinates. All columns are longs.
        tile_bits: Edges in the same square tile of width `2 ** tile_bits` go to the same task.

    Returns:
        Each `node` that has an edge, with the smallest node ID in its component as `component`.
    """
    tile = F.xxhash64(
        "grid", F.shiftright("x", tile_bits), F.shiftright("y", tile_bits)
    )
    local_labels = _apply_by_tile(edges, tile, _label_locally, _LABEL_SCHEMA)
    labels = local_labels.groupBy("node").agg(
        F.min("label").alias("component"), F.max("label").alias("largest")
    )

    # A node with different labels in different tiles connects those labels, forming a much smaller graph.
    label_conflicts = materialize(
        local_labels.join(labels.where(F.col("largest") > F.col("component")), "node")
        .where(F.col("label") > F.col("component"))
        .selectExpr("label AS node", "component AS neighbour", "grid", "x", "y")
        .dropDuplicates(["node", "neighbour"])
    )
    if label_conflicts.isEmpty():
        return labels.drop("largest")
    merged_labels = grid_components(
        label_conflicts, tile_bits + _TILE_GROWTH_BITS
    ).toDF("component", "merged")
    return labels.join(merged_labels, "component", "left").selectExpr(
        "node", "coalesce(merged, component) AS component"
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge components along the given edges (in-memory union-find). Each label is its component's smallest index."""
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _apply_by_tile(
    df: DataFrame, tile: Column, func: Callable, schema: str
) -> DataFrame:
    """Apply `func` to chunks of complete tiles, so that worker memory does not grow with partition size."""

    def apply_to_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            func(chunk.drop(columns="tile"))
            for chunk in rebatch_by_group(batches, ["tile"])
        )

    tiled = df.withColumn("tile", tile).repartition("tile").sortWithinPartitions("tile")
    return materialize(tiled.mapInPandas(pickle_by_value(apply_to_chunks), schema))


def _label_locally(edges: pd.DataFrame) -> pd.DataFrame:
    """Label each node with the smallest node ID reachable through the given edges."""
    endpoints = np.concatenate([edges.node, edges.neighbour])
    nodes, first_indices, node_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    labels = merge_labels(np.arange(len(nodes)), *np.split(node_indices, 2))
    return edges.loc[first_indices % len(edges), ["grid", "x", "y"]].assign(
        node=nodes, label=nodes[labels]
    )


def tree_roots(nodes: DataFrame, stretch: Column) -> DataFrame:
    """Find the root of every node in a forest.

    Args:
        nodes: Rows with a `vin`, a `node` ID unique within that VIN, and a `parent` ID.
            A root is its own parent.
        stretch: A partition key, such as the day, shared by a bounded number of nodes likely to be connected.

    Returns:
        The nodes with their `root` and `depth`, the number of edges to the root.
    """
    schema = (
        "vin string, node long, parent long, root long, depth long, settled boolean"
    )
    local_roots = _apply_by_tile(
        nodes, F.xxhash64("vin", stretch), _advance_ancestors_locally, schema
    )
    boundary_keys = (
        local_roots.where(~F.col("settled"))
        .select("vin", F.col("root").alias("node"))
        .distinct()
    )
    boundary_nodes = materialize(
        local_roots.join(boundary_keys, ["vin", "node"], "left_semi")
    )
    while not boundary_nodes.where(~F.col("settled")).isEmpty():
        boundary_nodes = materialize(_advance_ancestors(boundary_nodes, boundary_nodes))
    return _advance_ancestors(local_roots, boundary_nodes).drop("settled")


def _advance_ancestors(nodes: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Run one pointer-jumping step: point each unresolved node at its current ancestor's furthest known ancestor."""
    lookup = ancestors.select(
        "vin",
        F.col("node").alias("root"),
        F.struct("root", "depth", "settled").alias("onward"),
    )
    joined = nodes.where(~F.col("settled")).join(lookup, ["vin", "root"])
    return nodes.where("settled").unionByName(
        joined.selectExpr(
            "vin",
            "node",
            "parent",
            "onward.root",
            "depth + onward.depth AS depth",
            "onward.settled",
        )
    )


def _advance_ancestors_locally(nodes: pd.DataFrame) -> pd.DataFrame:
    """Resolve each node to its root, marking it `settled`, or to its first ancestor outside this chunk."""
    indices = np.arange(len(nodes))
    parent_indices = pd.MultiIndex.from_arrays([nodes.vin, nodes.node]).get_indexer(
        pd.MultiIndex.from_arrays([nodes.vin, nodes.parent])
    )
    is_boundary = parent_indices < 0
    roots = np.where(is_boundary, indices, parent_indices)
    depth = (roots != indices).astype(np.int64)
    while (roots != roots[roots]).any():
        depth, roots = depth + depth[roots], roots[roots]
    return nodes.assign(
        root=nodes.parent.to_numpy()[roots],
        depth=depth + is_boundary[roots],
        settled=~is_boundary[roots],
    )
