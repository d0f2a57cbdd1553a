"""Partition vectors into cells of bounded size, using a kd-tree built in a few Spark passes.

In each pass, every oversized cell gets its own task, which fits a subtree on a sample of its points and splits it
into up to a few hundred cells. Two passes therefore handle a few hundred million points. Only the splits are collected.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_alarms.operators.shipping import pickle_by_value
from fleet_alarms.sources.workspace import materialize

# Soft limit on the cell count, since the tree is sent to every task. The cell size is increased to stay near it.
_MAX_CELLS = 1 << 19
_SAMPLE_SIZE, _FEWEST_TO_CUT = 4_096, 16

# The children of node n are 2n and 2n + 1, which have to fit in a long.
_ROOT, _LAST_PARENT = 1, (1 << 62) - 1
_SPLIT_SCHEMA = pa.schema(
    {"node": pa.int64(), "axis": pa.int64(), "level": pa.float64()}
)


class CellTree:
    """A kd-tree whose leaves are the cells. Vectors above a node's split threshold go to its right child."""

    def __init__(self, splits: pa.Table) -> None:
        self._nodes, self._axes, self._levels = (
            column.to_numpy() for column in splits.sort_by("node").columns
        )
        self.n_cells = len(splits) + 1

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell ID of each vector."""
        cells = np.full(len(vectors), _ROOT)
        rows = np.arange(len(vectors))
        while len(rows := rows[self._is_cut(cells[rows])]):
            split_indices = self._nodes.searchsorted(cells[rows])
            cells[rows] = 2 * cells[rows] + (
                vectors[rows, self._axes[split_indices]] > self._levels[split_indices]
            )
        return cells

    def cells_near(
        self, vectors: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell that overlaps any vector's search radius, with the row indices of those vectors."""
        stack = [(_ROOT, np.arange(len(vectors)), np.zeros(vectors.shape))]
        while stack:
            node, rows, squared_offsets = stack.pop()
            if not self._is_cut(node):
                yield node, rows
                continue
            split_index = self._nodes.searchsorted(node)
            offsets = vectors[rows, self._axes[split_index]] - self._levels[split_index]
            for child, is_outside in (
                (2 * node, offsets > 0),
                (2 * node + 1, offsets <= 0),
            ):
                child_squared_offsets = squared_offsets.copy()
                child_squared_offsets[is_outside, self._axes[split_index]] = (
                    offsets[is_outside] ** 2
                )
                if (
                    in_radius := child_squared_offsets.sum(axis=1)
                    <= squared_radii[rows]
                ).any():
                    stack.append(
                        (child, rows[in_radius], child_squared_offsets[in_radius])
                    )

    def _is_cut(self, nodes: np.ndarray | int) -> np.ndarray:
        return self._nodes.searchsorted(nodes, "left") < self._nodes.searchsorted(
            nodes, "right"
        )


def vector_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def partition_into_cells(
    points: DataFrame, cell_size: int
) -> tuple[CellTree, DataFrame]:
    """Build a tree over rows with a unique `id` and a `vector`, and materialize the rows with their `cell`.

    Cells are split down to about `cell_size` points. A cell over twice that size contains duplicates of one vector.
    """
    splits = _SPLIT_SCHEMA.empty_table()
    assigned = materialize(points.withColumn("cell", F.lit(_ROOT).cast("long")))
    cell_size = max(cell_size, assigned.count() // _MAX_CELLS)
    while len(new_splits := _split_oversized_cells(assigned, cell_size)):
        splits = pa.concat_tables([splits, new_splits])
        assign_cells = pickle_by_value(partial(_assign_cells, tree=CellTree(splits)))
        assigned = materialize(
            assigned.drop("cell").mapInArrow(assign_cells, assigned.schema.toNullable())
        )
    return CellTree(splits), assigned


def _split_oversized_cells(points: DataFrame, cell_size: int) -> pa.Table:
    oversized = (
        points.groupBy("cell")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 2 * cell_size)
    )
    sample = points.join(F.broadcast(oversized), "cell").filter(
        F.pmod(F.xxhash64("cell", "id"), "size") < _SAMPLE_SIZE
    )
    fit = pickle_by_value(
        lambda cell_sample: _fit_subtree(cell_sample.sort_by("id"), cell_size)
    )
    return (
        sample.groupBy("cell")
        .applyInArrow(fit, "node long, axis long, level double")
        .toArrow()
    )


def _fit_subtree(sample: pa.Table, cell_size: int) -> pa.Table:
    """Recursively split a cell at the mean of its highest-variance axis while enough sample points remain."""
    max_leaf_samples = max(
        cell_size * len(sample) / sample["size"][0].as_py(), _FEWEST_TO_CUT
    )
    stack = [
        (sample["cell"][0].as_py(), vector_matrix(sample["vector"].combine_chunks()))
    ]
    splits = []
    while stack:
        node, vectors = stack.pop()
        if len(vectors) <= max_leaf_samples or node > _LAST_PARENT:
            continue
        axis = vectors.var(axis=0).argmax()
        threshold = vectors[:, axis].mean()
        is_above = vectors[:, axis] > threshold
        if is_above.any() and not is_above.all():
            splits.append({"node": node, "axis": axis, "level": threshold})
            stack += [(2 * node, vectors[~is_above]), (2 * node + 1, vectors[is_above])]
    return pa.Table.from_pylist(splits, _SPLIT_SCHEMA)


def _assign_cells(
    batches: Iterator[pa.RecordBatch], tree: CellTree
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield batch.append_column(
            "cell", pa.array(tree.locate(vector_matrix(batch["vector"])))
        )
