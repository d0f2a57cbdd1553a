"""A balanced, array-backed kd-tree over projected vectors."""

import numpy as np


class KdTree:
    """A kd-tree of up to `max_depth` levels that splits each node at the median of its highest-variance axis.

    Attributes:
        leaves: Row indices of the points in each leaf.
        low, high: Lower and upper bounds of each leaf's region. Together the regions cover the whole space.
    """

    def __init__(self, points: np.ndarray, max_depth: int) -> None:
        self.leaves = [np.arange(len(points))]
        self.low = np.full((1, points.shape[1]), -np.inf)
        self.high = np.full((1, points.shape[1]), np.inf)
        self._splits = []
        for _ in range(min(max_depth, len(points).bit_length() - 1)):
            axes = np.array([points[rows].var(axis=0).argmax() for rows in self.leaves])
            sorted_leaves = [
                rows[np.argsort(points[rows, axis], kind="stable")]
                for rows, axis in zip(self.leaves, axes)
            ]
            self.leaves = [
                half
                for rows in sorted_leaves
                for half in np.split(rows, [len(rows) // 2])
            ]
            split_values = points[[upper[0] for upper in self.leaves[1::2]], axes]
            self.low, self.high = np.repeat(self.low, 2, axis=0), np.repeat(
                self.high, 2, axis=0
            )
            self.high[0::2][np.arange(len(axes)), axes] = self.low[1::2][
                np.arange(len(axes)), axes
            ] = split_values
            self._splits.append((axes, split_values))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each point."""
        leaf_ids = np.zeros(len(points), np.int64)
        for axes, split_values in self._splits:
            leaf_ids = 2 * leaf_ids + (
                points[np.arange(len(points)), axes[leaf_ids]] >= split_values[leaf_ids]
            )
        return leaf_ids

    def squared_gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's region, a lower bound for that leaf's points."""
        squared_distances = np.zeros((len(points), len(self.leaves)))
        for coords, low, high in zip(points.T[:, :, None], self.low.T, self.high.T):
            squared_distances += (coords - np.clip(coords, low, high)) ** 2
        return squared_distances
