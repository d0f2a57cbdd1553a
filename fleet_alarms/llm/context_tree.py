"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) from a table of byte n-grams.

A byte is eight binary decisions, and each of the 255 possible decisions has a context tree over the preceding
bytes. Each node gives equal weight to its Krichevsky-Trofimov (KT) estimate and the product of its
children's probabilities. Given the training counts, a bit's probability is a posterior-weighted mixture of
the estimates at all depths.

N-grams are packed into longs, with the predicted byte least significant and older bytes above it. Each two-byte
context's subtree is weighted within one task. The top levels, depths 0 and 1, have at most 257 * 255 nodes.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_alarms.llm.distribute import share
from fleet_alarms.operators.shipping import pickle_by_value

SUBTREE_DEPTH = 2


class _Nodes(NamedTuple):
    """Bit counts, log weighted probabilities and KT estimate weights for the nodes at one depth."""

    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_weight: np.ndarray

    def predict(
        self, node_idx: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return each bit's probability, mixing its node's KT estimate with the prediction from the next depth."""
        zeros = self.zeros[node_idx]
        ones = self.ones[node_idx]
        weight = self.own_weight[node_idx]
        return (
            weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weight) * child_probs
        )


def code_lengths(ngrams_df: DataFrame, depth: int) -> DataFrame:
    """Compute the code length in `bits` of each n-gram's last byte, given the preceding `depth` bytes.

    Args:
        ngrams_df: A materialized DataFrame with each distinct `gram`, its `count` in the training texts
            (possibly 0), and its number of occurrences in all texts (`uses`).
        depth: Context length in bytes. A task holds at most `256 ** (depth - 1)` n-grams for any corpus.
    """
    subtrees = ngrams_df.withColumn(
        "context", F.col("gram").bitwiseAND(0xFFFF00)
    ).groupBy("context")

    def summarize_subtree(subtree: pa.Table) -> pa.Table:
        return pa.concat_tables(
            pa.table(
                {
                    "node": node_ids & 0xFFFF,
                    "zeros": roots.zeros,
                    "ones": roots.ones,
                    "below": roots.log_weighted,
                }
            )
            for node_ids, roots, _ in _compute_subtree_weights(subtree, depth)
        )

    roots_df = subtrees.applyInArrow(
        pickle_by_value(summarize_subtree),
        "node long, zeros double, ones double, below double",
    )
    top_levels_bc = share(
        ngrams_df.sparkSession,
        _compute_top_level_weights(
            roots_df.groupBy("node").sum("zeros", "ones", "below").toArrow()
        ),
    )

    def compute_code_lengths(subtree: pa.Table) -> pa.Table:
        level0, level1 = top_levels_bc.value
        lengths = np.zeros(len(subtree))
        for bit_idx, (_, _, child_probs) in enumerate(
            _compute_subtree_weights(subtree, depth)
        ):
            node_ids, bits = _bit_decisions(subtree["gram"].to_numpy(), bit_idx)
            lengths -= np.log2(
                level0.predict(
                    node_ids & 0xFF,
                    bits,
                    level1.predict(node_ids & 0xFFFF, bits, child_probs),
                )
            )
        return pa.table(
            {"gram": subtree["gram"], "uses": subtree["uses"], "bits": lengths}
        )

    return subtrees.applyInArrow(
        pickle_by_value(compute_code_lengths), "gram long, uses long, bits double"
    )


def _bit_decisions(ngrams: np.ndarray, bit_idx: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf node id and bit value for one bit of each n-gram's last byte.

    A node id consists of its context, followed by a byte holding a leading 1 and the preceding bits.
    """
    return (
        ngrams & ~0xFF | (ngrams & 0xFF | 0x100) >> 8 - bit_idx,
        ngrams >> 7 - bit_idx & 1,
    )


def _compute_subtree_weights(
    subtree: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, _Nodes, np.ndarray]]:
    """Yield the subtree's root ids, root nodes and per-n-gram probabilities for each of the eight bits."""
    ngrams = subtree["gram"].to_numpy()
    counts = subtree["count"].to_numpy()
    for bit_idx in range(8):
        leaf_ids, bits = _bit_decisions(ngrams, bit_idx)
        node_ids, node_idx = np.unique(leaf_ids, return_inverse=True)
        nodes = _compute_node_weights(
            np.bincount(node_idx, counts * (1 - bits)),
            np.bincount(node_idx, counts * bits),
        )
        probs = nodes.predict(node_idx, bits, 0.0)
        for context_bytes in range(depth - 1, SUBTREE_DEPTH - 1, -1):
            node_ids, parent_idx = np.unique(
                node_ids & (1 << 8 * (context_bytes + 1)) - 1, return_inverse=True
            )
            nodes = _compute_node_weights(
                *(
                    np.bincount(parent_idx, sums)
                    for sums in (nodes.zeros, nodes.ones, nodes.log_weighted)
                )
            )
            node_idx = parent_idx[node_idx]
            probs = nodes.predict(node_idx, bits, probs)
        yield node_ids, nodes, probs


def _compute_top_level_weights(child_sums: pa.Table) -> tuple[_Nodes, _Nodes]:
    """Compute the nodes at depths 0 and 1, indexed by id, from the sums over each depth-1 node's children."""
    dense = np.zeros((3, 1 << 16))
    dense[:, child_sums[0].to_numpy()] = [
        column.to_numpy() for column in child_sums.columns[1:]
    ]
    level1 = _compute_node_weights(*dense)
    level0 = _compute_node_weights(
        *(
            sums.reshape(256, 256).sum(axis=0)
            for sums in (level1.zeros, level1.ones, level1.log_weighted)
        )
    )
    return level0, level1


def _compute_node_weights(
    zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray | None = None
) -> _Nodes:
    """Mix each node's KT probability with its children's joint probability. Leaves use only the KT probability."""
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - 2 * math.lgamma(0.5)
    )
    if log_children is None:
        return _Nodes(zeros, ones, log_kt, np.ones(len(zeros)))
    log_total = np.logaddexp(log_kt, log_children)
    return _Nodes(zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total))


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, distinct.tolist()), float, len(distinct))[
        inverse
    ]
