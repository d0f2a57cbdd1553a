"""Robust-pruned flat proximity graph over one shard of unit vectors (Subramanya et al., 2019).

Nodes are row indices. Adjacency lists are matrix rows padded with `NO_NODE`, so that search and pruning can be
vectorized over a batch of nodes. Points are single precision, and all distances are squared.
"""

import numpy as np

from fleet_alarms.llm.arrays import segment_offsets, concat_ranges, sorted_distinct
from fleet_alarms.llm.vectors import squared_distances

NO_NODE = -1

_BATCH, _MEDOIDS = 256, 8
_NO_ENTRY = np.iinfo(np.int64).max - 1

# Range search expands nodes up to this multiple of its threshold, to find matches only reachable through them.
_DETOUR_FACTOR = 1.5


def medoids(points: np.ndarray) -> np.ndarray:
    """Return the search entry points: the point nearest to the centroid of each of a few well-separated clusters.

    A single medoid would fall inside any large group of near duplicates, which has few outgoing edges.
    """
    cosines = [points @ points[0]]
    for _ in range(_MEDOIDS - 1):
        cosines.append(points @ points[np.max(cosines, axis=0).argmin()])
    assignments = np.argmax(cosines, axis=0)
    clusters = [
        np.flatnonzero(assignments == cluster_id)
        for cluster_id in np.unique(assignments)
    ]
    return np.array(
        [rows[np.argmax(points[rows] @ points[rows].mean(axis=0))] for rows in clusters]
    )


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build adjacency lists of up to `degree` neighbours by inserting points in batches of increasing size.

    Each new point is searched for from the medoids, and the visited nodes are pruned to get its neighbours.
    Points in the same batch cannot find each other this way, but nearby ones share neighbours. A second pass
    therefore prunes each adjacency list again, together with the point's nearest two-hop neighbours.
    """
    neighbours = np.full((len(points), degree), NO_NODE)
    entry_points = medoids(points)
    order = np.random.default_rng(0).permutation(len(points))
    boundaries = [
        *2 ** np.arange(_BATCH.bit_length() - 1),
        *range(_BATCH, len(points), _BATCH),
    ]
    for batch in filter(len, np.split(order, boundaries)):
        candidates = np.hstack(
            [
                neighbours[batch],
                greedy_search(points, neighbours, entry_points, batch, beam_width),
            ]
        )
        neighbours[batch] = robust_prune(points, batch, candidates, degree, 1.0)
        _add_reverse_edges(points, neighbours, batch, 1.0)

    first_pass = neighbours.copy()
    for batch in np.array_split(order, 1 + len(order) // _BATCH):
        two_hop = np.sort(first_pass[first_pass[batch]].reshape(len(batch), -1))
        two_hop[:, 1:][two_hop[:, 1:] == two_hop[:, :-1]] = NO_NODE
        distances = np.hstack(
            [
                _distances(points, batch, chunk)
                for chunk in np.split(two_hop, degree, axis=1)
            ]
        )
        nearest = np.take_along_axis(
            two_hop, np.argpartition(distances, degree - 1)[:, :degree], axis=1
        )
        neighbours[batch] = robust_prune(
            points, batch, np.hstack([first_pass[batch], nearest]), degree, alpha
        )
    _add_reverse_edges(points, neighbours, order, alpha)
    return neighbours


def greedy_search(
    points: np.ndarray,
    neighbours: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Run a beam search for each query and return the visited nodes.

    Each step expands the nearest unvisited node among the `beam_width` nearest seen so far. A beam entry is
    packed into one int64, so a plain sort merges in new entries. From high to low bits, it holds the distance,
    the node, and a flag that is 1 until the node is visited.
    """
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, NO_NODE] = True
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    beams = np.empty((len(queries), 0), np.int64)
    visited = []
    while True:
        flat_indices = active[:, None] * seen.shape[1] + candidates
        distance_bits = (
            np.abs(_distances(points, queries[active], candidates))
            .view(np.int32)
            .astype(np.int64)
        )
        entries = np.where(
            seen.take(flat_indices),
            _NO_ENTRY,
            distance_bits << 32 | candidates << 1 | 1,
        )
        seen.put(flat_indices, True)
        beams = np.sort(np.concatenate([beams, entries], axis=1))[:, :beam_width]
        positions = (beams & 1).argmax(axis=1)
        nearest = beams[np.arange(len(beams)), positions]
        beams[np.arange(len(beams)), positions] &= ~1
        if not len(unfinished := np.flatnonzero(nearest & 1)):
            return np.column_stack(visited)
        active = active[unfinished]
        beams = beams[unfinished]
        nodes = (nearest[unfinished] & 0xFFFFFFFF) >> 1
        visited.append(np.full(len(queries), NO_NODE))
        visited[-1][active], candidates = nodes, neighbours[nodes]


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Repeatedly select each node's nearest candidate and prune those `alpha` times closer to it than to the node."""
    distances = _distances(points, nodes, candidates)
    vectors = points.take(candidates, axis=0)
    is_occluded = vectors @ vectors.transpose(0, 2, 1).copy() >= 1 - distances[
        :, None
    ] / (2 * alpha**2)
    rows = np.arange(len(nodes))
    selected = np.full((len(nodes), degree), NO_NODE)
    for position in range(degree):
        nearest = distances.argmin(axis=1)
        selected[:, position] = np.where(
            np.isfinite(distances[rows, nearest]), candidates[rows, nearest], NO_NODE
        )
        distances[
            is_occluded[rows, nearest] | (candidates == selected[:, position, None])
        ] = np.inf
    return selected


def range_search(
    points: np.ndarray, neighbours: np.ndarray, beam_width: int, reach: float
) -> np.ndarray:
    """Query every point and return a symmetric boolean matrix of the pairs found within squared distance `reach`.

    A greedy search from the medoids finds the query's neighbourhood. From the visited nodes and the query's own
    node, a breadth-first search follows edges in both directions as long as it finds nodes in range, with no cap.
    """
    num_points = len(points)
    entry_points = medoids(points)
    sources, positions = np.nonzero(neighbours != NO_NODE)
    targets = neighbours[sources, positions]
    edges = np.concatenate(
        [sources * num_points + targets, targets * num_points + sources]
    )
    sources, targets = np.divmod(sorted_distinct(edges), num_points)
    degrees = np.bincount(sources, minlength=num_points)
    offsets = segment_offsets(degrees)
    in_range = np.zeros((num_points, num_points), bool)
    for queries in np.array_split(np.arange(num_points), 1 + num_points // _BATCH):
        seeds = np.column_stack(
            [
                queries,
                greedy_search(points, neighbours, entry_points, queries, beam_width),
            ]
        )
        seen, frontier = np.zeros((2, len(queries), num_points + 1), bool)
        frontier[np.arange(len(queries))[:, None], seeds] = seen[:, NO_NODE] = True
        while (frontier := frontier & ~seen).any():
            seen |= frontier
            rows, nodes = np.nonzero(frontier)
            distances = squared_distances(points, queries[rows], points, nodes)
            in_range[queries[rows], nodes] = distances <= reach
            to_expand = np.flatnonzero(distances <= _DETOUR_FACTOR * reach)
            for batch in np.array_split(to_expand, 1 + len(to_expand) // (64 * _BATCH)):
                fan_out = degrees[nodes[batch]]
                frontier[
                    np.repeat(rows[batch], fan_out),
                    targets[concat_ranges(offsets[nodes[batch]], fan_out)],
                ] = True
    return in_range | in_range.T


def _distances(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each node to each of its candidates, or infinity for padding."""
    cosines = (points.take(candidates, axis=0) @ points[nodes][:, :, None])[:, :, 0]
    return np.where(candidates == NO_NODE, np.inf, 2 - 2 * cosines)


def _add_reverse_edges(
    points: np.ndarray, neighbours: np.ndarray, sources: np.ndarray, alpha: float
) -> None:
    """Add edges back to `sources` from their neighbours in place, pruning nodes that exceed the maximum degree."""
    degree = neighbours.shape[1]
    is_one_way = (neighbours[neighbours[sources]] != sources[:, None, None]).all(axis=2)
    targets, incoming = _incoming_edges(
        sources, np.where(is_one_way, neighbours[sources], NO_NODE)
    )
    merged = -np.sort(-np.hstack([neighbours[targets], incoming]), axis=1)
    neighbours[targets] = merged[:, :degree]
    to_prune = np.flatnonzero(merged[:, degree] != NO_NODE)
    for batch in filter(len, np.array_split(to_prune, 1 + len(to_prune) // _BATCH)):
        neighbours[targets[batch]] = robust_prune(
            points, targets[batch], merged[batch], degree, alpha
        )


def _incoming_edges(
    sources: np.ndarray, outgoing: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Invert adjacency lists into distinct targets and their sources.

    Each list of sources is truncated to the input width, keeping those that rank the target highest.
    """
    positions, rows = np.nonzero(outgoing.T != NO_NODE)
    order = np.argsort(outgoing[rows, positions], kind="stable")
    targets, target_rows, counts = np.unique(
        outgoing[rows, positions][order], return_inverse=True, return_counts=True
    )
    rank = concat_ranges(np.zeros_like(counts), counts)
    within_degree = rank < outgoing.shape[1]
    incoming = np.full((len(targets), outgoing.shape[1]), NO_NODE)
    incoming[target_rows[within_degree], rank[within_degree]] = sources[
        rows[order][within_degree]
    ]
    return targets, incoming
