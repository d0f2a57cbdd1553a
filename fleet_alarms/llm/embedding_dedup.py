"""Group near-duplicate embeddings by cosine similarity, using range search on a robust-pruned graph.

Identical vectors are deduplicated into one node. The nodes are partitioned into overlapping cluster shards,
each shard builds a graph, and a node's adjacency lists are merged across its shards. Every node is then
queried in each of its shards, and the candidates are verified in double precision. Links are counted within
each shard and reduced to a spanning forest, so the pairs of a large group are never shuffled. A brute-force
audit checks the recall.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_alarms.llm.arrays import to_list_array, segment_ids, concat_ranges
from fleet_alarms.llm.cluster_shards import overlapping_clusters
from fleet_alarms.llm.components import connected_components
from fleet_alarms.llm.distribute import assign_block_pairs, share
from fleet_alarms.llm.pruned_graph import NO_NODE, build_graph, range_search
from fleet_alarms.llm.vectors import (
    as_matrix,
    squared_distances,
    normalize_rows,
    select_valid_vectors,
)
from fleet_alarms.operators.graphs import merge_labels
from fleet_alarms.operators.joins import skew_aware_join
from fleet_alarms.operators.shipping import pickle_by_value
from fleet_alarms.sources.workspace import materialize

_SHARD_KEY = ("cell", "low_part", "high_part")

# The graph is searched in single precision, so its squared radius is this much larger than the verified one.
_ROUNDING_TOLERANCE = 1e-4

_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class GraphSettings:
    """Tuning parameters for the approximate graph search.

    Attributes:
        shard_size: Maximum nodes per cluster. A cluster that cannot be split further is divided into blocks of
            this size, and each pair of blocks is a shard.
        overlap: Maximum number of clusters a node is assigned to at each split.
        degree: Maximum neighbours per node in one shard. Does not limit the node's links.
        beam: Beam width of the greedy search.
        alpha: The pruning factor; larger values keep more long edges.
        audit_size: Number of nodes, sampled by hash, whose links are also counted by brute force.
        min_recall: Minimum mean recall on the audit sample. Below it, the search is retried with twice the overlap and beam.
        attempts: Maximum number of searches. If the last also misses `min_recall`, its result is returned with a warning.
    """

    shard_size: int = 2048
    overlap: int = 3
    degree: int = 16
    beam: int = 24
    alpha: float = 1.2
    audit_size: int = 1024
    min_recall: float = 0.95
    attempts: int = 3


def embedding_groups(
    embeddings: DataFrame, threshold: float, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Link vectors of the same `label` and dimension whose cosine similarity is at least `threshold`.

    There are no false positives, but a few links may be missed. A vector has no links if its label is null,
    if it is null or zero, or if an element is null or not finite. Rows that share an id are treated as one
    vector and get the same result. A row with a null id has no links, and its component and `kept` are null.

    Returns:
        For each input row: `vec_id`, `n_links` (the number of other vectors directly linked), `component_id`
        (the smallest id in its connected component), `kept` (whether it has that id), and `audited_recall`.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold is a cosine, from -1 to 1")
    vectors = select_valid_vectors(
        embeddings.filter(F.col("label").isNotNull()), "label"
    )
    vectors = materialize(
        vectors.withColumn("digest", F.md5(F.to_json(F.struct("label", "embedding"))))
    )
    nodes = materialize(
        vectors.groupBy(
            "digest",
            "embedding",
            F.xxhash64("label", F.size("embedding")).alias("cell"),
        ).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    matches, recall = _search_with_recall(nodes.drop("digest"), threshold, settings)

    components = connected_components(matches.select("node", "neighbour"))
    by_node = (
        nodes.join(matches.groupBy("node").agg(F.sum("links").alias("links")), "node")
        .join(components, "node", "left")
        .selectExpr(
            "digest",
            "links + copies - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    by_id = skew_aware_join(
        vectors.select("vec_id", "digest"), by_node, ["digest"], salt_by="vec_id"
    )
    component = F.coalesce("component", "vec_id")
    return (
        embeddings.select("vec_id")
        .join(by_id, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
            F.lit(recall).alias("audited_recall"),
        )
    )


def _search_with_recall(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, float]:
    """Run the search, retrying with wider settings while recall is too low, and return the matches and recall.

    Recall is averaged over nodes, so that the many links of one large group cannot hide misses elsewhere.
    """
    ground_truth = F.broadcast(
        _count_by_brute_force(nodes, threshold, settings.audit_size)
    )
    for _ in range(settings.attempts):
        matches = _search(nodes, threshold, settings)
        by_node = (
            matches.join(ground_truth, "node")
            .groupBy("node", "true_links")
            .agg(F.sum("links").alias("links"))
        )
        recall = by_node.selectExpr("coalesce(avg(links / true_links), 1D)").first()[0]
        if recall >= settings.min_recall:
            return matches, recall
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
    warnings.warn(
        f"the search found only {recall:.1%} of the audited links", stacklevel=3
    )
    return matches, recall


def _search(nodes: DataFrame, threshold: float, settings: GraphSettings) -> DataFrame:
    """Return, per node and shard, the number of `links` to other vectors and the smallest reachable `neighbour`."""
    clusters = overlapping_clusters(
        nodes, settings.shard_size, settings.overlap, threshold
    )
    members = assign_block_pairs(clusters, settings.shard_size, salt_by="node")

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        points = normalize_rows(as_matrix(shard["embedding"])).astype(np.float32)
        graph = build_graph(points, settings.degree, settings.beam, settings.alpha)
        adjacency = to_list_array(
            shard["node"].to_numpy()[graph[graph != NO_NODE]],
            (graph != NO_NODE).sum(axis=1),
        )
        return pa.table(
            {"node": shard["node"], "cell": shard["cell"], "adjacent": adjacency}
        )

    graphs = members.groupBy(*_SHARD_KEY).applyInArrow(
        pickle_by_value(build_shard_graph), "node long, cell long, adjacent array<long>"
    )
    merged_graph = graphs.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("adjacent"))).alias("adjacent"),
        F.collect_set("cell").alias("cells"),
    )
    search = pickle_by_value(
        lambda shard: _search_shard(shard.sort_by("node"), threshold, settings.beam)
    )
    shards = members.join(merged_graph, "node").groupBy(*_SHARD_KEY)
    return materialize(
        shards.applyInArrow(search, "node long, links long, neighbour long")
    )


def _search_shard(shard: pa.Table, threshold: float, beam_width: int) -> pa.Table:
    """Search one shard, then verify and count the links that it owns.

    To avoid double counting, a pair that occurs in several shards is assigned to the smallest cell the two
    nodes share, and within that cell to the shard made up of exactly their blocks.
    """
    ids, copies, parts = (shard[name].to_numpy() for name in ("node", "copies", "part"))
    cell, low_part, high_part = (shard[name][0].as_py() for name in _SHARD_KEY)
    points = normalize_rows(as_matrix(shard["embedding"]))
    squared_radius = 2 - 2 * threshold
    candidates = range_search(
        points.astype(np.float32),
        _local_adjacency_lists(ids, shard["adjacent"]),
        beam_width,
        squared_radius + _ROUNDING_TOLERANCE,
    )

    smaller_cells = _cell_bits(shard["cells"], below=cell)
    link_counts = np.zeros(len(ids), np.int64)
    labels = np.arange(len(ids))
    for start in range(0, len(ids), _ROWS_PER_BATCH):
        left, right = np.nonzero(
            np.triu(candidates[start : start + _ROWS_PER_BATCH], start + 1)
        )
        left += start
        mask = ~(smaller_cells[left] & smaller_cells[right]).any(axis=1)
        mask &= (parts[left] != parts[right]) | (low_part == high_part)
        mask[mask] = (
            squared_distances(points, left[mask], points, right[mask]) <= squared_radius
        )
        left, right = left[mask], right[mask]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        labels = merge_labels(labels, left, right)
    return pa.table({"node": ids, "links": link_counts, "neighbour": ids[labels]})


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        segment_ids(pc.list_value_length(lists).to_numpy()),
        pc.list_flatten(lists).to_numpy(),
    )


def _local_adjacency_lists(ids: np.ndarray, adjacency: pa.ChunkedArray) -> np.ndarray:
    """Convert merged adjacency lists to a padded matrix of local row indices, dropping nodes outside this shard."""
    rows, targets = _flatten_lists(adjacency)
    target_rows = np.searchsorted(ids, targets) % len(ids)
    rows, target_rows = np.divmod(
        np.sort((rows * len(ids) + target_rows)[ids[target_rows] == targets]), len(ids)
    )
    degrees = np.bincount(rows, minlength=len(ids))
    local_adjacency = np.full((len(ids), max(degrees.max(), 1)), NO_NODE)
    local_adjacency[rows, concat_ranges(np.zeros_like(degrees), degrees)] = target_rows
    return local_adjacency


def _cell_bits(cells: pa.ChunkedArray, below: int) -> np.ndarray:
    """Return, for each node, a bitset of its cells with an id less than `below`."""
    rows, cell_ids = _flatten_lists(cells)
    distinct_cells, columns = np.unique(cell_ids[cell_ids < below], return_inverse=True)
    membership = np.zeros((len(cells), len(distinct_cells)), bool)
    membership[rows[cell_ids < below], columns] = True
    return np.packbits(membership, axis=1)


def _count_by_brute_force(
    nodes: DataFrame, threshold: float, audit_size: int
) -> DataFrame:
    """Sample up to `audit_size` nodes and count their `true_links` to other nodes' vectors, omitting zero counts."""
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(audit_size).toArrow()
    queries_by_cell = {}
    for cell in pc.unique(sample["cell"]):
        cell_sample = sample.filter(pc.equal(sample["cell"], cell))
        queries_by_cell[cell.as_py()] = cell_sample["node"].to_numpy(), normalize_rows(
            as_matrix(cell_sample["embedding"])
        )
    queries_bc = share(nodes.sparkSession, queries_by_cell)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in queries_bc.value.keys() & pc.unique(batch["cell"]).to_pylist():
                block, (ids, queries) = (
                    batch.filter(pc.equal(batch["cell"], cell)),
                    queries_bc.value[cell],
                )
                is_linked = (
                    queries @ normalize_rows(as_matrix(block["embedding"])).T
                    >= threshold
                )
                is_linked &= ids[:, None] != block["node"].to_numpy()
                yield pa.record_batch(
                    {"node": ids, "links": is_linked @ block["copies"].to_numpy()}
                )

    counts = nodes.mapInArrow(
        pickle_by_value(count_links), "node long, links long"
    ).filter("links > 0")
    return materialize(counts.groupBy("node").agg(F.sum("links").alias("true_links")))
