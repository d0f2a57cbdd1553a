"""Tests for embedding deduplication and nearest-neighbour search against brute-force baselines."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleet_alarms.llm.embedding_dedup import GraphSettings, embedding_groups
from fleet_alarms.llm.kd_tree import KdTree
from fleet_alarms.llm.neighbours import (
    ProjectionIndex,
    chi_square_quantile,
    measure_recall,
    nearest_neighbours,
)
from fleet_alarms.llm.pruned_graph import build_graph, greedy_search, medoids
from fleet_alarms.llm.vectors import normalize_rows
from fleet_alarms.sources.tables import create_local_df
from tests.llm.corpus import collect_by_id, reference_connected_components

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def make_embeddings_df(spark, vectors, labels=None):
    rows = [
        (vec_id, vector, 0 if labels is None else labels[vec_id])
        for vec_id, vector in enumerate(vectors)
    ]
    return create_local_df(spark, rows, EMBEDDINGS_SCHEMA).repartition(3)


def make_vectors_with_duplicates(seed):
    """Generate vectors with borderline near-duplicates, exact duplicates and one cluster of a third of the rows."""
    rng = np.random.default_rng(seed)
    base = rng.standard_normal((500, 24))
    near_duplicates = base[:200] + rng.uniform(
        0.1, 0.5, (200, 1)
    ) * rng.standard_normal((200, 24))
    dense_cluster = base[0] + 0.05 * rng.standard_normal((400, 24))
    return rng.permutation(
        np.vstack([base, near_duplicates, base[:40], base[:20], dense_cluster])
    )


def brute_force_links(vectors, labels, threshold):
    unit_vecs = normalize_rows(vectors)
    return (
        (unit_vecs @ unit_vecs.T >= threshold)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(vectors), dtype=bool)
    )


@pytest.mark.parametrize("shard_size", [2048, 120])
def test_embedding_groups_match_brute_force_within_tolerance(spark, shard_size):
    vectors = make_vectors_with_duplicates(0)
    labels = [int(vec_id % 10 == 0) for vec_id in range(len(vectors))]
    adjacency = brute_force_links(vectors, labels, 0.93)
    groups = sorted(
        embedding_groups(
            make_embeddings_df(spark, vectors.tolist(), labels),
            0.93,
            GraphSettings(shard_size),
        ).collect()
    )
    missed_links = adjacency.sum(axis=1) - [row.n_links for row in groups]
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    max_mismatches = 0 if shard_size > len(vectors) else 12
    assert missed_links.min() == 0 and np.count_nonzero(missed_links) <= max_mismatches
    assert (
        sum(row.component_id != components[row.vec_id] for row in groups)
        <= max_mismatches
    )
    assert all(row.kept == (row.component_id == row.vec_id) for row in groups)


def test_audit_warns_and_reports_low_recall(spark):
    vectors = np.random.default_rng(1).standard_normal((400, 6))
    settings = GraphSettings(shard_size=40, overlap=1, attempts=1)
    with pytest.warns(UserWarning, match="audited links"):
        groups = embedding_groups(
            make_embeddings_df(spark, vectors.tolist()), 0.9, settings
        ).collect()
    expected_counts = brute_force_links(vectors, [0] * 400, 0.9).sum(axis=1)
    recall = np.mean(
        [
            row.n_links / expected_counts[row.vec_id]
            for row in groups
            if expected_counts[row.vec_id]
        ]
    )
    assert groups[0].audited_recall == pytest.approx(recall)


def test_invalid_vectors_have_no_links_and_duplicate_rows_count_once(spark):
    vectors = [
        [1.0, 1.0],
        [1e200, 1e200],
        [1.0, 1.0],
        [1.0, 1.0],
        [1.0, 1.0, 0.0],
        *INVALID_VECTORS,
        *INVALID_VECTORS,
    ]
    embeddings = make_embeddings_df(
        spark, vectors, [0, 0, None, None] + [0] * 13
    ).withColumn("kept", F.lit("mine"))
    groups = embedding_groups(embeddings.union(embeddings), 0.93)
    assert groups.count() == 2 * len(vectors)
    singletons = {vec_id: (0, vec_id, True) for vec_id in range(2, len(vectors))}
    assert {vec_id: row[1:4] for vec_id, row in collect_by_id(groups).items()} == {
        0: (1, 0, True),
        1: (1, 0, False),
        **singletons,
    }


def test_greedy_search_from_medoids_finds_targets_in_few_steps():
    points = normalize_rows(
        np.random.default_rng(0).standard_normal((1000, 12))
    ).astype(np.float32)
    visited = greedy_search(
        points, build_graph(points, 16, 24, 1.2), medoids(points), np.arange(1000), 24
    )
    assert (visited == np.arange(1000)[:, None]).any(axis=1).mean() > 0.99
    assert visited.shape[1] < 100


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id) for rank, vec_id in enumerate(nearest, start=1)
        )


@pytest.mark.parametrize("cell_size", [8192, 60])
def test_nearest_neighbours_meet_recall_target_with_exact_scores(spark, cell_size):
    vectors = np.vstack([make_vectors_with_duplicates(2), np.ones((400, 24))])
    embeddings = make_embeddings_df(spark, vectors.tolist())
    queries = embeddings.filter("vec_id % 5 = 0")
    result = nearest_neighbours(
        embeddings, queries, 10, ProjectionIndex(cell_size=cell_size, leaf_size=16)
    )
    rows = result.collect()
    expected = list(brute_force_neighbours(vectors, range(0, len(vectors), 5), 10))
    assert sorted(row[:2] for row in rows) == [neighbour[:2] for neighbour in expected]
    assert all(
        math.isclose(row.score, math.dist(vectors[row.query_id], vectors[row.vec_id]))
        for row in rows
    )
    recall = len(
        {(row.query_id, row.vec_id) for row in rows}
        & {neighbour[::2] for neighbour in expected}
    ) / len(expected)
    assert recall > 0.97
    assert measure_recall(embeddings, queries, result, 10) == pytest.approx(recall)


def test_nearest_neighbours_break_ties_by_lowest_id_and_skip_invalid_vectors(spark):
    embeddings = make_embeddings_df(
        spark,
        [
            [1.0, 1.0],
            [1.0, 2.0],
            [2.0, 1.0],
            [1.0, 1.0],
            [1.0, 1.0, 1.0],
            *INVALID_VECTORS,
        ],
    )
    embeddings = embeddings.union(embeddings).withColumn("score", F.lit("mine"))
    result = nearest_neighbours(embeddings, embeddings.filter("vec_id >= 3"), 10)
    assert sorted(result.collect()) == [(3, 1, 0, 0.0), (3, 2, 1, 1.0), (3, 3, 2, 1.0)]


def test_kd_tree_leaf_distance_is_lower_bound_on_point_distances():
    points, queries = np.split(
        np.random.default_rng(0).standard_normal((330, 4)), [300]
    )
    tree = KdTree(points, 5)
    for leaf, (indices, lower_bounds) in enumerate(
        zip(tree.leaves, tree.squared_gaps(queries).T, strict=True)
    ):
        assert set(tree.locate(points[indices])) == {leaf}
        assert (
            lower_bounds
            <= ((queries[:, None] - points[indices]) ** 2).sum(axis=2).min(axis=1)
        ).all()


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*case) for case in [(0.95, 1), (0.5, 2), (0.99, 16)]
    ]
    assert quantiles == pytest.approx([3.841, 1.386, 32.0], abs=1e-3)
