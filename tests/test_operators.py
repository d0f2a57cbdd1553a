"""Tests that the generic operators match brute-force results and spread hot keys across tasks."""

import math
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleet_alarms.operators.cell_tree import partition_into_cells
from fleet_alarms.operators.chains import as_spans, chain_spans, to_cells
from fleet_alarms.operators.chunks import rebatch_by_group
from fleet_alarms.operators.graphs import grid_components, tree_roots
from fleet_alarms.operators.joins import skew_aware_join
from fleet_alarms.operators.merges import BIT_OR, MAX, MIN, SUM
from fleet_alarms.operators.quantiles import exact_quantiles
from fleet_alarms.operators.ranges import aggregate_range
from fleet_alarms.operators.similarity import find_nearest_neighbours
from fleet_alarms.operators.slices import with_running_aggregates, with_segments
from fleet_alarms.sources.tables import create_local_df
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture
def readings() -> list[tuple]:
    """Return (key, ts, seq, value) rows with one hot key and duplicate timestamps."""
    rng = Random(4)
    values = [None, *range(9)]
    return [
        (rng.choice("aaaabc"), rng.randint(-50, 400), seq, rng.choice(values))
        for seq in range(300)
    ]


@pytest.fixture
def reading_table(spark, readings):
    return create_local_df(
        spark, readings, "key STRING, ts BIGINT, seq BIGINT, value BIGINT"
    )


@pytest.mark.parametrize("gap", [0, 1, 5])
def test_chain_spans_merges_overlapping_spans(reading_table, readings, gap):
    expected = []
    for key, start, length in sorted(
        (key, ts, value or 0) for key, ts, _, value in readings
    ):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            expected[-1][2:] = max(expected[-1][2], start + length), expected[-1][3] + 1
        else:
            expected.append([key, start, start + length, 1])
    spans = reading_table.selectExpr(
        "key", "ts AS start_ts", "ts + coalesce(value, 0) AS end_ts", "1 AS n"
    )
    assert_same_rows(
        collect_sorted_rows(chain_spans(spans, ["key"], gap, {"n": SUM})), expected
    )


def test_time_bucketing_bounds_sort_input_for_hot_key(spark):
    one_day = spark.range(0, 86_400_000, 100).selectExpr("'busy' AS key", "id AS ts")
    assert to_cells(as_spans(one_day), ["key"], 15_000, {}).count() <= 5_760


def test_running_aggregates_across_slices(reading_table, readings):
    value_col = F.col("value")
    actual = with_running_aggregates(
        reading_table,
        ["key"],
        ["ts", "seq"],
        before={
            "total": (SUM, value_col),
            "bits": (BIT_OR, F.when(value_col > 7, F.col("seq"))),
        },
        after={"least": (MIN, value_col)},
    )
    expected = []
    for _, group in groupby(sorted(readings), key=lambda row: row[0]):
        rows, bits = list(group), None
        for i, (_, _, seq, current_value) in enumerate(rows):
            preceding = [value for *_, value in rows[:i] if value is not None]
            following = [value for *_, value in rows[i + 1 :] if value is not None]
            expected.append(
                (
                    seq,
                    sum(preceding) if preceding else None,
                    bits,
                    min(following, default=None),
                )
            )
            bits = (bits or 0) | seq if current_value == 8 else bits
    assert_same_rows(
        collect_sorted_rows(actual, "seq", "total", "bits", "least"), expected
    )


def test_slices_split_rows_with_identical_key_and_timestamp(spark):
    skewed_df = spark.range(40_000).selectExpr("'busy' AS key", "0L AS ts", "id AS seq")
    actual = with_running_aggregates(
        skewed_df, ["key"], ["ts", "seq"], before={"n": (SUM, F.lit(1))}
    )
    assert actual.where("coalesce(n, 0) <> seq").isEmpty()
    assert (
        max(
            row["count"]
            for row in actual.groupBy(F.spark_partition_id()).count().collect()
        )
        < 10_000
    )


@pytest.mark.parametrize("length", [1, 7, 450, 5_000])
def test_segments_within_and_across_slices(spark, length):
    df = spark.range(1_000).selectExpr(
        "'busy' AS key", "id AS seq", f"id DIV {length} * 100 - id % 2 AS ts"
    )
    segments = with_segments(df, ["key"], ["seq"], 10, ["seq"])
    expected = [(seq, seq - seq % length, seq % length + 1) for seq in range(1_000)]
    assert collect_sorted_rows(segments, "seq", "opener.seq", "place") == expected


@pytest.mark.parametrize("width", [1, 7, 100])
def test_range_aggregates(spark, reading_table, readings, width):
    probes = spark.range(-60, 420, 3).selectExpr(
        "explode(array('a', 'b', 'unseen')) AS key", "id AS at"
    )
    actual = aggregate_range(
        probes,
        reading_table,
        ["key"],
        F.col("at") - 2,
        width,
        {"seq": SUM, "value": MAX},
    )
    expected = []
    for key, ts in probes.collect():
        in_range = [
            row
            for row in readings
            if row[0] == key and ts - 2 <= row[1] < ts - 2 + width
        ]
        values = [row[3] for row in in_range if row[3] is not None]
        expected.append(
            (
                key,
                ts,
                sum(row[2] for row in in_range) if in_range else None,
                max(values, default=None),
            )
        )
    assert_same_rows(collect_sorted_rows(actual), expected)


def test_exact_quantiles(reading_table, readings):
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    expected = []
    for key in "abc":
        timestamps = sorted(row[1] for row in readings if row[0] == key)
        expected.append(
            (
                key,
                *(
                    timestamps[math.ceil(p * len(timestamps) / 100) - 1]
                    for p in percentiles.values()
                ),
            )
        )
    assert (
        collect_sorted_rows(exact_quantiles(reading_table, ["key"], "ts", percentiles))
        == expected
    )


def test_connected_components_across_tiles(spark):
    rng = Random(5)
    ids = rng.sample(range(-(10**18), 10**18), 900)
    paths = [ids[:600], ids[600:898], ids[898:]]
    edges = [
        (path[i], path[i + 1], 1, 100 * i, 0)
        for path in paths
        for i in range(len(path) - 1)
    ]
    labels = grid_components(
        create_local_df(
            spark, edges, "node long, neighbour long, grid long, x long, y long"
        )
    )
    assert_same_rows(
        collect_sorted_rows(labels, "node", "component"),
        [(node, min(path)) for path in paths for node in path],
    )


def test_tree_roots_across_partitions(spark):
    rng = Random(6)
    expected = {}
    for vin in ("a", "b"):
        for node in range(500):
            parent = node if rng.random() < 0.005 else max(0, node - rng.randint(1, 3))
            _, root, depth = expected.get((vin, parent), (node, node, -1))
            expected[vin, node] = (parent, root, depth + 1)
    rows = [(*key, *values) for key, values in expected.items()]
    nodes = create_local_df(
        spark, [row[:3] for row in rows], "vin STRING, node BIGINT, parent BIGINT"
    )
    assert_same_rows(
        collect_sorted_rows(
            tree_roots(nodes, F.expr("node DIV 20")),
            "vin",
            "node",
            "parent",
            "root",
            "depth",
        ),
        rows,
    )


@pytest.mark.parametrize("tolerance", [0, 0.01])
def test_nearest_neighbours_are_within_tolerance_at_every_rank(spark, tolerance):
    vectors = np.random.default_rng(7).dirichlet(np.full(8, 0.3), 1_500)
    # Duplicate one vector so that its cell spans more than one block.
    vectors = np.vstack([vectors, np.tile(vectors[0], (1_100, 1))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(str(i), vector.tolist(), i < 1_500) for i, vector in enumerate(vectors)]
    points = create_local_df(
        spark, rows, "id STRING, vector ARRAY<DOUBLE>, is_query BOOLEAN"
    )

    neighbours = find_nearest_neighbours(points, 4, tolerance, cell_size=64).collect()
    actual = sorted((int(a), -similarity, int(b)) for a, b, similarity in neighbours)

    similarity_matrix = vectors[:1_500] @ vectors.T
    assert Counter(query for query, _, _ in set(actual)) == dict.fromkeys(
        range(1_500), 4
    )
    assert [-neg_sim for _, neg_sim, _ in actual] == pytest.approx(
        [similarity_matrix[a, b] for a, _, b in actual]
    )
    errors = (
        np.array([neg_sim for _, neg_sim, _ in actual]).reshape(-1, 4)
        - np.sort(-similarity_matrix)[:, :4]
    )
    assert errors.max() <= tolerance + 1e-9


def make_unit_vectors(spark, count):
    vectors = np.random.default_rng(8).dirichlet(np.full(12, 0.3), count)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(str(i), vector.tolist(), True) for i, vector in enumerate(vectors)]
    return vectors, create_local_df(
        spark, rows, "id STRING, vector ARRAY<DOUBLE>, is_query BOOLEAN"
    )


def test_oversized_cells_are_split_recursively(spark):
    vectors, points = make_unit_vectors(spark, 15_000)
    tree, assignments = partition_into_cells(points, cell_size=16)
    cells = [
        cell for _, cell in sorted(assignments.selectExpr("int(id)", "cell").collect())
    ]
    assert cells == tree.locate(vectors).tolist()
    assert max(Counter(cells).values()) <= 32


def test_approximate_search_meets_target_fraction_within_tolerance(spark):
    # With so few queries, the validation sample includes all of them, so there is no sampling error.
    vectors, points = make_unit_vectors(spark, 1_000)
    neighbours = find_nearest_neighbours(
        points, 4, 0.01, share=0.99, cell_size=32
    ).collect()
    actual = np.array(
        sorted((int(query), -similarity) for query, _, similarity in neighbours)
    )[:, 1].reshape(1_000, 4)
    assert np.mean(actual - np.sort(-vectors @ vectors.T)[:, :4] <= 0.01 + 1e-9) >= 0.99


def test_isolated_point_gets_k_neighbours(spark):
    rows = [
        ("alone", [-1.0, 0.0], True),
        *((str(i), [1.0, 0.0], False) for i in range(40)),
    ]
    points = create_local_df(
        spark, rows, "id STRING, vector ARRAY<DOUBLE>, is_query BOOLEAN"
    )
    neighbours = find_nearest_neighbours(points, 3, 0.01, share=0.5, cell_size=4)
    assert collect_sorted_rows(neighbours, "similarity") == [(-1,), (-1,), (1,)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_salts_hot_key_and_matches_plain_join(spark, how):
    skewed_df = spark.range(24_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = (
        spark.range(0, 24_000, 3)
        .selectExpr("int(id) AS key", "-id AS value")
        .hint("merge")
    )
    joined_df = skew_aware_join(skewed_df, lookup_df, ["key"], salt_by="id", how=how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_sizes = sorted(
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert partition_sizes[-1] < 2.5 * partition_sizes[len(partition_sizes) // 2]


def test_rebatch_keeps_groups_intact_with_minimal_buffering():
    batches = [
        pd.DataFrame({"key": list(keys)})
        for keys in ("aab", "bbb", "", "bcd", "ee", "ff")
    ]
    assert ["".join(chunk.key) for chunk in rebatch_by_group(batches, ["key"])] == [
        "aa",
        "bbbbbc",
        "d",
        "ee",
        "ff",
    ]
