"""Tests for the utilities shared by the corpus operators."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
from pyspark.sql import functions as F

from fleet_alarms.llm import distribute, texts
from fleet_alarms.llm.arrays import SortedHashMap
from fleet_alarms.llm.components import connected_components
from fleet_alarms.sources.tables import create_local_df
from tests.llm.corpus import reference_connected_components


def test_connected_components_on_long_path_and_large_star(spark):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *pairwise(path),
        *((700, leaf) for leaf in range(100, 400)),
        (900, 900),
        (2**63 - 1, 2**63 - 2),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        create_local_df(spark, edges, "node long, neighbour long")
    )
    assert sorted(result.collect()) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_adaptive_join_skips_broadcast_above_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(distribute, "BROADCAST_BYTES", 1000)
    df = spark.range(9).selectExpr("id", "id % 2 AS key")
    for length, expect_broadcast in [(900, True), (1000, False)]:
        lookup_df = create_local_df(
            spark, [(0, "x" * length)], "key long, value string"
        )
        joined_df = distribute.adaptive_join(df, lookup_df, ["key"], "id")
        assert (
            "broadcast" in joined_df._jdf.queryExecution().analyzed().toString()
        ) == expect_broadcast
        assert joined_df.agg(F.count("*"), F.count("value")).first() == (9, 5)


def test_block_pairs_split_skewed_cell_into_small_groups_covering_all_pairs(spark):
    groups = defaultdict(list)
    for row in distribute.assign_block_pairs(
        spark.range(200).withColumn("cell", F.lit(1)), 20, "id"
    ).collect():
        groups[row.low_part, row.high_part].append(row.id)
    assert max(map(len, groups.values())) < 70
    assert (
        len(
            {
                pair
                for members in groups.values()
                for pair in combinations(sorted(members), 2)
            }
        )
        == 200 * 199 / 2
    )


def test_sorted_hash_map_returns_stored_values_or_default():
    keys = np.concatenate(
        [np.arange(-500, 500), np.random.default_rng(0).integers(-(2**63), 2**63, 5000)]
    )
    values = np.arange(len(keys), dtype=float)
    assert np.array_equal(
        SortedHashMap(keys[::2], values[::2], -1)[keys],
        np.where(values % 2, -1, values),
    )
    assert SortedHashMap(keys[:0], values[:0], 7)[keys[:2]].tolist() == [7, 7]


def test_ngrams_cross_chunk_boundaries_but_not_text_boundaries(monkeypatch):
    monkeypatch.setattr(texts, "CHUNK_BYTES", 2)
    chunks = list(
        texts.sliding_grams(
            np.frombuffer(b"abcdefxyz", np.uint8), np.array([6, 0, 1, 2]), 3, ord("_")
        )
    )
    ngrams = [ngram.to_bytes(3) for chunk, _ in chunks for ngram in chunk.tolist()]
    assert ngrams == b"__a _ab abc bcd cde def __x __y _yz".split()
    assert [counts.tolist() for _, counts in chunks] == [
        [4, 0, 0, 0],
        [2, 0, 1, 1],
        [0, 0, 0, 1],
    ]
