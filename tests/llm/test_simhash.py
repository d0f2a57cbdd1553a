"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleet_alarms.llm.simhash import drop_near_duplicates, simhash_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_documents_from_texts,
    prose,
    reference_connected_components,
)


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_near_duplicate_chain(seed, count):
    """Yield texts that each differ from the previous one by a single word."""
    rng = random.Random(seed)
    words = prose(seed, 400).split()
    for _ in range(count):
        words[rng.randrange(len(words))] = str(rng.random())
        yield " ".join(words)


@pytest.mark.parametrize(
    ("radius", "cell_size", "tile_size"), [(2, 2048, 128), (2, 3, 2), (5, 16, 5)]
)
def test_groups_match_brute_force(spark, radius, cell_size, tile_size):
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE\tTWO",
        *make_near_duplicate_chain(1, 70),
        *make_near_duplicate_chain(2, 30),
        *map(prose, range(20)),
    ] * 2
    random.Random(0).shuffle(texts)
    fingerprints = list(map(fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    assert any(
        (fingerprints[a] ^ fingerprints[b]).bit_count() == radius for a, b in edges
    )

    groups = collect_by_id(
        simhash_groups(
            make_documents_from_texts(spark, texts), 3, radius, cell_size, tile_size
        )
    )
    assert [
        groups[doc_id].fingerprint % 2**64 for doc_id in range(len(texts))
    ] == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in groups.items()
    } == reference_connected_components(range(len(texts)), edges)


def test_fingerprint_of_long_text_includes_all_shingles(spark):
    text = "a b " * 35_000 + "c d " * 36_000
    assert simhash_groups(
        make_documents_from_texts(spark, [text])
    ).first().fingerprint % 2**64 == fingerprint(text)


def test_deduplication_keeps_one_row_per_group_with_duplicate_ids(spark):
    text_a, text_b, text_c = map(prose, range(3))
    rows = [
        (5, text_a),
        (-3, text_a),
        (-3, text_a),
        (7, text_b),
        (7, text_c),
        (8, text_c),
    ]
    rows += [(None, text_a), (9, None), (10, "")]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows).withColumn("stays_once", F.lit("mine"))
    )
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        -3,
        7,
        9,
        None,
    ]
    assert deduplicated_df.columns == ["doc_id", "text", "lang", "source", "stays_once"]
