"""Test that source mixing meets its size targets by sampling documents in hash order."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleet_alarms.llm.mixing import mix_sources, mixed_corpus
from tests.llm.corpus import make_documents_df


def make_corpus(spark, sizes_by_source):
    """Build a documents DataFrame from a mapping of source to per-document word counts."""
    rows = [
        (source, "w " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return make_documents_df(
        spark,
        [(doc_id, text, None, source) for doc_id, (source, text) in enumerate(rows)],
    )


def test_excess_budget_of_capped_sources_is_redistributed_by_weight(spark):
    # In code point order, Z, a, é, null get weights 3, 1, 2, 3. Of 1,500 words, Z is capped at 20, then é at 400.
    docs_df = make_corpus(
        spark, {"a": [10] * 39, "Z": [10], None: [10] * 40, "é": [10] * 20}
    )
    mixed_rows = mix_sources(docs_df, (3, 1, 2), [1.5], max_copies=2).collect()
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(
        {"Z": 20, "é": 400, None: 800, "a": 280}
    )
    assert sum(row.taken for row in mixed_rows if row.source == "a") == 280
    assert {row.copies for row in mixed_rows if row.source != "a"} == {2}


def test_samples_are_hash_order_prefixes_and_nested_across_budgets(spark):
    docs_df = make_corpus(
        spark,
        {
            "hot": [1 + n % 17 for n in range(6000)],
            "cold": [1 + n % 29 for n in range(900)],
        },
    )
    budgets = [0.0, 0.1, 0.35, 1.2]
    hash_by_id = dict(
        docs_df.select(
            "doc_id", F.shiftrightunsigned(F.xxhash64(F.lit(7), "doc_id", "text"), 4)
        ).collect()
    )
    mixed_rows = mix_sources(
        docs_df, {"hot": 3, "cold": 1}, budgets, 2, seed=7
    ).collect()
    mixed_rows.sort(key=lambda row: hash_by_id[row.doc_id])
    for source in ("hot", "cold"):
        rows_by_budget = [
            [row for row in mixed_rows if (row.source, row.budget) == (source, budget)]
            for budget in budgets
        ]
        for rows in rows_by_budget:
            copies = [row.copies for row in rows]
            assert (
                copies == sorted(copies, reverse=True) and copies[0] - copies[-1] <= 1
            )
            assert (
                abs(sum(row.taken for row in rows) - rows[0].target)
                <= max(row.size for row in rows) / 2 + 0.5
            )
        for rows in zip(*rows_by_budget):
            assert [row.copies for row in rows] == sorted(row.copies for row in rows)


def test_mixed_corpus_matches_copy_counts_regardless_of_partitioning(spark):
    docs_df = make_corpus(spark, {"a": range(1, 30), "b": range(5, 60)}).withColumns(
        {"copies": F.lit(9), "draw": F.lit("x")}
    )
    expected_copies = {
        row.doc_id: row.copies
        for row in mix_sources(docs_df, (3, 1), [1.2], 2).collect()
        if row.copies
    }
    mixed_df = mixed_corpus(docs_df.repartition(5), (3, 1), 1.2, 2)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies


def test_sources_without_words_or_weight_are_not_sampled(spark):
    rows = [
        (1, None, None, "empty"),
        (2, " \n", None, "empty"),
        (3, "a\u00a0b\x0bc", None, "other"),
    ]
    docs_df = make_documents_df(spark, rows + [(4, "a b", None, "used")] * 2)
    mixed_df = mix_sources(docs_df, {"empty": 1, "used": 1}, [1.0], 2).select(
        "doc_id", "size", "target", "taken"
    )
    assert sorted(map(tuple, mixed_df.collect()))[:3] == [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 2, 0, 0),
    ]
    assert mixed_df.filter("doc_id = 4").distinct().collect() == [(4, 2, 6.0, 4)]


def test_negative_weights_raise_value_error(spark):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(make_corpus(spark, {"a": [1]}), [-1])
