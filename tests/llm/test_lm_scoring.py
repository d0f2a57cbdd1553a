"""Test context-tree weighting scores and the unigram baseline against reference implementations."""

import math
import re
from collections import Counter
from fractions import Fraction
from unittest import mock

import pytest
from pyspark.sql import functions as F

from fleet_alarms.llm.distribute import share
from fleet_alarms.llm.lm_scoring import score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_documents_from_texts,
    prose,
)


def split_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit of the text."""
    data = b"\t" * depth + b" ".join(split_words(text)) + b"\n"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[offset - depth : offset][::-1], bits[bit_index]


def weighted_probability(observations, level, depth):
    """Compute the weighted probability of the bits observed at a node, using exact arithmetic."""
    estimate, counts = Fraction(1), Counter()
    for _, bit in observations:
        estimate *= Fraction(2 * counts[bit] + 1, 2 * counts.total() + 2)
        counts[bit] += 1
    if level == depth:
        return estimate
    branches = {context[level] for context, _ in observations}
    child_probs = (
        weighted_probability(
            [obs for obs in observations if obs[0][level] == byte], level + 1, depth
        )
        for byte in branches
    )
    return (estimate + math.prod(child_probs)) / 2


def context_tree_score(text, train_texts, depth):
    train_observations = [
        obs for train_text in train_texts for obs in get_bit_contexts(train_text, depth)
    ]
    score = 0.0
    for bit_prefix, context, bit in get_bit_contexts(text, depth):
        observations = [obs[1:] for obs in train_observations if obs[0] == bit_prefix]
        score += math.log10(
            weighted_probability([*observations, (context, bit)], 0, depth)
            / weighted_probability(observations, 0, depth)
        )
    return score


@pytest.mark.parametrize(("depth", "broadcast"), [(2, 0), (4, 12), (6, 1000)])
def test_scores_match_reference_regardless_of_broadcast_limit(spark, depth, broadcast):
    train_texts = ["The cat  sat\non the mat", "the cat", "the cat", None, "Ça va"]
    texts = [*train_texts, "THE MAT sat", "zebra 😀", "", " \t"]
    scores = collect_by_id(
        score_texts(
            make_documents_from_texts(spark, texts),
            F.col("doc_id") < len(train_texts),
            depth,
            broadcast,
            broadcast,
        )
    )

    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    for doc_id, text in enumerate(texts):
        row, tokens = scores[doc_id], [*split_words(text), None]
        assert row.score == pytest.approx(context_tree_score(text, train_texts, depth))
        assert row.bits_per_byte == pytest.approx(
            -row.score / math.log10(2) / (len(b" ".join(tokens[:-1])) + 1)
        )
        assert (row.n_tokens, row.train_tokens) == (len(tokens), counts.total())
        assert row.n_known == sum(token in counts for token in tokens)
        baseline_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert row.base_score == pytest.approx(baseline_score)


def test_held_out_text_has_fewer_bits_per_byte_than_foreign_text(spark):
    texts = [prose(seed) for seed in range(41)] + [prose(99, lang="ka")]
    scores = collect_by_id(
        score_texts(make_documents_from_texts(spark, texts), F.col("doc_id") < 40)
    )
    assert scores[40].bits_per_byte < 2 < 5 < scores[41].bits_per_byte


def test_untrained_model_scores_eight_bits_per_byte(spark):
    texts = [*EDGE_CASE_TEXTS, "ab " * 500_000]
    scores = collect_by_id(
        score_texts(
            make_documents_from_texts(spark, texts), F.lit(None).cast("boolean")
        )
    )
    assert [row.bits_per_byte for row in scores.values()] == pytest.approx(
        [8] * len(texts)
    )
    assert {
        (row.n_known, row.train_tokens, row.base_score) for row in scores.values()
    } == {(0, 0, 0)}
    assert scores[len(EDGE_CASE_TEXTS)].n_bytes == 1_500_000


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_long_words_stay_distinct_with_bounded_broadcast_keys(spark, broadcast):
    prefix = "漢字" * 50_000
    texts = [
        f"{prefix}a {prefix}a {prefix}b short",
        f"{prefix}A",
        f"{prefix}b",
        f"{prefix}c",
    ]
    with mock.patch("fleet_alarms.llm.lm_scoring.share", wraps=share) as share_spy:
        scores = collect_by_id(
            score_texts(
                make_documents_from_texts(spark, texts),
                F.col("doc_id") == 0,
                broadcast_words=broadcast,
            )
        )
    # Including the end-of-text token, the training text has 5 tokens, 4 of them distinct.
    expected = [
        math.log10((count + 1) / 10) + math.log10(2 / 10) for count in (2, 1, 0)
    ]
    assert [scores[doc_id].base_score for doc_id in (1, 2, 3)] == pytest.approx(
        expected
    )
    _, word_counts = share_spy.call_args.args
    assert len(word_counts) == min(broadcast, 4)
    assert all(len(key.encode()) <= 33 for key in word_counts)


def test_rows_with_duplicate_or_null_ids_are_scored_independently(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b"), (1, "a b"), (1, "c"), (None, "a b")]
    )
    scores = score_texts(
        docs_df, F.lit(True), broadcast_grams=0, broadcast_words=0
    ).collect()
    assert sorted(row.n_known for row in scores) == [2, 3, 3, 3]
    assert len({round(row.score, 9) for row in scores}) == 2
