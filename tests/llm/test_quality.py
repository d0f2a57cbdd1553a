"""Test that the quality classifier generalizes to held-out texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleet_alarms.llm import quality
from fleet_alarms.llm.quality import fit_quality_model, labelled_texts, score_quality
from fleet_alarms.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_from_texts,
    prose,
)

LABELS_SCHEMA = "doc_id long, quality int"


def text_of(doc_id):
    """Generate synthetic prose, deliberately corrupting every third document in one of three ways."""
    words = prose(doc_id).split()
    corrupted_texts = [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        f"{words[0]}{doc_id}x " * 50,
    ]
    return " ".join(words) if doc_id % 3 else corrupted_texts[doc_id // 3 % 3]


@pytest.mark.parametrize("max_examples", [10_000, 90])
def test_held_out_texts_are_classified_with_calibrated_scores(spark, max_examples):
    docs_df = make_documents_from_texts(
        spark, [*map(text_of, range(240)), *EDGE_CASE_TEXTS, prose(1, 200_000)]
    )
    labels_df = create_local_df(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(180)], LABELS_SCHEMA
    )
    model = fit_quality_model(
        labelled_texts(docs_df, labels_df, "quality"), max_examples=max_examples
    )
    scores = collect_by_id(score_quality(docs_df, model))
    for doc_id in range(180, 240):
        assert scores[doc_id].score > 0.7 if doc_id % 3 else scores[doc_id].score < 0.3
    assert all(0 <= row.score <= 1 for row in scores.values())
    assert scores[240].score == scores[241].score


def test_model_is_independent_of_partitioning(spark):
    train_df = make_documents_from_texts(
        spark, list(map(text_of, range(30)))
    ).withColumn("label", F.sign(F.col("doc_id") % 3))
    assert np.array_equal(
        fit_quality_model(train_df).weights,
        fit_quality_model(train_df.repartition(7)).weights,
    )


def test_scores_are_independent_of_text_chunk_size(spark, monkeypatch):
    model = quality.QualityModel(
        *np.random.default_rng(0).standard_normal((2, 1 << quality.FEATURE_BITS)),
        bias=0.0,
    )
    docs_df = make_documents_from_texts(
        spark, [*map(text_of, range(9)), "a B B B c c", *EDGE_CASE_TEXTS]
    )
    expected = collect_by_id(score_quality(docs_df, model))
    monkeypatch.setattr(quality, "_WORDS_AT_ONCE", 3)
    assert collect_by_id(score_quality(docs_df, model)) == expected


def test_conflicting_labels_are_resolved_by_majority_vote(spark):
    labels_df = create_local_df(
        spark,
        [(0, 1), (0, 1), (0, 0), (1, 0), (1, 1), (2, None), (3, 7), (4, 0), (None, 1)],
        LABELS_SCHEMA,
    )
    labelled_df = labelled_texts(
        make_documents_from_texts(spark, list("abcde")), labels_df, "quality"
    )
    assert sorted(labelled_df.select("text", "label").collect()) == [("a", 1), ("e", 0)]


def test_untrained_model_is_neutral_and_single_class_model_predicts_that_class(spark):
    docs_df = make_documents_from_texts(spark, list(map(prose, range(12))))
    untrained_model, single_class_model = (
        fit_quality_model(docs_df.withColumn("label", F.lit(label))) for label in (5, 0)
    )
    assert {row.score for row in score_quality(docs_df, untrained_model).collect()} == {
        0.5
    }
    assert all(
        row.score < 0.3 for row in score_quality(docs_df, single_class_model).collect()
    )
