"""Tests for character n-gram models: Kneser-Ney correctness, language identification and unknown-language rejection."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from fleet_alarms.llm.language_id import (
    drop_rejected,
    fit_language_models,
    identify_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    make_documents_from_texts,
    prose,
)


def extract_ngrams(text, order):
    padded = " " * (order - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def kneser_ney(ngram, counts):
    if not ngram:
        return 2.0**-16
    lower_order_prob = kneser_ney(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (seed, prose(seed, lang=lang), lang) for lang in SYLLABLES for seed in range(30)
    ]
    return make_documents_df(
        spark, [*rows, (1, None, "ka"), (2, "12 34", "digits"), (3, "qqq", None)]
    )


@pytest.mark.parametrize("order", [1, 4])
def test_cross_entropies_match_reference(spark, order):
    train_texts = [prose(1, 40, "zu"), "Ém, ÔT!  7 ßeße"]
    texts = [prose(2, 9, "zu"), "... Unknown wörds", "é"]
    models = fit_language_models(
        make_documents_df(spark, [(1, text, "zu") for text in train_texts]), order
    )
    counts = Counter(
        ngram for text in train_texts for ngram in extract_ngrams(text, order)
    )
    surprisals = [
        [-math.log2(kneser_ney(ngram, counts)) for ngram in extract_ngrams(text, order)]
        for text in texts
    ]
    assert models.cross_entropies(pa.array(texts))[0][:, 0] == pytest.approx(
        [sum(bits) / len(bits) for bits in surprisals]
    )


@pytest.mark.parametrize("max_grams", [1_000_000, 900])
def test_held_out_texts_are_identified_and_not_rejected(spark, examples, max_grams):
    rows = [
        (n_words, prose(50 + n_words, n_words, lang), lang)
        for lang in SYLLABLES
        for n_words in (8, 30, 200_000)
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, rows),
        fit_language_models(examples, max_grams=max_grams),
        ["lang"],
    )
    assert all(
        row.lang_pred == row.lang and not row.rejected and 0.9 < row.score <= 1
        for row in predictions_df.collect()
    )


def test_unknown_languages_and_texts_without_letters_are_rejected(spark, examples):
    models = fit_language_models(examples)
    docs_df = make_documents_from_texts(
        spark,
        [None, "", "12 + 3 😀", "другой язык", "qxv jjq vvx", "𐐷𐐷", prose(77).upper()],
    )
    predictions = collect_by_id(identify_languages(docs_df, models))
    assert [predictions[doc_id][1:] for doc_id in range(3)] == [
        ("und", 0.0, None, True)
    ] * 3
    assert all(
        predictions[doc_id].lang_pred in SYLLABLES and predictions[doc_id].score < 0.5
        for doc_id in (3, 4, 5)
    )
    assert [row.doc_id for row in drop_rejected(docs_df, models).collect()] == [6]


def test_ties_are_broken_alphabetically(spark):
    docs_df = make_documents_df(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert {
        row.lang_pred
        for row in identify_languages(docs_df, fit_language_models(docs_df)).collect()
    } == {"a"}


def test_language_is_undetermined_without_training_examples(spark):
    docs_df = make_documents_from_texts(spark, ["some words"])
    assert identify_languages(docs_df, fit_language_models(docs_df)).collect() == [
        (0, "und", 0.0, None, True)
    ]
