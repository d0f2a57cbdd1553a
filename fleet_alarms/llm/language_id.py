"""Identify languages with interpolated Kneser-Ney character n-gram models.

A text is normalized by lowercasing its letters and collapsing each run of other characters to one space. It is
assigned the language whose model gives the lowest cross-entropy per character, and is rejected if that
cross-entropy exceeds the language's calibrated threshold.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_alarms.llm.arrays import SortedHashMap, logistic, segment_sums
from fleet_alarms.llm.distribute import adaptive_join, collect_most_frequent, share
from fleet_alarms.llm.texts import (
    join_to_bytes,
    map_column,
    sliding_grams,
    sum_over_texts,
    text_column,
)
from fleet_alarms.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LETTER = r"\p{L}"
_SYMBOL_BITS, _BLANK = 16, ord(" ")

# Bin width of the cross-entropy histogram, in bits.
_ENTROPY_STEP = 0.02

# About three standard deviations of one character's cost. Divided by the square root of the text length, it is
# the tolerance above the threshold, so that one unusual word does not get a short sentence rejected.
_CHANCE_BITS = 7.0

# Shorter texts get the same tolerance as one of this many characters; otherwise any tiny fragment would pass.
_SHORT_SENTENCE_LENGTH = 25


@dataclass(frozen=True)
class _NgramLevel:
    """One order of a language's model: each n-gram's discounted probability and each context's backoff weight."""

    shares: SortedHashMap
    leftovers: SortedHashMap


@dataclass(frozen=True)
class LanguageModels:
    """Per-language n-gram levels, from unigrams up, and cross-entropy rejection thresholds."""

    alphabet: np.ndarray
    order: int
    levels: dict[str, list[_NgramLevel]]
    limits: np.ndarray

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per character under each language model, and its normalized length."""
        symbols, lengths = _encode_symbols(texts, self.alphabet)
        bits = np.zeros((len(texts), len(self.levels)))
        for window, counts in sliding_grams(symbols, lengths, self.order, _BLANK):
            inverse, grams = pd.factorize(window)
            for lang_index, levels in enumerate(self.levels.values()):
                bits[:, lang_index] -= segment_sums(
                    np.log2(_probabilities(grams, levels))[inverse], counts
                )
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def identify(self, texts: pa.Array) -> list:
        """Compute the output columns of `identify_languages` for a batch of texts."""
        if not self.levels:
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None, True)]
        has_letters = pc.match_substring_regex(texts.fill_null(""), _LETTER).to_numpy(
            zero_copy_only=False
        )
        entropies, lengths = self.cross_entropies(texts)
        best_index = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        # Neighbouring characters are far from independent, so evidence grows only as the square root of the length.
        evidence_scale = np.log(2) * np.sqrt(lengths)
        posterior = 1 / np.exp(
            (min_entropy[:, None] - entropies) * evidence_scale[:, None]
        ).sum(axis=1)
        margin = (
            self.limits[best_index]
            + _CHANCE_BITS / np.sqrt(np.maximum(lengths, _SHORT_SENTENCE_LENGTH))
            - min_entropy
        )
        return [
            np.where(
                has_letters,
                np.array(list(self.levels), object)[best_index],
                UNDETERMINED,
            ),
            np.where(has_letters, posterior * logistic(margin * evidence_scale), 0.0),
            pa.array(min_entropy, mask=~has_letters),
            ~has_letters | (margin < 0),
        ]


def fit_language_models(
    examples: DataFrame,
    order: int = 4,
    max_grams: int = 1_000_000,
    false_rejection_rate: float = 0.001,
) -> LanguageModels:
    """Fit one model per language on all rows that have a non-null `lang` and a letter in their `text`.

    Args:
        examples: The labelled texts, in at most `MAX_LANGUAGES` languages.
        order: The n-gram length in characters, from 1 to 4.
        max_grams: Maximum number of n-grams across all models. All n-grams are counted; above this limit, the
            rarest within their language are pruned and their probability mass backs off to the next lower order.
        false_rejection_rate: Maximum fraction of a language's own examples that its threshold may reject.
    """
    if not 1 <= order <= 64 // _SYMBOL_BITS:
        raise ValueError(f"order must be from 1 to {64 // _SYMBOL_BITS}")
    examples = examples.select(text_column(), F.col("lang").cast("string"))
    examples = examples.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    levels = _estimate_levels(_count_grams(examples, order), order, max_grams)
    models = LanguageModels(
        _build_symbol_table(), order, levels, np.full(len(levels), np.inf)
    )
    return (
        replace(models, limits=_calibrate(examples, models, false_rejection_rate))
        if levels
        else models
    )


def identify_languages(
    docs: DataFrame, models: LanguageModels, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict each row's language, returning `lang_pred`, a `score` from 0 to 1, `cross_entropy` and `rejected`.

    The score is the confidence both that the text is in a known language and that the prediction is correct. A
    rejected text still reports the closest language; ties are broken by name. A text that is null or has no
    letters, or any text if `models` is empty, is labelled `und` with score 0 and rejected.
    """
    models_bc = share(docs.sparkSession, models)
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return map_column(
        docs, text_column(), lambda texts: models_bc.value.identify(texts), schema, keep
    )


def drop_rejected(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Filter out the rows that `identify_languages` rejects, preserving all columns."""
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("doc")), models, keep=["doc"]
    )
    return predictions.where("NOT rejected").select("doc.*")


@cache
def _build_symbol_table() -> np.ndarray:
    """Map every code point to a 16-bit symbol. Those beyond 16 bits are mapped by block into the surrogate range."""
    symbols = np.full(sys.maxunicode + 1, _BLANK)
    for code_point in range(len(symbols)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            symbols[code_point] = ord(chr(code_point).lower()[0])
    return np.where(
        symbols >> _SYMBOL_BITS, 0xD800 + (symbols >> 7) % 0x800, symbols
    ).astype(np.uint16)


def _encode_symbols(
    texts: pa.Array, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of all texts, with one space after each word, and the count per text."""
    texts = texts.fill_null("")
    symbols = alphabet[
        np.frombuffer(
            f"{join_to_bytes(texts, ' ').decode()} ".encode("utf-32-le"), "<u4"
        )
    ]
    keep_mask = symbols != _BLANK
    keep_mask[1:] |= symbols[:-1] != _BLANK
    return symbols[keep_mask], segment_sums(
        keep_mask, pc.utf8_length(texts).to_numpy() + 1
    )


def _gram_suffixes(grams: np.ndarray, length: int) -> np.ndarray:
    return grams.view(np.uint64) & np.uint64((1 << _SYMBOL_BITS * length) - 1)


def _probabilities(grams: np.ndarray, levels: list[_NgramLevel]) -> np.ndarray:
    """Return the probability of each n-gram's last character, interpolated down to the uniform distribution."""
    probabilities = np.full(len(grams), 2.0**-_SYMBOL_BITS)
    for gram_length, level in enumerate(levels, start=1):
        suffixes = _gram_suffixes(grams, gram_length)
        probabilities = (
            level.shares[suffixes]
            + level.leftovers[suffixes >> np.uint64(_SYMBOL_BITS)] * probabilities
        )
    return probabilities


def _count_grams(examples: DataFrame, order: int) -> DataFrame:
    """Compute occurrence counts for the highest-order n-grams and continuation counts for the lower orders."""
    alphabet_bc = share(examples.sparkSession, _build_symbol_table())

    def count_chunk(chunk: pa.RecordBatch) -> Iterator[dict]:
        for lang in pc.unique(chunk["lang"]):
            texts = chunk["text"].filter(pc.equal(chunk["lang"], lang))
            for window, _ in sliding_grams(
                *_encode_symbols(texts, alphabet_bc.value), order, _BLANK
            ):
                grams, counts = np.unique(window, return_counts=True)
                yield {
                    "lang": pa.repeat(lang, len(grams)),
                    "gram": grams,
                    "count": counts,
                }

    level_counts = materialize(
        sum_over_texts(examples, count_chunk, "lang string, gram long", ["count"])
    )
    grams = level_counts.withColumn("characters", F.lit(order))
    for gram_length in range(order - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND((1 << _SYMBOL_BITS * gram_length) - 1)
        level_counts = level_counts.groupBy("lang", suffix.alias("gram")).count()
        grams = grams.unionByName(
            level_counts.withColumn("characters", F.lit(gram_length))
        )
    context_window = Window.partitionBy(
        "lang", "characters", F.shiftrightunsigned("gram", _SYMBOL_BITS)
    )
    return materialize(
        grams.withColumn("context_count", F.sum("count").over(context_window))
    )


def _estimate_levels(
    grams: DataFrame, order: int, max_grams: int
) -> dict[str, list[_NgramLevel]]:
    n1, n2 = (F.count_if(F.col("count") == count) + 1 for count in (1, 2))
    discount = (n1 / (n1 + 2 * n2)).alias("discount")
    level_stats = materialize(
        grams.groupBy("lang", "characters").agg(discount, F.sum("count").alias("total"))
    )
    if level_stats.count() > MAX_LANGUAGES * order:
        raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
    discounted_probs = adaptive_join(
        grams, level_stats, ["lang", "characters"], salt_by="gram"
    ).selectExpr(
        "lang",
        "characters",
        "gram",
        "(count - discount) / context_count AS share",
        "count / total AS frequency",
    )
    top_grams = (
        collect_most_frequent(discounted_probs, F.col("frequency"), max_grams)
        .sort_by("gram")
        .to_pandas(strings_to_categorical=True)
    )
    levels = {}
    for lang in sorted(top_grams.lang.unique()):
        lang_grams = top_grams[top_grams.lang == lang]
        levels[lang] = [
            _build_level(lang_grams[lang_grams.characters == gram_length])
            for gram_length in range(1, order + 1)
        ]
    return levels


def _build_level(level_grams: pd.DataFrame) -> _NgramLevel:
    grams = level_grams.gram.to_numpy().view(np.uint64)
    discounted_probs = level_grams.share.to_numpy()
    contexts, inverse = np.unique(grams >> np.uint64(_SYMBOL_BITS), return_inverse=True)
    backoff_weights = np.maximum(
        1 - np.bincount(inverse, discounted_probs), np.finfo(float).eps
    )
    return _NgramLevel(
        SortedHashMap(grams, discounted_probs, 0.0),
        SortedHashMap(contexts, backoff_weights, 1.0),
    )


def _calibrate(
    examples: DataFrame, models: LanguageModels, false_rejection_rate: float
) -> np.ndarray:
    """Compute each language's rejection threshold from the cross-entropies of all examples under its model.

    The threshold is the geometric mean of the medians of its own texts and of the other languages' texts, which
    are a proxy for unknown languages. It is raised if it would exceed `false_rejection_rate` on its own texts.
    """
    models_bc = share(examples.sparkSession, models)

    def bin_entropies(chunk: pa.RecordBatch) -> Iterator[dict]:
        bins = np.ceil(
            models_bc.value.cross_entropies(chunk["text"])[0] / _ENTROPY_STEP
        ).astype(np.int64)
        is_same_lang = chunk["lang"].to_numpy(zero_copy_only=False)[
            :, None
        ] == np.array(list(models_bc.value.levels), object)
        model_ids = np.indices(bins.shape)[1].ravel()
        yield {
            "model": model_ids,
            "own": is_same_lang.ravel(),
            "step": bins.ravel(),
            "texts": np.ones_like(model_ids),
        }

    histogram = (
        sum_over_texts(
            examples, bin_entropies, "model long, own boolean, step long", ["texts"]
        )
        .toArrow()
        .to_pandas()
    )
    thresholds = []
    for _, bins in histogram.sort_values("step").groupby("model"):
        same_lang = bins[bins.own]
        other_langs = bins[~bins.own]
        geometric_mean = np.sqrt(
            _quantile(same_lang, 0.5) * _quantile(other_langs, 0.5)
        )
        thresholds.append(
            max(geometric_mean, _quantile(same_lang, 1 - false_rejection_rate))
        )
    return np.array(thresholds)


def _quantile(histogram: pd.DataFrame, q: float) -> float:
    """Return quantile `q` of a cross-entropy histogram, or the uniform model's cross-entropy if it is empty."""
    if histogram.empty:
        return float(_SYMBOL_BITS)
    return (
        _ENTROPY_STEP
        * histogram.step[histogram.texts.cumsum() >= q * histogram.texts.sum()].iloc[0]
    )
