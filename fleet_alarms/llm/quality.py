"""Text quality classifier: a support vector machine on naive Bayes features (NBSVM; Wang and Manning, 2012).

A text is represented as a set of hashed unigrams and bigrams, over both words and word shapes. Shapes
generalize to unseen words. Each binary feature is scaled by its log-count ratio between the two classes,
and a linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al., 2008).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleet_alarms.llm.arrays import (
    logistic,
    segment_offsets,
    segment_ids,
    hash_keys,
    segment_sums,
    sorted_distinct,
)
from fleet_alarms.llm.distribute import adaptive_join, share
from fleet_alarms.llm.texts import (
    iter_chunks,
    join_to_bytes,
    map_column,
    split_words,
    sum_over_texts,
    text_column,
)
from fleet_alarms.operators.shipping import pickle_by_value
from fleet_alarms.sources.workspace import materialize

FEATURE_BITS = 18

_WORDS_AT_ONCE = 1 << 17
_FOLDS, _MAX_EPOCHS, _TOLERANCE = 4, 30, 0.1

# Character classes for word shapes: each of these ranges is one class, and every other byte is its own class.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
for _first, _last in (b"az", b"AZ", b"09", b"\x80\xff"):
    _BYTE_CLASSES[_first : _last + 1] = _first


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights. Margins are calibrated as log-odds of label 1."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute each text's margin from its scaled, L2-normalized feature vector."""
        scaled = self.ratios[features]
        norms = np.sqrt(segment_sums(scaled**2, counts))
        return (
            segment_sums(scaled * self.weights[features], counts)
            / np.maximum(norms, 1e-12)
            + self.bias
        )


def labelled_texts(docs: DataFrame, labels: DataFrame, label_column: str) -> DataFrame:
    """Join texts and labels on `doc_id` into rows of `text` and `label`.

    Labels other than 0 and 1 are ignored. Conflicting labels are resolved by majority vote, and ties are dropped.
    """
    votes = (
        labels.filter(F.col(label_column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_column).alias("share"))
    )
    majority_labels = materialize(
        votes.filter("share != 0.5").selectExpr("doc_id", "int(share > 0.5) AS label")
    )
    return adaptive_join(
        docs.select("doc_id", "text"),
        majority_labels,
        ["doc_id"],
        salt_by="text",
        how="inner",
    )


def fit_quality_model(
    examples: DataFrame,
    cost: float = 1.0,
    max_examples: int = 10_000,
    max_bytes: int = 64 << 20,
) -> QualityModel:
    """Train a model on rows of `doc_id`, `text` and a `label` of 0 or 1.

    Per-class feature counts cover all examples. The SVM is fitted in a single task, on a hash-based sample that
    stops at `max_examples` rows or once it reaches `max_bytes` of text. Margins are calibrated by
    cross-validation. With no examples every score is 0.5; with one class, all scores favour that class.
    """
    sample_key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 53)) / (1 << 53)
    examples = examples.filter("label IN (0, 1)").select(
        text_column(), F.col("label").cast("int"), sample_key.alias("draw")
    )
    if not (total := examples.count()):
        return QualityModel(*np.zeros((2, 1 << FEATURE_BITS)), bias=0.0)
    feature_counts = sum_over_texts(
        examples, _count_features, "slot long", ["count"]
    ).toArrow()
    class_counts = np.zeros((2, 1 << FEATURE_BITS))
    class_counts.flat[feature_counts["slot"].to_numpy()] = feature_counts[
        "count"
    ].to_numpy()
    broadcast_counts = share(examples.sparkSession, class_counts)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = _fit_calibrated(
            *_read_sample(batches, max_examples, max_bytes),
            broadcast_counts.value,
            cost,
        )
        yield pa.record_batch({"weight": np.append(weights, bias)})

    sample = examples.filter(F.col("draw") < max_examples / total)
    weights_df = (
        sample.repartition(1)
        .sortWithinPartitions("draw")
        .mapInArrow(pickle_by_value(fit), "weight double")
    )
    weights = weights_df.toArrow()["weight"].to_numpy()
    return QualityModel(
        _log_count_ratios(class_counts), weights[:-1], float(weights[-1])
    )


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's probability of label 1 as `score`. Null text is scored as an empty string."""
    broadcast_model = share(docs.sparkSession, model)

    def score(texts: pa.Array) -> list[np.ndarray]:
        return [logistic(broadcast_model.value.margins(*_extract_features(texts)))]

    return map_column(docs, text_column(), score, "score double", keep)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features, flattened, and the count per text. One feature is a length bucket."""
    words, lengths = split_words(texts)
    keys = _hash_features(
        np.arange(len(lengths)), -1 - np.log2(lengths + 1).astype(np.int64)
    )
    offsets = segment_offsets(lengths)
    for offset in range(0, len(words), _WORDS_AT_ONCE):
        # Windows overlap by two words: one for the bigram across the boundary, one to detect if that word is a repeat.
        start = max(offset - 2, 0)
        end = offset + _WORDS_AT_ONCE
        ngrams = _grams(
            words[start:end],
            segment_ids(np.diff(np.clip(offsets, start, end))),
            skip=int(offset > 0),
        )
        keys = sorted_distinct(np.concatenate([keys, *ngrams]))
    return keys & (1 << FEATURE_BITS) - 1, np.bincount(
        keys >> FEATURE_BITS, minlength=len(lengths)
    )


def _grams(
    words: pa.Array, text_indices: np.ndarray, skip: int
) -> Iterator[np.ndarray]:
    """Yield hashed unigram and bigram features for words and word shapes, excluding the first `skip` words."""
    encoded = words.dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary())
    word_ids = encoded.indices.to_numpy()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(vocab),
    )
    is_same_text = text_indices[1:] == text_indices[:-1]
    shapes = _shapes(vocab)[word_ids]
    shapes[1:] |= is_same_text & (word_ids[1:] == word_ids[:-1])
    text_indices = text_indices[skip:]
    is_same_text = is_same_text[skip:]
    for tokens in (hashes[word_ids[skip:]], shapes[skip:]):
        yield _hash_features(text_indices, tokens)
        yield _hash_features(text_indices[1:], hash_keys(tokens[:-1]) + tokens[1:])[
            is_same_text
        ]


def _hash_features(text_indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Hash each key to a feature index and pack its text index into the higher bits."""
    return text_indices << FEATURE_BITS | (
        hash_keys(keys) >> np.uint64(64 - FEATURE_BITS)
    ).view(np.int64)


def _shapes(words: pa.Array) -> np.ndarray:
    """Pack each word's first and last byte classes and log2 length. The lowest bit is reserved to flag repeats."""
    classes = _BYTE_CLASSES[np.frombuffer(join_to_bytes(words, ""), np.uint8)]
    offsets = segment_offsets(pc.binary_length(words).to_numpy())
    length_buckets = np.log2(np.diff(offsets)).astype(np.uint64)
    return (
        classes[offsets[:-1]] << 24
        | classes[offsets[1:] - 1] << 16
        | length_buckets << 1
    )


def _count_features(chunk: pa.RecordBatch) -> Iterator[dict]:
    features, counts = _extract_features(chunk["text"])
    labels = np.repeat(chunk["label"].to_numpy(), counts)
    slots, frequencies = np.unique(
        labels << FEATURE_BITS | features, return_counts=True
    )
    yield {"slot": slots, "count": frequencies}


def _log_count_ratios(class_counts: np.ndarray) -> np.ndarray:
    probabilities = (class_counts + 1) / (class_counts + 1).sum(axis=1, keepdims=True)
    return np.log(probabilities[1] / probabilities[0])


def _read_sample(
    batches: Iterator[pa.RecordBatch], max_examples: int, max_bytes: int
) -> tuple[list, np.ndarray]:
    rows, labels, bytes_read = [], [], 0
    for chunk in iter_chunks(batches):
        if len(rows) < max_examples and bytes_read < max_bytes:
            features, counts = _extract_features(chunk["text"])
            rows += np.split(features.astype(np.int32), np.cumsum(counts)[:-1])
            labels += chunk["label"].to_pylist()
            bytes_read += chunk["text"].nbytes
    return rows[:max_examples], np.array(labels[:max_examples], int)


def _fit_calibrated(
    rows: list, labels: np.ndarray, class_counts: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit on all rows and calibrate on out-of-fold margins, excluding held-out rows from each fold's counts too."""
    folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
    margins = np.zeros(len(rows))
    for fold in range(_FOLDS):
        held_out = np.flatnonzero(folds == fold)
        train_counts = class_counts.copy()
        for row in held_out:
            train_counts[labels[row], rows[row]] -= 1
        model = _fit_dual_svm(
            rows,
            labels,
            np.flatnonzero(folds != fold),
            _log_count_ratios(train_counts),
            cost,
        )
        for row in held_out:
            margins[row] = model.margins(rows[row], np.array([len(rows[row])]))[0]
    slope, intercept = _platt_scaling(margins, labels)
    model = _fit_dual_svm(
        rows, labels, np.arange(len(rows)), _log_count_ratios(class_counts), cost
    )
    return slope * model.weights, slope * model.bias + intercept


def _fit_dual_svm(
    rows: list,
    labels: np.ndarray,
    train_indices: np.ndarray,
    ratios: np.ndarray,
    cost: float,
) -> QualityModel:
    """Minimize the hinge loss by dual coordinate descent, updating one example's multiplier at a time."""
    weights = np.zeros(len(ratios))
    bias = 0.0
    multipliers = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(train_indices):
            features = rows[row].astype(np.int64)
            sign = 2 * labels[row] - 1
            scaled = ratios[features]
            scaled /= max(np.sqrt(scaled @ scaled), 1e-12)
            gradient = sign * (scaled @ weights[features] + bias) - 1
            # Including the constant bias feature, each example has a squared norm of 2.
            step = (
                min(max(multipliers[row] - gradient / 2, 0.0), cost) - multipliers[row]
            )
            if step:
                multipliers[row] += step
                weights[features] += step * sign * scaled
                bias += step * sign
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return QualityModel(ratios, weights, bias)


def _platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds. The slope is kept positive to preserve ranking."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior, prior_strength = np.array([2.0, 0.0]), 0.1
    # The logistic derivative is at most 1/4, so Newton steps using this bound on the Hessian cannot overshoot.
    hessian_bound = inputs.T @ inputs / 4 + prior_strength * np.eye(2)
    coefficients = prior
    for _ in range(1000):
        gradient = inputs.T @ (
            logistic(inputs @ coefficients) - targets
        ) + prior_strength * (coefficients - prior)
        coefficients = coefficients - np.linalg.solve(hessian_bound, gradient)
    return max(coefficients[0], 0.1), coefficients[1]
