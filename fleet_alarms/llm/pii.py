"""Detect and redact PII using weak supervision, without any labelled text.

Regex, gazetteer and context labelers vote on candidate spans. Votes are aggregated over the whole corpus, and
expectation-maximisation estimates each labeler's accuracy from their agreement. The resulting soft labels
train a logistic span classifier, which also uses a span's shape and neighbouring words as features.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_alarms.llm.arrays import logistic
from fleet_alarms.llm.distribute import share
from fleet_alarms.llm.pii_labelers import KINDS, LABELERS, Candidate, find_candidates
from fleet_alarms.llm.texts import map_column, sum_over_texts, text_column
from fleet_alarms.sources.workspace import materialize

_VOTES = tuple(LABELERS)
_FEATURES = ("shape", "word_before", "word_after")
_FEATURE_BUCKETS = 1 << 12

# Priors as pseudo-counts: each labeler is correct in 18 of 20 votes, and each kind is PII in 6 of 20 cases.
_PRIOR_CASES = 20
_PRIOR_ACCURACY = 0.9
_PRIOR_SHARE = 0.3

_EM_STEPS, _DESCENT_STEPS = 100, 150


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler accuracies, and the classifier's weights for kinds, votes and hashed features."""

    reliabilities: dict[str, float]
    weights: np.ndarray

    def spans(self, text: str, threshold: float) -> list[dict]:
        """Return the PII spans in `text`, sorted by kind and then by start offset."""
        if not (candidates := list(find_candidates(text))):
            return []
        probs = logistic(
            self.weights[
                _active_weight_indices(
                    np.array([_featurize(span) for span in candidates])
                )
            ].sum(axis=1)
        )
        accepted = [
            {
                "kind": span.kind,
                "start": span.start,
                "end": span.end,
                "validated": bool(span.valid),
                "chance": prob,
            }
            for span, prob in zip(candidates, probs.tolist())
            if span.valid or span.valid is None and prob >= threshold
        ]
        return sorted(
            accepted,
            key=lambda span: (KINDS.index(span["kind"]), span["start"], span["end"]),
        )


def fit_pii_model(docs: DataFrame, max_examples: int = 50_000) -> PiiModel:
    """Fit a PII model on the unlabelled `text` column.

    Labeler accuracies are estimated from all candidates. The classifier is fitted on a hash sample of at most
    `max_examples` distinct feature vectors, stratified with an equal quota for each kind.
    If the corpus has no candidates, the model weights all labelers equally.
    """
    columns = ["kind", *_VOTES, *_FEATURES]

    def featurize_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = batch["text"].drop_null().to_pylist()
        if features := [
            _featurize(span) for text in texts for span in find_candidates(text)
        ]:
            yield {
                **dict(zip(columns, np.array(features).T)),
                "spans": np.ones(len(features), np.int64),
            }

    key_schema = ", ".join(f"{name} long" for name in columns)
    feature_counts = materialize(
        sum_over_texts(
            docs.select(text_column()), featurize_batch, key_schema, ["spans"]
        )
    )
    # Safe to collect: there are at most len(KINDS) * 3 ** len(LABELERS) vote patterns.
    vote_counts = _as_matrix(
        feature_counts.groupBy("kind", *_VOTES).agg(F.sum("spans"), F.count("*"))
    )
    accuracies, pii_rates = estimate_reliabilities(
        vote_counts[:, 0], vote_counts[:, 1:-2], vote_counts[:, -2]
    )

    sample_rates = (
        max_examples
        / len(KINDS)
        / np.maximum(np.bincount(vote_counts[:, 0], vote_counts[:, -1], len(KINDS)), 1)
    )
    sample_rate = F.get(F.lit(sample_rates.tolist()), F.col("kind").cast("int"))
    sample_key = F.pmod(F.xxhash64(*columns), F.lit(1 << 53)) / (1 << 53) / sample_rate
    examples = _as_matrix(
        feature_counts.filter(sample_key < 1)
        .orderBy(sample_key)
        .limit(max_examples)
        .select(columns)
    )
    return PiiModel(
        dict(zip(_VOTES, accuracies.tolist())),
        _fit_classifier(examples, accuracies, pii_rates),
    )


def find_pii(
    docs: DataFrame,
    model: PiiModel,
    threshold: float = 0.6,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's PII `spans`, sorted by kind (in `KINDS` order) and then by start. Null text has no spans.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and the predicted probability as `chance`.
    An email address, IPv4 address, card number or international phone number is reported, as `validated`, if and
    only if it passes validation. Other candidates are reported if their probability is at least `threshold`.
    """
    model_bc = share(docs.sparkSession, model)
    schema = "spans array<struct<kind: string, start: long, end: long, validated: boolean, chance: double>>"

    def detect_spans(texts: pa.Array) -> list:
        return [
            [model_bc.value.spans(text or "", threshold) for text in texts.to_pylist()]
        ]

    return map_column(docs, text_column(), detect_spans, schema, keep)


def redact_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.6) -> DataFrame:
    """Replace each span that `find_pii` detects in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and take the kind of the first. Null text stays null.
    """
    model_bc = share(docs.sparkSession, model)

    def redact(texts: pa.Array) -> list:
        return [
            [
                text and _redact_spans(text, model_bc.value.spans(text, threshold))
                for text in texts.to_pylist()
            ]
        ]

    redacted_df = map_column(docs, text_column(), redact, "text string", docs.columns)
    return redacted_df.select(
        *(f"`{name.replace('`', '``')}`" for name in docs.columns)
    )


def estimate_reliabilities(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each kind's PII rate from aggregated vote counts using EM.

    Candidates with a validated format have known labels, which anchor the estimates for labelers that vote on them.
    """
    known_labels = votes[:, _VOTES.index("check_digits")]
    accuracies = np.full(len(_VOTES), _PRIOR_ACCURACY)
    pii_rates = np.full(len(KINDS), _PRIOR_SHARE)
    for _ in range(_EM_STEPS):
        pii_counts = counts * _soft_labels(kinds, votes, accuracies, pii_rates)
        n_correct = pii_counts @ (votes > 0) + (counts - pii_counts) @ (votes < 0)
        accuracies = (n_correct + _PRIOR_CASES * _PRIOR_ACCURACY) / (
            counts @ (votes != 0) + _PRIOR_CASES
        )
        # Clip so that no labeler is treated as worse than random (which would invert its votes) or as perfect.
        accuracies = accuracies.clip(0.55, 0.99)
        n_pii, n_total = (
            np.bincount(kinds, weights * (known_labels == 0), len(KINDS))
            for weights in (pii_counts, counts)
        )
        # Cap the rate so that a candidate with no positive vote never has a PII probability above 0.5.
        pii_rates = (
            (n_pii + _PRIOR_CASES * _PRIOR_SHARE) / (n_total + _PRIOR_CASES)
        ).clip(0.2, 0.5)
    return accuracies, pii_rates


def _soft_labels(
    kinds: np.ndarray, votes: np.ndarray, accuracies: np.ndarray, pii_rates: np.ndarray
) -> np.ndarray:
    known_labels = votes[:, _VOTES.index("check_digits")]
    return np.where(
        known_labels,
        known_labels > 0,
        logistic(_log_odds(pii_rates)[kinds] + votes @ _log_odds(accuracies)),
    )


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def _featurize(span: Candidate) -> list[int]:
    """Encode a candidate as its kind index, labeler votes and feature hash buckets."""
    shape = re.sub(
        r"(.)\1+", r"\1\1", re.sub(r"[^\W\d]", "a", re.sub(r"\d", "0", span.text))
    )
    features = zip(_FEATURES, (shape, "".join(span.words_before[-1:]), span.word_after))
    buckets = [
        zlib.crc32(f"{span.kind} {name} {value}".encode()) % _FEATURE_BUCKETS
        for name, value in features
    ]
    return [
        KINDS.index(span.kind),
        *(labeler(span) for labeler in LABELERS.values()),
        *buckets,
    ]


def _active_weight_indices(features: np.ndarray) -> np.ndarray:
    """Return each candidate's weight indices: one for its kind, one per vote and one per hashed feature."""
    abstain_indices = len(KINDS) + 1 + 3 * np.arange(len(_VOTES))
    return features + np.array(
        [0, *abstain_indices, *[abstain_indices[-1] + 2] * len(_FEATURES)]
    )


def _fit_classifier(
    examples: np.ndarray, accuracies: np.ndarray, pii_rates: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to the soft labels using Nesterov accelerated gradient descent.

    Each example is augmented with a copy that has one vote masked, so the hashed features learn to compensate
    when a labeler abstains. Weights are L2-regularised towards those of the label model, which serve as the
    fallback where the corpus has no examples.
    """
    vote_weights = np.outer(_log_odds(accuracies), [-1, 0, 1]).ravel()
    prior = np.concatenate(
        [_log_odds(pii_rates), vote_weights, np.zeros(_FEATURE_BUCKETS)]
    )
    targets = np.tile(
        _soft_labels(
            examples[:, 0], examples[:, 1 : 1 + len(_VOTES)], accuracies, pii_rates
        ),
        2,
    )
    masked = examples.copy()
    masked[np.arange(len(examples)), 1 + examples.sum(axis=1) % len(_VOTES)] = 0
    active = _active_weight_indices(np.concatenate([examples, masked]))
    # A per-weight upper bound on the curvature, which makes it safe to update all weights simultaneously.
    curvature = (
        np.bincount(active.ravel(), minlength=len(prior)) * active.shape[1] / 4 + 1
    )
    weights = prev_weights = prior
    for step in range(_DESCENT_STEPS):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        errors = np.repeat(
            logistic(lookahead[active].sum(axis=1)) - targets, active.shape[1]
        )
        gradient = np.bincount(active.ravel(), errors, len(prior)) + lookahead - prior
        prev_weights = weights
        weights = lookahead - gradient / curvature
    return weights


def _as_matrix(df: DataFrame) -> np.ndarray:
    """Collect the distinct rows of a small DataFrame of longs, sorted so the order is independent of partitioning."""
    return np.unique(
        np.column_stack([column.to_numpy() for column in df.toArrow().columns]), axis=0
    )


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
