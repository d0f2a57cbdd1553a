"""Score texts with a context-tree weighting model of the corpus, alongside a unigram word baseline.

Both models are tables that grow with the corpus and are never pruned. A bounded number of their most frequent
entries is broadcast, so most of a text is scored map-side. The rest is looked up with a join, whose keys are
all rare, so there are no hot keys. Long words are replaced by a digest, so no key exceeds 33 bytes.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_alarms.llm.arrays import SortedHashMap, to_list_array, segment_sums
from fleet_alarms.llm.context_tree import SUBTREE_DEPTH, code_lengths
from fleet_alarms.llm.distribute import collect_most_frequent, share
from fleet_alarms.llm.texts import (
    join_to_bytes,
    map_column,
    sliding_grams,
    split_words,
    sum_over_texts,
    text_column,
)
from fleet_alarms.sources.workspace import materialize

MAX_DEPTH = 6

# Words contain no whitespace, so these two are safe as the start padding and the end-of-text marker.
_BEFORE, _END = "\t", "\n"

_MAX_UNHASHED_WORD_LENGTH = 32

_PARTIAL_SCORE_SCHEMA = (
    "n_bytes long, bits double, rare_grams array<long>, "
    "n_words long, known long, log_counts double, rare_words array<string>"
)


def score_texts(
    docs: DataFrame,
    training: Column,
    depth: int = 4,
    broadcast_grams: int = 1 << 20,
    broadcast_words: int = 1 << 18,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Train on the rows where `training` is true, and score every row.

    A text is tokenized into ASCII-lowercased words plus an end-of-text marker. The tree model uses the bytes of
    the words, joined by single spaces. A null text is treated as empty, so only its end marker is scored.
    Duplicate rows are kept in both training and the output. Without training rows, a byte costs 8 bits.

    Args:
        docs: Rows with a `text` column.
        training: Condition that selects the training rows; null counts as false.
        depth: Maximum context length, in bytes.
        broadcast_grams: Maximum number of byte n-grams to broadcast. Affects performance, not results.
        broadcast_words: The equivalent limit for words.
        keep: Columns to pass through to the output.

    Returns:
        `score`, the log10 probability of the text, with its `n_bytes` and `bits_per_byte`; and `base_score`,
        its log10 probability under the add-one smoothed unigram model, with its `n_tokens`, `n_known` (how many
        of these occur in training) and `train_tokens` (the total number of training tokens).
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH}")
    flagged_docs = docs.select(
        text_column(), F.coalesce(training, F.lit(False)).alias("training")
    )
    gram_counts = materialize(
        sum_over_texts(
            flagged_docs,
            partial(_count_grams, depth=depth),
            "gram long",
            ["count", "uses"],
        )
    )
    grams = materialize(code_lengths(gram_counts, depth))
    words = materialize(
        sum_over_texts(flagged_docs, _count_words, "word string", ["count", "uses"])
    )

    top_grams = collect_most_frequent(grams, F.col("uses"), broadcast_grams)
    top_words = collect_most_frequent(words, F.col("uses"), broadcast_words)
    gram_bits_bc = share(
        docs.sparkSession,
        SortedHashMap(top_grams["gram"].to_numpy(), top_grams["bits"].to_numpy(), -1),
    )
    word_counts_bc = share(
        docs.sparkSession,
        dict(zip(top_words["word"].to_pylist(), top_words["count"].to_pylist())),
    )

    def compute_partial_scores(texts: pa.Array) -> list:
        tokens, lengths = split_words(pc.ascii_lower(texts))
        gram_scores = _score_common_grams(tokens, lengths, depth, gram_bits_bc.value)
        return [
            *gram_scores,
            lengths,
            *_score_common_words(tokens, lengths, word_counts_bc.value),
        ]

    packed_docs = docs.select("text", F.struct(*keep).alias("kept"))
    partial_scores = map_column(
        packed_docs,
        text_column(),
        compute_partial_scores,
        _PARTIAL_SCORE_SCHEMA,
        ["kept"],
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    totals = _add_rare_scores(partial_scores, grams, words.filter("count > 0"))

    n_train_docs = flagged_docs.filter("training").count()
    train_words, distinct_words = words.agg(
        F.sum("count"), F.count_if(F.col("count") > 0)
    ).first()
    train_tokens = (train_words or 0) + n_train_docs
    vocab_size = distinct_words + (n_train_docs > 0)
    n_tokens = F.col("n_words") + 1
    scores = {
        "n_tokens": n_tokens,
        "n_known": F.col("known") + int(n_train_docs > 0),
        "train_tokens": F.lit(train_tokens).cast("long"),
        "base_score": F.col("log_counts")
        + math.log10(n_train_docs + 1)
        - n_tokens * math.log10(train_tokens + vocab_size + 1),
        "score": -F.col("bits") * math.log10(2),
        "n_bytes": F.col("n_bytes"),
        "bits_per_byte": F.col("bits") / F.col("n_bytes"),
    }
    passthrough_cols = [
        F.col("kept")[name].alias(name) for name in keep if name.lower() not in scores
    ]
    return totals.select(
        *passthrough_cols, *(value.alias(name) for name, value in scores.items())
    )


def _byte_grams(
    words: pa.Array, lengths: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lines = pc.binary_join(to_list_array(words, lengths), " ")
    symbols = np.frombuffer(join_to_bytes(lines, _END) + _END.encode(), np.uint8)
    return sliding_grams(
        symbols, pc.binary_length(lines).to_numpy() + 1, depth + 1, ord(_BEFORE)
    )


def _split_by_training_flag(
    chunk: pa.RecordBatch,
) -> Iterator[tuple[bool, pa.Array, np.ndarray]]:
    """Yield (training flag, words, words per text) separately for a chunk's training and non-training texts."""
    for is_training in pc.unique(chunk["training"]).to_pylist():
        yield is_training, *split_words(
            pc.ascii_lower(
                chunk["text"].filter(pc.equal(chunk["training"], is_training))
            )
        )


def _count_grams(chunk: pa.RecordBatch, depth: int) -> Iterator[dict]:
    for is_training, words, lengths in _split_by_training_flag(chunk):
        for window, _ in _byte_grams(words, lengths, depth):
            grams, occurrences = np.unique(window, return_counts=True)
            yield {
                "gram": grams,
                "count": occurrences * is_training,
                "uses": occurrences,
            }


def _word_keys(words: pa.Array) -> pa.Array:
    """Build lookup keys, replacing each long word with a space and its digest. A text without spaces is one long word."""
    is_long = pc.greater(pc.binary_length(words), _MAX_UNHASHED_WORD_LENGTH)
    digests = [
        f" {blake2b(word.as_buffer(), digest_size=16).hexdigest()}"
        for word in words.filter(is_long)
    ]
    return (
        pc.replace_with_mask(words, is_long, pa.array(digests, words.type))
        if digests
        else words
    )


def _count_words(chunk: pa.RecordBatch) -> Iterator[dict]:
    for is_training, words, _ in _split_by_training_flag(chunk):
        distinct_words, occurrences = pc.value_counts(words).flatten()
        yield {
            "word": _word_keys(distinct_words),
            "count": occurrences.to_numpy() * is_training,
            "uses": occurrences,
        }


def _score_common_grams(
    words: pa.Array, lengths: np.ndarray, depth: int, common_gram_bits: SortedHashMap
) -> tuple:
    """Return each text's byte count, the total bits of its common n-grams, and its remaining rare n-grams."""
    n_bytes, n_rare = np.zeros((2, len(lengths)), np.int64)
    bits, rare_grams = np.zeros(len(lengths)), []
    for grams, grams_per_text in _byte_grams(words, lengths, depth):
        gram_bits = common_gram_bits[grams]
        n_bytes += grams_per_text
        bits += segment_sums(np.maximum(gram_bits, 0), grams_per_text)
        n_rare += segment_sums(gram_bits < 0, grams_per_text)
        rare_grams.append(grams[gram_bits < 0])
    return n_bytes, bits, to_list_array(np.concatenate(rare_grams), n_rare)


def _score_common_words(
    words: pa.Array, lengths: np.ndarray, common_word_counts: dict[str, int]
) -> tuple:
    """Return each text's number of common words seen in training, the sum of their log counts, and its rare words."""
    encoded = words.dictionary_encode()
    keys = _word_keys(encoded.dictionary)
    indices = encoded.indices.to_numpy()
    counts = np.array(
        [
            common_word_counts.get(key, -1)
            for key in keys.to_numpy(zero_copy_only=False)
        ],
        np.int64,
    )[indices]
    rare_words = to_list_array(
        keys.take(indices[counts < 0]), segment_sums(counts < 0, lengths)
    )
    return (
        segment_sums(counts > 0, lengths),
        segment_sums(np.log10(np.maximum(counts, 0) + 1), lengths),
        rare_words,
    )


def _add_rare_scores(
    partial_scores: DataFrame, grams: DataFrame, known_words: DataFrame
) -> DataFrame:
    """Join each row's rare n-grams and words to the full tables and add the results to its partial scores."""
    rare_gram_scores = (
        partial_scores.select("row", F.explode("rare_grams").alias("gram"))
        .join(grams, "gram")
        .groupBy("row")
        .agg(F.sum("bits").alias("rare_bits"))
    )
    rare_word_scores = (
        partial_scores.select("row", F.explode("rare_words").alias("word"))
        .join(known_words, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        )
    )
    sums = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
        for name in ("bits", "known", "log_counts")
    }
    return (
        partial_scores.join(rare_gram_scores, "row", "left")
        .join(rare_word_scores, "row", "left")
        .withColumns(sums)
    )
