"""Group near-duplicate texts by the Hamming distance between their SimHash fingerprints.

Distances are computed exactly, tile by tile, using XOR and popcount. Fingerprints are sorted by popcount,
and a pair of tiles is skipped if their popcounts alone differ by more than the radius.

Fingerprints are deduplicated, then hashed into buckets (cells), and tiles are formed within each cell. When
split into `radius + 1` bit blocks, two matching fingerprints agree on at least one. Each block selects a cell,
so they share a cell and no match is missed. The work stays linear while a block has more values than there are
cells: up to four billion distinct fingerprints at radius 2. Beyond that, cells grow and are split for comparison.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleet_alarms.llm.arrays import segment_offsets, concat_ranges
from fleet_alarms.llm.components import connected_components
from fleet_alarms.llm.distribute import adaptive_join, assign_block_pairs
from fleet_alarms.llm.texts import join_to_bytes, map_column, split_words, text_column
from fleet_alarms.operators.graphs import merge_labels
from fleet_alarms.operators.joins import skew_aware_join
from fleet_alarms.operators.shipping import pickle_by_value
from fleet_alarms.sources.workspace import materialize

HASH_SEED = 42

_SHINGLES_PER_BATCH = 1 << 17

# Summing hashes under this mask counts four bit positions at once, in 16-bit lanes (SWAR).
_LANES = np.uint64(0x0001_0001_0001_0001)
_LANE_CAPACITY = 0xFFFF


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    cell_size: int = 2048,
    tile_size: int = 128,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (a long) and `component_id` (the smallest id in its component).

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    after ASCII lowercasing. A text shorter than a shingle counts as one shingle. Text that is null or has no
    words gets fingerprint 0, which matches like any other. Rows that share an id are one document, so their
    groups merge. A row with a null id creates no edges and has a null component.

    Args:
        docs: Rows with an integer `doc_id` and a `text`.
        shingle_words: Number of words per shingle.
        radius: Maximum Hamming distance between matching fingerprints.
        cell_size: Target number of fingerprints per cell. Oversized cells are split for comparison.
        tile_size: Number of fingerprints per tile. Neither size affects the result.
    """
    if shingle_words < 1 or not 0 <= radius < 64:
        raise ValueError("a shingle needs a word, and the radius must be from 0 to 63")
    compute_fingerprints = partial(_fingerprints, shingle_words=shingle_words)
    fingerprints = materialize(
        map_column(
            docs, text_column(), compute_fingerprints, "fingerprint long", ["doc_id"]
        )
    )
    with_ids = fingerprints.selectExpr(
        "bigint(doc_id) AS doc_id", "fingerprint"
    ).filter("doc_id IS NOT NULL")
    distinct = materialize(
        with_ids.groupBy("fingerprint").agg(
            F.expr("min(doc_id) node"), F.expr("count(*) copies")
        )
    )

    groups = assign_block_pairs(
        _explode_to_cells(distinct, radius, cell_size),
        4 * cell_size,
        salt_by="fingerprint",
    )
    near_matches = groups.groupBy("cell", "low_part", "high_part").applyInArrow(
        pickle_by_value(lambda group: _compare_tiles(group, radius, tile_size)),
        "node long, neighbour long",
    )
    exact_matches = skew_aware_join(
        with_ids, distinct.filter("copies > 1"), ["fingerprint"], salt_by="doc_id"
    )
    edges = materialize(near_matches).union(exact_matches.select("node", "doc_id"))
    components = connected_components(edges).toDF("doc_id", "component")
    joined = skew_aware_join(
        fingerprints, components, ["doc_id"], salt_by="fingerprint", how="left"
    )
    return joined.select(
        "doc_id", "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Deduplicate by `simhash_groups`, keeping the full row with the smallest id in each group.

    Ties on id are broken by the text that sorts first. Rows with a null id are always kept.
    """
    id_counts = (
        simhash_groups(docs, shingle_words, radius)
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates = id_counts.filter(
        "doc_id > component_id OR doc_id = component_id AND count > 1"
    )
    duplicates = materialize(
        duplicates.selectExpr("doc_id", "doc_id = component_id AS stays_once")
    )
    flagged = adaptive_join(
        docs.select("doc_id", "text", F.struct("*").alias("doc")),
        duplicates,
        ["doc_id"],
        salt_by="text",
    )
    unique_docs = flagged.filter("stays_once IS NULL").select("doc.*")
    if not duplicates.filter("stays_once").count():
        return unique_docs
    deduplicated = (
        flagged.filter("stays_once")
        .groupBy("doc_id")
        .agg(F.min_by("doc", F.struct("text")).alias("doc"))
    )
    return unique_docs.union(deduplicated.select("doc.*"))


def _fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words, lengths = split_words(pc.ascii_lower(texts))
    buffer = join_to_bytes(words, " ")
    word_starts = segment_offsets(pc.binary_length(words).to_numpy() + 1)
    widths = np.minimum(lengths, shingle_words)
    counts = np.where(lengths > 0, lengths - widths + 1, 0)
    first_words = concat_ranges(segment_offsets(lengths)[:-1], counts)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(widths, counts)] - 1
    hashes = np.empty(len(starts), np.uint64)
    for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
        batch = slice(offset, offset + _SHINGLES_PER_BATCH)
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes[batch] = [
            xxh64_intdigest(buffer[start:end], HASH_SEED) for start, end in spans
        ]
    majority = 2 * _bit_votes(hashes, counts) > counts[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]


def _bit_votes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count, per text and bit position, the hashes that have that bit set."""
    runs = -(-counts // _LANE_CAPACITY)
    run_starts = np.repeat(
        segment_offsets(counts)[:-1], runs
    ) + _LANE_CAPACITY * concat_ranges(np.zeros_like(runs), runs)
    votes_by_run = np.zeros((len(run_starts) + 1, 64), np.int64)
    for bit in range(16):
        lanes = np.add.reduceat(hashes >> np.uint64(bit) & _LANES, run_starts)
        votes_by_run[1:, bit::16] = lanes.astype("<u8").view("<u2").reshape(-1, 4)
    return np.diff(votes_by_run.cumsum(axis=0)[segment_offsets(runs)], axis=0)


def _explode_to_cells(
    fingerprints: DataFrame, radius: int, cell_size: int
) -> DataFrame:
    """Explode each fingerprint into one row per bit block, with the block's hash bucket as `cell`."""
    num_cells = 1 + fingerprints.count() // cell_size
    num_blocks = max(radius + 1, 2)
    cell_ids = []
    for block, (low, high) in enumerate(
        pairwise(64 * i // num_blocks for i in range(num_blocks + 1))
    ):
        bits = F.shiftrightunsigned("fingerprint", low).bitwiseAND(
            (1 << high - low) - 1
        )
        cell_ids.append(block * num_cells + F.pmod(F.xxhash64(bits), F.lit(num_cells)))
    return fingerprints.withColumn("cell", F.explode(F.array(*cell_ids)))


def _compare_tiles(group: pa.Table, radius: int, tile_size: int) -> pa.Table:
    """Compare a group's fingerprints and return at most one edge per fingerprint, preserving connected components."""
    fingerprints = group["fingerprint"].to_numpy().view(np.uint64)
    order = np.argsort(np.bitwise_count(fingerprints))
    fingerprints = fingerprints[order]
    nodes = group["node"].to_numpy()[order]
    popcounts = np.bitwise_count(fingerprints).astype(int)
    labels = np.arange(len(fingerprints))
    for row in range(0, len(fingerprints), tile_size):
        tile = fingerprints[row : row + tile_size, None]
        for column in range(row, len(fingerprints), tile_size):
            if popcounts[column] - popcounts[row + len(tile) - 1] > radius:
                break
            left, right = np.nonzero(
                np.bitwise_count(tile ^ fingerprints[column : column + tile_size])
                <= radius
            )
            labels = merge_labels(labels, row + left, column + right)
    is_non_root = labels != np.arange(len(labels))
    return pa.table(
        {"node": nodes[is_non_root], "neighbour": nodes[labels[is_non_root]]}
    )
