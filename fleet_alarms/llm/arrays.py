"""NumPy and Arrow helpers shared by the operators' tasks."""

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit keys so that their leading bits are evenly distributed."""
    hashes = keys.view(np.uint64) * _GOLDEN_RATIO
    hashes ^= hashes >> np.uint64(32)
    hashes *= _GOLDEN_RATIO
    return hashes


class SortedHashMap:
    """A map from distinct 64-bit keys to numbers, backed by a sorted array of key hashes.

    An index on the hashes' leading bits starts each lookup within a probe or two of its target.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float) -> None:
        hashes = hash_keys(keys)
        order = np.argsort(hashes)
        self._hashes = np.append(hashes[order], ~np.uint64(0))
        self._values = np.append(values[order], default)
        prefix_bits = len(keys).bit_length() + 1
        self._shift = np.uint64(64 - prefix_bits)
        bucket_starts = np.arange(1 << prefix_bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(self._hashes, bucket_starts).astype(np.int32)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        query_hashes = hash_keys(keys)
        indices = self._directory[(query_hashes >> self._shift).view(np.int64)].astype(
            np.int64
        )
        probed_hashes = self._hashes[indices]
        pending = np.flatnonzero(probed_hashes < query_hashes)
        while len(pending):
            indices[pending] += 1
            probed_hashes[pending] = self._hashes[indices[pending]]
            pending = pending[probed_hashes[pending] < query_hashes[pending]]
        indices[probed_hashes != query_hashes] = -1
        return self._values[indices]


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = segment_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of `values`. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), np.int64 if values.dtype == bool else values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, segment_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is faster than the hash table in `np.unique`."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(segment_offsets(lengths), pa.int32()), values
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0.0, -log_odds))
