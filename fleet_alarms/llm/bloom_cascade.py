"""Exact set membership as a column expression, using a Bloom filter cascade (Larisch et al., 2017).

The first level encodes the listed keys. The second encodes the first level's false positives within a known
universe, the third the listed keys that match the second, and so on until no false positives remain. A key in
the universe is listed if and only if the first level that rejects it is even, counting from one.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_alarms.sources.workspace import materialize

MAX_LEVEL_BITS = 1 << 28


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter whose bitset is stored as a constant array of longs."""

    number: int
    bits: int
    probes: int
    words: Column | None = None

    def seeds(self) -> Column:
        """Return one hash seed per probe, unique to this level."""
        return F.sequence(
            F.lit(self.number << 8), F.lit((self.number << 8) + self.probes - 1)
        )

    def position(self, seed: Column, key: Column) -> Column:
        """Hash a key to a bit position using the given seed."""
        return F.pmod(F.xxhash64(seed, key), F.lit(self.bits)).cast("int")

    def passes(self, key: Column) -> Column:
        """Check whether all of a key's bits are set. Using `forall` embeds the array in the expression only once."""

        def is_bit_set(seed: Column) -> Column:
            position = self.position(seed, key)
            return (
                F.bit_get(F.get(self.words, F.shiftright(position, 6)), position % 64)
                == 1
            )

        return F.forall(self.seeds(), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters, starting with the level that encodes all listed keys."""

    levels: tuple[_BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Check whether a key is listed. The result is exact for listed keys and all keys in the universe."""
        level_results = [
            F.when(~level.passes(key), level.number % 2 == 1) for level in self.levels
        ]
        return F.coalesce(*level_results, F.lit(len(self.levels) % 2 == 1))


def build_cascade(
    listed: DataFrame, universe: DataFrame, probes: int = 4
) -> BloomCascade:
    """Build a cascade for the listed keys. Both inputs need a non-null `key` column; duplicates are allowed.

    Each level has a false positive rate of about `2 ** -probes`. The first level uses enough probes to yield
    fewer false positives than listed keys, so the cascade grows with the list and only logarithmically with
    the universe. The universe is scanned twice, and only keys that match the first level are shuffled.

    Raises:
        ValueError: If a level would exceed `MAX_LEVEL_BITS`, which takes roughly ten million listed keys.
    """
    include_df = materialize(listed.select("key").distinct())
    n_keys, levels = include_df.count(), []
    level_probes = max(
        probes, math.ceil(math.log2(1 + universe.count() / max(n_keys, 1)))
    )
    exclude_df = universe.select("key")
    while n_keys:
        levels.append(
            _build_bloom_filter(include_df, n_keys, len(levels), level_probes)
        )
        false_positives_df = exclude_df.filter(levels[-1].passes(F.col("key")))
        if len(levels) == 1:
            false_positives_df = false_positives_df.distinct().join(
                include_df, "key", "left_anti"
            )
        include_df, exclude_df = materialize(false_positives_df), include_df
        n_keys, level_probes = include_df.count(), probes
    return BloomCascade(tuple(levels))


def _build_bloom_filter(
    keys_df: DataFrame, n_keys: int, level_idx: int, probes: int
) -> _BloomFilter:
    words = [0] * math.ceil(n_keys * probes / math.log(2) / 64)
    empty_filter = _BloomFilter(level_idx, 64 * len(words), probes)
    if empty_filter.bits > MAX_LEVEL_BITS:
        raise ValueError(
            f"{n_keys} keys need a filter of over {MAX_LEVEL_BITS} bits; split the list"
        )
    probes_df = keys_df.withColumn("seed", F.explode(empty_filter.seeds()))
    positions_df = probes_df.select(
        empty_filter.position(F.col("seed"), F.col("key")).alias("position")
    )
    words_df = positions_df.groupBy(F.shiftright("position", 6)).agg(
        F.expr("bit_or(shiftleft(1L, position % 64))")
    )
    for word_idx, word in words_df.collect():
        words[word_idx] = word
    # Pass the array as a string so it reaches the JVM in one call; the optimizer constant-folds it.
    return _BloomFilter(
        level_idx,
        empty_filter.bits,
        probes,
        F.split(F.lit(",".join(map(str, words))), ",").cast("array<long>"),
    )
