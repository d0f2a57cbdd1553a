"""Associative, commutative aggregates whose partial results can be merged.

Operators that split a high-volume vehicle across partitions take their *measures* as a mapping from
column name to one of these merges. Every merge ignores nulls, and returns null if it has no non-null input.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Merge:
    """A merge operation: `over` aggregates the rows of a group, and `pair` combines two values in one row."""

    over: Callable[[Column | str], Column]
    pair: Callable[[Column, Column], Column]


SUM = Merge(F.sum, lambda a, b: F.coalesce(a + b, a, b))
MIN = Merge(F.min, F.least)
MAX = Merge(F.max, F.greatest)
BIT_OR = Merge(F.bit_or, lambda a, b: F.coalesce(a.bitwiseOR(b), a, b))

Measures = Mapping[str, Merge]


def merge_aggregates(measures: Measures) -> list[Column]:
    """Return one aggregate expression per measure, aliased to the measure's name."""
    return [merge.over(name).alias(name) for name, merge in measures.items()]
