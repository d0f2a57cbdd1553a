"""Control where Spark evaluates an expression in the query plan."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expression so that downstream filters and projections reuse its result instead of inlining it.

    Predicate pushdown copies column expressions into the filter, which would run a parser once
    per reference. A generator acts as an optimization barrier.
    """
    return F.explode(F.array(expr))
