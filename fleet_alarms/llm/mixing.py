"""Mix the sources of a corpus to target weights, using deterministic hash-based sampling.

Each source is repeated in full as many times as its target allows. The remainder is filled with the documents
whose hash is below a threshold. The threshold is found from a histogram of word counts by hash bucket, refining
only the boundary bucket. Documents are never sorted, and everything runs in the JVM.

A larger budget only raises thresholds, so mixes are nested: each one contains all smaller ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_alarms.llm.distribute import adaptive_join
from fleet_alarms.operators.merges import SUM
from fleet_alarms.operators.slices import with_running_aggregates
from fleet_alarms.sources.workspace import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_WORD = r"[^\x20\x09-\x0D]+"
_HASH_BITS, _BUCKET_BITS = 60, 10


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample for each budget.

    A source's sampled word count is within half a document of its target. A null text has no words, and a
    source without words is not sampled. Rows with the same id and text are included or excluded together.

    Args:
        docs: Rows with `doc_id`, `text` and `source` columns. Null is treated as a separate source.
        weights: A mapping from source to weight, defaulting to 0; or a sequence of weights assigned
            round-robin to the sources in code point order, nulls last.
        budgets: The sizes of the mixes, as multiples of the corpus word count.
        max_copies: Caps a source's target at this multiple of its word count. The excess is redistributed.
        seed: Seed for the sampling hash.

    Returns:
        For each row and `budget`: `doc_id`, `source`, its `size` in words, the `source_size` and `target` of
        its source, its number of `copies`, and its sampled word count as `taken`.
    """
    doc_sizes = _compute_doc_sizes(docs, seed)
    with_copies = _with_copies(
        doc_sizes, _build_sampling_plan(doc_sizes, weights, budgets, max_copies)
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return with_copies.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "source",
        "budget",
    )


def mixed_corpus(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs`, with all its columns, repeated by the copy count that `mix_sources` assigns."""
    plan = _build_sampling_plan(
        _compute_doc_sizes(docs, seed), weights, [budget], max_copies
    )
    with_copies = _with_copies(
        docs.select(F.struct("*").alias("doc"), *_sampling_keys(seed)), plan
    )
    return with_copies.select(
        "doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("doc.*")


def _sampling_keys(seed: int) -> list[Column]:
    """Return a non-null join key that sorts the null source last, and the document's sampling hash."""
    source_key = F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    )
    doc_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _HASH_BITS
    )
    return [source_key.alias("source_key"), doc_hash.alias("draw")]


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    return materialize(
        docs.select("doc_id", "source", word_count.alias("size"), *_sampling_keys(seed))
    )


def _with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    copies = F.col("passes") + (F.col("draw") < F.col("threshold")).cast("int")
    return adaptive_join(docs, plan, ["source_key"], salt_by="draw").withColumn(
        "copies", copies.cast("int")
    )


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: Weights, budgets: Sequence[float], max_copies: int
) -> DataFrame:
    """Compute, per source and budget, the number of full `passes` and the hash `threshold` for one extra copy."""
    if max_copies < 1 or not budgets or min(budgets) < 0:
        raise ValueError(
            "a mix needs a budget that is not negative, and max_copies of 1 or more"
        )
    sources = materialize(
        doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
    )
    targets = materialize(
        _allocate_budgets(sources, weights, budgets, max_copies).selectExpr(
            "*",
            "coalesce(bigint(round(target)) div nullif(source_size, 0), 0) AS passes",
            "try_mod(bigint(round(target)), source_size) AS wanted",
        )
    )
    thresholds = _find_hash_thresholds(
        doc_sizes, targets.filter("wanted > 0").select("source_key", "budget", "wanted")
    )
    return materialize(
        targets.join(thresholds, ["source_key", "budget"], "left").fillna(
            {"threshold": 0}
        )
    )


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("weights must be given and must not be negative")
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), weight)
            for name, weight in zip(weights, values)
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    ranked = with_running_aggregates(
        sources, ["budget"], ["source_key"], before={"place": (SUM, F.lit(1))}
    )
    return ranked.withColumn(
        "weight",
        F.get(F.lit(values), (F.zeroifnull("place") % len(values)).cast("int")),
    )


def _allocate_budgets(
    sources: DataFrame, weights: Weights, budgets: Sequence[float], max_copies: int
) -> DataFrame:
    """Allocate each budget by weighted water-filling, up to each source's cap, for any number of sources.

    Sources saturate in order of cap / weight. Assuming that a prefix of them is saturated gives a candidate
    level (words per unit of weight) for the rest; the true level is the maximum over all prefixes.
    """
    corpus_size = sources.agg(F.sum("source_size")).first()[0]
    per_budget = sources.withColumn(
        "budget", F.explode(F.lit(sorted({float(budget) for budget in budgets})))
    )
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    running_totals = with_running_aggregates(
        _with_weight(per_budget, weights).withColumn(
            "full_at", F.try_divide(cap, weight)
        ),
        ["budget"],
        ["full_at", "source_key"],
        before={"words_of_full": (SUM, F.when(weight > 0, cap))},
        after={"later_weights": (SUM, weight)},
    )
    remaining_words = F.col("budget") * corpus_size - F.zeroifnull("words_of_full")
    candidate_level = F.when(
        weight > 0, remaining_words / (weight + F.zeroifnull("later_weights"))
    ).otherwise(0.0)
    levels = F.broadcast(
        running_totals.groupBy("budget").agg(F.max(candidate_level).alias("level"))
    )
    target = F.least(cap, weight * F.col("level")).alias("target")
    return running_totals.join(levels, "budget").select(
        "source_key", "budget", "source_size", target
    )


def _find_hash_thresholds(doc_sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find, per source and budget, the hash threshold whose sampled word count is closest to the `wanted` column."""
    bucket_keys = ["source_key", "bucket"]
    boundaries = remainders.withColumn("bucket", F.lit(0).cast("long"))
    thresholds = None
    preceding_words = F.sum("words").over(
        Window.partitionBy(*bucket_keys).orderBy("finer")
    ) - F.col("words")
    for shift in range(_HASH_BITS, 0, -_BUCKET_BITS):
        bucketed = doc_sizes.withColumn("bucket", F.shiftright("draw", shift))
        histogram = (
            adaptive_join(
                bucketed,
                boundaries.select(*bucket_keys).distinct(),
                bucket_keys,
                salt_by="draw",
                how="inner",
            )
            .groupBy(
                *bucket_keys, F.shiftright("draw", shift - _BUCKET_BITS).alias("finer")
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
        )
        refined_boundaries = materialize(
            adaptive_join(
                histogram.withColumn("before", preceding_words),
                boundaries,
                bucket_keys,
                salt_by="finer",
                how="inner",
            )
            .withColumn("wanted", F.col("wanted") - F.col("before"))
            .filter("wanted >= 0 AND wanted < words")
        )
        nearest_threshold = F.expr("low + int(2 * wanted >= words) AS threshold")
        resolved = refined_boundaries.filter("low = high").select(
            "source_key", "budget", nearest_threshold
        )
        thresholds = (
            resolved if thresholds is None else thresholds.unionByName(resolved)
        )
        boundaries = refined_boundaries.filter("low < high").selectExpr(
            "source_key", "budget", "wanted", "finer AS bucket"
        )
        if not boundaries.count():
            break
    return thresholds
