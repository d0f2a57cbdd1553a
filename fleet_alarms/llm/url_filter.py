"""Allow or block URLs using host and path rules, without joining the corpus to the rules.

A URL's lookup keys combine its host suffixes and path prefixes, at the lengths that occur in the rules.
The keys of all URLs, for each verdict, form the universe of a Bloom filter cascade, so a column expression
classifies each URL with no false positives. Everything runs in the JVM, and the pages are never shuffled.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_alarms.llm.bloom_cascade import build_cascade

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return the `host` and `path` of each row's `url`, along with the matching `rule` and its `verdict`.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest match
    takes precedence, and block wins ties. If no rule matches, `rule` is null and the verdict is `default`.
    Hosts are compared after ASCII lowercasing. A URL that is null or has no `://` gets an empty host and path.

    Args:
        pages: Rows with a `url`. They are scanned three times and must not change between scans.
        rules: Rows of `verdict`, `host` and `path`. A path starts with a slash; null or empty matches all paths.
        default: The verdict for URLs that match no rule.
        keep: The columns to pass through to the output.

    Raises:
        ValueError: If a rule has a verdict other than allow or block, an invalid host, or a path with no leading slash.
    """
    rules = rules.select(
        "verdict",
        _lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    parsed = pages.select(
        F.struct(*keep).alias("kept"), _lower(host).alias("host"), path.alias("path")
    )

    candidates = _candidate_rules(_rule_shapes(rules))
    cascade = build_cascade(
        listed=rules.select(
            _key(F.col("verdict"), F.concat("host", "path")).alias("key")
        ),
        universe=parsed.select(F.inline(candidates)).select(
            _key(F.col("verdict"), F.col("rule")).alias("key")
        ),
    )
    best_match = F.array_max(
        F.filter(candidates, lambda c: cascade.contains(_key(c.verdict, c.rule)))
    )
    outputs = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("decisive.rule"),
        "verdict": F.coalesce("decisive.verdict", F.lit(default)),
    }
    passthrough = [
        F.col("kept")[name].alias(name) for name in keep if name.lower() not in outputs
    ]
    classified = parsed.withColumn("decisive", best_match)
    return classified.select(
        *passthrough, *(column.alias(name) for name, column in outputs.items())
    )


def _lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _key(verdict: Column, rule: Column) -> Column:
    return F.concat_ws(" ", verdict, rule)


def _rule_shapes(rules: DataFrame) -> Column:
    """Validate the rules and return their distinct (host label count, path length) pairs as an array literal."""
    valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & F.col("host").rlike(r"^[^/?#]+\z")
        & F.col("path").rlike(r"^(/|\z)")
    )
    shapes = (
        rules.select(F.size(F.split("host", r"\.")), F.length("path"), valid)
        .distinct()
        .collect()
    )
    if not all(is_valid for _, _, is_valid in shapes):
        raise ValueError(
            "a rule needs the verdict allow or block, a plain host, and a path that starts with a slash"
        )
    pairs = ", ".join(
        f"struct({labels}, {length})" for labels, length, _ in sorted(shapes)
    )
    return F.expr(f"array({pairs})").cast("array<struct<labels: int, length: int>>")


def _candidate_rules(shapes: Column) -> Column:
    """Build all rules that would match the row's URL, as structs whose maximum has the highest precedence."""

    def build_pattern(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape.labels
        )
        return F.concat(domain, F.left("path", shape.length))

    def build_candidates(verdict: str) -> Column:
        return F.transform(
            F.transform(shapes, build_pattern),
            lambda rule: F.struct(
                F.length(rule).alias("length"),
                F.lit(verdict).alias("verdict"),
                rule.alias("rule"),
            ),
        )

    return F.concat(build_candidates(ALLOW), build_candidates(BLOCK))
