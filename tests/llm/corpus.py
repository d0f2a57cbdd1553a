"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession

from fleet_alarms.sources.tables import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ko mo na ta shi ru yu".split(),
    "or": "or thr and ing est wh ble sp".split(),
    "zu": "zü ße ém ôt çà ño øy ål".split(),
}

BLANK_TEXTS = [None, "", " \t\r\n\x0b\x0c"]
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "x",
    "One two",
    "ÀB\u00a0cd \u2003 É\x1cf",
    "😀 𐐷 漢字 \x00",
    "123 456",
    "a" * 5000,
]


def prose(seed: int, words: int = 60, lang: str = "or") -> str:
    """Generate random text in a synthetic language, with one to three syllables per word."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)
    )


def make_documents_df(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text)` tuples, with optional `lang` and `source`."""
    return create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    ).repartition(n_partitions)


def make_documents_from_texts(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its `doc_id`."""
    return make_documents_df(spark, list(enumerate(texts)))


def collect_by_id(result: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in result.collect()}


def reference_connected_components(
    node_ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components by running label propagation until convergence."""
    labels = {node: node for node in node_ids}
    while any(labels[left] != labels[right] for left, right in edges):
        for left, right in edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels
