"""Turn raw documents into token ids for training: language ID, near-dedup, redaction, mixing and encoding.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's output. All but the last preserve
the document schema. Intermediate results are written to the cluster's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.llm import jobs
from fleet_alarms.llm.language_id import drop_rejected, fit_language_models
from fleet_alarms.llm.mixing import mixed_corpus
from fleet_alarms.llm.pii import fit_pii_model, redact_pii
from fleet_alarms.llm.simhash import drop_near_duplicates
from fleet_alarms.llm.tokenization import encode_texts
from fleet_alarms.sources.workspace import new_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models on the `lang` labels and drop documents that match none of them."""
    return drop_rejected(docs, fit_language_models(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.SIMHASH_RADIUS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with entity type placeholders and recompute `n_chars`."""
    return redact_pii(docs, fit_pii_model(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of the word count."""
    return mixed_corpus(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_BUDGET, jobs.MAX_COPIES)


def encode_as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and verify that they decode to the original."""
    return encode_texts(
        docs,
        jobs.production_vocabulary(),
        keep=[name for name in docs.columns if name != "text"],
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("pii", redact_personal_data),
    ("mixing", mix_to_target_weights),
    ("tokenization", encode_as_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output."""
    docs = jobs.read_corpus_table(spark, sf_dir)
    staging_dir = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
