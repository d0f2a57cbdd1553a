"""Jobs that run each corpus operator on its full table with production settings, given (spark, data_dir).

The jobs are read-only. Those that train a model hold out some documents for evaluation, selected by a
checksum of their id.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_alarms.llm.embedding_dedup import embedding_groups
from fleet_alarms.llm.language_id import fit_language_models, identify_languages
from fleet_alarms.llm.lm_scoring import score_texts
from fleet_alarms.llm.mixing import mix_sources
from fleet_alarms.llm.neighbours import nearest_neighbours
from fleet_alarms.llm.pii import find_pii, fit_pii_model
from fleet_alarms.llm.pii_labelers import VALIDATED_KINDS
from fleet_alarms.llm.quality import fit_quality_model, labelled_texts, score_quality
from fleet_alarms.llm.simhash import simhash_groups
from fleet_alarms.llm.tokenization import Vocabulary, decode_ids, encode_texts
from fleet_alarms.llm.url_filter import classify_urls

SHINGLE_WORDS, SIMHASH_RADIUS = 3, 2
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2
QUALITY_THRESHOLD = 0.3
COSINE_THRESHOLD = 0.93
NEIGHBOURS, QUERY_SPACING = 10, 100
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES_SQL = """
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/') AS rules (verdict, host, path)
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return Vocabulary.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of a document's id assigns it to `fold`. A null id is never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a context-tree model trained on six sevenths of the corpus."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", held_out(7, 2))
    return score_texts(docs, training=~F.col("held_out"), keep=["doc_id", "held_out"])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the size of the corpus."""
    return mix_sources(
        read_corpus_table(spark, data_dir), SOURCE_WEIGHTS, [MIX_BUDGET], MAX_COPIES
    ).drop("budget")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups = simhash_groups(
        read_corpus_table(spark, data_dir), SHINGLE_WORDS, SIMHASH_RADIUS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on the labels of an 80% split."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", held_out(5, 0))
    examples = labelled_texts(
        docs.filter(~F.col("held_out")),
        read_corpus_table(spark, data_dir, "labels"),
        "quality",
    )
    scored = score_quality(
        docs, fit_quality_model(examples), keep=["doc_id", "held_out"]
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group, by cosine similarity within its label."""
    return embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), COSINE_THRESHOLD
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the `lang` labels of a 75% split."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", held_out(4, 2))
    return identify_languages(
        docs,
        fit_language_models(docs.filter(~F.col("held_out"))),
        keep=["doc_id", "held_out"],
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of the validated spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_validated(kind: str) -> Column:
        return (
            F.size(F.filter(validated_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_corpus_table(spark, data_dir)
    validated_spans = F.filter("spans", lambda span: span.validated)
    return find_pii(docs, fit_pii_model(docs)).select(
        "doc_id",
        *map(count_validated, VALIDATED_KINDS),
        F.sha2(format_spans(validated_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the matching rule. Unmatched URLs are allowed."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), spark.sql(URL_RULES_SQL)
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded bytes."""
    vocabulary = production_vocabulary(tokenizer_dir)
    encoded = encode_texts(read_corpus_table(spark, data_dir), vocabulary)
    encoded = encoded.withColumn("ids_sha256", F.sha2("token_ids", 256))
    decoded = decode_ids(encoded, vocabulary, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each one whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_SPACING == 0), NEIGHBOURS
    )
