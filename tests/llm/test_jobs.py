"""End-to-end tests of the jobs and the corpus pipeline on sample, empty and edge-case tables."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleet_alarms.llm import jobs
from fleet_alarms.llm.tokenization import decode_ids
from fleet_alarms.sources.tables import create_local_df
from tests.compare import capture_physical_plans
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, make_documents_df, prose

# Maps each job to its input table and the leading columns of its output schema.
EXPECTED_OUTPUTS = {
    jobs.language_model_scores: (
        "documents",
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double",
    ),
    jobs.source_mix: (
        "documents",
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    ),
    jobs.near_duplicate_texts: (
        "documents",
        "doc_id bigint, fingerprint string, component_id bigint",
    ),
    jobs.quality_scores: (
        "documents",
        "doc_id bigint, held_out boolean, score double, predicted int",
    ),
    jobs.near_duplicate_embeddings: (
        "embeddings",
        "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    ),
    jobs.document_languages: (
        "documents",
        "doc_id bigint, held_out boolean, lang_pred string, score double",
    ),
    jobs.personal_data: (
        "documents",
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
    ),
    jobs.url_verdicts: (
        "pages",
        "page_id bigint, host string, path string, rule string, verdict string",
    ),
    jobs.token_round_trip: (
        "documents",
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    ),
    jobs.embedding_neighbours: (
        None,
        "query_id bigint, rank int, vec_id bigint, score double",
    ),
}
COLLIDING_COLUMNS = "score held_out size count doc kept salt draw copies node cell rule rejected token_ids a.b".split()

# Synthetic test data.
TEXT_WITH_EMAIL = f"{prose(500)} someone@mail.example.org"


def write_tables(spark, output_dir, document_rows, empty=False):
    """Write the documents and edge-case rows for the other tables, adding potentially colliding columns to each."""
    vectors = [
        (0, [1.0, 2.0], 1),
        (0, [1.0, 2.0], 1),
        (1, [1.0, 2.1], 1),
        (None, [1.0, 2.0], 1),
        (100, None, None),
    ]
    tables = {
        "documents": make_documents_df(spark, document_rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": create_local_df(
            spark,
            [(0, 1), (0, 1), (1, 0), (2, None), (None, 1)],
            "doc_id long, quality int",
        ),
        "pages": create_local_df(
            spark,
            [(1, "http://a.net/")] * 2 + [(None, None)],
            "page_id long, url string",
        ),
        "embeddings": create_local_df(
            spark, vectors, "vec_id long, embedding array<float>, label int"
        ),
    }
    for name, df in tables.items():
        extended_df = df.where(F.lit(not empty)).select(
            "*", *(F.lit("extra").alias(column) for column in COLLIDING_COLUMNS)
        )
        extended_df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    clean_rows = [
        (seed, prose(seed, lang=lang), lang, f"s{seed % 2}")
        for seed, lang in enumerate(list(SYLLABLES) * 10)
    ]
    edge_case_rows = [
        (100 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_rows = [
        clean_rows[0],
        (200, clean_rows[1][1].upper(), "or", "s0"),
        (None, None, None, None),
    ]
    rows = [
        *clean_rows,
        *edge_case_rows,
        *duplicate_rows,
        (300, TEXT_WITH_EMAIL, "or", "s0"),
        (None, prose(600), None, "s0"),
    ]
    return write_tables(spark, tmp_path_factory.mktemp("odd"), rows)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [], empty=True)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize("job", EXPECTED_OUTPUTS)
def test_job_returns_expected_schema_and_preserves_row_ids(spark, request, job, tables):
    data_dir, (table_name, schema_prefix) = (
        request.getfixturevalue(tables),
        EXPECTED_OUTPUTS[job],
    )
    result_df = job(spark, data_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(schema_prefix)
    id_counts = Counter(row[0] for row in result_df.collect())
    if table_name:
        assert id_counts == Counter(
            row[0]
            for row in jobs.read_corpus_table(spark, data_dir, table_name).collect()
        )


@pytest.mark.parametrize("job", [jobs.source_mix, jobs.url_verdicts])
def test_mixing_and_url_filtering_run_entirely_in_jvm(spark, odd_dir, job):
    plans = capture_physical_plans(job, spark, odd_dir)
    assert "Scan parquet" in plans
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)


def test_personal_data_returns_spans_and_sha256_digest(spark, odd_dir):
    span = f"email:{TEXT_WITH_EMAIL.rindex(' ') + 1}:{len(TEXT_WITH_EMAIL)}"
    row = jobs.personal_data(spark, odd_dir).where("doc_id = 300").first()
    assert row[1:] == (1, 0, 0, 0, hashlib.sha256(span.encode()).hexdigest(), span)


def test_classifiers_are_accurate_on_held_out_sample_documents(spark, sample_dir):
    languages_df = jobs.document_languages(spark, sample_dir).join(
        jobs.read_corpus_table(spark, sample_dir), "doc_id"
    )
    assert (
        languages_df.where("held_out")
        .agg(F.expr("avg(int(lang_pred = lang AND NOT rejected))"))
        .first()[0]
        > 0.95
    )
    quality_df = jobs.quality_scores(spark, sample_dir).join(
        jobs.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        quality_df.where("held_out")
        .agg(F.expr("avg(int(predicted = quality))"))
        .first()[0]
        > 0.95
    )


def test_pipeline_applies_every_stage(spark, odd_dir):
    result_df = corpus_pipeline.run_pipeline(spark, odd_dir)
    rows = decode_ids(
        result_df,
        jobs.production_vocabulary(),
        keep=["doc_id", "source", "n_chars", "a.b"],
    ).collect()
    id_counts = Counter(row.doc_id for row in rows)
    assert set(id_counts) <= {*range(30), 300, None}
    assert {id_counts[doc_id] for doc_id in [*range(0, 30, 2), 300, None]} == {2}
    assert {id_counts[doc_id] for doc_id in range(1, 30, 2)} == {0, 1}
    assert {bytes(row.decoded).decode() for row in rows if row.doc_id == 300} == {
        f"{prose(500)} [EMAIL]"
    }
    assert all(
        row.n_chars == len(row.decoded.decode()) and row["a.b"] == "extra"
        for row in rows
    )


def test_all_stages_except_last_preserve_schema_on_empty_input(spark, empty_dir):
    docs_df = jobs.read_corpus_table(spark, empty_dir)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs_df, empty_dir).dtypes == docs_df.dtypes
    assert corpus_pipeline.run_pipeline(spark, empty_dir).isEmpty()
