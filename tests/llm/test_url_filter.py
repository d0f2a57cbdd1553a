"""Test that the Bloom filter cascade is exact over its key universe and that the longest matching URL rule applies.

All hosts and URLs are synthetic test data.
"""

import random

import pytest
from pyspark.sql import functions as F

from fleet_alarms.llm.bloom_cascade import build_cascade
from fleet_alarms.llm.jobs import URL_RULES_SQL, url_verdicts
from fleet_alarms.llm.url_filter import classify_urls
from fleet_alarms.plain_sql import load_job_sql
from fleet_alarms.sources.tables import create_local_df
from tests.compare import assert_matches_sql

RULES_SCHEMA = "verdict string, host string, path string"

CASES = {
    "https://Example.NET/en/1?x=/de/": (
        "example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://a.b.example.net/EN/": ("a.b.example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://net/#x": ("net", "/", "net/", "block"),
    "http://internet/": ("internet", "/", None, "allow"),
    "x://m.example.com/de/\na://org/fr/": (
        "m.example.com",
        "/de/\na://org/fr/",
        "example.com/de/",
        "block",
    ),
    "http://É.ORG/fr/": ("É.org", "/fr/", "org/fr/", "allow"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"://{'a.' * 50_000}net/": (f"{'a.' * 50_000}net", "/", "net/", "block"),
}


def make_pages_df(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id long, url string")


def test_url_parsing_and_rule_matching_edge_cases(spark):
    colliding_df = make_pages_df(spark, CASES).withColumn("host", F.lit(1))
    classified_df = classify_urls(
        colliding_df, spark.sql(URL_RULES_SQL), keep=["page_id", "host"]
    )
    assert [row[1:] for row in sorted(classified_df.collect())] == list(CASES.values())
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Join", "Exchange", "Python"))


def test_sample_page_verdicts_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        url_verdicts(spark, sample_dir), load_job_sql(url_verdicts), sample_dir
    )


def test_cascade_corrects_false_positives_at_every_level(spark):
    universe_df = spark.range(30_000).selectExpr(
        "string(id) AS key", "id % 7 = 0 AS listed"
    )
    cascade = build_cascade(
        universe_df.filter("listed"), universe_df.union(universe_df)
    )
    assert len(cascade.levels) >= 4
    assert universe_df.filter(
        cascade.contains(F.col("key")) != F.col("listed")
    ).isEmpty()


def test_large_rule_set_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path(max_labels, max_path_chars):
        host = ".".join(rng.choices("abcd", k=rng.randint(1, max_labels)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_path_chars)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3, 3))
        for _ in range(120)
    ] + [("block", "a.a", None)]
    url_parts = [generate_host_and_path(5, 5) for _ in range(1500)]
    urls = [f"http://{host}{path}" for host, path in url_parts]
    classified_df = classify_urls(
        make_pages_df(spark, urls), create_local_df(spark, rules, RULES_SCHEMA), "block"
    )
    for (host, path), row in zip(
        url_parts, sorted(classified_df.collect()), strict=True
    ):
        matching_rules = [
            (len(domain + (path_prefix or "")), verdict, domain + (path_prefix or ""))
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix or "")
        ]
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, "block", None)
        )[1:]


def test_empty_rules_use_default_verdict_and_empty_input_returns_no_rows(spark):
    pages_df = make_pages_df(spark, ["http://a.net/"] * 2)
    assert [
        row[3:]
        for row in classify_urls(
            pages_df, create_local_df(spark, [], RULES_SCHEMA)
        ).collect()
    ] == [(None, "allow")] * 2
    assert classify_urls(pages_df.limit(0), spark.sql(URL_RULES_SQL)).isEmpty()


@pytest.mark.parametrize(
    "rule",
    [
        ("deny", "a", "/"),
        ("block", None, "/"),
        ("block", "a/b", "/"),
        ("allow", "a", "x"),
    ],
)
def test_malformed_rules_raise_value_error(spark, rule):
    with pytest.raises(ValueError, match="a rule needs"):
        classify_urls(
            make_pages_df(spark, []), create_local_df(spark, [rule], RULES_SCHEMA)
        )
