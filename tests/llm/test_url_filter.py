"""Tests for the URL filter against a brute-force reference. All URLs are synthetic."""

import re
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderlake.llm import queries
from orderlake.llm.url_filter import evaluate_urls, create_rule_table
from tests.builders import make_df
from tests.comparison import assert_rows_equal, collect_tuples
from tests.llm.corpus import stored_rows, table

PAGES = "page_id bigint, url string"
RULES = "rule string, verdict string"


def reference_filter_result(
    page_id: int | None, url: str | None, rules: dict[str, str]
) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(rule), len(domain), rule)
        for rule in rules
        for domain in [rule.partition("/")[0]]
        if f".{host}".endswith(f".{domain}") and path.startswith(rule[len(domain) :])
    ]
    rule = max(matching_rules)[-1] if matching_rules else None
    return (page_id, host, path, rule, rules.get(rule, "allow"))


@pytest.mark.parametrize("prefix_bytes", [4, 1])
def test_selects_longest_matching_rule_despite_hash_prefix_collisions(
    spark, either_scale, prefix_bytes
):
    rules = queries.URL_RULES | {f"site{n}.test/": "block" for n in range(600)}
    rules |= {
        "a.example.org/e": "allow",
        "org/en/12345678": "allow",
        "whole.test": "block",
    }
    hosts = "example.org A.Example.ORG notexample.org org .org x.com É.com site7.test w.whole.test"
    paths = [
        "/",
        "/es",
        "/es/",
        "/ES/",
        "/en/1",
        "/en/12345678",
        "/en/2?/en/1",
        "/de/#x",
        "/é",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts.split(), paths)]
    urls += [
        None,
        "",
        "example.org/es/",
        "://",
        "a://b://example.org/es/",
        "x://whole.test?q",
    ]
    urls += [f"http://{'a.' * 50_000}example.org/es/{'x' * 100_000}"]
    pages = [
        *enumerate(urls),
        (0, urls[0]),
        (0, urls[2]),
        (None, urls[2]),
        (None, None),
    ]

    result_df = evaluate_urls(
        table(spark, pages, PAGES),
        create_rule_table(spark, rules),
        "allow",
        prefix_bytes,
    )
    assert_rows_equal(
        result_df.drop("canonical_rule"),
        [reference_filter_result(*page, rules) for page in pages],
    )


def test_blocks_obfuscated_host_after_canonicalization(spark):
    addresses = [
        "user:made-up@ads.test:80/x",
        "ads.test./",
        "ads.test",
        "ads.test@fine.test/",
    ]
    pages_df = table(
        spark, enumerate(f"http://{address}" for address in addresses), PAGES
    )
    result_df = evaluate_urls(
        pages_df, create_rule_table(spark, {"ads.test/": "block"})
    )
    verdicts = collect_tuples(
        result_df.orderBy("page_id").select("rule", "verdict", "canonical_rule")
    )
    assert verdicts == [(None, "block", "ads.test/")] * 3 + [(None, "allow", None)]


def test_duplicate_rows_do_not_cause_partition_skew(spark, at_scale):
    constant_cols = [F.lit(7).alias("page_id"), F.lit("http://ads.test/").alias("url")]
    pages_df = spark.range(3200, numPartitions=32).select(*constant_cols)
    result_df = evaluate_urls(
        pages_df, create_rule_table(spark, {"ads.test/": "block"})
    )
    partition_counts = collect_tuples(
        result_df.groupBy(F.spark_partition_id(), "verdict").count()
    )
    assert (
        sum(
            row_count
            for _, verdict, row_count in partition_counts
            if verdict == "block"
        )
        == 3200
    )
    assert max(row_count for *_, row_count in partition_counts) <= 1200


def test_conflicting_null_and_missing_rules(spark):
    pages_df = table(spark, enumerate(["http://a.test/", "http://b.test/"]), PAGES)
    rules = [
        ("a.test/", "allow"),
        ("A.TEST/", "block"),
        (None, "block"),
        ("b.test/", None),
    ]
    result_df = evaluate_urls(pages_df, make_df(spark, RULES, rules)).select(
        "page_id", "verdict"
    )
    assert_rows_equal(result_df, [(0, "block"), (1, "allow")])
    unmatched_df = evaluate_urls(
        pages_df, create_rule_table(spark, {}), default="block"
    )
    assert_rows_equal(unmatched_df.select("rule", "verdict"), [(None, "block")] * 2)
    assert evaluate_urls(
        table(spark, [], PAGES), make_df(spark, RULES, rules)
    ).isEmpty()


def test_rejects_invalid_rules(spark):
    pages_df = table(spark, [], PAGES)
    with pytest.raises(PySparkException, match="a verdict must be"):
        evaluate_urls(pages_df, create_rule_table(spark, {"a.test/": "maybe"}))
    with pytest.raises(ValueError, match="4096 characters"):
        evaluate_urls(
            pages_df, create_rule_table(spark, {"a.test/" + "x" * 5000: "block"})
        )


def test_url_verdicts_query_matches_reference(spark, medium_export):
    pages = stored_rows(medium_export, "pages")
    expected = [
        reference_filter_result(row["page_id"], row["url"], queries.URL_RULES)
        for row in pages
    ]
    assert_rows_equal(
        queries.url_verdicts(spark, medium_export).drop("canonical_rule"), expected
    )
