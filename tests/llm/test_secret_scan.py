"""Tests for the secret scanner. All keys, tokens and passwords here are synthetic."""

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import queries, recipes
from orderlake.llm.forest import Forest
from orderlake.llm.secret_examples import generate_training_findings
from orderlake.llm.secret_features import features
from orderlake.llm.secret_scan import (
    REDACTED,
    redact_secrets,
    scan_secrets,
    train_secret_filter,
)
from tests.builders import make_df
from tests.comparison import assert_rows_equal, collect_dicts, collect_tuples, values
from tests.llm.corpus import (
    document,
    get_executed_plan,
    make_documents,
    make_edge_case_documents,
    stored_rows,
    table,
)

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
HEX = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits


def generate_random_string(alphabet: str, length: int, seed: int = 0) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def forest(spark) -> Forest:
    return recipes.train_default_secret_filter(spark)


def test_redacts_exact_secret_spans(spark, forest):
    pem_boundary = "-----{} RSA PRIVATE KEY-----"
    pem_key = "\n".join(
        [
            pem_boundary.format("BEGIN"),
            generate_random_string(ALPHANUMERIC, 64),
            pem_boundary.format("END"),
        ]
    )
    cases = [
        ('\U0001f600 é token = "', generate_random_string(HEX, 40), '" and on'),
        ("export SERVICE_API_KEY=", generate_random_string(ALPHANUMERIC, 32), "\n"),
        ("pasted ", "ghp_" + generate_random_string(ALPHANUMERIC, 36), " by mistake"),
        (
            "",
            "AKIA" + generate_random_string(string.ascii_uppercase + "234567", 16),
            "",
        ),
        ("mysql://root:", "Tr0ub4dor&3", "@db.example.com/shop"),
        ('{"password": "', "Marigold1987!", '"}'),
        ("key file:\n", pem_key, "\nend"),
    ]
    scanned_df = scan_secrets(
        table(spark, make_documents(map("".join, cases))), forest
    ).orderBy("doc_id")
    for (prefix, secret, suffix), row in zip(
        cases, collect_dicts(scanned_df), strict=True
    ):
        assert row["text"] == prefix + REDACTED + suffix
        spans = [(finding["start"], finding["length"]) for finding in row["secrets"]]
        assert spans == [(len(prefix), len(secret))]


def test_classifier_rejects_false_positive_candidates(spark, forest):
    texts = [
        f"fixed in commit {generate_random_string(HEX, 40)} last week",
        "request 123e4567-e89b-12d3-a456-426614174000 failed",
        "call createDefaultConnectionFactory first",
        "see docs/user/version2/index for more",
        'api_key = "your_api_key_here"',
        "password: ${DB_PASSWORD}",
        "order 4000123412341234 has shipped",
    ]
    scanned_df = scan_secrets(table(spark, make_documents(texts)), forest).orderBy(
        "doc_id"
    )
    actual = collect_tuples(scanned_df.select("n_candidates", "n_secrets", "text"))
    assert actual == [(1, 0, text) for text in texts]


def test_source_path_affects_classification(spark, forest):
    text = f"value {generate_random_string(ALPHANUMERIC, 40)}"
    docs = [
        document(0, text, source="prod/.env"),
        document(1, text, source="yarn.lock"),
    ]
    result_df = scan_secrets(table(spark, docs), forest).select("doc_id", "n_secrets")
    assert_rows_equal(result_df, [(0, 1), (1, 0)])


def test_precision_and_recall_on_holdout_findings(spark, forest):
    holdout_df = generate_training_findings(spark, per_case=30).subtract(
        generate_training_findings(spark)
    )
    score = forest.probability(
        features(*map(F.col, ("value", "before", "after", "path")))
    )
    predictions, labels = np.array(
        collect_tuples(holdout_df.select((score >= 0.5).alias("hit"), "is_secret"))
    ).T
    assert labels[predictions].mean() >= 0.97 and predictions[labels].mean() >= 0.97


def test_filter_learns_from_custom_labels(spark):
    rows = [
        (generate_random_string(HEX, 40, seed), prefix, None, None, prefix == "commit ")
        for seed, prefix in enumerate(["commit ", "token="] * 30)
    ]
    invalid_rows = [
        (None, "", "", "", True),
        ("", "", "", "", True),
        ("abc", "", "", "", None),
    ]
    custom_forest = train_secret_filter(
        make_df(spark, FINDINGS_SCHEMA, rows + invalid_rows), max_examples=50
    )
    value = generate_random_string(HEX, 40, seed=99)
    scanned_df = scan_secrets(
        table(spark, make_documents([f"commit {value}", f"token={value}"])),
        custom_forest,
    )
    assert values(scanned_df, "text") == [f"commit {REDACTED}", f"token={value}"]
    with pytest.raises(ValueError, match="both labels"):
        train_secret_filter(make_df(spark, FINDINGS_SCHEMA, rows[:1]))


def test_edge_case_rows_pass_through_without_shuffle_or_python_udf(
    spark, forest, tmp_path
):
    adversarial_docs = make_documents(
        ["-----BEGIN " * 9000, "key=" + " " * 90_000, "://a:" * 20_000]
    )
    table(spark, make_edge_case_documents() + adversarial_docs).write.parquet(
        f"{tmp_path}/docs"
    )
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    assert_rows_equal(redact_secrets(docs_df, forest), docs_df)
    scanned_df = scan_secrets(docs_df, forest)
    assert set(values(scanned_df, "n_secrets")) == {0}
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(scanned_df))
    assert scan_secrets(table(spark, []), forest).isEmpty()


def test_finds_all_secrets_in_long_document(spark, forest):
    lines = [
        f'token = "{generate_random_string(HEX, 40, seed)}"\n' for seed in range(3000)
    ]
    (row,) = collect_dicts(
        scan_secrets(table(spark, make_documents(["".join(lines)])), forest)
    )
    assert [finding["start"] for finding in row["secrets"]] == list(
        range(9, 51 * 3000, 51)
    )
    assert row["text"] == f'token = "{REDACTED}"\n' * 3000


def test_secret_findings_query_redacts_only_tokens(spark, medium_export):
    expected = [
        (row["doc_id"], re.sub('(?i)(?<=token = ")[0-9a-f]{40}', REDACTED, row["text"]))
        for row in stored_rows(medium_export)
    ]
    assert any(REDACTED in text for _, text in expected)
    assert_rows_equal(
        queries.secret_findings(spark, medium_export).select("doc_id", "text"), expected
    )
