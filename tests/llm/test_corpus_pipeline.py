"""Tests that each pipeline stage processes the previous stage's output. The secret is fake."""

import zlib
from collections import Counter

import pytest

import corpus_pipeline
from orderlake.llm.secret_scan import REDACTED
from orderlake.llm.tokens import Vocabulary
from orderlake.sources.scratch import materialize
from tests.comparison import assert_rows_equal, collect_dicts, values
from tests.llm.corpus import (
    document,
    make_edge_case_documents,
    serialize_token_ids,
    reference_token_ids,
    prose,
    table,
)

CLEAN_IDS = range(60)
SECRET_TEXT_TEMPLATE = f'{prose(70, 30)} token = "{{}}" {prose(71, 30)}'


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    languages = ("en", "de")
    docs = [
        document(
            n,
            prose(n, 120, languages[n % 2]),
            lang=languages[n % 2],
            source="abc"[n % 3],
        )
        for n in CLEAN_IDS
    ]
    docs += [
        document(100, docs[0]["text"]),
        document(101, f"{docs[1]['text']} ende", lang="de"),
        document(102, "αυτό είναι ένα ελληνικό κείμενο", lang=None),
        document(
            103,
            SECRET_TEXT_TEMPLATE.format("9f2c7a41d0b3e8566c1fa7d2490be3c58a61d7f0"),
            source="c",
        ),
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    table(spark, docs + make_edge_case_documents()).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def after(spark, corpus) -> dict:
    stage_outputs = {"start": spark.read.parquet(f"{corpus}/documents.parquet")}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = materialize(
            stage(spark, [*stage_outputs.values()][-1], corpus)
        )
    return stage_outputs


def test_all_stages_except_last_preserve_schema(after):
    *document_dfs, _ = after.values()
    assert all(df.dtypes == after["start"].dtypes for df in document_dfs)


def test_drops_rejected_and_duplicate_documents_and_keeps_clean_ones(after):
    identified_ids = [None, *CLEAN_IDS, 100, 101, 103, 904, 906, 906, 907, 907]
    assert values(after["language_id"], "doc_id") == identified_ids
    assert values(after["near_duplicates"], "doc_id") == [
        None,
        *CLEAN_IDS,
        103,
        904,
        906,
        907,
    ]


def test_secret_scan_redacts_only_the_secret(after):
    assert after["secret_scan"].count() == after["near_duplicates"].count()
    changed_df = after["secret_scan"].subtract(after["near_duplicates"])
    redacted = SECRET_TEXT_TEMPLATE.format(REDACTED)
    assert_rows_equal(
        changed_df.select("doc_id", "text", "n_chars"), [(103, redacted, len(redacted))]
    )


def test_mix_upsamples_documents_and_packing_includes_every_copy(after):
    mixed_rows = collect_dicts(after["source_mix"])
    assert max(Counter(row["doc_id"] for row in mixed_rows).values()) == 2
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=1)
    expected = [
        (row["doc_id"], len(ids), zlib.crc32(serialize_token_ids(ids[:2048])))
        for row in mixed_rows
        for ids in [reference_token_ids(vocabulary, row["text"])]
    ]
    first_chunks_df = (
        after["packing"].filter("start = 0").select("doc_id", "doc_tokens", "ids_crc32")
    )
    assert_rows_equal(first_chunks_df, expected)


def test_full_run_matches_stage_by_stage_output(spark, corpus, after):
    assert_rows_equal(corpus_pipeline.run(spark, corpus), after["packing"])


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
