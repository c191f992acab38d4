"""Tests for language identification: accuracy on unseen text and low-confidence rejection."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlake.llm import queries
from orderlake.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from orderlake.llm.subword_model import SubwordModel
from tests.comparison import assert_rows_equal, collect_dicts, collect_tuples, values
from tests.llm.corpus import (
    SYLLABLES,
    document,
    make_documents,
    make_edge_case_documents,
    prose,
    stored_rows,
    table,
)


@pytest.fixture(scope="module")
def model(spark) -> SubwordModel:
    """Train on a sample of a corpus with one rare language and one heavily duplicated text."""
    languages = ["en"] * 600 + ["de"] * 200 + ["ru"] * 12
    docs = [
        document(n, prose(n, 40, lang), lang=lang) for n, lang in enumerate(languages)
    ]
    corpus_df = table(spark, docs + docs[:1] * 400 + make_edge_case_documents())
    return train_language_model(corpus_df, sample_rows=150)


def collect_predictions(
    spark, model: SubwordModel | None, texts: list[str | None]
) -> list[tuple]:
    predictions_df = identify_languages(
        table(spark, make_documents(texts)), model
    ).orderBy("doc_id")
    return collect_tuples(predictions_df.select("lang_pred", "rejected"))


def test_identifies_unseen_texts_case_insensitively(spark, model):
    texts = [prose(5000, 12, language) for language in SYLLABLES]
    expected = [(language, False) for language in SYLLABLES]
    assert (
        collect_predictions(spark, model, texts + [text.upper() for text in texts])
        == expected * 2
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{prose(1, 3000, 'en')} {prose(2, 30_000, 'de')}"
    assert collect_predictions(spark, model, [text]) == [("de", False)]


def test_unknown_scripts_are_rejected_but_only_texts_without_letters_are_undetermined(
    spark, model
):
    predictions = collect_predictions(
        spark,
        model,
        ["これは日本語の文章です", "αυτό είναι ελληνικό", "qqxz jjvq zzqx"],
    )
    assert all(language in SYLLABLES and rejected for language, rejected in predictions)
    assert (
        collect_predictions(spark, model, [None, "", "12 + 3 €", "\U0001f600"])
        == [("und", True)] * 4
    )


def test_edge_case_rows_are_scored_and_filter_drops_rejected_rows(spark, model):
    docs_df = table(spark, make_edge_case_documents())
    predictions_df = identify_languages(docs_df, model)
    assert values(predictions_df, "doc_id") == values(docs_df, "doc_id")
    assert all(0 <= score <= 1 for score in values(predictions_df, "score"))
    filtered_df = drop_unidentified(docs_df, model)
    assert filtered_df.schema == docs_df.schema
    assert values(filtered_df, "doc_id") == values(
        predictions_df.filter("NOT rejected"), "doc_id"
    )


@pytest.mark.parametrize(
    "rows", [[], [document(1, "words", lang=None), document(2, "42")]]
)
def test_all_texts_are_undetermined_without_usable_training_data(spark, rows):
    assert train_language_model(table(spark, rows)) is None
    assert collect_predictions(spark, None, ["words"]) == [("und", True)]


def test_trains_on_single_short_text(spark):
    model = train_language_model(table(spark, [document(1, "a")]))
    assert collect_predictions(spark, model, ["A a"]) == [("en", False)]
    assert identify_languages(table(spark, []), model).isEmpty()


def test_scores_are_calibrated_and_ambiguous_predictions_are_rejected():
    labels = ["en", "de", "de-at"] * 300
    texts = [prose(seed, 30, label[:2]) for seed, label in enumerate(labels)]
    model = SubwordModel.train(pa.array(texts), labels, max_error=0.05, seed=0)
    probabilities, _ = model.predict(pa.array([prose(-1, 8, "en"), prose(-1, 8, "de")]))
    confident_score, ambiguous_score = probabilities.max(axis=1)
    assert confident_score > 0.95 and ambiguous_score == pytest.approx(0.5, abs=0.15)
    assert ambiguous_score < model.min_score < confident_score


def test_held_out_documents_are_identified_without_label_leakage(
    spark, medium_export, tmp_path
):
    docs = {row["doc_id"]: row for row in stored_rows(medium_export)}
    predictions = collect_dicts(queries.document_languages(spark, medium_export))
    held_out_ids = {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert {row["doc_id"] for row in predictions if row["held_out"]} == held_out_ids
    is_correct = [
        row["lang_pred"] == docs[row["doc_id"]]["lang"]
        for row in predictions
        if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.99
    assert np.mean([row["rejected"] for row in predictions]) <= 0.005

    for doc_id in held_out_ids:
        docs[doc_id]["lang"] = "xx"
    pq.write_table(
        pa.Table.from_pylist(list(docs.values())), tmp_path / "documents.parquet"
    )
    assert_rows_equal(
        queries.document_languages(spark, str(tmp_path)), map(dict.values, predictions)
    )
