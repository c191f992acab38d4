"""Tests for suffix-array repetition detection against brute-force n-gram counting."""

import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from orderlake.llm import queries
from orderlake.llm.repetition import RepetitionRules, evaluate_repetition
from orderlake.llm.suffix_array import find_maximal_repeats, build_suffix_array
from tests.comparison import assert_rows_equal, collect_dicts, collect_tuples
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    stored_rows,
    table,
    words_of,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def plain_measures(row: dict) -> tuple:
    text = row["text"] or ""
    words = words_of(row["text"])
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in text.split("\n") if words_of(line)]
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def make_distinct_words(stem: str, count: int) -> str:
    return " ".join(f"{stem}{index:04}" for index in range(count))


def make_text_with_repeated_phrase(
    phrase_length: int, filler_length: int, stem: str = "r"
) -> str:
    phrase = make_distinct_words(stem, phrase_length)
    return f"{phrase} {make_distinct_words('w', filler_length)} {phrase}"


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 4))
def test_suffix_array_and_maximal_repeats_match_brute_force(symbols, min_length):
    text = [*symbols, 3]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    spans = [(a, b) for a in range(len(text)) for b in range(a + min_length, len(text))]
    counts = Counter(tuple(text[a:b]) for a, b in spans)
    repeats = {(a, b) for a, b in spans if counts[tuple(text[a:b])] > 1}
    maximal_repeats = [
        (a, b) for a, b in sorted(repeats) if not {(a - 1, b), (a, b + 1)} & repeats
    ]
    assert (
        list(zip(*find_maximal_repeats(np.array(text), min_length))) == maximal_repeats
    )


def test_edge_case_metrics_match_reference(spark):
    texts = [
        "a " * 8,
        "a " * 9,
        "a " * 9,
        "b c " * 40_000,
        "x#\n\nx#\n \n \nx# \nx#",
        "<é> | %",
    ]
    docs = make_edge_case_documents() + make_documents(texts)
    metrics_df = evaluate_repetition(table(spark, docs).coalesce(1))
    assert_rows_equal(metrics_df.select(*BASE_COLUMNS), map(plain_measures, docs))
    assert metrics_df.filter("base_failed AND kept").isEmpty()


def test_thresholds_are_inclusive(spark):
    cases = {
        make_distinct_words("w", 19): (True, False),
        make_distinct_words("w", 20): (False, True),
        make_text_with_repeated_phrase(10, 60): (False, True),
        make_text_with_repeated_phrase(10, 59): (False, False),
        make_text_with_repeated_phrase(15, 70): (False, False),
        make_text_with_repeated_phrase(15, 69): (True, False),
        make_text_with_repeated_phrase(10, 100, stem="r" * 9): (False, False),
        make_text_with_repeated_phrase(200, 3000): (False, True),
        make_text_with_repeated_phrase(201, 3000): (False, False),
    }
    metrics_df = evaluate_repetition(table(spark, make_documents(cases))).orderBy(
        "doc_id"
    )
    assert collect_tuples(metrics_df.select("base_failed", "kept")) == list(
        cases.values()
    )


def test_overlapping_repeats_merge_into_spans(spark):
    docs_df = table(spark, make_documents(["a b c x b c d y a b c d z"]))
    (metrics,) = collect_dicts(
        evaluate_repetition(docs_df, RepetitionRules(min_repeat=3))
    )
    assert [tuple(span.values()) for span in metrics["repeated_spans"]] == [
        (0, 3),
        (4, 3),
        (8, 4),
    ]
    assert (metrics["longest_repeat"], metrics["covered_fraction"]) == (3, 10 / 13)


def test_handles_empty_input_and_null_text(spark):
    assert evaluate_repetition(table(spark, [])).isEmpty()
    assert collect_tuples(
        evaluate_repetition(table(spark, make_documents([None])))
    ) == [(0, 0, 0, 0, 0, 0, 0.0, 0, [], True, False)]


def test_stored_corpus_metrics_match_reference(spark, medium_export):
    metrics_df = queries.repetition_verdicts(spark, medium_export)
    assert metrics_df.columns[:8] == [*BASE_COLUMNS, "kept"]
    assert_rows_equal(
        metrics_df.select(*BASE_COLUMNS),
        map(plain_measures, stored_rows(medium_export)),
    )
    assert metrics_df.filter(
        "NOT kept AND NOT base_failed AND n_repeat_words = 0"
    ).isEmpty()
