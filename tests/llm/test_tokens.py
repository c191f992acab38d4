"""Tests that per-word encoding produces the same token IDs as encoding the full text."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import tokens
from orderlake.llm.tokens import Encoder, Vocabulary
from tests.llm.corpus import make_edge_case_documents, reference_token_ids, prose

FRAGMENTS = [
    *(
        "word",
        "Éa",
        "İ",
        "Σ",
        "ß",
        "é",
        "e\u0301",
        "語",
        "한",
        "\U0001f600",
        "12",
        "'s",
        "'",
        "×",
    ),
    *(
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2009",
        "\u3000",
        "\u1680",
        "\x00",
    ),
    *(".", ",", "!", "#", '"', "^", " ^", "<|endoftext|>"),
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary(request) -> Vocabulary:
    return Vocabulary.load(request.param, end_id=7)


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary)


def assert_token_ids_match_reference(
    encoder: Encoder, vocabulary: Vocabulary, texts: list[str]
) -> None:
    actual = [row.tolist() for row in encoder.encode(pa.array(["skipped", *texts])[1:])]
    assert actual == [reference_token_ids(vocabulary, text) for text in texts]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_mixed_scripts_and_whitespace_match_reference(encoder, vocabulary, texts):
    assert_token_ids_match_reference(encoder, vocabulary, texts)


def test_cache_overflow_does_not_change_token_ids(encoder, vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 100)
    for row in make_edge_case_documents():
        assert_token_ids_match_reference(
            encoder, vocabulary, [row["text"] or "", prose(0, 20)]
        )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(Vocabulary.load("byte_bpe_50k.json", end_id=7).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    vocabulary = Vocabulary(json.dumps(definition), end_id=7)
    assert_token_ids_match_reference(
        Encoder(vocabulary), vocabulary, ["First, then.\nLast!"]
    )
