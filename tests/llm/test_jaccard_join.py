"""Tests for the similarity join's edges and clusters against a brute-force all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import minhash, queries
from orderlake.llm.boilerplate import find_isolated_nodes
from orderlake.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from orderlake.llm.minhash import BayesianPruner, SimilarityConfig
from orderlake.llm.ragged import RaggedArray
from tests.builders import make_df
from tests.comparison import assert_rows_equal, values
from tests.llm.corpus import (
    document,
    make_documents,
    make_edge_case_documents,
    prose,
    stored_rows,
    table,
    words_of,
)


def shingle_set(text: str | None) -> set:
    words = words_of((text or "").lower())
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def jaccard(left: set, right: set) -> float:
    overlap = len(left & right)
    return overlap and overlap / (len(left) + len(right) - overlap)


def brute_force_clusters(docs: list[dict]) -> list[tuple]:
    shingles = [shingle_set(row["text"]) for row in docs]
    clusters = [{index} for index in range(len(docs))]
    degrees = [0] * len(docs)
    for left, right in combinations(range(len(docs)), 2):
        if jaccard(shingles[left], shingles[right]) >= 0.8:
            degrees[left] += 1
            degrees[right] += 1
            merged = clusters[left] | clusters[right]
            for index in merged:
                clusters[index] = merged
    member_ids = [
        {docs[index]["doc_id"] for index in members} - {None} for members in clusters
    ]
    return [
        (row["doc_id"], min(ids, default=None), n)
        for row, ids, n in zip(docs, member_ids, degrees)
    ]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_near_duplicate_corpus() -> list[dict]:
    """Build a corpus with a dense cluster, a transitive chain, boilerplate and threshold pairs."""
    dense_cluster = [
        apply_random_edits(prose(1, 150), seed, seed % 4) for seed in range(70)
    ]
    chain_words = prose(2, 400).split()
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    boilerplate = [
        f"{prose(3, 80)} {prose(seed, seed % 30)}" for seed in range(100, 160)
    ]
    boundary_words = prose(4, 9).split()
    boundary = [" ".join(boundary_words[:length]) for length in (9, 8, 7)]
    short_texts = ["one two", "ONE\n two ", "two one", "one"]
    return (
        make_documents(dense_cluster + chain + boilerplate + boundary + short_texts)
        + make_edge_case_documents()
    )


@pytest.mark.parametrize("block_texts", [512, 2])
def test_degrees_and_clusters_match_brute_force(spark, request, block_texts):
    if block_texts == 2:
        request.getfixturevalue("at_scale")
    docs = make_near_duplicate_corpus()
    clusters_df = cluster_near_duplicates(table(spark, docs), block_texts=block_texts)
    assert_rows_equal(
        clusters_df.select("doc_id", "class_id", "n_links"), brute_force_clusters(docs)
    )


def test_node_is_isolated_only_if_over_a_fifth_of_its_shingles_are_unique(spark):
    passage = prose(3, 44)
    unique_word_counts = {1: 10, 2: 11, 3: 40}
    texts = {
        n: " ".join([passage, *(f"{n}-{w}" for w in range(k))])
        for n, k in unique_word_counts.items()
    }
    nodes_df = make_df(
        spark, "node bigint, text string", [*texts.items(), (4, f"{texts[3]} more")]
    )
    assert values(find_isolated_nodes(nodes_df, SimilarityConfig()), "node") == [2]


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    text = prose(1, 200)
    rows = [
        document(5, text),
        document(5, text),
        document(None, text),
        document(7, prose(2, 9)),
    ]
    docs_df = table(
        spark, [*rows, document(6, apply_random_edits(text, 0, 1)), document(8, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [5, 7, 8]


@pytest.mark.parametrize(
    "texts", [[], [None, ""], ["nothing alike", "quite different"]]
)
def test_documents_without_duplicates_form_singleton_clusters(spark, texts):
    clusters_df = cluster_near_duplicates(table(spark, make_documents(texts))).drop(
        "key"
    )
    assert_rows_equal(
        clusters_df, [(doc_id, doc_id, 0, True) for doc_id in range(len(texts))]
    )


@pytest.mark.parametrize(("common", "survivors"), [(160, 300), (100, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_those_far_below(common, survivors):
    union = np.random.PCG64(1).random_raw((300, 200))
    size = (200 + common) // 2
    sets = RaggedArray.of_lengths(
        np.hstack([union[:, :size], union[:, -size:]]).ravel(), [size] * 600
    )
    signatures = minhash.compute_signatures(sets, SimilarityConfig())
    candidate_pairs = BayesianPruner(SimilarityConfig()).survivors(
        signatures, np.arange(600).reshape(-1, 2)
    )
    assert len(candidate_pairs) == survivors


def test_posterior_matches_beta_distribution():
    assert minhash.posterior_tail_probability(0.8, 0) == pytest.approx([0.2])
    assert minhash.posterior_tail_probability(0.8, 1) == pytest.approx(
        [0.2**2, 1 - 0.8**2], abs=0.002
    )


def test_exact_jaccard_is_correct_when_matrix_is_chunked(monkeypatch):
    monkeypatch.setattr(minhash, "_CELLS_AT_ONCE", 50)
    texts = [
        apply_random_edits(f"{prose(1, 30)} " * 2, seed, seed) for seed in range(6)
    ] + ["apart"]
    pairs = np.array(list(combinations(range(len(texts)), 2)))
    expected = [jaccard(shingle_set(texts[a]), shingle_set(texts[b])) for a, b in pairs]
    assert (
        minhash.exact_jaccard(minhash.hash_shingles(pa.array(texts), 5), pairs).tolist()
        == expected
    )


def test_config_rejects_lsh_bands_with_low_recall_at_threshold():
    with pytest.raises(ValueError, match="would miss"):
        SimilarityConfig(threshold=0.5)


def test_stored_corpus_clusters_match_brute_force(spark, medium_export):
    clusters_df = queries.near_duplicate_classes(spark, medium_export).drop("is_first")
    assert_rows_equal(clusters_df, brute_force_clusters(stored_rows(medium_export)))
