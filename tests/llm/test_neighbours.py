"""Tests for nearest-neighbour search against a brute-force inner-product reference."""

import math

import numpy as np
import pytest

from orderlake.llm import queries
from orderlake.llm.neighbours import find_nearest_neighbours
from orderlake.llm.projected_index import (
    ProjectedIndex,
    SearchConfig,
    chi_square_quantile,
)
from tests.comparison import assert_rows_equal, collect_tuples
from tests.llm.corpus import stored_rows, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int = 20
) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, start=1)
        ]
    return neighbours


def assert_high_recall(
    actual: list[tuple], vectors: np.ndarray, query_ids: range
) -> None:
    expected = brute_force_neighbours(vectors, query_ids)
    assert [row[:2] for row in sorted(actual)] == [row[:2] for row in expected]
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], rel=1e-12)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)


@pytest.mark.parametrize(
    ("probability", "degrees", "tabulated"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.99, 12, 26.217)],
)
def test_chi_square_quantiles_match_tabulated_values(probability, degrees, tabulated):
    assert chi_square_quantile(probability, degrees) == pytest.approx(
        tabulated, abs=1e-3
    )


@pytest.mark.parametrize("shard_values", [1 << 20, 2000])
def test_recall_on_vectors_with_varying_norms(spark, shard_values):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1500, 24)) * rng.lognormal(0, 0.4, (1500, 1))
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, shard_values=shard_values
    )
    assert_high_recall(collect_tuples(neighbours_df), vectors, range(0, 1500, 10))


def test_search_terminates_early_on_clustered_vectors(monkeypatch):
    rng = np.random.default_rng(0)
    original_verify = ProjectedIndex._verify
    candidate_counts = []
    vectors = rng.standard_normal((40, 64)).repeat(200, 0) + rng.normal(
        0, 0.1, (8000, 64)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    def spy_verify(
        index, top_k, query_batch, query_indices, leaf, candidate_mask, margins
    ):
        candidate_counts.append(candidate_mask.sum())
        original_verify(
            index, top_k, query_batch, query_indices, leaf, candidate_mask, margins
        )

    monkeypatch.setattr(ProjectedIndex, "_verify", spy_verify)
    ids = np.arange(8000)
    actual = ProjectedIndex(ids, vectors, SearchConfig()).search(
        ids[::100], vectors[::100]
    )
    expected_ids = np.array(
        [row[2] for row in brute_force_neighbours(vectors, range(0, 8000, 100))]
    ).reshape(80, 20)
    assert np.mean([np.isin(*pair) for pair in zip(expected_ids, actual.ids)]) >= 0.95
    assert sum(candidate_counts) < 0.1 * 80 * 8000


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark, at_scale):
    vectors = np.tile(np.random.default_rng(0).standard_normal(33), (900, 1))
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 300 = 0"), vectors_df, shard_values=15_000
    )
    assert_rows_equal(
        neighbours_df, brute_force_neighbours(vectors, range(0, 900, 300))
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-3.0, 1.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (2, [9.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    vectors_df = table(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, start=3), (None, [1.0, 1.0])],
        VECTORS_SCHEMA,
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id NOT IN (1, 2)"), vectors_df
    )
    assert_rows_equal(neighbours_df, [(0, 1, 2, 2.0), (0, 2, 1, -3.0)])
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert find_nearest_neighbours(empty_df, vectors_df).isEmpty()
    assert find_nearest_neighbours(vectors_df, empty_df).isEmpty()


def test_recall_on_stored_embeddings(spark, medium_export):
    rows = sorted(
        stored_rows(medium_export, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    actual = collect_tuples(queries.embedding_neighbours(spark, medium_export))
    assert_high_recall(actual, vectors, range(0, len(rows), 20))
