"""Tests that packing places each token exactly once and pads no more than optimal patterns would."""

import math
import zlib
from collections import defaultdict
from itertools import accumulate, batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from orderlake.llm import cutting_stock, packing, queries, recipes
from orderlake.llm.tokens import Vocabulary
from tests.comparison import assert_rows_equal, collect_dicts
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    serialize_token_ids,
    reference_token_ids,
    prose,
    stored_rows,
    table,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load("byte_bpe_50k.json", end_id=1)


def reference_chunks(
    vocabulary: Vocabulary, docs: list[dict], capacity: int
) -> list[tuple]:
    return [
        (
            row["doc_id"],
            index * capacity,
            len(chunk),
            len(ids),
            serialize_token_ids(chunk),
        )
        for row in docs
        for ids in [reference_token_ids(vocabulary, row["text"])]
        for index, chunk in enumerate(batched(ids, capacity))
    ]


def get_sequence_lengths(chunks: list[dict]) -> list[int]:
    """Return each sequence's token count, asserting that sequence ids and offsets are contiguous."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk["sequence_id"]].append((chunk["offset"], chunk["length"]))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
    return [sum(length for _, length in spans) for spans in sequences.values()]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.sampled_from([1, 2, 7, 500, 10**11]), min_size=1
    )
)
def test_patterns_fit_capacity_and_meet_demand_exactly(histogram):
    sizes, demand = np.array(sorted(histogram.items())).T
    plan = cutting_stock.solve(sizes, demand, 40)
    assert all(0 < pattern @ sizes <= 40 and count > 0 for pattern, count in plan)
    assert sum(pattern * count for pattern, count in plan).tolist() == demand.tolist()


def test_column_generation_is_optimal_on_first_fit_decreasing_worst_case():
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([1200, 600, 600, 600])
    assert sum(count for _, count in cutting_stock.solve(sizes, demand, 100)) == 900


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.sampled_from([1, 2, 7, 500, 10**11]), min_size=1
    ),
    st.sampled_from([0, 0.02, 0.3]),
)
def test_dropping_underfilled_bins_bounds_waste(histogram, max_waste):
    sizes, demand = np.array(sorted(histogram.items())).T
    plan = cutting_stock.solve(sizes, demand, 40)
    pruned_plan = cutting_stock.drop_underfilled_bins(plan, sizes, 40, max_waste)
    unassigned_size = (
        demand - sum(pattern * count for pattern, count in pruned_plan)
    ) @ sizes
    num_bins = sum(count for _, count in pruned_plan) - (-unassigned_size // 40)
    assert (num_bins - 1) * 40 < (1 + max_waste) * (demand @ sizes)
    assert not unassigned_size or num_bins < sum(count for _, count in plan)


@pytest.mark.parametrize("with_ids", [False, True])
def test_texts_just_over_half_capacity_are_split_instead_of_padded(
    spark, vocabulary, with_ids
):
    texts = [prose(seed, 3) + " the" * 1100 for seed in range(80)]
    docs = make_documents([*texts, None, prose(80, 4000)])
    chunks = collect_dicts(recipes.build_packed_pieces(table(spark, docs), with_ids))
    lengths = get_sequence_lengths(chunks)
    assert max(lengths) <= 2048
    assert len(lengths) <= 1.025 * sum(lengths) / 2048 + 1

    remaining_by_doc = {
        row["doc_id"]: reference_token_ids(vocabulary, row["text"]) for row in docs
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        remaining = remaining_by_doc[chunk["doc_id"]]
        ids, remaining_by_doc[chunk["doc_id"]] = (
            serialize_token_ids(remaining[: chunk["length"]]),
            remaining[chunk["length"] :],
        )
        assert (
            0
            < chunk["length"]
            <= len(remaining)
            == chunk["doc_tokens"] - chunk["start"]
        )
        assert chunk["ids_crc32"] == zlib.crc32(ids)
        assert chunk.get("ids") == (ids if with_ids else None)
    assert not any(remaining_by_doc.values())
    assert len(chunks) < len(docs) + len(lengths)


def test_edge_case_documents_are_packed_once_and_round_trip(
    spark, vocabulary, either_scale
):
    docs = make_edge_case_documents() + make_documents(
        prose(seed, seed % 70) for seed in range(150)
    )
    packed_df = packing.pack_documents(table(spark, docs), vocabulary, capacity=1000)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        reference_chunks(vocabulary, docs, 1000),
    )
    assert max(get_sequence_lengths(collect_dicts(packed_df))) <= 1000

    sequences_df = packing.assemble_sequences(packed_df, capacity=1000, pad_id=9)
    sequences_by_id = {row["sequence_id"]: row for row in collect_dicts(sequences_df)}
    for chunk in collect_dicts(packed_df):
        assert sequences_by_id[chunk["sequence_id"]]["ids"][
            4 * chunk["offset"] :
        ].startswith(chunk["ids"])
    for row in sequences_by_id.values():
        padding = 0 if row["n_tokens"].bit_count() == 1 else 1000 - row["n_tokens"]
        assert row["ids"][4 * row["n_tokens"] :] == serialize_token_ids([9] * padding)


def test_packing_is_independent_of_partitioning(spark, vocabulary):
    docs_df = table(spark, make_documents(prose(0, seed % 9) for seed in range(90)))
    assert_rows_equal(
        *(
            packing.pack_documents(docs_df.repartition(n), vocabulary, 64)
            for n in (1, 5)
        )
    )


def test_empty_input_produces_no_sequences(spark, vocabulary):
    packed_df = packing.pack_documents(table(spark, []), vocabulary)
    assert packing.assemble_sequences(packed_df).isEmpty()


def test_chunk_exceeding_capacity_raises(spark):
    with pytest.raises(PySparkException, match="1 to 8 tokens"):
        packing.assign_to_sequences(spark.range(8, 10).toDF("length"), capacity=8)


def test_stored_corpus_packs_with_minimal_padding(spark, medium_export, vocabulary):
    chunks = collect_dicts(queries.packed_sequences(spark, medium_export))
    expected = [
        (*doc_span, zlib.crc32(ids), doc_tokens)
        for *doc_span, doc_tokens, ids in reference_chunks(
            vocabulary, stored_rows(medium_export), 2048
        )
    ]
    assert_rows_equal([tuple(chunk.values())[:5] for chunk in chunks], expected)
    lengths = get_sequence_lengths(chunks)
    assert max(lengths) == 2048
    assert len(lengths) <= math.ceil(1.005 * sum(lengths) / 2048)
