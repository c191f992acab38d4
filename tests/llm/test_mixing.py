"""Tests that the source mix meets its targets overall and approximately throughout the schedule."""

import math
from collections import Counter
from itertools import cycle

import pytest

from orderlake.llm import mixing, queries, recipes
from orderlake.llm.mixing import MixPlan
from tests.builders import make_df
from tests.comparison import assert_rows_equal, collect_dicts, values
from tests.llm.corpus import (
    document,
    get_executed_plan,
    make_documents,
    make_edge_case_documents,
    prose,
    stored_rows,
    table,
    words_of,
)


def reference_targets(sizes: Counter) -> dict:
    """Compute targets, iteratively capping sources at 2x their size and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([3, 1, 2])))
    capped = {}
    while True:
        share = (1.5 * sizes.total() - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * share > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * share for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(usage_rows: list[dict], docs: list[dict]) -> None:
    sizes, sampled_words = Counter(), Counter()
    for row in docs:
        sizes[row["source"]] += len(words_of(row["text"]))
    targets = reference_targets(sizes)
    expected = [
        (
            row["doc_id"],
            len(words_of(row["text"])),
            sizes[row["source"]],
            targets[row["source"]],
        )
        for row in docs
    ]
    assert_rows_equal([tuple(row.values())[:4] for row in usage_rows], expected)
    for row in usage_rows:
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) <= 1 for source, target in targets.items()
    )


def make_three_source_corpus() -> list[dict]:
    return [
        document(n, prose(n, 5 + n % 30), source="aaaabbc"[n % 7]) for n in range(280)
    ]


def test_edge_case_documents_meet_redistributed_targets(spark, either_scale):
    docs = (
        make_edge_case_documents()
        + make_three_source_corpus()
        + [document(950, "", source="hollow")]
    )
    assert_meets_targets(
        collect_dicts(
            mixing.compute_document_usage(
                *recipes.build_training_mix(table(spark, docs))
            )
        ),
        docs,
    )


def test_blocks_are_full_and_every_schedule_prefix_approximates_target_mix(spark):
    plan = MixPlan(volume=0.8, block_size=16)
    weights = {"a": 5, "b": 2, "c": 1, "absent": 9}
    doc_sizes_df = mixing.measure_documents(
        table(spark, make_three_source_corpus() + make_documents(["not weighted"]))
    )
    targets_df = mixing.compute_source_targets(
        doc_sizes_df, make_df(spark, "source string, weight int", weights.items()), plan
    )
    chunks = (
        mixing.schedule(doc_sizes_df, targets_df, plan)
        .toPandas()
        .sort_values(["slot", "offset"])
    )

    blocks = chunks.groupby("slot")
    assert (blocks.length.cumsum() - chunks.length == chunks.offset).all()
    assert (blocks.source.nunique() == 1).all() and (
        blocks.length.sum() != 16
    ).sum() <= 3
    assert (chunks.start + chunks.length <= chunks["size"]).all()
    source_order = blocks.source.first().tolist()
    assert set(source_order) == set("abc")
    for length in range(1, len(source_order)):
        counts = Counter(source_order[:length])
        max_deviation = max(
            abs(counts[source] - length * weights[source] / 8) for source in "abc"
        )
        assert max_deviation <= math.log2(len(source_order)) / 2


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_schedule(num_partitions: int, seed: int) -> set:
        plan = MixPlan(block_size=50, seed=seed)
        doc_sizes_df = mixing.measure_documents(
            table(spark, make_three_source_corpus()).repartition(num_partitions)
        )
        targets_df = mixing.compute_source_targets(
            doc_sizes_df, mixing.assign_cyclic_weights(doc_sizes_df, [1]), plan
        )
        return set(
            mixing.schedule(doc_sizes_df, targets_df, plan).drop("row_id").collect()
        )

    assert (
        collect_schedule(1, seed=0)
        == collect_schedule(5, seed=0)
        != collect_schedule(1, seed=1)
    )


def test_document_copies_match_rounded_usage_without_python_udfs(spark):
    docs_df = table(spark, make_edge_case_documents() + make_three_source_corpus())
    mix = recipes.build_training_mix(docs_df)
    mixed_df = mixing.select_mixed_documents(docs_df, mix.schedule)
    expected = Counter()
    for row in collect_dicts(mixing.compute_document_usage(*mix).where("size > 0")):
        expected[row["doc_id"]] += math.floor(row["taken"] / row["size"] + 0.5)
    assert Counter(values(mixed_df, "doc_id")) == expected
    assert mixed_df.subtract(docs_df).isEmpty()
    assert not any(
        keyword in get_executed_plan(mixed_df)
        for keyword in ("Python", "Arrow", "NestedLoop")
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    mix = recipes.build_training_mix(table(spark, make_documents(texts)))
    assert mix.schedule.isEmpty()
    assert_rows_equal(
        mixing.compute_document_usage(*mix),
        [(n, 0, 0, 0.0, 0, "web") for n in range(len(texts))],
    )


def test_stored_corpus_meets_targets(spark, small_export):
    usage_rows = collect_dicts(queries.source_mix(spark, small_export))
    assert_meets_targets(usage_rows, stored_rows(small_export))


def test_targets_match_reference_for_high_cardinality_sources(spark):
    docs = [
        document(n, "word " * (1 + n % 7), source=f"site{n}.test")
        for n in range(50_000)
    ]
    doc_sizes_df = mixing.measure_documents(table(spark, docs))
    weights_df = mixing.assign_cyclic_weights(doc_sizes_df, recipes.SOURCE_WEIGHT_CYCLE)
    targets_df = mixing.compute_source_targets(
        doc_sizes_df, weights_df, recipes.MIX_PLAN
    )
    sizes = Counter({row["source"]: len(words_of(row["text"])) for row in docs})
    targets = {row["source"]: row["target"] for row in collect_dicts(targets_df)}
    assert targets == pytest.approx(reference_targets(sizes))
