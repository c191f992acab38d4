"""Tests for the array, batch and ranking helpers shared by the operators."""

from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.llm.arrays import prefix_scan
from orderlake.llm.batches import iter_sorted_groups, split_words
from orderlake.llm.ragged import RaggedArray, slice_by_size
from orderlake.llm.ranking import with_exclusive_prefix_sum
from tests.builders import make_df
from tests.comparison import collect_tuples
from tests.llm.corpus import words_of


@given(st.lists(st.lists(st.integers(0, 9), max_size=4), min_size=1, max_size=6))
def test_ragged_array_matches_nested_lists(rows):
    ragged = RaggedArray.of_lengths(
        np.array(sum(rows, []), np.int64), list(map(len, rows))
    )
    assert [row.tolist() for row in ragged.take(np.arange(len(rows))[::-1])] == rows[
        ::-1
    ]
    assert ragged.reduce(np.add).tolist() == list(map(sum, rows))


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_items_and_exceed_limit_by_at_most_one_item(sizes):
    chunks = [
        sizes[chunk_slice]
        for chunk_slice in slice_by_size(np.array(sizes, np.int64), 10)
    ]
    assert sum(chunks, []) == sizes
    assert all(chunk and sum(chunk[:-1]) <= 10 for chunk in chunks)


@given(st.lists(st.text("ab \t\n\x0b\x1c\u00a0", max_size=8), min_size=1))
def test_words_are_split_on_ascii_whitespace_only(texts):
    word_ids, vocabulary = split_words(pa.array(texts))
    assert [vocabulary.take(row).to_pylist() for row in word_ids] == list(
        map(words_of, texts)
    )


@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_sorted_groups_span_batch_boundaries(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    actual = [group["key"].to_pylist() for group in iter_sorted_groups(batches, "key")]
    assert actual == [list(group) for _, group in groupby(sorted(keys))]


def test_prefix_scan_matches_itertools_accumulate(spark):
    arrays_df = make_df(
        spark, "numbers array<int>", [(list(range(size)),) for size in range(35)]
    )
    prefix_sums = prefix_scan(F.col("numbers"), lambda acc, x: acc + x)
    for numbers, actual in collect_tuples(arrays_df.withColumn("sums", prefix_sums)):
        assert actual == list(accumulate(numbers))


def test_skewed_group_is_ranked_across_partitions(spark, at_scale):
    skewed_df = spark.range(3000).select(
        F.least(F.col("id") % 10, F.lit(2)).alias("group"),
        F.xxhash64("id").alias("draw"),
    )
    ranked_df = with_exclusive_prefix_sum(skewed_df, ["group"], ["draw"], F.lit(1))
    actual = (
        ranked_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .sort_values("draw")
    )
    assert actual.total_before.tolist() == actual.groupby("group").cumcount().tolist()
    assert actual.task.value_counts(normalize=True).max() < 1 / 4
