"""Tests that skew-aware joins and windows give correct results with balanced partitions."""

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators import skew
from orderlake.operators.joins import null_safe_join
from orderlake.operators.skew import HotKeys, salted_join
from orderlake.operators.windows import (
    compute_exact_quantiles,
    with_sequence_columns,
    with_running_total,
)
from tests.builders import make_df
from tests.comparison import assert_rows_equal, values


@pytest.fixture(scope="module")
def readings() -> list[tuple]:
    """Return (key, time, value) rows skewed towards a hot key and null, with some duplicates."""
    rng = random.Random(0)
    keys = ["hot"] * 40 + [None] * 20 + [f"k{number}" for number in range(40)]
    return [
        (rng.choice(keys), rng.randrange(90), rng.randrange(-5, 9)) for _ in range(250)
    ]


@pytest.fixture
def table(spark, readings) -> DataFrame:
    return make_df(
        spark, "key string, time bigint, value bigint", readings
    ).repartition(5, "time")


@pytest.fixture
def lopsided(spark) -> DataFrame:
    """Return 9,000 skewed rows with a unique ``id``, two thirds of which have ``key`` 0."""
    key = F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(0)
    return spark.range(9000, numPartitions=8).withColumn("key", key)


def collect_rows_by_key(rows) -> list[list[tuple]]:
    """Group rows by key, with each group sorted in ascending order."""
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1:]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, table, how, either_scale):
    notes = [("hot", "a"), ("hot", "b"), (None, "c"), ("k1", "d"), ("unknown", "e")]
    right_df = make_df(spark, "key string, note string", notes)
    assert_rows_equal(
        salted_join(table, right_df, ["key"], how), table.join(right_df, "key", how)
    )


@pytest.mark.parametrize("partitions", [8, 1])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, lopsided, at_scale, partitions
):
    lopsided = lopsided.coalesce(partitions)
    right_df = spark.range(9000).select(
        F.col("id").alias("key"), F.col("id").alias("note")
    )
    assert max_partition_fraction(lopsided.join(right_df, "key")) > 2 / 3
    assert (
        max_partition_fraction(salted_join(lopsided.drop("id"), right_df, ["key"]))
        < 1 / 3
    )


def test_only_keys_above_threshold_are_hot(lopsided, at_scale):
    non_hot_df, hot_df = HotKeys(lopsided, ["key"]).split(lopsided, ["key"])
    assert set(values(hot_df, "key")) == {0}
    assert 0 not in values(non_hot_df, "key")
    assert not HotKeys(lopsided, ["id"])


@pytest.mark.parametrize("broadcast_keys", [skew.BROADCAST_KEYS, 10])
def test_supports_any_number_of_hot_keys(spark, at_scale, monkeypatch, broadcast_keys):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    left_df = spark.range(15_000).select(
        F.greatest(F.col("id") % 3000, F.lit(1500)).alias("key")
    )
    right_df = spark.range(3000).toDF("key").withColumn("note", F.col("key") * 2)
    non_hot_df, hot_df = HotKeys(left_df, ["key"]).split(left_df, ["key"])
    assert non_hot_df.isEmpty() and hot_df.distinct().count() == 1500
    joined_df = salted_join(left_df, right_df, ["key"])
    assert_rows_equal(joined_df, left_df.join(right_df, "key"))
    assert max_partition_fraction(joined_df) < 1 / 2


def test_salted_join_rejects_full_join_and_mismatched_key_types(table):
    with pytest.raises(ValueError, match="full"):
        salted_join(table, table, ["key"], "full")
    with pytest.raises(TypeError, match="same type"):
        salted_join(
            table, table.withColumn("time", F.col("time").cast("int")), ["time"]
        )


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, "key string, old int", [(None, 1), ("a", 2)])
    right_df = make_df(spark, "key string, new int", [(None, 3), ("", 4)])
    joined_df = null_safe_join(left_df, right_df, ["key"], "full")
    assert_rows_equal(joined_df, [(None, 1, 3), ("a", 2, None), ("", None, 4)])


def test_running_totals_match_python_reference(table, readings, either_scale):
    expected = [
        (*row, running_total, sum(row[2] for row in group))
        for group in collect_rows_by_key(set(readings))
        for row, running_total in zip(
            group, accumulate(row[2] for row in group), strict=True
        )
    ]
    totals_df = with_running_total(
        table.distinct(), ["key"], ["time", "value"], F.col("value")
    )
    assert_rows_equal(totals_df, expected)


def test_sequence_columns_match_python_reference(table, readings, either_scale):
    expected = []
    for group in collect_rows_by_key(readings):
        max_value_by_time = {time: value for _, time, value in group}
        times = [None, *max_value_by_time, None]
        expected += [
            (
                group[0][0],
                time,
                max_value_by_time[time],
                position,
                times[position - 1],
                times[position + 1],
            )
            for position, time in enumerate(max_value_by_time, start=1)
        ]
    sequence_df = with_sequence_columns(table, ["key"], ["time"], tie_break=["value"])
    result_df = sequence_df.select(
        *table.columns, "position", "previous.time", "following.time"
    )
    assert_rows_equal(
        result_df.toDF(*table.columns, "position", "previous", "following"), expected
    )


def test_exact_quantiles_match_numpy(table, readings, either_scale):
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.95, "greatest": 1.0}
    expected = [
        (
            group[0][0],
            *np.quantile([row[1] for row in group], list(probabilities.values())),
        )
        for group in collect_rows_by_key(readings)
    ]
    assert_rows_equal(
        compute_exact_quantiles(table, ["key"], "time", probabilities), expected
    )


def test_windows_distribute_hot_key_across_partitions(lopsided, at_scale):
    assert (
        max_partition_fraction(with_sequence_columns(lopsided, ["key"], ["id"])) < 1 / 3
    )
    assert (
        max_partition_fraction(with_running_total(lopsided, ["key"], ["id"], F.lit(1)))
        < 1 / 3
    )
