"""Tests that approximate queries match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.operators import sketches
from orderlake.queries import estimates, sql
from tests.comparison import collect_dicts, run_sql, collect_tuples


@pytest.fixture(params=["medium_export", "awkward_export"])
def export(request) -> str:
    return request.getfixturevalue(request.param)


def current_orders(export: str, condition: str) -> list[dict]:
    return run_sql(
        f"WITH {sql.CURRENT_CTE} FROM current_orders WHERE {condition}", export
    ).to_pylist()


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, export):
    amounts_by_zone = defaultdict(list)
    for order in current_orders(export, "amount IS NOT NULL"):
        amounts_by_zone[order["zone"]].append(order["amount"])
    actual = collect_dicts(estimates.approx_amount_quantiles(spark, export))
    assert len(actual) == len(amounts_by_zone)
    for row in actual:
        sorted_amounts = sorted(amounts_by_zone[row["zone"]])
        assert row["orders"] == len(sorted_amounts)
        tolerance = 0.005 * len(sorted_amounts) + 1
        for name, quantile in sketches.AMOUNT_QUANTILES.items():
            min_rank = bisect_left(sorted_amounts, row[name]) + 1
            max_rank = bisect_right(sorted_amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(sorted_amounts)
                <= max_rank + tolerance
            )


def test_distinct_customers_are_within_five_percent_at_every_level(spark, export):
    customers_by_group = defaultdict(list)
    for order in current_orders(
        export, "status = 'delivered' AND customer_id IS NOT NULL"
    ):
        day = order["order_ts"] and order["order_ts"].date()
        for group_key in (
            ("day", day, None),
            ("zone", None, order["zone"]),
            ("total", None, None),
        ):
            customers_by_group[group_key].append(order["customer_id"])
    actual = collect_tuples(estimates.approx_distinct_customers(spark, export))
    assert len(actual) == len(customers_by_group)
    for *group_key, order_count, estimate in actual:
        customer_ids = customers_by_group[tuple(group_key)]
        assert order_count == len(customer_ids)
        assert estimate == pytest.approx(len(set(customer_ids)), rel=0.05, abs=2)


def test_hot_keys_include_all_frequent_keys_and_exclude_rare_keys(spark, export):
    messages = run_sql(
        "SELECT order_id, customer_id, card_id FROM order_messages", export
    )
    exact_counts = Counter(item for row in messages.to_pylist() for item in row.items())
    frequencies = {
        key: count / len(messages)
        for key, count in exact_counts.items()
        if key[1] is not None
    }
    actual = {
        row[:2]: row[2]
        for row in collect_tuples(estimates.approx_hot_keys(spark, export))
    }
    assert {
        key for key, frequency in frequencies.items() if frequency >= 0.005
    } <= actual.keys()
    for key, estimate in actual.items():
        assert frequencies[key] >= 0.0025
        assert estimate == pytest.approx(exact_counts[key], abs=0.0025 * len(messages))


def test_detects_keys_at_frequency_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    row_id = F.col("id")
    key = (
        F.when(row_id % 200 == 0, "spread out")
        .when(row_id < 2020, "bunched up")
        .when(row_id % 402 == 1, "too rare")
        .otherwise(row_id.cast("string"))
    )
    keys_df = spark.range(400_000, numPartitions=4).select(key.alias("key"))
    actual = {
        value: count
        for _, value, count in collect_tuples(
            sketches.find_frequent_values(keys_df, ["key"])
        )
    }
    assert actual == pytest.approx({"spread out": 2000, "bunched up": 2009}, abs=1000)


def test_known_orders_filter_has_no_false_negatives_and_few_false_positives(
    spark, export
):
    reference_sql = """
        SELECT DISTINCT order_id, coalesce(order_id IN (SELECT order_id FROM stored_orders), false)
        FROM order_messages WHERE order_id IS NOT NULL
    """
    is_stored = dict(row.values() for row in run_sql(reference_sql, export).to_pylist())
    actual = collect_tuples(estimates.approx_known_orders(spark, export))
    assert sorted(order_id for order_id, _ in actual) == sorted(is_stored)
    confusion_matrix = Counter(
        (is_stored[order_id], maybe_stored) for order_id, maybe_stored in actual
    )
    assert confusion_matrix[True, True] > 0 and confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= 0.02 * confusion_matrix[False, False] + 5
