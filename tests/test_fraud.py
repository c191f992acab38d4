"""Tests that fraud rules flag synthetic fraud and ignore cases just outside the thresholds."""

import random
from datetime import timedelta
from decimal import Decimal

from orderlake.operators import fraud, risk
from tests.builders import NOON, at, order, silver
from tests.comparison import assert_rows_equal, values


def ring(card_id: str, *offset_seconds: float) -> list[dict]:
    """Build orders by distinct customers on one card, at the given offsets in seconds from noon."""
    return [
        order(
            f"{card_id}-{n}",
            card_id=card_id,
            customer_id=f"{card_id}-{n}",
            order_ts=at(seconds=offset),
        )
        for n, offset in enumerate(offset_seconds)
    ]


def make_orders_with_refunds(
    customer_id: str, num_refunded: int, num_delivered: int
) -> list[dict]:
    """Build refunded and delivered orders for one customer, spaced an hour apart."""
    statuses = ["refunded"] * num_refunded + ["delivered"] * num_delivered
    cash_order_fields = {"customer_id": customer_id, "card_id": None}
    return [
        order(
            f"{customer_id}{n}",
            status=status,
            order_ts=at(hours=n),
            **cash_order_fields,
        )
        for n, status in enumerate(statuses)
    ]


def test_only_rolling_window_detects_ring_spanning_tumbling_windows(spark):
    orders_df = silver(
        spark,
        *ring("inside", 0, 1, 2, 3, 599.9),
        *ring("straddling", 598, 599, 600, 601, 602),
        *ring("too slow", 0, 1, 2, 3, 600),
    )
    assert_rows_equal(
        fraud.shared_cards(orders_df), [("inside", NOON, 5, 5, Decimal(100))]
    )
    assert values(fraud.detect_shared_cards_rolling(orders_df), "order_id") == [
        "inside-4",
        "straddling-4",
    ]


def test_single_customer_burst_triggers_only_velocity_signals(spark):
    orders_df = silver(
        spark, *(order(f"o{n}", order_ts=at(minutes=n)) for n in range(5))
    )
    expected_signals = [("card_velocity", "card-1"), ("customer_velocity", "ann")]
    assert_rows_equal(
        fraud.fraud_signals(orders_df),
        [(*signal, NOON, 5, Decimal(100)) for signal in expected_signals],
    )
    assert fraud.fraud_signals(orders_df, fraud.FraudRules(min_orders=6)).isEmpty()


def test_refund_abuse_requires_minimum_refund_count_and_rate(spark):
    orders_df = silver(
        spark,
        *make_orders_with_refunds("half", 4, 4),
        *make_orders_with_refunds("rare", 4, 5),
        *make_orders_with_refunds("few", 3, 0),
    )
    assert_rows_equal(fraud.refund_abuse(orders_df), [("half", 8, 4, 0.5, Decimal(80))])
    flagged_df = fraud.flag_orders(orders_df, fraud.fraud_signals(orders_df)).filter(
        "flagged"
    )
    assert values(flagged_df, "order_id") == ["half0", "half1", "half2", "half3"]


def test_rolling_counts_match_brute_force_reference(spark, either_scale):
    rng = random.Random(0)
    rules = fraud.FraudRules(window_seconds=10, min_customers=3)
    orders = [
        order(
            f"o{n}",
            card_id=rng.choice(["a", "a", "a", "b"]),
            customer_id=rng.choice([None, *"pqrstu"]),
            order_ts=at(seconds=rng.randrange(400) / 2),
        )
        for n in range(150)
    ]
    expected = []
    for current in orders:
        customers = {
            other["customer_id"]
            for other in orders
            if other["card_id"] == current["card_id"]
            and timedelta()
            <= current["order_ts"] - other["order_ts"]
            < timedelta(seconds=10)
        } - {None}
        if len(customers) >= rules.min_customers:
            expected.append(
                (
                    current["order_id"],
                    current["card_id"],
                    current["order_ts"],
                    len(customers),
                )
            )
    assert 0 < len(expected) < len(orders)
    assert_rows_equal(
        fraud.detect_shared_cards_rolling(silver(spark, *orders), rules), expected
    )


def test_top_cards_rank_by_amount_then_card_id(spark):
    orders = [*ring("c", *range(5)), *ring("b", *range(5)), *ring("z", *range(6))]
    ranked_df = risk.rank_top_cards(silver(spark, *orders), top=2)
    assert_rows_equal(ranked_df.select("card_rank", "card_id"), [(1, "z"), (2, "b")])
