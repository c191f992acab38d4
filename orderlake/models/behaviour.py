"""Behavioural features derived from each order's customer and card history. No labels are used."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.orders import has_status
from orderlake.functions.times import hour_of_day
from orderlake.operators.fraud import DEFAULT_RULES
from orderlake.operators.skew import HotKeys
from orderlake.sources.scratch import materialize

FEATURES = (
    "amount",
    "hour",
    "refunded",
    "card_window_orders",
    "card_window_customers",
    "customer_window_orders",
    "card_customers",
    "customer_orders",
    "customer_cards",
    "customer_refund_share",
    "card_familiarity",
)

_CARD_WINDOW = ["card_id", "window_start"]
_CUSTOMER_WINDOW = ["customer_id", "window_start"]


def build_order_features(
    current_orders: DataFrame, unknown_amount: float | None = 0.0
) -> DataFrame:
    """Return ``order_id``, ``order_ts`` and the ``FEATURES`` columns for each order.

    Features are doubles and default to 0 when the card, customer or timestamp they need is null.
    Null amounts are imputed with ``unknown_amount``.
    ``card_familiarity`` is the share of the customer's orders that were paid with this card.
    The input is scanned several times, so it should be a materialized table.
    """
    orders = current_orders.select(
        "order_id",
        "order_ts",
        "customer_id",
        "card_id",
        "amount",
        hour_of_day("order_ts").alias("hour"),
        has_status("refunded").cast("double").alias("refunded"),
        DEFAULT_RULES.window_start(),
        _payer_key(),
    )
    card_bursts = _find_bursts(
        orders, _CARD_WINDOW, "card_window_orders", _count_window_customers()
    )
    customer_bursts = _find_bursts(orders, _CUSTOMER_WINDOW, "customer_window_orders")

    hot_keys = HotKeys(orders, _CARD_WINDOW, _CUSTOMER_WINDOW, ["payer"])
    enriched = hot_keys.join(orders, card_bursts, _CARD_WINDOW, "left")
    enriched = hot_keys.join(enriched, customer_bursts, _CUSTOMER_WINDOW, "left")
    enriched = hot_keys.join(
        enriched, _aggregate_payer_history(orders), ["payer"], "left"
    )

    in_card_window = F.isnotnull("order_ts") & F.isnotnull("card_id")
    in_customer_window = F.isnotnull("order_ts") & F.isnotnull("customer_id")
    defaults = {
        "amount": F.lit(unknown_amount),
        "card_window_orders": in_card_window,
        "card_window_customers": in_card_window & in_customer_window,
        "customer_window_orders": in_customer_window,
    }
    feature_columns = [
        F.coalesce(name, defaults.get(name, F.lit(0)).cast("double")).alias(name)
        for name in FEATURES
    ]
    return enriched.select("order_id", "order_ts", *feature_columns)


def _payer_key() -> Column:
    """Build a null-safe composite join key from the customer and card IDs."""
    return F.struct("customer_id", "card_id").alias("payer")


def _count_window_customers() -> Column:
    return F.count_distinct("customer_id").alias("card_window_customers")


def _find_bursts(
    orders: DataFrame, keys: list[str], count_name: str, *extra_aggs: Column
) -> DataFrame:
    """Return time windows with multiple orders. Nearly all have one, so the result is small."""
    grouped = orders.dropna(subset=keys).groupBy(*keys)
    window_counts = grouped.agg(F.count("*").alias(count_name), *extra_aggs)
    return materialize(window_counts.filter(F.col(count_name) > 1))


def _aggregate_payer_history(orders: DataFrame) -> DataFrame:
    """Aggregate historical features per customer-card pair so the orders need only one join."""
    pairs = materialize(
        orders.groupBy("customer_id", "card_id").agg(
            F.count("*").alias("orders"), F.sum("refunded").alias("refunds")
        )
    )
    card_stats = pairs.groupBy("card_id").agg(
        F.count("customer_id").alias("card_customers")
    )
    customer_stats = pairs.groupBy("customer_id").agg(
        F.sum("orders").alias("customer_orders"),
        F.count("card_id").alias("customer_cards"),
        (F.sum("refunds") / F.sum("orders")).alias("customer_refund_share"),
    )
    hot_keys = HotKeys(pairs, ["card_id"], ["customer_id"])
    with_card_stats = hot_keys.join(pairs, card_stats, ["card_id"], "left")
    familiarity = F.when(
        F.isnotnull("card_id"), F.col("orders") / F.col("customer_orders")
    )
    return (
        hot_keys.join(with_card_stats, customer_stats, ["customer_id"], "left")
        .select("*", _payer_key(), familiarity.alias("card_familiarity"))
        .drop(*pairs.columns)
    )
