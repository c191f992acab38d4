"""Refund probability for delivered orders, from features available when an order is placed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.orders import has_status
from orderlake.models.effects import (
    EffectsModel,
    Factor,
    amount_level,
    hour_level,
    zone_level,
)

FACTORS = (
    Factor("zone", zone_level, prior_rows=80),
    Factor("amount", amount_level, prior_rows=80),
    Factor("hour", hour_level, prior_rows=200),
    Factor("customer", lambda: F.col("customer_id"), prior_rows=20),
)
_DEFAULT_REFUND_RATE = 0.1
_MIN_PROBABILITY = 0.001


def label_fulfilled_orders(current_orders: DataFrame) -> DataFrame:
    """Select delivered or refunded orders with an ID and timestamp; add the ``refunded`` label."""
    return (
        current_orders.dropna(subset=["order_id", "order_ts"])
        .filter(has_status("delivered", "refunded"))
        .withColumn("refunded", has_status("refunded"))
        .select("order_id", "customer_id", "zone", "amount", "order_ts", "refunded")
    )


def train(orders: DataFrame, model_path: str) -> None:
    """Fit the model to the output of :func:`label_fulfilled_orders` and save it."""
    model = EffectsModel(orders.sparkSession, model_path, FACTORS)
    model.fit(orders, F.col("refunded").cast("double"), _DEFAULT_REFUND_RATE)


def score(orders: DataFrame, model_path: str) -> DataFrame:
    """Add ``refund_probability`` to each order using the saved model."""
    predictions = EffectsModel(orders.sparkSession, model_path, FACTORS).predict(orders)
    lower_clipped = F.greatest("prediction", F.lit(_MIN_PROBABILITY))
    probability = F.least(lower_clipped, F.lit(1 - _MIN_PROBABILITY))
    return predictions.withColumn("refund_probability", probability).drop("prediction")
