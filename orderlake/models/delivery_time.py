"""Delivery time prediction from features available when an order is placed.

The model is fitted to the log of the duration, which makes its effects multiplicative and keeps
a few very slow deliveries from skewing predictions.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.orders import first_status_time
from orderlake.functions.times import HOUR, MINUTE, seconds_between
from orderlake.models.effects import (
    EffectsModel,
    Factor,
    amount_level,
    hour_level,
    zone_level,
)
from orderlake.operators.versions import current_orders, drop_null_order_ids

FACTORS = (
    Factor("zone", zone_level, prior_rows=3),
    Factor("hour", hour_level, prior_rows=5),
    Factor("amount", amount_level, prior_rows=10),
)
_DEFAULT_DELIVERY_SECONDS = 45 * MINUTE


def compute_delivery_durations(
    versions: DataFrame, max_seconds: int = 6 * HOUR
) -> DataFrame:
    """Return delivered orders with their duration as ``actual_seconds``.

    Durations that are negative or exceed ``max_seconds`` are dropped as clock errors.
    """
    return (
        current_orders(
            drop_null_order_ids(versions), delivered_at=first_status_time("delivered")
        )
        .withColumn("actual_seconds", seconds_between("order_ts", "delivered_at"))
        .filter(F.col("actual_seconds").between(0, max_seconds))
        .select("order_id", "zone", "amount", "order_ts", "actual_seconds")
    )


def train(deliveries: DataFrame, model_path: str) -> None:
    """Fit the model to the output of :func:`compute_delivery_durations` and save it."""
    model = EffectsModel(deliveries.sparkSession, model_path, FACTORS)
    model.fit(
        deliveries, F.log1p("actual_seconds"), math.log1p(_DEFAULT_DELIVERY_SECONDS)
    )


def predict(orders: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_seconds`` to each order using the saved model."""
    predictions = EffectsModel(orders.sparkSession, model_path, FACTORS).predict(orders)
    seconds = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return predictions.withColumn("predicted_seconds", seconds).drop("prediction")
