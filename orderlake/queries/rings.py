"""Fraud ring queries over the graph of customers linked by shared cards."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import rings
from orderlake.queries import inputs
from orderlake.sources.exports import read_export


def _load_orders_and_reviews(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    orders = inputs.materialize_current_orders(
        spark, data_dir, "order_id", "customer_id", "card_id"
    )
    return orders, read_export(spark, data_dir, "fraud_reviews")


def fraud_ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customers who share cards, to detect multi-card rings."""
    return rings.find_card_rings(inputs.current(spark, data_dir))


def fraud_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer linked to confirmed fraud by shared cards, with the hop count."""
    return rings.compute_exposure_hops(*_load_orders_and_reviews(spark, data_dir))


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from confirmed fraud across shared cards to rank customers for review."""
    return rings.propagate_risk(*_load_orders_and_reviews(spark, data_dir))
