"""Fraud ring detection on the graph of customers and their payment cards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators import graph
from orderlake.operators.fraud import verdicts
from orderlake.operators.search import find_nearest_seeds
from orderlake.sources.scratch import materialize


def _build_card_edges(current: DataFrame) -> DataFrame:
    edges = current.select("customer_id", "card_id").dropna().distinct()
    return materialize(edges.toDF("member", "hub"))


def _get_confirmed_fraudsters(current: DataFrame, reviews: DataFrame) -> DataFrame:
    fraud_orders = current.join(
        verdicts(reviews).filter("is_fraud"), "order_id", "left_semi"
    )
    return fraud_orders.select(F.col("customer_id").alias("member")).dropna().distinct()


def find_card_rings(current: DataFrame) -> DataFrame:
    """Group customers into connected components, linked transitively by shared cards."""
    components = graph.find_connected_components(_build_card_edges(current))
    return components.toDF("customer_id", "group_id", "customers", "cards")


def compute_exposure_hops(current: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return customers connected to a confirmed fraudster, with the hop count to the nearest."""
    seeds = _get_confirmed_fraudsters(current, reviews).withColumn(
        "label", F.col("member")
    )
    reachable = find_nearest_seeds(_build_card_edges(current), seeds)
    return reachable.select("member", "hops", "label").toDF(
        "customer_id", "hops", "nearest_source"
    )


def propagate_risk(
    current: DataFrame,
    reviews: DataFrame,
    iterations: int = 10,
    base_weight: float = 0.5,
) -> DataFrame:
    """Score each customer's ``risk`` (0 to 1) by propagating confirmed fraud over shared cards."""
    seeds = _get_confirmed_fraudsters(current, reviews)
    return graph.propagate_scores(
        _build_card_edges(current), seeds, iterations, base_weight
    ).select(
        F.col("member").alias("customer_id"),
        (F.col("base") > 0).alias("confirmed"),
        F.col("score").alias("risk"),
    )
