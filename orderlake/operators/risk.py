"""Daily, per-card and per-customer tables for the risk dashboard."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.orders import has_status, order_date
from orderlake.functions.times import business_date, week_start
from orderlake.operators.fraud import DEFAULT_RULES, FraudRules, detect_high_velocity
from orderlake.operators.skew import salted_join
from orderlake.operators.windows import with_sequence_columns
from orderlake.schemas import TOTAL_TYPE


def summarize_daily_risk(flagged: DataFrame) -> DataFrame:
    """Count total and flagged orders and sum flagged delivered revenue, by day and zone."""
    amount_at_risk = F.when(F.col("flagged") & has_status("delivered"), F.col("amount"))
    return flagged.groupBy(order_date(), "zone").agg(
        F.count("*").alias("orders"),
        F.count_if("flagged").alias("flagged_orders"),
        F.zeroifnull(F.sum(amount_at_risk)).cast(TOTAL_TYPE).alias("revenue_at_risk"),
    )


def rank_top_cards(
    current: DataFrame, top: int = 10, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Return each week's top cards by total amount in windows that violate the velocity rule."""
    weekly_totals = (
        detect_high_velocity(current, rules, ["card"])
        .groupBy(
            week_start(business_date("window_start")).alias("week_start"),
            F.col("entity_id").alias("card_id"),
        )
        .agg(
            F.count("*").alias("signals"),
            F.sum("orders").alias("orders"),
            F.zeroifnull(F.sum("amount")).cast(TOTAL_TYPE).alias("amount"),
        )
    )
    # Spark pushes the rank filter down into each task before shuffling by week.
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("amount"), "card_id")
    return (
        weekly_totals.withColumn("card_rank", F.row_number().over(rank_window))
        .filter(F.col("card_rank") <= top)
        .select("week_start", "card_rank", "card_id", "signals", "orders", "amount")
    )


def build_customer_profiles(current: DataFrame) -> DataFrame:
    """Summarize each customer's orders, refunds, shared cards and minimum time between orders."""
    orders = current.dropna(subset=["customer_id"])
    totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.count_if(has_status("refunded")).alias("refunds"),
        F.sum(F.when(has_status("delivered"), F.col("amount"))).alias(
            "delivered_amount"
        ),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
        F.count("order_ts").alias("dated_orders"),
    )
    has_same_second_orders = F.col("dated_orders") > F.col("distinct_seconds")
    return (
        totals.join(_count_customer_cards(orders), "customer_id", "left")
        .join(_compute_order_gaps(orders), "customer_id", "left")
        .fillna(0, ["cards", "shared_cards"])
        .select(
            "customer_id",
            "orders",
            "refunds",
            "delivered_amount",
            "cards",
            "shared_cards",
            "first_order_ts",
            "last_order_ts",
            F.when(has_same_second_orders, 0)
            .otherwise(F.col("least_gap"))
            .alias("min_gap_seconds"),
        )
    )


def _count_customer_cards(orders: DataFrame) -> DataFrame:
    customer_cards = orders.select("customer_id", "card_id").dropna().distinct()
    shared_cards = (
        customer_cards.groupBy("card_id")
        .agg(F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    return (
        salted_join(customer_cards, shared_cards, ["card_id"], "left")
        .groupBy("customer_id")
        .agg(F.count("*").alias("cards"), F.count("users").alias("shared_cards"))
    )


def _compute_order_gaps(orders: DataFrame) -> DataFrame:
    order_seconds = orders.select(
        "customer_id", F.unix_seconds("order_ts").alias("second")
    ).dropna()
    return (
        with_sequence_columns(order_seconds, ["customer_id"], ["second"])
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("distinct_seconds"),
            F.min(F.col("second") - F.col("previous.second")).alias("least_gap"),
        )
    )
