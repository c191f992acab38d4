"""Fraud detection rules, their evaluation against analyst labels, and risk reports."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import fraud, risk
from orderlake.plans import layers
from orderlake.queries import inputs, sql
from orderlake.sources.exports import read_export
from orderlake.sources.scratch import materialize

_RULE_INPUT_COLUMNS = ("customer_id", "card_id", "amount", "status", "order_ts")

_FLAGGED_CTE = f"{sql.CURRENT_CTE}, {sql.flagged('current_orders')}"


def fraud_shared_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards used by five or more customers in a ten-minute tumbling window."""
    return fraud.shared_cards(inputs.current(spark, data_dir))


FRAUD_SHARED_CARD_SQL = f"""
WITH {sql.CURRENT_CTE}
SELECT card_id, {sql.WINDOW_START} AS window_start, count(DISTINCT customer_id) AS customers,
    count(*) AS orders, {sql.total("sum(amount)")} AS amount
FROM current_orders WHERE card_id IS NOT NULL AND order_ts IS NOT NULL
GROUP BY ALL HAVING customers >= 5
"""


def fraud_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards and customers with five or more orders in a ten-minute tumbling window."""
    return fraud.detect_high_velocity(inputs.current(spark, data_dir))


FRAUD_VELOCITY_SQL = f"WITH {sql.CURRENT_CTE}" + " UNION ALL ".join(f"""
SELECT '{entity}' AS entity_type, {entity}_id AS entity_id, {sql.WINDOW_START} AS window_start,
    count(*) AS orders, {sql.total("sum(amount)")} AS amount
FROM current_orders WHERE {entity}_id IS NOT NULL AND order_ts IS NOT NULL
GROUP BY ALL HAVING orders >= 5""" for entity in ("card", "customer"))


def fraud_refund_abuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with four or more refunds and a refund rate of at least 50%."""
    return fraud.refund_abuse(inputs.current(spark, data_dir))


FRAUD_REFUND_ABUSE_SQL = f"""
WITH {sql.CURRENT_CTE}
SELECT customer_id, count(*) AS orders, count(*) FILTER (status = 'refunded') AS refunds,
    refunds / orders AS refund_share,
    {sql.total("sum(amount) FILTER (status = 'refunded')")} AS refunded_amount
FROM current_orders WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING refunds >= 4 AND 2 * refunds >= orders
"""


def fraud_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fraud signals table, which combines all rule matches in a common schema."""
    lake = inputs.Sandbox(spark).lake
    layers.build_fraud_signals(
        lake, inputs.materialize_current_orders(spark, data_dir, *_RULE_INPUT_COLUMNS)
    )
    return lake.fraud_signals.read()


FRAUD_SIGNALS_SQL = f"WITH {sql.CURRENT_CTE} FROM {sql.signals('current_orders')}"


def fraud_shared_card_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose card was used by five or more customers in the trailing ten minutes."""
    columns = ("order_id", "customer_id", "card_id", "order_ts")
    return fraud.detect_shared_cards_rolling(
        inputs.materialize_current_orders(spark, data_dir, *columns)
    )


FRAUD_SHARED_CARD_ROLLING_SQL = f"""
WITH {sql.CURRENT_CTE}
SELECT order_id, card_id, order_ts, count(DISTINCT customer_id) OVER (
    PARTITION BY card_id ORDER BY epoch_us(order_ts)
    RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW) AS customers
FROM current_orders WHERE card_id IS NOT NULL AND order_ts IS NOT NULL QUALIFY customers >= 5
"""


def _load_flagged_orders(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    orders_df = inputs.materialize_current_orders(
        spark, data_dir, *extra_columns, *_RULE_INPUT_COLUMNS
    )
    return fraud.flag_orders(orders_df, materialize(fraud.fraud_signals(orders_df)))


def fraud_detection_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against analyst labels."""
    reviews_df = read_export(spark, data_dir, "fraud_reviews")
    return fraud.evaluate_detection(
        _load_flagged_orders(spark, data_dir, "order_id"), reviews_df
    )


FRAUD_DETECTION_TEST_SQL = f"WITH {_FLAGGED_CTE}, {sql.VERDICTS_CTE}" + " UNION ALL ".join(
    f"""
SELECT '{rule}' AS rule, count(*) FILTER ("{rule}") AS flagged,
    count(*) FILTER ("{rule}" AND is_fraud) AS true_hits,
    count(*) FILTER ("{rule}" AND NOT is_fraud) AS false_hits,
    count(*) FILTER (NOT "{rule}" AND is_fraud) AS missed,
    true_hits / nullif(true_hits + false_hits, 0) AS precision_rate,
    true_hits / nullif(true_hits + missed, 0) AS recall_rate
FROM flagged LEFT JOIN verdicts USING (order_id)"""
    for rule in (*fraud.RULE_NAMES, "any")
)


def risk_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize flagged orders and delivered revenue at risk by day and zone."""
    return risk.summarize_daily_risk(_load_flagged_orders(spark, data_dir, "zone"))


RISK_DAILY_SUMMARY_SQL = f"""
WITH {_FLAGGED_CTE}
SELECT CAST(order_ts AS DATE) AS order_date, zone, count(*) AS orders,
    count(*) FILTER ("any") AS flagged_orders,
    CAST(coalesce(sum(amount) FILTER ("any" AND status = 'delivered'), 0) AS DECIMAL(20, 2))
        AS revenue_at_risk
FROM flagged GROUP BY ALL
"""


def risk_top_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cards per week by total order amount in flagged windows."""
    return risk.rank_top_cards(inputs.current(spark, data_dir))


RISK_TOP_CARDS_SQL = f"""
WITH {_FLAGGED_CTE}, weekly AS (
    SELECT CAST(date_trunc('week', order_ts) AS DATE) AS week_start, card_id,
        count(DISTINCT window_start) AS signals, count(*) AS orders,
        {sql.total("coalesce(sum(amount), 0)")} AS amount
    FROM flagged WHERE card_velocity GROUP BY ALL
)
SELECT week_start,
    CAST(row_number() OVER (PARTITION BY week_start ORDER BY amount DESC, card_id) AS INTEGER)
        AS card_rank,
    card_id, signals, orders, amount
FROM weekly QUALIFY card_rank <= 10
"""


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's orders, refunds, shared cards and minimum time between orders."""
    return risk.build_customer_profiles(
        inputs.materialize_current_orders(spark, data_dir, *_RULE_INPUT_COLUMNS)
    )


CUSTOMER_RISK_PROFILE_SQL = f"""
WITH {sql.CURRENT_CTE}, described AS (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY card_id) AS card_users,
        {sql.seconds("order_ts")} - {sql.seconds("lag(order_ts) OVER in_order")} AS gap
    FROM current_orders WHERE customer_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY order_ts)
)
SELECT customer_id, count(*) AS orders, count(*) FILTER (status = 'refunded') AS refunds,
    {sql.total("sum(amount) FILTER (status = 'delivered')")} AS delivered_amount,
    count(DISTINCT card_id) AS cards,
    count(DISTINCT card_id) FILTER (card_users > 1) AS shared_cards,
    min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts, min(gap) AS min_gap_seconds
FROM described GROUP BY customer_id
"""
