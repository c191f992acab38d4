"""Feed quality reports: duplicates, version conflicts, late arrivals and failed casts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import checks, feed
from orderlake.queries import inputs, sql

_ARRIVALS_CTE = f"""{sql.VERSIONS_CTE}, arrivals AS (
    SELECT order_id, min(order_ts) AS order_ts, min(batch) AS first_batch,
        {sql.batch_time("min(batch)")} AS arrived_at
    FROM versions WHERE order_id IS NOT NULL GROUP BY order_id
)"""


def open_orders_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages in the latest batch with status ``placed``."""
    return feed.get_placed_messages(inputs.messages(spark, data_dir)).select(
        "order_id",
        "customer_id",
        "card_id",
        "zone",
        "amount",
        "order_ts",
        "updated_at",
        "batch",
    )


OPEN_ORDERS_IN_BATCH_SQL = """
SELECT order_id, customer_id, card_id, zone, amount, order_ts, updated_at, batch
FROM order_messages WHERE status = 'placed' AND batch = (SELECT max(batch) FROM order_messages)
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicated order IDs to help diagnose a failed uniqueness check."""
    return checks.find_duplicate_keys(
        inputs.messages(spark, data_dir),
        ["order_id"],
        batches=F.count_distinct("batch"),
        first_batch=F.min("batch"),
        last_batch=F.max("batch"),
    )


DUPLICATE_KEYS_SQL = """
SELECT order_id, count(*) AS copies, count(DISTINCT batch) AS batches,
    min(batch) AS first_batch, max(batch) AS last_batch
FROM order_messages GROUP BY order_id HAVING copies > 1
"""


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status counts, distinct customers and exact amount quantiles per zone."""
    columns = ("zone", "status", "customer_id", "amount")
    return feed.profile_zones(
        inputs.materialize_current_orders(spark, data_dir, *columns)
    )


FEED_PROFILE_SQL = f"""
WITH {sql.CURRENT_CTE}
SELECT zone, count(*) AS orders,
    count(*) FILTER (status = 'placed') AS placed,
    count(*) FILTER (status = 'delivered') AS delivered,
    count(*) FILTER (status = 'cancelled') AS cancelled,
    count(*) FILTER (status = 'refunded') AS refunded,
    orders - placed - delivered - cancelled - refunded AS other_status,
    count(DISTINCT customer_id) AS customers,
    quantile_cont(CAST(amount AS DOUBLE), 0.5) AS amount_p50,
    quantile_cont(CAST(amount AS DOUBLE), 0.95) AS amount_p95
FROM current_orders GROUP BY zone
"""


def resend_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of exact duplicate messages in each batch."""
    return feed.compute_resend_rate(inputs.messages(spark, data_dir))


RESEND_RATE_SQL = f"""
WITH copies AS (
    SELECT batch, row_number() OVER (PARTITION BY {sql.FIELDS}, batch) = 1 AS is_first,
        min(batch) OVER (PARTITION BY {sql.FIELDS}) < batch AS is_old
    FROM order_messages
)
SELECT batch, count(*) AS messages, count(*) FILTER (is_first) AS payloads,
    messages - payloads AS resends, resends / messages AS resend_share,
    count(*) FILTER (is_first AND is_old) AS seen_before
FROM copies GROUP BY batch
"""


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with conflicting payloads at the same ``updated_at``, requiring a tiebreaker."""
    return feed.find_version_conflicts(inputs.versions(spark, data_dir))


VERSION_CONFLICTS_SQL = f"""
WITH {sql.VERSIONS_CTE}
SELECT order_id, updated_at,
    count(DISTINCT (customer_id, card_id, zone, amount, status, order_ts)) AS payloads,
    count(*) AS messages,
    row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST) = 1 AS is_latest
FROM versions WHERE order_id IS NOT NULL GROUP BY order_id, updated_at QUALIFY payloads > 1
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders first received over a day after being placed, which restate reported days."""
    return feed.find_late_arrivals(inputs.versions(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
WITH {_ARRIVALS_CTE}
SELECT order_id, order_ts, first_batch,
    {sql.seconds("arrived_at")} - {sql.seconds("order_ts")} AS delay_seconds
FROM arrivals WHERE delay_seconds > 86400
"""


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of orders by hours of delay, to help set a reporting cutoff."""
    return feed.compute_arrival_completeness(inputs.versions(spark, data_dir))


ARRIVAL_COMPLETENESS_SQL = f"""
WITH {_ARRIVALS_CTE}, delays AS (
    SELECT CAST(floor((epoch_us(arrived_at) - epoch_us(order_ts)) / 36e8) AS BIGINT) AS delay_hours,
        cume_dist() OVER (ORDER BY delay_hours) AS share
    FROM arrivals WHERE delay_hours IS NOT NULL
)
SELECT delay_hours, count(*) AS orders, max(share) AS cumulative_share FROM delays GROUP BY ALL
"""


def safe_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the amounts and timestamps per batch that safe casts silently convert to null."""
    return feed.audit_conversions(inputs.messages(spark, data_dir))


SAFE_CAST_AUDIT_SQL = " UNION ALL ".join(
    f"""
SELECT batch, '{column}' AS column_name, count(*) - count({column}) AS missing,
    count({column}) - count({cast_fn(column)}) AS lost, count({cast_fn(column)}) AS converted
FROM order_messages GROUP BY batch"""
    for column, cast_fn in (
        ("amount", sql.money),
        ("order_ts", sql.instant),
        ("updated_at", sql.instant),
    )
)


def clock_skew_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per batch with clock skew, which can break version ordering."""
    return feed.audit_clock_skew(inputs.versions(spark, data_dir))


CLOCK_SKEW_AUDIT_SQL = f"""
WITH {sql.VERSIONS_CTE}, errors AS (
    SELECT batch, {sql.seconds("updated_at")} - {sql.seconds(sql.batch_time("batch"))} AS gain,
        {sql.seconds("order_ts")} - {sql.seconds("updated_at")} AS loss
    FROM versions
)
SELECT batch, count(*) AS messages,
    count(*) FILTER (gain > 0) AS ahead, greatest(max(gain), 0) AS max_seconds_ahead,
    count(*) FILTER (loss > 0) AS behind, greatest(max(loss), 0) AS max_seconds_behind
FROM errors GROUP BY batch
"""
