"""Reports on the order lifecycle, from placed to closed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import lifecycle
from orderlake.plans import layers
from orderlake.queries import inputs, sql
from orderlake.sources.scratch import materialize

QUARTER_END = datetime(2025, 4, 1, tzinfo=UTC)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order history table (SCD Type 2) for point-in-time queries."""
    lake = inputs.Sandbox(spark).lake
    layers.build_history(lake, inputs.messages(spark, data_dir))
    return lake.history.read()


ORDER_HISTORY_SQL = f"""
WITH {sql.VERSIONS_CTE}, chosen AS (
    FROM versions WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY {sql.NEWEST_FIRST}) = 1
)
SELECT order_id, row_number() OVER life AS version_no, updated_at AS valid_from,
    lead(updated_at) OVER life AS valid_to, status, zone, amount, order_ts
FROM chosen WINDOW life AS (PARTITION BY order_id ORDER BY updated_at)
"""


def orders_at_quarter_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's version as of quarter end, accounting for late-arriving messages."""
    return lifecycle.get_versions_as_of(order_history(spark, data_dir), QUARTER_END)


ORDERS_AT_QUARTER_END_SQL = f"""
FROM ({ORDER_HISTORY_SQL}) WHERE valid_from <= '2025-04-01'
QUALIFY version_no = max(version_no) OVER (PARTITION BY order_id)
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and duration of each type of status transition."""
    return lifecycle.summarize_status_transitions(inputs.versions(spark, data_dir))


STATUS_TRANSITIONS_SQL = f"""
WITH {sql.VERSIONS_CTE}, steps AS (
    SELECT row_number() OVER life AS place, lag(status) OVER life AS from_status,
        status AS to_status,
        {sql.seconds("updated_at")} - {sql.seconds("lag(updated_at) OVER life")} AS duration
    FROM versions WHERE order_id IS NOT NULL
    WINDOW life AS (PARTITION BY order_id ORDER BY {sql.OLDEST_FIRST})
)
SELECT from_status, to_status, count(*) AS moves, avg(duration) AS avg_seconds,
    max(duration) AS max_seconds
FROM steps WHERE place > 1 AND from_status IS DISTINCT FROM to_status GROUP BY ALL
"""


def fulfilment_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time from order placement to first delivery per zone."""
    durations_df = lifecycle.compute_delivery_durations(
        inputs.versions(spark, data_dir)
    )
    return lifecycle.summarize_fulfilment_time(materialize(durations_df))


FULFILMENT_TIME_SQL = f"""
WITH {sql.CURRENT_CTE}, durations AS (
    SELECT order_id, {sql.seconds("min(updated_at) FILTER (status = 'delivered')")}
        - {sql.seconds("min(order_ts)")} AS duration
    FROM versions GROUP BY order_id
)
SELECT zone, count(*) AS orders, avg(duration) AS avg_seconds,
    median(duration) AS median_seconds, max(duration) AS max_seconds
FROM current_orders JOIN durations USING (order_id) WHERE duration IS NOT NULL GROUP BY zone
"""


def stale_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders more than a day old that still have status ``placed``."""
    return lifecycle.find_stale_open_orders(
        inputs.current(spark, data_dir), inputs.AS_OF
    )


STALE_OPEN_ORDERS_SQL = f"""
WITH {sql.CURRENT_CTE}
SELECT order_id, customer_id, zone, amount, order_ts,
    {sql.seconds("TIMESTAMP '2025-04-07 12:00:00'")} - {sql.seconds("order_ts")} AS age_seconds
FROM current_orders WHERE status = 'placed' AND age_seconds > 86400
"""


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly backlog of open orders per zone."""
    return lifecycle.compute_open_order_backlog(inputs.versions(spark, data_dir))


OPEN_ORDER_BACKLOG_SQL = f"""
WITH {sql.CURRENT_CTE}, opened AS (
    FROM current_orders WHERE order_id IS NOT NULL AND order_ts IS NOT NULL
), closings AS (
    SELECT order_id, min(updated_at) AS closed_at FROM versions
    WHERE status IN ('delivered', 'cancelled', 'refunded') AND updated_at IS NOT NULL GROUP BY ALL
), hourly AS (
    SELECT zone, date_trunc('hour', instant) AS hour_start,
        count(*) FILTER (opens) AS opened, count(*) FILTER (NOT opens) AS closed
    FROM (
        SELECT zone, order_ts AS instant, true AS opens FROM opened
        UNION ALL
        SELECT zone, greatest(order_ts, closed_at), false FROM opened JOIN closings USING (order_id)
    ) GROUP BY ALL
)
SELECT *,
    CAST(sum(opened - closed) OVER (PARTITION BY zone ORDER BY hour_start) AS BIGINT) AS open_at_end
FROM hourly
"""
