"""Queries that replay the full history through each streaming job, restarting between chunks."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlake.queries import inputs, sql
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources.lakehouse import Lakehouse
from orderlake.sources.landing import LandingZone
from orderlake.streaming import alerts, orders
from orderlake.streaming.job import MAX_BYTES_PER_MICRO_BATCH, StreamJob
from orderlake.streaming.replay import replay


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[[DataFrame, Lakehouse], StreamJob],
) -> Lakehouse:
    """Replay all messages through a streaming job and return the new lakehouse it writes to."""
    lake = inputs.Sandbox(spark).lake
    replay(inputs.messages(spark, data_dir), lambda stream: job_factory(stream, lake))
    return lake


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing folders into live bronze in two runs and return the table.

    Every other folder lands first; the rest land while the stream is stopped.
    """
    sandbox = inputs.create_landed_sandbox(spark, data_dir, original_files=True)
    stream_source = LandingZone(spark, sandbox.path("watched"))
    folders = list(sandbox.landing.lines.folders().values())
    for folder_group in filter(None, (folders[1::2], folders[::2])):
        for folder in folder_group:
            sandbox.publish(
                folder, folder.replace(sandbox.landing.path, stream_source.path)
            )
        job = orders.ingest(
            stream_source.stream(MAX_BYTES_PER_MICRO_BATCH), sandbox.lake
        )
        job.catch_up(sandbox.path("checkpoint"))
    return sandbox.lake.live_bronze.read_or_empty().drop("portion")


def stream_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each order from a stream, handling out-of-order messages."""
    lake = _run_streaming_job(spark, data_dir, orders.current_orders)
    return lake.silver.read_or_empty().select(*ORDER_COLUMNS, "batch")


STREAM_CURRENT_ORDERS_SQL = f"""
WITH {sql.CURRENT_CTE} SELECT {sql.ORDER_FIELDS}, batch FROM current_orders
"""


def stream_live_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update gold as messages arrive, retracting revenue on refunds and day or zone changes."""
    return _run_streaming_job(spark, data_dir, orders.live_revenue).gold.read_or_empty()


STREAM_LIVE_REVENUE_SQL = f"WITH {sql.GOLD_CTE} FROM gold"


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, emitting each distinct message exactly once."""
    lake = _run_streaming_job(spark, data_dir, orders.drop_resends)
    return lake.live_messages.read_or_empty().drop("portion")


STREAM_DROP_RESENDS_SQL = f"SELECT DISTINCT {sql.FIELDS} FROM order_messages"


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on cards used by five or more customers within a ten-minute window."""
    return _run_streaming_job(
        spark, data_dir, alerts.shared_card_alerts
    ).card_alerts.read_or_empty()


STREAM_FRAUD_ALERTS_SQL = f"""
WITH {sql.VERSIONS_CTE}
SELECT card_id, {sql.WINDOW_START} AS window_start, count(DISTINCT customer_id) AS customers
FROM versions WHERE card_id IS NOT NULL AND order_ts IS NOT NULL
GROUP BY ALL HAVING customers >= 5
"""


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on customers who place five or more orders within a ten-minute window."""
    return _run_streaming_job(
        spark, data_dir, alerts.velocity_alerts
    ).velocity_alerts.read_or_empty()


STREAM_VELOCITY_ALERTS_SQL = f"""
WITH {sql.VERSIONS_CTE}
SELECT customer_id, {sql.WINDOW_START} AS window_start, count(DISTINCT order_id) AS orders,
    count(DISTINCT card_id) AS cards
FROM versions WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_ts IS NOT NULL
GROUP BY ALL HAVING orders >= 5
"""


def stream_zone_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the placed, delivered, cancelled and refunded orders in the stream by zone and hour."""
    return _run_streaming_job(
        spark, data_dir, alerts.zone_activity
    ).zone_activity.read_or_empty()


STREAM_ZONE_ACTIVITY_SQL = f"""
WITH {sql.VERSIONS_CTE}
SELECT zone, date_trunc('hour', updated_at) AS hour_start,
    count(DISTINCT order_id) FILTER (status = 'placed') AS placed,
    count(DISTINCT order_id) FILTER (status = 'delivered') AS delivered,
    count(DISTINCT order_id) FILTER (status = 'cancelled') AS cancelled,
    count(DISTINCT order_id) FILTER (status = 'refunded') AS refunded
FROM versions WHERE order_id IS NOT NULL AND updated_at IS NOT NULL
    AND status IN ('placed', 'delivered', 'cancelled', 'refunded')
GROUP BY ALL
"""


def stream_stuck_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on orders that were placed but not closed within 75 minutes."""
    job_factory = partial(alerts.stuck_orders, clock=lambda: inputs.STREAM_END)
    return _run_streaming_job(spark, data_dir, job_factory).stuck_orders.read_or_empty()


STREAM_STUCK_ORDERS_SQL = f"WITH {sql.VERSIONS_CTE} FROM {sql.stuck('versions')}"


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid messages per batch and alert when they exceed 10% of the batch."""
    lake = _run_streaming_job(spark, data_dir, alerts.quality_alerts)
    return lake.batch_quality.read_or_empty().drop("portion")


STREAM_QUALITY_ALERTS_SQL = f"""
WITH {sql.VERSIONS_CTE}
SELECT batch, count(*) AS messages, count(*) FILTER {sql.IS_BAD} AS bad_messages,
    10 * bad_messages > messages AS alert
FROM versions GROUP BY batch
"""
