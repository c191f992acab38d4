"""Data quality queries that quarantine invalid orders and block publishing above a threshold."""

import logging

from pyspark.sql import DataFrame, SparkSession

from orderlake.errors import QualityGateFailed
from orderlake.operators import quality
from orderlake.plans import layers
from orderlake.plans.refresh import refresh
from orderlake.queries import inputs, sql
from orderlake.schemas import ORDER_COLUMNS

logger = logging.getLogger(__name__)


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the quarantine table of invalid current orders with all failure reasons."""
    lake = inputs.Sandbox(spark).lake
    layers.build_silver(lake, inputs.messages(spark, data_dir))
    layers.build_quarantine(lake)
    return lake.quarantine.read().select(*ORDER_COLUMNS, "batch", "reasons")


QUARANTINE_ROWS_SQL = f"""
WITH {sql.CURRENT_CTE}
SELECT {sql.ORDER_FIELDS}, batch, concat_ws(',',
    if(amount IS NULL, 'amount_null', NULL),
    if(amount < 0, 'amount_negative', NULL),
    if(status IN ('placed', 'delivered', 'cancelled', 'refunded'), NULL, 'status_unknown'),
    if(customer_id IS NULL, 'customer_missing', NULL),
    if(order_id IS NULL, 'order_id_missing', NULL),
    if(order_ts IS NULL, 'order_ts_invalid', NULL),
    if(updated_at IS NULL, 'updated_at_invalid', NULL)) AS reasons
FROM current_orders WHERE {sql.IS_BAD}
"""


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the percentage of invalid orders is within each release stage's limit.

    The report is returned even if a stage fails; ``quality.enforce_stage_limit`` raises the error.
    """
    return quality.build_gate_report(inputs.current(spark, data_dir))


QUALITY_GATE_SQL = f"""
WITH {sql.CURRENT_CTE}
SELECT stage, max_bad_pct, (SELECT count(*) FROM current_orders) AS orders,
    (SELECT count(*) FROM current_orders WHERE {sql.IS_BAD}) AS bad_orders,
    (SELECT 100 * avg(CAST({sql.IS_BAD} AS INTEGER)) FROM current_orders) AS bad_pct,
    (SELECT 100 * count(*) FILTER {sql.IS_BAD} <= max_bad_pct * count(*)
        FROM current_orders) AS passed
FROM (VALUES ('dev', 20), ('test', 5), ('prod', 1)) stages(stage, max_bad_pct)
"""


def gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a gated daily refresh and return revenue from valid orders, empty if the gate fails."""
    sandbox = inputs.create_landed_sandbox(spark, data_dir)
    refresh_args = (spark, sandbox.landing.path, sandbox.lake.root)
    try:
        refresh(
            *refresh_args,
            max_bad_pct=quality.STAGE_LIMITS["dev"],
            retry=inputs.IMMEDIATE_RETRY,
        )
    except QualityGateFailed as exc:
        logger.warning("nothing was published: %s", exc)
    return sandbox.lake.gold.read_or_empty()


GATED_REFRESH_SQL = f"""
WITH {sql.LANDED_SILVER_CTE}, valid AS (FROM silver WHERE NOT {sql.IS_BAD})
FROM {sql.revenue("valid")}
WHERE (SELECT 100 * count(*) FILTER {sql.IS_BAD} <= 20 * count(*) FROM silver)
"""
