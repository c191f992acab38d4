"""Revenue reports computed directly from bronze, deduplicated by order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import restatements, revenue
from orderlake.queries import inputs, sql

REPORT_PERIOD = (date(2025, 3, 1), date(2025, 3, 31))
REPORTING_TIME_ZONE = "Europe/Berlin"

_SUM_EXPRS = f"""CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders,
    {sql.total("sum(revenue)")} AS revenue"""


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered order counts and revenue by UTC day and zone."""
    return revenue.daily_revenue(inputs.current(spark, data_dir))


DAILY_REVENUE_SQL = f"WITH {sql.GOLD_CTE} FROM gold"


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue sorted by day and zone, with row numbers."""
    return revenue.revenue_report(daily_revenue(spark, data_dir))


REVENUE_REPORT_SQL = f"""
WITH {sql.GOLD_CTE}
SELECT row_number() OVER (ORDER BY order_date NULLS FIRST, zone NULLS FIRST) AS row_no, *
FROM gold ORDER BY row_no
"""


def revenue_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the report period's revenue by day, by zone and in total."""
    gold = daily_revenue(spark, data_dir)
    return revenue.sum_revenue_by_dimension(
        revenue.filter_by_period(gold, *REPORT_PERIOD)
    )


REVENUE_BY_DIMENSION_SQL = f"""
WITH {sql.GOLD_CTE}, period AS (FROM gold WHERE order_date BETWEEN '2025-03-01' AND '2025-03-31')
SELECT 'day' AS level, order_date, NULL AS zone, {_SUM_EXPRS} FROM period GROUP BY order_date
UNION ALL SELECT 'zone', NULL, zone, {_SUM_EXPRS} FROM period GROUP BY zone
UNION ALL SELECT 'total', NULL, NULL, {_SUM_EXPRS} FROM period
"""


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a revenue cube over day and zone; ``level`` distinguishes subtotals from null keys."""
    return revenue.build_revenue_cube(daily_revenue(spark, data_dir))


REVENUE_CUBE_SQL = f"""
WITH {sql.GOLD_CTE}
SELECT CAST(grouping(order_date, zone) AS INTEGER) AS level, order_date, zone, {_SUM_EXPRS}
FROM gold GROUP BY CUBE (order_date, zone) HAVING count(*) > 0
"""


def local_day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by calendar day in the reporting time zone."""
    return revenue.compute_local_day_revenue(
        inputs.current(spark, data_dir), REPORTING_TIME_ZONE
    )


LOCAL_DAY_REVENUE_SQL = f"""
WITH {sql.CURRENT_CTE}, delivered AS (
    SELECT *, CAST(order_ts AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Berlin' AS DATE) AS local_date
    FROM current_orders WHERE status = 'delivered'
)
SELECT local_date, zone, count(*) AS orders, {sql.total("sum(amount)")} AS revenue,
    count(*) FILTER (local_date <> CAST(order_ts AS DATE)) AS shifted_orders
FROM delivered GROUP BY ALL
"""


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day, month-to-date and week-ago revenue for each day and zone."""
    return revenue.compute_revenue_trend(daily_revenue(spark, data_dir))


REVENUE_TREND_SQL = f"""
WITH {sql.GOLD_CTE}, pairs AS (
    SELECT today.*, past.revenue AS past_revenue, today.order_date - past.order_date AS age
    FROM gold today JOIN gold past
        ON past.zone IS NOT DISTINCT FROM today.zone AND past.order_date <= today.order_date
)
SELECT order_date, zone, orders, revenue,
    {sql.total("sum(past_revenue) FILTER (age < 7)")} AS revenue_7d,
    {sql.total("sum(past_revenue) FILTER (age < day(order_date))")} AS revenue_mtd,
    max(past_revenue) FILTER (age = 7) AS revenue_week_ago
FROM pairs GROUP BY order_date, zone, orders, revenue
"""


def misspelled_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue reported under each misspelled zone, with its canonical spelling."""
    return revenue.find_misspelled_zones(daily_revenue(spark, data_dir))


MISSPELLED_ZONES_SQL = f"""
WITH {sql.GOLD_CTE}, zones AS (SELECT zone, {_SUM_EXPRS} FROM gold GROUP BY zone)
SELECT zone, first_value(zone) OVER alike AS usual_zone, orders, revenue FROM zones
WINDOW alike AS (PARTITION BY nfc_normalize(lower(trim(zone, ' '))) ORDER BY orders DESC, zone)
QUALIFY zone <> usual_zone
"""


def refund_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue from delivered orders that were later refunded, by booking day and zone."""
    return restatements.compute_refund_restatements(inputs.versions(spark, data_dir))


REFUND_RESTATEMENTS_SQL = f"""
WITH {sql.CURRENT_CTE}, reversed AS (
    FROM versions WHERE status = 'delivered'
        AND order_id IN (SELECT order_id FROM current_orders WHERE status = 'refunded')
)
SELECT * RENAME (revenue AS refunded_revenue) FROM {sql.revenue(sql.latest("reversed"))}
"""


def revenue_restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each batch restated daily revenue through late orders, refunds and updates."""
    return restatements.build_restatement_history(inputs.versions(spark, data_dir))


REVENUE_RESTATEMENT_HISTORY_SQL = f"""
WITH {sql.VERSIONS_CTE}, steps AS (
    SELECT batch AS cut, row_number() OVER (ORDER BY batch) AS step FROM versions GROUP BY batch
), states AS (
    SELECT step, CAST(order_ts AS DATE) AS order_date, count(*) AS orders,
        coalesce(sum(amount), 0) AS revenue
    FROM (
        FROM steps JOIN versions ON batch <= cut
        QUALIFY row_number() OVER (PARTITION BY step, order_id ORDER BY {sql.NEWEST_FIRST}) = 1
    ) WHERE status = 'delivered' GROUP BY ALL
), paired AS (
    SELECT step, order_date, orders, revenue, 0 AS old_orders, 0 AS old_revenue FROM states
    UNION ALL SELECT step + 1, order_date, 0, 0, orders, revenue FROM states
)
SELECT cut AS batch, order_date, CAST(sum(orders) AS BIGINT) AS orders,
    {sql.total("sum(revenue)")} AS revenue,
    CAST(sum(orders - old_orders) AS BIGINT) AS orders_change,
    {sql.total("sum(revenue - old_revenue)")} AS revenue_change
FROM paired JOIN steps USING (step) GROUP BY cut, order_date
HAVING orders_change <> 0 OR revenue_change <> 0
"""


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each day's ``delivered`` messages by why they do or do not count towards revenue."""
    return restatements.reconcile_revenue(inputs.versions(spark, data_dir))


REVENUE_RECONCILIATION_SQL = f"""
WITH {sql.VERSIONS_CTE}, ranked AS (
    SELECT *, row_number() OVER newest AS place, first_value(status) OVER newest AS final_status
    FROM versions WINDOW newest AS (PARTITION BY order_id ORDER BY {sql.NEWEST_FIRST})
)
SELECT CAST(order_ts AS DATE) AS order_date,
    CASE WHEN place = 1 THEN 'counted' WHEN final_status = 'delivered' THEN 'repeat'
        WHEN final_status = 'refunded' THEN 'refunded' ELSE 'superseded' END AS bucket,
    count(*) AS messages, {sql.total("sum(amount)")} AS amount
FROM ranked WHERE status = 'delivered' GROUP BY ALL
"""
