"""The daily medallion pipeline from raw batches to revenue, end to end and layer by layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import checks, monitoring
from orderlake.operators.versions import current_orders
from orderlake.plans import layers
from orderlake.plans.intake import load_bronze
from orderlake.plans.refresh import refresh
from orderlake.queries import inputs, sql
from orderlake.sources.exports import get_exported_table, read_export


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run landed JSON through bronze, silver and the quality checks, and return gold revenue."""
    sandbox = inputs.create_landed_sandbox(spark, data_dir)
    return refresh(
        spark, sandbox.landing.path, sandbox.lake.root, retry=inputs.IMMEDIATE_RETRY
    ).gold.read()


MEDALLION_REFRESH_SQL = f"WITH {sql.LANDED_SILVER_CTE} FROM {sql.revenue('silver')}"


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final logged row counts after an interrupted run, its restart and a manual run."""
    sandbox = inputs.create_landed_sandbox(spark, data_dir)
    refresh_args = (spark, sandbox.landing.path, sandbox.lake.root)
    refresh(*refresh_args, "r1", retry=inputs.IMMEDIATE_RETRY, until="bronze")
    refresh(*refresh_args, "r1", retry=inputs.IMMEDIATE_RETRY)
    refresh(*refresh_args, retry=inputs.IMMEDIATE_RETRY)
    latest_entries_df = monitoring.get_latest_log_entries(sandbox.lake.run_log.read())
    return latest_entries_df.filter(F.col("step").isin("bronze", "silver")).select(
        "run_id", "step", "row_count", "logged_at", "note"
    )


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all messages, including malformed ones, into bronze with source file and ingest time."""
    sandbox = inputs.create_landed_sandbox(spark, data_dir, original_files=True)
    load_bronze(sandbox.lake, sandbox.landing)
    return sandbox.lake.bronze.read()


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table: the latest version of each order, typed and without the email."""
    lake = inputs.Sandbox(spark).lake
    layers.build_silver(lake, inputs.messages(spark, data_dir))
    return lake.silver.read()


SILVER_ORDERS_SQL = f"WITH {sql.CURRENT_CTE} FROM current_orders"


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table from the exported silver table without deduplicating it first."""
    lake = inputs.Sandbox(spark).lake
    layers.build_gold(lake, read_export(spark, data_dir, "stored_orders"))
    return lake.gold.read()


GOLD_DAILY_REVENUE_SQL = f"WITH {sql.STORED_CTE} FROM {sql.revenue('stored')}"


def silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver checks on a restored backup, and on bronze to simulate an incorrect input.

    The report is returned even if checks fail; ``checks.enforce_checks`` raises a single error
    covering all failures.
    """

    def check_table(table_name: str) -> DataFrame:
        df = get_exported_table(spark, data_dir, table_name).read_as_stored()
        return checks.run_silver_checks(df).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    return check_table("stored_orders").unionByName(check_table("order_messages"))


SILVER_CHECKS_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, check_name, violations = 0 AS passed, violations FROM (
    SELECT 'one_row_per_order_id' AS check_name, count(*) AS violations
    FROM (SELECT order_id FROM {table} GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'no_pii_column', count(*) FROM (DESCRIBE {table}) WHERE column_name = 'customer_email'
)""" for table in ("stored_orders", "order_messages"))


def gold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gold built from the restored silver table against the deduplicated orders."""
    deduplicated_df = current_orders(read_export(spark, data_dir, "stored_orders"))
    return checks.run_gold_checks(gold_daily_revenue(spark, data_dir), deduplicated_df)


GOLD_CHECKS_SQL = f"""
WITH {sql.STORED_CTE}, gold AS {sql.revenue("stored")}, due AS {sql.revenue(sql.latest("stored"))}
SELECT check_name, violations = 0 AS passed, violations FROM (
    SELECT 'one_row_per_day_and_zone' AS check_name, count(*) AS violations
    FROM (SELECT order_date, zone FROM gold GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'agrees_with_orders', count(DISTINCT (order_date, zone))
    FROM ((FROM gold EXCEPT FROM due) UNION ALL (FROM due EXCEPT FROM gold))
)
"""
