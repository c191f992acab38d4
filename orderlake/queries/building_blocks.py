"""Individual steps of the daily pipeline, each run in isolation on a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import convert, orders
from orderlake.operators import checks, feed, revenue, versions
from orderlake.plans import layers
from orderlake.queries import inputs, sql
from orderlake.schemas import MESSAGE_COLUMNS
from orderlake.sources.exports import get_exported_table, read_export
from orderlake.sources.lakehouse import Lakehouse
from orderlake.sources.tables import Table


def scan_landing_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all messages from the landing zone using the fixed schema."""
    return (
        inputs.create_landed_sandbox(spark, data_dir)
        .landing.read()
        .select(*MESSAGE_COLUMNS, "batch")
    )


SCAN_LANDING_JSON_SQL = f"WITH {sql.LANDED_CTE} SELECT {sql.FIELDS}, batch FROM landed"


def add_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's source file path, relative to the landing zone."""
    landed_df = inputs.create_landed_sandbox(
        spark, data_dir, original_files=True
    ).landing.read()
    return landed_df.select(
        "order_id", F.substring_index("source_file", "/", -2).alias("source_file")
    )


ADD_LINEAGE_SQL = f"""
WITH {sql.LANDED_CTE}
SELECT order_id, 'batch=' || batch || '/' || source_file AS source_file FROM landed
"""


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver table and read it back by name from a new Lakehouse instance."""
    lake = inputs.Sandbox(spark).lake
    lake.silver.replace(read_export(spark, data_dir, "stored_orders"))
    return Lakehouse(spark, lake.root).table("silver_orders").read()


SCAN_TABLE_SQL = f"WITH {sql.STORED_CTE} FROM stored"


def sink_overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze data to a table, overwrite its data and schema with silver, and read it back."""
    table = Table(spark, inputs.Sandbox(spark).path("orders"))
    table.replace(inputs.messages(spark, data_dir))
    table.replace(read_export(spark, data_dir, "stored_orders"))
    return table.read()


SINK_OVERWRITE_TABLE_SQL = SCAN_TABLE_SQL


def sink_table_from_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table of order counts and amounts by zone and status from a Spark SQL query."""
    lake = inputs.Sandbox(spark).lake
    lake.silver.replace(read_export(spark, data_dir, "stored_orders"))
    query = (
        "SELECT zone, status, count(*) AS orders, sum(amount) AS amount "
        "FROM silver_orders GROUP BY ALL"
    )
    return lake.store_query("status_mix", query).read()


SINK_TABLE_FROM_QUERY_SQL = f"""
SELECT zone, status, count(*) AS orders, {sql.total("sum(amount)")} AS amount
FROM stored_orders GROUP BY ALL
"""


def sink_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver and gold steps manually and return the row counts they log."""
    lake = inputs.Sandbox(spark).lake
    layers.build_silver(lake, inputs.messages(spark, data_dir))
    layers.build_gold(lake, lake.silver.read())
    return lake.run_log.read().select("run_id", "step", "row_count")


SINK_RUN_LOG_SQL = f"""
WITH {sql.GOLD_CTE}
SELECT 'manual' AS run_id, 'silver' AS step, count(*) AS row_count FROM current_orders
UNION ALL SELECT 'manual', 'gold', count(*) FROM gold
"""


def drop_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the restricted PII columns from the bronze messages."""
    return versions.drop_restricted(inputs.messages(spark, data_dir))


DROP_PII_SQL = f"""
SELECT * EXCLUDE (customer_email) REPLACE ({sql.utc("ingested_at")} AS ingested_at)
FROM order_messages
"""


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored orders whose status is exactly ``delivered``."""
    return revenue.filter_by_status(
        read_export(spark, data_dir, "stored_orders"), "delivered"
    )


FILTER_STATUS_SQL = f"WITH {sql.STORED_CTE} FROM stored WHERE status = 'delivered'"


def latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest batch ID."""
    return feed.get_latest_batch(inputs.messages(spark, data_dir))


LATEST_BATCH_SQL = "SELECT max(batch) AS batch FROM order_messages"


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the restored silver table, keeping the latest row per order."""
    stored_df = read_export(spark, data_dir, "stored_orders")
    return versions.get_latest_per_key(stored_df, ["order_id"], versions.VERSION_ORDER)


LATEST_PER_KEY_SQL = f"WITH {sql.STORED_CTE} FROM {sql.latest('stored')}"


def safe_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw amount alongside its parsed decimal value."""
    parsed_amount = convert.safe_decimal(F.col("amount")).alias("money")
    return inputs.messages(spark, data_dir).select("order_id", "amount", parsed_amount)


SAFE_DECIMAL_SQL = (
    f"SELECT order_id, amount, {sql.money('amount')} AS money FROM order_messages"
)


def safe_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw ``updated_at`` alongside its parsed timestamp."""
    parsed_ts = convert.safe_timestamp(F.col("updated_at")).alias("instant")
    return inputs.messages(spark, data_dir).select("order_id", "updated_at", parsed_ts)


SAFE_TIMESTAMP_SQL = f"""
SELECT order_id, updated_at, {sql.instant("updated_at")} AS instant FROM order_messages
"""


def order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's order timestamp and the booking date derived from it."""
    return inputs.versions(spark, data_dir).select(
        "order_id", "order_ts", orders.order_date()
    )


ORDER_DATE_SQL = f"""
WITH {sql.VERSIONS_CTE} SELECT order_id, order_ts, CAST(order_ts AS DATE) AS order_date FROM versions
"""


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicated order IDs in the restored silver table."""
    return checks.unique_key(
        read_export(spark, data_dir, "stored_orders"), ["order_id"]
    )


CHECK_UNIQUE_KEY_SQL = """
SELECT count(*) AS violations
FROM (SELECT order_id FROM stored_orders GROUP BY ALL HAVING count(*) > 1)
"""


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from bronze and run its data quality checks, all of which should pass."""
    bronze_df = get_exported_table(spark, data_dir, "order_messages").read_as_stored()
    return checks.run_silver_checks(versions.to_silver(bronze_df))
