"""Operational monitoring reports for the load pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import monitoring
from orderlake.queries import inputs, sql
from orderlake.sources.exports import read_export

_RUN_LOG_CTE = f"log AS (SELECT DISTINCT * REPLACE ({sql.utc('logged_at')} AS logged_at) FROM run_log)"


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in bronze, silver and gold to show how many each layer retains."""
    return monitoring.layer_row_counts(inputs.versions(spark, data_dir))


LAYER_ROW_COUNTS_SQL = f"""
WITH {sql.GOLD_CTE}
SELECT 'bronze' AS layer, count(*) AS row_count FROM order_messages
UNION ALL SELECT 'silver', count(*) FROM current_orders
UNION ALL SELECT 'gold', count(*) FROM gold
"""


def batch_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List known batches with their size, commit status and time gaps, to detect missed runs."""
    commits = read_export(spark, data_dir, "batch_commits")
    return monitoring.build_batch_inventory(inputs.messages(spark, data_dir), commits)


BATCH_INVENTORY_SQL = f"""
WITH known AS (SELECT batch FROM order_messages UNION SELECT batch FROM batch_commits), sized AS (
    SELECT batch, {sql.batch_time("batch")} AS batch_time, count(source_file) AS messages,
        count(DISTINCT source_file) AS files
    FROM known LEFT JOIN order_messages USING (batch) GROUP BY batch
)
SELECT *, batch IN (SELECT batch FROM batch_commits) AS committed,
    batch IS NOT DISTINCT FROM (SELECT max(batch) FROM order_messages) AS is_latest,
    date_diff('second', lag(batch_time) OVER (ORDER BY batch), batch_time) AS gap_seconds
FROM sized
"""


def run_log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful steps whose row count is zero or less than half that of the previous run."""
    return monitoring.find_run_anomalies(read_export(spark, data_dir, "run_log"))


RUN_LOG_ANOMALIES_SQL = f"""
WITH {_RUN_LOG_CTE}, final AS (
    FROM log QUALIFY row_number() OVER (
        PARTITION BY run_id, step ORDER BY logged_at DESC, row_count DESC) = 1
)
SELECT run_id, step, logged_at, row_count,
    lag(row_count) OVER (PARTITION BY step ORDER BY logged_at, run_id) AS previous_count,
    if(row_count = 0, 'zero_rows', 'sharp_drop') AS reason
FROM final QUALIFY row_count = 0 OR 2 * row_count < previous_count
"""


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's final row counts and retries, and whether it reached silver."""
    return monitoring.summarize_runs(read_export(spark, data_dir, "run_log"))


RUN_LOG_SUMMARY_SQL = f"""
WITH {_RUN_LOG_CTE}
SELECT run_id, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
    last(row_count ORDER BY logged_at, row_count) FILTER (step = 'bronze') AS bronze_rows,
    last(row_count ORDER BY logged_at, row_count) FILTER (step = 'silver') AS silver_rows,
    count(*) - count(DISTINCT step) AS retries,
    bool_or(step = 'bronze') AND bool_or(step = 'silver') AS complete
FROM log GROUP BY run_id
"""


def freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each zone and load step as stale if its latest row is more than a day old."""

    def check_freshness(dimension: str, df: DataFrame, timestamp_col: str) -> DataFrame:
        freshness = monitoring.compute_freshness(
            df, [dimension], timestamp_col, inputs.AS_OF
        )
        return freshness.select(
            F.lit(dimension).alias("kind"),
            F.col(dimension).alias("name"),
            "newest",
            "stale",
        )

    zone_freshness = check_freshness(
        "zone", inputs.current(spark, data_dir), "updated_at"
    )
    return zone_freshness.unionByName(
        check_freshness("step", read_export(spark, data_dir, "run_log"), "logged_at")
    )


FRESHNESS_CHECK_SQL = f"""
WITH {sql.CURRENT_CTE}, {_RUN_LOG_CTE}, seen AS (
    SELECT 'zone' AS kind, zone AS name, updated_at AS instant FROM current_orders
    UNION ALL SELECT 'step', step, logged_at FROM log
)
SELECT kind, name, max(instant) FILTER (instant <= '2025-04-07 12:00:00') AS newest,
    coalesce(newest < '2025-04-06 12:00:00', true) AS stale
FROM seen GROUP BY kind, name
"""
