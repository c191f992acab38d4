"""Scenarios that execute consecutive daily runs and snapshot the tables between them."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.errors import QualityGateFailed
from orderlake.operators.quality import STAGE_LIMITS
from orderlake.plans import bookmark, recovery
from orderlake.plans.refresh import refresh
from orderlake.queries import inputs, sql
from orderlake.queries.maintenance import RESTORE_POINT
from orderlake.sources.exports import read_export
from orderlake.sources.lakehouse import Lakehouse

# Inclusive batch cutoffs: just before the day with bad data, and at the end of that day.
GATED_RUN_ENDS = ("20250322T235959Z", "20250323T235959Z")

ZONE_OVERVIEW_QUERY = """
SELECT zone, sum(messages) AS messages, sum(current_orders) AS current_orders,
    sum(delivered_orders) AS delivered_orders, CAST(sum(revenue) AS DECIMAL(20, 2)) AS revenue
FROM (
    SELECT zone, 1 AS messages, 0 AS current_orders, 0 AS delivered_orders, NULL AS revenue
    FROM bronze_orders
    UNION ALL SELECT zone, 0, 1, 0, NULL FROM silver_orders
    UNION ALL SELECT zone, 0, 0, orders, revenue FROM gold_daily_revenue
) GROUP BY zone
"""

_IS_COMMITTED = "batch IN (SELECT batch FROM batch_commits)"


def _latest_orders_sql(batch_filter: str) -> str:
    return sql.latest(sql.converted(f"(FROM landed WHERE {batch_filter})"))


def _count_literals(**counts: int) -> list[Column]:
    return [F.lit(value).cast("bigint").alias(name) for name, value in counts.items()]


def gated_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold and the quality gate result for three incremental runs; run 2 has bad data."""
    sandbox = inputs.Sandbox(spark)
    lines_df = read_export(spark, data_dir, "landing_lines")
    arrival_run_no = 1 + sum(
        (F.col("batch") > cutoff).cast("int") for cutoff in GATED_RUN_ENDS
    )
    snapshots = []
    for run_no in (1, 2, 3):
        run_id, passed = f"run {run_no}", True
        try:
            new_lines_df = lines_df.filter(arrival_run_no == run_no)
            sandbox.land_and_load(new_lines_df, run_id, max_bad_pct=STAGE_LIMITS["dev"])
        except QualityGateFailed:
            passed = False
        run_log_df = sandbox.lake.run_log.read().filter(F.col("run_id") == run_id)
        row_counts = dict(run_log_df.select("step", "row_count").collect())
        snapshot_df = sandbox.lake.gold.read_or_empty().select(
            F.lit(run_no).alias("run_no"),
            "*",
            *_count_literals(
                checked_orders=row_counts.get("gate", 0),
                bad_orders=row_counts.get("bad_orders", 0),
            ),
            F.lit(passed).alias("passed"),
            *_count_literals(
                pending_batches=len(
                    bookmark.pending_batches(sandbox.lake, sandbox.landing)
                )
            ),
        )
        snapshots.append(sandbox.keep(snapshot_df))
    return reduce(DataFrame.union, snapshots)


def _gated_run_sql(run_no: int, landed_filter: str) -> str:
    pending_filter = f"{landed_filter} AND batch NOT IN (FROM bookmark{run_no - 1})"
    valid_orders_sql = f"(FROM {_latest_orders_sql(f'batch IN (FROM bookmark{run_no})')} WHERE NOT {sql.IS_BAD})"
    return f"""verdict{run_no} AS (
    SELECT count(*) AS checked_orders, count(*) FILTER {sql.IS_BAD} AS bad_orders,
        5 * bad_orders <= checked_orders AS passed,
        if(passed, 0, (SELECT count(DISTINCT batch) FROM landing_lines WHERE {pending_filter}))
            AS pending_batches
    FROM {_latest_orders_sql(pending_filter)}
), bookmark{run_no} AS (
    FROM bookmark{run_no - 1}
    UNION SELECT batch FROM landing_lines WHERE {landed_filter} AND (SELECT passed FROM verdict{run_no})
), run{run_no} AS (
    SELECT {run_no} AS run_no, * FROM {sql.revenue(valid_orders_sql)}, verdict{run_no}
)"""


GATED_INCREMENT_SQL = f"""
WITH {sql.LANDED_CTE}, bookmark0 AS (SELECT batch FROM landing_lines LIMIT 0),
{_gated_run_sql(1, "batch <= '20250322T235959Z'")},
{_gated_run_sql(2, "batch <= '20250323T235959Z'")},
{_gated_run_sql(3, "true")}
FROM run1 UNION ALL FROM run2 UNION ALL FROM run3
"""


def restore_and_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot gold after a restore to an earlier batch, and after the next run catches up."""
    sandbox = inputs.Sandbox(spark)
    lake = sandbox.lake

    def take_snapshot(phase: str) -> DataFrame:
        count_columns = _count_literals(
            silver_rows=lake.silver.read().count(),
            bookmarked_batches=len(bookmark.get_committed_batches(lake)),
        )
        return sandbox.keep(
            lake.gold.read().select(F.lit(phase).alias("phase"), "*", *count_columns)
        )

    on_time_df, late_df = inputs.split_lines_by_commit(spark, data_dir)
    sandbox.land_and_load(on_time_df, "first")
    sandbox.land_and_load(late_df, "second")
    recovery.restore(lake, lake.bronze.read_or_empty(), RESTORE_POINT, "restore")
    restored_df = take_snapshot("restored")
    sandbox.land_and_load(late_df.limit(0), "resume")
    return restored_df.union(take_snapshot("resumed"))


RESTORE_AND_RESUME_SQL = f"WITH {sql.LANDED_CTE}" + " UNION ALL ".join(
    f"""
SELECT '{phase}' AS phase, *, (SELECT count(*) FROM {_latest_orders_sql(batch_filter)}) AS silver_rows,
    (SELECT count(DISTINCT batch) FROM landing_lines WHERE {batch_filter}) AS bookmarked_batches
FROM {sql.revenue(_latest_orders_sql(batch_filter))}"""
    for phase, batch_filter in (
        ("restored", "batch <= '20250322T235959Z'"),
        ("resumed", "true"),
    )
)


def daily_fraud_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the fraud signals table after a full refresh and a subsequent incremental run."""
    sandbox = inputs.Sandbox(spark)

    def take_snapshot(run_no: int) -> DataFrame:
        return sandbox.keep(
            sandbox.lake.fraud_signals.read().select(F.lit(run_no).alias("run_no"), "*")
        )

    on_time_df, late_df = inputs.split_lines_by_commit(spark, data_dir)
    sandbox.land_and_load(on_time_df, "first", refresh, signals=True)
    full_refresh_df = take_snapshot(1)
    sandbox.land_and_load(late_df, "second", signals=True)
    return full_refresh_df.union(take_snapshot(2))


DAILY_FRAUD_SIGNALS_SQL = f"""
WITH {sql.LANDED_CTE}
SELECT 1 AS run_no, * FROM {sql.signals(_latest_orders_sql(_IS_COMMITTED))}
UNION ALL SELECT 2, * FROM {sql.signals(_latest_orders_sql("true"))}
"""


def serve_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a user-defined table from SQL after each of two runs and read it back by name."""
    sandbox = inputs.Sandbox(spark)
    snapshots = []
    for run_id, lines_df in zip(
        ("r1", "r2"), inputs.split_lines_by_commit(spark, data_dir), strict=True
    ):
        sandbox.land_and_load(lines_df, run_id, refresh)
        Lakehouse(spark, sandbox.lake.root).store_query(
            "zone_overview", ZONE_OVERVIEW_QUERY
        )
        overview_df = Lakehouse(spark, sandbox.lake.root).sql(
            "SELECT * FROM zone_overview"
        )
        snapshots.append(
            sandbox.keep(overview_df.select(F.lit(run_id).alias("run_id"), "*"))
        )
    return reduce(DataFrame.union, snapshots)


SERVE_NAMED_TABLES_SQL = f"WITH {sql.LANDED_CTE}" + " UNION ALL ".join(f"""
SELECT '{run_id}' AS run_id, zones.zone, messages, count(batch) AS current_orders,
    count(*) FILTER (status = 'delivered') AS delivered_orders,
    {sql.total("sum(amount) FILTER (status = 'delivered')")} AS revenue
FROM (SELECT zone, count(*) AS messages FROM landed WHERE {batch_filter} GROUP BY zone) zones
    LEFT JOIN {_latest_orders_sql(batch_filter)} silver ON zones.zone IS NOT DISTINCT FROM silver.zone
GROUP BY ALL""" for run_id, batch_filter in (("r1", _IS_COMMITTED), ("r2", "true")))
