"""Incremental load scenarios, including recovery from interruptions and idempotent reruns."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import merge, revenue
from orderlake.operators.versions import to_versions
from orderlake.plans import incremental, layers, recovery, stale
from orderlake.queries import inputs, sql
from orderlake.schemas import MESSAGE_COLUMNS, ORDER_COLUMNS
from orderlake.sources.exports import read_export


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uncommitted batches, rerun the load to exercise idempotency, and return bronze."""
    sandbox = inputs.create_landed_sandbox(spark, data_dir)
    sandbox.lake.commits.replace(read_export(spark, data_dir, "batch_commits"))
    incremental.ingest(sandbox.lake, sandbox.landing, "first")
    incremental.ingest(sandbox.lake, sandbox.landing, "second")
    return sandbox.lake.bronze.read_or_empty().select(*MESSAGE_COLUMNS, "batch")


INCREMENTAL_INGEST_SQL = f"""
WITH {sql.LANDED_CTE} SELECT {sql.FIELDS}, batch FROM landed ANTI JOIN batch_commits USING (batch)
"""


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all messages into a restored silver table and return each order with its outcome."""
    lake = inputs.Sandbox(spark).lake
    lake.silver.replace(read_export(spark, data_dir, "stored_orders"))
    merged_df = recovery.merge_into_backup(
        lake, to_versions(inputs.messages(spark, data_dir))
    )
    return merged_df.select(*ORDER_COLUMNS, "batch", "outcome")


UPSERT_LATEST_SQL = f"""
WITH {sql.VERSIONS_CTE}, {sql.STORED_CTE}, candidates AS (
    SELECT *, true AS was_stored FROM stored UNION ALL SELECT *, false FROM versions
)
SELECT {sql.ORDER_FIELDS}, batch,
    CASE WHEN was_stored THEN 'kept'
        WHEN bool_or(was_stored) OVER (PARTITION BY order_id) THEN 'updated'
        ELSE 'inserted' END AS outcome
FROM candidates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {sql.NEWEST_FIRST}, was_stored DESC) = 1
"""


def incremental_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the uncommitted batches and return gold, recomputing only the affected dates."""
    sandbox = inputs.Sandbox(spark)
    lake = sandbox.lake
    committed_df, uncommitted_df = inputs.split_by_commit(
        spark, data_dir, inputs.messages(spark, data_dir)
    )
    layers.build_silver(lake, committed_df)
    layers.build_gold(lake, lake.silver.read())
    previous_gold_df = sandbox.keep(lake.gold.read())

    incremental.merge_into_silver(lake, to_versions(uncommitted_df))
    stale.refresh_stale_days(lake)
    return revenue.mark_restated(previous_gold_df, lake.gold.read())


INCREMENTAL_REVENUE_SQL = f"""
WITH {sql.GOLD_CTE}, {sql.COMMITTED_GOLD_CTE}
SELECT *, true AS restated FROM (FROM gold EXCEPT FROM old_gold)
UNION ALL SELECT *, false FROM (FROM gold INTERSECT FROM old_gold)
"""


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after two incremental runs; the second stops after its merge and restarts."""
    sandbox = inputs.Sandbox(spark)
    on_time_df, late_df = inputs.split_lines_by_commit(spark, data_dir)
    sandbox.land_and_load(on_time_df, "first")
    sandbox.land_and_load(late_df, "second", until="silver")
    sandbox.land_and_load(late_df.limit(0), "second")
    return sandbox.lake.silver.read_or_empty().select(*ORDER_COLUMNS, "batch")


INCREMENTAL_REFRESH_SQL = (
    f"WITH {sql.LANDED_SILVER_CTE} SELECT {sql.ORDER_FIELDS}, batch FROM silver"
)


def merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated, replayed and outdated orders in each batch."""
    return merge.count_batch_outcomes(inputs.versions(spark, data_dir))


MERGE_OUTCOMES_SQL = f"""
WITH {sql.VERSIONS_CTE}, offers AS (
    SELECT order_id, batch, coalesce(max(updated_at), '-infinity') AS offered
    FROM versions GROUP BY order_id, batch
), compared AS (
    SELECT offer.batch, offer.offered, max(earlier.offered) AS known
    FROM offers offer LEFT JOIN offers earlier
        ON earlier.order_id IS NOT DISTINCT FROM offer.order_id AND earlier.batch < offer.batch
    GROUP BY offer.order_id, offer.batch, offer.offered
)
SELECT batch, count(*) AS orders, count(*) FILTER (known IS NULL) AS inserted,
    count(*) FILTER (offered > known) AS updated, count(*) FILTER (offered = known) AS replayed,
    count(*) FILTER (offered < known) AS outdated
FROM compared GROUP BY batch
"""
