"""Maintenance scenarios for restoring, backfilling, auditing and compacting tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import merge
from orderlake.operators.versions import current_orders
from orderlake.plans import compaction, layers, recovery
from orderlake.queries import inputs, sql
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources.exports import read_export
from orderlake.sources.lakehouse import Lakehouse

RESTORE_POINT = "20250322T235959Z"
BACKFILL_PERIOD = (date(2025, 3, 1), date(2025, 3, 21))


def restore_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from bronze as of the restore point, and return silver."""
    lake = inputs.Sandbox(spark).lake
    recovery.restore(lake, inputs.messages(spark, data_dir), RESTORE_POINT)
    return lake.silver.read().select(*ORDER_COLUMNS, "batch")


RESTORE_AS_OF_SQL = f"""
WITH {sql.VERSIONS_CTE}, until_then AS (FROM versions WHERE batch <= '20250322T235959Z')
SELECT {sql.ORDER_FIELDS}, batch FROM {sql.latest("until_then")}
"""


def backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a date range in gold to include missed batches, and return the changes."""
    lake = inputs.Sandbox(spark).lake
    committed, _ = inputs.split_by_commit(
        spark, data_dir, inputs.versions(spark, data_dir)
    )
    layers.build_gold(lake, current_orders(committed))
    return recovery.backfill(lake, inputs.current(spark, data_dir), *BACKFILL_PERIOD)


BACKFILL_RANGE_SQL = f"""
WITH {sql.GOLD_CTE}, {sql.COMMITTED_GOLD_CTE}, compared AS (
    SELECT coalesce(was.order_date, gold.order_date) AS order_date,
        coalesce(was.zone, gold.zone) AS zone,
        CASE WHEN was.orders IS NULL THEN 'added' WHEN gold.orders IS NULL THEN 'removed'
            ELSE 'changed' END AS outcome,
        was.orders AS old_orders, was.revenue AS old_revenue,
        gold.orders AS new_orders, gold.revenue AS new_revenue
    FROM old_gold was FULL JOIN gold
        ON was.order_date = gold.order_date AND was.zone IS NOT DISTINCT FROM gold.zone
)
FROM compared WHERE order_date BETWEEN '2025-03-01' AND '2025-03-21'
    AND (old_orders IS DISTINCT FROM new_orders OR old_revenue IS DISTINCT FROM new_revenue)
"""


def silver_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, extra, duplicate and mismatched orders in a restored silver table."""
    stored = read_export(spark, data_dir, "stored_orders")
    return merge.audit_silver_drift(stored, inputs.versions(spark, data_dir))


_COLUMN_DIFF_EXPRS = ", ".join(
    f"if(kept.{name} IS DISTINCT FROM rebuilt.{name}, '{name}', NULL)"
    for name in (
        "amount",
        "card_id",
        "customer_id",
        "order_ts",
        "status",
        "updated_at",
        "zone",
    )
)
SILVER_DRIFT_AUDIT_SQL = f"""
WITH {sql.CURRENT_CTE}, {sql.STORED_CTE}, kept AS (
    SELECT DISTINCT ON (order_id) *, count(*) OVER (PARTITION BY order_id) AS copies FROM stored
)
SELECT coalesce(kept.order_id, rebuilt.order_id) AS order_id,
    CASE WHEN copies > 1 THEN 'repeated' WHEN rebuilt.batch IS NULL THEN 'only_stored'
        WHEN copies IS NULL THEN 'only_rebuilt' ELSE 'different' END AS finding,
    if(finding = 'different', concat_ws(',', {_COLUMN_DIFF_EXPRS}), NULL) AS differing,
    coalesce(copies, 0) AS stored_rows
FROM kept FULL JOIN current_orders rebuilt ON kept.order_id IS NOT DISTINCT FROM rebuilt.order_id
WHERE differing IS DISTINCT FROM ''
"""


def _create_lake_with_small_files(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse and load bronze in two appends, each adding files to every batch."""
    lake = inputs.Sandbox(spark).lake
    messages = inputs.messages(spark, data_dir)
    in_first_load = F.hash(*messages.columns) < 0
    lake.bronze.append(messages.filter(in_first_load))
    lake.bronze.append(messages.filter(~in_first_load))
    return lake


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze's small files into fewer, sorted files and return the table."""
    lake = _create_lake_with_small_files(spark, data_dir)
    compaction.compact(lake.bronze, lake.compaction_log)
    return lake.bronze.read()


COMPACT_TABLE_SQL = f"""
SELECT * REPLACE ({sql.utc("ingested_at")} AS ingested_at) FROM order_messages
"""


def compaction_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure files, bytes and runtime of daily jobs and a lookup, before and after compaction."""
    lake = _create_lake_with_small_files(spark, data_dir)
    # Picking the ID with the smallest hash is deterministic and independent of the sort order.
    order_ids = lake.bronze.read().select("order_id").dropna()
    sample_id = (
        order_ids.agg(F.min_by("order_id", F.xxhash64("order_id"))).first()[0] or ""
    )

    def run_benchmark(layout: str) -> DataFrame:
        metrics = compaction.benchmark_jobs(lake.bronze, sample_id)
        return metrics.select(
            "job", F.lit(layout).alias("layout"), "files", "bytes", "seconds"
        )

    before = run_benchmark("before")
    compaction.compact(lake.bronze, lake.compaction_log)
    return before.union(run_benchmark("after"))
