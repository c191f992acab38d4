"""Recovery jobs: point-in-time restore, merging changes into a backup, and backfills."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import null_safe_join
from orderlake.operators.merge import upsert_with_outcome
from orderlake.operators.revenue import (
    GOLD_KEY,
    daily_revenue,
    diff_gold,
    filter_by_period,
)
from orderlake.plans.bookmark import filter_published_messages, get_version_order
from orderlake.plans.layers import (
    build_fraud_signals,
    build_gold,
    build_quarantine,
    build_silver,
)
from orderlake.sources.lakehouse import MANUAL_RUN, Lakehouse
from orderlake.sources.scratch import materialize


def restore(
    lake: Lakehouse, bronze_df: DataFrame, last_batch: str, run_id: str = MANUAL_RUN
) -> None:
    """Rebuild silver and gold as of ``last_batch`` without modifying bronze.

    Later batches are first removed from the bookmark, so the next incremental run reloads them
    from whatever the landing zone holds at that time. Unpublished batches are excluded.
    """
    batch_filter = F.col("batch") <= last_batch
    if lake.commits.exists():
        lake.commits.replace(materialize(lake.commits.read().filter(batch_filter)))
    build_silver(
        lake, filter_published_messages(lake, bronze_df).filter(batch_filter), run_id
    )
    _republish(lake, run_id)


def merge_into_backup(
    lake: Lakehouse, changes_df: DataFrame, run_id: str = MANUAL_RUN
) -> DataFrame:
    """Upsert typed order versions into a backup of silver, and rebuild gold if it exists.

    A backup may have duplicate orders in any partition, so the whole table is merged. Returns the
    merged orders with an ``outcome`` column computed in the same shuffle.
    """
    merged_df = materialize(
        upsert_with_outcome(lake.silver.read(), changes_df, get_version_order(lake))
    )
    lake.log(
        run_id,
        "silver",
        lake.silver.replace(merged_df.drop("outcome")),
        "merged into a backup",
    )
    if lake.gold.exists():
        _republish(lake, run_id)
    return merged_df


def backfill(
    lake: Lakehouse,
    orders_df: DataFrame,
    start_date: date,
    end_date: date,
    run_id: str = MANUAL_RUN,
) -> DataFrame:
    """Recompute gold for a date range from the current orders and return the diff.

    Only weekly partitions that differ are rewritten, so repeating a backfill rewrites no gold files.
    """
    existing_df = filter_by_period(lake.gold.read_or_empty(), start_date, end_date)
    recomputed_df = filter_by_period(daily_revenue(orders_df), start_date, end_date)
    diff_df = materialize(diff_gold(existing_df, recomputed_df))

    weeks = lake.gold.partitions_of(diff_df)
    unchanged_df = null_safe_join(
        lake.gold.read_partitions(weeks), diff_df, GOLD_KEY, "left_anti"
    )
    corrected_df = diff_df.filter(F.col("outcome") != "removed").select(
        *GOLD_KEY,
        F.col("new_orders").alias("orders"),
        F.col("new_revenue").alias("revenue"),
    )
    row_count = lake.gold.replace_partitions(
        unchanged_df.unionByName(corrected_df), weeks
    )
    lake.log(run_id, "backfill", row_count, f"{start_date} to {end_date}")
    return diff_df


def _republish(lake: Lakehouse, run_id: str) -> None:
    if lake.has_gate():
        build_quarantine(lake, run_id)
    if lake.fraud_signals.exists():
        build_fraud_signals(lake, lake.silver.read(), run_id)
    build_gold(lake, lake.reported_orders().read(), run_id)
