"""Pipeline steps that each rebuild one table and log its row count. All are safe to rerun."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from orderlake.operators import (
    checks,
    fraud,
    lifecycle,
    quality,
    revenue,
    sketches,
    versions,
)
from orderlake.plans import stale
from orderlake.plans.bookmark import get_version_order
from orderlake.sources.lakehouse import MANUAL_RUN, Lakehouse


def build_silver(
    lake: Lakehouse, bronze_df: DataFrame, run_id: str = MANUAL_RUN
) -> None:
    """Overwrite silver with the latest version of each order."""
    replace_silver(lake, versions.to_silver(bronze_df, get_version_order(lake)), run_id)


def replace_silver(
    lake: Lakehouse, orders_df: DataFrame, run_id: str = MANUAL_RUN
) -> None:
    """Overwrite silver, first marking its days stale so an incremental run can recover on failure."""
    stale.mark_partitions_stale(lake, lake.silver.folders())
    lake.log(run_id, "silver", lake.silver.replace(orders_df), "rebuilt from bronze")


def check_silver(lake: Lakehouse, partitions: Collection[str] | None = None) -> None:
    """Raise on duplicate orders or restricted columns in silver, or in the given partitions."""
    checks.enforce_checks(
        checks.run_silver_checks(lake.silver.read_as_stored(partitions))
    )


def build_gold(lake: Lakehouse, orders_df: DataFrame, run_id: str = MANUAL_RUN) -> None:
    """Overwrite gold with the delivered revenue of the given current orders."""
    lake.log(
        run_id, "gold", lake.gold.replace(revenue.daily_revenue(orders_df)), "all days"
    )
    stale.clear_stale_markers(lake)


def build_quarantine(
    lake: Lakehouse, run_id: str = MANUAL_RUN, weeks: Collection[str] | None = None
) -> None:
    """Split silver, or the given weekly partitions, into the valid and quarantine tables."""
    if weeks is None:
        weeks = {
            *lake.silver.folders(),
            *lake.valid.folders(),
            *lake.quarantine.folders(),
        }
    valid_df, invalid_df = quality.split_valid(lake.silver.read_partitions(weeks))
    # Nearly all orders are valid, so they keep silver's layout and need no shuffle.
    valid_count = lake.valid.replace_partitions(valid_df, weeks, scattered=False)
    invalid_count = lake.quarantine.replace_partitions(invalid_df, weeks)
    lake.log(run_id, "quarantine", invalid_count, f"{valid_count} orders are valid")


def build_history(
    lake: Lakehouse, bronze_df: DataFrame, run_id: str = MANUAL_RUN
) -> None:
    """Rebuild the version history table from bronze."""
    history_df = lifecycle.build_version_history(
        versions.to_versions(bronze_df), get_version_order(lake)
    )
    lake.log(run_id, "history", lake.history.replace(history_df), "rebuilt from bronze")


def build_fraud_signals(
    lake: Lakehouse, silver_df: DataFrame, run_id: str = MANUAL_RUN
) -> None:
    """Rebuild the fraud signals table from silver."""
    row_count = lake.fraud_signals.replace(fraud.fraud_signals(silver_df))
    lake.log(run_id, "fraud_signals", row_count, "all rules")


def build_sketches(
    lake: Lakehouse, silver_df: DataFrame, run_id: str = MANUAL_RUN
) -> None:
    """Rebuild the sketches used for approximate distinct customer counts."""
    row_count = lake.sketches.replace(sketches.build_customer_sketches(silver_df))
    lake.log(run_id, "sketches", row_count, "all days")
