"""Track which days have changed in silver and refresh the aggregates for those days.

A day is marked stale before it changes, since the old versions that identify it are overwritten.
Markers are cleared only once gold is up to date, so an interrupted job loses no pending refreshes.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderlake.functions.orders import order_date
from orderlake.operators import fraud
from orderlake.operators.revenue import daily_revenue
from orderlake.operators.sketches import build_customer_sketches
from orderlake.sources.frames import create_empty_df, create_single_row_df
from orderlake.sources.lakehouse import Lakehouse
from orderlake.sources.partitioning import UNDATED_PARTITION, week_of_partition
from orderlake.sources.tables import Table


@dataclass(frozen=True)
class StaleMarkers:
    """The stale ``days`` and the silver ``partitions`` in which they changed."""

    days: frozenset[date | None]
    partitions: frozenset[str]

    @property
    def weeks(self) -> set[str]:
        """The weekly partitions of the aggregate tables that contain the stale days."""
        return set(map(week_of_partition, self.partitions))

    def orders_in(self, table: Table) -> DataFrame:
        """Read all orders in the stale weeks from ``table``."""
        weeks = self.weeks
        return table.read_partitions(
            [p for p in table.folders() if week_of_partition(p) in weeks]
        )


def read_stale_markers(lake: Lakehouse) -> StaleMarkers:
    """Return the days and partitions that have changed since gold was last refreshed."""
    rows = lake.stale_days.read_or_empty().distinct().collect()
    return StaleMarkers(
        frozenset(day for day, _ in rows), frozenset(part for _, part in rows)
    )


def mark_order_days_stale(lake: Lakehouse, orders_df: DataFrame) -> list[str]:
    """Mark the days of the given orders as stale and return their silver partitions."""
    markers_df = orders_df.select(
        order_date(), lake.silver.partitioning.value().alias("part")
    ).distinct()
    observation = Observation()
    lake.stale_days.append(
        markers_df.observe(observation, F.collect_set("part").alias("partitions"))
    )
    return list(observation.get["partitions"])


def mark_partitions_stale(lake: Lakehouse, partitions: Collection[str]) -> None:
    """Mark every day in the given silver partitions as stale."""
    if partitions:
        partitions_df = create_single_row_df(
            lake.spark, part=F.explode(F.lit(list(partitions)))
        )
        week_start = F.col("part").try_cast("date")
        days = F.explode_outer(F.sequence(week_start, F.date_add(week_start, 6))).alias(
            "order_date"
        )
        lake.stale_days.append(partitions_df.select(days, "part"))


def clear_stale_markers(lake: Lakehouse) -> None:
    """Clear the stale markers to record that all aggregates are up to date."""
    if lake.stale_days.exists():
        lake.stale_days.replace(create_empty_df(lake.spark, lake.stale_days.schema))


def refresh_signals(lake: Lakehouse, run_id: str) -> None:
    """Refresh the fraud signals. Must run before the gold refresh, which clears the stale markers.

    Windows never cross a week boundary, so window signals are recomputed for stale weeks only.
    Refund abuse signals require the full history.
    """
    silver_df = lake.silver.read()
    if lake.fraud_signals.folders():
        markers = read_stale_markers(lake)
        affected_df = markers.orders_in(lake.silver)
        weeks = markers.weeks | {UNDATED_PARTITION}
    else:
        affected_df, weeks = silver_df, ()
    signals_df = fraud.compute_window_signals(affected_df).union(
        fraud.compute_refund_signals(silver_df)
    )
    lake.fraud_signals.replace_partitions(signals_df, weeks)
    lake.log(run_id, "fraud_signals", lake.fraud_signals.read().count(), "all rules")


def refresh_stale_days(lake: Lakehouse) -> int:
    """Recompute gold and any sketches for stale days. Return the number of gold rows rewritten."""
    markers = read_stale_markers(lake)
    if not markers.days:
        return 0
    if lake.sketches.exists():
        sketches_df = build_customer_sketches(markers.orders_in(lake.silver))
        lake.sketches.replace_partitions(sketches_df, markers.weeks)
    day = F.col("order_date")
    is_stale = F.when(day.isNull(), None in markers.days).otherwise(
        day.isin(*markers.days - {None})
    )
    # Spark pushes the filter below the aggregation, so only the stale days are aggregated.
    recomputed_df = daily_revenue(markers.orders_in(lake.reported_orders())).filter(
        is_stale
    )
    unchanged_df = lake.gold.read_partitions(markers.weeks).filter(~is_stale)
    row_count = lake.gold.replace_partitions(
        unchanged_df.unionByName(recomputed_df), markers.weeks
    )
    clear_stale_markers(lake)
    return row_count
