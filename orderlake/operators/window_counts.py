"""Distinct counts per entity and time window, shared by streaming and batch jobs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.orders import has_status
from orderlake.functions.times import HOUR, tumbling_window_start
from orderlake.operators.fraud import DEFAULT_RULES, FraudRules
from orderlake.schemas import STATUSES


@dataclass(frozen=True)
class WindowCounts:
    """Counts the distinct non-null values of each ``counted`` expression, grouped by ``keys``.

    ``applies`` filters the input versions, and ``reported`` filters the aggregated rows.
    """

    keys: Mapping[str, Column]
    counted: Mapping[str, Column]
    applies: Column
    reported: Column

    def values(self, versions: DataFrame) -> DataFrame:
        """Unpivot matching versions into rows of keys, ``counter`` and non-null ``value``."""
        filtered = versions.filter(self.applies).withColumns(
            {**self.keys, **self.counted}
        )
        unpivoted = filtered.unpivot(
            list(self.keys), list(self.counted), "counter", "value"
        )
        return unpivoted.dropna(subset=["value"])

    def totals(self, values: DataFrame) -> DataFrame:
        """Count distinct :meth:`values`. Unlike ``collect_set``, spreads hot keys across tasks."""
        counters = [
            F.count_if(F.col("counter") == name).alias(name) for name in self.counted
        ]
        return (
            values.dropDuplicates()
            .groupBy(*self.keys)
            .agg(*counters)
            .filter(self.reported)
        )


def shared_card_counts(rules: FraudRules = DEFAULT_RULES) -> WindowCounts:
    """Define counts for windows where at least ``min_customers`` customers share a card."""
    return WindowCounts(
        keys={"card_id": F.col("card_id"), "window_start": rules.window_start()},
        counted={"customers": F.col("customer_id")},
        applies=F.isnotnull("card_id") & F.isnotnull("order_ts"),
        reported=F.col("customers") >= rules.min_customers,
    )


def order_velocity_counts(rules: FraudRules = DEFAULT_RULES) -> WindowCounts:
    """Define counts for windows where a customer places at least ``min_orders`` distinct orders."""
    return WindowCounts(
        keys={
            "customer_id": F.col("customer_id"),
            "window_start": rules.window_start(),
        },
        counted={"orders": F.col("order_id"), "cards": F.col("card_id")},
        applies=F.isnotnull("order_id")
        & F.isnotnull("customer_id")
        & F.isnotnull("order_ts"),
        reported=F.col("orders") >= rules.min_orders,
    )


def hourly_zone_counts() -> WindowCounts:
    """Define counts of the distinct orders reaching each status, per zone and hour."""
    return WindowCounts(
        keys={
            "zone": F.col("zone"),
            "hour_start": tumbling_window_start("updated_at", HOUR),
        },
        counted={
            status: F.when(has_status(status), F.col("order_id")) for status in STATUSES
        },
        applies=F.isnotnull("updated_at"),
        reported=F.lit(True),
    )
