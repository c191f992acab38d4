"""Table partitioning schemes."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.times import business_date, week_start

# Spark's directory name for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
UNDATED_PARTITION = "undated"


@dataclass(frozen=True)
class Partitioning:
    """Hive-style ``<name>=<value>`` partitioning by the named column or a derived expression."""

    name: str
    derive: Callable[[], Column] | None = None

    def value(self) -> Column:
        """Return each row's partition value as a non-null string column."""
        if self.derive:
            return self.derive()
        return F.coalesce(F.col(self.name).cast("string"), F.lit(""))


BY_BATCH = Partitioning("batch")
BY_MICRO_BATCH = Partitioning("portion")
# A single partition, for a small table that is recomputed from its own rows.
SINGLE_PARTITION = Partitioning("part", lambda: F.lit("all"))


def by_week_of_date(column: str) -> Partitioning:
    """Partition by week start date (Monday), with a separate partition for null dates."""
    return Partitioning("week", lambda: _week_label(column))


def by_week_of_instant(column: str) -> Partitioning:
    """Partition like :func:`by_week_of_date`, using the UTC date of a timestamp column."""
    return Partitioning("week", lambda: _week_label(business_date(column)))


def by_week_of_order() -> Partitioning:
    """Partition by the week of ``order_ts``, or by batch month for undated orders.

    Nearly every batch contains an undated order, and would otherwise rewrite all undated orders.
    """

    def derive_partition() -> Column:
        undated_label = F.concat(
            F.lit(f"{UNDATED_PARTITION}-"), F.regexp_extract("batch", r"^\d{6}", 0)
        )
        return _week_label(business_date("order_ts"), undated_label)

    return Partitioning("week", derive_partition)


def week_of_partition(partition: str) -> str:
    """Map a :func:`by_week_of_order` partition to the corresponding weekly partition."""
    return UNDATED_PARTITION if partition.startswith(UNDATED_PARTITION) else partition


def weeks_between(start_date: date, end_date: date) -> list[str]:
    """List the weekly partitions that overlap an inclusive date range."""
    monday = start_date - timedelta(days=start_date.weekday())
    offsets = range(0, (end_date - monday).days + 1, 7)
    return [(monday + timedelta(days=offset)).isoformat() for offset in offsets]


def _week_label(date_column: Column | str, *fallbacks: Column) -> Column:
    return F.coalesce(
        week_start(date_column).cast("string"), *fallbacks, F.lit(UNDATED_PARTITION)
    )
