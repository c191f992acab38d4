"""Delivered revenue by day and zone, and the reporting views derived from it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.orders import has_status, order_date
from orderlake.functions.times import business_date
from orderlake.operators.joins import null_safe_join
from orderlake.operators.windows import with_running_total
from orderlake.schemas import TOTAL_TYPE
from orderlake.sources.frames import create_single_row_df

GOLD_KEY = ("order_date", "zone")


def filter_by_status(orders: DataFrame, status: str) -> DataFrame:
    """Filter orders by exact status. Pass current orders, otherwise refunds are missed."""
    return orders.filter(has_status(status))


def _order_aggregates() -> list[Column]:
    return [F.count("*").alias("orders"), F.sum("amount").alias("revenue")]


def _gold_aggregates() -> list[Column]:
    return [
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
    ]


def daily_revenue(
    current: DataFrame, dimensions: Sequence[str] = ("zone",), time_zone: str = "UTC"
) -> DataFrame:
    """Build gold: delivered order counts and revenue by day and zone, including null keys."""
    delivered = filter_by_status(current, "delivered")
    return delivered.groupBy(order_date(time_zone), *dimensions).agg(
        *_order_aggregates()
    )


def compute_local_day_revenue(current: DataFrame, time_zone: str) -> DataFrame:
    """Aggregate revenue by local date and zone, counting orders whose date differs from UTC."""
    local_date = business_date("order_ts", time_zone)
    shifted_count = F.count_if(local_date != business_date("order_ts"))
    return (
        filter_by_status(current, "delivered")
        .groupBy(local_date.alias("local_date"), "zone")
        .agg(*_order_aggregates(), shifted_count.alias("shifted_orders"))
    )


def filter_by_period(gold: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter gold to an inclusive date range. Rows with a null date are excluded."""
    return gold.filter(F.col("order_date").between(start_date, end_date))


def summarize(gold: DataFrame, dimensions: Sequence[str] = ()) -> DataFrame:
    """Aggregate gold by the given dimensions, or to a grand total if there are none."""
    return gold.groupBy(*dimensions).agg(*_gold_aggregates())


def aggregate_by_report_level(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate rows keyed by day and zone at the ``day``, ``zone`` and ``total`` levels.

    Scans the input once. A placeholder row of nulls ensures a total even for empty input.
    """
    level = F.col("level")
    expanded = df.withColumn(
        "level", F.explode(F.lit(["day", "zone", "total"]))
    ).withColumns(
        {
            "order_date": F.when(level == "day", F.col("order_date")),
            "zone": F.when(level == "zone", F.col("zone")),
        }
    )
    total_placeholder = create_single_row_df(df.sparkSession, level=F.lit("total"))
    with_total = expanded.unionByName(total_placeholder, allowMissingColumns=True)
    return with_total.groupBy("level", *GOLD_KEY).agg(*aggregates)


def sum_revenue_by_dimension(gold: DataFrame) -> DataFrame:
    """Sum orders and revenue by day, by zone and overall."""
    return aggregate_by_report_level(gold, *_gold_aggregates())


def build_revenue_cube(gold: DataFrame) -> DataFrame:
    """Cube gold by day and zone. ``level`` is 0 for both, 1 by day, 2 by zone and 3 overall."""
    cube = gold.cube(*GOLD_KEY).agg(
        F.grouping_id().cast("int").alias("level"), *_gold_aggregates()
    )
    return cube.select("level", *GOLD_KEY, "orders", "revenue")


def revenue_report(gold: DataFrame) -> DataFrame:
    """Sort gold by day and zone, nulls first, and add a 1-based row number."""
    numbered = with_running_total(gold, [], GOLD_KEY, F.lit(1))
    return numbered.select(
        F.col("running_total").alias("row_no"), *gold.columns
    ).orderBy("row_no")


def compute_revenue_trend(gold: DataFrame) -> DataFrame:
    """Add rolling 7-day, month-to-date and week-ago revenue per zone, dropping null dates."""
    epoch_day = F.unix_date("order_date")
    zone_window = Window.partitionBy("zone").orderBy(epoch_day)
    month_window = Window.partitionBy("zone", F.trunc("order_date", "month")).orderBy(
        epoch_day
    )
    return gold.filter(F.col("order_date").isNotNull()).withColumns(
        {
            "revenue_7d": F.sum("revenue")
            .over(zone_window.rangeBetween(-6, 0))
            .cast(TOTAL_TYPE),
            "revenue_mtd": F.sum("revenue").over(month_window).cast(TOTAL_TYPE),
            "revenue_week_ago": F.max("revenue").over(zone_window.rangeBetween(-7, -7)),
        }
    )


def find_misspelled_zones(gold: DataFrame) -> DataFrame:
    """Find zones that differ from a more common one only in case, padding or invisible ways.

    Gold groups by exact zone, so each variant's ``orders`` and ``revenue`` are missing from its
    ``usual_zone``.
    """
    variants_window = Window.partitionBy(F.collate(F.trim("zone"), "UNICODE_CI"))
    canonical_zone = F.first("zone").over(
        variants_window.orderBy(F.desc("orders"), "zone")
    )
    return (
        summarize(gold.dropna(subset=["zone"]), ["zone"])
        .select("zone", canonical_zone.alias("usual_zone"), "orders", "revenue")
        .filter(F.col("zone") != F.col("usual_zone"))
    )


def diff_gold(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows ``added``, ``removed`` or ``changed`` between two gold snapshots."""

    def pack_metrics(gold: DataFrame, name: str) -> DataFrame:
        return gold.select(*GOLD_KEY, F.struct("orders", "revenue").alias(name))

    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        null_safe_join(
            pack_metrics(old, "old"), pack_metrics(new, "new"), GOLD_KEY, "full"
        )
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *GOLD_KEY,
            change_type.alias("outcome"),
            F.col("old.orders").alias("old_orders"),
            F.col("old.revenue").alias("old_revenue"),
            F.col("new.orders").alias("new_orders"),
            F.col("new.revenue").alias("new_revenue"),
        )
    )


def mark_restated(old: DataFrame, new: DataFrame) -> DataFrame:
    """Add a ``restated`` flag to ``new``, true for rows with no exact match in ``old``."""
    joined = null_safe_join(
        new, old.withColumn("_known", F.lit(True)), new.columns, "left"
    )
    return joined.select(*new.columns, F.col("_known").isNull().alias("restated"))
