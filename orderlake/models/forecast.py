"""Per-zone forecasts of delivered revenue, based on history in the gold table.

Revenue is forecast as order count times average order value. Order counts show weekly seasonality
far more clearly than revenue, where one mistyped amount can outweigh a year of sales.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.revenue import GOLD_KEY
from orderlake.schemas import TOTAL_TYPE

_RECENT_WEEKS = 4
# Pseudocount added to each weekday's orders, so sparse history gives flat weekly seasonality.
_WEEKDAY_PRIOR = 50
# A daily average order value above this multiple of the zone's median indicates a mistyped amount.
_VALUE_OUTLIER_FACTOR = 10
# A zone is considered closed once it reaches both thresholds: days without orders (excluding feed
# gaps), and the number of orders it would normally have received in that time.
_CLOSURE_INACTIVE_DAYS = 3
_CLOSURE_MISSED_ORDERS = 7


def forecast_revenue(
    gold: DataFrame, start_date: date, days: int = 7, min_history_days: int = 14
) -> DataFrame:
    """Return a ``forecast`` per zone and day from ``start_date``, using only earlier gold rows.

    Zones with fewer than ``min_history_days`` such rows are excluded. A day with no rows for any
    zone is treated as a gap in the feed rather than as zero sales.
    """
    history = gold.filter(
        F.col("zone").isNotNull() & (F.col("order_date") < start_date)
    )
    lookback_start = start_date - timedelta(weeks=_RECENT_WEEKS)
    recent_sales = history.filter(F.col("order_date") >= lookback_start)
    zone_stats = (
        history.groupBy("zone")
        .agg(F.count("*").alias("history_days"), F.min("order_date").alias("opened"))
        .filter(F.col("history_days") >= min_history_days)
        .join(_aggregate_recent_sales(recent_sales), "zone", "left")
    )

    feed_days = F.lit(recent_sales.agg(F.collect_set("order_date")).first()[0]).cast(
        "array<date>"
    )
    days_open = F.size(F.filter(feed_days, lambda day: day >= F.col("opened")))
    daily_orders = F.try_divide("orders", days_open)
    inactive_days = F.size(F.filter(feed_days, lambda day: day > F.col("last_day")))
    is_open = (inactive_days < _CLOSURE_INACTIVE_DAYS) | (
        daily_orders * inactive_days < _CLOSURE_MISSED_ORDERS
    )
    horizon = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(days=days - 1))
    )
    baselines = zone_stats.select(
        "zone",
        F.explode(horizon).alias("order_date"),
        F.when(is_open, daily_orders * F.col("order_value")).alias("level"),
    )
    forecast = F.greatest(F.col("level") * F.col("weekday_factor"), F.lit(0.0))
    return (
        baselines.withColumn("weekday", F.weekday("order_date"))
        .join(_compute_weekday_factors(recent_sales), "weekday", "left")
        .select("zone", "order_date", forecast.alias("forecast"))
    )


def with_actuals(forecast: DataFrame, gold: DataFrame) -> DataFrame:
    """Add ``actual_revenue`` from the gold table to a forecast, using 0 where it is missing."""
    actual = F.zeroifnull("revenue").cast(TOTAL_TYPE).alias("actual_revenue")
    return forecast.join(gold, list(GOLD_KEY), "left").select(*forecast.columns, actual)


def _aggregate_recent_sales(recent_sales: DataFrame) -> DataFrame:
    avg_value = F.zeroifnull("revenue").cast("double") / F.col("orders")
    zone_median = F.median(F.abs(avg_value)).over(Window.partitionBy("zone"))
    weight = F.when(
        F.abs(avg_value) <= _VALUE_OUTLIER_FACTOR * zone_median, F.col("orders")
    )
    return (
        recent_sales.withColumn("weight", weight)
        .groupBy("zone")
        .agg(
            F.sum("orders").alias("orders"),
            F.max("order_date").alias("last_day"),
            F.try_divide(F.sum(avg_value * F.col("weight")), F.sum("weight")).alias(
                "order_value"
            ),
        )
    )


def _compute_weekday_factors(recent_sales: DataFrame) -> DataFrame:
    gap_adjusted_orders = (
        F.sum("orders") * _RECENT_WEEKS / F.count_distinct("order_date")
    )
    weekday_counts = recent_sales.groupBy(F.weekday("order_date").alias("weekday")).agg(
        (gap_adjusted_orders + _WEEKDAY_PRIOR).alias("orders")
    )
    factor = F.col("orders") / F.avg("orders").over(Window.partitionBy())
    return weekday_counts.select("weekday", factor.alias("weekday_factor"))
