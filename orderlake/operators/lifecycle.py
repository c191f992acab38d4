"""Order lifecycle analysis: version history, status transitions and durations."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.orders import first_status_time, has_status
from orderlake.functions.times import DAY, HOUR, tumbling_window_start, seconds_between
from orderlake.operators.joins import null_safe_join
from orderlake.operators.versions import (
    VERSION_ORDER,
    current_orders,
    drop_null_order_ids,
)
from orderlake.operators.windows import compute_exact_quantiles, with_sequence_columns
from orderlake.schemas import CLOSING_STATUSES


def build_version_history(
    versions: DataFrame, order_by: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Build an SCD Type 2 history with one row per order and version timestamp."""
    valid_versions = versions.dropna(subset=["order_id", "updated_at"])
    sequenced = with_sequence_columns(
        valid_versions, ["order_id"], order_by[:1], tie_break=order_by[1:]
    )
    return sequenced.select(
        "order_id",
        F.col("position").alias("version_no"),
        F.col("updated_at").alias("valid_from"),
        F.col("following.updated_at").alias("valid_to"),
        "status",
        "zone",
        "amount",
        "order_ts",
    )


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each order's :func:`build_version_history` row that was valid at ``as_of``."""
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(as_of))
    return history.filter((F.col("valid_from") <= F.lit(as_of)) & not_expired)


def summarize_status_transitions(versions: DataFrame) -> DataFrame:
    """Compute the count and the mean and maximum duration of each status transition."""
    sequenced = with_sequence_columns(
        drop_null_order_ids(versions), ["order_id"], VERSION_ORDER
    )
    from_status = F.col("previous.status")
    to_status = F.col("status")
    seconds = seconds_between("previous.updated_at", "updated_at")
    return (
        sequenced.filter(
            F.col("previous").isNotNull() & ~from_status.eqNullSafe(to_status)
        )
        .groupBy(from_status.alias("from_status"), to_status.alias("to_status"))
        .agg(
            F.count("*").alias("moves"),
            F.avg(seconds).alias("avg_seconds"),
            F.max(seconds).alias("max_seconds"),
        )
    )


def compute_delivery_durations(versions: DataFrame) -> DataFrame:
    """Return the current ``zone`` and ``seconds`` to first delivery per order ever delivered."""
    seconds = seconds_between(F.min("order_ts"), first_status_time("delivered"))
    orders = current_orders(drop_null_order_ids(versions), seconds=seconds)
    return orders.select("zone", "seconds").dropna(subset=["seconds"])


def summarize_fulfilment_time(durations: DataFrame) -> DataFrame:
    """Compute the mean, median and maximum of :func:`compute_delivery_durations` per zone."""
    zone_stats = durations.groupBy("zone").agg(
        F.count("*").alias("orders"),
        F.avg("seconds").alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    medians = compute_exact_quantiles(
        durations, ["zone"], "seconds", {"median_seconds": 0.5}
    )
    return null_safe_join(zone_stats, medians, ["zone"]).select(
        "zone", "orders", "avg_seconds", "median_seconds", "max_seconds"
    )


def find_stale_open_orders(
    orders: DataFrame, as_of: datetime, max_age_seconds: int = DAY
) -> DataFrame:
    """Return current orders still in ``placed`` status and older than ``max_age_seconds``."""
    age = seconds_between("order_ts", F.lit(as_of))
    return orders.filter(has_status("placed") & (age > max_age_seconds)).select(
        "order_id",
        "customer_id",
        "zone",
        "amount",
        "order_ts",
        age.alias("age_seconds"),
    )


def compute_open_order_backlog(versions: DataFrame) -> DataFrame:
    """Count opened, closed and still-open orders per zone and hour, omitting inactive hours."""
    orders = current_orders(
        drop_null_order_ids(versions), closed_at=first_status_time(*CLOSING_STATUSES)
    )
    # Clamp the close time so that clock skew cannot close an order before it opens.
    close_ts = F.when(
        F.col("closed_at").isNotNull(), F.greatest("order_ts", "closed_at")
    )
    events = orders.dropna(subset=["order_ts"]).select(
        "zone",
        F.stack(F.lit(2), F.lit(True), F.col("order_ts"), F.lit(False), close_ts).alias(
            "opens", "instant"
        ),
    )
    hourly = (
        events.dropna(subset=["instant"])
        .groupBy("zone", tumbling_window_start("instant", HOUR).alias("hour_start"))
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
    )
    # Window partitions stay small: at most one row per zone and hour, regardless of order volume.
    zone_window = Window.partitionBy("zone").orderBy("hour_start")
    backlog = F.sum(F.col("opened") - F.col("closed")).over(zone_window)
    return hourly.withColumn("open_at_end", backlog)
