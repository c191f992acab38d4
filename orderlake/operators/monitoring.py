"""Pipeline monitoring: batch inventory, row counts, run logs and data freshness.

Window functions here operate on one row per batch or run, so they do not grow with order volume.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.convert import batch_time
from orderlake.functions.orders import has_status, order_date
from orderlake.functions.times import seconds_between
from orderlake.operators.versions import current_orders, get_latest_per_key

MAX_AGE = timedelta(days=1)


def layer_row_counts(versions: DataFrame) -> DataFrame:
    """Compute the bronze, silver and gold row counts for ``versions`` in a single scan."""
    gold_key = F.when(has_status("delivered"), F.struct(order_date(), "zone"))
    return (
        current_orders(versions, messages=F.count("*"))
        .groupBy(gold_key.alias("gold_row"))
        .agg(F.sum("messages").alias("messages"), F.count("*").alias("orders"))
        .agg(
            F.zeroifnull(F.sum("messages")).alias("bronze"),
            F.zeroifnull(F.sum("orders")).alias("silver"),
            F.count("gold_row").alias("gold"),
        )
        .unpivot([], ["bronze", "silver", "gold"], "layer", "row_count")
    )


def build_batch_inventory(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """List every known batch with its size, commit status and time since the previous batch."""
    sizes = messages.groupBy("batch").agg(
        F.count("*").alias("messages"), F.count_distinct("source_file").alias("files")
    )
    committed = commits.select("batch", F.lit(True).alias("committed")).distinct()
    window = Window.orderBy("batch")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_batch = F.max(F.when(F.col("messages") > 0, F.col("batch"))).over(
        unbounded_window
    )
    return (
        sizes.join(committed, "batch", "full")
        .fillna({"messages": 0, "files": 0, "committed": False})
        .withColumn("batch_time", batch_time(F.col("batch")))
        .select(
            "batch",
            "batch_time",
            "messages",
            "files",
            "committed",
            F.col("batch").eqNullSafe(latest_batch).alias("is_latest"),
            seconds_between(F.lag("batch_time").over(window), "batch_time").alias(
                "gap_seconds"
            ),
        )
    )


def get_latest_log_entries(run_log: DataFrame) -> DataFrame:
    """Return the latest entry per run and step. A retried step is logged once per attempt."""
    return get_latest_per_key(run_log, ["run_id", "step"], ["logged_at", "row_count"])


def find_run_anomalies(run_log: DataFrame, min_ratio: float = 0.5) -> DataFrame:
    """Find successful steps whose row count is zero or below ``min_ratio`` of the prior run's."""
    step_window = Window.partitionBy("step").orderBy("logged_at", "run_id")
    row_count = F.col("row_count")
    reason = F.when(row_count == 0, "zero_rows").when(
        row_count < F.col("previous_count") * min_ratio, "sharp_drop"
    )
    return (
        get_latest_log_entries(run_log)
        .select("run_id", "step", "logged_at", row_count)
        .withColumn("previous_count", F.lag(row_count).over(step_window))
        .withColumn("reason", reason)
        .dropna(subset=["reason"])
    )


def summarize_runs(run_log: DataFrame) -> DataFrame:
    """Return each run's final row counts, retries and whether bronze and silver both completed."""

    def get_final_row_count(step: str) -> Column:
        entry = F.when(F.col("step") == step, F.struct("logged_at", "row_count"))
        return F.max(entry)["row_count"]

    return (
        run_log.distinct()
        .groupBy("run_id")
        .agg(
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
            get_final_row_count("bronze").alias("bronze_rows"),
            get_final_row_count("silver").alias("silver_rows"),
            (F.count("*") - F.count_distinct("step")).alias("retries"),
        )
        .withColumn("complete", F.isnotnull("bronze_rows") & F.isnotnull("silver_rows"))
    )


def compute_freshness(
    df: DataFrame,
    dimensions: Sequence[str],
    timestamp_column: str,
    as_of: datetime,
    max_age: timedelta = MAX_AGE,
) -> DataFrame:
    """Return each group's latest timestamp as ``newest``, with a ``stale`` flag.

    Timestamps after ``as_of`` are ignored so that clock skew cannot hide an outage.
    """
    latest_ts = F.max(
        F.when(F.col(timestamp_column) <= F.lit(as_of), F.col(timestamp_column))
    )
    is_stale = F.coalesce(latest_ts < F.lit(as_of - max_age), F.lit(True))
    return df.groupBy(*dimensions).agg(
        latest_ts.alias("newest"), is_stale.alias("stale")
    )
