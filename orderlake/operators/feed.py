"""Feed audits covering data profiling, duplicates, late arrivals and data quality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.convert import batch_time
from orderlake.functions.orders import has_status
from orderlake.functions.times import DAY, HOUR, seconds_between
from orderlake.operators.joins import null_safe_join
from orderlake.operators.versions import CONVERSIONS, drop_null_order_ids
from orderlake.operators.windows import compute_exact_quantiles, with_running_total
from orderlake.schemas import MESSAGE_COLUMNS, ORDER_COLUMNS, STATUSES

_PROFILE_QUANTILES = {"amount_p50": 0.5, "amount_p95": 0.95}
_MICROS_PER_HOUR = HOUR * 1_000_000


def get_latest_batch(messages: DataFrame) -> DataFrame:
    """Return one row with the latest ``batch``. Batch IDs sort chronologically as strings."""
    return messages.agg(F.max("batch").alias("batch"))


def get_placed_messages(messages: DataFrame, batch: str | None = None) -> DataFrame:
    """Return the ``placed`` messages in a batch (the latest by default), including duplicates."""
    target_batch = (
        get_latest_batch(messages).scalar() if batch is None else F.lit(batch)
    )
    return messages.filter((F.col("batch") == target_batch) & has_status("placed"))


def profile_zones(current_orders: DataFrame) -> DataFrame:
    """Compute status counts, distinct customers and exact amount quantiles per zone."""
    counts = current_orders.groupBy("zone").agg(
        F.count("*").alias("orders"),
        *(F.count_if(has_status(status)).alias(status) for status in STATUSES),
        F.count_if(~has_status(*STATUSES)).alias("other_status"),
        F.count_distinct("customer_id").alias("customers"),
    )
    quantiles = compute_exact_quantiles(
        current_orders, ["zone"], "amount", _PROFILE_QUANTILES
    )
    return null_safe_join(counts, quantiles, ["zone"], "left")


def compute_resend_rate(messages: DataFrame) -> DataFrame:
    """Report exact duplicates within each batch and payloads already seen in earlier batches."""
    payload_counts = messages.groupBy(*MESSAGE_COLUMNS, "batch").count()
    # The window runs on deduplicated data: each payload has at most one row per batch.
    first_batch = F.min("batch").over(Window.partitionBy(*MESSAGE_COLUMNS))
    resends = F.sum("count") - F.count("*")
    return (
        payload_counts.withColumn("first_batch", first_batch)
        .groupBy("batch")
        .agg(
            F.sum("count").alias("messages"),
            F.count("*").alias("payloads"),
            resends.alias("resends"),
            (resends / F.sum("count")).alias("resend_share"),
            F.count_if(F.col("first_batch") < F.col("batch")).alias("seen_before"),
        )
    )


def find_version_conflicts(versions: DataFrame) -> DataFrame:
    """Find conflicting payloads for the same order and ``updated_at``, which need a tie-break."""
    version_key = ["order_id", "updated_at"]
    version_counts = (
        drop_null_order_ids(versions)
        .groupBy(*ORDER_COLUMNS)
        .count()
        .groupBy(*version_key)
        .agg(F.count("*").alias("payloads"), F.sum("count").alias("messages"))
    )
    has_conflict = F.col("payloads") > 1
    # Both join sides contain only conflicts, one row per version, so no order becomes a hot key.
    latest = (
        version_counts.groupBy("order_id")
        .agg(F.max(F.struct("updated_at", "payloads", "messages")).alias("latest"))
        .select("order_id", "latest.*")
        .filter(has_conflict)
        .select(*version_key, F.lit(True).alias("is_latest"))
    )
    conflicts = null_safe_join(
        version_counts.filter(has_conflict), latest, version_key, "left"
    )
    return conflicts.fillna(False, ["is_latest"])


def get_first_arrivals(versions: DataFrame) -> DataFrame:
    """Return each order's creation time and first arrival time, dropping orders missing either."""
    return (
        drop_null_order_ids(versions)
        .groupBy("order_id")
        .agg(F.min("order_ts").alias("order_ts"), F.min("batch").alias("first_batch"))
        .withColumn("arrived_at", batch_time(F.col("first_batch")))
        .dropna(subset=["order_ts", "arrived_at"])
    )


def find_late_arrivals(versions: DataFrame, threshold_seconds: int = DAY) -> DataFrame:
    """Find orders that first arrived over ``threshold_seconds`` late, restating a reported day."""
    return (
        get_first_arrivals(versions)
        .withColumn("delay_seconds", seconds_between("order_ts", "arrived_at"))
        .filter(F.col("delay_seconds") > threshold_seconds)
        .drop("arrived_at")
    )


def compute_arrival_completeness(versions: DataFrame) -> DataFrame:
    """Count orders by whole hours of arrival delay, with the cumulative share received."""
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros("order_ts")
    histogram = (
        get_first_arrivals(versions)
        .groupBy(F.floor(delay_micros / _MICROS_PER_HOUR).alias("delay_hours"))
        .agg(F.count("*").alias("orders"))
    )
    cumulative = with_running_total(histogram, [], ["delay_hours"], F.col("orders"))
    share = F.col("running_total") / F.col("group_total")
    return cumulative.select(*histogram.columns, share.alias("cumulative_share"))


def audit_conversions(messages: DataFrame) -> DataFrame:
    """Count null inputs, failed conversions and successful conversions per batch and column."""
    audits = []
    for name, convert in CONVERSIONS.items():
        non_null_count = F.count(name)
        converted_count = F.count(convert(F.col(name)))
        audits.append(
            F.struct(
                F.lit(name).alias("column_name"),
                (F.count("*") - non_null_count).alias("missing"),
                (non_null_count - converted_count).alias("lost"),
                converted_count.alias("converted"),
            )
        )
    per_batch = messages.groupBy("batch").agg(F.array(*audits).alias("audits"))
    return per_batch.select("batch", F.inline("audits"))


def audit_clock_skew(versions: DataFrame) -> DataFrame:
    """Summarize messages whose ``updated_at`` indicates clock skew, per batch.

    A message is ``ahead`` if it is timestamped after its batch cutoff, and may override later valid
    updates. It is ``behind`` if it is timestamped before its order was placed, and may be
    overridden by older updates.
    """
    seconds_ahead = seconds_between(batch_time(F.col("batch")), "updated_at")
    seconds_behind = seconds_between("updated_at", "order_ts")
    return versions.groupBy("batch").agg(
        F.count("*").alias("messages"),
        F.count_if(seconds_ahead > 0).alias("ahead"),
        F.greatest(F.max(seconds_ahead), F.lit(0)).alias("max_seconds_ahead"),
        F.count_if(seconds_behind > 0).alias("behind"),
        F.greatest(F.max(seconds_behind), F.lit(0)).alias("max_seconds_behind"),
    )
