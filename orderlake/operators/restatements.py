"""Revenue restatements, and reconciliation of reported revenue against all delivered messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.orders import has_status, order_date
from orderlake.operators.versions import (
    VERSION_ORDER,
    current_orders,
    drop_null_order_ids,
)
from orderlake.schemas import TOTAL_TYPE


def compute_refund_restatements(versions: DataFrame) -> DataFrame:
    """Sum revenue that was delivered and later refunded, by its original order date and zone."""
    last_delivery = F.max(F.when(has_status("delivered"), F.struct(*VERSION_ORDER)))
    return (
        current_orders(drop_null_order_ids(versions), booked=last_delivery)
        .filter(has_status("refunded") & F.col("booked").isNotNull())
        .select("booked.*")
        .groupBy(order_date(), "zone")
        .agg(F.count("*").alias("orders"), F.sum("amount").alias("refunded_revenue"))
    )


def build_restatement_history(versions: DataFrame) -> DataFrame:
    """Return each day's delivered order count and revenue after every batch that changed them.

    Uses signed deltas to avoid rebuilding the state after each batch: a new latest version of an
    order emits +1 for that version and -1 for the one it replaces.
    """
    latest_per_batch = versions.groupBy(
        "order_id", F.col("batch").alias("booked_by")
    ).agg(F.max(F.struct(*VERSION_ORDER)).alias("offered"))
    # This window is safe from skew: each order has at most one row per batch.
    prior_batches = Window.partitionBy("order_id").orderBy("booked_by")
    prior_batches = prior_batches.rowsBetween(Window.unboundedPreceding, -1)
    incoming = F.col("offered")
    previous = F.col("replaced")
    deltas = (
        latest_per_batch.withColumn("replaced", F.max(incoming).over(prior_batches))
        .filter(previous.isNull() | (incoming > previous))
        .select(
            "booked_by",
            F.stack(F.lit(2), F.lit(1), incoming, F.lit(-1), previous).alias(
                "sign", "version"
            ),
        )
        .select(
            "booked_by", "sign", "version.status", "version.amount", "version.order_ts"
        )
    )
    changes = (
        deltas.filter(has_status("delivered"))
        .groupBy(F.col("booked_by").alias("batch"), order_date())
        .agg(
            F.sum("sign").alias("orders_change"),
            F.sum(F.col("sign") * F.zeroifnull("amount"))
            .cast(TOTAL_TYPE)
            .alias("revenue_change"),
        )
        .filter((F.col("orders_change") != 0) | (F.col("revenue_change") != 0))
    )
    cumulative_window = Window.partitionBy("order_date").orderBy("batch")
    return changes.select(
        "batch",
        "order_date",
        F.sum("orders_change").over(cumulative_window).alias("orders"),
        F.sum("revenue_change")
        .over(cumulative_window)
        .cast(TOTAL_TYPE)
        .alias("revenue"),
        "orders_change",
        "revenue_change",
    )


def reconcile_revenue(versions: DataFrame) -> DataFrame:
    """Aggregate each day's delivered messages into reconciliation buckets.

    A message is ``counted`` if it is the order's current version, a ``repeat`` if another delivered
    message is current, ``refunded`` if the order is now refunded, and ``superseded`` otherwise.
    """
    delivered_amount = F.when(has_status("delivered"), F.col("amount"))
    per_day = versions.groupBy("order_id", order_date()).agg(
        F.max(F.struct(*VERSION_ORDER)).alias("latest"),
        F.count_if(has_status("delivered")).alias("delivered"),
        F.count(delivered_amount).alias("priced"),
        F.sum(delivered_amount).alias("total"),
    )
    # This window is safe from skew: each order has at most one row per day.
    per_day = per_day.withColumn(
        "current", F.max("latest").over(Window.partitionBy("order_id"))
    )

    status = F.col("current.status")
    has_counted_message = (F.col("latest") == F.col("current")) & status.eqNullSafe(
        "delivered"
    )
    counted_messages = has_counted_message.cast("bigint")
    counted_amount = F.when(has_counted_message, F.col("current.amount"))
    uncounted_bucket = (
        F.when(status == "delivered", "repeat")
        .when(status == "refunded", "refunded")
        .otherwise("superseded")
    )
    uncounted_amount = F.when(
        F.col("priced") > counted_amount.isNotNull().cast("bigint"),
        F.col("total") - F.zeroifnull(counted_amount),
    )

    def build_bucket_struct(
        bucket: Column, message_count: Column, amount: Column
    ) -> Column:
        return F.struct(
            bucket.alias("bucket"),
            message_count.alias("messages"),
            amount.cast(TOTAL_TYPE).alias("amount"),
        )

    buckets = F.array(
        build_bucket_struct(F.lit("counted"), counted_messages, counted_amount),
        build_bucket_struct(
            uncounted_bucket, F.col("delivered") - counted_messages, uncounted_amount
        ),
    )
    return (
        per_day.select("order_date", F.inline(buckets))
        .filter(F.col("messages") > 0)
        .groupBy("order_date", "bucket")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("amount").cast(TOTAL_TYPE).alias("amount"),
        )
    )
