"""Fraud detection rules. They take deduplicated orders, as duplicates would inflate the counts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.orders import has_status
from orderlake.functions.times import MINUTE, tumbling_window_start
from orderlake.operators.skew import HotKeys, salted_join
from orderlake.operators.versions import get_latest_per_key
from orderlake.operators.windows import with_running_total
from orderlake.schemas import FRAUD_SIGNALS, column_names
from orderlake.sources.scratch import materialize

RULE_NAMES = ("shared_card", "card_velocity", "customer_velocity", "refund_abuse")


@dataclass(frozen=True)
class FraudRules:
    """Fraud rule thresholds. Windows are epoch-aligned tumbling windows over the order time."""

    window_seconds: int = 10 * MINUTE
    min_customers: int = 5
    min_orders: int = 5
    min_refunds: int = 4
    min_refund_share: float = 0.5

    def window_start(self) -> Column:
        """Return the start of the tumbling window that contains the order."""
        return tumbling_window_start("order_ts", self.window_seconds).alias(
            "window_start"
        )


DEFAULT_RULES = FraudRules()


def _order_totals() -> list[Column]:
    return [F.count("*").alias("orders"), F.sum("amount").alias("amount")]


def _aggregate_card_windows(orders: DataFrame, rules: FraudRules) -> DataFrame:
    return (
        orders.dropna(subset=["card_id", "order_ts"])
        .groupBy("card_id", rules.window_start())
        .agg(F.count_distinct("customer_id").alias("customers"), *_order_totals())
    )


def shared_cards(orders: DataFrame, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Return windows in which at least ``min_customers`` distinct customers used the same card."""
    return _aggregate_card_windows(orders, rules).filter(
        F.col("customers") >= rules.min_customers
    )


def detect_high_velocity(
    orders: DataFrame,
    rules: FraudRules = DEFAULT_RULES,
    entity_types: Sequence[str] = ("card", "customer"),
) -> DataFrame:
    """Return windows in which a card or customer has at least ``min_orders`` orders."""
    entities = orders.withColumnsRenamed(
        {f"{kind}_id": kind for kind in entity_types}
    ).unpivot(["order_ts", "amount"], list(entity_types), "entity_type", "entity_id")
    return (
        entities.dropna(subset=["entity_id", "order_ts"])
        .groupBy("entity_type", "entity_id", rules.window_start())
        .agg(*_order_totals())
        .filter(F.col("orders") >= rules.min_orders)
    )


def refund_abuse(orders: DataFrame, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Return customers who meet both the refund count and refund rate thresholds."""
    is_refunded = has_status("refunded")
    return (
        orders.dropna(subset=["customer_id"])
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_refunded).alias("refunds"),
            (F.count_if(is_refunded) / F.count("*")).alias("refund_share"),
            F.sum(F.when(is_refunded, F.col("amount"))).alias("refunded_amount"),
        )
        .filter(F.col("refunds") >= rules.min_refunds)
        .filter(F.col("refund_share") >= rules.min_refund_share)
    )


def fraud_signals(orders: DataFrame, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Return signals from all rules in one schema. ``window_start`` is null for refund abuse."""
    return compute_window_signals(orders, rules).union(
        compute_refund_signals(orders, rules)
    )


def compute_window_signals(
    orders: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the :func:`fraud_signals` for the windowed shared-card and velocity rules."""
    card_rules = F.array(
        F.when(F.col("customers") >= rules.min_customers, "shared_card"),
        F.when(F.col("orders") >= rules.min_orders, "card_velocity"),
    )
    card_signals = _aggregate_card_windows(orders, rules).withColumns(
        {"rule": F.explode(F.array_compact(card_rules)), "entity_id": F.col("card_id")}
    )
    customer_signals = detect_high_velocity(orders, rules, ["customer"]).withColumn(
        "rule", F.lit("customer_velocity")
    )
    signal_columns = column_names(FRAUD_SIGNALS)
    return card_signals.select(*signal_columns).union(
        customer_signals.select(*signal_columns)
    )


def compute_refund_signals(
    orders: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the :func:`fraud_signals` for refund abuse over each customer's full history."""
    refund_signals = refund_abuse(orders, rules).withColumns(
        {
            "rule": F.lit("refund_abuse"),
            "entity_id": F.col("customer_id"),
            "window_start": F.lit(None).cast("timestamp"),
            "orders": F.col("refunds"),
            "amount": F.col("refunded_amount"),
        }
    )
    return refund_signals.select(*column_names(FRAUD_SIGNALS))


def flag_orders(
    orders: DataFrame, signals: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Join signals to orders, adding one boolean per rule and ``flagged`` if any rule matches."""

    def pivot_signals(entity_column: str, *rule_names: str) -> DataFrame:
        return (
            signals.filter(F.col("rule").isin(*rule_names))
            .groupBy(F.col("entity_id").alias(entity_column), "window_start")
            .agg(*(F.bool_or(F.col("rule") == name).alias(name) for name in rule_names))
        )

    card_flags = pivot_signals("card_id", "shared_card", "card_velocity")
    customer_flags = pivot_signals("customer_id", "customer_velocity")
    refund_flags = pivot_signals("customer_id", "refund_abuse").drop("window_start")

    card_keys = ["card_id", "window_start"]
    customer_keys = ["customer_id", "window_start"]
    enriched = orders.select("*", rules.window_start())
    hot_keys = HotKeys(enriched, card_keys, customer_keys, ["customer_id"])
    enriched = hot_keys.join(enriched, card_flags, card_keys, "left")
    enriched = hot_keys.join(enriched, customer_flags, customer_keys, "left")
    enriched = hot_keys.join(enriched, refund_flags, ["customer_id"], "left")
    return (
        enriched.select(*orders.columns, *RULE_NAMES)
        .fillna(False, RULE_NAMES)
        .withColumn("refund_abuse", F.col("refund_abuse") & has_status("refunded"))
        .withColumn("flagged", F.greatest(*RULE_NAMES))
    )


def detect_shared_cards_rolling(
    orders: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Return orders whose card had at least ``min_customers`` customers in the trailing window.

    Avoids comparing orders pairwise. A customer is active on a card for one window after each
    order, so the distinct count at any time is a running sum of +1 (entry) and -1 (expiry) deltas.
    Most cards never reach the threshold over their whole history and are filtered out first.
    """
    card_orders = orders.select(
        "order_id", "customer_id", "card_id", "order_ts"
    ).dropna(subset=["card_id", "order_ts"])
    totals = card_orders.groupBy("card_id").agg(
        F.count_distinct("customer_id").alias("customers")
    )
    is_shared = F.col("customers") >= rules.min_customers
    candidates = materialize(
        salted_join(card_orders, totals.filter(is_shared), ["card_id"], "left_semi")
    )

    deltas = materialize(_customer_count_deltas(candidates, rules))
    cumulative = with_running_total(
        deltas, ["card_id", "window_start"], ["order_ts"], F.col("step")
    )
    counts = cumulative.select(
        "card_id", "order_ts", F.col("running_total").alias("customers")
    )
    return salted_join(
        candidates, counts.filter(is_shared), ["card_id", "order_ts"]
    ).select("order_id", "card_id", "order_ts", "customers")


def _customer_count_deltas(orders: DataFrame, rules: FraudRules) -> DataFrame:
    """Compute the change (``step``) in a card's customer count at each order, entry and expiry.

    Time is split into window-sized buckets. Each bucket starts by adding the customers carried
    over from the previous one, so its deltas can be summed independently of other buckets.
    """
    duration = F.make_dt_interval(secs=F.lit(rules.window_seconds))
    bucket = F.col("window_start")
    order_ts = F.col("order_ts")
    orders = orders.select("*", rules.window_start())

    # Orders within a bucket are less than a window apart, so a customer's first order keeps them
    # active until the bucket ends.
    bucket_rows = F.stack(
        F.lit(2),
        bucket,
        order_ts,
        F.lit(None),
        bucket + duration,
        F.lit(None),
        order_ts + duration,
    )
    activity = (
        orders.dropna(subset=["customer_id"])
        .select(
            "card_id",
            "customer_id",
            bucket_rows.alias("window_start", "arrives", "expires"),
        )
        .groupBy("card_id", "window_start", "customer_id")
        .agg(F.min("arrives").alias("arrives"), F.max("expires").alias("expires"))
    )

    def build_delta(condition: Column, timestamp: Column, delta: int) -> Column:
        return F.when(
            condition, F.struct(timestamp.alias("order_ts"), F.lit(delta).alias("step"))
        )

    entry_ts = F.col("arrives")
    expiry_ts = F.col("expires")
    stays_active = F.coalesce(entry_ts <= expiry_ts, F.lit(False))
    deltas = F.array(
        build_delta(expiry_ts.isNotNull(), bucket, 1),
        build_delta(expiry_ts.isNotNull() & ~stays_active, expiry_ts, -1),
        build_delta(entry_ts.isNotNull() & ~stays_active, entry_ts, 1),
    )
    timeline = activity.select(
        "card_id", bucket, F.inline(F.array_compact(deltas))
    ).unionByName(orders.select("card_id", bucket, order_ts, F.lit(0).alias("step")))
    return timeline.groupBy("card_id", bucket, order_ts).agg(
        F.sum("step").alias("step")
    )


def verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_fraud`` label for each reviewed order."""
    labelled = reviews.dropna(subset=["order_id", "is_fraud"])
    latest = get_latest_per_key(labelled, ["order_id"], ["reviewed_at", "review_id"])
    return latest.select("order_id", "is_fraud")


def evaluate_detection(flagged_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute precision and recall of :func:`flag_orders` against the review labels.

    Returns one row per rule, plus an ``any`` row for all rules combined.
    """
    is_fraud = F.col("is_fraud")
    flags = {name: F.col(name) for name in RULE_NAMES} | {"any": F.col("flagged")}
    counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(flag).alias("flagged"),
            F.count_if(flag & is_fraud).alias("true_hits"),
            F.count_if(flag & ~is_fraud).alias("false_hits"),
            F.count_if(~flag & is_fraud).alias("missed"),
        )
        for rule, flag in flags.items()
    ]
    true_positives = F.col("true_hits")
    return (
        flagged_orders.join(verdicts(reviews), "order_id", "left")
        .agg(F.array(*counts).alias("rules"))
        .select(F.inline("rules"))
        .withColumn(
            "precision_rate",
            F.try_divide(true_positives, true_positives + F.col("false_hits")),
        )
        .withColumn(
            "recall_rate",
            F.try_divide(true_positives, true_positives + F.col("missed")),
        )
    )
