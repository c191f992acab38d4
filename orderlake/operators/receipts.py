"""Summarize the data covered by each erasure request without listing its individual messages.

Many requests may pair the same guest account with their own email, and joining each to all of that
account's messages would fan out the table's hottest key. Instead, items are listed and aggregated
once per identifier. A request takes the totals of its identifier with more items, then adds the
items that only its other identifier covers.

An item is a sender (a customer ID and email pair), an order or a file. Matched messages are counted
by sender. Covered messages are counted by order, or by sender if they have no order ID.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.identity import identifiers
from orderlake.operators.erasure import matching
from orderlake.operators.skew import HotKeys, salted_join
from orderlake.sources.scratch import ScratchDir, materialize

_COUNT_COLUMNS = ("matched", "messages", "orders", "files")
_LOCATION_COLUMNS = ("order_id", "source_file", "batch")


def receipts(messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the messages each request matches and the messages, orders and files it covers."""
    subjects = requests.select("request_id", identifiers().alias("subject"))
    with ScratchDir(messages.sparkSession, "receipts") as scratch:
        sender = F.to_json(identifiers()).alias("sender")
        matches = (
            matching(messages, requests)
            .groupBy("identifier", sender, *_LOCATION_COLUMNS)
            .count()
        )
        items = scratch.keep(_build_receipt_items(messages, scratch.keep(matches)))
        per_request = salted_join(
            subjects, _aggregate_by_subject(subjects, items), ["subject"], "left"
        )
        return materialize(per_request.drop("subject").fillna(0, _COUNT_COLUMNS))


def _receipt_aggregates() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.max("last_batch").alias("last_batch"),
    ]


def _build_receipt_items(messages: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per identifier and covered ``item``, with its ``kind`` and receipt counts."""
    identifier_orders = matches.select("identifier", "order_id").dropna().distinct()
    order_ids = identifier_orders.select("order_id").distinct()
    locations = salted_join(
        messages.select(*_LOCATION_COLUMNS), order_ids, ["order_id"], "left_semi"
    )
    covered = salted_join(
        identifier_orders, locations.groupBy(*_LOCATION_COLUMNS).count(), ["order_id"]
    )

    def unpivot_items(df: DataFrame, *kinds: str) -> DataFrame:
        flagged = df.withColumn("orderless", F.col("order_id").isNull())
        return flagged.unpivot(
            ["identifier", "batch", "count", "orderless"], kinds, "kind", "item"
        )

    def count_messages_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    kind = F.col("kind")
    is_sender = kind == "sender"
    is_order = kind == "order_id"
    return (
        unpivot_items(matches, "sender", "source_file")
        .unionByName(unpivot_items(covered, "order_id", "source_file"))
        .groupBy("identifier", "kind", "item")
        .agg(
            count_messages_if(is_sender).alias("matched"),
            count_messages_if(is_order | (is_sender & F.col("orderless"))).alias(
                "messages"
            ),
            is_order.cast("bigint").alias("orders"),
            (kind == "source_file").cast("bigint").alias("files"),
            F.max("batch").alias("last_batch"),
        )
    )


def _aggregate_by_subject(subjects: DataFrame, items: DataFrame) -> DataFrame:
    """Compute receipt totals per ``subject``, the one or two identifiers in a request."""
    subject_ids = subjects.select(
        "subject", F.explode("subject").alias("identifier")
    ).distinct()
    hot_keys = HotKeys(
        subject_ids.select("identifier").union(items.select("identifier")),
        ["identifier"],
    )

    totals = items.groupBy("identifier").agg(
        F.count("*").alias("size"), *_receipt_aggregates()
    )
    by_size = F.struct("size", "identifier", *_COUNT_COLUMNS, "last_batch")
    ranked = (
        hot_keys.join(subject_ids, totals, ["identifier"])
        .groupBy("subject")
        .agg(
            F.max(by_size).alias("larger"),
            F.min(by_size)["identifier"].alias("identifier"),
        )
    )
    smaller = ranked.filter(F.col("identifier") != F.col("larger.identifier"))
    additional_items = (
        hot_keys.join(items, smaller, ["identifier"])
        .withColumn("identifier", F.col("larger.identifier"))
        .join(items, ["identifier", "kind", "item"], "left_anti")
    )
    return (
        ranked.select("subject", "larger.*")
        .unionByName(additional_items, allowMissingColumns=True)
        .groupBy("subject")
        .agg(*_receipt_aggregates())
    )
