"""Deduplicate a feed of re-sent, updated and late-arriving messages to one row per order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.convert import safe_decimal, safe_timestamp
from orderlake.schemas import RESTRICTED_COLUMNS

# The latest version sorts highest, with nulls lowest. The columns after the first two timestamps
# are only tie-breakers that make the choice between conflicting messages deterministic.
VERSION_ORDER = (
    "updated_at",
    "ingested_at",
    "batch",
    "amount",
    "customer_id",
    "card_id",
    "zone",
    "status",
    "order_ts",
)
# For incremental loads that must match a full reload, where all ingestion times are equal.
FEED_ORDER = tuple(column for column in VERSION_ORDER if column != "ingested_at")

CONVERSIONS = {
    "amount": safe_decimal,
    "order_ts": safe_timestamp,
    "updated_at": safe_timestamp,
}


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, plus any ``aggregates`` over the key's rows.

    Nulls sort lowest, and columns outside ``order_by`` break remaining ties. Partial aggregation
    reduces each key to one row per task before the shuffle, so hot keys do not cause skew.
    """
    other_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    grouped = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_latest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    output_columns = [
        name if name in keys else F.col("_latest")[name].alias(name)
        for name in df.columns
    ]
    return grouped.select(*output_columns, *aggregates)


def drop_restricted(
    df: DataFrame, columns: Sequence[str] = RESTRICTED_COLUMNS
) -> DataFrame:
    """Drop the PII columns that must not leave bronze."""
    return df.drop(*columns)


def to_versions(messages: DataFrame) -> DataFrame:
    """Cast message fields to their target types and drop PII. Invalid values become null."""
    converted = {name: convert(F.col(name)) for name, convert in CONVERSIONS.items()}
    return drop_restricted(messages).withColumns(converted)


def current_orders(versions: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest version of each order. Versions with a null ID count as one order."""
    return get_latest_per_key(versions, ["order_id"], VERSION_ORDER, **aggregates)


def to_silver(bronze: DataFrame, order_by: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """Deduplicate bronze into silver, casting first so timestamps are not compared as strings."""
    return get_latest_per_key(to_versions(bronze), ["order_id"], order_by)


def drop_null_order_ids(versions: DataFrame) -> DataFrame:
    """Drop versions with a null ``order_id``, for per-order lifecycle analysis."""
    return versions.filter(F.col("order_id").isNotNull())
