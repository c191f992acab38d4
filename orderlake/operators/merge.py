"""Upsert new versions into stored orders and audit the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.versions import VERSION_ORDER, get_latest_per_key
from orderlake.schemas import ORDER_COLUMNS


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str] = ("order_id",),
    order_by: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Return the latest row per key across both inputs. Older versions never replace newer ones."""
    return get_latest_per_key(target.unionByName(updates), keys, order_by)


def upsert_with_outcome(
    target: DataFrame, updates: DataFrame, order_by: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return the :func:`upsert` result with an ``outcome`` column: inserted, updated or kept."""
    version = F.struct(*order_by)
    combined = target.withColumn("_stored", version).unionByName(
        updates, allowMissingColumns=True
    )
    outcome = (
        F.when(F.col("_before").isNull(), "inserted")
        .when(version > F.col("_before"), "updated")
        .otherwise("kept")
    )
    merged = get_latest_per_key(
        combined, ["order_id"], order_by, _before=F.max("_stored")
    )
    return merged.select(*target.columns, outcome.alias("outcome"))


def _pair_latest_versions(target: DataFrame, versions: DataFrame) -> DataFrame:
    """Pair each order's latest ``stored`` (target) and ``offered`` (source) versions.

    Uses a single shuffle and no join.
    """

    def select_version(df: DataFrame, alias: str) -> DataFrame:
        return df.select("order_id", F.struct(*VERSION_ORDER).alias(alias))

    return (
        select_version(target, "stored")
        .unionByName(select_version(versions, "offered"), allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.max("stored").alias("stored"),
            F.max("offered").alias("offered"),
            F.count("stored").alias("stored_rows"),
        )
    )


def audit_silver_drift(silver: DataFrame, versions: DataFrame) -> DataFrame:
    """Return orders that differ between the stored silver table and a rebuild from all versions."""
    column_diffs = [
        F.when(~F.col("stored")[name].eqNullSafe(F.col("offered")[name]), name)
        for name in sorted(set(ORDER_COLUMNS) - {"order_id"})
    ]
    mismatched_columns = F.concat_ws(",", *column_diffs)
    finding = (
        F.when(F.col("stored_rows") > 1, "repeated")
        .when(F.col("offered").isNull(), "only_stored")
        .when(F.col("stored").isNull(), "only_rebuilt")
        .when(mismatched_columns != "", "different")
    )
    return (
        _pair_latest_versions(silver, versions)
        .withColumn("finding", finding)
        .dropna(subset=["finding"])
        .select(
            "order_id",
            "finding",
            F.when(F.col("finding") == "different", mismatched_columns).alias(
                "differing"
            ),
            "stored_rows",
        )
    )


def count_batch_outcomes(versions: DataFrame) -> DataFrame:
    """Count the inserted, updated, replayed and outdated (late-arriving) orders in each batch."""
    # Wrap in a struct so that an unparseable (null) timestamp sorts lowest and can be
    # distinguished from a missing version.
    per_batch = versions.groupBy("order_id", "batch").agg(
        F.struct(F.max("updated_at").alias("updated_at")).alias("offered")
    )
    # Window partitions stay small: at most one row per order and batch, regardless of message count.
    prior_batches = Window.partitionBy("order_id").orderBy("batch")
    prior_batches = prior_batches.rowsBetween(Window.unboundedPreceding, -1)
    incoming = F.col("offered")
    existing = F.col("known")
    return (
        per_batch.withColumn("known", F.max(incoming).over(prior_batches))
        .groupBy("batch")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(existing.isNull()).alias("inserted"),
            F.count_if(incoming > existing).alias("updated"),
            F.count_if(incoming == existing).alias("replayed"),
            F.count_if(incoming < existing).alias("outdated"),
        )
    )
