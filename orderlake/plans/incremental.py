"""Incremental daily load: read only new batches and rewrite only the affected weeks.

The write order makes it safe to rerun after a failure at any point. Each batch overwrites its own
bronze partition. Affected days are marked stale before the merge, which is idempotent. The stale
markers are cleared once gold is up to date, and the bookmark is committed last.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.key_set import KeySet
from orderlake.operators.merge import upsert
from orderlake.operators.versions import (
    FEED_ORDER,
    VERSION_ORDER,
    to_silver,
    to_versions,
)
from orderlake.plans import stale
from orderlake.plans.bookmark import commit_batches, pending_batches
from orderlake.plans.gate import enforce_quality_gate, require_quality_limit
from orderlake.plans.intake import BatchIngestion
from orderlake.plans.layers import build_quarantine, check_silver
from orderlake.plans.steps import DEFAULT_RETRY, RetryPolicy, run_steps
from orderlake.sources.lakehouse import MANUAL_RUN, Lakehouse
from orderlake.sources.landing import LandingZone
from orderlake.sources.scratch import ScratchDir


def ingest(lake: Lakehouse, landing: LandingZone, run_id: str = MANUAL_RUN) -> None:
    """Load the pending batches into bronze and bookmark them, for a bronze-only lakehouse."""
    batches = pending_batches(lake, landing)
    if not batches:
        lake.log(run_id, "bronze", 0, "no new batches")
        return
    with ScratchDir(lake.spark, "intake") as scratch:
        BatchIngestion(lake, landing, batches, scratch).store(run_id)
    commit_batches(lake, batches, run_id)


def merge_into_silver(
    lake: Lakehouse, changes_df: DataFrame, order_by: Sequence[str] = VERSION_ORDER
) -> int:
    """Upsert typed order versions into silver and return the number of rows rewritten.

    Only changed orders are shuffled, and only those with multiple versions are ranked. They are
    matched by ID hash, so ``changes_df`` is scanned several times but never materialized. Other
    rows in the affected partitions pass through unchanged. In all other partitions, only the ID,
    order time and batch columns are read.
    """
    silver = lake.silver
    changes_df = _with_id_hash(changes_df)
    with ScratchDir(lake.spark, "merge") as scratch:
        id_counts_df = scratch.keep(changes_df.groupBy("_id").count())
        changed_keys = KeySet(id_counts_df, "_id", scratch)
        # An update may change an order's date, so both the old and new dates become stale.
        affected_df = changed_keys.among(
            _with_id_hash(silver.read_or_empty())
        ).unionByName(changes_df)
        partitions = stale.mark_order_days_stale(lake, affected_df)
        matched_df, unchanged_df = changed_keys.sift(
            _with_id_hash(silver.read_partitions(partitions))
        )
        duplicate_ids_df = (
            id_counts_df.filter(F.col("count") > 1)
            .select("_id")
            .union(matched_df.select("_id"))
        )
        upserts_df, inserts_df = KeySet(
            scratch.keep(duplicate_ids_df), "_id", scratch
        ).sift(changes_df)
        latest_df = upsert(
            matched_df.drop("_id"), upserts_df.drop("_id"), order_by=order_by
        )
        merged_df = silver.gathered(latest_df.unionByName(inserts_df.drop("_id")))
        orders_df = unchanged_df.drop("_id").unionByName(merged_df)
        return silver.replace_partitions(orders_df, partitions, scattered=False)


def _with_id_hash(orders_df: DataFrame) -> DataFrame:
    """Add the ID hash ``_id``. Collisions only cause extra ranking, which is still done per order."""
    return orders_df.withColumn("_id", F.xxhash64("order_id"))


def refresh_incrementally(
    spark: SparkSession,
    landing_path: str,
    lake_root: str,
    run_id: str = MANUAL_RUN,
    *,
    max_bad_pct: float | None = None,
    signals: bool = False,
    retry: RetryPolicy = DEFAULT_RETRY,
    until: str | None = None,
) -> Lakehouse:
    """Update bronze, silver and gold from new batches only, with the same result as a full reload.

    With ``max_bad_pct``, the quality gate first validates the latest versions in the new batches.
    If it fails, the batches stay pending and no layer changes. Fraud signals are also refreshed if
    ``signals`` is set or the table already exists.
    """
    lake = Lakehouse(spark, lake_root)
    landing = LandingZone(spark, landing_path)
    require_quality_limit(lake, max_bad_pct)
    gate_enabled = max_bad_pct is not None
    if gate_enabled and lake.gold.exists() and not lake.has_gate():
        raise ValueError(
            f"gold in {lake.root} counts bad orders; add the gate with a full reload"
        )
    batches = pending_batches(lake, landing)
    if not batches:
        lake.log(run_id, "bronze", 0, "no new batches")
        return lake

    def update_silver() -> None:
        changes_df = to_versions(lake.bronze.read_partitions(batches))
        lake.log(
            run_id,
            "silver",
            merge_into_silver(lake, changes_df, FEED_ORDER),
            "touched weeks",
        )

    def update_gold() -> None:
        lake.log(run_id, "gold", stale.refresh_stale_days(lake), "touched weeks")

    signals = signals or lake.fraud_signals.exists()
    with ScratchDir(spark, "intake") as scratch:
        ingestion = BatchIngestion(lake, landing, batches, scratch)

        def run_quality_gate() -> None:
            enforce_quality_gate(
                lake, to_silver(ingestion.messages), max_bad_pct, run_id
            )

        steps = {
            "gate": run_quality_gate,
            "bronze": lambda: ingestion.store(run_id),
            "silver": update_silver,
            "checks": lambda: check_silver(
                lake, stale.read_stale_markers(lake).partitions
            ),
            "quarantine": lambda: build_quarantine(
                lake, run_id, stale.read_stale_markers(lake).partitions
            ),
            "signals": lambda: stale.refresh_signals(lake, run_id),
            "gold": update_gold,
            "bookmark": lambda: commit_batches(lake, batches, run_id),
        }
        run_steps(
            spark,
            steps,
            retry,
            until,
            gate=gate_enabled,
            quarantine=gate_enabled,
            signals=signals,
        )
    return lake
