"""Daily full reload, from landing zone batches to validated revenue."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import versions
from orderlake.plans import layers
from orderlake.plans.bookmark import commit_batches, get_committed_batches
from orderlake.plans.gate import enforce_quality_gate, require_quality_limit
from orderlake.plans.intake import load_bronze
from orderlake.plans.steps import DEFAULT_RETRY, RetryPolicy, run_steps
from orderlake.sources.lakehouse import MANUAL_RUN, Lakehouse
from orderlake.sources.landing import LandingZone
from orderlake.sources.scratch import ScratchDir


def refresh(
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
    """Rebuild bronze, silver and gold from the entire landing zone, and bookmark its batches.

    Silver is validated before gold is written, so a failed run leaves the last good report in place.
    With ``max_bad_pct``, invalid orders are quarantined and excluded from gold; the run fails if
    their percentage exceeds that threshold. Fraud signals are also rebuilt if ``signals`` is set or
    the table already exists. An interrupted run is safe to rerun.
    """
    lake = Lakehouse(spark, lake_root)
    landing = LandingZone(spark, landing_path)
    require_quality_limit(lake, max_bad_pct)
    gate_enabled = max_bad_pct is not None
    signals = signals or lake.fraud_signals.exists()
    batches = landing.batches()

    with ScratchDir(spark, "refresh") as scratch:

        @cache
        def get_latest_orders() -> DataFrame:
            latest_df = versions.to_silver(lake.bronze.read(), versions.FEED_ORDER)
            return scratch.keep(latest_df) if gate_enabled else latest_df

        steps = {
            "bronze": lambda: load_bronze(lake, landing, run_id, batches),
            "gate": lambda: enforce_quality_gate(
                lake, get_latest_orders(), max_bad_pct, run_id
            ),
            "silver": lambda: layers.replace_silver(lake, get_latest_orders(), run_id),
            "checks": lambda: layers.check_silver(lake),
            "quarantine": lambda: layers.build_quarantine(lake, run_id),
            "signals": lambda: layers.build_fraud_signals(
                lake, lake.silver.read(), run_id
            ),
            "gold": lambda: layers.build_gold(
                lake, lake.reported_orders().read(), run_id
            ),
            "bookmark": lambda: commit_batches(
                lake, {*batches} - get_committed_batches(lake), run_id
            ),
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
