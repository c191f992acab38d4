"""Data quality gate: invalid orders are quarantined, and too many of them block the gold write.

The gate runs before silver is updated, so no other job can publish rejected data.
Once a lakehouse has a gate, gold includes only valid orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators import quality
from orderlake.sources.lakehouse import Lakehouse


def require_quality_limit(lake: Lakehouse, max_bad_pct: float | None) -> None:
    """Raise if the lakehouse has a quality gate but no threshold is given, which would bypass it."""
    if max_bad_pct is None and (lake.has_gate() or lake.rejected.exists()):
        raise ValueError(
            f"{lake.root} has a quality gate, so a run needs a limit for bad orders"
        )


def enforce_quality_gate(
    lake: Lakehouse, orders_df: DataFrame, max_bad_pct: float, run_id: str
) -> None:
    """Validate current orders and log the result. If too many are invalid, store those and raise."""
    total_count, invalid_count = orders_df.agg(
        F.count("*"), F.count_if(quality.reasons() != "")
    ).first()
    passed = quality.is_within_limit(invalid_count, total_count, max_bad_pct)
    if not passed or lake.rejected.exists():
        _, invalid_df = quality.split_valid(orders_df)
        lake.rejected.replace(invalid_df.limit(0) if passed else invalid_df)
    status = "passed" if passed else "failed"
    lake.log(run_id, "bad_orders", invalid_count, f"of {total_count} checked")
    lake.log(
        run_id,
        "gate",
        total_count,
        f"{status}: {invalid_count} bad orders, limit {max_bad_pct:g}%",
    )
    quality.enforce_limit(f"run {run_id}", invalid_count, total_count, max_bad_pct)
