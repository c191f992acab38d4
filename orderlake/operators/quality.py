"""Order validation rules and data quality gates for each release stage."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.errors import QualityGateFailed
from orderlake.functions.orders import has_status
from orderlake.schemas import STATUSES

# Maximum percentage of invalid orders allowed in each release stage.
STAGE_LIMITS = {"dev": 20, "test": 5, "prod": 1}


def get_quarantine_conditions() -> dict[str, Column]:
    """Map each quarantine reason to its condition on a converted order, in reporting order."""
    return {
        "amount_null": F.col("amount").isNull(),
        "amount_negative": F.col("amount") < 0,
        "status_unknown": ~has_status(*STATUSES),
        "customer_missing": F.col("customer_id").isNull(),
        "order_id_missing": F.col("order_id").isNull(),
        "order_ts_invalid": F.col("order_ts").isNull(),
        "updated_at_invalid": F.col("updated_at").isNull(),
    }


def reasons(conditions: Mapping[str, Column] | None = None) -> Column:
    """Return a row's comma-separated quarantine reasons, or an empty string if it is valid."""
    checks = get_quarantine_conditions() if conditions is None else conditions
    return F.concat_ws(
        ",", *(F.when(condition, reason) for reason, condition in checks.items())
    )


def split_valid(
    orders: DataFrame, conditions: Mapping[str, Column] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split orders into valid and invalid rows, adding ``reasons`` to the invalid ones.

    For revenue, deduplicate to current orders first: quarantining an invalid refund message before
    selecting the latest version would make the earlier delivered version current again.
    """
    invalid = orders.withColumn("reasons", reasons(conditions)).filter(
        F.col("reasons") != ""
    )
    return orders.filter(reasons(conditions) == ""), invalid


def is_within_limit(
    bad_count: Column | int, total_count: Column | int, max_bad_pct: Column | float
) -> Column | bool:
    """Check that at most ``max_bad_pct``% of rows are bad. Avoids division so empty input passes."""
    return 100 * bad_count <= max_bad_pct * total_count


def build_gate_report(
    orders: DataFrame, limits: Mapping[str, int] = STAGE_LIMITS
) -> DataFrame:
    """Report whether the current orders pass each release stage's quality gate."""
    stages = [
        F.struct(F.lit(stage).alias("stage"), F.lit(limit).alias("max_bad_pct"))
        for stage, limit in limits.items()
    ]
    total_count = F.col("orders")
    bad_count = F.col("bad_orders")
    return (
        orders.agg(
            F.count("*").alias("orders"),
            F.count_if(reasons() != "").alias("bad_orders"),
        )
        .select(F.inline(F.array(*stages)), total_count, bad_count)
        .withColumn("bad_pct", F.try_divide(100 * bad_count, total_count))
        .withColumn(
            "passed", is_within_limit(bad_count, total_count, F.col("max_bad_pct"))
        )
    )


def enforce_limit(
    stage: str, bad_count: int, total_count: int, max_bad_pct: float
) -> None:
    """Raise ``QualityGateFailed`` with the stage, percentage and limit if the limit is exceeded."""
    if not is_within_limit(bad_count, total_count, max_bad_pct):
        raise QualityGateFailed(
            f"{stage}: {100 * bad_count / total_count:.2f}% of orders are bad "
            f"({bad_count} of {total_count}), over the limit of {max_bad_pct:g}%"
        )


def enforce_stage_limit(report: DataFrame, stage: str) -> None:
    """Enforce the quality gate for ``stage`` using the output of :func:`build_gate_report`."""
    stage_row = report.filter(F.col("stage") == stage).first()
    if stage_row is None:
        raise ValueError(f"the report has no stage {stage!r}")
    enforce_limit(stage, stage_row.bad_orders, stage_row.orders, stage_row.max_bad_pct)
