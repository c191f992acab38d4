"""Data quality checks, reported as one row per check and enforced together."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.errors import ChecksFailed
from orderlake.operators.revenue import GOLD_KEY, daily_revenue, diff_gold
from orderlake.schemas import RESTRICTED_COLUMNS
from orderlake.sources.frames import create_single_row_df


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their row count (``copies``) and any extra aggregates."""
    aggregates = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("copies"), *aggregates)
    return key_counts.filter(F.col("copies") > 1)


def unique_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Check key uniqueness, counting one violation per distinct duplicated key."""
    return find_duplicate_keys(df, keys).agg(F.count("*").alias("violations"))


def check_columns_absent(df: DataFrame, forbidden_columns: Sequence[str]) -> DataFrame:
    """Count one violation per forbidden column in the schema, without scanning any data."""
    violation_count = len(set(forbidden_columns) & set(df.columns))
    return create_single_row_df(
        df.sparkSession, violations=F.lit(violation_count).cast("bigint")
    )


def run_checks(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Return one report row per named check. A check is a one-row DataFrame with ``violations``."""
    passed = (F.col("violations") == 0).alias("passed")
    results = [
        check.select(F.lit(name).alias("check_name"), passed, "violations")
        for name, check in checks.items()
    ]
    return reduce(DataFrame.unionByName, results)


def run_silver_checks(silver: DataFrame) -> DataFrame:
    """Report whether the silver table has one row per order and no PII columns."""
    return run_checks(
        {
            "one_row_per_order_id": unique_key(silver, ["order_id"]),
            "no_pii_column": check_columns_absent(silver, RESTRICTED_COLUMNS),
        }
    )


def run_gold_checks(gold: DataFrame, orders: DataFrame) -> DataFrame:
    """Report whether the gold table has one row per day and zone and reconciles with ``orders``."""
    differences = diff_gold(gold, daily_revenue(orders))
    return run_checks(
        {
            "one_row_per_day_and_zone": unique_key(gold, GOLD_KEY),
            "agrees_with_orders": differences.agg(F.count("*").alias("violations")),
        }
    )


def enforce_checks(report: DataFrame) -> None:
    """Evaluate every check in a report and, if any fail, raise one error listing all failures."""
    failures = [
        f"{check.check_name} (violations: {check.violations})"
        for check in report.collect()
        if not check.passed
    ]
    if failures:
        raise ChecksFailed(f"failed checks: {', '.join(failures)}")
