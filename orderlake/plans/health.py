"""Lakehouse-wide health checks for alerting, independent of any pipeline run."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators import checks, monitoring
from orderlake.sources.lakehouse import Lakehouse


def build_health_report(
    lake: Lakehouse, as_of: datetime, max_age: timedelta = monitoring.MAX_AGE
) -> DataFrame:
    """Run the silver and gold checks, and check that gold was published within ``max_age``."""
    gold_runs_df = lake.run_log.read_or_empty().filter(F.col("step") == "gold")
    freshness_df = monitoring.compute_freshness(
        gold_runs_df, [], "logged_at", as_of, max_age
    )
    violations_df = freshness_df.select(
        F.col("stale").cast("bigint").alias("violations")
    )
    return (
        checks.run_silver_checks(lake.silver.read_as_stored())
        .unionByName(
            checks.run_gold_checks(
                lake.gold.read_or_empty(), lake.reported_orders().read()
            )
        )
        .unionByName(checks.run_checks({"gold_is_fresh": violations_df}))
    )
