"""Readers for a directory of exported tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.sources.tables import Table

EXPORTED_TABLES = {
    "order_messages": schemas.BRONZE,
    "landing_lines": schemas.LANDING_LINES,
    "stored_orders": schemas.SILVER,
    "fraud_reviews": schemas.FRAUD_REVIEWS,
    "erasure_requests": schemas.ERASURE_REQUESTS,
    "batch_commits": schemas.BATCH_COMMITS,
    "run_log": schemas.RUN_LOG,
}


def get_exported_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Return the ``Table`` for a name in ``EXPORTED_TABLES``."""
    return Table(spark, f"{data_dir}/{name}.parquet", EXPORTED_TABLES[name])


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table with its declared schema to avoid a schema inference job."""
    return get_exported_table(spark, data_dir, name).read()
