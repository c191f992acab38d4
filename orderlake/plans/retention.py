"""Expire raw batches, which contain PII, once they are loaded and past the retention period."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.convert import batch_time
from orderlake.sources.lakehouse import Lakehouse
from orderlake.sources.landing import LandingZone
from orderlake.sources.scratch import materialize

RETENTION = timedelta(days=30)


def build_retention_report(
    landing: LandingZone,
    commits_df: DataFrame,
    as_of: datetime,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Return each raw batch's size and ``state``: kept, expired, or held (overdue but not loaded)."""
    batch_sizes_df = (
        landing.read_lines()
        .groupBy("batch")
        .agg(
            F.count_distinct("source_file").alias("files"),
            F.count("*").alias("line_count"),
        )
    )
    loaded_df = commits_df.select("batch", F.lit(True).alias("loaded")).distinct()
    past_retention = batch_time(F.col("batch")) < F.lit(as_of - retention)
    state = (
        F.when(past_retention & F.col("loaded"), "expired")
        .when(past_retention, "held")
        .otherwise("kept")
    )
    return batch_sizes_df.join(loaded_df, "batch", "left").select(
        "batch", state.alias("state"), "files", "line_count"
    )


def expire_batches(
    lake: Lakehouse,
    landing: LandingZone,
    as_of: datetime,
    delete_folder: Callable[[str], None],
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Log the retention report, call ``delete_folder`` on each expired folder, and return the report.

    The caller owns the landing zone and so supplies the callback, such as the storage service's
    delete call. The report is logged first so that every deletion has an audit record.
    """
    report_df = materialize(
        build_retention_report(landing, lake.commits.read_or_empty(), as_of, retention)
    )
    lake.retention_log.append(report_df.withColumn("as_of", F.lit(as_of)))
    for folder in get_expired_folders(landing, report_df):
        delete_folder(folder)
    return report_df


def get_expired_folders(landing: LandingZone, report_df: DataFrame) -> list[str]:
    """Return the folders of the batches that :func:`build_retention_report` marked as expired."""
    expired_batches = landing.lines.partitions_of(
        report_df.filter(F.col("state") == "expired")
    )
    return [
        folder
        for batch, folder in landing.lines.folders().items()
        if batch in expired_batches
    ]
