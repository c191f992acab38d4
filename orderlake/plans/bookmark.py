"""Job bookmark tracking the batches that daily runs have loaded and published.

The bookmark is a set because a single high-water mark would miss late-arriving batches.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.versions import FEED_ORDER, VERSION_ORDER
from orderlake.sources.frames import create_single_row_df
from orderlake.sources.lakehouse import Lakehouse
from orderlake.sources.landing import LandingZone


def get_committed_batches(lake: Lakehouse) -> set[str]:
    """Return the batches recorded in the bookmark."""
    return (
        set(lake.bronze.partitions_of(lake.commits.read()))
        if lake.commits.exists()
        else set()
    )


def pending_batches(lake: Lakehouse, landing: LandingZone) -> list[str]:
    """List uncommitted batches in the landing zone without scanning committed directories."""
    committed = get_committed_batches(lake)
    return landing.batches(lambda batch: batch not in committed)


def commit_batches(lake: Lakehouse, batches: Collection[str], run_id: str) -> None:
    """Add batches to the bookmark."""
    if batches:
        commit = create_single_row_df(
            lake.spark, run_id=F.lit(run_id), committed_at=F.current_timestamp()
        )
        lake.commits.append(
            commit.select(F.explode(F.lit(sorted(batches))).alias("batch"), "*")
        )


def filter_published_messages(lake: Lakehouse, bronze: DataFrame) -> DataFrame:
    """Return the messages a rebuild may use: only committed batches if there are daily runs."""
    if not _has_daily_runs(lake):
        return bronze
    return bronze.filter(F.col("batch").isin(get_committed_batches(lake)))


def get_version_order(lake: Lakehouse) -> Sequence[str]:
    """Return the version ordering columns. With daily runs, ingestion time must not break ties."""
    return FEED_ORDER if _has_daily_runs(lake) else VERSION_ORDER


def _has_daily_runs(lake: Lakehouse) -> bool:
    return lake.commits.exists() or lake.rejected.exists()
