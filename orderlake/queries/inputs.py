"""Input datasets and sandbox helpers shared by the queries."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.versions import current_orders, to_versions
from orderlake.plans.incremental import refresh_incrementally
from orderlake.plans.steps import RetryPolicy
from orderlake.sources.exports import read_export
from orderlake.sources.lakehouse import Lakehouse
from orderlake.sources.landing import LandingZone
from orderlake.sources.scratch import ScratchDir, materialize

# Reference time for time-dependent reports: noon after the export's last batch.
AS_OF = datetime(2025, 4, 7, 12, tzinfo=UTC)
# Cutoff time of the export's last batch.
STREAM_END = datetime(2025, 4, 7, 3, tzinfo=UTC)

# Sandbox runs are interactive, so retry failed steps without a delay.
IMMEDIATE_RETRY = RetryPolicy(pause_seconds=0)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze export, which has one row per message received."""
    return read_export(spark, data_dir, "order_messages")


def versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order versions, dropping the unused ``source_file`` to reduce shuffle size."""
    return to_versions(messages(spark, data_dir).drop("source_file"))


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order."""
    return current_orders(versions(spark, data_dir))


def materialize_current_orders(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the given columns of the current orders for reports that read them repeatedly."""
    return materialize(current(spark, data_dir).select(*columns))


def split_by_commit(
    spark: SparkSession, data_dir: str, df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (committed, uncommitted) by whether their batch is in the bookmark."""
    commits_df = read_export(spark, data_dir, "batch_commits")
    return df.join(commits_df, "batch", "left_semi"), df.join(
        commits_df, "batch", "left_anti"
    )


def split_lines_by_commit(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the archived lines into on-time (committed) and late (uncommitted) batches."""
    return split_by_commit(
        spark, data_dir, read_export(spark, data_dir, "landing_lines")
    )


class Sandbox(ScratchDir):
    """An empty landing zone and lakehouse in a scratch directory, for running jobs end to end."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, "sandbox")
        self.landing = LandingZone(spark, self.path("landing"))
        self.lake = Lakehouse(spark, self.path("lake"))

    def land_and_load(
        self,
        lines_df: DataFrame,
        run_id: str,
        refresh_fn: Callable[..., Lakehouse] = refresh_incrementally,
        **options: object,
    ) -> None:
        """Write archived lines to the landing zone and run a refresh (incremental by default)."""
        self.landing.write_lines(lines_df)
        refresh_fn(
            self.spark,
            self.landing.path,
            self.lake.root,
            run_id,
            retry=IMMEDIATE_RETRY,
            **options,
        )


def create_landed_sandbox(
    spark: SparkSession, data_dir: str, original_files: bool = False
) -> Sandbox:
    """Create a sandbox and land all archived lines, optionally under their original file names."""
    sandbox = Sandbox(spark)
    write_fn = (
        sandbox.landing.restore_files if original_files else sandbox.landing.write_lines
    )
    write_fn(read_export(spark, data_dir, "landing_lines"))
    return sandbox
