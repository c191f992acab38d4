"""Compact small files into larger sorted files and benchmark the effect on queries."""

import dataclasses
import math
import time
from collections.abc import Callable, Collection
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.errors import VerificationFailed
from orderlake.operators.checks import unique_key
from orderlake.operators.revenue import daily_revenue
from orderlake.operators.versions import to_silver
from orderlake.session import with_settings
from orderlake.sources.footers import estimate_scan_cost, get_scanned_columns
from orderlake.sources.frames import create_single_row_df
from orderlake.sources.scratch import ScratchDir
from orderlake.sources.tables import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024
# A partition is compacted if its average file size is below this fraction of the target.
_SMALL_FILE_RATIO = 0.25
# Multiple row groups per file allow data skipping on lookups and parallel reads of one file.
_ROW_GROUP_OPTIONS = {"parquet.block.size": str(16 * 1024 * 1024)}


class FileStats(NamedTuple):
    """File count, total bytes and row count for a set of data files."""

    files: int = 0
    bytes: int = 0
    rows: int = 0


def get_partition_stats(
    table: Table, partitions: Collection[str]
) -> dict[str, FileStats]:
    """Return file statistics for each given non-empty partition without reading data columns."""
    if not partitions:
        return {}
    stats_df = (
        table.read_partitions(partitions)
        .groupBy(table.partitioning.name, "_metadata.file_path", "_metadata.file_size")
        .count()
        .groupBy(table.partitioning.name)
        .agg(F.count("*"), F.sum("file_size"), F.sum("count"))
    )
    return {name: FileStats(*stats) for name, *stats in stats_df.collect()}


def compact(
    table: Table,
    log_table: Table,
    sort_by: str = "order_id",
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Rewrite partitions made up of small files into fewer files, sorted by ``sort_by``.

    The table's path and partitioning are unchanged, so existing readers keep working, and a second
    compaction is a no-op. The new files are staged and their row count is verified before they
    replace the old ones.
    """
    stats_before = {
        name: stats
        for name, stats in get_partition_stats(table, table.folders()).items()
        if stats.files > 1
        and stats.bytes / stats.files < _SMALL_FILE_RATIO * target_file_bytes
    }
    if not stats_before:
        return
    sort_columns = [table.partitioning.name, sort_by]
    large_partitions = [
        name for name, stats in stats_before.items() if stats.bytes > target_file_bytes
    ]
    # Only large partitions are split into ranges. Salt the sort key, or a hot key would end up in
    # a single file regardless of its size.
    salt = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    range_key = F.when(
        table.partitioning.value().isin(large_partitions), F.struct(sort_by, salt)
    )
    num_files = math.ceil(_sum_file_stats(stats_before).bytes / target_file_bytes)

    with ScratchDir(table.spark, "compaction") as scratch:
        staging_table = dataclasses.replace(table, path=scratch.path("staged"))
        df = table.read_partitions(stats_before).withColumn("_within", range_key)
        df = df.repartitionByRange(num_files, table.partitioning.name, "_within")
        staging_table.replace(df.drop("_within").sortWithinPartitions(*sort_columns))
        if (row_count := staging_table.read().count()) != _sum_file_stats(
            stats_before
        ).rows:
            raise VerificationFailed(
                f"compaction has {row_count} rows instead of {_sum_file_stats(stats_before).rows}"
            )
        # Read each staged file in a single task so that it is not split again on write.
        no_split_settings = {
            "spark.sql.files.maxPartitionBytes": str(2 * target_file_bytes),
            "spark.sql.files.minPartitionNum": "1",
        }
        with with_settings(table.spark, no_split_settings):
            table.with_options(_ROW_GROUP_OPTIONS).replace_partitions(
                staging_table.read().sortWithinPartitions(*sort_columns)
            )

    metrics = {
        f"{metric}_{phase}": F.lit(value).cast("bigint")
        for phase, stats in (
            ("before", stats_before),
            ("after", get_partition_stats(table, stats_before)),
        )
        for metric, value in _sum_file_stats(stats)._asdict().items()
    }
    log_table.append(
        create_single_row_df(
            log_table.spark,
            compacted_at=F.current_timestamp(),
            table=F.lit(table.name),
            **metrics,
        )
    )


def benchmark_jobs(bronze: Table, order_id: str, repeats: int = 2) -> DataFrame:
    """Benchmark the daily jobs and a single-order lookup against bronze's current file layout.

    Returns one row per ``job`` with the number of ``files`` it reads rows from, the ``bytes`` of
    footers and column chunks it cannot skip, and its fastest run time in ``seconds``.
    """
    jobs: dict[str, Callable[[DataFrame], DataFrame]] = {
        "daily_revenue": lambda df: daily_revenue(to_silver(df)),
        "uniqueness_check": lambda df: unique_key(df, ["order_id"]),
        "order_lookup": lambda df: df.filter(F.col("order_id") == order_id),
    }
    results = []
    for name, job in jobs.items():
        query_df = job(bronze.read())
        equality_filters = {"order_id": order_id} if name == "order_lookup" else {}
        num_files, num_bytes = estimate_scan_cost(
            bronze.spark, bronze.path, get_scanned_columns(query_df), equality_filters
        )
        results.append(
            create_single_row_df(
                bronze.spark,
                job=F.lit(name),
                files=F.lit(num_files).cast("bigint"),
                bytes=F.lit(num_bytes).cast("bigint"),
                seconds=F.lit(min(_time_query(query_df) for _ in range(repeats))),
            )
        )
    return reduce(DataFrame.unionByName, results)


def _sum_file_stats(partition_stats: dict[str, FileStats]) -> FileStats:
    return FileStats(*map(sum, zip(*partition_stats.values())))


def _time_query(df: DataFrame) -> float:
    start_time = time.perf_counter()
    df.write.format("noop").mode("append").save()
    return time.perf_counter() - start_time
