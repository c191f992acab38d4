"""Tests for table storage, scratch directories and the lakehouse."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from orderlake.session import fits_broadcast_threshold
from orderlake.sources.lakehouse import Lakehouse
from orderlake.sources.partitioning import weeks_between
from orderlake.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    ScratchDir,
    materialize,
    get_shared_dir,
)
from tests.builders import (
    at,
    batch,
    bronze,
    day,
    snapshot_data_files,
    message,
    order,
    silver,
)
from tests.comparison import assert_rows_equal, values


@pytest.fixture
def three_weeks(spark):
    return silver(
        spark, order("a"), order("b", order_ts=at(days=7)), order("c", order_ts=None)
    )


def test_orders_are_partitioned_by_week_and_round_trip(lake, three_weeks):
    assert lake.silver.replace(three_weeks) == 3
    assert sorted(lake.silver.folders()) == [
        "2025-03-03",
        "2025-03-10",
        "undated-202503",
    ]
    assert_rows_equal(lake.silver.read(), three_weeks)


def test_tables_use_zstd_compression(lake, three_weeks):
    lake.silver.replace(three_weeks)
    footers = map(pq.read_metadata, Path(lake.silver.path).glob("*/*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_read_partitions_scans_only_requested_partitions(lake, three_weeks):
    lake.silver.replace(three_weeks)
    result_df = lake.silver.read_partitions(weeks_between(day(8), day(20)))
    assert values(result_df, "order_id") == ["b"]
    assert all("week=2025-03-10" in path for path in result_df.inputFiles())


def test_weeks_between_includes_both_endpoints():
    assert weeks_between(date(2025, 3, 9), date(2025, 3, 10)) == [
        "2025-03-03",
        "2025-03-10",
    ]


def test_replace_overwrites_data_and_schema(spark, lake, three_weeks):
    lake.silver.replace(
        three_weeks.withColumn("customer_email", F.lit("ann@example.com"))
    )
    assert "customer_email" in lake.silver.read_as_stored().columns
    lake.silver.replace(silver(spark, order("d")))
    assert_rows_equal(lake.silver.read_as_stored(), silver(spark, order("d")))


def test_replace_partitions_clears_listed_partitions_and_preserves_untouched_ones(
    spark, lake, three_weeks
):
    lake.silver.replace(three_weeks)
    lake.silver.replace_partitions(silver(spark, order("d")), ["undated-202503"])
    assert values(lake.silver.read(), "order_id") == ["b", "d"]


def test_failed_write_leaves_table_unchanged(lake, three_weeks):
    lake.silver.replace(three_weeks)
    files_before = snapshot_data_files(lake.silver.path)
    failing_expr = F.when(F.col("order_id") == "b", F.raise_error("lost")).otherwise(
        "South"
    )
    with pytest.raises(PySparkException, match="lost"):
        lake.silver.replace(lake.silver.read().withColumn("zone", failing_expr))
    assert snapshot_data_files(lake.silver.path) == files_before


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    messages_df = bronze(spark, message("a"), message("b", batch=batch(2)))
    assert (
        lake.bronze.replace(
            messages_df.mapInArrow(fail_first_attempt, messages_df.schema)
        )
        == 2
    )
    assert_rows_equal(lake.bronze.read(), messages_df)


def test_missing_table_raises_unless_using_read_or_empty(lake):
    assert lake.gold.read_or_empty().isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        lake.gold.read()


def test_store_query_saves_sql_result_as_table(lake, three_weeks):
    lake.silver.replace(three_weeks)
    query = "SELECT zone, count(*) AS orders FROM silver_orders GROUP BY zone"
    assert_rows_equal(lake.store_query("zone_orders", query).read(), [("North", 3)])
    with pytest.raises(ValueError, match="not a table name"):
        lake.store_query("../elsewhere", query)


def test_new_reader_resolves_latest_table_version_only_in_its_own_lakehouse(
    spark, lake, tmp_path
):
    lake.store_query("Tally", "SELECT 1 AS old")
    Lakehouse(spark, lake.root).store_query("tally", "SELECT old + 1 AS new FROM TALLY")
    with pytest.raises(PySparkException, match="lost"):
        lake.store_query("tally", "SELECT string(raise_error('lost')) AS newer")
    reader = Lakehouse(spark, lake.root)
    assert [table.name for table in reader.stored_tables()] == ["tally"]
    assert values(reader.sql("SELECT * FROM tally"), "new") == [2]
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        Lakehouse(spark, f"{tmp_path}/other").sql("SELECT * FROM tally")


def test_scratch_dir_is_under_shared_dir_and_removed_on_exit(spark, three_weeks):
    with ScratchDir(spark, "test") as scratch:
        materialized_df, row_count = scratch.keep_counted(three_weeks)
        assert row_count == 3
        assert all(
            spark.conf.get(CHECKPOINT_DIR_SETTING) in path
            for path in materialized_df.inputFiles()
        )
    assert not Path(scratch.path("")).exists()


def test_large_compressible_data_exceeds_broadcast_threshold(spark):
    def materialize_duplicates(row_count: int):
        return materialize(
            spark.range(row_count).select(F.lit("guest" * 200).alias("customer_id"))
        )

    assert fits_broadcast_threshold(materialize_duplicates(10))
    assert not fits_broadcast_threshold(materialize_duplicates(300_000))


def test_scratch_cleanup_preserves_directories_of_other_processes(spark, three_weeks):
    materialize(three_weeks)
    other_process_dir = Path(get_shared_dir(spark), "orderlake-of-another-process")
    other_process_dir.mkdir()
    ScratchDir.remove_all(spark)
    assert list(other_process_dir.parent.glob("orderlake-*")) == [other_process_dir]


def test_discard_rejects_paths_outside_scratch_dir(spark, tmp_path):
    scratch = ScratchDir(spark, "test")
    for path in (str(tmp_path), scratch.path("../other")):
        with pytest.raises(PermissionError):
            scratch.discard(path)


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
