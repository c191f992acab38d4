"""Tests for lakehouse restore, backfill, compaction and data quality checks."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake.errors import QualityGateFailed, VerificationFailed
from orderlake.operators import checks, quality
from orderlake.plans import compaction, erasure, layers, recovery
from orderlake.plans.health import build_health_report
from orderlake.plans.incremental import refresh_incrementally
from orderlake.queries import building_blocks, inputs, maintenance
from orderlake.sources.tables import Table
from tests.builders import (
    NO_RETRY,
    at,
    batch,
    day,
    snapshot_data_files,
    write_landing_file,
    line,
    order,
    requests,
    silver,
)
from tests.comparison import assert_rows_equal, collect_dicts, values


def test_restore_rolls_back_bad_batch_and_allows_reingestion(spark, landing, lake):
    write_landing_file(landing, batch(1), line("a"))
    write_landing_file(
        landing, batch(2), line("a", amount=2000.0, updated_at=at(days=1)), line("b")
    )
    refresh_incrementally(spark, landing.path, lake.root, retry=NO_RETRY)
    bronze_files = snapshot_data_files(lake.bronze.path)

    recovery.restore(lake, lake.bronze.read(), batch(1))
    assert_rows_equal(lake.gold.read(), [(day(0), "North", 1, Decimal(20))])
    assert snapshot_data_files(lake.bronze.path) == bronze_files

    write_landing_file(landing, batch(2), line("b"))
    refresh_incrementally(spark, landing.path, lake.root, retry=NO_RETRY)
    assert_rows_equal(lake.gold.read(), [(day(0), "North", 2, Decimal(40))])


def test_backfill_updates_only_its_date_range_and_is_idempotent(spark, lake):
    layers.build_gold(
        lake, silver(spark, *(order(f"o{n}", order_ts=at(days=n)) for n in range(3)))
    )
    corrected_orders = [
        order(f"o{n}", order_ts=at(days=n), amount=Decimal(5)) for n in (0, 2, 3, 4)
    ]

    changes_df = recovery.backfill(
        lake, silver(spark, *corrected_orders), day(1), day(3)
    )
    expected_outcomes = [(day(1), "removed"), (day(2), "changed"), (day(3), "added")]
    assert_rows_equal(changes_df.select("order_date", "outcome"), expected_outcomes)
    expected_revenue = [(day(0), 20), (day(2), 5), (day(3), 5)]
    assert_rows_equal(
        lake.gold.read().select("order_date", "revenue"), expected_revenue
    )

    gold_files = snapshot_data_files(lake.gold.path)
    assert recovery.backfill(
        lake, silver(spark, *corrected_orders), day(1), day(3)
    ).isEmpty()
    assert snapshot_data_files(lake.gold.path) == gold_files


def test_restore_to_latest_batch_is_noop_with_late_arriving_batch(spark, landing, lake):
    for batch_number, status in ((2, "refunded"), (1, "delivered")):
        write_landing_file(landing, batch(batch_number), line("tied", status=status))
        refresh_incrementally(spark, landing.path, lake.root, retry=NO_RETRY)
    recovery.restore(lake, lake.bronze.read(), batch(2))
    layers.build_history(lake, lake.bronze.read())
    assert lake.gold.read().isEmpty()
    assert values(lake.history.read(), "status") == ["refunded"]


def test_compaction_writes_fewer_sorted_files_and_splits_skewed_key(
    spark, lake, awkward_export
):
    messages_df = inputs.messages(spark, awkward_export).withColumn(
        "batch", F.lit(batch(1))
    )
    lake.bronze.replace(messages_df.repartition(50))
    files_before = snapshot_data_files(lake.bronze.path)
    target_bytes = sum(map(len, files_before.values())) // 10
    compaction.compact(lake.bronze, lake.compaction_log, target_file_bytes=target_bytes)

    assert_rows_equal(lake.bronze.read(), messages_df)
    files_after = [
        pq.ParquetFile(path).read()
        for path in Path(lake.bronze.path).rglob("*.parquet")
    ]
    ids_per_file = [file["order_id"].to_pylist() for file in files_after]
    for order_ids in ids_per_file:
        assert order_ids == sorted(
            order_ids, key=lambda order_id: (order_id is not None, order_id)
        )
    assert sum("stuck" in order_ids for order_ids in ids_per_file) > 1
    (log_entry,) = collect_dicts(lake.compaction_log.read())
    assert (
        len(files_after)
        == log_entry["files_after"]
        < log_entry["files_before"]
        == len(files_before)
    )
    assert log_entry["bytes_after"] == sum(
        map(len, snapshot_data_files(lake.bronze.path).values())
    )


def test_compaction_is_idempotent_and_bronze_remains_writable(spark, landing, lake):
    for order_id in "abc":
        write_landing_file(
            landing,
            batch(1),
            line(order_id, customer_id=order_id),
            name=f"{order_id}.json",
        )
    refresh_incrementally(spark, landing.path, lake.root, retry=NO_RETRY)
    compaction.compact(lake.bronze, lake.compaction_log)
    assert values(lake.compaction_log.read(), "files_after") == [1]
    compacted_files = snapshot_data_files(lake.root)
    compaction.compact(lake.bronze, lake.compaction_log)
    assert snapshot_data_files(lake.root) == compacted_files

    write_landing_file(landing, batch(2), line("d"))
    refresh_incrementally(spark, landing.path, lake.root, retry=NO_RETRY)
    erasure.erase_from_tables(lake, requests(spark, ("b", None)))
    assert values(lake.bronze.read(), "order_id") == list("acd")


def test_compaction_keeps_original_files_on_row_loss(
    spark, lake, awkward_export, monkeypatch
):
    lake.bronze.replace(inputs.messages(spark, awkward_export).repartition(4))
    files_before = snapshot_data_files(lake.bronze.path)
    monkeypatch.setattr(Table, "replace", lambda table, df: table.append(df.distinct()))
    with pytest.raises(VerificationFailed):
        compaction.compact(lake.bronze, lake.compaction_log)
    assert snapshot_data_files(lake.bronze.path) == files_before


def test_compaction_reduces_scan_size_and_narrow_projection_reads_least(
    spark, small_export
):
    rows = collect_dicts(maintenance.compaction_gain(spark, small_export))
    scan_stats = {(row["job"], row["layout"]): row for row in rows}
    for job, metric in product({job for job, _ in scan_stats}, ("files", "bytes")):
        assert scan_stats[job, "after"][metric] < scan_stats[job, "before"][metric]
    assert (
        scan_stats["uniqueness_check", "after"]["bytes"]
        < scan_stats["daily_revenue", "after"]["bytes"]
    )
    assert all(row["seconds"] > 0 for row in rows)


def test_health_report_detects_incorrect_or_stale_gold(spark, lake):
    def get_failed_checks(as_of: datetime) -> list[str]:
        return values(
            build_health_report(lake, as_of).filter("NOT passed"), "check_name"
        )

    lake.silver.replace(silver(spark, order("a")))
    layers.build_gold(lake, lake.silver.read())
    assert get_failed_checks(datetime.now(UTC)) == []
    assert get_failed_checks(datetime.now(UTC) + timedelta(hours=25)) == [
        "gold_is_fresh"
    ]

    lake.silver.append(silver(spark, order("a")))
    lake.gold.append(lake.gold.read())
    expected = [
        "agrees_with_orders",
        "one_row_per_day_and_zone",
        "one_row_per_order_id",
    ]
    assert get_failed_checks(datetime.now(UTC)) == expected


def test_silver_built_from_edge_case_data_passes_checks(spark, awkward_export):
    report_df = building_blocks.check_suite(spark, awkward_export)
    assert_rows_equal(
        report_df, [("one_row_per_order_id", True, 0), ("no_pii_column", True, 0)]
    )
    checks.enforce_checks(report_df)


def test_quality_gate_error_reports_stage_invalid_rate_and_limit(spark):
    orders = [order(f"o{number}") for number in range(19)]
    report_df = quality.build_gate_report(
        silver(spark, *orders, order("bad", status=None, amount=None))
    )
    quality.enforce_stage_limit(report_df, "test")
    with pytest.raises(QualityGateFailed, match=r"prod: 5.00% .* limit of 1%"):
        quality.enforce_stage_limit(report_df, "prod")
    with pytest.raises(ValueError, match="no stage"):
        quality.enforce_stage_limit(report_df, "staging")


def test_every_order_is_valid_or_quarantined_and_never_both(
    spark, lake, awkward_export
):
    old_order_fields = {"order_ts": at(days=-700)}
    lake.silver.replace(
        silver(
            spark, order("good", **old_order_fields), order(None, **old_order_fields)
        )
    )
    layers.build_quarantine(lake)

    layers.build_silver(lake, inputs.messages(spark, awkward_export))
    layers.build_quarantine(lake)
    quarantined_df = lake.quarantine.read_as_stored().drop("reasons")
    assert_rows_equal(
        lake.valid.read_as_stored().union(quarantined_df), lake.silver.read()
    )
