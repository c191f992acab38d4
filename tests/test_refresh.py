"""Tests for the daily full refresh: steps, data checks, quality gate and run log."""

import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.errors import ChecksFailed, QualityGateFailed
from orderlake.operators import versions
from orderlake.plans.refresh import refresh
from orderlake.plans.steps import RetryPolicy, run_steps
from orderlake.queries import sql
from orderlake.queries.inputs import IMMEDIATE_RETRY
from orderlake.queries.layers import refresh_restart
from tests.builders import (
    NO_RETRY,
    at,
    batch,
    day,
    snapshot_data_files,
    write_landing_file,
    line,
)
from tests.comparison import assert_rows_equal, run_sql, collect_tuples, values
from tests.failures import InjectedFailure, failing_writes


@pytest.fixture
def run(spark, landing, lake):
    """Return a function that runs the refresh on three delivered orders, one later refunded."""
    write_landing_file(landing, batch(1), line("a"), line("a"), line("b"), line("c"))
    write_landing_file(
        landing, batch(2), line("c", status="refunded", updated_at=at(days=1))
    )
    return lambda retry=NO_RETRY, **options: refresh(
        spark, landing.path, lake.root, retry=retry, **options
    )


def read_run_log(lake) -> list[tuple]:
    return collect_tuples(
        lake.run_log.read().orderBy("logged_at").select("run_id", "step", "row_count")
    )


def test_refresh_builds_all_layers_and_rerun_only_appends_to_log(run, lake):
    run(run_id="r1")
    run()
    assert_rows_equal(lake.gold.read(), [(day(0), "North", 2, Decimal(40))])
    assert "customer_email" not in lake.silver.read_as_stored().columns
    assert len(set(values(lake.bronze.read(), "ingested_at"))) == 1
    counts = [("bronze", 5), ("silver", 3), ("gold", 1)]
    assert read_run_log(lake) == [
        (run_id, *count) for run_id in ("r1", "manual") for count in counts
    ]


def test_until_skips_downstream_steps(run, lake):
    run(until="bronze")
    assert lake.bronze.exists() and not lake.silver.exists() and not lake.gold.exists()
    with pytest.raises(ValueError, match="no step 'copper'"):
        run(until="copper")


def test_failed_step_is_retried_twice(run, lake):
    with failing_writes(1, 2, table="silver_orders"):
        run(retry=IMMEDIATE_RETRY)
    assert [step for _, step, _ in read_run_log(lake)] == ["bronze", "silver", "gold"]


def test_run_aborts_when_retries_are_exhausted(run, lake):
    with failing_writes(1, 2, 3, table="silver_orders"), pytest.raises(InjectedFailure):
        run(retry=IMMEDIATE_RETRY)
    assert not lake.gold.exists()


def test_failed_checks_are_all_reported_and_leave_gold_unchanged(
    run, lake, monkeypatch
):
    run()
    gold_files = snapshot_data_files(lake.gold.path)

    def faulty_to_silver(bronze_df, _order_by):
        return versions.to_versions(bronze_df).withColumn(
            "customer_email", F.lit("ann@example.com")
        )

    monkeypatch.setattr(versions, "to_silver", faulty_to_silver)
    expected_error = r"one_row_per_order_id \(violations: 2\), no_pii_column"
    with pytest.raises(ChecksFailed, match=expected_error):
        run()
    assert snapshot_data_files(lake.gold.path) == gold_files


def test_quality_gate_passes_at_threshold_and_fails_above_it(run, landing, lake):
    invalid_fields = {"amount": -1.0, "customer_id": None}
    invalid_refund = line(
        "b", status="refunded", updated_at=at(days=1), **invalid_fields
    )
    write_landing_file(landing, batch(3), invalid_refund, line("d", status="placed"))
    run(max_bad_pct=25)
    assert_rows_equal(lake.gold.read(), [(day(0), "North", 1, Decimal(20))])
    assert values(lake.quarantine.read(), "reasons") == [
        "amount_negative,customer_missing"
    ]

    gold_files = snapshot_data_files(lake.gold.path)
    with pytest.raises(
        QualityGateFailed, match=r"25.00% of orders are bad .* limit of 20%"
    ):
        run(max_bad_pct=20)
    assert snapshot_data_files(lake.gold.path) == gold_files
    gate_notes = values(lake.run_log.read().filter("step = 'gate'"), "note")
    assert [note.partition(":")[0] for note in gate_notes] == ["failed", "passed"]


def test_quality_gate_cannot_be_bypassed_by_omitting_threshold(run):
    run(max_bad_pct=25)
    with pytest.raises(ValueError, match="limit"):
        run()


def test_data_quality_failure_is_not_retried(spark):
    attempts = []

    def failing_check() -> None:
        attempts.append("check")
        raise ChecksFailed("repeated orders")

    with pytest.raises(ChecksFailed):
        run_steps(spark, {"checks": failing_check}, IMMEDIATE_RETRY)
    assert attempts == ["check"]


def test_step_is_cancelled_when_timeout_expires_between_spark_jobs(spark):
    def long_running_step() -> None:
        time.sleep(0.4)
        spark.range(10**12).agg(F.max(F.xxhash64("id"))).collect()

    with pytest.raises(TimeoutError):
        run_steps(
            spark,
            {"endless": long_running_step},
            RetryPolicy(retries=0, timeout_seconds=0.2),
        )
    assert spark.range(3).count() == 3


def test_run_log_is_correct_after_restart_and_rerun(spark, awkward_export):
    counts_sql = f"""
        WITH {sql.LANDED_SILVER_CTE}
        SELECT 'bronze' AS step, count(*) FROM landed
        UNION ALL SELECT 'silver', count(*) FROM silver
    """
    step_counts = sorted(
        tuple(row.values()) for row in run_sql(counts_sql, awkward_export).to_pylist()
    )
    log_df = refresh_restart(spark, awkward_export).orderBy("logged_at")
    expected = [
        (run_id, *step_count)
        for run_id in ("r1", "manual")
        for step_count in step_counts
    ]
    assert collect_tuples(log_df.select("run_id", "step", "row_count")) == expected
