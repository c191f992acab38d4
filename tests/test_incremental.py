"""Tests that incremental loads match a full reload, even after a failure at any step."""

import shutil
from functools import partial
from itertools import product
from pathlib import Path

import pytest

from orderlake.errors import QualityGateFailed
from orderlake.operators.key_set import KeySet
from orderlake.plans import erasure, incremental, recovery
from orderlake.plans.refresh import refresh
from orderlake.sources.lakehouse import Lakehouse
from orderlake.sources.landing import LandingZone
from orderlake.sources.scratch import ScratchDir
from tests.builders import (
    NO_RETRY,
    at,
    batch,
    snapshot_data_files,
    write_landing_file,
    line,
    make_incompressible_ids,
    order,
    requests,
    silver,
)
from tests.comparison import assert_rows_equal, values
from tests.failures import InjectedFailure, failing_writes
from tests.shuffles import measure_shuffle_bytes

UNCHANGED_WEEK = "2025-01-06"
WRITES_PER_RUN = 9


def land_first_day(landing: LandingZone) -> None:
    write_landing_file(
        landing,
        batch(5),
        line("untouched", order_ts=f"{UNCHANGED_WEEK}T12:00:00Z"),
        line("refunded", order_ts=at(days=-14)),
        line("moved", order_ts=at(days=-7)),
        line("dated later", order_ts=None),
        line("outdated"),
        line(None),
    )


def land_second_day(landing: LandingZone) -> None:
    """Write inserts, updates, duplicates and a stale version, some in a late-arriving batch."""
    update_ts = at(days=2)
    write_landing_file(
        landing, batch(2), line("moved", updated_at=update_ts), line("new"), line("new")
    )
    write_landing_file(
        landing,
        batch(6),
        line(
            "refunded", order_ts=at(days=-14), status="refunded", updated_at=update_ts
        ),
        line("dated later", updated_at=update_ts),
        line("outdated", status="placed", updated_at=at()),
        line(None, zone="South", updated_at=update_ts),
    )


def increment(
    landing: LandingZone, lake: Lakehouse, max_bad_pct: float | None = None
) -> None:
    refresh_args = (lake.spark, landing.path, lake.root)
    incremental.refresh_incrementally(
        *refresh_args, max_bad_pct=max_bad_pct, retry=NO_RETRY
    )


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory) -> Path:
    """Build two days of landing data, a lakehouse with day one loaded, and a full reload of both."""
    base_dir = tmp_path_factory.mktemp("incremental")
    landing = LandingZone(spark, f"{base_dir}/landing")
    land_first_day(landing)
    increment(landing, Lakehouse(spark, f"{base_dir}/lake"))
    land_second_day(landing)
    refresh(spark, landing.path, f"{base_dir}/reloaded", retry=NO_RETRY)
    return base_dir


@pytest.fixture
def reloaded(spark, prepared, landing, lake) -> Lakehouse:
    """Seed ``landing`` and ``lake`` from :func:`prepared` and return the fully reloaded lakehouse."""
    shutil.copytree(prepared / "landing", landing.path)
    shutil.copytree(prepared / "lake", lake.root)
    return Lakehouse(spark, f"{prepared}/reloaded")


def assert_tables_equal(lake: Lakehouse, expected: Lakehouse) -> None:
    for table_name in ("bronze_orders", "silver_orders", "gold_daily_revenue"):
        actual_df, expected_df = (
            lakehouse.tables[table_name].read() for lakehouse in (lake, expected)
        )
        lineage_cols = ("source_file", "ingested_at")
        assert_rows_equal(
            actual_df.drop(*lineage_cols), expected_df.drop(*lineage_cols)
        )


def test_incremental_load_matches_full_reload_and_skips_unchanged_partitions(
    landing, lake, reloaded
):
    unchanged_partitions = [
        table.folders()[UNCHANGED_WEEK] for table in (lake.silver, lake.gold)
    ]
    files_before = [snapshot_data_files(path) for path in unchanged_partitions]
    increment(landing, lake)
    assert_tables_equal(lake, reloaded)
    assert [snapshot_data_files(path) for path in unchanged_partitions] == files_before


def test_committed_batches_are_not_reprocessed(landing, lake, reloaded):
    write_landing_file(landing, batch(5), line("slipped in afterwards"))
    increment(landing, lake)
    assert_tables_equal(lake, reloaded)


def test_run_without_new_batches_only_updates_run_log(landing, lake, reloaded):
    increment(landing, lake)
    files_before = snapshot_data_files(lake.root)
    increment(landing, lake)
    changed_files = snapshot_data_files(lake.root).items() ^ files_before.items()
    assert [path.partition("/")[0] for path, _ in changed_files] == ["ops_run_log"]


@pytest.mark.parametrize("write", range(1, WRITES_PER_RUN + 1))
def test_rerun_recovers_from_failure_at_any_write(landing, lake, reloaded, write):
    with failing_writes(write), pytest.raises(InjectedFailure):
        increment(landing, lake)
    assert values(lake.commits.read(), "batch") == [batch(5)]
    increment(landing, lake)
    assert_tables_equal(lake, reloaded)


def test_quality_gate_blocks_incremental_publish_until_invalid_orders_are_corrected(
    landing, lake
):
    write_landing_file(landing, batch(1), *map(line, "abc"), line("bad", amount=None))
    increment(landing, lake, max_bad_pct=25)
    write_landing_file(
        landing, batch(8), line("next week", order_ts=at(days=7), customer_id=None)
    )
    with pytest.raises(QualityGateFailed, match="1 of 1"):
        increment(landing, lake, max_bad_pct=25)
    assert values(lake.gold.read(), "orders") == [3]
    assert incremental.pending_batches(lake, landing) == [batch(8)]

    write_landing_file(
        landing, batch(9), line("next week", order_ts=at(days=7), updated_at=at(days=8))
    )
    increment(landing, lake, max_bad_pct=25)
    assert values(lake.gold.read(), "orders") == [1, 3]
    assert values(lake.quarantine.read(), "order_id") == ["bad"]
    with pytest.raises(ValueError, match="needs a limit"):
        increment(landing, lake)


def test_enabling_quality_gate_on_existing_gold_requires_full_reload(
    landing, lake, reloaded
):
    with pytest.raises(ValueError, match="full reload"):
        increment(landing, lake, max_bad_pct=25)


def test_incremental_load_completes_full_reload_stopped_before_gold(
    landing, lake, reloaded
):
    refresh(lake.spark, landing.path, lake.root, retry=NO_RETRY, until="silver")
    increment(landing, lake)
    assert_tables_equal(lake, reloaded)


def test_full_reload_preserves_batches_with_expired_raw_files(landing, lake, reloaded):
    shutil.rmtree(landing.lines.folders()[batch(5)])
    refresh(lake.spark, landing.path, lake.root, retry=NO_RETRY)
    assert_tables_equal(lake, reloaded)
    assert incremental.pending_batches(lake, landing) == []


@pytest.mark.parametrize("run", [refresh, incremental.refresh_incrementally])
def test_no_job_publishes_data_rejected_by_quality_gate(spark, landing, lake, run):
    gated_run = partial(
        run, spark, landing.path, lake.root, max_bad_pct=20, retry=NO_RETRY
    )
    write_landing_file(
        landing, batch(1), line("a"), line("b", customer_id="bob", customer_email=None)
    )
    gated_run()
    write_landing_file(
        landing,
        batch(2),
        line("huge", amount=9000.0),
        *(line(n, amount=None) for n in "xyz"),
    )
    with pytest.raises(QualityGateFailed):
        gated_run()
    assert values(lake.rejected.read(), "reasons") == ["amount_null"] * 3

    erasure.erase_from_tables(lake, requests(spark, ("bob", None)))
    assert values(lake.gold.read(), "revenue") == [20]
    recovery.restore(lake, lake.bronze.read(), batch(2))
    assert values(lake.gold.read(), "revenue") == [20]


def test_incremental_load_adds_and_removes_fraud_signals_after_partial_run(
    spark, landing, lake
):
    run = partial(
        incremental.refresh_incrementally,
        spark,
        landing.path,
        lake.root,
        retry=NO_RETRY,
    )
    write_landing_file(landing, batch(1), *map(line, "abcd"))
    run(signals=True)
    assert lake.fraud_signals.read().isEmpty()
    write_landing_file(landing, batch(2), line("e"))
    run(until="checks")
    run(run_id="again")
    assert values(lake.fraud_signals.read(), "rule") == [
        "card_velocity",
        "customer_velocity",
    ]
    run_log_df = lake.run_log.read().filter(
        "run_id = 'again' AND step = 'fraud_signals'"
    )
    assert values(run_log_df, "row_count") == [2]
    write_landing_file(
        landing, batch(3), line("e", order_ts=at(days=9), updated_at=at(days=9))
    )
    run()
    assert lake.fraud_signals.read().isEmpty()


def test_merge_cost_is_independent_of_history_length(spark, tmp_path, either_scale):
    def count_ranked_and_rewritten_rows(months: int) -> tuple[int, int]:
        lake = Lakehouse(spark, f"{tmp_path}/{months}")
        history = [
            order(
                f"{age_days}-{n}",
                order_ts=at(days=-age_days) if n else None,
                batch=batch(-age_days),
            )
            for age_days, n in product(range(0, 35 * months, 35), range(30))
        ]
        lake.silver.replace(silver(spark, *history))
        changes_df = silver(
            spark, order("0-1", updated_at=at(days=1)), order("new", order_ts=None)
        )
        with ScratchDir(spark, "test") as scratch:
            matched_df, _ = KeySet(scratch.keep(changes_df), "order_id", scratch).sift(
                lake.silver.read()
            )
            return matched_df.count(), incremental.merge_into_silver(lake, changes_df)

    assert (
        count_ranked_and_rewritten_rows(months=2)
        == count_ranked_and_rewritten_rows(months=20)
        == (1, 31)
    )


def test_merge_shuffles_new_orders_only_once(spark, lake, either_scale):
    ids = make_incompressible_ids(5000)
    lake.silver.replace(
        silver(spark, order(ids[0], updated_at=at(days=1)), order("untouched"))
    )
    changes_df = silver(spark, *map(order, ids), order(ids[1], updated_at=at(days=1)))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: incremental.merge_into_silver(lake, changes_df)
    )
    assert shuffle_bytes < 2 * len("".join(ids))
    updated_orders = [order(order_id, updated_at=at(days=1)) for order_id in ids[:2]]
    assert_rows_equal(
        lake.silver.read(),
        silver(spark, *updated_orders, *map(order, [*ids[2:], "untouched"])),
    )


def test_ingest_retry_after_failed_commit_creates_no_duplicates(landing, lake):
    write_landing_file(landing, batch(1), line("a"), line("a"))
    with failing_writes(1, table="ops_batch_commits"), pytest.raises(InjectedFailure):
        incremental.ingest(lake, landing)
    incremental.ingest(lake, landing)
    assert values(lake.bronze.read(), "order_id") == ["a", "a"]
    assert incremental.pending_batches(lake, landing) == []


def test_merge_does_not_rewrite_partitions_from_earlier_merges(spark, lake):
    incremental.merge_into_silver(lake, silver(spark, order("a")))
    files_before = snapshot_data_files(lake.silver.path)
    assert (
        incremental.merge_into_silver(
            lake, silver(spark, order("b", order_ts=at(days=7)))
        )
        == 1
    )
    assert files_before.items() < snapshot_data_files(lake.silver.path).items()


@pytest.mark.parametrize(
    ("merge", "copies"),
    [(incremental.merge_into_silver, 1), (recovery.merge_into_backup, 2)],
)
def test_merge_is_idempotent_and_independent_of_batching(spark, lake, merge, copies):
    latest_orders = [
        order("a", order_ts=at(days=9), updated_at=at(days=9)),
        order(None, zone="South"),
    ]
    unchanged_order = order("b", order_ts=at(days=-30))
    lake.silver.replace(silver(spark, order("a"), *[unchanged_order] * copies))
    for changes in (
        latest_orders[:1],
        [order("a"), order(None)],
        latest_orders,
        latest_orders,
    ):
        merge(lake, silver(spark, *changes))
    assert_rows_equal(
        lake.silver.read(), silver(spark, *latest_orders, unchanged_order)
    )
