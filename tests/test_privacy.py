"""Tests for data erasure and classification-based views. All personal data is synthetic."""

from functools import partial

import pytest

from orderlake.errors import VerificationFailed
from orderlake.operators import privacy
from orderlake.plans import erasure, layers
from orderlake.plans.incremental import refresh_incrementally
from orderlake.plans.refresh import refresh
from orderlake.sources.tables import Table
from tests.builders import (
    NO_RETRY,
    at,
    batch,
    bronze,
    snapshot_data_files,
    make_df,
    write_landing_file,
    line,
    make_incompressible_ids,
    message,
    requests,
)
from tests.comparison import assert_rows_equal, collect_dicts, values
from tests.failures import InjectedFailure, failing_writes
from tests.shuffles import measure_shuffle_bytes

BOB = {"customer_id": "bob", "customer_email": "bob@example.com"}
NULL_CUSTOMER = {"customer_id": None, "customer_email": None}


@pytest.fixture
def by_email(spark):
    """Return Ann's erasure request (unnormalized email, no customer ID) and a blank request."""
    return requests(spark, (None, " ANN@example.com"), ("", " "))


@pytest.fixture
def filled(spark, lake):
    """Populate the lakehouse with orders for Ann and Bob; Ann's latest version has a null customer."""
    messages_df = bronze(
        spark,
        message("anns"),
        message("anns", updated_at=at(hours=1), batch=batch(2), **NULL_CUSTOMER),
        message("bobs", batch=batch(3), **BOB),
    )
    lake.bronze.replace(messages_df)
    layers.build_silver(lake, messages_df)
    layers.build_gold(lake, lake.silver.read())
    return lake


def test_erasure_logs_only_counts_and_is_idempotent(filled, by_email):
    erasure.erase_from_tables(filled, by_email, "first")
    erasure.erase_from_tables(filled, by_email, "second")
    row_counts = {"bronze_orders": 3, "silver_orders": 2, "gold_daily_revenue": 1}
    expected = [
        ("first", table_name, row_count, 1)
        for table_name, row_count in row_counts.items()
    ]
    expected += [("second", table_name, 1, 1) for table_name in row_counts]
    assert_rows_equal(filled.erasure_log.read().drop("erased_at"), expected)


@pytest.mark.parametrize(
    "table", ["silver_orders", "bronze_orders", "gold_daily_revenue"]
)
def test_failed_erasure_completes_on_rerun(filled, by_email, table):
    with failing_writes(1, table=table), pytest.raises(InjectedFailure):
        erasure.erase_from_tables(filled, by_email)
    erasure.erase_from_tables(filled, by_email)
    assert values(filled.silver.read(), "order_id") == ["bobs"]
    assert values(filled.gold.read(), "orders") == [1]


@pytest.mark.parametrize("bobs_hour", [0, 1])
def test_erasure_preserves_other_customers_messages_with_null_order_id(
    spark, lake, by_email, bobs_hour
):
    messages_df = bronze(
        spark, message(None), message(None, updated_at=at(hours=bobs_hour), **BOB)
    )
    lake.bronze.replace(messages_df)
    layers.build_silver(lake, messages_df)
    erasure.erase_from_tables(lake, by_email)
    for table in (lake.bronze, lake.silver):
        assert values(table.read(), "customer_id") == ["bob"]


def test_unmatched_erasure_request_does_not_rewrite_tables(spark, filled):
    files_before = snapshot_data_files(filled.root)
    erasure.erase_from_tables(filled, requests(spark, ("stranger", None)))
    changed_files = snapshot_data_files(filled.root).items() ^ files_before.items()
    assert {path.partition("/")[0] for path, _ in changed_files} == {
        "ops_erased",
        "ops_erasure_log",
    }


@pytest.mark.parametrize("run", [refresh, refresh_incrementally])
def test_subsequent_loads_exclude_erased_customers(spark, landing, lake, by_email, run):
    daily_run = partial(run, spark, landing.path, lake.root, retry=NO_RETRY)
    write_landing_file(
        landing,
        batch(1),
        line("anns"),
        line("hers after all", **NULL_CUSTOMER),
        line("bobs", **BOB),
    )
    daily_run()
    erasure.erase_from_tables(lake, by_email)
    write_landing_file(
        landing,
        batch(2),
        line("anns", **NULL_CUSTOMER),
        line("hers after all"),
        line(None),
        "broken",
    )
    with failing_writes(1, table="ops_erased"), pytest.raises(InjectedFailure):
        daily_run()
    daily_run()

    for table in (lake.bronze, lake.silver):
        assert values(table.read(), "order_id") == [None, "bobs"]
    assert values(lake.gold.read(), "orders") == [1]
    withheld_counts = values(
        lake.run_log.read().filter("step = 'withheld'"), "row_count"
    )
    assert withheld_counts == [5 if run is refresh else 3]
    assert "example.com" not in str(collect_dicts(lake.erased.read()))


def test_erasure_too_large_to_broadcast_does_not_create_small_files(
    spark, lake, by_email, at_scale
):
    lake.bronze.replace(
        bronze(spark, message("anns"), *(message(n, **BOB) for n in "abcdefgh"))
    )
    erasure.erase_from_tables(lake, by_email)
    assert len(snapshot_data_files(lake.bronze.path)) == 1


def test_large_erasure_recomputes_alerts_without_shuffling_unaffected_rows(
    spark, lake, by_email, at_scale
):
    ids = make_incompressible_ids(5000)
    unaffected_messages = [
        message(key, customer_id=key, card_id=key, customer_email=None) for key in ids
    ]
    shared_card_messages = [
        message(key, customer_id=key, customer_email=None) for key in "vwxyz"
    ]
    lake.bronze.replace(
        bronze(spark, message("anns"), *shared_card_messages, *unaffected_messages)
    )
    lake.card_alerts.replace(
        make_df(spark, lake.card_alerts.schema, [("card-1", at(), 6)])
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: erasure.erase_from_tables(lake, by_email)
    )
    assert shuffle_bytes < len("".join(ids)) / 4
    assert values(lake.card_alerts.read(), "customers") == [5]
    assert values(lake.bronze.read(), "order_id") == sorted([*ids, *"vwxyz"])


def test_large_erasure_preserves_stored_query_columns(filled, by_email, at_scale):
    select_list = "order_id, 'a' AS word, 1 AS bits, 2 AS maybe_stored"
    result_table = filled.store_query(
        "notes", f"SELECT {select_list} FROM silver_orders"
    )
    erasure.erase_from_tables(filled, by_email)
    assert_rows_equal(result_table.read(), [("bobs", "a", 1, 2)])


def test_large_erasure_limits_shuffle_and_preserves_false_positive_matches(
    spark, lake, at_scale
):
    ids = make_incompressible_ids(20_000)
    messages_df = bronze(
        spark,
        *(message(order_id, customer_id=str(n)) for n, order_id in enumerate(ids)),
    )
    lake.bronze.replace(messages_df)
    layers.build_silver(lake, lake.bronze.read())
    layers.build_gold(lake, lake.silver.read())
    requests_df = requests(spark, *((str(n), None) for n in range(100)))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: erasure.erase_from_tables(lake, requests_df)
    )
    assert shuffle_bytes < len("".join(ids)) / 2
    for table in (lake.bronze, lake.silver):
        assert values(table.read(), "order_id") == sorted(ids[100:])
    assert values(lake.gold.read(), "orders") == [19_900]


def test_incomplete_erasure_fails_verification(filled, by_email, monkeypatch):
    monkeypatch.setattr(Table, "replace_partitions", lambda *_args, **_kwargs: 0)
    with pytest.raises(VerificationFailed):
        erasure.erase_from_tables(filled, by_email)
    assert not filled.erasure_log.exists()


def test_erasure_raises_on_missing_lakehouse(lake, by_email):
    with pytest.raises(FileNotFoundError):
        erasure.erase_from_tables(lake, by_email)


def test_erasure_fully_removes_matching_lines_from_landing_zone(landing, by_email):
    bobs_line = ' {"order_id" : "bobs", "tip": 1.50 }'
    write_landing_file(
        landing, batch(1), line("anns"), line("cut short")[:-9], bobs_line
    )
    write_landing_file(
        landing,
        batch(2),
        line("anns", **NULL_CUSTOMER),
        '{},"customer_email":"ann@example.com"',
    )
    unaffected_file = write_landing_file(landing, batch(3), bobs_line)
    erasure.erase_from_landing(landing, by_email)
    assert (
        b"".join(snapshot_data_files(landing.path).values()).decode()
        == f"{bobs_line}\n" * 2
    )
    assert unaffected_file.exists()


def test_views_expose_only_columns_allowed_for_each_access_level(spark):
    privacy.publish_views(bronze(spark, message("a")), "messages")
    assert spark.table("messages_internal").columns == ["order_id", "amount"]
    confidential_cols = ["order_id", "customer_id", "card_id", "amount"]
    assert spark.table("messages_confidential").columns == confidential_cols


def test_verify_view_rejects_restricted_or_unclassified_columns(spark):
    with pytest.raises(VerificationFailed, match="customer_email, zone"):
        privacy.verify_view(bronze(spark).select("order_id", "customer_email", "zone"))


def test_masking_removes_emails_detected_by_scan(spark):
    unmasked_df = bronze(
        spark, message("a", zone="ring ann@example.com", card_id="bob@example.org")
    )
    leaks_df = privacy.scan_for_emails(unmasked_df).filter("leak")
    assert values(leaks_df, "column_name") == ["card_id", "zone"]
    masked_df = privacy.without_emails(unmasked_df)
    assert not any(values(privacy.scan_for_emails(masked_df), "hits"))
    assert collect_dicts(masked_df)[0]["zone"] == "ring <email>"
