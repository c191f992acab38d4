"""Edge-case tests for each report, using small synthetic inputs and hand-computed results."""

import math
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from orderlake.queries import (
    feed,
    fraud,
    incremental,
    inputs,
    landing,
    lifecycle,
    maintenance,
    monitoring,
    revenue,
)
from tests import exports
from tests.builders import NOON, at, batch, day, message, order
from tests.comparison import assert_rows_equal

HALF_PAST = at(minutes=30)
NEXT_DAY = {"updated_at": at(days=1), "batch": batch(2)}


def cut(batch_number: int, **offset: float) -> datetime:
    """Return the cutoff time of a batch, plus an optional offset."""
    return at(days=batch_number, hours=-9) + timedelta(**offset)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given messages and any additional tables."""
    return lambda query, *messages, **tables: query(
        spark, exports.write(tmp_path, {"order_messages": messages, **tables})
    )


def test_report_period_covers_exactly_march(run):
    times = (
        "02-28T23:59:59",
        "03-01T00:00:00",
        "03-31T23:59:59",
        "04-01T00:00:00",
        "junk",
    )
    orders = [message(time, order_ts=f"2025-{time}Z") for time in times]
    assert_rows_equal(
        run(revenue.revenue_by_dimension, *orders),
        [
            ("day", date(2025, 3, 1), None, 1, 20),
            ("day", date(2025, 3, 31), None, 1, 20),
            ("zone", None, "North", 2, 40),
            ("total", None, None, 2, 40),
        ],
    )


def test_local_day_boundary_follows_daylight_saving_time(run):
    times = ("29T22:59:59", "29T23:00:00", "30T21:59:59", "30T22:00:00")
    result_df = run(
        revenue.local_day_revenue,
        *(message(t, order_ts=f"2025-03-{t}Z") for t in times),
    )
    expected = [(29, 1, 20, 0), (30, 2, 40, 1), (31, 1, 20, 1)]
    assert_rows_equal(
        result_df,
        [
            (date(2025, 3, day_of_month), "North", *rest)
            for day_of_month, *rest in expected
        ],
    )


def test_rolling_window_spans_seven_calendar_days_and_month_to_date_resets(run):
    amounts = {-3: 1.0, 3: 10.0, 4: 100.0}
    orders = [
        message(str(n), order_ts=at(days=n), amount=value)
        for n, value in amounts.items()
    ]
    assert_rows_equal(
        run(revenue.revenue_trend, *orders).drop("zone", "orders"),
        [
            (day(-3), 1, 1, 1, None),
            (day(3), 10, 11, 10, None),
            (day(4), 100, 110, 110, 1),
        ],
    )


def test_most_frequent_zone_spelling_is_canonical(run):
    zones = ("north", "north", "North", " north", "Norht", None)
    result_df = run(
        revenue.misspelled_zones,
        *(message(str(n), zone=z) for n, z in enumerate(zones)),
    )
    assert_rows_equal(
        result_df, [("North", "north", 1, 20), (" north", "north", 1, 20)]
    )


def test_refund_restates_latest_delivery_unless_reversed(run):
    result_df = run(
        revenue.refund_restatements,
        message("a", amount=5.0),
        message("a", amount=7.0, updated_at=at(hours=1)),
        message("a", status="refunded", zone="South", **NEXT_DAY),
        message("never delivered", status="refunded"),
        message("reversed", status="refunded"),
        message("reversed", **NEXT_DAY),
    )
    assert_rows_equal(result_df, [(day(0), "North", 1, 7)])


def test_restatement_history_lists_only_batches_that_change_daily_totals(run):
    redated = message(
        "a", order_ts=at(days=1), amount=5.0, updated_at=at(days=2), batch=batch(3)
    )
    resent = [message("a", batch=batch(number)) for number in (1, 2, 4)]
    assert_rows_equal(
        run(revenue.revenue_restatement_history, *resent, redated),
        [
            (batch(1), day(0), 1, 20, 1, 20),
            (batch(3), day(0), 0, 0, -1, -20),
            (batch(3), day(1), 1, 5, 1, 5),
        ],
    )


def test_reconciliation_classifies_each_delivered_message_once_and_matches_gold(run):
    messages = [
        *[message("a")] * 3,
        message("b", amount=3.0),
        message("b", status="refunded", **NEXT_DAY),
        message("c", amount=None),
        message("c", status=None, **NEXT_DAY),
    ]
    buckets = [
        ("counted", 1, 20),
        ("repeat", 2, 40),
        ("refunded", 1, 3),
        ("superseded", 1, None),
    ]
    assert_rows_equal(
        run(revenue.revenue_reconciliation, *messages), [(day(0), *b) for b in buckets]
    )
    assert_rows_equal(run(revenue.daily_revenue, *messages), [(day(0), "North", 1, 20)])


def test_row_counts_are_reported_per_layer(run):
    unique_messages = [message("b", zone=None), message("c", status="")]
    result_df = run(
        monitoring.layer_row_counts,
        *unique_messages,
        *[message("a"), message(None)] * 2,
    )
    assert_rows_equal(result_df, [("bronze", 6), ("silver", 4), ("gold", 2)])


def test_committed_batch_without_rows_is_listed_but_not_marked_latest(run):
    messages = [
        message("a"),
        message("a", source_file="more.json"),
        message("b", batch=batch(3)),
    ]
    commits = [(batch(number), "run", NOON) for number in (1, 1, 4)]
    assert_rows_equal(
        run(monitoring.batch_inventory, *messages, batch_commits=commits),
        [
            (batch(1), cut(1), 2, 2, True, False, None),
            (batch(3), cut(3), 1, 1, False, True, 172_800),
            (batch(4), cut(4), 0, 0, True, False, 86_400),
        ],
    )


def test_run_log_anomalies_use_latest_attempt_and_allow_drop_of_exactly_half(run):
    log = [
        (at(days=n), f"r{n}", "bronze", row_count, "")
        for n, row_count in enumerate((100, 50, 24, 0))
    ]
    assert_rows_equal(
        run(
            monitoring.run_log_anomalies,
            run_log=[*log, (at(hours=1), "r1", "bronze", 0, "")],
        ),
        [
            ("r2", "bronze", at(days=2), 24, 50, "sharp_drop"),
            ("r3", "bronze", at(days=3), 0, 24, "zero_rows"),
        ],
    )


def test_run_log_summary_counts_retries_and_ignores_duplicate_entries(run):
    attempts = [("bronze", 0, 9), ("bronze", 1, 7), ("bronze", 1, 7), ("silver", 2, 5)]
    log = [
        (at(hours=hour), "r", step, row_count, "") for step, hour, row_count in attempts
    ]
    assert_rows_equal(
        run(
            monitoring.run_log_summary,
            run_log=[*log, (NOON, "stopped", "bronze", 3, "")],
        ),
        [
            ("r", NOON, at(hours=2), 7, 5, 1, True),
            ("stopped", NOON, NOON, 3, None, 0, False),
        ],
    )


def test_merge_outcomes_compare_against_max_version_of_all_earlier_batches(run):
    times = ("junk", "junk", at(hours=3), at(hours=1), at(hours=2), at(hours=3))
    messages = [
        message("a", updated_at=time, batch=batch(n)) for n, time in enumerate(times)
    ]
    inserted = (1, 0, 0, 0)
    updated = (0, 1, 0, 0)
    replayed = (0, 0, 1, 0)
    outdated = (0, 0, 0, 1)
    outcomes = (inserted, replayed, updated, outdated, outdated, replayed)
    expected = [(batch(n), 1, *outcome) for n, outcome in enumerate(outcomes)]
    assert_rows_equal(run(incremental.merge_outcomes, *messages), expected)


def test_drift_audit_reports_first_finding_and_ignores_lineage_columns(run):
    stored_orders = [
        order("same", batch=batch(9)),
        *[order("twice")] * 2,
        order("old"),
        order(None, amount=None, zone="South"),
    ]
    messages = map(message, ("same", "twice", "new", None))
    assert_rows_equal(
        run(maintenance.silver_drift_audit, *messages, stored_orders=stored_orders),
        [
            ("twice", "repeated", None, 2),
            ("old", "only_stored", None, 1),
            ("new", "only_rebuilt", None, 0),
            (None, "different", "amount,zone", 1),
        ],
    )


def landed(*lines: str) -> list[tuple]:
    return [
        (batch(number), "f.json", number, text) for number, text in enumerate(lines)
    ]


def test_only_lines_that_lose_data_in_parsing_are_rejected(run):
    accepted = (
        " ",
        "{}",
        ' {"amount": -1e3} ',
        '{"amount": null, "a": {"amount": "1"}}',
    )
    mistyped = ('{"\\u0061mount": "1"}', '{"amount":{"v":1,"v":2}}')
    malformed = ("\U0001f600", '{"amount":5},"a":1', '{"a": "cut')
    result_df = run(
        landing.landing_rejects, landing_lines=landed(*accepted, *mistyped, *malformed)
    )
    expected = [(4, "amount_mistyped", 20), (5, "amount_mistyped", 24)]
    expected += [(6, "broken_line", 1), (7, "broken_line", 18), (8, "broken_line", 10)]
    assert_rows_equal(result_df.drop("batch", "file_name"), expected)


def test_schema_drift_reports_json_type_regardless_of_field_content(run):
    lines = landed(
        '{"zone":"{\\"v\\":1}","app":{"v":1,"v":2}}',
        '{"zone":"","amount":"5","":[],"\\"":false}',
        '{"zone":null,"amount":5}',
        '{"zone":7} and more',
    )
    assert_rows_equal(
        run(landing.landing_schema_drift, landing_lines=lines),
        [
            ("zone", "string", 2, batch(0), batch(1), True),
            ("zone", "null", 1, batch(2), batch(2), True),
            ("app", "object", 1, batch(0), batch(0), False),
            ("amount", "string", 1, batch(1), batch(1), False),
            ("amount", "number", 1, batch(2), batch(2), True),
            ("", "array", 1, batch(1), batch(1), False),
            ('"', "boolean", 1, batch(1), batch(1), False),
        ],
    )


def test_open_orders_are_placed_messages_in_latest_batch_including_duplicates(run):
    latest_messages = [
        message("a", status=s, batch=batch(2))
        for s in ("placed", "placed", "Placed", None)
    ]
    result_df = run(
        feed.open_orders_in_batch, message("older", status="placed"), *latest_messages
    )
    assert_rows_equal(result_df.select("order_id", "batch"), [("a", batch(2))] * 2)


def test_duplicate_keys_include_nulls_and_are_case_sensitive(run):
    null_key_messages = [message(None, batch=batch(number)) for number in (1, 1, 3)]
    result_df = run(feed.duplicate_keys, *null_key_messages, message("a"), message("A"))
    assert_rows_equal(result_df, [(None, 3, 2, batch(1), batch(3))])


def test_feed_profile_interpolates_quantiles(run):
    orders = zip(
        (0.0, 10.0, 20.0, 120.0, None),
        ("placed", "delivered", "refunded", "lost", None),
    )
    result_df = run(
        feed.feed_profile, *(message(str(a), amount=a, status=s) for a, s in orders)
    )
    assert_rows_equal(result_df, [("North", 5, 1, 1, 0, 1, 2, 1, 15.0, 105.0)])


def test_resend_rate_counts_identical_payloads_across_files(run):
    original = message(None, amount=math.nan)
    messages = [
        original,
        original | {"source_file": "more.json"},
        original | {"batch": batch(2)},
    ]
    result_df = run(
        feed.resend_rate, *messages, message("a"), message("a", zone="north")
    )
    assert_rows_equal(
        result_df, [(batch(1), 4, 3, 1, 0.25, 0), (batch(2), 1, 1, 0, 0.0, 1)]
    )


def test_version_conflict_requires_different_cast_values_at_same_timestamp(run):
    conflicting = message("a", zone="South", updated_at="2025-03-03T13:30:00+01:00")
    equivalent = message("b", amount=20.001, customer_email=None)
    messages = [
        *[message("a")] * 2,
        conflicting,
        message("a", **NEXT_DAY),
        message("b"),
        equivalent,
    ]
    assert_rows_equal(
        run(feed.version_conflicts, *messages), [("a", HALF_PAST, 2, 3, False)]
    )


def test_arrival_delay_of_exactly_one_day_is_not_late(run):
    on_time_ts, late_ts = cut(0), cut(0, seconds=-0.5)
    messages = [
        message("on time", order_ts=on_time_ts, batch=batch(number))
        for number in (1, 9)
    ]
    result_df = run(feed.late_arrivals, *messages, message("late", order_ts=late_ts))
    assert_rows_equal(result_df, [("late", late_ts, batch(1), 86_401)])


def test_arrival_delays_round_down_to_whole_hours(run):
    orders = [
        message(str(s), order_ts=cut(1, seconds=-s)) for s in (-0.5, 0, 3599.5, 3600)
    ]
    assert_rows_equal(
        run(feed.arrival_completeness, *orders),
        [(-1, 1, 0.25), (0, 2, 0.75), (1, 1, 1.0)],
    )


def test_cast_audit_distinguishes_source_nulls_from_cast_failures(run):
    messages = [
        message("a", amount=a) for a in (None, 99_999_999.994, 99_999_999.995, math.inf)
    ]
    result_df = run(
        feed.safe_cast_audit, *messages, message("b", order_ts="", updated_at=None)
    )
    expected = [("amount", 1, 2, 2), ("order_ts", 0, 1, 4), ("updated_at", 1, 0, 4)]
    assert_rows_equal(result_df.drop("batch"), expected)


def test_clock_skew_flags_only_updates_after_batch_cutoff_or_before_order_time(run):
    times = (cut(1), cut(1, seconds=7), NOON, at(seconds=-2))
    result_df = run(
        feed.clock_skew_audit, *(message("a", updated_at=time) for time in times)
    )
    assert_rows_equal(result_df, [(batch(1), 4, 1, 7, 1, 2)])


def test_order_version_is_valid_until_next_version(run):
    placed = message("a", status="placed", updated_at=NOON)
    messages = [
        placed,
        message("a"),
        message("a", amount=25.0),
        message("a", updated_at="junk"),
    ]
    assert_rows_equal(
        run(lifecycle.order_history, *messages, message(None)).drop("zone", "order_ts"),
        [
            ("a", 1, NOON, HALF_PAST, "placed", 20),
            ("a", 2, HALF_PAST, None, "delivered", 25),
        ],
    )


def test_quarter_end_snapshot_includes_version_at_exact_cutoff(run):
    times = [
        datetime(2025, 4, 1, tzinfo=UTC) + timedelta(seconds=s) for s in (-1, 0, 1)
    ]
    messages = [message("a", updated_at=time) for time in times]
    result_df = run(
        lifecycle.orders_at_quarter_end, *messages, message("b", updated_at=times[2])
    )
    assert_rows_equal(result_df.select("order_id", "version_no"), [("a", 2)])


def test_status_transition_duration_is_measured_from_previous_message(run):
    events = [
        ("a", "placed", 0),
        ("a", "placed", 10),
        ("a", "delivered", 30),
        ("a", None, 31),
    ]
    events += [("b", "placed", 0), ("b", "delivered", 50)]
    messages = [
        message(order_id, status=status, updated_at=at(seconds=s))
        for order_id, status, s in events
    ]
    expected = [("placed", "delivered", 2, 35.0, 50), ("delivered", None, 1, 1.0, 1)]
    assert_rows_equal(run(lifecycle.status_transitions, *messages), expected)


def test_fulfilment_time_uses_first_delivery_even_if_refunded_or_negative(run):
    deliveries = [message(str(s), updated_at=at(seconds=s)) for s in (-10, 10, 30, 90)]
    updates = [message("10", **NEXT_DAY), message("30", status="refunded", **NEXT_DAY)]
    assert_rows_equal(
        run(lifecycle.fulfilment_time, *deliveries, *updates),
        [("North", 4, 30.0, 20.0, 90)],
    )


def test_open_order_is_stale_after_more_than_one_day(run):
    order_ts_by_age = {
        age: inputs.AS_OF - timedelta(seconds=age) for age in (86_400, 86_401)
    }
    messages = [
        message(str(age), status="placed", order_ts=time)
        for age, time in order_ts_by_age.items()
    ]
    resent = message("done", status="placed", updated_at=NOON, batch=batch(9))
    result_df = run(lifecycle.stale_open_orders, *messages, message("done"), resent)
    assert_rows_equal(
        result_df, [("86401", "ann", "North", 20, order_ts_by_age[86_401], 86_401)]
    )


def test_backlog_never_closes_order_before_it_opens(run):
    closed_orders = [
        message(str(minute), updated_at=at(minutes=minute)) for minute in (-90, 59, 60)
    ]
    result_df = run(
        lifecycle.open_order_backlog, *closed_orders, message("open", status="placed")
    )
    assert_rows_equal(
        result_df, [("North", NOON, 4, 2, 2), ("North", at(hours=1), 0, 1, 1)]
    )


def make_burst_at_window_boundary() -> list[dict]:
    return [
        message(str(s), card_id=None, order_ts=at(seconds=s))
        for s in (0, 1, 2, 3, 599, 600)
    ]


def test_fraud_rules_are_evaluated_against_latest_review_labels(run):
    labels = [
        ("0", True),
        ("0", None),
        ("1", True),
        ("1", False),
        ("2", False),
        ("600", True),
    ]
    reviews = [(review_id, *label, NOON) for review_id, label in enumerate(labels)]
    result_df = run(
        fraud.fraud_detection_test,
        *make_burst_at_window_boundary(),
        fraud_reviews=reviews,
    )
    triggered_metrics = (5, 1, 2, 1, 1 / 3, 0.5)
    untriggered_metrics = (0, 0, 0, 2, None, 0.0)
    expected = [(rule, *triggered_metrics) for rule in ("customer_velocity", "any")]
    expected += [
        (rule, *untriggered_metrics)
        for rule in ("shared_card", "card_velocity", "refund_abuse")
    ]
    assert_rows_equal(result_df, expected)


def test_revenue_at_risk_includes_only_delivered_flagged_orders(run):
    refund = message("0", card_id=None, status="refunded", zone="South", **NEXT_DAY)
    result_df = run(fraud.risk_daily_summary, *make_burst_at_window_boundary(), refund)
    assert_rows_equal(
        result_df, [(day(0), "North", 5, 4, 80), (day(0), "South", 1, 1, 0)]
    )


def test_shared_card_requires_another_non_null_customer(run):
    assert_rows_equal(
        run(
            fraud.customer_risk_profile,
            message("a"),
            message("b", card_id="own", order_ts=at(seconds=50), status="refunded"),
            message("c", card_id="own", order_ts=at(seconds=57), amount=1.5),
            message("anonymous", card_id="own", customer_id=None),
            message("bobs", customer_id="bob", status="placed"),
        ),
        [
            ("ann", 3, 1, Decimal("21.5"), 2, 1, NOON, at(seconds=57), 7),
            ("bob", 1, 0, None, 1, 1, NOON, NOON, None),
        ],
    )
