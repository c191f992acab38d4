"""Tests for type conversion, date/time and PII detection functions."""

import math
import random
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.functions.convert import batch_time, safe_decimal, safe_timestamp
from orderlake.functions.identity import comparable_email, contains_email, mask_emails
from orderlake.functions.times import (
    MINUTE,
    business_date,
    tumbling_window_start,
    seconds_between,
)
from orderlake.session import with_settings
from tests.builders import NOON, at, make_df
from tests.comparison import collect_tuples

EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")


def apply(spark, column_fn, data_type: str, inputs) -> list:
    """Apply a column function to each input and return the results in input order."""
    df = make_df(spark, f"number int, value {data_type}", enumerate(inputs))
    return [
        row[0]
        for row in collect_tuples(
            df.orderBy("number").select(column_fn(F.col("value")))
        )
    ]


def assert_function_outputs(spark, column_fn, data_type: str, expected: dict) -> None:
    assert (
        dict(zip(expected, apply(spark, column_fn, data_type, expected), strict=True))
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_safe_decimal_rounds_half_away_from_zero_or_returns_null(spark, ansi):
    expected = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        -0.004: Decimal(0),
        99999999.99: Decimal("99999999.99"),
        **dict.fromkeys([99999999.995, -1e8, 1e300, math.nan, math.inf, None]),
    }
    with with_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_function_outputs(spark, safe_decimal, "double", expected)


def test_safe_decimal_rounds_from_shortest_decimal_representation(spark):
    amounts = [thousandths / 1000 for thousandths in range(-5005, 5005, 5)]
    expected = [
        Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in amounts
    ]
    assert apply(spark, safe_decimal, "double", amounts) == expected


def test_safe_timestamp_parses_supported_formats(spark):
    noon_strings = [
        "2025-03-03T12:00:00+00:00",
        "2025-03-03 12:00:00+00:00",
        "2025-03-03T12:00:00Z",
        "2025-03-03T12:00Z",
        "2025-03-03 12:00:00",
        "2025-03-03T14:00:00+02:00",
        "2025-03-03T08:30:00-0330",
        " 2025-03-03T12:00:00+00:00\t",
    ]
    edge_cases = {
        "2025-03-03": at(hours=-12),
        "2025-03-03T12:00:00.25+00:00": at(seconds=0.25),
        "1969-12-31T23:59:59+00:00": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        "1500-01-01T00:00:00+00:00": datetime(1500, 1, 1, tzinfo=UTC),
        # This hour falls in a DST gap in the session time zone.
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        "2025-03-09T02:30:00+00:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    }
    assert_function_outputs(
        spark, safe_timestamp, "string", dict.fromkeys(noon_strings, NOON) | edge_cases
    )


def test_safe_timestamp_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        *(
            None,
            "",
            "now",
            "2025",
            "12:00:00",
            "03/03/2025 12h00",
            "2025-03-03T12:00:00 CET",
        ),
        *(
            "2025-02-30T12:00:00+00:00",
            "2025-03-03T24:00:01+00:00",
            "2025-03-03T12:00+02+00:00",
        ),
        "2025-03-03T12:00:00+99:00",
    ]
    assert_function_outputs(
        spark, safe_timestamp, "string", dict.fromkeys(invalid_inputs)
    )


def test_batch_time_parses_only_valid_batch_ids(spark):
    invalid_ids = [
        "20250230T120000Z",
        "20250303T120000",
        "20250303T120000Z\n",
        "2025-03-03",
        "",
    ]
    assert_function_outputs(
        spark,
        batch_time,
        "string",
        {"20250303T120000Z": NOON} | dict.fromkeys(invalid_ids),
    )


def test_business_date_uses_reporting_time_zone_across_dst_transition(spark):
    timestamps = [datetime(2025, 3, day, 22, 30, tzinfo=UTC) for day in (29, 30)]
    berlin_dates = apply(
        spark, lambda ts: business_date(ts, "Europe/Berlin"), "timestamp", timestamps
    )
    assert berlin_dates == [date(2025, 3, 29), date(2025, 3, 31)]
    assert apply(spark, business_date, "timestamp", timestamps) == [
        ts.date() for ts in timestamps
    ]


def test_tumbling_window_includes_start_and_excludes_end(spark):
    expected = {
        NOON: NOON,
        at(seconds=599.999999): NOON,
        at(seconds=600): at(minutes=10),
        datetime(1969, 12, 31, 23, 59, 59, 500000, UTC): datetime(
            1969, 12, 31, 23, 50, tzinfo=UTC
        ),
    }
    assert_function_outputs(
        spark, lambda ts: tumbling_window_start(ts, 10 * MINUTE), "timestamp", expected
    )


def test_seconds_between_truncates_timestamps_to_whole_seconds(spark):
    start = F.lit(at(seconds=0.9))
    assert_function_outputs(
        spark, lambda end: seconds_between(start, end), "timestamp", {at(seconds=1): 1}
    )


def test_email_detection_and_masking_match_reference_regex(spark):
    # Randomly combine synthetic fragments into valid and nearly valid email addresses.
    rng = random.Random(0)
    fragments = ["a", "Bo", "@", "@x.org", ".", ".de", "_", "7", " ", "é"]
    texts = ["".join(rng.choices(fragments, k=8)) for _ in range(3000)]
    assert apply(spark, contains_email, "string", texts) == [
        bool(EMAIL_PATTERN.search(t)) for t in texts
    ]
    assert apply(spark, mask_emails, "string", texts) == [
        EMAIL_PATTERN.sub("<email>", t) for t in texts
    ]


def test_detects_and_masks_email_at_end_of_long_text(spark):
    note = "x" * 500_000
    assert apply(spark, contains_email, "string", [f"{note} @", f"{note}@a.de"]) == [
        False,
        True,
    ]
    assert apply(spark, mask_emails, "string", [f"{note} a@b.de"]) == [
        f"{note} <email>"
    ]


def test_comparable_email_normalizes_case_and_whitespace(spark):
    expected = {
        " Ann@Example.COM ": "ann@example.com",
        "  ": None,
        "": None,
        None: None,
    }
    assert_function_outputs(spark, comparable_email, "string", expected)
