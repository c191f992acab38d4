"""Generate a small export dominated by edge cases that are rare in real feeds.

All data is synthetic, including the addresses and the malformed lines.
"""

import json
import math
import random
from collections.abc import Mapping
from datetime import timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from orderlake.schemas import MESSAGE_COLUMNS
from orderlake.sources.exports import EXPORTED_TABLES
from tests.builders import make_arrow_table, at, batch, order

_BATCHES = (*map(batch, (0, 1, 8, 20, 29)), "20250399T000000Z", "00 re:sent%", "")
_ORDERS = (
    None,
    "",
    "O1",
    " o1",
    *["stuck"] * 60,
    *(f"o{number}" for number in range(120)),
)
_CUSTOMERS = (
    None,
    "",
    "Guest",
    "c1@example.com",
    *["guest"] * 6,
    *"abcdefgé",
    "\U0001f600",
)
_EMAILS = (
    None,
    "",
    " ",
    "A@Example.com ",
    "a",
    *(f"{name}@example.com" for name in "abcdefghijk"),
)
_CARDS = (None, "", "a", "k1", "k2", *["voucher"] * 6)
_ZONES = (
    None,
    "",
    *["North"] * 3,
    "north",
    " North",
    "Café",
    "Café",
    "ask b@example.org",
)
_STATUSES = (
    None,
    "",
    "Delivered",
    "cancelled",
    "placed",
    "placed",
    *["delivered", "refunded"] * 4,
)
_AMOUNTS = (
    None,
    0.0,
    -0.0,
    1.005,
    -2.675,
    20.0,
    20.0,
    7.5,
    99999999.99,
    99999999.995,
    1e300,
)
_DAY_OFFSETS = (0, 0, 0, 0, 0, 0, 1, 7, 28.5, 28.5, -20151)
_SECOND_OFFSETS = (0, 0.25, 1, 300, 599.999, 600, 601, 4500, 4501)
_INVALID_TIMESTAMPS = (
    None,
    "",
    "soon",
    "2025-02-30T12:00:00+00:00",
    "2025-03-03T25:00:00Z",
)
_MALFORMED_LINES = (
    "",
    " \t",
    "{}",
    "502 Bad Gateway",
    '{"order_id": "o1", "amo',
    '{"a": 1} {"a": 2}',
)


def write(output_dir: Path, tables: Mapping[str, list]) -> str:
    """Write an export with the given rows, leaving other tables empty. Requires an active session."""
    for name, schema in EXPORTED_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows with nulls, ties, duplicates and boundary values; a third share one order ID."""
    rng = random.Random(seed)
    messages = [_generate_message(rng) for _ in range(400)]
    for row, amount in zip(messages, (math.nan, math.inf, -math.inf) * 4):
        row["amount"] = amount
    stored_orders = [_generate_stored_order(rng) for _ in range(60)]
    log_entries = [_generate_log_entry(rng) for _ in range(40)]
    subjects = [
        ("a", None),
        (None, " B@example.COM"),
        ("c", "d@example.com"),
        ("a", "a"),
        ("", ""),
    ]
    return {
        "order_messages": messages + messages[:60],
        "landing_lines": [
            _generate_landing_line(rng, line_no) for line_no in range(1, 300)
        ],
        "stored_orders": stored_orders + stored_orders[:5],
        "fraud_reviews": [_generate_review(rng, review_id) for review_id in range(90)],
        "erasure_requests": [
            (n, *subject, at()) for n, subject in enumerate([*subjects, *subjects[:1]])
        ],
        "batch_commits": [
            (batch(day_offset), "run", at()) for day_offset in (-9, 1, 1, 20)
        ],
        "run_log": log_entries + log_entries[:5],
    }


def _generate_timestamp(rng: random.Random, day_offset: float) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(_INVALID_TIMESTAMPS)
    timestamp = at(days=day_offset, seconds=rng.choice(_SECOND_OFFSETS))
    format_variants = (
        timestamp.isoformat(),
        timestamp.isoformat().replace("+00:00", "Z"),
        str(timestamp.replace(tzinfo=None)),
        timestamp.astimezone(timezone(timedelta(hours=13))).isoformat(),
    )
    return rng.choice(format_variants)


def _generate_lineage(rng: random.Random) -> dict:
    return {
        "batch": rng.choice(_BATCHES),
        "source_file": rng.choice("abc"),
        "ingested_at": at(days=rng.choice((30, 31))),
    }


def _generate_message(rng: random.Random) -> dict:
    pools = (_ORDERS, _CUSTOMERS, _EMAILS, _CARDS, _ZONES, _AMOUNTS, _STATUSES)
    order_offset = rng.choice(_DAY_OFFSETS)
    update_offset = rng.choice((order_offset, rng.choice(_DAY_OFFSETS)))
    values = (
        *map(rng.choice, pools),
        _generate_timestamp(rng, order_offset),
        _generate_timestamp(rng, update_offset),
    )
    return dict(zip(MESSAGE_COLUMNS, values, strict=True)) | _generate_lineage(rng)


def _generate_landing_line(rng: random.Random, line_no: int) -> tuple:
    row = _generate_message(rng)
    fields = {name: row[name] for name in MESSAGE_COLUMNS if rng.random() < 0.97}
    schema_mismatches = (
        {"amount": "2.5"},
        {"amount": [1]},
        {"customer_id": 7},
        {"app": {"amount": True}},
    )
    text = json.dumps(
        fields | rng.choice((*schema_mismatches, *[{}] * 12)),
        ensure_ascii=line_no % 2 == 0,
    )
    return (
        rng.choice(_BATCHES),
        rng.choice(("orders.json", "ré sent+100%.json")),
        line_no,
        (
            rng.choice(_MALFORMED_LINES)
            if rng.random() < 0.1
            else rng.choice((text, f" {text}\t"))
        ),
    )


def _generate_stored_order(rng: random.Random) -> dict:
    return order(
        rng.choice((*_ORDERS, *(f"old{number}" for number in range(40)))),
        customer_id=rng.choice(_CUSTOMERS),
        zone=rng.choice(_ZONES),
        amount=rng.choice((None, Decimal("-3.10"), Decimal(20))),
        status=rng.choice(_STATUSES),
        order_ts=rng.choice((None, at(), at(hours=12), at(days=-30))),
        updated_at=rng.choice((None, at(), at(days=60))),
        **_generate_lineage(rng),
    )


def _generate_review(rng: random.Random, review_id: int) -> tuple:
    order_id = rng.choice(_ORDERS) or "unknown"
    return (
        review_id,
        order_id,
        rng.choice((None, True, False)),
        at(days=rng.choice((1, 2))),
    )


def _generate_log_entry(rng: random.Random) -> tuple:
    run_id = rng.choice(("manual", "", *(f"r{number}" for number in range(12))))
    step = rng.choice(("bronze", "bronze", "silver", "gold"))
    return (
        at(days=rng.randrange(8)),
        run_id,
        step,
        rng.choice((0, 49, 50, 100, 100)),
        "",
    )
