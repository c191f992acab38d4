"""Schemas of the order feed and the tables derived from it."""

import re

# The nine fields of a message. The app sends the whole row whenever an order changes.
MESSAGE = (
    "order_id string, customer_id string, customer_email string, card_id string, zone string, "
    "amount double, status string, order_ts string, updated_at string"
)
LINEAGE = "batch string, source_file string, ingested_at timestamp"

# Decimal types for a single order amount and for a sum of amounts.
AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"

ORDER = (
    f"order_id string, customer_id string, card_id string, zone string, amount {AMOUNT_TYPE}, "
    "status string, order_ts timestamp, updated_at timestamp"
)

BRONZE = f"{MESSAGE}, {LINEAGE}"
SILVER = f"{ORDER}, {LINEAGE}"
GOLD = f"order_date date, zone string, orders bigint, revenue {TOTAL_TYPE}"
QUARANTINE = f"{SILVER}, reasons string"
HISTORY = (
    "order_id string, version_no bigint, valid_from timestamp, valid_to timestamp, "
    f"status string, zone string, amount {AMOUNT_TYPE}, order_ts timestamp"
)
FRAUD_SIGNALS = f"rule string, entity_id string, window_start timestamp, orders bigint, amount {TOTAL_TYPE}"
CUSTOMER_SKETCHES = "order_date date, zone string, orders bigint, sketch binary"
MEMBERSHIP_FILTER = "word bigint, bits bigint, words bigint"

# Streaming job tables. The ``portion`` column identifies the micro-batch.
LIVE_BRONZE = f"{BRONZE}, portion string"
LIVE_MESSAGES = f"{MESSAGE}, portion string"
LIVE_QUARANTINE = f"{QUARANTINE}, sender_digests array<string>, portion string"
BATCH_QUALITY = (
    "batch string, messages bigint, bad_messages bigint, alert boolean, portion bigint"
)
CARD_ALERTS = "card_id string, window_start timestamp, customers bigint"
VELOCITY_ALERTS = (
    "customer_id string, window_start timestamp, orders bigint, cards bigint"
)
ZONE_ACTIVITY = (
    "zone string, hour_start timestamp, "
    "placed bigint, delivered bigint, cancelled bigint, refunded bigint"
)
ORDER_PROGRESS = "order_id string, placed_at timestamp, closed_at timestamp"

RUN_LOG = (
    "logged_at timestamp, run_id string, step string, row_count bigint, note string"
)
BATCH_COMMITS = "batch string, run_id string, committed_at timestamp"
STALE_DAYS = "order_date date, part string"
ERASED = "digest string, order_id string"
LANDING_LINES = "batch string, file_name string, line_no bigint, line_text string"
FRAUD_REVIEWS = (
    "review_id bigint, order_id string, is_fraud boolean, reviewed_at timestamp"
)
ERASURE_REQUESTS = "request_id bigint, customer_id string, customer_email string, requested_at timestamp"


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names in a flat DDL schema string."""
    return tuple(re.findall(r"(?:^|,)\s*([A-Za-z_]\w*)\s", schema))


MESSAGE_COLUMNS = column_names(MESSAGE)
ORDER_COLUMNS = column_names(ORDER)

# Order lifecycle: placed, then one of three closing statuses.
CLOSING_STATUSES = ("delivered", "cancelled", "refunded")
STATUSES = ("placed", *CLOSING_STATUSES)

# Data classification by column. Unlisted columns are unclassified.
CLASSIFICATION = {
    "order_id": "Internal",
    "amount": "Internal",
    "revenue": "Internal",
    "customer_id": "Confidential",
    "card_id": "Confidential",
    "customer_email": "Restricted",
}
RESTRICTED_COLUMNS = tuple(
    name for name, level in CLASSIFICATION.items() if level == "Restricted"
)
