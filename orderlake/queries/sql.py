"""DuckDB SQL fragments shared by the ``_SQL`` constants. Timestamps are timezone-naive UTC."""

FIELDS = "order_id, customer_id, customer_email, card_id, zone, amount, status, order_ts, updated_at"
ORDER_FIELDS = (
    "order_id, customer_id, card_id, zone, amount, status, order_ts, updated_at"
)

_TIE_BREAK = "batch, amount, customer_id, card_id, zone, status, order_ts"
VERSION_SORT_KEYS = f"updated_at, ingested_at, {_TIE_BREAK}"
NEWEST_FIRST = ", ".join(
    f"{column} DESC NULLS LAST" for column in VERSION_SORT_KEYS.split(", ")
)
OLDEST_FIRST = ", ".join(
    f"{column} NULLS FIRST" for column in VERSION_SORT_KEYS.split(", ")
)

IS_BAD = """(
    amount IS NULL OR amount < 0 OR status IS NULL
    OR status NOT IN ('placed', 'delivered', 'cancelled', 'refunded')
    OR customer_id IS NULL OR order_id IS NULL OR order_ts IS NULL OR updated_at IS NULL
)"""
WINDOW_START = "time_bucket(INTERVAL 10 MINUTE, order_ts)"
IDENTIFIERS = """nullif(customer_id, '') AS account,
    nullif(lower(trim(customer_email, ' ')), '') AS email"""
REQUESTS_CTE = f"requests AS (SELECT request_id, {IDENTIFIERS} FROM erasure_requests)"


def utc(column: str) -> str:
    """Return SQL that converts a timezone-aware column to a naive UTC timestamp."""
    return f"({column} AT TIME ZONE 'UTC')"


def instant(text: str) -> str:
    """Return SQL that parses an ISO 8601 string as a timestamp, or null if it is invalid."""
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    return f"""CASE
        WHEN regexp_full_match(trim({text}), '{date_pattern}({time_pattern})?')
            THEN TRY_CAST(trim({text}) AS TIMESTAMP)
        WHEN regexp_full_match(trim({text}), '{date_pattern}{time_pattern}(Z|[+-][0-9:]+)')
            THEN {utc(f"TRY_CAST(trim({text}) AS TIMESTAMPTZ)")}
    END"""


def money(value: str) -> str:
    """Return SQL that casts a double to a two-place decimal, or null if the cast fails.

    Casting to a string first rounds from the double's shortest decimal representation.
    """
    return f"TRY_CAST(CAST({value} AS VARCHAR) AS DECIMAL(10, 2))"


def total(expression: str) -> str:
    """Return SQL that casts a monetary sum to the decimal type Spark produces."""
    return f"CAST({expression} AS DECIMAL(20, 2))"


def seconds(timestamp: str) -> str:
    """Return SQL that floors a timestamp to whole epoch seconds."""
    return f"CAST(floor(epoch({timestamp})) AS BIGINT)"


def batch_time(batch_col: str) -> str:
    """Return SQL that parses a batch ID as a timestamp, or null if it is invalid."""
    return f"try_strptime({batch_col}, '%Y%m%dT%H%M%SZ')"


def converted(messages: str) -> str:
    """Return a subquery that casts bronze messages to typed columns and drops the email."""
    return f"""(
    SELECT order_id, customer_id, card_id, zone, {money("amount")} AS amount, status,
        {instant("order_ts")} AS order_ts, {instant("updated_at")} AS updated_at,
        batch, source_file, {utc("ingested_at")} AS ingested_at
    FROM {messages}
)"""


def latest(versions: str) -> str:
    """Return a subquery that selects the latest version of each order."""
    return f"""(
    SELECT * FROM {versions}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {NEWEST_FIRST}, source_file DESC) = 1
)"""


def revenue(orders: str) -> str:
    """Return a subquery that aggregates delivered order counts and revenue by day and zone."""
    return f"""(
    SELECT CAST(order_ts AS DATE) AS order_date, zone, count(*) AS orders,
        {total("sum(amount)")} AS revenue
    FROM {orders} WHERE status = 'delivered' GROUP BY ALL
)"""


def flagged(orders: str) -> str:
    """Return CTEs that define ``flagged``: current orders with a flag for each fraud rule."""
    return f"""windowed AS (
    SELECT *, {WINDOW_START} AS window_start FROM {orders}
), flags AS (
    SELECT *,
        card_id IS NOT NULL AND order_ts IS NOT NULL
            AND count(DISTINCT customer_id) OVER card_window >= 5 AS shared_card,
        card_id IS NOT NULL AND order_ts IS NOT NULL
            AND count(*) OVER card_window >= 5 AS card_velocity,
        customer_id IS NOT NULL AND order_ts IS NOT NULL
            AND count(*) OVER (PARTITION BY customer_id, window_start) >= 5 AS customer_velocity,
        customer_id IS NOT NULL AND status IS NOT DISTINCT FROM 'refunded'
            AND count(*) FILTER (status = 'refunded') OVER customer
                >= greatest(4, count(*) OVER customer / 2) AS refund_abuse
    FROM windowed
    WINDOW card_window AS (PARTITION BY card_id, window_start),
        customer AS (PARTITION BY customer_id)
), flagged AS (
    SELECT *, shared_card OR card_velocity OR customer_velocity OR refund_abuse AS "any" FROM flags
)"""


def signals(orders: str) -> str:
    """Return a subquery that computes fraud signals for the given current orders."""
    return f"""(
    WITH {flagged(orders)}, hits AS (
        UNPIVOT flagged ON shared_card, card_velocity, customer_velocity, refund_abuse
        INTO NAME rule VALUE hit
    )
    SELECT rule, if(rule LIKE '%card%', card_id, customer_id) AS entity_id,
        if(rule = 'refund_abuse', NULL, window_start) AS window_start,
        count(*) AS orders, {total("sum(amount)")} AS amount
    FROM hits WHERE hit GROUP BY ALL
)"""


def stuck(versions: str) -> str:
    """Return a subquery that selects orders not closed within 75 minutes, as of the last batch."""
    return f"""(
    SELECT order_id, min(order_ts) FILTER (status = 'placed') AS placed_at,
        min(updated_at) FILTER (status IN ('delivered', 'cancelled', 'refunded')) AS closed_at
    FROM {versions} WHERE order_id IS NOT NULL GROUP BY order_id
    HAVING placed_at + INTERVAL 75 MINUTE < least(closed_at, TIMESTAMP '2025-04-07 03:00:00')
)"""


def remaining_cte(messages: str) -> str:
    """Return CTEs that define ``remaining``: messages not covered by any erasure request."""
    return f"""{REQUESTS_CTE}, marked AS (
    SELECT *, coalesce(account IN (SELECT account FROM requests)
        OR email IN (SELECT email FROM requests), false) AS is_match
    FROM (SELECT *, {IDENTIFIERS} FROM {messages})
), remaining AS (
    FROM marked QUALIFY NOT is_match
        AND (order_id IS NULL OR NOT bool_or(is_match) OVER (PARTITION BY order_id))
)"""


def _extract_json_field(name: str) -> str:
    if name != "amount":
        return f"json_extract_string(object, '$.{name}') AS {name}"
    return """CASE WHEN json_type(object, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN CAST(json_extract(object, '$.amount') AS DOUBLE) END AS amount"""


VERSIONS_CTE = f"versions AS {converted('order_messages')}"
CURRENT_CTE = f"{VERSIONS_CTE}, current_orders AS {latest('versions')}"
GOLD_CTE = f"{CURRENT_CTE}, gold AS {revenue('current_orders')}"
COMMITTED_GOLD_CTE = "old_gold AS " + revenue(
    latest("(FROM versions WHERE batch IN (SELECT batch FROM batch_commits))")
)

STORED_CTE = f"""stored AS (
    SELECT * REPLACE (
        {utc("order_ts")} AS order_ts, {utc("updated_at")} AS updated_at,
        {utc("ingested_at")} AS ingested_at
    ) FROM stored_orders
)"""

LINES_CTE = r"""lines AS (
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
        THEN line_text END AS object
    FROM landing_lines WHERE regexp_matches(line_text, '\S')
)"""
LANDED_CTE = f"""{LINES_CTE}, landed AS (
    SELECT {", ".join(_extract_json_field(name) for name in FIELDS.split(", "))},
        batch, file_name AS source_file, now() AS ingested_at, object
    FROM lines
)"""
LANDED_SILVER_CTE = f"{LANDED_CTE}, silver AS {latest(converted('landed'))}"

VERDICTS_CTE = """verdicts AS (
    SELECT order_id, is_fraud FROM fraud_reviews WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)"""
