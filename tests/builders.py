"""Test data builders. All people, addresses and cards are fictional."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from hashlib import sha512
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.plans.steps import RetryPolicy
from orderlake.sources.landing import LandingZone

NO_RETRY = RetryPolicy(retries=0)

MONDAY = date(2025, 3, 3)
NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)


def day(number: int) -> date:
    """Return the date ``number`` days after ``MONDAY``."""
    return MONDAY + timedelta(days=number)


def at(**offset: float) -> datetime:
    """Return a timestamp relative to ``NOON``, such as ``at(minutes=5)``."""
    return NOON + timedelta(**offset)


def batch(number: int) -> str:
    """Return the ID of the nightly batch created at 03:00 UTC on ``day(number)``."""
    return f"{day(number):%Y%m%d}T030000Z"


def order(order_id: str | None, **overrides: object) -> dict:
    """Build a silver row: by default a 20.00 order placed at noon and delivered 30 minutes later."""
    return {
        "order_id": order_id,
        "customer_id": "ann",
        "card_id": "card-1",
        "zone": "North",
        "amount": Decimal(20),
        "status": "delivered",
        "order_ts": NOON,
        "updated_at": at(minutes=30),
        "batch": batch(1),
        "source_file": "orders.json",
        "ingested_at": at(days=1),
    } | overrides


def message(order_id: str | None, **overrides: object) -> dict:
    """Build the bronze row corresponding to :func:`order`. Timestamps may be datetimes or strings."""
    row = order(order_id, amount=20.0, customer_email="ann@example.com") | overrides
    for name in ("order_ts", "updated_at"):
        if isinstance(row[name], datetime):
            row[name] = row[name].isoformat()
    return row


def make_incompressible_ids(count: int) -> list[str]:
    """Generate incompressible order IDs, so that shuffling them shows up in the metrics."""
    return [sha512(str(number).encode()).hexdigest() for number in range(count)]


def line(order_id: str | None, **overrides: object) -> str:
    """Build the raw JSON line corresponding to :func:`message`."""
    row = message(order_id, **overrides)
    return json.dumps({name: row[name] for name in schemas.MESSAGE_COLUMNS})


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples, using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def bronze(spark: SparkSession, *messages: dict) -> DataFrame:
    return make_df(spark, schemas.BRONZE, messages)


def silver(spark: SparkSession, *orders: dict) -> DataFrame:
    return make_df(spark, schemas.SILVER, orders)


def requests(
    spark: SparkSession, *subjects: tuple[str | None, str | None]
) -> DataFrame:
    """Build erasure requests, numbered from 1, from (customer ID, email) pairs."""
    rows = [
        (request_id, *subject, NOON)
        for request_id, subject in enumerate(subjects, start=1)
    ]
    return make_df(spark, schemas.ERASURE_REQUESTS, rows)


def write_landing_file(
    landing: LandingZone, batch_id: str, *lines: str, name: str = "orders.json"
) -> Path:
    """Write a file to the landing zone, as the upstream app would."""
    file = Path(landing.path, f"batch={batch_id}", name)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
    return file


def snapshot_data_files(directory: str) -> dict[str, bytes]:
    """Map each data file's relative path to its contents, to verify that nothing was rewritten."""
    files = (path for path in Path(directory).rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(directory)): path.read_bytes() for path in files}
