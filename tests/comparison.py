"""Helpers for comparing DataFrames with DuckDB query results or plain Python rows."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.sources.exports import EXPORTED_TABLES

Rows = DataFrame | Iterable[Sequence]

_SIGNIFICANT_DIGITS = 10


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    rows = df.toArrow().to_pylist()
    return [{name: _to_utc(value) for name, value in row.items()} for row in rows]


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(df)]


def values(df: DataFrame, column: str) -> list:
    """Collect the values of one column in ascending order, nulls first."""
    return [row[0] for row in collect_tuples(df.select(column).orderBy(column))]


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against a directory of exported tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in EXPORTED_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_rows_equal(actual: Rows, expected: Rows) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, (
        f"{len(extra)} rows too many, such as {sorted(extra, key=repr)[:3]}; "
        f"{len(missing)} rows missing, such as {sorted(missing, key=repr)[:3]}"
    )


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows_equal(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _to_multiset(rows: Rows) -> Counter:
    rows = collect_tuples(rows) if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.{_SIGNIFICANT_DIGITS}g}")
    return _to_utc(value)


def _to_utc(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value
