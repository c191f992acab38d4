"""Tests that every built-in query matches its reference SQL, if any, and handles empty tables."""

import importlib
import inspect
import pkgutil

import pytest

import orderlake.queries
from tests.comparison import assert_matches_sql

_HELPER_MODULES = ("inputs", "sql")


def _discover_queries() -> tuple[list, list]:
    with_sql, without_sql = [], []
    for module_info in pkgutil.iter_modules(orderlake.queries.__path__):
        if module_info.name in _HELPER_MODULES:
            continue
        module = importlib.import_module(f"orderlake.queries.{module_info.name}")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or query.__module__ != module.__name__:
                continue
            if statement := getattr(module, f"{name.upper()}_SQL", None):
                with_sql.append(pytest.param(query, statement, id=name))
            else:
                without_sql.append(pytest.param(query, id=name))
    return with_sql, without_sql


WITH_SQL, WITHOUT_SQL = _discover_queries()


@pytest.mark.parametrize(("query", "statement"), WITH_SQL)
def test_matches_sql_on_realistic_export(spark, small_export, query, statement):
    assert_matches_sql(query(spark, small_export), statement, small_export)


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(("query", "statement"), WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_scale_plan(
    spark, awkward_export, query, statement
):
    assert_matches_sql(query(spark, awkward_export), statement, awkward_export)


@pytest.mark.parametrize(("query", "statement"), WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_export, query, statement):
    assert_matches_sql(query(spark, empty_export), statement, empty_export)


_FIXED_REPORT_ROW_COUNTS = {
    "approx_distinct_customers": 1,
    "check_suite": 2,
    "compaction_gain": 6,
    "refresh_restart": 4,
}


@pytest.mark.parametrize("query", WITHOUT_SQL)
def test_runs_on_empty_tables(spark, empty_export, query):
    rows = query(spark, empty_export).collect()
    assert len(rows) == _FIXED_REPORT_ROW_COUNTS.get(query.__name__, 0)
