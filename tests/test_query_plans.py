"""Query plan checks for the core jobs: few shuffles, pruned scans and no Python UDFs."""

import re

import pytest

from orderlake.operators.raw_lines import rejected_lines, schema_drift
from orderlake.operators.revenue import daily_revenue
from orderlake.operators.versions import to_silver, to_versions
from orderlake.queries import (
    feed,
    fraud,
    inputs,
    lifecycle,
    maintenance,
    monitoring,
    revenue,
)
from orderlake.sources.exports import read_export
from tests.builders import batch, bronze, write_landing_file, line, message

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


def test_silver_partially_aggregates_before_single_shuffle_and_prunes_email(
    spark, small_export, plan_of
):
    plan = plan_of(to_silver(inputs.messages(spark, small_export)))
    assert count_plan_operators(plan, "Exchange") == 1
    assert "partial_max" in plan
    assert "customer_email" not in plan


def test_gold_pushes_down_status_filter_and_prunes_columns(
    spark, small_export, plan_of
):
    plan = plan_of(daily_revenue(read_export(spark, small_export, "stored_orders")))
    assert "EqualTo(status,delivered)" in plan
    assert (
        "struct<zone:string,amount:decimal(10,2),status:string,order_ts:timestamp>"
        in plan
    )


def test_landing_lines_are_parsed_once_even_when_filtered(landing, plan_of):
    write_landing_file(landing, batch(1), line("a"))
    plan = plan_of(to_versions(landing.read()).dropna())
    assert count_plan_operators(plan, "Exchange") == 0
    assert plan.count("from_json") == 1


@pytest.mark.parametrize("audit", [rejected_lines, schema_drift])
def test_audits_parse_each_line_once(spark, small_export, plan_of, audit):
    assert (
        plan_of(audit(read_export(spark, small_export, "landing_lines"))).count(
            "from_json"
        )
        == 1
    )


def test_batch_filter_prunes_bronze_partitions(spark, lake, plan_of):
    lake.bronze.replace(bronze(spark, message("a")))
    plan = plan_of(lake.bronze.read().filter(f"batch <= '{batch(1)}'"))
    assert re.search(f"PartitionFilters: .*{batch(1)}", plan)


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (revenue.daily_revenue, 1, 2),
        (revenue.revenue_by_dimension, 1, 3),
        (revenue.revenue_cube, 1, 3),
        (revenue.refund_restatements, 1, 2),
        (monitoring.layer_row_counts, 1, 3),
        (feed.late_arrivals, 1, 1),
        (feed.safe_cast_audit, 1, 1),
        (lifecycle.open_order_backlog, 1, 3),
        (fraud.fraud_velocity, 1, 2),
        (maintenance.silver_drift_audit, 2, 1),
    ],
)
def test_reports_scan_each_table_once(
    spark, small_export, plan_of, query, scans, shuffles
):
    plan = plan_of(query(spark, small_export))
    assert (
        count_plan_operators(plan, "Scan parquet"),
        count_plan_operators(plan, "Exchange"),
    ) == (scans, shuffles)
    assert not re.search("Join|CartesianProduct|Python", plan)


def test_top_cards_applies_window_group_limit_before_shuffle(
    spark, small_export, plan_of
):
    assert (
        count_plan_operators(
            plan_of(fraud.risk_top_cards(spark, small_export)), "WindowGroupLimit"
        )
        == 2
    )
