"""End-to-end tests for the CLI, from initial load to data erasure."""

import pytest

from orderlake import cli
from tests.builders import at, batch, day, write_landing_file, line, requests
from tests.comparison import values


@pytest.fixture
def orderlake(spark, capsys):
    """Provide a CLI runner that asserts the exit status and returns the captured output."""

    def run(*args: object, status: int = 0) -> str:
        assert cli.run(spark, cli.parse(list(map(str, args)))) == status
        return "".join(capsys.readouterr())

    return run


def test_lakehouse_load_repair_and_erasure(spark, orderlake, landing, lake, tmp_path):
    bob = {"customer_id": "bob", "customer_email": None}
    write_landing_file(landing, batch(1), line("anns"), line("bobs", amount=7.0, **bob))
    orderlake("increment", landing.path, lake.root, "--run-id", "monday")
    write_landing_file(
        landing, batch(2), line("bobs", status="refunded", updated_at=at(days=1), **bob)
    )
    orderlake("increment", landing.path, lake.root, "--step-timeout", 600)
    assert "20.00" in orderlake(
        "sql", lake.root, "SELECT revenue FROM gold_daily_revenue"
    )

    orderlake("restore", lake.root, batch(1))
    assert (
        orderlake("expired", landing.path, lake.root)
        == f"{landing.path}/batch={batch(1)}\n"
    )

    lake.gold.replace(lake.gold.read().limit(0))
    assert "agrees_with_orders" in orderlake("check", lake.root, status=3)
    assert "27.00" in orderlake("backfill", lake.root, day(0), day(1))
    orderlake("check", lake.root)

    orderlake("history", lake.root)
    orderlake("signals", lake.root)
    orderlake("sql", lake.root, "SELECT * FROM bronze_orders", "--store-as", "copy")
    requests(spark, ("ann", None)).write.parquet(f"{tmp_path}/requests")
    orderlake("erase", landing.path, lake.root, tmp_path / "requests")
    orderlake("compact", lake.root)
    for dataset in (landing, lake.history, lake.bronze, lake.table("copy")):
        assert set(values(dataset.read(), "order_id")) == {"bobs"}


def test_data_quality_threshold_depends_on_stage(orderlake, landing, lake):
    write_landing_file(
        landing, batch(1), *(line(f"o{i}") for i in range(9)), line("bad", amount=None)
    )
    refresh_args = ("refresh", landing.path, lake.root, "--stage")
    assert "over the limit of 1%" in orderlake(*refresh_args, "prod", status=3)
    orderlake(*refresh_args, "dev")
    assert values(lake.gold.read(), "orders") == [9]
    assert "test: 10.00%" in orderlake("check", lake.root, "--stage", "test", status=3)


def test_stream_once_processes_available_data_and_stops(
    orderlake, landing, lake, tmp_path
):
    write_landing_file(landing, batch(1), line("a"))
    paths = (landing.path, lake.root, tmp_path / "checkpoint")
    orderlake("stream", "live-revenue", *paths, "--once", "--state-partitions", 2)
    assert values(lake.gold.read(), "orders") == [1]
    orderlake("check", lake.root)


def test_runs_query_by_name(spark, orderlake, small_export, tmp_path):
    orderlake(
        "query",
        "monitoring.layer_row_counts",
        small_export,
        "--output",
        tmp_path / "counts",
    )
    assert values(spark.read.parquet(f"{tmp_path}/counts"), "layer") == [
        "bronze",
        "gold",
        "silver",
    ]


@pytest.mark.parametrize(
    "name", ["revenue", "revenue.nothing", "nowhere.revenue_report"]
)
def test_unknown_query_is_usage_error(name, capsys):
    with pytest.raises(SystemExit):
        cli.parse(["query", name, "data"])
    assert "there is no query" in capsys.readouterr().err
