"""Run the lakehouse's jobs. The exit status is 3 if the data breaks a rule."""

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.errors import DataError
from orderlake.operators import checks
from orderlake.operators.quality import (
    STAGE_LIMITS,
    enforce_stage_limit,
    build_gate_report,
)
from orderlake.plans import bookmark, compaction, erasure, layers, recovery, retention
from orderlake.plans.health import build_health_report
from orderlake.plans.incremental import refresh_incrementally
from orderlake.plans.refresh import refresh
from orderlake.plans.steps import DEFAULT_RETRY, RetryPolicy
from orderlake.session import build_session
from orderlake.sources.lakehouse import MANUAL_RUN, Lakehouse
from orderlake.sources.landing import LandingZone
from orderlake.sources.partitioning import weeks_between
from orderlake.sources.scratch import ScratchDir
from orderlake.sources.tables import Table
from orderlake.streaming import alerts, orders
from orderlake.streaming.job import MAX_BYTES_PER_MICRO_BATCH

STREAM_JOBS = {
    "ingest": orders.ingest,
    "drop-resends": orders.drop_resends,
    "current-orders": orders.current_orders,
    "live-revenue": orders.live_revenue,
    "card-alerts": alerts.shared_card_alerts,
    "velocity-alerts": alerts.velocity_alerts,
    "zone-activity": alerts.zone_activity,
    "stuck-orders": alerts.stuck_orders,
    "quality-alerts": alerts.quality_alerts,
}
# Distinct from a crash (1) and a usage error (2), since retrying would not help.
DATA_ERROR_EXIT_CODE = 3
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, clear its scratch space, and return the exit status."""
    options = parse(argv)
    spark = build_session()
    try:
        return run(spark, options)
    finally:
        ScratchDir.remove_all(spark)


def run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a parsed command in an existing session, and return the exit status."""
    try:
        options.command(spark, options)
    except DataError as error:
        print(f"orderlake: {error}", file=sys.stderr)
        return DATA_ERROR_EXIT_CODE
    return 0


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild bronze, silver, gold and the fraud signals from the entire landing zone."""
    refresh(spark, options.landing, options.lake, **_build_run_settings(options))


def _run_incremental_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load only the new batches, and merge them into silver, gold and the fraud signals."""
    refresh_incrementally(
        spark, options.landing, options.lake, **_build_run_settings(options)
    )


def _run_checks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate silver, reconcile gold against it, and check gold freshness."""
    lake = Lakehouse(spark, options.lake)
    checks.enforce_checks(build_health_report(lake, datetime.now(UTC)))
    if options.stage:
        enforce_stage_limit(build_gate_report(lake.silver.read()), options.stage)
    print("all checks passed")


def _run_signals(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the fraud signals from silver."""
    lake = Lakehouse(spark, options.lake)
    layers.build_fraud_signals(lake, lake.silver.read(), options.run_id)


def _run_history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the version history from bronze."""
    lake = Lakehouse(spark, options.lake)
    layers.build_history(
        lake,
        bookmark.filter_published_messages(lake, lake.bronze.read()),
        options.run_id,
    )


def _run_restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Restore silver, gold and the bookmark to their state after a given batch."""
    lake = Lakehouse(spark, options.lake)
    recovery.restore(lake, lake.bronze.read(), options.batch, options.run_id)


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute gold for a period, and show what changed."""
    lake = Lakehouse(spark, options.lake)
    date_range = (options.first_day, options.last_day)
    orders_df = lake.reported_orders().read_partitions(weeks_between(*date_range))
    _write_or_show(
        recovery.backfill(lake, orders_df, *date_range, options.run_id), options
    )


def _run_erasure(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply personal data erasure requests to the raw files and every table."""
    requests_df = Table(spark, options.requests, schemas.ERASURE_REQUESTS).read()
    erasure.erase_from_landing(LandingZone(spark, options.landing), requests_df)
    erasure.erase_from_tables(
        Lakehouse(spark, options.lake), requests_df, options.run_id
    )


def _list_expired(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the landing folders that are past retention, for their owner to delete."""
    commits = Lakehouse(spark, options.lake).commits
    landing = LandingZone(spark, options.landing)
    report = retention.build_retention_report(
        landing, commits.read_or_empty(), datetime.now(UTC)
    )
    for folder in retention.get_expired_folders(landing, report):
        print(folder)


def _run_compaction(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small files in the batch and streaming tables, sorting rows by order."""
    lake = Lakehouse(spark, options.lake)
    for table in (
        lake.bronze,
        lake.live_bronze,
        lake.live_messages,
        lake.live_quarantine,
    ):
        compaction.compact(table, lake.compaction_log)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the files as they land."""
    messages_df = LandingZone(spark, options.landing).stream(MAX_BYTES_PER_MICRO_BATCH)
    job = STREAM_JOBS[options.job](messages_df, Lakehouse(spark, options.lake))
    if options.once:
        job.catch_up(options.checkpoint, options.state_partitions)
    else:
        job.watch(job.start(options.checkpoint, options.state_partitions))


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL over the stored tables."""
    lake = Lakehouse(spark, options.lake)
    if options.store_as:
        lake.store_query(options.store_as, options.statement)
    else:
        _write_or_show(lake.sql(options.statement), options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query over a folder of exported tables."""
    _write_or_show(options.name(spark, options.data_dir), options)


def _build_run_settings(options: argparse.Namespace) -> dict:
    return {
        "run_id": options.run_id,
        "max_bad_pct": STAGE_LIMITS.get(options.stage),
        "signals": True,
        "retry": RetryPolicy(
            options.retries, options.retry_pause, options.step_timeout
        ),
    }


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _get_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        query = getattr(
            importlib.import_module(f"orderlake.queries.{module}"), function, None
        )
    except ModuleNotFoundError:
        query = None
    if not inspect.isfunction(query):
        raise argparse.ArgumentTypeError(f"there is no query {name!r}")
    return query


_ARGUMENTS = {
    "landing": {"help": "the folder of landed batches"},
    "lake": {"help": "the root folder of the tables"},
    "batch": {"help": "the last batch to keep, such as 20250322T235959Z"},
    "first_day": {"type": date.fromisoformat},
    "last_day": {"type": date.fromisoformat},
    "requests": {"help": "a Parquet table of erasure requests"},
    "job": {"choices": STREAM_JOBS},
    "checkpoint": {
        "help": "the job's own folder on shared storage, for its progress and state"
    },
    "statement": {"help": "such as 'SELECT * FROM gold_daily_revenue'"},
    "name": {
        "type": _get_query,
        "help": "module and function, such as revenue.revenue_report",
    },
    "data_dir": {"help": "the folder of exported tables"},
    "--run-id": {"default": MANUAL_RUN, "help": "the name of this run in the run log"},
    "--stage": {
        "choices": STAGE_LIMITS,
        "help": "apply this stage's limit for bad orders",
    },
    "--retries": {"type": int, "default": DEFAULT_RETRY.retries},
    "--retry-pause": {
        "type": float,
        "default": DEFAULT_RETRY.pause_seconds,
        "metavar": "SECONDS",
    },
    "--step-timeout": {"type": float, "metavar": "SECONDS"},
    "--once": {
        "action": "store_true",
        "help": "stop when all landed files are processed",
    },
    "--state-partitions": {
        "type": int,
        "help": "fixed for good when the job first starts",
    },
    "--store-as": {
        "metavar": "TABLE",
        "help": "create or replace this table with the result",
    },
    "--output": {
        "help": "write the whole result to this new folder instead of showing its start"
    },
}
_RUN_OPTIONS = ("--run-id", "--stage", "--retries", "--retry-pause", "--step-timeout")
_COMMANDS = {
    "refresh": (_run_refresh, ("landing", "lake", *_RUN_OPTIONS)),
    "increment": (_run_incremental_load, ("landing", "lake", *_RUN_OPTIONS)),
    "check": (_run_checks, ("lake", "--stage")),
    "signals": (_run_signals, ("lake", "--run-id")),
    "history": (_run_history, ("lake", "--run-id")),
    "restore": (_run_restore, ("lake", "batch", "--run-id")),
    "backfill": (
        _run_backfill,
        ("lake", "first_day", "last_day", "--run-id", "--output"),
    ),
    "erase": (_run_erasure, ("landing", "lake", "requests", "--run-id")),
    "expired": (_list_expired, ("landing", "lake")),
    "compact": (_run_compaction, ("lake",)),
    "stream": (
        _run_stream,
        ("job", "landing", "lake", "checkpoint", "--once", "--state-partitions"),
    ),
    "sql": (_run_sql, ("lake", "statement", "--output", "--store-as")),
    "query": (_run_query, ("name", "data_dir", "--output")),
}


def parse(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse the command line into the selected ``command`` and its options."""
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser.parse_args(argv)
