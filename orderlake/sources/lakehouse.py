"""The lakehouse tables, stored under a single root directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.sources.files import FileSystem
from orderlake.sources.frames import create_single_row_df
from orderlake.sources.partitioning import (
    BY_BATCH,
    BY_MICRO_BATCH,
    SINGLE_PARTITION,
    Partitioning,
    by_week_of_date,
    by_week_of_instant,
    by_week_of_order,
)
from orderlake.sources.scratch import COMPACT_WRITE_OPTIONS, ScratchDir
from orderlake.sources.tables import Table

MANUAL_RUN = "manual"
_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z]\w*", re.ASCII)


class Lakehouse:
    """Catalog of the bronze, silver and gold tables, plus auxiliary, streaming and ops tables.

    Orders are partitioned by order week. Late orders and refunds arrive up to about a week late,
    so a daily merge rewrites two or three partitions regardless of how much history is stored.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables: dict[str, Table] = {}
        table = self._declare
        order_week = by_week_of_order()
        report_week = by_week_of_date("order_date")
        window_week = by_week_of_instant("window_start")

        self.bronze = table("bronze_orders", schemas.BRONZE, BY_BATCH)
        self.silver = table("silver_orders", schemas.SILVER, order_week)
        self.valid = table("valid_orders", schemas.SILVER, order_week)
        self.quarantine = table("quarantine_orders", schemas.QUARANTINE, order_week)
        self.rejected = table("rejected_orders", schemas.QUARANTINE, order_week)
        self.history = table(
            "order_history", schemas.HISTORY, by_week_of_instant("order_ts")
        )
        self.known_orders = table("known_order_filter", schemas.MEMBERSHIP_FILTER)
        self.gold = table("gold_daily_revenue", schemas.GOLD, report_week)
        self.fraud_signals = table(
            "gold_fraud_signals", schemas.FRAUD_SIGNALS, window_week
        )
        self.sketches = table(
            "gold_customer_sketches", schemas.CUSTOMER_SKETCHES, report_week
        )

        self.live_bronze = table(
            "live_bronze_orders", schemas.LIVE_BRONZE, BY_MICRO_BATCH
        )
        self.live_messages = table(
            "live_messages", schemas.LIVE_MESSAGES, BY_MICRO_BATCH
        )
        self.live_quarantine = table(
            "live_quarantine", schemas.LIVE_QUARANTINE, BY_MICRO_BATCH
        )
        self.batch_quality = table(
            "live_batch_quality", schemas.BATCH_QUALITY, SINGLE_PARTITION
        )
        self.card_alerts = table("live_card_alerts", schemas.CARD_ALERTS, window_week)
        self.velocity_alerts = table(
            "live_velocity_alerts", schemas.VELOCITY_ALERTS, window_week
        )
        self.zone_activity = table(
            "live_zone_activity",
            schemas.ZONE_ACTIVITY,
            by_week_of_instant("hour_start"),
        )
        self.stuck_orders = table(
            "live_stuck_orders", schemas.ORDER_PROGRESS, by_week_of_instant("placed_at")
        )
        self.orders_not_yet_due = table(
            "live_orders_not_yet_due", schemas.ORDER_PROGRESS, SINGLE_PARTITION
        )

        self.run_log = table("ops_run_log", schemas.RUN_LOG)
        self.commits = table("ops_batch_commits", schemas.BATCH_COMMITS)
        self.stale_days = table("ops_stale_days", schemas.STALE_DAYS)
        self.erased = table("ops_erased", schemas.ERASED)
        self.erasure_log = table("ops_erasure_log")
        self.retention_log = table("ops_retention_log")
        self.compaction_log = table("ops_compaction_log")

    def has_gate(self) -> bool:
        """Return whether this lakehouse has a quality gate that quarantines invalid orders."""
        return self.valid.exists()

    def reported_orders(self) -> Table:
        """Return gold's source table: valid orders if there is a quality gate, otherwise silver."""
        return self.valid if self.has_gate() else self.silver

    def log(self, run_id: str, step: str, row_count: int, note: str) -> None:
        """Append an entry to the run log. A retried step appends again; readers use the latest."""
        entry_df = create_single_row_df(
            self.spark,
            logged_at=F.current_timestamp(),
            run_id=F.lit(run_id),
            step=F.lit(step),
            row_count=F.lit(row_count).cast("bigint"),
            note=F.lit(note),
        )
        self.run_log.append(entry_df)

    def table(self, name: str) -> Table:
        """Look up a declared table or a saved query result by case-insensitive name."""
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not a table name")
        return self.tables.get(name.lower()) or Table(
            self.spark, f"{self.root}/{name.lower()}"
        )

    def stored_tables(self) -> list[Table]:
        """List all tables that exist under the root, including undeclared ones."""
        names = FileSystem(self.spark, self.root).names(self.root)
        return [
            self.table(name)
            for name in names
            if name in self.tables or self._is_result(name)
        ]

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL against the current contents of the stored tables, exposed as temp views.

        The views exist only for this query, so they cannot go stale or leak into another lakehouse.
        """
        referenced_tables = [
            table for table in self.stored_tables() if table.name in query.lower()
        ]
        try:
            for table in referenced_tables:
                table.read().createOrReplaceTempView(table.name)
            return self.spark.sql(query)
        finally:
            for table in referenced_tables:
                self.spark.catalog.dropTempView(table.name)

    def store_query(self, name: str, query: str) -> Table:
        """Create or replace a table with the result of :meth:`sql`, which may read that table."""
        table = self.table(name)
        if not table.exists():
            table.replace(self.sql(query))
            return table
        with ScratchDir(self.spark, "query") as scratch:
            table.replace(scratch.keep(self.sql(query)))
        return table

    def _is_result(self, name: str) -> bool:
        file_glob = f"{self.root}/{name}/part-*.parquet"
        return bool(
            _TABLE_NAME_PATTERN.fullmatch(name)
            and FileSystem(self.spark, self.root).matching(file_glob)
        )

    def _declare(
        self,
        name: str,
        schema: str | None = None,
        partitioning: Partitioning | None = None,
    ) -> Table:
        table = Table(self.spark, f"{self.root}/{name}", schema, partitioning)
        # Partitioned tables are large and often rewritten by merges and erasures, so compress them more.
        self.tables[name] = (
            table.with_options(COMPACT_WRITE_OPTIONS) if partitioning else table
        )
        return self.tables[name]
