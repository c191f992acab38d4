"""Erase data subjects from tables and raw files, and verify that none of their data remains."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderlake.errors import VerificationFailed
from orderlake.operators import window_counts
from orderlake.operators.erasure import (
    IDENTITY_COLUMNS,
    ErasureTargets,
    extract_identities,
    to_erasure_records,
)
from orderlake.operators.fraud import DEFAULT_RULES, FraudRules
from orderlake.operators.key_set import bloom_semi_join
from orderlake.operators.quality import split_valid
from orderlake.operators.versions import to_silver, to_versions
from orderlake.plans import bookmark, layers, stale
from orderlake.schemas import MESSAGE_COLUMNS
from orderlake.sources.frames import create_single_row_df
from orderlake.sources.lakehouse import MANUAL_RUN, Lakehouse
from orderlake.sources.landing import LandingZone, with_parsed_message
from orderlake.sources.scratch import ScratchDir
from orderlake.sources.tables import Table

# Up to this average row count, shuffling a whole partition is cheaper than writing a second file.
_TINY_PARTITION_ROWS = 1000


def erase_from_tables(
    lake: Lakehouse,
    requests_df: DataFrame,
    run_id: str = MANUAL_RUN,
    rules: FraudRules = DEFAULT_RULES,
) -> None:
    """Erase the requesters from every table, as if their messages had never been ingested.

    This covers the medallion layers, the streaming tables (alerts are recomputed using ``rules``)
    and stored query results that identify orders or customers. Hashes of the requests are added to
    the suppression list so that daily runs exclude these subjects. Only row counts are logged.
    """
    with ScratchDir(lake.spark, "erasure-targets") as scratch:
        targets = resolve_stored_targets(lake, to_erasure_records(requests_df), scratch)
        suppress_targets(lake, targets)
        erase_targets(lake, targets, run_id, rules)


def resolve_stored_targets(
    lake: Lakehouse, records_df: DataFrame, scratch: ScratchDir
) -> ErasureTargets:
    """Resolve erasure records to the matching subjects and orders in the stored tables."""
    identity_dfs = [
        extract_identities(table.read()) for table in _find_pii_tables(lake)
    ]
    if not identity_dfs:
        raise FileNotFoundError(f"there are no orders under {lake.root}")
    return ErasureTargets(_union_all(identity_dfs), records_df, scratch)


def find_unsuppressed_targets(lake: Lakehouse, targets: ErasureTargets) -> DataFrame:
    """Return the target subjects and orders that are not yet on the suppression list."""
    return targets.record().subtract(lake.erased.read_or_empty())


def suppress_targets(lake: Lakehouse, targets: ErasureTargets) -> None:
    """Add the targets to the suppression list so that future loads exclude them."""
    lake.erased.append(find_unsuppressed_targets(lake, targets))


def erase_targets(
    lake: Lakehouse,
    targets: ErasureTargets,
    run_id: str,
    rules: FraudRules = DEFAULT_RULES,
) -> None:
    """Rewrite the partitions that contain a target, refresh the aggregates, and verify the result.

    Tables of full messages are rewritten last, so an interrupted erasure finds the same targets
    when rerun.
    """
    table_stats = _collect_erasure_stats(_find_pii_tables(lake), targets)
    summary_tables = (
        lake.gold,
        lake.fraud_signals,
        lake.card_alerts,
        lake.velocity_alerts,
    )
    rows_before = {
        stats.table.name: stats.rows for stats in table_stats
    } | _count_table_rows(summary_tables)
    rows_after = dict(rows_before)
    message_stats = [
        stats for stats in table_stats if {*MESSAGE_COLUMNS} <= {*stats.table.columns}
    ]

    if any(stats.holding("erased") for stats in table_stats):
        with ScratchDir(lake.spark, "erasure") as scratch:
            replacements = _find_replacement_rows(lake, message_stats, targets, scratch)
            for stats in table_stats:
                if stats not in message_stats:
                    replacement_df = replacements.get(stats.table.name)
                    rows_after[stats.table.name] = _rewrite_table(
                        lake, stats, targets, replacement_df, scratch
                    )
            _refresh_summaries(lake, run_id)
            _recount_live_windows(lake, message_stats, targets, rules, scratch)
            for stats in message_stats:
                rows_after[stats.table.name] = _rewrite_table(
                    lake, stats, targets, None, scratch
                )
        _verify(
            _union_all(extract_identities(stats.table.read()) for stats in table_stats),
            targets,
        )
        rows_after |= _count_table_rows(summary_tables)
    _append_erasure_log(lake, run_id, rows_before, rows_after)


def erase_from_landing(landing: LandingZone, requests_df: DataFrame) -> None:
    """Erase the requesters' lines from the raw files so that a reload cannot restore them.

    Malformed lines are also dropped, as they cannot be attributed to a subject. All other lines
    are preserved verbatim, and unaffected batches are not rewritten. No line is copied elsewhere.
    """

    def read_parsed_lines(batches: list[str] | None = None) -> DataFrame:
        fields = [F.col("parsed")[name].alias(name) for name in IDENTITY_COLUMNS]
        identity_struct = F.struct(
            F.col("parsed").isNotNull().alias("readable"), *fields
        )
        # ``inline`` blocks predicate pushdown, which would otherwise parse each line again.
        lines_df = with_parsed_message(landing.read_lines(batches))
        return lines_df.select("batch", "line_text", F.inline(F.array(identity_struct)))

    with ScratchDir(landing.spark, "landing-erasure") as scratch:
        identities_df = scratch.keep(
            extract_identities(read_parsed_lines(), "batch", "readable")
        )
        targets = ErasureTargets(
            identities_df, to_erasure_records(requests_df), scratch
        )
        to_delete_df = targets.marked(identities_df).filter(
            F.col("erased") | ~F.col("readable")
        )
        batches = landing.lines.partitions_of(to_delete_df)
        retained_df = targets.removed_from(
            read_parsed_lines(batches).filter("readable"), landing.lines
        )
        landing.lines.replace_partitions(
            retained_df.select("line_text", "batch"), batches
        )
        _verify(extract_identities(landing.read(batches)), targets)


@dataclass(frozen=True, eq=False)
class _TableErasureStats:
    """Per-partition counts: total ``rows``, ``erased`` (targeted) and ``unnamed`` (null order ID)."""

    table: Table
    partitions: list[Row]

    @property
    def rows(self) -> int:
        return sum(partition.rows for partition in self.partitions)

    def holding(self, count_column: str) -> set[str]:
        return {
            partition.part for partition in self.partitions if partition[count_column]
        }


def _find_pii_tables(lake: Lakehouse) -> list[Table]:
    return [
        table
        for table in lake.stored_tables()
        if not table.name.startswith("ops_")
        and set(IDENTITY_COLUMNS).intersection(table.columns or table.read().columns)
    ]


def _collect_erasure_stats(
    tables: list[Table], targets: ErasureTargets
) -> list[_TableErasureStats]:
    """Collect per-partition counts by scanning the identity columns of all tables in one job."""

    def read_labelled_identities(table: Table) -> DataFrame:
        partition = table.partitioning.value() if table.partitioning else F.lit("")
        return extract_identities(
            table.read(), F.lit(table.name).alias("table"), partition.alias("part")
        )

    is_erased = F.col("erased")
    has_null_id = F.isnull("order_id")
    partition_counts = (
        targets.marked(_union_all(map(read_labelled_identities, tables)))
        .groupBy("table", "part")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_erased).alias("erased"),
            F.count_if(has_null_id).alias("unnamed"),
            F.count_if(is_erased & has_null_id).alias("erased_unnamed"),
        )
        .collect()
    )
    return [
        _TableErasureStats(
            table, [row for row in partition_counts if row.table == table.name]
        )
        for table in tables
    ]


def _find_replacement_rows(
    lake: Lakehouse,
    message_stats: list[_TableErasureStats],
    targets: ErasureTargets,
    scratch: ScratchDir,
) -> dict[str, DataFrame]:
    """Return replacements for the row with a null order ID, keyed by table name.

    Messages with a null ID deduplicate to a single row. If any of them is erased, the latest
    remaining one replaces that row.
    """
    source_stats = [stats for stats in message_stats if "batch" in stats.table.columns]
    if not any(stats.holding("erased_unnamed") for stats in source_stats):
        return {}

    def read_retained_null_id_rows(table: Table) -> DataFrame:
        df = (
            bookmark.filter_published_messages(lake, table.read())
            if table is lake.bronze
            else table.read()
        )
        return targets.removed_from(df.filter(F.isnull("order_id"))).drop("portion")

    null_id_df = _union_all(
        read_retained_null_id_rows(stats.table) for stats in source_stats
    )
    replacement_df = scratch.keep(
        to_silver(null_id_df, bookmark.get_version_order(lake))
    )
    _, invalid_df = split_valid(replacement_df)
    return {
        lake.silver.name: replacement_df,
        lake.quarantine.name: invalid_df,
        lake.rejected.name: invalid_df.limit(0),
    }


def _rewrite_table(
    lake: Lakehouse,
    stats: _TableErasureStats,
    targets: ErasureTargets,
    replacement_df: DataFrame | None,
    scratch: ScratchDir,
) -> int:
    """Remove the targets from a table and return its new row count."""
    table, partitions = stats.table, stats.holding("erased")
    if replacement_df is not None:
        partitions |= {*stats.holding("unnamed"), *table.partitions_of(replacement_df)}
    if not partitions:
        return stats.rows
    if not table.partitioning:
        return table.replace(scratch.keep(targets.removed_from(table.read())))
    if table is lake.silver:
        stale.mark_partitions_stale(lake, partitions)

    retained_df = targets.removed_from(table.read_partitions(partitions), table)
    if replacement_df is not None:
        retained_df = retained_df.filter(F.isnotnull("order_id")).unionByName(
            replacement_df
        )
    unaffected_count = sum(
        row.rows for row in stats.partitions if row.part not in partitions
    )
    is_tiny = stats.rows - unaffected_count <= _TINY_PARTITION_ROWS * len(partitions)
    return unaffected_count + table.replace_partitions(
        retained_df, partitions, is_tiny and targets.need_shuffle
    )


def _refresh_summaries(lake: Lakehouse, run_id: str) -> None:
    if lake.fraud_signals.exists():
        stale.refresh_signals(lake, run_id)
    if lake.gold.exists():
        lake.log(
            run_id, "erasure", stale.refresh_stale_days(lake), "rows of gold rewritten"
        )
    elif lake.sketches.exists():
        layers.build_sketches(lake, lake.silver.read(), run_id)


def _recount_live_windows(
    lake: Lakehouse,
    message_stats: list[_TableErasureStats],
    targets: ErasureTargets,
    rules: FraudRules,
    scratch: ScratchDir,
) -> None:
    """Recompute windows that contain erased messages. Cross-table duplicates don't affect counts."""
    aggregations = [
        (lake.card_alerts, window_counts.shared_card_counts(rules)),
        (lake.velocity_alerts, window_counts.order_velocity_counts(rules)),
        (lake.zone_activity, window_counts.hourly_zone_counts()),
    ]
    aggregations = [
        (table, aggregation) for table, aggregation in aggregations if table.exists()
    ]
    if not aggregations or not message_stats:
        return
    message_dfs = [
        stats.table.read().select(*MESSAGE_COLUMNS) for stats in message_stats
    ]
    erased_df = scratch.keep(to_versions(_union_all(map(targets.among, message_dfs))))
    retained_df = to_versions(_union_all(map(targets.removed_from, message_dfs)))
    for table, aggregation in aggregations:
        window_key = F.struct(*aggregation.keys).alias("window")
        windows_df = scratch.keep(
            aggregation.values(erased_df).select(window_key).distinct()
        )
        values_df = aggregation.values(retained_df).select("*", window_key)
        totals_df = aggregation.totals(
            bloom_semi_join(values_df, windows_df, "window", scratch)
        )
        keys_df = windows_df.select("window.*")
        table.replace_keys(keys_df, totals_df, table.partitions_of(keys_df))


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _verify(identities_df: DataFrame, targets: ErasureTargets) -> None:
    if remaining_count := targets.traces_in(identities_df):
        raise VerificationFailed(
            f"{remaining_count} traces of erased people are still stored"
        )


def _count_table_rows(tables: Iterable[Table]) -> dict[str, int]:
    return {table.name: table.read().count() for table in tables if table.exists()}


def _append_erasure_log(
    lake: Lakehouse,
    run_id: str,
    rows_before: Mapping[str, int],
    rows_after: Mapping[str, int],
) -> None:
    counts = [
        F.struct(
            F.lit(name).alias("layer"),
            F.lit(rows_before[name]).cast("bigint").alias("rows_before"),
            F.lit(rows_after[name]).cast("bigint").alias("rows_after"),
        )
        for name in rows_before
    ]
    run_df = create_single_row_df(
        lake.spark, erased_at=F.current_timestamp(), run_id=F.lit(run_id)
    )
    lake.erasure_log.append(run_df.select("*", F.inline(F.array(*counts))))
