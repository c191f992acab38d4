"""Skew-tolerant window operations for groups that may be too large for one task.

A window function sorts each group in a single task. These operators do that only for regular keys.
Groups with hot keys are range-partitioned evenly by their sort order, processed in parallel, and
combined using one summary row per partition.

Each operator scans its input more than once, so materialize inputs that are expensive to compute.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderlake.operators.skew import HotKeys
from orderlake.operators.versions import get_latest_per_key
from orderlake.sources.scratch import materialize


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``value``, which must not be null.

    ``order_by`` must be unique within each group. If ``keys`` is empty, all rows form one group.
    """
    if not keys:
        return _with_range_partitioned_totals(df, keys, order_by, value)
    hot_keys = HotKeys(df, keys)
    if not hot_keys:
        return _with_totals(df, keys, order_by, value)
    regular_df, skewed_df = hot_keys.split(df, keys)
    return _with_totals(regular_df, keys, order_by, value).unionByName(
        _with_range_partitioned_totals(skewed_df, keys, order_by, value)
    )


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles of each group's non-null values, with linear interpolation.

    Uses a cumulative histogram because Spark's ``percentile`` holds all of a group's distinct
    values in one task's memory.
    """
    histogram = materialize(
        df.filter(F.col(column).isNotNull()).groupBy(*keys, column).count()
    )
    cumulative_counts = with_running_total(histogram, keys, [column], F.col("count"))

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("running_total") > position, F.col(column))).cast(
            "double"
        )

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("group_total") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative_counts.groupBy(*keys).agg(
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        )
    )


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add each group's row number (``position``), lag (``previous``) and lead (``following``).

    Rows with equal ``order_by`` values are first deduplicated, keeping the highest ``tie_break``.
    ``position`` is 1-based. ``previous`` and ``following`` are structs of the ``order_by`` columns,
    null at group boundaries. Columns not named in the arguments are dropped.
    """

    def deduplicate(subset: DataFrame) -> DataFrame:
        return (
            get_latest_per_key(subset, [*keys, *order_by], tie_break)
            if tie_break
            else subset.distinct()
        )

    def sequence_regular_groups(subset: DataFrame) -> DataFrame:
        # Repartition first so that deduplication and the window share one shuffle.
        return _with_lag_lead(deduplicate(subset.repartition(*keys)), keys, order_by)

    df = df.select(*keys, *order_by, *tie_break)
    hot_keys = HotKeys(df, keys)
    if not hot_keys:
        return sequence_regular_groups(df)
    regular_df, skewed_df = hot_keys.split(df, keys)
    return sequence_regular_groups(regular_df).unionByName(
        _with_range_partitioned_lag_lead(deduplicate(skewed_df), keys, order_by)
    )


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add a ``_slice`` ID that increases in each group's sort order.

    The result is materialized because range boundaries can change on each evaluation. The ID is a
    struct so that it matches in a regular equi-join even when a key is null.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    slice_id = F.struct(*keys, F.spark_partition_id().alias("_range"))
    return materialize(partitioned.withColumn("_slice", slice_id))


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _with_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            "running_total": F.sum(value).over(_cumulative_frame(window)),
            "group_total": F.sum(value).over(_unbounded_frame(window)),
        }
    )


def _with_range_partitioned_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    partitioned = _partition_by_range(df, keys, order_by)
    partition_sums = partitioned.groupBy(*keys, "_slice").agg(
        F.sum(value).alias("_sum")
    )
    offsets = _with_totals(partition_sums, keys, ["_slice"], F.col("_sum")).select(
        "_slice",
        (F.col("running_total") - F.col("_sum")).alias("_before"),
        F.col("group_total").alias("_overall"),
    )
    return (
        _with_totals(partitioned, ["_slice"], order_by, value)
        .join(offsets, "_slice")
        .select(
            *df.columns,
            (F.col("_before") + F.col("running_total")).alias("running_total"),
            F.col("_overall").alias("group_total"),
        )
    )


def _with_lag_lead(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            "position": F.row_number().over(window).cast("bigint"),
            "previous": F.lag(F.struct(*order_by)).over(window),
            "following": F.lead(F.struct(*order_by)).over(window),
        }
    )


def _with_range_partitioned_lag_lead(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    partitioned = _partition_by_range(df, keys, order_by)
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    boundaries = (
        partitioned.groupBy(*keys, "_slice")
        .agg(
            F.count("*").alias("_rows"),
            F.min(F.struct(*order_by)).alias("_first"),
            F.max(F.struct(*order_by)).alias("_last"),
        )
        .select(
            "_slice",
            (F.sum("_rows").over(slice_window) - F.col("_rows")).alias("_rows_before"),
            F.lag("_last").over(slice_window).alias("_row_before"),
            F.lead("_first").over(slice_window).alias("_row_after"),
        )
    )
    return (
        _with_lag_lead(partitioned, ["_slice"], order_by)
        .join(boundaries, "_slice")
        .select(
            *df.columns,
            (F.col("_rows_before") + F.col("position")).alias("position"),
            F.coalesce("previous", "_row_before").alias("previous"),
            F.coalesce("following", "_row_after").alias("following"),
        )
    )
