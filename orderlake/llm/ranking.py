"""Skew-resistant ranks and running totals per group, ordered by a uniformly distributed key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import shuffle_partitions

_SLICES_PER_TASK = 4


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    order_bits: int = 64,
) -> DataFrame:
    """Add ``total_before``, the sum of ``value`` over preceding rows with the same non-null keys.

    The first ``order_by`` column should be uniformly distributed over ``order_bits`` bits, like a
    hash. Its leading bits split every group into slices that are summed in parallel, so no hot-key
    detection is needed. The number of slices does not affect the result. The input is read twice.
    """
    slice_bits = (_SLICES_PER_TASK * shuffle_partitions(df.sparkSession)).bit_length()
    sliced = df.withColumn(
        "_slice", F.shiftright(order_by[0], max(order_bits - slice_bits, 0))
    )
    slice_key = [*keys, "_slice"]

    group_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_offsets = (
        sliced.groupBy(*slice_key)
        .agg(F.sum(value).alias("_sum"))
        .select(
            *slice_key,
            (F.sum("_sum").over(group_window) - F.col("_sum")).alias("_earlier")
        )
    )
    slice_window = Window.partitionBy(*slice_key).orderBy(*order_by)
    running_sum = F.sum(value).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.col("_earlier") + running_sum - value
    return sliced.join(slice_offsets, slice_key).select(
        *df.columns, total.alias("total_before")
    )
