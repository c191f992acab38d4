"""Array expressions for row-level operators that run entirely in the JVM."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array that is constant-folded into one literal. Pass structs as dictionaries."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame in the JVM, so reading it does not start a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(array_literal(rows, f"struct<{schema}>"))
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than once per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, combining each element with all preceding ones.

    Appending to an array copies it, so a plain fold is O(n^2). Doubling the stride on each pass
    (a Hillis-Steele scan) is O(n log n).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def get_steps(arr: Column) -> Column:
        return F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(arr), F.lit(1))).cast("int")
        )

    return bind(values, lambda arr: F.aggregate(get_steps(arr), arr, scan_step))


def match_end_offsets(
    gaps: Column, matches: Column, length_func: Callable[[Column], Column]
) -> Column:
    """Return the end offset of each regex match, given the matches and the text around them."""
    lengths = F.transform(
        matches, lambda match, i: length_func(gaps[i]) + length_func(match)
    )
    return prefix_scan(lengths, lambda acc, x: acc + x)
