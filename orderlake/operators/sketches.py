"""Approximate aggregations using bounded-size sketches, for feeds too large for exact results."""

import math
import sys
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.orders import order_date
from orderlake.operators.revenue import aggregate_by_report_level, filter_by_status

AMOUNT_QUANTILES = {"amount_p50": 0.5, "amount_p95": 0.95, "amount_p99": 0.99}

_SKETCH_GROUPS = 1024

# Four IDs per 64-bit word and six bits per ID give a false positive rate of about 1 in 250.
_IDS_PER_WORD = 4
_BITS_PER_ID = 6


def estimate_amount_quantiles(
    current: DataFrame,
    quantiles: Mapping[str, float] = AMOUNT_QUANTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate amount quantiles per zone, with a relative rank error within ``1 / accuracy``."""
    estimates = F.percentile_approx("amount", list(quantiles.values()), accuracy)
    quantile_columns = [
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    ]
    orders_with_amount = current.dropna(subset=["amount"])
    return orders_with_amount.groupBy("zone").agg(
        F.count("*").alias("orders"), *quantile_columns
    )


def build_customer_sketches(current: DataFrame, log2_registers: int = 13) -> DataFrame:
    """Build a HyperLogLog of paying customers per day and zone (at most 8 kB, about 1% error)."""
    # Hash the IDs first: the sketch ignores empty strings, which are valid customer IDs.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), log2_registers)
    return (
        filter_by_status(current, "delivered")
        .dropna(subset=["customer_id"])
        .groupBy(order_date(), "zone")
        .agg(F.count("*").alias("orders"), sketch.alias("sketch"))
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by day, zone and overall from :func:`build_customer_sketches`."""
    customers = F.hll_sketch_estimate(
        F.hll_union_agg("sketch", allowDifferentLgConfigK=True)
    )
    return aggregate_by_report_level(
        sketches,
        F.zeroifnull(F.sum("orders")).alias("orders"),
        customers.alias("customers"),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.005
) -> DataFrame:
    """Find values of string columns that occur in at least a ``support`` fraction of the rows.

    Slightly less frequent values may also be returned. Only frequent-items sketches are shuffled,
    never the raw keys. They are merged in groups because one task could not hold a sketch from
    every file. Each group's top-k truncation loses less than ``support / 5`` and its count error
    is below ``support / 10``; the threshold allows for both.
    """
    top_k = F.lit(math.ceil(5 / support) + 1)
    max_tracked = F.lit(math.ceil(40 / support))
    top_k_aggregates = [
        F.call_function("approx_top_k", F.col(name), top_k, max_tracked).alias(name)
        for name in columns
    ]
    threshold = 0.65 * support * df.agg(F.count("*")).scalar()
    return (
        df.groupBy(F.spark_partition_id() % _SKETCH_GROUPS)
        .agg(*top_k_aggregates)
        .unpivot([], list(columns), "column_name", "top")
        .select("column_name", F.inline("top").alias("key_value", "messages"))
        .groupBy("column_name", "key_value")
        .agg(F.sum("messages").alias("messages"))
        .filter(F.col("key_value").isNotNull() & (F.col("messages") >= threshold))
    )


def _bloom_word_index(key: str, num_words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_words))


def _bloom_bit_mask(key: str) -> Column:
    digest = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("bigint")
    positions = [
        F.shiftright(digest, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_ID)
    ]
    bits = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]
    return reduce(Column.bitwiseOR, bits)


def build_bloom_filter(
    df: DataFrame, key: str, max_words: int = sys.maxsize
) -> DataFrame:
    """Build a blocked Bloom filter of a column's values as a table of 64-bit words.

    All bits for a value fall in one word, so building takes one aggregation and probing takes one
    join. Unlike Spark's built-in Bloom filter, it does not have to fit on a single machine.
    """
    non_null_keys = df.select(key).dropna()
    distinct_count = non_null_keys.agg(F.approx_count_distinct(key)).first()[0]
    num_words = min(distinct_count // _IDS_PER_WORD + 1, max_words)
    return non_null_keys.groupBy(_bloom_word_index(key, num_words).alias("word")).agg(
        F.bit_or(_bloom_bit_mask(key)).alias("bits"),
        F.lit(num_words).cast("bigint").alias("words"),
    )


def with_bloom_match(
    bloom_filter: DataFrame, df: DataFrame, key: str, flag_column: str = "maybe_stored"
) -> DataFrame:
    """Add a boolean ``flag_column``, false only if the key is definitely not in the filter."""
    first_row = bloom_filter.first()
    mask = _bloom_bit_mask(key)
    return (
        df.withColumn(
            "_word", _bloom_word_index(key, first_row["words"] if first_row else 1)
        )
        .join(
            bloom_filter.select("word", "bits").toDF("_word", "_bits"), "_word", "left"
        )
        .withColumn(flag_column, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("_word", "_bits")
    )


def probe_bloom_filter(bloom_filter: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Apply :func:`with_bloom_match` to the distinct non-null keys of ``df``."""
    return with_bloom_match(bloom_filter, df.select(key).dropna().distinct(), key)
