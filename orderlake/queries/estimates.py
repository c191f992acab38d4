"""Approximate queries backed by data sketches."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import sketches
from orderlake.plans import layers
from orderlake.queries import inputs
from orderlake.sources.exports import read_export


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile order amount per zone."""
    return sketches.estimate_amount_quantiles(inputs.current(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying customers by day, by zone and overall from stored daily sketches."""
    lake = inputs.Sandbox(spark).lake
    layers.build_sketches(lake, inputs.current(spark, data_dir))
    return sketches.estimate_distinct_customers(lake.sketches.read())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order, customer and card IDs that appear in at least 0.5% of messages."""
    key_columns = ["order_id", "customer_id", "card_id"]
    return sketches.find_frequent_values(inputs.messages(spark, data_dir), key_columns)


def approx_known_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify incoming orders that are definitely new using a stored Bloom filter of known IDs."""
    bloom_table = inputs.Sandbox(spark).lake.known_orders
    known_orders_df = read_export(spark, data_dir, "stored_orders")
    bloom_table.replace(sketches.build_bloom_filter(known_orders_df, "order_id"))
    return sketches.probe_bloom_filter(
        bloom_table.read(), inputs.messages(spark, data_dir), "order_id"
    )
