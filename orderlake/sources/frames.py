"""Small DataFrames built in the JVM to avoid starting a Python worker."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune plans that use it."""
    return spark.createDataFrame([], schema).limit(0)


def create_single_row_df(spark: SparkSession, **exprs: Column) -> DataFrame:
    """Create a single-row DataFrame with one column per named expression."""
    columns = [expr.alias(name) for name, expr in exprs.items()]
    return spark.range(1, numPartitions=1).select(*columns)
