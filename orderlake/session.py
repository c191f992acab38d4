"""SparkSession defaults and configuration helpers. The jobs also work with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive query execution size the tasks and output files.
    "spark.sql.adaptive.enabled": "true",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Graph iterations and micro-batches repeat their plans; a larger cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

HOT_KEY_ROWS_SETTING = "spark.orderlake.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("orderlake").config(
        map=SETTINGS | dict(overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across tasks in joins and windows."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether a DataFrame's file-based size estimate is within the broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
