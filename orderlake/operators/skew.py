"""Hot key detection and salted joins for skewed data.

A stuck order, the guest account or the voucher card can make up a third of a table. Aggregations
handle this with a map-side combine, but joins and windows do not. Adaptive query execution can miss
the skew: it measures compressed bytes, and a million duplicate messages compress to almost nothing.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import fits_broadcast_threshold, hot_key_rows, shuffle_partitions
from orderlake.sources.scratch import ScratchDir

# Maximum number of hot keys to broadcast, at 12 bytes each. The rest use a shuffle join.
BROADCAST_KEYS = 500_000
_SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")


class _SaltBuckets(NamedTuple):
    """Lookup tables from each hot key's ``_hash`` to its salt bucket count, ``_pieces``."""

    hottest: DataFrame
    others: DataFrame | None


class HotKeys:
    """The hot values of one or more keys of a table, where each key is a list of columns.

    Counts are computed lazily, in one scan that shuffles only hashes, and materialized as a table.
    They affect only partitioning, never results, so they can be reused for DataFrames derived
    from the table.
    """

    def __init__(self, df: DataFrame, *keys: Sequence[str]):
        self._rows = df
        self._keys = keys

    def __bool__(self) -> bool:
        return self._pieces is not None

    def split(self, df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys, in that order."""
        if not self:
            return df, df.limit(0)
        marked = self._with_pieces(df, key)
        is_hot = F.col("_pieces").isNotNull()
        return marked.filter(~is_hot).drop("_pieces"), marked.filter(is_hot).drop(
            "_pieces"
        )

    def join(
        self, left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Equi-join two DataFrames where only ``left`` has hot keys.

        Broadcasts the right side if it is small enough. Otherwise, salts the left rows of each hot
        key and replicates the matching right rows to every salt bucket.
        """
        if how not in _SALTABLE_JOINS:
            raise ValueError(
                f"a {how} join would report the copies of a right row as unmatched"
            )
        if left.select(*key).dtypes != right.select(*key).dtypes:
            raise TypeError(
                f"{', '.join(key)} must have the same type on both sides to hash alike"
            )
        if fits_broadcast_threshold(right):
            return left.join(F.broadcast(right), list(key), how)
        if not self:
            return left.join(right, list(key), how)

        num_buckets = F.coalesce("_pieces", F.lit(1))
        salt = F.pmod(F.xxhash64("_number"), num_buckets).cast("int")
        salted_left = _with_row_id(self._with_pieces(left, key)).withColumn(
            "_piece", salt
        )
        replicated_right = self._with_pieces(right, key).withColumn(
            "_piece", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        joined = salted_left.join(
            replicated_right.drop("_pieces"), [*key, "_piece"], how
        )
        return joined.drop("_piece", "_pieces", "_number")

    def _with_pieces(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add the salt bucket count as ``_pieces``, which is null for keys that are not hot."""
        hottest, others = self._pieces
        marked = df.withColumn("_hash", F.xxhash64(*key))
        marked = marked.join(F.broadcast(hottest), "_hash", "left")
        if others is not None:
            # Already matched rows would skew this join, so give them unique, non-matching keys.
            unmatched_hash = F.when(F.col("_pieces").isNull(), F.col("_hash"))
            marked = (
                _with_row_id(marked)
                .withColumn("_hash", unmatched_hash.otherwise(F.col("_number")))
                .join(others.withColumnRenamed("_pieces", "_fewer"), "_hash", "left")
                .withColumn("_pieces", F.coalesce("_pieces", "_fewer"))
            )
        return marked.drop("_hash", "_number", "_fewer")

    @cached_property
    def _pieces(self) -> _SaltBuckets | None:
        """Salt bucket counts per hot key, totalling about one bucket per shuffle partition."""
        spark = self._rows.sparkSession
        hashes = F.explode(F.array(*(F.xxhash64(*key) for key in self._keys)))
        counts = self._rows.select(hashes.alias("_hash")).groupBy("_hash").count()
        hot_counts, num_hot_keys = ScratchDir(spark, "hot-keys").keep_counted(
            counts.filter(F.col("count") > hot_key_rows(spark))
        )
        if not num_hot_keys:
            return None
        num_hot_rows = hot_counts.agg(F.sum("count")).first()[0]
        rows_per_bucket = max(
            hot_key_rows(spark), num_hot_rows / shuffle_partitions(spark)
        )
        buckets = hot_counts.withColumn(
            "_pieces", F.ceil(F.col("count") / rows_per_bucket).cast("int")
        )
        if num_hot_keys <= BROADCAST_KEYS:
            return _SaltBuckets(buckets.drop("count"), None)
        is_hottest = F.col("count") > num_hot_rows / BROADCAST_KEYS
        return _SaltBuckets(
            buckets.filter(is_hottest).drop("count"),
            buckets.filter(~is_hottest).drop("count"),
        )


def salted_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a one-off :meth:`HotKeys.join`. May cost an extra scan of the join key in ``left``."""
    return HotKeys(left, key).join(left, right, key, how)


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add a row ID, ``_number``, that is unique even across exact duplicates.

    Rows are first sorted within each partition, so a retried task assigns the same IDs regardless
    of its input order.
    """
    sorted_df = df.sortWithinPartitions(F.xxhash64(*df.columns))
    return sorted_df.withColumn("_number", F.monotonically_increasing_id())
