"""Look up a batch's keys in a much larger table without shuffling the whole table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import null_safe_join
from orderlake.operators.sketches import build_bloom_filter, with_bloom_match
from orderlake.operators.skew import salted_join
from orderlake.session import fits_broadcast_threshold
from orderlake.sources.scratch import ScratchDir

# Caps the Bloom filter at 64 MB. The false positive rate rises beyond 16 million keys.
_MAX_FILTER_WORDS = 1 << 22


class KeySet:
    """A null-safe set of the values in one column of a materialized table.

    Broadcasts the keys if they fit the broadcast threshold, or a size-capped Bloom filter if not.
    """

    def __init__(self, df: DataFrame, key: str, scratch: ScratchDir):
        self._key = key
        self._keys = df.select(key)
        self._filter = None
        if fits_broadcast_threshold(self._keys):
            self._keys = F.broadcast(self._keys)
        else:
            hashes = df.select(F.xxhash64(key).alias("_hash"))
            bloom_filter = build_bloom_filter(hashes, "_hash", _MAX_FILTER_WORDS)
            self._filter = F.broadcast(scratch.keep(bloom_filter))

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set, with no false positives."""
        candidates = df if self._filter is None else self.sift(df)[0]
        return null_safe_join(candidates, self._keys, [self._key], "left_semi")

    def sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows by key into possible matches and definite non-matches."""
        if self._filter is None:
            return self.among(df), null_safe_join(
                df, self._keys, [self._key], "left_anti"
            )
        hashed = df.withColumn("_hash", F.xxhash64(self._key))
        probed = with_bloom_match(self._filter, hashed, "_hash", "_maybe").drop("_hash")
        return probed.filter("_maybe").drop("_maybe"), probed.filter("NOT _maybe").drop(
            "_maybe"
        )


def bloom_semi_join(
    df: DataFrame, keys: DataFrame, key: str, scratch: ScratchDir
) -> DataFrame:
    """Semi-join ``df`` with ``keys`` on a possibly skewed join key. Null keys never match.

    If ``keys`` is too large to broadcast, a Bloom filter prunes rows before the shuffle.
    """
    if not fits_broadcast_threshold(keys):
        candidates, _ = KeySet(keys, key, scratch).sift(df)
        df = scratch.keep(candidates, bulky=True)
    return salted_join(df, keys, [key], "left_semi")
