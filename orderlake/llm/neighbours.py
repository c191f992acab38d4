"""Approximate nearest neighbour search by inner product, for a set of queries against all vectors.

Vectors are hash-partitioned into shards by id, so duplicate vectors do not cause skew. Each query
block searches each shard's :class:`.projected_index.ProjectedIndex`, and the results are merged
into a global top-k. A task holds one tile (a shard and a block, both of bounded size) at a time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.batches import Batches, Columns, map_batches, iter_sorted_groups
from orderlake.llm.projected_index import ProjectedIndex, SearchConfig
from orderlake.session import shuffle_partitions
from orderlake.sources.scratch import materialize

_TILE_KEY = ("dimensions", "shard", "block")
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERY_BATCH_SIZE = 2048


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    config: SearchConfig = SearchConfig(),
    shard_values: int = 1 << 20,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the double-precision inner
    product of the original vectors, with ties broken by the smaller id. A query never matches its
    own id or a vector of another dimension, and returns all candidates if fewer than ``k`` exist.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite
    component. Duplicate ids keep the lexicographically smallest vector. Each shard or block holds
    about ``shard_values`` vector components.
    """
    valid_vectors, n_shards = _prepare_vectors(vectors, shard_values)
    valid_queries, n_blocks = _prepare_vectors(queries, shard_values)
    vector_shards = _partition_and_replicate(
        valid_vectors, "shard", n_shards, "block", n_blocks
    ).withColumn("asks", F.lit(False))
    query_blocks = _partition_and_replicate(
        valid_queries, "block", n_blocks, "shard", n_shards
    ).withColumn("asks", F.lit(True))
    # Tiles are compute-heavy relative to their size, so these partitions must not be coalesced.
    tiles = (
        vector_shards.unionByName(query_blocks)
        .repartition(shuffle_partitions(vectors.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "asks", "vec_id")
    )
    matches = map_batches(
        tiles, lambda batches: _search_tiles(batches, config), _MATCH_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= config.k)


def _prepare_vectors(df: DataFrame, values_per_partition: int) -> tuple[DataFrame, int]:
    """Filter, deduplicate and materialize vectors. Return them with the partition count needed."""

    def is_finite(value: Column) -> Column:
        return F.abs(value) < math.inf

    valid_vectors = materialize(
        df.filter(F.col("vec_id").isNotNull())
        .filter(
            F.forall("embedding", is_finite)
            & F.exists("embedding", lambda value: value != 0)
        )
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )
    n_values = valid_vectors.agg(F.sum(F.size("embedding"))).first()[0]
    return valid_vectors, math.ceil((n_values or 1) / values_per_partition)


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Assign each row a hash partition and replicate it for every partition of the other side."""
    partitioned = df.withColumn(
        partition_col, F.pmod(F.hash("vec_id"), F.lit(n_partitions))
    )
    replicated = partitioned.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    return replicated.withColumn("dimensions", F.size("embedding"))


def _search_tiles(batches: Batches, config: SearchConfig) -> Iterator[Columns]:
    for tile in iter_sorted_groups(batches, *_TILE_KEY):
        n_vectors = tile["asks"].false_count
        if n_vectors in (0, len(tile)):
            continue
        index = ProjectedIndex(*_ids_and_vectors(tile[:n_vectors]), config)
        for start in range(n_vectors, len(tile), _QUERY_BATCH_SIZE):
            query_ids, queries = _ids_and_vectors(
                tile[start : start + _QUERY_BATCH_SIZE]
            )
            top_k = index.search(query_ids, queries)
            match_mask = top_k.scores > -np.inf
            yield {
                "query_id": np.repeat(query_ids, match_mask.sum(axis=1)),
                "vec_id": top_k.ids[match_mask],
                "score": top_k.scores[match_mask],
            }


def _ids_and_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    values = batch["embedding"].flatten().to_numpy().astype(np.float64)
    return batch["vec_id"].to_numpy(), values.reshape(len(batch), -1)
