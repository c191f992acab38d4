"""Jaccard similarity self-join on word shingles, with Bayesian pruning of candidate pairs.

1. Exact duplicates are collapsed into one *node* with a MinHash signature.
2. Nodes that share an LSH bucket are candidates. Buckets with the same minimum node ID (the
   *anchor*) are merged into one group, so near-duplicates that collide in thirty buckets are
   shuffled once, not thirty times. Texts that share only boilerplate are first removed from very
   large groups, without losing any links. Large groups are split into blocks, and each pair of
   blocks forms a *tile* of bounded size.
3. Each tile compares signatures to prune pairs that are unlikely to reach the threshold.
4. Text is joined in only for nodes with a remaining pair, and those pairs are verified exactly.
5. Tiles emit link counts and a spanning forest, whose connected components are the clusters.

No step emits a row per pair. Counting every link still takes time quadratic in the size of a group
of distinct but similar texts; tiling distributes that work across executors.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm import jaccard_tiles, minhash
from orderlake.llm.batches import (
    Batches,
    Columns,
    map_batches,
    limit_arrow_batch_size,
    iter_text_slices,
)
from orderlake.llm.boilerplate import find_isolated_nodes
from orderlake.llm.documents import KEY_TYPE, row_key, sanitized_text
from orderlake.llm.jaccard_tiles import TILE_KEY
from orderlake.llm.minhash import BayesianPruner, SimilarityConfig
from orderlake.llm.ragged import RaggedArray
from orderlake.operators.graph import find_connected_components
from orderlake.operators.key_set import KeySet
from orderlake.operators.skew import salted_join
from orderlake.sources.scratch import ScratchDir, materialize

_SKETCH_SCHEMA = (
    f"key {KEY_TYPE}, fingerprint binary, n_shingles bigint, signature array<bigint>"
)
# A slice's shingles are read once per MinHash value, so they should fit in the CPU cache.
_SKETCH_SLICE_BYTES = 1 << 19
_BLOCK_SHINGLES = 500_000
# Up to this many blocks, processing a group's tiles is cheaper than another pass over the texts.
_LARGE_GROUP_BLOCKS = 16


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_texts: int = 512,
) -> DataFrame:
    """Assign each document to a cluster of near-duplicates.

    Returns one row per input row: ``doc_id``, ``class_id``, ``n_links``, ``is_first`` and ``key``.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least the threshold.
    Words are split on ASCII whitespace and lowercased; a text shorter than the shingle size is a
    single shingle. A cluster is a connected component of the links, and its ``class_id`` is the
    ``doc_id`` of its first row ordered by :func:`.documents.row_key`. Repeated rows are linked like
    any other duplicates. A text that is null or has no words matches nothing and forms its own
    cluster. ``block_texts`` controls the tile size and does not affect the result.
    """
    texts = docs.select(row_key(), sanitized_text())
    pruner = BayesianPruner(config)
    with ScratchDir(docs.sparkSession, "jaccard") as scratch, limit_arrow_batch_size(
        docs.sparkSession
    ):
        sketches = scratch.keep(
            map_batches(
                texts,
                lambda batches: _compute_sketches(batches, config),
                _SKETCH_SCHEMA,
            )
        )
        nodes = scratch.keep(_deduplicate_sketches(sketches))

        groups = scratch.keep(_find_candidate_groups(nodes, scratch))
        large_group_threshold = _LARGE_GROUP_BLOCKS * block_texts
        groups = _drop_isolated_nodes(
            groups, nodes, texts, config, large_group_threshold, scratch
        )
        candidates = _with_block_counts(groups, F.lit(1 / block_texts), scratch)
        screened = map_batches(
            _partition_into_tiles(
                candidates.join(nodes.select("node", "signature"), "node")
            ),
            lambda batches: jaccard_tiles.screen_candidates(batches, pruner),
            jaccard_tiles.SCREENED_SCHEMA,
        )

        screened_nodes = scratch.keep(
            screened.distinct().join(nodes.drop("fingerprint"), "node")
        )
        block_fraction = F.greatest(
            F.lit(1 / block_texts), F.col("n_shingles") / _BLOCK_SHINGLES
        )
        member_texts = _get_member_texts(screened_nodes, texts, scratch)
        nodes_with_text = _with_block_counts(
            screened_nodes, block_fraction, scratch
        ).join(member_texts, "key")
        verified = map_batches(
            _partition_into_tiles(nodes_with_text),
            lambda batches: jaccard_tiles.verify_candidates(batches, pruner, config),
            jaccard_tiles.VERIFIED_SCHEMA,
        )

        clusters = scratch.keep(_build_clusters(nodes, scratch.keep(verified), scratch))
        first_key = F.coalesce("first", "key")
        return materialize(
            salted_join(sketches, clusters, ["fingerprint"], "left").select(
                F.col("key.doc_id"),
                first_key["doc_id"].alias("class_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                (first_key == F.col("key")).alias("is_first"),
                "key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each cluster from :func:`cluster_near_duplicates`, with all columns.

    Rows with no near-duplicates, usually the majority, pass through without a shuffle.
    """
    scratch = ScratchDir(docs.sparkSession, "near-duplicates")
    clusters = cluster_near_duplicates(docs, config)
    linked_keys = KeySet(
        scratch.keep(clusters.filter("n_links > 0").select("key")), "key", scratch
    )
    candidate_rows, unique_rows = linked_keys.sift(
        docs.select(row_key(), F.struct("*").alias("row"))
    )
    duplicate_keys = clusters.filter(~F.col("is_first")).select("key").distinct()
    deduplicated = candidate_rows.dropDuplicates(["key"]).join(
        duplicate_keys, "key", "left_anti"
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


def _compute_sketches(batches: Batches, config: SimilarityConfig) -> Iterator[Columns]:
    for batch in iter_text_slices(batches, _SKETCH_SLICE_BYTES):
        shingles = minhash.hash_shingles(batch["text"], config.shingle_words)
        non_empty = shingles.lengths > 0
        signature_matrix = minhash.compute_signatures(
            RaggedArray.of_lengths(shingles.values, shingles.lengths[non_empty]), config
        )
        signatures = RaggedArray.of_lengths(
            signature_matrix.ravel(), non_empty * config.bands
        )
        yield {
            "key": batch["key"],
            "fingerprint": [xxhash.xxh3_128_digest(row) for row in shingles],
            "n_shingles": shingles.lengths,
            "signature": pa.ListArray.from_arrays(
                signatures.offsets, signatures.values
            ),
        }


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct word sequence, with a ``node`` ID and its minimum ``key``."""
    return (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint", "n_shingles")
        .agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            F.any_value("signature").alias("signature"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_candidate_groups(nodes: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return (``anchor``, ``node``) pairs with a ``bands`` bitmask of the buckets linking them."""
    node_buckets = nodes.select("node", F.explode("signature").alias("bucket"))
    shared_buckets = scratch.keep(
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("anchor"), F.count("*").alias("nodes"))
        .filter(F.col("nodes") > 1)
        .drop("nodes")
    )
    band_bit = F.expr(f"shiftleft(1L, int(shiftright(bucket, {minhash.BAND_SHIFT})))")
    with_anchors = salted_join(node_buckets, shared_buckets, ["bucket"])
    return with_anchors.groupBy("anchor", "node").agg(F.bit_or(band_bit).alias("bands"))


def _drop_isolated_nodes(
    groups: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    large_group_threshold: int,
    scratch: ScratchDir,
) -> DataFrame:
    """From groups larger than ``large_group_threshold``, drop nodes that match no other member."""
    group_flags = groups.groupBy("anchor").agg(
        (F.count("*") > large_group_threshold).alias("crowded")
    )
    large_groups, n_large_groups = scratch.keep_counted(group_flags.filter("crowded"))
    if not n_large_groups:
        return groups
    flagged = scratch.keep(salted_join(groups, large_groups, ["anchor"], "left"))
    large_group_nodes = nodes.join(flagged.filter("crowded"), "node", "left_semi")
    members = scratch.keep(large_group_nodes.select("node", "key"))
    isolated = find_isolated_nodes(
        members.join(_get_member_texts(members, texts, scratch), "key"), config
    )
    to_drop = isolated.withColumn("crowded", F.lit(True))
    return scratch.keep(
        flagged.join(to_drop, ["node", "crowded"], "left_anti").drop("crowded")
    )


def _get_member_texts(
    members: DataFrame, texts: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the members' texts, deduplicated by key, without shuffling the rest of the corpus.

    The result may include a few false positives.
    """
    probable_matches, _ = KeySet(members, "key", scratch).sift(texts)
    return probable_matches.dropDuplicates(["key"])


def _with_block_counts(
    members: DataFrame, block_fraction: Column, scratch: ScratchDir
) -> DataFrame:
    """Add a ``blocks`` column with the number of blocks each member's group is split into."""
    block_counts = members.groupBy("anchor").agg(
        F.ceil(F.sum(block_fraction)).alias("blocks")
    )
    multi_block_groups = scratch.keep(block_counts.filter(F.col("blocks") > 1))
    return salted_join(members, multi_block_groups, ["anchor"], "left").fillna(
        1, ["blocks"]
    )


def _partition_into_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile of its block, then repartition and sort by tile key."""
    return (
        members.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .drop("blocks", "other")
        .repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY)
    )


def _build_clusters(
    nodes: DataFrame, verified: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the cluster's ``first`` key and ``n_links`` for each ``fingerprint`` with a link."""
    forest_edges = verified.select(
        F.col("key").alias("member"), F.col("root").alias("hub")
    ).distinct()
    components = find_connected_components(scratch.keep(forest_edges))
    node_attributes = (
        nodes.select("key", "fingerprint", (F.col("copies") - 1).alias("n_links"))
        .unionByName(verified.select("key", "n_links"), allowMissingColumns=True)
        .unionByName(
            components.selectExpr("member AS key", "group_id"), allowMissingColumns=True
        )
    )
    return (
        node_attributes.groupBy("key")
        .agg(
            F.max("fingerprint").alias("fingerprint"),
            F.sum("n_links").alias("n_links"),
            F.coalesce(F.min("group_id"), "key").alias("first"),
        )
        .filter(F.col("n_links") > 0)
        .drop("key")
    )
