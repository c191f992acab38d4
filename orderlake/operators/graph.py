"""Bipartite graph algorithms over ``links``: distinct, non-null (``member``, ``hub``) pairs.

Members are neighbours if they share a hub, e.g. customers who share a card. Values propagate from
members to hubs and back, so the cost of a hub is linear in its members rather than quadratic.
Iterations are checkpointed to shared scratch storage to truncate lineage and survive executor loss.
The links are read several times, so callers should materialize them too.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.skew import HotKeys, salted_join
from orderlake.sources.scratch import ScratchDir, materialize

# With a fixed ranking, any star graph contracts in two iterations. Reseeding the ranking
# periodically prevents a poor one from slowing convergence on a long chain.
_PASSES_PER_RANKING = 3
_PASSES_PER_CHECKPOINT = 2


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each member's connected component, with its ``members`` and ``hubs`` counts.

    ``group_id`` is the minimum member ID in the component.
    """
    with ScratchDir(links.sparkSession, "components") as scratch:
        anchors = links.groupBy("hub").agg(F.min("member").alias("anchor"))
        anchor_edges = scratch.keep(salted_join(links, anchors, ["hub"]).drop("hub"))
        # Attribute each hub to its minimum member so that it is counted only once.
        members = anchor_edges.groupBy("member").agg(
            F.count_if(F.col("member") == F.col("anchor")).alias("own_hubs"),
            F.col("member").alias("label"),
        )
        label_maps = _contract_edges(anchor_edges.toDF("one", "other"), scratch)
        # Later label maps are smaller, so composing them in reverse joins the least data.
        resolved = reduce(
            lambda acc, labels: _relabel(labels, ["label"], acc),
            [*reversed(label_maps), members],
        )
        labelled = materialize(resolved)
    components = labelled.groupBy("label").agg(
        F.min("member").alias("group_id"),
        F.count("*").alias("members"),
        F.sum("own_hubs").alias("hubs"),
    )
    return salted_join(labelled, components, ["label"]).select(
        "member", "group_id", "members", "hubs"
    )


def propagate_scores(
    links: DataFrame, seeds: DataFrame, num_iterations: int, base_weight: float
) -> DataFrame:
    """Propagate a ``score`` through the graph from ``seeds``, which must be distinct members.

    The ``base`` score is 1 for seeds and 0 otherwise. In each iteration, a hub gets the mean score
    of its members, and a member gets a weighted average of its base and its hubs' mean score.
    """
    hub_mean = F.sum(F.col("weight") * F.col("score")) / F.sum("weight")
    new_score = (base_weight * F.max("base") + (1 - base_weight) * hub_mean).alias(
        "score"
    )
    base_scores = seeds.select("member", F.lit(1.0).alias("base"))

    with ScratchDir(links.sparkSession, "propagation") as scratch:
        hot_keys = HotKeys(links, ["member"], ["hub"])
        weighted = scratch.keep(
            hot_keys.join(
                _merge_unshared_hubs(links, hot_keys), base_scores, ["member"], "left"
            ).fillna(0.0, ["base"])
        )
        members = weighted.groupBy("member").agg(
            F.max("base").alias("base"), F.bool_or("shared").alias("shares")
        )
        # Members with no shared hub keep their base score and are excluded from the iterations.
        scores = members.filter("shares").select("member", F.col("base").alias("score"))
        edges = scratch.keep(
            hot_keys.join(weighted, scores, ["member"], "left_semi").drop("shared")
        )
        for iteration in range(1, num_iterations + 1):
            by_hub = hot_keys.join(edges, scores, ["member"]).groupBy("hub")
            hub_scores = by_hub.agg(F.avg("score").alias("score"))
            scores = (
                hot_keys.join(edges, hub_scores, ["hub"])
                .groupBy("member")
                .agg(new_score)
            )
            if iteration % _PASSES_PER_CHECKPOINT == 0 and iteration < num_iterations:
                scores = scratch.keep(scores)
        final = members.join(scores, "member", "left")
        return materialize(
            final.select("member", "base", F.nvl("score", "base").alias("score"))
        )


def find_shared_hubs(links: DataFrame) -> DataFrame:
    """Return hubs with more than one member, flagged as ``shared``."""
    return links.groupBy("hub").agg((F.count("*") > 1).alias("shared")).filter("shared")


def _merge_unshared_hubs(links: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Merge each member's unshared hubs into one link, adding the link count as ``weight``.

    This is safe because an unshared hub always has the same score as its only member.
    """
    flagged = hot_keys.join(links, find_shared_hubs(links), ["hub"], "left").fillna(
        False, ["shared"]
    )
    return (
        flagged.groupBy("member", "shared", F.when(F.col("shared"), F.col("hub")))
        .agg(F.min("hub").alias("hub"), F.count("*").alias("weight"))
        .select("member", "hub", "shared", "weight")
    )


def _contract_edges(edges: DataFrame, scratch: ScratchDir) -> list[DataFrame]:
    """Contract edges until none remain, and return each iteration's ``node`` to ``label`` map.

    Each node is relabelled to the lowest-ranked node among itself and its neighbours. With
    hash-based ranks, even a chain shrinks by a constant factor per iteration (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020).
    """
    label_maps: list[DataFrame] = []

    def rank_node(column: str) -> Column:
        rank = F.xxhash64(F.lit(len(label_maps) // _PASSES_PER_RANKING), column)
        return F.struct(rank.alias("rank"), F.col(column).alias("label"))

    while True:
        edges, edge_count = scratch.keep_counted(
            edges.filter(F.col("one") != F.col("other"))
            .select(
                F.least("one", "other").alias("one"),
                F.greatest("one", "other").alias("other"),
            )
            .distinct()
        )
        if not edge_count:
            return label_maps
        labels = scratch.keep(
            edges.withColumn("node", F.explode(F.array("one", "other")))
            .groupBy("node")
            .agg(
                F.min(F.least(rank_node("one"), rank_node("other")))["label"].alias(
                    "label"
                )
            )
        )
        edges = _relabel(edges, ["one", "other"], labels)
        label_maps.append(labels)


def _relabel(df: DataFrame, columns: Sequence[str], labels: DataFrame) -> DataFrame:
    hot_keys = HotKeys(df, *([column] for column in columns))
    for column in columns:
        lookup = labels.select(
            F.col("node").alias(column), F.col("label").alias("_renamed")
        )
        joined = hot_keys.join(df, lookup, [column], "left")
        df = joined.withColumn(column, F.coalesce("_renamed", column)).drop("_renamed")
    return df
