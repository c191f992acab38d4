"""Shortest paths over the member-hub edges used by :mod:`orderlake.operators.graph`.

Breadth-first search scans all edges once per hop, and a chain of accounts can be thousands of hops
long. The graph is therefore contracted first: leaves are removed and degree-2 nodes are replaced by
shortcut edges, which shrinks trees and chains by a constant factor per iteration (Miller and Reif,
"Parallel tree contraction", 1985). The search runs on the small remaining core. Removed nodes are
then restored in reverse order, each deriving its distance from its former neighbours.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.skew import HotKeys
from orderlake.sources.scratch import ScratchDir

# Node ID prefixes that distinguish members from hubs within the same graph.
_MEMBER, _HUB = "m", "h"


def find_nearest_seeds(
    edges: DataFrame, seeds: DataFrame, search_keys: Sequence[str] = ()
) -> DataFrame:
    """Find shortest paths of any length from ``seeds``, given as ``member`` and ``label`` rows.

    Returns each reachable member with its minimum ``hops`` to a seed and the smallest ``label``
    among seeds at that distance. Each group of seeds by ``search_keys`` is searched independently.
    """
    member = F.concat(F.lit(_MEMBER), "member")
    hub = F.concat(F.lit(_HUB), "hub")
    results_dir = ScratchDir(edges.sparkSession, "search-results")
    with ScratchDir(edges.sparkSession, "search") as scratch:
        seed_paths = seeds.select(
            *search_keys, member.alias("node"), F.lit(0).alias("length"), "label"
        )
        seed_paths = scratch.keep(_select_shortest_paths(seed_paths, search_keys))
        directed_edges = edges.select(
            _stack_bidirectional_edges(member, hub), F.lit(1).alias("length")
        )
        core_edges, removals = _contract_graph(directed_edges, seed_paths, scratch)

        schema = results_dir.keep(
            _search_core(core_edges, seed_paths, search_keys)
        ).schema
        for removed in reversed(removals):
            neighbours = removed.select(
                "node", F.inline(F.array_distinct(F.array("one", "two")))
            )
            in_edges = neighbours.toDF("other", "node", "length")
            results_dir.keep(
                _extend_paths(
                    in_edges,
                    results_dir.all_kept(schema),
                    search_keys,
                    HotKeys(in_edges, ["node"]),
                )
            )
    return (
        results_dir.all_kept(schema)
        .filter(F.col("node").startswith(_MEMBER))
        .select(
            *search_keys,
            F.substr("node", F.lit(2)).alias("member"),
            "best.label",
            (F.col("best.length") / 2).cast("int").alias("hops"),
        )
    )


def _contract_graph(
    edges: DataFrame, pinned_nodes: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the core edges and each iteration's removed nodes, with edges ``one`` and ``two``.

    Iterations use only aggregations, so high-degree hubs need no special skew handling.
    """
    removals: list[DataFrame] = []
    while True:
        removed, removed_count = scratch.keep_counted(
            _find_removable_nodes(edges, pinned_nodes, len(removals))
        )
        if not removed_count:
            return edges, removals
        removals.append(removed)
        # A zero-length edge is a tombstone that deletes the real edge between the same nodes.
        tombstones = removed.select("node", F.inline(F.array("one", "two"))).select(
            _stack_bidirectional_edges(F.col("node"), F.col("other")), F.lit(0)
        )
        shortcuts = removed.filter(F.col("one") != F.col("two")).select(
            _stack_bidirectional_edges(F.col("one.other"), F.col("two.other")),
            F.col("one.length") + F.col("two.length"),
        )
        merged = edges.union(tombstones).union(shortcuts).groupBy("node", "other")
        edges = scratch.keep(
            merged.agg(F.min("length").alias("length")).filter(F.col("length") > 0)
        )


def _find_removable_nodes(
    edges: DataFrame, pinned_nodes: DataFrame, iteration: int
) -> DataFrame:
    """Select an independent set of unpinned nodes of degree 1 or 2, preferring leaves."""
    edge = F.struct("other", "length")
    candidates = (
        edges.unionByName(pinned_nodes.select("node"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.count("*").alias("arcs"),
            F.min(edge).alias("one"),
            F.max(edge).alias("two"),
        )
        # A pinned node's marker row has a null destination, so it sorts first.
        .filter((F.col("arcs") <= 2) & F.col("one.other").isNotNull())
    )
    priority = F.struct(
        "arcs", F.xxhash64(F.lit(iteration), "node"), "node", "one", "two"
    )
    return (
        candidates.withColumn(
            "place", F.explode(F.array("node", "one.other", "two.other"))
        )
        .groupBy("place")
        .agg(F.min(priority).alias("claim"))
        .filter(F.col("claim.node") == F.col("place"))
        .select("claim.node", "claim.one", "claim.two")
    )


def _search_core(
    edges: DataFrame, seed_paths: DataFrame, search_keys: Sequence[str]
) -> DataFrame:
    """Relax edges from the frontier of improved paths until no path improves."""
    paths_dir = ScratchDir(edges.sparkSession, "search-paths")
    hot_keys = HotKeys(edges, ["node"])
    frontier, frontier_size = paths_dir.keep_counted(seed_paths)
    while frontier_size:
        known_paths = paths_dir.all_kept(seed_paths.schema).alias("known")
        candidates = _extend_paths(edges, frontier, search_keys, hot_keys).alias(
            "offered"
        )
        keys_match = [
            F.col(f"known.{name}") == F.col(f"offered.{name}")
            for name in (*search_keys, "node")
        ]
        not_improved = [*keys_match, F.col("known.best") <= F.col("offered.best")]
        frontier, frontier_size = paths_dir.keep_counted(
            candidates.join(known_paths, not_improved, "left_anti")
        )
    return _select_shortest_paths(
        paths_dir.all_kept(seed_paths.schema).select("*", "best.*"), search_keys
    )


def _extend_paths(
    edges: DataFrame, paths: DataFrame, search_keys: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Extend each path by one edge and keep the shortest result for each node."""
    length = (F.col("best.length") + F.col("length")).alias("length")
    extended = hot_keys.join(edges, paths, ["node"]).select(
        *search_keys, "other", length, "best.label"
    )
    return _select_shortest_paths(
        extended.withColumnRenamed("other", "node"), search_keys
    )


def _select_shortest_paths(paths: DataFrame, search_keys: Sequence[str]) -> DataFrame:
    return paths.groupBy(*search_keys, "node").agg(
        F.min(F.struct("length", "label")).alias("best")
    )


def _stack_bidirectional_edges(src: Column, dst: Column) -> Column:
    return F.stack(F.lit(2), src, dst, dst, src).alias("node", "other")
