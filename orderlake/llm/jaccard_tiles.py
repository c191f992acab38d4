"""Per-tile processing for the Jaccard join. A tile is a pair of blocks from one candidate group.

A candidate pair may share many buckets. To count it only once, it is assigned to its first matching
band, and therefore to the group of that bucket's anchor and to a single tile in that group. Tiles
emit only per-text aggregates, never individual pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from orderlake.llm.batches import Batches, Columns, iter_sorted_groups
from orderlake.llm.documents import KEY_TYPE
from orderlake.llm.minhash import (
    BayesianPruner,
    SimilarityConfig,
    exact_jaccard,
    hash_shingles,
)

TILE_KEY = ("anchor", "low_block", "high_block")
SCREENED_SCHEMA = "anchor bigint, node bigint, bands bigint"
VERIFIED_SCHEMA = f"key {KEY_TYPE}, root bigint, n_links bigint"


def screen_candidates(batches: Batches, pruner: BayesianPruner) -> Iterator[Columns]:
    """Yield the members of each tile that have at least one candidate pair left after pruning."""
    for tile in iter_sorted_groups(batches, *TILE_KEY):
        pairs = _prune_pairs(tile, pruner)
        if len(pairs):
            row_indices = np.flatnonzero(np.bincount(pairs.ravel()))
            yield {
                name: tile[name].to_numpy()[row_indices]
                for name in ("anchor", "node", "bands")
            }


def verify_candidates(
    batches: Batches, pruner: BayesianPruner, config: SimilarityConfig
) -> Iterator[Columns]:
    """Verify each tile's candidate pairs by exact Jaccard similarity.

    For each linked text in a tile, yields its number of linked documents and its component ``root``.
    """
    for tile in iter_sorted_groups(batches, *TILE_KEY):
        pairs = _prune_pairs(tile, pruner)
        if not len(pairs):
            continue
        shingles = hash_shingles(tile["text"], config.shingle_words)
        links = pairs[exact_jaccard(shingles, pairs) >= config.threshold]
        neighbor_copies = tile["copies"].to_numpy()[links[:, ::-1]]
        n_links = np.bincount(links.ravel(), neighbor_copies.ravel()).astype(np.int64)
        linked_rows = np.flatnonzero(n_links)
        yield {
            "key": tile["key"].take(linked_rows),
            "root": tile["node"].take(
                _find_component_roots(links, len(tile))[linked_rows]
            ),
            "n_links": n_links[linked_rows],
        }


def _prune_pairs(tile: pa.RecordBatch, pruner: BayesianPruner) -> np.ndarray:
    signatures = tile["signature"].flatten().to_numpy().reshape(len(tile), -1)
    blocks = tile["block"].to_numpy()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    low_rows = np.flatnonzero(blocks == low_block)
    high_rows = np.flatnonzero(blocks == high_block)

    band_matches = signatures[low_rows, None] == signatures[None, high_rows]
    first_match_in_group = (
        tile["bands"].to_numpy()[low_rows, None] >> band_matches.argmax(axis=2) & 1
    )
    pair_mask = first_match_in_group & band_matches.any(axis=2)
    low_idx, high_idx = np.nonzero(
        np.triu(pair_mask, 1) if low_block == high_block else pair_mask
    )
    return pruner.survivors(
        signatures, np.column_stack([low_rows[low_idx], high_rows[high_idx]])
    )


def _find_component_roots(links: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(n_rows)
    while np.diff(endpoint_roots := roots[links]).any():
        np.minimum.at(roots, endpoint_roots.max(axis=1), endpoint_roots.min(axis=1))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
