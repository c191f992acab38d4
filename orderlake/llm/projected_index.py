"""Maximum inner product search using a kd-tree over Gaussian projections (Sun et al., 2014).

An extra coordinate maps all vectors onto a sphere, where a larger inner product means a smaller
distance (Neyshabur and Srebro, 2015). Under ``m`` Gaussian projections, a squared distance is
scaled by a chi-square variable with ``m`` degrees of freedom. A vector that beats the current
``k``-th best therefore lies, with known probability, within a known radius of the query in the
projected space, so the search can stop once no unvisited leaf is within that radius.
"""

import math
from dataclasses import dataclass

import numpy as np

_LEAF_SIZE = 256
_ROUNDING_MARGIN = 1e-9
_VALUES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Each true top-``k`` neighbour is found with probability >= ``confidence``."""

    k: int = 20
    confidence: float = 0.98
    projections: int = 12
    seed: int = 0


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile (inverse CDF) for ``dof`` degrees of freedom."""
    # The square root (chi distribution) has a smooth density, so integrate that on a fine grid.
    edges = np.linspace(0, math.sqrt(dof) + 10, 100_001)
    midpoints = (edges[1:] + edges[:-1]) / 2
    log_density = (dof - 1) * np.log(midpoints) - midpoints**2 / 2
    cumulative_mass = np.exp(log_density - log_density.max()).cumsum()
    return float(
        np.interp(probability, cumulative_mass / cumulative_mass[-1], edges[1:]) ** 2
    )


class ProjectedIndex:
    """Index for batched search over vectors with the same dimension and unique ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: SearchConfig):
        self._ids = ids
        self._vectors = vectors
        self._k = config.k
        self._stretch = chi_square_quantile(config.confidence, config.projections)
        norms = np.linalg.norm(vectors, axis=1)
        self._radius = norms.max()
        augmented = (
            np.column_stack([vectors, np.sqrt(self._radius**2 - norms**2)])
            / self._radius
        )
        shape = (augmented.shape[1], config.projections)
        self._directions = np.random.default_rng(config.seed).standard_normal(shape)
        self._points = augmented @ self._directions
        self._leaves = self._split(np.arange(len(ids)))

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> "Neighbours":
        """Return the top-k vectors for each query, excluding the query's own id.

        Each query visits leaves nearest first, doubling the number in each pass, until the next is
        outside its search radius. Queries that visit the same leaf in a pass are batched together.
        """
        top_k = Neighbours(len(queries), self._k)
        norms = np.linalg.norm(queries, axis=1)
        points = queries / norms[:, None] @ self._directions[:-1]
        bounds = np.column_stack(
            [self._distance_to(leaf, points) for leaf in self._leaves]
        )
        passes = np.log2(
            1 + bounds.argsort(axis=1, kind="stable").argsort(axis=1)
        ).astype(int)

        def squared_radius(query_idx: np.ndarray) -> np.ndarray:
            kth_distance = 2 - 2 * top_k.scores[query_idx, -1] / (
                self._radius * norms[query_idx]
            )
            return self._stretch * (kth_distance + _ROUNDING_MARGIN)

        for pass_idx in range(passes.max() + 1):
            for leaf_idx, leaf in enumerate(self._leaves):
                query_idx = np.flatnonzero(passes[:, leaf_idx] == pass_idx)
                query_idx = query_idx[
                    bounds[query_idx, leaf_idx] <= squared_radius(query_idx)
                ]
                if len(query_idx):
                    distances = _squared_distances(
                        points[query_idx], self._points[leaf]
                    )
                    candidate_mask = distances <= squared_radius(query_idx)[:, None]
                    candidate_mask &= query_ids[query_idx, None] != self._ids[leaf]
                    margins = _ROUNDING_MARGIN * self._radius * norms[query_idx]
                    self._verify(
                        top_k, queries, query_idx, leaf, candidate_mask, margins
                    )
        return top_k

    def _verify(
        self,
        top_k: "Neighbours",
        queries: np.ndarray,
        query_idx: np.ndarray,
        leaf: np.ndarray,
        candidate_mask: np.ndarray,
        margins: np.ndarray,
    ) -> None:
        """Rerank candidates from the projected space using their original vectors.

        A matrix product shortlists the candidates. It may round identical vectors differently, so
        the shortlist is rescored pairwise to ensure that ties are broken by the smaller id.
        """
        is_candidate = candidate_mask.any(axis=0)
        vector_idx = leaf[is_candidate]
        approx_scores = np.where(
            candidate_mask[:, is_candidate],
            queries[query_idx] @ self._vectors[vector_idx].T,
            -np.inf,
        )
        kth_score = np.partition(
            np.hstack([top_k.scores[query_idx], approx_scores]), -self._k
        )[:, -self._k]
        rows, cols = np.nonzero(approx_scores > (kth_score - margins)[:, None])
        batch_size = _VALUES_PER_BATCH // queries.shape[1] + 1
        for start in range(0, len(rows), batch_size):
            batch_query_idx = query_idx[rows[start : start + batch_size]]
            batch_vector_idx = vector_idx[cols[start : start + batch_size]]
            scores = (queries[batch_query_idx] * self._vectors[batch_vector_idx]).sum(
                axis=1
            )
            top_k.offer(batch_query_idx, self._ids[batch_vector_idx], scores)

    def _split(self, rows: np.ndarray) -> list[np.ndarray]:
        """Build kd-tree leaves by recursive median splits along the highest-variance axis."""
        if len(rows) <= _LEAF_SIZE:
            return [rows]
        split_dim = self._points[rows].var(axis=0).argmax()
        lower, upper = np.array_split(
            rows[self._points[rows, split_dim].argsort(kind="stable")], 2
        )
        return self._split(lower) + self._split(upper)

    def _distance_to(self, leaf: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to a leaf's bounding box."""
        nearest = points.clip(
            self._points[leaf].min(axis=0), self._points[leaf].max(axis=0)
        )
        return ((points - nearest) ** 2).sum(axis=1)


class Neighbours:
    """Running top-k ``ids`` and ``scores`` per query. Unfilled entries have a score of ``-inf``."""

    def __init__(self, n_queries: int, k: int):
        self.ids = np.zeros((n_queries, k), np.int64)
        self.scores = np.full((n_queries, k), -np.inf)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge new matches into the top-k, breaking ties by the smaller id."""
        updated_rows = np.unique(query_idx)
        k = self.ids.shape[1]
        query_idx = np.concatenate([np.repeat(updated_rows, k), query_idx])
        ids = np.concatenate([self.ids[updated_rows].ravel(), ids])
        scores = np.concatenate([self.scores[updated_rows].ravel(), scores])
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.ids[updated_rows], self.scores[updated_rows] = (
            ids[top_idx],
            scores[top_idx],
        )


def _squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T
