"""A vantage-point tree (Yianilos, 1993) for batched maximum inner product search over one shard of vectors.

The inner product is not a metric, so the vectors are scaled into the unit ball and lifted onto the unit
sphere with one extra component. The largest inner product then corresponds to the smallest Euclidean distance
from the normalised query (Neyshabur and Srebro, 2015), and the triangle inequality applies.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import sizes_to_offsets

LEAF_SIZE = 256
# Candidate factors, in the order they are tried during tuning.
RELAXATION_FACTORS = (1.5, 2, 3, 4, 6, 8, 12)

# Rounding error bounds for distances on the unit sphere, and for inner products relative to the vectors' norms.
_DISTANCE_SLACK, _PRODUCT_SLACK = 1e-6, 1e-12
_VANTAGE_TRIALS, _VANTAGE_JUDGES = 8, 64
_MIN_SAVING = 0.1


class _Node(NamedTuple):
    """The ``rows`` of a subtree, which lie between ``nearest`` and ``farthest`` from its parent's vantage point."""

    rows: np.ndarray
    nearest: float
    farthest: float
    vantage: np.ndarray | None = None
    children: tuple[_Node, ...] = ()


def _lengths(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances on the unit sphere."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class SearchState:
    """The running top-k ``scores`` and ``ids`` for each query, best first. Unfilled slots have a score of -inf."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, max_norm: float
    ) -> None:
        norms = _lengths(queries)
        self._own_ids = query_ids
        self._queries = queries
        self._largest_scores = norms * max_norm
        self.points = np.column_stack(
            [queries / norms[:, None], np.zeros(len(queries))]
        )
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.comparisons = 0

    def radius(self, active: np.ndarray) -> np.ndarray:
        """Return each active query's search radius: the distance within which a vector can enter its top k."""
        return (
            _chord_distance(self.scores[active, -1] / self._largest_scores[active])
            + _DISTANCE_SLACK
        )

    def offer(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Merge a leaf's vectors into the top k of each active query.

        Rounding in a matrix product varies by position, so it is only used to shortlist candidates.
        These are then rescored by summing in component order, so that identical vectors tie exactly.
        """
        k = self.scores.shape[1]
        is_not_self = self._own_ids[active, None] != ids
        approx_scores = np.where(
            is_not_self, self._queries[active] @ vectors.T, -np.inf
        )
        self.comparisons += approx_scores.size
        cutoff = np.partition(
            np.hstack([self.scores[active], approx_scores]), -k, axis=1
        )[:, -k]
        cutoff = cutoff - _PRODUCT_SLACK * self._largest_scores[active]
        query_idx, vector_idx = np.nonzero(
            is_not_self & (approx_scores >= cutoff[:, None])
        )
        exact_scores = np.cumsum(
            self._queries[active[query_idx]] * vectors[vector_idx], axis=1
        )[:, -1]

        updated, candidate_counts = np.unique(active[query_idx], return_counts=True)
        all_scores = np.append(self.scores[updated], exact_scores)
        all_ids = np.append(self.ids[updated], ids[vector_idx])
        order = np.lexsort(
            (all_ids, -all_scores, np.append(np.repeat(updated, k), active[query_idx]))
        )
        top_k = order[sizes_to_offsets(candidate_counts + k)[:-1, None] + np.arange(k)]
        self.scores[updated], self.ids[updated] = all_scores[top_k], all_ids[top_k]


class VantageTree:
    """A tree whose nodes split at the median distance from a vantage point. Vectors must be finite and non-zero."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> None:
        norms = _lengths(vectors)
        self._ids = ids
        self._vectors = vectors
        self._longest = norms.max()
        self._leaf_size = leaf_size
        self._points = np.column_stack(
            [vectors / self._longest, np.sqrt(1 - np.square(norms / self._longest))]
        )
        self._root = self._grow(
            _Node(np.arange(len(ids)), 0, 2), np.random.default_rng(0)
        )

    def _grow(self, node: _Node, rng: np.random.Generator) -> _Node:
        if len(node.rows) <= self._leaf_size:
            return node
        # Pick the candidate with the highest distance variance, which leaves the fewest vectors near the median.
        candidates, sample = (
            self._points[rng.choice(node.rows, n)]
            for n in (_VANTAGE_TRIALS, _VANTAGE_JUDGES)
        )
        vantage = candidates[
            _chord_distance(candidates @ sample.T).var(axis=1).argmax()
        ]
        distances = _chord_distance(self._points[node.rows] @ vantage)
        halves = np.array_split(np.argsort(distances, kind="stable"), 2)
        children = (
            self._grow(_Node(node.rows[half], *distances[half[[0, -1]]]), rng)
            for half in halves
        )
        return node._replace(vantage=vantage, children=tuple(children))

    def _homes(
        self, node: _Node, state: SearchState, active: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Route each query to the leaf that would contain it, yielding each leaf's rows and queries."""
        if not node.children:
            yield node.rows, active
        elif len(active):
            inner, outer = node.children
            is_inside = (
                _chord_distance(state.points[active] @ node.vantage)
                <= (inner.farthest + outer.nearest) / 2
            )
            yield from self._homes(inner, state, active[is_inside])
            yield from self._homes(outer, state, active[~is_inside])

    def _reachable(
        self, node: _Node, state: SearchState, active: np.ndarray, relaxation: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf's rows and the queries that cannot prune it, given their results when it is visited."""
        if not node.children:
            yield node.rows, active
        elif len(active):
            distances = _chord_distance(state.points[active] @ node.vantage)
            for child in node.children:
                lower_bound = (
                    np.maximum(child.nearest - distances, distances - child.farthest)
                    - _DISTANCE_SLACK
                )
                is_pruned = relaxation * lower_bound > state.radius(active)
                yield from self._reachable(child, state, active[~is_pruned], relaxation)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float = 1
    ) -> SearchState:
        """Find each query's ``k`` largest inner products, excluding vectors with its own id. Ties go to the lower id.

        A subtree is pruned if its distance lower bound, times ``relaxation``, exceeds the current k-th best distance.
        A factor of 1 gives exact results; otherwise no missed vector is nearer than that distance divided by the factor.
        """
        state = SearchState(query_ids, queries, k, self._longest)
        all_queries = np.arange(len(queries))
        initial_leaf = np.empty(len(queries), np.int64)
        for rows, active in self._homes(self._root, state, all_queries):
            initial_leaf[active] = rows[0]
            state.offer(active, self._ids[rows], self._vectors[rows])
        for rows, active in self._reachable(self._root, state, all_queries, relaxation):
            state.offer(
                active[initial_leaf[active] != rows[0]],
                self._ids[rows],
                self._vectors[rows],
            )
        return state

    def tune(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, recall: float
    ) -> float:
        """Return the last of the ``RELAXATION_FACTORS`` before recall on these queries drops below ``recall``.

        Returns 1 if relaxing would lose recall while saving few comparisons, as with uniformly distributed vectors.
        """
        exact = self.search(query_ids, queries, k)
        best_factor = 1
        for relaxation in RELAXATION_FACTORS:
            relaxed = self.search(query_ids, queries, k, relaxation)
            if np.mean(relaxed.scores >= exact.scores[:, -1:]) < recall:
                break
            if relaxed.comparisons <= (1 - _MIN_SAVING) * exact.comparisons:
                best_factor = relaxation
        return best_factor
