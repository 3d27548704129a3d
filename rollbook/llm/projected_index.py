"""Maximum inner product search using stable random projections (Sun et al., 2014).

An extra coordinate maps all vectors onto a sphere, where the largest inner product is the shortest distance. Gaussian
projection to a few dimensions then scales each squared distance by a chi-square variable. The leaves of a kd-tree over
the projected points are visited nearest first and their vectors are verified. The search terminates once the next leaf
is so far away that a vector beating the current k-th best would project beyond it with at most the allowed probability.

``KdTreeRouter`` holds the top levels of the tree, shared by all tasks. Each of its cells has a ``ProjectedIndex``.
"""

from __future__ import annotations

import math
from bisect import bisect_left

import numpy as np

from rollbook.llm.ragged import run_start_mask

LEAF_SIZE = 128
# Queries advance in lockstep. The number of leaves visited per step doubles up to this limit.
_MAX_STEP_SIZE = 16
# Well above the rounding error of a matrix product of unit vectors.
_TOLERANCE = 1e-10


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the chi-square quantile, rounded up to three decimals. ``degrees`` must be even."""

    def cdf(thousandths: int) -> float:
        half = thousandths / 2000
        return 1 - math.exp(-half) * sum(
            half**term / math.factorial(term) for term in range(degrees // 2)
        )

    return bisect_left(range(1_000_000), probability, key=cdf) / 1000


class Projection:
    """Projects queries, and vectors with a norm of at most ``longest``, to a low-dimensional space."""

    def __init__(
        self,
        length: int,
        longest: float,
        projections: int,
        confidence: float,
        seed: int,
    ):
        self.longest = longest
        self._matrix = np.random.default_rng(seed).standard_normal(
            (length + 1, projections)
        )
        self._stretch = chi_square_quantile(confidence, projections)

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        extra_coordinate = np.sqrt(
            np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled))
        )
        return np.column_stack([scaled, extra_coordinate]) @ self._matrix

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        return queries / _lengths(queries)[:, None] @ self._matrix[:-1]

    def bar(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the minimum cosine similarity on the sphere that a vector needs to reach each query's score."""
        return np.minimum(1, scores / _lengths(queries) / self.longest) - _TOLERANCE

    def reach(self, min_cosine: np.ndarray) -> np.ndarray:
        """Return the squared radius beyond which a vector at ``min_cosine`` is unlikely to project (chi-square test)."""
        return self._stretch * (2 - 2 * min_cosine)


class KdTreeRouter:
    """A kd-tree of ``depth`` levels, fitted on a sample. Node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, sample: np.ndarray, projection: Projection, depth: int):
        self.projection = projection
        self.cells = 1 << depth
        self._depth = depth
        self._axes, self._cuts = np.zeros(self.cells, int), np.zeros(self.cells)
        node_points = {1: projection.of_vectors(sample)}
        for node in range(1, self.cells):
            points = node_points.pop(node)
            self._axes[node] = axis = points.var(axis=0).argmax()
            node_points[2 * node], node_points[2 * node + 1] = np.array_split(
                points[np.argsort(points[:, axis])], 2
            )
            self._cuts[node] = node_points[2 * node + 1][0, axis]

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), int)
        for _ in range(self._depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self._axes[nodes]] >= self._cuts[nodes]
            )
        return nodes - self.cells

    def within_reach(
        self, queries: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted query indices, paired with every cell that may hold a vector with at least that query's score."""
        points = self.projection.of_queries(queries)
        sq_radius = self.projection.reach(self.projection.bar(queries, scores))
        query_idx = np.arange(len(points))
        nodes = np.ones(len(points), int)
        sq_dists = np.zeros_like(points)
        for _ in range(self._depth):
            split_offset = points[query_idx, self._axes[nodes]] - self._cuts[nodes]
            far_sq_dists = sq_dists.copy()
            near = 2 * nodes + (split_offset >= 0)
            far_sq_dists[np.arange(len(nodes)), self._axes[nodes]] = split_offset**2
            visit_far = far_sq_dists.sum(axis=1) <= sq_radius[query_idx]
            branches = (
                (query_idx, query_idx[visit_far]),
                (near, near[visit_far] ^ 1),
                (sq_dists, far_sq_dists[visit_far]),
            )
            query_idx, nodes, sq_dists = map(np.concatenate, branches)
        order = np.argsort(query_idx, kind="stable")
        return query_idx[order], nodes[order] - self.cells


class ProjectedIndex:
    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        projections: int,
        confidence: float,
        seed: int,
        longest: float | None = None,
    ):
        """Build the index. Pass the router's ``longest`` to share its projection, so miss rates do not compound."""
        # Among identical vectors only the k lowest ids can be returned, plus one in case the query's own id is skipped.
        _, group_ids = np.unique(
            vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
        )
        order = np.lexsort((ids, group_ids))
        keep_idx = order[_positions_within_runs(group_ids[order]) <= k]
        self._ids = ids[keep_idx]
        self._components = np.ascontiguousarray(vectors[keep_idx].T)
        self._k = k

        longest = longest or _lengths(self._components.T).max()
        self._projection = Projection(
            len(self._components), longest, projections, confidence, seed
        )
        scaled = self._components.T / longest
        points = self._projection.of_vectors(self._components.T)
        self._leaves = _build_kd_leaves(points, np.arange(len(points)))
        self._boxes = [
            (points[leaf].min(axis=0), points[leaf].max(axis=0))
            for leaf in self._leaves
        ]
        self._leaf_vectors = [scaled[leaf] for leaf in self._leaves]
        self.verified = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        skip_own: bool,
        min_scores: np.ndarray | float = -np.inf,
    ) -> tuple[np.ndarray, ...]:
        """Return query ids, vector ids and inner products for each query's top ``k`` that reach its minimum score."""
        unit_queries = queries / _lengths(queries)[:, None]
        components = np.ascontiguousarray(queries.T)
        points = self._projection.of_queries(queries)
        sq_dists = np.array(
            [
                np.square(points - points.clip(low, high)).sum(axis=1)
                for low, high in self._boxes
            ]
        )
        leaf_ranks = sq_dists.argsort(axis=0, kind="stable").argsort(axis=0)

        min_cosine = self._projection.bar(queries, min_scores)
        top_k = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        start = 0
        while start < len(self._leaves):
            stop = start + min(start + 1, _MAX_STEP_SIZE)
            visit_mask = (
                (start <= leaf_ranks)
                & (leaf_ranks < stop)
                & (sq_dists <= self._projection.reach(min_cosine))
            )
            if not visit_mask.any():
                break
            query_idx, candidates = self._reaching(visit_mask, unit_queries, min_cosine)
            if skip_own:
                not_self = query_ids[query_idx] != self._ids[candidates]
                query_idx, candidates = query_idx[not_self], candidates[not_self]
            # Sum the components in a fixed order so that identical vectors get identical scores wherever they are stored.
            scores = sum(
                q[query_idx] * v[candidates]
                for q, v in zip(components, self._components)
            )
            query_idx, candidates, scores = map(
                np.concatenate, zip(top_k, (query_idx, self._ids[candidates], scores))
            )
            order = np.lexsort((candidates, -scores, query_idx))
            ranks = _positions_within_runs(query_idx[order])
            kth_idx = order[ranks == self._k - 1]
            min_cosine[query_idx[kth_idx]] = self._projection.bar(
                queries[query_idx[kth_idx]], scores[kth_idx]
            )
            top_k = [
                values[order[ranks < self._k]]
                for values in (query_idx, candidates, scores)
            ]
            start = stop
        return query_ids[top_k[0]], top_k[1], top_k[2]

    def _reaching(
        self, visit_mask: np.ndarray, unit_queries: np.ndarray, min_cosine: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query and vector indices of pairs that reach ``min_cosine`` in the leaves of ``visit_mask``."""
        pairs = []
        for leaf in np.flatnonzero(visit_mask.any(axis=1)):
            query_idx = np.flatnonzero(visit_mask[leaf])
            rows, columns = np.nonzero(
                unit_queries[query_idx] @ self._leaf_vectors[leaf].T
                >= min_cosine[query_idx, None]
            )
            pairs.append((query_idx[rows], self._leaves[leaf][columns]))
            self.verified += len(query_idx) * len(self._leaves[leaf])
        return tuple(map(np.concatenate, zip(*pairs)))


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's L2 norm, scaling first so that squaring extreme components cannot overflow or underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _build_kd_leaves(points: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    """Recursively split at the median of the highest-variance axis until each partition fits in a leaf."""
    if len(indices) <= LEAF_SIZE:
        return [indices]
    ordered = indices[
        np.argsort(points[indices, points[indices].var(axis=0).argmax()], kind="stable")
    ]
    return _build_kd_leaves(points, ordered[: len(ordered) // 2]) + _build_kd_leaves(
        points, ordered[len(ordered) // 2 :]
    )


def _positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    indices = np.arange(len(sorted_values))
    return indices - np.maximum.accumulate(
        np.where(run_start_mask(sorted_values), indices, 0)
    )
