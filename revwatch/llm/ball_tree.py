"""Exact maximum-inner-product search in a ball tree (Ram and Gray, KDD 2012).

Scores within a node are bounded above by `query . centre + |query| * radius`. Each query visits the
child with the higher bound first and prunes nodes whose bound is below its current kth-best score.
Queries on the same traversal path are batched, so scoring a leaf takes one matrix multiplication.
"""

from typing import NamedTuple

import numpy as np

LEAF_SIZE = 256
LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

# Bounds are widened by this relative tolerance so floating-point rounding never prunes a match.
_ROUNDING_TOLERANCE = 1e-9


class Ball(NamedTuple):
    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: tuple["Ball", ...]


def build_tree(
    points: np.ndarray, indices: np.ndarray, leaf_size: int = LEAF_SIZE
) -> Ball:
    """Build a ball tree by median splits along the axis between two distant points.

    Nodes are split evenly even when all their points are identical.
    """
    node_points = points[indices]
    centre = node_points.mean(axis=0)
    distances = np.linalg.norm(node_points - centre, axis=1)
    radius = distances.max() + _ROUNDING_TOLERANCE * (
        distances.max() + np.linalg.norm(centre)
    )
    if len(indices) <= leaf_size:
        return Ball(centre, radius, indices, ())
    pivot_a = node_points[distances.argmax()]
    pivot_b = node_points[np.linalg.norm(node_points - pivot_a, axis=1).argmax()]
    halves = np.array_split(indices[np.argsort(node_points @ (pivot_a - pivot_b))], 2)
    return Ball(
        centre, radius, indices, tuple(build_tree(points, h, leaf_size) for h in halves)
    )


class TopKSearch:
    """Top-k inner product search. Queries and points are integer matrices with one id per row.

    Each query excludes the point with its own id and points below its minimum score. Ties are
    broken by smallest id. Scores are exact and clamped to the int64 range.
    """

    def __init__(
        self, queries: np.ndarray, ids: np.ndarray, min_scores: np.ndarray, k: int
    ) -> None:
        self._queries = queries
        self._query_ids = ids
        self._k = k
        self._directions = queries.astype(float)
        self._norms = np.linalg.norm(self._directions, axis=1)
        self._floors = min_scores.copy()
        self.scores = np.full((len(ids), k), LOWEST)
        self.ids = np.zeros((len(ids), k), np.int64)
        self.found = np.zeros((len(ids), k), bool)
        self.comparisons = 0

    def run(
        self, points: np.ndarray, ids: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> None:
        root = build_tree(points.astype(float), np.arange(len(ids)), leaf_size)
        query_idx = np.arange(len(self._query_ids))
        self._visit(root, query_idx, self._bounds(root, query_idx), points, ids)

    def _bounds(self, node: Ball, query_idx: np.ndarray) -> np.ndarray:
        bounds = (
            self._directions[query_idx] @ node.centre
            + self._norms[query_idx] * node.radius
        )
        return np.maximum(bounds, LOWEST)

    def _visit(
        self,
        node: Ball,
        query_idx: np.ndarray,
        bounds: np.ndarray,
        points: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        query_idx = query_idx[bounds >= self._floors[query_idx]]
        if not len(query_idx):
            return
        if not node.children:
            self._score_leaf(query_idx, points[node.members], ids[node.members])
            return
        left, right = node.children
        left_bounds = self._bounds(left, query_idx)
        right_bounds = self._bounds(right, query_idx)
        left_first = left_bounds >= right_bounds
        self._visit(left, query_idx[left_first], left_bounds[left_first], points, ids)
        self._visit(right, query_idx, right_bounds, points, ids)
        self._visit(left, query_idx[~left_first], left_bounds[~left_first], points, ids)

    def _score_leaf(
        self, query_idx: np.ndarray, points: np.ndarray, ids: np.ndarray
    ) -> None:
        scores = _exact_inner_products(self._queries[query_idx], points)
        self.comparisons += scores.size
        hits = (scores >= self._floors[query_idx, None]) & (
            ids != self._query_ids[query_idx, None]
        )
        has_hits = hits.any(axis=1)
        query_idx = query_idx[has_hits]
        scores = scores[has_hits]
        hits = hits[has_hits]
        # Most queries have few hits per leaf, so limit the merged columns to the maximum hit count.
        columns = np.argsort(~hits, axis=1, kind="stable")[
            :, : hits.sum(axis=1).max(initial=0)
        ]
        scores = np.hstack(
            [self.scores[query_idx], np.take_along_axis(scores, columns, axis=1)]
        )
        found = np.hstack(
            [self.found[query_idx], np.take_along_axis(hits, columns, axis=1)]
        )
        ids = np.hstack([self.ids[query_idx], ids[columns]])
        top_k_idx = np.lexsort((ids, ~scores, ~found))[:, : self._k]
        for output, merged in (
            (self.scores, scores),
            (self.ids, ids),
            (self.found, found),
        ):
            output[query_idx] = np.take_along_axis(merged, top_k_idx, axis=1)
        filled_idx = query_idx[self.found[query_idx, -1]]
        self._floors[filled_idx] = self.scores[filled_idx, -1]


def _exact_inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    left = queries.astype(float)
    right = points.astype(float)
    if np.abs(left).max(initial=0) * np.abs(right).sum(axis=1).max() < 2**52:
        return (left @ right.T).astype(np.int64)
    exact_products = queries.astype(object) @ points.astype(object).T
    return np.clip(exact_products, LOWEST, HIGHEST).astype(np.int64)
