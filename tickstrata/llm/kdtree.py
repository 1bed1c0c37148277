"""A KD-tree over one shard's vectors, with batched top-k nearest neighbour search."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

LEAF_ROWS = 256
NO_ID = np.iinfo(np.int64).max


class InnerProduct:
    """Scores by inner product. The upper bound over a bounding box is at the corner in the query's direction."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return queries @ points.T

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low


class Euclidean:
    """Scores by negative squared distance. The upper bound over a bounding box is at its point nearest the query."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return (
            2 * queries @ points.T
            - (queries**2).sum(axis=1, keepdims=True)
            - (points**2).sum(axis=1)
        )

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return -((queries - np.clip(queries, low, high)) ** 2).sum(axis=1)


METRICS = {"inner_product": InnerProduct, "euclidean": Euclidean}


class TopK:
    """Tracks each query's top-k ``scores`` and ``ids``, sorted by descending score with ties broken by smaller id.

    All slots are initialized to a threshold: a score and id that k results found elsewhere already meet or beat.
    """

    def __init__(self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int):
        self._bar_scores = threshold_scores[:, None]
        self._bar_ids = threshold_ids[:, None]
        self.scores, self.ids = self._bar_scores.repeat(
            k, axis=1
        ), self._bar_ids.repeat(k, axis=1)

    def would_admit(
        self, rows: np.ndarray, scores: np.ndarray, min_id: int
    ) -> np.ndarray:
        kth_scores = self.scores[rows, -1]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (min_id < self.ids[rows, -1])
        )

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.hstack([self.scores[rows], scores])
        ids = np.hstack([self.ids[rows], ids])
        best = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.scores[rows], self.ids[rows] = np.take_along_axis(
            scores, best, 1
        ), np.take_along_axis(ids, best, 1)

    def above_bar(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the results that beat the initial threshold."""
        return np.nonzero(
            (self.scores != self._bar_scores) | (self.ids != self._bar_ids)
        )


@dataclass(frozen=True)
class _Node:
    """A range of the tree's rows and their minimum bounding box."""

    rows: slice
    low: np.ndarray
    high: np.ndarray
    least_id: int
    children: tuple["_Node", ...]


class KDTree:
    """A KD-tree that splits each node at the median of its bounding box's widest dimension."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self._ids = ids.copy()
        self._points = points.copy()
        self._leaf_rows = leaf_rows
        self._root = self._build(0, len(ids))

    def _build(self, start: int, stop: int) -> _Node:
        ids = self._ids[start:stop]
        points = self._points[start:stop]
        low = points.min(axis=0)
        high = points.max(axis=0)
        children = ()
        if stop - start > self._leaf_rows:
            # Break ties by id so that a search can prune all but the first leaves of a run of duplicate vectors.
            order = np.lexsort((ids, points[:, np.argmax(high - low)]))
            ids[:], points[:] = ids[order], points[order]
            middle = (start + stop) // 2
            children = (self._build(start, middle), self._build(middle, stop))
        return _Node(slice(start, stop), low, high, ids.min(), children)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopK, metric: str
    ) -> int:
        """Update ``top_k`` with each query's best matches, excluding itself, and return the number of scores computed.

        Nodes are visited best-first by upper bound. Each keeps only the queries for which its bound can still beat
        the kth score, and its subtree is pruned once none remain.
        """
        scorer = METRICS[metric]
        frontier = []
        tiebreaker = count()
        num_scored = 0

        def push(node: _Node, rows: np.ndarray) -> None:
            bounds = scorer.bounds(queries[rows], node.low, node.high)
            heapq.heappush(
                frontier,
                (-bounds.max(), node.least_id, next(tiebreaker), node, rows, bounds),
            )

        push(self._root, np.arange(len(queries)))
        while frontier:
            *_, node, rows, bounds = heapq.heappop(frontier)
            rows = rows[top_k.would_admit(rows, bounds, node.least_id)]
            if not len(rows):
                continue
            for child in node.children:
                push(child, rows)
            if not node.children:
                ids = self._ids[node.rows]
                scores = scorer.scores(queries[rows], self._points[node.rows])
                is_self_match = query_ids[rows, None] == ids
                scores[is_self_match] = -np.inf
                can_improve = top_k.would_admit(rows, scores.max(axis=1), node.least_id)
                top_k.offer(
                    rows[can_improve],
                    scores[can_improve],
                    np.where(is_self_match[can_improve], NO_ID, ids),
                )
                num_scored += scores.size
        return num_scored
