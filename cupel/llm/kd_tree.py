"""A KD-tree over integer vectors for batched maximum inner product search."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np


@dataclass(frozen=True)
class Node:
    """A node with its minimum bounding box. Leaves hold points; inner nodes have two children."""

    low: np.ndarray
    high: np.ndarray
    least_id: int
    children: tuple["Node", ...] = ()
    ids: np.ndarray | None = None
    points: np.ndarray | None = None


class TopKMatches:
    """The running top-k matches per query, ordered by descending score, then ascending id.

    Every slot is initialized to the query's lower bound: a previously known k-th best match, or
    negative infinity. `found` marks the slots that have since been filled by a better match.
    """

    def __init__(self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int):
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)
        self.found = np.zeros(self.ids.shape, bool)

    def would_admit(
        self, query_indices: np.ndarray, scores: np.ndarray, min_id: int
    ) -> np.ndarray:
        kth_scores = self.scores[query_indices, -1]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (min_id < self.ids[query_indices, -1])
        )

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        found = np.hstack([self.found[query_indices], scores > -np.inf])
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        top_indices = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        for current, candidates in (
            (self.scores, scores),
            (self.ids, ids),
            (self.found, found),
        ):
            current[query_indices] = np.take_along_axis(candidates, top_indices, axis=1)


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int = 64) -> Node:
    """Split recursively at the widest dimension's median. Ids break ties so duplicates split too."""
    low, high = points.min(axis=0), points.max(axis=0)
    if len(ids) <= leaf_size:
        return Node(low, high, ids.min(), ids=ids, points=points)
    halves = np.array_split(np.lexsort((ids, points[:, np.argmax(high - low)])), 2)
    children = tuple(build_tree(ids[half], points[half], leaf_size) for half in halves)
    return Node(low, high, ids.min(), children)


def search_tree(
    root: Node, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKMatches
) -> int:
    """Update `top_k` with the best matches in the tree and return the number of scores computed.

    Uses best-first branch and bound: a node is visited only for queries whose upper bound over its
    bounding box still beats their k-th match. A query never matches a point with the same id.
    """
    positive = np.maximum(queries, 0)
    negative = np.minimum(queries, 0)
    heap, tie_breaker, score_count = [], count(), 0

    def enqueue(node: Node, query_indices: np.ndarray) -> None:
        upper_bounds = (
            positive[query_indices] @ node.high + negative[query_indices] @ node.low
        )
        can_improve = top_k.would_admit(query_indices, upper_bounds, node.least_id)
        if can_improve.any():
            query_indices = query_indices[can_improve]
            upper_bounds = upper_bounds[can_improve]
            heapq.heappush(
                heap,
                (
                    -upper_bounds.max(),
                    next(tie_breaker),
                    node,
                    query_indices,
                    upper_bounds,
                ),
            )

    enqueue(root, np.arange(len(queries)))
    while heap:
        _, _, node, query_indices, upper_bounds = heapq.heappop(heap)
        query_indices = query_indices[
            top_k.would_admit(query_indices, upper_bounds, node.least_id)
        ]
        for child in node.children:
            enqueue(child, query_indices)
        if not node.children and len(query_indices):
            scores = queries[query_indices] @ node.points.T
            scores[query_ids[query_indices, None] == node.ids] = -np.inf
            has_candidate = top_k.would_admit(
                query_indices, scores.max(axis=1), node.least_id
            )
            top_k.offer(query_indices[has_candidate], scores[has_candidate], node.ids)
            score_count += scores.size
    return score_count
