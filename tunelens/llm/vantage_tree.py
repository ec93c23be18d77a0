"""A vantage-point tree over one shard of vectors, with batched k-nearest-neighbour search.

See Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric Spaces"
(1993). The metric is Euclidean distance between L2-normalized vectors, which gives the same
ranking as cosine similarity and satisfies the triangle inequality.
"""

from typing import NamedTuple, Self

import numpy as np

# Larger than any rounding error in a distance or cosine, so that ties are never pruned.
_DISTANCE_TOLERANCE = 1e-6
_COSINE_TOLERANCE = 1e-12


class Neighbours(NamedTuple):
    """The current top-k ``scores`` for each query, in descending order, and their ``ids``."""

    scores: np.ndarray
    ids: np.ndarray


class VantageTree(NamedTuple):
    """An array-backed complete binary tree. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A node's rows are contiguous, with the nearer half first. ``vantage`` holds the row index of
    each internal node's vantage point. For each non-root node, ``shells`` holds the minimum and
    maximum distance from its rows to its parent's vantage point.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantage: np.ndarray
    shells: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> Self:
        """Split nodes at the median distance from their most outlying row, down to ``leaf_rows``."""
        unit_vectors = _l2_normalize(_rescale_vectors(vectors))
        num_internal_nodes = 2 ** ((len(ids) - 1) // max(leaf_rows, 2)).bit_length() - 1
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        vantage = np.zeros(num_internal_nodes, np.int64)
        shells = np.zeros((2 * num_internal_nodes + 1, 2))
        for node in range(num_internal_nodes):
            start, stop = spans[node]
            row_idx = order[start:stop]
            half = (stop - start) // 2
            points = unit_vectors[row_idx]
            vantage[node] = row_idx[(points @ points.mean(axis=0)).argmin()]
            distances = _cosine_to_euclidean(points @ unit_vectors[vantage[node]])
            sort_idx = distances.argsort(kind="stable")
            order[start:stop], distances = row_idx[sort_idx], distances[sort_idx]
            shells[2 * node + 1 : 2 * node + 3] = distances[[[0, half - 1], [half, -1]]]
            spans += [(start, start + half), (start + half, stop)]
        return cls(ids[order], vectors[order], order.argsort()[vantage], shells)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relaxation: float
    ) -> tuple[Neighbours, int]:
        """Return each query's ``k`` nearest neighbours and the total number of comparisons.

        The first pass descends to each query's own leaf. The second pass prunes every subtree whose
        distance lower bound, times ``relaxation``, exceeds the current ``k``-th nearest distance.
        Self-matches are excluded. Missing neighbours have a score of negative infinity.
        """
        vectors, queries = _rescale_vectors(self.vectors), _rescale_vectors(queries)
        unit_vectors = _l2_normalize(vectors)
        unit_queries = _l2_normalize(queries)
        shape = len(queries), k
        best = Neighbours(np.full(shape, -np.inf), np.zeros(shape, np.int64))
        initial_leaves = np.full(len(queries), -1)

        def scan_leaf(query_idx: np.ndarray, start: int, stop: int) -> None:
            cosines = unit_queries[query_idx] @ unit_vectors[start:stop].T
            not_self = query_ids[query_idx, None] != self.ids[start:stop]
            candidate_scores = np.hstack(
                [best.scores[query_idx], np.where(not_self, cosines, -np.inf)]
            )
            threshold = (
                np.partition(candidate_scores, -k, axis=1)[:, -k, None]
                - _COSINE_TOLERANCE
            )
            query_pos, leaf_pos = np.nonzero(not_self & (cosines >= threshold))
            scores = _rowwise_cosine_similarity(
                queries[query_idx[query_pos]], vectors[start + leaf_pos]
            )
            _merge_candidates(
                best, query_idx[query_pos], self.ids[start + leaf_pos], scores
            )

        def visit(
            node: int, start: int, stop: int, query_idx: np.ndarray, is_first_pass: bool
        ) -> int:
            if not len(query_idx):
                return 0
            if node >= len(self.vantage):
                query_idx = query_idx[initial_leaves[query_idx] != node]
                scan_leaf(query_idx, start, stop)
                if is_first_pass:
                    initial_leaves[query_idx] = node
                return len(query_idx) * (stop - start)
            distances = _cosine_to_euclidean(
                unit_queries[query_idx] @ unit_vectors[self.vantage[node]]
            )
            is_inside = distances <= self.shells[2 * node + 1, 1]
            middle = start + (stop - start) // 2
            num_comparisons = 0
            for child, span, should_visit in (
                (2 * node + 1, (start, middle), is_inside),
                (2 * node + 2, (middle, stop), ~is_inside),
            ):
                if not is_first_pass:
                    min_radius, max_radius = self.shells[child]
                    lower_bounds = (
                        np.maximum(min_radius - distances, distances - max_radius)
                        - _DISTANCE_TOLERANCE
                    )
                    should_visit = lower_bounds * relaxation <= _cosine_to_euclidean(
                        best.scores[query_idx, -1]
                    )
                num_comparisons += visit(
                    child, *span, query_idx[should_visit], is_first_pass
                )
            return num_comparisons

        all_query_idx = np.arange(len(queries))
        return best, sum(
            visit(0, 0, len(self.ids), all_query_idx, is_first_pass)
            for is_first_pass in (True, False)
        )


def _merge_candidates(
    best: Neighbours, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> None:
    """Merge candidates into each query's top-k in place, breaking ties by the smaller id."""
    affected_idx = np.unique(query_idx)
    k = best.ids.shape[1]
    query_idx = np.concatenate([np.repeat(affected_idx, k), query_idx])
    ids = np.concatenate([best.ids[affected_idx].ravel(), ids])
    scores = np.concatenate([best.scores[affected_idx].ravel(), scores])
    order = np.lexsort([ids, -scores, query_idx])
    top_k_idx = order[
        query_idx[order].searchsorted(affected_idx)[:, None] + np.arange(k)
    ]
    best.scores[affected_idx], best.ids[affected_idx] = (
        scores[top_k_idx],
        ids[top_k_idx],
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale by a power of two so that squared norms stay in range and cosines are unchanged."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rowwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute cosines per row. Unlike a matrix product, equal vectors get bit-identical scores."""
    return (left * right).sum(axis=1) / np.sqrt(
        (left**2).sum(axis=1) * (right**2).sum(axis=1)
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
