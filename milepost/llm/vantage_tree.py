"""Vantage-point trees over 64-bit fingerprints under the Hamming distance (Yianilos, 1993)."""

from collections.abc import Iterator
from math import ceil, log2

import numpy as np

_LEAF_SIZE = 96
_COMPARISON_BATCH_SIZE = 2**17
_VANTAGE_TRIALS, _TRIAL_POINTS = 8, 256


def compute_tree_depth(n_points: float, leaf_size: int) -> int:
    """Return the depth at which a balanced tree has at most `leaf_size` points per leaf."""
    return ceil(log2(max(1, n_points / leaf_size)))


class VantagePointTree:
    """A complete binary tree. Points within a node's radius of its vantage point belong to its left child.

    The tree is fitted to split `points` evenly. It can assign any fingerprint to a leaf, so `points` may be a sample.
    """

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self._depth = depth
        self._vantages = np.zeros(2**depth, np.uint64)
        self._radii = np.full(2**depth, 32, np.int16)
        stack = [(1, points)]
        while stack:
            node, node_points = stack.pop()
            if node < 2 ** depth and len(node_points):
                self._vantages[node] = _select_vantage_point(node_points)
                distances = np.bitwise_count(node_points ^ self._vantages[node])
                self._radii[node] = np.abs(
                    np.bincount(distances).cumsum() - len(node_points) / 2
                ).argmin()
                is_inside = distances <= self._radii[node]
                stack += [
                    (2 * node, node_points[is_inside]),
                    (2 * node + 1, node_points[~is_inside]),
                ]

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf id of each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self._depth):
            nodes = 2 * nodes + (
                np.bitwise_count(points ^ self._vantages[nodes]) > self._radii[nodes]
            )
        return nodes

    def visits(
        self, points: np.ndarray, max_distance: int, min_leaf_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the query points that may have a neighbour within `max_distance` in it.

        By the triangle inequality, two neighbours' distances from a vantage point differ by at most `max_distance`,
        so only points that close to the radius descend into both children. Each point skips the leaves before its
        entry in `min_leaf_ids`.
        """
        stack = [(1, self._depth, np.arange(len(points)))]
        while stack:
            node, height, query_ids = stack.pop()
            if len(query_ids) and height == 0:
                yield node, query_ids
            elif len(query_ids):
                margins = (
                    np.bitwise_count(points[query_ids] ^ self._vantages[node])
                    - self._radii[node]
                )
                can_visit_left = min_leaf_ids[query_ids] < (2 * node + 1) << (
                    height - 1
                )
                stack.append(
                    (
                        2 * node,
                        height - 1,
                        query_ids[(margins <= max_distance) & can_visit_left],
                    )
                )
                stack.append(
                    (2 * node + 1, height - 1, query_ids[margins > -max_distance])
                )


def find_pairs_within_distance(
    points: np.ndarray, is_indexed: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of unique index pairs within `max_distance` where at least one point has `is_indexed` set."""
    indexed_ids = np.flatnonzero(is_indexed)
    tree = VantagePointTree(
        points[indexed_ids], compute_tree_depth(len(indexed_ids), _LEAF_SIZE)
    )
    # A pair of indexed points is found from the earlier of their leaves, so only unindexed points need a full search.
    leaf_ids = np.where(is_indexed, tree.leaves(points), 0)
    indexed_ids = indexed_ids[np.argsort(leaf_ids[indexed_ids])]
    sorted_leaf_ids = leaf_ids[indexed_ids]
    for leaf, query_ids in tree.visits(points, max_distance, leaf_ids):
        candidate_ids = indexed_ids[
            slice(*np.searchsorted(sorted_leaf_ids, [leaf, leaf + 1]))
        ]
        batch_size = max(1, _COMPARISON_BATCH_SIZE // max(1, len(candidate_ids)))
        for start in range(0, len(query_ids), batch_size):
            batch = query_ids[start : start + batch_size]
            matches = np.flatnonzero(
                np.bitwise_count(points[candidate_ids, None] ^ points[batch])
                <= max_distance
            )
            neighbour_ids = candidate_ids[matches // len(batch)]
            matched_query_ids = batch[matches % len(batch)]
            is_new = (leaf_ids[matched_query_ids] != leaf) | (
                matched_query_ids < neighbour_ids
            )
            yield matched_query_ids[is_new], neighbour_ids[is_new]


def _select_vantage_point(points: np.ndarray) -> np.uint64:
    """Select the sampled candidate with the highest distance variance, so that few points lie near the radius."""
    sample = points[:: max(1, len(points) // _TRIAL_POINTS)]
    candidates = sample[:: max(1, len(sample) // _VANTAGE_TRIALS)]
    return candidates[
        np.bitwise_count(candidates[:, None] ^ sample).var(axis=1).argmax()
    ]
