"""Hierarchical k-means tree with best-bin-first traversal for maximum inner product search (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LLOYD_ITERATIONS = 10

# Expected number of standard deviations by which a node's best inner product exceeds that of its centre.
_OPTIMISM_FACTOR = 2.0

# The tree clips vector components to this magnitude so that squaring them does not overflow.
_MAX_MAGNITUDE = 1e100


class KMeansTree(NamedTuple):
    """A k-means tree rooted at node 0. Each node has a centre, a radius and a range of children (empty for leaves).

    ``leaf_numbers`` maps leaf nodes to zero-based ids in depth-first order, so nearby leaves have nearby ids.
    """

    centres: np.ndarray
    radii: np.ndarray
    children: list[range]
    leaf_numbers: dict[int, int]

    def descend(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign each point to a leaf by following the nearest child. Return leaf ids and distances to their centres."""
        points = points.clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE)
        leaf_ids = np.empty(len(points), np.int32)
        distances = np.empty(len(points))
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children[node]:
                nearest = _find_nearest_centres(
                    points[rows], self.centres[children.start : children.stop]
                )
                stack += [
                    (children[child_index], rows[nearest == child_index])
                    for child_index in np.unique(nearest)
                ]
            else:
                leaf_ids[rows] = self.leaf_numbers[node]
                distances[rows] = np.linalg.norm(
                    points[rows] - self.centres[node], axis=1
                )
        return leaf_ids, distances

    def with_radii(self, leaf_radii: np.ndarray) -> KMeansTree:
        """Return a copy of the tree with the given leaf radii, and internal node radii derived from them bottom-up."""
        radii = np.zeros(len(self.centres))
        radii[list(self.leaf_numbers)] = leaf_radii
        for node, children in reversed(list(enumerate(self.children))):
            if children:
                child_distances = np.linalg.norm(
                    self.centres[children] - self.centres[node], axis=1
                )
                radii[node] = np.hypot(child_distances, radii[children]).max()
        return self._replace(radii=radii)

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order, keeping unexplored branches in a priority queue.

        A node's score is the query's inner product with its centre, plus an estimate of how much its radius can add
        along the query direction.
        """
        query = query.clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE)
        radius_weight = _OPTIMISM_FACTOR * np.linalg.norm(query) / math.sqrt(len(query))
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                child_slice = slice(children.start, children.stop)
                for entry in zip(
                    (
                        -(self.centres[child_slice] @ query)
                        - radius_weight * self.radii[child_slice]
                    ).tolist(),
                    children,
                ):
                    heapq.heappush(queue, entry)
            else:
                yield self.leaf_numbers[node]


def fit(points: np.ndarray, branching: int, leaf_points: int) -> KMeansTree:
    """Build a tree by recursive k-means until each cluster has at most ``leaf_points`` points or cannot be split.

    All radii are initialized to 0.
    """
    rng = np.random.default_rng(0)
    centres = [np.zeros(points.shape[1])]
    children = [range(0)]
    leaf_numbers = {}
    stack = [(0, points.clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE))]
    while stack:
        node, node_points = stack.pop()
        num_clusters = min(branching, math.ceil(len(node_points) / leaf_points))
        clusters = _k_means(node_points, num_clusters, rng) if num_clusters > 1 else []
        if len(clusters) > 1:
            children[node] = range(len(centres), len(centres) + len(clusters))
            centres += [cluster.mean(axis=0) for cluster in clusters]
            children += [range(0)] * len(clusters)
            stack += zip(children[node], clusters)
        else:
            leaf_numbers[node] = len(leaf_numbers)
    return KMeansTree(np.array(centres), np.zeros(len(centres)), children, leaf_numbers)


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Split the points into at most ``num_clusters`` clusters using Lloyd's algorithm.

    Initial centres are sampled from distinct points so that duplicates cannot account for all of them.
    """
    distinct_indices = np.unique(
        (points * rng.normal(size=points.shape[1])).sum(axis=1), return_index=True
    )[1]
    centres = points[rng.permutation(distinct_indices)[:num_clusters]]
    for _ in range(_LLOYD_ITERATIONS):
        nearest = _find_nearest_centres(points, centres)
        clusters = [
            points[nearest == cluster_index] for cluster_index in np.unique(nearest)
        ]
        centres = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres * centres).sum(axis=1) / 2).argmax(axis=1)
