"""Cover trees over a bounded number of unit vectors, with dual-tree traversal (Beygelzimer et al., 2006).

Distances are angular. A node's children cover its points with balls of half its scale, whose centres are further apart
than that, and the first child shares its parent's centre. Points are stored in depth-first order, so each node is a
contiguous range of points starting with its centre.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Safety margin for angular bounds, set well above their floating-point rounding error.
TOLERANCE = 1e-6
_ROWS_PER_STEP = 128


class CoverTree(NamedTuple):
    """``points`` in tree order, plus each node's range, covering radius and children. A leaf is its own only child."""

    points: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray


def build_cover_tree(points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a cover tree and return it with the original row index of each of its points."""
    order = np.arange(len(points))
    ranges, nodes = [(0, len(points), np.pi)], []
    for node_id, (start, stop, scale) in enumerate(ranges):
        if stop - start == 1:
            nodes.append((start, stop, 0.0, node_id, 1))
            continue
        node_points = points[order[start:stop]]
        radius = _cosines_to_angles((node_points @ node_points[0]).min())
        scale /= 2
        while scale >= radius > TOLERANCE:
            scale /= 2
        centres = (
            _assign_centres(node_points, scale)
            if min(radius, scale) > TOLERANCE
            else np.arange(len(node_points))
        )
        order[start:stop] = order[start:stop][np.argsort(centres, kind="stable")]
        stops = start + np.cumsum(np.unique(centres, return_counts=True)[1])
        nodes.append((start, stop, radius, len(ranges), len(stops)))
        ranges.extend(
            (child_start, child_stop, scale)
            for child_start, child_stop in zip([start, *stops], stops)
        )
    return CoverTree(points[order], *map(np.array, zip(*nodes))), order


def _assign_centres(points: np.ndarray, scale: float) -> np.ndarray:
    """Assign each point to the first centre within ``scale`` of it. A point with no such centre becomes one."""
    centres = np.full(len(points), -1)
    for row, point in enumerate(points):
        if centres[row] < 0:
            remaining = centres[row:]
            remaining[(remaining < 0) & (points[row:] @ point >= np.cos(scale))] = (
                centres[row]
            ) = row
    return centres


def find_linked_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs in which every left point is linked to every right point.

    Points are linked if their cosine similarity is at least ``min_cosine``; each linked pair is covered exactly once.
    Both trees are traversed together. A node pair is pruned if its centre distance minus both radii exceeds the maximum
    angle, and emitted whole if the distance plus both radii is below it. Two leaves are compared directly by cosine.
    """
    max_angle = np.arccos(min_cosine)
    root = np.zeros(1, int)
    stack = [((root, root), (root, root), np.ones((1, 1), bool))]
    while stack:
        (nodes_a, parent_rows), (nodes_b, parent_cols), is_active = stack.pop()
        centres_b = right.points[right.start[nodes_b]].T
        max_radius_b = right.radius[nodes_b].max()
        for offset in range(0, len(nodes_a), _ROWS_PER_STEP):
            batch_a = nodes_a[offset : offset + _ROWS_PER_STEP]
            cosines = left.points[left.start[batch_a]] @ centres_b
            search_radius = np.minimum(
                max_angle + left.radius[batch_a] + max_radius_b, np.pi
            )
            i, j = np.divmod(
                np.flatnonzero(cosines >= np.cos(search_radius)[:, None] - TOLERANCE),
                len(nodes_b),
            )
            has_active_parents = is_active[parent_rows[offset + i], parent_cols[j]]
            i = i[has_active_parents]
            j = j[has_active_parents]
            a = batch_a[i]
            b = nodes_b[j]
            cosine = cosines[i, j]

            angle = _cosines_to_angles(cosine)
            radius_sum = left.radius[a] + right.radius[b] + TOLERANCE
            are_leaves = (left.first_child[a] == a) & (right.first_child[b] == b)
            linked = np.where(
                are_leaves, cosine >= min_cosine, angle + radius_sum < max_angle
            )
            undecided = ~linked & ~are_leaves & (angle - radius_sum <= max_angle)
            if linked.any():
                yield a[linked], b[linked]
            if undecided.any():
                parents_a, parents_b, next_active = _as_matrix(
                    a[undecided], b[undecided]
                )
                stack.append(
                    (
                        _get_children(left, parents_a),
                        _get_children(right, parents_b),
                        next_active,
                    )
                )


def _get_children(tree: CoverTree, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the children of ``nodes`` and, for each child, the index of its parent in ``nodes``."""
    counts = tree.n_children[nodes]
    parent = np.repeat(np.arange(len(nodes)), counts)
    return (tree.first_child[nodes] - np.cumsum(counts) + counts)[parent] + np.arange(
        len(parent)
    ), parent


def _as_matrix(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (rows, i), (columns, j) = np.unique(a, return_inverse=True), np.unique(
        b, return_inverse=True
    )
    is_pair = np.zeros((len(rows), len(columns)), bool)
    is_pair[i, j] = True
    return rows, columns, is_pair


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def summarise_links(
    left: CoverTree, right: CoverTree, weights: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's total neighbour weight in the other tree and its connected component, left points first.

    Linked node pairs are applied as range updates to difference arrays, so point pairs are never materialized.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(weights)])
    weight_deltas, chain_deltas = np.zeros((2, len(prefix_sums)), np.int64)
    roots = np.arange(len(weights))
    right_offset = len(left.points)
    for a, b in find_linked_node_pairs(left, right, min_cosine):
        ranges = (left.start[a], left.stop[a]), (
            right.start[b] + right_offset,
            right.stop[b] + right_offset,
        )
        for (start, stop), (other_start, other_stop) in (ranges, ranges[::-1]):
            np.add.at(
                weight_deltas, start, prefix_sums[other_stop] - prefix_sums[other_start]
            )
            np.add.at(
                weight_deltas, stop, prefix_sums[other_start] - prefix_sums[other_stop]
            )
            np.add.at(chain_deltas, start + 1, 1)
            np.add.at(chain_deltas, stop, -1)
        roots = union_components(roots, ranges[0][0], ranges[1][0])
    connected_to_previous = np.flatnonzero(np.cumsum(chain_deltas))
    return np.cumsum(weight_deltas)[:-1], union_components(
        roots, connected_to_previous, connected_to_previous - 1
    )


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union points ``a`` with points ``b`` and return ``roots``, the smallest index in each point's component."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
