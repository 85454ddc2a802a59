"""Cover trees and dual-tree traversal over a bounded set of unit vectors.

At level l, every point lies within ``2 / 2**l`` of its node's centre (covering), sibling centres
are further apart than their level's radius (separation), and a centre remains a centre at all
deeper levels (nesting); see Beygelzimer, Kakade and Langford, 2006. Points are stored in depth-first
order, so each node is a contiguous range starting with its centre, and the tree is fully described
by the level at which each point becomes a centre.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from habitmill.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets

# At this level, all remaining points become leaves regardless of distance.
MAX_LEVEL = 12
PAIR_BATCH_SIZE = 1 << 16
# Margin on distance bounds, so that rounding errors never prune or accept an entire node pair.
TOLERANCE = 1e-6


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_tree_layout(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the depth-first order of ``points`` and, in that order, each one's first level as a centre."""
    order = []
    levels = np.full(len(points), MAX_LEVEL, np.int8)

    def build_subtree(members: np.ndarray, level: int) -> None:
        levels[members[0]] = min(levels[members[0]], level)
        if len(members) == 1 or level + 1 == MAX_LEVEL:
            order.extend(members)
            return
        vectors = points[members]
        unassigned = np.ones(len(members), bool)
        min_cosine = 1 - (2 / 2 ** (level + 1)) ** 2 / 2
        for centre in range(len(members)):
            if unassigned[centre]:
                covered = unassigned & (vectors @ vectors[centre] >= min_cosine)
                unassigned &= ~covered
                build_subtree(members[covered], level + 1)

    build_subtree(np.arange(len(points)), 0)
    return np.array(order), levels[order]


class TreeLevel(NamedTuple):
    """Point offsets, covering radii, leaf flags and child offsets for the nodes at one level."""

    edges: np.ndarray
    radius: np.ndarray
    single: np.ndarray
    children: np.ndarray


class CoverTree:
    """A cover tree defined by unit vectors and their levels, both in ``build_tree_layout`` order."""

    def __init__(self, points: np.ndarray, levels: np.ndarray):
        self.points = points
        self._levels = levels
        self._known: dict[int, TreeLevel] = {}

    def level(self, depth: int) -> TreeLevel:
        if depth not in self._known:
            offsets, next_level_offsets = (
                self._edges(level) for level in (depth, depth + 1)
            )
            centres = np.repeat(offsets[:-1], np.diff(offsets))
            distances = np.linalg.norm(self.points - self.points[centres], axis=1)
            radius = np.maximum.reduceat(distances, offsets[:-1])
            children = np.searchsorted(next_level_offsets, offsets)
            self._known[depth] = TreeLevel(
                offsets, radius, np.diff(offsets) == 1, children
            )
        return self._known[depth]

    def _edges(self, depth: int) -> np.ndarray:
        return np.append(np.flatnonzero(self._levels <= depth), len(self.points))


class RangeMatch(NamedTuple):
    """Paired point ranges from two trees, where every left-right pair meets the threshold."""

    left_start: np.ndarray
    left_stop: np.ndarray
    right_start: np.ndarray
    right_stop: np.ndarray


def matches(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[RangeMatch]:
    """Yield ranges covering each left-right pair with cosine similarity >= ``threshold`` exactly once.

    A node pair is pruned if its distance lower bound is too large, and accepted in full if its
    upper bound is small enough. Otherwise, the search recurses into pairs of children. If both
    trees are the same object, every point matches itself.
    """
    max_distance = chord_distance(threshold)

    def visit(depth: int, a: np.ndarray, b: np.ndarray) -> Iterator[RangeMatch]:
        left_level = left.level(depth)
        right_level = right.level(depth)
        cosine = _pair_cosines(
            left.points, left_level.edges[a], right.points, right_level.edges[b]
        )
        if left is right:
            cosine[a == b] = 1
        distance = chord_distance(cosine)
        radius_sum = left_level.radius[a] + right_level.radius[b]
        near = np.flatnonzero(distance - radius_sum <= max_distance + TOLERANCE)
        a, b = a[near], b[near]

        both_leaves = left_level.single[a] & right_level.single[b]
        all_match = np.where(
            both_leaves,
            cosine[near] >= threshold,
            (distance + radius_sum)[near] <= max_distance - TOLERANCE,
        )
        if all_match.any():
            i, j = a[all_match], b[all_match]
            yield RangeMatch(
                left_level.edges[i],
                left_level.edges[i + 1],
                right_level.edges[j],
                right_level.edges[j + 1],
            )

        undecided = ~all_match & ~both_leaves
        a, b = _expand_children(left_level, a[undecided], b[undecided])
        pair_offsets = sizes_to_offsets(np.diff(right_level.children)[b])[:-1]
        for start, stop in pairwise(run_offsets(pair_offsets // PAIR_BATCH_SIZE)):
            right_children, left_children = _expand_children(
                right_level, b[start:stop], a[start:stop]
            )
            yield from visit(depth + 1, left_children, right_children)

    root = np.zeros(1, np.int64)
    return visit(0, root, root)


def _expand_children(
    level: TreeLevel, nodes: np.ndarray, paired_nodes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the children of ``nodes``, with each parent's paired node repeated once per child."""
    counts = np.diff(level.children)[nodes]
    return concat_ranges(level.children[nodes], counts), np.repeat(paired_nodes, counts)


def _pair_cosines(
    left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute ``left[i] . right[j]``. Dense sets of pairs use one matrix product, which is cheaper."""
    left_mask = np.bincount(i) > 0
    right_mask = np.bincount(j) > 0
    if left_mask.sum() * right_mask.sum() > 32 * len(i):
        batches = np.array_split(
            np.arange(len(i)), 1 + len(i) * left.shape[1] // PAIR_BATCH_SIZE
        )
        return np.concatenate(
            [np.vecdot(left[i[batch]], right[j[batch]]) for batch in batches]
        )
    similarities = left[np.flatnonzero(left_mask)] @ right[np.flatnonzero(right_mask)].T
    return similarities[sizes_to_offsets(left_mask)[i], sizes_to_offsets(right_mask)[j]]
