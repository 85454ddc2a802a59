"""NN-descent and greedy beam search over the vectors of one shard. Node ids are zero-based."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from habitmill.llm.arrays import parent_indices, concat_ranges, run_offsets

CANDIDATES_PER_LOCAL_JOIN = 4
NUM_SHORTCUTS = 2
NUM_ENTRY_POINTS = 32
# Number of vector components gathered per batch, sized to fit in the CPU cache.
GATHER_BATCH_SIZE = 1 << 16
NO_NODE = -1


class Edges(NamedTuple):
    node: np.ndarray
    neighbour: np.ndarray
    apart: np.ndarray
    fresh: np.ndarray

    def take(self, selection: np.ndarray) -> Edges:
        return Edges(*(column[selection] for column in self))

    def places(self) -> np.ndarray:
        """Return each edge's index in its node's adjacency list. Edges must be sorted by node."""
        return concat_ranges(0, np.diff(run_offsets(self.node)))

    def shortest(self, k: int) -> Edges:
        """Return each node's ``k`` shortest edges, sorted by node and distance."""
        # Non-negative floats sort in the same order as their bit patterns.
        distance_bits = self.apart.astype(np.float32).view(np.uint32)
        edges = self.take(np.argsort(self.node << 32 | distance_bits))
        return edges.take(edges.places() < k)

    def both_ways(self, max_reverse_edges: int) -> Edges:
        """Return each node's outgoing edges plus its shortest incoming edges, reversed."""
        reverse_edges = self._replace(node=self.neighbour, neighbour=self.node)
        return _merge_edges(self, reverse_edges.shortest(max_reverse_edges))

    def by_node(self, values: np.ndarray, num_nodes: int, padding: float) -> np.ndarray:
        """Scatter per-edge values into a padded matrix with one row per node."""
        positions = self.places()
        matrix = np.full((num_nodes, positions.max() + 1), padding, values.dtype)
        matrix[self.node, positions] = values
        return matrix


def nn_descent(
    vectors: np.ndarray, degree: int, max_iterations: int, convergence_threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build a k-NN graph and return its adjacency lists, padded with ``NO_NODE``, and an entry point mask.

    An entry point is a node with a smaller id than all of its nearest neighbours, so every cluster
    without outgoing edges has one.
    """
    num_nodes = len(vectors)
    if not (degree := min(degree, num_nodes - 1)):
        return np.full((num_nodes, 1), NO_NODE), np.ones(num_nodes, bool)
    node = parent_indices(np.full(num_nodes, degree))
    stride = (num_nodes - 1) // degree
    jitter = np.random.default_rng(0).integers(stride, size=(num_nodes, degree))
    neighbour = (node + 1 + (stride * np.arange(degree) + jitter).ravel()) % num_nodes
    distances = _row_distances(vectors, node, vectors, neighbour)
    edges = Edges(node, neighbour, distances, np.ones(len(node), bool)).shortest(degree)
    # Even the shortest random edges are long-range, so they let a search escape a tight cluster.
    shortcuts = edges.shortest(NUM_SHORTCUTS)

    for _ in range(max_iterations):
        if edges.fresh.mean() <= convergence_threshold:
            break
        old_edges = edges._replace(fresh=np.zeros_like(edges.fresh))
        edges = _merge_edges(
            old_edges, *_local_join_candidates(vectors, edges, degree)
        ).shortest(degree)

    graph = _merge_edges(edges.both_ways(2 * degree), shortcuts)
    is_entry_point = np.arange(num_nodes) < edges.neighbour.reshape(
        num_nodes, degree
    ).min(axis=1)
    return graph.by_node(graph.neighbour, num_nodes, NO_NODE), is_entry_point


def beam_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    start_nodes: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes and distances in each query's converged beam, nearest first.

    All queries advance in lockstep. Each starts from its row of ``start_nodes`` and then expands
    the nearest unexpanded nodes in its beam. Each query-node distance is computed at most once.
    """
    # The last column is a sentinel for ``NO_NODE``.
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    visited[:, NO_NODE] = True
    beam, beam_distances = np.full((len(queries), width), NO_NODE), np.full(
        (len(queries), width), np.nan
    )
    unexpanded = np.zeros(beam.shape, bool)
    query = np.arange(len(queries))
    frontier = start_nodes
    while len(query):
        unvisited = ~visited[query[:, None], frontier]
        pairs = np.sort((query[:, None] * len(vectors) + frontier)[unvisited])
        query, node = np.divmod(pairs[run_offsets(pairs)[:-1]], len(vectors))
        visited[query, node] = True
        distances = _row_distances(vectors, node, queries, query)
        candidates = Edges(query, node, distances, np.ones(len(node), bool))
        candidates = candidates.take(~(distances >= beam_distances[query, -1]))
        if len(candidates.node):
            merged = [
                np.hstack([current, candidates.by_node(new, len(queries), padding)])
                for current, new, padding in zip(
                    (beam, beam_distances, unexpanded),
                    candidates[1:],
                    (NO_NODE, np.nan, 0),
                )
            ]
            best = np.argsort(merged[1], axis=1, kind="stable")[:, :width]
            beam, beam_distances, unexpanded = (
                np.take_along_axis(array, best, axis=1) for array in merged
            )
        query, position = np.nonzero(
            unexpanded & (unexpanded.cumsum(axis=1) <= max(width // 8, 1))
        )
        unexpanded[query, position] = False
        frontier = adjacency[beam[query, position]]
    return beam, beam_distances


def find_nearest_entry_points(
    vectors: np.ndarray, entry_points: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return the ``NUM_ENTRY_POINTS`` nodes in ``entry_points`` nearest to each query."""
    centre = vectors[entry_points[0]]
    entry_vectors = vectors[entry_points] - centre
    scores = (
        np.vecdot(entry_vectors, entry_vectors)
        - 2 * (queries - centre) @ entry_vectors.T
    )
    return entry_points[np.argsort(scores, axis=1)[:, :NUM_ENTRY_POINTS]]


def _merge_edges(*edge_sets: Edges) -> Edges:
    """Merge and deduplicate edges, keeping the first occurrence. The result is sorted by node."""
    edges = Edges(*map(np.concatenate, zip(*edge_sets)))
    return edges.take(
        np.unique(edges.node << 32 | edges.neighbour, return_index=True)[1]
    )


def _row_distances(
    a: np.ndarray, a_indices: np.ndarray, b: np.ndarray, b_indices: np.ndarray
) -> np.ndarray:
    """Return the row-wise Euclidean distances between ``a[a_indices]`` and ``b[b_indices]``."""
    sq_distances = np.empty(len(a_indices))
    batch_size = max(GATHER_BATCH_SIZE // a.shape[1], 1)
    for start in range(0, len(a_indices), batch_size):
        batch = slice(start, start + batch_size)
        difference = a.take(a_indices[batch], axis=0)
        difference -= b.take(b_indices[batch], axis=0)
        sq_distances[batch] = np.vecdot(difference, difference)
    return np.sqrt(sq_distances)


def _local_join_candidates(
    vectors: np.ndarray, edges: Edges, degree: int
) -> list[Edges]:
    """Compare each node's neighbours pairwise and return the nearest pairs that improve their edges."""
    graph = edges.both_ways(degree)
    max_distances = edges.apart[degree - 1 :: degree]
    adjacency = graph.by_node(graph.neighbour, len(vectors), NO_NODE)
    new_flags = graph.by_node(graph.fresh, len(vectors), 0)
    is_self_pair = np.eye(adjacency.shape[1], dtype=bool)
    candidates = []
    batch_size = max(
        4 * GATHER_BATCH_SIZE // (adjacency.shape[1] * max(vectors.shape[1], degree)), 1
    )
    for start in range(0, len(vectors), batch_size):
        batch = slice(start, start + batch_size)
        neighbours = adjacency[batch]
        is_new = new_flags[batch]
        centred = vectors.take(neighbours, axis=0)
        centred -= vectors[batch, None]
        sq_norms = np.where(neighbours == NO_NODE, np.inf, np.vecdot(centred, centred))
        scores = (-2 * centred) @ centred.transpose(0, 2, 1)
        scores += sq_norms[:, None, :]
        # Skip self-pairs and pairs of old neighbours, which were compared in an earlier iteration.
        np.putmask(
            scores, is_self_pair | ~(is_new[:, :, None] | is_new[:, None, :]), np.inf
        )
        for _ in range(CANDIDATES_PER_LOCAL_JOIN):
            nearest = scores.argmin(axis=2, keepdims=True)
            distances = np.sqrt(
                (np.take_along_axis(scores, nearest, 2)[:, :, 0] + sq_norms).clip(0)
            )
            np.put_along_axis(scores, nearest, np.inf, 2)
            is_closer = distances < max_distances[neighbours]
            nearest_nodes = np.take_along_axis(neighbours, nearest[:, :, 0], 1)
            candidates.append(
                Edges(neighbours, nearest_nodes, distances, is_closer).take(is_closer)
            )
    return candidates
