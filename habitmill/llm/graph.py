"""Connected components. Tasks reduce their edges locally first, so no component is ever expanded."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, min_by

from habitmill.llm.arrays import splitmix64
from habitmill.llm.batches import Batches, columns
from habitmill.llm.staging import required_partitions, materialize
from habitmill.operators.components import connected_components

LINKS_PER_TASK = 1_000_000


def label_connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Replace the ``label`` of each ``node`` with the minimum label in its connected component.

    ``links`` has columns ``a`` and ``b``. Nodes are 64-bit integers; labels are any orderable type.
    """
    node_components = nodes.join(
        connected_components(links, _elect_leaders_by_partition), "node", "left"
    )
    node_components = node_components.withColumn(
        "component", coalesce("component", "node")
    )
    min_labels = materialize(
        node_components.groupBy("component").agg(F.min("label").alias("label")),
        "smallest",
    )
    return materialize(
        node_components.drop("label").join(min_labels, "component").drop("component"),
        "labelled",
    )


def spanning_forest_edges(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges ``(a, b)`` to at most one per node, preserving connected components."""
    nodes, leaders, _ = _elect_component_leaders(a, b, draw=0)
    is_non_leader = nodes != leaders
    return nodes[is_non_leader], leaders[is_non_leader]


def _elect_leaders_by_partition(links: DataFrame, iteration: int) -> DataFrame:
    """Find component leaders per partition, then assign each node its leader with the lowest hash."""

    def elect_local_leaders(batches: Batches) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            result = _elect_component_leaders(
                *columns(pa.Table.from_batches(partition_batches), "a", "b"),
                draw=iteration,
            )
            yield pa.record_batch(list(result), names=["node", "leader", "ticket"])

    return (
        links.repartition(required_partitions(links.count(), LINKS_PER_TASK))
        .mapInArrow(elect_local_leaders, "node long, leader long, ticket long")
        .groupBy("node")
        .agg(min_by("leader", "ticket").alias("leader"))
    )


def _elect_component_leaders(
    a: np.ndarray, b: np.ndarray, draw: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes, each node's component leader, and that leader's hash.

    The leader is the node with the lowest hash in its component. ``draw`` seeds the hash.
    """
    endpoints = np.concatenate([a, b])
    endpoint_hashes = splitmix64(splitmix64(endpoints) + np.uint64(draw)).view(np.int64)
    node_hashes, first_idx, inverse_idx = np.unique(
        endpoint_hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    root = np.arange(len(node_hashes))
    left, right = np.split(inverse_idx, 2)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return nodes, nodes[root], node_hashes[root]
