"""Near-duplicate search over 64-bit fingerprints using BK-trees.

A BK-tree keys each child by its Hamming distance to the parent. A query at distance d from a node
follows only the edges d - radius to d + radius, because the triangle inequality rules out the rest
(Burkhard and Keller, 1973).

A single tree over the corpus would not fit in memory, and querying every partition of it for every
fingerprint would be quadratic. Instead, the bits are split into more blocks than the radius, so
near-duplicates match exactly on some blocks (Manku, Jain and Das Sarma, 2007). Fingerprints that
match on a given combination of blocks form a *shard*. Each shard has its own tree, queried only by
its members. Small trees are packed into one row, a *forest*, and skewed shards are salted across
multiple forests.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from habitmill.llm.arrays import matrix_to_list_array, concat_ranges, run_offsets
from habitmill.llm.batches import Batches, columns
from habitmill.llm.graph import spanning_forest_edges
from habitmill.llm.staging import (
    BROADCAST_THRESHOLD_BYTES,
    broadcast_if_small,
    required_partitions,
    materialize,
)

BITS = 64
EDGES_PER_NODE = BITS + 1
MAX_FOREST_NODES = 4096
NODE_BYTES = 20
TARGET_SHARD_SIZE = 256
MAX_MATCHING_BLOCKS = 4
SEARCH_BATCH_SIZE = 256

FOREST_SCHEMA = (
    "bucket long, salt long, shards array<long>, prints array<long>, slots array<int>"
)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    forest_nodes: int = MAX_FOREST_NODES,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting distinct ``node`` values within ``radius`` bits.

    Every matching pair is found, but tasks emit only enough edges to preserve connectivity.

    Args:
        forest_nodes: Approximate maximum number of fingerprints per forest.
        broadcast_bytes: Broadcast the trees if their total size is at most this many bytes.
            Otherwise, run the same queries through a shuffle join.
    """
    num_fingerprints = fingerprints.count()
    masks = shard_masks(radius, num_fingerprints)
    num_entries = num_fingerprints * len(masks)
    shards = [xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks]
    members = fingerprints.select(
        "node", explode(F.array(*shards)).alias("shard")
    ).withColumn(
        "bucket", pmod("shard", lit(required_partitions(2 * num_entries, forest_nodes)))
    )
    salt_counts = members.groupBy("bucket").agg(
        ceil(count("*") / forest_nodes).alias("salts")
    )
    salted = members.join(
        materialize(salt_counts.filter("salts > 1"), "crowded"), "bucket", "left"
    ).withColumn("salt", pmod(xxhash64("node"), coalesce("salts", lit(1))))
    forests = materialize(
        salted.groupBy("bucket", "salt").applyInArrow(_build_forest, FOREST_SCHEMA),
        "forests",
    )

    def search_forests(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield _search_forest(*(cell.values.to_numpy() for cell in row), radius)

    queries = forests.selectExpr(
        "bucket",
        "explode(sequence(0L, salt)) AS salt",
        "shards AS sought_shards",
        "prints AS sought",
    )
    trees = broadcast_if_small(forests, num_entries * NODE_BYTES, broadcast_bytes)
    return (
        queries.join(trees, ["bucket", "salt"])
        .select("shards", "prints", "slots", "sought_shards", "sought")
        .mapInArrow(search_forests, "a long, b long")
    )


def shard_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``radius`` match on at least one.

    Larger inputs use more and wider masks to keep shards small. This does not change the matches.
    """
    for matching_blocks in range(1, MAX_MATCHING_BLOCKS + 1):
        num_blocks = radius + matching_blocks
        if (
            num_fingerprints >> (BITS * matching_blocks // num_blocks)
            <= TARGET_SHARD_SIZE
        ):
            break
    offsets = [BITS * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [(1 << stop) - (1 << start) for start, stop in pairwise(offsets)]
    masks = [
        sum(combination) for combination in combinations(block_masks, matching_blocks)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def build_trees(shards: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Build a BK-tree for each run of equal ``shards``, rooted at the run's first fingerprint.

    Returns each node's slot, ``parent * EDGES_PER_NODE + distance``, or -1 for roots.
    """
    offsets = run_offsets(shards)
    slots = np.full(len(fingerprints), -1, np.int32)
    pending = np.arange(len(fingerprints))
    parent = np.repeat(offsets[:-1], np.diff(offsets))
    while (needs_insert := pending != parent).any():
        pending = pending[needs_insert]
        parent = parent[needs_insert]
        slots[pending] = parent * EDGES_PER_NODE + _distance(
            fingerprints[pending], fingerprints[parent]
        )
        # On a slot collision, the first node becomes the child and the rest go into its subtree.
        _, first, inverse = np.unique(
            slots[pending], return_index=True, return_inverse=True
        )
        parent = pending[first][inverse]
    return slots


def search(
    fingerprints: np.ndarray,
    slots: np.ndarray,
    roots: np.ndarray,
    queries: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, match) pairs within ``radius`` in each query's tree, excluding exact matches."""
    children = np.argsort(slots)
    sorted_slots = slots[children].astype(np.int64)
    for start in range(0, len(queries), SEARCH_BATCH_SIZE):
        query, node = (
            array[start : start + SEARCH_BATCH_SIZE] for array in (queries, roots)
        )
        while len(node):
            distance = _distance(query, fingerprints[node])
            is_match = (distance <= radius) & (distance > 0)
            if is_match.any():
                yield query[is_match], fingerprints[node[is_match]]
            base = node * EDGES_PER_NODE
            low = np.searchsorted(sorted_slots, base + np.maximum(distance - radius, 0))
            high = np.searchsorted(
                sorted_slots, base + np.minimum(distance + radius, BITS), "right"
            )
            query = np.repeat(query, high - low)
            node = children[concat_ranges(low, high - low)]


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def _build_forest(members: pa.Table) -> pa.Table:
    members = members.sort_by([("shard", "ascending"), ("node", "ascending")])
    shards, fingerprints = columns(members, "shard", "node")
    trees = {
        "shards": shards,
        "prints": fingerprints,
        "slots": build_trees(shards, fingerprints),
    }
    group_keys = {name: members[name][:1] for name in ("bucket", "salt")}
    return pa.table(
        group_keys
        | {name: matrix_to_list_array(array[None]) for name, array in trees.items()}
    )


def _search_forest(
    shards: np.ndarray,
    fingerprints: np.ndarray,
    slots: np.ndarray,
    query_shards: np.ndarray,
    queries: np.ndarray,
    radius: int,
) -> pa.RecordBatch:
    roots = np.searchsorted(shards, query_shards).clip(max=len(shards) - 1)
    has_tree = shards[roots] == query_shards
    a = b = np.zeros(0, np.int64)
    for left, right in search(
        fingerprints, slots, roots[has_tree], queries[has_tree], radius
    ):
        a, b = spanning_forest_edges(np.append(a, left), np.append(b, right))
    return pa.record_batch({"a": a, "b": b})
