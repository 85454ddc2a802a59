"""Exact clustering of near-duplicate embeddings using dual-tree traversal of cover trees.

Identical vectors are first deduplicated into one point. Each label's points are then recursively
partitioned around random centres until every *cell* fits in a task. At each level, candidate cell
pairs are refined with joins and pruned when their covering radii rule out a match. A cover tree is
built per cell, and each remaining cell pair is traversed once, emitting match counts and spanning
edges instead of every matching pair.

Pruning depends on the data. For uniformly distributed high-dimensional vectors, any exact method
does quadratic work per label; that work is still distributed across tasks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from habitmill.llm.arrays import matrix_to_list_array, sizes_to_offsets
from habitmill.llm.batches import Batches, columns
from habitmill.llm.cover_trees import (
    TOLERANCE,
    CoverTree,
    build_tree_layout,
    chord_distance,
    matches,
)
from habitmill.llm.graph import label_connected_components, spanning_forest_edges
from habitmill.llm.staging import materialize
from habitmill.llm.vectors import direction, euclidean_distance, is_valid_vector

MAX_CHILD_CELLS = 32
TREE_SCHEMA = "cell long, nodes array<long>, copies array<long>, points array<double>, levels array<byte>"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    cell_points: int = 2048,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Link same-label rows whose cosine similarity (double precision) is at least ``threshold``.

    Returns one row per input row with its id, ``n_links`` (the number of other rows it matches),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether its id
    equals ``component_id``).

    A row has no matches if its label is null, or if its vector is null, zero or contains a null or
    non-finite value. Vectors of different dimensions never match. Duplicate rows match each other
    and get the same result. ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input returns an empty result.

    Args:
        cell_points: Maximum number of distinct vectors per cover tree. Affects performance only.
        label_col: Column to group comparisons by. Pass ``None`` to compare all rows.
    """
    if not -1 <= threshold <= 1 or cell_points < 1:
        raise ValueError("the threshold is a cosine, and a cell needs room for a point")
    label = col(label_col) if label_col else lit(0)
    rows = vectors.select(id_col, label, vector_col).toDF("id", "class", "vector")
    is_valid = is_valid_vector("vector") & col("class").isNotNull()
    distinct_vectors = (
        rows.filter(is_valid)
        .groupBy("class", "vector")
        .agg(count("*").alias("copies"), F.min("id").alias("label"))
        .withColumn("node", monotonically_increasing_id())
    )
    distinct_vectors = materialize(distinct_vectors, "distinct_vectors")

    matches_df = materialize(
        _match_cell_pairs(
            *_partition_into_cells(distinct_vectors, threshold, cell_points), threshold
        ),
        "matches",
    )
    edges = matches_df.filter("node != leader").select("node", "leader").toDF("a", "b")
    link_counts = matches_df.groupBy("node").agg(
        (F.sum("matched") - 1).alias("n_links")
    )
    components = label_connected_components(
        distinct_vectors.join(link_counts, "node"), edges
    )
    clustered_df = rows.filter(is_valid).join(components, ["class", "vector"])
    invalid_df = rows.filter(~is_valid).selectExpr("id", "0L", "id")
    return (
        clustered_df.select("id", "n_links", "label")
        .union(invalid_df)
        .withColumn("kept", expr("id <=> label"))
        .toDF(id_col, "n_links", "component_id", "kept")
    )


def _partition_into_cells(
    distinct_vectors: DataFrame, threshold: float, cell_points: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their assigned ``cell``, and the candidate cell pairs ``(a, b)``."""
    points = distinct_vectors.select(
        *("node", "copies", direction("vector").alias("point")),
        xxhash64("class", size("vector")).alias("cell"),
        lit(None).cast("struct<apart: double, draw: long, node: long>").alias("centre"),
    )
    pairs = points.selectExpr("cell AS a", "cell AS b").distinct()
    cells = materialize(points.groupBy("cell").count(), "cells")
    while not (oversized_cells := cells.filter(col("count") > cell_points)).isEmpty():
        points = materialize(
            _split_oversized_cells(points, oversized_cells, cell_points), "points"
        )
        cells = points.groupBy("cell", "parent", col("centre.node").alias("node")).agg(
            count("*").alias("count"), F.max("centre.apart").alias("radius")
        )
        cells = materialize(
            cells.join(points.select("node", "point"), "node", "left"), "cells"
        )
        pairs = materialize(_refine_cell_pairs(pairs, cells, threshold), "cell_pairs")
    return points, pairs


def _split_oversized_cells(
    points: DataFrame, oversized_cells: DataFrame, cell_points: int
) -> DataFrame:
    """Sample centres from each oversized cell and reassign its points to the nearest centre."""
    sample_rank = row_number().over(
        Window.partitionBy("cell").orderBy(xxhash64("cell", "node"))
    )
    centres = (
        points.select("cell", "node", "point", sample_rank.alias("draw"))
        .filter(col("draw") <= MAX_CHILD_CELLS)
        .join(oversized_cells.select("cell", "count"), "cell")
        .filter(col("draw") <= ceil(2 * col("count") / cell_points))
        .groupBy("cell")
        .agg(collect_list(struct("node", "point")).alias("centres"))
    )
    # Break ties by hash, which also splits vectors that differ only in magnitude.
    candidate_centres = transform(
        "centres",
        lambda centre: struct(
            euclidean_distance("point", centre["point"]).alias("apart"),
            xxhash64("cell", "node", centre["node"]).alias("draw"),
            centre["node"].alias("node"),
        ),
    )
    child_cell = when(col("centres").isNotNull(), xxhash64("cell", "centre.node"))
    return (
        points.join(materialize(centres, "centres"), "cell", "left")
        .withColumn("centre", coalesce(array_min(candidate_centres), "centre"))
        .withColumns({"parent": col("cell"), "cell": coalesce(child_cell, "cell")})
        .drop("centres")
    )


def _refine_cell_pairs(
    pairs: DataFrame, cells: DataFrame, threshold: float
) -> DataFrame:
    """Expand cell pairs into child cell pairs, pruning those too far apart to contain a match."""
    children = cells.select("parent", struct("cell", "point", "radius"))
    min_distance = euclidean_distance("ours.point", "theirs.point") - expr(
        "ours.radius + theirs.radius"
    )
    return (
        pairs.join(children.toDF("a", "ours"), "a")
        .join(children.toDF("b", "theirs"), "b")
        .filter("a != b OR ours.cell <= theirs.cell")
        .filter(
            expr("ours.cell = theirs.cell")
            | (min_distance <= float(chord_distance(threshold)) + TOLERANCE)
        )
        .selectExpr("ours.cell AS a", "theirs.cell AS b")
    )


def _match_cell_pairs(
    points: DataFrame, pairs: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``matched`` row count and a connected ``leader`` per cell pair and ``node``."""

    def traverse_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_tree, right_tree in zip(batch["ours"], batch["theirs"]):
                yield _count_tree_matches(left_tree, right_tree, threshold)

    cell_members = points.select("cell", "node", "copies", "point")
    trees = materialize(
        cell_members.groupBy("cell").applyInArrow(_build_cover_tree, TREE_SCHEMA),
        "cover_trees",
    )
    trees = trees.select("cell", struct("*"))
    # The pairs table is small but drives all the work, so force a shuffle join to distribute it.
    return (
        pairs.join(trees.toDF("a", "ours").hint("merge"), "a")
        .join(trees.toDF("b", "theirs").hint("merge"), "b")
        .mapInArrow(traverse_pairs, "node long, matched long, leader long")
    )


def _build_cover_tree(cell: pa.Table) -> pa.Table:
    points = (
        cell["point"].combine_chunks().flatten().to_numpy().reshape(cell.num_rows, -1)
    )
    order, levels = build_tree_layout(points)
    nodes, copies = columns(cell.take(order), "node", "copies")
    tree = {
        "nodes": nodes,
        "copies": copies,
        "points": points[order].ravel(),
        "levels": levels,
    }
    arrays = {name: matrix_to_list_array(values[None]) for name, values in tree.items()}
    return pa.table({"cell": cell["cell"][:1]} | arrays)


class _MatchAccumulator:
    """Accumulate the matches for one tree in a dual-tree traversal.

    Matches are index ranges stored in difference arrays, so recording one takes constant time.
    """

    def __init__(self, stored: pa.StructScalar):
        self.nodes, copies, points, levels = (
            stored[name].values.to_numpy()
            for name in ("nodes", "copies", "points", "levels")
        )
        self.tree = CoverTree(points.reshape(len(self.nodes), -1), levels)
        self._rows_before = sizes_to_offsets(copies)
        self._matched, self._chained = np.zeros((2, len(self.nodes) + 1), np.int64)

    def rows_in(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return self._rows_before[stop] - self._rows_before[start]

    def note(
        self, start: np.ndarray, stop: np.ndarray, match_counts: np.ndarray
    ) -> None:
        np.add.at(self._matched, start, match_counts)
        np.subtract.at(self._matched, stop, match_counts)
        np.add.at(self._chained, start, 1)
        np.subtract.at(self._chained, stop - 1, 1)

    def matched(self) -> np.ndarray:
        return np.cumsum(self._matched)[:-1]

    def chains(self) -> tuple[np.ndarray, np.ndarray]:
        """Return edges between adjacent nodes in a matched range, connected by their shared matches."""
        source_idx = np.flatnonzero(np.cumsum(self._chained))
        return self.nodes[source_idx], self.nodes[source_idx + 1]


def _count_tree_matches(
    left_tree: pa.StructScalar, right_tree: pa.StructScalar, threshold: float
) -> pa.RecordBatch:
    left = _MatchAccumulator(left_tree)
    right = (
        left
        if left_tree["cell"] == right_tree["cell"]
        else _MatchAccumulator(right_tree)
    )
    src = dst = np.zeros(0, np.int64)
    for match in matches(left.tree, right.tree, threshold):
        left.note(*match[:2], right.rows_in(*match[2:]))
        if right is not left:
            right.note(*match[2:], left.rows_in(*match[:2]))
        start_nodes = left.nodes[match.left_start], right.nodes[match.right_start]
        src, dst = spanning_forest_edges(
            *map(np.concatenate, zip((src, dst), start_nodes))
        )

    sides = [left] if right is left else [left, right]
    src, dst = spanning_forest_edges(
        *map(np.concatenate, zip((src, dst), *(side.chains() for side in sides)))
    )
    nodes = np.concatenate([side.nodes for side in sides])
    match_counts = np.concatenate([side.matched() for side in sides])
    sort_order = np.argsort(nodes)
    leaders = nodes.copy()
    leaders[sort_order[np.searchsorted(nodes, src, sorter=sort_order)]] = dst
    result = pa.record_batch(
        {"node": nodes, "matched": match_counts, "leader": leaders}
    )
    return result.filter(match_counts > 0)
