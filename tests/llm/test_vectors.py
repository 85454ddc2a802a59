"""Tests exact cover tree search and approximate nearest neighbour search against brute force."""

import logging

import numpy as np
import pyarrow.parquet as pq
import pytest

from habitmill.llm import cover_trees, neighbours, queries
from habitmill.llm.embedding_dedup import find_near_duplicate_vectors
from habitmill.llm.neighbours import build_graph
from tests.llm.corpus import (
    EDGE_CASE_VECTORS,
    to_sorted_tuples,
    table,
    add_colliding_columns,
)
from tests.support import get_data_folder

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def make_clustered_vectors(rng, count, dimensions):
    """Generate vector clusters ranging from near-duplicates to widely dispersed points."""
    centres = rng.normal(size=(12, dimensions))
    cluster_ids = rng.integers(12, size=count)
    noise_scale = np.geomspace(1e-5, 2, 12)[cluster_ids, None]
    return (
        centres[cluster_ids] + noise_scale * rng.normal(size=(count, dimensions))
    ).astype(np.float32)


def normalize_vectors(vectors):
    vectors = np.asarray(vectors, np.float64)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def build_cover_tree(vectors):
    order, levels = cover_trees.build_tree_layout(normalize_vectors(vectors))
    return cover_trees.CoverTree(normalize_vectors(vectors)[order], levels)


def compute_reference_groups(rows, threshold):
    def normalize_if_valid(vector):
        is_valid = (
            vector and None not in vector and np.isfinite(vector).all() and any(vector)
        )
        return normalize_vectors(np.float32(vector)) if is_valid else None

    points = [
        None if label is None else normalize_if_valid(vector)
        for _, vector, label in rows
    ]
    adjacency = np.eye(len(rows), dtype=bool)
    for i, j in zip(*np.triu_indices(len(rows), 1)):
        a, b = points[i], points[j]
        if (
            a is not None
            and b is not None
            and rows[i][2] == rows[j][2]
            and len(a) == len(b)
        ):
            adjacency[i, j] = adjacency[j, i] = a @ b >= threshold
    reachable = adjacency
    for _ in range(10):
        reachable = reachable.astype(np.float32) @ reachable > 0
    for (vec_id, *_), neighbour_mask, group_mask in zip(rows, adjacency, reachable):
        ids = (rows[j][0] for j in np.flatnonzero(group_mask))
        min_id = min(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        yield vec_id, int(neighbour_mask.sum()) - 1, min_id, vec_id == min_id


def test_cover_tree_levels_are_nested_with_halving_radii():
    tree = build_cover_tree(make_clustered_vectors(np.random.default_rng(1), 400, 3))
    for depth in range(cover_trees.MAX_LEVEL):
        assert tree.level(depth).radius.max() <= 2 / 2**depth + 1e-9
        assert set(tree.level(depth).edges) <= set(tree.level(depth + 1).edges)


@pytest.mark.parametrize("dimensions", [2, 5, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.93, 0.999999])
def test_traversal_matches_each_similar_pair_exactly_once(dimensions, threshold):
    vectors = make_clustered_vectors(np.random.default_rng(dimensions), 900, dimensions)
    left = build_cover_tree(vectors[:500])
    right = build_cover_tree(vectors[500:])
    for other in (left, right):
        match_counts = np.zeros((len(left.points), len(other.points)), int)
        for match in cover_trees.matches(left, other, threshold):
            for a, b, c, d in zip(*match):
                match_counts[a:b, c:d] += 1
        assert (match_counts == (left.points @ other.points.T >= threshold)).all()


@pytest.mark.parametrize("cell_points", [2048, 40])
def test_near_duplicate_groups_match_brute_force(spark, cell_points):
    rng = np.random.default_rng(2)
    arc = [[np.cos(angle), np.sin(angle), 0.0] for angle in np.arange(0, 3, 0.3)]
    scaled = [[2.0**power, 0.0, 0.0, 0.0] for power in range(-30, 30)]
    vectors = [
        *make_clustered_vectors(rng, 250, 4).tolist(),
        *[[1.0, 2.0, 3.0, 4.0]] * 120,
        *EDGE_CASE_VECTORS,
    ]
    labelled = [(vector, rng.choice([0, 0, 0, 1, None])) for vector in vectors]
    labelled += [(vector, 0) for vector in arc + scaled + EDGE_CASE_VECTORS]
    rows = [(int(n), *row) for n, row in zip(rng.permutation(len(labelled)), labelled)]
    rows += [rows[0], (None, arc[0], 0), (None, [1.0], 0), (rows[1][0], [0.0, 1.0], 0)]
    vectors = add_colliding_columns(table(spark, rows, VECTOR_SCHEMA), "vector", "kept")
    actual = find_near_duplicate_vectors(vectors, 0.93, cell_points)
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(
        compute_reference_groups(rows, 0.93)
    )


def test_dedup_query_matches_brute_force(spark):
    folder = get_data_folder("sf0.001")
    embeddings = pq.read_table(f"{folder}/embeddings.parquet")
    rows = [tuple(row.values()) for row in embeddings.to_pylist()]
    assert to_sorted_tuples(
        queries.embedding_groups(spark, folder).collect()
    ) == to_sorted_tuples(compute_reference_groups(rows, 0.93))


def test_beam_widens_to_meet_recall_for_indexed_and_unseen_queries(spark, caplog):
    path = f"{get_data_folder('sf0.1')}/embeddings.parquet"
    embeddings = pq.read_table(path).sort_by("vec_id")
    ids = embeddings["vec_id"].to_numpy()
    vectors = np.array(embeddings["embedding"].to_pylist())
    unseen_vectors = normalize_vectors(
        np.random.default_rng(3).normal(size=(20, 64))
    ).astype(np.float32)
    indexed_queries = dict(zip(ids[::100].tolist(), vectors[::100].tolist()))
    unseen_queries = dict(zip(range(-20, 0), unseen_vectors.tolist()))
    queries_df = table(
        spark,
        (indexed_queries | unseen_queries).items(),
        "vec_id long, embedding array<float>",
    )
    graph = build_graph(spark.read.parquet(path))
    with caplog.at_level(logging.INFO, "habitmill"):
        results = (
            graph.search(queries_df, beam_width=24, min_recall=0.98)
            .toPandas()
            .sort_values("rank")
        )
    logged_recalls = [
        record.args[0] for record in caplog.records if "recall" in record.msg
    ]
    assert logged_recalls[0] < 0.98 <= logged_recalls[-1]

    recalls = []
    for query_set in (indexed_queries, unseen_queries):
        hits = 0
        for query_id, vector in query_set.items():
            distances = np.where(
                ids == query_id, np.inf, np.linalg.norm(vectors - vector, axis=1)
            )
            top_k = results[results.query_id == query_id]
            assert top_k["rank"].tolist() == list(range(1, 11))
            assert top_k.score.is_monotonic_increasing
            np.testing.assert_allclose(
                top_k.score, distances[np.searchsorted(ids, top_k.vec_id)]
            )
            hits += len(set(top_k.vec_id) & set(ids[np.argsort(distances)[:10]]))
        recalls.append(hits / (10 * len(query_set)))
    assert min(recalls) >= 0.95 and np.mean(recalls) == pytest.approx(
        logged_recalls[-1]
    )


def test_sharded_search_with_batched_queries_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 16)
    rng = np.random.default_rng(4)
    centres = np.repeat(rng.normal(size=(30, 16)), 100, axis=0)
    points = (
        (centres + 1e-3 * rng.normal(size=centres.shape))
        .astype(np.float32)
        .astype(float)
    )
    vectors = table(
        spark, enumerate(points.tolist()), "vec_id long, embedding array<float>"
    )
    graph = build_graph(vectors, shard_nodes=1000)
    shard_sizes = [
        row["count"] for row in graph.nodes.groupBy("shard").count().collect()
    ]
    assert sum(shard_sizes) == graph.links.count() == 3000 and max(shard_sizes) < 1100

    actual = graph.search(
        vectors.where("vec_id % 50 = 0"), beam_width=16, audited_queries=5
    )
    expected = [
        (query_id, rank, int(neighbour_id))
        for query_id in range(0, 3000, 50)
        for rank, neighbour_id in enumerate(
            np.linalg.norm(points - points[query_id], axis=1).argsort()[:11]
        )
        if rank
    ]
    assert to_sorted_tuples(actual.drop("score").collect()) == to_sorted_tuples(
        expected
    )


def test_long_traversal_does_not_launch_spark_job_per_hop(spark):
    collinear_rows = [(n, [n + 1.0, 1.0]) for n in range(3000)]
    vectors = table(spark, collinear_rows, "vec_id long, embedding array<float>")
    spark.sparkContext.setJobGroup("long walk", "searches points on a line")
    try:
        actual = build_graph(vectors).search(vectors.where("vec_id = 0")).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (0, n, n, float(n)) for n in range(1, 11)
    )
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("long walk")) < 60


def test_nearest_neighbours_handles_edge_case_rows(spark, tmp_path):
    rows = [(n, [1.0, 0.0, 0.0, 0.0]) for n in range(150)]
    rows += [
        (200, [3.0, 0.0]),
        (200, [3.0, 0.0]),
        (202, [3.0, 4.0]),
        (201, [3.0, -4.0]),
    ]
    rows += [
        (300, [7.0]),
        (None, [3.0, 0.1]),
        *zip(range(400, 1000, 100), EDGE_CASE_VECTORS),
    ]
    vectors = add_colliding_columns(
        table(spark, rows, "vec_id long, embedding array<float>"), "vector"
    )
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [(0, n, n, 0.0) for n in range(1, 11)] + [
        (100, n + 1, n, 0.0) for n in range(10)
    ]
    expected += [(200, 1, 201, 4.0), (200, 2, 202, 4.0)]
    assert to_sorted_tuples(
        queries.nearest_neighbours(spark, str(tmp_path)).collect()
    ) == to_sorted_tuples(expected)


def test_empty_table_returns_no_groups_or_neighbours(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert find_near_duplicate_vectors(empty_df).collect() == []
    assert build_graph(empty_df).search(empty_df).collect() == []
