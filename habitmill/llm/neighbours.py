"""Approximate nearest neighbour search by Euclidean distance, on a graph built with NN-descent.

NN-descent (Dong, Charikar and Li, 2011) starts from random neighbours and refines them iteratively.
Each pass joins every node's neighbours with each other, since a neighbour of a neighbour is likely
to be close as well. Queries use greedy beam search: each keeps a beam of its nearest nodes and
expands to their neighbours. The required beam width depends on the data, so the search measures
its own recall and widens the beam as needed.

The graph is stored as a table and never collected. Nodes are hash-partitioned into shards of
bounded size, and edges stay within a shard, so no pass or hop shuffles vectors. Every query is sent
to every shard, and the per-shard results are ranked together. Identical vectors share one node, and
each node's reverse neighbours are capped, so neither duplicates nor hubs cause skew.

Edge cases:
    A row is excluded, both as a candidate and as a query, if its id is null or its vector is null,
    zero or contains a null or non-finite value. Duplicate rows count once. Only vectors of the same
    dimension are compared. Other columns are ignored, and empty input returns an empty result.
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from habitmill.llm import descent
from habitmill.llm.arrays import to_list_array, list_sizes, sizes_to_offsets
from habitmill.llm.batches import Batches, columns, slice_batches
from habitmill.llm.staging import required_partitions, materialize
from habitmill.llm.vectors import is_valid_vector

logger = logging.getLogger(__name__)

NARROWEST_BEAM = 32
QUERIES_PER_TASK = 16_384
QUERIES_IN_STEP = 256
# Groups are hash-partitioned. Using more tasks than groups reduces the chance that two share a task.
TASKS_PER_GROUP = 4


@dataclass(frozen=True)
class NeighbourGraph:
    """Nearest neighbour index stored as three DataFrames that can be saved and loaded as usual.

    Attributes:
        nodes: Each distinct ``vector`` with its ``node`` id and ``shard``.
        rows: Mapping from each ``id`` to its ``node``.
        links: The adjacency list (``neighbours``) of each ``node``, and whether the node is a
            search entry point (``entry``).
    """

    nodes: DataFrame
    rows: DataFrame
    links: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        beam_width: int = 320,
        min_recall: float = 0.92,
        audited_queries: int = 200,
        exclude_own_id: bool = True,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return the ``k`` nearest rows found per query as ``query_id``, ``rank``, id and ``score``.

        The score is the exact distance between the original vectors. Ranks start at 1, nearest
        first, and ties go to the smaller id. The search stops when no beam improves.

        Args:
            beam_width: Initial number of candidate nodes per query, split across shards down to
                ``NARROWEST_BEAM`` each. Wider beams improve recall but cost more.
            min_recall: Target recall on the sampled queries. The beam width doubles and the search
                repeats until it is met. If recall stops improving first, a warning reports the
                recall achieved.
            audited_queries: Maximum number of queries sampled for brute-force ground truth, which
                is only used to measure recall and is never included in the result.
            exclude_own_id: Whether to exclude the row with the same id as the query.
        """
        valid_queries = (
            _filter_valid_vectors(queries, id_col, vector_col)
            .distinct()
            .toDF("query_id", "target")
        )
        valid_queries = materialize(
            valid_queries.withColumn("query", xxhash64("query_id", "target")), "queries"
        )
        sampled_queries = valid_queries.orderBy("query").limit(audited_queries)
        ground_truth = self._true_reach(sampled_queries.collect(), k)
        graph = materialize(self.nodes.join(self.links, "node"), "linked_nodes")
        shards = materialize(
            graph.select("shard", size("vector").alias("length")).distinct(), "shards"
        )
        max_shards_per_query = (
            shards.groupBy("length").count().agg(F.max("count")).first()[0] or 1
        )

        shard_beam_width = max(
            required_partitions(beam_width, max_shards_per_query),
            min(beam_width, NARROWEST_BEAM),
            k + 1,
        )
        prev_recall = -1.0
        while True:
            beam = _search_shards(
                graph, shards, sampled_queries, shard_beam_width, k + 1
            )
            recall = _compute_recall(beam, ground_truth)
            logger.info("recall %.3f with beams of %d", recall, shard_beam_width)
            if recall >= min_recall or recall <= prev_recall:
                break
            shard_beam_width = 2 * shard_beam_width
            prev_recall = recall
        if recall < min_recall:
            warnings.warn(
                f"recall is only {recall:.3f}; build the graph with a higher degree"
            )
        if valid_queries.count() > audited_queries:
            beam = _search_shards(graph, shards, valid_queries, shard_beam_width, k + 1)

        # Only a node's k + 1 smallest ids can appear in any query's top k.
        rows = _top_n_per_group(self.rows, ["node"], ["id"], k + 1).drop("place")
        candidates = beam.join(materialize(rows, "first_ids"), "node").join(
            valid_queries.drop("target"), "query"
        )
        candidates = (
            candidates.filter("id != query_id") if exclude_own_id else candidates
        )
        top_k = _top_n_per_group(candidates, ["query"], ["apart", "id"], k)
        return top_k.select("query_id", "place", "id", "apart").toDF(
            "query_id", "rank", id_col, "score"
        )

    def _true_reach(self, sampled_queries: list[Row], k: int) -> DataFrame:
        """Brute-force each query's k-NN radius and neighbour count, excluding identical vectors."""
        query_vectors = {
            row.query: np.array(row.target, np.float64) for row in sampled_queries
        }

        def compute_partition_top_k(batches: Batches) -> Iterator[pa.RecordBatch]:
            top_k_distances = dict.fromkeys(query_vectors, np.zeros(0))
            for _, vectors in _group_by_dimension(slice_batches(batches, "vector")):
                for query_key, query_vector in query_vectors.items():
                    if len(query_vector) == vectors.shape[1]:
                        distances = np.linalg.norm(vectors - query_vector, axis=1)
                        top_k_distances[query_key] = np.sort(
                            np.append(
                                top_k_distances[query_key], distances[distances > 0]
                            )
                        )[:k]
            for query_key, distances in top_k_distances.items():
                yield pa.record_batch(
                    {"query": np.full(len(distances), query_key), "apart": distances}
                )

        candidates = self.nodes.mapInArrow(
            compute_partition_top_k, "query long, apart double"
        )
        agg_exprs = F.max("apart").alias("reach"), F.count("*").alias("wanted")
        return materialize(
            _top_n_per_group(candidates, ["query"], ["apart"], k)
            .groupBy("query")
            .agg(*agg_exprs),
            "truth",
        )


def build_graph(
    vectors: DataFrame,
    degree: int = 20,
    max_passes: int = 12,
    convergence_threshold: float = 0.1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_nodes: int = 8192,
) -> NeighbourGraph:
    """Index every row of ``vectors`` that has a non-null id and a finite, non-zero vector.

    Args:
        degree: Number of nearest neighbours kept per node.
        max_passes: Maximum number of NN-descent passes.
        convergence_threshold: Stop once a pass replaces at most this fraction of the edges.
        shard_nodes: Approximate maximum number of nodes per shard, and therefore per task.
    """
    rows = _filter_valid_vectors(vectors, id_col, vector_col).withColumn(
        "node", xxhash64("vector")
    )
    nodes = materialize(rows.select("node", "vector").distinct(), "nodes")
    nodes_with_length = nodes.withColumn("length", size("vector"))
    shard_counts = nodes_with_length.groupBy("length").agg(
        ceil(F.count("*") / shard_nodes).alias("shards")
    )
    shard_counts = materialize(shard_counts, "lengths")
    shard_key = xxhash64("length", pmod("node", "shards")).alias("shard")
    sharded_df = nodes_with_length.join(broadcast(shard_counts), "length").select(
        "node", "vector", shard_key
    )

    def build_shard_graph(shard_table: pa.Table) -> pa.Table:
        shard_table = shard_table.sort_by("node")
        node_ids = shard_table["node"].to_numpy()
        matrix = _to_matrix(shard_table["vector"])
        adjacency, is_entry = descent.nn_descent(
            matrix, degree, max_passes, convergence_threshold
        )
        has_edge = adjacency != descent.NO_NODE
        neighbours = to_list_array(
            node_ids[adjacency[has_edge]], sizes_to_offsets(has_edge.sum(axis=1))
        )
        return pa.table({"node": node_ids, "neighbours": neighbours, "entry": is_entry})

    num_partitions = TASKS_PER_GROUP * (
        shard_counts.agg(F.sum("shards")).first()[0] or 1
    )
    shards = sharded_df.repartition(num_partitions, "shard").groupBy("shard")
    links = shards.applyInArrow(
        build_shard_graph, "node long, neighbours array<long>, entry boolean"
    )
    return NeighbourGraph(
        sharded_df, rows.select("node", "id").distinct(), materialize(links, "links")
    )


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    rows = vectors.select(col(id_col).cast("long"), vector_col).toDF("id", "vector")
    return rows.filter(col("id").isNotNull() & is_valid_vector("vector"))


def _top_n_per_group(
    rows: DataFrame, keys: list[str], order_by: list[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per group, with their rank in ``place``.

    Spark applies the per-group limit before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(keys).orderBy(order_by))
    return rows.withColumn("place", rank).filter(col("place") <= count)


def _compute_recall(beam: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of the sampled queries' true neighbours in their beams, allowing ties."""
    hit_count = count_if(
        (col("apart") > 0) & (col("apart") <= col("reach") * (1 + 1e-9))
    )
    hits_per_query = (
        beam.join(ground_truth, "query")
        .groupBy("query", "wanted")
        .agg(hit_count.alias("found"))
    )
    return hits_per_query.selectExpr(
        "coalesce(sum(least(found, wanted)) / sum(wanted), 1)"
    ).first()[0]


def _search_shards(
    graph: DataFrame, shards: DataFrame, asked: DataFrame, beam_width: int, k: int
) -> DataFrame:
    """Return the ``k`` nearest nodes found per shard for each query in ``asked``, including ties."""

    def search_shard(shard_table: pa.Table, shard_queries: pa.Table) -> pa.Table:
        output_schema = pa.schema(
            {"query": pa.int64(), "node": pa.int64(), "apart": pa.float64()}
        )
        return pa.Table.from_batches(
            _beam_search_shard(
                shard_table.sort_by("node"), shard_queries, beam_width, k
            ),
            output_schema,
        )

    num_blocks = required_partitions(asked.count(), QUERIES_PER_TASK)
    keys = ["shard", "block"]
    num_partitions = TASKS_PER_GROUP * num_blocks * max(shards.count(), 1)
    replicated_nodes = graph.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    routed_queries = asked.join(
        broadcast(shards), size("target") == col("length")
    ).select(
        "shard",
        pmod("query", lit(num_blocks)).cast("int").alias("block"),
        "query",
        "target",
        xxhash64(col("target").cast(graph.schema["vector"].dataType)).alias("own"),
    )
    left, right = (
        df.repartition(num_partitions, *keys).groupBy(*keys)
        for df in (replicated_nodes, routed_queries)
    )
    candidates = left.cogroup(right).applyInArrow(
        search_shard, "query long, node long, apart double"
    )
    return materialize(candidates, "beam")


def _beam_search_shard(
    shard_table: pa.Table, shard_queries: pa.Table, beam_width: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Run beam search from the shard's nearest entry points and the query's own node, if present."""
    (node_ids, is_entry), vectors = columns(shard_table, "node", "entry"), _to_matrix(
        shard_table["vector"]
    )
    neighbours = shard_table["neighbours"].combine_chunks()
    degrees = list_sizes(neighbours)
    adjacency = np.full((len(node_ids), degrees.max()), descent.NO_NODE)
    adjacency[np.arange(degrees.max()) < degrees[:, None]] = node_ids.searchsorted(
        neighbours.flatten()
    )

    for start in range(0, len(shard_queries), QUERIES_IN_STEP):
        batch = shard_queries.slice(start, QUERIES_IN_STEP)
        (query_keys, query_node_ids), query_vectors = columns(
            batch, "query", "own"
        ), _to_matrix(batch["target"])
        entry_points = descent.find_nearest_entry_points(
            vectors, np.flatnonzero(is_entry), query_vectors
        )
        exact_match_idx = np.where(
            np.isin(query_node_ids, node_ids),
            node_ids.searchsorted(query_node_ids),
            descent.NO_NODE,
        )
        beam, distances = descent.beam_search(
            vectors,
            adjacency,
            np.column_stack([entry_points, exact_match_idx]),
            query_vectors,
            beam_width,
        )
        query_idx, beam_idx = np.nonzero(
            (beam != descent.NO_NODE) & ~(distances > distances[:, k - 1, None])
        )
        yield pa.record_batch(
            {
                "query": query_keys[query_idx],
                "node": node_ids[beam[query_idx, beam_idx]],
                "apart": distances[query_idx, beam_idx],
            }
        )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of the same dimension to a float64 matrix."""
    values = vectors.combine_chunks().flatten().to_numpy()
    return values.reshape(len(vectors), -1).astype(np.float64)


def _group_by_dimension(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group each batch by vector dimension, yielding each group's rows and vector matrix."""
    for batch in batches:
        lengths = list_sizes(batch["vector"])
        for length in np.unique(lengths):
            rows = batch.filter(lengths == length)
            yield rows, rows["vector"].flatten().to_numpy().reshape(-1, length).astype(
                np.float64
            )
