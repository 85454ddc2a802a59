"""Connected components by iterative graph contraction.

In each iteration, every node picks a leader: the node with the smallest hash among itself and its
neighbours. Edges are remapped to the leaders and self-loops are dropped. Reseeding the hash in each
iteration shrinks any graph, including long chains, by a constant fraction in expectation, so the
number of iterations is logarithmic and the total work is linear. See Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020.

Hashing alone would only halve a hub's degree in each iteration. In every other iteration, a leaf
therefore picks its only neighbour regardless of hash, which contracts a star of any size at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from habitmill.runtime import materialise


def connected_components(
    edges: DataFrame,
    choose_leaders: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """Return ``node`` and ``component`` for every node in ``edges`` (columns ``a`` and ``b``).

    Each component is identified by one of its nodes. Every iteration is materialised to the shared
    folder, so losing an executor costs at most that iteration, and adaptive query execution (AQE)
    can split joins that are skewed by high-degree nodes.

    Args:
        choose_leaders: Optional leader selection strategy. Takes the remaining edges and the
            iteration number, and returns one row per ``node`` with a ``leader`` from its component.
    """
    choose_leaders = choose_leaders or _choose_leaders
    remaining_edges = materialise(edges.select("a", "b"), "edges")
    levels = []
    while True:
        leaders = materialise(choose_leaders(remaining_edges, len(levels)), "leaders")
        levels.append(leaders)
        remaining_edges = materialise(
            _contract_edges(remaining_edges, leaders), "edges"
        )
        if remaining_edges.isEmpty():
            break

    # Propagate component IDs back from the last (smallest) level, so each level is joined once.
    components = levels.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(levels):
        leader_components = components.withColumnRenamed("node", "leader")
        components = leaders.join(leader_components, "leader", "left").select(
            "node", coalesce("component", "leader").alias("component")
        )
    return materialise(components, "components")


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def priority_sql(node_col: str) -> str:
        return f"named_struct('draw', xxhash64({iteration}, {node_col}), 'node', {node_col})"

    best_neighbour = f"min({priority_sql('neighbour')})"
    leader_sql = f"least({best_neighbour}, {priority_sql('node')})"
    if iteration % 2:
        leader_sql = f"if(count(*) = 1, {best_neighbour}, {leader_sql})"
    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(expr(f"{leader_sql}.node AS leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "a_leader"), "a")
        .join(leaders.toDF("b", "b_leader"), "b")
        .filter("a_leader != b_leader")
        .selectExpr(
            "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
        )
        .distinct()
    )
