"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-ranked of its neighbours and itself. With random
ranks this removes a constant fraction of the nodes on average, so even a long chain converges in
O(log n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from meterhouse.operators.joins import lookup_join
from meterhouse.scratch import discard, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has a neighbour with its ``component``, an arbitrary member's id.

    ``edges`` must have two non-null columns of the same type. Direction and duplicates are ignored.
    """
    graph = _simplify_graph(edges.toDF("a", "b"))
    mappings = []
    while not mappings or not graph.isEmpty():
        mappings.append(_find_min_neighbours(graph, step=len(mappings)))
        graph = _contract_graph(graph, mappings[-1])
    discard(graph)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, labels.toDF("component", "later"), ["component"], "left"
        )
        resolved = materialize(
            joined.selectExpr("node", "coalesce(later, component) AS component")
        )
        discard(mapping, labels)
        labels = resolved
    return labels


def _simplify_graph(graph: DataFrame) -> DataFrame:
    undirected = graph.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(undirected.distinct())


def _find_min_neighbours(graph: DataFrame, step: int) -> DataFrame:
    """Map each node to the lowest-ranked of its neighbours and itself.

    Step 0 ranks by value, so a star centred on its smallest node collapses in one iteration.
    """
    endpoints = explode(array("a", "b")).alias("node")
    if step == 0:
        min_node = F.min("a")
    else:
        hash_a, hash_b = (xxhash64(lit(step), endpoint) for endpoint in ("a", "b"))
        min_endpoint = when(hash_a < hash_b, col("a")).otherwise(col("b"))
        min_node = min_by(min_endpoint, least(hash_a, hash_b))
    return materialize(
        graph.select(endpoints, "a", "b")
        .groupBy("node")
        .agg(min_node.alias("component"))
    )


def _contract_graph(graph: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = graph
    for endpoint in ("a", "b"):
        relabelled = lookup_join(
            relabelled,
            mapping.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            keys_like=graph,
        )
    contracted = _simplify_graph(relabelled.select("new_a", "new_b").toDF("a", "b"))
    discard(graph)
    return contracted
