"""Connected components by randomised contraction.

Each node is merged into the lowest-ranked node among itself and its neighbours, under a pseudo-random
ordering. On average this shrinks every component by a constant factor per iteration regardless of
topology, so a chain of a million nodes needs a few dozen iterations and the total work is linear in
the number of edges. See
Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.joins import join_summary
from fleetpulse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of the undirected edge list ``(a, b)``.

    Returns ``(node, component)`` for every node with an edge to another node. The component label
    is the ID of one of its nodes.
    """
    merge_history = []
    while True:
        canonical_edges = (
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges = materialize(canonical_edges)
        if merge_history and edges.isEmpty():
            break
        merge_targets = _choose_merge_targets(edges, seed=len(merge_history))
        merge_history.append(merge_targets)
        for endpoint in ("a", "b"):
            edges = (
                join_summary(
                    edges,
                    merge_targets.withColumnRenamed("node", endpoint),
                    endpoint,
                    "inner",
                )
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
    labels = merge_history.pop()
    for merge_targets in reversed(merge_history):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = join_summary(merge_targets, final_labels, "component").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    endpoints = (
        F.struct(F.xxhash64(F.lit(seed), name).alias("rank"), F.col(name).alias("node"))
        for name in "ab"
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("first"),
        )
        .groupBy("node")
        .agg(F.min("first")["node"].alias("component"))
    )
