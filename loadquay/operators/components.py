"""Connected components by iterative graph contraction.

Each iteration merges every node into the neighbour with the smallest hash, which shrinks even a
long chain by a constant factor, so the iteration count is logarithmic in the graph size. See Lacki,
Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadquay.operators.skew import balanced_join
from loadquay.scratch import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node on an edge ``(a, b)``, ignoring self-loops.

    ``component`` is one of the component's nodes. The graph is contracted until no edges remain,
    then labels are propagated back to the merged nodes, from the last iteration to the first.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.store(_normalize_edges(edges))
        leader_history = []
        while not leader_history or not edges.isEmpty():
            leaders = workspace.store(_select_leaders(edges, seed=len(leader_history)))
            leader_history.append(leaders)
            contracted = workspace.store(
                _normalize_edges(_relabel(_relabel(edges, "a", leaders), "b", leaders))
            )
            workspace.release(edges)
            edges = contracted

        labels = leader_history.pop()
        for leaders in reversed(leader_history):
            propagated = workspace.store(_relabel(leaders, "component", labels))
            workspace.release(leaders, labels)
            labels = propagated
        return workspace.result(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    rank = "struct(xxhash64({seed}, {end}) AS rank, {end} AS leader)"
    min_endpoint = (
        f"least({rank.format(seed=seed, end='a')}, {rank.format(seed=seed, end='b')})"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS offer"
    )
    return candidates.groupBy("node").agg(F.expr("min(offer).leader AS component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = balanced_join(df, labels.toDF(column, "_label"), [column])
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
