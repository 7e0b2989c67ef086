"""Connected components of a graph represented as an edge list DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from zonewatt.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with a ``component``, the ID of one member.

    Each iteration merges every node into the member of its neighbourhood with the lowest hash.
    This shrinks the graph by a constant fraction, so even a long chain converges in few iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(edges.select("a", "b").distinct())
    labels = edges.toDF("node", "component").filter(lit(False))
    merge_history = []
    while not edges.isEmpty():
        merge_history.append(
            materialize(_choose_merge_targets(edges, seed=len(merge_history)))
        )
        edges = materialize(_contract_edges(edges, merge_history[-1]))

    for merge_targets in reversed(merge_history):
        target_labels = labels.select(col("node").alias("target"), "component")
        labels = merge_targets.join(target_labels, "target", "left").select(
            "node", coalesce("component", "target").alias("component")
        )
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str):
        return xxhash64(lit(seed), node_col)

    min_hash_node = when(hash_node("a") <= hash_node("b"), col("a")).otherwise(col("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_hash_node.alias("target")
        )
        .groupBy("node")
        .agg(min_by("target", hash_node("target")).alias("target"))
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    return (
        edges.join(merge_targets.toDF("a", "new_a"), "a")
        .join(merge_targets.toDF("b", "new_b"), "b")
        .filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
