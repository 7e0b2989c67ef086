"""Connected components, computed within a task on arrays and across tasks on DataFrames."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from zonewatt.workspace import materialize


class LocalUnionFind:
    """A vectorized union-find over a task's rows that processes edges in batches.

    A task emits one edge per row, to the smallest id in its component, however many pairs it finds.
    """

    def __init__(self, size: int):
        self._roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of rows ``left[i]`` and ``right[i]`` for every ``i``."""
        while (is_disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[is_disjoint]]
            right = self._roots[right[is_disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def smallest(self, ids: np.ndarray) -> np.ndarray:
        """Return the minimum of ``ids`` within each row's component."""
        min_ids = ids.copy()
        np.minimum.at(min_ids, self._roots, ids)
        return min_ids[self._roots]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes are omitted. Each iteration makes every node's smallest neighbour its parent and then
    moves all edges up one level, which halves long paths (Liu and Tarjan, "Simple concurrent
    labeling algorithms for connected components", 2019). The edge count never grows, and a
    high-degree node is only a key in partial aggregations and in skewed joins that Spark can split.
    """
    edges = materialize(_orient_edges(edges).distinct())
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("lowest")))
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        is_tree_edge = col("root") == col("lowest")
        updated_edges = materialize(
            edges_with_parents.select(
                when(is_tree_edge, col("node")).otherwise(col("lowest")).alias("node"),
                coalesce("above", "root").alias("root"),
                (is_tree_edge & col("above").isNull()).alias("is_settled"),
            )
        )
        edges = _orient_edges(updated_edges.drop("is_settled"))
        if updated_edges.filter(~col("is_settled")).isEmpty():
            return parents.toDF("node", "root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    src, dst = edges.columns
    return edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
