"""Approximate nearest neighbour search over zone load shapes.

A random projection tree partitions the zones into leaves of bounded size that tend to hold similar
shapes, and each leaf is searched by brute force. Trees are added until the result meets an accuracy
target, measured against an exhaustive search for a sample of probe zones.
"""

import math
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    max_by,
    min_by,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from zonewatt.errors import InaccurateSearchError
from zonewatt.functions.numbers import array_sum
from zonewatt.operators.joins import join_lookup
from zonewatt.reporting import log
from zonewatt.workspace import materialize

LEAF_SIZE = 128
TREES_PER_PASS = 6
N_PROBES = 400
# Stop once this fraction of the probes' neighbours is within this factor of the exact k-th distance.
TARGET_SHARE = 0.96
TARGET_FACTOR = 1.05
# Fail if accuracy does not improve over this many consecutive passes.
MAX_IDLE_PASSES = 3

_MAX_BRANCHES = 4
_NODE = ["tree", "node"]


def nearest_shapes(
    shapes: DataFrame, k: int = 5, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Find ``k`` neighbours per zone, as ``neighbor_rank``, ``neighbor`` and exact ``distance``.

    Raises ``InaccurateSearchError`` if accuracy plateaus below the target.
    """
    if leaf_size < 4 * _MAX_BRANCHES * (k + 1):
        raise ValueError(
            f"Leaves of {leaf_size} zones are too small to find {k} neighbours in"
        )
    shapes = materialize(shapes)
    n_zones = shapes.count()
    ground_truth = materialize(_probe_distances(shapes, k))
    nearest, accuracies = None, []
    for first_tree in count(0, TREES_PER_PASS):
        tree_ids = range(first_tree, first_tree + TREES_PER_PASS)
        candidates = _search_leaves(
            _build_projection_trees(shapes, tree_ids, n_zones / leaf_size), k
        )
        if nearest is not None:
            candidates = candidates.unionByName(nearest.drop("neighbor_rank"))
        nearest = materialize(_keep_top_k_neighbours(candidates, k))
        is_close = col("distance") <= TARGET_FACTOR * col("exact") + 1e-9
        accuracy_expr = coalesce(avg(is_close.cast("double")), lit(1.0))
        accuracies.append(
            accuracy := nearest.join(ground_truth, "zone").agg(accuracy_expr).first()[0]
        )
        log.info(
            "With %d trees %.1f%% of the probed neighbours are close",
            tree_ids.stop,
            100 * accuracy,
        )
        if accuracy >= TARGET_SHARE:
            return nearest
        if (
            len(accuracies) > MAX_IDLE_PASSES
            and accuracy <= accuracies[-1 - MAX_IDLE_PASSES]
        ):
            raise InaccurateSearchError(
                f"Only {accuracy:.1%} of the neighbours found are close"
            )


def _keep_top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    nearest = F.slice(sort_array(collect_set(struct("distance", "neighbor"))), 1, k)
    return (
        candidates.groupBy("zone")
        .agg(nearest.alias("nearest"))
        .select("zone", posexplode("nearest"))
        .select(
            "zone",
            (col("pos") + 1).alias("neighbor_rank"),
            "col.neighbor",
            "col.distance",
        )
    )


def _build_projection_trees(
    shapes: DataFrame, tree_ids: range, n_leaves: float
) -> DataFrame:
    """Assign every shape to a leaf ``node`` in each ``tree``."""
    assignments = shapes.select("*", explode(lit(list(tree_ids))).alias("tree"))
    assignments = assignments.withColumn("node", lit(0).cast("long"))
    while n_leaves > 1:
        n_branches = min(math.ceil(n_leaves), _MAX_BRANCHES)
        assignments = _split_nodes(assignments, n_branches, seed=math.ceil(n_leaves))
        n_leaves /= n_branches
    return assignments


def _split_nodes(assignments: DataFrame, n_branches: int, seed: int) -> DataFrame:
    """Split each node evenly by projecting its shapes onto the line through two of them.

    A tiny hash-based jitter breaks ties, so identical shapes are also distributed evenly.
    """
    zone_hash = xxhash64("zone", *_NODE, lit(seed))
    endpoints = assignments.groupBy(*_NODE).agg(
        min_by("shape", zone_hash).alias("tail"),
        max_by("shape", zone_hash).alias("head"),
    )
    axes = endpoints.select(
        *_NODE, zip_with("head", "tail", lambda a, b: a - b).alias("direction")
    )
    projection = (
        array_sum(zip_with("shape", "direction", lambda a, b: a * b))
        + zone_hash * 1e-26
    )
    with_axis = join_lookup(assignments, materialize(axes), _NODE)
    projected = materialize(
        with_axis.select(*assignments.columns, projection.alias("place"))
    )
    quantiles = [i / n_branches for i in range(1, n_branches)]
    thresholds = projected.groupBy(*_NODE).agg(
        percentile_approx("place", quantiles, 1_000).alias("cuts")
    )
    branch = size(F.filter("cuts", lambda threshold: threshold < col("place")))
    return (
        join_lookup(projected, materialize(thresholds), _NODE)
        .withColumn("node", col("node") * n_branches + branch)
        .select(*assignments.columns)
    )


def _search_leaves(assignments: DataFrame, k: int) -> DataFrame:
    def search_leaf(leaf: pd.DataFrame) -> pd.DataFrame:
        zones = leaf["zone"].to_numpy()
        points = np.stack(leaf["shape"])
        centred = points - points.mean(axis=0)
        distance_scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
        np.fill_diagonal(distance_scores, np.inf)
        n_neighbours = min(k, len(zones) - 1)
        query_idx = np.repeat(np.arange(len(zones)), n_neighbours)
        match_idx = np.argpartition(distance_scores, n_neighbours, axis=1)[
            :, :n_neighbours
        ].ravel()
        distances = np.linalg.norm(points[query_idx] - points[match_idx], axis=1)
        return pd.DataFrame(
            {
                "zone": zones[query_idx],
                "neighbor": zones[match_idx],
                "distance": distances,
            }
        )

    schema = "zone string, neighbor string, distance double"
    return assignments.groupBy(*_NODE).applyInPandas(search_leaf, schema)


def _probe_distances(shapes: DataFrame, k: int) -> DataFrame:
    """Scan all shapes for the ``exact`` distance from each probe zone to its k-th neighbour."""
    probes = shapes.orderBy(xxhash64("zone")).limit(N_PROBES).collect()
    zones = [probe.zone for probe in probes]
    queries = np.array([probe.shape for probe in probes])

    def search_partition(batches):
        closest = np.empty((len(zones), 0))
        for batch in batches:
            points = np.stack(batch["shape"])
            distances = np.array(
                [np.linalg.norm(points - query, axis=1) for query in queries]
            )
            closest = np.sort(np.hstack([closest, distances]), axis=1)[:, : k + 1]
        if closest.size:
            yield pd.DataFrame({"zone": zones, "closest": list(closest)})

    # Keep k + 1 distances because each probe matches itself at index 0.
    kth_distance = array_max(
        F.slice(sort_array(flatten(collect_list("closest"))), 1, k + 1)
    )
    per_partition = shapes.mapInPandas(
        search_partition, "zone string, closest array<double>"
    )
    return per_partition.groupBy("zone").agg(kth_distance.alias("exact"))
