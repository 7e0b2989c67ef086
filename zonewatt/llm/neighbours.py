"""Approximate nearest neighbours by collision counting (Huang et al., "Query-aware LSH", 2015).

Each shard is indexed with one sorted array per random projection. A search centres a window on the
query's projection in each array, then widens all windows incrementally instead of rehashing.
Vectors that reach the collision threshold are verified by exact cosine similarity. The search stops
once it has enough neighbours within the current search radius.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from zonewatt.llm.tasks import ship_package_to_workers
from zonewatt.llm.vectors import as_matrix, clean_embeddings
from zonewatt.session import get_shuffle_partitions
from zonewatt.workspace import materialize

# Radii are Euclidean distances between unit vectors, so the maximum is 2.
_FIRST_RADIUS = 0.125
_RADIUS_GROWTH = math.sqrt(2)
# Half-width of the window around the query, as a multiple of the search radius.
_WINDOW_REACH = 1.2
# Binomial standard deviations by which the threshold is below the expected collisions at the radius.
_THRESHOLD_SLACK = 1.2

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class CollisionIndex:
    """An LSH index of sorted random projections for one shard of vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: pa.Array, n_projections: int, seed: int
    ):
        self._ids = ids
        self._matrix, self._lengths = as_matrix(vectors)
        dimension = self._matrix.shape[1]
        self._directions = _directions(dimension, n_projections, seed)
        # Offset the concatenated arrays into disjoint ranges so one binary search covers them all.
        self._offsets = np.arange(n_projections) * 4 * math.sqrt(dimension)
        self._firsts = np.arange(n_projections) * len(ids)
        projections = (
            self._directions @ self._matrix.T / self._lengths + self._offsets[:, None]
        )
        order = projections.argsort(axis=1)
        self._places = np.take_along_axis(projections, order, axis=1).ravel()
        self._rows = order.astype(np.min_scalar_type(-len(ids))).ravel()

        collision_prob = math.erf(_WINDOW_REACH / math.sqrt(2))
        stddev = math.sqrt(n_projections * collision_prob * (1 - collision_prob))
        self._threshold = max(
            round(n_projections * collision_prob - _THRESHOLD_SLACK * stddev), 1
        )

    def search(
        self, query_id: int, query: np.ndarray, query_norm: float, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the approximate top-``k`` ids, their cosine scores and the verified row count."""
        centres = self._directions @ query / query_norm + self._offsets
        lows = highs = self._locate(centres)
        collisions = np.zeros(len(self._ids), dtype=np.int64)
        is_pending = self._ids != query_id
        best_ids = np.empty(0, dtype=np.int64)
        best_scores = np.empty(0)
        radius, n_verified = _FIRST_RADIUS, 0
        while is_pending.any():
            half_width = _WINDOW_REACH * radius
            new_lows = self._locate(centres - half_width)
            new_highs = self._locate(centres + half_width)
            new_ranges = zip(
                np.r_[new_lows, highs].tolist(), np.r_[lows, new_highs].tolist()
            )
            new_rows = np.concatenate(
                [self._rows[start:stop] for start, stop in new_ranges]
            )
            collisions += np.bincount(new_rows, minlength=len(collisions))
            lows, highs = new_lows, new_highs

            candidates = np.flatnonzero(is_pending & (collisions >= self._threshold))
            is_pending[candidates] = False
            n_verified += len(candidates)
            cosines = (self._matrix[candidates] * query).sum(axis=1) / (
                self._lengths[candidates] * query_norm
            )
            ids = np.r_[best_ids, self._ids[candidates]]
            scores = np.r_[best_scores, cosines]
            top_k = np.lexsort((ids, -scores))[:k]
            best_ids, best_scores = ids[top_k], scores[top_k]

            kth_distance = (
                math.sqrt(max(2 - 2 * best_scores[-1], 0))
                if len(top_k) == k
                else math.inf
            )
            if kth_distance <= radius:
                break
            radius = min(radius * _RADIUS_GROWTH, kth_distance)
        return best_ids, best_scores, n_verified

    def _locate(self, values: np.ndarray) -> np.ndarray:
        return self._places.searchsorted(values).clip(
            self._firsts, self._firsts + len(self._ids)
        )


def _directions(dimension: int, count: int, seed: int) -> np.ndarray:
    """Sample projection directions in orthogonal sets to reduce collision count variance."""
    rng = np.random.default_rng(seed)
    shape = (dimension, min(dimension, count))
    bases = [
        np.linalg.qr(rng.normal(size=shape)).Q.T for _ in range(-(-count // dimension))
    ]
    return np.vstack(bases)[:count] * math.sqrt(dimension)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    n_projections: int = 64,
    shard_rows: int = 16_384,
    block_queries: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Find each query's approximate top-``k`` vectors by cosine similarity, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. All vectors are
    indexed in shards of about ``shard_rows``, and each block of about ``block_queries`` queries
    is run against every shard. Sharding is by id hash, so duplicate vectors spread across shards.

    The result has ``query_id``, a one-based ``rank``, ``vec_id`` and the exact cosine similarity as
    ``score``. Ties go to the smaller id, and a query with fewer than ``k`` candidates returns them
    all. Inputs are filtered by :func:`clean_embeddings`, and only vectors of the same dimension are
    compared. If either input is empty, so is the result.
    """
    if min(k, n_projections, shard_rows, block_queries) < 1:
        raise ValueError(
            "The numbers of neighbours, projections and rows must be positive"
        )
    ship_package_to_workers(vectors.sparkSession)
    vectors = materialize(clean_embeddings(vectors))
    queries = materialize(clean_embeddings(queries))
    n_shards = max(-(-vectors.count() // shard_rows), 1)
    n_blocks = max(-(-queries.count() // block_queries), 1)

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        replica_id = explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
        return df.select(
            "*",
            lit(bucket_col == "block").alias("is_query"),
            size("embedding").alias("dimension"),
            pmod(xxhash64("vec_id"), lit(n_buckets)).alias(bucket_col),
            replica_id.alias(replica_col),
        )

    def search(group: pa.Table) -> pa.Table:
        is_query = group["is_query"].to_numpy()
        shard = group.filter(~is_query)
        block = group.filter(is_query)
        if not (len(shard) and len(block)):
            return _RESULT_SCHEMA.empty_table()
        index = CollisionIndex(
            shard["vec_id"].to_numpy(), shard["embedding"], n_projections, seed
        )
        query_ids = block["vec_id"].to_numpy()
        query_args = zip(query_ids, *as_matrix(block["embedding"]))
        ids, scores, _ = zip(*(index.search(*query, k) for query in query_args))
        result_query_ids = np.repeat(
            query_ids, [len(neighbour_ids) for neighbour_ids in ids]
        )
        return pa.table(
            [result_query_ids, np.concatenate(ids), np.concatenate(scores)],
            schema=_RESULT_SCHEMA,
        )

    group_keys = ("shard", "block", "dimension")
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        bucket_and_replicate(vectors, "shard", n_shards, "block", n_blocks)
        .unionByName(
            bucket_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        )
        .repartition(get_shuffle_partitions(vectors.sparkSession), *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )
