"""Detect near-duplicate embeddings by comparing vectors within spherical k-means cells.

Exact duplicates are merged first. Each remaining vector is assigned to several of its nearest
cells, so pairs that straddle a cell boundary are still compared. Comparisons use blocked matrix
multiplication, and each task emits link counts and one edge per vector rather than every pair.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    size,
    struct,
    xxhash64,
)

from zonewatt.llm.groups import LocalUnionFind, connected_components
from zonewatt.llm.rows import sample_per_label
from zonewatt.llm.tasks import ship_package_to_workers
from zonewatt.llm.tiles import TileBatch, map_tiles
from zonewatt.llm.vectors import as_matrix, clean_embeddings
from zonewatt.workspace import materialize

_PRODUCTS_PER_BATCH = 1 << 19
_SAMPLE_PER_CELL = 24
_KMEANS_ITERATIONS = 8


def group_similar_embeddings(
    df: DataFrame,
    threshold: float = 0.9,
    n_probes: int = 5,
    max_sample_size: int = 200_000,
    block_rows: int = 8_192,
) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Similarity is computed in double precision, and pairs below the threshold are never linked. A
    qualifying pair is found if the vectors share one of their ``n_probes`` nearest cells. For n
    vectors, about 2 * sqrt(n) cells are fitted on a sample of at most ``max_sample_size``. A cell
    with more than ``block_rows`` members is split across tasks and still compared exhaustively.

    Returns one row per id: ``vec_id``, ``n_links`` (the number of other ids linked directly),
    ``component_id`` (the smallest reachable id) and ``kept`` (true for that smallest id). Vectors
    rejected by :func:`clean_embeddings` have no links and are kept, and vectors of different
    dimensions are never linked. Other columns are ignored. Empty input yields an empty result.
    """
    if not 0 < threshold <= 1 or n_probes < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and there must be a probe"
        )
    digest = struct(*(xxhash64(lit(salt), "embedding").alias(salt) for salt in "ab"))
    vectors = materialize(clean_embeddings(df).withColumn("digest", digest))
    centroids = _fit_centroids(vectors, threshold, max_sample_size)
    distinct_vectors = vectors.groupBy("digest").agg(
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    nodes = materialize(_with_cells(distinct_vectors, centroids, n_probes))

    members = nodes.select("*", explode("cells").alias("cell")).drop("digest")
    members = members.withColumn("bucket", xxhash64("cell", size("embedding")))
    edges = materialize(
        map_tiles(
            members,
            block_rows,
            lambda tiles: _compare_tiles(tiles, threshold),
            "node bigint, root bigint, n_links bigint",
        )
    )
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    duplicates = (
        nodes.join(link_counts, "node", "left")
        .join(connected_components(edges.select("node", "root")), "node", "left")
        .filter(col("n_links").isNotNull() | (col("copies") > 1))
        .select(
            "digest",
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("root", "node").alias("root"),
        )
    )
    component_id = coalesce("root", "vec_id")
    return (
        df.select(col("vec_id").cast("long"))
        .distinct()
        .join(vectors.join(duplicates, "digest"), "vec_id", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def spherical_kmeans(points: np.ndarray, n_cells: int, max_cosine: float) -> np.ndarray:
    """Fit unit centroids to shuffled unit vectors, with pairwise similarity below ``max_cosine``.

    Without this limit, a dense cluster of near-duplicates would be split across many cells and most
    of its pairs would never be compared.
    """
    centroids = _deduplicate_centroids(points[:n_cells], max_cosine)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_cells(points, centroids, 1)[:, 0], points)
        norms = np.linalg.norm(sums, axis=1)
        order = np.argsort(-norms, kind="stable")[: np.count_nonzero(norms)]
        if len(order):
            centroids = _deduplicate_centroids(
                sums[order] / norms[order, None], max_cosine
            )
    return centroids


def _deduplicate_centroids(centroids: np.ndarray, max_cosine: float) -> np.ndarray:
    keep_mask = np.ones(len(centroids), dtype=bool)
    for index, centroid in enumerate(centroids):
        if keep_mask[index]:
            keep_mask[index + 1 :] &= centroids[index + 1 :] @ centroid < max_cosine
    return centroids[keep_mask]


def _batch_slices(start: int, stop: int, n_columns: int) -> Iterator[slice]:
    """Split a row range into batches to bound the size of each (rows x ``n_columns``) product."""
    batch_size = max(_PRODUCTS_PER_BATCH // max(n_columns, 1), 1)
    return (
        slice(offset, min(offset + batch_size, stop))
        for offset in range(start, stop, batch_size)
    )


def _nearest_cells(points: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    nearest = np.empty((len(points), min(k, len(centroids))), dtype=np.int32)
    for batch in _batch_slices(0, len(points), len(centroids)):
        similarities = points[batch] @ centroids.T
        for cell_ids in nearest[batch].T:
            cell_ids[:] = similarities.argmax(axis=1)
            similarities[np.arange(len(cell_ids)), cell_ids] = -np.inf
    return nearest


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, target_dim: int
) -> np.ndarray:
    """L2-normalize vectors, then truncate or zero-pad them to ``target_dim`` for cell assignment."""
    points = np.zeros((len(vectors), target_dim), dtype=np.float32)
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        matrix, norms = as_matrix(vectors.filter(dims == dim))
        points[dims == dim, :dim] = matrix[:, :target_dim] / norms[:, None]
    return points


def _fit_centroids(
    vectors: DataFrame, threshold: float, max_sample_size: int
) -> np.ndarray:
    sample_size = min(
        _SAMPLE_PER_CELL * math.ceil(2 * math.sqrt(vectors.count())), max_sample_size
    )
    candidates = vectors.select(
        lit(0).alias("label"), col("digest.a").alias("lot"), "embedding"
    )
    sample = (
        sample_per_label(candidates, sample_size, max_labels=1)
        .toArrow()
        .sort_by("lot")["embedding"]
    )
    if not len(sample):
        return np.ones((1, 1), dtype=np.float32)
    target_dim = pc.mode(pc.list_value_length(sample))[0]["mode"].as_py()
    n_cells = -(-len(sample) // _SAMPLE_PER_CELL)
    return spherical_kmeans(
        _normalize_vectors(sample, target_dim), n_cells, max_cosine=threshold**2
    )


def _with_cells(nodes: DataFrame, centroids: np.ndarray, n_probes: int) -> DataFrame:
    ship_package_to_workers(nodes.sparkSession)
    broadcast_centroids = nodes.sparkSession.sparkContext.broadcast(centroids)

    def assign_cells(vectors: pa.Array) -> pa.Array:
        points = _normalize_vectors(vectors, broadcast_centroids.value.shape[1])
        cells = _nearest_cells(points, broadcast_centroids.value, n_probes)
        return pa.ListArray.from_arrays(
            np.arange(len(cells) + 1) * cells.shape[1], cells.ravel()
        )

    return nodes.withColumn("cells", arrow_udf(assign_cells, "array<int>")("embedding"))


def _compare_tiles(tiles: TileBatch, threshold: float) -> pa.RecordBatch:
    ids = tiles.rows["node"].to_numpy()
    copy_counts = tiles.rows["copies"].to_numpy()
    union_find = LocalUnionFind(len(ids))
    n_links = np.zeros(len(ids), dtype=np.int64)
    for start, split, stop in zip(*tiles[1:]):
        for pairs in _find_similar_pairs(
            tiles.rows[start:stop], split - start, threshold
        ):
            left, right = (start + indices for indices in pairs)
            union_find.link(left, right)
            np.add.at(n_links, left, copy_counts[right])
            np.add.at(n_links, right, copy_counts[left])
    edges = pa.record_batch(
        {"node": ids, "root": union_find.smallest(ids), "n_links": n_links}
    )
    return edges.filter(n_links > 0)


def _find_similar_pairs(
    tile: pa.Table, split: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of a tile's similar pairs, each only in its lowest shared cell."""
    matrix, norms = as_matrix(tile["embedding"])
    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1)
    lower_cells = np.where(cells < tile["cell"][0].as_py(), cells, -1).T
    for batch in _batch_slices(0, split or len(tile), len(tile) - split):
        right_start = split or batch.start
        similarities = (
            matrix[batch]
            @ matrix[right_start:].T
            / np.outer(norms[batch], norms[right_start:])
        )
        left, right = np.nonzero(similarities >= threshold)
        left = left + batch.start
        right = right + right_start
        keep_mask = left < right
        right_cells = lower_cells[:, right]
        for left_cell in lower_cells[:, left]:
            keep_mask &= (left_cell < 0) | (left_cell != right_cells).all(axis=0)
        yield left[keep_mask], right[keep_mask]
