"""Test nearest-neighbour search and embedding deduplication against brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import brute_force_components, with_conflicting_columns
from zonewatt.llm import queries
from zonewatt.llm.embedding_dedup import group_similar_embeddings
from zonewatt.llm.neighbours import CollisionIndex, nearest_neighbours
from zonewatt.llm.vectors import clean_embeddings

SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_EMBEDDINGS = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
EDGE_CASE_VECTORS = [
    *[(1, [1, 0])] * 2,
    (2, [1e200, 0]),
    (3, [1, 0]),
    (4, [-1e-200, 0]),
    (5, [1, 0, 0]),
    (None, [1, 0]),
    *enumerate(INVALID_EMBEDDINGS, 10),
]


def pairwise_cosines(points):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -2)
    return cosines


def validate_and_compute_recall(results, cosines, query_ids):
    """Validate the ranks, ordering and scores of search results, and return recall@5."""
    hits = 0
    for query_id in query_ids:
        neighbours = [row[1:] for row in results if row[0] == query_id]
        assert [rank for rank, _, _ in neighbours] == [1, 2, 3, 4, 5]
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        assert all(
            score == pytest.approx(cosines[query_id, n], abs=1e-12)
            for _, n, score in neighbours
        )
        hits += sum(
            score >= np.sort(cosines[query_id])[-5] - 1e-12
            for _, _, score in neighbours
        )
    assert len(results) == 5 * len(query_ids)
    return hits / len(results)


@pytest.fixture(scope="module")
def no_vectors(no_docs):
    return no_docs.selectExpr("doc_id AS vec_id", "array(float(doc_id)) AS embedding")


def test_duplicate_id_keeps_first_valid_vector_in_sort_order(cramped_spark):
    rows = [(1, [2, 0]), (1, [1, 5]), (1, [0, 0]), (2, None), (2, [3, 3]), (3, [4, 4])]
    actual = (
        clean_embeddings(make_df(cramped_spark, SCHEMA, rows))
        .orderBy("vec_id")
        .collect()
    )
    assert list(map(tuple, actual)) == [(1, [1, 5]), (2, [3, 3]), (3, [4, 4])]


def test_clean_embeddings_avoids_shuffle_for_unique_ids(spark, tiny_tables, capsys):
    clean_embeddings(queries.read_table(spark, tiny_tables, "embeddings")).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan


def test_search_reaches_90_percent_recall_on_sample_data(spark, sample_folder):
    tables_dir = f"{sample_folder}/sf0.1"
    vectors = pq.read_table(f"{tables_dir}/embeddings.parquet").sort_by("vec_id")[
        "embedding"
    ]
    results = collect_sorted_rows(queries.nearest_embeddings(spark, tables_dir))
    cosines = pairwise_cosines(np.array(vectors.to_pylist()))
    assert (
        validate_and_compute_recall(results, cosines, range(0, len(vectors), 50)) >= 0.9
    )


def test_sharded_search_maintains_recall_with_many_duplicates(cramped_spark):
    points = np.random.default_rng(1).normal(size=(900, 24))
    points[::3] = points[0]
    vectors = make_df(cramped_spark, SCHEMA, enumerate(points))
    query_vectors = vectors.filter("vec_id % 20 = 0")
    results = collect_sorted_rows(
        nearest_neighbours(vectors, query_vectors, shard_rows=200, block_queries=16)
    )
    assert (
        validate_and_compute_recall(
            results, pairwise_cosines(points), range(0, 900, 20)
        )
        >= 0.9
    )
    assert [row[2] for row in results if row[0] == 60] == [0, 3, 6, 9, 12]


def test_query_with_close_neighbours_verifies_few_candidates():
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(400, 32)), 10, axis=0)
    points += rng.normal(scale=0.2, size=points.shape)
    index = CollisionIndex(
        np.arange(4_000), pa.array(list(points)), n_projections=64, seed=0
    )
    ids, _, n_verified = index.search(0, points[0], np.linalg.norm(points[0]), k=9)
    assert sorted(ids) == list(range(1, 10)) and n_verified < 40


def test_search_handles_edge_case_vectors(spark, no_vectors):
    vectors = with_conflicting_columns(
        make_df(spark, SCHEMA, EDGE_CASE_VECTORS), "shard", "score", "query_id"
    )
    assert collect_sorted_rows(
        nearest_neighbours(vectors, vectors.filter("vec_id NOT IN (2, 3)"))
    ) == [
        *[(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, -1.0)],
        *[(4, 1, 1, -1.0), (4, 2, 2, -1.0), (4, 3, 3, -1.0)],
    ]
    assert nearest_neighbours(no_vectors, vectors).collect() == []
    assert nearest_neighbours(vectors, no_vectors).collect() == []


def test_grouping_matches_brute_force_for_clusters_duplicates_and_chains(cramped_spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(600, 32))
    points[:200] = points[0] + rng.normal(scale=0.1, size=(200, 32))
    points[200:230], points[230:240] = points[5], points[239]
    angles = np.arange(12)[:, None] * 0.25
    points[300:312] = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    ids = rng.permutation(600).tolist()

    adjacency = pairwise_cosines(points) >= 0.9
    components = brute_force_components(ids, lambda a, b: adjacency[a, b])
    expected = zip(ids, adjacency.sum(axis=1), components, np.equal(ids, components))
    actual = group_similar_embeddings(
        make_df(cramped_spark, SCHEMA, zip(ids, points)), block_rows=50
    )
    assert collect_sorted_rows(actual) == sorted(expected)


def test_groups_most_pairs_just_above_threshold_and_none_below(spark):
    bases = np.linalg.qr(np.random.default_rng(4).normal(size=(2_000, 64, 2))).Q
    cosines = np.where(np.arange(2_000) < 1_000, 0.9 + 1e-9, 0.9 - 1e-9)[:, None]
    paired_points = cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1]
    vectors = make_df(
        spark, SCHEMA, enumerate(np.vstack([bases[..., 0], paired_points]))
    )
    dropped = collect_sorted_rows(
        group_similar_embeddings(vectors).filter("NOT kept"), "component_id", "vec_id"
    )
    assert (
        set(dropped) <= {(n, n + 2_000) for n in range(1_000)} and len(dropped) >= 970
    )


def test_grouping_handles_edge_case_vectors(spark, no_vectors):
    vectors = with_conflicting_columns(
        make_df(spark, SCHEMA, EDGE_CASE_VECTORS), "digest", "n_links", "cell"
    )
    assert collect_sorted_rows(group_similar_embeddings(vectors)) == [
        (None, 0, None, True),
        *[(n, 2, 1, n == 1) for n in (1, 2, 3)],
        *[(n, 0, n, True) for n in (4, 5, *range(10, 16))],
    ]
    assert group_similar_embeddings(no_vectors).collect() == []
