"""Tests for k-NN graph construction and approximate search against brute-force k-NN."""

import numpy as np
import pytest

from dealerlake.llm import nn_descent, vector_search
from dealerlake.llm.queries import nearest_embeddings
from dealerlake.llm.vector_search import VectorIndex
from dealerlake.session import create_small_df
from tests.llm.texts import with_extra_columns
from tests.support import read_landed_rows, collect_tuples


def embeddings(spark, rows):
    return create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).coalesce(2)


def generate_unit_vectors(num_vectors, dim):
    vectors = np.random.default_rng(2).normal(size=(num_vectors, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_knn(vectors, query_id, k):
    return [
        vec_id
        for vec_id in np.argsort(-(vectors @ vectors[query_id]), kind="stable").tolist()
        if vec_id != query_id
    ][:k]


def recall(results, vectors, k):
    query_ids = {query_id for query_id, *_ in results}
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in brute_force_knn(vectors, query_id, k)
    }
    assert [rank for _, rank, *_ in results] == list(range(1, k + 1)) * len(query_ids)
    assert all(
        score == pytest.approx(vectors[query_id] @ vectors[vec_id], abs=1e-11)
        for query_id, _, vec_id, score in results
    )
    return len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in results}
    ) / len(expected)


def test_recall_on_sample(spark, data_dir):
    landing_dir = str(data_dir / "sf0.1")
    rows = sorted(
        read_landed_rows(landing_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    results = collect_tuples(nearest_embeddings(spark, landing_dir))
    assert {query_id for query_id, *_ in results} == set(range(0, len(rows), 20))
    assert recall(results, np.array([row["embedding"] for row in rows]), 20) >= 0.95


def test_recall_with_clusters_and_unequal_norms(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(30, 12))[rng.integers(0, 30, 3000)]
        + rng.normal(0, 0.4, (3000, 12))
    ) * rng.lognormal(0, 0.3, (3000, 1))
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = VectorIndex(df, k=10, degree=12)
    graph = dict(collect_tuples(index.graph))
    assert sorted(graph) == list(range(3000))
    assert (
        np.mean(
            [
                brute_force_knn(vectors, node, 1)[0] in graph[node]
                for node in range(0, 3000, 10)
            ]
        )
        >= 0.9
    )
    assert (
        recall(
            collect_tuples(
                index.search(df.where("vec_id % 30 = 0"), beam=8, hops=range(2, 20))
            ),
            vectors,
            10,
        )
        >= 0.9
    )


def test_nn_descent_iterates_until_convergence(spark, monkeypatch):
    iterations = []
    original_descend = nn_descent._descend

    def spy_descend(*args):
        iterations.append(original_descend(*args))
        return iterations[-1]

    monkeypatch.setattr(nn_descent, "_descend", spy_descend)
    nodes_df = embeddings(
        spark, enumerate(generate_unit_vectors(6000, 4).tolist())
    ).toDF("node", "vector")
    nn_descent.build_graph(nodes_df, 6000, degree=5)
    _, num_updates = iterations[-1]
    assert num_updates / (6000 * 5) <= 0.02


def test_search_widens_beam_when_frontier_is_exhausted(spark, monkeypatch):
    monkeypatch.delattr(VectorIndex, "_scan", raising=False)
    vectors = generate_unit_vectors(600, 32)
    df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = VectorIndex(df, k=3, degree=6).search(
        df.where("vec_id % 5 = 0"), beam=3
    )
    assert recall(collect_tuples(result_df), vectors, 3) >= 0.95


@pytest.mark.parametrize("tied", [False, True])
def test_low_recall_falls_back_to_exact_search_for_all_queries(
    spark, monkeypatch, tied
):
    monkeypatch.setattr(vector_search, "_TILE_ROWS", 50, raising=False)
    vectors = (
        np.sign(generate_unit_vectors(600, 10))
        if tied
        else generate_unit_vectors(600, 64)
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = VectorIndex(df, k=5, degree=2)
    results = collect_tuples(
        index.search(
            df.where("vec_id % 5 = 0"), beam=1, hops=range(1, 2), sample_queries=16
        )
    )
    assert recall(results, vectors, 5) == 1
    assert [(query_id, vec_id) for query_id, _, vec_id, _ in results] == [
        (query_id, vec_id)
        for query_id in range(0, 600, 5)
        for vec_id in brute_force_knn(vectors, query_id, 5)
    ]


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (-5, [0.0, 1.0]),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (1, [9.0, 9.0]),
        (2, [1.0, -1.0]),
    ]
    valid_rows += [(vec_id, [1.0, 0.0]) for vec_id in range(10, 400)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 5.0],
        [np.nan, 5.0],
        [np.inf, 5.0],
        [7.0, 7.0, 7.0],
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 500), (None, [8.0, 8.0])]
    )
    df = with_extra_columns(df, "id", "vector", "node", "score", "place")
    result_df = VectorIndex(df, k=3).search(
        df.where("vec_id IN (-5, 10, 399) OR vec_id >= 500"), hops=range(1, 3)
    )
    assert collect_tuples(result_df, "query_id", "rank", "vec_id") == [
        (query_id, rank, vec_id)
        for query_id, neighbour_ids in {
            -5: [1, 10, 11],
            10: [1, 2, 11],
            399: [1, 2, 10],
        }.items()
        for rank, vec_id in enumerate(neighbour_ids, 1)
    ]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    df = embeddings(spark, [(n, [n - 0.5, 1.0]) for n in range(count)])
    result_df = VectorIndex(df, k=20).search(df, hops=range(1, 3))
    assert collect_tuples(result_df, "query_id", "vec_id") == [
        (a, b) for a in range(count) for b in range(count) if a != b
    ]


def test_search_rejects_invalid_hop_ranges(spark):
    df = embeddings(spark, [])
    index = VectorIndex(df, k=1)
    for hops in (range(5, 5), range(1), range(3, 0, -1)):
        with pytest.raises(ValueError, match="at least one hop"):
            index.search(df, hops=hops)
