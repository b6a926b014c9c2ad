import math
from collections import Counter

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from pinproof.llm import posting_lists
from pinproof.llm.centroids import CentroidGraph, compute_balanced_centroids
from pinproof.llm.posting_lists import (
    build_index,
    find_nearest_neighbours,
    measure_recall,
    search,
)
from tests.llm.corpus import table

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def test_centroid_graph_finds_nearest_and_all_nodes_are_reachable():
    centroids, vectors = np.split(
        np.random.default_rng(0).normal(size=(2300, 12)), [2000]
    )
    graph = CentroidGraph.build(centroids)
    expected = np.linalg.norm(centroids - vectors[:, None], axis=2).argmin(axis=1)
    assert (graph.nearest(vectors, 16)[0][:, 0] == expected).mean() > 0.97
    assert sorted(graph.within(vectors[0], np.array([5]), math.inf)) == list(
        range(2000)
    )


def test_dense_cluster_gets_proportional_centroid_count():
    sample = np.random.default_rng(0).normal(size=(3000, 4))
    sample[::3] = 5 + sample[::3] / 100
    centroids = compute_balanced_centroids(sample, 30)
    assert (np.linalg.norm(centroids - 5, axis=1) < 0.1).sum() in (9, 10)


def test_recall_against_brute_force_with_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "_BLOCK_ROWS", 48)
    points = np.random.default_rng(1).normal(size=(3000, 8))
    points[::3] = points[0]
    vectors_df = table(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    index = build_index(vectors_df, list_size=40, sample_rows=800)
    results_df = search(index, queries_df)

    replica_counts = Counter(tuple(row.vector) for row in index.postings.collect())
    assert (
        replica_counts.keys() == set(map(tuple, points))
        and 1 < max(replica_counts.values()) <= 4
    )
    hits = results_df.orderBy("query_id", "rank").collect()
    true_positives = 0
    for query_id in range(0, 3000, 20):
        query_hits = [hit for hit in hits if hit.query_id == query_id]
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = np.inf
        assert [hit.rank for hit in query_hits] == list(range(1, 11))
        assert query_hits == sorted(query_hits, key=lambda hit: (hit.score, hit.vec_id))
        assert [hit.score for hit in query_hits] == pytest.approx(
            [distances[hit.vec_id] for hit in query_hits]
        )
        true_positives += len(
            {hit.vec_id for hit in query_hits}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    assert (
        0.95
        <= true_positives / len(hits)
        == pytest.approx(measure_recall(index, queries_df, results_df))
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(n, [float(n), 1.0]) for n in range(1, 24)] + [
        (0, [3.0]),
        (1, [1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = table(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 30), (None, [1.0, 1.0])],
        VECTOR_SCHEMA,
    )
    index = build_index(vectors_df, neighbours=25, list_size=2)
    results_df = search(
        index, vectors_df.filter("vec_id = 0 OR vec_id >= 30"), recall=0.1
    )
    expected = sorted((math.hypot(n - 3, 1), n) for n in range(1, 24))
    assert [tuple(row) for row in results_df.orderBy("rank").collect()] == [
        (0, rank, n, pytest.approx(score))
        for rank, (score, n) in enumerate(expected, 1)
    ]


def test_measured_recall_is_exact_when_all_queries_are_sampled(spark):
    points = np.random.default_rng(2).normal(size=(500, 8))
    vectors_df = table(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors_df, list_size=10)
    results_df = search(index, vectors_df, recall=0.9, sample_queries=len(points))
    true_neighbours = np.linalg.norm(points - points[:, None], axis=2).argsort(axis=1)[
        :, 1:11
    ]
    exact_recall = (
        sum(hit.vec_id in true_neighbours[hit.query_id] for hit in results_df.collect())
        / true_neighbours.size
    )
    assert exact_recall >= 0.9
    assert measure_recall(
        index, vectors_df, results_df, sample_queries=len(points)
    ) == pytest.approx(exact_recall)


@pytest.mark.parametrize("case", ["one huge vector", "equal distances"])
def test_peak_memory_is_bounded_for_full_block(case):
    rng = np.random.default_rng(0)
    query_vectors, posting_vectors = rng.standard_normal((2, 2048, 64))
    if case == "one huge vector":
        posting_vectors[5] *= 1e30
    else:
        first_half_mask = np.arange(64) < 32
        query_vectors = np.sign(query_vectors) * first_half_mask
        posting_vectors = np.sign(posting_vectors) * ~first_half_mask
    queries = pa.table({"id": np.arange(-2048, 0), "vector": list(query_vectors)})
    postings = pa.table(
        {"ids": [[n] for n in range(2048)], "vector": list(posting_vectors)}
    )
    tracemalloc.start()
    results = (
        find_nearest_neighbours(queries, postings, 10)["vec_id"]
        .to_numpy()
        .reshape(-1, 10)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 50 << 20
    for query, neighbour_ids in zip(query_vectors, results, strict=True):
        distances = np.linalg.norm(posting_vectors - query, axis=1)
        assert (neighbour_ids == np.argsort(distances, stable=True)[:10]).all()
