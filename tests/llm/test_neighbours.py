"""Test graph-based approximate nearest neighbour search against brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from loanflow.llm.search.graph import NO_NODE, GraphConfig, build_graph, robust_prune
from loanflow.llm.search.neighbours import build_index, nearest_neighbours
from tests.llm.support import collect_sorted_rows, with_conflicting_columns


def make_vector_df(spark, ids, vectors):
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float32()))]
    return with_conflicting_columns(
        spark, pa.table(columns, names=["vec_id", "embedding"])
    )


def test_pruning_keeps_one_edge_per_direction():
    points = np.array(
        [[0, 0], [1, 0], [2, 0], [3, 0], [0, 5], [0, 6], [-9, 0]], np.float32
    )
    candidates = np.array([[3, 2, 6, 5, 4, 1, NO_NODE]])
    assert robust_prune(points, np.array([0]), candidates, GraphConfig(4)).tolist() == [
        [1, 4, 6, NO_NODE]
    ]
    relaxed_edges = robust_prune(
        points, np.array([0]), candidates, GraphConfig(4, relaxation=1.6)
    )
    assert relaxed_edges.tolist() == [[1, 3, 4, 6]]


def test_all_nodes_are_reachable_in_low_degree_graph():
    points = np.random.default_rng(0).normal(size=(400, 8)).astype(np.float32)
    edges, entry_points = build_graph(points, GraphConfig(degree=2, beam=8))
    visited = set(entry_points.tolist())
    while frontier := set(edges[list(visited)].ravel().tolist()) - visited - {NO_NODE}:
        visited |= frontier
    assert edges.shape == (400, 2)
    assert len(visited) == 400


def test_recall_is_high_with_noise_dense_cluster_and_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(9000, 64)).astype(np.float32)
    vectors[1::3] = vectors[1]
    vectors[2::9] = vectors[2] + 0.01 * vectors[2::9]
    vector_df = make_vector_df(spark, range(len(vectors)), list(vectors))
    neighbours = collect_sorted_rows(
        nearest_neighbours(
            build_index(vector_df, 4000), vector_df.filter("vec_id % 50 = 0")
        )
    )

    hits = 0
    for i, query_id in enumerate(range(0, len(vectors), 50)):
        distances = np.linalg.norm(
            vectors.astype(np.float64) - vectors[query_id], axis=1
        )
        distances[query_id] = np.inf
        query_ids, ranks, ids, scores = zip(*neighbours[10 * i : 10 * i + 10])
        assert (set(query_ids), ranks) == ({query_id}, tuple(range(1, 11)))
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        assert list(zip(scores, ids)) == sorted(zip(scores, ids))
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    assert hits / len(neighbours) >= 0.97


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [3, 0]),
        (2, [0, 4]),
        (2, [0, 4]),
        (3, [0, -4]),
        (3, [7, 7]),
        (4, [3e38, 0]),
    ]
    rows += [(5, None), (6, []), (7, [0, -0.0]), (8, [1, None]), (9, [1, np.nan])]
    rows += [(10, [-np.inf, 1]), (None, [3, 0]), (11, [1, 2, 3])]
    vector_df = make_vector_df(spark, *zip(*rows))
    neighbours = nearest_neighbours(
        build_index(vector_df, 5), vector_df.filter("vec_id = 1 OR vec_id > 4")
    )
    assert neighbours.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert collect_sorted_rows(neighbours) == [
        (1, 1, 2, 5.0),
        (1, 2, 3, 5.0),
        (1, 3, 4, pytest.approx(3e38)),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_vector_df(spark, [], [])
    assert nearest_neighbours(build_index(empty_df), empty_df).collect() == []
