from itertools import groupby

import numpy as np
import pytest

from pagequarry.llm import neighbour_index, queries
from pagequarry.llm.learned_partitions import Router, partition_knn_graph
from pagequarry.llm.neighbour_index import NeighbourIndex, build_neighbour_index
from tests.llm.corpora import (
    make_invalid_vectors,
    make_vectors_df,
    with_colliding_columns,
)
from tests.support.checks import collect_rows, stored


def generate_clustered_vectors(n_points):
    rng = np.random.default_rng(0)
    centres = 100 + 4 * rng.standard_normal((40, 16))
    return centres[rng.integers(40, size=n_points)] + rng.random((n_points, 16))


def compute_recall(hits, vectors, query_ids):
    """Return recall@10, asserting that scores are exact and that each query's results are complete and sorted."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(np.float64)
    hits_by_query = {
        query_id: list(rows)
        for query_id, rows in groupby(sorted(hits), lambda hit: hit[0])
    }
    assert set(hits_by_query) == set(query_ids)
    n_correct = 0
    for query_id, rows in hits_by_query.items():
        distances = dict(
            zip(ids.tolist(), np.linalg.norm(matrix - matrix[ids == query_id], axis=1))
        )
        del distances[query_id]
        _, ranks, hit_ids, scores = zip(*rows)
        assert ranks == tuple(range(1, 11)) and list(zip(scores, hit_ids)) == sorted(
            zip(scores, hit_ids)
        )
        assert scores == pytest.approx(
            [distances[vec_id] for vec_id in hit_ids], rel=1e-12
        )
        n_correct += len(
            set(hit_ids)
            & set(
                sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[:10]
            )
        )
    return n_correct / (10 * len(hits_by_query))


def test_recall_on_sample(spark, sample):
    vectors = {vec_id: vector for vec_id, vector, _ in stored(sample, "embeddings")}
    hits = collect_rows(queries.nearest_embeddings(spark, sample))
    assert (
        compute_recall(
            hits, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
        >= 0.9
    )


def test_clustered_vectors_need_few_probes_despite_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbour_index, "BLOCK_ELEMENTS", 16 * 60)
    matrix = generate_clustered_vectors(4500)
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = with_colliding_columns(
        make_vectors_df(spark, [*vectors.items(), *make_invalid_vectors(16)])
    )
    index = build_neighbour_index(vectors_df)
    assert (
        index.vectors.count() == len(vectors)
        and index.probes <= len(index.router.biases) / 8
    )
    assert (
        compute_recall(
            collect_rows(index.search(vectors_df.filter("vec_id % 20 = 0"))),
            vectors,
            range(0, 4500, 20),
        )
        >= 0.93
    )


def test_partitions_are_balanced_and_learnable_with_low_edge_cut():
    points = generate_clustered_vectors(1001)
    neighbours = np.argsort(np.square(points[:, None] - points).sum(axis=2), axis=1)[
        :, 1:11
    ]
    partitions = partition_knn_graph(points, neighbours, levels=3)
    assert set(np.bincount(partitions)) == {125, 126}
    assert (partitions[neighbours] != partitions[:, None]).mean() < 0.1
    assert (
        Router.fit(points, neighbours, partitions, 8).route(points, 1)[:, 0]
        == partitions
    ).mean() > 0.85


def test_small_index_handles_ties_duplicates_and_mixed_dimensions(spark):
    rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (2, [1.0, 2.0]),
        (1, [2.0, 1.0]),
        (1, [9.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = make_vectors_df(spark, [*rows, (3, [1.0])])
    assert collect_rows(
        build_neighbour_index(vectors_df).search(vectors_df.filter("vec_id = 0"))
    ) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], make_invalid_vectors(2)],
    ids=["empty", "single", "faulty"],
)
def test_returns_no_hits_without_valid_neighbours(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert not collect_rows(build_neighbour_index(vectors_df).search(vectors_df))


def test_saved_index_handles_queries_of_any_dimension(spark, tmp_path):
    rows = [(n, [1.0, float(n)]) for n in range(40)] + [
        (100 + n, [1.0, 2.0, float(n * n)]) for n in range(3)
    ]
    assert (
        build_neighbour_index(make_vectors_df(spark, [*rows, (200, [5.0])])).write(
            str(tmp_path)
        )
        == 44
    )
    queries_df = make_vectors_df(
        spark, [rows[0], rows[-1], (200, [5.0]), (201, [4.0]), (300, [1.0] * 9)]
    )
    hits = collect_rows(NeighbourIndex.read(spark, str(tmp_path)).search(queries_df, 2))
    assert sorted(hits) == [
        (0, 1, 1, 1),
        (0, 2, 2, 2),
        (102, 1, 101, 3),
        (102, 2, 100, 4),
        (201, 1, 200, 1),
    ]
