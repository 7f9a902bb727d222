import math

import numpy as np
import pytest

from pagequarry.arrays import to_list_array
from pagequarry.llm import buckets, queries
from pagequarry.llm.embedding_dedup import Hyperplanes, find_near_duplicate_vectors
from tests.llm.corpora import (
    make_invalid_vectors,
    make_vectors_df,
    with_colliding_columns,
)
from tests.llm.graphs import find_connected_components
from tests.support.checks import assert_same_rows, collect_rows, stored


def rotate_vectors(rng, vectors, cosine):
    """Return a random unit vector with the given cosine similarity to each input vector."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.standard_normal(unit.shape)
    orthogonal -= (orthogonal * unit).sum(axis=1, keepdims=True) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def brute_force_duplicate_groups(rows):
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows], np.float32)
    normalized = matrix / np.linalg.norm(
        matrix.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = normalized @ normalized.T >= 0.95
    components = find_connected_components(ids[np.argwhere(adjacency)].tolist())
    degrees = zip(ids.tolist(), (adjacency.sum(axis=1) - 1).tolist())
    return [
        (vec_id, n_links, components[vec_id], components[vec_id] == vec_id)
        for vec_id, n_links in degrees
    ]


@pytest.mark.parametrize("block_members", [1024, 32], ids=["whole buckets", "tiles"])
def test_duplicates_chains_and_clusters_match_brute_force(
    spark, monkeypatch, block_members
):
    monkeypatch.setattr(buckets, "BLOCK_MEMBERS", block_members)
    rng = np.random.default_rng(0)
    base = rng.standard_normal((500, 24))
    chain = [base[:20]]
    for _ in range(5):
        chain.append(rotate_vectors(rng, chain[-1], 0.951))
    # A dense cluster, a looser one with the same centre, and a second dense cluster partly connected to both.
    centres = base[20:21], base[20:21], rotate_vectors(rng, base[20:21], 0.94)
    clusters = [
        rotate_vectors(rng, np.repeat(centre, 200, 0), cosine)
        for centre, cosine in zip(centres, (0.995, 0.97, 0.995))
    ]
    duplicates = np.repeat(clusters[0][:2], 100, axis=0)
    near_misses = rotate_vectors(rng, base[50:90], 0.949)
    matrix = np.concatenate(
        [base, *chain[1:], *clusters, duplicates, near_misses, base[30:40] * 1e20]
    )
    rows = list(zip(rng.permutation(len(matrix)).tolist(), matrix.tolist()))
    result_df = find_near_duplicate_vectors(
        with_colliding_columns(make_vectors_df(spark, rows + make_invalid_vectors(24)))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _ in make_invalid_vectors(24)]
    assert_same_rows(
        collect_rows(result_df), brute_force_duplicate_groups(rows) + singletons
    )


def test_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = np.random.default_rng(2)
    replicated_counts = []
    original_tiles = buckets._tiles

    def spy_tiles(members_df):
        tiles_df = original_tiles(members_df)
        replicated_counts.append(tiles_df.count() - members_df.count())
        return tiles_df

    matrix = rng.standard_normal((9000, 64))
    matrix[::3] = rotate_vectors(rng, np.repeat(matrix[:1], 3000, axis=0), 0.995)
    monkeypatch.setattr(buckets, "BLOCK_MEMBERS", 100)
    monkeypatch.setattr(buckets, "_tiles", spy_tiles)
    result_df = find_near_duplicate_vectors(
        make_vectors_df(spark, list(enumerate(matrix.tolist())))
    )
    assert collect_rows(
        result_df.filter("n_links > 0").groupBy("n_links", "component_id").count()
    ) == [(2999, 0, 3000)]
    assert sum(replicated_counts) < 20_000


def test_sample_matches_brute_force(spark, sample):
    expected = brute_force_duplicate_groups(
        [row[:2] for row in stored(sample, "embeddings")]
    )
    assert_same_rows(collect_rows(queries.embedding_groups(spark, sample)), expected)


@pytest.mark.parametrize("n_vectors", [10, 10**5, 10**10])
def test_false_negative_rate_is_bounded_at_any_scale(n_vectors):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((2000, 64))
    planes = Hyperplanes.tuned(n_vectors, 0.95, 0.02, seed=0)
    left, right = (
        planes.sign(to_list_array(side))
        for side in (vectors, rotate_vectors(rng, vectors, 0.95))
    )
    bucket_diff, sketch_diff = (
        np.array(a.tolist()) ^ b.tolist()
        for a, b in zip(left.flatten(), right.flatten())
    )
    assert bucket_diff.all(axis=1).mean() < 0.035
    assert (
        np.bitwise_count(sketch_diff.view(np.uint64)).sum(axis=1).max()
        <= planes.max_sketch_distance
    )


def test_handles_duplicate_rows_null_ids_and_mixed_dimensions(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [2.0, 0.1]),
        (1, [0.0, 1.0]),
        (0, [0.0, 3.0]),
    ]
    rows.append((2, [1.0, 0.0, 0.0]))
    assert_same_rows(
        collect_rows(find_near_duplicate_vectors(make_vectors_df(spark, rows))),
        [
            (1, 2, 1, True),
            (1, 2, 1, True),
            (None, 2, 1, False),
            (1, 1, 0, False),
            (0, 1, 0, True),
            (2, 0, 2, True),
        ],
    )


def test_empty_input(spark):
    assert not collect_rows(find_near_duplicate_vectors(make_vectors_df(spark, [])))
