import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from xxhash import xxh64_intdigest

from pagequarry.llm import buckets, queries
from pagequarry.llm.components import connected_components
from pagequarry.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
    assign_grid_cells,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    with_colliding_columns,
)
from tests.llm.graphs import find_connected_components
from tests.support.checks import assert_same_rows, collect_rows, stored


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, distance):
    values = np.array(sorted(set(fingerprints)), np.uint64)
    return values[
        np.argwhere(np.bitwise_count(values[:, None] ^ values) <= distance)
    ].tolist()


def brute_force_duplicate_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = find_connected_components(find_pairs_within_distance(fingerprints, 3))
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        (row[0], fingerprint)
        for row, fingerprint in zip(rows, fingerprints)
        if row[0] is not None
    ):
        min_doc_ids.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_doc_ids.get(roots[fingerprint]))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def test_sample_matches_brute_force(spark, sample):
    groups = brute_force_duplicate_groups(
        [row[:2] for row in stored(sample, "documents")]
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert_same_rows(collect_rows(queries.simhash_groups(spark, sample)), expected)


def test_edge_cases_match_brute_force(spark):
    groups = collect_rows(
        find_near_duplicate_groups(
            with_colliding_columns(make_documents_df(spark, make_edge_case_rows()))
        )
    )
    unsigned_groups = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert_same_rows(
        unsigned_groups, brute_force_duplicate_groups(make_edge_case_rows())
    )


def test_keeps_exactly_one_row_per_group(spark):
    documents_df = with_colliding_columns(
        make_documents_df(spark, make_edge_case_rows())
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    fingerprints = [reference_simhash(text) for _, text in make_edge_case_rows()]
    roots = find_connected_components(find_pairs_within_distance(fingerprints, 3))
    min_doc_ids = {
        roots[fingerprint]: doc_id
        for _, fingerprint, doc_id in brute_force_duplicate_groups(
            make_edge_case_rows()
        )
    }
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        [
            (roots[reference_simhash(row[1])], row[0])
            for row in collect_rows(deduplicated_df)
        ],
        min_doc_ids.items(),
    )


@pytest.mark.parametrize(
    "distance, block_members", [(3, 1024), (3, 8), (4, 1024), (0, 1024)]
)
def test_grid_join_preserves_connected_components(
    spark, monkeypatch, distance, block_members
):
    monkeypatch.setattr(buckets, "BLOCK_MEMBERS", block_members)
    rng = random.Random(distance)
    fingerprints = [
        0,
        2**64 - 1,
        2**63,
        2**62,
        *(rng.getrandbits(64) for _ in range(300)),
    ]
    for _ in range(2500):
        source = rng.choice([fingerprints[4], *rng.sample(fingerprints, 2)])
        fingerprints.append(
            source ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    nodes_df = spark.createDataFrame(
        pa.table(
            {"node": np.array(sorted(set(fingerprints)), np.uint64).view(np.int64)}
        )
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in collect_rows(link_fingerprints(nodes_df, distance))
    ]
    self_loops = list(zip(fingerprints, fingerprints))
    assert find_connected_components(edges + self_loops) == find_connected_components(
        find_pairs_within_distance(fingerprints, distance)
    )


def generate_hot_bucket_fingerprints(count):
    """Generate random fingerprints with one set bit in every other segment, as in a large corpus's hottest bucket."""
    values = np.random.default_rng(count).integers(0, 2**64, count, np.uint64)
    low_bit_mask = np.uint64(0x1111111111111111)
    return values & ~(low_bit_mask << 1) | (~values & low_bit_mask) << 1


def make_nodes_df(spark, fingerprints):
    return spark.createDataFrame(
        pa.table({"node": np.unique(np.array(fingerprints, np.uint64)).view(np.int64)})
    )


@pytest.mark.parametrize("count", [4000, 16_000])
def test_comparisons_per_fingerprint_are_bounded_in_hot_bucket(spark, count):
    by_bucket = assign_grid_cells(
        make_nodes_df(spark, generate_hot_bucket_fingerprints(count))
    ).groupBy("bucket")
    bucket_sizes_df = by_bucket.agg(
        F.count("*").alias("members"), F.count("party").alias("visitors")
    )
    [(pair_count,)] = collect_rows(
        bucket_sizes_df.selectExpr(
            "sum(members * (members - 1) - visitors * (visitors - 1)) / 2"
        )
    )
    assert pair_count / count < 100


def test_splitting_hot_bucket_preserves_connected_components(spark):
    rng = random.Random(0)
    fingerprints = generate_hot_bucket_fingerprints(3000).tolist()
    for source in fingerprints[:1500]:
        fingerprints.append(
            source ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in collect_rows(
            link_fingerprints(make_nodes_df(spark, fingerprints))
        )
    ]
    self_loops = list(zip(fingerprints, fingerprints))
    assert find_connected_components(edges + self_loops) == find_connected_components(
        find_pairs_within_distance(fingerprints, 3)
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path_nodes = rng.sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5000, leaf) for leaf in range(1000, 4000)),
        (7000, 7000),
    ]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)]
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert_same_rows(
        collect_rows(components_df),
        [
            (node, root)
            for node, root in find_connected_components(edges).items()
            if node != root
        ],
    )


def test_many_exact_duplicates_form_one_group(spark, no_broadcast):
    text = when(col("id") % 3 == 1, "the same words again").otherwise(
        col("id").cast("string")
    )
    groups_df = find_near_duplicate_groups(
        spark.range(9000).select(col("id").alias("doc_id"), text.alias("text"))
    )
    assert collect_rows(
        groups_df.groupBy("component_id").count().filter("count > 1")
    ) == [(1, 3000)]


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(drop_near_duplicates(make_documents_df(spark, [])))
