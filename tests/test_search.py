"""Tests that search results are independent of tiling and partitioning."""

import math
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pagequarry.operators.relevance import get_relevant_pairs
from pagequarry.operators.search import exact, keyword, scoring, tiles
from pagequarry.operators.search.selection import ThresholdSelector, TopKSelector
from pagequarry.operators.search.tiles import TilingConfig
from pagequarry.queries import evaluation_sql, search_sql
from pagequarry.queries.collection import RANKED_HIT_COLUMNS, Collection
from pagequarry.sources.scratch import materialize
from tests.support import awkward, brute_force
from tests.support.checks import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
)

SMALL_TILES = TilingConfig(broadcast=0, query_block=600, page_block=1500)

# Small integers sum exactly in any order and produce many ties.
ELEMENTS = st.sampled_from(
    [0.0, -0.0, 1.0, 1.0, -1.0, 2.0, 3.0, None, math.nan, math.inf, -math.inf]
)
VECTORS = st.lists(st.none() | st.lists(ELEMENTS, max_size=4), min_size=1, max_size=25)


def make_embedding_table(vectors):
    return pa.table({"embedding": pa.array(list(vectors), pa.list_(pa.float32()))})


def get_tile_top_k(queries, pages, k):
    top_k = scoring.InnerProductScorer(
        make_embedding_table(queries), make_embedding_table(pages)
    ).pick(TopKSelector(k))
    return list(
        zip(
            top_k.rows.tolist(),
            (top_k.places() + 1).tolist(),
            top_k.columns.tolist(),
            top_k.scores.tolist(),
        )
    )


def make_clustered_vectors(count, seed):
    centroids = np.random.default_rng(0).normal(size=(30, 64))
    rng = np.random.default_rng(seed)
    return (
        centroids[rng.integers(0, 30, count)] + rng.normal(size=(count, 64))
    ).astype(np.float32) / 11


@settings(deadline=None, max_examples=400, database=None)
@given(
    VECTORS,
    VECTORS,
    st.integers(1, 4),
    st.sampled_from([1, 12]),
    st.sampled_from([None, 0, 0.3, 1]),
)
def test_tile_matches_brute_force_for_valid_and_invalid_vectors(
    queries, pages, k, copies, screened_share
):
    pages = pages * copies
    ranking = brute_force.nearest(
        dict(enumerate(queries)), dict(enumerate(pages)), len(pages)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scoring, "SCORES_PER_PIECE", 50)
        if screened_share is not None:
            patch.setattr(scoring.InnerProductScorer, "MIN_SCREENED_PAGES", 0)
            patch.setattr(
                scoring.InnerProductScorer, "MAX_SCREENED_SHARE", screened_share
            )
        assert get_tile_top_k(queries, pages, k) == [
            hit for hit in ranking if hit[1] <= k
        ]
        matches = scoring.InnerProductScorer(
            make_embedding_table(queries), make_embedding_table(pages)
        ).pick(ThresholdSelector(k - 1))
        assert sorted(zip(*matches)) == sorted(
            (row, page, score) for row, _, page, score in ranking if score >= k - 1
        )


@pytest.mark.parametrize("scale", [1, 1e-21, 1e-12, 1e10, 1e17])
def test_float32_prefilter_preserves_near_ties(scale):
    rng = np.random.default_rng(0)
    pages = rng.normal(size=(9000, 64))
    pages[::90] = 4 * pages[0] + rng.normal(size=(100, 64)) * 1e-6
    queries, pages = (
        (matrix * scale).astype(np.float32)
        for matrix in (pages[0] + rng.normal(size=(150, 64)), pages)
    )
    scores = (queries.astype(float) @ pages.astype(float).T).astype(np.float32)
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    assert [
        hit[2] for hit in get_tile_top_k(queries, pages, 10)
    ] == expected.ravel().tolist()


def test_oversized_vectors_are_fully_scored_without_padding_other_vectors():
    queries, pages = (
        [[1.0, 2.0]] * count + [[1.0] * 1_000_000] for count in (20, 3000)
    )
    assert scoring.InnerProductScorer(
        make_embedding_table(queries), make_embedding_table(pages)
    ).pages.shape == (3001, 2)
    assert get_tile_top_k(queries, pages, 1)[-2:] == [
        (19, 1, 0, 5.0),
        (20, 1, 3000, 1e6),
    ]


def test_tiled_top_k(spark, odd, closed_storage):
    collection = Collection(spark, odd)
    hits = exact.nearest_pages(
        collection.query_vectors(), collection.page_vectors(), tiling=SMALL_TILES
    )
    assert "FlatMapGroupsInArrow" in physical_plan(hits)
    assert_matches_sql(hits.select(*RANKED_HIT_COLUMNS), odd, search_sql.NEAREST_PAGES)


def test_task_can_process_multiple_tiles(spark, odd, monkeypatch, closed_storage):
    monkeypatch.setattr(tiles, "MAX_TASKS", 4)
    collection = Collection(spark, odd)
    hits = exact.nearest_pages(
        collection.query_vectors(), collection.page_vectors(), tiling=SMALL_TILES
    )
    assert_matches_sql(hits.select(*RANKED_HIT_COLUMNS), odd, search_sql.NEAREST_PAGES)


@pytest.mark.parametrize(
    "limit, step", [(72, "MapInArrow"), (71, "FlatMapGroupsInArrow")]
)
def test_small_query_side_is_broadcast_only_within_limit(
    spark, sample, closed_storage, limit, step
):
    queries, pages = Collection(spark, sample).usable_vectors(64)
    tiling = TilingConfig(broadcast=limit, query_block=100, page_block=10_000)
    hits = exact.nearest_pages(
        queries.orderBy("query_id").limit(1), pages, tiling=tiling
    )
    assert step in physical_plan(hits)
    first_query = dict(
        [min(brute_force.load_valid_vectors(sample, "query_vectors").items())]
    )
    expected = brute_force.nearest(
        first_query, brute_force.load_valid_vectors(sample, "page_vectors"), 10
    )
    assert_same_rows(collect_rows(hits.select(*RANKED_HIT_COLUMNS)), expected)


def test_tiled_threshold_search(spark, odd, tasks_open_files):
    pairs = exact.pages_above_threshold(
        *Collection(spark, odd).usable_vectors(64), 0.75, SMALL_TILES
    )
    assert_matches_sql(pairs, odd, search_sql.PAIRS_ABOVE_THRESHOLD)


def test_threshold_is_compared_without_rounding(spark):
    queries = spark.createDataFrame(awkward.table("query_vectors", [("q", [1.0])]))
    pages = spark.createDataFrame(
        awkward.table("page_vectors", [("just below", [0.7]), ("equal", [0.75])])
    )
    for threshold in (0.7, 0.75):
        assert collect_rows(exact.pages_above_threshold(queries, pages, threshold)) == [
            ("q", "equal", 0.75)
        ]


def test_tiled_ranks_with_skewed_judgments(spark, odd, monkeypatch, tasks_open_files):
    monkeypatch.setattr(exact, "_TARGETS_PER_ROW", 8)
    collection = Collection(spark, odd)
    relevant = get_relevant_pairs(collection.judgments())
    ranks = exact.rank_in_collection(
        relevant, *collection.usable_vectors(64), SMALL_TILES
    )
    assert_matches_sql(ranks, odd, evaluation_sql.RELEVANT_RANKS)


def count_higher_ranked_pages(queries, targets, pages, page_ids):
    target_lists = pa.array(
        targets,
        pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float32())])),
    )
    query_table = (
        make_embedding_table(queries)
        .append_column("query_id", pa.array(range(len(queries))))
        .append_column("targets", target_lists)
    )
    counts = exact._rank_count_kernel(
        query_table,
        make_embedding_table(pages).append_column("doc_id", pa.array(page_ids)),
    )
    return pa.concat_tables(counts)["ahead"].to_pylist()


@settings(deadline=None, max_examples=300, database=None)
@given(
    VECTORS,
    VECTORS,
    st.lists(
        st.tuples(st.integers(-1, 13), ELEMENTS.map(np.float32)), min_size=1, max_size=6
    ),
)
def test_rank_counts_match_brute_force_with_ties_duplicate_ids_and_invalid_vectors(
    queries, pages, targets
):
    page_ids = [index // 2 for index in range(len(pages))]
    targets_by_query = [targets[row % len(targets) :] for row in range(len(queries))]
    ranking = brute_force.nearest(
        dict(enumerate(queries)), dict(enumerate(pages)), len(pages)
    )

    def count_expected(row, doc_id, target_score):
        others = [
            (page_ids[page], score)
            for query, _, page, score in ranking
            if query == row and page_ids[page] != doc_id
        ]
        return sum(
            score > target_score or (score == target_score and other_id < doc_id)
            for other_id, score in others
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scoring, "SCORES_PER_PIECE", 30)
        patch.setattr(scoring.InnerProductScorer, "SCORES_PER_STEP", 20)
        counts = count_higher_ranked_pages(queries, targets_by_query, pages, page_ids)
    assert counts == [
        count_expected(row, *target)
        for row, query_targets in enumerate(targets_by_query)
        for target in query_targets
    ]


def test_ranking_scans_pages_once_for_many_queries(monkeypatch):
    shapes = []
    block_scores = scoring.InnerProductScorer._block_scores

    def spy_block_scores(self, rows, columns):
        scores = block_scores(self, rows, columns)
        shapes.append(scores.shape)
        return scores

    monkeypatch.setattr(scoring.InnerProductScorer, "_block_scores", spy_block_scores)
    count_higher_ranked_pages(
        make_clustered_vectors(100, 1),
        [[(0, 0.5)]] * 100,
        make_clustered_vectors(30_000, 2),
        range(30_000),
    )
    assert sum(n_pages for _, n_pages in shapes) == 30_000
    assert max(map(math.prod, shapes)) <= scoring.SCORES_PER_PIECE


def test_keyword_search_with_frequent_tokens_across_blocks(
    spark, tmp_path, monkeypatch, no_broadcast
):
    monkeypatch.setattr("pagequarry.operators.search.sweeps.TRIAL_STRIDE", 2)
    rng = np.random.default_rng(0)

    def make_texts(prefix, count, n_words):
        return [
            (
                f"{prefix}{n}",
                " ".join(f"w{word % 900}" for word in rng.zipf(1.2, n_words)),
            )
            for n in range(count)
        ]

    awkward.write_table(tmp_path, "page_texts", make_texts("page", 9000, 12))
    awkward.write_table(tmp_path, "search_queries", make_texts("query", 300, 3))
    collection = Collection(spark, str(tmp_path))
    tiling = TilingConfig(broadcast=0, query_block=2000, page_block=10_000)
    hits = keyword.bm25_search(
        collection.search_queries(), collection.page_texts(), tiling=tiling
    )
    assert_matches_sql(
        hits.select("query_id", "rank", "doc_id", "score"),
        tmp_path,
        search_sql.BM25_HITS,
    )


def test_token_on_every_page_does_not_produce_cartesian_product(spark, tmp_path):
    pages = [(f"p{n}", f"the w{n % 100}" + " pad" * (n // 20)) for n in range(2000)]
    awkward.write_table(tmp_path, "page_texts", pages)
    awkward.write_table(
        tmp_path,
        "search_queries",
        [("bare", "the"), *((f"q{n}", f"the w{n}") for n in range(100))],
    )
    collection = Collection(spark, str(tmp_path))
    scored = materialize(
        keyword.score_candidates(
            collection.search_queries(), collection.page_texts(), 10
        ),
        "scored",
    )
    assert scored.count() <= 101 * 2000 / 100
    hits = exact.rank_hits(scored, 10, "score").select(
        "query_id", "rank", "doc_id", "score"
    )
    assert_matches_sql(hits, tmp_path, search_sql.BM25_HITS)
