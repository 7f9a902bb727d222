"""Tests that token-level index search returns exactly the same hits as brute-force scoring."""

import os
import re

import numpy as np
import pytest

from pagequarry.errors import InputError
from pagequarry.operators.search.exact import rank_hits
from pagequarry.operators.search.late_interaction import (
    MaxSimScores,
    build_token_index,
    score_contenders,
    search_token_index,
)
from pagequarry.operators.search.tiles import TilingConfig
from pagequarry.plans import indexing
from tests.support.checks import assert_same_rows, collect_rows
from tests.support.tiles import track_tile_counts

HIT_COLUMNS = "query_id", "rank", "doc_id", "score"


def brute_force_top_k(queries, texts, token_vectors, k=10):
    weights = dict(token_vectors)

    def iter_token_matrices(rows):
        for key, text in rows:
            tokens = [token.lower() for token in re.findall("[A-Za-z0-9]+", text or "")]
            if vectors := [weights[token] for token in tokens if token in weights]:
                yield key, np.array(vectors)

    pages, hits = dict(iter_token_matrices(texts)), []
    for query_id, query in iter_token_matrices(queries):
        scores = {
            doc_id: float(np.float32((query @ page.T).max(axis=1).sum()))
            for doc_id, page in pages.items()
        }
        ranking = sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
        hits += [(query_id, rank, *hit) for rank, hit in enumerate(ranking, start=1)]
    return hits


def build_queries_and_index(spark, queries, texts, token_vectors):
    pages = spark.createDataFrame(texts, "doc_id string, text_ocr string")
    index = build_token_index(
        pages,
        spark.createDataFrame(token_vectors, "token string, weights array<float>"),
    )
    return spark.createDataFrame(queries, "query_id string, query_text string"), index


def test_search_counts_repeated_query_tokens_and_ranks_pages_without_similar_tokens(
    spark,
):
    vectors = [("up", [0.0, 2.0]), ("down", [0.0, -1.0]), ("right", [3.0, 0.0])]
    texts = [
        ("a", "down"),
        ("b", "x " * 900 + "UP down"),
        ("c", None),
        ("d", "unknown"),
        ("e", "down down"),
    ]
    queries = [("q", "Up right up"), ("none", "unknown"), ("null", None)]
    hits = search_token_index(
        *build_queries_and_index(spark, queries, texts, vectors), probes=1
    ).select(*HIT_COLUMNS)
    assert sorted(collect_rows(hits)) == [
        ("q", 1, "b", 8.0),
        ("q", 2, "a", -4.0),
        ("q", 3, "e", -4.0),
    ]


def test_search_prunes_most_pairs_when_all_pages_share_a_token(
    spark, monkeypatch, no_broadcast
):
    tile_counts = track_tile_counts(monkeypatch, MaxSimScores)
    rng = np.random.default_rng(5)
    vectors = [
        (f"w{n}", rng.normal(size=48).astype(np.float32).tolist()) for n in range(120)
    ]

    def make_text(length):
        return " ".join(f"w{n}" for n in [0, *rng.integers(1, len(vectors), length)])

    texts = [(f"p{n}", make_text(10)) for n in range(500)]
    queries = [(f"q{n}", make_text(5)) for n in range(20)]
    scored = score_contenders(
        *build_queries_and_index(spark, queries, texts, vectors), k=3
    )
    assert_same_rows(
        collect_rows(rank_hits(scored, 3, "score").select(*HIT_COLUMNS)),
        brute_force_top_k(queries, texts, vectors, 3),
    )
    assert scored.count() <= tile_counts["scored"] < 0.1 * len(queries) * len(texts)


def test_tiled_search_matches_brute_force_with_negative_and_tied_scores(
    spark, tasks_open_files
):
    rng = np.random.default_rng(1)
    vectors = [
        (f"w{n}", rng.integers(-2, 3, 4).astype(float).tolist()) for n in range(60)
    ]
    token_sets = sorted(
        {tuple(sorted(set(rng.integers(0, 60, 1 + n % 3)))) for n in range(700)}
    )
    texts = [
        (f"p{n}", " ".join(f"w{word}" for word in words))
        for n, words in enumerate(token_sets)
    ]
    vectors = [(word, [*weights, 1.0]) for word, weights in vectors] + [
        ("against", [0.0, 0.0, 0.0, 0.0, -40.0])
    ]
    queries = [(f"q{n}", f"w{n} w{59 - n}" + " against" * (n % 2)) for n in range(40)]
    tiling = TilingConfig(broadcast=0, query_block=300, page_block=600)
    scored = score_contenders(
        *build_queries_and_index(spark, queries, texts, vectors), k=4, tiling=tiling
    )
    assert_same_rows(
        collect_rows(rank_hits(scored, 4, "score").select(*HIT_COLUMNS)),
        brute_force_top_k(queries, texts, vectors, 4),
    )


def test_duplicate_pages_are_indexed_once_and_ties_break_by_lowest_doc_id(spark):
    vectors = [("up", [0.0, 2.0]), ("down", [0.0, -1.0]), ("right", [3.0, 0.0])]
    texts = [
        (f"p{n:04}", ("up down", "DOWN up up", "up", "right")[n % 4])
        for n in range(4000)
    ]
    queries, index = build_queries_and_index(spark, [("q", "up")], texts, vectors)
    assert index.pages.count() == 3
    hits = collect_rows(
        search_token_index(queries, index, k=5).select("rank", "doc_id")
    )
    assert sorted(hits) == list(
        enumerate(["p0000", "p0001", "p0002", "p0004", "p0005"], start=1)
    )


def test_partially_rebuilt_index_is_rejected(spark, odd, tmp_path):
    indexing.index_page_tokens(
        spark,
        f"{odd}/page_texts.parquet",
        f"{odd}/token_vectors.parquet",
        str(tmp_path),
    )
    os.utime(tmp_path / "pages" / "_SUCCESS", (1, 1))
    with pytest.raises(InputError, match="complete index"):
        indexing.read_token_index(spark, str(tmp_path))
