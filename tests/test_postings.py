"""Tests that BM25 pruning drops no hits and that candidate counts grow slower than queries x pages."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagequarry.errors import InputError
from pagequarry.operators.search import keyword
from pagequarry.operators.search.tiles import TilingConfig
from tests.support.checks import physical_plan, collect_rows
from tests.support.tiles import track_tile_counts

# Small integer weights sum exactly in any order and produce many ties.
TERM_WEIGHTS = st.dictionaries(
    st.sampled_from("abcdefg"), st.integers(1, 4).map(float), min_size=1
)


def make_terms_table(rows, value_col):
    return pa.table(
        {
            "tokens": [list(row) for row in rows],
            value_col: [list(row.values()) for row in rows],
        }
    )


def collection(spark, n_queries, n_pages):
    rng = np.random.default_rng(0)

    def make_texts(n_rows, n_words):
        return [
            (f"{n}", " ".join(f"w{word % 900}" for word in rng.zipf(1.2, n_words)))
            for n in range(n_rows)
        ]

    queries = spark.createDataFrame(
        make_texts(n_queries, 6), "query_id string, query_text string"
    )
    return queries, spark.createDataFrame(
        make_texts(n_pages, 30), "doc_id string, text_ocr string"
    )


@given(
    TERM_WEIGHTS,
    st.lists(TERM_WEIGHTS, min_size=1, max_size=40),
    st.integers(1, 4),
    st.integers(0, 25),
)
@settings(deadline=None, max_examples=300)
def test_tile_returns_top_k_pages_meeting_min_score(query, pages, k, min_score):
    scores = [
        sum(weight * page.get(token, 0) for token, weight in query.items())
        for page in pages
    ]
    expected = sorted(
        (-score, idx)
        for idx, score in enumerate(scores)
        if score and score >= min_score
    )[:k]
    top_k = keyword.Bm25Scores(
        make_terms_table([query], "weights"), make_terms_table(pages, "impacts")
    ).best(0, k, min_score)
    assert list(zip(-top_k.scores, top_k.columns)) == expected


def test_candidate_count_grows_sublinearly_with_query_page_pairs(spark):
    small, large = (
        keyword.score_candidates(*collection(spark, 50 * scale, 2000 * scale), 10)
        for scale in (1, 4)
    )
    assert "Join" not in physical_plan(large)
    assert large.count() < 8 * small.count()


def test_rising_score_thresholds_prune_more_pairs_in_later_blocks(spark, monkeypatch):
    tile_counts = track_tile_counts(monkeypatch, keyword.Bm25Scores)
    counts_by_scale = []
    for scale in (1, 4):
        keyword.score_candidates(
            *collection(spark, 50, 8000 * scale),
            10,
            tiling=TilingConfig(page_block=50_000),
        )
        counts_by_scale.append((tile_counts.pop("scored"), tile_counts.pop("read")))
    scored_growth, read_growth = np.divide(counts_by_scale[1], counts_by_scale[0])
    assert scored_growth < 2.5 and read_growth < 4


def test_pages_and_queries_without_tokens(spark):
    queries = spark.createDataFrame(
        [("q", "word"), ("none", "?")], "query_id string, query_text string"
    )
    texts = spark.createDataFrame(
        [("blank", " "), ("null", None)], "doc_id string, text_ocr string"
    )
    assert not collect_rows(keyword.bm25_search(queries, texts))
    with pytest.raises(InputError):
        keyword.bm25_search(queries, texts, k=0)
