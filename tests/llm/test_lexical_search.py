import math
import re
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagequarry.llm import lexical_search, queries, queries_sql
from pagequarry.llm.lexical_search import Bm25, build_index, count_terms, rank_documents
from pagequarry.llm.posting_blocks import BlockedPostingList, Shard
from pagequarry.llm.words import split_words
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    with_colliding_columns,
)
from tests.support.checks import assert_matches_sql, assert_same_rows, collect_rows


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_ranking(documents, query_rows, k, k1=20, b=50):
    term_counts = [
        (doc_id, Counter(words_of(text)))
        for doc_id, text in documents
        if words_of(text)
    ]
    n_docs = len(term_counts)
    total_words = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        for term, df in doc_freqs.items()
    }
    terms_by_query, hits = defaultdict(set), []
    for query_id, text in query_rows:
        terms_by_query[query_id].update(words_of(text))
    for query_id, terms in terms_by_query.items():
        scores = Counter()
        for doc_id, tf in term_counts:
            length_norm = k1 * (100 - b + b * tf.total() * n_docs // total_words)
            score = sum(
                idf[term] * (10**9 * tf[term] // (1000 * tf[term] + length_norm))
                for term in terms & tf.keys()
            )
            scores[doc_id] = max(scores[doc_id], score)
        top_k = sorted(
            (-score, doc_id)
            for doc_id, score in scores.items()
            if score and doc_id is not None
        )[:k]
        hits += [
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_k, start=1)
        ]
    return hits


def generate_zipf_texts(seed, count, length):
    rng = np.random.default_rng(seed)
    samples = (rng.zipf(1.3, rng.integers(1, length)) % 700 for _ in range(count))
    return [
        (n, " ".join(f"w{word}" for word in words)) for n, words in enumerate(samples)
    ]


def run_ranking(spark, documents, query_rows, *args):
    documents_df, queries_df = (
        with_colliding_columns(make_documents_df(spark, rows))
        for rows in (documents, query_rows)
    )
    return collect_rows(
        rank_documents(
            documents_df, queries_df.withColumnRenamed("doc_id", "query_id"), *args
        )
    )


@given(st.lists(st.none() | st.text("aZ09_ .\n\x7fÉé語@[`{")))
@settings(deadline=None)
def test_split_words_respects_text_boundaries(texts):
    assert split_words(pa.array(["x", *texts], pa.string())[1:]).to_pylist() == list(
        map(words_of, texts)
    )


def test_sample_matches_sql(spark, sample):
    assert_matches_sql(
        queries.benchmark_matches(spark, sample), sample, queries_sql.BM25_TOP_K_SQL
    )


def test_ranking_with_many_ties_matches_brute_force_across_shards_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", 250)
    monkeypatch.setattr(lexical_search, "BATCH_TERMS", 300)
    documents = generate_zipf_texts(0, 3000, 60)
    query_rows = generate_zipf_texts(1, 25, 15)
    documents[::3] = [(doc_id, query_rows[0][1]) for doc_id, _ in documents[::3]]
    query_rows.append((99, " ".join(f"w{n}" for n in range(200))))
    expected = brute_force_ranking(documents, query_rows, 7, k1=12, b=75)
    assert_same_rows(
        run_ranking(spark, documents, query_rows, 7, Bm25(12, 75)), expected
    )


@pytest.mark.parametrize("scan_terms, n_scans", [(1000, 1), (100, 2)])
def test_corpus_scan_is_shared_across_batches(spark, monkeypatch, scan_terms, n_scans):
    monkeypatch.setattr(lexical_search, "SCAN_TERMS", scan_terms)
    monkeypatch.setattr(lexical_search, "BATCH_TERMS", 50)
    for name in ("count_terms", "build_index"):
        monkeypatch.setattr(
            lexical_search, name, Mock(wraps=getattr(lexical_search, name))
        )
    documents = [*generate_zipf_texts(4, 300, 60), *make_edge_case_rows()]
    query_rows = [
        (n, f"absent w1 w{n + 2} w{n + 30} w{n + 60} w{n + 90}") for n in range(20)
    ]
    assert_same_rows(
        run_ranking(spark, documents, query_rows, 5),
        brute_force_ranking(documents, query_rows, 5),
    )
    assert (
        lexical_search.count_terms.call_count == n_scans
        and lexical_search.build_index.call_count >= 3
    )


def test_block_max_bounds_every_score_and_prunes_most_documents(spark):
    documents = generate_zipf_texts(2, 4000, 60)
    query_rows = generate_zipf_texts(3, 20, 12)
    query_terms = pa.array([list(set(words_of(text))) for _, text in query_rows])
    index = build_index(
        count_terms(
            make_documents_df(spark, documents), query_terms.flatten().unique()
        ),
        query_terms,
    )
    shard = Shard(index.vectors.toArrow(), index.queries)
    postings = {
        term: BlockedPostingList(*map(np.array, fields))
        for _, term, *fields in collect_rows(index.lists)
    }
    n_matching = n_unpruned = 0
    for terms in index.queries.terms:
        scores = shard.impacts[:, terms] @ index.queries.weights[terms]
        bounds = shard.bounds(terms, postings)
        assert (bounds >= scores).all()
        n_matching = n_matching + np.count_nonzero(scores)
        n_unpruned = n_unpruned + np.count_nonzero(bounds >= np.sort(scores)[-10])
    assert n_unpruned < n_matching / 10


def test_handles_edge_case_documents_and_queries(spark):
    documents = [
        *make_edge_case_rows(),
        (7, "ÉCOLE école snake_case"),
        (8, "…"),
        (9, "?!"),
    ]
    query_rows = [
        *make_edge_case_rows(),
        (1, "École, SNAKE"),
        (2, "absent"),
        (3, "… one"),
    ]
    assert_same_rows(
        run_ranking(spark, documents, query_rows),
        brute_force_ranking(documents, query_rows, 50),
    )


@pytest.mark.parametrize(
    "documents, asked",
    [([], [(1, "word")]), ([(1, "word")], []), ([(1, None)], [(1, None)])],
)
def test_empty_or_null_input_returns_no_hits(spark, documents, asked):
    assert run_ranking(spark, documents, asked) == []
