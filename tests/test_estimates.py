"""Test that approximate and model-based results stay within their stated error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from pagequarry.queries import (
    evaluation,
    evaluation_sql,
    layout,
    layout_sql,
    learning,
    search_sql,
)
from pagequarry.queries.collection_sql import VALID_BOX
from tests.support import brute_force
from tests.support.checks import collect_rows, run_sql, stored


def validate_and_compute_recall(
    rows, exact_scores, k, tolerance=lambda query, page: 1e-5
):
    """Validate ranked lists against the exact scores and return the fraction of rows in the true top `k`."""
    hits_by_query = brute_force.group_by_first_column(rows)
    n_correct = 0
    assert set(hits_by_query) == {
        query for query, scores in exact_scores.items() if scores
    }
    for query, hits in hits_by_query.items():
        top_scores = sorted(exact_scores[query].values(), reverse=True)[:k]
        assert [rank for rank, _, _ in hits] == list(range(1, len(top_scores) + 1))
        assert len({page for _, page, _ in hits}) == len(hits)
        assert hits == sorted(hits, key=lambda hit: (-hit[2], hit[1]))
        for _, page, score in hits:
            assert abs(score - exact_scores[query][page]) <= tolerance(query, page)
            n_correct += exact_scores[query][page] >= top_scores[-1] - 1e-5
    return n_correct / len(rows) if rows else 1.0


def compute_dot_products(queries, pages):
    return {
        query: {page: q @ p for page, p in pages.items() if page != query}
        for query, q in queries.items()
    }


def assert_clusters_converged(vectors, clusters, distances, k):
    if not len(vectors):
        return
    vectors, clusters = np.array(vectors), np.array(clusters)
    cluster_ids = sorted(set(clusters))
    assert cluster_ids == list(range(min(k, len(np.unique(vectors, axis=0)))))
    squared_distances = np.array(
        [
            np.square(vectors - vectors[clusters == n].mean(axis=0)).sum(axis=1)
            for n in cluster_ids
        ]
    )
    assigned_distances = squared_distances[clusters, np.arange(len(clusters))]
    assert assigned_distances == pytest.approx(distances, abs=1e-8)
    assert np.mean(assigned_distances <= squared_distances.min(axis=0) + 1e-12) >= 0.98
    assert len({(tuple(vector), n) for vector, n in zip(vectors, clusters)}) == len(
        set(map(tuple, vectors))
    )


def test_similar_layouts(spark, folder):
    vectors = {
        path: vector.astype(float)
        for path, vector in brute_force.image_vectors(folder).items()
    }
    exact_scores = {
        a: {b: -np.linalg.norm(vectors[a] - vectors[b]) for b in vectors if b != a}
        for a in vectors
    }
    hits = [
        (*row[:3], -row[3])
        for row in collect_rows(layout.similar_layout_search(spark, folder))
    ]
    assert validate_and_compute_recall(hits, exact_scores, 5) >= 0.9


def test_area_percentiles(spark, folder):
    regions = run_sql(
        folder,
        f"SELECT category_id, area FROM ({layout_sql.LATEST_REGIONS}) WHERE isfinite(area)",
    )
    areas = brute_force.group_by_first_column(
        [tuple(row.values()) for row in regions.to_pylist()]
    )
    estimates = brute_force.group_by_first_column(
        collect_rows(layout.approximate_area_quantiles(spark, folder))
    )
    assert set(estimates) == set(areas)
    for category, rows in estimates.items():
        values = np.ravel(areas[category])
        assert [row[:2] for row in rows] == [
            (percent, len(values)) for percent in (5, 25, 50, 75, 95)
        ]
        for percent, n_values, area in rows:
            assert area in values
            assert (values < area).sum() <= (percent + 1) / 100 * n_values + 1
            assert (values <= area).sum() >= (percent - 1) / 100 * n_values - 1


def test_distinct_counts(spark, folder):
    hits, judgments = (
        [row[:2] for row in stored(folder, table)]
        for table in ("run_hits", "judgments")
    )
    sources = {"hits": hits, "judgments": judgments, "both": hits + judgments}
    rows = collect_rows(evaluation.approximate_overview_counts(spark, folder))
    assert sorted(row[0] for row in rows) == sorted(sources)
    for source, n_rows, *estimates in rows:
        pairs = sources[source]
        distinct = (
            {q for q, _ in pairs} - {None},
            {p for _, p in pairs} - {None},
            {p for p in pairs if None not in p},
        )
        assert n_rows == len(pairs)
        assert estimates == pytest.approx(list(map(len, distinct)), rel=0.03)


def test_precision_interval(spark, folder):
    values = run_sql(folder, evaluation_sql.STORED_RUN_PRECISION)[
        "precision_at_10"
    ].to_numpy()
    [(n_queries, mean, low, high)] = collect_rows(
        evaluation.mean_precision_interval(spark, folder)
    )
    assert n_queries == len(values)
    if not n_queries:
        assert (mean, low, high) == (None, None, None)
        return
    bootstrap_means = (
        np.random.default_rng(1).choice(values, (20_000, len(values))).mean(axis=1)
    )
    bounds = np.quantile(bootstrap_means, [0.01, 0.05, 0.95, 0.99])
    assert mean == pytest.approx(values.mean())
    assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_rerank_significance(spark, folder):
    relevant = brute_force.relevant(folder)
    baseline = {
        row["query_id"]: row
        for row in run_sql(folder, evaluation_sql.STORED_RUN_PRECISION).to_pylist()
    }
    reranked = brute_force.group_by_first_column(
        [
            tuple(row.values())
            for row in run_sql(folder, search_sql.RERANKED_HITS).to_pylist()
        ]
    )
    deltas = np.array(
        [
            np.mean([(query, hit[1]) in relevant for hit in reranked[query]])
            - baseline[query]["precision_at_10"]
            for query in sorted(baseline.keys() & reranked.keys())
        ]
    )
    [(*counts, mean, p_value)] = collect_rows(
        evaluation.rerank_significance(spark, folder)
    )
    assert counts == [len(deltas), (deltas > 0).sum(), (deltas < 0).sum()]
    if not len(deltas):
        assert (mean, p_value) == (None, None)
        return
    permuted_means = (
        np.random.default_rng(1).choice([-1, 1], (50_000, len(deltas))) * deltas
    ).mean(axis=1)
    assert mean == pytest.approx(deltas.mean())
    assert p_value == pytest.approx(
        np.mean(np.abs(permuted_means) >= abs(deltas.mean()) - 1e-9), rel=0.1, abs=0.002
    )


def test_topic_clusters(spark, folder):
    pages = brute_force.load_valid_vectors(folder, "page_vectors")
    rows = collect_rows(learning.page_vector_clusters(spark, folder))
    assert sorted(row[0] for row in rows) == sorted(pages)
    assert_clusters_converged(
        [pages[row[0]] for row in rows],
        [row[1] for row in rows],
        [row[2] for row in rows],
        16,
    )


def test_template_clusters(spark, folder):
    profiles = [
        list(row.values())
        for row in run_sql(folder, layout_sql.PAGE_PROFILES).to_pylist()
    ]
    proportions = {
        row[0]: [n / sum(row[1:6]) for n in row[1:6]]
        for row in profiles
        if sum(row[1:6])
    }
    rows = collect_rows(learning.layout_template_clusters(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(proportions.items())
    assert_clusters_converged(
        *([row[column] for row in rows] for column in (1, 2, 3)), 8
    )


def test_projection(spark, folder):
    pages = brute_force.load_valid_vectors(folder, "page_vectors")
    rows = collect_rows(learning.page_vector_projection(spark, folder))
    assert sorted(doc_id for doc_id, _ in rows) == sorted(pages)
    if rows:
        vectors = np.array([pages[doc_id] for doc_id, _ in rows])
        coordinates = np.array([row[1] for row in rows])
        left_vectors, singular_values, _ = np.linalg.svd(
            vectors - vectors.mean(axis=0), full_matrices=False
        )
        assert np.abs(coordinates) == pytest.approx(
            np.abs(left_vectors[:, :16] * singular_values[:16]), abs=1e-6
        )


def test_region_classifier(spark, folder):
    labelled_sql = f"SELECT * FROM ({layout_sql.LATEST_REGIONS}) WHERE {VALID_BOX} AND category_id BETWEEN 1 AND 5"
    expected = [
        (row["image_id"], row["position"], row["category_id"])
        for row in run_sql(folder, labelled_sql).to_pylist()
    ]
    rows = collect_rows(learning.region_category_classifier(spark, folder))
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(
        1 <= predicted <= 5 and 0 <= confidence <= 1
        for *_, predicted, confidence in rows
    )
    if len(rows) > 1000:
        majority_class_count = max(Counter(row[2] for row in rows).values())
        assert sum(
            row[2] == row[3] for row in rows
        ) >= majority_class_count + 0.1 * len(rows)


def test_calibration(spark, folder):
    relevant = brute_force.relevant(folder)
    rows = collect_rows(learning.relevance_calibration(spark, folder))
    hits = [
        hit
        for hit in stored(folder, "run_hits")
        if hit[2] is not None and math.isfinite(hit[2])
    ]
    expected = [
        (query, rank, page, score, int((query, page) in relevant))
        for query, page, score, rank in hits
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    if rows:
        scores, labels, probabilities = np.array([row[3:] for row in rows]).T
        design = np.column_stack([np.ones(len(rows)), scores])
        weights = np.zeros(2)
        for _ in range(30):
            fitted = 1 / (1 + np.exp(-design @ weights))
            weights += np.linalg.solve(
                design.T * (fitted * (1 - fitted)) @ design,
                design.T @ (labels - fitted),
            )
        assert probabilities == pytest.approx(fitted, rel=1e-6)


def test_learned_reranker(spark, folder):
    relevant = brute_force.relevant(folder)
    hits_by_query = brute_force.group_by_first_column(
        collect_rows(learning.learned_reranker(spark, folder))
    )
    candidates = brute_force.group_by_first_column(
        [(query, rank, page) for query, page, _, rank in stored(folder, "run_hits")]
    )
    assert set(hits_by_query) == set(candidates)
    precision_gains = []
    for query, hits in hits_by_query.items():
        pages = list(dict.fromkeys(page for _, page in candidates[query]))
        assert [hit[0] for hit in hits] == list(range(1, len(pages[:10]) + 1))
        assert hits == sorted(hits, key=lambda hit: (-hit[2], hit[1]))
        assert all(
            page in pages and is_relevant == ((query, page) in relevant)
            for _, page, _, is_relevant in hits
        )
        precision_gains.append(
            np.mean([hit[3] for hit in hits])
            - np.mean([(query, page) in relevant for page in pages[:10]])
        )
    if len(hits_by_query) >= 50:
        assert np.mean(precision_gains) >= 0.02
