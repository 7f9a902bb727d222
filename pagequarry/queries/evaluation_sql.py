"""Reference DuckDB SQL for the evaluation queries."""

from pagequarry.queries.collection_sql import (
    FULL_RANKING_CTES,
    HAS_TEXT,
    OCR_STATUS,
    RELEVANCE_CTES,
    SIMILARITY,
    VALID_EMBEDDING,
)
from pagequarry.queries.search_sql import BM25_HITS

STORED_RUN_PRECISION = f"WITH {RELEVANCE_CTES} SELECT *, avg(precision_at_10) OVER () AS mean_precision FROM precisions"

RANKING_METRICS = f"""
WITH {RELEVANCE_CTES},
    pages AS (
        SELECT query_id, grade, rank,
               row_number() OVER (PARTITION BY query_id ORDER BY rank NULLS LAST) AS found_so_far,
               row_number() OVER (PARTITION BY query_id ORDER BY grade DESC) AS ideal_rank
        FROM relevant
        LEFT JOIN (SELECT query_id, doc_id, min(rank) AS rank FROM run_hits WHERE rank BETWEEN 1 AND 10 GROUP BY ALL)
        USING (query_id, doc_id))
SELECT query_id, count(*) AS n_relevant, count(rank) / count(*) AS recall,
       coalesce(1 / min(rank), 0) AS reciprocal_rank,
       coalesce(sum(found_so_far / rank), 0) / count(*) AS average_precision,
       coalesce(sum(grade / log2(rank + 1)), 0) / sum(grade / log2(ideal_rank + 1)) FILTER (ideal_rank <= 10) AS ndcg
FROM pages GROUP BY query_id
"""

METRICS_BY_CUTOFF = f"""
WITH {RELEVANCE_CTES},
    cutoffs AS (SELECT k::INT AS k FROM range(1, 51) numbers(k)),
    per_query AS (
        SELECT k, query_id, coalesce(avg(is_relevant) FILTER (rank BETWEEN 1 AND k), 0) AS precision,
               count(DISTINCT doc_id) FILTER (rank BETWEEN 1 AND k AND is_relevant = 1) AS found
        FROM cutoffs, flagged_hits GROUP BY ALL)
SELECT k, avg(precision) AS mean_precision, avg(found / n_relevant) AS mean_recall, avg((found > 0)::INT) AS hit_rate
FROM cutoffs LEFT JOIN per_query USING (k)
LEFT JOIN (SELECT query_id, count(*) AS n_relevant FROM relevant GROUP BY ALL) USING (query_id)
GROUP BY k
"""

RUN_COMPARISON = f"""
WITH {FULL_RANKING_CTES}, {RELEVANCE_CTES},
    fresh AS (
        SELECT query_id, count(grade) / count(*) AS new_precision, count(old.doc_id)::INT AS n_shared
        FROM ranking LEFT JOIN relevant USING (query_id, doc_id)
        LEFT JOIN (SELECT DISTINCT query_id, doc_id FROM run_hits WHERE rank BETWEEN 1 AND 10) old
        USING (query_id, doc_id)
        WHERE rank <= 10 GROUP BY query_id)
SELECT query_id, precision_at_10 AS old_precision, new_precision, new_precision - precision_at_10 AS delta,
       coalesce(n_shared, 0) AS n_shared
FROM precisions FULL JOIN fresh USING (query_id)
"""

_CANDIDATE_RUN_CTES = f"""{FULL_RANKING_CTES},
    listed AS (
        SELECT run, query_id, doc_id, min(rank) AS rank
        FROM (SELECT 'stored' AS run, query_id, doc_id, rank FROM run_hits
              UNION ALL SELECT 'vector', query_id, doc_id, rank FROM ranking
              UNION ALL SELECT 'keyword', query_id, doc_id, rank FROM ({BM25_HITS}))
        WHERE rank BETWEEN 1 AND 10 GROUP BY ALL)"""

LEADERBOARD = f"""
WITH {_CANDIDATE_RUN_CTES}, {RELEVANCE_CTES},
    pages AS (
        SELECT run, query_id, grade, rank,
               row_number() OVER (PARTITION BY run, query_id ORDER BY rank NULLS LAST) AS found_so_far,
               row_number() OVER (PARTITION BY run, query_id ORDER BY grade DESC) AS ideal_rank
        FROM (SELECT *, unnest(['stored', 'vector', 'keyword']) AS run FROM relevant)
        LEFT JOIN listed USING (run, query_id, doc_id)),
    per_query AS (
        SELECT run, count(rank) / count(*) AS recall, coalesce(1 / min(rank), 0) AS reciprocal_rank,
               coalesce(sum(found_so_far / rank), 0) / count(*) AS average_precision,
               coalesce(sum(grade / log2(rank + 1)), 0) AS gain,
               sum(grade / log2(ideal_rank + 1)) FILTER (ideal_rank <= 10) AS ideal
        FROM pages GROUP BY run, query_id)
SELECT run, count(*) AS n_queries, avg((recall > 0)::INT) AS hit_rate, avg(recall) AS mean_recall,
       avg(reciprocal_rank) AS mean_reciprocal_rank, avg(average_precision) AS mean_average_precision,
       avg(gain / ideal) AS mean_ndcg
FROM per_query GROUP BY run
"""

UNJUDGED_HITS = f"""
WITH {_CANDIDATE_RUN_CTES}
SELECT query_id, doc_id, min(rank) AS best_rank, count(*)::INT AS n_runs, string_agg(run, ',' ORDER BY run) AS runs
FROM listed
ANTI JOIN (SELECT query_id, corpus_id AS doc_id FROM judgments WHERE score IS NOT NULL) USING (query_id, doc_id)
GROUP BY ALL
"""

LABEL_PRECISION = f"""
WITH labelled AS (SELECT * FROM embeddings WHERE label IS NOT NULL AND {VALID_EMBEDDING}),
    hits AS (
        SELECT q.vec_id, q.label, (q.label = p.label)::INT AS is_relevant
        FROM labelled q JOIN labelled p ON q.vec_id <> p.vec_id
        QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY {SIMILARITY} DESC, p.vec_id) <= 10)
SELECT vec_id, label, sum(is_relevant)::BIGINT AS relevant_retrieved, count(*) AS k_retrieved,
       avg(is_relevant) AS precision_at_10
FROM hits GROUP BY ALL
"""

RELEVANT_RANKS = f"""
WITH {FULL_RANKING_CTES}, {RELEVANCE_CTES}
SELECT query_id, doc_id, similarity, rank::BIGINT AS rank FROM ranking JOIN relevant USING (query_id, doc_id)
"""

SIMILARITY_BY_GRADE = f"""
WITH {FULL_RANKING_CTES}
SELECT grade, count(*) AS n_pairs, avg(similarity) AS mean_similarity, stddev_pop(similarity) AS std_similarity,
       min(similarity) AS min_similarity, max(similarity) AS max_similarity
FROM (SELECT query_id, corpus_id AS doc_id, max(score) AS grade FROM judgments GROUP BY ALL)
JOIN scores USING (query_id, doc_id) WHERE grade IS NOT NULL GROUP BY grade
"""

CONSOLIDATED_JUDGMENTS = """
SELECT query_id, corpus_id AS doc_id, count(*) AS n_judgments, max(score) AS score,
       count(*) FILTER (score > 0) > 0 AS is_relevant, count(DISTINCT score) > 1 AS has_conflict,
       query_id IN (SELECT id FROM search_queries) AS known_query,
       corpus_id IN (SELECT page_texts.doc_id FROM page_texts) AS known_page
FROM judgments WHERE query_id IS NOT NULL AND corpus_id IS NOT NULL GROUP BY query_id, corpus_id
"""

MISS_CAUSES = f"""
WITH {RELEVANCE_CTES}
SELECT query_id, doc_id, best_rank,
       CASE WHEN best_rank <= 10 THEN 'found'
            WHEN best_rank > 10 THEN 'ranked_low'
            WHEN query_id NOT IN (SELECT query_id FROM run_hits) THEN 'query_not_run'
            WHEN status IS NULL THEN 'no_text'
            WHEN status <> 'ok' THEN 'ocr_' || status
            WHEN coalesce(len(embedding), 0) = 0 THEN 'no_vector'
            ELSE 'not_retrieved' END AS cause
FROM relevant
LEFT JOIN (SELECT query_id, doc_id, min(rank) AS best_rank FROM run_hits GROUP BY ALL) USING (query_id, doc_id)
LEFT JOIN (SELECT doc_id, {OCR_STATUS} AS status FROM page_texts) USING (doc_id)
LEFT JOIN page_vectors USING (doc_id)
"""

STAGE_COVERAGE = f"""
WITH known(page) AS (
    SELECT id FROM scans UNION SELECT doc_id FROM page_texts UNION SELECT doc_id FROM page_vectors
    UNION SELECT corpus_id FROM judgments UNION SELECT doc_id FROM run_hits)
SELECT *, count(*) AS n_pages FROM (
    SELECT EXISTS (FROM scans WHERE id = page) AS has_scan,
           EXISTS (FROM page_texts WHERE doc_id = page AND {HAS_TEXT}) AS has_text,
           EXISTS (FROM page_vectors WHERE doc_id = page AND len(embedding) > 0) AS has_vector,
           EXISTS (FROM judgments WHERE corpus_id = page AND score > 0) AS is_relevant,
           EXISTS (FROM run_hits WHERE doc_id = page) AS is_retrieved
    FROM known WHERE page IS NOT NULL)
GROUP BY ALL
"""

PAGE_EXPOSURE = f"""
WITH {RELEVANCE_CTES}
SELECT doc_id, text_ocr, count(DISTINCT query_id) AS n_queries,
       count(DISTINCT query_id) FILTER (is_relevant = 1) AS n_relevant, min(rank) AS best_rank,
       n_queries / (SELECT count(*) FROM precisions) AS query_share
FROM flagged_hits LEFT JOIN page_texts USING (doc_id) WHERE rank BETWEEN 1 AND 10 GROUP BY doc_id, text_ocr
"""

STORED_RUN_VALIDATION = """
WITH rises AS (
    SELECT query_id, rank, true AS rises FROM run_hits WHERE isfinite(similarity)
    QUALIFY similarity > lag(similarity) OVER (PARTITION BY query_id ORDER BY rank))
SELECT query_id, count(*) AS n_hits, list(rank::BIGINT ORDER BY rank) = range(1, count(*) + 1) AS ranks_complete,
       count(*) - count(DISTINCT doc_id) AS n_repeated,
       count(*) FILTER (similarity IS NULL OR NOT isfinite(similarity)) AS n_bad_scores,
       count(rises) AS n_out_of_order, count(*) - count(page_texts.doc_id) AS n_unknown_pages,
       query_id IN (SELECT id FROM search_queries) AS known_query
FROM run_hits LEFT JOIN rises USING (query_id, rank) LEFT JOIN page_texts USING (doc_id) GROUP BY query_id
"""
