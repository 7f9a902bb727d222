"""DuckDB reference SQL for the exact search queries, using brute-force scoring of every pair."""

from pagequarry.queries.collection_sql import (
    SIMILARITY_RANK,
    FULL_RANKING_CTES,
    RELEVANCE_CTES,
    SIMILARITY,
    VALID_VECTOR_CTES,
)

NEAREST_PAGES = f"""
WITH common_parts AS (
        SELECT query_id, doc_id, least(coalesce(len(q.embedding), 0), coalesce(len(p.embedding), 0)) AS n,
               coalesce(q.embedding, [])[:n]::DOUBLE[] AS a, coalesce(p.embedding, [])[:n]::DOUBLE[] AS b
        FROM query_vectors q, page_vectors p),
    scores AS (
        SELECT query_id, doc_id,
               coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(a, b)]), 0)::FLOAT AS similarity
        FROM common_parts WHERE list_count(a) = n AND list_count(b) = n)
SELECT query_id, {SIMILARITY_RANK}::INT AS rank, doc_id, similarity
FROM scores WHERE NOT isnan(similarity) QUALIFY rank <= 10
"""

NEAREST_PAGE_PRECISION = f"""
WITH {RELEVANCE_CTES}
SELECT query_id, count(grade) AS relevant_retrieved, count(*) AS k_retrieved, count(grade) / count(*) AS precision_at_10
FROM ({NEAREST_PAGES}) LEFT JOIN relevant USING (query_id, doc_id) GROUP BY query_id
"""

PAIRS_ABOVE_THRESHOLD = (
    f"WITH {FULL_RANKING_CTES} SELECT * FROM scores WHERE similarity >= 0.75"
)

PAIRS_BY_THRESHOLD = f"""
WITH {FULL_RANKING_CTES},
    verdicts AS (SELECT query_id, corpus_id AS doc_id, max(score) > 0 AS is_relevant FROM judgments GROUP BY ALL),
    pairs AS (SELECT * FROM verdicts JOIN scores USING (query_id, doc_id) WHERE is_relevant IS NOT NULL)
SELECT place / 20 AS threshold, count(is_relevant) AS n_pairs, count(*) FILTER (is_relevant) AS n_relevant,
       n_relevant / nullif(n_pairs, 0) AS precision,
       n_relevant / nullif((SELECT count(*) FROM pairs WHERE is_relevant), 0) AS recall
FROM range(-20, 21) numbers(place) LEFT JOIN pairs ON similarity::DOUBLE * 20 >= place GROUP BY place
"""

BM25_HITS = """
WITH words AS (SELECT doc_id, lower(unnest(regexp_extract_all(text_ocr, '[A-Za-z0-9]+'))) AS token FROM page_texts),
    asked AS (
        SELECT DISTINCT id AS query_id, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]+'))) AS token
        FROM search_queries),
    postings AS (
        SELECT doc_id, token, count(*)::DOUBLE AS f, count(*) OVER (PARTITION BY token)::DOUBLE AS holding,
               sum(count(*)) OVER (PARTITION BY doc_id)::DOUBLE AS page_length
        FROM words GROUP BY doc_id, token),
    totals AS (SELECT count(DISTINCT doc_id) AS n_pages, count(*) / n_pages AS mean_length FROM words),
    scores AS (
        SELECT query_id, doc_id,
               sum(ln(1 + (n_pages - holding + 0.5) / (holding + 0.5))
                   * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * page_length / mean_length)))::FLOAT AS similarity
        FROM asked JOIN postings USING (token), totals GROUP BY ALL)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, doc_id)::INT AS rank, doc_id,
       similarity AS score
FROM scores QUALIFY rank <= 10
"""

RERANKED_HITS = f"""
WITH {FULL_RANKING_CTES}
SELECT query_id, {SIMILARITY_RANK}::INT AS rank, doc_id, similarity, old_rank
FROM (SELECT query_id, doc_id, min(rank) AS old_rank FROM run_hits GROUP BY ALL) JOIN scores USING (query_id, doc_id)
QUALIFY rank <= 10
"""

FUSED_HITS = f"""
WITH {FULL_RANKING_CTES},
    candidates AS (
        SELECT *, (coalesce(1 / (60 + stored_rank), 0) + coalesce(1 / (60 + vector_rank), 0))::FLOAT AS score
        FROM (SELECT query_id, doc_id, min(rank) AS stored_rank FROM run_hits WHERE rank BETWEEN 1 AND 50 GROUP BY ALL)
        FULL JOIN (SELECT query_id, doc_id, rank AS vector_rank FROM ranking WHERE rank <= 50) USING (query_id, doc_id))
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score,
       stored_rank, vector_rank
FROM candidates QUALIFY rank <= 10
"""

FEEDBACK_HITS = f"""
WITH RECURSIVE {VALID_VECTOR_CTES},
    moved(iteration, query_id, original, embedding) AS (
        SELECT 0, query_id, embedding, embedding::DOUBLE[] FROM usable_queries
        UNION ALL
        SELECT iteration + 1, query_id, original,
               [original[i] + 0.5 * list_avg([page[i]::DOUBLE FOR page IN best]) FOR i IN range(1, 65)]
        FROM (SELECT iteration, query_id, original, list(p.embedding) AS best
              FROM (SELECT iteration, query_id, doc_id, {SIMILARITY} AS similarity
                    FROM moved q, usable_pages p WHERE iteration < 2 QUALIFY {SIMILARITY_RANK} <= 3)
              JOIN (SELECT query_id, embedding AS original FROM usable_queries) USING (query_id)
              JOIN usable_pages p USING (doc_id)
              GROUP BY ALL))
SELECT query_id, {SIMILARITY_RANK}::INT AS rank, doc_id, similarity
FROM (SELECT query_id, doc_id, {SIMILARITY} AS similarity FROM moved q, usable_pages p WHERE iteration = 2)
QUALIFY rank <= 10
"""

PAGE_NEIGHBOURS = f"""
WITH {VALID_VECTOR_CTES},
    scores AS (
        SELECT q.doc_id AS query_id, p.doc_id, {SIMILARITY} AS similarity
        FROM usable_pages q JOIN usable_pages p ON q.doc_id <> p.doc_id),
    ranking AS (SELECT *, {SIMILARITY_RANK}::INT AS rank FROM scores)
SELECT query_id AS doc_id, rank, ranking.doc_id AS related_id, similarity FROM ranking WHERE rank <= 5
"""
