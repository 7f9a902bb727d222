"""DuckDB reference SQL for the output of the streaming jobs once all input has been processed."""

from pagequarry.queries.collection_sql import (
    ALL_TEXTS,
    SIMILARITY_RANK,
    CURRENT_REGIONS,
    FULL_RANKING_CTES,
    SIMILARITY,
    TEXT_VECTOR_CTES,
)

CURRENT_CATEGORY_STATS = f"""
WITH {CURRENT_REGIONS}
SELECT category_id, count(*) AS num_regions, avg(area) FILTER (isfinite(area)) AS avg_area,
       count(*) / sum(count(*)) OVER () AS ratio
FROM regions GROUP BY category_id
"""

DAILY_INTAKE = """
SELECT annotated_at::DATE AS day, journal, count(*) AS n_versions, sum(regions)::BIGINT AS n_regions,
       count(*) FILTER (regions = 0) AS n_unannotated
FROM (SELECT DISTINCT id, annotated_at, journal, coalesce(len(annotations), 0) AS regions FROM layout_pages)
GROUP BY ALL
"""

NEAREST_TEXTS = f"""
WITH {ALL_TEXTS}, {TEXT_VECTOR_CTES}
SELECT query_id, {SIMILARITY_RANK}::INT AS rank, doc_id, similarity
FROM (SELECT q.id AS query_id, p.id AS doc_id, {SIMILARITY} AS similarity
      FROM text_vectors q, text_vectors p WHERE q.kind = 'query' AND p.kind = 'page')
QUALIFY rank <= 10
"""

NEAREST_VALID_PAGES = f"WITH {FULL_RANKING_CTES} SELECT * FROM ranking WHERE rank <= 10"

JUDGED_PRECISION = """
SELECT query_id, count(*) AS k_retrieved, count(grade) AS judged_retrieved,
       count(*) FILTER (grade > 0) AS relevant_retrieved, relevant_retrieved / k_retrieved AS precision_at_10
FROM run_hits
LEFT JOIN (SELECT query_id, corpus_id AS doc_id, max(score) AS grade FROM judgments GROUP BY ALL)
USING (query_id, doc_id)
WHERE rank BETWEEN 1 AND 10 GROUP BY query_id
"""
