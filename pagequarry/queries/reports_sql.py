"""DuckDB reference SQL for the export and drill-down queries."""

from pagequarry.queries.collection_sql import (
    ALL_TEXTS,
    OCR_STATUS,
    RELEVANCE_CTES,
    SNIPPET,
)

EXPORTED_RECORDS = f"""
WITH {RELEVANCE_CTES},
    results AS (SELECT * FROM run_hits ORDER BY query_id, rank LIMIT 1000)
SELECT 'results' AS dataset, query_id, doc_id, rank, if(isnan(similarity), NULL, similarity) AS similarity FROM results
UNION ALL BY NAME
SELECT 'ocr' AS dataset, doc_id, nullif(text_ocr, '') AS text FROM page_texts SEMI JOIN results USING (doc_id)
UNION ALL BY NAME
SELECT 'queries' AS dataset, id AS query_id, nullif(text, '') AS text
FROM search_queries SEMI JOIN results ON id = results.query_id
UNION ALL BY NAME
SELECT 'metrics' AS dataset, query_id, precision_at_10 FROM precisions
"""

PUBLISHED_RECORDS = f"""
WITH {RELEVANCE_CTES}
SELECT 'web_data_results.csv' AS file_name, row_number() OVER (ORDER BY query_id, rank) AS position, query_id, doc_id,
       rank, if(isnan(similarity), NULL, similarity) AS similarity
FROM run_hits
UNION ALL BY NAME
SELECT 'web_data_queries.csv' AS file_name, id AS query_id, nullif(text, '') AS query_text
FROM search_queries SEMI JOIN run_hits ON id = run_hits.query_id
UNION ALL BY NAME
SELECT 'web_data_ocr.csv' AS file_name, doc_id, nullif(text_ocr, '') AS text_ocr
FROM page_texts SEMI JOIN run_hits USING (doc_id)
UNION ALL BY NAME
SELECT 'web_data_metrics.csv' AS file_name, query_id, precision_at_10 FROM precisions
"""

EXPORTED_RUN_OVERVIEW = f"""
WITH {RELEVANCE_CTES}
SELECT (SELECT count(*) FROM search_queries SEMI JOIN run_hits ON id = query_id) AS n_queries, count(*) AS n_docs,
       (SELECT count(*) FROM run_hits) AS n_results, (SELECT avg(precision_at_10) FROM precisions) AS mean_precision,
       count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status = 'empty') AS n_empty,
       count(*) FILTER (status = 'error') AS n_error
FROM (SELECT {OCR_STATUS} AS status FROM page_texts SEMI JOIN run_hits USING (doc_id))
"""

EXPORTED_TEXTS = (
    f"WITH {ALL_TEXTS} SELECT kind, id, nullif(text_ocr, '') AS text FROM texts"
)

MISSING_FILES = """
SELECT folder, len(absent) = 0 AS complete, len(absent)::INT AS n_missing,
       coalesce(array_to_string(absent, ','), '') AS missing
FROM (SELECT folder, list(file_name) AS present,
             ['web_data_queries.csv', 'web_data_results.csv', 'web_data_ocr.csv', 'web_data_metrics.csv'] AS required
      FROM report_files GROUP BY folder),
     LATERAL (SELECT [name FOR name IN required IF NOT list_contains(present, name)] AS absent)
"""

QUERY_LABELS = """
SELECT id AS query_id, id || ' | ' || coalesce(text, '') AS label,
       label[:strpos(label, ' | ') - 1] AS parsed_id, label[strpos(label, ' | ') + 3:] AS parsed_text
FROM search_queries
"""

QUERY_HITS_LOOKUP = f"""
WITH {RELEVANCE_CTES}
SELECT rank, doc_id, similarity, text AS query_text, precision_at_10
FROM run_hits LEFT JOIN precisions USING (query_id) LEFT JOIN search_queries ON id = query_id
WHERE query_id = 'q-0' ORDER BY rank LIMIT 10
"""

ENRICHED_HITS = f"""
WITH {RELEVANCE_CTES}
SELECT query_id, rank, doc_id, similarity, text AS query_text, text_ocr, {SNIPPET} AS snippet, is_relevant,
       precision_at_10
FROM flagged_hits LEFT JOIN precisions USING (query_id) LEFT JOIN page_texts USING (doc_id)
LEFT JOIN search_queries ON id = query_id
"""

PUBLISHED_HITS = f"""
WITH {RELEVANCE_CTES}
SELECT nullif(query_id, '') AS query_id, nullif(doc_id, '') AS doc_id,
       if(isfinite(similarity), similarity::VARCHAR::DOUBLE, NULL) AS similarity, rank,
       if(query_id <> '', nullif(text, ''), NULL) AS query_text,
       if(doc_id <> '', nullif(text_ocr, ''), NULL) AS text_ocr,
       if(query_id <> '', precision_at_10, NULL) AS precision_at_10
FROM run_hits LEFT JOIN precisions USING (query_id) LEFT JOIN page_texts USING (doc_id)
LEFT JOIN search_queries ON id = query_id
"""

BEST_PASSAGES = """
WITH pieces AS (
        SELECT doc_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, regexp_extract_all(text_ocr, '[A-Za-z0-9]+|[^A-Za-z0-9]+') AS parts FROM page_texts)),
    tokens AS (
        SELECT doc_id, lower(piece) AS term,
               1 + sum(length(piece)) OVER (PARTITION BY doc_id ORDER BY number) AS beyond,
               (beyond - length(piece))::INT AS start
        FROM pieces QUALIFY regexp_matches(piece, '[A-Za-z0-9]')),
    asked AS (
        SELECT DISTINCT id AS query_id, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]+'))) AS term
        FROM search_queries),
    matches AS (SELECT * FROM run_hits JOIN asked USING (query_id) JOIN tokens USING (doc_id, term)),
    windows AS (
        SELECT a.query_id, a.rank, a.start, count(DISTINCT b.term)::INT AS n_terms,
               list(b.start - a.start + 1 ORDER BY b.start) FILTER (b.start IS NOT NULL) AS highlights
        FROM matches a LEFT JOIN matches b
          ON a.query_id = b.query_id AND a.rank = b.rank AND b.start >= a.start AND b.beyond <= a.start + 350
        GROUP BY ALL),
    best AS (
        SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY query_id, rank ORDER BY n_terms DESC, start) = 1)
SELECT query_id, rank, doc_id, substr(text_ocr, coalesce(start, 1), 350) AS passage,
       if(text_ocr IS NULL, NULL, coalesce(start, 1)) AS passage_start,
       if(text_ocr IS NULL, NULL, coalesce(n_terms, 0)) AS n_terms,
       if(text_ocr IS NULL, NULL, coalesce(highlights, [])) AS highlights
FROM run_hits LEFT JOIN page_texts USING (doc_id) LEFT JOIN best USING (query_id, rank)
"""
